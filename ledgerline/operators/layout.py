"""Physical layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Tasks to decode scanned payloads in. Unset: as many as the scan has.
DECODE_PARTITIONS = "spark.ledgerline.decodePartitions"


def spread(scan: DataFrame) -> DataFrame:
    """Spread scanned rows over as many tasks as the session's setting asks for.

    JSON decoding costs far more than the scan. A table in a few files that
    can't be split is read by a few tasks; the setting lets all cores decode it. A table in many files needs
    none, and is not shuffled.
    """
    partitions = int(scan.sparkSession.conf.get(DECODE_PARTITIONS, "0"))
    return scan.repartition(partitions) if partitions else scan
