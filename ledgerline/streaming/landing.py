"""The landing stream: topic messages -> raw table, once per position.

Each micro-batch drops positions that are already in the raw table (or repeated
inside the batch), keeps the payload text, lifts event id and type, and gives
the new rows ids above every earlier raw id. A batch counts from the moment its entry is
in the commit log. A replayed batch that has one is skipped; one without is done again, and
what its first attempt wrote is never read. The entries also say which offsets landed so far, so a
batch of new offsets is not compared with the raw table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import landing
from ledgerline.sources.tables import RAW_SCHEMA
from ledgerline.streaming.batches import BatchLog, start_batches


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class LandingJob:
    """Land micro-batches of topic messages below ``landed_path``.

    ``raw_base`` is the raw table as it was before the job started.
    """

    def __init__(self, spark: SparkSession, raw_base: DataFrame, landed_path: str):
        self.spark = spark
        self.raw_base = raw_base.select("id", *landing.POSITION)
        self.log = BatchLog(spark, landed_path)
        self.stream = ""

    def _landed_so_far(self, last: dict) -> tuple[int, list[list]]:
        """Highest raw id, and first and last landed offset of each topic partition."""
        if last:
            return last["last_id"], last["landed"]
        return landing.max_id(self.raw_base), [list(r) for r in landing.offset_ranges(landing.as_messages(self.raw_base))]

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        number, last = self.log.last()
        if self.log.is_done(last, self.stream, batch_id):
            return
        after, landed = self._landed_so_far(last)
        ranges = landing.offset_ranges(messages)
        known = None
        if landing.overlap(ranges, landed):
            earlier = [self.log.folder(entry) for _, entry in self.log.since()]
            known = self.raw_base
            if earlier:
                known = known.unionByName(self.spark.read.schema(RAW_SCHEMA).parquet(*earlier).select("id", *landing.POSITION))
        width = sum(last - first + 1 for _, _, first, last in ranges)
        self.commit(landing.land(messages, known, after, _now(), ranges), number, {
            "streams": {**last.get("streams", {}), self.stream: batch_id},
            "last_id": after + width, "landed": landing.merged(ranges, landed),
        })

    def commit(self, rows: DataFrame, after: int, entry: dict) -> None:
        """Write a batch's rows and add its entry."""
        self.log.add({**entry, **self.log.write(rows, str(after + 1))}, after)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        self.stream = checkpoint
        return start_batches(stream, self.process_batch, checkpoint, available_now, processing_time)
