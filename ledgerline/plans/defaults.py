"""Declared defaults of the source tables, applied to inserts that omit columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.contracts import with_defaults
from ledgerline.specs import SPECS


def source_defaults(inserts: dict[str, DataFrame], now) -> DataFrame:
    """Fill omitted columns of each source's inserts; one row per insert.

    ``inserts`` maps entity name to the rows being inserted, with only the
    columns the insert names. Returns source_table, id, status, business_date
    (null for credit, which has no date column), created_at and updated_at.
    """
    frames = []
    for spec in SPECS:
        if spec.entity not in inserts:
            continue
        filled = with_defaults(inserts[spec.entity], spec, now)
        business_date = F.col(spec.date_column) if spec.date_column else F.lit(None).cast("date")
        frames.append(
            filled.select(
                F.lit(spec.source_table).alias("source_table"),
                F.col(spec.id_column).cast("bigint").alias("id"),
                F.col("status"),
                business_date.cast("date").alias("business_date"),
                F.col("created_at").cast("timestamp").alias("created_at"),
                F.col("updated_at").cast("timestamp").alias("updated_at"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)
