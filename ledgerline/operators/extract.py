"""Incremental extraction: rows above the id cursor, wrapped as keyed JSON events.

The cursor (``last_processed_id`` of the control table) only moves forward and
only after every message of a run was acknowledged. Extraction sees inserts
only: the filter is a strict ``id > cursor``, so later updates of extracted rows
and rows that commit late with a lower id are never sent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.encode import iso_instant, json_ready, to_json_text
from ledgerline.specs import SOURCE_SYSTEM, EntitySpec


class WatermarkNotFound(RuntimeError):
    """The control table has no row for a source."""


def source_row(spec: EntitySpec) -> Column:
    """Condition for the source's row of the control table."""
    return (F.col("source_schema") == spec.source_schema) & (F.col("source_table") == spec.source_table)


def last_processed_id(watermarks: DataFrame, spec: EntitySpec) -> int:
    """The source's cursor; fails when the control table has no row for it."""
    rows = watermarks.where(source_row(spec)).select("last_processed_id").limit(1).collect()
    if not rows:
        raise WatermarkNotFound(f"Watermark for {spec.source_schema}.{spec.source_table} was not found")
    return int(rows[0][0])


def extract(source: DataFrame, spec: EntitySpec, last_id: int, upper_id: int | None = None) -> DataFrame:
    """Source rows with ``last_id < id`` (and ``id <= upper_id`` when given), all source columns.

    Fixing ``upper_id`` first makes the write and the new cursor see the same rows
    even while the source keeps growing. The filter reaches the Parquet or JDBC scan.
    """
    cond = F.col(spec.id_column) > F.lit(last_id)
    if upper_id is not None:
        cond = cond & (F.col(spec.id_column) <= F.lit(upper_id))
    return source.where(cond).select(*spec.source_columns)


@dataclass(frozen=True)
class ExtractBounds:
    """What one run will publish: row count and highest id above the cursor."""

    published: int
    previous_watermark: int
    max_id: int | None
    min_id: int | None = None

    @property
    def new_watermark(self) -> int:
        return self.previous_watermark if self.max_id is None else max(self.previous_watermark, self.max_id)


def bounds(source: DataFrame, spec: EntitySpec, last_id: int) -> ExtractBounds:
    """Count, highest and lowest id of the rows above the cursor (one small aggregate)."""
    row = (
        source.where(F.col(spec.id_column) > F.lit(last_id))
        .agg(F.count(F.lit(1)).alias("n"), F.max(spec.id_column).alias("m"), F.min(spec.id_column).alias("lo"))
        .collect()[0]
    )
    return ExtractBounds(
        int(row["n"]),
        last_id,
        None if row["m"] is None else int(row["m"]),
        None if row["lo"] is None else int(row["lo"]),
    )


def envelopes(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """Wrap source rows as event envelopes and keyed messages.

    Returns topic, key (decimal text of the message key column), event_id,
    event_type, event_timestamp (the time column) and value (UTF-8 JSON text).
    """
    data = F.struct(*json_ready(rows.select(*spec.source_columns)))
    envelope = F.struct(
        F.col(spec.id_column).alias("event_id"),
        spec.event_type(F.col("status")).alias("event_type"),
        F.lit(SOURCE_SYSTEM).alias("source_system"),
        F.lit(spec.source_schema).alias("source_schema"),
        F.lit(spec.source_table).alias("source_table"),
        iso_instant(F.col(spec.time_column)).alias("event_timestamp"),
        data.alias("data"),
    )
    return rows.select(
        F.lit(spec.topic).alias("topic"),
        F.col(spec.key_column).cast("string").alias("key"),
        F.col(spec.id_column).cast("bigint").alias("event_id"),
        spec.event_type(F.col("status")).alias("event_type"),
        F.col(spec.time_column).cast("timestamp").alias("event_timestamp"),
        to_json_text(envelope).alias("value"),
    )


def advance(watermarks: DataFrame, new_ids: dict[tuple[str, str], int], now) -> DataFrame:
    """The control table after a run: each listed source's cursor becomes the greater of
    its old value and the new id, and a changed row is stamped with ``now``.

    All changed rows get one stamp, which is not earlier than any of their old ones.
    Rows of other sources, and sources whose cursor does not move, are unchanged.
    """
    moved = None
    for (schema, table), new_id in new_ids.items():
        cond = (
            (F.col("source_schema") == schema)
            & (F.col("source_table") == table)
            & (F.col("last_processed_id") < F.lit(new_id))
        )
        moved = F.when(cond, F.lit(new_id)) if moved is None else moved.when(cond, F.lit(new_id))
    if moved is None:
        return watermarks
    newest = watermarks.where(moved.isNotNull()).agg(F.max("updated_at").alias("newest"))
    stamp = F.greatest(F.lit(now).cast("timestamp"), F.col("newest"))
    return watermarks.join(F.broadcast(newest)).select(
        "source_schema",
        "source_table",
        "id_column",
        F.coalesce(moved.cast("bigint"), F.col("last_processed_id")).alias("last_processed_id"),
        F.when(moved.isNotNull(), stamp)
        .otherwise(F.col("updated_at"))
        .alias("updated_at"),
    )
