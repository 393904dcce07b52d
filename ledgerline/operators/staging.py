"""Staging: outcomes of validated events, last-arrival-wins upserts, raw status.

Validated events are first written once as an *outcome log* (one row per
handled raw event: id, entity, error, run time and the typed stage columns of
valid events). The stage tables and the raw statuses are both derived from that
log, so a micro-batch's stage changes and raw outcomes come from one write and
commit together; replaying a batch overwrites its own log entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.validate import validate
from ledgerline.specs import SPECS, EntitySpec


def outcomes(pending_raw: DataFrame, now, specs: tuple[EntitySpec, ...] = SPECS, time_from_data: bool = False) -> DataFrame:
    """The outcome of every given raw row: validation result plus ``processed_at = now``."""
    checked = validate(pending_raw, specs, time_from_data)
    return checked.select(
        "id",
        "entity",
        "error_message",
        F.when(F.col("error_message").isNull(), "PROCESSED").otherwise("ERROR").alias("processing_status"),
        F.lit(now).cast("timestamp").alias("processed_at"),
        *[spec.entity for spec in specs],
    )


def changes(outcome_log: DataFrame, spec: EntitySpec) -> DataFrame:
    """Valid events of one entity as stage rows, with the raw id that orders them."""
    return outcome_log.where(F.col(spec.entity).isNotNull()).select(
        F.col("id").alias("_raw_id"),
        f"{spec.entity}.*",
        F.col("processed_at").alias("loaded_at"),
    )


def latest(rows: DataFrame, key: str, order: str = "_raw_id") -> DataFrame:
    """The row with the highest ``order`` per ``key`` (the last arrival wins).

    A ``row_number() = 1`` filter lets Spark plan a WindowGroupLimit, which
    drops losing rows before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.desc(order))
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert(stored: DataFrame, winners: DataFrame, spec: EntitySpec) -> DataFrame:
    """Stored rows without a winner, unchanged, plus every winner replacing its stored row whole.

    A winner's null optional value overwrites the stored value: rows are
    replaced, never merged column by column.
    """
    cols = spec.stage_columns
    keep = stored.join(winners.select(spec.id_column), spec.id_column, "left_anti")
    return keep.select(*cols).unionByName(winners.select(*cols))


def apply(stored: DataFrame, outcome_log: DataFrame, spec: EntitySpec) -> DataFrame:
    """Stage table after applying an outcome log: the latest valid event per id wins.

    ``outcome_log`` should be read from storage (the jobs write it first): on a
    lazy ``outcomes(...)`` plan, Catalyst would push the entity filter down into
    the validation and evaluate it again inside the filter.
    """
    return upsert(stored, latest(changes(outcome_log, spec), spec.id_column), spec)


def with_outcomes(raw: DataFrame, outcome_log: DataFrame) -> DataFrame:
    """Raw table with handled rows marked PROCESSED (error cleared) or ERROR (with message).

    Rows without an outcome are returned unchanged. A raw row stored twice has
    two identical outcomes; one is kept, so every raw row appears once. Outcomes
    of a repair also replace the event's id and type.
    """
    replaced = [c for c in raw.columns if c in outcome_log.columns and c != "id"]
    o = outcome_log.dropDuplicates(["id"]).select("id", F.struct(*replaced).alias("_new"))
    return raw.join(o, "id", "left").select(
        *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c) for c in raw.columns]
    )


def summary(outcome_log: DataFrame) -> DataFrame:
    """processed, errors, total over handled events (events, not stage rows)."""
    return outcome_log.agg(
        F.count_if(F.col("error_message").isNull()).cast("bigint").alias("processed"),
        F.count_if(F.col("error_message").isNotNull()).cast("bigint").alias("errors"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    )
