"""Health reports over the raw and stage tables, and reconciliation with the sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.validate import typed_field
from ledgerline.specs import SPECS, EntitySpec, entity_of


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def raw_status_by_topic(raw: DataFrame) -> DataFrame:
    return raw.groupBy("kafka_topic", "processing_status").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def processing_delay_by_topic(raw: DataFrame) -> DataFrame:
    handled = raw.where(
        F.col("processing_status").isin("PROCESSED", "ERROR")
        & F.col("received_at").isNotNull()
        & F.col("processed_at").isNotNull()
    ).withColumn("_delay", seconds_between(F.col("received_at"), F.col("processed_at")))
    return handled.groupBy("kafka_topic", "processing_status").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("_delay").cast("double").alias("avg_delay_seconds"),
        F.max("_delay").cast("double").alias("max_delay_seconds"),
    )


def pending_backlog(raw: DataFrame) -> DataFrame:
    return (
        raw.where(F.col("processing_status") == "NEW")
        .groupBy("kafka_topic", "partition_id")
        .agg(
            F.count(F.lit(1)).alias("pending"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.min("received_at").alias("oldest_received_at"),
        )
    )


def stage_freshness(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per stage table, also when it is empty (a global aggregate always gives a row)."""
    frames = []
    for spec in SPECS:
        frames.append(
            stages[spec.entity].agg(
                F.count(F.lit(1)).alias("rows"),
                F.max("event_timestamp").alias("max_event_timestamp"),
                F.max("loaded_at").alias("max_loaded_at"),
                F.max(seconds_between(F.col("event_timestamp"), F.col("loaded_at"))).cast("double").alias(
                    "max_delay_seconds"
                ),
            ).select(F.lit(spec.stage_name).alias("table_name"), "*")
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def stage_lineage_check(raw: DataFrame, stages: dict[str, DataFrame]) -> DataFrame:
    """Stage rows whose position is not a PROCESSED raw event routed to the same entity."""
    position = ["kafka_topic", "partition_id", "kafka_offset"]
    traced = raw.where(F.col("processing_status") == "PROCESSED").select(
        *position, entity_of(F.col("event_type")).alias("_entity"), F.lit(True).alias("_traced")
    ).distinct()
    staged = [
        stages[spec.entity].select(
            F.lit(spec.stage_name).alias("table_name"),
            F.col(spec.id_column).alias("id"),
            *position,
            F.lit(spec.entity).alias("_entity"),
        )
        for spec in SPECS
    ]
    rows = reduce(lambda a, b: a.unionByName(b), staged)
    # Spark would push an anti join below the union, and so scan the raw table once per stage table.
    found = rows.join(traced, [*position, "_entity"], "left")
    return found.where(F.col("_traced").isNull()).select("table_name", "id", *position)


def out_of_order_overwrites(raw: DataFrame) -> DataFrame:
    """Ids whose staged event (highest raw id) carries an older event time than another
    processed event of the same id."""
    processed = (
        raw.where(F.col("processing_status") == "PROCESSED")
        .select("id", entity_of(F.col("event_type")).alias("entity"), J.parse("payload").alias("_p"))
        .select("id", "entity", J.decode_parsed(F.col("_p")).alias("_v"))
    )
    business_id = None
    for spec in SPECS:
        f = next(x for x in spec.fields if x.name == spec.id_column)
        value = typed_field(J.get(F.col("_v"), f"$.data.{spec.id_column}"), f, F.lit("BIGINT"))
        cond = F.col("entity") == spec.entity
        business_id = F.when(cond, value) if business_id is None else business_id.when(cond, value)
    events = processed.where(F.col("entity").isNotNull()).select(
        "entity",
        business_id.alias("bid"),
        F.col("id").alias("raw_id"),
        J.as_instant(J.get(F.col("_v"), "$.event_timestamp")).alias("ts"),
    )
    # When the winner's time is older than the newest time of the id, that newest time
    # necessarily belongs to another event: one aggregation answers both questions.
    # Events without a usable id form one group, dropped through an aggregate flag so
    # that the decoding is not pushed into a filter below the aggregation.
    per_id = events.groupBy("entity", "bid").agg(
        F.max_by(F.struct("raw_id", "ts"), "raw_id").alias("winner"),
        F.max("ts").alias("newest"),
        F.max(F.col("bid").isNull()).alias("_no_id"),
    )
    return per_id.where(~F.col("_no_id") & (F.col("winner.ts") < F.col("newest"))).select(
        "entity",
        F.col("bid").alias("id"),
        F.col("winner.raw_id").alias("winner_raw_id"),
        F.col("winner.ts").alias("winner_event_timestamp"),
        F.col("newest").alias("newest_event_timestamp"),
    )


def reconcile(core: DataFrame, stage: DataFrame, spec: EntitySpec, watermark: int) -> DataFrame:
    """Published source rows against the stage table.

    'missing_in_stage': a source row at or below the cursor has no stage row;
    'extra_in_stage': a stage row has no source row; 'differs': business columns
    differ (two nulls are equal), listed in column order.
    """
    key = spec.id_column
    cols = spec.compared_columns
    c = core.select(key, *[F.col(x).alias(f"c_{x}") for x in cols], F.lit(True).alias("_in_core"))
    s = stage.select(key, *[F.col(x).alias(f"s_{x}") for x in cols], F.lit(True).alias("_in_stage"))
    both = c.join(s, key, "full_outer")
    differing = F.concat_ws(
        ", ", *[F.when(~F.col(f"c_{x}").eqNullSafe(F.col(f"s_{x}")), F.lit(x)) for x in cols]
    )
    finding = (
        F.when(F.col("_in_stage").isNull() & (F.col(key) <= F.lit(watermark)), "missing_in_stage")
        .when(F.col("_in_core").isNull(), "extra_in_stage")
        .when(F.col("_in_core") & F.col("_in_stage") & (differing != ""), "differs")
    )
    return both.select(
        key,
        finding.alias("finding"),
        F.when(finding == "differs", differing).alias("differing"),
    ).where(F.col("finding").isNotNull())
