"""Read-only reports and checks over a table folder.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
caller decides when to run it. Only cursor values (one row per source) are read
on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import contracts, extract, monitoring, topics
from ledgerline.operators.layout import spread
from ledgerline.operators.staging import summary
from ledgerline.operators.validate import error_kind, pending, validate
from ledgerline.session import configure
from ledgerline.sources.tables import read_raw, read_table, read_topic_log, read_watermarks
from ledgerline.specs import CREDIT, PAYMENTS, SPECS, TRANSACTIONS, EntitySpec


def _stages(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {s.entity: read_table(spark, tables_dir, s.stage_name) for s in SPECS}


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_topic_log(spark, tables_dir)


def _decoding_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic log for reports that decode every value: spread over all cores first."""
    return spread(_log(spark, tables_dir))


def _union(spark: SparkSession, frames: list[DataFrame], schema: str) -> DataFrame:
    """All rows of the frames; an empty frame of ``schema`` when there are none."""
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else spark.createDataFrame([], schema)


# Table contracts ---------------------------------------------------------------------------


def check_rules(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    """Source value rules applied to the stage table: (id, rule) per violation."""
    configure(spark)
    return contracts.rule_violations(read_table(spark, tables_dir, spec.stage_name), spec)


def check_transactions_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_rules(spark, tables_dir, TRANSACTIONS)


def check_payments_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_rules(spark, tables_dir, PAYMENTS)


def check_credit_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_rules(spark, tables_dir, CREDIT)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return contracts.not_null_violations(read_raw(spark, tables_dir), _stages(spark, tables_dir))


def check_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return contracts.width_violations(read_raw(spark, tables_dir), _stages(spark, tables_dir))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return contracts.unique_key_violations(read_raw(spark, tables_dir), _stages(spark, tables_dir))


# Raw and stage health -----------------------------------------------------------------------


def raw_status_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return monitoring.raw_status_by_topic(read_raw(spark, tables_dir))


def processing_delay_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return monitoring.processing_delay_by_topic(read_raw(spark, tables_dir))


def pending_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return monitoring.pending_backlog(read_raw(spark, tables_dir))


def stage_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return monitoring.stage_freshness(_stages(spark, tables_dir))


def stage_lineage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return monitoring.stage_lineage_check(read_raw(spark, tables_dir), _stages(spark, tables_dir))


def out_of_order_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return monitoring.out_of_order_overwrites(spread(read_raw(spark, tables_dir)))


def reconcile(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    configure(spark)
    w = extract.last_processed_id(read_watermarks(spark, tables_dir), spec)
    return monitoring.reconcile(
        read_table(spark, tables_dir, spec.source_name), read_table(spark, tables_dir, spec.stage_name), spec, w
    )


def reconcile_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile(spark, tables_dir, TRANSACTIONS)


def reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile(spark, tables_dir, PAYMENTS)


def reconcile_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile(spark, tables_dir, CREDIT)


# Validation without writing ---------------------------------------------------------------


def validate_pending_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity and first error of every pending raw event."""
    configure(spark)
    return validate(spread(pending(read_raw(spark, tables_dir)))).select("id", "entity", "error_message")


def validation_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing pending events per topic and kind of error (the message up to its first ': ')."""
    configure(spark)
    checked = validate(spread(pending(read_raw(spark, tables_dir))))
    # Count per exact message first; the kind is derived from the few distinct messages.
    # Valid events are dropped by a filter on an aggregate value: a filter on the message
    # itself would be pushed below the aggregates and repeat the whole validation in it.
    per_message = checked.groupBy("kafka_topic", "error_message").agg(F.count(F.lit(1)).alias("events"))
    per_kind = per_message.groupBy("kafka_topic", error_kind(F.col("error_message")).alias("error_kind")).agg(
        F.sum(F.when(F.col("error_message").isNotNull(), F.col("events"))).cast("bigint").alias("events")
    )
    return per_kind.where(F.col("events").isNotNull())


def staging_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """processed, errors, total of one staging run over all pending events."""
    configure(spark)
    return summary(validate(spread(pending(read_raw(spark, tables_dir)))))


# Topic log ---------------------------------------------------------------------------------


def decode_topic_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.decode_envelopes(_decoding_log(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.consumer_lag(_log(spark, tables_dir), read_raw(spark, tables_dir))


def redelivered_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.redelivered_positions(_log(spark, tables_dir))


def republished_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.republished_events(_decoding_log(spark, tables_dir))


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.partition_skew(_log(spark, tables_dir))


def hot_message_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.hot_message_keys(_log(spark, tables_dir), top=10)


def key_partition_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.key_partition_conflicts(_log(spark, tables_dir))


def landing_rate_per_minute_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the per-minute landing rate (the streaming form is in ``streaming.rates``)."""
    return topics.landing_rate_per_minute(_log(spark, tables_dir))


def distinct_keys_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.distinct_keys_per_day_approx(_log(spark, tables_dir))


def ingest_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.ingest_latency_quantiles(_decoding_log(spark, tables_dir))


def cross_topic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.cross_topic_events(_decoding_log(spark, tables_dir))


def message_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.message_key_mismatch(_decoding_log(spark, tables_dir))


def payload_extra_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.payload_extra_fields(_decoding_log(spark, tables_dir))


# Cursors -----------------------------------------------------------------------------------


def _cursors(spark: SparkSession, tables_dir: str) -> dict[str, int | None]:
    """Cursor of every source with a (core, table) row; None when the row is absent."""
    rows = (
        read_watermarks(spark, tables_dir)
        .where(F.col("source_schema") == "core")
        .groupBy("source_table")
        .agg(F.max("last_processed_id").alias("w"))
        .collect()
    )
    found = {r["source_table"]: r["w"] for r in rows}
    return {s.entity: found.get(s.source_table) for s in SPECS}


def extraction_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows waiting above each cursor: count, id range and oldest creation time."""
    configure(spark)
    frames = []
    for spec, w in zip(SPECS, _cursors(spark, tables_dir).values()):
        if w is None:
            continue
        src = read_table(spark, tables_dir, spec.source_name).where(F.col(spec.id_column) > F.lit(w))
        frames.append(
            src.agg(
                F.count(F.lit(1)).alias("waiting"),
                F.min(spec.id_column).alias("min_id"),
                F.max(spec.id_column).alias("max_id"),
                F.min("created_at").cast("timestamp").alias("oldest_created_at"),
            ).select(F.lit(spec.source_table).alias("source_table"), "*")
        )
    return _union(spark, frames, "source_table string, waiting bigint, min_id bigint, max_id bigint, oldest_created_at timestamp")


def extract_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one extraction run of all three sources publishes and how each cursor moves."""
    configure(spark)
    watermarks = read_watermarks(spark, tables_dir)
    rows = []
    for spec in SPECS:
        w = extract.last_processed_id(watermarks, spec)
        b = extract.bounds(read_table(spark, tables_dir, spec.source_name), spec, w)
        rows.append((spec.source_table, b.published, b.previous_watermark, b.new_watermark))
    return spark.createDataFrame(
        rows, "source_table string, published bigint, previous_watermark bigint, new_watermark bigint"
    )


def unpublished_below_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows at or below the cursor whose id no message on their topic carries."""
    configure(spark)
    frames = [
        read_table(spark, tables_dir, spec.source_name).where(F.col(spec.id_column) <= F.lit(w)).select(
            F.lit(spec.source_table).alias("source_table"),
            F.col(spec.id_column).alias("id"),
            F.col("created_at").cast("timestamp").alias("created_at"),
            F.lit(spec.topic).alias("topic"),
        )
        for spec, w in zip(SPECS, _cursors(spark, tables_dir).values())
        if w is not None
    ]
    published = _union(spark, frames, "source_table string, id bigint, created_at timestamp, topic string")
    carried = topics.carried_ids(_decoding_log(spark, tables_dir)).select(
        "topic", F.col("event_id").alias("id"), F.lit(True).alias("_carried")
    ).distinct()
    # Spark would push an anti join below the union, and so decode the topic log once per source.
    found = published.join(carried, ["topic", "id"], "left")
    return found.where(F.col("_carried").isNull()).select("source_table", "id", "created_at")


def watermark_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cursor against the highest event id carried on its topic."""
    configure(spark)
    cursors = (
        read_watermarks(spark, tables_dir)
        .where(F.col("source_schema") == "core")
        .dropDuplicates(["source_schema", "source_table"])
        .select(
            "source_table",
            F.concat(F.lit("core."), F.col("source_table")).alias("topic"),
            F.col("last_processed_id").alias("watermark"),
        )
    )
    ids = topics.carried_ids(_decoding_log(spark, tables_dir)).select("topic", "event_id").distinct()
    # The control table has one row per source, so joining it to the ids is a broadcast of a handful of rows.
    per_topic = (
        ids.join(F.broadcast(cursors), "topic")
        .groupBy("topic")
        .agg(
            F.max("event_id").alias("max_published_id"),
            F.count_if(F.col("event_id") > F.col("watermark")).cast("bigint").alias("ids_above_watermark"),
        )
    )
    return cursors.join(per_topic, "topic", "left").select(
        "source_table",
        "topic",
        "watermark",
        "max_published_id",
        F.coalesce("ids_above_watermark", F.lit(0)).cast("bigint").alias("ids_above_watermark"),
    )
