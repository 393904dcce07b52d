"""Audits of the pipeline's order of events, its staging runs and the money it staged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.layout import spread
from ledgerline.operators.validate import validate
from ledgerline.session import configure, new_run_dir
from ledgerline.sources.tables import read_raw, read_table, read_watermarks
from ledgerline.specs import SPECS, STAGE_TAIL


def late_commit_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows above the cursor that are older than the cursor's last save.

    They committed late, so the next run publishes them after younger rows.
    """
    configure(spark)
    cursors = read_watermarks(spark, tables_dir).where("source_schema = 'core'").select(
        "source_table", "last_processed_id", F.col("updated_at").alias("cursor_saved_at")
    ).distinct()
    rows = None
    for spec in SPECS:
        own = read_table(spark, tables_dir, spec.source_name).select(
            F.lit(spec.source_table).alias("source_table"), F.col(spec.id_column).alias("id"), F.col("created_at").cast("timestamp").alias("created_at")
        )
        rows = own if rows is None else rows.unionByName(own)
    # One cursor per source.
    late = (F.col("id") > F.col("last_processed_id")) & (F.col("created_at") < F.col("cursor_saved_at"))
    return rows.join(F.broadcast(cursors), "source_table").where(late).select("source_table", "id", "created_at", "cursor_saved_at")


def staging_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, outcomes and run time of each staging micro-batch; the last attempt at an event decides its outcome."""
    configure(spark)
    log = read_table(spark, tables_dir, "staging_outcomes")
    events = log.groupBy("batch_id", "raw_id").agg(
        F.max(F.struct("attempt", "processing_status"))["processing_status"].alias("status"),
        F.collect_set("attempt").alias("attempts"), F.min("started_at").alias("started_at"), F.max("handled_at").alias("finished_at"),
    )
    return events.groupBy("batch_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("attempts")))).cast("bigint").alias("attempts"),
        F.count("*").alias("events"),
        F.count_if(F.col("status") == "PROCESSED").alias("processed"),
        F.count_if(F.col("status") == "ERROR").alias("errors"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
    ).withColumn("run_seconds", (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6)


def account_day_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed movements per account, day, currency and kind. A payment moves money on two accounts."""
    configure(spark)
    done = F.col("status") == "COMPLETED"
    transactions = read_table(spark, tables_dir, "stage_transactions").where(done).select(
        "account_id", F.col("booking_date").alias("movement_date"), "currency", F.col("transaction_type").alias("movement"), "amount"
    )
    sides = F.array(
        F.struct(F.col("debtor_account").alias("account_id"), F.lit("PAYMENT_SENT").alias("movement")),
        F.struct(F.col("creditor_account").alias("account_id"), F.lit("PAYMENT_RECEIVED").alias("movement")),
    )
    payments = read_table(spark, tables_dir, "stage_payments").where(done).select(
        F.inline(sides), F.col("execution_date").alias("movement_date"), "currency", "amount"
    )
    return transactions.unionByName(payments).groupBy("account_id", "movement_date", "currency", "movement").agg(
        F.count("*").alias("movements"), F.sum("amount").cast("decimal(28,2)").alias("total_amount")
    )


def landing_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that landed after a message of the same key that was sent later."""
    configure(spark)
    landed = read_raw(spark, tables_dir).groupBy(
        F.col("kafka_topic").alias("topic"), F.col("partition_id").alias("partition"), F.col("kafka_offset").alias("offset")
    ).agg(F.min("id").alias("raw_id"))
    sent = read_table(spark, tables_dir, "publish_log").where("message_key is not null")
    before = Window.partitionBy("producer_id", "topic", "message_key").orderBy("raw_id").rangeBetween(Window.unboundedPreceding, -1)
    return (
        sent.join(landed, ["topic", "partition", "offset"])
        .withColumn("newest_seq_before", F.max("publish_seq").over(before))
        .where("newest_seq_before > publish_seq")
        .select("publish_seq", "topic", "message_key", "raw_id", "newest_seq_before")
    )


def stage_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that a transaction, payment or credit application went through, which stage upserts overwrite.

    All valid raw events count, whatever their status, in the order of their raw ids.
    Neighbours with equal business values are one version.
    """
    configure(spark)
    entities = [spec.entity for spec in SPECS]
    # Stored, since Spark would validate again inside the filter on valid events.
    path = new_run_dir(spark, "versions")
    validate(spread(read_raw(spark, tables_dir))).select("id", "entity", *entities).write.parquet(path)

    def value(columns: list[str]) -> Column:
        return F.coalesce(*[F.col(f"{entity}.{column}") for entity, column in zip(entities, columns)])

    not_business = [c for c in STAGE_TAIL if c != "loaded_at"]
    events = spark.read.parquet(path).select(
        "entity",
        value([spec.id_column for spec in SPECS]).alias("id"),
        F.col("id").alias("first_raw_id"),
        value(["event_timestamp"] * len(SPECS)).alias("event_timestamp"),
        value(["status"] * len(SPECS)).alias("status"),
        value([spec.amount_column for spec in SPECS]).alias("amount"),
        F.struct(*[F.col(entity).dropFields(*not_business).alias(entity) for entity in entities]).alias("business"),
    ).where(F.col("id").isNotNull())
    in_order = Window.partitionBy("entity", "id").orderBy("first_raw_id")
    return (
        events.withColumn("same", F.col("business").eqNullSafe(F.lag("business").over(in_order)))
        .where(~F.col("same"))
        .withColumn("version", F.row_number().over(in_order))
        .withColumn("next_raw_id", F.lead("first_raw_id").over(in_order))
        .select("entity", "id", "version", "first_raw_id", "next_raw_id", "event_timestamp", "status", "amount")
    )


def _carriers(rows: DataFrame, *columns: Column) -> DataFrame:
    """``topic``, ``id`` and ``columns`` of rows (topic, text) that carry a source row's id: in the envelope, or else in its data."""
    steps = rows.withColumn("_v", J.parse("text")).withColumn("_v", J.decode_parsed(F.col("_v"))).where(J.is_object(F.col("_v")))
    own = J.get(F.col("_v"), "$.event_id")
    inside = F.coalesce(*[F.when(F.col("topic") == s.topic, J.get(F.col("_v"), f"$.data.{s.id_column}")) for s in SPECS])
    steps = steps.withColumn("_id", F.when(J.present(own) & (F.try_variant_get(own, "$", "string") != ""), own).otherwise(inside))
    return steps.select("topic", J.carried_id(F.col("_id")).alias("id"), *columns)


def source_row_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every source row got: staged, pending, failed, published, waiting for extraction, or lost.

    Messages and raw events are reduced to a row per id before they meet the source rows.
    """
    configure(spark)
    read = lambda name: read_table(spark, tables_dir, name)
    sources, staged = [], []
    for spec in SPECS:
        sources.append(read(spec.source_name).select(
            F.lit(spec.source_table).alias("source_table"), F.lit(spec.topic).alias("topic"), F.col(spec.id_column).alias("id")
        ))
        staged.append(read(spec.stage_name).select(F.lit(spec.topic).alias("topic"), F.col(spec.id_column).alias("id"), F.col("loaded_at").alias("staged_at")))
    messages = _carriers(spread(read("topic_messages").select("topic", F.col("value").cast("string").alias("text"), "timestamp")), F.col("timestamp"))
    sent = messages.groupBy("topic", "id").agg(F.min("timestamp").alias("published_at"))
    raw = _carriers(
        spread(read("raw_events").select(F.col("kafka_topic").alias("topic"), F.col("payload").alias("text"), F.col("id").alias("raw_id"), "processing_status", "error_message")),
        F.col("raw_id"), F.col("processing_status"), F.col("error_message"),
    )
    status = F.col("processing_status")
    landed = raw.groupBy("topic", "id").agg(
        F.lit(True).alias("landed"), F.bool_or(status == "NEW").alias("pending"),
        F.max(F.when(status == "ERROR", F.struct("raw_id", "error_message"))).alias("failed"),
    )
    # One row per source.
    cursors = read_watermarks(spark, tables_dir).where("source_schema = 'core'").groupBy("source_table").agg(F.max("last_processed_id").alias("cursor"))
    found = (
        reduce(DataFrame.unionByName, sources).join(F.broadcast(cursors), "source_table", "left")
        .join(reduce(DataFrame.unionByName, staged), ["topic", "id"], "left").join(sent, ["topic", "id"], "left").join(landed, ["topic", "id"], "left")
    )
    progress = (
        F.when(F.col("staged_at").isNotNull(), "staged").when(F.col("pending"), "pending").when(F.col("failed").isNotNull(), "failed")
        .when(F.col("published_at").isNotNull() | F.col("landed"), "published")
        .when(F.col("cursor").isNull() | (F.col("id") > F.col("cursor")), "waiting").otherwise("lost")
    )
    return found.withColumn("progress", progress).select(
        "source_table", "id", "progress", "published_at", "staged_at",
        F.when(F.col("progress") == "failed", F.col("failed.error_message")).alias("error_message"),
    )
