"""Runs as a schedule starts them: several at the same time, or one for each day of messages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.extraction import published_messages, run_extraction
from ledgerline.plans.landing import run_landing
from ledgerline.plans.staging import MERGE_AFTER, merge_due, run_staging
from ledgerline.plans.state import PipelineState
from ledgerline.session import configure, new_run_dir
from ledgerline.sources.tables import RAW_SCHEMA, TOPIC_SCHEMA, WATERMARK_SCHEMA, conform, read_topic_log, table_path
from ledgerline.specs import SPECS, EntitySpec
from ledgerline.streaming.landing import LandingJob
from ledgerline.streaming.staging import StagingJob

BELOW_EVERY_ID = -(1 << 63)


def run_together(state: PipelineState, times: int = 2) -> None:
    """Extraction of each source, landing and staging at the same time, each ``times`` times; then land and stage what is left.

    Runs of one job wait for each other. All others go on side by side.
    """
    jobs: list[Callable[[], object]] = [lambda spec=spec: run_extraction(state, (spec,)) for spec in SPECS]
    jobs += [lambda: run_landing(state), lambda: run_staging(state)]
    with ThreadPoolExecutor(len(jobs) * times) as pool:
        for run in [pool.submit(job) for _ in range(times) for job in jobs]:
            run.result()
    run_landing(state)
    run_staging(state)


def sent_messages(state: PipelineState) -> DataFrame:
    """Every message that extraction published, with its position and what became of it."""
    appended = state.topic_log().appended()
    if appended is None:
        appended = state.spark.createDataFrame([], TOPIC_SCHEMA)
    raw = state.raw_table.current().select(
        F.col("kafka_topic").alias("topic"), F.col("partition_id").alias("partition"), F.col("kafka_offset").alias("offset"),
        "processing_status", "error_message",
    )
    return published_messages(appended, "partition", "offset").join(raw, ["topic", "partition", "offset"], "left").select(
        F.substring_index("topic", ".", -1).alias("source_table"), F.col("event_id").alias("id"), "topic", "key", "event_type",
        "partition", "offset", "processing_status", "error_message",
    )


def overlapping_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two overlapping runs of every job on one state, and what each published message came to."""
    state = PipelineState.fresh(spark, tables_dir, "overlap")
    run_together(state)
    return sent_messages(state)


def empty_state(spark: SparkSession, specs: tuple[EntitySpec, ...] = SPECS, sources_dir: str | None = None) -> PipelineState:
    """A state whose topics, raw and stage tables are empty, with cursors below every id of the sources."""
    configure(spark)
    root = new_run_dir(spark, "empty")
    tables = f"{root}/_initial"
    cursors = [(s.source_schema, s.source_table, s.id_column, BELOW_EVERY_ID, dt.datetime(1970, 1, 1)) for s in specs]
    initial = {"topic_messages": ([], TOPIC_SCHEMA), "raw_events": ([], RAW_SCHEMA), "pipeline_watermark": (cursors, WATERMARK_SCHEMA)}
    for name, (rows, schema) in (initial | {spec.stage_name: ([], spec.stage_ddl) for spec in specs}).items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(tables, name))
    return PipelineState(spark, tables, root, specs=specs, sources_dir=sources_dir)


def rebuild(state: PipelineState, messages: DataFrame) -> DataFrame:
    """Land and stage a topic log day by day (UTC, by message time).

    Each day is a batch of both logs, so a rebuild that was stopped goes on where it was. Returns a row per day with
    messages: day, landed, processed, errors, and the rows of each stage table after it.
    """
    raw = state.raw_table
    land, stage = LandingJob(state.spark, raw.base(), raw.landed.table_path), StagingJob(state.spark, raw.outcomes.table_path)
    land.stream = stage.stream = "days"
    days = sorted(r[0] for r in messages.select(F.to_date("timestamp")).distinct().collect())
    for number, day in enumerate(days):
        if stage.log.is_done(stage.log.last()[1], stage.stream, number):
            continue
        start, end = (F.lit(dt.datetime.combine(day + dt.timedelta(days=n), dt.time())).cast("timestamp_ntz") for n in (0, 1))
        land.process_batch(messages.where((F.col("timestamp") >= start) & (F.col("timestamp") < end)), number)
        stage.process_batch(state.spark.read.schema(RAW_SCHEMA).parquet(raw.landed.folder(raw.landed.last()[1])), number)
        if number % MERGE_AFTER == MERGE_AFTER - 1:
            merge_due(state)
    merge_due(state)
    return _by_day(state, days)


def _by_day(state: PipelineState, days: list[dt.date]) -> DataFrame:
    """What each day of a rebuild came to. Raw ids rise from day to day, so an event's day follows from its id."""
    raw, schema = state.raw_table, ", ".join(["day date", "landed bigint", "processed bigint", "errors bigint", *[f"{s.entity} bigint" for s in SPECS]])
    outcomes = raw.outcomes.read(raw.outcomes.since())
    if outcomes is None:
        return state.spark.createDataFrame([(day, *[0] * (3 + len(SPECS))) for day in days], schema)
    ends = F.array(*[F.lit(entry["last_id"]).cast("bigint") for _, entry in raw.landed.since()])
    placed = outcomes.withColumn("number", F.size(F.filter(ends, lambda end: end < F.col("id"))))
    handled = {r.number: (r.n, r.n - r.errors, r.errors) for r in placed.groupBy("number").agg(
        F.count("*").alias("n"), F.count("error_message").alias("errors")
    ).collect()}
    new_ids = []
    for spec in SPECS:
        first = placed.where(F.col(spec.entity).isNotNull()).groupBy(F.col(spec.entity)[spec.id_column]).agg(F.min("number").alias("number"))
        new_ids.append({r[0]: r[1] for r in first.groupBy("number").count().collect()})
    totals = [list(accumulate(new.get(number, 0) for number in range(len(days)))) for new in new_ids]
    rows = [(day, *handled.get(number, (0, 0, 0)), *counts) for number, (day, *counts) in enumerate(zip(days, *totals))]
    return state.spark.createDataFrame(rows, schema)


def rebuild_from_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and stage tables built anew from the topic log alone."""
    return rebuild(empty_state(spark), conform(read_topic_log(spark, tables_dir), TOPIC_SCHEMA))
