"""Staging jobs: validate pending raw events, keep the stage tables current, record outcomes."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import staging
from ledgerline.operators.ordering import dense_rank_by
from ledgerline.plans.state import PipelineState
from ledgerline.sources import snapshots
from ledgerline.sources.tables import RAW_SCHEMA, conform, parquet_stream
from ledgerline.specs import CREDIT, PAYMENTS, TRANSACTIONS, EntitySpec
from ledgerline.streaming.staging import StagingJob

# Batch size of one scheduled staging run, as the project schedules it.
CLAIM_SIZE = 100
# Outcome batches after which a staging run merges them into the raw table.
MERGE_AFTER = 20


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def raw_stream(state: PipelineState, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table (initial rows and landed batches) as a stream of Parquet files.

    Both are sources from the first run on, since a stream resumes only with the sources it began with.
    """
    spark, raw = state.spark, state.raw_table
    with_batch = T.StructType([*RAW_SCHEMA.fields, T.StructField("batch_id", T.StringType())])
    landed = parquet_stream(spark, snapshots.make_dir(spark, raw.landed.table_path), with_batch, max_files_per_trigger)
    return parquet_stream(spark, raw.base_path, RAW_SCHEMA, max_files_per_trigger).unionByName(conform(landed, RAW_SCHEMA))


def run_staging(state: PipelineState, stream: DataFrame | None = None, checkpoint: str | None = None,
                job: StagingJob | None = None, write_stages: bool = True) -> DataFrame:
    """Stage everything pending now (``availableNow``), wait, then merge the outcomes into the stage tables.

    The raw table's outcomes are merged when ``MERGE_AFTER`` batches have some. Returns the run
    summary (processed, errors, total) over the outcome batches this run wrote.
    """
    log = state.raw_table.outcomes
    job = job or StagingJob(state.spark, log.table_path, state.specs)
    with state.claim("staging"):
        before = log.last()[0]
        query = job.start(stream if stream is not None else raw_stream(state), checkpoint or f"{state.root}/_checkpoints/staging")
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"staging stream failed: {query.exception()}")
        written = log.read(log.since(before))
        if write_stages:
            merge_due(state)
    if written is None:
        return state.spark.createDataFrame([(0, 0, 0)], "processed bigint, errors bigint, total bigint")
    return staging.summary(written)


def merge_due(state: PipelineState) -> None:
    """Merge new outcomes into the stage tables, and into the raw table when enough batches wait for it."""
    state.write_stages()
    if len(state.raw_table.unmerged()) >= MERGE_AFTER:
        state.raw_table.merge()


def stage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw table after one staging run: outcome, error and run time of every raw row."""
    state = PipelineState.fresh(spark, tables_dir, "staging")
    run_staging(state)
    return state.raw_table.current().select("id", "processing_status", "error_message", "processed_at")


def stage_upsert(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    """Stage all pending events, write the entity's stage table and return it."""
    state = PipelineState.fresh(spark, tables_dir, f"staging-{spec.entity}")
    run_staging(state, write_stages=False)
    state.write_stages((spec,))
    return state.stage(spec)


def stage_transactions_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_upsert(spark, tables_dir, TRANSACTIONS)


def stage_payments_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_upsert(spark, tables_dir, PAYMENTS)


def stage_credit_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_upsert(spark, tables_dir, CREDIT)


def carried_on(last: dict, low: int | None, high: int | None) -> dict:
    """What an entry carries on from the one before it, after a claim of all waiting ids from ``low`` to ``high``."""
    if low is None:
        return {key: last[key] for key in ("streams", "claimed", "below") if key in last}
    known = last.get("claimed") or [low, high]
    return {"streams": last.get("streams", {}), "claimed": [min(low, known[0]), max(high, known[1])], "below": high}


def claim_batch(state: PipelineState, size: int = CLAIM_SIZE) -> DataFrame:
    """One scheduled run: the ``size`` oldest pending events are validated and staged.

    Their outcomes are one batch of the outcome log, which counts from the moment its entry is added. A run that
    stops earlier leaves its events pending. Returns the batch's outcomes.
    """
    log = state.raw_table.outcomes
    with state.claim("staging"):
        number, last = log.last()
        written = log.write(staging.outcomes(state.raw_table.oldest(size), _now(), state.specs), f"claim{number + 1}")
        batch = state.spark.read.parquet(f"{log.table_path}/{written['written']}")
        n, low, high = batch.agg(F.count("*"), F.min("id"), F.max("id")).collect()[0]
        entry = {**carried_on(last, low, high), "rows": n, "ids": [low, high], **written}
        log.add(entry, number)
        merge_due(state)
    return state.spark.read.parquet(log.folder(entry))


def staging_claim_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = PipelineState.fresh(spark, tables_dir, "claim")
    return claim_batch(state).select("id", "entity", "processing_status", "error_message")


def drain(state: PipelineState, size: int = CLAIM_SIZE) -> DataFrame:
    """Claim-and-stage runs of ``size`` events in id order until nothing is pending.

    Pending rows are dealt out by id, validated once and written as one table, sorted by id. Their ids are
    then ranked (distributed, see ``dense_rank_by``). Each run is an entry of the outcome log
    for its range of ids, so it is committed before the next starts, without a job of its own. Returns one row
    per run of this drain: run, first_id, last_id, processed, errors, total.
    """
    raw = state.raw_table
    with state.claim("staging"):
        number, last = raw.outcomes.last()
        # Dealt out before validation: Spark computes what it deals by range twice, and new events lie together in few files.
        waiting = raw.waiting().where("processing_status = 'NEW'").repartitionByRange("id").sortWithinPartitions("id")
        written = raw.outcomes.write(staging.outcomes(waiting, _now(), state.specs), f"drain{number + 1}")
        checked = state.spark.read.parquet(f"{raw.outcomes.table_path}/{written['written']}").select("id", "error_message")
        ranked = dense_rank_by(checked, "id", f"{state.root}/_work/drain{time.time_ns():020d}")
        in_runs = ranked.withColumn("run", (F.floor((F.col("rank") - 1) / size) + 1).cast("int"))
        report = in_runs.groupBy("run").agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count_if(F.col("error_message").isNull()).cast("bigint").alias("processed"),
            F.count_if(F.col("error_message").isNotNull()).cast("bigint").alias("errors"),
            F.count(F.lit(1)).cast("bigint").alias("total"),
        )
        for run in report.orderBy("run").toLocalIterator():  # one entry each
            last = {**carried_on(last, run.first_id, run.last_id), "rows": run.total, "ids": [run.first_id, run.last_id], "shared": True, **written}
            raw.outcomes.add(last, number)
            number += 1
        merge_due(state)
    return report


def drain_pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = PipelineState.fresh(spark, tables_dir, "drain")
    return drain(state)


def merge_outcomes(state: PipelineState) -> DataFrame:
    """Merge the outcome log into the stage tables and the raw table.

    Every table reads the same before and after; later reads have less to apply.
    Returns a row per table: table_name, batches (merged micro-batches that handled
    events), rows_total, rows_rewritten, rows_changed.
    """
    raw = state.raw_table
    with state.claim("staging"):
        rows = []
        entries = {spec.entity: raw.outcomes.since(state.stage_table(spec).merged()) for spec in state.specs}
        batches, written, (changed, rewritten) = raw.unmerged(), state.write_stages(), raw.merge()
    rows.append(("raw_events", batches, raw.current().count(), rewritten, changed))
    for spec in state.specs:
        log = raw.outcomes.read(entries[spec.entity])
        ids = 0 if log is None else staging.changes(log, spec).select(spec.id_column).distinct().count()
        names = [str(number) for number, entry in entries[spec.entity] if entry["rows"]]
        rows.append((spec.stage_name, names, state.stage(spec).count(), written[spec.entity], ids))
    return state.spark.createDataFrame(
        rows, "table_name string, batches array<string>, rows_total bigint, rows_rewritten bigint, rows_changed bigint"
    )


def stage_snapshot_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every pending event, then merge the outcomes into the tables and report what that took."""
    state = PipelineState.fresh(spark, tables_dir, "compaction")
    run_staging(state, write_stages=False)
    return merge_outcomes(state)
