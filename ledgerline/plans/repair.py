"""Repair of the stage tables, from the sources and from failed events.

Extraction sees each source row once. Rows that were updated afterwards, committed
late or failed validation leave the stage tables incomplete or outdated. Events that failed only for
their header can be mended from their own data.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators import extract, staging
from ledgerline.operators.headers import mended
from ledgerline.operators.monitoring import reconcile
from ledgerline.operators.ordering import dense_rank_by
from ledgerline.plans.extraction import utc_now
from ledgerline.plans.landing import run_landing
from ledgerline.plans.staging import carried_on, run_staging
from ledgerline.plans.state import PipelineState
from ledgerline.specs import SPECS, EntitySpec, entity_of


def _outdated(state: PipelineState, spec: EntitySpec, cursor: int) -> DataFrame:
    """Source rows up to the cursor that the stage table lacks or holds with other values, with the finding."""
    source = state.source(spec).where(F.col(spec.id_column) <= cursor)
    found = reconcile(source, state.stage(spec), spec, cursor).where(F.col("finding").isin("missing_in_stage", "differs"))
    return source.select(*spec.source_columns).join(found.select(spec.id_column, "finding"), spec.id_column)


def resync(state: PipelineState) -> DataFrame:
    """Publish such source rows again with their current values, land and stage them.

    Everything pending is landed and staged first. Cursors stay where they are, and a
    source without one is left alone. Returns a row per message: source_table, id,
    finding, topic, key, event_type.
    """
    run_landing(state)
    run_staging(state)
    work = f"{state.root}/_work/resync{time.time_ns():020d}"
    log, cursors, sent = state.topic_log(), state.watermarks(), []
    for spec in SPECS:
        if cursors.where(extract.source_row(spec)).isEmpty():
            continue
        # Stored, since staging the messages changes what the comparison reads.
        _outdated(state, spec, extract.last_processed_id(cursors, spec)).write.parquet(f"{work}/{spec.entity}")
        rows = state.spark.read.parquet(f"{work}/{spec.entity}")
        messages = extract.envelopes(rows, spec)
        # Scattered ids are ranked, so that their messages take up no more offsets than they need.
        ranked = dense_rank_by(messages, "event_id", f"{work}/{spec.entity}-sorted")
        log.publish(ranked, utc_now(), topic=spec.topic, order="rank")
        findings = rows.select(F.col(spec.id_column).alias("event_id"), "finding")
        sent.append(messages.join(findings, "event_id").select(
            F.lit(spec.source_table).alias("source_table"), F.col("event_id").alias("id"), "finding", "topic", "key", "event_type"
        ))
    run_landing(state)
    run_staging(state)
    if not sent:
        return state.spark.createDataFrame([], "source_table string, id bigint, finding string, topic string, key string, event_type string")
    return reduce(DataFrame.unionByName, sent)


def resync_stage_with_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resync(PipelineState.fresh(spark, tables_dir, "resync"))


def _newest(state: PipelineState, valid: DataFrame) -> DataFrame:
    """The highest raw id of each valid event's ``entity`` and ``own_id``, among these events and all processed ones."""
    lowest = valid.agg(F.min("id")).collect()[0][0]
    processed = state.raw_table.current().where((F.col("processing_status") == "PROCESSED") & (F.col("id") > F.lit(lowest).cast("bigint")))
    data = processed.select("id", entity_of(F.col("event_type"), state.specs).alias("entity"), J.parse("payload").alias("_p"))
    data = data.select("id", "entity", J.get(J.decode_parsed(F.col("_p")), "$.data").alias("_data"))
    own = F.coalesce(*[F.when(F.col("entity") == s.entity, J.as_long(J.get(F.col("_data"), f"$.{s.id_column}"))) for s in state.specs])
    keys = ["entity", "own_id"]
    rivals = data.select("id", "entity", own.alias("own_id")).groupBy(*keys).agg(F.max("id").alias("id"))
    rivals = rivals.join(valid.select(*keys), keys, "left_semi")
    return rivals.unionByName(valid.select("id", *keys)).groupBy(*keys).agg(F.max("id").alias("newest"))


def repair_failed(state: PipelineState) -> DataFrame:
    """Mend the headers of failed raw events and stage those that are valid then.

    An event that a newer one of the same id has overtaken counts as processed, but does not change the stage
    table. Payloads stay as delivered, and pending events are left alone. One log entry commits raw and stage
    changes together. Returns a row per failed event: id, entity, mended, outcome (staged, superseded or failed), error_message.
    """
    raw, work, spark = state.raw_table, f"{state.root}/_work/mend{time.time_ns():020d}", state.spark
    with state.claim("staging"):
        state.write_stages()
        raw.merge()  # so that every failed event is settled
        # Each step is stored, since Spark would parse the payloads again in every filter.
        mended(raw.current().where("processing_status = 'ERROR'"), state.specs).write.parquet(f"{work}/headers")
        headers = spark.read.parquet(f"{work}/headers")
        own = F.coalesce(*[F.col(f"{s.entity}.{s.id_column}") for s in state.specs])
        checked = staging.outcomes(headers, utc_now(), state.specs, time_from_data=True).withColumn("own_id", own)
        checked.join(headers.select("id", "event_id", "event_type", "mended"), "id").write.parquet(f"{work}/checked")
        checked = spark.read.parquet(f"{work}/checked")
        newest = _newest(state, checked.where("error_message is null"))
        outcome = F.when(F.col("error_message").isNotNull(), "failed").when(F.col("newest") > F.col("id"), "superseded").otherwise("staged")
        checked.join(newest, ["entity", "own_id"], "left").withColumn("outcome", outcome).write.parquet(f"{work}/found")
        found = spark.read.parquet(f"{work}/found")
        _commit_repairs(state, found)
        state.write_stages()
    return found.select("id", "entity", "mended", "outcome", "error_message")


def _commit_repairs(state: PipelineState, found: DataFrame) -> None:
    """Add an entry to the outcome log: events to stage as its batch, new headers and statuses as its repairs."""
    log = state.raw_table.outcomes
    number, last = log.last()
    repairs = f"raw_repairs/{number + 1}-{uuid.uuid4().hex}"
    mended_rows = found.where("outcome <> 'failed'").select("id", "event_id", "event_type", "processing_status", "error_message", "processed_at")
    mended_rows.write.parquet(f"{state.root}/{repairs}")
    if state.spark.read.parquet(f"{state.root}/{repairs}").isEmpty():
        return
    staged = found.where("outcome = 'staged'")
    n, low, high = staged.agg(F.count("*"), F.min("id"), F.max("id")).collect()[0]
    columns = ["id", "entity", "error_message", "processing_status", "processed_at", *[s.entity for s in state.specs]]
    written = log.write(staged.select(*columns), f"repair{number + 1}")
    log.add({**carried_on(last, None, None), "rows": n, "ids": [low, high], "repairs": repairs, **written}, number)


def repair_failed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_failed(PipelineState.fresh(spark, tables_dir, "mend"))
