"""Overlapping runs, stopped claims, and how much of each table a run reads and writes. Messages are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators import extract, landing
from ledgerline.plans.landing import run_landing
from ledgerline.plans.schedule import empty_state, rebuild, run_together, sent_messages
from ledgerline.plans.staging import claim_batch, run_staging
from ledgerline.plans.state import PipelineState
from ledgerline.sources.tables import TOPIC_SCHEMA, read_table
from ledgerline.specs import SPECS, TRANSACTIONS
from ledgerline.streaming.landing import LandingJob
from ledgerline.streaming.staging import StagingJob
from tests.helpers import tables_dir

NOW = dt.datetime(2026, 4, 1)


def fresh(spark, label, scale="sf0.001"):
    return PipelineState.fresh(spark, tables_dir(scale), label)


def staged(state):
    return {s.entity: sorted(map(str, state.stage(s).drop("loaded_at", "partition_id", "kafka_offset").collect())) for s in SPECS}


def test_overlapping_runs_lose_and_repeat_nothing(spark):
    state = fresh(spark, "together")
    before = state.watermarks()
    run_together(state)
    sent = sent_messages(state).collect()
    expected = set()
    for spec in SPECS:
        cursor = extract.last_processed_id(before, spec)
        ids = [r[0] for r in state.source(spec).where(F.col(spec.id_column) > cursor).select(spec.id_column).collect()]
        expected |= {(spec.source_table, i) for i in ids}
        assert extract.last_processed_id(state.watermarks(), spec) == max([cursor, *ids])
    assert {(r.source_table, r.id) for r in sent} == expected and len(sent) == len(expected) > 0
    assert {r.processing_status for r in sent} == {"PROCESSED"}
    positions = state.topic_log().read().select("topic", "partition", "offset").distinct()
    raw = state.raw_table.current()
    landed = raw.where("kafka_offset is not null").select("kafka_topic", "partition_id", "kafka_offset")
    assert landed.count() == landed.distinct().count() and positions.exceptAll(landed).count() == 0
    assert raw.where("processing_status = 'NEW'").count() == 0


@pytest.mark.parametrize("point", ["write", "append", "_complete"])
def test_stopped_claim_loses_no_event(spark, monkeypatch, point):
    state, log = fresh(spark, "stopped"), "ledgerline.streaming.staging.OutcomeLog"
    waiting = state.raw_table.waiting().where("processing_status = 'NEW'").count()

    def stop(*args):
        raise OSError("stopped (made up)")

    with monkeypatch.context() as patched:
        patched.setattr(f"{log}.{point}", stop)
        with pytest.raises(OSError):
            claim_batch(state, size=20)
    run_staging(state)
    handled = state.raw_table.outcomes.read(state.raw_table.outcomes.since())
    assert handled.count() == waiting == handled.select("id").distinct().count()
    assert state.raw_table.current().where("processing_status = 'NEW'").count() == 0
    once = fresh(spark, "not-stopped")
    run_staging(once)
    assert staged(state) == staged(once)


def test_claim_writes_only_the_ranges_it_touches(spark):
    state = fresh(spark, "ranges", "sf0.01")
    state.rows_per_range = 50
    table = state.stage_table(TRANSACTIONS)
    stored = table.read().orderBy("transaction_id").collect()
    first = stored[0].asDict()
    change = spark.createDataFrame([(10**9, {**first, "status": "FAILED"}), (10**9 + 1, {**first, "status": "CANCELLED"})],
                                   _outcome_ddl())
    written = table.apply(change.withColumn("processed_at", F.lit(NOW).cast("timestamp")), 1)
    after = table.read().orderBy("transaction_id").collect()
    assert 0 < written < 200 < len(stored) == len(after)
    assert after[0].status == "CANCELLED" and after[1:] == stored[1:]
    assert table.apply(None, 2) == 0 and table.merged() == 2


def _outcome_ddl():
    fields = [part.rsplit(" ", 1) for part in TRANSACTIONS.stage_ddl.split(", ") if "loaded_at" not in part]
    return "id bigint, transactions struct<" + ",".join(f"{name}:{kind}" for name, kind in fields) + ">"


def test_new_offsets_are_not_compared_with_the_raw_table(spark, monkeypatch):
    state = fresh(spark, "new-offsets")
    run_landing(state)
    landed = state.raw_table.landed
    tops = [tuple(r) for r in landed.last()[1]["landed"]]
    rows = [(b"1", b"{}", topic, partition, last + i, NOW, 0) for topic, partition, _, last in tops for i in (1, 2, 2)]
    compared = []
    original = landing.unseen
    monkeypatch.setattr(landing, "unseen", lambda m, raw, ranges: compared.append(raw) or original(m, raw, ranges))
    job = LandingJob(spark, state.raw_table.base(), landed.table_path)
    job.process_batch(spark.createDataFrame(rows, TOPIC_SCHEMA), 0)
    job.process_batch(spark.createDataFrame(rows, TOPIC_SCHEMA), 0)  # replayed
    job.process_batch(spark.createDataFrame(rows[:4], TOPIC_SCHEMA), 1)  # delivered again
    assert [raw is None for raw in compared] == [True, False]
    counts = [spark.read.parquet(landed.folder(entry)).count() for _, entry in landed.since()[-2:]]
    assert counts == [2 * len(tops), 0]
    assert state.raw_table.current().groupBy("id").count().where("count > 1").count() == 0


def test_segments_of_settled_rows_stay_few(spark):
    state = fresh(spark, "segments")
    before = state.raw_table.current().select("id", "payload")
    for _ in range(9):
        claim_batch(state, size=3)
        state.raw_table.merge()
    settled = state.raw_table.merges.last()[1]["settled"]
    assert len(settled) <= 4 and sum(size for _, size in settled) == 27
    assert state.raw_table.current().select("id", "payload").exceptAll(before).count() == 0
    assert state.raw_table.current().where("processed_at is not null").count() >= 27


def test_numbers_land_as_written(spark):
    texts = {
        '{"event_id": 12.50}': "12.50", '{"data": {"event_id": 1.10, "s": "event_id\\": 7.70"}, "event_id": 1e3}': "1e3",
        '{"event_id": -0}': "-0", '{"event_id": 7, "x": 2.0}': "7", '{"a-1": "9.90", "event_id": "12.50"}': "12.50",
        '{"event_id": 12345678901234567890123456789012345678901.0}': "12345678901234567890123456789012345678901.0",
        '{"event_id": true}': "true", '{"event_id": null}': None, '{"memo": "' + "é\\n" * 20_000 + '", "event_id": 0.10}': "0.10",
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("v", J.parse("t"))
    got = {r.t: r.n for r in df.select("t", J.as_written(F.col("t"), F.col("v"), "$.event_id").alias("n")).collect()}
    assert got == texts


def test_rebuilt_tables_follow_from_the_log_alone(spark):
    log = read_table(spark, tables_dir("sf0.001"), "topic_messages").where("timestamp < '2026-03-06'")
    state = empty_state(spark)
    report = rebuild(state, log).collect()
    positions = log.select("topic", "partition", "offset").distinct().count()
    assert sum(r.landed for r in report) == positions == state.raw_table.current().count()
    assert all(r.landed == r.processed + r.errors for r in report) and [r.day for r in report] == sorted({r.day for r in report})
    whole = empty_state(spark)
    LandingJob(spark, whole.raw_table.base(), whole.raw_table.landed.table_path).process_batch(log, 0)
    StagingJob(spark, whole.raw_table.outcomes.table_path).process_batch(whole.raw_table.landed_rows(), 0)
    assert staged(state) == staged(whole) and [report[-1][spec.entity] for spec in SPECS] == [len(rows) for rows in staged(whole).values()]
    assert rebuild(state, log).collect() == report  # every day is done
    assert state.raw_table.current().count() == positions
