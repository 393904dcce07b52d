"""Staging: last arrival wins, errors never hide valid events, and batch splits do not matter.

Payloads are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerline.operators import staging
from ledgerline.operators.ordering import dense_rank_by
from ledgerline.plans.staging import claim_batch, drain, run_staging
from ledgerline.plans.state import PipelineState
from ledgerline.sources.snapshots import file_system
from ledgerline.sources.tables import RAW_SCHEMA, conform, parquet_stream
from ledgerline.specs import CREDIT, SPECS, TRANSACTIONS
from tests.helpers import tables_dir

NOW = dt.datetime(2026, 4, 1)


def tx(tid, amount, ts, **extra):
    data = {"transaction_id": tid, "account_id": 1, "transaction_type": "FEE", "amount": amount, "currency": "EUR",
            "status": "COMPLETED", "booking_date": "2026-03-01", **extra}
    return json.dumps({"event_id": tid, "event_type": "TRANSACTION_CREATED", "event_timestamp": ts, "data": data})


def raw(spark, rows):
    return spark.createDataFrame(
        [(i, "1", et, p, "core.transactions", 0, i, "NEW", NOW, None, None) for i, et, p in rows], RAW_SCHEMA
    )


def test_last_arrival_wins_and_errors_do_not_hide_valid_events(spark):
    rows = [
        (1, "TRANSACTION_CREATED", tx(7, "1.00", "2026-03-02T00:00:00Z")),
        (2, "TRANSACTION_CREATED", tx(7, "2.00", "2026-03-01T00:00:00Z")),  # later arrival, older time: wins
        (3, "TRANSACTION_CREATED", tx(7, "abc", "2026-03-03T00:00:00Z")),  # invalid: ignored
        (4, "TRANSACTION_CREATED", tx(8, "3.00", "2026-03-01T00:00:00Z")),
    ]
    out = staging.outcomes(raw(spark, rows), NOW).cache()  # the jobs write the outcome log first
    stored = spark.createDataFrame(
        [(8, 1, "FEE", 9.0, "EUR", "PENDING", dt.date(2026, 1, 1), NOW, "t", 0, 0, NOW),
         (9, 1, "FEE", 9.0, "EUR", "PENDING", dt.date(2026, 1, 1), NOW, "t", 0, 1, NOW)],
        "transaction_id bigint, account_id bigint, transaction_type string, amount double, currency string, "
        "status string, booking_date date, event_timestamp timestamp, kafka_topic string, partition_id int, "
        "kafka_offset bigint, loaded_at timestamp",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    table = {r["transaction_id"]: r for r in staging.apply(stored, out, TRANSACTIONS).collect()}
    assert str(table[7]["amount"]) == "2.00" and table[7]["kafka_offset"] == 2
    assert str(table[8]["amount"]) == "3.00" and table[8]["status"] == "COMPLETED"
    assert str(table[9]["amount"]) == "9.00" and table[9]["status"] == "PENDING"
    summary = staging.summary(out).collect()[0]
    assert (summary["processed"], summary["errors"], summary["total"]) == (3, 1, 4)


def test_absent_optional_overwrites_stored_value(spark):
    first = {"credit_id": 3, "customer_id": 5, "credit_type": "CAR", "requested_amount": "10.00", "currency": "EUR",
             "status": "APPROVED", "approved_amount": "9.00", "interest_rate": "2.50", "term_months": 12}
    second = {k: v for k, v in first.items() if k not in ("approved_amount", "interest_rate")}

    def env(d):
        return json.dumps({"event_id": 3, "event_type": "CREDIT_APPROVED", "event_timestamp": "2026-03-01T00:00:00Z",
                           "data": d})

    rows = spark.createDataFrame(
        [(1, "3", "CREDIT_APPROVED", env(first), "core.credit", 0, 1, "NEW", NOW, None, None),
         (2, "3", "CREDIT_APPROVED", env(second), "core.credit", 0, 2, "NEW", NOW, None, None)],
        RAW_SCHEMA,
    )
    empty = spark.createDataFrame([], CREDIT.stage_ddl)
    row = staging.apply(empty, staging.outcomes(rows, NOW).cache(), CREDIT).collect()[0]
    assert row["approved_amount"] is None and row["interest_rate"] is None and row["term_months"] == 12


def _stage_without_load_time(state, spec):
    return state.stage(spec).drop("loaded_at")


def test_micro_batch_split_does_not_change_the_result(spark):
    folder = tables_dir("sf0.001")
    whole = PipelineState.fresh(spark, folder, "test-stage-whole")
    run_staging(whole)
    split = PipelineState.fresh(spark, folder, "test-stage-split")
    files = f"{split.root}/_input/raw"
    conform(spark.read.parquet(split.raw_table.base_path), RAW_SCHEMA).repartition(5).write.parquet(files)
    run_staging(split, parquet_stream(spark, files, RAW_SCHEMA, 1))
    assert len([d for d in spark.read.parquet(split.raw_table.outcomes.table_path).select("batch_id").distinct().collect()]) == 5
    for spec in SPECS:
        a, b = _stage_without_load_time(whole, spec), _stage_without_load_time(split, spec)
        assert a.count() == b.count() and a.exceptAll(b).count() == 0
    cols = ["id", "processing_status", "error_message"]
    assert whole.raw_table.current().select(cols).exceptAll(split.raw_table.current().select(cols)).count() == 0
    # Nothing is left pending, and rows that were final before are unchanged.
    assert whole.raw_table.current().where(F.col("processing_status") == "NEW").count() == 0


def test_drain_in_runs_of_100_equals_one_run(spark):
    folder = tables_dir("sf0.001")
    once = PipelineState.fresh(spark, folder, "test-drain-once")
    run_staging(once)
    runs = PipelineState.fresh(spark, folder, "test-drain-runs")
    report = drain(runs).orderBy("run").collect()
    pending = spark.read.parquet(runs.raw_table.base_path).where(F.col("processing_status") == "NEW")
    ids = sorted(r[0] for r in pending.select("id").collect())
    assert [r["total"] for r in report][:-1] == [100] * (len(report) - 1)
    assert sum(r["total"] for r in report) == len(ids)
    assert report[0]["first_id"] == ids[0] and report[-1]["last_id"] == ids[-1]
    for a, b in zip(report, report[1:]):
        assert a["last_id"] < b["first_id"]
    for spec in SPECS:
        x, y = _stage_without_load_time(once, spec), _stage_without_load_time(runs, spec)
        assert x.count() == y.count() and x.exceptAll(y).count() == 0


def test_drain_validates_once_and_commits_runs_without_calls_to_the_file_system_each(spark, monkeypatch):
    ranked, calls = [], []

    def rank(rows, *args):
        ranked.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return dense_rank_by(rows, *args)

    def counted(*args):
        calls.append(args)
        return file_system(*args)

    monkeypatch.setattr("ledgerline.plans.staging.dense_rank_by", rank)
    for module in ("sources.commits", "streaming.batches"):
        monkeypatch.setattr(f"ledgerline.{module}.file_system", counted)
    runs, needed = [], []
    for size in (10, 1):
        calls.clear()
        runs.append(drain(PipelineState.fresh(spark, tables_dir("sf0.001"), "test-drain-calls"), size).count())
        needed.append(len(calls))
    assert "payload" not in "".join(ranked)  # dealing rows out by range computes them twice
    assert runs[1] > runs[0] and needed[1] - needed[0] < runs[1] - runs[0]


def test_claim_takes_the_oldest_pending_events_and_reports_the_run(spark):
    folder = tables_dir("sf0.001")
    state = PipelineState.fresh(spark, folder, "test-claim")
    pending = spark.read.parquet(state.raw_table.base_path).where(F.col("processing_status") == "NEW")
    oldest = sorted(r[0] for r in pending.select("id").collect())[:100]
    claimed = claim_batch(state).collect()
    assert sorted(r["id"] for r in claimed) == oldest
    assert all((r["processing_status"] == "PROCESSED") == (r["error_message"] is None) for r in claimed)
    after = state.raw_table.current().where(F.col("processing_status") == "NEW").count()
    assert after == pending.count() - len(oldest)
    # The stream then stages what is left, and only that: an outcome is final.
    summary = run_staging(state).collect()[0]
    assert summary["processed"] + summary["errors"] == summary["total"] == after
    assert state.raw_table.outcomes.read(state.raw_table.outcomes.since()).groupBy("id").count().where("count > 1").count() == 0
