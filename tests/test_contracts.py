"""Table contracts on hand-built rows, odd ones included. Rows are made up for the tests."""

import datetime as dt

from ledgerline.operators import contracts
from ledgerline.specs import CREDIT, TRANSACTIONS

NOW = dt.datetime(2026, 4, 1, 23, 30)


def test_rules_are_exact_and_null_passes(spark):
    rows = [
        (1, "FEE", 1.0, "PENDING"),
        (2, "fee", 1.0, "PENDING "),
        (3, None, 0.0, None),
        (4, "TRANSFER", -2.0, "DONE"),
    ]
    df = spark.createDataFrame(rows, "transaction_id bigint, transaction_type string, amount double, status string")
    got = sorted(tuple(r) for r in contracts.rule_violations(df, TRANSACTIONS).collect())
    assert got == [(2, "status"), (2, "transaction_type"), (3, "amount"), (4, "amount"), (4, "status")]


def test_credit_optional_rules(spark):
    df = spark.createDataFrame(
        [(1, "CAR", 10.0, None, None, None, "CLOSED"), (2, "CAR", 10.0, -1.0, -0.5, 0, "ACTIVE")],
        "credit_id bigint, credit_type string, requested_amount double, approved_amount double, "
        "interest_rate double, term_months int, status string",
    )
    got = sorted(tuple(r) for r in contracts.rule_violations(df, CREDIT).collect())
    assert got == [(2, "approved_amount"), (2, "interest_rate"), (2, "term_months")]


def test_defaults_fill_only_absent_columns(spark):
    inserts = spark.createDataFrame([(1, None), (2, "COMPLETED")], "transaction_id bigint, status string")
    out = {r["transaction_id"]: r for r in contracts.with_defaults(inserts, TRANSACTIONS, NOW).collect()}
    assert out[1]["status"] is None and out[2]["status"] == "COMPLETED"
    assert out[1]["booking_date"] == dt.date(2026, 4, 1) and out[1]["created_at"] == NOW == out[1]["updated_at"]
    raw = contracts.with_table_defaults(spark.createDataFrame([(1,)], "id bigint"), "raw_events", NOW).collect()[0]
    assert raw["processing_status"] == "NEW" and raw["received_at"] == NOW
    wm = contracts.with_table_defaults(
        spark.createDataFrame([("core", "x")], "source_schema string, source_table string"), "pipeline_watermark", NOW
    ).collect()[0]
    assert wm["last_processed_id"] == 0


def test_widths_ignore_trailing_spaces_and_count_characters(spark):
    raw = spark.createDataFrame(
        [(1, "é" * 100, "T" + " " * 150, "core.x", "NEW"), (2, "x" * 101, None, None, "PROCESSED_AND_MORE_TEXT")],
        "id bigint, event_id string, event_type string, kafka_topic string, processing_status string",
    )
    got = sorted(tuple(r) for r in contracts.width_violations(raw, {}).collect())
    assert got == [("raw_events", 2, "event_id", 101), ("raw_events", 2, "processing_status", 23)]


def test_duplicate_keys_skip_nulls(spark):
    raw = spark.createDataFrame(
        [(1, "t", 0, 5), (1, "t", 0, 5), (2, None, None, None), (3, None, None, None)],
        "id bigint, kafka_topic string, partition_id int, kafka_offset bigint",
    )
    got = sorted(tuple(r) for r in contracts.unique_key_violations(raw, {}).collect())
    assert got == [("raw_events", "id", "1", 2), ("raw_events", "position", "t/0/5", 2)]
