"""Extraction: envelopes, cursors and run summaries."""

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import extract
from ledgerline.plans.state import PipelineState
from ledgerline.sources.tables import read_table, read_watermarks
from ledgerline.sources.topics import FileTopicLog, PublishError
from ledgerline.specs import CREDIT, PAYMENTS, SPECS, TRANSACTIONS
from tests.helpers import tables_dir

NOW = dt.datetime(2026, 4, 1)

CREDIT_SCHEMA = (
    "credit_id bigint, customer_id bigint, credit_type string, requested_amount decimal(18,2), "
    "approved_amount decimal(18,2), currency string, interest_rate decimal(5,2), term_months int, status string, "
    "created_at timestamp, updated_at timestamp"
)


def test_envelope_keeps_scale_nulls_and_instants(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0, 0)
    t1 = dt.datetime(2024, 1, 1, 10, 0, 0, 120000)
    rows = [
        (1, 500001, "CAR", decimal.Decimal("12.50"), None, "€", None, None, "CLOSED", t0, t1),
        (2, 500002, "PERSONAL", decimal.Decimal("99999999999.00"), decimal.Decimal("0.00"), "EUR",
         decimal.Decimal("2.50"), 12, "ACTIVE", t1, t1),
    ]
    df = spark.createDataFrame(rows, CREDIT_SCHEMA)
    out = {r["event_id"]: r for r in extract.envelopes(df, CREDIT).collect()}
    v1, v2 = json.loads(out[1]["value"]), json.loads(out[2]["value"])
    assert out[1]["topic"] == "core.credit" and out[1]["key"] == "500001"
    assert (out[1]["event_type"], out[2]["event_type"]) == ("CREDIT_REQUESTED", "CREDIT_APPROVED")
    assert v1["event_id"] == 1 and v1["source_system"] == "CORE_BANKING" and v1["source_table"] == "credit"
    assert v1["event_timestamp"] == "2024-01-01T10:00:00+00:00"
    assert v2["event_timestamp"] == "2024-01-01T10:00:00.120000+00:00"
    assert v1["data"]["requested_amount"] == "12.50" and v1["data"]["approved_amount"] is None
    assert v1["data"]["interest_rate"] is None and v1["data"]["term_months"] is None
    assert v1["data"]["currency"] == "€" and "€" in out[1]["value"]
    assert v2["data"]["requested_amount"] == "99999999999.00" and v2["data"]["approved_amount"] == "0.00"
    assert v2["data"]["term_months"] == 12 and v2["data"]["interest_rate"] == "2.50"


@pytest.mark.parametrize("spec", SPECS, ids=lambda s: s.entity)
def test_envelopes_decode_back_to_the_source_rows(spark, spec):
    src = read_table(spark, tables_dir("sf0.001"), spec.source_name)
    messages = extract.envelopes(src, spec).collect()
    by_id = {r[spec.id_column]: r for r in src.collect()}
    assert len(messages) == len(by_id)
    for m in messages:
        data = json.loads(m["value"])["data"]
        row = by_id[m["event_id"]]
        assert m["key"] == str(row[spec.key_column])
        for f in spec.fields:
            want = row[f.name]
            got = data[f.name]
            if want is None:
                assert got is None
            elif f.kind == "money":
                assert got == f"{want:.2f}"
            elif f.kind == "date":
                assert got == want.isoformat()
            else:
                assert got == want
        created = dt.datetime.fromisoformat(data["created_at"]).astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert created == row["created_at"]


def test_statuses_fall_through_to_the_default_event_type(spark):
    df = spark.createDataFrame([("COMPLETED",), ("FAILED",), ("CANCELLED",), ("completed",)], "status string")
    got = [r[0] for r in df.select(PAYMENTS.event_type(F.col("status"))).collect()]
    assert got == ["PAYMENT_COMPLETED", "PAYMENT_CREATED", "PAYMENT_CREATED", "PAYMENT_CREATED"]


def test_missing_cursor_fails(spark):
    wm = read_watermarks(spark, tables_dir("sf0.001")).where(F.col("source_table") != "payments")
    with pytest.raises(extract.WatermarkNotFound, match="Watermark for core.payments was not found"):
        extract.last_processed_id(wm, PAYMENTS)


def test_strict_filter_and_empty_run(spark):
    src = spark.createDataFrame([(5,), (6,)], "transaction_id bigint")
    assert extract.bounds(src, TRANSACTIONS, 5).published == 1
    empty = extract.bounds(src, TRANSACTIONS, 6)
    assert (empty.published, empty.previous_watermark, empty.new_watermark) == (0, 6, 6)


def test_advance_never_moves_back_and_stamps_only_changes(spark):
    old = dt.datetime(2026, 1, 1)
    wm = spark.createDataFrame(
        [("core", "transactions", "transaction_id", 10, old), ("core", "payments", "payment_id", 50, old),
         ("other", "x", "id", 1, old)],
        "source_schema string, source_table string, id_column string, last_processed_id bigint, updated_at timestamp",
    )
    now = dt.datetime(2026, 2, 1)
    out = {r["source_table"]: r for r in extract.advance(wm, {("core", "transactions"): 20, ("core", "payments"): 40}, now).collect()}
    assert (out["transactions"]["last_processed_id"], out["transactions"]["updated_at"]) == (20, now)
    assert (out["payments"]["last_processed_id"], out["payments"]["updated_at"]) == (50, old)
    assert out["x"]["last_processed_id"] == 1


class FailingLog:
    def publish(self, messages, now, topic):
        raise PublishError("made-up broker outage")


def test_repeated_publishes_write_each_message_once(spark):
    state = PipelineState.fresh(spark, tables_dir("sf0.001"), "test-publish-twice")
    log = FileTopicLog(spark, f"{state.root}/log", partitions=4)
    ddl = "topic string, key string, event_id bigint, value string"
    first = spark.createDataFrame([("t", "k1", 1, "{}"), ("t", "k2", 2, "{}"), ("t", "k1", 3, "{}")], ddl)
    second = spark.createDataFrame([("t", "k1", 10, "{}"), ("t", "k3", 11, "{}")], ddl)
    third = spark.createDataFrame([("t", "k2", 20, "{}")], ddl)  # only known keys
    log.publish(first, NOW, topic="t")
    log.publish(second, NOW, topic="t")
    log.publish(third, NOW, topic="t")
    rows = log.read().collect()
    assert len(rows) == 6
    part = {}
    for r in rows:
        part.setdefault(r["key"], set()).add(r["partition"])
    assert all(len(p) == 1 for p in part.values())
    offsets = [(r["partition"], r["offset"]) for r in rows]
    assert len(set(offsets)) == len(offsets)
    k1 = [r["offset"] for r in rows if r["key"] == b"k1"]
    assert len(k1) == 3
