"""Validation rules and their precedence, one case per rule and per tricky value.

Payloads are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.validate import validate
from ledgerline.sources.tables import read_raw
from tests.helpers import tables_dir

TX_DATA = {
    "transaction_id": 7,
    "account_id": 1001008,
    "transaction_type": "FEE",
    "amount": "12.50",
    "currency": "EUR",
    "status": "COMPLETED",
    "booking_date": "2024-01-01",
    "created_at": "2024-01-01T10:00:00.120000+00:00",
}
PAY_DATA = {
    "payment_id": 9,
    "debtor_account": 1,
    "creditor_account": 2,
    "payment_method": "SEPA",
    "amount": "5.00",
    "currency": "EUR",
    "status": "FAILED",
    "execution_date": "2024-02-01",
}
CREDIT_DATA = {
    "credit_id": 3,
    "customer_id": 500001,
    "credit_type": "CAR",
    "requested_amount": "10000.00",
    "currency": "EUR",
    "status": "APPROVED",
}


def envelope(data, event_type="TRANSACTION_CREATED", ts="2024-01-01T10:00:00.120000+00:00", **extra):
    env = {"event_id": 7, "event_type": event_type, "event_timestamp": ts, "data": data}
    env.update(extra)
    return json.dumps(env)


def run(spark, rows):
    """rows: (event_id, event_type, payload[, topic, partition, offset]) -> {raw id: (entity, error)}"""
    full = []
    for i, r in enumerate(rows, start=1):
        r = tuple(r) + ("core.transactions", 0, i)[len(r) - 3:]
        full.append((i,) + r)
    raw = spark.createDataFrame(
        full,
        "id bigint, event_id string, event_type string, payload string, kafka_topic string, "
        "partition_id int, kafka_offset bigint",
    )
    out = validate(raw).select("id", "entity", "error_message", "transactions", "payments", "credit").collect()
    return {r["id"]: r for r in out}


def test_valid_transaction_is_typed(spark):
    r = run(spark, [("7", "TRANSACTION_CREATED", envelope(TX_DATA))])[1]
    assert r["error_message"] is None and r["entity"] == "transactions"
    t = r["transactions"]
    assert (t["transaction_id"], t["account_id"], str(t["amount"]), t["currency"]) == (7, 1001008, "12.50", "EUR")
    assert str(t["booking_date"]) == "2024-01-01"
    assert t["event_timestamp"].isoformat() == "2024-01-01T10:00:00.120000"


FIRST_ERROR_CASES = [
    (("", "TRANSACTION_CREATED", envelope(TX_DATA)), "event_id is missing"),
    ((None, "ACCOUNT_OPENED", envelope(TX_DATA)), "event_id is missing"),
    (("7", None, envelope(TX_DATA)), "event_type is missing"),
    (("7", "", envelope(TX_DATA)), "event_type is missing"),
    (("7", "payment_created", envelope(PAY_DATA)), "Unsupported event type: payment_created"),
    (("7", " PAYMENT_CREATED ", envelope(PAY_DATA)), "Unsupported event type:  PAYMENT_CREATED "),
    (("7", "TRANSACTION_CREATED", "[1]"), "Payload must be a valid JSON object"),
    (("7", "TRANSACTION_CREATED", '{"event_id": 7, "data": '), "Payload must be a valid JSON object"),
    (("7", "TRANSACTION_CREATED", json.dumps("not json at all")), "Payload must be a valid JSON object"),
    (("7", "TRANSACTION_CREATED", envelope([])), "payload.data must contain the transaction object"),
    (("7", "PAYMENT_CREATED", json.dumps({"event_timestamp": "x"})), "payload.data must contain the payment object"),
    (("7", "TRANSACTION_CREATED", envelope(TX_DATA, ts="")), "event_timestamp is missing"),
    (("7", "TRANSACTION_CREATED", envelope(TX_DATA, ts=0)), "event_timestamp is missing"),
    (("7", "TRANSACTION_CREATED", envelope(TX_DATA, ts=False)), "event_timestamp is missing"),
    (("7", "TRANSACTION_CREATED", envelope(TX_DATA, ts=[])), "event_timestamp is missing"),
    (("7", "TRANSACTION_CREATED", envelope(TX_DATA, ts={})), "event_timestamp is missing"),
    (("7", "TRANSACTION_CREATED", envelope(TX_DATA, ts=None)), "event_timestamp is missing"),
    (("7", "CREDIT_REQUESTED", envelope({})),
     "Missing credit fields: credit_id, customer_id, credit_type, requested_amount, currency, status"),
    (("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "currency": None, "status": None})),
     "Missing transaction fields: currency, status"),
    (("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "amount": "abc"})), "Invalid transaction field: amount"),
    (("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "amount": "12,50"})), "Invalid transaction field: amount"),
    (("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "amount": "NaN"})), "Invalid transaction field: amount"),
    (("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "amount": "10000000000000000"})),
     "Invalid transaction field: amount"),
    (("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "amount": True})), "Invalid transaction field: amount"),
    (("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "transaction_id": "12.7"})),
     "Invalid transaction field: transaction_id"),
    (("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "currency": "EURO"})), "Invalid transaction field: currency"),
    (("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "booking_date": "2026-02-30"})),
     "Invalid transaction field: booking_date"),
    (("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "booking_date": "03/05/2026"})),
     "Invalid transaction field: booking_date"),
    (("7", "TRANSACTION_CREATED", envelope(TX_DATA, ts="2024-01-01 10:00")),
     "Invalid transaction field: event_timestamp"),
    (("7", "TRANSACTION_CREATED", envelope(TX_DATA, ts="2024-01-01T10:00")),
     "Invalid transaction field: event_timestamp"),
    (("7", "TRANSACTION_CREATED", envelope(TX_DATA, ts=5)), "Invalid transaction field: event_timestamp"),
    (("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "amount": "x", "account_id": "y"})),
     "Invalid transaction field: account_id"),
    (("7", "CREDIT_APPROVED", envelope({**CREDIT_DATA, "interest_rate": "1000"})), "Invalid credit field: interest_rate"),
    (("7", "CREDIT_APPROVED", envelope({**CREDIT_DATA, "term_months": "12.7"})), "Invalid credit field: term_months"),
    (("7", "TRANSACTION_CREATED", envelope(TX_DATA), None, None, None), "Invalid transaction field: kafka_topic"),
]


@pytest.fixture(scope="module")
def first_errors(spark):
    """All cases validated in one job."""
    return run(spark, [row for row, _ in FIRST_ERROR_CASES])


@pytest.mark.parametrize("case", range(len(FIRST_ERROR_CASES)))
def test_first_error(first_errors, case):
    assert first_errors[case + 1]["error_message"] == FIRST_ERROR_CASES[case][1]


def test_entity_is_null_only_for_header_errors(spark):
    out = run(spark, [("", "TRANSACTION_CREATED", envelope(TX_DATA)), ("7", "PAYMENT_COMPLETED", "[1]")])
    assert out[1]["entity"] is None and out[2]["entity"] == "payments"


def test_long_unsupported_type_is_cut_to_2000_characters(spark):
    # A made-up event type of 3,000 characters.
    r = run(spark, [("7", "X" * 3000, envelope(TX_DATA))])[1]
    assert len(r["error_message"]) == 2000 and r["error_message"].startswith("Unsupported event type: XXX")


def test_lenient_values_that_load(spark):
    rows = [
        ("0", "TRANSACTION_CREATED", envelope({**TX_DATA, "amount": "0", "status": "", "transaction_id": "12"})),
        ("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "amount": "-5", "status": "WEIRD", "transaction_id": 12.7})),
        ("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "amount": "12.345", "transaction_id": " 12 "})),
        ("7", "TRANSACTION_CREATED", json.dumps(envelope({**TX_DATA, "memo": "extra"}))),
        ("7", "PAYMENT_CREATED", envelope(PAY_DATA), "core.credit", 1, 5),
        ("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "currency": "eur "})),
        ("7", "TRANSACTION_CREATED", envelope({**TX_DATA, "transaction_id": True})),
        ("7", "TRANSACTION_CREATED", envelope(TX_DATA, ts="2024-01-01T11:00:00+0100")),
    ]
    out = run(spark, rows)
    assert all(r["error_message"] is None for r in out.values()), {k: r["error_message"] for k, r in out.items()}
    assert out[1]["transactions"]["transaction_id"] == 12 and str(out[1]["transactions"]["amount"]) == "0.00"
    assert out[2]["transactions"]["transaction_id"] == 12 and str(out[2]["transactions"]["amount"]) == "-5.00"
    assert str(out[3]["transactions"]["amount"]) == "12.35" and out[3]["transactions"]["transaction_id"] == 12
    assert out[5]["entity"] == "payments" and out[5]["payments"]["kafka_topic"] == "core.credit"
    assert out[6]["transactions"]["currency"] == "eur"
    assert out[7]["transactions"]["transaction_id"] == 1
    assert out[8]["transactions"]["event_timestamp"].isoformat() == "2024-01-01T10:00:00"


def test_credit_optionals(spark):
    rows = [
        ("3", "CREDIT_APPROVED", envelope({**CREDIT_DATA, "approved_amount": "9000.005", "interest_rate": 4.255,
                                            "term_months": 12.5})),
        ("3", "CREDIT_REQUESTED", envelope({**CREDIT_DATA, "approved_amount": None})),
    ]
    out = run(spark, rows)
    c1, c2 = out[1]["credit"], out[2]["credit"]
    assert (str(c1["approved_amount"]), str(c1["interest_rate"]), c1["term_months"]) == ("9000.01", "4.26", 13)
    assert (c2["approved_amount"], c2["interest_rate"], c2["term_months"]) == (None, None, None)


def test_matches_recorded_outcomes_of_processed_rows(spark):
    """Rows the pipeline already handled carry their outcome; validation must reproduce every one."""
    raw = read_raw(spark, tables_dir("sf0.01"))
    done = raw.where(F.col("processing_status").isin("PROCESSED", "ERROR"))
    checked = validate(done).select("id", F.col("error_message").alias("got"))
    joined = done.select("id", F.col("error_message").alias("want")).join(checked, "id")
    bad = joined.where(~F.col("want").eqNullSafe(F.col("got")))
    assert joined.count() == done.count()
    assert bad.count() == 0, bad.limit(5).collect()


def test_times_without_seconds_and_trailing_spaces(spark):
    times = ["2024-01-01T10:00Z", "2024-01-01T12:00+02:00", "2024-01-01T10:00:00.5Z", "2024-01-01T25:00Z", "2024-01-01T10:00"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t string").orderBy("i")
    got = [r[0] and r[0].isoformat() for r in rows.select(J.instant_from_text(F.col("t"))).collect()]
    assert got == ["2024-01-01T10:00:00", "2024-01-01T10:00:00", "2024-01-01T10:00:00.500000", None, None]
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(['"EU "', '"EUR   "', '"EURO"', "12"])], "i int, t string").orderBy("i")
    assert [r[0] for r in texts.select(J.as_bounded_text(J.parse("t"), 3)).collect()] == ["EU", "EUR", None, "12"]
