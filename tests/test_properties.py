"""Properties: typing inverts encoding, replays change nothing, ordered batch splits do not matter,
cursors never move back, and every event is either processed or an error. Rows are generated."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import extract, landing, staging
from ledgerline.specs import TRANSACTIONS

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
NOW = dt.datetime(2026, 4, 1)

amounts = st.decimals(min_value=decimal.Decimal("-9999999999999999.99"), max_value=decimal.Decimal("9999999999999999.99"),
                      places=2, allow_nan=False, allow_infinity=False)
instants = st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2200, 1, 1))
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=3)
tx_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=2**62),
        st.integers(min_value=-(2**62), max_value=2**62),
        st.sampled_from(["DEPOSIT", "FEE", "", "x" * 30, "Überweisung"]),
        amounts,
        text,
        st.sampled_from(["PENDING", "COMPLETED", "", "weird status"]),
        st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31)),
        instants,
    ),
    min_size=1,
    max_size=15,
    unique_by=lambda r: r[0],
)
TX_DDL = ("transaction_id bigint, account_id bigint, transaction_type string, amount decimal(18,2), currency string, "
          "status string, booking_date date, created_at timestamp")


def as_raw(spark, rows):
    src = spark.createDataFrame(rows, TX_DDL).withColumn("updated_at", F.col("created_at"))
    messages = extract.envelopes(src, TRANSACTIONS).select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        F.lit(0).alias("partition"),
        F.col("event_id").alias("offset"),
    )
    return landing.to_raw(messages, NOW).withColumn("id", F.col("kafka_offset"))


@SETTINGS
@given(rows=tx_rows)
def test_typing_inverts_encoding(spark, rows):
    out = staging.outcomes(as_raw(spark, rows), NOW).collect()
    by_id = {r[0]: r for r in rows}
    assert len(out) == len(rows)
    for o in out:
        source = by_id[o["id"]]
        # Text longer than its column is an error; everything else must come back unchanged.
        too_long = any(len(v.rstrip(" ")) > w for v, w in [(source[2], 30), (source[4], 3), (source[5], 20)])
        if too_long:
            assert o["error_message"].startswith("Invalid transaction field: ")
            continue
        assert o["error_message"] is None, o["error_message"]
        t = o["transactions"]
        assert (t["transaction_id"], t["account_id"], t["amount"], t["booking_date"]) == (
            source[0], source[1], source[3], source[6])
        assert t["event_timestamp"] == source[7]


events = st.lists(
    st.tuples(st.integers(min_value=1, max_value=6), st.sampled_from(["1.00", "2.00", "bad", "-3.10"])),
    min_size=1,
    max_size=20,
)


def outcome_log(spark, evs, first_raw_id):
    rows = []
    for i, (tid, amount) in enumerate(evs):
        payload = (
            '{"event_id": %d, "event_type": "TRANSACTION_CREATED", "event_timestamp": "2026-03-01T00:00:00Z", '
            '"data": {"transaction_id": %d, "account_id": 1, "transaction_type": "FEE", "amount": "%s", '
            '"currency": "EUR", "status": "COMPLETED", "booking_date": "2026-03-01"}}' % (tid, tid, amount)
        )
        rid = first_raw_id + i
        rows.append((rid, str(tid), "TRANSACTION_CREATED", payload, "core.transactions", 0, rid, "NEW", NOW, None, None))
    raw = spark.createDataFrame(
        rows,
        "id bigint, event_id string, event_type string, payload string, kafka_topic string, partition_id int, "
        "kafka_offset bigint, processing_status string, received_at timestamp, processed_at timestamp, "
        "error_message string",
    )
    # Materialised once, as the staging jobs do by writing their outcome log.
    return staging.outcomes(raw, NOW).cache()


def stage_rows(df):
    return sorted(tuple(r) for r in df.drop("loaded_at").collect())


@SETTINGS
@given(first=events, second=events)
def test_ordered_batches_replays_and_summaries(spark, first, second):
    empty = spark.createDataFrame([], TRANSACTIONS.stage_ddl)
    a = outcome_log(spark, first, 1)
    b = outcome_log(spark, second, 1000)
    together = staging.apply(empty, a.unionByName(b), TRANSACTIONS)
    one_by_one = staging.apply(staging.apply(empty, a, TRANSACTIONS), b, TRANSACTIONS)
    assert stage_rows(together) == stage_rows(one_by_one)
    replayed = staging.apply(together, a.unionByName(b), TRANSACTIONS)
    assert stage_rows(replayed) == stage_rows(together)
    s = staging.summary(a.unionByName(b)).collect()[0]
    assert s["processed"] + s["errors"] == s["total"] == len(first) + len(second)


@SETTINGS
@given(old=st.integers(min_value=0, max_value=10**12), new=st.one_of(st.none(), st.integers(min_value=0, max_value=10**12)))
def test_cursor_never_moves_back(spark, old, new):
    wm = spark.createDataFrame(
        [("core", "transactions", "transaction_id", old, dt.datetime(2026, 1, 1))],
        "source_schema string, source_table string, id_column string, last_processed_id bigint, updated_at timestamp",
    )
    moved = {} if new is None else {("core", "transactions"): new}
    after = extract.advance(wm, moved, NOW).collect()[0]["last_processed_id"]
    assert after == max(old, new if new is not None else old)
