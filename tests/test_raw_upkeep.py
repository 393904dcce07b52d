"""Repair and archive of raw events, and a source of one's own. Events are made up for the tests."""

import json

import pytest

from ledgerline.operators.headers import mended
from ledgerline.plans.archive import archive_settled
from ledgerline.plans.landing import run_landing
from ledgerline.plans.repair import repair_failed
from ledgerline.plans.schedule import empty_state
from ledgerline.plans.staging import claim_batch, run_staging
from ledgerline.plans.state import PipelineState
from ledgerline.sources.tables import RAW_SCHEMA, table_path
from ledgerline.specs import PAYMENTS, SPECS, TRANSACTIONS
from ledgerline.streaming.batches import OvertakenError
from tests.helpers import tables_dir
from tests.test_validate import PAY_DATA, TX_DATA, envelope


def with_raw(spark, rows):
    """A state over empty tables and these raw rows: (id, event_id, event_type, payload, topic, status)."""
    state = empty_state(spark)
    path = f"{state.root}/made-up"
    full = [(i, e, t, p, topic, 0, i, status, None, None, "old error" if status == "ERROR" else None) for i, e, t, p, topic, status in rows]
    spark.createDataFrame(full, RAW_SCHEMA).write.parquet(table_path(path, "raw_events"))
    for spec in SPECS:
        spark.createDataFrame([], spec.stage_ddl).write.parquet(table_path(path, spec.stage_name))
    return PipelineState(spark, path, state.root)


def test_failed_events_are_mended_from_their_data(spark):
    tx, pay = "core.transactions", "core.payments"
    data = lambda base, **new: {**base, **new}
    rows = [
        (1, "7", " transaction_created ", envelope(TX_DATA), tx, "ERROR"),  # overtaken by event 5
        (2, None, None, envelope(data(TX_DATA, transaction_id=8), ts=None), tx, "ERROR"),
        (3, "9", "", envelope(data(PAY_DATA, status="COMPLETED")), pay, "ERROR"),
        (4, "", "PAYMENT_CREATED", envelope(data(PAY_DATA, payment_id="")), pay, "ERROR"),
        (5, "7", "TRANSACTION_CREATED", envelope(data(TX_DATA, amount="99.00")), tx, "PROCESSED"),
        (6, "1", "payment_created", json.dumps({"data": []}), pay, "ERROR"),
        (7, "1", None, "no JSON", "elsewhere", "ERROR"),
        (8, "10", "PAYMENT_CREATED", envelope(data(PAY_DATA, payment_id=10), ts=""), pay, "ERROR"),  # no created_at
        (9, "", "TRANSACTION_CREATED", envelope(data(TX_DATA, transaction_id=8, amount="1.00")), tx, "ERROR"),  # newer than event 2
        (10, "7", "TRANSACTION_CREATED", envelope(TX_DATA), tx, "NEW"),
    ]
    state = with_raw(spark, rows)
    got = {r.id: tuple(r)[1:] for r in repair_failed(state).collect()}
    assert got == {
        1: ("transactions", "event_type", "superseded", None),
        2: ("transactions", "event_id, event_type, event_timestamp", "superseded", None),
        3: ("payments", "event_type", "staged", None),
        4: (None, None, "failed", "event_id is missing"),
        6: ("payments", "event_type", "failed", "payload.data must contain the payment object"),
        7: (None, None, "failed", "event_type is missing"),
        8: ("payments", None, "failed", "event_timestamp is missing"),
        9: ("transactions", "event_id", "staged", None),
    }
    raw = {r.id: r for r in state.raw_table.current().collect()}
    assert [(raw[i].processing_status, raw[i].error_message) for i in (1, 3, 4, 10)] == [
        ("PROCESSED", None), ("PROCESSED", None), ("ERROR", "old error"), ("NEW", None)]
    assert raw[3].event_type == "PAYMENT_COMPLETED" and {i: r.payload for i, r in raw.items()} == {r[0]: r[3] for r in rows}
    assert [(r.transaction_id, str(r.amount)) for r in state.stage(TRANSACTIONS).collect()] == [(8, "1.00")]
    assert [r.payment_id for r in state.stage(PAYMENTS).collect()] == [9]
    assert {r.outcome for r in repair_failed(state).collect()} == {"failed"}  # the rest stays as it is
    claim_batch(state)
    state.raw_table.merge()
    after = {r.id: r.processing_status for r in state.raw_table.current().collect()}
    assert after[10] == "PROCESSED" and after[1] == "PROCESSED" and len(after) == len(rows)


def test_mending_an_empty_table(spark):
    assert mended(spark.createDataFrame([], RAW_SCHEMA)).collect() == []


def test_archive_keeps_every_row_and_later_runs_go_on(spark, monkeypatch):
    state = PipelineState.fresh(spark, tables_dir("sf0.001"), "archive")
    plain = PipelineState.fresh(spark, tables_dir("sf0.001"), "no-archive")
    for each in (state, plain):
        claim_batch(each)
    before = state.raw_table.current()
    before.write.parquet(f"{state.root}/before")
    before = spark.read.parquet(f"{state.root}/before")
    with monkeypatch.context() as patched:  # stopped between the writes and the entry
        patched.setattr("ledgerline.sources.commits.CommitLog.append", lambda *args: False)
        with pytest.raises(OvertakenError):
            state.raw_table.archive()
    assert state.raw_table.archived().isEmpty() and state.raw_table.current().count() == before.count()
    moved = sum(r.processed + r.errors for r in archive_settled(state).collect())
    raw = state.raw_table
    assert 0 < moved == raw.archived().count() == before.count() - raw.kept().count()
    assert raw.current().exceptAll(before).isEmpty() and before.exceptAll(raw.current()).isEmpty()
    entries = raw.merges.last()[0]
    assert sum(r.processed + r.errors for r in archive_settled(state).collect()) == moved and raw.merges.last()[0] == entries
    repaired = repair_failed(state).where("outcome <> 'failed'").count()  # also reaches archived events
    assert repaired == repair_failed(plain).where("outcome <> 'failed'").count() > 0
    for each in (state, plain):
        run_landing(each)
        run_staging(each)
    columns = ["id", "event_id", "event_type", "payload", "kafka_offset", "processing_status", "error_message"]
    one, two = (each.raw_table.current().select(columns) for each in (state, plain))
    assert one.count() == two.count() > before.count() and one.exceptAll(two).isEmpty()
    for spec in SPECS:
        assert state.stage(spec).drop("loaded_at").exceptAll(plain.stage(spec).drop("loaded_at")).isEmpty()
