"""Landing: once per position, header lifting and raw ids. Messages are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerline.operators import landing
from ledgerline.plans.landing import landed_rows, run_landing
from ledgerline.plans.state import PipelineState
from ledgerline.sources.tables import RAW_SCHEMA, TOPIC_SCHEMA, read_table
from tests.helpers import tables_dir

T = dt.datetime(2026, 3, 1)


def msg(topic, partition, offset, value):
    return (b"1001", value.encode() if isinstance(value, str) else value, topic, partition, offset, T, 0)


def raw_row(i, topic, partition, offset):
    return (i, "1", "TRANSACTION_CREATED", "{}", topic, partition, offset, "PROCESSED", T, T, None)


def test_land_once_per_position_with_lifted_header(spark):
    env = {"event_id": 12, "event_type": "PAYMENT_CREATED", "data": {}}
    messages = spark.createDataFrame(
        [
            msg("core.payments", 0, 5, json.dumps(env)),
            msg("core.payments", 0, 5, json.dumps(env)),  # delivered twice
            msg("core.payments", 0, 7, json.dumps(json.dumps({**env, "event_id": "0012"}))),  # encoded twice
            msg("core.payments", 1, 3, "[1, 2]"),
            msg("core.payments", 1, 4, '{"event_id": null, "event_type": "X'),  # cut off
            msg("core.payments", 1, 9, json.dumps({"event_type": " p ", "event_id": 1.5})),
            msg("core.payments", 2, 1, json.dumps(env)),  # already landed
            msg("core.credit", 0, 5, json.dumps(env)),  # same offset, other topic
        ],
        TOPIC_SCHEMA,
    )
    raw = spark.createDataFrame(
        [raw_row(100, "core.payments", 2, 1), raw_row(101, None, None, None)], RAW_SCHEMA
    )
    out = {(r["kafka_topic"], r["partition_id"], r["kafka_offset"]): r for r in landing.land(messages, raw, 101).collect()}
    assert len(out) == 6 and ("core.payments", 2, 1) not in out
    a = out[("core.payments", 0, 5)]
    assert (a["event_id"], a["event_type"], a["processing_status"]) == ("12", "PAYMENT_CREATED", "NEW")
    assert out[("core.payments", 0, 7)]["event_id"] == "0012"
    assert out[("core.payments", 1, 3)]["event_id"] is None and out[("core.payments", 1, 4)]["event_type"] is None
    assert out[("core.payments", 1, 9)]["event_type"] == " p " and out[("core.payments", 1, 9)]["event_id"] == "1.5"
    assert out[("core.payments", 1, 4)]["payload"] == '{"event_id": null, "event_type": "X'
    ids = [r["id"] for r in out.values()]
    assert len(set(ids)) == len(ids) and min(ids) > 101
    assert out[("core.payments", 0, 5)]["id"] < out[("core.payments", 0, 7)]["id"]
    assert out[("core.payments", 1, 3)]["id"] < out[("core.payments", 1, 4)]["id"] < out[("core.payments", 1, 9)]["id"]


def test_landing_job_lands_exactly_the_missing_positions(spark):
    folder = tables_dir("sf0.001")
    state = PipelineState.fresh(spark, folder, "test-landing")
    run_landing(state)
    landed = landed_rows(state)
    log = read_table(spark, folder, "topic_messages").select("topic", "partition", "offset").distinct()
    raw = read_table(spark, folder, "raw_events")
    expected = log.join(
        raw.select(F.col("kafka_topic").alias("topic"), F.col("partition_id").alias("partition"),
                   F.col("kafka_offset").alias("offset")),
        ["topic", "partition", "offset"], "left_anti",
    )
    got = landed.select(F.col("kafka_topic").alias("topic"), F.col("partition_id").alias("partition"),
                        F.col("kafka_offset").alias("offset"))
    assert got.count() == expected.count() == got.distinct().count()
    assert got.exceptAll(expected).count() == 0
    assert landed.agg(F.min("id")).collect()[0][0] > raw.agg(F.max("id")).collect()[0][0]
    # A second run over the same log lands nothing new.
    run_landing(state)
    assert landed_rows(state).count() == landed.count()
