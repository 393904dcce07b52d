"""One saved state over several runs: stops, failed writes and empty runs must not lose or repeat events."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import json as J
from ledgerline.operators import extract
from ledgerline.operators.monitoring import reconcile
from ledgerline.operators.ordering import dense_rank_by
from ledgerline.operators.validate import validate
from ledgerline.plans.audits import stage_version_history
from ledgerline.plans.repair import resync
from ledgerline.plans.reports import extraction_backlog, unpublished_below_watermark
from ledgerline.plans.state import PipelineState
from ledgerline.sources.tables import WATERMARK_SCHEMA, read_table
from ledgerline.sources.topics import FileTopicLog, id_waves
from ledgerline.specs import PAYMENTS, SPECS
from tests.helpers import tables_dir

NOW = dt.datetime(2026, 4, 1)


def fresh(spark, label):
    return PipelineState.fresh(spark, tables_dir("sf0.001"), label)


def staged(state):
    return {s.entity: sorted(map(str, state.stage(s).drop("loaded_at", "partition_id", "kafka_offset").collect())) for s in SPECS}


def made_up_messages(spark, ids, fail=False):
    rows = spark.createDataFrame([("t", str(i % 3), i, f'{{"event_id": {i}}}') for i in ids], "topic string, key string, event_id long, value string")
    if not fail:
        return rows
    return rows.withColumn("value", F.when(F.col("event_id") == max(ids), F.raise_error(F.lit("disk full")).cast("string")).otherwise(F.col("value")))


def test_failed_write_does_not_block_the_log(spark):
    log = FileTopicLog(spark, f"{fresh(spark, 'log').root}/topics")
    with pytest.raises(Exception, match="disk full"):
        log.publish(made_up_messages(spark, range(5), fail=True), NOW, "t")
    log.publish(made_up_messages(spark, range(5)), NOW, "t")
    assert log.read().count() == 5


def test_failed_publish_reuses_no_offset(spark):
    log = FileTopicLog(spark, f"{fresh(spark, 'log').root}/topics", partitions=2)
    log.publish(made_up_messages(spark, range(10, 20)), NOW, "t")
    with pytest.raises(Exception, match="disk full"):
        log.publish(made_up_messages(spark, range(20, 30), fail=True), NOW, "t")
    log.publish(made_up_messages(spark, [5, *range(20, 30)]), NOW, "t")
    positions = log.read().select("topic", "partition", "offset")
    assert positions.count() == 21 == positions.distinct().count()
    keys = log.read().groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert keys.where("n > 1").count() == 0


def test_publishes_at_the_same_time_share_no_position(spark):
    log = FileTopicLog(spark, f"{fresh(spark, 'log').root}/topics", partitions=2)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: log.publish(made_up_messages(spark, range(20)), NOW, "t"), range(4)))
    positions = log.read().select("topic", "partition", "offset")
    assert positions.count() == 80 == positions.distinct().count()


def test_cursors_never_move_back(spark):
    cursors = fresh(spark, "cursors").cursors
    cursors.advance(PAYMENTS, 10**9, NOW)
    cursors.advance(PAYMENTS, 5, NOW + dt.timedelta(days=1))
    saved = {r.source_table: r for r in cursors.table().collect()}["payments"]
    assert (saved.last_processed_id, saved.updated_at) == (10**9, NOW)


def test_changed_cursors_share_one_stamp(spark):
    rows = [("core", t, "id", 1, dt.datetime(2026, 1, d)) for t, d in (("a", 1), ("b", 31), ("c", 30))]
    moved = extract.advance(spark.createDataFrame(rows, WATERMARK_SCHEMA), {("core", "a"): 5, ("core", "b"): 6}, dt.datetime(2026, 1, 2))
    stamps = {r.source_table: r.updated_at for r in moved.collect()}
    assert stamps["a"] == stamps["b"] == dt.datetime(2026, 1, 31) and stamps["c"] == dt.datetime(2026, 1, 30)


def test_reports_without_cursors_are_empty(spark, tmp_path):
    for name in ("topic_messages", "core_transactions", "core_payments", "core_credit"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{tables_dir('sf0.001')}/{name}.parquet")
    spark.createDataFrame([], WATERMARK_SCHEMA).write.parquet(str(tmp_path / "pipeline_watermark.parquet"))
    assert extraction_backlog(spark, str(tmp_path)).collect() == []
    assert unpublished_below_watermark(spark, str(tmp_path)).collect() == []


def test_json_is_one_whole_value_and_numbers_round_once(spark):
    texts = ['{"a": 1}', '{"a": 1} x', '1, 2', '1] 2', '1} 2', ' [1] ', "null", "", '{"a"', '"t"']
    df = spark.createDataFrame([(t,) for t in texts], T.StructType([T.StructField("t", T.StringType())]))
    valid = {r.t for r in df.where(J.parse("t").isNotNull()).collect()}
    assert valid == {'{"a": 1}', " [1] ", "null", '"t"'}
    numbers = spark.createDataFrame([("12.4999999999",), ("12.5",), ("5.0000001",), ("5.0",)], "t string")
    got = numbers.select(J.as_int_rounded(J.parse("t")).alias("i"), J.carried_id(J.parse("t")).alias("c")).collect()
    assert [(r.i, r.c) for r in got] == [(12, None), (13, None), (5, None), (5, 5)]


def test_repaired_stage_agrees_with_the_sources(spark):
    state = fresh(spark, "repair")
    cursors = sorted(map(str, state.watermarks().collect()))
    sent = resync(state)
    assert sent.count() == sent.select("source_table", "id").distinct().count() > 0
    for spec in SPECS:
        cursor = extract.last_processed_id(state.watermarks(), spec)
        left = reconcile(state.source(spec), state.stage(spec), spec, cursor).where(F.col(spec.id_column) <= cursor)
        assert left.where("finding != 'extra_in_stage'").count() == 0
    assert resync(state).count() == 0
    assert sorted(map(str, state.watermarks().collect())) == cursors


def test_waves_are_bounded_where_ids_cluster(spark):
    ids = spark.range(10_000).select(F.when(F.col("id") < 9_000, F.col("id")).otherwise(F.col("id") * 1_000_000).alias("event_id"))
    waves = id_waves(ids, 1_000)
    sizes = [ids.where(F.col("event_id").between(*w)).count() for w in waves]
    assert sum(sizes) == 10_000 and max(sizes) <= 1_000
    assert id_waves(ids.limit(0), 10) == []


def test_ranks_are_dense(spark):
    ids = spark.range(5_000).select((F.col("id") * F.col("id")).alias("n")).repartition(7)
    got = dense_rank_by(ids, "n", f"{fresh(spark, 'ranks').root}/sorted").collect()
    assert {(r.n, r["rank"]) for r in got} == {(i * i, i + 1) for i in range(5_000)}


def test_versions_follow_changes_of_business_values(spark):
    folder = tables_dir("sf0.001")
    got = sorted(tuple(r) for r in stage_version_history(spark, folder).select("entity", "id", "version", "first_raw_id", "next_raw_id").fillna(-1).collect())
    events, by_entity = {}, {spec.entity: spec for spec in SPECS}
    for r in sorted(validate(read_table(spark, folder, "raw_events")).collect(), key=lambda r: r.id):
        if r.error_message is None:
            spec, row = by_entity[r.entity], r[r.entity]
            events.setdefault((spec.entity, row[spec.id_column]), []).append((r.id, [row[f.name] for f in spec.fields]))
    want = []
    for (entity, key), seen in events.items():
        first = [seen[i][0] for i in range(len(seen)) if i == 0 or seen[i][1] != seen[i - 1][1]]
        want += [(entity, key, n + 1, raw_id, after) for n, (raw_id, after) in enumerate(zip(first, [*first[1:], -1]))]
    assert got == sorted(want) and any(version > 1 for _, _, version, _, _ in got)
