"""Shards of documents: shares, movement when the tree changes, and slots."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.sharding import depth, shard_path, sharded

TREE = {"a": {"r": {"1": 1, "2": 2}, "q": {"1": 3}}, "b": {"r": {"1": 2, "2": 0}}}


def test_shares_follow_the_weights_and_only_changed_subtrees_move_rows(spark):
    keys = spark.range(80_000).select(F.col("id").cast("string").alias("k"))
    region = {**TREE, "c": {"r": {"1": 2}}}
    heavier = {**TREE, "a": {**TREE["a"], "q": {"1": 4}}}
    got = keys.select(*[shard_path(F.col("k"), t).alias(n) for t, n in ((TREE, "old"), (region, "region"), (heavier, "heavier"))]).collect()
    shares = Counter(r.old for r in got)
    assert set(shares) == {"/a/r/1", "/a/r/2", "/a/q/1", "/b/r/1"}
    for path, weight in (("/a/r/1", 1), ("/a/r/2", 2), ("/a/q/1", 3), ("/b/r/1", 2)):
        assert shares[path] == pytest.approx(10_000 * weight, rel=0.05)
    moved = [r for r in got if r.old != r.region]
    assert {r.region for r in moved} == {"/c/r/1"} and len(moved) == pytest.approx(16_000, rel=0.05)
    assert all(r.heavier.startswith("/a") for r in got if r.old != r.heavier)
    assert all(r.heavier == "/a/q/1" for r in got if r.old != r.heavier and r.old.startswith("/a"))


def test_slots_have_no_gaps(spark):
    rows = [(i, "x" * (i % 5)) for i in range(500)] + [(7, "same")] * 300 + [(None, None), (None, "é")]  # made-up texts
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    docs = docs.withColumn("path", F.lit("clash")).withColumn("slot", F.lit(1)).withColumn("id", F.lit(1))
    got = sharded(docs, TREE).collect()
    assert len(got) == len(rows) and all(r.grown_path is None for r in got)
    for path, n in Counter(r.path for r in got).items():
        assert sorted(r.slot for r in got if r.path == path) == list(range(n))
    assert len({r.path for r in got if r.id == 7}) == 1
    assert sorted(r["size"] for r in got if r.id is None) == [0, 2]
    assert sharded(docs.limit(0), TREE).collect() == []


def test_trees_without_weights_or_with_uneven_depth_are_refused():
    for tree in ({}, {"a": {"1": 0}}, {"a": {"1": 1}, "b": 1}):
        with pytest.raises(ValueError):
            depth(tree)
