"""Operators on tables with clashing columns, many equal rows, small sources, and texts made to be slow. All texts are made up."""

import time

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing, near_duplicates, secrets, warc

NAMES = ["key", "row", "copy", "digest", "first", "size", "id", "near_key", "component_id", "set_id", "unit", "best", "path", "_key", "_tail", "_copies", "leak_id"]


def test_extra_columns_may_have_any_name(spark):
    rows = [(1, "http://a.example/", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").select("*", *[F.lit(7).alias(n) for n in NAMES])
    found = {r.id: (r.record_type, r.refers_to) for r in warc.read_archives(warc.archive_pages(pages)).collect()}
    assert found == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None)}
    text = "the same few words again and again in two documents"
    docs = spark.createDataFrame([(1, text, "a"), (2, text, "a"), (3, "other", "b"), (3, "other", "b")], "doc_id long, text string, source string")
    docs = docs.select("*", *[F.lit(7).alias(n) for n in NAMES])
    left = near_duplicates.one_of_each_group(docs)
    assert sorted(r.doc_id for r in left.collect()) == [1, 3] and left.columns == docs.columns
    assert secrets.without_secrets(left).columns == docs.columns
    mix = mixing.mixed_documents(left)
    assert near_duplicates.one_of_each_group(mix).columns == mix.columns and set(mix.columns) == set(docs.columns)


def test_keys_need_all_kinds_of_characters_and_a_partner(spark):
    rows = [
        (1, "login: anna abcdefghij1234567890,X"), (2, "login: anna abcdeFGHIJ1234567890"), (3, "abcdeFGHIJ1234567890"),
        (4, "1," * 500_000), (5, "1a" * 500_000),
    ]
    begun = time.monotonic()
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets.secrets_by_document(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [], 2: ["user", "key"], 3: [], 4: [], 5: ["hex"]}
    assert time.monotonic() - begun < 60


def test_small_sources_come_near_their_targets(spark):
    units = spark.range(1000).select(
        "id", F.concat(F.lit("s"), F.lpad((F.col("id") % 20).cast("string"), 2, "0")).alias("source"), (F.pmod(F.xxhash64("id"), F.lit(900)) + 20).alias("size")
    )
    sources = mixing.mixed(units).groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(sources) == 20 and all(r.taken == pytest.approx(r.target, rel=0.05) for r in sources)


def test_equal_rows_are_mixed_in_time(spark):
    units = spark.range(100_000).select(F.lit(1).alias("id"), F.when(F.col("id") < 50_000, "a").otherwise("b").alias("source"), F.lit(10).alias("size"))
    begun = time.monotonic()
    taken = {r.source: r.n for r in mixing.mixed(units).groupBy("source").agg(F.sum("copies").alias("n")).collect()}
    assert taken["a"] == pytest.approx(33_333, rel=0.01) and taken["b"] == pytest.approx(66_667, rel=0.01)
    assert time.monotonic() - begun < 90
