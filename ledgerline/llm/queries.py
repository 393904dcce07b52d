"""The corpus operators over a table folder: functions of (spark, tables_dir) with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import mixing, quality, secrets, sharding, toxicity, warc
from ledgerline.llm.decontamination import leaked_items
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.shared import stored
from ledgerline.llm.token_counts import read_vocabulary, token_counts
from ledgerline.llm.url_rules import ListRule, judged
from ledgerline.sources.tables import read_table


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain an item of the benchmark, with the item and how much of it they hold."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def training_labels(labels: DataFrame) -> DataFrame:
    """Four fifths of the labels, by a checksum of the id; the others serve to measure a model."""
    return labels.filter(~held_out())


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score, and whether its label was held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    model = toxicity.learn(documents, training_labels(read_table(spark, tables_dir, "labels")))
    return toxicity.toxicity_scores(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "kinds"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's size and target, and the words that the mix takes from it."""
    units = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size")
    )
    return mixing.mixed(units).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies",
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of strong secrets by kind, a checksum of them, and all spans found."""
    found = secrets.secrets_by_document(read_table(spark, tables_dir, "documents"))
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.STRONG]
    strong = _of_kind(*secrets.STRONG)
    return found.select(
        "doc_id", *counts, F.sha2(secrets.span_text(strong), 256).alias("base_sha256"), secrets.span_text(F.col("spans")).alias("spans")
    )


def _of_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text statistics, whether these fail fixed limits, and the verdict of the learned rules."""
    documents = read_table(spark, tables_dir, "documents")
    statistics = stored(quality.text_statistics(documents), "text-statistics")
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    rules = quality.learn_rules(statistics.filter(~failed), read_table(spark, tables_dir, "labels"))
    return statistics.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality.verdict(rules).isNull()).alias("kept"), quality.verdict(rules).alias("rule"),
    )


# Hosts and paths with a known verdict.
URL_LIST = [
    ListRule("com", "/", block=False),
    ListRule("example.com", "/en/", block=True),
    ListRule("www.example.com", "/en/", block=False),
    ListRule("net", "/es/", block=True),
    ListRule("net", "/fr/", block=True),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL with the list rule that fits it, and whether to block it."""
    return judged(read_table(spark, tables_dir, "pages"), URL_LIST)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back, and return what each record holds."""
    found = warc.read_archives(warc.archive_pages(read_table(spark, tables_dir, "pages")))
    return found.withColumnRenamed("id", "page_id").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document with its number of word pieces.

    ``vocabulary`` is a tokenizer file with word ends; by default ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(read_table(spark, tables_dir, "documents"), read_vocabulary(path))


# What a document takes up in a shard besides its text.
SHARD_ROW_BYTES = 8


def _places(shards: range, racks_per_region: int = 2, shards_per_rack: int = 4) -> sharding.Tree:
    """Shards with equal weights, dealt to racks and regions in order of their numbers."""
    tree: dict[str, dict[str, dict[str, float]]] = {}
    for shard in shards:
        rack = shard // shards_per_rack
        tree.setdefault(f"region-{rack // racks_per_region}", {}).setdefault(f"rack-{rack}", {})[str(shard)] = 1
    return tree


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, and its shard if one more is added."""
    placed = sharding.sharded(read_table(spark, tables_dir, "documents"), _places(range(shards)), _places(range(shards + 1)))
    number = lambda path: F.substring_index(path, "/", -1).cast("int")
    return placed.select(
        F.col("id").alias("doc_id"), (F.col("size") + SHARD_ROW_BYTES).alias("size"), "text_crc32", F.lit("key").alias("law"),
        number("path").alias("shard"), "slot", number("grown_path").alias("grown_shard"),
    )
