"""Search for benchmark items in documents by greedy string tiling.

A tile is a run of words that an item and a document share and that no other
tile uses. Tiles are taken longest first, so a passage is also found when its
sentences were reordered or text was put between them. An item counts as leaked
when its tiles cover enough of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.shared import small_side, stored
from ledgerline.llm.shingles import list_array, shingles, slices, text_bytes, word_hashes

SHORTEST_TILE = 5
COVERAGE = 0.5
_FILTER_BITS = 24  # size of the table that is sent to the executors: 2 MB, whatever the benchmark's size
_FIRST_LENGTH = 20  # run length that a search starts with
_MATCHES = 1 << 20  # matching windows compared at a time, which bounds the memory of texts that repeat themselves
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def leaked_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text", coverage: float = COVERAGE,
                 shortest: int = SHORTEST_TILE) -> DataFrame:
    """Benchmark items that documents contain.

    Returns one row per document and leaked item: both ids, ``text_hash`` (which
    tells documents of one id apart), ``item_words``, ``covered_words`` and
    ``coverage``. Words are compared without case (A-Z) and ASCII punctuation.
    Repeated rows give one result. Items with fewer than ``shortest`` words match only
    as a whole. Null or empty texts match nothing; null ids are kept as they are.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).cast("string").alias("item_text"))
    items = items.distinct().withColumn("item_key", F.xxhash64("item", "item_text"))
    seeds = stored(_item_seeds(items, shortest), "benchmark-seeds")
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("doc_text"))
    short = seeds.where(F.col("item_words") < shortest).select("item_words").distinct().collect()  # one row per length
    hits = stored(_documents_with_seeds(docs, _seed_filter(seeds), [shortest, *sorted(r[0] for r in short)]), "seeded-documents")
    hits = hits.withColumn("text_hash", F.xxhash64("doc_text")).withColumn("doc_key", F.xxhash64("id", "text_hash"))
    pairs = (
        hits.select("doc_key", F.explode("seeds").alias("seed")).distinct()
        .join(_rare_seeds(seeds, hits, coverage, shortest), "seed")
        .groupBy("doc_key", "item_key").agg(F.count("*").alias("shared"), F.first("needed").alias("needed"))
        .filter(F.col("shared") >= F.col("needed"))
        .select("doc_key", "item_key")
    )
    texts = hits.drop("seeds").dropDuplicates(["doc_key"])
    tiled = _tiled(pairs.join(texts, "doc_key").join(items, "item_key"), shortest)
    return tiled.filter(F.col("covered_words") >= F.col("item_words") * coverage).select(
        F.col("id").alias(id_column), F.col("item").alias(item_column), "text_hash", "item_words", "covered_words",
        (F.col("covered_words") / F.col("item_words")).alias("coverage"),
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaks = leaked_items(documents, benchmark, id_column, text_column, **options)
    leaks = stored(leaks.select(F.col(id_column).alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct(), "leaks")
    same = documents[id_column].eqNullSafe(leaks.leak_id) & (F.xxhash64(documents[text_column].cast("string")) == leaks.leak_hash)
    return documents.join(small_side(leaks), same, "left_anti")


def _item_seeds(items: DataFrame, shortest: int) -> DataFrame:
    """A row for each run of ``shortest`` words of each item; a shorter item is one run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = word_hashes(text_bytes(batch.column(1)), punctuation=False)
            runs = [shingles(w, shortest) for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(w) for w in words], pa.int64()), list_array(runs)],
                ["item_key", "item_words", "seeds"],
            )

    found = items.select("item_key", "item_text").mapInArrow(run, "item_key long, item_words long, seeds array<long>")
    return found.select("item_key", "item_words", F.explode("seeds").alias("seed"))


def _rare_seeds(seeds: DataFrame, hits: DataFrame, coverage: float, shortest: int) -> DataFrame:
    """The seeds that pair items with documents, and how many of them a pair must share.

    A tile of t words holds t - shortest + 1 seeds, so at least one for each ``shortest`` covered words. Half as many
    seeds as a leaked item must share are left out, those found in most documents; the rest must then hold the
    other half. So a phrase that many documents and items have in common makes no pairs.
    """
    found = hits.select(F.explode("seeds").alias("seed")).groupBy("seed").agg(F.count("*").alias("found"))
    must_share = F.ceil(F.col("item_words") * F.lit(coverage) / shortest - 1e-9)
    left_out = F.floor(must_share / 2)
    most_found_first = Window.partitionBy("item_key").orderBy(F.desc("found"), "seed")
    ranked = seeds.join(found, "seed").withColumn("place", F.row_number().over(most_found_first))
    return ranked.where(F.col("place") > left_out).select("seed", "item_key", F.greatest(must_share - left_out, F.lit(1)).alias("needed"))


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """Bit table of the seeds' hashes; a set bit means that a run may be a seed."""
    bits = np.zeros(1 << _FILTER_BITS, bool)
    for row in seeds.select(F.pmod("seed", F.lit(1 << _FILTER_BITS)).cast("int").alias("bit")).distinct().toLocalIterator():
        bits[row.bit] = True
    return np.packbits(bits)


def _documents_with_seeds(docs: DataFrame, table: np.ndarray, lengths: list[int]) -> DataFrame:
    """Documents with runs of these lengths that may be seeds, and those runs."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).view(bool)
        for batch in slices(batches):
            found = []
            for words in word_hashes(text_bytes(batch.column(1)), punctuation=False):
                runs = np.concatenate([shingles(words, length) for length in lengths])
                found.append(np.unique(runs[bits[runs & ((1 << _FILTER_BITS) - 1)]]))
            keep = pa.array([len(f) > 0 for f in found], pa.bool_())
            columns = [*batch.columns, list_array(found)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "doc_text", "seeds"]).filter(keep)

    schema = T.StructType([*docs.schema.fields, T.StructField("seeds", T.ArrayType(T.LongType()))])
    return docs.mapInArrow(run, schema)


def _tiled(pairs: DataFrame, shortest: int) -> DataFrame:
    """Size of each item and how many of its words the tiles with the document cover."""
    pairs = pairs.select("id", "text_hash", "item", "doc_text", "item_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            docs = word_hashes(text_bytes(batch.column(3)), punctuation=False)
            items = word_hashes(text_bytes(batch.column(4)), punctuation=False)
            covered = [sum(length for length, _, _ in tiles(i, d, min(shortest, max(len(i), 1)))) for i, d in zip(items, docs)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len(i) for i in items], pa.int64()), pa.array(covered, pa.int64())],
                ["id", "text_hash", "item", "item_words", "covered_words"],
            )

    schema = T.StructType([
        *pairs.schema.fields[:3], T.StructField("item_words", T.LongType()), T.StructField("covered_words", T.LongType()),
    ])
    return pairs.mapInArrow(run, schema)


def tiles(one: np.ndarray, two: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two sequences of word hashes: (length, start in one, start in two) of each tile."""
    free_one, free_two = np.ones(len(one), bool), np.ones(len(two), bool)
    length, found = max(shortest, min(_FIRST_LENGTH, len(one))), []
    while len(one) and len(two):
        runs = _common_runs(one, two, free_one, free_two, length)
        if runs and runs[0][0] >= 2 * length:  # far longer ones exist: take those first
            length = runs[0][0]
            continue
        marked = False
        for size, i, j in runs:
            if free_one[i : i + size].all() and free_two[j : j + size].all():
                free_one[i : i + size] = free_two[j : j + size] = False
                found.append((size, i, j))
                marked = True
        if length == shortest and not marked:
            break
        length = max(shortest, length // 2) if length > shortest else length
    return found


def _common_runs(one: np.ndarray, two: np.ndarray, free_one: np.ndarray, free_two: np.ndarray,
                 length: int) -> list[tuple[int, int, int]]:
    """Maximal common runs of at least ``length`` free words, longest first, found by their rolling hashes."""
    at_one, hash_one = _windows(one, free_one, length)
    at_two, hash_two = _windows(two, free_two, length)
    order = np.argsort(hash_one, kind="stable")
    at_one, hash_one = at_one[order], hash_one[order]
    low, high = np.searchsorted(hash_one, hash_two, "left"), np.searchsorted(hash_one, hash_two, "right")
    count = high - low
    if not count.sum():
        return []
    total = np.cumsum(count)
    cuts = np.unique(np.searchsorted(total, np.arange(_MATCHES, total[-1], _MATCHES)) + 1)
    pieces = []
    for low, count, at_two in zip(np.split(low, cuts), np.split(count, cuts), np.split(at_two, cuts)):
        j = np.repeat(at_two, count)
        i = at_one[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        pieces.append(_joined(i, j, np.ones(len(i), np.int64)))
    i, j, windows = _joined(*map(np.concatenate, zip(*pieces)))
    sizes = windows + length - 1
    return sorted(zip(sizes.tolist(), i.tolist(), j.tolist()), key=lambda r: (-r[0], r[1], r[2]))


def _joined(i: np.ndarray, j: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs from (i, j), so many windows long, with those joined that follow each other on a diagonal."""
    if not len(i):
        return i, j, windows
    order = np.lexsort((i, j - i))
    i, j, windows = i[order], j[order], windows[order]
    first = np.flatnonzero(np.r_[True, (np.diff(i) != windows[:-1]) | (np.diff(j) != windows[:-1])])
    return i[first], j[first], np.add.reduceat(windows, first)


def _windows(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of the windows whose words are all free."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(words) - 1, _BASE, np.uint64)])
    back = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _INVERSE, np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(words * powers)]
    taken = np.r_[0, np.cumsum(~free)]
    starts = np.flatnonzero(taken[length:] == taken[:n])
    return starts, ((sums[length:] - sums[:n]) * back)[starts]
