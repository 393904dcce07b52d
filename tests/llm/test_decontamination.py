"""Benchmark items in documents: short items, phrases that everything shares, texts that repeat one word. All texts are made up."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import decontamination
from ledgerline.llm.shingles import word_hashes

PHRASE = "as everyone here has always known"


def test_short_items_match_as_a_whole(spark):
    docs = spark.createDataFrame([(1, "It said: Mind the gap!"), (2, "mind the big gap"), (3, "gap"), (4, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "mind the gap"), (2, "the gap mind the"), (3, "?!"), (4, "gap.")], "item_id long, text string")
    found = decontamination.leaked_items(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.item_words, r.covered_words) for r in found) == [(1, 1, 3, 3), (1, 4, 1, 1), (2, 4, 1, 1), (3, 4, 1, 1)]


def _made_up(rng):
    """Items and documents that all hold one phrase; some documents also hold a part of an item, in one or two pieces."""
    word = lambda n: [f"w{k}" for k in rng.integers(0, 5000, n)]
    items = [" ".join([*word(20), PHRASE, *word(int(rng.integers(5, 40)))]) for _ in range(30)]
    docs = []
    for n in range(200):
        text = [*word(15), PHRASE, *word(15)]
        if n % 3 == 0:
            part = items[n % 30].split()
            cut = int(rng.integers(5, len(part)))
            text += [*part[cut:][: int(rng.integers(0, 40))], *word(3), *part[:cut][: int(rng.integers(5, 40))]]
        docs.append(" ".join(text))
    return items, docs


def test_common_phrase_makes_no_pairs_and_loses_none(spark, monkeypatch):
    items, docs = _made_up(np.random.default_rng(3))
    hashed_items, hashed_docs = (word_hashes([t.encode() for t in texts], punctuation=False) for texts in (items, docs))
    plain = set()
    for i, item in enumerate(hashed_items):
        for d, doc in enumerate(hashed_docs):
            covered = sum(t[0] for t in decontamination.tiles(item, doc, 5))
            if 2 * covered >= len(item):
                plain.add((d, i, covered))
    original, matches = decontamination._rare_seeds, []

    def counted(seeds, hits, *options):
        rare = original(seeds, hits, *options)
        matches.append(hits.select(F.explode("seeds").alias("seed")).join(rare, "seed").count())
        return rare

    monkeypatch.setattr(decontamination, "_rare_seeds", counted)
    found = decontamination.leaked_items(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.covered_words) for r in found.collect()} == plain and len(plain) > 20
    assert matches[0] < len(items) * len(docs) / 3  # the phrase alone would give two for each pair


def test_repeated_words_take_bounded_memory():
    one, two = np.full(100, 7, np.uint64), np.full(200_000, 7, np.uint64)
    tracemalloc.start()
    tiles = decontamination.tiles(one, two, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(t[0] for t in tiles) == 100 and peak < 250 << 20
