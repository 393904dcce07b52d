"""Groups of near copies against a comparison of all pairs; every text is made up for the test."""

import random
import re

import pytest

from ledgerline.llm.near_duplicates import near_duplicate_groups


def expected(rows, width=5, percent=80):
    """Per row: size of the shingle set and smallest id reachable by links, from all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        last = max(1, len(words) - width + 1)
        sets.append({tuple(words[i : i + width]) for i in range(last)} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(one & sets[j])
            if one and 100 * shared >= percent * len(one | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        known = [x for x in (least.get(g), doc_id) if x is not None]
        least[g] = min(known) if known else None
    return sorted((str(d), len(s), str(least[g])) for (d, _), s, g in zip(rows, sets, group))


def made_up_corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    notice = [rng.choice(vocabulary) for _ in range(30)]  # a passage that many documents share
    texts = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 6, 20, 80, 200]))]
        if rng.random() < 0.6:
            base += notice
        for _ in range(rng.choice([1, 2, 5, 15])):
            copy = list(base)
            for _ in range(rng.randrange(0, max(1, len(copy) // 25) + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_comparison_of_all_pairs(spark, seed):
    rows = made_up_corpus(seed)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected(rows)


def test_odd_rows(spark):
    long_text = " ".join(f"t{i}" for i in range(30_000))
    rows = [
        (1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE\ttwo "), (5, "ONE\ttwo "), (6, "two one"),
        (7, long_text), (8, long_text + " end"), (None, "one two"), (None, "x" * 2_000_000), (9, "É a b c d"), (10, "é a b c d"),
    ]
    df = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, set_id string, n int")
    got = near_duplicate_groups(df).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected(rows)


def test_empty_table(spark):
    df = near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string"))
    assert df.columns == ["doc_id", "n_shingles", "component_id"]
    assert df.count() == 0
