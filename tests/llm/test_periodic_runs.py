"""Word runs against a plain search of every lag."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm.periodic_runs import periodic_runs, text_runs


def plain_runs(words):
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        start = None
        for i in range(lag, len(words) + 1):
            same = i < len(words) and words[i] == words[i - lag]
            if same and start is None:
                start = i - lag
            if not same and start is not None:
                if i - start >= max(6, 4 * lag):
                    found.setdefault((start, i - start), lag)  # the smallest lag counts
                start = None
    return sorted((start, length, lag) for (start, length), lag in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=5), st.integers(1, 7)), max_size=8))
def test_runs_equal_a_plain_search(parts):
    words = [w for part, times in parts for w in part * times]
    assert text_runs(words) == plain_runs(words)


def test_runs_of_a_long_text_are_found_in_time():
    rng = np.random.default_rng(3)
    noise = [b"%d" % i for i in rng.integers(0, 50, 100_000)]
    assert text_runs(noise + [b"x"] * 100_000 + [b"p", b"q", b"r"] * 50_000) == [(100_000, 100_000, 1), (200_000, 150_000, 3)]


def test_odd_texts_have_a_defined_result(spark):
    # Made-up texts. A no-break space is part of a word.
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one  two\tone"), (5, "go " * 7), (5, "go " * 7), (None, "a b " * 6 + "end"), (6, "no " * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash")).withColumn("collapsed", F.lit(1))
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    assert got == [
        (0, [(0, 6, 1)], "a b end"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "one two one"),
        (5, [(0, 7, 1)], "go"), (5, [(0, 7, 1)], "go"), (6, [], "no no no no no"),
    ]
    assert periodic_runs(docs.limit(0)).collect() == []
