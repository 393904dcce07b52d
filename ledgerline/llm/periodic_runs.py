"""Stretches of a text that repeat one sequence of words over and over.

A run is a stretch of words in which each word equals the one a period before it. It is reported if it has at least
``MIN_WORDS`` words and ``MIN_REPEATS`` periods, and no neighbouring word continues it. Every word of such a run occurs
``MIN_REPEATS`` times in it. So words that are rarer than that split the text, and in the
shorter segments other words become rare, until no segment changes. Only what is left is searched for periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.shingles import slices, text_bytes

MIN_WORDS = 6
MIN_REPEATS = 4

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def frequent_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches whose every word occurs often enough within the stretch to be part of a run."""
    segments, waiting = [], [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        if end - start < MIN_WORDS:
            continue
        _, word, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        frequent = counts[word] >= MIN_REPEATS
        if frequent.all():
            segments.append((start, end))
            continue
        edges = np.flatnonzero(np.diff(frequent, prepend=False, append=False)) + start
        waiting += zip(edges[::2].tolist(), edges[1::2].tolist())
    return segments


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """Number of places from the first on in which both agree."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differs = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, step * 2
    return n


def segment_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in a segment.

    A run of period p has four words in a row among every p-th word of the segment, and these are equal. So for
    each lag it is enough to look there, which takes n log n steps for all lags. Lags are tried in rising order: what a
    found run covers has no other smallest period.
    """
    n, runs = len(words), []
    covered = np.zeros(n, np.int64)  # for each place, where the longest run over it ends
    for lag in range(1, n // MIN_REPEATS + 1):
        every = words[::lag]
        same = every[1:] == every[:-1]
        found = np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) * lag
        if len(found):
            found = found[covered[found] <= found + 3 * lag]
        for probe in (lag // 2, lag + lag // 3):  # two more places, which chance matches seldom share
            found = found[words[found + probe] == words[found + probe + lag]]
        for at in found.tolist():
            if covered[at] > at + 3 * lag:
                continue
            end = at + lag + _equal_ahead(words[at:], words[at + lag :])
            start = at - _equal_ahead(words[:at][::-1], words[lag : at + lag][::-1])
            if end - start >= max(MIN_WORDS, MIN_REPEATS * lag) and covered[start] < end:
                runs.append((start, end - start, lag))
                np.maximum(covered[start:end], end, out=covered[start:end])
    return runs


def text_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period."""
    known: dict[bytes, int] = {}
    numbers = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    return sorted(
        (start + at, length, period)
        for start, end in frequent_segments(numbers) for at, length, period in segment_runs(numbers[start:end])
    )


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The runs of every whole text, and the text with each run cut to its first period.

    Returns per row: the id, ``runs`` (start, length, period, in words from 0; by start, then period) and
    ``collapsed``, the words that are left, with a space between them. Words are what white space separates.
    A null or empty text has no runs and collapses to an empty one. Repeated rows are handled one by one, and
    other columns are ignored.
    """
    texts = documents.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, left = [], []
            for text in text_bytes(batch.column(1)):
                words = text.split()  # bytes split at ASCII white space only
                runs = text_runs(words)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                left.append(_collapsed(words, runs))
            columns = [batch.column(0), pa.array(found, _RUNS), pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "runs", "collapsed"])

    run_type = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([texts.schema[0], T.StructField("runs", T.ArrayType(run_type)), T.StructField("collapsed", T.StringType())])
    return texts.mapInArrow(run, schema)
