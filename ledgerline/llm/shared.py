"""Helpers of the corpus operators: stored intermediate tables, bounded broadcasts, local names in expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"

# Rows of one or two numbers that may be sent to every executor (about 50 MB once hashed).
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder and read it back.

    Cuts the lineage: a lost executor costs only the tasks it was running. The
    folder stays, because the returned table reads it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow table for broadcast if its counted rows are within the bound.

    A larger one is returned unmarked, for a shuffled join.
    """
    return F.broadcast(df) if df.count() <= rows else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` names it inside a lambda."""
    return F.transform(F.array(value), body)[0]
