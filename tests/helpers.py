"""Helpers shared by the tests: table folders, DuckDB statements and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "core_transactions",
    "core_payments",
    "core_credit",
    "pipeline_watermark",
    "topic_messages",
    "raw_events",
    "stage_transactions",
    "stage_payments",
    "stage_credit",
    "publish_log",
    "staging_outcomes",
    "orders",
]


def tables_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized(rows) -> Counter:
    out = Counter()
    for r in rows:
        out[tuple(_norm(v) for v in r)] += 1
    return out


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    """The Spark result and the SQL result hold the same rows, in any order."""
    cols, expected = duckdb_rows(sql, folder)
    got_rows = [tuple(r) for r in spark_df.select(*spark_df.columns).collect()]
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got, want = normalized(got_rows), normalized(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
