"""SQL statements of query results, one file per query, named after it.

They state what a query returns in plain SQL over tables registered under their
own names (DuckDB dialect), and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
