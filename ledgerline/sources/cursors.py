"""The control table: one id cursor per source, each saved by itself.

Runs of different sources never touch the same record, and a cursor only moves forward.
"""

from __future__ import annotations

import datetime as dt
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.commits import CommitLog
from ledgerline.sources.tables import WATERMARK_SCHEMA, conform
from ledgerline.specs import EntitySpec


class Cursors:
    """Cursors below ``path``, which start from the rows of ``initial``, a table with one row per source."""

    def __init__(self, spark: SparkSession, path: str, initial: DataFrame):
        self.spark = spark
        self.path = path.rstrip("/")
        self.initial = conform(initial, WATERMARK_SCHEMA)

    def _log(self, schema: str, table: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/{schema}.{table}")

    def claim(self, spec: EntitySpec) -> AbstractContextManager[None]:
        """Keep other runs from extracting the same source meanwhile."""
        return CommitLog(self.spark, f"{self.path}/_claims/{spec.topic}").claim()

    def table(self) -> DataFrame:
        """The control table as it is now."""
        rows = []
        for row in self.initial.collect():
            saved = self._log(row.source_schema, row.source_table).last()[1]
            if saved:
                row = (*row[:3], saved["last_processed_id"], dt.datetime.fromisoformat(saved["updated_at"]))
            rows.append(tuple(row))
        return self.spark.createDataFrame(rows, WATERMARK_SCHEMA).coalesce(1)

    def advance(self, spec: EntitySpec, new_id: int, now: dt.datetime) -> None:
        """Move a source's cursor to ``new_id``, unless it is there or further already."""

        def further(saved: dict) -> dict | None:
            if saved and saved["last_processed_id"] >= new_id:
                return None
            return {"last_processed_id": new_id, "updated_at": now.astimezone(dt.timezone.utc).isoformat()}

        self._log(spec.source_schema, spec.source_table).update(further)
