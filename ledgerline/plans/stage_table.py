"""A stage table in ranges of ids, of which a run writes only those that its events touch."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import staging
from ledgerline.sources.commits import CommitLog
from ledgerline.specs import EntitySpec
from ledgerline.streaming.batches import OvertakenError

ROWS_PER_RANGE = 1_000_000


class StageTable:
    """The stage table of ``spec``, which starts from the read-only table ``base``.

    Its log says for each range that was written in which folder its newest version lies; the other
    ranges are still those of ``base``. It also says which outcomes are merged.
    """

    def __init__(self, spark: SparkSession, spec: EntitySpec, base: DataFrame, path: str, rows_per_range: int = ROWS_PER_RANGE):
        self.spark = spark
        self.spec = spec
        self.base = base.select(*spec.stage_columns)
        self.path = path
        self.rows_per_range = rows_per_range
        self.log = CommitLog(spark, f"{path}/_commits")

    def merged(self) -> int:
        """Number of the last outcome entry that the table includes."""
        return self.log.last()[1].get("merged", 0)

    def read(self) -> DataFrame:
        return self._rows(self.log.last()[1])

    def _range(self, width: int) -> Column:
        return F.expr(f"{self.spec.id_column} div {width}")

    def _width(self) -> int:
        """Ids of one range, so that it holds about ``rows_per_range`` rows: ids have gaps."""
        n, low, high = self.base.agg(F.count("*"), F.min(self.spec.id_column), F.max(self.spec.id_column)).collect()[0]
        return max((high - low + 1) * self.rows_per_range // n, 1) if n else self.rows_per_range

    def _rows(self, table: dict, only: list[int] | None = None) -> DataFrame:
        """All rows, or those of some ranges."""
        folders, rows = table.get("folders", {}), self.base
        if folders:
            rows = rows.where(~self._range(table["width"]).isin([int(r) for r in folders]))
        if only is not None:
            width = table["width"]
            near = F.col(self.spec.id_column).between((min(only) - 1) * width, (max(only) + 1) * width)  # reaches the scan
            rows = rows.where(near & self._range(width).isin(only))
        paths = [f"{self.path}/{folder}/id_range={r}" for r, folder in folders.items() if only is None or int(r) in only]
        if paths:
            rows = rows.unionByName(self.spark.read.schema(self.spec.stage_ddl).parquet(*paths))
        return rows

    def apply(self, outcomes: DataFrame | None, merged: int) -> int:
        """Merge the outcomes up to entry ``merged`` into the ranges they touch; returns the number of rows written."""
        number, table = self.log.last()
        table = {"width": table.get("width") or self._width(), "folders": table.get("folders", {}), "merged": merged}
        touched, written = [], 0
        if outcomes is not None:
            changes = staging.changes(outcomes, self.spec)
            touched = [r[0] for r in changes.select(self._range(table["width"])).distinct().collect()]  # one per range
        if touched:
            folder = f"write={number + 1}-{uuid.uuid4().hex}"
            winners = staging.latest(changes, self.spec.id_column)
            rows = staging.upsert(self._rows(table, touched), winners, self.spec).withColumn("id_range", self._range(table["width"]))
            rows.repartition("id_range").write.partitionBy("id_range").parquet(f"{self.path}/{folder}")
            written = self.spark.read.parquet(f"{self.path}/{folder}").count()
            table["folders"] = {**table["folders"], **{str(r): folder for r in touched}}
        if not self.log.append(table, number):
            raise OvertakenError(f"{self.path} was written by another run meanwhile")
        return written
