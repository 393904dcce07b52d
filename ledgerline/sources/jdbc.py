"""Source tables read straight from the core database over JDBC.

The cursor filter and the bound aggregate are pushed into the database, and
the rows above the cursor are read in parallel: ``partitionColumn`` splits the
fixed id range ``(last_id, upper_id]`` into strides, one connection per stride.
The strides only split the read; the range itself is enforced by a filter that
Spark pushes down as a WHERE clause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.extract import ExtractBounds
from ledgerline.specs import EntitySpec


class JdbcSource:
    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 num_partitions: int = 8, table_name=None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.num_partitions = num_partitions
        # Maps a spec to the table name in the database (default schema.table).
        self.table_name = table_name or (lambda spec: f"{spec.source_schema}.{spec.source_table}")

    def _reader(self):
        return self.spark.read.format("jdbc").option("url", self.url).options(**self.properties)

    def table(self, spec: EntitySpec) -> DataFrame:
        """The whole source table; aggregates and filters on it are pushed to the database."""
        return self._reader().option("dbtable", self.table_name(spec)).option("pushDownAggregate", "true").load()

    def rows_above(self, spec: EntitySpec, bounds: ExtractBounds) -> DataFrame:
        """Rows with ``previous_watermark < id <= max_id``, read over parallel connections."""
        if bounds.max_id is None:
            return self.table(spec).where(F.lit(False))
        lo, hi = bounds.min_id, bounds.max_id
        reader = self._reader().option("dbtable", self.table_name(spec))
        if hi > lo:
            reader = (
                reader.option("partitionColumn", spec.id_column)
                .option("lowerBound", str(lo))
                .option("upperBound", str(hi + 1))
                .option("numPartitions", str(self.num_partitions))
            )
        cond = (F.col(spec.id_column) > F.lit(bounds.previous_watermark)) & (F.col(spec.id_column) <= F.lit(hi))
        return reader.load().where(cond).select(*spec.source_columns)
