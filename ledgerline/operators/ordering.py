"""Dense ranks without a single-task sort.

``row_number()`` over an unpartitioned window moves every row to one task. Here
Spark deals the rows to tasks by sampled ranges, which hold about as many rows
each. A row's rank is its place in its task after the rows of the tasks before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A row's place holds the number of its task above this bit.
_TASK_BIT = 33


def dense_rank_by(df: DataFrame, column: str, path: str, name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based rank of each row by ``column`` (values must be distinct).

    The sorted rows are stored in the new folder ``path``, since a second sampling could deal them differently.
    """
    placed = df.repartitionByRange(column).sortWithinPartitions(column).withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    stored = df.sparkSession.read.schema(placed.schema).parquet(path).withColumn("_task", F.shiftright("_place", _TASK_BIT))
    # One row per task.
    sizes = stored.groupBy("_task").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.col("_place") - F.shiftleft("_task", _TASK_BIT)
    return stored.join(F.broadcast(starts), "_task").withColumn(name, F.col("_start") + inside + 1).drop("_task", "_place", "_start")
