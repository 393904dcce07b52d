"""Arrival rate of the topic stream in one-minute event-time windows.

Each micro-batch stores the positions it saw first in its own folder
``batch_id=<n>``, which a replay overwrites. Repeated copies of a position count
once, even when a copy arrives in a later micro-batch, and late messages are
never dropped. The duplicate check reads stored positions only in the batch's
range of offsets, so no state is kept in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import landing
from ledgerline.sources import snapshots

ARRIVALS = "kafka_topic string, partition_id int, kafka_offset bigint, timestamp timestamp"


def arrivals(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Stored positions with their message time; only those of micro-batches below ``before`` when given."""
    names = [n for n in snapshots.finished_batches(spark, path) if before is None or int(n.split("=")[1]) < before]
    return spark.read.schema(ARRIVALS).parquet(*[f"{path}/{n}" for n in names]) if names else spark.createDataFrame([], ARRIVALS)


def per_minute_counts(positions: DataFrame) -> DataFrame:
    """Stored positions per topic and one-minute window of the message timestamp."""
    windows = positions.groupBy(F.col("kafka_topic").alias("topic"), F.window("timestamp", "1 minute").alias("w"))
    return windows.agg(F.count("*").alias("messages")).select(
        "topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages"
    )


def start_rate_stream(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Store the positions of a topic stream below ``path``; count them with ``per_minute_counts(arrivals(...))``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        positions = batch.select("topic", "partition", "offset", "timestamp")
        first_seen = landing.unseen(positions, arrivals(spark, path, before=batch_id), landing.offset_ranges(positions))
        renamed = first_seen.toDF(*landing.POSITION, "timestamp")
        renamed.sortWithinPartitions(*landing.POSITION).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
