"""Topic logs: where published events go and where landing reads them from.

Two interchangeable logs share one interface:

* ``FileTopicLog`` keeps messages as Parquet with the columns of Spark's Kafka
  source (key, value, topic, partition, offset, timestamp, timestampType). It
  assigns partitions by key hash and offsets that increase with the event id
  inside a partition, so one key's events keep their publication order.
* ``KafkaTopicLog`` reads and writes a Kafka cluster through Spark's Kafka
  connector with acknowledgement from all replicas and an idempotent producer.
  It needs the spark-sql-kafka package on the classpath.

Publishing is at least once: a failure after some messages were written leaves
them on the topic, and the caller must not advance its cursor.
"""

from __future__ import annotations

import math
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import snapshots
from ledgerline.sources.commits import CommitLog
from ledgerline.sources.tables import TOPIC_SCHEMA, conform


def merge_messages(*streams: DataFrame) -> DataFrame:
    """Bag union of several message streams or batches (for instance one per topic)."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def id_waves(messages: DataFrame, most: int, order: str = "event_id") -> list[tuple[int, int]]:
    """Consecutive ranges of ``order`` (first, last) that hold at most ``most`` rows each, also where ids cluster.

    Its values must be distinct. The ranges are cut at approximate quantiles, with room for their error.
    """
    n, lowest, highest = messages.agg(F.count("*"), F.min(order), F.max(order)).collect()[0]
    if not n:
        return []
    waves = 1 if n <= most else math.ceil(1.5 * n / most)
    cuts = messages.approxQuantile(order, [i / waves for i in range(1, waves)], 0.2 / waves) if waves > 1 else []
    starts = sorted({lowest, *(int(c) for c in cuts)})
    return list(zip(starts, [s - 1 for s in starts[1:]] + [highest]))


class PublishError(RuntimeError):
    """Publishing did not complete; some messages may have been written."""


class FileTopicLog:
    """A topic log stored as Parquet files.

    ``base_paths`` are read-only logs that already exist (for instance a log
    exported from a broker); appended messages go below ``path``.
    """

    def __init__(self, spark: SparkSession, path: str, base_paths: tuple[str, ...] = (), partitions: int = 6):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base_paths = tuple(base_paths)
        self.partitions = partitions

    def appended(self) -> DataFrame | None:
        """Messages of completed publishes to this log (not those of the base logs), or None."""
        folders = [f"{self.path}/{d}" for d in snapshots.list_dirs(self.spark, self.path) if d.startswith("append=")]
        done = [f for f in folders if snapshots.exists(self.spark, f"{f}/_SUCCESS")]
        return self.spark.read.schema(TOPIC_SCHEMA).parquet(*done) if done else None

    def read(self) -> DataFrame:
        frames = [conform(self.spark.read.parquet(p), TOPIC_SCHEMA) for p in self.base_paths]
        appended = self.appended()
        if appended is not None:
            frames.append(appended)
        if not frames:
            return self.spark.createDataFrame([], TOPIC_SCHEMA)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def readStream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The appended part of the log as a stream of Parquet files."""
        reader = self.spark.readStream.schema(TOPIC_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.path)

    def _reserve(self, topic: str, width: int) -> dict[int, int]:
        """Take ``width`` offsets of every partition of ``topic`` for one publish; returns where they start.

        The next free offsets are an entry of a commit log, so publishes at the same time get ranges of their own, and
        offsets of a publish that failed are never used again. The messages are scanned (partition and offset
        only) just once, on the first publish to a topic that holds some already.
        """

        def taken(free: dict) -> dict:
            free = free or self._next_offsets(topic)
            partitions = {*free, *map(str, range(self.partitions))}
            return {p: free.get(p, 0) + width for p in partitions}

        log = CommitLog(self.spark, f"{self.path}/_offsets/{topic}")
        return {int(p): end - width for p, end in log.update(taken).items()}

    def _next_offsets(self, topic: str) -> dict[str, int]:
        used = self.read().where(F.col("topic") == topic).groupBy("partition").agg(F.max("offset").alias("last")).collect()
        return {str(r["partition"]): r["last"] + 1 for r in used}

    def _placed_keys(self, topic: str) -> DataFrame:
        """(key, partition) of the keys that the base logs hold in another partition than the one their hash names.

        Built once per topic. All other keys go where their hash says.
        """
        base = f"{self.path}/_keys/{topic}"
        if snapshots.latest(self.spark, base) is None:
            messages = [conform(self.spark.read.parquet(p), TOPIC_SCHEMA) for p in self.base_paths]
            known = merge_messages(self.spark.createDataFrame([], TOPIC_SCHEMA), *messages).where(
                (F.col("topic") == topic) & F.col("key").isNotNull()
            ).groupBy(F.col("key").cast("string").alias("key")).agg(F.min("partition").alias("_known"))
            snapshots.write(known.where(F.col("_known") != self._hashed()), base)
        return snapshots.read_latest(self.spark, base)

    def _hashed(self) -> Column:
        return F.pmod(F.xxhash64(F.col("key")), F.lit(self.partitions)).cast("int")

    def publish(self, messages: DataFrame, now, topic: str, order: str = "event_id") -> DataFrame:
        """Append messages (topic, key, event_id, value) of one topic; return them with their positions.

        A key keeps the partition the topic already holds it in, so its events
        stay in one ordered partition; a new key goes to its hash modulo the
        partition count. Offsets are spaced like the values of the column ``order``, which must be
        distinct: they are unique, and one key's events keep that order. A dense column uses up fewer offsets.
        """
        first, last = messages.agg(F.min(order), F.max(order)).collect()[0]
        if first is None:
            return messages
        partition = F.coalesce("_known", self._hashed())
        start = F.lit(0).cast("bigint")
        for p, offset in self._reserve(topic, last - first + 1).items():
            start = F.when(F.col("partition") == p, F.lit(offset)).otherwise(start)
        positioned = (
            messages.join(self._placed_keys(topic), "key", "left").withColumn("partition", partition).drop("_known")
            .withColumn("offset", start + (F.col(order) - F.lit(first)))
        )
        # Each publish is its own folder, named like a partition so readers discover it.
        positioned.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            "topic",
            "partition",
            F.col("offset").cast("bigint").alias("offset"),
            F.lit(now).cast("timestamp").alias("timestamp"),
            F.lit(0).alias("timestampType"),
        ).write.parquet(f"{self.path}/append={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        return positioned


class KafkaTopicLog:
    """A Kafka cluster reached through Spark's Kafka connector."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, topics: tuple[str, ...], **options: str):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **options}
        self.topics = topics

    def read(self) -> DataFrame:
        return (
            self.spark.read.format("kafka")
            .options(**self.options)
            .option("subscribe", ",".join(self.topics))
            .option("startingOffsets", "earliest")
            .load()
        )

    def readStream(self, max_offsets_per_trigger: int | None = None) -> DataFrame:
        reader = (
            self.spark.readStream.format("kafka")
            .options(**self.options)
            .option("subscribe", ",".join(self.topics))
            .option("startingOffsets", "earliest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()

    def publish(self, messages: DataFrame, now, topic: str | None = None, order: str = "event_id",
                max_rows_per_wave: int = 5_000_000) -> DataFrame:
        """Write keyed messages; the job fails unless every record is acknowledged by all replicas.

        One key's events must leave one producer in id order, so rows are
        clustered by key and sorted by id inside each task. A hot key would then
        put all its events in one task; the id range is therefore written in
        consecutive waves of at most ``max_rows_per_wave`` rows, each wave
        acknowledged before the next starts, which keeps the order across waves
        and bounds the largest task.
        """
        for first, last in id_waves(messages, max_rows_per_wave, order):
            (
                messages.where(F.col(order).between(first, last))
                .repartition("key")
                .sortWithinPartitions("key", order)
                .select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
                .write.format("kafka")
                .options(**self.options)
                .option("kafka.acks", "all")
                .option("kafka.enable.idempotence", "true")
                .option("kafka.retries", "5")
                .option("kafka.max.in.flight.requests.per.connection", "5")
                .save()
            )
        return messages
