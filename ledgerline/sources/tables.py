"""Table folders.

A table folder holds one Parquet dataset per table, named after the table
(``core_transactions.parquet``, ``raw_events.parquet`` ...). Readers select
columns by name so that Parquet column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column types of the tables the library reads and writes.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("kafka_topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("processing_status", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("error_message", T.StringType()),
    ]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

WATERMARK_SCHEMA = T.StructType(
    [
        T.StructField("source_schema", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("id_column", T.StringType()),
        T.StructField("last_processed_id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_events")


def read_topic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic log as a Kafka reader returns it: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, tables_dir, "topic_messages")


def read_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pipeline_watermark")


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


# Most bytes of files that one micro-batch takes.
BATCH_BYTES = 100 * 1024**3


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A table (a folder of Parquet files, or one Parquet file) as a stream of files.

    A micro-batch takes at most ``max_files_per_trigger`` files, or files of ``BATCH_BYTES`` when that is not given.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df``'s columns to ``schema``; missing columns become null."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)
