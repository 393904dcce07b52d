"""Landing jobs: the topic log streamed into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.plans.state import PipelineState
from ledgerline.sources import snapshots
from ledgerline.sources.tables import TOPIC_SCHEMA, conform, parquet_stream, table_path
from ledgerline.sources.topics import merge_messages
from ledgerline.streaming.landing import LandingJob
from ledgerline.streaming.rates import arrivals, per_minute_counts, start_rate_stream

# Appended publishes live in folders named append=<stamp>, read as a partition column.
TOPIC_WITH_APPEND = T.StructType([*TOPIC_SCHEMA.fields, T.StructField("append", T.StringType())])

LANDED_COLUMNS = [
    "id",
    "event_id",
    "event_type",
    "payload",
    "kafka_topic",
    "partition_id",
    "kafka_offset",
    "processing_status",
]


def topic_stream(state: PipelineState, max_files_per_trigger: int | None = None,
                 paths: tuple[str, ...] | None = None) -> DataFrame:
    """The topic log as a stream of Parquet files (the initial log and anything appended).

    Both are sources from the first run on, since a stream resumes only with the sources it began with.
    """
    spark = state.spark
    if paths is None:
        paths = (table_path(state.tables_dir, "topic_messages"), snapshots.make_dir(spark, f"{state.root}/topics"))
    streams = []
    for p in paths:
        schema = TOPIC_SCHEMA if p != f"{state.root}/topics" else TOPIC_WITH_APPEND
        streams.append(conform(parquet_stream(spark, p, schema, max_files_per_trigger), TOPIC_SCHEMA))
    return merge_messages(*streams)


def run_landing(state: PipelineState, stream: DataFrame | None = None, checkpoint: str | None = None,
                job: LandingJob | None = None) -> None:
    """Land everything the topic stream holds now (``availableNow``) and wait for it."""
    raw = state.raw_table
    job = job or LandingJob(state.spark, raw.base(), raw.landed.table_path)
    with state.claim("landing"):
        query = job.start(stream if stream is not None else topic_stream(state), checkpoint or f"{state.root}/_checkpoints/landing")
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"landing stream failed: {query.exception()}")


def landed_rows(state: PipelineState) -> DataFrame:
    """Rows the landing job added to the raw table."""
    return state.raw_table.landed_rows().select(*LANDED_COLUMNS)


def land_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every topic message missing from the raw table, once per position."""
    state = PipelineState.fresh(spark, tables_dir, "landing")
    run_landing(state)
    return landed_rows(state)


def landing_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute message counts of the topic stream (see ``streaming.rates``)."""
    state = PipelineState.fresh(spark, tables_dir, "rates")
    out = f"{state.root}/rates"
    query = start_rate_stream(spark, topic_stream(state), out, f"{state.root}/_checkpoints/rates")
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"rate stream failed: {query.exception()}")
    return per_minute_counts(arrivals(spark, out))
