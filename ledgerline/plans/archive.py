"""The archive of the raw table: settled events by topic and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.state import PipelineState


def archive_settled(state: PipelineState, days: int = 7) -> DataFrame:
    """Archive settled events older than ``days`` days; returns what the archive holds by topic and day of receipt."""
    with state.claim("staging"):
        state.raw_table.archive(days)
    status = F.col("processing_status")
    return state.raw_table.archived().groupBy("kafka_topic", F.to_date("received_at").alias("day")).agg(
        F.count_if(status == "PROCESSED").alias("processed"), F.count_if(status == "ERROR").alias("errors"),
        F.min("id").alias("first_id"), F.max("id").alias("last_id"),
    )


def archive_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_settled(PipelineState.fresh(spark, tables_dir, "archive"))
