"""The whole pipeline: extraction, landing and staging, each waiting for the previous step."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.extraction import run_extraction
from ledgerline.plans.landing import run_landing
from ledgerline.plans.staging import run_staging
from ledgerline.plans.state import PipelineState
from ledgerline.specs import SPECS


def run_pipeline(state: PipelineState) -> DataFrame:
    """Extract and publish all three sources, land the whole topic log, then stage.

    Returns what this run did in one row: published, landed, processed, errors.
    """
    published = sum(r["published"] for r in run_extraction(state).collect())
    before = state.raw_table.landed.last()[0]
    run_landing(state)
    landed = state.raw_table.landed_rows(before).count()
    return run_staging(state).select(
        F.lit(published).cast("bigint").alias("published"), F.lit(landed).cast("bigint").alias("landed"), "processed", "errors"
    )


def stage_contents(state: PipelineState) -> DataFrame:
    """entity, id, status, amount and event time of every row of the three stage tables."""
    frames = [
        state.stage(spec).select(
            F.lit(spec.entity).alias("entity"),
            F.col(spec.id_column).alias("id"),
            "status",
            F.col(spec.amount_column).cast("decimal(18,2)").alias("amount"),
            "event_timestamp",
        )
        for spec in SPECS
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def end_to_end_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = PipelineState.fresh(spark, tables_dir, "pipeline")
    run_pipeline(state)
    return stage_contents(state)
