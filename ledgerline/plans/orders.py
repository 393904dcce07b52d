"""A source of one's own: orders take the same way as the built-in sources, by a spec alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.extraction import run_extraction
from ledgerline.plans.landing import run_landing
from ledgerline.plans.schedule import empty_state
from ledgerline.plans.staging import run_staging
from ledgerline.plans.state import PipelineState
from ledgerline.specs import EntitySpec, Field

ORDERS = EntitySpec(
    entity="orders",
    object_name="order",
    source_schema="core",
    source_table="orders",
    file_name="orders",
    id_column="o_orderkey",
    key_column="o_custkey",
    event_types=("ORDER_CREATED",),
    fields=(
        Field("o_orderkey", "long"),
        Field("o_custkey", "long"),
        Field("o_orderstatus", "text"),
        Field("o_totalprice", "money", precision=18),
        Field("o_orderpriority", "text", required=False),
    ),
    time_column="o_orderdate",
    audit_columns=("o_orderdate",),
)


def source_outcomes(state: PipelineState, spec: EntitySpec) -> DataFrame:
    """Every source row with what its stage row holds, or the error that kept it from being staged."""
    raw = state.raw_table.current().where(F.col("error_message").isNotNull() & (F.col("kafka_topic") == spec.topic))
    failed = raw.select(F.col("event_id").cast("bigint").alias(spec.id_column), "error_message")
    business = [f.name for f in spec.fields if f.name != spec.id_column]
    return (
        state.source(spec).select(spec.id_column)
        .join(state.stage(spec).select(spec.id_column, *business, "event_timestamp"), spec.id_column, "left")
        .join(failed, spec.id_column, "left")
    )


def ingest_new_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders from their first row on: published, landed and staged, and what each came to."""
    state = empty_state(spark, (ORDERS,), sources_dir=tables_dir)
    run_extraction(state)
    run_landing(state)
    run_staging(state)
    return source_outcomes(state, ORDERS)
