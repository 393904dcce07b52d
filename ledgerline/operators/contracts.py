"""Table contracts: the source database's rules re-aimed as data-quality checks.

Parquet tables accept no CHECK constraints, identity columns or defaults, so the
rules are applied as DataFrame operators that return the violating rows, each
tagged with the rule it breaks. Every check is a projection plus ``explode``
(no shuffle), except key uniqueness, which is one aggregation per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.specs import RAW_WIDTHS, SPECS, STAGE_TOPIC_WIDTH, EntitySpec


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _tagged(df: DataFrame, id_col: Column, checks: list[tuple[str, Column]], id_name: str, tag: str) -> DataFrame:
    """One row per (row, check) where the check's condition is true. A null condition passes."""
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return df.select(id_col.alias(id_name), F.explode(tags).alias(tag))


def rule_violations(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Value rules of the source table: allowed values (exact, case-sensitive) and signs.

    Works on the source table and on the stage table, which does not enforce them.
    Returns (<id column>, rule).
    """
    checks: list[tuple[str, Column]] = []
    for f in spec.fields:
        if f.name in spec.allowed_values:
            checks.append((f.name, ~F.col(f.name).isin(*spec.allowed_values[f.name])))
        elif f.name in spec.positive:
            checks.append((f.name, F.col(f.name) <= 0))
        elif f.name in spec.non_negative:
            checks.append((f.name, F.col(f.name) < 0))
    return _tagged(df, F.col(spec.id_column), checks, spec.id_column, "rule")


def not_null_violations(raw: DataFrame, stages: dict[str, DataFrame]) -> DataFrame:
    """Mandatory values that are null: (table_name, row_id, column_name).

    The raw table's position is mandatory here because stage requires it.
    ``stages`` maps entity name to stage table.
    """
    raw_cols = ["id", "payload", "kafka_topic", "partition_id", "kafka_offset"]
    frames = [
        _tagged(raw, F.col("id"), [(c, F.col(c).isNull()) for c in raw_cols], "row_id", "column_name").select(
            F.lit("raw_events").alias("table_name"), "row_id", "column_name"
        )
    ]
    for spec in SPECS:
        if spec.entity not in stages:
            continue
        mandatory = [f.name for f in spec.fields if f.required] + [
            "event_timestamp",
            "kafka_topic",
            "partition_id",
            "kafka_offset",
            "loaded_at",
        ]
        frames.append(
            _tagged(
                stages[spec.entity],
                F.col(spec.id_column),
                [(c, F.col(c).isNull()) for c in mandatory],
                "row_id",
                "column_name",
            ).select(F.lit(spec.stage_name).alias("table_name"), "row_id", "column_name")
        )
    return _union(frames)


def _width_checks(df: DataFrame, id_col: Column, widths: dict[str, int], table: str) -> DataFrame:
    lengths = {c: F.char_length(F.rtrim(F.col(c))) for c in widths}
    entries = F.array_compact(
        F.array(
            *[
                F.when(lengths[c] > w, F.struct(F.lit(c).alias("column_name"), lengths[c].alias("length")))
                for c, w in widths.items()
            ]
        )
    )
    return df.select(id_col.alias("row_id"), F.explode(entries).alias("e")).select(
        F.lit(table).alias("table_name"),
        "row_id",
        F.col("e.column_name").alias("column_name"),
        F.col("e.length").cast("int").alias("length"),
    )


def width_violations(raw: DataFrame, stages: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its declared width, trailing spaces excepted: (table_name, row_id, column_name, length)."""
    frames = [_width_checks(raw, F.col("id"), RAW_WIDTHS, "raw_events")]
    for spec in SPECS:
        if spec.entity not in stages:
            continue
        widths = {f.name: f.width for f in spec.fields if f.kind == "text"}
        widths["kafka_topic"] = STAGE_TOPIC_WIDTH
        frames.append(_width_checks(stages[spec.entity], F.col(spec.id_column), widths, spec.stage_name))
    return _union(frames)


def duplicate_keys(df: DataFrame, table: str, key_name: str, cols: list[str]) -> DataFrame:
    """Values of a key held by two or more rows; rows with a null key column are skipped."""
    value = F.col(cols[0]).cast("string") if len(cols) == 1 else F.concat_ws("/", *[F.col(c).cast("string") for c in cols])
    return (
        df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"), value.alias("key_value"), "rows")
    )


POSITION_COLUMNS = ["kafka_topic", "partition_id", "kafka_offset"]


def unique_key_violations(raw: DataFrame, stages: dict[str, DataFrame]) -> DataFrame:
    """Duplicated primary keys and topic positions in the raw and stage tables."""
    frames = [
        duplicate_keys(raw, "raw_events", "id", ["id"]),
        duplicate_keys(raw, "raw_events", "position", POSITION_COLUMNS),
    ]
    for spec in SPECS:
        if spec.entity not in stages:
            continue
        frames.append(duplicate_keys(stages[spec.entity], spec.stage_name, "id", [spec.id_column]))
        frames.append(duplicate_keys(stages[spec.entity], spec.stage_name, "position", POSITION_COLUMNS))
    return _union(frames)


def with_defaults(inserts: DataFrame, spec: EntitySpec, now) -> DataFrame:
    """Fill the columns a source insert may omit with the table's declared defaults.

    Only columns absent from ``inserts`` take a default; a column that is present
    keeps its values, explicit nulls included. Defaults: status (per entity),
    the business date (UTC date of ``now``) and both audit timestamps (``now``).
    """
    now_col = F.lit(now).cast("timestamp")
    defaults = {"status": F.lit(spec.default_status), "created_at": now_col, "updated_at": now_col}
    if spec.date_column:
        defaults[spec.date_column] = F.to_date(now_col)
    missing = {c: v for c, v in defaults.items() if c not in inserts.columns}
    return inserts.withColumns(missing) if missing else inserts


def with_table_defaults(rows: DataFrame, table: str, now) -> DataFrame:
    """Declared defaults of the raw and control tables, for inserts that omit them.

    raw_events: processing_status 'NEW' and received_at = now.
    pipeline_watermark: last_processed_id 0 and updated_at = now.
    Only absent columns take a default; explicit nulls stay null.
    """
    now_col = F.lit(now).cast("timestamp")
    defaults = {
        "raw_events": {"processing_status": F.lit("NEW"), "received_at": now_col},
        "pipeline_watermark": {"last_processed_id": F.lit(0).cast("bigint"), "updated_at": now_col},
    }[table]
    missing = {c: v for c, v in defaults.items() if c not in rows.columns}
    return rows.withColumns(missing) if missing else rows
