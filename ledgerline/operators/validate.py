"""Validation, routing and typing of landed raw events.

``validate`` turns raw rows into one row per event with the entity it routes
to, the first error that applies (or null) and, per entity, a struct of typed
stage columns. It is a single projection: no shuffle, no Python.

Rules, first failing one wins:

1. raw ``event_id`` null or empty           -> ``event_id is missing``
2. raw ``event_type`` null or empty         -> ``event_type is missing``
3. type not one of the five known types     -> ``Unsupported event type: <type>``
4. payload (decoded twice if a JSON string) not an object
                                            -> ``Payload must be a valid JSON object``
5. ``data`` not an object                   -> ``payload.data must contain the <entity> object``
6. ``event_timestamp`` absent, null, "", 0, false, [] or {}
                                            -> ``event_timestamp is missing``
7. required fields absent or null           -> ``Missing <entity> fields: a, b``
8. first field that cannot be typed, in stage column order, then the event
   time, then the raw position              -> ``Invalid <entity> field: <name>``

Routing uses only the raw ``event_type`` column, never the topic. Messages are
cut to 2,000 characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.specs import SPECS, STAGE_TOPIC_WIDTH, EntitySpec, Field, entity_of

MAX_ERROR_LENGTH = 2000

RAW_COLUMNS = ["id", "event_id", "event_type", "payload", "kafka_topic", "partition_id", "kafka_offset"]


def typed_field(raw: Column, f: Field, t: Column) -> Column:
    """Typed value of one business field from its JSON value ``raw`` of JSON type ``t``."""
    if f.kind == "long":
        return J.as_long(raw)
    if f.kind == "money":
        return J.as_money(raw, f.precision, t)
    if f.kind == "integer":
        return J.as_int_rounded(raw, t)
    if f.kind == "text":
        return J.as_bounded_text(raw, f.width, t)
    if f.kind == "date":
        return J.as_date(raw, t)
    raise ValueError(f"unknown field kind {f.kind}")


def _first(conditions: list[tuple[Column, Column]]) -> Column:
    expr = None
    for cond, value in conditions:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _raw(name: str) -> str:
    return f"_raw_{name}"


def _type(name: str) -> str:
    return f"_type_{name}"


def _typed(spec: EntitySpec, name: str) -> str:
    f = next(x for x in spec.fields if x.name == name)
    return f"_typed_{name}_{f.kind}_{f.width or f.precision or 0}"


def _entity_error(spec: EntitySpec) -> Column:
    """First body error (rules 4 to 8) of an event routed to ``spec``, or null."""
    present = {f.name: J.present(F.col(_raw(f.name))) for f in spec.fields}
    missing = F.concat_ws(", ", *[F.when(~present[f.name], F.lit(f.name)) for f in spec.fields if f.required])
    invalid = _first(
        [(present[f.name] & F.col(_typed(spec, f.name)).isNull(), F.lit(f.name)) for f in spec.fields]
        + [
            (F.col("_event_time").isNull(), F.lit("event_timestamp")),
            (
                F.col("kafka_topic").isNull() | (F.char_length(F.rtrim("kafka_topic")) > STAGE_TOPIC_WIDTH),
                F.lit("kafka_topic"),
            ),
            (F.col("partition_id").isNull(), F.lit("partition_id")),
            (F.col("kafka_offset").isNull(), F.lit("kafka_offset")),
        ]
    )
    return _first(
        [
            (~F.col("_payload_is_object"), F.lit("Payload must be a valid JSON object")),
            (~F.col("_data_is_object"), F.lit(f"payload.data must contain the {spec.object_name} object")),
            (~F.col("_ts_truthy"), F.lit("event_timestamp is missing")),
            (missing != "", F.concat(F.lit(f"Missing {spec.object_name} fields: "), missing)),
            (F.lit(True), F.concat(F.lit(f"Invalid {spec.object_name} field: "), invalid)),
        ]
    )


def _steps(specs: tuple[EntitySpec, ...], time_from_data: bool) -> list[list]:
    """The projections of ``validate``, in order; each is a list of columns.

    They refer to columns by name only, so one set serves every input.
    """
    names = list(dict.fromkeys(f.name for spec in specs for f in spec.fields))
    event_id, event_type = F.col("event_id"), F.col("event_type")
    v, data = F.col("_v"), F.col("_data")
    event_time = J.get(v, "$.event_timestamp")
    if time_from_data:
        event_time = F.when(J.truthy(event_time), event_time).otherwise(J.get(v, "$.data.created_at"))
    steps = [
        # 1. Parse the payload (twice when it is an encoded JSON string).
        [*RAW_COLUMNS, J.parse("payload").alias("_p")],
        [*RAW_COLUMNS, J.decode_parsed(F.col("_p")).alias("_v")],
        # 2. Envelope parts.
        [
            *RAW_COLUMNS,
            J.is_object(v).alias("_payload_is_object"),
            J.get(v, "$.data").alias("_data"),
            event_time.alias("_ts"),
        ],
        # 3. Business fields of the data object as JSON values, and the event time's type.
        [
            *RAW_COLUMNS,
            "_payload_is_object",
            J.is_object(data).alias("_data_is_object"),
            "_ts",
            J.scalar_type(F.col("_ts")).alias("_ts_type"),
            *[J.get(data, f"$.{n}").alias(_raw(n)) for n in names],
        ],
        # 4. JSON type of every field.
        ["*", *[J.scalar_type(F.col(_raw(n))).alias(_type(n)) for n in names]],
    ]
    # 5. Typed values (once per distinct field rule), event time and its truthiness.
    rules = {_typed(spec, f.name): f for spec in specs for f in spec.fields}
    steps.append(
        [
            *RAW_COLUMNS,
            "_payload_is_object",
            "_data_is_object",
            J.truthy(F.col("_ts"), F.col("_ts_type")).alias("_ts_truthy"),
            J.as_instant(F.col("_ts"), F.col("_ts_type")).alias("_event_time"),
            *[_raw(n) for n in names],
            *[
                typed_field(F.col(_raw(f.name)), f, F.col(_type(f.name))).cast(f.spark_type).alias(alias)
                for alias, f in rules.items()
            ],
        ]
    )
    # 6. Routing and the first error.
    routed = entity_of(event_type, specs)
    header_error = _first(
        [
            (event_id.isNull() | (event_id == ""), F.lit("event_id is missing")),
            (event_type.isNull() | (event_type == ""), F.lit("event_type is missing")),
            (routed.isNull(), F.concat(F.lit("Unsupported event type: "), event_type)),
        ]
    )
    steps.append(["*", header_error.alias("_header_error"), routed.alias("_routed")])
    body_error = None
    for spec in specs:
        is_entity = F.col("_routed") == spec.entity
        err = _entity_error(spec)
        body_error = F.when(is_entity, err) if body_error is None else body_error.when(is_entity, err)
    message = F.coalesce(F.col("_header_error"), body_error)
    steps.append(["*", F.substring(message, 1, MAX_ERROR_LENGTH).alias("error_message")])
    # 7. Output: entity and one struct of typed stage columns per entity, for valid events.
    structs = [
        F.when(
            (F.col("_routed") == spec.entity) & F.col("error_message").isNull(),
            F.struct(
                *[F.col(_typed(spec, f.name)).alias(f.name) for f in spec.fields],
                F.col("_event_time").alias("event_timestamp"),
                "kafka_topic",
                "partition_id",
                "kafka_offset",
            ),
        ).alias(spec.entity)
        for spec in specs
    ]
    steps.append(
        [
            *RAW_COLUMNS,
            F.when(F.col("_header_error").isNull(), F.col("_routed")).alias("entity"),
            "error_message",
            *structs,
        ]
    )
    return steps


# Built column expressions, per JVM and entity set: building them from Python costs
# thousands of calls into the JVM, and they can be reused for every input.
# An entry keeps the objects whose ids are its key, so that no other object gets these ids.
_STEP_CACHE: dict[tuple, tuple] = {}


def validate(raw: DataFrame, specs: tuple[EntitySpec, ...] = SPECS, time_from_data: bool = False) -> DataFrame:
    """Validate raw rows.

    Returns the raw columns plus ``entity`` (null only when rules 1 to 3 fail),
    ``error_message`` (null for a valid event) and one struct column per entity
    (named after the entity) holding the typed stage columns of valid events.
    With ``time_from_data``, the data's ``created_at`` stands in for a missing event time.

    The work is laid out as successive projections so that the payload is
    parsed once and every field is looked up once per row.
    """
    jvm = raw.sparkSession.sparkContext._jvm
    key = (id(jvm), time_from_data, *(id(s) for s in specs))
    if key not in _STEP_CACHE:
        _STEP_CACHE[key] = (jvm, specs, _steps(specs, time_from_data))
    out = raw
    for columns in _STEP_CACHE[key][-1]:
        out = out.select(*columns)
    return out


def pending(raw: DataFrame, limit: int | None = None) -> DataFrame:
    """Raw rows still waiting for staging (status NEW); optionally only the ``limit`` oldest by id."""
    rows = raw.where(F.col("processing_status") == "NEW")
    if limit is not None:
        rows = rows.orderBy("id").limit(limit)
    return rows


def error_kind(message: Column) -> Column:
    """Error message up to its first ': ', or the whole message."""
    pos = F.instr(message, ": ")
    return F.when(pos > 0, message.substr(F.lit(1), pos - 1)).otherwise(message)
