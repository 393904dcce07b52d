"""Headers of failed events, rebuilt from what the events themselves hold."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.specs import SPECS, EntitySpec


def _empty(text: Column) -> Column:
    return text.isNull() | (text == "")


def _by_spec(key: Column, values: dict[str, Column]) -> Column:
    """The value named by ``key``; null for any other key."""
    return F.coalesce(*[F.when(key == name, value) for name, value in values.items()])


def mended(events: DataFrame, specs: tuple[EntitySpec, ...] = SPECS) -> DataFrame:
    """Raw events with ``event_id`` and ``event_type`` mended, and ``mended``: the names of what changed, or null.

    A type in other case or with spaces around it becomes the known type. A missing type follows from topic and
    status, a missing id is the data's own. A missing event time counts as mended where the data says when the row
    was created; the payload stays as it is (see ``validate(time_from_data=True)``).
    Where ``data`` is no object, only case and spaces are mended.
    """
    upper = F.trim(F.translate("event_type", string.ascii_lowercase, string.ascii_uppercase))
    known = [t for spec in specs for t in spec.event_types]
    rows = events.withColumn("_v", J.decode_parsed(J.parse("payload")))
    rows = rows.withColumn("_data", J.get(F.col("_v"), "$.data")).withColumn("_data", F.when(J.is_object(F.col("_data")), F.col("_data")))
    data, time = F.col("_data"), J.get(F.col("_v"), "$.event_timestamp")
    status = J.as_text(J.get(data, "$.status"))
    of_topic = F.when(data.isNotNull(), _by_spec(F.col("kafka_topic"), {s.topic: s.event_type(status) for s in specs}))
    new_type = F.when(_empty(F.col("event_type")), F.coalesce(of_topic, "event_type")).when(upper.isin(known), upper).otherwise(F.col("event_type"))
    rows = rows.withColumn("_type", new_type)
    own_id = _by_spec(F.col("_type"), {t: J.as_text(J.get(data, f"$.{s.id_column}")) for s in specs for t in s.event_types})
    new_id = F.when(_empty(F.col("event_id")) & ~_empty(own_id), own_id).otherwise(F.col("event_id"))
    rows = rows.withColumn("_id", new_id).withColumn("_timed", ~J.truthy(time) & J.truthy(J.get(data, "$.created_at")))
    changed = F.concat_ws(
        ", ",
        F.when(~F.col("_id").eqNullSafe(F.col("event_id")), "event_id"),
        F.when(~F.col("_type").eqNullSafe(F.col("event_type")), "event_type"),
        F.when(F.col("_timed"), "event_timestamp"),
    )
    new = {"event_id": F.col("_id"), "event_type": F.col("_type")}
    return rows.select(*[new[c].alias(c) if c in new else F.col(c) for c in events.columns], F.when(changed != "", changed).alias("mended"))
