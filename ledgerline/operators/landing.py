"""Landing: every topic message once per position in the raw table.

``land`` = ``unseen`` (drop positions already landed or repeated in the batch)
-> ``to_raw`` (keep the payload text, lift event id and type) -> ``assign_ids``
(raw ids above every earlier id, increasing with the offset inside a topic
partition).
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J

POSITION = ["kafka_topic", "partition_id", "kafka_offset"]
MESSAGE_POSITION = ["topic", "partition", "offset"]

# Repeated positions that may be sent to every executor (about 100 MB).
BROADCAST_ROWS = 1_000_000

# Topic, partition, first and last offset.
Range = tuple[str, int, int, int]


def to_raw(messages: DataFrame, now=None) -> DataFrame:
    """Raw rows from topic messages: payload text, lifted header, position, status NEW.

    The header is read from the payload decoded as JSON (once more when it is a
    JSON string); when that is an object, event_id and event_type are its fields
    as text (strings as they are, numbers as their JSON text), else both null.
    Text is kept whole.
    """
    received = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    decoded = (
        messages.withColumn("_payload", F.col("value").cast("string"))
        .withColumn("_p", J.parse(F.col("_payload")))
        .withColumn("_d", J.decode_parsed(F.col("_p")))
    )
    payload = F.col("_payload")
    env = F.when(J.is_object(F.col("_d")), F.col("_d"))
    # Text that holds the envelope: the payload, or the JSON string that it consists of.
    text = F.when(J.is_object(F.col("_p")), payload).otherwise(F.try_variant_get("_p", "$", "string"))
    return decoded.select(
        J.as_written(text, env, "$.event_id").alias("event_id"),
        J.as_written(text, env, "$.event_type").alias("event_type"),
        payload.alias("payload"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").cast("int").alias("partition_id"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.lit("NEW").alias("processing_status"),
        received.alias("received_at"),
        F.lit(None).cast("timestamp").alias("processed_at"),
        F.lit(None).cast("string").alias("error_message"),
    )


def as_messages(raw: DataFrame) -> DataFrame:
    """Positions of raw rows, named as those of messages."""
    return raw.select(*[F.col(old).alias(new) for old, new in zip(POSITION, MESSAGE_POSITION)])


def offset_ranges(messages: DataFrame) -> list[Range]:
    """(topic, partition, first offset, last offset) of a batch, one entry per topic partition, in order."""
    ranges = messages.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    return sorted(map(tuple, ranges.dropna().collect()))


def overlap(ranges: list[Range], landed: list[Range]) -> bool:
    """Whether a batch has offsets of a range that landed already."""
    known = {(topic, partition): (first, last) for topic, partition, first, last in landed}
    spans = [(first, last, *known.get((topic, partition), (0, -1))) for topic, partition, first, last in ranges]
    return any(first <= landed_last and landed_first <= last for first, last, landed_first, landed_last in spans)


def merged(ranges: list[Range], landed: list[Range]) -> list[Range]:
    """One range per topic partition that covers both."""
    out = {(topic, partition): (first, last) for topic, partition, first, last in landed}
    for topic, partition, first, last in ranges:
        low, high = out.get((topic, partition), (first, last))
        out[topic, partition] = min(low, first), max(high, last)
    return sorted((*key, *span) for key, span in out.items())


def single(messages: DataFrame) -> DataFrame:
    """One copy per position. Only copies of repeated positions are shuffled with their payloads, unless these are many."""
    repeated = messages.groupBy(MESSAGE_POSITION).count().where("count > 1").select(MESSAGE_POSITION)
    if repeated.count() > BROADCAST_ROWS:
        return messages.dropDuplicates(MESSAGE_POSITION)
    few = F.broadcast(repeated)
    copies = messages.join(few, MESSAGE_POSITION, "left_semi").dropDuplicates(MESSAGE_POSITION)
    return messages.join(few, MESSAGE_POSITION, "left_anti").unionByName(copies)


def unseen(messages: DataFrame, raw: DataFrame | None, ranges: list[Range]) -> DataFrame:
    """Messages whose position is not in ``raw``, one copy per position; without ``raw``, all positions are new.

    The raw side is cut to the batch's ``ranges``: the scan to the offsets of each
    topic, so that Parquet statistics skip most of a large
    table, and its rows to the range of their own topic partition. Raw rows with a
    null position match nothing.
    """
    if raw is None or not ranges:
        return single(messages)
    spans: dict[str, tuple[int, int]] = {}
    for topic, _, first, last in ranges:
        low, high = spans.get(topic, (first, last))
        spans[topic] = min(low, first), max(high, last)
    near = reduce(Column.__or__, [(F.col("kafka_topic") == t) & F.col("kafka_offset").between(*span) for t, span in spans.items()])
    table = messages.sparkSession.createDataFrame(ranges, "topic string, partition int, first bigint, last bigint")
    # One row per topic partition.
    in_range = as_messages(raw.where(near)).join(F.broadcast(table), ["topic", "partition"]).where(
        F.col("offset").between(F.col("first"), F.col("last"))
    )
    return single(messages).join(in_range.select(MESSAGE_POSITION), MESSAGE_POSITION, "left_anti")


def assign_ids(rows: DataFrame, ranges: list[Range], after: int) -> DataFrame:
    """Give raw rows ids above ``after``: distinct, and increasing with the offset inside
    each topic partition.

    Each topic partition gets a block as wide as its range of offsets;
    id = after + block start + (offset - first offset) + 1. There is no sort and no
    window over the rows themselves, and a hot partition is no bottleneck.
    """
    widths = [last - first + 1 for _, _, first, last in ranges]
    blocks = [(topic, partition, start - first) for (topic, partition, first, _), start in zip(ranges, accumulate(widths, initial=0))]
    table = rows.sparkSession.createDataFrame(blocks, "kafka_topic string, partition_id int, _shift bigint")
    return (
        rows.join(F.broadcast(table), POSITION[:2])
        .withColumn("id", F.lit(after) + F.col("_shift") + F.col("kafka_offset") + 1)
        .drop("_shift")
    )


def land(messages: DataFrame, raw: DataFrame | None, after: int, now=None, ranges: list[Range] | None = None) -> DataFrame:
    """Raw rows to append for a batch of topic messages (columns of the raw table).

    ``ranges`` are the batch's ``offset_ranges`` if known.
    """
    ranges = offset_ranges(messages) if ranges is None else ranges
    rows = assign_ids(to_raw(unseen(messages, raw, ranges), now), ranges, after)
    # Sorted by position inside each file, so later duplicate checks can skip row groups.
    return rows.sortWithinPartitions(*POSITION).select(
        "id",
        "event_id",
        "event_type",
        "payload",
        *POSITION,
        "processing_status",
        "received_at",
        "processed_at",
        "error_message",
    )


def max_id(raw: DataFrame) -> int:
    row = raw.agg(F.max("id")).collect()[0][0]
    return 0 if row is None else int(row)
