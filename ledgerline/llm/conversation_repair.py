"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A well-formed conversation is empty, or a system turn at most and then exchanges of a user and an assistant turn:

    conversation -> (nothing) | exchanges | system exchanges
    exchanges    -> exchange | exchanges exchange
    exchange     -> user assistant

The parser follows all cheapest readings of the turns at once. A turn is kept, given another role, or deleted, and
missing turns are inserted, each at its cost. Readings whose stacks end in the same symbol allow the same
continuations, so of those only the cheapest stays.

Long conversations are cut into blocks that are parsed side by side, from every stack that they may begin with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import stored

RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; the last is added for a truncated turn that stays
ROLES = {"s": "system", "u": "user", "a": "assistant"}
BLOCK_BITS = 12  # a block holds up to 2**12 turns
MOST_ROWS = 10_000  # rows after which a task hands on what it has


class Stack(NamedTuple):
    """Top symbol of a parse stack, and what lies below."""

    top: str
    below: Stack | None = None


EMPTY = Stack("")
# One stack for each symbol that a stack can end in.
STACKS = {"": EMPTY, "s": Stack("s", EMPTY), "E": Stack("E", EMPTY), "u": Stack("u", EMPTY)}
COMPLETE = ("", "E")


class Reading(NamedTuple):
    """Cheapest way to a stack: its cost, the initials of its edits, and the role after each edit (- if deleted)."""

    cost: int
    edits: str
    roles: str
    stack: Stack


def push(stack: Stack, role: str) -> Stack | None:
    """The stack after a turn of ``role``, or None if the grammar doesn't allow it there."""
    if role == "s":
        return Stack("s", stack) if stack.top == "" else None
    if role == "u":
        return Stack("u", stack) if stack.top != "u" else None
    if role != "a" or stack.top != "u":
        return None
    below = stack.below  # an exchange is complete: it joins those below it
    return below if below.top == "E" else Stack("E", below)


def _offer(readings: dict[str, Reading], reading: Reading) -> bool:
    known = readings.get(reading.stack.top)
    if known is not None and known[:2] <= reading[:2]:
        return False
    readings[reading.stack.top] = reading
    return True


def _with_inserts(readings: dict[str, Reading]) -> dict[str, Reading]:
    readings, waiting = dict(readings), list(readings.values())
    while waiting:
        r = waiting.pop()
        for role in "ua":
            if (stack := push(r.stack, role)) is not None:
                longer = Reading(r.cost + INSERT, r.edits + "I", r.roles + role, stack)
                if _offer(readings, longer):
                    waiting.append(longer)
    return readings


@lru_cache(maxsize=10_000)
def parse(initials: str, faults: str, start: str = "") -> tuple[Reading, ...]:
    """Cheapest readings of some turns from a stack that ends in ``start``: one for each symbol a stack can end in then."""
    readings = {start: Reading(0, "", "", STACKS[start])}
    for initial, fault in zip(initials, faults):
        after: dict[str, Reading] = {}
        for r in _with_inserts(readings).values():
            _offer(after, Reading(r.cost + DELETE, r.edits + "D", r.roles + "-", r.stack))
            if fault in "bd":
                continue
            extra = CUT_OFF if fault == "t" else 0
            for edit, role, cost in (("K", initial, 0), ("R", "u", RELABEL), ("R", "a", RELABEL)):
                if (stack := push(r.stack, role)) is not None:
                    _offer(after, Reading(r.cost + cost + extra, r.edits + edit, r.roles + role, stack))
        readings = after
    return tuple(readings.values())


def repair(blocks: list[list[tuple[str, Reading]]]) -> Reading:
    """Cheapest repair of a conversation, given the readings of each of its blocks with the stack that each begins from.

    Equally cheap edits of the same turns never begin with one another, so the cheapest
    edits of a whole conversation consist of the cheapest edits of its blocks.
    """
    readings = {"": Reading(0, "", "", EMPTY)}
    for block in blocks:
        after: dict[str, Reading] = {}
        for start, part in block:
            if r := readings.get(start):
                _offer(after, Reading(r.cost + part.cost, r.edits + part.edits, r.roles + part.roles, part.stack))
        readings = after
    return min(r for top, r in _with_inserts(readings).items() if top in COMPLETE)


def _ordered(turns: DataFrame, id_column: str) -> DataFrame:
    """The turns with their ``place``, stored in order: places of a conversation follow one another within a task."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select(
        F.col(id_column).alias("id"), F.col("turn").alias("turn"), text("role").alias("role"), text("text").alias("text"),
        F.md5(text("text").cast("binary")).alias("digest"), F.monotonically_increasing_id().alias("row"),
    )
    order = ["id", "turn", "role", "digest", "row"]  # the row number splits even equal rows
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    return stored(placed.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def _marked(ordered: DataFrame) -> DataFrame:
    """Initial and first fault of every turn: b blank, d duplicate, t truncated, - none."""
    first = ordered.groupBy("id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    said = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r"))
    initial = F.substring("role", 1, 1)
    marks = ordered.select(
        "id", "turn", "place", F.when(initial.isin(*ROLES), initial).otherwise("-").alias("initial"),
        (said == "").alias("blank"), (~F.substring(said, -1, 1).isin(".", "!", "?")).alias("cut"),
    )
    fault = F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(F.col("cut"), "t").otherwise("-")
    return marks.join(first, "place", "left").select("id", "turn", "place", "initial", fault.alias("fault"))


_READINGS = "array<struct<start:string,cost:long,edits:string,roles:string,top:string>>"
_PARTS = "array<struct<place:long,turn:long,edits:string,roles:string>>"


def _parse_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["readings"] = [
            [(start, r.cost, r.edits, r.roles, r.stack.top) for start in STACKS for r in parse(initials, faults, start)]
            for initials, faults in zip(frame.initials, frame.faults)
        ]
        yield frame


def _parts(repaired: Reading, blocks: list[dict]) -> Iterator[tuple[int, int, str, str]]:
    """The edits of each block, with the place of its first turn and the number of turns that the repair has before it."""
    at = turn = 0
    for i, block in enumerate(blocks):
        end, left = at, len(block["initials"])
        while left:
            left -= repaired.edits[end] != "I"
            end += 1
        if i == len(blocks) - 1:
            end = len(repaired.edits)
        yield block["place"], turn, repaired.edits[at:end], repaired.roles[at:end]
        turn += end - at - repaired.roles.count("-", at, end)
        at = end


def _repair_conversations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for blocks in frame.blocks:
            read = [[(r["start"], Reading(r["cost"], r["edits"], r["roles"], STACKS[r["top"]])) for r in b["readings"]] for b in blocks]
            repaired, initials = repair(read), "".join(b["initials"] for b in blocks)
            illegal = sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
            rows.append((illegal, repaired.cost, repaired.edits, list(_parts(repaired, blocks))))
        frame[["illegal", "cost", "audit", "parts"]] = pd.DataFrame(rows, index=frame.index, dtype=object)
        yield frame.drop(columns=["blocks"])


def _edited_turns(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each turn of the repaired conversations: where it came from (null if inserted), and its new role if it has one."""
    for frame in frames:
        rows = []
        for id_, place, turn, edits, roles in frame.itertuples(index=False):
            for edit, role in zip(edits, roles):
                if edit != "D":
                    rows.append((id_, turn, None if edit == "I" else place, None if edit == "K" else ROLES[role]))
                    turn += 1
                place += edit != "I"
            if len(rows) > MOST_ROWS:
                yield _edited_frame(rows)
                rows = []
        yield _edited_frame(rows)


def _edited_frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["id", "turn", "place", "new_role"]).astype({"place": "Int64"})


def repaired_conversations(turns: DataFrame, id_column: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Repair every conversation, given as turns: ``id_column``, ``turn``, ``role`` and ``text``.

    Returns two tables. The first has a row per conversation: the id, ``gaps`` (missing turn numbers), the numbers of
    ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` turns (no final . ! or ?), each
    turn counting for its first fault; ``illegal`` (neighbours whose roles don't fit); ``cost`` and ``audit``, the
    initials of the edits: Keep, Rerole, Delete, Insert. Blank and duplicate turns are always deleted. Of equally cheap
    repairs the first by alphabet counts. The second table has the repaired turns: the id, ``turn`` from 0, ``role``, ``text``.

    Turns are ordered by ``turn``, null first; equal ones by role and text. Null roles and texts are empty, a null
    id is one conversation, and other columns are ignored.
    """
    ordered = _ordered(turns, id_column)
    marked = _marked(ordered)

    def joined(column: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", column))), lambda r: r[column]), "").alias(column + "s")

    # A block never holds more than 2**BLOCK_BITS turns.
    blocks = marked.groupBy("id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.min("place").alias("place"), joined("initial"), joined("fault")
    ).drop("block")
    parsed = blocks.mapInPandas(_parse_blocks, f"{_type(blocks, 'id')}, place long, initials string, faults string, readings {_READINGS}")
    gathered = parsed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "initials", "readings"))).alias("blocks"))
    repaired = stored(gathered.mapInPandas(
        _repair_conversations, f"{_type(gathered, 'id')}, illegal long, cost long, audit string, parts {_PARTS}"
    ), "repairs")
    faults = marked.groupBy("id", "turn").agg(*[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")])
    counted = faults.groupBy(F.col("id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    report = repaired.join(counted, F.col("id").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_column), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    parts = repaired.select("id", F.explode("parts").alias("part")).select("id", "part.*")
    edited = stored(parts.mapInPandas(_edited_turns, f"{_type(parts, 'id')}, turn long, place long, new_role string"), "edited-turns")
    kept = edited.filter("place is not null").join(ordered.select("place", "role", "text"), "place")
    inserted = edited.filter("place is null").select("id", "turn", F.col("new_role").alias("role"), F.lit("").alias("text"))
    result = kept.select("id", "turn", F.coalesce("new_role", "role").alias("role"), "text").unionByName(inserted)
    return report, result.withColumnRenamed("id", id_column)


def _type(df: DataFrame, column: str) -> str:
    return f"{column} {df.schema[column].dataType.simpleString()}"


def conversation_digests(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``sha256`` (hex) of each conversation's lines ``role:text``, joined by line feeds, in order of ``turn``.

    A conversation's turns pass through one task, which holds a few of them at a time.
    """
    lines = turns.select(id_column, "turn", F.concat_ws(":", "role", "text").alias("line"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest, begun = None, None, False
        for frame in frames:
            done = []
            ids = frame[id_column].astype(object).where(frame[id_column].notna(), None)
            for id_, line in zip(ids, frame.line):
                if begun and id_ == current:
                    digest.update(b"\n")
                else:
                    if begun:
                        done.append((current, digest.hexdigest()))
                    current, digest, begun = id_, hashlib.sha256(), True
                digest.update(line.encode())
            yield pd.DataFrame(done, columns=[id_column, "sha256"], dtype=object)
        if begun:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=[id_column, "sha256"], dtype=object)

    ordered = lines.repartition(id_column).sortWithinPartitions(id_column, "turn")
    return ordered.mapInPandas(run, f"{_type(lines, id_column)}, sha256 string")
