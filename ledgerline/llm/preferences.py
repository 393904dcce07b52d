"""Training examples from pairs of a preferred and a rejected conversation.

The turns that both begin with are rendered once, as the prompt. What follows is
rendered for each of the two, with the character ranges that the loss should count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def preference_examples(chosen: DataFrame, rejected: DataFrame, pair_column: str = "pair_id") -> DataFrame:
    """Render pairs of conversations, given as turns: ``pair_column``, ``turn``, ``role`` and ``text``.

    Returns per pair: the pair's id, ``n_prompt_turns``, ``prompt``, ``chosen``, ``rejected``, and
    ``chosen_mask`` and ``rejected_mask``, ranges (start, end) of the characters to train on:
    the assistant's words and the mark that ends its turn. Turns are ordered by ``turn``, null
    first; equal ones by role and text; a repeated turn counts once. Null roles and texts are
    empty. Pairs of which a side is missing or has nothing to train on after the common
    turns are left out.
    """
    turns = _numbered(chosen, pair_column, "chosen").unionByName(_numbered(rejected, pair_column, "rejected"))
    # A place belongs to the prompt if both sides have the same turn there and at all earlier places.
    differs = turns.groupBy("pair", "place").agg(
        F.count("*").alias("sides"), F.min("rendered").alias("one"), F.max("rendered").alias("other")
    ).filter("sides = 1 or one <> other").groupBy("pair").agg(F.min("place").alias("first"))
    placed = turns.join(differs, "pair").withColumn(
        "part", F.when(F.col("place") >= F.col("first"), F.col("side")).when(F.col("side") == "chosen", "prompt")
    ).filter("part is not null")
    before = Window.partitionBy("pair", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("start", F.coalesce(F.sum(F.length("rendered")).over(before), F.lit(0)))
    mask = F.struct((F.col("start") + F.col("head")).alias("start"), (F.col("start") + F.length("rendered") - 1).alias("end"))

    def text(part: str) -> Column:
        rows = F.array_sort(F.collect_list(F.when(F.col("part") == part, F.struct("place", "rendered"))))
        return F.array_join(F.transform(rows, lambda r: r["rendered"]), "").alias(part)

    def trained(part: str) -> Column:
        rows = F.collect_list(F.when((F.col("part") == part) & (F.col("role") == TRAINED_ROLE), mask))
        return F.array_sort(rows).alias(f"{part}_mask")

    return placed.groupBy("pair").agg(
        F.count_if(F.col("part") == "prompt").alias("n_prompt_turns"), text("prompt"), text("chosen"), text("rejected"),
        trained("chosen"), trained("rejected"),
    ).filter("size(chosen_mask) > 0 and size(rejected_mask) > 0").withColumnRenamed("pair", pair_column)


def _numbered(turns: DataFrame, pair_column: str, side: str) -> DataFrame:
    """The turns of one side with their places from 0 and their rendered text.

    ``<|im_start|>`` and ``<|im_end|>`` delimit turns, so a text can't contain them: a space takes them apart.
    """
    clean = lambda c: F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")
    rows = turns.select(
        F.col(pair_column).alias("pair"), F.col("turn").alias("turn"), clean("role").alias("role"), clean("text").alias("text")
    ).filter("pair is not null").distinct()
    head = F.concat(F.lit("<|im_start|>"), F.col("role"), F.lit("\n"))
    place = F.row_number().over(Window.partitionBy("pair").orderBy("turn", "role", "text")) - 1
    return rows.select(
        "pair", F.lit(side).alias("side"), place.alias("place"), "role", F.length(head).alias("head"),
        F.concat(head, F.col("text"), F.lit("<|im_end|>\n")).alias("rendered"),
    )
