"""Mixing document sources to target weights by pivotal dependent rounding.

A source's target divided by its size is the number of copies that each of its
documents should have on average. The whole part is certain. The fractional
parts are rounded in pairs: one document hands mass to the other, at random,
until one of them has a whole number; the other goes on to the next pair. So the
number of copies of a source hardly differs from what was asked, and as partners
have similar sizes, neither does the number of words. Pairs are formed in small
groups whose leftovers meet in larger groups, up to the whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import WORD, small_side, stored
from ledgerline.llm.sharding import numbered

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
_GROUP = 4096  # documents of all sources that share a first group's hash; its members of one source and size are fewer
_FAN_IN = 64  # groups whose leftovers meet in the next round
_FEW = 1000  # in a source of fewer units single ones weigh much: of several attempts, the nearest to the target counts
_TRIES = 16
_KEYS = ["source", "source_size", "target", "attempt"]
_SLACK = 1e-9  # parts this close to a whole number are whole


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed(units: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Number of copies of each unit (columns ``id``, ``source``, ``size``) in the mix.

    The sources, in the order of their names' code points with null last, weigh
    ``weights``, repeating. They share the total size by weight, but none gets
    over ``most`` times its own size; the others share what this leaves over.
    Returns one row per input row with ``source_size``, ``target`` and
    ``copies`` added. A null size counts as 0. Units of size 0 may be copied,
    which adds nothing; a source of size 0 has target 0 and no copies. Equal
    input gives equal output, however it is partitioned, unless equal rows
    are repeated: these are interchangeable.
    """
    units = units.select("id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    # Equal rows are told apart by a number, so that they spread over the groups like others.
    units = numbered(units.withColumn("key", F.xxhash64("id", "source", "size")), "key", "repeat").drop("key")
    units = stored(units, "mix-units")
    targets = stored(_targets(units, weights, most), "mix-targets").withColumnRenamed("source", "name")
    asked = units.join(small_side(targets), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    average = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(average + _SLACK)
    tries = F.sequence(F.lit(0), F.when(F.col("units") < _FEW, _TRIES - 1).otherwise(0))
    open_units = asked.withColumn("attempt", F.explode(tries)).select(
        *_KEYS,
        F.struct(
            "size", F.xxhash64("id", "size", "repeat", "attempt").alias("hash"), "id", whole.cast("long").alias("copies"),
            F.greatest(average - whole, F.lit(0.0)).alias("part"),
        ).alias("unit"),
    )
    settled = []
    buckets = max(1, units.count() // _GROUP)
    while True:
        size_class = F.floor(F.log2(F.col("unit.size") + 1) * 4)
        open_units, done = _round([size_class, F.pmod("unit.hash", F.lit(buckets))], open_units)
        settled.append(done)
        if buckets == 1:
            break
        buckets = max(1, buckets // _FAN_IN)
    last, done = _round([], open_units)
    chance = _chance(F.col("unit.hash"), F.lit(0))
    last = last.withColumn("unit", F.col("unit").withField("copies", F.col("unit.copies") + (chance < F.col("unit.part")).cast("long")))
    for more in (done, last):
        settled.append(more)
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    taken = result.groupBy(*_KEYS).agg(F.sum(F.col("unit.size") * F.col("unit.copies")).alias("taken"))
    best = taken.groupBy(F.col("source").alias("of")).agg(F.min(F.struct(F.abs(F.col("taken") - F.col("target")), "attempt"))["attempt"].alias("best"))
    best = small_side(stored(best, "mix-attempts"))
    return result.join(best, F.col("source").eqNullSafe(F.col("of")) & (F.col("attempt") == F.col("best"))).select(
        "unit.id", "source", "unit.size", "source_size", "target", "unit.copies"
    )


def mixed_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source", **options) -> DataFrame:
    """The documents in the mix, each as often as it has copies, numbered from 1 by a last column ``copy``.

    Rows with equal id, text and source are one unit and have equal copies.
    """
    text = F.col(text_column).cast("string")
    key = F.xxhash64(F.col(id_column), text, F.col(source_column))
    units = documents.select(key.alias("id"), F.col(source_column).alias("source"), word_count(text).alias("size"))
    units = units.groupBy("id").agg(F.first("source").alias("source"), F.sum("size").alias("size"))
    copies = stored(mixed(units, **options).filter("copies > 0").select(F.col("id").alias("_key"), F.col("copies").alias("_copies")), "mix-copies")
    copies = small_side(copies)
    number = F.explode(F.sequence(F.lit(1), copies["_copies"].cast("int"))).alias("copy")
    return documents.join(copies, key == copies["_key"]).select(*[documents[c] for c in documents.columns if c != "copy"], number)


def _targets(units: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Size and target of each source; the windows and sums see one row per source."""
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = stored(sources.withColumn("weight", weight), "mix-sources")
    limit = F.col("source_size") * most
    share, full = 0.0, -1  # words per unit of weight; sources at their limit
    while True:
        is_full = limit <= F.col("weight") * share
        row = sources.agg(
            F.sum("source_size").alias("total"), F.count_if(is_full).alias("full"),
            F.sum(F.when(is_full, limit).otherwise(0)).alias("given"),
            F.sum(F.when(is_full, 0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if row.full == full or not row.weight:
            break
        full, share = row.full, (row.total - row.given) / row.weight
    target = F.least(limit.cast("double"), F.col("weight") * share)
    return sources.select("source", "source_size", "units", target.alias("target"))


def _chance(*of: Column) -> Column:
    """A number from 0 to 1 that depends on the arguments alone."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 52)) / (1 << 52)


def _round(within: list[Column], open_units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Round the units of each source and group; returns each group's leftover, and the settled units."""
    named = [c.alias(f"group_{i}") for i, c in enumerate(within)]
    grouped = open_units.select("*", *named).groupBy(
        *_KEYS, *(f"group_{i}" for i in range(len(within)))
    ).agg(F.sort_array(F.collect_list("unit")).alias("units"))
    kind = open_units.schema["unit"].dataType.simpleString()
    start = F.struct(F.col("units")[0].alias("left"), F.array().cast(f"array<{kind}>").alias("done"))
    folded = F.aggregate(F.slice("units", 2, F.greatest(F.size("units") - 1, F.lit(0))), start, _pair)
    result = stored(grouped.select(*_KEYS, folded.alias("result")), "mix-round")
    return result.select(*_KEYS, F.col("result.left").alias("unit")), result.select(*_KEYS, F.explode("result.done").alias("unit"))


def _pair(state: Column, other: Column) -> Column:
    """Move mass between the leftover unit and the next one until one of them is whole."""
    left = state["left"]
    total = left["part"] + other["part"]
    chance = _chance(left["hash"], other["hash"])
    over = total >= 1 - _SLACK
    # Below 1, one of them gets everything; else one becomes 1 and the other keeps the rest.
    left_gains = F.when(over, chance * (2 - total) < 1 - other["part"]).otherwise(chance * total < left["part"])
    rest = F.greatest(total - 1, F.lit(0.0))

    def whole(unit: Column, copies: Column | int) -> Column:
        return F.struct(
            unit["size"].alias("size"), unit["hash"].alias("hash"), unit["id"].alias("id"),
            (unit["copies"] + copies).alias("copies"), F.lit(0.0).alias("part"),
        )

    def partly(unit: Column, part: Column) -> Column:
        return F.struct(
            unit["size"].alias("size"), unit["hash"].alias("hash"), unit["id"].alias("id"),
            unit["copies"].alias("copies"), part.alias("part"),
        )

    settled = (
        F.when(over & left_gains, whole(left, 1)).when(over, whole(other, 1))
        .when(left_gains, whole(other, 0)).otherwise(whole(left, 0))
    )
    goes_on = (
        F.when(over & left_gains, partly(other, rest)).when(over, partly(left, rest))
        .when(left_gains, partly(left, total)).otherwise(partly(other, total))
    )
    return F.struct(goes_on.alias("left"), F.array_append(state["done"], settled).alias("done"))
