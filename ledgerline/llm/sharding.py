"""Placement of rows in a tree of regions, racks and shards.

A row descends the tree from the top. At each level every child draws a number from a hash of the row's key
and the child's path, scaled by the child's weight, and the smallest draw wins. So a
row's place depends on its key and the tree alone, and each child gets its share of the rows.
When a weight changes, rows move into or out of the subtree that holds it, and all others stay: a new region takes
rows only into itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import let, stored

# Children by name; a number is a shard's weight. All shards lie at the same depth.
Tree = Mapping[str, "Tree | float"]

# A row's place holds the number of its task above this bit.
_TASK_BIT = 33


def weight(tree: Tree | float) -> float:
    """Weight of a subtree: the sum of its shards'."""
    return sum(map(weight, tree.values())) if isinstance(tree, Mapping) else float(tree)


def depth(tree: Tree | float) -> int:
    """Number of levels below the top; fails if shards lie at different depths, or a node has no child with a weight."""
    if not isinstance(tree, Mapping):
        return 0
    depths = {depth(child) for child in tree.values()}
    if len(depths) != 1 or weight(tree) <= 0:
        raise ValueError("every node needs a child with a weight, and all shards the same depth")
    return depths.pop() + 1


def _nodes(tree: Tree, path: str = "") -> Iterator[tuple[str, Tree]]:
    yield path, tree
    for name, child in tree.items():
        if isinstance(child, Mapping) and weight(child) > 0:
            yield from _nodes(child, f"{path}/{name}")


def shard_path(key: Column, tree: Tree) -> Column:
    """Path of a key's shard, such as ``/north/rack-2/7``. A null key is a key like any other."""
    children = []
    for path, node in _nodes(tree):
        found = [F.struct(F.lit(weight(c)).alias("weight"), F.lit(f"{path}/{n}").alias("path")) for n, c in node.items() if weight(c) > 0]
        children += [F.lit(path), F.array(*found)]
    known = F.create_map(*children)

    def draw(child: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11) + 0.5) / float(2**53)
        return F.struct((-F.log(share) / child["weight"]).alias("draw"), child["path"].alias("path"))

    path = F.lit("")
    for _ in range(depth(tree)):
        path = let(path, lambda p: F.array_min(F.transform(known[p], draw))["path"])
    return path


def numbered(rows: DataFrame, group: str, name: str = "slot") -> DataFrame:
    """Add ``name``: a number from 0 without gaps inside each ``group``, in no set order.

    Rows are counted where they lie, so a group of any size is numbered by many tasks. The rows are stored
    first, because a second reading could deal them differently.
    """
    placed = stored(rows.withColumn("_place", F.monotonically_increasing_id()), "placed")
    placed = placed.withColumn("_task", F.shiftright("_place", _TASK_BIT))
    sizes = placed.groupBy(group, "_task").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("_group"), F.col("_task").alias("_of"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    inside = F.row_number().over(Window.partitionBy(group, "_task").orderBy("_place")) - 1
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_of"))
    return placed.withColumn("_inside", inside).join(starts, same).withColumn(
        name, F.col("_start") + F.col("_inside")
    ).drop("_place", "_task", "_inside", "_group", "_of", "_start")


def sharded(documents: DataFrame, tree: Tree, grown: Tree | None = None, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """Every document's shard and its slot there.

    Returns ``id``, ``size`` (UTF-8 bytes of the text), ``text_crc32``, ``path``, ``grown_path`` (in the tree
    ``grown``, else null) and ``slot``. A null text is empty. Equal ids share a shard, each row with a slot of its own. An
    empty table gives an empty result, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    key = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return numbered(documents.select(
        F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_path(key, tree).alias("path"), (shard_path(key, grown) if grown else F.lit(None).cast("string")).alias("grown_path"),
    ), "path")
