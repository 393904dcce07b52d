"""Connected components of links between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component: columns ``node``, ``root``.

    ``links`` has columns ``a`` and ``b``. Alternates two contractions until the
    links no longer change: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Stars remain, one per
    component. Nodes without links are absent.
    """
    links = _tidy(links)
    before = None
    while True:
        links = stored(_contract(_contract(links, larger=True), larger=False), "components")
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    around = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger:
        around = around.union(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = around.groupBy("node").agg(F.min("near").alias("low")).select(
        "node", F.least("node", "low").alias("low")
    )
    moved = around.join(least, "node")
    if larger:
        moved = moved.filter("near > node")
    moved = moved.select(F.col("near").alias("a"), F.col("low").alias("b"))
    return _tidy(moved if larger else moved.union(least.select(F.col("node").alias("a"), F.col("low").alias("b"))))
