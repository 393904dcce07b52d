"""Verdicts on URLs: a list of known hosts and paths, extended by association rules.

URLs that the list blocks serve as labelled examples. FP-growth finds
combinations of URL tokens that go with them; those that are frequent and
reliable enough judge the URLs that the list doesn't know. URLs without a
verdict count as harmless here, so that a combination is not blocked merely
because the list knows few other URLs like it.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import stored

SUPPORT = 0.002  # share of the URLs that hold a combination and are blocked, at least
CONFIDENCE = 0.9  # share of blocked URLs among those that hold it, at least
BLOCKED = "verdict:block"


@dataclass(frozen=True)
class ListRule:
    """A verdict on a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    block: bool

    def __str__(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    pattern = "://([^/?#]*)([^?#]*)"
    parts = [F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], string.ascii_uppercase, string.ascii_lowercase), parts[1]


def judged(pages: DataFrame, rules: list[ListRule], id_column: str = "page_id", url_column: str = "url",
           support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Judge every URL: the longest list rule that fits decides, else the mined combinations, else it is allowed.

    Returns one row per input row: the id, ``host``, ``path``, ``rule`` (null if
    no list rule fits), ``verdict`` and ``tokens``.
    """
    host, path = host_and_path(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    rule, blocked = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for r in sorted(rules, key=lambda r: len(str(r))):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, blocked = F.when(fits, F.lit(str(r))).otherwise(rule), F.when(fits, F.lit(r.block)).otherwise(blocked)
    urls = stored(urls.select("id", "host", "path", rule.alias("rule"), blocked.alias("blocked"), _tokens().alias("tokens")), "judged-urls")
    mined = mined_combinations(urls, support, confidence)
    unknown = urls.filter("rule is null").select("tokens").distinct()
    # A combination is looked up by its first token only; the condition compares the others.
    held = F.size(F.array_except("combination", "tokens")) == 0
    caught = unknown.select("tokens", F.explode("tokens").alias("token")).join(
        mined.withColumn("key", F.col("combination")[0]), (F.col("token") == F.col("key")) & held, "left_semi"
    ).select(F.col("tokens").alias("caught")).distinct()
    known = urls.filter("rule is not null").select("*", F.col("blocked").alias("block"))
    others = urls.filter("rule is null").join(caught, F.col("tokens") == F.col("caught"), "left").withColumn("block", F.col("caught").isNotNull())
    return known.unionByName(others.drop("caught")).select(
        F.col("id").alias(id_column), "host", "path", "rule", F.when(F.col("block"), "block").otherwise("allow").alias("verdict"), "tokens"
    )


def mined_combinations(urls: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Token combinations (column ``combination``, sorted) that go with ``blocked``, without those that hold a smaller one."""
    baskets = urls.select(F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.filter(F.col("consequent")[0] == BLOCKED).select(F.sort_array("antecedent").alias("combination"))
    rules = stored(rules, "url-combinations")
    smaller = rules.select(F.col("combination").alias("part"), F.col("combination")[0].alias("key"))
    holds = (F.size("part") < F.size("combination")) & (F.size(F.array_except("part", "combination")) == 0)
    larger = rules.select("combination", F.explode("combination").alias("token")).join(
        smaller, (F.col("token") == F.col("key")) & holds, "left_semi"
    ).select("combination").distinct()
    return rules.join(larger, "combination", "left_anti")


def _tokens() -> Column:
    """Host labels and their words, and the names in the path; numbers say nothing about other pages."""
    labels = F.split("host", r"\.")
    words = F.flatten(F.transform(labels, lambda label: F.split(label, "-")))
    names = F.transform(F.split("path", "[/.]"), lambda name: F.concat(F.lit("/"), name))
    every = F.concat(labels, words, names)
    return F.sort_array(F.array_distinct(F.filter(every, lambda t: t.rlike("[^0-9/]"))))
