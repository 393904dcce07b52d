"""Text statistics, and quality rules learned from labelled documents.

The rules form a decision list: conjunctions of thresholds on the statistics,
each of which recognises a kind of bad document. Sequential covering grows one rule at a
time on the labelled documents that no earlier rule covers, cuts it back on documents set aside for this,
and stops when no further rule is precise enough. The result is a plain Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import SPACE, let, stored

SYMBOLS = "#*$%&|<>"

# Statistics that rules may test, as expressions over the columns of text_statistics().
FEATURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "copied_lines": "double(n_dup_lines)",
}
BINS = 20
PRECISION = 0.95  # share of bad documents among those that a rule covers, at least
SUPPORT = 5  # bad documents that a rule covers, at least


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def text_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts over each whole text; all are 0 for a null or empty one. One row per input row."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    counts = let(words, lambda w: F.struct(F.size(w).cast("long").alias("words"), _repeated_words(w).alias("repeated")))
    return documents.select(
        F.col(id_column).alias("id"),
        counts.alias("counts"),
        (F.length(text) - F.length(F.regexp_replace(text, f"[^{SPACE}]+", ""))).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^!]+", "")).cast("long").alias("n_exclamations"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
    ).select(
        "id", F.col("counts.words").alias("n_words"), "word_chars", "n_symbols", "n_exclamations", "n_dup_lines",
        F.col("counts.repeated").alias("n_repeat_words"),
    )


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words that the text has more than once."""
    windows = F.when(
        F.size(words) >= 3,
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.shiftright(F.xxhash64(words[i], words[i + 1], words[i + 2]), 1)),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        # One sorted list of numbers that hold the hash and, in place of its last digits, the window's position.
        n = F.size(hashes).cast("long")
        marked = F.sort_array(F.transform(hashes, lambda h, i: h - F.pmod(h, n) + i))

        def positions(order: Column) -> Column:
            same = lambda a, b: a - F.pmod(a, n) == b - F.pmod(b, n)
            twice = F.filter(order, lambda x, k: F.coalesce(same(x, F.get(order, k - 1)), F.lit(False)) | F.coalesce(same(x, F.get(order, k + 1)), F.lit(False)))
            return F.sort_array(F.transform(twice, lambda x: F.pmod(x, n)))

        def total(at: Column) -> Column:
            new = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
            return F.aggregate(new, F.lit(0).cast("long"), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(hashes)) == n, F.lit(0).cast("long")).otherwise(let(let(marked, positions), total))

    return let(windows, covered)


def learn_rules(statistics: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality",
                most_rules: int | None = None, most_conditions: int | None = None) -> list[Rule]:
    """Rules that recognise documents labelled 0, learned from all labelled documents.

    Labels other than 0 and 1 are ignored. Without enough bad documents there is no rule. Learning ends when no
    further rule is precise enough, or at ``most_rules``; a rule grows while that helps, or to ``most_conditions``.
    """
    known = labels.filter(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("labelled"), (F.col(label_column) == 0).alias("bad"))
    table = statistics.join(known, F.col("id") == F.col("labelled")).drop("labelled")
    table = stored(table.withColumn("prunes", F.pmod(F.xxhash64("id"), F.lit(3)) == 0), "quality-labelled")
    shares = [i / BINS for i in range(1, BINS)]
    cuts = table.agg(*[
        F.array_union(F.percentile_approx(F.expr(e), shares), F.percentile_approx(F.when(F.col("bad"), F.expr(e)), shares)).alias(f)
        for f, e in FEATURES.items()
    ]).first()
    values = {f: sorted({c for c in cuts[f] or () if c is not None}) for f in FEATURES}
    cuts = {f: [(low + high) / 2 for low, high in zip(v, v[1:])] for f, v in values.items()}  # halfway, far from either side
    bins = F.array(*[F.struct(F.lit(f).alias("feature"), _bin(F.expr(FEATURES[f]), cuts[f]).alias("bin")) for f in FEATURES])
    table = stored(table.withColumn("bins", bins), "quality-binned")
    rules: list[Rule] = []
    left = table
    while most_rules is None or len(rules) < most_rules:
        rule = _pruned(left.filter("prunes"), _grown(left.filter("not prunes"), cuts, most_conditions))
        if not rule:
            break
        rules.append(rule)
        left = left.filter(~covers(rule))
    return rules


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of the cuts lie below the value."""
    return sum(((value > cut).cast("int") for cut in cuts), F.lit(0))


def covers(rule: Rule) -> Column:
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def verdict(rules: list[Rule]) -> Column:
    """The first rule that covers a row of statistics, as text; null if none does."""
    column = F.lit(None).cast("string")
    for rule in reversed(rules):
        column = F.when(covers(rule), F.lit(" and ".join(map(str, rule)))).otherwise(column)
    return column


def _grown(rows: DataFrame, cuts: dict[str, list[float]], most: int | None) -> Rule:
    """Add the condition that gains most information about bad documents, until hardly a good one is covered."""
    rule: Rule = ()
    while most is None or len(rule) < most:
        counts = rows.filter(covers(rule)).select("bad", F.inline("bins")).groupBy("feature", "bin").agg(
            F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
        ).collect()
        by_feature = {f: sorted((r.bin, r.bad, r.good) for r in counts if r.feature == f) for f in FEATURES}
        bad, good = (sum(r[i] for r in next(iter(by_feature.values()))) for i in (1, 2))
        if bad < SUPPORT or not good:
            break
        options = []
        for feature, histogram in by_feature.items():
            for at, cut in enumerate(cuts[feature]):
                low = [sum(r[i] for r in histogram if r[0] <= at) for i in (1, 2)]
                for above, (b, g) in ((False, low), (True, (bad - low[0], good - low[1]))):
                    if b >= SUPPORT and g < good:
                        gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good)))
                        options.append((gain, feature, above, cut))
        if not options or max(options)[0] <= 0:
            break
        _, feature, above, cut = max(options)
        rule += (Condition(feature, above, cut),)
    return rule


def _pruned(rows: DataFrame, rule: Rule) -> Rule:
    """The shortest beginning of the rule that is as precise as any, on rows it wasn't grown on; none if too imprecise."""
    if not rule:
        return ()
    starts = [rule[: i + 1] for i in range(len(rule))]
    counts = rows.agg(*[F.count_if(covers(s) & c) for s in starts for c in (F.col("bad"), ~F.col("bad"))]).first()
    worth = [(counts[2 * i] / max(1, counts[2 * i] + counts[2 * i + 1]), -i) for i in range(len(starts)) if counts[2 * i] >= SUPPORT / 2]
    if not worth or max(worth)[0] < PRECISION:
        return ()
    return starts[-max(worth)[1]]
