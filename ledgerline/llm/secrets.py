"""Secrets in texts: strong patterns, and weak parts that count only together.

A labelled password, a cloud access key or a long hexadecimal run is reported
wherever it occurs. A user name, a service address or an unlabelled random
string is common in harmless text; it is reported only when a part that
completes it as a credential stands within reach of it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import let, stored

REACH = 200  # characters between parts of one credential, at most
MASK = "[REDACTED]"


@dataclass(frozen=True)
class Part:
    """A pattern; ``least`` is the fewest characters of its group ``group``.

    ``needs`` names the kinds of which one must be within reach; a part without
    it is a secret by itself. ``hint`` is a condition on the text that is quick to test and
    holds wherever the pattern matches. The group must also contain a match of each pattern in ``has``.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    needs: tuple[str, ...] = ()
    hint: str = ""
    has: tuple[str, ...] = ()


PARTS = (
    Part("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, hint="[:=]"),
    Part("access", r"AKIA[A-Z0-9]{16,}"),
    Part("hex", r"[0-9a-f]{24,}"),
    Part("user", r"""(?i)\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@+-]+)""", 3, 1,
         needs=("assign", "hex", "key"), hint="[:=]"),
    Part("endpoint", r"""\b(?:jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|https?)://[^\s"'<>]+""",
         needs=("assign", "access"), hint="://"),
    Part("key", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", needs=("access", "user", "endpoint"), hint="[0-9]",
         has=("[0-9]", "[A-Z]", "[a-z]")),
)
STRONG = tuple(p.kind for p in PARTS if not p.needs)


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Look for secrets in every whole text.

    Returns two tables. The first has one row per input row: ``id`` and ``key``,
    a hash of id and text. The second has one row per span found in the
    texts of a key: ``key``, ``kind``, ``start`` and ``end`` (code points, end exclusive).
    Matches of one kind do not overlap. Null texts count as empty; repeated rows
    share a key, hence their spans.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    scanned = stored(
        documents.select(
            F.col(id_column).alias("id"), F.xxhash64(F.col(id_column), F.col(text_column).cast("string")).alias("key"),
            F.concat(*[_matches(text, part) for part in PARTS]).alias("matches"),
        ),
        "secret-parts",
    )
    rows = scanned.filter(F.size("matches") > 0).dropDuplicates(["key"]).select("key", F.inline("matches"))
    before = Window.partitionBy("key", "kind").orderBy("place")
    spans = rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before)).filter("valid").select(
        "key", "kind", (F.col("end") - F.col("size")).alias("start"), "end"
    )
    spans = stored(spans, "secret-spans")
    strong = spans.filter(F.col("kind").isin(*STRONG))
    weak = _near(spans.filter(~F.col("kind").isin(*STRONG)), strong, 0, F.lit(True), "left_anti")
    every = strong.unionByName(weak)
    completes = F.lit(False)
    for part in PARTS:
        if part.needs:
            completes = completes | ((F.col("kind") == part.kind) & F.col("near_kind").isin(*part.needs))
    return scanned.select("id", "key"), strong.unionByName(_near(weak, every, REACH, completes, "left_semi"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of an array of (start, order, end, kind), in order, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_by_document(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``counts`` of each kind of span and ``spans``, an array in order of start."""
    keys, spans = find_secrets(documents, id_column, text_column)
    order = F.array_position(F.array(*[F.lit(part.kind) for part in PARTS]), F.col("kind")).cast("int")
    entry = F.struct("start", order.alias("order"), "end", "kind")
    found = spans.groupBy("key").agg(F.array_sort(F.collect_list(entry)).alias("spans"))
    return keys.join(found, "key", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")).alias("spans"),
    )


def without_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", mask: str = MASK) -> DataFrame:
    """All documents, with every secret in the text replaced by ``mask``; other columns stay as they are."""
    _, spans = find_secrets(documents, id_column, text_column)
    earlier = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        spans.withColumn("after", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy("key").agg(
            F.array_sort(F.collect_list(F.when((F.col("start") >= F.col("after")), F.struct("after", "start")))).alias("_kept"),
            F.max("end").alias("_tail"),
        ).withColumnRenamed("key", "_key")
    )
    cuts, text = stored(cuts, "secret-cuts"), documents[text_column]
    kept = F.transform(cuts["_kept"], lambda k: F.substring(text, (k["after"] + 1).cast("int"), (k["start"] - k["after"]).cast("int")))
    clean = F.concat(F.array_join(kept, mask), F.lit(mask), F.substring(text, (cuts["_tail"] + 1).cast("int"), F.length(text)))
    masked = F.when(cuts["_key"].isNull(), text).otherwise(clean).alias(text_column)
    same = F.xxhash64(documents[id_column], text.cast("string")) == cuts["_key"]
    return documents.join(cuts, same, "left").select(*[masked if c == text_column else documents[c] for c in documents.columns])


def _matches(text: Column, part: Part) -> Column:
    """The matches of a pattern in order: length of the text before each, its own length, and whether it is long enough.

    A regular expression tells what it matches but not where, so places come
    from the lengths of the pieces between the matches.
    """
    none = F.array().cast("array<struct<kind:string,place:int,gap:int,size:int,valid:boolean>>")

    def described(found: Column) -> Column:
        pieces = F.split(text, part.pattern, -1)
        values = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.group)) if part.group else found
        joined = F.transform(
            F.arrays_zip(found.alias("match"), F.slice(pieces, 1, F.size(found)).alias("piece"), values.alias("value")),
            lambda m, i: F.struct(
                F.lit(part.kind).alias("kind"), i.alias("place"), F.length(m["piece"]).alias("gap"),
                F.length(m["match"]).alias("size"),
                reduce(Column.__and__, [m["value"].rlike(p) for p in part.has], F.length(m["value"]) >= part.least).alias("valid"),
            ),
        )
        return F.when(F.size(found) > 0, joined).otherwise(none)

    matches = let(F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0)), described)
    return F.when(text.rlike(part.hint), matches).otherwise(none) if part.hint else matches


def _near(spans: DataFrame, others: DataFrame, reach: int, condition: Column, how: str) -> DataFrame:
    """Spans with (or, for an anti join, without) another one of the same text within ``reach`` that meets the condition.

    Both sides are laid out in blocks of text, so only spans of the same block are compared.
    """
    block = max(reach, 500)
    ours = spans.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor(F.col("end") / block))))
    theirs = others.select(
        F.col("key").alias("near_key"), F.col("kind").alias("near_kind"), F.col("start").alias("near_start"), F.col("end").alias("near_end"),
        F.explode(F.sequence(
            F.floor(F.greatest(F.col("start") - reach, F.lit(0)) / block), F.floor((F.col("end") + reach) / block)
        )).alias("near_block"),
    )
    close = (
        (F.col("key") == F.col("near_key")) & (F.col("block") == F.col("near_block"))
        & (F.col("start") < F.col("near_end") + reach) & (F.col("near_start") < F.col("end") + reach) & condition
    )
    found = ours.join(theirs, close, "left_semi").drop("block").distinct()
    return found if how == "left_semi" else spans.join(found, ["key", "kind", "start", "end"], "left_anti")
