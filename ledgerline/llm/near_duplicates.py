"""Join of documents whose sets of word shingles have a high Jaccard similarity.

Two sets of n and m shingles link when they share at least
T = percent (n + m) / (100 + percent) of them. The search counts in how many
inverted lists (one per shingle) two documents occur together. Each document
merges only its short lists, the rarest shingles, just enough of them that a
partner cannot miss them all; the long lists are not merged but probed by binary
search in the partner's sorted shingles.

The work stays in proportion to the input on large groups of copies:

- equal shingle sets are one class, whatever the number of documents;
- a class with too many shingles that nobody shares has no partner and leaves early;
- each list first pairs its members with a single one of them. Members that
  this links belong together, so later only members of different
  components are paired, as far as their positions in the lists allow a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import components
from ledgerline.llm.shared import small_side, stored
from ledgerline.llm.shingles import WIDTH, list_array, shingles, slices, text_bytes, word_hashes

PERCENT = 80


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal shingle sets.

    Returns one row per input row: the id column, ``n_shingles`` (size of the
    set) and ``component_id`` (smallest id of the group). A text of fewer than
    ``width`` words is one shingle. A null, empty or blank text has no shingle,
    links with nothing and keeps its own id. Repeated rows are copies. A null
    id takes part, but is a component's id only where no member has another.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = docs.schema["id"].dataType
    signed = stored(_shingled(docs, id_type, width, percent, low_only=True), "shingle-signatures")
    candidates = stored(_may_have_partner(signed, percent), "near-duplicate-candidates")
    texts = docs.join(small_side(candidates.select(F.col("id").alias("wanted"))), F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = stored(_shingled(texts, id_type, width, percent, low_only=False).dropDuplicates(["set_id"]), "shingle-sets")
    lists = stored(_short_lists(sets, percent), "short-lists")
    links = stored(_linked(_pairs_with_pivots(lists, percent), sets, percent), "links")
    roots = stored(components(links), "roots")
    more = stored(_linked(_pairs_across(lists, roots, percent), sets, percent), "links")
    if not more.isEmpty():
        roots = stored(components(links.union(more)), "roots")
    classes = signed.filter("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("least"))
    groups = classes.join(roots, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id"))
    named = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    member = groups.filter("node is not null").join(named, "root").select("set_id", "component_id")
    single = groups.filter("node is null").select("set_id", F.col("least").alias("component_id"))
    return signed.join(member.union(single), "set_id", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def one_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      **options) -> DataFrame:
    """Documents without their near copies, with all columns: the smallest id of each group stays.

    Of rows that repeat a document's id and text, one stays. Documents without words all stay.
    """
    key = F.xxhash64(F.col(id_column), F.col(text_column).cast("string"))
    rows = documents.select(F.struct(F.col(id_column).alias("id"), key.alias("key")).alias("row"), F.col(text_column).alias("text"))
    groups = stored(near_duplicate_groups(rows, "row", "text", **options).filter("n_shingles > 0"), "near-duplicates")
    copies = small_side(groups.filter("not row <=> component_id").select(F.col("row.key").alias("key")).distinct())
    first = documents.join(copies, key == copies["key"], "left_anti")
    repeated = groups.filter("row <=> component_id").groupBy("row.key").count().filter("count > 1").select("key")
    if repeated.isEmpty():
        return first
    repeated = small_side(repeated)
    once = first.join(repeated, key == repeated["key"], "left_semi").dropDuplicates([id_column, text_column])
    return first.join(repeated, key == repeated["key"], "left_anti").unionByName(once)


def allowed(n: Column | int, percent: int) -> Column | int:
    """How many of a set's ``n`` shingles a linked set may lack."""
    return F.floor(n * (100 - percent) / 100).cast("long") if isinstance(n, Column) else n * (100 - percent) // 100


def _shingled(docs: DataFrame, id_type: T.DataType, width: int, percent: int, low_only: bool) -> DataFrame:
    """Id, size, fingerprint and sorted shingle hashes of each text.

    With ``low_only``, just the lowest hashes, half as many again as a linked set may lack.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [np.unique(shingles(w, width)) for w in word_hashes(text_bytes(batch.column(1)))]
            prints = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "big", signed=True) for s in sets]
            sizes = [len(s) for s in sets]
            if low_only:
                sets = [s[: (k := allowed(len(s), percent)) + k // 2 + 1] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), list_array(sets)],
                ["id", "n_shingles", "set_id", "shingles"],
            )

    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.LongType()), T.StructField("shingles", T.ArrayType(T.LongType())),
    ])
    return docs.mapInArrow(run, schema)


def _may_have_partner(signed: DataFrame, percent: int) -> DataFrame:
    """Classes of which not too many of the lowest shingles occur in no other class.

    A linked set lacks at most ``allowed`` shingles of this one, so more lone
    ones rule out every partner. A lone shingle has equal smallest and
    largest class, which needs no list of classes.
    """
    full = signed.filter("n_shingles > 0")
    alone = (
        full.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
        .filter("set_id = last").groupBy("set_id").agg(F.count("*").alias("alone"))
    )
    classes = full.groupBy("set_id").agg(F.min("id").alias("id"), F.min("n_shingles").alias("n"))
    return classes.join(alone, "set_id", "left").filter(
        F.coalesce("alone", F.lit(0)) <= allowed(F.col("n"), percent)
    ).select("id", "set_id")


def _short_lists(sets: DataFrame, percent: int) -> DataFrame:
    """Members of the inverted lists that each set merges: its rarest ``allowed + 1`` shingles.

    ``position`` is the place of the shingle in the set, by frequency, then
    hash. Shingles of one set only come first and have no list here.
    """
    every = sets.select("set_id", F.col("n_shingles").alias("n"), F.explode("shingles").alias("shingle"))
    frequency = every.groupBy("shingle").agg(F.count("*").alias("frequency")).filter("frequency > 1")
    own = Window.partitionBy("set_id")
    return (
        every.join(frequency, "shingle")
        .withColumn("alone", F.col("n") - F.count("*").over(own))
        .withColumn("position", F.col("alone") + F.row_number().over(own.orderBy("frequency", "shingle")) - 1)
        .filter(F.col("position") <= allowed(F.col("n"), percent))
        .select("shingle", "set_id", "n", "alone", "position")
    )


def _reachable(n: Column, position: Column, m: Column, other: Column, percent: int) -> Column:
    """Whether sets that first meet at these positions can still share enough shingles."""
    return F.least(n - position, m - other) * (100 + percent) >= (n + m) * percent


def _pairs_with_pivots(lists: DataFrame, percent: int) -> DataFrame:
    """Each list's members, paired with the member that has the smallest share of lone shingles."""
    pivots = lists.groupBy("shingle").agg(
        F.min(F.struct((F.col("alone") / F.col("n")).alias("loose"), "set_id", "n", "position")).alias("pivot")
    )
    return (
        lists.join(pivots, "shingle")
        .filter(F.col("set_id") != F.col("pivot.set_id"))
        .filter(_reachable(F.col("n"), F.col("position"), F.col("pivot.n"), F.col("pivot.position"), percent))
        .select(F.col("set_id").alias("a"), F.col("pivot.set_id").alias("b"))
        .distinct()
    )


def _pairs_across(lists: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of a list's members from different components that may still link."""
    placed = (
        lists.join(roots, F.col("set_id") == F.col("node"), "left")
        .withColumn("root", F.coalesce("root", "set_id"))
        .select("shingle", "set_id", "n", "position", "root")
    )
    # Members outside the component of the list's least loose one look for partners. None can link with a
    # smaller set than the list has, so a member that this size already rules out is dropped before pairing.
    mixed = placed.groupBy("shingle").agg(
        F.min("root").alias("main"), F.max("root").alias("last"), F.min("n").alias("smallest")
    ).filter("main <> last")
    members = placed.join(mixed, "shingle").filter(
        (F.col("n") - F.col("position")) * (100 + percent) >= (F.col("n") + F.col("smallest")) * percent
    )
    odd = members.filter("root <> main").select(
        "shingle", *[F.col(c).alias(f"{c}_a") for c in ("set_id", "n", "position", "root")]
    )
    return (
        odd.join(members, "shingle")
        .filter("root_a <> root and (root = main or set_id_a < set_id)")
        .filter(_reachable(F.col("n_a"), F.col("position_a"), F.col("n"), F.col("position"), percent))
        .select(F.col("set_id_a").alias("a"), F.col("set_id").alias("b"))
        .distinct()
    )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that share enough shingles, counted by binary search of one set in the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            one, two = batch.column(2), batch.column(3)
            keep = [_similar(one[i].values.to_numpy(), two[i].values.to_numpy(), percent) for i in range(batch.num_rows)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    first = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("one"))
    second = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("two"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "one", "two")
    return both.mapInArrow(run, "a long, b long")


def _similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    if len(one) > len(two):
        one, two = two, one
    at = np.minimum(np.searchsorted(two, one), len(two) - 1)
    shared = int(np.count_nonzero(two[at] == one))
    return shared * 100 >= percent * (len(one) + len(two) - shared)
