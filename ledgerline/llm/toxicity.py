"""Toxicity scores from a lexicon learned from labelled documents.

Learning finds word stems that occur in toxic documents and hardly elsewhere.
Scoring runs each word through a Levenshtein automaton intersected with the trie
of these stems, so that misspelled and inflected forms match too. Ordinary words
that happen to be one letter off a stem are learned as exceptions. A match counts
by how it was written and by its context: terms inside quotation marks or after
a verb of speech are often reported, not used. Matches are weighed against the
number of words, so that a chance match in a long text decides nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.shared import small_side, stored
from ledgerline.llm.shingles import slices

# Labelled documents used for learning, at most: enough for stems found in one of a thousand documents.
TRAINING_ROWS = 20_000
STEM_LENGTHS = range(4, 11)  # longer words are also tried as a whole
FUZZY_LENGTH = 5  # shorter stems must match exactly
LONG_LENGTH = 8  # from here on, an ending may also follow a misspelled last letter
WINDOW = 60  # characters of context on each side of a term

_WORDS = re.compile(r"[^\W_]+")
_SPEECH = re.compile(r"\b(?:said|says|wrote|writes|called|quote[ds]?|word|term)\b")
_QUOTES = "\"“”„«»"

# Kinds of match and the share of them assumed to be in toxic documents before any label is seen.
KINDS = {"exact": 0.9, "misspelled": 0.7, "exact quoted": 0.3, "misspelled quoted": 0.2}
_ASSUMED_MATCHES = 4  # an assumed share counts as so many matches
_ASSUMED_WORDS = 200  # in so many words
_RATED = 4  # matches are counted in one of so many labelled texts, with words learned from the others


@dataclass(frozen=True)
class ToxicityModel:
    """What was learned: see the fields.

    ``ordinary`` are beginnings of words in clean documents that are one edit away from a stem.
    ``rates`` has the matches per word in toxic and in clean documents, by kind.
    ``toxic`` is the share of toxic documents, ``base`` that among documents
    without a match.
    """

    stems: tuple[str, ...]
    ordinary: frozenset[str]
    rates: dict[str, tuple[float, float]]
    toxic: float
    base: float


class StemAutomaton:
    """Accepts words that start with a stem, or with something one edit away from a stem.

    If the edit concerns the last letter of a stem shorter than LONG_LENGTH, the
    word must end there: too many words share all letters but one of a short stem.

    A state is the set of (trie node, edits) that the letters read so far can
    have led to, where edits is 0, 1, or _LAST for one edit at the letter read last.
    States are built when first reached and then reused, so most words fail
    after a few dictionary lookups.
    """

    _LAST = 2

    def __init__(self, stems: tuple[str, ...]):
        self.children: list[dict[str, int]] = [{}]
        self.length: dict[int, int] = {}
        for stem in stems:
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.length[node] = len(stem)
        self.states: list[frozenset] = []
        self.exact: list[bool] = []
        self.near: list[bool] = []  # one edit away, whatever follows
        self.near_end: list[bool] = []  # one edit away if the word ends here
        self.next: list[dict[str, int]] = []
        self.numbers: dict[frozenset, int] = {}
        self.start = self._number({(0, 0)})

    def _number(self, reached: set[tuple[int, int]]) -> int:
        reached |= {(child, self._LAST) for node, edits in reached if not edits for child in self.children[node].values()}
        state = frozenset((n, e) for n, e in reached if not any((n, less) in reached for less in range(e)))
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.next.append({})
            ends = [(self.length[n], e) for n, e in state if n in self.length]
            self.exact.append(any(not e for _, e in ends))
            self.near_end.append(any(e and size >= FUZZY_LENGTH for size, e in ends))
            self.near.append(any(e and size >= (LONG_LENGTH if e == self._LAST else FUZZY_LENGTH) for size, e in ends))
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], min(edits, 1)))
            if not edits:
                reached.add((node, self._LAST))
                reached |= {(child, self._LAST) for child in self.children[node].values()}
        self.next[state][letter] = number = self._number(reached)
        return number

    def find(self, word: str) -> tuple[int, str] | None:
        """Edits (0 or 1) and the shortest beginning of ``word`` that so many edits make a stem, or None."""
        state, near = self.start, None
        for i, letter in enumerate(word, 1):
            following = self.next[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if self.exact[state]:
                return 0, word[:i]
            if near is None and self.near[state]:
                near = i
            if not self.states[state]:
                break
        if near is None and self.near_end[state]:
            near = len(word)
        return None if near is None else (1, word[:near])

    def edits(self, word: str) -> int | None:
        """0 if ``word`` starts with a stem, 1 if it does after one edit, else None."""
        found = self.find(word)
        return found and found[0]


def matches(text: str, automaton: StemAutomaton, ordinary: frozenset[str] = frozenset()) -> tuple[Counter, int]:
    """Number of matches of each kind in a text, and of its words."""
    text = text.lower()
    words = _WORDS.findall(text)
    found = {w: f for w in set(words) if (f := automaton.find(w))}
    edits = {w: e for w, (e, beginning) in found.items() if not e or beginning not in ordinary}
    if not edits:
        return Counter(), len(words)
    return Counter(
        ("misspelled" if edits[m[0]] else "exact") + (" quoted" if _is_quoted(text, m.start(), m.end()) else "")
        for m in _WORDS.finditer(text) if m[0] in edits
    ), len(words)


def _is_quoted(text: str, start: int, end: int) -> bool:
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    opened = any(q in before for q in _QUOTES) and any(q in after for q in _QUOTES)
    return opened or bool(_SPEECH.search(before[-WINDOW // 2 :]))


def learn(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the model to labelled documents: at most about ``rows`` of them, chosen by a hash of the id.

    Labels other than 0 and 1, and documents without text, are ignored. Without
    toxic examples the model has no stems and scores every document alike.
    """
    known = labels.filter(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("labelled"), F.col(label_column).cast("int").alias("toxic")
    )
    count = known.count()
    if count > rows:
        known = known.filter(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < int(1_000_000 * rows / count))
    known = small_side(known)
    texts = documents.select(F.col(id_column).alias("labelled"), F.col(text_column).cast("string").alias("text"))
    sample = stored(texts.join(known, "labelled").filter("text is not null").select("text", "toxic"), "toxicity-sample")
    rated = F.pmod(F.xxhash64("text"), F.lit(_RATED)) == 0  # copies of a text are on the same side
    found = {r.toxic: r for r in _matched(sample.filter(rated), *_lexicon(sample.filter(~rated))[:2]).groupBy("toxic").agg(
        F.count("*").alias("n"), F.count_if(_no_match()).alias("unmatched"), F.sum("words").alias("words"),
        *(F.sum(_matches_of(kind)).alias(kind) for kind in KINDS),
    ).collect()}
    rates = {
        kind: tuple(
            ((found[k][kind] if k in found else 0) + _ASSUMED_MATCHES * share)
            / ((found[k].words if k in found else 0) + _ASSUMED_WORDS)
            for k, share in ((1, assumed), (0, 1 - assumed))
        )
        for kind, assumed in KINDS.items()
    }
    unmatched = [found[k].unmatched if k in found else 0 for k in (0, 1)]
    base = (unmatched[1] + 0.5) / (sum(unmatched) + 1)
    stems, ordinary, toxic = _lexicon(sample)  # once the rates are known, the words come from all texts
    return ToxicityModel(stems, ordinary, rates, toxic, min(base, 0.49))


def _lexicon(sample: DataFrame) -> tuple[tuple[str, ...], frozenset[str], float]:
    """Stems, ordinary words and the share of toxic documents."""
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    stems = _stems(sample, toxic, clean) if toxic else ()
    return stems, _ordinary_words(sample, stems) if stems else frozenset(), (toxic + 0.5) / (toxic + clean + 1)


def _stems(sample: DataFrame, toxic: int, clean: int) -> tuple[str, ...]:
    """Stems much likelier in toxic documents, and there between ever different words.

    The last condition keeps out the vocabulary of a toxic document that has
    many copies: there a stem mostly stands between the same two words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(_WORDS.findall(text.lower()))
                counts.update((s, label) for s in {s for w in words for s in _beginnings(w)})
                if len(counts) > 500_000:
                    yield _counted(counts)
                    counts = Counter()
        yield _counted(counts)

    counted = sample.mapInArrow(run, "stem string, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    share = F.col("toxic") + F.col("clean")
    g2 = 2 * (
        F.col("toxic") * F.log(F.col("toxic") * (toxic + clean) / (share * toxic))
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") * (toxic + clean) / (share * max(clean, 1)))).otherwise(0)
    )
    counted = stored(counted, "stem-counts")
    enough = 2 * math.log(max(2, counted.count())) + 10  # so that chance finds hardly any among all stems
    pure = (
        counted.filter(F.col("toxic") * clean > 10 * F.col("clean") * toxic)
        .filter(g2 >= enough).collect()  # few: the sample is bounded
    )
    support = {r.stem: r.toxic for r in pure}
    longest = set(support)
    for stem, n in support.items():  # a stem that nearly always goes on in one way is only part of a longer one
        if support.get(stem[:-1], 0) * 0.9 <= n:
            longest.discard(stem[:-1])
    kept: list[str] = []
    for stem in sorted(longest, key=lambda s: (len(s), s)):
        if not any(stem.startswith(k) for k in kept):
            kept.append(stem)
    places = _places(sample, set(kept))
    least = enough / (2 * math.log((toxic + clean) / toxic)) if clean else 1
    kept = [k for k in kept if places.get(k, 0) >= max(least, support[k] / 2)]
    return tuple(sorted(kept, key=lambda k: (-support[k], k)))


def _beginnings(word: str) -> list[str]:
    """What may become a stem: a long term that shares its first letters with ordinary words counts as a whole."""
    found = [word[:k] for k in STEM_LENGTHS if len(word) >= k]
    return [*found, word] if len(word) >= STEM_LENGTHS.stop else found


def _counted(counts: Counter) -> pa.RecordBatch:
    stems = list({s for s, _ in counts})
    return pa.RecordBatch.from_arrays(
        [pa.array(stems, pa.string()), *(pa.array([counts[s, k] for s in stems], pa.int64()) for k in (1, 0))],
        ["stem", "toxic", "clean"],
    )


def _places(sample: DataFrame, stems: set[str]) -> dict[str, int]:
    """In how many different pairs of neighbours each stem occurs in toxic documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column(0).to_pylist():
                words = _WORDS.findall(text.lower())
                around = zip(["", *words], words, [*words[1:], ""])
                found |= {(s, f"{b} {a}") for b, w, a in around for s in _beginnings(w) if s in stems}
            rows = sorted(found)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["stem", "place"])

    found = sample.filter("toxic = 1").select("text").mapInArrow(run, "stem string, place string")
    return {r.stem: r["count"] for r in found.distinct().groupBy("stem").count().collect()}


def _ordinary_words(sample: DataFrame, stems: tuple[str, ...]) -> frozenset[str]:
    """Beginnings of words in clean documents that are one edit away from a stem."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = StemAutomaton(stems)
        for batch in batches:
            words = {w for t in batch.column(0).to_pylist() for w in set(_WORDS.findall(t.lower()))}
            words = {f[1] for w in words if (f := automaton.find(w)) and f[0]}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(words), pa.string())], ["word"])

    return frozenset(r.word for r in sample.filter("toxic = 0").select("text").mapInArrow(run, "word string").distinct().collect())


def _matched(texts: DataFrame, stems: tuple[str, ...], ordinary: frozenset[str]) -> DataFrame:
    """Replace the column ``text`` by ``matches``, their numbers in the order of KINDS, and ``words``, the number of words."""
    rest = [f for f in texts.schema.fields if f.name != "text"]
    shared = texts.sparkSession.sparkContext.broadcast((stems, ordinary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems, ordinary = shared.value
        automaton = StemAutomaton(stems)
        for batch in slices(batches):
            found = [matches(t or "", automaton, ordinary) for t in batch.column(0).to_pylist()]
            numbers = pa.array([[counts[kind] for kind in KINDS] for counts, _ in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], numbers, pa.array([words for _, words in found], pa.int64())],
                [*(f.name for f in rest), "matches", "words"],
            )

    schema = T.StructType([*rest, T.StructField("matches", T.ArrayType(T.LongType())), T.StructField("words", T.LongType())])
    return texts.select("text", *(f.name for f in rest)).mapInArrow(run, schema)


def _matches_of(kind: str) -> Column:
    return F.col("matches")[list(KINDS).index(kind)]


def _no_match() -> Column:
    return F.forall("matches", lambda n: n == 0)


def toxicity_scores(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Score each document from 0 to 1 by its whole text.

    The score is the chance that a text with so many matches among so many words
    is toxic, if matches of each kind occur at the learned rates. It is never
    below that of a text without a match, which null and empty texts get too.
    Returns one row per input row: the id, ``kinds`` (of match), ``score`` and
    ``predicted`` (1 from a score of 0.5).
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    odds = F.lit(math.log(model.toxic / (1 - model.toxic)))
    for kind, (toxic, clean) in model.rates.items():
        odds = odds + _matches_of(kind) * math.log(toxic / clean) - F.col("words") * (toxic - clean)
    score = F.when(_no_match(), model.base).otherwise(F.greatest(F.lit(model.base), 1 / (1 + F.exp(-odds))))
    kinds = F.array_compact(F.array(*(F.when(_matches_of(kind) > 0, kind) for kind in sorted(KINDS))))
    return (
        _matched(texts, model.stems, model.ordinary).withColumn("score", score)
        .select(F.col("id").alias(id_column), kinds.alias("kinds"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
    )


def without_toxic(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The documents that score below 0.5, with all their columns.

    A toxic document is recognised by its id and text, so that another one with
    the same id stays.
    """
    key = F.xxhash64(F.col(id_column), F.col(text_column).cast("string"))
    texts = documents.select(key.alias("key"), F.col(text_column).alias("text"))
    toxic = stored(toxicity_scores(texts, model, "key", "text").filter("predicted = 1").select("key").distinct(), "toxic")
    return documents.join(small_side(toxic), key == toxic.key, "left_anti")
