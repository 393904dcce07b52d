"""Number of word pieces of each text, by greedy longest match in linear time.

The vocabulary is a trie. Where a word leaves it, a failure link leads to the
place that the rest of the read letters has there, and a stored number tells how many
pieces were completed on the way. So each letter is read once and no piece is ever built.
Words that this can't cover, mostly as their last piece has no form with a word end, are
cut again by the longest pieces that leave a rest which pieces can spell.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.shingles import slices

WORD_END = "</w>"
_END = 256  # follows the last byte of a word, as if it were one more
_WORDS = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")
_REMEMBERED = 500_000  # words whose count a task keeps at a time


def read_vocabulary(path: str) -> tuple[tuple[int, ...], ...]:
    """Pieces of a tokenizer file in JSON format, as byte values, with word ends marked.

    The file writes each byte as a printable character: bytes that are printable
    stand for themselves, the others for the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    found = set()
    for piece in pieces:
        core, end = (piece[: -len(WORD_END)], (_END,)) if piece.endswith(WORD_END) else (piece, ())
        if core and all(c in byte for c in core):
            found.add((*(byte[c] for c in core), *end))
    return tuple(sorted(found))


class PieceCounter:
    """Trie of the pieces with failure links and numbers of completed pieces."""

    def __init__(self, pieces: tuple[tuple[int, ...], ...]):
        children: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in children[node]:
                    children[node][symbol] = len(children)
                    whole[len(children)] = False
                    children.append({})
                node = children[node][symbol]
            whole[node] = True
        self.children = children
        self.whole = whole
        self.failure: list[int] = [-1] * len(children)  # -1: what was read can't be cut into pieces
        self.popped = [0] * len(children)
        level = [0]
        while level:
            following = []
            for parent in level:
                for symbol, node in children[parent].items():
                    following.append(node)
                    if whole[node]:
                        self.failure[node], self.popped[node] = 0, 1
                        continue
                    at, count = self.failure[parent], self.popped[parent]
                    while at >= 0 and symbol not in children[at]:
                        count += self.popped[at]
                        at = self.failure[at]
                    if at >= 0:
                        self.failure[node], self.popped[node] = children[at][symbol], count
            level = following

    def count(self, word: bytes) -> int:
        """Pieces of a word; 1 (an unknown token) if no pieces can spell it."""
        node, total = 0, 0
        for symbol in (*word, _END):
            while symbol not in self.children[node]:
                total += self.popped[node]
                node = self.failure[node]
                if node < 0 or (node == 0 and symbol not in self.children[0]):
                    return self._count_ahead(word)
            node = self.children[node][symbol]
        while node > 0:
            total += self.popped[node]
            node = self.failure[node]
        return total if node == 0 else self._count_ahead(word)

    def _count_ahead(self, word: bytes) -> int:
        """The same for a word that greedy matching can't cover: each piece is the longest whose rest can be spelled."""
        symbols = (*word, _END)
        counts = [0] * (len(symbols) + 1)  # pieces from each place on; 0 before the end: none can spell the rest
        for start in range(len(symbols) - 1, -1, -1):
            node, at = 0, start
            while at < len(symbols) and (node := self.children[node].get(symbols[at], 0)):
                at += 1
                if self.whole[node] and (counts[at] or at == len(symbols)):
                    counts[start] = counts[at] + 1
        return counts[0] or 1


@lru_cache(maxsize=1)
def _counter(pieces: tuple[tuple[int, ...], ...]) -> PieceCounter:
    return PieceCounter(pieces)


def token_counts(documents: DataFrame, pieces: tuple[tuple[int, ...], ...], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``n_tokens`` and ``n_words`` of every whole text, in lower case; both 0 for null and empty ones.

    A word is a run of letters, a digit, or a run of other signs.
    """
    texts = documents.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = _counter(shared.value), {}
        for batch in slices(batches):
            tokens, lengths = [], []
            for text in batch.column(1).to_pylist():
                words = _WORDS.findall((text or "").lower())
                for word in set(words).difference(known):
                    known[word] = counter.count(word.encode())
                tokens.append(sum(map(known.__getitem__, words)))
                lengths.append(len(words))
                if len(known) > _REMEMBERED:
                    known.clear()
            columns = [batch.column(0), pa.array(tokens, pa.int64()), pa.array(lengths, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "n_tokens", "n_words"])

    schema = T.StructType([texts.schema[0], T.StructField("n_tokens", T.LongType()), T.StructField("n_words", T.LongType())])
    return texts.mapInArrow(run, schema)
