"""Hashes of words and of word shingles, computed for a batch of texts at once.

Words are the runs between white space; A-Z count as a-z. Both hashes are sums
of values times fixed random factors, finished by a bit mixer: two different
words or shingles get the same 64 bits with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
_PIECE = 1 << 20  # bytes hashed at a time, which bounds the memory of a long text
_BYTES = np.random.PCG64(1).random_raw(256)
_BYTES[65:91] = _BYTES[97:123]
_SPACES = b" \t\n\x0b\f\r"
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))
_IS_GAP = _IS_SPACE | np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


def _factors(n: int) -> np.ndarray:
    return np.random.PCG64(2).random_raw(max(n, 64)) | np.uint64(1)


_FACTORS = _factors(4096)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _piece_words(data: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of ``data``, whose last byte is white space."""
    inside = ~gaps[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    factors = _FACTORS if lengths.max() <= len(_FACTORS) else _factors(int(lengths.max()))
    sums = np.add.reduceat(_BYTES[data[inside]] * factors[place], first)
    return starts, _mixed(sums + lengths.astype(np.uint64))


def word_hashes(texts: list[bytes], punctuation: bool = True) -> list[np.ndarray]:
    """Hashes of the words of each text, in order.

    Without ``punctuation``, ASCII punctuation separates words like white space.
    """
    if not texts:
        return []
    data = b" ".join(texts) + b" "
    whole = np.frombuffer(data, np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        while data[end - 1] not in _SPACES:
            end += 1
        s, h = _piece_words(whole[at:end], _IS_SPACE if punctuation else _IS_GAP)
        starts.append(s + at)
        hashes.append(h)
        at = end
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.split(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends[:-1]))


def shingles(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Hash of every run of ``width`` words; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return np.empty(0, np.int64)
    k = min(width, len(words))
    n = len(words) - k + 1
    sums = np.full(n, k, np.uint64)
    for j in range(k):
        sums += words[j : j + n] * _FACTORS[j]
    return _mixed(sums).view(np.int64)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what is computed at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def list_array(arrays: list[np.ndarray]) -> pa.Array:
    """One Arrow list of 64-bit integers per array."""
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(offsets, values.astype(np.int64, copy=False))
