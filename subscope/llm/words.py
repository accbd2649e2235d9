"""Words of whole Arrow text columns as 64-bit hashes, computed for a batch at a time in NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  None of these bytes occurs inside a longer UTF-8
character, so the UTF-8 bytes can be cut without decoding them.

A word's hash is a polynomial over random per-byte values, taken modulo 2**64
and then mixed.  All words of a block come from one running sum.  The constants
are fixed, so every task and every run gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 8 << 20
BLOCK_BYTES = 1 << 20
BYTE_BASE = 0x9E3779B97F4A7C15 | 5
WORD_BASE = 0xD6E8FEB86659FD93 | 5
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


class Words(NamedTuple):
    """Word hashes of a run of texts; text ``i`` owns words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    return _powers(base, 1 << max(20, int(count).bit_length()))[:count]


def inverse(base: int) -> int:
    return pow(base, -1, 2**64)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text offsets of a string column; a null text has no bytes."""
    texts = texts.fill_null("") if texts.null_count else texts
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    """Hash every word of every text; ``fold_case`` treats A-Z as a-z."""
    data, bounds = text_buffers(texts)
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(begin), dtype=np.uint64)
    values, back, at = _byte_values(fold_case), inverse(BYTE_BASE), 0
    while at < len(begin):
        to = max(at + 1, int(np.searchsorted(end, begin[at] + BLOCK_BYTES, side="right")))
        low, high = begin[at], end[to - 1]
        total = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * powers(BYTE_BASE, high - low), out=total[1:])
        b, e = begin[at:to] - low, end[at:to] - low
        hashes[at:to] = (total[e] - total[b]) * powers(back, high - low)[b]
        at = to
    return Words(mix(hashes), np.searchsorted(begin, bounds), begin, end, data)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each word, ignoring text bounds."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    if length <= 6:
        out = hashes[:count].copy()
        for k in range(1, length):
            out += hashes[k : k + count] * np.uint64(pow(WORD_BASE, k, 2**64))
        return mix(out)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(WORD_BASE, len(hashes)), out=total[1:])
    return mix((total[length:] - total[:-length]) * powers(inverse(WORD_BASE), count))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part has at most ``most`` bytes of text, or one text."""
    for batch in batches:
        _, bounds = text_buffers(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


class ByteHashes:
    """Hashes of any runs of bytes in a block, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        self._total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_values(False)[data] * powers(BYTE_BASE, len(data)), out=self._total[1:])
        self._back = powers(inverse(BYTE_BASE), len(data) + 1)

    def between(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each run of bytes from ``begin`` up to ``end``."""
        return mix((self._total[end] - self._total[begin]) * self._back[begin])

    def runs(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes that start at each byte."""
        return mix((self._total[length:] - self._total[:-length]) * self._back[: len(self._total) - length])
