"""Remove word passages that occur more than once in a corpus.

A window is ``length`` consecutive words of one document.  Every word is removed
that lies in a window whose words also start at another place, in any document.

Passages that are frequent everywhere are found first, in each part of the
corpus by itself.  A bounded number of them forms the reference: a suffix
automaton over words, which every task holds.  Documents run through it, and each
stretch that it matches over at least ``length`` words goes.

All other windows are compared exactly.  Each is filed under the run
of ANCHOR words in it with the smallest hash, so equal windows meet, and neighbouring windows travel
together in one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from subscope.llm.grouping import whole_groups
from subscope.llm.storage import stored
from subscope.llm.words import Words, mix, run_hashes, slices, words_of

ANCHOR = 12
FREQUENT = 8
REFERENCE_WORDS = 1 << 16
FREQUENT_ANCHORS = 1 << 17
HASH_BYTES = 5
SLICE_BYTES = 4 << 20


class SuffixAutomaton:
    """All runs of words that occur in the passages added to it."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, moves: dict[int, int], link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, at: int, word: int) -> int:
        """The state after ``word`` from ``at`` that stands for no longer runs than that."""
        old = self.next[at][word]
        if self.length[old] == self.length[at] + 1:
            return old
        new = self._state(dict(self.next[old]), self.link[old], self.length[at] + 1)
        self.link[old] = new
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, at = self._state({}, 0, self.length[last] + 1), last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._split(at, word)
            last = new

    def matches(self, words: list[int]) -> list[int]:
        """For each word, how many words up to it occur together in a passage."""
        at, matched, out = 0, 0, []
        for word in words:
            while at and word not in self.next[at]:
                at = self.link[at]
                matched = self.length[at]
            if word in self.next[at]:
                at = self.next[at][word]
                matched += 1
            out.append(matched)
        return out


class Reference(NamedTuple):
    """Frequent passages as word hashes, and frequent anchors, sorted."""

    passages: tuple[bytes, ...]
    anchors: np.ndarray


@lru_cache(maxsize=2)
def _automaton(passages: tuple[bytes, ...]) -> tuple[SuffixAutomaton, np.ndarray]:
    """The automaton of the passages, and all anchors in them."""
    automaton, anchors = SuffixAutomaton(), [np.zeros(0, dtype=np.uint64)]
    for passage in passages:
        words = np.frombuffer(passage, dtype=np.uint64)
        if automaton.matches(words.tolist())[-1] < len(words):
            automaton.add(words.tolist())
            anchors.append(run_hashes(words, ANCHOR))
    return automaton, np.unique(np.concatenate(anchors))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _covered(starts: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a window that starts at one of ``starts``."""
    change = np.zeros(count + length + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:count] > 0


class Windows:
    """The windows of a batch of texts: where they start, their hashes and their anchors."""

    def __init__(self, words: Words, length: int) -> None:
        self.words, self.length = words, length
        sizes = np.diff(words.first)
        whole = np.arange(len(words.hashes)) + length <= np.repeat(words.first[1:], sizes)
        self.starts = np.flatnonzero(whole)
        self.hashes = run_hashes(words.hashes, length)[self.starts] if len(self.starts) else np.zeros(0, dtype=np.uint64)
        self.runs = run_hashes(words.hashes, ANCHOR)

    def anchors(self) -> np.ndarray:
        """For each window, the place of the run with the smallest hash in it, the first of equals."""
        if not len(self.starts):
            return self.starts
        best, place = self.runs[self.starts], self.starts.copy()
        for k in range(1, self.length - ANCHOR + 1):
            other = self.runs[self.starts + k]
            less = other < best
            best = np.where(less, other, best)
            place[less] = self.starts[less] + k
        return place

    def in_reference(self, reference: Reference) -> np.ndarray:
        """For each window, whether it occurs in a frequent passage."""
        found = np.zeros(len(self.words.hashes) + 1, dtype=bool)
        automaton, anchors = _automaton(reference.passages)
        needed = self.length - ANCHOR + 1
        for a, b in zip(*_runs(_among(self.runs, anchors))):
            if b - a >= needed:
                matched = np.array(automaton.matches(self.words.hashes[a : b + ANCHOR - 1].tolist()))
                found[a + np.flatnonzero(matched >= self.length) - self.length + 1] = True
        return found[self.starts]


def _reference(documents: DataFrame, text: str, length: int) -> Reference:
    """Passages whose windows occur FREQUENT times in one slice of the corpus, the most frequent first.

    What doesn't fit the bounds is left to the exact comparison.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_BYTES):
            windows = Windows(words_of(batch.column(text)), length)
            _, place, counts = np.unique(windows.hashes, return_inverse=True, return_counts=True)
            times = np.zeros(len(windows.words.hashes), dtype=np.int64)
            times[windows.starts] = counts[place]
            passages: dict[bytes, int] = {}
            for a, b in zip(*_runs(times >= FREQUENT)):
                # A passage that repeats within itself is cut; the automaton holds its beginning.
                words = windows.words.hashes[a : min(b + length - 1, a + REFERENCE_WORDS // 16)].tobytes()
                passages[words] = int(times[a:b].max())
            anchors, often = np.unique(windows.runs[np.unique(windows.anchors())], return_counts=True)
            common = often >= FREQUENT
            keys = [int(mix(np.array([np.frombuffer(p, dtype=np.uint64).sum(dtype=np.uint64)])).view(np.int64)[0]) for p in passages]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([np.array(keys, dtype=np.int64), anchors[common].view(np.int64)])),
                pa.array([*passages.values(), *often[common].tolist()], pa.int64()), pa.array([*passages, *[None] * int(common.sum())], pa.binary()),
            ], names=["key", "times", "words"])

    found = documents.select(text).mapInArrow(run, "key bigint, times bigint, words binary").groupBy("key", F.col("words").isNull().alias("anchor")).agg(F.sum("times").alias("times"), F.first("words").alias("words"))
    found = stored(found, "frequent-passages")
    size = F.octet_length("words") / 8
    ranked = found.where(~F.col("anchor") & (size <= REFERENCE_WORDS)).orderBy(F.desc("times"), "key").limit(REFERENCE_WORDS // length).toArrow()
    passages, room = [], REFERENCE_WORDS
    for words in ranked["words"].to_pylist():
        room -= len(words) // 8
        if room < 0:
            break
        passages.append(words)
    anchors = found.where("anchor").orderBy(F.desc("times"), "key").limit(FREQUENT_ANCHORS).toArrow()["key"].to_numpy().view(np.uint64)
    return Reference(tuple(passages), np.sort(anchors))


def _window_rows(documents: DataFrame, text: str, length: int, reference: Reference) -> DataFrame:
    """Neighbouring windows with one anchor in one row: anchor, row, start of the first, and their hashes.

    Windows under a frequent anchor are filed one by one under their own hash instead.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_BYTES):
            windows = Windows(words_of(batch.column(text)), length)
            left = ~windows.in_reference(reference)
            starts, hashes, places = windows.starts[left], windows.hashes[left], windows.anchors()[left]
            if not len(starts):
                continue
            keys = windows.runs[places]
            single = _among(keys, reference.anchors)
            keys = np.where(single, mix(hashes), keys)
            new = np.concatenate([[True], (places[1:] != places[:-1]) | (starts[1:] != starts[:-1] + 1) | single[1:] | single[:-1]])
            first = np.flatnonzero(new)
            packed = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]).tobytes()
            bounds = np.concatenate([first, [len(starts)]]) * HASH_BYTES
            of = np.searchsorted(windows.words.first, starts[first], side="right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[first].view(np.int64)), batch.column("row").take(pa.array(of)), pa.array((starts[first] - windows.words.first[of]).astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(packed)]),
            ], names=["key", "row", "start", "hashes"])

    return documents.select("row", text).mapInArrow(run, "key bigint, row bigint, start int, hashes binary")


def _repeats(rows: DataFrame) -> DataFrame:
    """row, start and a bit for each of the row's windows that occurs more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["key"]):
            table = table.combine_chunks()
            hashes = table.column("hashes").combine_chunks().cast(pa.large_binary()) if table.num_rows else None
            _, offsets, data = hashes.buffers()
            bounds = np.frombuffer(offsets, dtype=np.int64)[hashes.offset : hashes.offset + len(hashes) + 1]
            raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]].reshape(-1, HASH_BYTES)
            sizes = np.diff(bounds) // HASH_BYTES
            full = np.zeros((len(raw), 8), dtype=np.uint8)
            full[:, :HASH_BYTES] = raw
            of = np.repeat(np.arange(len(sizes)), sizes)
            value = mix(table.column("key").to_numpy().view(np.uint64))[of] ^ mix(full.view(np.uint64)[:, 0])
            order = np.argsort(value)
            equal = value[order[1:]] == value[order[:-1]]
            again = np.zeros(len(value), dtype=bool)
            again[order[1:][equal]] = again[order[:-1][equal]] = True
            bit = np.arange(len(of)) - (np.cumsum(sizes) - sizes)[of]
            masks = np.zeros(len(sizes), dtype=np.int64)
            np.bitwise_or.at(masks, of[again], np.int64(1) << bit[again])
            found = pa.array(np.flatnonzero(masks))
            yield pa.RecordBatch.from_arrays([table.column("row").combine_chunks().take(found), table.column("start").combine_chunks().take(found), pa.array(masks[masks > 0])], names=["row", "start", "mask"])

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "row bigint, start int, mask bigint")


def remove_repeats(documents: DataFrame, text: str = "text", length: int = 35) -> DataFrame:
    """Cut every passage of at least ``length`` words that occurs elsewhere, at all its places.

    Returns the input columns with the cut text, then n_words (words of the input text) and n_removed, one row for each
    input row; columns of these two names are replaced.  White space before and between the words that stay is kept.  A
    null text stays null and has no words.  ``length`` is ANCHOR at least and 62 more than that at most.
    """
    if not ANCHOR <= length <= ANCHOR + 62:
        raise ValueError(f"length must lie between {ANCHOR} and {ANCHOR + 62} words")
    names = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    given = documents.select(F.struct(*names).alias("given"), F.col(text).alias("text")).withColumn("row", F.xxhash64("given"))
    reference = _reference(given, "text", length)
    found = _repeats(_window_rows(given, "text", length, reference))
    marks = found.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("mask").alias("masks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            words = words_of(batch.column("text"))
            windows = Windows(words, length)
            starts = [windows.starts[windows.in_reference(reference)]]
            for first, own, masks in zip(words.first, batch.column("starts"), batch.column("masks")):
                if own.is_valid and len(own):
                    bits = np.array(masks.as_py(), dtype=np.int64)[:, None] >> np.arange(63) & 1
                    at, bit = np.nonzero(bits)
                    starts.append(first + np.array(own.as_py())[at] + bit)
            gone = _covered(np.concatenate(starts).astype(np.int64), length, len(words.hashes))
            removed = np.add.reduceat(np.append(gone, False).astype(np.int64), np.minimum(words.first[:-1], len(gone))) * (np.diff(words.first) > 0)
            texts = batch.column("text").to_pylist()
            text_begin = 0
            for i, value in enumerate(texts):
                size = len(value.encode()) if value else 0
                if removed[i]:
                    texts[i] = _without(words, gone, words.first[i], words.first[i + 1], text_begin, text_begin + size)
                text_begin += size
            given = batch.column("given")
            columns = [pa.array(texts, pa.string()) if name == text else given.field(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(words.first)), pa.array(removed)], names=[*names, "n_words", "n_removed"])

    schema = StructType([*(documents.schema[c] for c in names), StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return given.join(marks, "row", "left").select("given", "text", "starts", "masks").mapInArrow(cut, schema)


def _without(words: Words, gone: np.ndarray, first: int, last: int, begin: int, end: int) -> str:
    """The text of words ``first:last`` without those that are gone, each with the white space after it."""
    out, at = [], begin
    for a, b in zip(*_runs(gone[first:last])):
        out.append(words.data[at : words.begin[first + a]].tobytes())
        at = words.begin[first + b] if first + b < last else end
    return b"".join([*out, words.data[at:end].tobytes()]).decode()
