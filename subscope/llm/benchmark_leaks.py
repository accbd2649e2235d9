"""Find benchmark items in documents, also with a share of their words changed.

Three steps, each on fewer windows:

1. Within the edit bound, an item keeps some run of words unchanged, since a few edits
   can't hit all its parts.  A window is looked at only near such a run.
2. Random walks turn a window into a longer sequence in which edits move little
   (the CGK embedding): edit distance becomes Hamming distance.  A few sampled places
   of a walk are a key, and windows that share a key with an item of their
   size go on.  The number of walks follows from simulated edits and the wanted recall.
3. The edit distance over words decides.

Edits add up in a long walk, so items of more than LONGEST_WALKED words skip step 2.  They
keep many runs instead: a place goes on if it has as many as the edits must leave.

Documents aren't shuffled.  Tasks hold a bounded block of items at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.words import mix, run_hashes, slices, words_of

CHANGED = 0.2
RECALL = 0.99
SAMPLED = 3
MOST_WALKS = 64
LONGEST_WALKED = 40
LONGEST_RUN = 4
BLOCK_BYTES = 16 << 20


def most_edits(length):
    return np.floor(np.asarray(length) * CHANGED + 1e-9).astype(int)


def walk_keys(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, walks: int) -> np.ndarray:
    """One key for each walk (row) over each window (column) of ``words``.

    A walk reads a word again or steps to the next one, as a random bit for its step and the word says.  The
    key holds the words read at SAMPLED of the first ``2 * length`` steps.  Past the window's end it reads 0.
    """
    walk = np.arange(1, walks + 1, dtype=np.uint64)[:, None]
    at = np.zeros((walks, len(starts)), dtype=np.int64)
    salt = mix(walk * np.uint64(0x9E3779B97F4A7C15) + lengths.astype(np.uint64)[None, :])
    steps = [(mix(salt + np.uint64(k)) >> np.uint64(32)) % (2 * lengths).astype(np.uint64) for k in range(SAMPLED)]
    keys = salt.copy()
    for step in range(2 * int(lengths.max(initial=0))):
        word = np.where(at < lengths, words[np.minimum(starts + at, len(words) - 1)], np.uint64(0))
        for k, chosen in enumerate(steps):
            keys += np.where(chosen == step, mix(word + np.uint64(k + 1)), np.uint64(0))
        at += (mix(word ^ (walk * np.uint64(0xD6E8FEB86659FD93) + np.uint64(step))) >> np.uint64(63)).astype(np.int64)
    return mix(keys)


def walks_for(recall: float, length: int = LONGEST_WALKED, pairs: int = 400) -> int:
    """So many walks that simulated items with the most edits share a key with their original at the wanted rate."""
    random = np.random.default_rng(11)
    first, second = [], []
    for _ in range(pairs):
        item = random.integers(1, 2**63, length, dtype=np.uint64)
        other = item.tolist()
        for _ in range(int(most_edits(length))):
            place, kind = int(random.integers(len(other))), int(random.integers(3))
            other[place : place + (kind != 0)] = [int(random.integers(1, 2**63))] * (kind != 1)
        first.append(item)
        second.append(np.resize(np.array(other, dtype=np.uint64), length))
    starts, lengths = np.arange(pairs) * length, np.full(pairs, length)
    same = walk_keys(np.concatenate(first), starts, lengths, MOST_WALKS) == walk_keys(np.concatenate(second), starts, lengths, MOST_WALKS)
    reached = np.maximum.accumulate(same, axis=0).mean(axis=1) >= recall
    return int(reached.argmax()) + 1 if reached.any() else MOST_WALKS


def best_span(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits between ``item`` and any run of ``words``, with the run's begin and end."""
    def last_row(a: np.ndarray, b: np.ndarray, anywhere: bool) -> np.ndarray:
        place = np.arange(len(b) + 1)
        row = np.zeros(len(b) + 1, dtype=np.int64) if anywhere else place.copy()
        for k, word in enumerate(a):
            step = row + 1
            step[1:] = np.minimum(step[1:], row[:-1] + (b != word))
            row = np.minimum.accumulate(step - place) + place
        return row

    ends = last_row(item, words, True)
    end = int(ends.argmin())
    return int(ends[end]), end - int(last_row(item[::-1], words[:end][::-1], False).argmin()), end


class Items:
    """A block of benchmark items, ready to be looked up."""

    def __init__(self, ids: list[int], texts: list[str], walks: int, least_words: int) -> None:
        words = words_of(pa.array(texts, pa.string()), fold_case=True)
        self.walks, self.words = walks, words.hashes
        lengths = np.diff(words.first)
        kept = lengths >= least_words
        self.short = {}
        for size in np.unique(lengths[(lengths > 0) & ~kept]):
            of = np.flatnonzero(lengths == size)
            hashes = run_hashes(self.words, int(size))[words.first[:-1][of]]
            order = np.argsort(hashes, kind="stable")
            self.short[int(size)] = hashes[order], np.array(ids, dtype=np.int64)[of[order]]
        self.ids, self.first, self.lengths = np.array(ids, dtype=np.int64)[kept], words.first[:-1][kept], lengths[kept]
        unchanged = np.minimum(LONGEST_RUN, self.lengths // (most_edits(self.lengths) + 1))
        self.least_runs = self.lengths - unchanged + 1 - unchanged * most_edits(self.lengths)
        self.runs = {}
        for size in np.unique(unchanged):
            of = np.concatenate([np.full(self.lengths[i] - size + 1, i) for i in np.flatnonzero(unchanged == size)])
            offset = np.concatenate([np.arange(self.lengths[i] - size + 1) for i in np.flatnonzero(unchanged == size)])
            hashes = run_hashes(self.words, int(size))[self.first[of] + offset]
            order = np.argsort(hashes)
            seen = np.zeros(1 << 22, dtype=bool)
            seen[hashes & np.uint64(len(seen) - 1)] = True
            self.runs[int(size)] = hashes[order], of[order], offset[order], seen
        walked = np.flatnonzero(self.lengths <= LONGEST_WALKED)
        keys = walk_keys(self.words, self.first[walked], self.lengths[walked], walks) if len(walked) else np.zeros((walks, 0), dtype=np.uint64)
        order = np.argsort(keys, axis=None)
        self.keys, self.key_items = keys.ravel()[order], np.tile(walked, walks)[order]

    def places(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where to look: start and length of the windows near an unchanged run of a walked item, and (text, item, start) for long ones."""
        found, long = [np.zeros((0, 2), dtype=np.int64)], [np.zeros((0, 3), dtype=np.int64)]
        for size, (hashes, of, offset, seen) in self.runs.items():
            runs = run_hashes(words, size)
            place = np.flatnonzero(seen[runs & np.uint64(len(seen) - 1)])
            place, item = _lookup(runs[place], place, hashes)
            text = np.searchsorted(first, place, side="right") - 1
            inside = place + size <= first[text + 1]
            place, item, text = place[inside], item[inside], text[inside]
            walked = self.lengths[of[item]] <= LONGEST_WALKED
            long.append(self._dense(text[~walked], of[item[~walked]], place[~walked] - offset[item[~walked]]))
            place, item, text = place[walked], item[walked], text[walked]
            length = self.lengths[of[item]]
            edits = most_edits(length)
            for shift in range(-int(edits.max(initial=0)), int(edits.max(initial=0)) + 1):
                start = place - offset[item] + shift
                fits = (abs(shift) <= edits) & (start >= first[text]) & (start < first[text + 1])
                found.append(np.unique(np.column_stack([start[fits], length[fits]]), axis=0))
        return np.unique(np.concatenate(found), axis=0), np.concatenate(long)

    def _dense(self, text: np.ndarray, item: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Of the starts that runs point to, those with enough others of their text and item within the edit bound."""
        order = np.lexsort((start, item, text))
        text, item, start = text[order], item[order], start[order]
        last = np.arange(len(start)) + self.least_runs[item] - 1
        end = np.minimum(last, len(start) - 1)
        opens = np.flatnonzero((last == end) & (text[end] == text) & (item[end] == item) & (start[end] - start <= most_edits(self.lengths[item])))
        covered = np.zeros(len(start) + 1, dtype=np.int64)
        np.add.at(covered, opens, 1)
        np.add.at(covered, end[opens] + 1, -1)
        kept = np.cumsum(covered[:-1]) > 0
        return np.unique(np.column_stack([text[kept], item[kept], start[kept]]), axis=0)

    def verbatim(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """(text, item id, begin, end, edits) of every place where a short item occurs unchanged, one place a row."""
        found = [np.zeros((0, 5), dtype=np.int64)]
        for size, (hashes, ids) in self.short.items():
            runs = run_hashes(words, size)
            place, match = _lookup(runs, np.arange(len(runs)), hashes)
            text = np.searchsorted(first, place, side="right") - 1
            inside = place + size <= first[text + 1]
            place, match, text = place[inside], match[inside], text[inside]
            begin = place - first[text]
            found.append(np.column_stack([text, ids[match], begin, begin + size, np.zeros_like(begin)]))
        return np.concatenate(found)

    def leaks(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item id, begin, end, edits) of every place where an item occurs; words counted from the text's first."""
        windows, long = self.places(words, first)
        starts, lengths = windows.T
        pairs = [long]
        for at in range(0, len(starts), 20_000):
            some, length = starts[at : at + 20_000], lengths[at : at + 20_000]
            keys = walk_keys(words, some, length, self.walks)
            window, match = _lookup(keys.ravel(), np.tile(np.arange(len(some)), self.walks), self.keys)
            item = self.key_items[match]
            pairs.append(np.unique(np.column_stack([np.searchsorted(first, some[window], side="right") - 1, item, some[window]]), axis=0))
        found = np.unique(np.concatenate(pairs), axis=0)
        text, item, start = found.T
        apart = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(start) > self.lengths[item[1:]] // 2)) + 1
        for part in np.split(np.arange(len(found)), apart) if len(found) else []:
            t, i = int(text[part[0]]), int(item[part[0]])
            length, edits = int(self.lengths[i]), int(most_edits(self.lengths[i]))
            low, high = max(first[t], start[part[0]] - edits), min(first[t + 1], start[part[-1]] + length + edits)
            distance, begin, end = best_span(self.words[self.first[i] : self.first[i] + length], words[low:high])
            if distance <= edits:
                yield t, int(self.ids[i]), int(low - first[t]) + begin, int(low - first[t]) + end, distance


def _lookup(values: np.ndarray, names: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of a name and a place in the sorted ``known`` that has the name's value."""
    low, high = np.searchsorted(known, values, side="left"), np.searchsorted(known, values, side="right")
    counts = high - low
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(names, counts), np.repeat(low, counts) + within


def find_leaks(documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", least_words: int = 8) -> DataFrame:
    """Every place in a document that holds a benchmark item with at most a fifth of its words edited.

    Returns ``id``, ``item``, begin and end (word numbers in the document) and edits.  Upper and lower case A-Z count as
    equal.  Documents without a leak have no row, nor have null texts.  Items of fewer than ``least_words`` words
    would fit anywhere with an edit, so they are found verbatim only.  Null items and those without words are left out.
    Item ids are integers.
    """
    walks = walks_for(RECALL)
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    kind = documents.schema[id].dataType.simpleString()

    def scan(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        ids, texts = [r.item for r in rows], [r.text for r in rows]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(ids, texts, walks, least_words)
            for batch in slices(batches, text):
                words = words_of(batch.column(text), fold_case=True)
                found = list(known.leaks(words.hashes, words.first)) if len(known.ids) else []
                found = np.concatenate([np.array(found, dtype=np.int64).reshape(-1, 5), known.verbatim(words.hashes, words.first)])
                columns = [pa.array(found[:, k]) for k in range(5)]
                yield pa.RecordBatch.from_arrays([batch.column(id).take(columns[0]), *columns[1:]], names=["doc", "item", "begin", "end", "edits"])

        return documents.select(id, text).mapInArrow(run, f"doc {kind}, item bigint, begin bigint, end bigint, edits bigint")

    return reduce(DataFrame.union, [scan(b) for b in range(blocks)]).toDF(id, item, "begin", "end", "edits")
