"""Score every document with a stupid-backoff language model of the whole corpus.

A word's score is the share of its n-gram among all n-grams that begin with the
same words.  When no other document has the n-gram, a shorter one counts, with a
penalty.  A document's own words never count for it.

Counts and documents meet in two joins.  Documents are dealt into parts of a few MB, and each
part lists its distinct n-grams once, one length at a time, cut by ranges of their hash.  Counts are added up range by range,
and each part gets its n-grams' totals back in the order in which it listed them.  A
frequent n-gram so moves once for each part, not once for each occurrence.

One row for each n-gram and place would take many times the corpus on disk, so a part's sorted hashes travel as packed differences.
Hashes have as many bits as the corpus needs for fewer than one in a million n-grams to share its count with another by accident.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.words import Words, mix, run_hashes, words_of

PENALTY = 0.4
PART_BYTES = 8 << 20
RANGE_BYTES = 32 << 20
SPARE_BITS = 20
LISTED = pa.schema([("part", pa.int64()), ("length", pa.int32()), ("range", pa.int32()), ("steps", pa.binary()), ("counts", pa.binary())])


class Grams(NamedTuple):
    """Distinct n-grams of one length, sorted by hash.  ``of`` has the one that starts at each word, -1 past a text's end."""

    hashes: np.ndarray
    counts: np.ndarray
    of: np.ndarray


def grams_of(words: Words, n: int, bits: int = 64) -> Grams:
    """All n-grams of ``n`` words; the one of no words occurs at every word."""
    of = np.full(len(words.hashes), -1)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(of))
    place = np.flatnonzero(left >= n)
    runs = mix(run_hashes(words.hashes, n)[place] + np.uint64(n)) if n else np.zeros(len(place), dtype=np.uint64)
    hashes, of[place], counts = np.unique(runs >> np.uint64(64 - bits), return_inverse=True, return_counts=True)
    return Grams(hashes, counts, of)


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes: their count, then all first bytes, all second ones and so on, in which form small ones compress."""
    data = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(len(values), 8).T).tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    plain = pa.decompress(data[8:], count * 8, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, dtype=np.uint8).reshape(8, count).T).view(np.uint64)[:, 0]


def _elsewhere(words: Words, grams: Grams, totals: np.ndarray) -> np.ndarray:
    """For each word, how often the n-gram that starts there occurs in other texts."""
    both = words.text_of() * (len(grams.hashes) + 1) + grams.of + 1
    _, index, own = np.unique(both, return_inverse=True, return_counts=True)
    return np.where(grams.of >= 0, totals[grams.of] - own[index], 0) if len(both) else grams.of


def word_scores(words: Words, elsewhere: list[np.ndarray]) -> np.ndarray:
    """The natural logarithm of every word's score; ``elsewhere[n]`` counts the n-gram that starts at each word."""
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
    longest = np.minimum(len(elsewhere) - 1, place + 1)
    scores = longest * np.log(PENALTY) - np.log(np.maximum(1, elsewhere[0]))
    for n in range(1, len(elsewhere)):
        start = np.maximum(np.arange(len(place)) - n + 1, 0)
        seen = (longest >= n) & (elsewhere[n][start] > 0)
        share = elsewhere[n][start[seen]] / elsewhere[n - 1][start[seen]]
        scores[seen] = (longest[seen] - n) * np.log(PENALTY) + np.log(share)
    return scores


def score_documents(documents: DataFrame, id: str = "doc_id", text: str = "text", order: int = 2) -> DataFrame:
    """Score every whole text by the n-grams of up to ``order`` words in all other documents.

    Returns ``id``, n_words, log_score (sum of the logarithms of the words' scores) and mean_log_score, one row for each input row.
    A null text or one without words has log_score 0 and no mean.  A word that no other
    document has scores as if it stood once in them, with the penalty for every length tried.  Copies count as
    other documents.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts, ranges = size // PART_BYTES + 1, size // RANGE_BYTES + 1
    bits = min(64, size.bit_length() + SPARE_BITS)
    kind = documents.schema[id].dataType.simpleString()
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), F.pmod(F.xxhash64(id, text), F.lit(parts)).alias("part"))

    def list_grams(key: tuple, table: pa.Table) -> pa.Table:
        words, rows = words_of(table.column("text").combine_chunks()), []
        for n in range(order + 1):
            grams = grams_of(words, n, bits)
            bounds = np.searchsorted(grams.hashes, np.array([r * 2**bits // ranges for r in range(ranges)], dtype=np.uint64)).tolist() + [len(grams.hashes)]
            for r, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if a < b:
                    rows.append({"part": key[0].as_py(), "length": n, "range": r, "steps": pack(np.diff(grams.hashes[a:b], prepend=np.uint64(0))), "counts": pack(grams.counts[a:b])})
        return pa.Table.from_pylist(rows, schema=LISTED)

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(unpack(x)) for x in table.column("steps").to_pylist()]
        counts = np.concatenate([unpack(x) for x in table.column("counts").to_pylist()])
        _, index = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(index, counts)[index]
        cuts = np.cumsum([len(h) for h in hashes])[:-1]
        return table.select(["part", "length", "range"]).append_column("totals", pa.array([pack(t) for t in np.split(totals, cuts)], pa.binary()))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        words, elsewhere = words_of(table.column("text").combine_chunks()), []
        ordered = answers.sort_by([("length", "ascending"), ("range", "ascending")])
        lengths = ordered.column("length").to_numpy()
        for n in range(order + 1):
            own = ordered.filter(pa.array(lengths == n)).column("totals").to_pylist()
            totals = np.concatenate([np.zeros(0, dtype=np.int64), *(unpack(x).astype(np.int64) for x in own)])
            elsewhere.append(_elsewhere(words, grams_of(words, n, bits), totals))
        sums = np.concatenate([[0.0], np.cumsum(word_scores(words, elsewhere))])
        count, logs = np.diff(words.first), sums[words.first[1:]] - sums[words.first[:-1]]
        mean = pa.array(logs / np.maximum(1, count), mask=count == 0)
        return pa.table({"id": table.column("id"), "n_words": pa.array(count), "log_score": pa.array(logs), "mean_log_score": mean})

    listed = texts.groupBy("part").applyInArrow(list_grams, "part bigint, length int, range int, steps binary, counts binary")
    totals = listed.groupBy("length", "range").applyInArrow(add_up, "part bigint, length int, range int, totals binary")
    scored = texts.groupBy("part").cogroup(totals.groupBy("part")).applyInArrow(score, f"id {kind}, n_words bigint, log_score double, mean_log_score double")
    return scored.withColumnRenamed("id", id)
