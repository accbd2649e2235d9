"""Remove byte strings of a given length that occur more than once in a corpus, with a distributed suffix array.

A window is ``length`` bytes of one text.  A window repeats when its bytes also start at another place, in any text; that
shows when all windows, which are suffixes cut to one length, are sorted and equal ones lie side by side.

Sorting one row for each byte would take hundreds of times the corpus.  So neighbouring windows travel together: each
window has a leading token, the run of GRAM bytes in it with the smallest hash, and windows that follow one
another and share it form a stretch.  Equal windows have equal leading tokens, wherever they are.

* Equal stretches are merged before they are sorted, so copies cost next to nothing.
* A token with one stretch that occurs once has no repeated window.  One with one stretch that occurs more often has no others.
* What is left is dealt out by ranges of leading tokens, whose bounds Spark samples.  Within a bucket, windows are
  sorted by multikey quicksort, and equal neighbours marked.  Only tokens with more than LARGE_TOKEN stretches are divided
  between buckets; their windows are also compared across them.

What repeats is handed back to all places where its stretch occurs, and cut there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from subscope.llm.grouping import whole_groups
from subscope.llm.storage import stored
from subscope.llm.words import ByteHashes, mix, text_buffers

GRAM = 32
KEY = 50
BLOCK_BYTES = 2 << 20
# A task takes about 6 KB for each stretch that it sorts, so a token with this many takes about 100 MB.
LARGE_TOKEN = 1 << 14


class Stretches(NamedTuple):
    """Neighbouring windows with one leading token: its hash, a hash of all their bytes, the first start and their number."""

    token: np.ndarray
    body: np.ndarray
    start: np.ndarray
    size: np.ndarray


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, 2**64 - 1, dtype=np.uint64)]).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> Stretches:
    """The stretches of all texts that lie one after another in ``data``, a block at a time."""
    found = []
    for at in range(0, len(data), BLOCK_BYTES):
        block = data[at : at + BLOCK_BYTES + length - 1]
        if len(block) < length:
            break
        hashes = ByteHashes(block)
        grams = hashes.runs(GRAM)
        # The place in the lower half lets the first of equal hashes win.
        place = _sliding_least((grams & np.uint64(2**64 - 2**32)) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
        place = (place & np.uint64(2**32 - 1)).astype(np.int64)
        starts = np.arange(len(place))
        after = np.searchsorted(bounds, at + starts[[0, -1]], side="right")
        ends = bounds[after[0] : after[1] + 1]
        whole = at + starts + length <= ends[np.searchsorted(ends, at + starts, side="right")]
        new = np.concatenate([[True], (place[1:] != place[:-1]) | (whole[1:] != whole[:-1])])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(place)))
        first, size = first[whole[first]], size[whole[first]]
        body = hashes.between(first, first + size + length - 1) ^ mix((size << 32 | (place[first] - first)).astype(np.uint64))
        found.append(Stretches(grams[place[first]], body, at + first, size))
    return Stretches(*(np.concatenate([np.zeros(0, dtype=kind), *(f[k] for f in found)]) for k, kind in enumerate((np.uint64, np.uint64, np.int64, np.int64))))


def equal_windows(hashes: ByteHashes, starts: np.ndarray, length: int) -> np.ndarray:
    """Which windows equal another one: multikey quicksort, KEY bytes at a time, of those that are still tied."""
    left, group = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64)
    for depth in range(0, length, KEY):
        key = hashes.between(starts[left] + depth, starts[left] + min(depth + KEY, length))
        order = np.lexsort((key, group)) if depth else np.argsort(key)
        left, group, key = left[order], group[order], key[order]
        group = np.cumsum(np.append(False, (group[1:] != group[:-1]) | (key[1:] != key[:-1]))[: len(left)])
        tied = np.bincount(group)[group] > 1 if len(group) else group > 0
        left, group = left[tied], group[tied]
    out = np.zeros(len(starts), dtype=bool)
    out[left] = True
    return out


def _list_stretches(documents: DataFrame, length: int, merged: bool) -> DataFrame:
    """Every stretch with its token, body, row, start and size; ``merged`` keeps one of equal ones in a batch, with their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch.column("text"))
            found = stretches(data, bounds, length)
            copies = np.ones(len(found.token), dtype=np.int64)
            if merged:
                _, first, copies = np.unique(found.token * np.uint64(3) ^ mix(found.body), return_index=True, return_counts=True)
                found = Stretches(*(x[first] for x in found))
            of = np.searchsorted(bounds, found.start, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(found.token.view(np.int64)), pa.array(found.body.view(np.int64)), batch.column("row").take(pa.array(of)),
                pa.array(found.start - bounds[of]), pa.array(found.size), pa.array(copies),
            ], names=["token", "body", "row", "start", "size", "copies"])

    row = documents.schema["row"].dataType.simpleString()
    return documents.select("row", "text").mapInArrow(run, f"token bigint, body bigint, row {row}, start bigint, size bigint, copies bigint")


def _with_bytes(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Token, slot, body, copies, size and bytes of the wanted stretches, taken from their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch.column("text"))
            lists = batch.column("wanted")
            own = pa.Table.from_struct_array(lists.flatten())
            start = own.column("start").to_numpy() + np.repeat(bounds[:-1], lists.value_lengths().to_numpy())
            end = start + own.column("size").to_numpy() + length - 1
            some = pa.array([data[a:b].tobytes() for a, b in zip(start, end)], pa.binary())
            yield from own.select(["token", "slot", "body", "copies", "size"]).append_column("bytes", some).to_batches(BLOCK_BYTES // length)

    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("token", "slot", "body", "copies", "start", "size")).alias("wanted"))
    return documents.select("row", "text").join(lists, "row").select("text", "wanted").mapInArrow(run, "token bigint, slot bigint, body bigint, copies bigint, size bigint, bytes binary")


def _sorted_ranges(rows: DataFrame, length: int) -> DataFrame:
    """token, body and the runs of repeated windows of each stretch: the first one and the one after the last.

    A bucket has whole tokens, but for large ones, whose stretches have a ``slot`` each and so may lie in any number of buckets.
    Windows of large tokens are also listed one by one, equal ones once, and compared with those of other buckets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["token", "slot"]):
            batch = table.combine_chunks().to_batches()[0]
            slot, size, copies = (batch.column(c).to_numpy() for c in ("slot", "size", "copies"))
            hashes = ByteHashes(np.frombuffer(b"".join(batch.column("bytes").to_pylist()), dtype=np.uint8))
            of = np.repeat(np.arange(len(size)), size)
            offset = np.arange(len(of)) - (np.cumsum(size) - size)[of]
            start = (np.cumsum(size + length - 1) - (size + length - 1))[of] + offset
            again = equal_windows(hashes, start, length) | (copies[of] > 1)
            before = np.append(False, again[:-1]) & (offset > 0)
            after = np.append(again[1:], False) & (offset < size[of] - 1)
            first, last = np.flatnonzero(again & ~before), np.flatnonzero(again & ~after)
            open_ = np.flatnonzero((slot != 0)[of])
            keys = [hashes.between(start[open_] + a, start[open_] + b).view(np.int64) for a, b in ((0, length // 2), (length // 2, length))]
            once = np.unique(keys[0] ^ mix(keys[1].view(np.uint64)).view(np.int64), return_index=True)[1]
            listed, none = open_[once], np.full(len(first), True)
            which = np.concatenate([first, listed])
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c).take(pa.array(of[which])) for c in ("token", "body")),
                pa.array(offset[which]), pa.array(np.concatenate([offset[last], offset[listed]]) + 1),
                *(pa.array(np.append(np.zeros(len(first), dtype=np.int64), k[once]), mask=np.append(none, np.zeros(len(once), dtype=bool))) for k in keys),
                pa.array(np.append(none, again[listed])),
            ], names=["token", "body", "first", "end", "key1", "key2", "known"])

    ordered = rows.repartitionByRange("token", "slot").sortWithinPartitions("token", "slot")
    found = stored(ordered.mapInArrow(run, "token bigint, body bigint, first bigint, end bigint, key1 bigint, key2 bigint, known boolean"), "repeated-windows")
    new = F.when(~F.col("known"), F.struct("token", "body", "first", "end"))
    across = found.where("key1 IS NOT NULL").groupBy("key1", "key2").agg(F.count("*").alias("buckets"), F.collect_list(new).alias("new")).where("buckets > 1")
    return found.where("key1 IS NULL").select("token", "body", "first", "end").union(across.select(F.explode("new").alias("new")).select("new.*"))


def cut_repeated_bytes(documents: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Cut every byte of a text that lies in a string of ``length`` bytes that also starts elsewhere, at all its places.

    Returns the input columns without ``text``, then kept (the bytes that stay, binary, since a cut may divide a character),
    n_bytes, n_removed and n_spans (maximal cut runs), one row for each input row; columns of these names are replaced.  A null
    text counts as empty.  Repeated rows are repeated texts, so both are cut.  ``length`` is 2 * GRAM at least.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} at least")
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    names = [c for c in documents.columns if c != text and c not in added]
    given = documents.select(F.struct(F.lit(0).alias("_"), *names).alias("given"), F.col(text).alias("text"))
    given = given.withColumn("row", F.struct(F.xxhash64("given", "text").alias("a"), F.hash("given", "text").alias("b")))

    listed = _list_stretches(given, length, merged=True).repartition("token")
    kinds = listed.groupBy("token", "body").agg(F.sum("copies").alias("copies"), *[F.first(c).alias(c) for c in ("row", "start", "size")])
    token = Window.partitionBy("token")
    kinds = kinds.select("*", F.count("*").over(token).alias("kinds"), F.sum("copies").over(token).alias("members")).where("members > 1").drop("members")
    kinds = stored(kinds, "stretches")
    slot = F.when(F.col("kinds") > LARGE_TOKEN, F.col("body")).otherwise(0)
    several = _sorted_ranges(_with_bytes(given, kinds.where("kinds > 1").withColumn("slot", slot), length), length)
    alone = kinds.where("kinds = 1").select("token", "body", F.lit(0).cast("bigint").alias("first"), F.col("size").alias("end"))
    repeats = several.union(alone)

    places = _list_stretches(given, length, merged=False).select("token", "body", "row", "start").join(repeats, ["token", "body"])
    spans = F.struct((F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("end") + length - 1).alias("end"))
    cuts = places.groupBy("row").agg(F.collect_list(spans).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch.column("text"))
            kept, removed, spans = [], [], []
            for begin, end, own in zip(bounds[:-1], bounds[1:], batch.column("cuts")):
                runs = _joined(own.values) if own.is_valid else np.zeros((0, 2), dtype=np.int64)
                edges = np.concatenate([[0], runs.ravel(), [end - begin]]) + begin
                kept.append(b"".join(data[a:b].tobytes() for a, b in edges.reshape(-1, 2)))
                removed.append(int((runs[:, 1] - runs[:, 0]).sum()))
                spans.append(len(runs))
            columns = [batch.column("given").field(name) for name in names]
            counts = [pa.array(x, pa.int64()) for x in (np.diff(bounds), removed, spans)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary()), *counts], names=[*names, *added])

    schema = StructType([*(documents.schema[c] for c in names), StructField("kept", BinaryType()), *(StructField(c, LongType()) for c in added[1:])])
    return given.join(cuts, "row", "left").select("given", "text", "cuts").mapInArrow(cut, schema)


def _joined(spans: pa.StructArray) -> np.ndarray:
    """Begin and end of the runs that overlapping or touching spans cover."""
    begin, end = (spans.field(k).to_numpy() for k in range(2))
    order = np.argsort(begin)
    begin, end = begin[order], np.maximum.accumulate(end[order])
    new = np.append(True, begin[1:] > end[:-1])
    return np.column_stack([begin[new], end[np.append(new[1:], True)]])
