"""Link documents whose sets of word shingles are nearly equal, and name the groups they form.

The join is exact: it finds every pair with the given Jaccard similarity.  Equal
sets are merged first.  Then set sizes decide the way:

* Small sets list the subsets that a similar set must share with them.  Two sets
  with such a subset in common are linked, without looking at them again.
* Large sets are listed under their rarest shingles, as many as a similar set
  can't all miss.  Within a list, bit patterns rule out most pairs; what is left is
  compared shingle by shingle.

The size at which lists take over is where the rows to shuffle are fewest.

No step writes all pairs of a group: a task returns links that join its sets as
the pairs would.  Sets are told apart by 64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.llm.grouping import components, reach, split_large_groups, whole_groups
from subscope.llm.storage import stored
from subscope.llm.words import mix, run_hashes, slices, words_of

LARGEST_SMALL = 38
COMMON_SHINGLES = 1 << 18
GROUP_SETS = 4000
LISTED_SETS = 1 << 20


class Similarity:
    """A Jaccard threshold in percent, with the bounds it sets on sizes and overlaps."""

    def __init__(self, percent: int) -> None:
        self.percent = percent

    def overlap(self, a, b):
        """The fewest common items of two similar sets with ``a`` and ``b`` items."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def least_partner(self, size):
        return -(-self.percent * size // 100)

    def prefix(self, size):
        """So many items of a set can't all be missing from a similar one."""
        return size - self.least_partner(size) + 1

    def partners(self, size: int, most: int) -> list[int]:
        return [s for s in range(self.least_partner(size), most + 1) if self.least_partner(s) <= size and self.overlap(s, size) <= min(s, size)]


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes, A-Z lower-cased.

    A text with fewer words than a shingle has one item, all its words; one without words has none.
    """
    words = words_of(texts, fold_case=True)
    runs = run_hashes(words.hashes, length)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= length:
            out.append(np.unique(runs[a : b - length + 1]))
        else:
            out.append(run_hashes(words.hashes[a:b], int(b - a)) if b > a else runs[:0])
    return out


def bit_width(size):
    """Bits of a set's pattern: the power of two from its size on, 64 at least."""
    return 1 << np.maximum(6, np.ceil(np.log2(np.maximum(1, size)))).astype(int)


def _pattern(items: np.ndarray) -> bytes:
    """One bit for each remainder of the items' hashes, set if an odd number of items has it."""
    width = int(bit_width(len(items)))
    odd = np.bincount((items & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _set_id(items: np.ndarray) -> int:
    return int(mix(np.array([items.sum(dtype=np.uint64) + np.uint64(len(items))], dtype=np.uint64)).view(np.int64)[0])


def _describe(documents: DataFrame, id: str, text: str, length: int) -> DataFrame:
    """id, size, set_id and pattern of every document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            sets = shingle_sets(batch.column(text), length)
            yield pa.RecordBatch.from_arrays([
                batch.column(id), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()), pa.array([_pattern(s) for s in sets], pa.binary()),
            ], names=["id", "size", "set_id", "pattern"])

    kind = documents.schema[id].dataType.simpleString()
    return documents.select(id, text).mapInArrow(run, f"id {kind}, size bigint, set_id bigint, pattern binary")


def _common_shingles(documents: DataFrame, text: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles and their counts, at most COMMON_SHINGLES.

    They only decide the order in which lists are built.  Any order gives the same links.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            items, counts = np.unique(np.concatenate(shingle_sets(batch.column(text), length)), return_counts=True)
            often = counts > 2
            yield pa.RecordBatch.from_arrays([pa.array(items[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], names=["item", "count"])

    found = (
        documents.select(text).mapInArrow(run, "item bigint, count bigint").groupBy("item").agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "item").limit(COMMON_SHINGLES).toArrow()
    )
    items, counts = found["item"].to_numpy().view(np.uint64), found["count"].to_numpy()
    order = np.argsort(items)
    return items[order], counts[order]


def _list_entries(documents: DataFrame, text: str, length: int, similar: Similarity, smallest: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """key, width and set_id: each set under its rarest shingles, apart by the width of the patterns to compare.

    Only lists with two sets or more are returned.  A task lists equal sets once, so copies don't fill a list.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, counts = common
        listed: set[int] = set()
        for batch in slices(batches, text):
            fresh = {_set_id(s): s for s in shingle_sets(batch.column(text), length) if len(s) >= smallest}
            sets = [s for name, s in fresh.items() if name not in listed]
            listed = fresh.keys() | (listed if len(listed) < LISTED_SETS else set())
            if not sets:
                continue
            every = np.concatenate(sets)
            often = np.zeros(len(every), dtype=np.int64)
            if len(items):
                at = np.minimum(np.searchsorted(items, every), len(items) - 1)
                often = np.where(items[at] == every, counts[at], 0)
            keys, widths, ids, first = [], [], [], 0
            for s in sets:
                seen, first = often[first : first + len(s)], first + len(s)
                rare = s[np.argsort(seen, kind="stable")[: similar.prefix(len(s))]]
                # All widths from the smallest partner's to its own, so the set meets each partner at the partner's width.
                lowest, highest = (int(bit_width(n)) for n in (similar.least_partner(len(s)), len(s)))
                for width in (lowest << k for k in range((highest // lowest).bit_length())):
                    keys.append(mix(rare + np.uint64(width)))
                    widths.append(np.full(len(rare), width, dtype=np.int32))
                    ids.append(np.full(len(rare), _set_id(s)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(widths)), pa.array(np.concatenate(ids))], names=["key", "width", "set_id"])

    entries = documents.select(text).mapInArrow(run, "key bigint, width int, set_id bigint")
    one_list = Window.partitionBy("key", "width")
    bounds = entries.withColumn("low", F.min("set_id").over(one_list)).withColumn("high", F.max("set_id").over(one_list))
    return stored(bounds.where("low <> high").select("key", "width", "set_id").distinct(), "shared-lists")


def _close_sets(entries: DataFrame, similar: Similarity) -> DataFrame:
    """Links a and b among the sets of each list, so that any two that may be similar are connected."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["width", "key", "part"]):
            ids, sizes, widths = (table.column(c).to_numpy() for c in ("id", "size", "width"))
            patterns, links = table.column("pattern").to_pylist(), []
            for a, b in zip(bounds[:-1], bounds[1:]):
                bits = np.stack([_folded(p, int(widths[a])) for p in patterns[a:b]])
                size = sizes[a:b]

                def near(i: int, others: np.ndarray) -> np.ndarray:
                    apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
                    both = size[others] + size[i]
                    return apart <= both - 2 * similar.overlap(size[others], size[i])

                root = reach(b - a, near)
                links += [(ids[a + i], ids[a + r]) for i, r in enumerate(root) if i != r]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    rows = entries.select("width", "key", "part", "id", "size", "pattern").repartition("width", "key", "part")
    return rows.sortWithinPartitions("width", "key", "part", "id").mapInArrow(run, "a bigint, b bigint")


def _folded(pattern: bytes, width: int) -> np.ndarray:
    """The pattern that the set has at a smaller width."""
    bits = np.frombuffer(pattern, dtype=np.uint64)
    while len(bits) * 64 > width:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
    return bits


def _similar_sets(documents: DataFrame, members: DataFrame, id: str, text: str, length: int, similar: Similarity) -> DataFrame:
    """Links a and b of similar sets within each family, by their shingles.  ``members``: id, family, part."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), length)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("family", "part", "id")), pa.array([s.tobytes() for s in sets], pa.binary())], names=["family", "part", "id", "items"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["family", "part"]):
            ids, items, links = table.column("id").to_numpy(), table.column("items").to_pylist(), []
            for a, b in zip(bounds[:-1], bounds[1:]):
                sets = [np.frombuffer(x, dtype=np.uint64) for x in items[a:b]]
                size = np.array([len(s) for s in sets])
                first = np.concatenate([[0], np.cumsum(size)])
                distinct, place = np.unique(np.concatenate(sets), return_inverse=True)
                held = np.zeros(len(distinct), dtype=np.int64)

                def near(i: int, others: np.ndarray) -> np.ndarray:
                    held[place[first[i] : first[i + 1]]] = 1
                    if len(others) * 4 < len(size):
                        common = np.array([held[place[first[j] : first[j + 1]]].sum() for j in others])
                    else:
                        common = np.add.reduceat(held[place], first[:-1])[others]
                    held[place[first[i] : first[i + 1]]] = 0
                    return 100 * common >= similar.percent * (size[others] + size[i] - common)

                root = reach(b - a, near)
                links += [(ids[a + i], ids[a + r]) for i, r in enumerate(root) if i != r]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).join(members.hint("shuffle_hash"), "id")
    items = texts.select("family", "part", "id", "text").mapInArrow(read, "family bigint, part bigint, id bigint, items binary")
    return items.repartition("family", "part").sortWithinPartitions("family", "part", "id").mapInArrow(compare, "a bigint, b bigint")


def _subset_keys(size: int, similar: Similarity, most: int) -> list[tuple[int, int, int]]:
    """(smaller size, larger size, items to leave out) for each size that a similar set can have, up to ``most``."""
    return [(min(size, s), max(size, s), size - similar.overlap(size, s)) for s in similar.partners(size, most) if (s, similar.overlap(s, size)) != (size, size)]


def _boundary(counts: dict[int, int], similar: Similarity) -> int:
    """The size up to which listing subsets shuffles fewer rows than lists of shingles.  ``counts``: sets of each size."""
    def cost(most: int) -> int:
        subsets = sum(n * sum(comb(s, left) for _, _, left in _subset_keys(s, similar, most)) for s, n in counts.items() if s <= most)
        return subsets + sum(n * int(similar.prefix(s)) for s, n in counts.items() if s >= similar.least_partner(most + 1))

    return min(range(LARGEST_SMALL + 1), key=cost)


def _small_similar_sets(documents: DataFrame, id: str, text: str, length: int, similar: Similarity, most: int) -> DataFrame:
    """Links a and b of similar sets with at most ``most`` items each, by the subsets they share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            rows = []
            for own, s in zip(batch.column(id).to_pylist(), shingle_sets(batch.column(text), length)):
                if 0 < len(s) <= most:
                    total, items = int(s.sum(dtype=np.uint64)), s.tolist()
                    for low, high, left in _subset_keys(len(s), similar, most):
                        rows += [((total - sum(gone)) % 2**64, low * 64 + high, len(s) == low, len(s) == high, own) for gone in combinations(items, left)]
            keys = np.array([r[0] for r in rows], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array([r[k] for r in rows], kind) for k, kind in ((1, pa.int32()), (2, pa.bool_()), (3, pa.bool_()), (4, pa.int64())))], names=["subset", "sizes", "low", "high", "id"])

    rows = stored(documents.select(id, text).mapInArrow(run, "subset bigint, sizes int, low boolean, high boolean, id bigint"), "subsets")
    # All larger sets are linked to the first smaller one, and all smaller ones to the first larger one.
    firsts = rows.groupBy("subset", "sizes").agg(F.min(F.when(F.col("low"), F.col("id"))).alias("first_low"), F.min(F.when(F.col("high"), F.col("id"))).alias("first_high")).where("first_low is not null and first_high is not null")
    meet = rows.join(firsts, ["subset", "sizes"])
    return meet.where("high").select(F.col("id").alias("a"), F.col("first_low").alias("b")).union(meet.where("low").select("id", "first_high"))


def link_similar(documents: DataFrame, id: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Two documents are linked when their sets of ``length``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100.  Returns ``id`` (an integer), n_shingles and component_id, the smallest id of the group,
    one row for each input row.  A document with fewer words than a shingle has one item, all its words.
    One without words, or with a null text, has none and is linked with nothing.
    """
    similar = Similarity(percent)
    described = stored(_describe(documents, id, text, length), "shingle-sets")
    sets = stored(described.where("size > 0").groupBy("set_id").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("pattern").alias("pattern")), "distinct-sets")
    counts = {r[0]: r[1] for r in sets.where(F.col("size") <= 2 * LARGEST_SMALL).groupBy("size").count().collect()}
    small = _boundary(counts, similar)

    common = _common_shingles(documents, text, length)
    smallest = int(similar.least_partner(small + 1))
    entries = _list_entries(documents, text, length, similar, smallest, common)
    members = entries.groupBy("key", "width").count()
    listed = split_large_groups(entries.join(members, ["key", "width"]).join(sets, "set_id"), "id", "count", GROUP_SETS)
    families = components(_close_sets(listed, similar)).withColumnRenamed("component", "family")
    families = stored(families.union(families.select("family", "family").distinct()), "set-families")
    sizes = families.groupBy("family").count()
    members = split_large_groups(families.join(sizes, "family"), "id", "count", GROUP_SETS).select("id", "family", "part")
    links = _similar_sets(documents, members, id, text, length, similar)
    if small:
        links = links.union(_small_similar_sets(documents, id, text, length, similar, small))

    groups = components(links)
    firsts = sets.select("set_id", F.col("id").alias("first")).join(groups, F.col("first") == groups.id, "left").select("set_id", F.coalesce("component", "first").alias("component_id"))
    return described.join(firsts, "set_id", "left").select(F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
