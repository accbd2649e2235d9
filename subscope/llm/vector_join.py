"""Find vectors that point nearly the same way, with spherical-cap filters.

Filter directions form product codes: for each code a vector is turned by a random rotation and
cut into blocks, each block has a few random directions, and every choice of one
direction per block is a filter.  The rotation spreads vectors evenly over the blocks, also
those with most of their length in a few coordinates.  Filters of one code resemble each other, so there are many small
codes instead of a large one: similar vectors then meet in fewer filters a vector.  A vector belongs to all filters whose
product with it exceeds a threshold.  They are found block by block, dropping at once every choice that can't get
there any more.  Vectors that meet in a filter are compared exactly.

The threshold comes from the similarity that is asked for: it is the highest at
which simulated pairs of just that similarity still meet with the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.grouping import components, reach, split_large_groups, whole_groups
from subscope.llm.storage import stored

CODES = 64
BLOCKS = 2
# More vectors need more filters, so that each holds about as many.  Beyond the last, large groups are split.
DIRECTIONS = (4, 8, 16, 32, 64)
FILTER_VECTORS = 250
RECALL = 0.95
GROUP_VECTORS = 1000
BATCH_VECTORS = 2000


class CapFilters:
    """The filters for vectors of one length.  The same arguments give the same filters."""

    def __init__(self, length: int, cosine: float, directions: int = DIRECTIONS[0], recall: float = RECALL, seed: int = 5) -> None:
        random = np.random.default_rng([seed, length])
        cuts = np.array_split(np.arange(length), min(BLOCKS, length))
        self.shape = CODES, len(cuts), directions
        columns = []
        for _ in range(CODES):
            rotation = np.linalg.qr(random.normal(size=(length, length)))[0]
            for cut in cuts:
                code = random.normal(size=(directions, len(cut)))
                code /= np.linalg.norm(code, axis=1, keepdims=True) * np.sqrt(len(cuts))
                columns.append(rotation[:, cut] @ code.T)
        self.columns = np.concatenate(columns, axis=1)
        one, way = random.normal(size=(2, 2000, length))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        way -= (way * one).sum(axis=1, keepdims=True) * one
        way /= np.maximum(np.linalg.norm(way, axis=1, keepdims=True), 1e-300)
        two = cosine * one + np.sqrt(1 - cosine**2) * way
        some = max(1, (1 << 21) // (CODES * directions ** len(cuts)))
        meet = np.concatenate([np.minimum(self._all(one[i : i + some]), self._all(two[i : i + some])).max(axis=1) for i in range(0, 2000, some)])
        self.threshold = float(np.quantile(meet, 1 - recall))

    def _products(self, vectors: np.ndarray) -> np.ndarray:
        """Products by vector, code, block and direction."""
        return (vectors @ self.columns).reshape(len(vectors), *self.shape)

    def _all(self, vectors: np.ndarray) -> np.ndarray:
        products = self._products(vectors)
        total = np.zeros((len(vectors), CODES, 1))
        for k in range(self.shape[1]):
            total = (total[..., None] + products[:, :, k, None, :]).reshape(len(vectors), CODES, -1)
        return total.reshape(len(vectors), -1)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and filter number of every filter that each unit vector belongs to, at least its best one."""
        products = self._products(vectors)
        tops = products.max(axis=3)
        best = tops.sum(axis=2)
        needed = np.minimum(self.threshold, best.max(axis=1)) - 1e-12
        rows, codes = np.nonzero(best >= needed[:, None])
        filters, sums = codes, np.zeros(len(rows))
        for k in range(self.shape[1]):
            total = sums[:, None] + products[rows, codes, k]
            rest = tops[rows, codes, k + 1 :].sum(axis=1)
            pick, direction = np.nonzero(total + rest[:, None] >= needed[rows][:, None])
            rows, codes, filters, sums = rows[pick], codes[pick], filters[pick] * self.shape[2] + direction, total[pick, direction]
        return rows, filters


@lru_cache(maxsize=8)
def filters_for(length: int, cosine: float, directions: int = DIRECTIONS[0]) -> CapFilters:
    return CapFilters(length, cosine, directions)


def _directions(vectors: int) -> int:
    """The fewest directions a block with which ``vectors`` leave no more than FILTER_VECTORS in a filter, at eight filters each."""
    enough = [d for d in DIRECTIONS if 8 * vectors <= FILTER_VECTORS * CODES * d**BLOCKS]
    return enough[0] if enough else DIRECTIONS[-1]


def _unit(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _filter_rows(classes: DataFrame, cosine: float, directions: int) -> DataFrame:
    """Each vector once for each of its filters, with the list of them all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                same = batch.take(pa.array(np.flatnonzero(lengths == length)))
                for at in range(0, same.num_rows, BATCH_VECTORS):
                    some = same.slice(at, BATCH_VECTORS)
                    rows, filters = filters_for(int(length), cosine, directions).decode(_unit(some.column("vector")))
                    order = np.lexsort((filters, rows))
                    rows, filters = rows[order], filters[order]
                    first = np.searchsorted(rows, np.arange(some.num_rows + 1))
                    lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(filters.astype(np.int32)))
                    for start in range(0, len(rows), BATCH_VECTORS):
                        pick = rows[start : start + BATCH_VECTORS]
                        own = pa.array(pick)
                        yield pa.RecordBatch.from_arrays([
                            some.column("label").take(own), pa.array(np.full(len(pick), length, dtype=np.int32)), pa.array(filters[start : start + BATCH_VECTORS].astype(np.int32)),
                            some.column("id").take(own), some.column("copies").take(own), lists.take(own), some.column("vector").take(own),
                        ], names=["label", "length", "filter", "id", "copies", "filters", "vector"])

    kind = classes.schema["vector"].dataType.simpleString()
    return classes.select("id", "label", "copies", "vector").mapInArrow(run, f"label bigint, length int, filter int, id bigint, copies bigint, filters array<int>, vector {kind}")


def _compare(rows: DataFrame, cosine: float) -> DataFrame:
    """For each vector of each filter: links counted there, and the first id of the group it is linked into.

    Two vectors that meet in several filters are counted in the first one only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["label", "length", "filter", "part"]):
            out = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a < 2:
                    continue
                group = table.slice(a, b - a).combine_chunks()
                ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
                unit = _unit(group.column("vector").combine_chunks())
                close = unit @ unit.T >= cosine
                np.fill_diagonal(close, False)
                if not close.any():
                    continue
                lists = group.column("filters").combine_chunks()
                row, other = np.repeat(np.arange(b - a), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
                before = other < group.column("filter")[0].as_py()
                names, place = np.unique(other[before], return_inverse=True)
                member = np.zeros((b - a, len(names)), dtype=np.float32)
                member[row[before], place] = 1
                counted = close & (member @ member.T == 0)
                if not group.column("alone")[0].as_py():
                    counted &= block[:, None] != block[None, :]
                root = reach(b - a, lambda i, others: close[i, others])
                linked = np.flatnonzero(close.any(axis=1))
                out.append((ids[linked], (counted @ copies)[linked], ids[root[linked]]))
            columns = [np.concatenate([x[k] for x in out]) if out else np.zeros(0, np.int64) for k in range(3)]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["a", "links", "b"])

    keys = ["label", "length", "filter", "part"]
    columns = [*keys, "id", "copies", "filters", "vector", "block", "alone"]
    return rows.select(columns).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a bigint, links bigint, b bigint")


def link_vectors(vectors: DataFrame, cosine: float, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of one label with at least the given cosine, and name the groups they form.

    Returns ``id``, n_links (other vectors linked directly), component_id (the smallest id in reach) and kept (whether
    it is the row's own), one row for each input row.  Linked vectors do have the cosine, in double precision; a few pairs
    near it can be missed (see RECALL).  Vectors that are null, empty or zero, hold a null or a number that isn't finite,
    have no label or another length, are linked with nothing.  Ids and labels are integers.  Equal vectors are
    merged first, so copies cost no comparisons.
    """
    given = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"), F.col(label).cast("long").alias("label"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    valid = given.where(usable)
    classes = stored(valid.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")

    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    rows = stored(_filter_rows(classes, cosine, _directions(largest)), "filter-rows")
    shared = rows.groupBy("label", "length", "filter").agg(F.count("*").alias("members")).where("members > 1")
    found = stored(_compare(split_large_groups(rows.join(shared, ["label", "length", "filter"]), "id", "members", GROUP_VECTORS), cosine), "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b"))
    merged = (
        classes.join(counts, "id", "left").join(groups, "id", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = valid.join(merged, ["label", "vector"]).select("id", "n_links", "component_id")
    result = linked.union(given.where(~usable).select("id", F.lit(0).cast("long"), F.col("id")))
    return result.select(F.col("id").alias(id), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
