"""Find hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Rows are dealt into parts of a few thousand, and every part becomes a cover tree.  Vectors get one more
coordinate that gives all of them the same length, so inner products order them as angles do.  Each node of the tree
has a centre and a covering radius: the largest angle between the centre and a row below it.  That bounds the inner
product of an anchor with all of them.

An anchor descends from the root and skips each node whose bounds lie outside the scores that
it looks for.  It then visits leaves, the most promising first, until none can hold a better row than those it
has.  Rows in leaves are scored exactly, in integers.

The best rows of all parts are merged with a ranking that Spark cuts short within every task.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.llm.integer_vectors import exact_products, matrix, to_integers
from subscope.llm.storage import stored

TREE_ROWS = 4096
BLOCK_QUERIES = 4096
LEAF_ROWS = 64
SHRINK = 0.8
LEAST, MOST = -(2**63), 2**63 - 1


class Node(NamedTuple):
    """Rows of the tree: the first one is the centre."""

    rows: np.ndarray
    radius: float
    children: list["Node"]


class CoverTree:
    """A cover tree over integer vectors, for searches by inner product."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        floats = vectors.astype(np.float64)
        squares = (floats * floats).sum(axis=1)
        self.length = float(np.sqrt(max(1.0, squares.max(initial=0))))
        self.raised = np.column_stack([floats, np.sqrt(np.maximum(0, self.length**2 - squares))]) / self.length
        self.root = self._node(np.arange(len(vectors)))

    def _angles(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.arccos(np.clip(self.raised[rows] @ self.raised[centre], -1, 1))

    def _node(self, rows: np.ndarray) -> Node:
        radius = float(self._angles(rows, rows[0]).max())
        return Node(rows, radius, [self._node(r) for r in self._split(rows, radius * SHRINK)])

    def _split(self, rows: np.ndarray, reach: float) -> list[np.ndarray]:
        """Cover rows with balls of radius ``reach`` around some of them.

        A node stays a leaf when it is small, or when its rows lie so far apart that balls would hold few of them.
        """
        out: list[np.ndarray] = []
        left = rows if len(rows) > LEAF_ROWS and reach > 1e-6 else rows[:0]
        while len(left):
            near = self._angles(left, left[0]) <= reach
            near[0] = True
            out.append(left[near])
            left = left[~near]
            if len(out) > len(rows) // 16:
                return []
        return out

    def bounds(self, node: Node, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product that each query can have with a row of the node."""
        scale = lengths * self.length
        angle = np.arccos(np.clip(queries @ self.vectors[node.rows[0]] / np.maximum(scale, 1e-300), -1, 1))
        slack = scale * 1e-6 + 1e-6
        return scale * np.cos(np.minimum(np.pi, angle + node.radius)) - slack, scale * np.cos(np.maximum(0, angle - node.radius)) + slack


class Queries(NamedTuple):
    """Query vectors, their labels and ids, and the scores that each looks for."""

    vectors: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    low: np.ndarray
    high: np.ndarray


def search(tree: CoverTree, labels: np.ndarray, ids: np.ndarray, queries: Queries, same_label: bool, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and score of the ``most`` best rows for each query, and of rows with the last one's score.

    Rows have the query's label or another one, as ``same_label`` says, and never its id.
    """
    floats = queries.vectors.astype(np.float64)
    lengths = np.sqrt((floats * floats).sum(axis=1))
    leaves: list[Node] = []
    promise: list[np.ndarray] = []
    waiting = [(tree.root, np.arange(len(floats)))]
    while waiting:
        node, who = waiting.pop()
        lowest, highest = tree.bounds(node, floats[who], lengths[who])
        inside = (highest >= queries.low[who]) & (lowest <= queries.high[who])
        if not inside.any():
            continue
        if node.children:
            waiting.extend((child, who[inside]) for child in node.children)
            continue
        leaves.append(node)
        promise.append(np.full(len(floats), -np.inf))
        promise[-1][who[inside]] = highest[inside]

    best = np.full((len(floats), most), LEAST)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def verify(node: Node, who: np.ndarray) -> None:
        scores = exact_products(queries.vectors[who], tree.vectors[node.rows])
        fits = (queries.labels[who][:, None] == labels[node.rows]) == same_label
        fits &= (queries.ids[who][:, None] != ids[node.rows]) & (scores <= queries.high[who][:, None])
        fits &= scores >= np.maximum(queries.low[who], best[who, 0])[:, None]
        best[who] = np.sort(np.partition(np.column_stack([best[who], np.where(fits, scores, LEAST)]), -most, axis=1)[:, -most:], axis=1)
        query, row = np.nonzero(fits & (scores >= best[who, :1]))
        found.append((who[query], node.rows[row], scores[query, row]))

    bounds = np.array(promise).reshape(len(leaves), len(floats))
    order = np.argsort(-bounds, axis=0)
    for leaf in order:
        reach = bounds[leaf, np.arange(len(floats))]
        active = np.flatnonzero((reach > -np.inf) & (reach >= best[:, 0]))
        if not len(active):
            break
        for k in np.unique(leaf[active]):
            verify(leaves[k], active[leaf[active] == k])
    query, row, score = (np.concatenate([np.zeros(0, dtype=np.int64), *(f[k] for f in found)]) for k in range(3))
    kept = score >= best[query, 0]
    return query[kept], row[kept], score[kept]


def _best_rows(rows: DataFrame, queries: DataFrame, same_label: bool, most: int) -> DataFrame:
    """anchor, positive and positive_score of each query with id, score and rank of the ``most`` best rows for it.

    Every part of the rows meets every block of queries in a group of its own.
    """
    parts, blocks = rows.count() // TREE_ROWS + 1, queries.count() // BLOCK_QUERIES + 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = rows.select("*", F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), every(blocks).alias("block"))
    asked = queries.select("*", F.size("target").alias("size"), every(parts).alias("part"), F.pmod(F.xxhash64("anchor", "positive"), F.lit(blocks)).cast("int").alias("block"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        query = row = score = np.zeros(0, dtype=np.int64)
        if left.num_rows and right.num_rows:
            column = lambda table, name: table.column(name).to_numpy()
            wanted = Queries(matrix(right.column("target")), *(column(right, c) for c in ("own_label", "anchor", "low", "high")))
            query, row, score = search(CoverTree(matrix(left.column("vector"))), column(left, "label"), column(left, "id"), wanted, same_label, most)
        asker = right.select(["anchor", "positive", "positive_score"]).take(pa.array(query))
        return asker.append_column("id", left.column("id").take(pa.array(row))).append_column("score", pa.array(score))

    keys = ["size", "part", "block"]
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(run, "anchor bigint, positive bigint, positive_score bigint, id bigint, score bigint")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= most)


def mine_negatives(
    vectors: DataFrame, is_anchor: Callable[[Column], Column], id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score clearly below the positive.

    ``is_anchor`` turns the id into the condition that makes a row an anchor.  A score is the inner product with the anchor, where a component x counts as floor(scale * x).
    Positives are the best other rows of the anchor's label.  Negatives score between ``least_percent`` and
    ``most_percent`` of the positive.  Of equal scores, the smaller id comes first.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.  Ids and labels are
    integers.  Rows take no part when their id, label or vector is null, or when a component is null or not finite.
    Vectors are compared with others of their length only.  Of several rows with one id, the one with the
    smallest label and vector counts.  An anchor without positives or negatives has no rows.  Scores must fit 64 bits.
    """
    whole = to_integers(vectors, id, vector, label, scale).where("id IS NOT NULL AND label IS NOT NULL")
    whole = whole.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), "vector")
    rows = stored(whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "negative-candidates")
    asked = rows.where(is_anchor(F.col("id"))).select(F.col("id").alias("anchor"), F.col("label").alias("own_label"), F.col("vector").alias("target"))
    nothing = F.lit(0).cast("bigint")
    first = asked.select("*", nothing.alias("positive"), nothing.alias("positive_score"), F.lit(LEAST).alias("low"), F.lit(MOST).alias("high"))
    found = stored(_best_rows(rows, first, True, positives).select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), "positives")
    # Below zero, no score is both above the lower and below the upper share.
    low, high = F.expr(f"({least_percent} * positive_score + 99) div 100"), F.expr(f"{most_percent} * positive_score div 100")
    second = found.where("positive_score >= 0").join(asked, "anchor").select("*", low.alias("low"), high.alias("high"))
    return _best_rows(rows, second, False, negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
