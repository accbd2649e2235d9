"""Connected groups: within a task, and over a whole table of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has columns a and b.  Returns id and component for every id that
    has a link to another, but for the smallest of each group.
    In turn, all larger and all smaller neighbours of an id are linked to the smallest one, until
    every id has one link only, to an id that has none to a smaller one.  Paths shrink by about half in
    each turn, and no step gathers a group.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        pairs = stored(pairs, "links")
        ends = pairs.select(F.col("a").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(pairs.select("b", F.lit(0), F.lit(1)))
        unsettled = ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down > 1 or (down = 1 and up = 1)")
        if unsettled.isEmpty():
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
        both = pairs.union(pairs.select("b", "a")).toDF("id", "other")
        least = both.groupBy("id").agg(F.min("other").alias("least"))
        larger = pairs.join(least, pairs.b == least.id).select("a", F.least("b", "least").alias("b")).distinct()
        lowest = larger.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"))
        smaller = larger.join(lowest, larger.a == lowest.id).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = smaller.union(lowest).distinct()


def join_totals(rows: DataFrame, totals: DataFrame, key: str, members: str) -> DataFrame:
    """Give each row the columns that ``totals`` has for its key; null is a key too.

    ``members`` counts the rows of a key.  No more than 1,000 keys can hold a thousandth of all rows each.  Those are
    broadcast, so that their rows are joined where they are; only rows with rarer keys are shuffled.
    """
    totals = stored(totals, "totals")
    least = (totals.agg(F.sum(members)).first()[0] or 0) / 1000
    few, many = (F.broadcast(totals.where(F.col(members) >= least)), totals.where(F.col(members) < least))
    named = lambda table: table.withColumnRenamed(key, "total_key")
    same = F.col(key).eqNullSafe(F.col("total_key"))
    rare = rows.join(named(few).select("total_key"), same, "left_anti")
    return rows.join(named(few), same).union(rare.join(named(many), same)).drop("total_key")


def split_large_groups(rows: DataFrame, id: str, members: str, most: int) -> DataFrame:
    """Add ``part``, so that no group of rows that share it is much larger than ``2 * most``.

    A group with more than ``most`` rows, by its column ``members``, is dealt into blocks, and every two blocks
    meet in a part of their own.  Any two rows of a group so still share a part.  ``block`` is the row's
    block, and ``alone`` says that a part holds one block only.
    """
    blocks = F.ceil(F.col(members) / most)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(F.col(id)), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    part = F.least("block", "other") * blocks + F.greatest("block", "other")
    return dealt.withColumn("part", part).withColumn("alone", F.col("block") == F.col("other")).drop("other")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Turn batches sorted by integer ``keys`` into tables of whole groups, each with the groups' bounds."""
    held: list[pa.RecordBatch] = []

    def changes(table: pa.Table) -> np.ndarray:
        new = np.zeros(max(0, table.num_rows - 1), dtype=bool)
        for key in keys:
            values = table.column(key).to_numpy()
            new |= values[1:] != values[:-1]
        return np.flatnonzero(new) + 1

    for batch in batches:
        if not batch.num_rows:
            continue
        if held and all(held[-1].column(k)[-1] == batch.column(k)[-1] for k in keys):
            held.append(batch)  # the group that is open goes on
            continue
        table = pa.Table.from_batches([*held, batch])
        cuts = changes(table)
        held = [table]
        if len(cuts):
            yield table.slice(0, cuts[-1]), np.concatenate([[0], cuts])
            held = pa.concat_tables([table.slice(cuts[-1])]).combine_chunks().to_batches()
        else:
            held = table.combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.concatenate([[0], changes(table), [table.num_rows]])


def reach(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` items, the first item of its connected group.

    ``near(i, others)`` says which of ``others`` are linked to ``i``.  Items already reached are not
    compared again, so a dense group takes few comparisons.
    """
    root = np.full(count, -1)
    left = np.arange(count)
    while len(left):
        first, waiting = left[0], [left[0]]
        root[first], left = first, left[1:]
        while waiting and len(left):
            found = near(waiting.pop(), left)
            root[left[found]] = first
            waiting.extend(left[found])
            left = left[~found]
    return root
