"""Exact interpolated quantiles without holding a whole column in one buffer.

Spark's exact ``percentile`` keeps one counter per distinct value in a single
aggregation buffer.  This computes the same values by selection:

1. equal values are counted, and the counts dealt out by ranges of values;
2. the size of each range tells how many values lie before it, and a running
   count within the range how many lie before each value;
3. a quantile at rank ``q * (n - 1)`` lies between the values that cover the ranks
   below and above it, and is interpolated linearly.

Every task holds one range, so no buffer grows with the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.session import materialize


def exact_quantiles(values: DataFrame, col: str, qs: Sequence[float], times: str | None = None) -> DataFrame:
    """One row: ``n`` and ``q0, q1, ...`` the exact interpolated quantiles of ``col`` (NULL when empty).

    Each row counts once, or as often as its column ``times`` says.  ``values`` is read once.
    """
    number = F.col(times) if times else F.lit(1)
    counts = values.select(F.col(col).cast("double").alias("v"), number.alias("times")).where(F.col("v").isNotNull())
    counts = counts.groupBy("v").agg(F.sum("times").alias("times"))
    # The range of a value must not change between the two uses below.
    ranged = materialize(counts.repartitionByRange("v").withColumn("range", F.spark_partition_id()))
    sizes = ranged.groupBy("range").agg(F.sum("times").alias("held"))
    # One row for each range from here on: as many as Spark has shuffle partitions.
    before = F.sum("held").over(Window.orderBy("range")) - F.col("held")
    sizes = sizes.select("range", before.alias("before"), F.sum("held").over(Window.partitionBy()).alias("n"))
    within = F.sum("times").over(Window.partitionBy("range").orderBy("v")) - F.col("times")
    placed = ranged.withColumn("within", within).join(F.broadcast(sizes), "range").withColumn("first", F.col("before") + F.col("within"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("first") <= rank) & (rank < F.col("first") + F.col("times")), F.col("v")))

    quantiles = []
    for i, q in enumerate(qs):
        rank = (F.col("n") - 1) * F.lit(float(q))
        low, high = at(F.floor(rank)), at(F.ceil(rank))
        share = F.max(rank - F.floor(rank))
        quantiles.append(F.when(share == 0, low).otherwise((1 - share) * low + share * high).alias(f"q{i}"))
    return placed.agg(F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("n"), *quantiles)


def exact_quantile_columns(values: DataFrame, col: str, qs: Sequence[float]) -> list[Column]:
    """Scalar columns for the exact quantiles of ``col``, usable in any select."""
    row = exact_quantiles(values, col, qs)
    s = row.select(F.struct(*[f"q{i}" for i in range(len(qs))])).scalar()
    return [s.getField(f"q{i}") for i in range(len(qs))]
