"""Mix the sources of a corpus to target weights by repeating and leaving out whole documents.

Targets come from capped water-filling: a source gets its share of the total by
weight, but never more than a fixed number of epochs of its own text; what a
capped source can't take goes to the others by weight.  A source that gets 2.3
epochs has every document twice and a seeded 30% of its text a third time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.llm.storage import stored

GROUP_DOCUMENTS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weight 1, 2, ... ``cycle`` and again from 1, by code point order of the source, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % cycle + 1).cast("double"))


def water_fill(sources: DataFrame, most_epochs: float) -> DataFrame:
    """Add ``target`` to a table of source, source_size and weight; the targets add up to all sizes.

    Sources are filled in the order in which they reach their cap as the common
    level per weight rises.  The table has one row per source, so one task orders it.
    """
    cap, weight = F.col("cap"), F.col("weight")
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("capped"), weight)).over(every)
    capped_size = F.coalesce(F.sum(F.when(F.col("capped"), cap)).over(every), F.lit(0.0))
    return (
        sources.withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("total", F.sum("source_size").over(every).cast("double"))
        .withColumn("full_at", cap / weight)
        .withColumn("capped", F.col("full_at") * F.sum("weight").over(after) <= left)
        .withColumn("target", F.when(F.col("capped"), cap).otherwise(F.least(cap, weight * (F.col("total") - capped_size) / open_weight)))
        .drop("cap", "total", "full_at", "capped")
    )


def _repeat(group: pd.DataFrame) -> pd.DataFrame:
    """Copies of each document of a group, so that the group's words come close to their target.

    Long documents are settled first.  What they take too much or too little is carried
    on, so the shorter ones after them make up for it.
    """
    group = group.sort_values(["size", "draw"], ascending=[False, True])
    epochs = group["epochs"].iloc[0]
    whole = int(epochs)
    copies, owed = [], 0.0
    for size, draw in zip(group["size"], group["draw"]):
        owed += (epochs - whole) * size
        again = owed > draw * size and epochs > whole
        owed -= size * again
        copies.append(whole + again)
    return group.assign(copies=copies)[["id", "size", "source_size", "target", "copies"]]


def mix_sources(documents: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", most_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """How often each document occurs in the mix.

    Returns ``id``, size (words of the text, none for a null text), source_size (words of
    its source), target (words that the mix should take from the source) and copies, one row
    for each input row.  Documents without a source form a source of their own.  No document has more
    than ``most_epochs`` copies.  The same ids, sizes and seed give the same copies.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.pmod(F.xxhash64(F.col(id), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sized = stored(documents.select(F.col(id).alias("id"), F.col(source).alias("source"), size.alias("size"), draw.alias("draw")), "mixture-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = water_fill(cyclic_weights(sources), most_epochs).select(
        F.col("source").alias("of_source"), "source_size", "target",
        F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias("epochs"),
        (F.col("documents") / GROUP_DOCUMENTS + 1).cast("long").alias("groups"),
    )
    # A large source is cut into groups of a bounded number of documents.
    group = F.pmod(F.xxhash64("id", "size", F.lit(seed + 1)), F.col("groups")).alias("group")
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .select("source", group, "id", "size", "source_size", "target", "epochs", "draw")
        .groupBy("source", "group")
        .applyInPandas(_repeat, f"id {sized.schema[0].dataType.simpleString()}, size bigint, source_size bigint, target double, copies int")
        .withColumnRenamed("id", id)
    )
