"""What changed settled revenue from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.operators.reports.revenue import settled_base
from subscope.schema import MONEY_SUM
from subscope.session import materialize

PARTS = ("opening", "new_users", "returning", "expansion", "contraction", "lost", "closing")


def yearly_revenue_bridge(df: DataFrame) -> DataFrame:
    """Per payment year: revenue of the year before, what users added or took away, and revenue of the year.

    opening + new_users + returning + expansion - contraction - lost = closing, exactly.  Events are summed per user and
    year first; each such sum counts in its own year and in the next.  Years without revenue between others have a row.
    """
    sums = settled_base(df).groupBy("user_id", F.year("payment_ts").alias("year")).agg(F.sum("amount").alias("now"))
    own = Window.partitionBy("user_id").orderBy("year")
    sums = sums.withColumns({"last_year": F.lag("year").over(own), "before": F.lag("now").over(own), "next_year": F.lead("year").over(own)})
    year, now, stayed = F.col("year"), F.col("now"), F.col("last_year") == F.col("year") - 1
    change = F.when(stayed, now - F.col("before"))

    def entry(in_year, **parts):
        return F.struct(in_year.alias("year"), *[F.coalesce(parts.get(p, F.lit(0)), F.lit(0)).cast(MONEY_SUM).alias(p) for p in PARTS])

    this = entry(
        year, closing=now, new_users=F.when(F.col("last_year").isNull(), now), returning=F.when(~stayed, now),
        expansion=F.when(change > 0, change), contraction=F.when(change < 0, -change),
    )
    following = entry(year + 1, opening=now, lost=F.when(F.coalesce(F.col("next_year") > year + 1, F.lit(True)), now))
    by_year = materialize(
        sums.select(F.inline(F.array(this, following))).groupBy("year").agg(*[F.sum(p).cast(MONEY_SUM).alias(p) for p in PARTS])
    )
    # The year after the last one has an opening only.
    years = by_year.agg(F.min("year").alias("first"), (F.max("year") - 1).alias("last")).where("first is not null")
    spine = years.select(F.explode(F.sequence("first", "last")).alias("year"))
    filled = spine.join(by_year, "year", "left").select("year", *[F.coalesce(p, F.lit(0)).cast(MONEY_SUM).alias(p) for p in PARTS])
    growth = F.try_divide((F.col("closing") - F.col("opening")).cast("double") * 100, F.col("opening").cast("double"))
    return filled.withColumn("growth_percent", growth)
