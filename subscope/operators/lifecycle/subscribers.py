"""Users who are subscribed on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import CANCELLED, PAID_TYPES, VOLUME_TYPE_ALIASES, normalized_type
from subscope.session import materialize


def daily_subscribers(df: DataFrame) -> DataFrame:
    """Subscribed users at the end of each day, with those who joined and those who were lost since the day before.

    A user is subscribed from a paid-type event until a cancellation.
    """
    kind = normalized_type("event_type", VOLUME_TYPE_ALIASES)
    rows = df.where("event_ts IS NOT NULL AND user_id IS NOT NULL").where(kind.isin(*PAID_TYPES, CANCELLED))
    # The last event of a user's day decides, so a busy user has one row a day before the window.
    ends = rows.groupBy("user_id", F.to_date("event_ts").alias("day")).agg(F.max(F.struct("event_ts", "event_id", (kind != CANCELLED).alias("subscribed"))).getField("subscribed").alias("now"))
    before = F.coalesce(F.lag("now").over(Window.partitionBy("user_id").orderBy("day")), F.lit(False))
    moves = materialize(ends.withColumn("before", before).groupBy("day").agg(F.count_if(F.expr("now AND NOT before")).alias("joined"), F.count_if(F.expr("before AND NOT now")).alias("lost")))
    days = moves.select(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day")).join(moves, "day", "left").fillna(0, ["joined", "lost"])
    # One row per calendar day.
    return days.select("day", F.sum(F.col("joined") - F.col("lost")).over(Window.orderBy("day")).alias("subscribers"), "joined", "lost")
