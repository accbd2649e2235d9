"""The way of users from trial to payment and cancellation, by the channel that brought them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.functions import CANCELLED, PAID_TYPES, normalized_type, ratio
from subscope.schema import MONEY_SUM


def acquisition_funnel(df: DataFrame) -> DataFrame:
    """Per channel: users, trials, conversions, paying and cancelled users, and settled revenue.

    A user's channel is the recruit mode of their earliest event (lowest id on ties).  Events are
    reduced to one row per user first, so every user counts once.
    """
    rows = df.where(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull()).withColumn("kind", normalized_type())
    paid = F.col("kind").isin(*PAID_TYPES)
    users = rows.groupBy("user_id").agg(
        F.min(F.struct("event_ts", "event_id", "recruitMode")).alias("first"),
        F.min(F.when(F.col("kind") == "trial", F.col("event_ts"))).alias("trial"),
        F.max(F.when(paid, F.col("event_ts"))).alias("last_paid"),
        F.count_if(F.col("kind") == CANCELLED).alias("cancellations"),
        F.sum(F.when(paid & (F.col("payment_ts") >= F.col("event_ts")), F.col("amount"))).alias("revenue"),
    )
    channels = users.groupBy(F.coalesce("first.recruitMode", F.lit("Unknown")).alias("channel")).agg(
        F.count("*").alias("users"),
        F.count("trial").alias("trial_users"),
        F.count_if(F.col("last_paid") >= F.col("trial")).alias("converted_users"),
        F.count("last_paid").alias("paid_users"),
        F.count_if(F.col("cancellations") > 0).alias("cancelled_users"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    return channels.select(
        "channel", "users", "trial_users", "converted_users",
        ratio("converted_users", "trial_users", 100.0).alias("conversion_percent"),
        "paid_users", "cancelled_users", "revenue",
    )
