"""One daily summary from which all reports and overviews roll up.

A summary row stands for all events that share event day, payment day, country,
type, package and whether they are settled and have an amount.  It has the
columns of an event, so whatever takes events takes a summary as well:
``event_ts`` and ``payment_ts`` are the earliest of the group and ``amount`` is
the sum.  Three more columns hold the latest times and the number of events.

The number of rows depends on the calendar, countries, types and packages, not on how many
events there are.  Filters by month, country or type can come after it; those by date must come before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.functions import is_settled
from subscope.schema import MONEY_SUM

COUNT, LAST_EVENT, LAST_PAYMENT = "event_count", "last_event_ts", "last_payment_ts"


def daily_summary(events: DataFrame) -> DataFrame:
    """Events grouped by day, dimensions and settlement, ready for every report.

    Settled rows are paid at or after their event, so the group's earliest payment isn't before its earliest event.  Paid
    types that aren't settled have payments before their events, and so it is for the earliest ones.  The settled test
    thus gives a summary row the answer that it gives each of the row's events.
    """
    keys = [F.to_date("event_ts").alias("_event_day"), F.to_date("payment_ts").alias("_payment_day"),
            "country", "event_type", "package", is_settled().alias("_settled"), F.col("amount").isNotNull().alias("_has_amount")]
    grouped = events.groupBy(*keys).agg(
        F.min("event_ts").alias("event_ts"), F.max("event_ts").alias(LAST_EVENT),
        F.min("payment_ts").alias("payment_ts"), F.max("payment_ts").alias(LAST_PAYMENT),
        F.sum("amount").cast(MONEY_SUM).alias("amount"), F.count(F.lit(1)).alias(COUNT),
    )
    return grouped.drop("_event_day", "_payment_day", "_settled", "_has_amount")


def counted(df: DataFrame) -> DataFrame:
    """Give plain events the columns of a summary: each stands for itself."""
    own = {COUNT: F.lit(1).cast("bigint")}
    own |= {last: F.col(first) for last, first in ((LAST_EVENT, "event_ts"), (LAST_PAYMENT, "payment_ts")) if first in df.columns}
    return df.withColumns({name: value for name, value in own.items() if name not in df.columns})


def count_events(when: Column | None = None) -> Column:
    """Aggregate: the number of events, of those that meet a condition if one is given."""
    number = F.col(COUNT) if when is None else F.when(when, F.col(COUNT))
    return F.coalesce(F.sum(number), F.lit(0)).cast("bigint")
