"""What settled payments are worth over time: by cohort of users, and spread over the period that they pay for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import month_key
from subscope.operators.reports.revenue import settled_base
from subscope.schema import MONEY_SUM
from subscope.session import materialize


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_name(number: Column) -> Column:
    return month_key(F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)))


def cohort_lifetime_value(df: DataFrame) -> DataFrame:
    """Revenue per head of the users who first paid in the same month, as the months go by.

    One row per cohort and month since its first one, up to the last month in which anybody paid, months without payments included.
    """
    paid = settled_base(df).where("user_id IS NOT NULL")
    # One row per user and month, so a user with very many payments is reduced before the window.
    months = paid.groupBy("user_id", _month_number(F.col("payment_ts")).alias("month")).agg(F.sum("amount").alias("revenue"))
    months = months.withColumn("first", F.min("month").over(Window.partitionBy("user_id")))
    cohorts = materialize(months.groupBy("first", "month").agg(F.count(F.lit(1)).alias("paying_users"), F.sum("revenue").alias("revenue")))
    last = cohorts.select(F.max("month")).scalar()
    grid = cohorts.where("first = month").select("first", F.col("paying_users").alias("cohort_size"), F.explode(F.sequence("first", last)).alias("month"))
    cells = grid.join(cohorts, ["first", "month"], "left")
    revenue = F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM)
    so_far = F.sum(revenue).over(Window.partitionBy("first").orderBy("month")).cast("double")
    return cells.select(
        _month_name(F.col("first")).alias("cohort"), (F.col("month") - F.col("first")).cast("int").alias("month_number"), "cohort_size",
        F.coalesce("paying_users", F.lit(0)).cast("bigint").alias("paying_users"), revenue.alias("revenue"), (so_far / F.col("cohort_size")).alias("value_per_user"),
    )


def earned_revenue_by_month(df: DataFrame) -> DataFrame:
    """Per month: what settled payments brought in, what they earned, and what is paid for but not yet earned.

    A payment earns evenly over the days of its billing period, rounded to the cent at each month's end.  Without a
    period of a day or more it earns on the payment date.  ``df`` needs ``currentSubsStartDate`` and ``currentSubsEndDate`` too.
    """
    paid_on, start, end = F.to_date("payment_ts"), F.to_date("currentSubsStartDate"), F.to_date("currentSubsEndDate")
    period = F.coalesce(start < end, F.lit(False))
    spans = settled_base(df).select(
        _month_number(paid_on).alias("paid_in"), "amount",
        F.when(period, start).otherwise(paid_on).alias("start"), F.when(period, end).otherwise(F.date_add(paid_on, 1)).alias("end"),
    )
    # Equal payments earn alike, so what is spread over months are kinds of payments, which the calendar and prices bound.
    kinds = materialize(spans.groupBy("paid_in", "amount", "start", "end").agg(F.count(F.lit(1)).alias("times")))
    received = kinds.groupBy(F.col("paid_in").alias("month")).agg(F.sum(F.col("amount") * F.col("times")).alias("received"))

    spread = kinds.withColumn("month", F.explode(F.sequence(_month_number(F.col("start")), _month_number(F.date_sub("end", 1)))))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))

    def earned_before(day: Column) -> Column:
        days = F.greatest(F.lit(0), F.least(F.datediff(day, "start"), F.datediff("end", "start")))
        return F.round(F.col("amount") * days / F.datediff("end", "start"), 2)

    gain = (earned_before(F.date_add(F.last_day(first_day), 1)) - earned_before(first_day)) * F.col("times")
    earned = spread.groupBy("month").agg(F.sum(gain).alias("earned"))
    both = materialize(received.join(earned, "month", "full"))
    months = both.select(F.explode(F.sequence(F.min("month"), F.max("month"))).alias("month"))
    # One row per month from here on.
    money = {c: F.coalesce(c, F.lit(0)).cast(MONEY_SUM) for c in ("received", "earned")}
    filled = months.join(both, "month", "left").select("month", *[value.alias(c) for c, value in money.items()])
    deferred = F.sum(F.col("received") - F.col("earned")).over(Window.orderBy("month")).cast(MONEY_SUM)
    return filled.select(_month_name(F.col("month")).alias("month"), "received", "earned", deferred.alias("deferred"))
