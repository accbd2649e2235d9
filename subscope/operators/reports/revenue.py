"""Settled revenue and recorded payments by payment day, month and country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.functions import is_settled, span_days
from subscope.operators.filters import complete_rows
from subscope.operators.reports.rollup import by_month, daily, extremes, overall_span, per
from subscope.operators.summary import LAST_PAYMENT, counted
from subscope.schema import MONEY_SUM

REVENUE_COLUMNS = ("event_ts", "payment_ts", "amount", "event_type")
PAYMENT_COLUMNS = ("event_ts", "payment_ts", "amount")


def _money(c):
    return c.cast(MONEY_SUM)


def settled_base(df: DataFrame, with_country: bool = False) -> DataFrame:
    """Complete rows that are settled; with ``with_country`` the country must be set too."""
    required = REVENUE_COLUMNS + (("country",) if with_country else ())
    return complete_rows(df, required).where(is_settled())


def _daily_revenue(rows: DataFrame, keys=()) -> DataFrame:
    return daily(
        counted(rows),
        F.to_date("payment_ts"),
        {
            "revenue": _money(F.sum("amount")),
            "first_ts": F.min("payment_ts"),
            "last_ts": F.max(LAST_PAYMENT),
        },
        keys,
    )


def daily_revenue(df: DataFrame) -> DataFrame:
    """Exact sum of settled amounts per calendar date of payment; dates without settled rows are absent."""
    return _daily_revenue(settled_base(df)).select("day", "revenue")


def _monthly_money(days: DataFrame, with_calendar: bool) -> DataFrame:
    months = by_month(
        days,
        [_money(F.sum("revenue")).alias("revenue"), F.count("*").alias("active_days"),
         *extremes("revenue", "best", "worst")],
    )
    cols = ["month", "revenue"]
    if with_calendar:
        cols.append(per("revenue", "month_days").alias("per_calendar_day"))
    cols += [per("revenue", "active_days").alias("per_active_day"), "best_day", "best_revenue",
             "worst_day", "worst_revenue"]
    return months.select(*cols)


def monthly_revenue_report(df: DataFrame) -> DataFrame:
    """Per payment month: settled revenue, its average per calendar day and per active day,
    and the best and worst days (earliest on ties)."""
    return _monthly_money(daily_revenue(df), with_calendar=True)


def _money_summary(days: DataFrame, with_span: bool) -> DataFrame:
    agg = days.agg(
        _money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
        F.coalesce(span_days(F.min("first_ts"), F.max("last_ts")), F.lit(0)).cast("bigint").alias("span_days"),
        F.count("*").alias("active_days"),
        *extremes("revenue", "best", "worst"),
    )
    cols = ["revenue"]
    if with_span:
        cols += ["span_days", per("revenue", "span_days").alias("per_span_day")]
    cols += ["active_days", per("revenue", "active_days").alias("per_active_day"),
             "best_day", _money(F.coalesce("best_revenue", F.lit(0))).alias("best_revenue"),
             "worst_day", _money(F.coalesce("worst_revenue", F.lit(0))).alias("worst_revenue")]
    return agg.select(*cols)


def revenue_summary(df: DataFrame) -> DataFrame:
    """One row: settled revenue, its span in whole days, averages, best and worst days.

    With no settled rows: zeros and NULL dates.
    """
    return _money_summary(_daily_revenue(settled_base(df)), with_span=True)


def _country_days(df: DataFrame) -> DataFrame:
    return _daily_revenue(settled_base(df, with_country=True), keys=("country",))


def country_revenue_report(df: DataFrame) -> DataFrame:
    """Per country: settled revenue, its average over the overall span and over days with
    revenue above 0, and best and worst days (zero days take part)."""
    days = _country_days(df)
    countries = days.groupBy("country").agg(
        _money(F.sum("revenue")).alias("revenue"),
        F.count_if(F.col("revenue") > 0).alias("revenue_days"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        *extremes("revenue", "best", "worst"),
    )
    return countries.select(
        "country", "revenue",
        per("revenue", overall_span()).alias("per_span_day"),
        per("revenue", "revenue_days").alias("per_revenue_day"),
        "best_day", "best_revenue", "worst_day", "worst_revenue",
    )


def country_revenue_summary(df: DataFrame) -> DataFrame:
    """One row: settled revenue with a country, its span, the top country
    (alphabetically first on ties) and the number of countries."""
    days = _country_days(df)
    countries = days.groupBy("country").agg(
        F.sum("revenue").alias("revenue"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    top = F.min(F.struct((-F.col("revenue")).alias("k"), F.col("country").alias("country")))
    return countries.agg(
        _money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
        F.coalesce(span_days(F.min("first_ts"), F.max("last_ts")), F.lit(0)).cast("bigint").alias("span_days"),
        top.getField("country").alias("top_country"),
        _money(F.coalesce(F.max("revenue"), F.lit(0))).alias("top_revenue"),
        F.count("*").alias("countries"),
    )


def _payment_days(df: DataFrame) -> DataFrame:
    return _daily_revenue(complete_rows(df, PAYMENT_COLUMNS))


def monthly_payments_report(df: DataFrame) -> DataFrame:
    """Every recorded payment, settled or not, per payment month: total, mean per payment
    day, best and worst days."""
    return _monthly_money(_payment_days(df), with_calendar=False)


def payments_summary(df: DataFrame) -> DataFrame:
    """Every recorded payment overall: total, payment days, mean per day, best and worst days."""
    return _money_summary(_payment_days(df), with_span=False)
