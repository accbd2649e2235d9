"""Event volume, paid-type events and cancellations by event day, month and country.

Volume counts every dated row.  The paid and cancellation families count a
subset of *base* rows (those with a type, and a country for the per-country
views) and use the base rows as denominators for shares and spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.functions import CANCELLED, is_paid_type, span_days
from subscope.operators.filters import complete_rows
from subscope.operators.reports.rollup import by_month, daily, extremes, overall_span, per, percent
from subscope.operators.summary import LAST_EVENT, count_events, counted


def _lower_type_is(word: str) -> Column:
    return F.coalesce(F.lower(F.col("event_type")) == F.lit(word), F.lit(False))


def _class_counts() -> dict[str, Column]:
    return {
        "active": count_events(is_paid_type()),
        "trial": count_events(_lower_type_is("trial")),
        "cancelled": count_events(_lower_type_is(CANCELLED)),
    }


def _event_days(df: DataFrame, keys=(), extra: dict[str, Column] | None = None) -> DataFrame:
    measures = {"events": count_events(), "first_ts": F.min("event_ts"), "last_ts": F.max(LAST_EVENT)}
    measures.update(extra or {})
    return daily(counted(df), F.to_date("event_ts"), measures, keys)


def _dated(df: DataFrame) -> DataFrame:
    return complete_rows(df, ("event_ts",))


def daily_volume(df: DataFrame) -> DataFrame:
    """Rows per calendar date of the event, whatever their type."""
    return _event_days(_dated(df)).select("day", "events")


def monthly_volume_report(df: DataFrame) -> DataFrame:
    """Per event month: events, averages per calendar and active day, busiest and quietest days."""
    months = by_month(
        daily_volume(df),
        [F.sum("events").alias("events"), F.count("*").alias("active_days"),
         *extremes("events", "busiest", "quietest")],
    )
    return months.select(
        "month", "events", per("events", "month_days").alias("per_calendar_day"),
        per("events", "active_days").alias("per_active_day"),
        "busiest_day", "busiest_events", "quietest_day", "quietest_events",
    )


def volume_summary(df: DataFrame) -> DataFrame:
    """One row: events, span, paid-type ("active"), trial and cancelled counts, events per
    span day and the busiest day."""
    days = _event_days(_dated(df), extra=_class_counts())
    out = days.agg(
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(span_days(F.min("first_ts"), F.max("last_ts")), F.lit(0)).cast("bigint").alias("span_days"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("active", "trial", "cancelled")],
        *extremes("events", "busiest", "quietest")[:2],
    )
    return out.select(
        "events", "span_days", "active", "trial", "cancelled",
        per("events", "span_days").alias("per_span_day"),
        "busiest_day", F.coalesce("busiest_events", F.lit(0)).cast("bigint").alias("busiest_events"),
    )


def _country_base(df: DataFrame) -> DataFrame:
    return complete_rows(df, ("event_ts", "country", "event_type"))


def country_volume_report(df: DataFrame) -> DataFrame:
    """Per country (exact text): events, average over the overall span and over active days,
    busiest and quietest days."""
    days = _event_days(_country_base(df), keys=("country",))
    countries = days.groupBy("country").agg(
        F.sum("events").alias("events"), F.count("*").alias("active_days"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        *extremes("events", "busiest", "quietest"),
    )
    return countries.select(
        "country", "events", per("events", overall_span()).alias("per_span_day"),
        per("events", "active_days").alias("per_active_day"),
        "busiest_day", "busiest_events", "quietest_day", "quietest_events",
    )


def country_volume_summary(df: DataFrame) -> DataFrame:
    """One row: base events, span, class counts, top country (ties alphabetical) and countries."""
    days = _event_days(_country_base(df), keys=("country",), extra=_class_counts())
    countries = days.groupBy("country").agg(
        F.sum("events").alias("events"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        *[F.sum(c).alias(c) for c in ("active", "trial", "cancelled")],
    )
    top = F.min(F.struct((-F.col("events")).alias("k"), F.col("country").alias("country")))
    return countries.agg(
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(span_days(F.min("first_ts"), F.max("last_ts")), F.lit(0)).cast("bigint").alias("span_days"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("active", "trial", "cancelled")],
        top.getField("country").alias("top_country"),
        F.count("*").alias("countries"),
    )


# --- Paid-type and cancellation families -------------------------------------------------


def _family_days(df: DataFrame, flag: Column, name: str, with_country: bool) -> DataFrame:
    required = ("event_ts", "event_type") + (("country",) if with_country else ())
    base = complete_rows(df, required)
    return _event_days(base, keys=("country",) if with_country else (), extra={name: count_events(flag)})


def _daily_family(df: DataFrame, flag: Column, name: str) -> DataFrame:
    days = _family_days(df, flag, name, with_country=False)
    return days.where(F.col(name) > 0).select("day", name)


def _monthly_family(df: DataFrame, flag: Column, name: str, best: str, worst: str) -> DataFrame:
    days = _daily_family(df, flag, name)
    months = by_month(days, [F.sum(name).alias(name), *extremes(name, best, worst)])
    return months.select(
        "month", name, per(name, "month_days").alias("per_calendar_day"),
        f"{best}_day", f"{best}_{name}", f"{worst}_day", f"{worst}_{name}",
    )


def _family_summary(df: DataFrame, flag: Column, name: str, share: str, best: str, worst: str) -> DataFrame:
    days = _family_days(df, flag, name, with_country=False)
    measured = F.col(name) > 0
    out = days.agg(
        F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name),
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        *extremes(name, best, worst, when=measured),
    )
    return out.select(
        name, "events", percent(name, "events").alias(share),
        f"{best}_day", F.coalesce(f"{best}_{name}", F.lit(0)).cast("bigint").alias(f"{best}_{name}"),
        f"{worst}_day", F.coalesce(f"{worst}_{name}", F.lit(0)).cast("bigint").alias(f"{worst}_{name}"),
    )


def _country_family(df: DataFrame, flag: Column, name: str, share: str, best: str, worst: str) -> DataFrame:
    days = _family_days(df, flag, name, with_country=True)
    measured = F.col(name) > 0
    countries = days.groupBy("country").agg(
        F.sum(name).alias(name), F.sum("events").alias("traffic"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        *extremes(name, best, worst, when=measured),
    )
    # The span covers every base row, so it is taken before countries without events are dropped.
    spanned = countries.withColumn("span_days", overall_span())
    return spanned.where(F.col(name) > 0).select(
        "country", name, "traffic", percent(name, "traffic").alias(share),
        per(name, "span_days").alias("per_span_day"),
        f"{best}_day", f"{best}_{name}", f"{worst}_day", f"{worst}_{name}",
    )


def _country_family_summary(df: DataFrame, flag: Column, name: str) -> DataFrame:
    days = _family_days(df, flag, name, with_country=True)
    countries = days.groupBy("country").agg(
        F.sum(name).alias(name), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    measured = F.col(name) > 0
    top = F.min(F.when(measured, F.struct((-F.col(name)).alias("k"), F.col("country").alias("country"))))
    out = countries.agg(
        F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name),
        F.coalesce(span_days(F.min("first_ts"), F.max("last_ts")), F.lit(0)).cast("bigint").alias("span_days"),
        F.count_if(measured).alias("countries"),
        top.getField("country").alias("top_country"),
        F.coalesce(F.max(name), F.lit(0)).cast("bigint").alias(f"top_{name}"),
    )
    return out.select(name, "span_days", "countries", "top_country", f"top_{name}",
                      per(name, "countries").alias("mean_per_country"))


def _paid() -> Column:
    return is_paid_type()


def _cancelled() -> Column:
    return _lower_type_is(CANCELLED)


def daily_paid_volume(df: DataFrame) -> DataFrame:
    """Paid-type rows per event date, without any payment test."""
    return _daily_family(df, _paid(), "paid")


def monthly_paid_report(df: DataFrame) -> DataFrame:
    """Per event month: paid-type rows, average per calendar day, best and worst days."""
    return _monthly_family(df, _paid(), "paid", "best", "worst")


def paid_summary(df: DataFrame) -> DataFrame:
    """One row: paid-type rows, base rows, paid percent, best and worst days."""
    return _family_summary(df, _paid(), "paid", "paid_percent", "best", "worst")


def country_paid_report(df: DataFrame) -> DataFrame:
    """Per country with paid rows: paid, traffic, paid percent, paid per overall span day,
    best and worst days."""
    return _country_family(df, _paid(), "paid", "paid_percent", "best", "worst")


def country_paid_summary(df: DataFrame) -> DataFrame:
    """One row: paid rows, span of base rows, countries with paid rows, top country, mean per country."""
    return _country_family_summary(df, _paid(), "paid")


def daily_cancellations(df: DataFrame) -> DataFrame:
    """Rows of type ``cancelled`` per event date; the cancellation time is not used."""
    return _daily_family(df, _cancelled(), "cancellations")


def monthly_cancellation_report(df: DataFrame) -> DataFrame:
    """Per event month: cancellations, average per calendar day, highest and lowest days."""
    return _monthly_family(df, _cancelled(), "cancellations", "highest", "lowest")


def cancellation_summary(df: DataFrame) -> DataFrame:
    """One row: cancellations, base rows, cancellations as a percent of rows, highest and lowest days."""
    return _family_summary(df, _cancelled(), "cancellations", "cancel_percent", "highest", "lowest")


def country_cancellation_report(df: DataFrame) -> DataFrame:
    """Per country with cancellations: count, traffic, churn percent, per overall span day,
    worst (highest) and best (lowest) days."""
    return _country_family(df, _cancelled(), "cancellations", "churn_percent", "worst", "best")


def country_cancellation_summary(df: DataFrame) -> DataFrame:
    """One row: cancellations, span of base rows, affected countries, top country by count,
    mean per affected country."""
    return _country_family_summary(df, _cancelled(), "cancellations")
