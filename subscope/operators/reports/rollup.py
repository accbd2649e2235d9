"""The two-level roll-up every report shares.

Events are first aggregated to one row per (key, day); the days are then
rolled up per month, per country or overall.  Both levels are hash
aggregations with map-side partial aggregation, so a hot key or a hot day is
combined on the executors before anything is shuffled, and the second level
only ever sees one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import month_key, month_length, ratio, span_days


def daily(df: DataFrame, day: Column, measures: dict[str, Column], keys: Sequence[str] = ()) -> DataFrame:
    """One row per key and calendar day with the given aggregate measures."""
    return df.groupBy(*keys, day.alias("day")).agg(*[c.alias(n) for n, c in measures.items()])


def extreme(value: str, highest: bool, when: Column | None = None) -> Column:
    """Aggregate: struct(k, day) whose ``day`` is the highest (or lowest) value's day.

    Ties go to the earliest day.  Rows failing ``when`` take no part.
    """
    v = F.col(value)
    key = F.struct((-v if highest else v).alias("k"), F.col("day").alias("day"))
    if when is not None:
        key = F.when(when, key)
    return F.min(key)


def extremes(value: str, best: str, worst: str, when: Column | None = None, best_value: str | None = None,
             worst_value: str | None = None) -> list[Column]:
    """Best and worst day with their values, as four aggregate columns."""
    v = F.col(value) if when is None else F.when(when, F.col(value))
    return [
        extreme(value, True, when).getField("day").alias(f"{best}_day"),
        F.max(v).alias(best_value or f"{best}_{value}"),
        extreme(value, False, when).getField("day").alias(f"{worst}_day"),
        F.min(v).alias(worst_value or f"{worst}_{value}"),
    ]


def by_month(days: DataFrame, aggregates: list[Column]) -> DataFrame:
    """Roll days up to calendar months, adding ``month`` and ``month_days`` (days in that month)."""
    return days.groupBy(month_key(F.col("day")).alias("month")).agg(
        month_length(F.min("day")).alias("month_days"), *aggregates
    )


def overall_span(first: str = "first_ts", last: str = "last_ts") -> Column:
    """Span in whole days over every row of an aggregated table (one row per group).

    The frame covers the whole table, which holds one row per country or day,
    so the scalar is computed without rescanning the events.
    """
    everything = Window.partitionBy()
    return span_days(F.min(first).over(everything), F.max(last).over(everything))


def per(numerator: str | Column, denominator: str | Column) -> Column:
    """Double ratio, 0 when the denominator is 0 or missing."""
    return ratio(numerator, denominator)


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    return ratio(numerator, denominator, 100.0)
