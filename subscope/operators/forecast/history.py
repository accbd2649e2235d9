"""Forecast inputs: payment-dated rows, outlier bounds, dense daily histories and features.

The forecasts date every row by its last payment, so unpaid rows drop out and
cancellations are dated at the payment.  Histories are built by aggregating
events to one row per (series, day) first; the calendar spine is generated
per series with ``sequence`` and joined to those daily rows, so the spine is
bounded by the calendar, never by the number of events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import PAID_TYPES, STANDARD_TYPES, VOLUME_TYPE_ALIASES, normalized_type
from subscope.functions.quantiles import exact_quantiles
from subscope.operators.summary import COUNT, count_events, counted
from subscope.session import materialize

REVENUE_OUTLIER_MIN_ROWS = 20
TREE_OUTLIER_MIN_ROWS = 21
IQR_FACTOR = 1.5


def forecast_input(
    df: DataFrame,
    time_col: str = "payment_ts",
    value_col: str = "amount",
    aliases: dict[str, str] | None = None,
) -> DataFrame:
    """Rows with an event date and a value on the time axis.

    Adds ``day`` (calendar date of ``time_col``), ``value`` (``value_col`` as a
    double, NULL as 0) and ``type`` (trimmed, lower-cased, optionally aliased).
    When the table has no ``time_col`` the event time is the axis, and when it has no
    ``value_col`` the list price is the value.
    """
    axis = time_col if time_col in df.columns else "event_ts"
    source = value_col if value_col in df.columns else "list_price"
    value = F.col(source).cast("double") if source in df.columns else F.lit(0.0)
    rows = df.where(F.col("event_ts").isNotNull() & F.col(axis).isNotNull())
    return rows.select(
        *[c for c in df.columns if c not in ("day", "value", "type")],
        F.to_date(axis).alias("day"),
        F.coalesce(value, F.lit(0.0)).alias("value"),
        normalized_type("event_type", aliases).alias("type"),
    )


def paid_values(rows: DataFrame, keys: Sequence[str] = ("day",)) -> DataFrame:
    """How often each value occurs among paid-type rows, by type and ``keys``.

    The counts are written once.  Outlier bounds and daily sums read them, so events are scanned once for both.
    """
    paid = counted(rows).where(F.col("type").isin(*PAID_TYPES))
    return materialize(paid.groupBy(*keys, "type", "value").agg(count_events().alias(COUNT)))


def outlier_stats(values: DataFrame, min_rows: int = REVENUE_OUTLIER_MIN_ROWS, k: float = IQR_FACTOR) -> Column:
    """Scalar struct(rows, p25, p75, lower, upper) over counted values; bounds NULL below ``min_rows``.

    Quartiles are exact and linearly interpolated.
    """
    found = exact_quantiles(values, "value", [0.25, 0.75], times=COUNT).toDF("n", "p25", "p75")
    enough = F.col("n") >= F.lit(min_rows)
    iqr = F.col("p75") - F.col("p25")
    # The one-row result is written once, so every use of the bounds reads it instead of selecting again.
    return materialize(found).select(
        F.struct(
            F.col("n").alias("rows"), "p25", "p75",
            F.when(enough, F.col("p25") - F.lit(k) * iqr).alias("lower"),
            F.when(enough, F.col("p75") + F.lit(k) * iqr).alias("upper"),
        )
    ).scalar()


def _within(stats: Column) -> Column:
    lower, upper = stats.getField("lower"), stats.getField("upper")
    return lower.isNull() | F.col("value").between(lower, upper)


def remove_outliers(values: DataFrame, min_rows: int = REVENUE_OUTLIER_MIN_ROWS, k: float = IQR_FACTOR) -> DataFrame:
    """Counted values within the pooled IQR bounds (inclusive); all of them below ``min_rows`` rows."""
    return values.where(_within(outlier_stats(values, min_rows, k)))


def paid_amount_outlier_bounds(rows: DataFrame, min_rows: int = REVENUE_OUTLIER_MIN_ROWS) -> DataFrame:
    """One row: paid rows, quartiles, IQR bounds and how many rows the bounds keep."""
    values = paid_values(rows, ())
    stats = outlier_stats(values, min_rows)
    return values.agg(count_events(_within(stats)).alias("kept_rows")).select(
        stats.getField("rows").alias("rows"), stats.getField("p25").alias("p25"), stats.getField("p75").alias("p75"),
        stats.getField("lower").alias("lower"), stats.getField("upper").alias("upper"), "kept_rows",
    )


def paid_sums(rows: DataFrame, min_rows: int, keys: Sequence[str]) -> DataFrame:
    """Sum of the paid values by type and ``keys``, outliers over all paid rows pooled left out."""
    kept = remove_outliers(paid_values(rows, keys), min_rows)
    return kept.groupBy(*keys, "type").agg(F.sum(F.col("value") * F.col(COUNT)).alias("value"))


def dense_series(daily: DataFrame, keys: Sequence[str], value: str = "value", last_day: Column | None = None) -> DataFrame:
    """Zero-filled daily series: each key runs from its own first day to ``last_day``.

    ``daily`` has one row per key and day; ``last_day`` defaults to the latest
    day of any key.
    """
    last = last_day if last_day is not None else daily.select(F.max("day")).scalar()
    spans = daily.groupBy(*keys).agg(F.min("day").alias("first"))
    spine = spans.select(*keys, F.explode(F.sequence(F.col("first"), F.greatest(F.col("first"), last))).alias("day"))
    return spine.join(daily, [*keys, "day"], "left").select(
        *keys, "day", F.coalesce(F.col(value), F.lit(0.0)).alias(value)
    )


def daily_paid_revenue(rows: DataFrame, min_rows: int = REVENUE_OUTLIER_MIN_ROWS, keys: Sequence[str] = ()) -> DataFrame:
    """Sparse daily paid revenue per type (and extra keys) after outlier removal."""
    return materialize(paid_sums(rows, min_rows, [*keys, "day"]))


def revenue_series(daily: DataFrame, last_day: Column | None = None) -> DataFrame:
    """Long dense revenue series from daily paid revenue: one row per type and day, each from its own first day.

    Types without rows are absent here; forecasts still emit them as zeros.
    """
    return dense_series(daily.withColumnRenamed("type", "series"), ["series"], last_day=last_day)


def revenue_history(rows: DataFrame, min_rows: int = REVENUE_OUTLIER_MIN_ROWS) -> DataFrame:
    """Wide daily paid revenue: one row per date from the first date of any type to the last,
    a column per paid type (0 when none) and their total."""
    return revenue_table(daily_paid_revenue(rows, min_rows))


def revenue_table(daily: DataFrame) -> DataFrame:
    """Daily paid revenue as a zero-filled table with a column per type, for the revenue history."""
    first = daily.select(F.min("day")).scalar()
    last = daily.select(F.max("day")).scalar()
    wide = daily.groupBy("day").agg(*[F.sum(F.when(F.col("type") == t, F.col("value"))).alias(t) for t in PAID_TYPES])
    spine = daily.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day")).where(
        F.col("day").isNotNull()
    )
    filled = spine.join(wide, "day", "left").select("day", *[F.coalesce(F.col(t), F.lit(0.0)).alias(t) for t in PAID_TYPES])
    return filled.withColumn("total", sum((F.col(t) for t in PAID_TYPES[1:]), F.col(PAID_TYPES[0])))


def _date_range(rows: DataFrame, start: str | dt.date | None, end: str | dt.date | None) -> DataFrame:
    if start is not None and end is not None:
        return rows.where(F.col("day").between(F.to_date(F.lit(str(start)[:10])), F.to_date(F.lit(str(end)[:10]))))
    return rows


def volume_rows(df: DataFrame, start=None, end=None, types: Sequence[str] | None = None) -> DataFrame:
    """Payment-dated rows of the five standard types, with cancellation spellings folded in.

    ``start`` and ``end`` bound the payment date and apply only when both are set;
    ``types`` selects normalized types.
    """
    rows = forecast_input(df, aliases=VOLUME_TYPE_ALIASES)
    rows = _date_range(rows.where(F.col("type").isin(*STANDARD_TYPES)), start, end)
    if types:
        rows = rows.where(F.col("type").isin(*[t.lower() for t in types]))
    return rows


def volume_history(df: DataFrame, start=None, end=None, types: Sequence[str] | None = None) -> DataFrame:
    """Wide daily counts per standard type from the first to the last payment date, and their total."""
    rows = volume_rows(df, start, end, types)
    wide = materialize(counted(rows).groupBy("day").agg(*[count_events(F.col("type") == t).alias(t) for t in STANDARD_TYPES]))
    first = wide.select(F.min("day")).scalar()
    last = wide.select(F.max("day")).scalar()
    spine = wide.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day")).where(
        F.col("day").isNotNull()
    )
    filled = spine.join(wide, "day", "left").select(
        "day", *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t) for t in STANDARD_TYPES]
    )
    return filled.withColumn("total", sum((F.col(t) for t in STANDARD_TYPES[1:]), F.col(STANDARD_TYPES[0])))


def volume_series(df: DataFrame, start=None, end=None, types: Sequence[str] | None = None) -> DataFrame:
    """Long dense count series per standard type, each from its own first date to the last date of any row."""
    rows = volume_rows(df, start, end, types)
    daily = materialize(
        counted(rows).groupBy(F.col("type").alias("series"), "day").agg(count_events().cast("double").alias("value"))
    )
    return dense_series(daily, ["series"])


CHURN_TYPES = ("cancelled",)
INFLOW_TYPES = ("new", "renewed", "upgraded", "trial")


def churn_history(df: DataFrame, start=None, end=None) -> DataFrame:
    """Daily churn (cancelled rows) and inflow (paid and trial rows) by payment date, zero-filled
    from the first to the last date of rows of any type."""
    rows = _date_range(forecast_input(df), start, end)
    daily = materialize(counted(rows).groupBy("day").agg(
        count_events(F.col("type").isin(*CHURN_TYPES)).alias("churn"),
        count_events(F.col("type").isin(*INFLOW_TYPES)).alias("inflow"),
    ))
    first = daily.select(F.min("day")).scalar()
    last = daily.select(F.max("day")).scalar()
    spine = daily.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day")).where(
        F.col("day").isNotNull()
    )
    return spine.join(daily, "day", "left").select(
        "day", F.coalesce("churn", F.lit(0)).cast("bigint").alias("churn"),
        F.coalesce("inflow", F.lit(0)).cast("bigint").alias("inflow"),
    )


def revenue_features(
    rows: DataFrame, horizon: int = 30, min_rows: int = TREE_OUTLIER_MIN_ROWS, last_day: Column | None = None
) -> DataFrame:
    """Observed days of paid revenue per type (no zero-filling) plus ``horizon`` days after ``last_day``.

    ``last_day`` defaults to the last observed day.

    Features: weekday (Monday 0), day of month, month and the 0-based position
    of the row by date.  The table has one row per observed day, so numbering
    it in one ordered window touches only calendar-sized data.
    """
    daily = daily_paid_revenue(rows, min_rows)
    history = daily.groupBy("day").agg(
        *[F.coalesce(F.sum(F.when(F.col("type") == t, F.col("value"))), F.lit(0.0)).alias(t) for t in PAID_TYPES]
    ).withColumn("total", sum((F.col(t) for t in PAID_TYPES[1:]), F.col(PAID_TYPES[0]))).withColumn(
        "is_future", F.lit(False)
    )
    last = last_day if last_day is not None else daily.select(F.max("day")).scalar()
    future = daily.sparkSession.range(1).select(
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("day")
    ).where(F.col("day").isNotNull()).select(
        "day", *[F.lit(None).cast("double").alias(c) for c in (*PAID_TYPES, "total")], F.lit(True).alias("is_future")
    )
    ordered = Window.orderBy("day")
    return history.unionByName(future).select(
        "day", *PAID_TYPES, "total",
        F.weekday("day").cast("int").alias("weekday"), F.dayofmonth("day").cast("int").alias("day_of_month"),
        F.month("day").cast("int").alias("month"), (F.row_number().over(ordered) - 1).cast("int").alias("position"),
        "is_future",
    )


def forest_history(groups: DataFrame, min_groups: int = 10) -> DataFrame:
    """Daily list-price revenue per paid type and their total, beside the forest forecast.

    Only dates with a group appear, and none with fewer than ``min_groups`` groups of event time and type, as for the forecast.
    """
    enough = groups.select(F.count(F.lit(1))).scalar() >= min_groups
    days = groups.where(enough).groupBy(F.to_date("event_ts").alias("day")).agg(
        *[F.coalesce(F.sum(F.when(F.col("type") == t, F.col("value"))), F.lit(0.0)).alias(t) for t in PAID_TYPES]
    )
    return days.withColumn("total", sum((F.col(t) for t in PAID_TYPES[1:]), F.col(PAID_TYPES[0])))


def daily_histories(df: DataFrame) -> DataFrame:
    """Revenue, events, churn and inflow per day, over the days of the churn history, which covers the others.

    ``df`` may lack payment times and paid amounts: event times and list prices take their place.
    """
    revenue = revenue_history(forecast_input(df)).select("day", F.col("total").alias("revenue"))
    volume = volume_history(df).select("day", F.col("total").alias("events"))
    days = churn_history(df).join(revenue, "day", "left").join(volume, "day", "left")
    return days.select("day", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), "churn", "inflow")
