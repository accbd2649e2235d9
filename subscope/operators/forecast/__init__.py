"""Daily forecasts of revenue, event volume and churn.

Preparation (payment dating, outlier removal, zero-filled daily histories) is
exact.  Two model families fit the histories:

* ``weekly_trend`` - weekday levels plus a shared slope, solved entirely by
  Spark aggregations (:mod:`.trend`);
* ``seasonal`` - changepoint trend plus weekly seasonality, one NumPy fit per
  series inside ``applyInPandas`` (:mod:`.seasonal`);

and MLlib tree ensembles serve the boosted and forest forecasts (:mod:`.trees`).
Forecast tables are long: ``(series, day, forecast)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.functions import PAID_TYPES, STANDARD_TYPES
from subscope.session import materialize
from subscope.operators.forecast import history as H
from subscope.operators.forecast.history import (
    churn_history,
    daily_histories,
    forecast_input,
    forest_history,
    paid_amount_outlier_bounds,
    revenue_features,
    revenue_history,
    volume_history,
)
from subscope.operators.forecast.seasonal import seasonal_forecast
from subscope.operators.forecast.trees import boosted_revenue_forecast, forest_revenue_forecast
from subscope.operators.forecast.trend import weekly_trend_forecast

HORIZON = 30
MIN_CHURN_DAYS = 10

__all__ = [
    "boosted_revenue_forecast",
    "churn_forecast",
    "churn_forecast_summary",
    "churn_history",
    "country_type_trend_forecast",
    "daily_histories",
    "forecast_input",
    "forecast_timeline",
    "forecast_totals",
    "forest_history",
    "forest_revenue_forecast",
    "forest_revenue_history",
    "paid_amount_outlier_bounds",
    "revenue_features",
    "revenue_history",
    "revenue_timeline",
    "seasonal_revenue_forecast",
    "tree_revenue_features",
    "forest_input",
    "volume_forecast",
    "volume_history",
    "weekly_trend_revenue_forecast",
]


def _fill_missing_series(forecast: DataFrame, series: DataFrame, names: Sequence[str], last, horizon: int) -> DataFrame:
    """Add all-zero forecasts for named series that have no history rows in ``series``."""
    spark = forecast.sparkSession
    wanted = spark.createDataFrame([(n,) for n in names], "series string")
    missing = wanted.join(series.select("series").distinct(), "series", "left_anti")
    zeros = missing.select(
        "series", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("day"),
        F.lit(0.0).alias("forecast"),
    )
    return forecast.unionByName(zeros)


def _with_total(forecast: DataFrame) -> DataFrame:
    """Add a ``total`` series, the per-day sum of all series, in the same aggregation pass."""
    sums = forecast.groupingSets([["day", "series"], ["day"]], "day", "series").agg(
        F.sum("forecast").alias("forecast")
    )
    return sums.select(F.coalesce("series", F.lit("total")).alias("series"), "day", "forecast")


def _revenue_forecast(daily: DataFrame, model, horizon: int, last_day: Column | None = None) -> DataFrame:
    series = H.revenue_series(daily, last_day)
    last = last_day if last_day is not None else series.select(F.max("day")).scalar()
    fitted = model(series, ["series"], horizon=horizon, last_day=last)
    return _with_total(_fill_missing_series(fitted, series, PAID_TYPES, last, horizon))


def weekly_trend_revenue_forecast(rows: DataFrame, horizon: int = HORIZON, last_day: Column | None = None) -> DataFrame:
    """Daily paid revenue per type for ``horizon`` days after ``last_day``: weekday levels plus a shared slope.

    ``last_day`` defaults to the last date with revenue.
    """
    return _revenue_forecast(H.daily_paid_revenue(rows), weekly_trend_forecast, horizon, last_day)


def seasonal_revenue_forecast(rows: DataFrame, horizon: int = HORIZON, last_day: Column | None = None) -> DataFrame:
    """Daily paid revenue per type for ``horizon`` days after ``last_day``: changepoint trend plus weekly seasonality.

    ``last_day`` defaults to the last date with revenue.
    """
    return _revenue_forecast(H.daily_paid_revenue(rows), seasonal_forecast, horizon, last_day)


def country_type_trend_forecast(rows: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Weekly-trend revenue forecasts for every country and paid type at once.

    Outlier bounds are pooled over all countries; each (country, type) series
    runs from its own first day to the common last day.
    """
    by_country = H.daily_paid_revenue(rows, keys=("country",))
    last = by_country.select(F.max("day")).scalar()
    daily = by_country.where(F.col("country").isNotNull())
    series = H.dense_series(daily, ["country", "type"], last_day=last)
    return weekly_trend_forecast(series, ["country", "type"], horizon=horizon, last_day=last)


def volume_forecast(rows_df: DataFrame, horizon: int = HORIZON, start=None, end=None,
                    types: Sequence[str] | None = None) -> DataFrame:
    """Daily event counts per standard type, each forecast rounded half to even, plus their total."""
    series = H.volume_series(rows_df, start, end, types)
    last = series.select(F.max("day")).scalar()
    fitted = seasonal_forecast(series, ["series"], horizon=horizon, last_day=last)
    rounded = fitted.withColumn("forecast", F.bround("forecast", 0))
    names = [t.lower() for t in types] if types else list(STANDARD_TYPES)
    return _with_total(_fill_missing_series(rounded, series, names, last, horizon))


def churn_forecast(df: DataFrame, horizon: int = HORIZON, start=None, end=None) -> DataFrame:
    """Daily churn and inflow, rounded half to even; no rows with fewer than 10 history dates."""
    hist = materialize(churn_history(df, start, end))
    days = hist.select(F.count(F.lit(1))).scalar()
    long = hist.select(
        "day", F.explode(F.array(
            F.struct(F.lit("churn").alias("series"), F.col("churn").cast("double").alias("value")),
            F.struct(F.lit("inflow").alias("series"), F.col("inflow").cast("double").alias("value")),
        )).alias("s")
    ).select("s.series", "day", "s.value").where(days >= MIN_CHURN_DAYS)
    fitted = seasonal_forecast(long, ["series"], horizon=horizon)
    return fitted.select("series", "day", F.bround("forecast", 0).alias("forecast"))


def churn_forecast_summary(forecast: DataFrame) -> DataFrame:
    """Total, mean and peak daily churn and net growth over the forecast; no row without a forecast."""
    churn = F.when(F.col("series") == "churn", F.col("forecast"))
    inflow = F.when(F.col("series") == "inflow", F.col("forecast"))
    out = forecast.agg(
        F.count(F.lit(1)).alias("n"), F.sum(churn).alias("total_churn"), F.avg(churn).alias("mean_daily_churn"),
        F.max(churn).alias("peak_daily_churn"), F.sum(inflow).alias("inflow"),
    )
    return out.where(F.col("n") > 0).select(
        "total_churn", "mean_daily_churn", "peak_daily_churn",
        (F.col("inflow") - F.col("total_churn")).alias("net_growth"),
    )


def forecast_totals(forecast: DataFrame) -> DataFrame:
    """Sum of each series' forecasts over the horizon."""
    return forecast.groupBy("series").agg(F.sum("forecast").alias("horizon_total"))


def forecast_timeline(history_wide: DataFrame, forecast: DataFrame, series: Sequence[str]) -> DataFrame:
    """Actual daily values and forecasts on one date axis, tagged ``actual`` or ``forecast``."""
    actual = history_wide.select(
        "day", F.explode(F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).alias("value")) for s in series])).alias(
            "a"
        )
    ).select("a.series", "day", F.lit("actual").alias("kind"), "a.value")
    predicted = forecast.select("series", "day", F.lit("forecast").alias("kind"), F.col("forecast").alias("value"))
    return actual.unionByName(predicted)


def revenue_timeline(rows: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The revenue history and its weekly-trend forecast on one date axis, both from the same daily sums."""
    daily = H.daily_paid_revenue(rows)
    forecast = _revenue_forecast(daily, weekly_trend_forecast, horizon)
    return forecast_timeline(H.revenue_table(daily), forecast, [*PAID_TYPES, "total"])


def tree_revenue_features(df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Calendar and position features of daily paid revenue for the tree forecasts."""
    return revenue_features(forecast_input(df), horizon)


def forest_input(df: DataFrame) -> DataFrame:
    """List-price sums per event time and paid type, outliers removed, for the forest forecast."""
    rows = forecast_input(df, time_col="event_ts", value_col="list_price")
    return H.paid_sums(rows, H.TREE_OUTLIER_MIN_ROWS, ["event_ts"])


def forest_revenue_history(df: DataFrame) -> DataFrame:
    """Daily list-price revenue per paid type, from the rows that the forest forecast learns from."""
    return forest_history(materialize(forest_input(df)))
