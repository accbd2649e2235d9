"""Weekly-trend forecast: one level per weekday plus a slope shared by all weekdays.

An intercept with weekly harmonics fitted by least squares on daily data is
the same as one level per weekday, so the whole fit reduces to grouped
aggregates: per series and weekday the count, means and the cross and square
sums of deviations (``regr_sxy``, ``regr_sxx``).  The slope is
``sum(Sxy) / sum(Sxx)`` over weekdays and the fitted value on day ``t`` with
weekday ``w`` is ``mean_y[w] + slope * (t - mean_t[w])``.  Everything runs as
Spark aggregations over one row per series and day; no Python touches the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.session import materialize

MIN_DAYS = 5


def weekly_trend_forecast(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int = 30,
    min_days: int = MIN_DAYS,
    last_day: Column | None = None,
    value: str = "value",
) -> DataFrame:
    """Forecast ``horizon`` days after ``last_day`` for every dense series in ``series``.

    ``series`` holds one row per key and day, zero-filled from each key's first
    day to the common last day.  Series shorter than ``min_days`` forecast 0;
    forecasts are floored at 0.
    """
    keys = list(keys)
    last = last_day if last_day is not None else series.select(F.max("day")).scalar()
    # Day offsets from each series' first day, via a window per series: a
    # series has one row per day, so each window partition is calendar-sized.
    per_series = Window.partitionBy(*keys)
    timed = materialize(series.select(
        *keys, F.col(value).alias("y"), F.weekday("day").alias("w"),
        F.datediff("day", F.min("day").over(per_series)).cast("double").alias("t"),
    ))
    spans = timed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("t").alias("t_last"))
    by_weekday = timed.groupBy(*keys, "w").agg(
        F.count(F.lit(1)).alias("n_w"), F.avg("y").alias("y_w"), F.avg("t").alias("t_w"),
        F.regr_sxy("y", "t").alias("sxy"), F.regr_sxx("y", "t").alias("sxx"),
    )
    fit = by_weekday.groupBy(*keys).agg(
        F.sum("sxy").alias("sxy"), F.sum("sxx").alias("sxx"),
        (F.sum(F.col("y_w") * F.col("n_w")) / F.sum("n_w")).alias("y_all"),
        (F.sum(F.col("t_w") * F.col("n_w")) / F.sum("n_w")).alias("t_all"),
    ).select(
        *keys, "y_all", "t_all",
        F.when(F.col("sxx") != 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0)).alias("slope"),
    )
    future = spans.select(
        *keys, "n", "t_last", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("day")
    ).withColumns({"t": F.col("t_last") + F.datediff("day", last).cast("double"), "w": F.weekday("day")})
    scored = future.join(fit, keys).join(by_weekday.select(*keys, "w", "y_w", "t_w"), [*keys, "w"], "left")
    fitted = F.coalesce(
        F.col("y_w") + F.col("slope") * (F.col("t") - F.col("t_w")),
        F.col("y_all") + F.col("slope") * (F.col("t") - F.col("t_all")),
    )
    forecast = F.when(F.col("n") >= min_days, F.greatest(fitted, F.lit(0.0))).otherwise(F.lit(0.0))
    return scored.select(*keys, "day", forecast.alias("forecast"))
