"""Changepoint trend plus weekly seasonality, fitted per series in parallel.

The model follows the additive form of Taylor and Letham, "Forecasting at
Scale" (2018): a piecewise-linear trend whose slope may change at up to 25
evenly spaced changepoints in the first 80% of the history, plus weekly
Fourier terms.  It is fitted by penalized least squares, the penalty pulling
slope changes towards zero.  With one value per day a daily term is constant,
and no yearly term is used.

Each series is one group of ``applyInPandas``: Spark shuffles the daily rows
by series and every executor fits its own series with NumPy.  A group holds
one row per day of one series, so its size is bounded by the calendar, not by
the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_DAYS = 5
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
WEEKLY_ORDER = 3
CHANGEPOINT_PENALTY = 0.1
SEASONAL_PENALTY = 0.01


def make_model(
    changepoints: int = CHANGEPOINTS,
    changepoint_range: float = CHANGEPOINT_RANGE,
    weekly_order: int = WEEKLY_ORDER,
    changepoint_penalty: float = CHANGEPOINT_PENALTY,
    seasonal_penalty: float = SEASONAL_PENALTY,
):
    """Build ``fit_predict(days, values, future)`` for the given model settings.

    The function is a closure so that it travels to the executors by value,
    needing only NumPy there.  ``days`` and ``future`` are integer day
    ordinals and ``values`` the daily values; forecasts are non-negative.
    """

    def design(t, ordinal, knots):
        cols = [np.ones_like(t), t]
        cols += [np.maximum(t - s, 0.0) for s in knots]
        for k in range(1, weekly_order + 1):
            angle = 2.0 * np.pi * k * ordinal / 7.0
            cols += [np.sin(angle), np.cos(angle)]
        return np.column_stack(cols)

    def fit_predict(days, values, future):
        n = len(values)
        span = float(days[-1] - days[0]) or 1.0
        scale = float(np.max(np.abs(values))) or 1.0
        y = values / scale
        t = (days - days[0]) / span
        n_knots = min(changepoints, max(0, int(np.floor((n - 1) * changepoint_range))))
        knots = np.linspace(0.0, changepoint_range, n_knots + 1)[1:] if n_knots else np.array([])
        x = design(t, days.astype(float), knots)
        penalty = np.zeros(x.shape[1])
        penalty[2 : 2 + len(knots)] = changepoint_penalty
        penalty[2 + len(knots) :] = seasonal_penalty
        a = np.vstack([x, np.diag(np.sqrt(penalty))])
        b = np.concatenate([y, np.zeros(x.shape[1])])
        beta, *_ = np.linalg.lstsq(a, b, rcond=None)
        tf = (future - days[0]) / span
        pred = design(tf, future.astype(float), knots) @ beta
        return np.maximum(pred * scale, 0.0)

    return fit_predict


fit_predict = make_model()


def seasonal_forecast(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int = 30,
    min_days: int = MIN_DAYS,
    last_day: Column | None = None,
    value: str = "value",
) -> DataFrame:
    """Forecast ``horizon`` days after ``last_day`` for every dense series; shorter than ``min_days`` gives 0."""
    keys = list(keys)
    last = last_day if last_day is not None else series.select(F.max("day")).scalar()
    epoch = F.lit("1970-01-01").cast("date")
    rows = series.select(
        *keys, F.datediff("day", epoch).alias("ordinal"), F.col(value).cast("double").alias("y"),
        F.datediff(last, epoch).alias("last_ordinal"),
    )
    predict = make_model()
    key_fields = [f for f in series.schema.fields if f.name in keys]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [T.StructField("ordinal", T.IntegerType()), T.StructField("forecast", T.DoubleType())]
    )

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ordinal")
        last_ordinal = int(pdf["last_ordinal"].iloc[0])
        future = np.arange(last_ordinal + 1, last_ordinal + horizon + 1)
        if len(pdf) < min_days:
            pred = np.zeros(len(future))
        else:
            pred = predict(pdf["ordinal"].to_numpy(dtype=np.int64), pdf["y"].to_numpy(dtype=float), future)
        out = pd.DataFrame({k: [pdf[k].iloc[0]] * len(future) for k in keys})
        out["ordinal"] = future.astype("int32")
        out["forecast"] = pred
        return out

    fitted = rows.groupBy(*keys).applyInPandas(fit_group, out_schema)
    return fitted.select(*keys, F.date_add(epoch, F.col("ordinal")).alias("day"), "forecast")
