"""Past revenue forecasts, made again and held against what was earned."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.functions import PAID_TYPES
from subscope.operators import forecast as FC
from subscope.operators.forecast.history import paid_values
from subscope.operators.forecast.trees import BOOSTED_TREES
from subscope.session import materialize

DAYS_BACK = (30, 60, 90)


def _forecasts(values: DataFrame, cutoff: dt.date, horizon: int, trees: int) -> DataFrame:
    """All three forecasts as they would have been made on the evening of ``cutoff``."""
    last = F.lit(cutoff)
    known = values.where(F.col("day") <= last)
    made = {
        "weekly_trend": FC.weekly_trend_revenue_forecast(known, horizon, last),
        "seasonal": FC.seasonal_revenue_forecast(known, horizon, last),
        "boosted": FC.boosted_revenue_forecast(FC.revenue_features(known, horizon, last_day=last), trees),
    }
    named = [f.select(last.alias("cutoff"), F.lit(model).alias("model"), "series", "day", "forecast") for model, f in made.items()]
    return materialize(reduce(DataFrame.unionByName, named))


def revenue_forecast_backtest(
    rows: DataFrame, days_back: Sequence[int] = DAYS_BACK, horizon: int = 30, trees: int = BOOSTED_TREES
) -> DataFrame:
    """Per cutoff and series: revenue earned in the ``horizon`` days after it, and each model's mean absolute error a day.

    Cutoffs lie ``days_back`` before the last day of the revenue history; those before its first day are left out.  Models
    and outlier bounds know payments up to the cutoff only.  Events are scanned once, for counts of equal payments a day.
    """
    values = paid_values(rows)
    history = materialize(FC.revenue_history(values))
    first, last = history.agg(F.min("day"), F.max("day")).first()
    cutoffs = [last - dt.timedelta(days=d) for d in days_back if last and last - dt.timedelta(days=d) >= first]
    if not cutoffs:
        return rows.sparkSession.createDataFrame(
            [], "cutoff date, series string, actual_total double, weekly_trend_error double, seasonal_error double, boosted_error double"
        )
    with ThreadPoolExecutor(max_workers=len(cutoffs)) as pool:
        made = reduce(DataFrame.unionByName, pool.map(lambda c: _forecasts(values, c, horizon, trees), cutoffs))
    actual = history.unpivot("day", [*PAID_TYPES, "total"], "series", "actual")
    error = F.abs(F.col("forecast") - F.col("actual"))
    of = lambda model, value: F.when(F.col("model") == model, value)
    return made.join(actual, ["series", "day"]).groupBy("cutoff", "series").agg(
        F.sum(of("weekly_trend", F.col("actual"))).alias("actual_total"),
        *[F.avg(of(model, error)).alias(f"{model}_error") for model in ("weekly_trend", "seasonal", "boosted")],
    )
