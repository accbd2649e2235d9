"""Forecast models: planted signals are recovered, and the laws of every forecast table hold."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscope.operators.forecast import trees
from subscope.operators.forecast.seasonal import fit_predict, seasonal_forecast
from subscope.operators.forecast.trend import weekly_trend_forecast
from subscope.plans import JOBS

START = dt.date(2024, 1, 1)


def series_frame(spark, values, name="s", start=START):
    rows = [(name, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series string, day date, value double")


def planted(n=140, slope=0.5, change_at=None, new_slope=None):
    offsets = np.array([3.0, -2.0, 1.0, 0.0, 4.0, -5.0, -1.0])
    t = np.arange(n, dtype=float)
    level = 50 + slope * t
    if change_at is not None:
        level = level + (new_slope - slope) * np.maximum(t - change_at, 0)
    weekday = np.array([(START + dt.timedelta(days=int(i))).weekday() for i in t])
    return level + offsets[weekday], offsets


def test_weekly_trend_recovers_linear_signal_exactly(spark):
    values, offsets = planted()
    out = weekly_trend_forecast(series_frame(spark, values), ["series"], horizon=14).orderBy("day").collect()
    assert len(out) == 14
    for r in out:
        t = (r.day - START).days
        assert r.forecast == pytest.approx(50 + 0.5 * t + offsets[r.day.weekday()], abs=1e-6)


def test_weekly_trend_floors_at_zero_and_needs_five_days(spark):
    falling = series_frame(spark, [100 - 10 * i for i in range(10)])
    assert all(r.forecast == 0.0 for r in weekly_trend_forecast(falling, ["series"], horizon=10).collect())
    short = series_frame(spark, [5, 6, 7, 8])
    assert all(r.forecast == 0.0 for r in weekly_trend_forecast(short, ["series"], horizon=5).collect())
    five = series_frame(spark, [5, 6, 7, 8, 9])
    assert any(r.forecast > 0 for r in weekly_trend_forecast(five, ["series"], horizon=5).collect())


def test_changepoint_model_follows_a_change_of_slope():
    values, _ = planted(n=140, slope=0.5, change_at=100, new_slope=2.0)
    days = np.arange(140) + 19723
    future = np.arange(140, 154) + 19723
    pred = fit_predict(days, values, future)
    expected = 50 + 0.5 * 100 + 2.0 * (np.arange(140, 154) - 100)
    assert np.all(pred >= 0)
    assert np.mean(np.abs(pred - expected)) / np.mean(expected) < 0.05


def test_changepoint_model_recovers_plain_trend_and_week(spark):
    values, offsets = planted()
    out = seasonal_forecast(series_frame(spark, values), ["series"], horizon=14).orderBy("day").collect()
    assert len(out) == 14
    err = [abs(r.forecast - (50 + 0.5 * (r.day - START).days + offsets[r.day.weekday()])) for r in out]
    assert np.mean(err) < 2.0


def test_seasonal_short_series_forecast_zero(spark):
    out = seasonal_forecast(series_frame(spark, [1, 2, 3, 4]), ["series"], horizon=7).collect()
    assert len(out) == 7 and all(r.forecast == 0.0 for r in out)


def _laws(df, series, horizon=30, whole=False):
    rows = df.collect()
    by_series = {}
    for r in rows:
        by_series.setdefault(r.series, {})[r.day] = r.forecast
    assert set(by_series) == set(series)
    days = sorted(next(iter(by_series.values())))
    assert len(days) == horizon and all(len(v) == horizon for v in by_series.values())
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert all(v >= 0 for s in by_series.values() for v in s.values())
    if whole:
        assert all(float(v).is_integer() for s in by_series.values() for v in s.values())
    if "total" in by_series:
        parts = [s for s in series if s != "total"]
        for d in days:
            assert by_series["total"][d] == pytest.approx(sum(by_series[s][d] for s in parts), abs=1e-6)
    return by_series, days


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _history_last(spark, sf, name="revenue_history"):
    return JOBS[name](spark, sf).select(F.max("day")).first()[0]


def test_seasonal_revenue_forecast_laws(spark, sf):
    _, days = _laws(JOBS["seasonal_revenue_forecast"](spark, sf), ["new", "renewed", "upgraded", "total"])
    assert days[0] == _history_last(spark, sf) + dt.timedelta(days=1)


def test_volume_forecast_laws(spark, sf):
    _laws(JOBS["volume_forecast"](spark, sf), ["new", "trial", "renewed", "upgraded", "cancelled", "total"],
          whole=True)


def test_churn_forecast_and_summary(spark, sf):
    by_series, days = _laws(JOBS["churn_forecast"](spark, sf), ["churn", "inflow"], whole=True)
    assert days[0] == _history_last(spark, sf, "churn_history") + dt.timedelta(days=1)
    s = JOBS["churn_forecast_summary"](spark, sf).collect()[0]
    churn = list(by_series["churn"].values())
    assert s.total_churn == pytest.approx(sum(churn)) and s.mean_daily_churn == pytest.approx(sum(churn) / 30)
    assert s.peak_daily_churn >= s.mean_daily_churn
    assert s.net_growth == pytest.approx(sum(by_series["inflow"].values()) - sum(churn))


def test_churn_forecast_needs_ten_days(spark):
    from rows import source_frame
    from subscope.operators.forecast import churn_forecast
    from subscope.sources.events import canonical_columns

    # Made-up payments on nine consecutive days.
    records = [{"id": i, "userID": i, "dateUTC": f"2024-01-{i + 1:02d} 10:00:00", "type": "cancelled",
                "lastPaymentReceivedOn": f"2024-01-{i + 1:02d} 11:00:00"} for i in range(9)]
    nine = canonical_columns(source_frame(spark, records))
    assert churn_forecast(nine).count() == 0
    ten = canonical_columns(source_frame(spark, records + [{"id": 9, "userID": 9, "dateUTC": "2024-01-10 10:00:00",
                                                            "type": "new",
                                                            "lastPaymentReceivedOn": "2024-01-10 11:00:00"}]))
    assert churn_forecast(ten).count() == 60


def test_boosted_revenue_forecast_laws(spark, data_root):
    _laws(JOBS["boosted_revenue_forecast"](spark, os.path.join(data_root, "sf0.001")),
          ["new", "renewed", "upgraded", "total"])


def test_forest_revenue_forecast_laws(spark, sf):
    by_series, days = _laws(JOBS["forest_revenue_forecast"](spark, sf), ["new", "renewed", "upgraded", "total"])


def test_forecast_totals_and_timeline(spark, sf):
    totals = {r.series: r.horizon_total for r in JOBS["forecast_totals"](spark, sf).collect()}
    assert totals["total"] == pytest.approx(totals["new"] + totals["renewed"] + totals["upgraded"])
    timeline = JOBS["forecast_timeline"](spark, sf)
    last_actual = timeline.where("kind = 'actual'").select(F.max("day")).first()[0]
    first_forecast = timeline.where("kind = 'forecast'").select(F.min("day")).first()[0]
    assert first_forecast > last_actual


def test_files_without_payment_columns_use_list_prices(spark, data_root, tmp_path):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "subscription_events.parquet"))
    source.drop("lastAmountPaidEUR").write.parquet(f"{tmp_path}/subscription_events.parquet")
    found = JOBS["revenue_history"](spark, str(tmp_path)).orderBy("day").collect()
    assert found == JOBS["list_price_revenue_history"](spark, os.path.join(data_root, "sf0.001")).orderBy("day").collect()
    assert sum(r.total for r in found) > 0


def test_forest_learns_from_all_groups_in_tasks_of_bounded_size(spark, monkeypatch):
    fit, sizes = trees.Pipeline.fit, []

    def watched(pipeline, train):
        sizes.extend(r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect())
        return fit(pipeline, train)

    monkeypatch.setattr(trees.Pipeline, "fit", watched)
    monkeypatch.setattr(trees, "FOREST_COUNTS_PER_TASK", 200)
    hours = spark.range(0, 2000, 1, 1).selectExpr(
        "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, id) AS event_ts", "'new' AS type", "double(id % 24) AS value"
    )
    forecast = trees.forest_revenue_forecast(hours, horizon=3, trees=2)
    assert forecast.count() == 4 * 3
    assert sum(sizes) == 2000
    assert max(sizes) <= 101
