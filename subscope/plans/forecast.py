"""Forecast jobs over a folder of tables; every horizon is thirty days.

A file without payment times or paid amounts will do: its event times and list prices take their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.operators import forecast as FC
from subscope.operators.forecast import backtest
from subscope.plans.tables import stored_events as events

HORIZON = 30


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.forecast_input(events(spark, tables_dir))


def paid_amount_outlier_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.paid_amount_outlier_bounds(_rows(spark, tables_dir))


def revenue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.revenue_history(_rows(spark, tables_dir))


def list_price_revenue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue history of an extract without paid amounts: payments count at their list price."""
    return FC.revenue_history(FC.forecast_input(events(spark, tables_dir).drop("amount")))


def weekly_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.weekly_trend_revenue_forecast(_rows(spark, tables_dir), HORIZON)


def seasonal_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.seasonal_revenue_forecast(_rows(spark, tables_dir), HORIZON)


def country_type_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.country_type_trend_forecast(_rows(spark, tables_dir), HORIZON)


def forecast_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.forecast_totals(weekly_trend_forecast(spark, tables_dir))


def forecast_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.revenue_timeline(_rows(spark, tables_dir), HORIZON)


def volume_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.volume_history(events(spark, tables_dir))


def volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.volume_forecast(events(spark, tables_dir), HORIZON)


def churn_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.churn_history(events(spark, tables_dir))


def churn_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.churn_forecast(events(spark, tables_dir), HORIZON)


def churn_forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.churn_forecast_summary(churn_forecast(spark, tables_dir))


def revenue_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.tree_revenue_features(events(spark, tables_dir), HORIZON)


def boosted_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.boosted_revenue_forecast(revenue_features(spark, tables_dir))


def forest_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.forest_revenue_forecast(FC.forest_input(events(spark, tables_dir)), HORIZON)


def forest_revenue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.forest_revenue_history(events(spark, tables_dir))


def daily_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, events, churn and inflow per day in one table."""
    return FC.daily_histories(events(spark, tables_dir))


def revenue_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.revenue_forecast_backtest(_rows(spark, tables_dir), horizon=HORIZON)
