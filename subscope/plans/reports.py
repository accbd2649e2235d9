"""Report jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.operators import reports as R
from subscope.operators.reports import bridge, reasons, value
from subscope.plans.tables import stored_events as events


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_revenue(events(spark, tables_dir))


def monthly_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_revenue_report(events(spark, tables_dir))


def revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_summary(events(spark, tables_dir))


def country_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_revenue_report(events(spark, tables_dir))


def country_revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_revenue_summary(events(spark, tables_dir))


def yearly_revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bridge.yearly_revenue_bridge(events(spark, tables_dir))


def cohort_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value.cohort_lifetime_value(events(spark, tables_dir))


def earned_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value.earned_revenue_by_month(events(spark, tables_dir))


def monthly_payments_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_payments_report(events(spark, tables_dir))


def payments_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.payments_summary(events(spark, tables_dir))


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_volume(events(spark, tables_dir))


def monthly_volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_volume_report(events(spark, tables_dir))


def volume_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.volume_summary(events(spark, tables_dir))


def country_volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_volume_report(events(spark, tables_dir))


def country_volume_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_volume_summary(events(spark, tables_dir))


def daily_paid_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_paid_volume(events(spark, tables_dir))


def monthly_paid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_paid_report(events(spark, tables_dir))


def paid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.paid_summary(events(spark, tables_dir))


def country_paid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_paid_report(events(spark, tables_dir))


def country_paid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_paid_summary(events(spark, tables_dir))


def daily_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_cancellations(events(spark, tables_dir))


def monthly_cancellation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_cancellation_report(events(spark, tables_dir))


def cancellation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.cancellation_summary(events(spark, tables_dir))


def country_cancellation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_cancellation_report(events(spark, tables_dir))


def country_cancellation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_cancellation_summary(events(spark, tables_dir))


def cancellation_reason_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reasons.cancellation_reason_report(events(spark, tables_dir))
