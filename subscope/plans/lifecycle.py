"""Lifecycle jobs over a folder of tables.

Lifetimes of active users run to a fixed reporting time, so results do not
change with the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.operators import lifecycle as L
from subscope.operators.lifecycle import acquisition, risk, subscribers
from subscope.plans.tables import events

# Reporting time that ends the lifetimes of users who are still active.
AS_OF = "2025-06-01 00:00:00"
# Risks are scored as of this time, and held against the ninety days after it.
RISK_CUTOFF = "2024-10-01 00:00:00"


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.user_lifetimes(events(spark, tables_dir), AS_OF)


def _delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.conversion_delays(events(spark, tables_dir))


def _durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.subscription_durations(events(spark, tables_dir), AS_OF)


def user_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _users(spark, tables_dir)


def survival_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.survival_funnel(_users(spark, tables_dir))


def cancelled_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.cancelled_duration_stats(_users(spark, tables_dir))


def cancelled_duration_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.cancelled_duration_modes(_users(spark, tables_dir))


def user_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.user_status_counts(_users(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.cohort_retention(_users(spark, tables_dir))


def cohort_retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.cohort_retention_matrix(L.cohort_retention(_users(spark, tables_dir)))


def complete_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.complete_cohort_retention(_users(spark, tables_dir))


def lifetime_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lifetime_survival_curve(_users(spark, tables_dir))


def acquisition_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acquisition.acquisition_funnel(events(spark, tables_dir))


def daily_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscribers.daily_subscribers(events(spark, tables_dir))


def lifetime_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lifetime_histogram(_users(spark, tables_dir))


def longest_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.longest_lifetimes(_users(spark, tables_dir))


def approx_cancelled_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_cancelled_duration_quantiles(_users(spark, tables_dir))


def conversion_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _delays(spark, tables_dir)


def conversion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.conversion_summary(_delays(spark, tables_dir))


def conversion_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.conversion_histogram(_delays(spark, tables_dir))


def fastest_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.fastest_conversions(_delays(spark, tables_dir))


def approx_conversion_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_quartiles(_delays(spark, tables_dir), "delay_days")


def subscription_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _durations(spark, tables_dir)


def duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.duration_summary(_durations(spark, tables_dir))


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.duration_histogram(_durations(spark, tables_dir))


def longest_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.longest_subscriptions(_durations(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_quartiles(_durations(spark, tables_dir), "duration_days")


def churn_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.churn_risk_scores(events(spark, tables_dir), RISK_CUTOFF)
