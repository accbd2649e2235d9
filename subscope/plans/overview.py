"""Overview and filter jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.operators import overview as O
from subscope.plans.tables import events

# The daily pages' example selection: the first quarter of 2024, two countries, two types.
DATE_FILTER = {"start": "2024-01-01", "end": "2024-03-31", "countries": ["DE", "FR"], "types": ["new", "renewed"]}
# The monthly pages' example selection: two months, two countries, every type.
MONTH_FILTER = {"months": ["2023-11", "2024-02"], "countries": ["DE", "NL"], "types": []}


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.filter_options(events(spark, tables_dir))


def available_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.available_months(events(spark, tables_dir))


def paid_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.paid_flags(events(spark, tables_dir))


def date_filtered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.filtered_event_ids(events(spark, tables_dir), **DATE_FILTER)


def month_filtered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.filtered_event_ids(events(spark, tables_dir), **MONTH_FILTER)


def type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.type_counts(events(spark, tables_dir))


def daily_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.daily_type_counts(events(spark, tables_dir))


def monthly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.monthly_type_counts(events(spark, tables_dir))


def country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.country_share(events(spark, tables_dir))


def package_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.package_counts(events(spark, tables_dir))


def package_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.package_share(events(spark, tables_dir))


def settled_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.settled_summary(events(spark, tables_dir))


def daily_settled_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.daily_settled_counts(events(spark, tables_dir))


def monthly_settled_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.monthly_settled_counts(events(spark, tables_dir))


def settled_share_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.settled_share_summary(events(spark, tables_dir))


def daily_settled_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.daily_settled_share(events(spark, tables_dir))


def monthly_settled_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.monthly_settled_share(events(spark, tables_dir))
