"""Locating the event tables inside a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.schema import CANONICAL_NAMES, CHANGE_SCHEMA, EXPORT_SCHEMA, SOURCE_COLUMNS
from subscope.sources.events import load_subscription_events

EVENTS = "subscription_events"
EXPORTS = "event_exports"
CHANGES = "event_changes"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared event table read from ``tables_dir``."""
    return load_subscription_events(spark, table_path(tables_dir, EVENTS))


def stored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared event table with only those columns that the file holds.

    A report that needs another one can then refuse to run instead of counting NULLs.
    """
    held = spark.read.parquet(table_path(tables_dir, EVENTS)).columns
    return events(spark, tables_dir).drop(*(CANONICAL_NAMES.get(c, c) for c in SOURCE_COLUMNS if c not in held))


def raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).parquet(table_path(tables_dir, EXPORTS))


def raw_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(table_path(tables_dir, CHANGES))
