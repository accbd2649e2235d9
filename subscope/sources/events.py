"""Scanning the source event table.

A source is either a Parquet path or a mapping of JDBC options.  JDBC reads are
split on the primary key so every executor pulls its own id range.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.schema import CANONICAL_NAMES, SOURCE_COLUMNS, SOURCE_SCHEMA

Source = str | Mapping[str, Any]


def _jdbc_bounds(spark: SparkSession, options: Mapping[str, Any]) -> tuple[int, int]:
    """Smallest and largest id, asked of the database so the split covers every row."""
    table = options["dbtable"]
    probe = (
        spark.read.format("jdbc")
        .options(**{k: v for k, v in options.items() if k not in ("dbtable", "numPartitions")})
        .option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}")
        .load()
        .first()
    )
    lo, hi = probe[0], probe[1]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def read_source_events(spark: SparkSession, source: Source, num_partitions: int | None = None) -> DataFrame:
    """All 31 source columns with their declared types, every stored row.

    ``source`` is a Parquet path (file or folder) or JDBC options with at
    least ``url`` and ``dbtable``.  JDBC reads are range-partitioned on ``id``
    over ``num_partitions`` connections.
    """
    if isinstance(source, str):
        return spark.read.schema(SOURCE_SCHEMA).parquet(source)
    options = dict(source)
    lo, hi = _jdbc_bounds(spark, options)
    parts = num_partitions or int(options.pop("numPartitions", 0) or spark.sparkContext.defaultParallelism)
    raw = (
        spark.read.format("jdbc")
        .options(**options)
        .option("preferTimestampNTZ", "true")
        .option("partitionColumn", "id")
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(max(1, parts)))
        .load()
    )
    # Database drivers report their own column types; cast to the declared schema.
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMA.fields]
    )


def dated_rows(raw: DataFrame) -> DataFrame:
    """Source rows that carry an event date; the others are unusable for reports."""
    return raw.where(F.col("dateUTC").isNotNull())


def canonical_columns(raw: DataFrame) -> DataFrame:
    """Rename the thirteen analysed columns to canonical names; others pass through."""
    return raw.withColumnsRenamed({k: v for k, v in CANONICAL_NAMES.items() if k != v})


# Defaults for analysed columns a table may lack: times unknown, amounts 0,
# type and package "Unknown".
OPTIONAL_DEFAULTS = {
    "created_ts": ("timestamp_ntz", None),
    "start_ts": ("timestamp_ntz", None),
    "payment_ts": ("timestamp_ntz", None),
    "cancel_ts": ("timestamp_ntz", None),
    "amount": ("decimal(10,2)", 0),
    "list_price": ("decimal(10,2)", 0),
    "event_type": ("string", "Unknown"),
    "package": ("string", "Unknown"),
}


def coerce_types(df: DataFrame) -> DataFrame:
    """Give a canonical table the declared types.

    Text timestamps and amounts are parsed leniently (unparseable values become
    NULL, see :mod:`subscope.sources.exports`); absent optional columns get
    their defaults.
    """
    from subscope.sources.exports import parse_amount, parse_timestamp

    cols = {}
    for name, (dtype, default) in OPTIONAL_DEFAULTS.items():
        if name not in df.columns:
            cols[name] = F.lit(default).cast(dtype)
        elif dict(df.dtypes)[name] == "string" and dtype != "string":
            text = F.col(name)
            cols[name] = parse_timestamp(text) if dtype == "timestamp_ntz" else parse_amount(text)
    if "event_ts" in df.columns and dict(df.dtypes)["event_ts"] == "string":
        cols["event_ts"] = parse_timestamp(F.col("event_ts"))
    return df.withColumns(cols) if cols else df


def load_subscription_events(spark: SparkSession, source: Source) -> DataFrame:
    """The prepared event table: dated rows under canonical names.

    Values are unchanged: text keeps case and white space and NULLs stay NULL.
    The eighteen unanalysed columns follow under their source names.
    """
    return canonical_columns(dated_rows(read_source_events(spark, source)))


def source_columns(df: DataFrame) -> DataFrame:
    """Project a frame with source names onto the 31 source columns in order."""
    return df.select(*SOURCE_COLUMNS)
