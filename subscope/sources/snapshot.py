"""The analytics snapshot: a full-refresh copy of the source table.

Each refresh writes the snapshot once, as Parquet in a version folder of its own.
Readers take the newest version whose write was completed, so a refresh that
fails leaves the old snapshot as it was.  Older versions are never removed here;
how long to keep them is up to the owner of the folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.schema import SOURCE_COLUMNS, SOURCE_SCHEMA
from subscope.sources.events import Source, dated_rows, read_source_events

JDBC_BATCH_ROWS = 1000


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def newest_version(spark: SparkSession, target: str) -> str | None:
    """The folder of the newest complete version at ``target``: the last one that holds Spark's ``_SUCCESS`` marker."""
    fs, root = hadoop_fs(spark, target)
    if not fs.exists(root):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(root)), reverse=True)
    versions = (f"{target.rstrip('/')}/{name}" for name in names if name.startswith("version-"))
    return next((v for v in versions if fs.exists(hadoop_fs(spark, f"{v}/_SUCCESS")[1])), None)


def replace_table(df: DataFrame, target: str, keep_when_empty: bool = True) -> bool:
    """Make ``df`` the newest version of the table at ``target``; returns whether it was written.

    With ``keep_when_empty`` an empty result leaves the old table as it was; where there is none,
    an empty table is written.
    """
    if keep_when_empty and newest_version(df.sparkSession, target) and df.isEmpty():
        return False
    df.write.parquet(f"{target.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}")
    return True


def refresh_snapshot(source_rows: DataFrame, target: str) -> bool:
    """Full refresh: the dated source rows, all 31 columns unchanged, replace the snapshot at ``target``.

    Returns False, leaving an existing snapshot untouched, when no source row survives.
    """
    return replace_table(dated_rows(source_rows).select(*SOURCE_COLUMNS), target)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> bool:
    """Full refresh of a database table: truncate and insert in batches of 1,000 rows.

    Pass rows that are already stored, such as those of ``read_snapshot``: the
    table is truncated before they are read.  Without any row
    the table stays as it was, and the result is False.
    """
    if df.isEmpty():
        return False
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(JDBC_BATCH_ROWS))
        .jdbc(url, table, properties=properties or {})
    )
    return True


def replicate_table(spark: SparkSession, source: Source, target: str) -> bool:
    """Copy the source table (Parquet path or JDBC options) into the snapshot at ``target``."""
    return refresh_snapshot(read_source_events(spark, source), target)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot at ``path``."""
    version = newest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete snapshot at {path}")
    return spark.read.schema(SOURCE_SCHEMA).parquet(version)
