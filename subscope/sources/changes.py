"""The change feed applied to the snapshot: the current source table.

The merged table is held as *state rows*: the source columns plus ``version``
(the applied change's ``timeModifiedDB`` and ``extracted_at``, NULL for rows
straight from the full refresh) and ``deleted`` (a tombstone, so an older
change that arrives later cannot bring a deleted id back).

Merging is a per-id maximum over (is change, modified time, extract time): a
change always beats a refreshed row, and among changes the latest version
wins.  A maximum does not depend on the order or grouping of the batches, and
applying a batch twice changes nothing.

Only rows whose id may have changed take part in that maximum.  A compact filter over the
changed ids picks them out, and all others pass by without being shuffled.

Stored state is a table of id buckets.  Merging a batch writes the buckets that it touches to new files, then a manifest
that names the live files of every bucket.  The new manifest counts as soon as it is complete, so a crash at any
point leaves the old table readable, and readers never see half a batch.  One writer at a time may change a table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampNTZType

from subscope.functions.membership import may_contain
from subscope.schema import SOURCE_COLUMNS, SOURCE_SCHEMA
from subscope.sources.snapshot import hadoop_fs, newest_version

# Number of id buckets of a new state table; size it so one bucket holds about a gigabyte.
STATE_BUCKETS = 64
VERSION = "version"
DELETED = "deleted"
BUCKET = "bucket"
STATE_SCHEMA = StructType([
    *SOURCE_SCHEMA.fields,
    StructField(VERSION, StructType([StructField("modified", TimestampNTZType()), StructField("extracted", TimestampNTZType())])),
    StructField(DELETED, BooleanType()),
])


def snapshot_state(snapshot: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """State rows for a refreshed snapshot: no change version, nothing deleted."""
    return snapshot.select(*columns, F.lit(None).cast(STATE_SCHEMA[VERSION].dataType).alias(VERSION), F.lit(False).alias(DELETED))


def change_state(changes: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """State rows for change-feed rows: versioned, deletes and undated rows marked deleted."""
    return changes.select(
        *columns,
        F.struct(F.col("timeModifiedDB").alias("modified"), F.col("extracted_at").alias("extracted")).alias(VERSION),
        ((F.col("change_op") == F.lit("delete")) | F.col("dateUTC").isNull()).alias(DELETED),
    )


def merge_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The state after applying ``changes``: one row per id, the winning version.

    Changes need the columns of ``state`` as well as their own.
    """
    columns = [c for c in state.columns if c not in (VERSION, DELETED)]
    payload = [c for c in state.columns if c != "id"]
    changed = may_contain(changes.select("id"), "id")
    both = state.where(changed).unionByName(change_state(changes, columns))
    order = F.struct(F.col(VERSION).isNotNull().alias("changed"), F.col(f"{VERSION}.modified"), F.col(f"{VERSION}.extracted"))
    winners = both.groupBy("id").agg(F.max(F.struct(order.alias("order"), *payload)).alias("row"))
    return state.where(~changed).unionByName(winners.select("id", *[F.col(f"row.{c}").alias(c) for c in payload]))


def current_rows(state: DataFrame) -> DataFrame:
    """The current source table held in state rows: live ids, without the state's own columns."""
    return state.where(~F.col(DELETED) & F.col("dateUTC").isNotNull()).drop(VERSION, DELETED)


def merge_changes(snapshot: DataFrame, changes: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Apply the change feed to a refreshed snapshot: the current source table.

    Per id the latest change (by ``timeModifiedDB``, then ``extracted_at``)
    wins and always replaces the snapshot row; a winning delete, or a winning
    row without an event date, removes the id.  Only ``columns`` are read and
    returned; id and dateUTC must be among them.
    """
    return current_rows(merge_state(snapshot_state(snapshot, columns), changes))


# --- Stored state ----------------------------------------------------------------------------


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias(BUCKET)


def _write_buckets(rows: DataFrame, target: str) -> list[tuple[int, str]]:
    """Write rows to a new folder of the table; returns its buckets, each with its folder."""
    folder = f"data-{uuid.uuid4().hex}"
    rows.write.partitionBy(BUCKET).parquet(f"{target}/{folder}")
    fs, path = hadoop_fs(rows.sparkSession, f"{target}/{folder}")
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return [(int(n.partition("=")[2]), f"{folder}/{n}") for n in names if n.startswith(f"{BUCKET}=")]


def _write_manifest(spark: SparkSession, target: str, live: Iterable[tuple[int, str]], buckets: int) -> None:
    """Make ``live`` the table's buckets: they count from the moment at which this write is complete."""
    rows = spark.createDataFrame([(b, f, buckets) for b, f in live], f"{BUCKET} int, folder string, buckets int")
    rows.coalesce(1).write.parquet(f"{target}/manifest/version-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}")


def _manifest(spark: SparkSession, target: str) -> tuple[dict[int, str], int]:
    """The folder of every live bucket, and the number of buckets that ids are dealt into."""
    version = newest_version(spark, f"{target}/manifest")
    if version is None:
        raise FileNotFoundError(f"no complete state table at {target}")
    rows = spark.read.parquet(version).collect()
    return {r[BUCKET]: r.folder for r in rows}, max((r.buckets for r in rows), default=STATE_BUCKETS)


def _read_folders(spark: SparkSession, target: str, folders: Iterable[str]) -> DataFrame:
    paths = [f"{target}/{f}" for f in folders]
    return spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STATE_SCHEMA)


def write_state(state: DataFrame, target: str, buckets: int = STATE_BUCKETS) -> None:
    """Replace the whole state table at ``target``.

    Rows are shuffled by bucket first, so a bucket has few files; a large one is split over several tasks.
    """
    target = target.rstrip("/")
    by_bucket = state.select(*STATE_SCHEMA.fieldNames(), _bucket(buckets)).hint("rebalance", BUCKET)
    _write_manifest(state.sparkSession, target, _write_buckets(by_bucket, target), buckets)


def read_state(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the state table at ``target``, as its newest complete manifest names them."""
    target = target.rstrip("/")
    return _read_folders(spark, target, _manifest(spark, target)[0].values())


def apply_changes_to_state(spark: SparkSession, target: str, changes: DataFrame) -> None:
    """Merge a batch of changes into the state table at ``target``, rewriting only buckets with changed ids.

    Re-running a batch gives the same table.
    """
    target = target.rstrip("/")
    live, buckets = _manifest(spark, target)
    touched = {r[0] for r in changes.select(_bucket(buckets)).distinct().collect()}
    if not touched:
        return
    merged = merge_state(_read_folders(spark, target, (f for b, f in live.items() if b in touched)), changes)
    _write_manifest(spark, target, (live | dict(_write_buckets(merged.select("*", _bucket(buckets)), target))).items(), buckets)


def unused_folders(spark: SparkSession, target: str) -> list[str]:
    """Bucket folders and manifests that the table at ``target`` no longer needs.

    The library never removes them, since a reader may still be at work on them.  Whoever owns the table can, once no
    reader is older than the newest manifest and no writer is at work.
    """
    target = target.rstrip("/")
    live = set(_manifest(spark, target)[0].values())
    newest = newest_version(spark, f"{target}/manifest")
    fs, root = hadoop_fs(spark, target)
    names = lambda path: [s.getPath().getName() for s in fs.listStatus(hadoop_fs(spark, path)[1])]
    data = [f"{d}/{b}" for d in names(target) if d.startswith("data-") for b in names(f"{target}/{d}") if b.startswith(f"{BUCKET}=")]
    old = [f"{target}/manifest/{m}" for m in names(f"{target}/manifest") if f"{target}/manifest/{m}" != newest]
    return sorted([f"{target}/{f}" for f in data if f not in live] + old)
