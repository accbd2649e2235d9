"""Source and snapshot jobs over a folder of tables.

Jobs that write tables put them under the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a folder named after the input folder, and
return what they wrote as read back from storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.operators import reports as R
from subscope.operators.audit import audit_summary, failed_checks
from subscope.operators.audit import billing_reconciliation as reconcile
from subscope.plans.tables import EVENTS, raw_changes, raw_exports, table_path
from subscope.schema import CANONICAL_COLUMNS, SOURCE_COLUMNS
from subscope.session import shared_dir
from subscope.sources import coerce_exported_events as coerce
from subscope.sources.events import canonical_columns, dated_rows, read_source_events
from subscope.sources.events import load_subscription_events as load_events
from subscope.sources.changes import STATE_SCHEMA, current_rows, merge_changes, merge_state, snapshot_state
from subscope.sources.exports import judge_export
from subscope.sources.snapshot import newest_version, read_snapshot, refresh_snapshot, replace_table
from subscope.sources.summary_table import SUMMARY_SOURCE, read_summary, refresh_summary, settlement_summary
from subscope.sources.versions import version_history

# The source columns that monthly revenue is made of.
REVENUE_SOURCE = ["id", "dateUTC", "type", "lastPaymentReceivedOn", "lastAmountPaidEUR"]


def workspace(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A stable folder for ``name`` derived from ``tables_dir``, the same in every session that names the same shared folder."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    # Spark adds a new folder for each session to the one that it was given.
    lasting = shared_dir(spark).rpartition("/")[0]
    return f"{lasting}/subscope/{tag}/{name}"


def load_subscription_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_events(spark, table_path(tables_dir, EVENTS)).select(*CANONICAL_COLUMNS)


def coerce_exported_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coerce(raw_exports(spark, tables_dir)).select(*CANONICAL_COLUMNS)


def export_monthly_volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly event volume of the typed export; rows whose event time does not parse are out."""
    typed = coerce(raw_exports(spark, tables_dir))
    return R.monthly_volume_report(typed.where(F.col("event_ts").isNotNull()))


def full_refresh_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the snapshot with the dated source rows and return the snapshot."""
    target = workspace(spark, tables_dir, "snapshot")
    refresh_snapshot(read_source_events(spark, table_path(tables_dir, EVENTS)), target)
    return read_snapshot(spark, target)


def current_events(spark: SparkSession, tables_dir: str, purpose: str) -> DataFrame:
    """The dated source rows with the whole change feed applied, stored as a new version and read back.

    ``purpose`` names the job's own folder, so jobs never write each other's tables.
    """
    source = dated_rows(read_source_events(spark, table_path(tables_dir, EVENTS)))
    target = workspace(spark, tables_dir, f"{purpose}/current")
    replace_table(merge_state(snapshot_state(source), raw_changes(spark, tables_dir)), target, keep_when_empty=False)
    return current_rows(spark.read.schema(STATE_SCHEMA).parquet(newest_version(spark, target)))


def merge_event_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current source table: the snapshot with the change feed applied, as written."""
    return current_events(spark, tables_dir, "merge")


def current_monthly_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly settled revenue on the current table (snapshot plus change feed).

    The current table is computed in the same plan, without being stored, and
    with the report's own columns only.
    """
    source = dated_rows(read_source_events(spark, table_path(tables_dir, EVENTS)))
    current = merge_changes(source, raw_changes(spark, tables_dir), REVENUE_SOURCE)
    return R.monthly_revenue_report(canonical_columns(current))


def _table_at(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(newest_version(spark, target))


def event_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every event with the span in which it held, as written."""
    target = workspace(spark, tables_dir, "versions")
    source = read_source_events(spark, table_path(tables_dir, EVENTS))
    replace_table(version_history(source, raw_changes(spark, tables_dir)), target, keep_when_empty=False)
    return _table_at(spark, target)


def daily_summary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily summary of the snapshot, bring it up to date with the change feed, and return it."""
    target = workspace(spark, tables_dir, "daily-summary")
    source = dated_rows(read_source_events(spark, table_path(tables_dir, EVENTS))).select(SUMMARY_SOURCE)
    changes = raw_changes(spark, tables_dir)
    replace_table(settlement_summary(source), target, keep_when_empty=False)
    refresh_summary(target, source, merge_changes(source, changes, SUMMARY_SOURCE), changes)
    return read_summary(spark, target)


def ingest_event_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the usable rows of the export to the event table and the others, with their reason, to a quarantine table."""
    judged = judge_export(raw_exports(spark, tables_dir))
    target = workspace(spark, tables_dir, "ingested")
    replace_table(judged.where("reason IS NOT NULL").select("texts.*", "reason"), f"{target}/quarantine", keep_when_empty=False)
    replace_table(judged.where("reason IS NULL").select(*SOURCE_COLUMNS), f"{target}/events", keep_when_empty=False)
    return _table_at(spark, f"{target}/events")


def event_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the id of every row that fails a check, and count them by check."""
    target = workspace(spark, tables_dir, "failed-checks")
    source = read_source_events(spark, table_path(tables_dir, EVENTS))
    replace_table(failed_checks(source), target, keep_when_empty=False)
    return audit_summary(source, _table_at(spark, target))


def billing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile(read_source_events(spark, table_path(tables_dir, EVENTS)))
