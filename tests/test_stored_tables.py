"""Tables that jobs keep: the ingested export with its quarantine, the daily summary and the version history."""

import os

from pyspark.sql import functions as F

from rows import source_frame
from subscope.operators.audit import failed_checks
from subscope.plans import JOBS
from subscope.plans.tables import raw_changes, raw_exports
from subscope.schema import EXPORT_SCHEMA, SOURCE_COLUMNS, SOURCE_SCHEMA
from subscope.sources.changes import merge_changes
from subscope.sources.exports import judge_export
from subscope.sources.snapshot import replace_table
from subscope.sources.summary_table import SUMMARY_SOURCE, read_summary, refresh_summary, settlement_summary


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_export_rows_are_judged_by_the_first_reason(spark):
    # Made-up export rows: one usable and repeated, one with two contents, and unusable ids and dates.
    data = [
        {"id": "1", "dateUTC": "2024-01-01 10:00:00", "productID": "11", "totalRevenueEUR": "NaN"}, {"id": "1", "dateUTC": "2024-01-01 10:00:00", "productID": "11", "totalRevenueEUR": "NaN"},
        {"id": "2", "dateUTC": "2024-01-01 10:00:00", "type": "new"}, {"id": "2", "dateUTC": "2024-01-01 10:00:00", "type": " new"},
        {"id": "3", "dateUTC": "yesterday"}, {"id": "3", "dateUTC": "2024-01-02T10:00:00+02:00", "type": ""},
        {"id": "x", "dateUTC": "yesterday"}, {"id": "99999999999999999999", "dateUTC": "2024-01-01 10:00:00"},
    ]
    raw = spark.createDataFrame([tuple(r.get(c) for c in SOURCE_COLUMNS) for r in data], EXPORT_SCHEMA)
    judged = judge_export(raw).collect()
    assert sorted((r.texts.id, str(r.reason)) for r in judged) == [
        ("1", "None"), ("2", "conflicting id"), ("2", "conflicting id"), ("3", "None"), ("3", "no date"), ("99999999999999999999", "bad id"), ("x", "bad id"),
    ]
    one = next(r for r in judged if r.texts.id == "1")
    assert (one.id, one.productID, one.totalRevenueEUR, one.dateUTC.hour) == (1, 11, None, 10)


def test_ingested_and_quarantined_rows_add_up(spark, data_root):
    tables = os.path.join(data_root, "odd")
    accepted = JOBS["ingest_event_export"](spark, tables)
    assert accepted.columns == SOURCE_COLUMNS and accepted.count() == accepted.select("id").distinct().count()
    judged = judge_export(raw_exports(spark, tables))
    assert judged.count() == raw_exports(spark, tables).distinct().count()
    assert judged.where("reason IS NULL").count() == accepted.count()


def test_summary_follows_changes_once(spark, data_root, tmp_path):
    tables, target = os.path.join(data_root, "sf0.001"), str(tmp_path / "summary")
    source = spark.read.schema(SOURCE_SCHEMA).parquet(f"{tables}/subscription_events.parquet").where("dateUTC IS NOT NULL").select(SUMMARY_SOURCE)
    changes = raw_changes(spark, tables).where(F.col("id") % 5 == 0)
    after = merge_changes(source, changes, SUMMARY_SOURCE)
    replace_table(settlement_summary(source), target)
    assert refresh_summary(target, source, after, changes)
    assert same(read_summary(spark, target), settlement_summary(after))
    assert not refresh_summary(target, after, merge_changes(after, changes, SUMMARY_SOURCE), changes)
    assert same(read_summary(spark, target), settlement_summary(after))


def test_open_versions_are_the_current_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    versions = JOBS["event_version_history"](spark, tables)
    assert same(versions.where("valid_to IS NULL").select(SOURCE_COLUMNS), JOBS["merge_event_changes"](spark, tables))
    assert versions.where("valid_from >= valid_to").isEmpty()


def test_equal_events_with_nulls_in_other_places_differ(spark):
    # Made-up events: 2 repeats 1 under a new id; 3 and 4 hold the same text in different columns.
    rows = source_frame(spark, [
        {"id": 1, "userID": 7, "dateUTC": "2024-01-01 10:00:00", "type": "new", "timeCreatedAtUTC": "2024-01-01 10:00:01"},
        {"id": 2, "userID": 7, "dateUTC": "2024-01-01 10:00:00", "type": "new", "timeCreatedAtUTC": "2024-01-01 10:00:02"},
        {"id": 3, "userID": 7, "dateUTC": "2024-01-02 10:00:00", "type": "trial", "country": "DE"},
        {"id": 4, "userID": 7, "dateUTC": "2024-01-02 10:00:00", "type": "trial", "email": "DE"},
    ])
    assert [tuple(r) for r in failed_checks(rows).collect()] == [(2, "repeated_event")]
