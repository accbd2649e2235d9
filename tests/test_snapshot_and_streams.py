"""Snapshot refresh, change-feed merges and the streaming jobs on small tables the tests build."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rows import source_frame
from subscope.functions.membership import may_contain
from subscope.schema import CHANGE_SCHEMA, SOURCE_COLUMNS
from subscope.sources import changes as state_table
from subscope.sources.changes import (
    apply_changes_to_state,
    current_rows,
    merge_changes,
    read_state,
    snapshot_state,
    unused_folders,
    write_state,
)
from subscope.sources.snapshot import read_snapshot, refresh_snapshot
from subscope.streaming.changes import change_stream_query, read_change_stream
from subscope.streaming.daily import (
    daily_events_stream,
    daily_revenue_stream,
    daily_table_query,
    read_daily_table,
    read_event_stream,
)


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="subscope-test-", dir="/tmp"), name)


def base(spark):
    # Made-up events: three dated rows and one without an event date.
    return source_frame(spark, [
        {"id": 1, "userID": 10, "dateUTC": "2024-01-01 10:00:00", "type": "new", "timeModifiedDB": "2024-01-01 10:00:00"},
        {"id": 2, "userID": 11, "dateUTC": "2024-01-02 10:00:00", "type": "new", "timeModifiedDB": "2024-01-02 10:00:00"},
        {"id": 3, "userID": 12, "dateUTC": "2024-01-03 10:00:00", "type": "trial", "timeModifiedDB": "2024-01-03 10:00:00"},
        {"id": 4, "userID": 13, "type": "new"},
    ])


def change(spark, rows):
    """A change-feed frame from dicts; absent fields are NULL, text times are parsed."""

    def value(f, v):
        if isinstance(v, str) and f.dataType.typeName() == "timestamp_ntz":
            return dt.datetime.fromisoformat(v)
        return v

    data = [tuple(value(f, r.get(f.name)) for f in CHANGE_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, CHANGE_SCHEMA)


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_refresh_replaces_and_keeps_when_empty(spark):
    target = fresh("snapshot")
    assert refresh_snapshot(base(spark), target)
    assert ids(read_snapshot(spark, target)) == [1, 2, 3]
    assert refresh_snapshot(base(spark).where("id <> 2"), target)
    assert ids(read_snapshot(spark, target)) == [1, 3]
    assert not refresh_snapshot(base(spark).where("id = 4"), target)
    assert ids(read_snapshot(spark, target)) == [1, 3]
    assert read_snapshot(spark, target).columns == SOURCE_COLUMNS


CHANGES = [
    {"id": 1, "dateUTC": "2024-01-01 10:00:00", "type": "cancelled", "timeModifiedDB": "2024-01-20 00:00:00",
     "change_op": "update", "extracted_at": "2024-01-20 01:00:00"},
    # An older version of id 1 that arrives in a later extract.
    {"id": 1, "dateUTC": "2024-01-01 10:00:00", "type": "renewed", "timeModifiedDB": "2024-01-19 00:00:00",
     "change_op": "update", "extracted_at": "2024-01-21 01:00:00"},
    {"id": 2, "timeModifiedDB": "2024-01-20 00:00:00", "change_op": "delete", "extracted_at": "2024-01-20 01:00:00"},
    {"id": 9, "dateUTC": "2024-01-25 10:00:00", "type": "new", "timeModifiedDB": "2024-01-25 00:00:00",
     "change_op": "insert", "extracted_at": "2024-01-25 01:00:00"},
    {"id": 3, "type": "trial", "timeModifiedDB": "2024-01-22 00:00:00", "change_op": "update",
     "extracted_at": "2024-01-22 01:00:00"},
]


def test_failed_refresh_leaves_the_old_snapshot(spark, tmp_path):
    target = str(tmp_path / "snapshot")
    assert refresh_snapshot(base(spark), target)
    broken = base(spark).withColumn("country", F.when(F.col("id") == 2, F.raise_error(F.lit("made up for this test"))).otherwise(F.col("country")))
    with pytest.raises(Exception, match="made up for this test"):
        refresh_snapshot(broken, target)
    assert ids(read_snapshot(spark, target)) == [1, 2, 3]
    assert refresh_snapshot(base(spark).where("id <> 1"), target)
    assert ids(read_snapshot(spark, target)) == [2, 3]


def test_reading_without_a_snapshot_says_so(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete snapshot"):
        read_snapshot(spark, str(tmp_path / "none"))


def test_batch_merge(spark):
    snap = base(spark).where("dateUTC IS NOT NULL")
    merged = merge_changes(snap, change(spark, CHANGES + CHANGES[:1]))
    rows = {r.id: r for r in merged.collect()}
    assert sorted(rows) == [1, 9]
    assert rows[1].type == "cancelled"
    again = merge_changes(merged, change(spark, CHANGES))
    assert sorted(r.id for r in again.collect()) == [1, 9]


def test_batches_in_any_order_give_the_same_state(spark):
    snap = base(spark).where("dateUTC IS NOT NULL")
    target = fresh("state")
    write_state(snapshot_state(snap), target)
    for c in reversed(CHANGES):
        apply_changes_to_state(spark, target, change(spark, [c]))
    apply_changes_to_state(spark, target, change(spark, CHANGES[:2]))
    stream_order = {r.id: r.type for r in current_rows(read_state(spark, target)).collect()}
    batch = {r.id: r.type for r in merge_changes(snap, change(spark, CHANGES)).collect()}
    assert stream_order == batch == {1: "cancelled", 9: "new"}


def test_a_crash_leaves_the_old_table(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "state")
    write_state(snapshot_state(base(spark).where("dateUTC IS NOT NULL")), target, buckets=4)
    held = lambda: {r.id: r.type for r in current_rows(read_state(spark, target)).collect()}
    before, stop = held(), RuntimeError("made up for this test")

    def crash(*_):
        raise stop

    with monkeypatch.context() as patch:
        patch.setattr(state_table, "_write_manifest", crash)  # all buckets are written, and none counts yet
        with pytest.raises(RuntimeError):
            apply_changes_to_state(spark, target, change(spark, CHANGES))
    (tmp_path / "state/manifest/version-99999999999999999999-half").mkdir()  # a manifest that was never completed
    assert held() == before == {1: "new", 2: "new", 3: "trial"}
    apply_changes_to_state(spark, target, change(spark, CHANGES))
    assert held() == {1: "cancelled", 9: "new"}


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    target = str(tmp_path / "state")
    many = source_frame(spark, [{"id": k, "dateUTC": "2024-01-01 10:00:00", "type": "new"} for k in range(200)])
    write_state(snapshot_state(many), target, buckets=16)
    files = lambda: set(read_state(spark, target).inputFiles())
    before = files()
    apply_changes_to_state(spark, target, change(spark, CHANGES[:2]))
    assert len(before - files()) == 1 and len(files() - before) >= 1
    unused = unused_folders(spark, target)
    assert len(unused) == 2 and not any(f in path for f in unused for path in files())
    assert read_state(spark, target).count() == 200


def test_few_rows_without_changes_take_part_in_a_merge(spark):
    many = source_frame(spark, [{"id": k, "dateUTC": "2024-01-01 10:00:00", "type": "new"} for k in range(3000)])
    for count in (0, 1, 300):
        feed = change(spark, [{**CHANGES[0], "id": 7 * k} for k in range(count)])
        passing = many.where(may_contain(feed.select("id"), "id"))
        assert count <= passing.count() <= count * 1.2 + 5
        assert merge_changes(many, feed, ["id", "dateUTC", "type"]).groupBy("type").count().count() == (2 if count else 1)


def _write_arrival(spark, df, folder, k):
    df.coalesce(1).write.parquet(f"{folder}/slice-{k:03d}")


def test_change_stream_with_restart(spark):
    snap = base(spark).where("dateUTC IS NOT NULL")
    run = fresh("changes")
    state, incoming, checkpoint = f"{run}/state", f"{run}/incoming", f"{run}/checkpoint"
    write_state(snapshot_state(snap), state)
    for k, c in enumerate(CHANGES[:3]):
        _write_arrival(spark, change(spark, [c]), incoming, k)
    change_stream_query(read_change_stream(spark, incoming, files_per_batch=1), state, checkpoint).awaitTermination()
    for k, c in enumerate(CHANGES[3:], start=3):
        _write_arrival(spark, change(spark, [c]), incoming, k)
    change_stream_query(read_change_stream(spark, incoming, files_per_batch=1), state, checkpoint).awaitTermination()
    got = {r.id: r.type for r in current_rows(read_state(spark, state)).collect()}
    assert got == {1: "cancelled", 9: "new"}


def test_daily_streams_with_late_rows_and_restart(spark):
    run = fresh("daily")
    incoming = f"{run}/incoming"
    # Made-up events; the second file holds a late row for 2024-01-01.
    first = source_frame(spark, [
        {"id": 1, "dateUTC": "2024-01-01 10:00:00", "type": "new", "lastPaymentReceivedOn": "2024-01-01 11:00:00",
         "lastAmountPaidEUR": "10.50"},
        {"id": 2, "dateUTC": "2024-01-02 10:00:00", "type": "New", "lastPaymentReceivedOn": "2024-01-02 09:00:00",
         "lastAmountPaidEUR": "99.00"},
        {"id": 3, "dateUTC": "2024-01-02 12:00:00"},
    ])
    late = source_frame(spark, [
        {"id": 4, "dateUTC": "2024-01-01 20:00:00", "type": "renewed", "lastPaymentReceivedOn": "2024-01-01 21:00:00",
         "lastAmountPaidEUR": "-2.25"},
        {"id": 5, "type": "new"},
    ])
    revenue, volume = f"{run}/revenue", f"{run}/volume"
    for k, part in enumerate([first, late]):
        _write_arrival(spark, part, incoming, k)
        daily_table_query(daily_revenue_stream(read_event_stream(spark, incoming, 1)), revenue,
                          f"{run}/ck-revenue").awaitTermination()
        daily_table_query(daily_events_stream(read_event_stream(spark, incoming, 1)), volume,
                          f"{run}/ck-volume").awaitTermination()
    got_revenue = {r.day.isoformat(): float(r.revenue) for r in read_daily_table(spark, revenue).collect()}
    assert got_revenue == {"2024-01-01": 8.25}
    got_volume = {r.day.isoformat(): r.events for r in read_daily_table(spark, volume).collect()}
    assert got_volume == {"2024-01-01": 2, "2024-01-02": 2}


def test_replicate_table_copies_dated_rows_and_is_repeatable(spark, data_root):
    from subscope.sources.snapshot import replicate_table

    source = os.path.join(data_root, "sf0.001", "subscription_events.parquet")
    target = fresh("replica")
    assert replicate_table(spark, source, target)
    first = read_snapshot(spark, target)
    dated = spark.read.parquet(source).where("dateUTC IS NOT NULL")
    assert first.count() == dated.count() and first.columns == SOURCE_COLUMNS
    assert replicate_table(spark, source, target)
    assert read_snapshot(spark, target).exceptAll(dated.select(*SOURCE_COLUMNS)).count() == 0


def test_command_line_writes_a_job_result(spark, data_root):
    from subscope.__main__ import main

    out = fresh("cli-out")
    main(["monthly_revenue_report", os.path.join(data_root, "sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.count() > 0 and written.columns[0] == "month"
