"""Jobs on files that lack columns, quantiles of tied values, odd export text, and empty sources."""

from __future__ import annotations

import pytest

from subscope.functions.columns import fractional_days
from subscope.functions.quantiles import exact_quantiles
from subscope.operators.filters import MissingColumnsError
from subscope.plans import reports
from subscope.plans.tables import EVENTS, table_path
from subscope.schema import SOURCE_SCHEMA
from subscope.sources.exports import parse_timestamp
from subscope.sources.snapshot import read_snapshot, refresh_snapshot
from pyspark.sql import functions as F


@pytest.mark.parametrize("job", [
    "daily_revenue", "monthly_revenue_report", "country_revenue_report", "monthly_volume_report", "country_volume_report",
    "monthly_paid_report", "country_paid_report", "monthly_cancellation_report", "country_cancellation_report",
])
def test_report_refuses_a_file_without_its_columns(spark, tmp_path, job):
    empty = spark.createDataFrame([], SOURCE_SCHEMA)
    empty.select("id").write.parquet(table_path(str(tmp_path), EVENTS))
    with pytest.raises(MissingColumnsError):
        getattr(reports, job)(spark, str(tmp_path))


def test_quantiles_of_mostly_equal_values(spark):
    values = spark.range(1000).select(F.when(F.col("id") < 600, 7.0).otherwise(F.col("id").cast("double")).alias("d"))
    row = exact_quantiles(values, "d", [0.0, 0.5, 0.75, 1.0]).first()
    assert tuple(row) == (1000, 7.0, 7.0, 749.25, 999.0)
    assert tuple(exact_quantiles(values.limit(0), "d", [0.5]).first()) == (0, None)


def test_timestamp_text_with_newline_or_impossible_offset_is_null(spark):
    # Made up for the test: damaged timestamps.
    texts = ["2024-01-02 03:04:05", "2024-01-02 03:04:05\n", "2024-01-02T03:04:05+99:99"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp(F.col("t")).alias("p")).collect()
    assert [r.p is None for r in rows] == [False, True, True]


def test_days_ignore_clock_changes_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS a, timestamp_ntz'2024-03-11 02:30:00.25' AS b")
        assert times.select(fractional_days("a", "b")).first()[0] == pytest.approx(1 + 0.25 / 86400, abs=1e-12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_empty_source_gives_an_empty_snapshot(spark, tmp_path):
    target = str(tmp_path / "snapshot")
    refresh_snapshot(spark.createDataFrame([], SOURCE_SCHEMA), target)
    assert read_snapshot(spark, target).count() == 0
