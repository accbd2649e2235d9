"""Approximate quartiles stay within their rank error; the export parser keeps bad values as NULL."""

import bisect
import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subscope.plans import JOBS
from subscope.schema import EXPORT_SCHEMA
from subscope.sources import coerce_exported_events


@pytest.mark.parametrize(
    "approx,exact,col,where",
    [
        ("approx_cancelled_duration_quantiles", "user_lifetimes", "duration_days", "status = 'Cancelled'"),
        ("approx_conversion_delay_quantiles", "conversion_delays", "delay_days", None),
        ("approx_duration_quantiles", "subscription_durations", "duration_days", None),
    ],
)
def test_rank_error_within_one_percent(spark, data_root, approx, exact, col, where):
    tables = os.path.join(data_root, "sf0.01")
    population = JOBS[exact](spark, tables)
    if where:
        population = population.where(where)
    values = sorted(r[0] for r in population.select(col).collect())
    n = len(values)
    got = JOBS[approx](spark, tables).collect()[0]
    assert got.users == n
    for q, v in ((0.25, got.p25_days), (0.5, got.median_days), (0.75, got.p75_days)):
        assert v in values
        lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
        assert min(abs(lo - q * n), abs(hi - q * n)) <= 0.01 * n or lo <= q * n <= hi


def _export(spark, **fields):
    row = tuple(fields.get(f.name) for f in EXPORT_SCHEMA.fields)
    return coerce_exported_events(spark.createDataFrame([row], EXPORT_SCHEMA)).collect()[0]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-03 12:00:00", dt.datetime(2024, 1, 3, 12)),
        ("2024-01-03T12:00:00", dt.datetime(2024, 1, 3, 12)),
        ("2024-01-03T12:00:00Z", dt.datetime(2024, 1, 3, 12)),
        ("2024-01-03T12:00:00+02:00", dt.datetime(2024, 1, 3, 10)),
        ("2024-01-03 23:30:00-05:00", dt.datetime(2024, 1, 4, 4, 30)),
        ("2024-02-30 10:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("31/12/2023 10:00", None),
        ("yesterday", None),
        ("", None),
        (None, None),
    ],
)
def test_timestamps(spark, text, expected):
    assert _export(spark, id="1", dateUTC=text).event_ts == expected


@pytest.mark.parametrize(
    "text,expected",
    [("49.00", Decimal("49.00")), ("49", Decimal("49.00")), ("-12.5", Decimal("-12.50")), ("49,00", None),
     ("NaN", None), ("EUR 49.00", None), ("", None), ("49.001", None), (None, None)],
)
def test_amounts(spark, text, expected):
    assert _export(spark, id="1", lastAmountPaidEUR=text).amount == expected


def test_ids_and_text_pass(spark):
    r = _export(spark, id="17", userID="x", type=" New ", country="de ")
    assert (r.event_id, r.user_id, r.event_type, r.country) == (17, None, " New ", "de ")


def test_export_keeps_every_row(spark, data_root):
    tables = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(tables, "event_exports.parquet"))
    assert JOBS["coerce_exported_events"](spark, tables).count() == raw.count()
    typed = JOBS["coerce_exported_events"](spark, tables)
    assert typed.where(F.col("event_ts").isNull()).count() >= raw.where(F.col("dateUTC").isNull()).count()


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000, 60000])
def test_exact_quantiles_match_interpolated_order_statistics(spark, n):
    import numpy as np

    from subscope.functions.quantiles import exact_quantiles

    rng = np.random.default_rng(n)
    # Rounded values give many ties, the case where ranks are easiest to miss.
    values = rng.exponential(30, n).round(1)
    df = spark.createDataFrame([(float(x),) for x in values], "d double")
    got = exact_quantiles(df, "d", [0.1, 0.25, 0.5, 0.75, 0.99]).collect()[0]
    assert got.n == n
    if n:
        expected = np.quantile(values, [0.1, 0.25, 0.5, 0.75, 0.99])
        assert [got.q0, got.q1, got.q2, got.q3, got.q4] == pytest.approx(list(expected), abs=1e-9)
    else:
        assert got.q2 is None
