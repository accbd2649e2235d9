"""Exit-survey reasons, churn risks and the backtest of revenue forecasts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rows import source_frame
from subscope.operators import forecast as FC
from subscope.operators.filters import MissingColumnsError
from subscope.operators.forecast.backtest import revenue_forecast_backtest
from subscope.operators.lifecycle.risk import churn_risk_scores
from subscope.operators.reports.reasons import cancellation_reason_report
from subscope.plans.tables import events as table_events
from subscope.schema import CANONICAL_NAMES


def renamed(table):
    return table.withColumnsRenamed(CANONICAL_NAMES)


# Made-up survey answers, some of them broken on purpose, with the reason and score that they should give.
SURVEYS = [
    ('{"reason": "too_expensive", "score": 3, "comment": "x"}', "too_expensive", 3.0),
    (' {"score": 4.5, "reason": "too_expensive"}\n', "too_expensive", 4.5),
    ('{"reason": " other ", "score": "7"}', " other ", None),
    ('{"reason": "  ", "score": 1}', "not given", 1.0),
    ('{"reason": 5}', "not given", None),
    ('{"reason": null, "score": 2}', "not given", 2.0),
    ("{}", "not given", None),
    (None, "not given", None),
    (" \t", "not given", None),
    ('{"reason": "other", "score": 9, "com', "unreadable", None),
    ('{"reason": "other", "score": 9} more', "unreadable", None),
    ('{"reason": "other", "score": 9}]', "unreadable", None),
    ('{"reason": "other", "score": 9}}', "unreadable", None),
    ('{"reason": "other"}, {"reason": "other"}', "unreadable", None),
    ('["other"]', "unreadable", None),
    ("other", "unreadable", None),
    ("null", "unreadable", None),
]


def test_each_survey_gives_one_reason(spark):
    # One month for each survey, so that every answer has a row of its own.
    months = [f"{2000 + i // 12}-{i % 12 + 1:02d}" for i in range(len(SURVEYS))]
    table = source_frame(spark, [
        {"id": i, "type": "Cancelled", "dateUTC": f"{month}-05 00:00:00", "cancellationReason": text}
        for i, (month, (text, _, _)) in enumerate(zip(months, SURVEYS))
    ])
    found = cancellation_reason_report(renamed(table)).sort("month").collect()
    assert [tuple(r) for r in found] == [(month, reason, 1, 100.0, score) for month, (_, reason, score) in zip(months, SURVEYS)]


def test_reasons_refuse_a_table_without_surveys(spark):
    with pytest.raises(MissingColumnsError):
        cancellation_reason_report(renamed(source_frame(spark, [])).drop("cancellationReason"))


def test_later_events_never_change_a_risk(spark, data_root):
    cutoff = dt.datetime(2024, 10, 1)
    events = table_events(spark, os.path.join(data_root, "odd"))
    risks = {r.user_id: r for r in churn_risk_scores(events, cutoff).collect()}
    before = {r.user_id: r for r in churn_risk_scores(events.where(F.col("event_ts") < F.lit("2024-10-01").cast("timestamp_ntz")), cutoff).collect()}
    assert {u: r.risk for u, r in risks.items()} == {u: r.risk for u, r in before.items()}
    assert not any(r.cancelled for r in before.values())
    mean = lambda outcome: sum(r.risk for r in risks.values() if r.cancelled == outcome) / sum(r.cancelled == outcome for r in risks.values())
    assert mean(True) > 1.5 * mean(False)
    assert all(0 <= r.risk <= 1 for r in risks.values())


def test_risk_is_for_users_who_have_not_cancelled(spark):
    event = lambda id, user, kind, day: {"id": id, "userID": user, "type": kind, "dateUTC": f"{day} 00:00:00"}
    rows = [
        event(1, 1, "new", "2024-09-01"), event(2, 1, " Cancelled ", "2024-10-01"),
        event(3, 2, "new", "2024-09-01"), event(4, 2, "cancelled", "2024-12-30"),
        event(5, 3, "new", "2024-09-01"), event(6, 3, "cancelled", "2024-09-30"),
        event(7, 4, "new", "2024-10-01"), event(8, None, "new", "2024-09-01"),
        event(9, 5, None, "2023-01-01"), event(10, 5, "canceled", "2024-11-01"),
    ]
    score = lambda records: {r.user_id: (r.risk, r.cancelled) for r in churn_risk_scores(renamed(source_frame(spark, records)), "2024-10-01 00:00:00").collect()}
    found = score(rows)
    assert {user: cancelled for user, (_, cancelled) in found.items()} == {1: True, 2: False, 5: False}
    # Nobody cancelled in the year before, so all share one risk; with an outcome of each kind there is a model.
    assert len({risk for risk, _ in found.values()}) == 1
    modelled = score([*rows, event(11, 6, "new", "2024-01-01"), event(12, 6, "cancelled", "2024-05-01")])
    assert modelled.keys() == found.keys() and all(0 < risk < 1 for risk, _ in modelled.values())
    assert score([]) == {}


def test_backtest_measures_a_step_in_revenue(spark):
    # 100 a day for sixty days, then 140 a day for thirty: forecasts made before the step miss it by 40 a day.
    first = dt.date(2024, 1, 1)
    rows = [
        {"id": i, "userID": i, "type": "renewed", "dateUTC": f"{day} 00:00:00", "lastPaymentReceivedOn": f"{day} 10:00:00", "lastAmountPaidEUR": 100 if i < 60 else 140}
        for i, day in enumerate(first + dt.timedelta(days=i) for i in range(90))
    ]
    found = revenue_forecast_backtest(FC.forecast_input(renamed(source_frame(spark, rows))), trees=2)
    errors = {(r.cutoff, r.series): tuple(r)[2:] for r in found.collect()}
    early, late = first + dt.timedelta(days=29), first + dt.timedelta(days=59)
    assert errors.keys() == {(c, s) for c in (early, late) for s in ("new", "renewed", "upgraded", "total")}
    for series in ("renewed", "total"):
        assert errors[early, series] == pytest.approx((3000, 0, 0, 0), abs=0.5)
        assert errors[late, series] == pytest.approx((4200, 40, 40, 40), abs=0.5)
    assert errors[late, "new"] == pytest.approx((0, 0, 0, 0))


def test_backtest_forecasts_from_the_cutoff_on(spark, data_root):
    """Without payments on the cutoff itself, forecasts still cover the days right after it."""
    events = table_events(spark, os.path.join(data_root, "odd"))
    values = FC.forecast_input(events).where("day < date'2024-06-01'")
    forecast = FC.weekly_trend_revenue_forecast(values, 30, F.lit(dt.date(2024, 6, 5)))
    assert forecast.agg(F.min("day"), F.max("day")).first() == (dt.date(2024, 6, 6), dt.date(2024, 7, 5))


def test_backtest_of_an_empty_table(spark):
    assert revenue_forecast_backtest(FC.forecast_input(renamed(source_frame(spark, [])))).count() == 0
