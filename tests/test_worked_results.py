"""Results worked out by hand on the twelve small events, and on payments with a billing period."""

import datetime as dt

import pytest

from rows import edge_records, source_frame
from subscope.operators import forecast as FC
from subscope.operators import lifecycle as L
from subscope.operators import reports as R
from subscope.operators.lifecycle.subscribers import daily_subscribers
from subscope.operators.reports.value import cohort_lifetime_value, earned_revenue_by_month
from subscope.sources.events import canonical_columns, dated_rows

D = dt.date


@pytest.fixture(scope="module")
def events(spark):
    return canonical_columns(dated_rows(source_frame(spark, edge_records()))).cache()


@pytest.fixture(scope="module")
def users(events):
    return L.user_lifetimes(events, "2024-05-01 00:00:00").cache()


def rows(df, *columns):
    found = df.select(*columns) if columns else df
    return [tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in found.sort(found.columns[:2]).collect()]


def test_country_summaries(events):
    # From 1 January 23:00 to 2 April 05:00 are 91 whole days, and one more.
    assert rows(R.country_volume_summary(events)) == [(9, 92, 5, 1, 2, "DE", 2)]
    assert rows(R.country_paid_summary(events)) == [(5, 92, 2, "DE", 3, 2.5)]
    assert rows(R.country_cancellation_summary(events)) == [(2, 92, 2, "DE", 1, 1.0)]


def test_monthly_payments_count_unsettled_ones(events):
    found = rows(R.monthly_payments_report(events), "month", "revenue", "best_day", "worst_day")
    assert found == [("2024-01", 200.0, D(2024, 1, 1), D(2024, 1, 1)), ("2024-02", 350.0, D(2024, 2, 10), D(2024, 2, 29)), ("2024-03", 100.0, D(2024, 3, 3), D(2024, 3, 3))]


def test_lifetime_histogram(users):
    # Lifetimes run from 1 to 120.04 days, so a bin is 2.38 days wide; 1.0 and 2.5 days share the first one.
    assert rows(L.lifetime_histogram(users).where("users > 0"), "bin", "status", "users") == [
        (1, "Cancelled", 2), (12, "Active", 1), (26, "Active", 1), (34, "Active", 1), (38, "Cancelled", 1), (50, "Active", 1),
    ]
    assert rows(L.user_status_counts(users)) == [(4, 3)]


def test_every_cohort_has_every_month(users):
    rates = {}
    for cohort, _, size, lost, rate in rows(L.complete_cohort_retention(users)):
        assert rate == pytest.approx(100 - 100 * lost / size)
        rates.setdefault(cohort, []).append(lost)
    assert rates == {"2024-01": [1, 1, 1, 2], "2024-02": [0, 1, 1, 1], "2024-04": [0, 0, 0, 0]}


def test_revenue_history_fills_days(events):
    history = FC.revenue_history(FC.forecast_input(events))
    assert history.count() == 60  # 1 January to 29 February
    assert rows(history.where("total <> 0")) == [
        (D(2024, 1, 1), 100.0, 0.0, 0.0, 100.0), (D(2024, 1, 4), 100.0, 0.0, 0.0, 100.0), (D(2024, 2, 1), 0.0, 100.0, 0.0, 100.0), (D(2024, 2, 10), 0.0, 0.0, 250.0, 250.0),
    ]


def test_subscribers_join_and_leave(events):
    assert rows(daily_subscribers(events).where("joined + lost > 0")) == [
        (D(2024, 1, 1), 1, 1, 0), (D(2024, 1, 3), 2, 1, 0), (D(2024, 2, 10), 3, 1, 0), (D(2024, 2, 29), 5, 2, 0), (D(2024, 4, 2), 3, 0, 2),
    ]


def test_cohort_value_per_user(events):
    assert rows(cohort_lifetime_value(events)) == [("2024-01", 0, 2, 2, 200.0, 100.0), ("2024-01", 1, 2, 0, 0.0, 100.0), ("2024-02", 0, 2, 2, 250.0, 125.0)]


def test_payments_earn_over_their_period(spark):
    # Made-up payments: 30 days from 16 January, 16 of them in January, and one whose period ends before it starts.
    paid = {"userID": 1, "type": "new", "dateUTC": "2024-01-10 00:00:00", "lastPaymentReceivedOn": "2024-01-10 08:00:00"}
    table = source_frame(spark, [
        {**paid, "id": 1, "lastAmountPaidEUR": "100.00", "currentSubsStartDate": "2024-01-16 09:00:00", "currentSubsEndDate": "2024-02-15 09:00:00"},
        {**paid, "id": 2, "lastAmountPaidEUR": "-7.00", "currentSubsStartDate": "2024-03-01 00:00:00", "currentSubsEndDate": "2024-02-01 00:00:00"},
    ])
    assert rows(earned_revenue_by_month(canonical_columns(table))) == [("2024-01", 93.0, 46.33, 46.67), ("2024-02", 0.0, 46.67, 0.0)]
