"""Hand-checked results on twelve small events with ties, NULLs and odd spellings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import edge_records, source_frame
from subscope.operators import lifecycle as L
from subscope.operators import overview as O
from subscope.operators import reports as R
from subscope.operators.filters import MissingColumnsError, filter_date_range, flag_paid
from subscope.sources.events import canonical_columns, dated_rows

AS_OF = "2024-06-01 00:00:00"
D = dt.date


@pytest.fixture(scope="module")
def events(spark):
    return canonical_columns(dated_rows(source_frame(spark, edge_records()))).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_scan_drops_undated_rows(events):
    assert events.count() == 11
    assert 12 not in [r.event_id for r in events.select("event_id").collect()]


def test_end_bound_is_midnight(events):
    ids = [r.event_id for r in filter_date_range(events, end="2024-01-03").collect()]
    assert ids == [1]


def test_paid_flags(events):
    flags = flag_paid(events)
    assert flags.where("is_paid_type").count() == 6
    settled = [r.event_id for r in flags.where("is_settled").collect()]
    assert len(settled) == 5 and 5 not in settled


def test_type_counts(events):
    assert one(O.type_counts(events)) == {"total": 11, "new": 4, "trial": 1, "renewed": 1, "upgraded": 1,
                                          "cancelled": 2}


def test_monthly_grid(events):
    grid = O.monthly_type_counts(events).collect()
    assert len(grid) == 32
    assert sum(r.events for r in grid) == 10
    assert all(r.events == 0 for r in grid if r.month == "2024-03")


def test_country_and_package_shares(events):
    assert {r.country: r.events for r in O.country_share(events).collect()} == {"DE": 5, "FR": 4, "NL": 1,
                                                                                "Unknown": 1}
    assert one(O.package_counts(events)) == {"total": 11, "premium": 4, "professional": 1, "standard": 4}
    shares = {r.package: r.events for r in O.package_share(events).collect()}
    assert shares == {"Premium": 2, "premium": 2, "Professional": 1, "Standard": 4}


def test_settled_summary(events):
    s = one(O.settled_summary(events))
    assert (s["settled_events"], float(s["revenue"]), s["new"], s["renewed"], s["upgraded"]) == (5, 450.0, 4, 0, 1)
    assert one(O.settled_summary(events, types=["trial"]))["settled_events"] == 0


def test_revenue_reports(events):
    days = {r.day: float(r.revenue) for r in R.daily_revenue(events).collect()}
    assert days == {D(2024, 1, 1): 100.0, D(2024, 1, 4): 100.0, D(2024, 2, 10): 250.0, D(2024, 2, 29): 0.0}
    months = {r.month: r for r in R.monthly_revenue_report(events).collect()}
    jan, feb = months["2024-01"], months["2024-02"]
    assert float(jan.revenue) == 200 and jan.per_calendar_day == pytest.approx(200 / 31)
    assert jan.per_active_day == 100 and jan.best_day == D(2024, 1, 1) and jan.worst_day == D(2024, 1, 1)
    assert float(feb.revenue) == 250 and feb.per_calendar_day == pytest.approx(250 / 29)
    assert feb.per_active_day == 125 and feb.best_day == D(2024, 2, 10) and feb.worst_day == D(2024, 2, 29)
    s = one(R.revenue_summary(events))
    assert float(s["revenue"]) == 450 and s["span_days"] == 59 and s["per_active_day"] == 112.5


def test_country_revenue(events):
    countries = {r.country: r for r in R.country_revenue_report(events).collect()}
    assert float(countries["DE"].revenue) == 100 and float(countries["FR"].revenue) == 100
    assert countries["FR"].per_revenue_day == 100 and countries["FR"].worst_day == D(2024, 2, 29)
    assert one(R.country_revenue_summary(events))["top_country"] == "DE"


def test_volume_span_counts_elapsed_days(events):
    assert one(R.volume_summary(events))["span_days"] == 93


def test_paid_and_cancellation_shares(events):
    p = one(R.paid_summary(events))
    assert (p["paid"], p["events"]) == (6, 10)
    c = one(R.cancellation_summary(events))
    assert (c["cancellations"], c["events"]) == (2, 10)
    paid = {r.country: (r.paid, r.traffic) for r in R.country_paid_report(events).collect()}
    assert paid == {"DE": (3, 5), "FR": (2, 4)}
    cancelled = {r.country: (r.cancellations, r.traffic) for r in R.country_cancellation_report(events).collect()}
    assert cancelled == {"DE": (1, 5), "FR": (1, 4)}


def test_payments_summary(events):
    s = one(R.payments_summary(events))
    assert float(s["revenue"]) == 650 and s["active_days"] == 6


def test_user_lifetimes(events):
    users = {r.user_id: (r.status, r.duration_days) for r in L.user_lifetimes(events, AS_OF).collect()}
    expected = {2: ("Cancelled", 90.0), 3: ("Cancelled", 2.5), 5: ("Cancelled", 1.0), 1: ("Active", 151.0417),
                4: ("Active", 111.5), 6: ("Active", 92.75), 7: ("Active", 58.9792)}
    assert set(users) == set(expected)
    for uid, (status, days) in expected.items():
        assert users[uid][0] == status and users[uid][1] == pytest.approx(days, abs=1e-4)


def test_funnel_and_cancelled_stats(events):
    users = L.user_lifetimes(events, AS_OF)
    assert [r.users for r in L.survival_funnel(users).orderBy("threshold_days").collect()] == [7, 5, 5, 4, 0]
    s = one(L.cancelled_duration_stats(users))
    assert s["mean_days"] == pytest.approx(31.1667, abs=1e-4)
    assert (s["p25_days"], s["median_days"], s["p75_days"]) == (1.75, 2.5, 46.25)
    assert [r.duration_days for r in L.cancelled_duration_modes(users).collect()] == [1, 2, 90]


def test_cohort_matrix(events):
    users = L.user_lifetimes(events, AS_OF)
    matrix = {(r.cohort, r.month_on_book): round(r.retention_rate, 2)
              for r in L.cohort_retention_matrix(L.cohort_retention(users)).collect()}
    assert matrix == {("2024-01", 0): 66.67, ("2024-01", 1): 66.67, ("2024-01", 3): 33.33,
                      ("2024-02", 0): 100.0, ("2024-02", 1): 66.67, ("2024-02", 3): 66.67}


def test_conversion_delays(events):
    delays = {r.user_id: r.delay_days for r in L.conversion_delays(events).collect()}
    assert [round(delays[u], 4) for u in range(1, 8)] == [2, 0.25, 0, 0, 10, 0.5, 2]
    s = one(L.conversion_summary(L.conversion_delays(events)))
    assert s["mean_days"] == pytest.approx(2.1071, abs=1e-4) and s["median_days"] == 0.5
    assert s["median_label"] == "12h 0s" and s["max_label"] == "10.00 Days"


def test_reports_refuse_missing_columns(events):
    with pytest.raises(MissingColumnsError):
        R.monthly_revenue_report(events.drop("amount"))


def test_empty_input_keeps_schema_and_zero_summary(events):
    empty = events.where("false")
    assert R.monthly_revenue_report(empty).count() == 0
    s = one(R.revenue_summary(empty))
    assert float(s["revenue"]) == 0 and s["span_days"] == 0 and s["best_day"] is None
    assert one(L.conversion_summary(L.conversion_delays(empty)))["users"] == 0


def test_grids_span_rows_without_a_type(spark, events):
    # Made-up event without a type, a month after every other event.
    late = canonical_columns(source_frame(spark, [{"id": 99, "userID": 9, "dateUTC": "2024-05-20 10:00:00"}]))
    both = events.unionByName(late)
    days = O.daily_type_counts(both)
    assert days.agg(F.max("day")).first()[0] == D(2024, 5, 20)
    assert days.where(F.col("day") == D(2024, 5, 20)).agg(F.sum("events")).first()[0] == 0
    months = {r.month for r in O.monthly_type_counts(both).collect()}
    assert "2024-05" in months


def test_wide_retention_and_month_order(events):
    users = L.user_lifetimes(events, AS_OF)
    wide = L.retention_table(L.cohort_retention_matrix(L.cohort_retention(users)))
    assert wide.columns == ["cohort", "0", "1", "3"]
    assert [r.month for r in O.available_months(events, newest_first=True).collect()] == [
        "2024-04", "2024-02", "2024-01"]


def test_filter_options_paid_only(events):
    types = {r.value: r.label for r in O.filter_options(events, paid_only=True).collect() if r.dimension == "type"}
    assert types == {"new": "New", "New": "New", "renewed": "Renewed", "upgraded": "Upgraded"}
    countries = {r.value for r in O.filter_options(events).collect() if r.dimension == "country"}
    assert countries == {"DE", "FR", "NL"}


def test_day_grid_runs_over_given_bounds(events):
    grid = O.daily_type_counts(events, {"start": "2024-01-01", "end": "2024-01-10", "types": ["new", "trial"]})
    rows = grid.collect()
    assert {r.type for r in rows} == {"new", "trial"}
    assert len(rows) == 20 and min(r.day for r in rows) == D(2024, 1, 1) and max(r.day for r in rows) == D(2024, 1, 10)
    assert sum(r.events for r in rows) == 2


def test_settled_summary_with_type_selection_and_filters(events):
    s = one(O.settled_summary(events, {"countries": ["DE"]}, types=["NEW", "renewed"]))
    assert (s["settled_events"], float(s["revenue"]), s["new"], s["renewed"], s["upgraded"]) == (2, 100.0, 2, 0, 0)


def test_coerce_types_defaults_and_text(spark):
    from subscope.sources.events import coerce_types

    # Made-up text row with an offset timestamp and a comma amount.
    df = spark.createDataFrame([("1", "2024-01-03T12:00:00+02:00", "49,00")],
                               "event_id string, event_ts string, amount string")
    r = one(coerce_types(df))
    assert r["event_ts"] == dt.datetime(2024, 1, 3, 10) and r["amount"] is None
    assert r["event_type"] == "Unknown" and r["package"] == "Unknown" and float(r["list_price"]) == 0
