"""Refresh the snapshot, then write every report, lifecycle and forecast table from it in one run.

The current table (snapshot plus change feed) is written once.  Every report,
overview, volume and churn table rolls up from one daily summary of it, revenue
forecasts share one table of counted payments, and lifecycle tables share one
row per user.  So events are scanned about ten times, however many tables are
written.  Each output is written as its own Parquet table under one folder, and the
job returns one row per table written.  The backtest of revenue forecasts isn't among them: it
fits nine more models, and is run when a forecast is chosen.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from subscope.operators import forecast as FC
from subscope.operators import lifecycle as L
from subscope.operators import overview as O
from subscope.operators import reports as R
from subscope.operators.forecast.history import paid_values
from subscope.operators.lifecycle.acquisition import acquisition_funnel
from subscope.operators.lifecycle.risk import churn_risk_scores
from subscope.operators.lifecycle.subscribers import daily_subscribers
from subscope.operators.reports.bridge import yearly_revenue_bridge
from subscope.operators.reports.reasons import cancellation_reason_report
from subscope.operators.reports.value import cohort_lifetime_value, earned_revenue_by_month
from subscope.operators.summary import daily_summary
from subscope.plans.lifecycle import AS_OF, RISK_CUTOFF
from subscope.plans.sources import current_events, workspace
from subscope.session import materialize
from subscope.sources.events import canonical_columns

HORIZON = 30
DEFAULT_CONCURRENT_WRITES = 4


def dashboard_tables(events: DataFrame, with_trees: bool = True) -> dict[str, Callable[[], DataFrame]]:
    """Every dashboard table, by name, as a builder over the prepared event table."""
    # The per-user tables feed several outputs each; they are stored once.
    users = materialize(L.user_lifetimes(events, AS_OF))
    delays = materialize(L.conversion_delays(events))
    durations = materialize(L.subscription_durations(events, AS_OF))
    # Reports, overviews, volume and churn roll up from one summary, and revenue forecasts from counted values.
    summary = materialize(daily_summary(events))
    rows = paid_values(FC.forecast_input(events), ("country", "day"))
    tables: dict[str, Callable[[], DataFrame]] = {
        name: (lambda f=getattr(R, name): f(summary)) for name in R.__all__
    }
    tables.update({
        "filter_options": lambda: O.filter_options(summary),
        "available_months": lambda: O.available_months(summary),
        "type_counts": lambda: O.type_counts(summary),
        "daily_type_counts": lambda: O.daily_type_counts(summary),
        "monthly_type_counts": lambda: O.monthly_type_counts(summary),
        "country_share": lambda: O.country_share(summary),
        "package_counts": lambda: O.package_counts(summary),
        "package_share": lambda: O.package_share(summary),
        "settled_summary": lambda: O.settled_summary(summary),
        "daily_settled_counts": lambda: O.daily_settled_counts(summary),
        "monthly_settled_counts": lambda: O.monthly_settled_counts(summary),
        "settled_share_summary": lambda: O.settled_share_summary(summary),
        "daily_settled_share": lambda: O.daily_settled_share(summary),
        "monthly_settled_share": lambda: O.monthly_settled_share(summary),
        "user_lifetimes": lambda: users,
        "survival_funnel": lambda: L.survival_funnel(users),
        "cancelled_duration_stats": lambda: L.cancelled_duration_stats(users),
        "cancelled_duration_modes": lambda: L.cancelled_duration_modes(users),
        "user_status_counts": lambda: L.user_status_counts(users),
        "cohort_retention": lambda: L.cohort_retention(users),
        "cohort_retention_matrix": lambda: L.cohort_retention_matrix(L.cohort_retention(users)),
        "lifetime_histogram": lambda: L.lifetime_histogram(users),
        "longest_lifetimes": lambda: L.longest_lifetimes(users),
        "conversion_delays": lambda: delays,
        "conversion_summary": lambda: L.conversion_summary(delays),
        "conversion_histogram": lambda: L.conversion_histogram(delays),
        "fastest_conversions": lambda: L.fastest_conversions(delays),
        "subscription_durations": lambda: durations,
        "duration_summary": lambda: L.duration_summary(durations),
        "duration_histogram": lambda: L.duration_histogram(durations),
        "longest_subscriptions": lambda: L.longest_subscriptions(durations),
        "approx_cancelled_duration_quantiles": lambda: L.approx_cancelled_duration_quantiles(users),
        "approx_conversion_delay_quantiles": lambda: L.approx_quartiles(delays, "delay_days"),
        "approx_duration_quantiles": lambda: L.approx_quartiles(durations, "duration_days"),
        "paid_amount_outlier_bounds": lambda: FC.paid_amount_outlier_bounds(rows),
        "revenue_history": lambda: FC.revenue_history(rows),
        "weekly_trend_forecast": lambda: FC.weekly_trend_revenue_forecast(rows, HORIZON),
        "seasonal_revenue_forecast": lambda: FC.seasonal_revenue_forecast(rows, HORIZON),
        "country_type_trend_forecast": lambda: FC.country_type_trend_forecast(rows, HORIZON),
        "volume_history": lambda: FC.volume_history(summary),
        "volume_forecast": lambda: FC.volume_forecast(summary, HORIZON),
        "churn_history": lambda: FC.churn_history(summary),
        "churn_forecast": lambda: FC.churn_forecast(summary, HORIZON),
        "churn_forecast_summary": lambda: FC.churn_forecast_summary(FC.churn_forecast(summary, HORIZON)),
        "revenue_features": lambda: FC.revenue_features(rows, HORIZON),
        "list_price_revenue_history": lambda: FC.revenue_history(FC.forecast_input(events.drop("amount"))),
        "daily_histories": lambda: FC.daily_histories(events),
        "complete_cohort_retention": lambda: L.complete_cohort_retention(users),
        "lifetime_survival_curve": lambda: L.lifetime_survival_curve(users),
        "acquisition_funnel": lambda: acquisition_funnel(events),
        "daily_subscribers": lambda: daily_subscribers(events),
        "churn_risk_scores": lambda: churn_risk_scores(events, RISK_CUTOFF),
        "cancellation_reason_report": lambda: cancellation_reason_report(events),
        "yearly_revenue_bridge": lambda: yearly_revenue_bridge(events),
        "cohort_lifetime_value": lambda: cohort_lifetime_value(events),
        "earned_revenue_by_month": lambda: earned_revenue_by_month(events),
    })
    tables["forecast_totals"] = lambda: FC.forecast_totals(FC.weekly_trend_revenue_forecast(rows, HORIZON))
    tables["forecast_timeline"] = lambda: FC.revenue_timeline(rows, HORIZON)
    groups = materialize(FC.forest_input(events))
    tables["forest_revenue_history"] = lambda: FC.forest_history(groups)
    if with_trees:
        tables["boosted_revenue_forecast"] = lambda: FC.boosted_revenue_forecast(FC.revenue_features(rows, HORIZON))
        tables["forest_revenue_forecast"] = lambda: FC.forest_revenue_forecast(groups, HORIZON)
    return tables


def write_dashboard(events: DataFrame, folder: str, with_trees: bool = True,
                    concurrent: int = DEFAULT_CONCURRENT_WRITES) -> list[tuple[str, str]]:
    """Write every dashboard table under ``folder``; returns (name, path) pairs sorted by name.

    The tables are independent, so ``concurrent`` of them are submitted at
    once from driver threads; Spark schedules their tasks side by side.
    """

    def write(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, str]:
        name, build = item
        path = f"{folder.rstrip('/')}/{name}"
        build().write.mode("overwrite").parquet(path)
        return name, path

    tables = dashboard_tables(events, with_trees)
    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        written = list(pool.map(write, tables.items()))
    return sorted(written)


def dashboard_snapshot_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh and merge the snapshot, write every dashboard table, and list them with row counts."""
    events = canonical_columns(current_events(spark, tables_dir, "dashboard"))
    written = write_dashboard(events, workspace(spark, tables_dir, "dashboard/tables"))
    listing = None
    for name, path in written:
        counted = spark.read.parquet(path).groupBy().count().selectExpr(f"'{name}' AS table_name", f"'{path}' AS path",
                                                                         "count AS row_count")
        listing = counted if listing is None else listing.unionByName(counted)
    return listing
