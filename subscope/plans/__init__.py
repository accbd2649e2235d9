"""Jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, reads the event tables it needs from
``tables_dir`` and returns its result as a DataFrame.  ``JOBS`` names them all,
for the command line and for callers that pick a job by name.
"""

from __future__ import annotations

from subscope.plans import dashboard, forecast, lifecycle, overview, reports, sources

JOBS = {
    name: getattr(reports, name)
    for name in (
        "daily_revenue", "monthly_revenue_report", "revenue_summary", "country_revenue_report",
        "country_revenue_summary", "monthly_payments_report", "payments_summary", "daily_volume",
        "monthly_volume_report", "volume_summary", "country_volume_report", "country_volume_summary",
        "daily_paid_volume", "monthly_paid_report", "paid_summary", "country_paid_report",
        "country_paid_summary", "daily_cancellations", "monthly_cancellation_report",
        "cancellation_summary", "country_cancellation_report", "country_cancellation_summary", "yearly_revenue_bridge",
        "cohort_lifetime_value", "earned_revenue_by_month", "cancellation_reason_report",
    )
}
JOBS.update({
    name: getattr(overview, name)
    for name in (
        "filter_options", "available_months", "paid_flags", "date_filtered_events", "month_filtered_events",
        "type_counts", "daily_type_counts", "monthly_type_counts", "country_share", "package_counts",
        "package_share", "settled_summary", "daily_settled_counts", "monthly_settled_counts",
        "settled_share_summary", "daily_settled_share", "monthly_settled_share",
    )
})
JOBS.update({
    name: getattr(lifecycle, name)
    for name in (
        "user_lifetimes", "survival_funnel", "cancelled_duration_stats", "cancelled_duration_modes",
        "user_status_counts", "cohort_retention", "cohort_retention_matrix", "lifetime_histogram",
        "longest_lifetimes", "approx_cancelled_duration_quantiles", "conversion_delays", "conversion_summary",
        "conversion_histogram", "fastest_conversions", "approx_conversion_delay_quantiles",
        "subscription_durations", "duration_summary", "duration_histogram", "longest_subscriptions",
        "approx_duration_quantiles", "lifetime_survival_curve", "acquisition_funnel", "complete_cohort_retention",
        "daily_subscribers", "churn_risk_scores",
    )
})
JOBS.update({
    name: getattr(forecast, name)
    for name in (
        "paid_amount_outlier_bounds", "revenue_history", "list_price_revenue_history", "weekly_trend_forecast", "seasonal_revenue_forecast",
        "country_type_trend_forecast", "forecast_totals", "forecast_timeline", "volume_history",
        "volume_forecast", "churn_history", "churn_forecast", "churn_forecast_summary", "revenue_features",
        "boosted_revenue_forecast", "forest_revenue_forecast", "forest_revenue_history", "daily_histories",
        "revenue_forecast_backtest",
    )
})
JOBS.update({
    name: getattr(sources, name)
    for name in (
        "load_subscription_events", "coerce_exported_events", "export_monthly_volume_report",
        "full_refresh_snapshot", "merge_event_changes", "current_monthly_revenue_report",
        "event_version_history", "daily_summary_refresh", "ingest_event_export", "event_table_audit", "billing_reconciliation",
    )
})
JOBS["dashboard_snapshot_reports"] = dashboard.dashboard_snapshot_reports
