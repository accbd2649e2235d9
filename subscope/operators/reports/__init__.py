"""Two-level reports: daily measures rolled up by month, by country or overall."""

from subscope.operators.reports.revenue import (
    country_revenue_report,
    country_revenue_summary,
    daily_revenue,
    monthly_payments_report,
    monthly_revenue_report,
    payments_summary,
    revenue_summary,
)
from subscope.operators.reports.volume import (
    cancellation_summary,
    country_cancellation_report,
    country_cancellation_summary,
    country_paid_report,
    country_paid_summary,
    country_volume_report,
    country_volume_summary,
    daily_cancellations,
    daily_paid_volume,
    daily_volume,
    monthly_cancellation_report,
    monthly_paid_report,
    monthly_volume_report,
    paid_summary,
    volume_summary,
)

__all__ = [
    "cancellation_summary",
    "country_cancellation_report",
    "country_cancellation_summary",
    "country_paid_report",
    "country_paid_summary",
    "country_revenue_report",
    "country_revenue_summary",
    "country_volume_report",
    "country_volume_summary",
    "daily_cancellations",
    "daily_paid_volume",
    "daily_revenue",
    "daily_volume",
    "monthly_cancellation_report",
    "monthly_paid_report",
    "monthly_payments_report",
    "monthly_revenue_report",
    "monthly_volume_report",
    "paid_summary",
    "payments_summary",
    "revenue_summary",
    "volume_summary",
]
