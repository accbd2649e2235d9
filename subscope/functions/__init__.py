"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation.
"""

from subscope.functions.columns import (
    CANCELLED,
    PACKAGES,
    PAID_TYPES,
    STANDARD_TYPES,
    VOLUME_TYPE_ALIASES,
    day_label,
    extreme_day,
    fractional_days,
    is_paid_type,
    is_settled,
    month_key,
    month_length,
    normalized_type,
    ratio,
    span_days,
    title_words,
)

__all__ = [
    "CANCELLED",
    "PACKAGES",
    "PAID_TYPES",
    "STANDARD_TYPES",
    "VOLUME_TYPE_ALIASES",
    "day_label",
    "extreme_day",
    "fractional_days",
    "is_paid_type",
    "is_settled",
    "month_key",
    "month_length",
    "normalized_type",
    "ratio",
    "span_days",
    "title_words",
]
