"""Row selections shared by the reports: required columns, date, month and dimension filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.functions import PAID_TYPES, is_paid_type, is_settled, month_key


class MissingColumnsError(ValueError):
    """A report was asked to run on a table that lacks columns it needs."""


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Refuse to run when any required column is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def complete_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows with a value in every required column; raises if a column is absent.

    Written as plain ``IS NOT NULL`` predicates so they reach the Parquet scan.
    """
    require_columns(df, required)
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _midnight(bound: str | dt.date | dt.datetime) -> Column:
    if isinstance(bound, dt.datetime):
        bound = bound.date()
    return F.to_timestamp_ntz(F.lit(str(bound)[:10]), F.lit("yyyy-MM-dd"))


def filter_date_range(
    df: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    ts_col: str = "event_ts",
    whole_end_day: bool = False,
) -> DataFrame:
    """``start <= ts <= end``; each bound optional and taken at midnight.

    By default events later on the end date are out, as the daily report pages
    filter; ``whole_end_day`` keeps that whole day instead.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts_col) >= _midnight(start))
    if end is not None:
        upper = _midnight(end)
        cond = cond & ((F.col(ts_col) < F.timestamp_add("DAY", F.lit(1), upper)) if whole_end_day else (F.col(ts_col) <= upper))
    return df.where(cond) if (start is not None or end is not None) else df


def month_ranges(months: Sequence[str], ts_col: str = "event_ts") -> Column:
    """Membership in ``yyyy-MM`` months written as ORed half-open ranges, so it reaches the scan."""
    cond = F.lit(False)
    for m in sorted(set(months)):
        first = dt.date(int(m[:4]), int(m[5:7]), 1)
        nxt = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
        lo = F.to_timestamp_ntz(F.lit(first.isoformat()), F.lit("yyyy-MM-dd"))
        hi = F.to_timestamp_ntz(F.lit(nxt.isoformat()), F.lit("yyyy-MM-dd"))
        cond = cond | ((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))
    return cond


def filter_months(df: DataFrame, months: Sequence[str] | None = None, ts_col: str = "event_ts") -> DataFrame:
    """Events whose month, as ``yyyy-MM``, is in ``months``; empty or None means all."""
    if not months:
        return df
    return df.where(month_ranges(months, ts_col))


def filter_dimensions(
    df: DataFrame,
    countries: Sequence[str] | None = None,
    types: Sequence[str] | None = None,
) -> DataFrame:
    """Exact, case-sensitive membership on raw country and type; an empty list means no filter."""
    if countries:
        df = df.where(F.col("country").isin(*countries))
    if types:
        df = df.where(F.col("event_type").isin(*types))
    return df


def apply_filters(
    df: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    months: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
    types: Sequence[str] | None = None,
) -> DataFrame:
    """The optional report filters: midnight date bounds, months, countries and raw types."""
    df = filter_date_range(df, start, end)
    df = filter_months(df, months)
    return filter_dimensions(df, countries, types)


def flag_paid(df: DataFrame) -> DataFrame:
    """Add never-NULL ``is_paid_type`` and ``is_settled``."""
    return df.withColumns({"is_paid_type": is_paid_type(), "is_settled": is_settled()})


def paid_type_selection(types: Sequence[str] | None) -> tuple[str, ...]:
    """A type selection lower-cased and intersected with the paid types; None means all paid types."""
    if types is None:
        return PAID_TYPES
    chosen = {t.lower() for t in types}
    return tuple(t for t in PAID_TYPES if t in chosen)


def settled_events(df: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Settled rows, optionally of a selection of paid types; selecting only trial gives no rows."""
    chosen = paid_type_selection(types)
    return df.where(is_settled() & F.lower(F.col("event_type")).isin(*chosen)) if chosen else df.where(F.lit(False))


def with_month(df: DataFrame, ts_col: str = "event_ts", name: str = "month") -> DataFrame:
    return df.withColumn(name, month_key(F.to_date(F.col(ts_col))))
