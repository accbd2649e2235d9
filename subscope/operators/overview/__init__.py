"""Overview counts behind the daily and monthly dashboard pages.

Every operator takes the prepared event table and the optional report filters
(midnight date bounds, months, exact countries, exact raw types).  Counts are
single hash aggregations with map-side partial aggregation; shares divide by a
total taken from the already aggregated table, which has one row per group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import PACKAGES, STANDARD_TYPES, is_paid_type, is_settled, month_key, ratio, title_words
from subscope.operators.filters import apply_filters, paid_type_selection
from subscope.operators.summary import count_events, counted
from subscope.schema import MONEY_SUM
from subscope.session import materialize


def _filtered(df: DataFrame, filters: dict | None) -> DataFrame:
    return counted(apply_filters(df, **(filters or {})))


def _lower_is(col: str, word: str) -> Column:
    return F.coalesce(F.lower(F.col(col)) == F.lit(word), F.lit(False))


def _share_of_total(grouped: DataFrame, count_col: str) -> Column:
    # ``grouped`` holds one row per group, so the total is a sum over a small table.
    return ratio(F.col(count_col), F.sum(count_col).over(Window.partitionBy()), 100.0)


def filter_options(df: DataFrame, paid_only: bool = False) -> DataFrame:
    """Distinct non-NULL countries and raw types with display labels.

    Values are exact, so ``New``, ``new`` and `` new `` are three options.
    Type labels capitalise each blank-separated word.
    """
    pairs = df.select(
        F.explode(
            F.array(
                F.struct(F.lit("country").alias("dimension"), F.col("country").alias("value")),
                F.struct(F.lit("type").alias("dimension"), F.col("event_type").alias("value")),
            )
        ).alias("p")
    ).select("p.dimension", "p.value")
    pairs = pairs.where(F.col("value").isNotNull())
    if paid_only:
        pairs = pairs.where((F.col("dimension") == "country") | is_paid_type(F.col("value")))
    distinct = pairs.distinct()
    return distinct.select(
        "dimension", "value",
        F.when(F.col("dimension") == "type", title_words(F.col("value"))).otherwise(F.col("value")).alias("label"),
    )


def available_months(df: DataFrame, newest_first: bool | None = None) -> DataFrame:
    """Months with events as ``yyyy-MM`` with long (``January 2023``) and short (``Jan 2023``) labels.

    ``newest_first`` orders the picker list (True newest first, False oldest
    first); by default the rows are left unordered.
    """
    months = df.select(F.trunc(F.to_date("event_ts"), "month").alias("first")).distinct()
    out = months.select(
        month_key("first").alias("month"),
        F.date_format("first", "MMMM yyyy").alias("label"),
        F.date_format("first", "MMM yyyy").alias("short_label"),
    )
    if newest_first is None:
        return out
    return out.orderBy(F.desc("month") if newest_first else F.asc("month"))


def paid_flags(df: DataFrame) -> DataFrame:
    """Per event: never-NULL paid-type and settled flags."""
    return df.select("event_id", is_paid_type().alias("is_paid_type"), is_settled().alias("is_settled"))


def filtered_event_ids(
    df: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    months: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
    types: Sequence[str] | None = None,
) -> DataFrame:
    """Ids of events that pass the report filters."""
    return apply_filters(df, start, end, months, countries, types).select("event_id")


def type_counts(df: DataFrame, filters: dict | None = None) -> DataFrame:
    """Total rows and rows of each standard type by lower-cased, untrimmed type."""
    rows = _filtered(df, filters)
    return rows.agg(
        count_events().alias("total"), *[count_events(_lower_is("event_type", t)).alias(t) for t in STANDARD_TYPES]
    )


def _grid_types(sparse: DataFrame, filters: dict | None) -> DataFrame:
    selected = (filters or {}).get("types")
    if selected:
        spark = sparse.sparkSession
        return spark.createDataFrame([(t,) for t in sorted(set(selected))], "type string")
    return sparse.select("type").distinct()


def daily_type_counts(df: DataFrame, filters: dict | None = None) -> DataFrame:
    """Rows per day and raw type on a complete, zero-filled grid.

    Days run over the given date bounds, else from the first to the last event
    date of all rows (rows without a type included, though they count in no
    cell); types are those selected, else every non-NULL type seen.  The
    sparse (day, type) counts are written once to the checkpoint folder; the
    grid bounds, the type list and the fill all read that calendar-sized copy.
    """
    filters = filters or {}
    rows = _filtered(df, filters)
    sparse = materialize(rows.groupBy(F.to_date("event_ts").alias("day"), F.col("event_type").alias("type")).agg(
        count_events().alias("events")
    ))
    first = F.to_date(F.lit(str(filters["start"])[:10])) if filters.get("start") else sparse.select(F.min("day")).scalar()
    last = F.to_date(F.lit(str(filters["end"])[:10])) if filters.get("end") else sparse.select(F.max("day")).scalar()
    typed = sparse.where(F.col("type").isNotNull())
    grid = _grid_types(typed, filters).select(
        F.explode(F.sequence(first, last)).alias("day"), "type"
    ).where(F.col("day").isNotNull())
    return grid.join(typed, ["day", "type"], "left").select(
        "day", "type", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )


def monthly_type_counts(df: DataFrame, filters: dict | None = None) -> DataFrame:
    """Rows per month and raw type on a complete, zero-filled grid from the first to the last month.

    The month range covers all rows, rows without a type included.
    """
    filters = filters or {}
    rows = _filtered(df, filters)
    sparse = materialize(rows.groupBy(
        F.trunc(F.to_date("event_ts"), "month").alias("first"), F.col("event_type").alias("type")
    ).agg(count_events().alias("events")))
    lo = sparse.select(F.min("first")).scalar()
    hi = sparse.select(F.max("first")).scalar()
    typed = sparse.where(F.col("type").isNotNull())
    grid = _grid_types(typed, filters).select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("first"), "type"
    )
    return grid.join(typed, ["first", "type"], "left").select(
        month_key("first").alias("month"), "type", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )


def country_share(df: DataFrame, filters: dict | None = None) -> DataFrame:
    """Rows and percent share per exact country; NULL country becomes ``Unknown``."""
    rows = _filtered(df, filters)
    grouped = rows.groupBy(F.coalesce("country", F.lit("Unknown")).alias("country")).agg(
        count_events().alias("events")
    )
    return grouped.select("country", "events", _share_of_total(grouped, "events").alias("percent"))


def package_counts(df: DataFrame, filters: dict | None = None) -> DataFrame:
    """Total rows and rows of each standard package, ignoring case but not white space."""
    rows = _filtered(df, filters)
    return rows.agg(
        count_events().alias("total"), *[count_events(_lower_is("package", p)).alias(p) for p in PACKAGES]
    )


def package_share(df: DataFrame, filters: dict | None = None) -> DataFrame:
    """Rows and percent share per exact package name; rows without a package are left out."""
    rows = _filtered(df, filters).where(F.col("package").isNotNull())
    grouped = rows.groupBy("package").agg(count_events().alias("events"))
    return grouped.select("package", "events", _share_of_total(grouped, "events").alias("percent"))


def _settled(df: DataFrame, filters: dict | None, types: Sequence[str] | None = None) -> DataFrame:
    chosen = paid_type_selection(types or None)
    rows = _filtered(df, filters)
    if not chosen:
        return rows.where(F.lit(False))
    return rows.where(is_settled() & F.lower(F.col("event_type")).isin(*chosen))


def settled_summary(df: DataFrame, filters: dict | None = None, types: Sequence[str] | None = None) -> DataFrame:
    """Settled rows: count, exact revenue (NULL amounts as 0) and split by paid type.

    A ``types`` selection is lower-cased and intersected with the paid types.
    """
    rows = _settled(df, filters, types)
    return rows.agg(
        count_events().alias("settled_events"),
        F.coalesce(F.sum(F.coalesce("amount", F.lit(0))), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        *[count_events(_lower_is("event_type", t)).alias(t) for t in ("new", "renewed", "upgraded")],
    )


def daily_settled_counts(df: DataFrame, filters: dict | None = None) -> DataFrame:
    """Settled rows per calendar date of the event (not of the payment)."""
    return _settled(df, filters).groupBy(F.to_date("event_ts").alias("day")).agg(
        count_events().alias("settled_events")
    )


def monthly_settled_counts(df: DataFrame, filters: dict | None = None) -> DataFrame:
    """Settled rows per event month."""
    return _settled(df, filters).groupBy(month_key(F.to_date("event_ts")).alias("month")).agg(
        count_events().alias("settled_events")
    )


def _settled_share_measures() -> list[Column]:
    return [count_events().alias("events"), count_events(is_settled()).alias("settled_events")]


def settled_share_summary(df: DataFrame, filters: dict | None = None) -> DataFrame:
    """All rows against settled rows: counts, settled percent and settled revenue."""
    rows = _filtered(df, filters)
    out = rows.agg(
        *_settled_share_measures(),
        F.coalesce(F.sum(F.when(is_settled(), F.coalesce("amount", F.lit(0)))), F.lit(0)).cast(MONEY_SUM).alias(
            "settled_revenue"
        ),
    )
    return out.select("events", "settled_events", ratio("settled_events", "events", 100.0).alias("settled_percent"),
                      "settled_revenue")


def daily_settled_share(df: DataFrame, filters: dict | None = None) -> DataFrame:
    """Per event date: all rows, settled rows and settled percent."""
    out = _filtered(df, filters).groupBy(F.to_date("event_ts").alias("day")).agg(*_settled_share_measures())
    return out.select("day", "events", "settled_events", ratio("settled_events", "events", 100.0).alias("settled_percent"))


def monthly_settled_share(df: DataFrame, filters: dict | None = None) -> DataFrame:
    """Per event month: all rows, settled rows and settled percent."""
    out = _filtered(df, filters).groupBy(month_key(F.to_date("event_ts")).alias("month")).agg(
        *_settled_share_measures()
    )
    return out.select("month", "events", "settled_events",
                      ratio("settled_events", "events", 100.0).alias("settled_percent"))
