"""User lifetimes, conversion delays, subscription durations and cohort retention.

Each view first keeps one row per user, each by its own rule:

* lifetimes: the row with the latest event time (highest id on ties);
* conversion delays: the row with the earliest subscription start (lowest id);
* subscription durations: the row with the latest subscription start (highest id).

The pick is a grouped ``max``/``min`` over a struct whose leading fields are
the ordering keys, not a window.  That is an aggregation with map-side partial
aggregation: a user holding a third of all rows is reduced to one row per
input partition before the shuffle instead of landing whole in one task.
All NULL user ids form one user, as grouping does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import fractional_days, month_key, ratio
from subscope.functions.quantiles import exact_quantile_columns
from subscope.session import materialize

SURVIVAL_THRESHOLDS: tuple[int, ...] = (0, 10, 30, 60, 365)
ACTIVE, CANCELLED_STATUS = "Active", "Cancelled"


def _as_of(as_of: str | dt.datetime | None) -> Column:
    if as_of is None:
        return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    return F.lit(str(as_of)).cast("timestamp_ntz")


def _started(df: DataFrame) -> DataFrame:
    return df.where(F.col("start_ts").isNotNull())


def _pick(df: DataFrame, order: Sequence[str], carry: Sequence[str], latest: bool) -> DataFrame:
    """One row per user: the row with the greatest (or least) ``order`` key."""
    key = F.struct(*[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)], *[F.col(c) for c in carry])
    agg = F.max(key) if latest else F.min(key)
    picked = df.groupBy("user_id").agg(agg.alias("r"))
    return picked.select("user_id", *[F.col(f"r.{c}").alias(c) for c in carry])


def _with_status(users: DataFrame, as_of: str | dt.datetime | None) -> DataFrame:
    end = F.coalesce(F.col("cancel_ts"), _as_of(as_of))
    return users.withColumns(
        {
            "status": F.when(F.col("cancel_ts").isNotNull(), F.lit(CANCELLED_STATUS)).otherwise(F.lit(ACTIVE)),
            "duration_days": F.greatest(fractional_days("start_ts", end), F.lit(0.0)),
        }
    )


def user_lifetimes(df: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """One row per user from their latest event: start, cancellation, status and lifetime in days.

    ``as_of`` ends the lifetime of users still active; it defaults to now.
    """
    users = _pick(_started(df), ["event_ts", "event_id"], ["company", "start_ts", "cancel_ts"], latest=True)
    return _with_status(users, as_of).select("user_id", "company", "start_ts", "cancel_ts", "status", "duration_days")


def survival_funnel(users: DataFrame, thresholds: Sequence[int] = SURVIVAL_THRESHOLDS) -> DataFrame:
    """Users whose duration is strictly above each threshold, and their percent of all users."""
    counts = users.agg(
        F.count(F.lit(1)).alias("all_users"),
        *[F.count_if(F.col("duration_days") > F.lit(float(t))).alias(f"above_{t}") for t in thresholds],
    )
    rows = F.array(*[F.struct(F.lit(t).alias("threshold_days"), F.col(f"above_{t}").alias("users")) for t in thresholds])
    return counts.select("all_users", F.explode(rows).alias("r")).select(
        F.col("r.threshold_days").cast("int").alias("threshold_days"),
        F.col("r.users").alias("users"),
        ratio(F.col("r.users"), F.col("all_users"), 100.0).alias("percent"),
    )


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def cancelled_duration_stats(users: DataFrame) -> DataFrame:
    """Cancelled users: count, mean, median and interpolated quartiles of duration; zeros if none.

    The quartiles are exact (see :mod:`subscope.functions.quantiles`) without
    buffering every user's duration in one task.
    """
    cancelled = materialize(users.where(F.col("status") == CANCELLED_STATUS).select("duration_days"))
    p25, median, p75 = exact_quantile_columns(cancelled, "duration_days", [0.25, 0.5, 0.75])
    out = cancelled.agg(F.count(F.lit(1)).alias("users"), F.avg("duration_days").alias("mean_days"))
    return out.select(
        "users", _zero(F.col("mean_days")).alias("mean_days"), _zero(median).alias("median_days"),
        _zero(p25).alias("p25_days"), _zero(p75).alias("p75_days"),
    )


def cancelled_duration_modes(users: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent whole-day durations of cancelled users (halves to even), smaller first on ties."""
    rounded = users.where(F.col("status") == CANCELLED_STATUS).select(
        F.bround("duration_days", 0).cast("bigint").alias("duration_days")
    )
    counts = rounded.groupBy("duration_days").agg(F.count(F.lit(1)).alias("users"))
    return counts.orderBy(F.desc("users"), F.asc("duration_days")).limit(k)


def user_status_counts(users: DataFrame) -> DataFrame:
    """Users with status Active and with status Cancelled."""
    return users.agg(
        F.count_if(F.col("status") == ACTIVE).alias("active_users"),
        F.count_if(F.col("status") == CANCELLED_STATUS).alias("inactive_users"),
    )


def lifetime_survival_curve(users: DataFrame) -> DataFrame:
    """Share of users still subscribed after each whole number of days (Kaplan-Meier).

    Active users count as at risk only for as long as they were seen.  Users are reduced to one row
    per day before the running values are taken.
    """
    days = users.groupBy(F.floor("duration_days").cast("int").alias("day")).agg(
        F.count("*").alias("ended"), F.count_if(F.col("status") == CANCELLED_STATUS).alias("cancelled")
    )
    at_risk = days.withColumn("at_risk", F.sum("ended").over(Window.orderBy(F.desc("day")))).where("cancelled > 0")
    survived = F.lit(1.0) - F.col("cancelled") / F.col("at_risk")
    return at_risk.select("day", "at_risk", "cancelled", (F.product(survived).over(Window.orderBy("day")) * 100).alias("survival_percent"))


def _months_on_book() -> Column:
    return (F.year("cancel_ts") - F.year("start_ts")) * 12 + (F.month("cancel_ts") - F.month("start_ts"))


def cohort_retention(users: DataFrame) -> DataFrame:
    """Cancellation-based retention per start-month cohort and months on book.

    Only pairs with a cancelled user appear; months on book may be negative
    when a cancellation precedes the start.
    """
    cohorts = users.withColumn("cohort", month_key(F.to_date("start_ts")))
    gone = F.col("status") == CANCELLED_STATUS
    counts = cohorts.groupBy("cohort", gone.alias("gone"), F.when(gone, _months_on_book()).cast("int").alias("month_on_book")).agg(
        F.count("user_id").alias("cancelled")
    )
    sized = counts.withColumn("cohort_size", F.sum("cancelled").over(Window.partitionBy("cohort")))
    running = Window.partitionBy("cohort").orderBy("month_on_book").rowsBetween(Window.unboundedPreceding, 0)
    joined = sized.where("gone").withColumn("running_cancelled", F.sum("cancelled").over(running))
    return joined.select(
        "cohort", "month_on_book", "cancelled", "cohort_size", "running_cancelled",
        (F.lit(100.0) - F.try_divide(F.col("running_cancelled") * F.lit(100.0), F.col("cohort_size"))).alias(
            "retention_rate"
        ),
    )


def complete_cohort_retention(users: DataFrame) -> DataFrame:
    """Retention of every cohort in every month on book, also where nobody cancelled.

    Months run without gaps from the smallest month on book of any cancelled user to the largest, 0 included.
    """
    gone = F.col("status") == CANCELLED_STATUS
    cohorts = users.groupBy(month_key(F.to_date("start_ts")).alias("cohort"), F.when(gone, _months_on_book()).cast("int").alias("month_on_book"))
    counts = materialize(cohorts.agg(F.count("user_id").alias("users")))
    zero = F.lit(0)
    months = counts.select(F.sequence(F.coalesce(F.least(F.min("month_on_book"), zero), zero), F.coalesce(F.greatest(F.max("month_on_book"), zero), zero))).scalar()
    grid = counts.groupBy("cohort").agg(F.sum("users").alias("cohort_size")).select("cohort", "cohort_size", F.explode(months).alias("month_on_book"))
    running = F.sum(F.coalesce("users", zero)).over(Window.partitionBy("cohort").orderBy("month_on_book"))
    cells = grid.join(counts, ["cohort", "month_on_book"], "left").withColumn("running_cancelled", running)
    lost = F.coalesce(F.try_divide(F.col("running_cancelled") * F.lit(100.0), F.col("cohort_size")), F.lit(0.0))
    return cells.select("cohort", "month_on_book", "cohort_size", "running_cancelled", (F.lit(100.0) - lost).alias("retention_rate"))


def cohort_retention_matrix(retention: DataFrame) -> DataFrame:
    """Cohort retention on the full cohort x observed-month grid, carried forward, 100 before the first value."""
    retention = materialize(retention)
    months = retention.select(F.array_sort(F.collect_set("month_on_book"))).scalar()
    grid = retention.select("cohort").distinct().select("cohort", F.explode(months).alias("month_on_book"))
    cells = grid.join(retention.select("cohort", "month_on_book", "retention_rate"), ["cohort", "month_on_book"], "left")
    carry = Window.partitionBy("cohort").orderBy("month_on_book").rowsBetween(Window.unboundedPreceding, 0)
    return cells.select(
        "cohort", "month_on_book",
        F.coalesce(F.last("retention_rate", ignorenulls=True).over(carry), F.lit(100.0)).alias("retention_rate"),
    )


def retention_table(matrix: DataFrame) -> DataFrame:
    """The cohort matrix as a wide table: one row per cohort, one column per month on book.

    The month list is taken from the matrix first, which has one value per
    observed month, so the pivot needs no extra pass to discover its columns.
    """
    months = sorted(r[0] for r in matrix.select("month_on_book").distinct().collect())
    return matrix.groupBy("cohort").pivot("month_on_book", months).agg(F.first("retention_rate"))


def equal_bins(values: DataFrame, col: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Counts per equal-width bin over [min, max] of ``col``; the last bin also holds the maximum.

    The per-user table is written once to the shared checkpoint folder, so the
    bin edges (two scalar aggregates) and the binning read that copy instead of
    recomputing the users from the events.  Each row is binned where it lies
    and only (bin, group) counts are shuffled.
    """
    values = materialize(values.select(col, *by))
    edges = values.select(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi"))).scalar()
    lo, hi = edges.getField("lo"), edges.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col(col) - lo) / width) + F.lit(1)
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counted = values.groupBy(b.alias("bin"), *by).agg(F.count(F.lit(1)).alias("users"))
    return counted.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_start"),
        (lo + F.col("bin") * width).alias("bin_end"),
        *by,
        "users",
    )


def lifetime_histogram(users: DataFrame, bins: int = 50) -> DataFrame:
    """Users per lifetime bin and status, bins shared by both statuses."""
    return equal_bins(users, "duration_days", bins, by=("status",))


def _top(df: DataFrame, col: str, k: int, largest: bool, columns: Sequence[str]) -> DataFrame:
    order = F.desc(col) if largest else F.asc(col)
    return df.orderBy(order, F.asc_nulls_last("user_id")).limit(k).select(*columns)


def longest_lifetimes(users: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` users with the longest lifetimes, lowest user id first on ties, the NULL user last."""
    return _top(users, "duration_days", k, True, ["user_id", "company", "start_ts", "status", "duration_days"])


def conversion_delays(df: DataFrame) -> DataFrame:
    """Per user, from the row with the earliest start: days from account creation to that start.

    Negative or unknown delays count as 0.
    """
    users = _pick(_started(df), ["start_ts", "event_id"], ["company", "created_ts", "start_ts"], latest=False)
    delay = F.greatest(F.coalesce(fractional_days("created_ts", "start_ts"), F.lit(0.0)), F.lit(0.0))
    return users.select("user_id", "company", "created_ts", "start_ts", delay.alias("delay_days"))


def _days_label(value: Column, with_seconds: bool) -> Column:
    secs = F.floor(value * F.lit(86400.0)).cast("bigint")
    h, m, s = F.floor(secs / 3600).cast("bigint"), F.floor((secs % 3600) / 60).cast("bigint"), secs % 60
    if with_seconds:
        short = F.concat_ws(
            " ",
            F.when(h > 0, F.concat(h.cast("string"), F.lit("h"))),
            F.when(m > 0, F.concat(m.cast("string"), F.lit("m"))),
            F.concat(s.cast("string"), F.lit("s")),
        )
    else:
        short = F.concat(h.cast("string"), F.lit("h "), m.cast("string"), F.lit("m"))
    return F.when(value >= 1, F.format_string("%.2f Days", value)).otherwise(short)


def _summary(values: DataFrame, col: str, with_seconds: bool) -> DataFrame:
    values = materialize(values.select(col))
    (median,) = exact_quantile_columns(values, col, [0.5])
    out = values.agg(
        F.count(F.lit(1)).alias("users"), F.avg(col).alias("mean"), F.min(col).alias("min"), F.max(col).alias("max"),
    ).withColumn("median", median)
    stats = ["mean", "median", "min", "max"]
    out = out.select("users", *[_zero(F.col(c)).alias(f"{c}_days") for c in stats])
    return out.select("*", *[_days_label(F.col(f"{c}_days"), with_seconds).alias(f"{c}_label") for c in stats])


def conversion_summary(delays: DataFrame) -> DataFrame:
    """Count, mean, median, minimum and maximum delay with readable labels; zeros if no users."""
    return _summary(delays, "delay_days", with_seconds=True)


def conversion_histogram(delays: DataFrame, bins: int = 40) -> DataFrame:
    """Users per equal-width delay bin."""
    return equal_bins(delays, "delay_days", bins)


def fastest_conversions(delays: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the shortest delays, lowest user id first on ties, the NULL user last."""
    return _top(delays, "delay_days", k, False, ["user_id", "company", "created_ts", "start_ts", "delay_days"])


DEFAULT_MIN_DAYS, DEFAULT_MAX_DAYS = 0.0, 2000.0
BLANK_MIN_DAYS, BLANK_MAX_DAYS = 0.0, 99999.0


def subscription_durations(
    df: DataFrame,
    as_of: str | dt.datetime | None = None,
    min_days: float | None = DEFAULT_MIN_DAYS,
    max_days: float | None = DEFAULT_MAX_DAYS,
) -> DataFrame:
    """Per user, from the row with the latest start: status and duration, kept within a day range.

    A blank (None) bound means 0 or 99,999 days.
    """
    lo = BLANK_MIN_DAYS if min_days is None else float(min_days)
    hi = BLANK_MAX_DAYS if max_days is None else float(max_days)
    users = _pick(_started(df), ["start_ts", "event_id"], ["company", "start_ts", "cancel_ts"], latest=True)
    timed = _with_status(users, as_of)
    return timed.where(F.col("duration_days").between(lo, hi)).select(
        "user_id", "company", "start_ts", "cancel_ts", "status", "duration_days"
    )


def duration_summary(durations: DataFrame) -> DataFrame:
    """Count, mean, median, minimum and maximum duration of both statuses with labels."""
    return _summary(durations, "duration_days", with_seconds=False)


def duration_histogram(durations: DataFrame, bins: int = 40) -> DataFrame:
    """Users per equal-width duration bin and status, bins shared by both statuses."""
    return equal_bins(durations, "duration_days", bins, by=("status",))


def longest_subscriptions(durations: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the longest subscriptions in the range."""
    return _top(durations, "duration_days", k, True,
                ["user_id", "company", "start_ts", "cancel_ts", "status", "duration_days"])


def approx_quartiles(values: DataFrame, col: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p25, median and p75, each an observed value.

    The rank error is at most ``n / accuracy``; the sketch has a fixed size, so
    it merges across partitions however many users there are.
    """
    q = F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy)
    out = values.agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
    return out.select(
        "users", _zero(F.col("q")[0]).alias("p25_days"), _zero(F.col("q")[1]).alias("median_days"),
        _zero(F.col("q")[2]).alias("p75_days"),
    )


def approx_cancelled_duration_quantiles(users: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return approx_quartiles(users.where(F.col("status") == CANCELLED_STATUS), "duration_days", accuracy)
