"""The risk that a user cancels soon, learned from what users did after earlier points in time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.functions import CANCELLED, PAID_TYPES, VOLUME_TYPE_ALIASES, normalized_type
from subscope.session import materialize

# Upper bounds in days of the bands that users are sorted into.
SILENT_DAYS = (30, 60, 180, 365)
DAYS_LEFT = (-15, 31, 92)
KNOWN_DAYS = (180, 365, 730)
TRAITS = ("standing", "silent", "paid_for", "known")
# Keeps the weights of traits with few users small.
REGULARIZATION = 0.001


def _band(days: Column, bounds: Sequence[int]) -> Column:
    return F.coalesce(sum((days > b).cast("int") for b in bounds).cast("string"), F.lit("none"))


def _past(time: Column) -> Column:
    """Aggregate: what a user's events before ``time`` tell.  All of it is times, so that Spark can aggregate by hash."""
    kind = normalized_type()
    latest = lambda column, when: F.max(F.when((F.col("event_ts") < time) & when, F.col(column)))
    return F.struct(
        time.alias("time"),
        latest("event_ts", F.lit(True)).alias("seen"),
        latest("event_ts", kind.isin(*PAID_TYPES)).alias("paid"),
        latest("event_ts", kind.isin(*VOLUME_TYPE_ALIASES)).alias("left"),
        latest("currentSubsEndDate", F.lit(True)).alias("paid_until"),
    )


def user_traits(df: DataFrame, times: Sequence[dt.datetime], horizon: int) -> DataFrame:
    """Users that hadn't cancelled by each of ``times``, their traits then, and whether they cancelled within ``horizon`` days.

    Traits come from events before that time only.  Events are scanned once and reduced to one row per user.
    """
    rows = df.where("event_ts IS NOT NULL AND user_id IS NOT NULL")
    users = rows.groupBy("user_id").agg(
        F.min("event_ts").alias("first"),
        F.min(F.when(normalized_type() == CANCELLED, F.col("event_ts"))).alias("cancelled_at"),
        F.array(*[_past(F.lit(str(t)).cast("timestamp_ntz")) for t in times]).alias("pasts"),
    )
    open_users = users.select("user_id", "first", "cancelled_at", F.inline("pasts")).where(
        "seen IS NOT NULL AND (cancelled_at IS NULL OR cancelled_at >= time)"
    )
    standing = F.when(F.col("left") >= F.coalesce("paid", "left"), "left").when(F.col("paid").isNotNull(), "paying").otherwise("trying")
    return open_users.select(
        "user_id", "time", standing.alias("standing"),
        _band(F.datediff("time", "seen"), SILENT_DAYS).alias("silent"),
        _band(F.datediff("paid_until", "time"), DAYS_LEFT).alias("paid_for"),
        _band(F.datediff("time", "first"), KNOWN_DAYS).alias("known"),
        F.coalesce(F.col("cancelled_at") < F.col("time") + F.make_dt_interval(F.lit(horizon)), F.lit(False)).alias("cancelled"),
    )


def churn_risk_scores(df: DataFrame, cutoff: str | dt.datetime, horizon: int = 90, periods: int = 4) -> DataFrame:
    """Each user who hadn't cancelled by ``cutoff``: the risk of cancelling within ``horizon`` days, and whether it happened.

    A logistic regression learns from the ``periods`` spans of ``horizon`` days before the cutoff, so later events never
    change a risk.  It is fitted to counts of users with equal traits: a few hundred rows, however many users there are.
    When all those users did the same, everybody has the same risk.  ``df`` needs ``currentSubsEndDate`` too.
    """
    cutoff = dt.datetime.fromisoformat(str(cutoff))
    traits = materialize(user_traits(df, [cutoff - dt.timedelta(days=horizon * k) for k in range(periods + 1)], horizon))
    now = F.col("time") == F.lit(str(cutoff)).cast("timestamp_ntz")
    counts = materialize(
        traits.where(~now).groupBy(*TRAITS, F.col("cancelled").cast("double").alias("outcome")).agg(F.count(F.lit(1)).cast("double").alias("users"))
    )
    # In one sorted partition, so that reruns add up in the same order and agree to the last digit.
    counts = counts.coalesce(1).sortWithinPartitions(*TRAITS, "outcome")
    users, lost = counts.agg(F.coalesce(F.sum("users"), F.lit(0.0)), F.coalesce(F.sum(F.col("users") * F.col("outcome")), F.lit(0.0))).first()
    current = traits.where(now)
    if lost in (0, users):
        return current.select("user_id", F.lit((lost + 1) / (users + 2)).alias("risk"), "cancelled")
    encoder = RFormula(formula="outcome ~ " + " + ".join(TRAITS), handleInvalid="keep", stringIndexerOrderType="alphabetAsc").fit(counts)
    model = LogisticRegression(labelCol="outcome", weightCol="users", regParam=REGULARIZATION).fit(encoder.transform(counts))
    scored = model.transform(encoder.transform(current))
    return scored.select("user_id", vector_to_array("probability")[1].alias("risk"), "cancelled")
