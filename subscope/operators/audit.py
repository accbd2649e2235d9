"""Checks of the source event table: rows that reports drop, miss or count twice, and revenue that they miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.functions import PAID_TYPES, STANDARD_TYPES, is_paid_type, normalized_type
from subscope.schema import MONEY_SUM, SOURCE_COLUMNS

# Columns in which an event that was stored twice may differ from its first row.
BOOKKEEPING = ("id", "timeCreatedAtUTC", "timeUpdatedAtUTC", "timeModifiedDB")


def row_checks() -> dict[str, Column]:
    """Check name -> whether a row fails it, for checks that need one row only; comparisons with NULL don't fail it."""
    paid, payment = is_paid_type("type"), F.col("lastPaymentReceivedOn")
    return {
        "missing_date": F.col("dateUTC").isNull(),
        "missing_user": F.col("userID").isNull(),
        "unknown_type": ~F.coalesce(F.lower("type").isin(*STANDARD_TYPES), F.lit(False)),
        "early_payment": paid & (payment < F.col("dateUTC")),
        "missing_amount": paid & payment.isNotNull() & F.col("lastAmountPaidEUR").isNull(),
        "cancelled_before_start": F.col("subscriptionCanceledAt") < F.col("initialSubsStartDate"),
    }


def repeated_events(source: DataFrame) -> DataFrame:
    """Ids of rows that have the same event as a row with a lower id.

    Rows are compared by two hashes of their values, so only hashes are shuffled, and many copies are
    reduced before that.
    """
    compared = [F.col(c) for c in SOURCE_COLUMNS if c not in BOOKKEEPING]
    # Hashes skip NULLs, so where they are goes in as well.
    values = [*(c.isNull() for c in compared), *compared]
    keyed = source.select("id", F.xxhash64(*values).alias("one"), F.xxhash64(F.lit(1), *values).alias("two"))
    firsts = keyed.groupBy("one", "two").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    return keyed.join(firsts, ["one", "two"]).where("id > first").select("id")


def failed_checks(source: DataFrame) -> DataFrame:
    """``id`` and ``check`` for every check that a row fails."""
    names = F.array(*[F.when(fails, F.lit(name)) for name, fails in row_checks().items()])
    one_row = source.select("id", F.explode(F.filter(names, lambda x: x.isNotNull())).alias("check"))
    return one_row.union(repeated_events(source).select("id", F.lit("repeated_event")))


def audit_summary(source: DataFrame, failed: DataFrame) -> DataFrame:
    """Rows that fail each check, and their percentage of all rows; one row per check, also when nothing fails."""
    names = F.array(*map(F.lit, [*row_checks(), "repeated_event"]))
    total = source.select(F.count(F.lit(1))).scalar()
    counts = failed.groupBy("check").agg(F.count(F.lit(1)).alias("rows"))
    every = source.sparkSession.range(1).select(F.explode(names).alias("check")).join(counts, "check", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    return every.select("check", rows.alias("rows"), F.coalesce(F.try_divide(rows * 100.0, total), F.lit(0.0)).alias("percent"))


def billing_reconciliation(source: DataFrame) -> DataFrame:
    """Users whose revenue in the billing system differs from their recorded payments, with the difference.

    ``billed`` is the running revenue of the user's latest row that has one.  Events stored twice count once.
    """
    rows = source.where("dateUTC IS NOT NULL AND userID IS NOT NULL").join(repeated_events(source), "id", "left_anti")
    paid, amount = F.coalesce(normalized_type("type").isin(*PAID_TYPES), F.lit(False)), F.col("lastAmountPaidEUR")
    latest = F.max(F.when(F.col("totalRevenueEUR").isNotNull(), F.struct("dateUTC", "id", "totalRevenueEUR")))
    users = rows.groupBy(F.col("userID").alias("user_id")).agg(
        latest.getField("totalRevenueEUR").cast(MONEY_SUM).alias("billed"),
        F.coalesce(F.sum(F.when(paid, amount)), F.lit(0)).cast(MONEY_SUM).alias("recorded"),
        F.count_if(paid & amount.isNull()).alias("missing_amounts"),
    )
    difference = (F.col("billed") - F.col("recorded")).cast(MONEY_SUM)
    found = users.select("user_id", "billed", "recorded", difference.alias("difference"), "missing_amounts")
    return found.where("difference IS NULL OR difference <> 0")
