"""A stored daily summary of settlement that follows the change feed by redoing only the days that it touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.functions import is_settled
from subscope.functions.membership import may_contain
from subscope.schema import MONEY_SUM
from subscope.session import materialize
from subscope.sources.snapshot import newest_version, replace_table

# The source columns that the summary is made of.
SUMMARY_SOURCE = ["id", "dateUTC", "lastPaymentReceivedOn", "country", "type", "lastAmountPaidEUR"]


def settlement_summary(source: DataFrame) -> DataFrame:
    """Events, payments and their sum by event day, payment day, country, type and whether they are settled."""
    keys = [F.to_date("dateUTC").alias("event_day"), F.to_date("lastPaymentReceivedOn").alias("payment_day"), "country", "type",
            is_settled("type", "lastPaymentReceivedOn", "dateUTC").alias("settled")]
    return source.where("dateUTC IS NOT NULL").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"), F.count("lastAmountPaidEUR").alias("payments"),
        F.coalesce(F.sum("lastAmountPaidEUR"), F.lit(0)).cast(MONEY_SUM).alias("amount"),
    )


def read_summary(spark: SparkSession, target: str) -> DataFrame:
    version = newest_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no complete summary at {target}")
    return spark.read.parquet(version)


def refresh_summary(target: str, before: DataFrame, after: DataFrame, changes: DataFrame) -> bool:
    """Bring the summary at ``target`` from the events ``before`` some changes to those ``after`` them.

    Only event days that a changed event had or has are summed anew.  Returns whether the summary changed; if not, it
    isn't written again.
    """
    spark = changes.sparkSession
    ids = changes.select("id").distinct()
    moved = before.select("id", "dateUTC").union(after.select("id", "dateUTC")).where(may_contain(ids, "id")).join(ids, "id", "left_semi")
    # One row for each calendar day at most.
    days = F.broadcast(materialize(moved.select(F.to_date("dateUTC").alias("event_day")).where("event_day IS NOT NULL").distinct()))
    held = read_summary(spark, target)
    old = held.join(days, "event_day", "left_semi").select(held.columns)
    touched = after.withColumn("event_day", F.to_date("dateUTC")).join(days, "event_day", "left_semi").drop("event_day")
    new = materialize(settlement_summary(touched))
    if new.exceptAll(old).isEmpty() and old.exceptAll(new).isEmpty():
        return False
    return replace_table(held.join(days, "event_day", "left_anti").select(held.columns).union(new), target, keep_when_empty=False)
