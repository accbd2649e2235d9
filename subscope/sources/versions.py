"""Every version of every event, with the time span in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions.membership import may_contain
from subscope.schema import SOURCE_COLUMNS


def version_history(source: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version with ``valid_from``, ``valid_to`` and the 31 source columns.

    The source row holds from the beginning (``valid_from`` NULL), each change from its ``timeModifiedDB``, and both
    until the next version.  Of changes to one id at one time the last extracted counts.  Deletes and versions
    without an event date end the version before them and have no row.  Rows whose id never changed aren't shuffled.
    """
    rest = [c for c in SOURCE_COLUMNS if c not in ("id", "timeModifiedDB")]
    latest = changes.groupBy("id", "timeModifiedDB").agg(F.max(F.struct("extracted_at", "change_op", *rest)).alias("row")).select("id", "timeModifiedDB", "row.*")
    later = latest.select(F.col("timeModifiedDB").alias("valid_from"), (F.col("change_op") == "delete").alias("gone"), *SOURCE_COLUMNS)
    changed = may_contain(changes.select("id"), "id")
    never = F.lit(None).cast("timestamp_ntz")
    first = source.where(changed).select(never.alias("valid_from"), F.lit(False).alias("gone"), *SOURCE_COLUMNS)
    ends = F.lead("valid_from").over(Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from")))
    spans = first.union(later).withColumn("valid_to", ends).where("NOT gone").select("valid_from", "valid_to", *SOURCE_COLUMNS)
    unchanged = source.where(~changed).select(never.alias("valid_from"), never.alias("valid_to"), *SOURCE_COLUMNS)
    return spans.union(unchanged).where("dateUTC IS NOT NULL")
