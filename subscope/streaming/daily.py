"""Daily tables maintained from a stream of source events.

The stream is a folder of Parquet files with the 31 source columns, read in
arrival order.  Rows may arrive months after their event; there is no
watermark, because a late row must still update its own day.  The streaming
state therefore holds one running total per calendar day: bounded by the
calendar, not by the number of events.

Each micro-batch carries the new totals of the days it touched (update
mode).  ``upsert_days`` replaces those days in the daily table, rewriting only
the months they fall in.  Replaying a batch after a failure writes the same
totals again, and the checkpoint makes a restarted query resume where it
stopped, so no row is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subscope.functions import is_settled, month_key
from subscope.schema import MONEY_SUM, SOURCE_SCHEMA
from subscope.sources.events import canonical_columns
from subscope.streaming.tables import replace_partitions, table_exists

MONTH = "month"


def read_event_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Source events arriving as Parquet files in ``folder``, oldest files first."""
    reader = spark.readStream.schema(SOURCE_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def daily_revenue_stream(events: DataFrame) -> DataFrame:
    """Streaming settled revenue per payment date: exact decimal sums of settled amounts."""
    rows = canonical_columns(events).where(
        F.col("event_ts").isNotNull() & F.col("payment_ts").isNotNull() & F.col("amount").isNotNull()
        & F.col("event_type").isNotNull() & is_settled()
    )
    return rows.groupBy(F.to_date("payment_ts").alias("day")).agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"))


def daily_events_stream(events: DataFrame) -> DataFrame:
    """Streaming event counts per event date, whatever the type."""
    rows = events.where(F.col("dateUTC").isNotNull())
    return rows.groupBy(F.to_date("dateUTC").alias("day")).agg(F.count(F.lit(1)).alias("events"))


def upsert_days(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces the batch's days in the daily table at ``target``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Several jobs read the batch; without a copy each would run the stateful aggregation again.
        batch = batch.persist()
        try:
            updates = batch.withColumn(MONTH, month_key("day"))
            months = [r[0] for r in updates.select(MONTH).distinct().collect()]
            if not months:
                return
            if table_exists(spark, target):
                kept = (spark.read.parquet(target).where(F.col(MONTH).isin(*months))
                        .join(updates.select("day"), "day", "left_anti"))
                updates = kept.unionByName(updates)
            replace_partitions(updates, target, MONTH)
        finally:
            batch.unpersist()

    return apply


def daily_table_query(daily: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                      name: str | None = None) -> StreamingQuery:
    """Start the stream that keeps the daily table at ``target`` current.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs until stopped.
    """
    writer = (daily.writeStream.outputMode("update").foreachBatch(upsert_days(target))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop(MONTH)
