"""The change feed applied to the snapshot as a stream of upserts and deletes.

Change files arrive in extract order.  Each micro-batch is merged into the
bucketed state table of :mod:`subscope.sources.changes`: the per-id maximum
over (modified time, extract time) keeps the newest version and tombstones
deleted ids, so a change that arrives late never overwrites a newer one, and
a batch replayed after a failure changes nothing.  Only the buckets a batch
touches are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from subscope.schema import CHANGE_SCHEMA
from subscope.sources.changes import apply_changes_to_state


def read_change_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Change-feed rows arriving as Parquet files in ``folder``, oldest files first."""
    reader = spark.readStream.schema(CHANGE_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def merge_change_batch(state_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges a batch of changes into the state table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            apply_changes_to_state(batch.sparkSession, state_path, batch)
        finally:
            batch.unpersist()

    return apply


def change_stream_query(changes: DataFrame, state_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that applies ``changes`` to the state table at ``state_path``."""
    writer = (changes.writeStream.foreachBatch(merge_change_batch(state_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
