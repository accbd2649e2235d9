"""Structured Streaming jobs: daily tables kept current while events arrive, and the
change feed applied to the snapshot as a stream of upserts and deletes."""

from subscope.streaming.changes import change_stream_query, merge_change_batch
from subscope.streaming.daily import (
    daily_events_stream,
    daily_revenue_stream,
    daily_table_query,
    upsert_days,
)

__all__ = [
    "change_stream_query",
    "daily_events_stream",
    "daily_revenue_stream",
    "daily_table_query",
    "merge_change_batch",
    "upsert_days",
]
