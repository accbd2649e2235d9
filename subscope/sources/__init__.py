"""Reading the event tables and writing the analytics snapshot."""

from subscope.sources.events import canonical_columns, load_subscription_events, read_source_events
from subscope.sources.exports import coerce_exported_events, parse_amount, parse_timestamp

__all__ = [
    "canonical_columns",
    "coerce_exported_events",
    "load_subscription_events",
    "parse_amount",
    "parse_timestamp",
    "read_source_events",
]
