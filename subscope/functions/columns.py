"""Column-level building blocks: event classes, calendar arithmetic, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types that bring money in.
PAID_TYPES: tuple[str, ...] = ("new", "renewed", "upgraded")
# The five standard event types, in report order.
STANDARD_TYPES: tuple[str, ...] = ("new", "trial", "renewed", "upgraded", "cancelled")
CANCELLED = "cancelled"
# The three standard packages, in report order.
PACKAGES: tuple[str, ...] = ("premium", "professional", "standard")
# Spellings the volume forecast folds into "cancelled".
VOLUME_TYPE_ALIASES: dict[str, str] = {"canceled": "cancelled", "cancellation": "cancelled"}

MICROS_PER_DAY = 86_400_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_paid_type(event_type: Column | str = "event_type") -> Column:
    """True when the lower-cased type, untrimmed, is a paid type; never NULL."""
    return F.coalesce(F.lower(_col(event_type)).isin(*PAID_TYPES), F.lit(False))


def is_settled(
    event_type: Column | str = "event_type",
    payment_ts: Column | str = "payment_ts",
    event_ts: Column | str = "event_ts",
) -> Column:
    """A paid-type event whose payment was received at or after the event; never NULL."""
    return F.coalesce(
        is_paid_type(event_type) & (_col(payment_ts) >= _col(event_ts)), F.lit(False)
    )


def normalized_type(event_type: Column | str = "event_type", aliases: dict[str, str] | None = None) -> Column:
    """Type with leading and trailing white space removed and lower-cased.

    ``aliases`` maps normalized spellings onto a standard type.
    """
    t = F.lower(F.regexp_replace(_col(event_type), r"^\s+|\s+$", ""))
    for spelling, standard in (aliases or {}).items():
        t = F.when(t == F.lit(spelling), F.lit(standard)).otherwise(t)
    return t


def span_days(first_ts: Column | str, last_ts: Column | str) -> Column:
    """Whole 24-hour periods from ``first_ts`` to ``last_ts``, plus one."""
    return F.extract(F.lit("DAY"), _col(last_ts) - _col(first_ts)).cast("long") + F.lit(1)


def fractional_days(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end`` with fractions to the microsecond."""
    # Subtracting times without zone doesn't depend on the session's zone.
    apart = _col(end) - _col(start)
    hours = F.extract(F.lit("DAY"), apart).cast("long") * 24 + F.extract(F.lit("HOUR"), apart)
    minutes = hours * 60 + F.extract(F.lit("MINUTE"), apart)
    micros = minutes * 60_000_000 + (F.extract(F.lit("SECOND"), apart) * 1_000_000).cast("long")
    return micros / F.lit(MICROS_PER_DAY)


def month_key(day: Column | str) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(_col(day), "yyyy-MM")


def month_length(day: Column | str) -> Column:
    """Number of days in the calendar month of ``day``."""
    return F.dayofmonth(F.last_day(_col(day)))


def day_label(day: Column | str) -> Column:
    return F.date_format(_col(day), "yyyy-MM-dd")


def ratio(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as a double, 0 when the denominator is 0 or NULL."""
    value = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return F.coalesce(value * F.lit(scale), F.lit(0.0))


def extreme_day(value: Column | str, day: Column | str, highest: bool) -> Column:
    """Aggregate: the day of the highest (or lowest) value, earliest day on ties."""
    v = _col(value)
    key = F.struct((-v) if highest else v, _col(day))
    return F.min_by(_col(day), key)


def title_words(text: Column | str) -> Column:
    """First letter of each blank-separated word upper-cased, the rest lower-cased.

    Blanks themselves are kept, so ``' new '`` becomes ``' New '``.
    """
    return F.initcap(_col(text))
