"""Typing the all-text event export.

Every column of the export arrives as text.  Parsing is strict and lenient at
once: a value that is not in an accepted form becomes NULL, and no row is ever
dropped, so a bad field never hides the rest of its event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscope.schema import CANONICAL_COLUMNS, SOURCE_SCHEMA
from subscope.session import materialize
from subscope.sources.events import canonical_columns

# Accepted timestamp text: date, a blank or 'T', time to the second, then nothing, 'Z' or an offset.
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?\z"
# Accepted amount text: a plain number with '.' and at most two decimals.
AMOUNT_PATTERN = r"^-?\d+(\.\d{1,2})?\z"
# Accepted integer text.
INTEGER_PATTERN = r"^-?\d+\z"


def parse_timestamp(text: Column) -> Column:
    """Text to UTC wall-clock ``timestamp_ntz``; offsets are applied, anything else is NULL.

    ``2024-01-03T12:00:00+02:00`` gives ``2024-01-03 10:00:00``.  Impossible
    dates such as ``2024-02-30`` or ``0000-00-00`` give NULL.  The result does
    not depend on the session time zone.
    """
    ok = text.rlike(TIMESTAMP_PATTERN)
    local = F.concat_ws(
        " ", F.regexp_extract(text, TIMESTAMP_PATTERN, 1), F.regexp_extract(text, TIMESTAMP_PATTERN, 2)
    ).try_cast(T.TimestampNTZType())
    zone = F.regexp_extract(text, TIMESTAMP_PATTERN, 3)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        F.length(zone) == 6,
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")),
    ).otherwise(F.lit(0))
    return F.when(ok, F.timestamp_add("MINUTE", -offset_minutes, local))


def parse_amount(text: Column, dtype: T.DecimalType = T.DecimalType(10, 2)) -> Column:
    """Plain decimal text to ``decimal(10,2)``; commas, currency words, NaN or empty are NULL."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(dtype))


def parse_integer(text: Column, dtype: T.DataType) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def _typed(name: str, dtype: T.DataType) -> Column:
    text = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return parse_timestamp(text).alias(name)
    if isinstance(dtype, T.DecimalType):
        return parse_amount(text, dtype).alias(name)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ByteType, T.ShortType)):
        return parse_integer(text, dtype).alias(name)
    return text.alias(name)


def coerce_exported_events(raw: DataFrame) -> DataFrame:
    """All 31 export columns typed as the source declares them, under canonical names.

    One output row per input row; repeated rows stay.  The thirteen canonical
    columns come first, the other eighteen follow under their source names.
    """
    typed = raw.select(*[_typed(f.name, f.dataType) for f in SOURCE_SCHEMA.fields])
    renamed = canonical_columns(typed)
    rest = [c for c in renamed.columns if c not in CANONICAL_COLUMNS]
    return renamed.select(*CANONICAL_COLUMNS, *rest)


def judge_export(raw: DataFrame) -> DataFrame:
    """Every distinct export row with its typed source columns, its texts as ``texts``, and why it is unusable as ``reason``.

    ``reason`` is 'bad id', 'no date', 'conflicting id' when different rows remain for the id, or NULL for a usable row.
    """
    names = SOURCE_SCHEMA.fieldNames()
    typed = raw.select(*names).distinct().select(F.struct(*names).alias("texts"), *[_typed(f.name, f.dataType) for f in SOURCE_SCHEMA.fields])
    fault = F.when(F.col("id").isNull(), F.lit("bad id")).when(F.col("dateUTC").isNull(), F.lit("no date"))
    judged = materialize(typed.withColumn("reason", fault))
    several = judged.where("reason IS NULL").groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    conflicts = several.select("id", F.lit("conflicting id").alias("conflict"))
    return judged.join(conflicts, "id", "left").select(*names, "texts", F.coalesce("reason", "conflict").alias("reason"))
