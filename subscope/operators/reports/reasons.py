"""Why customers cancel, from the exit survey that is stored with cancellations as JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.functions import CANCELLED, month_key, ratio
from subscope.operators.filters import complete_rows, require_columns
from subscope.session import materialize

NOT_GIVEN, UNREADABLE = "not given", "unreadable"


def _survey(text: Column) -> Column:
    """The JSON value that ``text`` consists of; NULL if it is cut off or followed by anything else.

    The parser stops after one value.  Inside an array only ``]`` or ``,`` may follow that value, and inside an object
    only ``}`` or another named one, so no rest of the text suits both.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"survey":'), text, F.lit("}")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.survey", "variant"))


def _field(name: str, kinds: str, as_type: str) -> Column:
    """A field of the survey, if it has one of the given JSON types."""
    kind = F.schema_of_variant(F.try_variant_get("survey", f"$.{name}", "variant"))
    return F.when(kind.rlike(f"^({kinds})"), F.try_variant_get("survey", f"$.{name}", as_type))


def cancellation_reason_report(df: DataFrame) -> DataFrame:
    """Per month and reason: cancellations, their percent of the month's, and the mean survey score.

    A survey that isn't one whole JSON object, or names a field twice, counts as ``unreadable`` and its score is
    left out.  Without a survey, or a reason in it, the reason is ``not given``.  ``df`` needs ``cancellationReason`` too.
    """
    require_columns(df, ("event_ts", "event_type", "cancellationReason"))
    cancelled = complete_rows(df.where(F.lower("event_type") == CANCELLED), ("event_ts", "event_type"))
    text = F.col("cancellationReason")
    answers = cancelled.select(month_key("event_ts").alias("month"), F.when(text.rlike(r"\S"), text).alias("text"))
    answers = answers.withColumn("survey", _survey(F.col("text")))
    given = _field("reason", "STRING", "string")
    reason = (
        F.when(F.col("text").isNull(), NOT_GIVEN)
        .when(~F.coalesce(F.schema_of_variant("survey").startswith("OBJECT"), F.lit(False)), UNREADABLE)
        .when(given.rlike(r"\S"), given).otherwise(NOT_GIVEN)
    )
    counts = materialize(
        answers.groupBy("month", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("cancellations"), F.avg(_field("score", "BIGINT|DECIMAL|DOUBLE", "double")).alias("mean_score"))
    )
    months = counts.groupBy("month").agg(F.sum("cancellations").alias("all_cancellations"))
    return counts.join(months, "month").select(
        "month", "reason", "cancellations", ratio("cancellations", "all_cancellations", 100.0).alias("percent"), "mean_score"
    )
