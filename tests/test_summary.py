"""Every report gives the same rows from the daily summary as from the events."""

import os

import pytest

from compare import assert_same_rows
from rows import edge_records, source_frame
from subscope.operators import forecast, overview, reports
from subscope.operators.summary import daily_summary
from subscope.plans.tables import events
from subscope.session import materialize
from subscope.sources.events import canonical_columns, dated_rows

OVERVIEWS = [
    "filter_options", "available_months", "type_counts", "daily_type_counts", "monthly_type_counts", "country_share", "package_counts",
    "package_share", "settled_summary", "daily_settled_counts", "monthly_settled_counts", "settled_share_summary", "daily_settled_share",
    "monthly_settled_share",
]
OPERATORS = [
    *(getattr(reports, name) for name in reports.__all__), *(getattr(overview, name) for name in OVERVIEWS),
    forecast.volume_history, forecast.churn_history,
]


@pytest.fixture(scope="module", params=["odd", "edge", "empty"])
def pair(request, spark, data_root):
    if request.param in ("edge", "empty"):
        table = canonical_columns(dated_rows(source_frame(spark, edge_records() if request.param == "edge" else [])))
    else:
        table = events(spark, os.path.join(data_root, request.param))
    return materialize(table), materialize(daily_summary(table))


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_summary_rolls_up_to_the_same_rows(pair, operator):
    plain, summary = pair
    expected = operator(plain)
    assert_same_rows(operator(summary), expected.columns, [tuple(r) for r in expected.collect()])
