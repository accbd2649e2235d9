"""Every query that has a SQL statement returns the same rows as that statement run by DuckDB."""

import os

import pytest

from compare import assert_same_rows, duck_rows
from subscope.plans import JOBS
from subscope.query_sql import statements

CHECKED = sorted(n for n in statements() if n in JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_matches_sql(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    names, rows = duck_rows(statements()[name], tables_dir)
    assert_same_rows(JOBS[name](spark, tables_dir), names, rows)
