import pytest


@pytest.fixture
def rows(spark):
    """A DataFrame from tuples and a DDL schema."""
    return lambda data, schema: spark.createDataFrame(data, schema)
