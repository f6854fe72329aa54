import pytest


@pytest.fixture
def table(spark):
    """Builds a small DataFrame from rows and a schema string."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
