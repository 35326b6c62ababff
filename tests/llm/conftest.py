import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Turns (doc_id, text) pairs into a table with a further column."""
    return lambda rows: spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, _key string")
