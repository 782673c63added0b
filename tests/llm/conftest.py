import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a small documents table from texts, with columns that operators do not know."""

    def make(texts, first_id=0):
        rows = [(i + first_id, t, f"host{i % 3}", "x", 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, score int")

    return make
