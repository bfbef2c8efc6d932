import pytest


@pytest.fixture
def texts(spark):
    """Builds documents (doc_id, text, source) with a column whose name operators use themselves."""

    def build(rows):
        rows = [(i, t, s[0] if s else "a", 7) for i, t, *s in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, score int")

    return build
