import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, _hash string"


@pytest.fixture()
def documents(spark):
    """Builds a documents table; the last column has a name that the operators use themselves."""
    return lambda rows: spark.createDataFrame([(*r, "own") for r in rows], DOCUMENTS)
