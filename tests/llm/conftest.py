import pytest


@pytest.fixture
def table(spark):
    """A small DataFrame of documents with a column that clashes with results."""

    def make(rows, schema="doc_id long, text string"):
        columns = [c.split()[0] for c in schema.split(", ")]
        return spark.createDataFrame([(*row, "x") for row in rows], f"{schema}, n_words string").select(*columns, "n_words")

    return make
