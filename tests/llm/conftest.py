import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from (doc_id, text) pairs, with further columns whose names clash with the operators' own."""

    def make(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, component_id string, row string"
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), None, "x") for i, t in rows], schema).repartition(3)

    return make
