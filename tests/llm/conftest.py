import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def build(rows):
        return spark.createDataFrame([(*r, *[None] * (4 - len(r)), len(r[1] or "")) for r in rows], DOCUMENTS)
    return build
