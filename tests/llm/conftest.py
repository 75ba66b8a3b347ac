import pytest

DOCS = "doc_id long, text string, lang string, source string, score string, row string, size string, members string, hash string"


@pytest.fixture
def make_docs(spark):
    """Documents from ``(doc_id, text, lang, source)``, with further columns named like the operators' own."""

    def make(rows):
        return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "x", "x", "x", "x", "x") for r in rows], DOCS)

    return make
