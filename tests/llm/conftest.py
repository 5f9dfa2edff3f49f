import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs; other columns may be given too."""
    def build(rows, source="a", lang="en"):
        return spark.createDataFrame([(i, t, *(rest or (lang, source)), len(t or "")) for i, t, *rest in rows], DOCUMENTS)
    return build


# Texts that are made up to be awkward: missing, empty, blank, marks only, non-ASCII, repeated, one endless word.
ODD_TEXTS = [None, "", " \n\t", "!!!", "é", "\U0001F600 ́x", "a b c", "a b c", "x" * 50_000, "the end " * 5_000]


@pytest.fixture()
def odd_documents(documents):
    rows = [(i, text, "en" if i % 3 else None, "a" if i % 2 else None) for i, text in enumerate(ODD_TEXTS)]
    return documents(rows + [rows[6], (None, "no id", None, None), (None, None, None, None)])
