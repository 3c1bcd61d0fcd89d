"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest

DOC_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with columns whose names clash with results."""
    def build(pairs, extra="kept string, digest string, row string, measures string"):
        rows = [(i, t, "en", "s", len(t or ""), *["x"] * (extra.count(",") + 1)) for i, t in pairs]
        return spark.createDataFrame(rows, f"{DOC_COLUMNS}, {extra}")
    return build
