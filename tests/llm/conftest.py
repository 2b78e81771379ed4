"""Small tables and vocabularies for the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """A function from (id, text) pairs to a table with NULLs, empty texts and a column that clashes with results."""
    def make(rows):
        return spark.createDataFrame([(i, t, "clash", i) for i, t in rows], "doc_id long, text string, score string, n_words long")

    return make
