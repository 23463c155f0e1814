"""Small tables that the tests of the text operators build."""

from __future__ import annotations

import pytest

from eddy.llm.texts import prepare

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, `group` int"


@pytest.fixture
def documents(spark):
    """A function that makes a table of documents from ids and texts, with columns of clashing names."""
    prepare(spark)

    def make(rows, source=lambda i: f"s{i}"):
        return spark.createDataFrame([(i, t, None, source(i) if i is not None else None, None, "x", 7) for i, t in rows], SCHEMA)

    return make
