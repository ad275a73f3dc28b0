"""Small made-up document tables for the corpus tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string"


@pytest.fixture
def documents(spark):
    """A function that makes a table of (doc_id, text) rows, with columns whose
    names operators might use themselves."""

    def make(rows):
        return spark.createDataFrame(list(rows), DOCUMENTS).selectExpr(
            "doc_id", "text", "'x' AS score", "1 AS features", "2L AS node", "'k' AS key", "3 AS copies", "4 AS prediction")

    return make
