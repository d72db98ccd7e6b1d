"""Rows that every corpus operator must cope with."""

from __future__ import annotations

import pytest

#: Made up for the tests: null and empty texts, white space, repeated and very long texts.
LONG = "The quick brown fox jumps over 13 lazy dogs. " * 3000
ROWS = [(1, None, "en"), (2, "", None), (3, " \t\n", "en"), (4, "Same text here, twice over.", "en"), (5, "Same text here, twice over.", "de"),
        (6, LONG, "en"), (7, "ÄÖ ü 日本 \U0001f600 <|endoftext|> it's", "de"), (8, "12345", None)]


@pytest.fixture
def odd_docs(spark):
    """Documents with unusual texts and columns named like the operators' own."""
    rows = [(*r, 7, "x") for r in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int, ids string")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("false")
