"""Rows with the odd cases that every corpus operator must handle."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
from document_rows import DOCS

@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in any column, empty, blank and long texts, repeated rows and ids, clashing column names."""
    long = " ".join(f"word{i % 977}" for i in range(20_000))
    rows = [
        (1, None, "en", "a", None, "own", 1), (2, "", None, None, 0, None, None), (3, " \n\t ", "en", "b", 4, "own", 1),
        (4, long, "en", "a", len(long), "own", 1), (5, "x" * 50_000, "en", "a", 50_000, "own", 1),
        (6, "same text here", "en", "b", 14, "own", 1), (6, "same text here", "en", "b", 14, "own", 1),
        (6, "other text of that id", "en", "b", 21, "own", 1), (7, "same text here", None, "b", 14, "own", 1),
        (None, "a text without an id", "en", None, 20, "own", 1), (None, None, None, None, None, None, None),
        (8, "zażółć 漢字 🙂 é", "pl", "c", 14, "own", 1),
    ]
    return spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
