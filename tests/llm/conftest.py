"""Rows that the tests of the text operators build."""

from __future__ import annotations

import pytest
from plain import sentences

SCHEMA = "doc_id long, text string, lang string, source string, line string"


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, very long, equal and repeated texts, a null in
    every other column, and a column whose name operators also use."""
    long_text = sentences(1, 9000)
    same = sentences(2, 60)
    rows = [(1, None, None, None, None), (2, "", "en", "a", "x"), (3, " \n\t ", "en", "b", None),
            (4, long_text, "en", "a", "x"), (5, same, "en", "a", "x"), (6, same, None, "b", "x"),
            (7, same.replace(" ", "  ", 1), "fr", None, "x"), (8, "Ünï cödé! 数 123 \U0001f600 it's", "fr", "c", "x"),
            (9, "one", "fr", "c", "x"), (10, sentences(3, 300) + "\n\n" + sentences(4, 30), "fr", "c", "x")]
    return [*rows, rows[4]]


@pytest.fixture()
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
