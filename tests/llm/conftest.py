"""Small document tables invented for the tests, with odd rows."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, source string, lang string, kept boolean, n_tokens string, ids int, size string"


def make_documents(spark, texts, sources=None):
    """One document per text; the columns after ``lang`` clash with names the operators use."""
    sources = sources or [f"host{i % 3}" for i in range(len(texts))]
    return spark.createDataFrame([(i, t, s, "en", False, "x", 7, "y") for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and very long texts, ties and repeated rows."""
    rows = [
        (1, "Plain words, and more of them.\nA second line.", "a"), (1, "Plain words, and more of them.\nA second line.", "a"),
        (2, None, "a"), (3, "", None), (4, " \t\n ", "b"), (None, "A row without an id.", "b"), (None, None, None),
        (5, "long " * 60_000, "c"), (6, "x" * 50_000, "c"), (7, "plain WORDS, and more of them. a second line.", "b"),
        (8, "Zwölf  Größen und naïve İstanbul été <|endoftext|> don't 12.5%!!! 한", "c"),
        (9, "<|ENDOFTEXT|>aaaaaaa   spaces \n\n  \t end  ", "a"),
    ]
    return spark.createDataFrame([(i, t, s, None, None, None, None, None) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
