"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, block int, size int"


def sentence(start: int, words: int) -> str:
    return " ".join(f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyzabcd'[i // 100 % 10]}"
                    for i in range(start, start + words))


@pytest.fixture
def make(spark):
    """Documents from texts, with further columns whose names operators use too."""
    def rows(texts, sources=None):
        sources = sources or ["a"] * len(texts)
        return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", 1, 2) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)
    return rows


@pytest.fixture
def odd(spark):
    """Null and empty fields, repeated rows, and a very long line."""
    rows = [(1, None, None, None, None, None, None, None), (2, "", "en", "", 0, "x", 1, 2),
            (None, sentence(0, 30), None, None, 1, None, None, None), (3, "x" * 70_000, "en", "b", 70_000, "x", 1, 2),
            (4, sentence(0, 9000), "de", "b", 1, "x", 1, 2), (4, sentence(0, 9000), "de", "b", 1, "x", 1, 2)]
    return spark.createDataFrame(rows, SCHEMA)
