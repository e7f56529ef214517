"""Builders for the small document tables of these tests."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = (None, "", " \n\t", "one", "ÀÉ ß \U0001F600 naïve", "\n\n\n", "a b c d e", "a b c d e",
             "word " * 30_000, "x" * 200_000, "1" * 50_000)


@pytest.fixture
def documents(spark):
    """Make a documents table from texts, with a column that clashes with results."""
    def make(texts, first_id=0):
        rows = [(first_id + i, t, "en", "made up", -1, "clash") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                           "n_chars long, quality string")
    return make


@pytest.fixture
def prose():
    """A repeatable source of made-up sentences."""
    rng = random.Random(5)
    syllables = "ka lo mi ren tas vor el un pi sha".split()

    def words(n):
        return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]
    return words
