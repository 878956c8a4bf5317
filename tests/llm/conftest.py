"""Small tables with odd rows; all text is made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, row string"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Ordinary, empty, repeated, very long and oddly spelled texts by identifier."""
    rng = random.Random(5)
    words = ["the", "river", "Stone", "über", "naïve", "señal", "don't", "42", "light,", "中文", "house", "of", "a"]
    plain = {i: " ".join(rng.choices(words, k=rng.randint(1, 120))) for i in range(60)}
    long = " ".join(rng.choices(words, k=3_000))
    return plain | {
        60: None, 61: "", 62: " \t\n", 63: plain[3], 64: plain[3], 65: plain[4] + " end", 66: "x" * 4_000,
        67: long, 68: long + "!", 69: "\n \n".join(["a line of words"] * 30), 70: "\x1c   \x85 ́a 😀​",
        71: "## $$ %% && || << >> " * 20}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with nulls in other columns, a repeated row and columns named as results are."""
    rows = [(i, t, [None, "en", "de", "xx"][i % 4], [None, "b", "a", "c", "é"][i % 5], None, "s", "h", "r")
            for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
