"""Ranked search against plain Python on small texts made up for the tests."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from textlens.llm import search
from textlens.llm.search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = [(1, "The river, the STONE house"), (2, "über naïve señal"), (3, None), (4, ""), (5, "nothing-like-it"), (6, "x" * 4_000),
         (7, "42 中文 of a"), (7, "light"), (None, "don't end"), (1, "The river, the STONE house"), (8, "́a 😀 the the the")]


def terms_of(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    """(item, rank, doc_id, score) of every item's best documents, scored pair by pair."""
    counts = [(i, Counter(terms_of(text))) for i, text in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms_of(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for doc_id, c in counts:
            m = 100 - 90 + (90 * c.total() * n) // total if total else 0
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in terms if c[t]),
                           math.inf if doc_id is None else doc_id))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(item, r, None if d == math.inf else d, -s) for r, (s, d) in enumerate(best, 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("k, block", [(10, search.BLOCK_BYTES), (3, 1_500)])
def test_ranks(spark, docs, texts, monkeypatch, k, block):
    monkeypatch.setattr(search, "BLOCK_BYTES", block)
    extra = spark.createDataFrame([(None, "the naïve river"), (None, "the naïve river")], "doc_id long, text string")
    found = rank_documents(docs.select("doc_id", "text", F.lit(1).alias("rank"), F.lit(2).alias("item_id"))
                           .unionByName(extra, allowMissingColumns=True),
                           spark.createDataFrame(ITEMS, "item_id long, text string"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [*texts.items(), (5, texts[5]), (None, "the naïve river"), (None, "the naïve river")]
    assert sorted(map(tuple, found.collect()), key=str) == ranked(rows, ITEMS, k)


def test_empty_tables(spark, docs, no_docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert rank_documents(no_docs, items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
