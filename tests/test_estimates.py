"""Estimates against exact values computed in plain Python."""

from __future__ import annotations

import collections

from tests import plain_python as pp
from textlens.plans import corpus as C
from textlens.plans import estimates as E


def test_vocabulary_size_within_two_percent(spark, odd_dir):
    exact = {c: len(r) for c, r in pp.word_frequencies(pp.documents(odd_dir)).items() if r}
    got = {r.corpus: r.distinct_words for r in E.approx_vocabulary_size(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.02 * n


def test_heavy_hitters(spark, odd_dir):
    freqs = pp.word_frequencies(pp.documents(odd_dir))
    got = collections.defaultdict(dict)
    for r in E.approx_top_words(spark, odd_dir).collect():
        got[r.corpus][r.word] = r.n
    for c, ranks in freqs.items():
        total = sum(n for _, n in ranks)
        for w, n in ranks:
            if n >= 0.01 * total:
                assert abs(got[c][w] - n) <= 0.001 * total
            elif n < 0.009 * total:
                assert w not in got.get(c, {})


def test_length_quantiles(spark, odd_dir):
    per = collections.defaultdict(list)
    for d in pp.documents(odd_dir):
        per[d["corpus"]].extend(len(w) for w in pp.words(d["text"]))
    got = {r.corpus: (r.p50, r.p90) for r in E.word_length_quantiles(spark, odd_dir).collect()}
    assert set(got) == {c for c, v in per.items() if v}
    for c, lens in per.items():
        if not lens:
            continue
        for q, v in zip((0.5, 0.9), got[c]):
            shorter = sum(1 for x in lens if x < v) / len(lens)
            at_most = sum(1 for x in lens if x <= v) / len(lens)
            assert shorter <= q + 0.01 and at_most >= q - 0.01


def test_invalid_utf8_documents(spark, odd_dir):
    want = {}
    for d in pp.documents(odd_dir):
        raw = d["raw"]
        n = raw.decode("utf-8", "replace").count("�") - raw.decode("utf-8", "ignore").count("�")
        if n:
            want[(d["origin"], d["source_id"], d["path"])] = n
    got = {(r.origin, r.source_id, r.path): r.bad_sequences
           for r in C.invalid_utf8_documents(spark, odd_dir).collect()}
    assert got == want and want
