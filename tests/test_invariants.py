"""Invariants: grouping, splitting and partitioning do not change answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from textlens.operators import frequency as fq
from textlens.operators.ranking import top_k
from textlens.plans import corpus as C
from textlens.sources.documents import corpus_documents


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_grouped_run_equals_separate_runs(spark, tiny_dir):
    docs = corpus_documents(spark, tiny_dir)
    grouped = C.top_words_by_corpus(spark, tiny_dir)
    for (corpus,) in docs.select("corpus").distinct().collect():
        alone = fq.word_counts(docs.where(F.col("corpus") == corpus), ["corpus"])
        want = top_k(alone, ["corpus"], C.by_count(), 10).select("corpus", "rank", "word", "n")
        assert _rows(grouped.where(F.col("corpus") == corpus)) == _rows(want)


def test_merging_halves_equals_whole(spark, odd_dir):
    docs = corpus_documents(spark, odd_dir)
    whole = fq.word_counts(docs, ["corpus"])
    a = docs.where(F.col("source_id") % 2 == 0)
    b = docs.where(F.col("source_id") % 2 == 1)
    merged = fq.merge_counts(fq.word_counts(a, ["corpus"]), fq.word_counts(b, ["corpus"]),
                             keys=["corpus"])
    assert _rows(merged) == _rows(whole)


def test_partitioning_does_not_matter(spark, tiny_dir):
    docs = corpus_documents(spark, tiny_dir)
    one = fq.term_counts(docs.coalesce(1), ["corpus"], [fq.WORD, fq.CHAR, fq.CLASS, fq.TOKENS])
    many = fq.term_counts(docs.repartition(17), ["corpus"], [fq.WORD, fq.CHAR, fq.CLASS, fq.TOKENS])
    assert _rows(one) == _rows(many)


def test_length_classes_sum_to_tokens(spark, odd_dir):
    totals = {r.corpus: r.tokens for r in C.token_totals(spark, odd_dir).collect()}
    sums = {}
    for r in C.length_histogram(spark, odd_dir).collect():
        sums[r.corpus] = sums.get(r.corpus, 0) + r.n
    assert {c: t for c, t in totals.items() if t} == sums


def test_first_sense_nouns_are_in_the_other_rules(spark, tiny_dir):
    # every word the first-sense rule keeps, the any-sense and first-pos rules keep too
    from textlens.operators import lexicon as lx
    from textlens.sources.tables import read_table
    lex = read_table(spark, tiny_dir, "lexicon")
    first = lx.noun_words(lex, lx.FIRST_SENSE)
    assert first.subtract(lx.noun_words(lex, lx.ANY_SENSE)).count() == 0
    assert first.subtract(lx.noun_words(lex, lx.FIRST_POS)).count() == 0
