"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from textlens.operators import frequency as fq
from textlens.operators.ranking import full_rank
from textlens.plans import corpus as C
from textlens.sources.documents import corpus_documents


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_offsets_are_broadcast(spark, tiny_dir):
    counts = fq.word_counts(corpus_documents(spark, tiny_dir), ["corpus"])
    plan = _plan(full_rank(counts, ["corpus"], C.by_count(), few_groups=True))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_corpus_filter_reaches_the_file_scan(spark, tiny_dir):
    docs = corpus_documents(spark, tiny_dir).where(F.col("corpus") == "some-corpus")
    plan = _plan(docs)
    assert "PushedFilters: [IsNotNull(corpus), EqualTo(corpus,some-corpus)" in plan


def test_file_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = _plan(corpus_documents(spark, tiny_dir).select("corpus", "text"))
    scan = [line for line in plan.splitlines() if "book_files" in line][0]
    assert "modified_at" not in scan and "length" not in scan


def test_corpus_jobs_evaluate_no_python_per_row(spark, tiny_dir):
    for job in (C.word_frequencies, C.top_words_by_corpus, C.document_language_guess,
                C.token_totals, C.length_histogram):
        plan = _plan(job(spark, tiny_dir))
        assert "BatchEvalPython" not in plan, job.__name__
