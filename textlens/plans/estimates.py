"""Estimates over word occurrences: vocabulary size, heavy hitters and word
length quantiles.

* Vocabulary size uses a HyperLogLog++ sketch per corpus: each task keeps a
  fixed-size register array per corpus (64K six-bit registers at 0.5 %
  relative standard deviation) and only those arrays are shuffled, however
  many distinct words there are.
* Heavy hitters are words holding at least a given share of a corpus's word
  occurrences.  They come from the word-count aggregate (partial counts per
  task, then a shuffle of one row per distinct word), so their counts are
  exact, which is within any stated error.
* Length quantiles come from the per-corpus histogram of word lengths, a
  table with one row per distinct length, so they are exact as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators import frequency as fq
from textlens.sources.documents import corpus_documents

#: Relative standard deviation of the distinct-word sketch.
VOCABULARY_RSD = 0.005
#: Share of a corpus's word occurrences that makes a word a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def vocabulary_size(docs: DataFrame, keys: list[str], rsd: float = VOCABULARY_RSD) -> DataFrame:
    ex = docs.select(*keys, F.explode(tx.words("text")).alias("w"))
    return ex.groupBy(*keys).agg(
        F.approx_count_distinct(F.lower("w"), rsd).cast("double").alias("distinct_words"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus with words, an estimate of its number of distinct words.
    Columns: corpus, distinct_words."""
    return vocabulary_size(corpus_documents(spark, data_dir), ["corpus"])


def heavy_hitters(counts: DataFrame, keys: list[str], share: float) -> DataFrame:
    """Rows of a ``keys + [word, n]`` table whose n is at least ``share`` of
    the group's total.  The group totals form a small table (one row per
    group) that is joined back."""
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("_total"))
    joined = counts.join(totals, keys, "inner")
    return joined.where(F.col("n") >= F.col("_total") * F.lit(share)).drop("_total")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus, the words holding at least 1 % of its word occurrences,
    with their counts.  Columns: corpus, word, n."""
    counts = fq.word_counts(corpus_documents(spark, data_dir), ["corpus"])
    return heavy_hitters(counts, ["corpus"], HEAVY_HITTER_SHARE).select("corpus", "word", "n")


def length_quantiles(docs: DataFrame, keys: list[str],
                     quantiles: dict[str, float]) -> DataFrame:
    """For each quantile q, the smallest word length v whose cumulative share
    of word occurrences reaches q (lengths in code points of the lower-cased
    words)."""
    ex = docs.select(*keys, F.explode(tx.words("text")).alias("w"))
    hist = ex.groupBy(*keys, F.length(F.lower("w")).alias("len")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys).orderBy("len")
    cum = (hist.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("total", F.sum("n").over(Window.partitionBy(*keys))))
    aggs = [F.min(F.when(F.col("cum") >= F.col("total") * F.lit(q), F.col("len"))).cast("int")
            .alias(name) for name, q in quantiles.items()]
    return cum.groupBy(*keys).agg(*aggs)


def word_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus with words, the median and 90th percentile of word length
    over all word occurrences.  Columns: corpus, p50, p90."""
    return length_quantiles(corpus_documents(spark, data_dir), ["corpus"],
                            {"p50": 0.5, "p90": 0.9})
