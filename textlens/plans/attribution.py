"""Judge by style who wrote a book: Burrows's Delta over the most frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import frequency as fq
from textlens.operators.ranking import top_k
from textlens.plans.crawl import crawled_book_texts
from textlens.session import materialize
from textlens.sources.documents import corpus_documents
from textlens.sources.tables import read_table

FEATURES = 150
#: Deviations below the first count as none, distances within the second as equal.
LEAST_DEVIATION, TIE = 1e-12, 1e-9


def _shares(counts: DataFrame, key: str, features: list[str]) -> DataFrame:
    """``key, word, share`` for every feature word of every group with words, 0 included."""
    sizes = counts.groupBy(key).agg(F.sum("n").alias("size"))
    every = sizes.select(key, "size", F.explode(F.array(*map(F.lit, features))).alias("word"))
    return (every.join(counts, [key, "word"], "left")
            .select(key, "word", (F.coalesce("n", F.lit(0)) / F.col("size")).alias("share")))


def attribute_texts(texts: DataFrame, docs: DataFrame, key: str, features: int = FEATURES) -> DataFrame:
    """The corpus of ``docs`` whose style is nearest to each of ``texts``.

    The distance is the mean difference of the shares of the most frequent
    words, each in units of its deviation over the corpora.  Ties go to the
    first name.  Texts without words give no row.
    Columns: the ``key`` of ``texts``, nearest, distance.
    """
    counts = materialize(fq.word_counts(docs, ["corpus"]))
    pooled = counts.groupBy("word").agg(F.sum("n").alias("n"))
    # At most ``features`` words come to the driver.
    common = [row["word"] for row in top_k(pooled, [], [F.desc("n"), F.asc("word")], features).collect()]
    if not common:
        return texts.limit(0).select(key, F.lit("").alias("nearest"), F.lit(0.0).alias("distance"))
    styles = materialize(_shares(counts, "corpus", common))
    deviations = styles.groupBy("word").agg(F.stddev_pop("share").alias("deviation"))
    styles = styles.join(deviations, "word").withColumnRenamed("share", "usual")
    books = _shares(materialize(fq.word_counts(texts, [key])), key, common)
    apart = F.when(F.col("deviation") >= LEAST_DEVIATION, F.abs(F.col("share") - F.col("usual")) / F.col("deviation"))
    distances = (books.join(styles, "word").groupBy(key, "corpus")
                 .agg(F.coalesce(F.avg(apart), F.lit(0.0)).alias("distance")))
    # One entry for each configured corpus.
    near = distances.groupBy(key).agg(F.min("distance").alias("distance"),
                                      F.collect_list(F.struct("corpus", "distance")).alias("all"))
    ties = F.filter("all", lambda one: one["distance"] <= F.col("distance") + TIE)
    return near.select(key, F.array_min(F.transform(ties, lambda one: one["corpus"])).alias("nearest"), "distance")


def book_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled book with the corpus it is filed under and the one nearest in style.
    Columns: text_url, corpus, nearest, distance."""
    books = crawled_book_texts(spark, data_dir)
    filed = books.select("text_url", "request_id").join(
        read_table(spark, data_dir, "crawl_requests").select("request_id", "corpus"), "request_id")
    judged = attribute_texts(books, corpus_documents(spark, data_dir), "text_url")
    return filed.join(judged, "text_url").select("text_url", "corpus", "nearest", "distance")
