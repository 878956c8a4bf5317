"""Jobs that write their result as a table and return the written table.

The functions of the other ``plans`` modules return lazy DataFrames that can
be composed; the ``*_table`` functions here run one of them and write it to
Parquet - at ``out``, or a fresh folder under the shared work folder - the
way a scheduled job publishes its output.  Where others read a table while it
is replaced, ``out`` is a :class:`~textlens.sources.versions.VersionedTable`.

Partitioned writes go through a ``rebalance`` on the partition columns: rows
are hash-distributed by those columns and adaptive execution splits a hot
partition value (one corpus may hold a third of all documents) into
advisory-size pieces and merges small ones, so no single task writes a third
of the data and no corpus ends up as thousands of tiny files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from textlens.plans import authors, corpus, crawl, feed, languages
from textlens.session import new_work_path
from textlens.sources import documents, feed as feed_source
from textlens.sources.archives import archive_entries
from textlens.sources.tables import read_table
from textlens.sources.versions import VersionedTable


def publish(df: DataFrame, name: str, partition_by: Sequence[str] = (),
            out: str | VersionedTable | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing ``out`` if given) and return the
    written table."""
    spark = df.sparkSession
    cols = list(partition_by)
    dealt = df.hint("rebalance", *cols) if cols else df
    if isinstance(out, VersionedTable):
        return out.replace(dealt, cols).select(*df.columns)
    path = out or new_work_path(spark, name)
    writer = dealt.write.mode("overwrite")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    written = spark.read.parquet(path)
    return written.select(*df.columns)


# documents -----------------------------------------------------------------

def folder_documents_table(spark: SparkSession, data_dir: str, out: str | VersionedTable | None = None) -> DataFrame:
    """:func:`~textlens.sources.documents.folder_documents`, written
    partitioned by corpus."""
    return publish(documents.folder_documents(spark, data_dir), "folder_documents",
                   ["corpus"], out)


def archive_members_table(spark: SparkSession, data_dir: str, out: str | VersionedTable | None = None,
                          unreadable_out: str | VersionedTable | None = None) -> DataFrame:
    """:func:`~textlens.sources.documents.archive_members`, written
    partitioned by corpus; the archives that cannot be opened are written
    beside it (``unreadable_out``) so they can be fetched again.  The archives
    are unpacked once for both."""
    entries = archive_entries(read_table(spark, data_dir, "archives"))
    publish(documents.unreadable_of(entries), "unreadable_archives", (), unreadable_out)
    return publish(documents.documents_of(entries), "archive_members", ["corpus"], out)


def corpus_documents_table(spark: SparkSession, data_dir: str, out: str | VersionedTable | None = None) -> DataFrame:
    """:func:`~textlens.sources.documents.corpus_documents`, written
    partitioned by corpus."""
    return publish(documents.corpus_documents(spark, data_dir), "corpus_documents",
                   ["corpus"], out)


# reports -------------------------------------------------------------------

def corpus_statistics_table(spark: SparkSession, data_dir: str, out: str | VersionedTable | None = None) -> DataFrame:
    """One statistics report row per corpus, written."""
    return publish(corpus.corpus_statistics(spark, data_dir), "corpus_statistics", (), out)


def corpus_profile_table(spark: SparkSession, data_dir: str, out: str | VersionedTable | None = None) -> DataFrame:
    """One profile report row per corpus, written."""
    return publish(corpus.corpus_profile(spark, data_dir), "corpus_profile", (), out)


def vocabulary_report_table(spark: SparkSession, data_dir: str, out: str | VersionedTable | None = None) -> DataFrame:
    """One vocabulary report row per corpus, written."""
    return publish(corpus.vocabulary_report(spark, data_dir), "vocabulary_report", (), out)


def author_statistics_table(spark: SparkSession, data_dir: str, corpus_name: str,
                            lang_code: str, out: str | VersionedTable | None = None) -> DataFrame:
    """The single report row of one corpus with a caller-given language
    code, written."""
    report = corpus.author_statistics(spark, data_dir, corpus_name, lang_code)
    return publish(report, "author_statistics", (), out)


# crawl and feed --------------------------------------------------------------

def crawl_word_count_table(spark: SparkSession, data_dir: str, out: str | VersionedTable | None = None) -> DataFrame:
    """Per-request crawl word totals, written."""
    return publish(crawl.crawl_word_count(spark, data_dir), "crawl_word_count", (), out)


def crawled_book_texts_table(spark: SparkSession, data_dir: str, out: str | VersionedTable | None = None) -> DataFrame:
    """Cleaned texts of the successfully fetched books, written."""
    return publish(crawl.crawled_book_texts(spark, data_dir), "crawled_book_texts", (), out)


def feed_records_table(spark: SparkSession, data_dir: str, out: str | VersionedTable | None = None,
                       quarantine_out: str | VersionedTable | None = None) -> DataFrame:
    """Typed feed records, written; unusable responses are written beside
    them with the reason (``quarantine_out``)."""
    publish(feed_source.feed_quarantine(spark, data_dir), "feed_quarantine", (), quarantine_out)
    return publish(feed_source.feed_records(spark, data_dir), "feed_records", (), out)


def country_rates_table(spark: SparkSession, data_dir: str, out: str | VersionedTable | None = None) -> DataFrame:
    """The country rate table, written."""
    return publish(feed.country_rates(spark, data_dir), "country_rates", (), out)


def language_predictions_table(spark: SparkSession, data_dir: str,
                               out: str | VersionedTable | None = None) -> DataFrame:
    """The language classifier's predictions (the model is saved by the
    training step), written."""
    return publish(languages.language_classifier(spark, data_dir), "language_classifier", (), out)


def repaired_documents_table(spark: SparkSession, data_dir: str, out: str | VersionedTable | None = None) -> DataFrame:
    """:func:`~textlens.plans.authors.repaired_documents`, written partitioned
    by corpus."""
    return publish(authors.repaired_documents(spark, data_dir), "repaired_documents", ["corpus"], out)
