"""Corpus documents from folder files and ZIP archives.

A document is one decoded text with its corpus and provenance:
``origin`` is ``'folder'`` (``source_id`` = file id, ``path`` = file path) or
``'archive'`` (``source_id`` = archive id, ``path`` = member name).

Only top-level ``*.txt`` entries are documents: the name (the part after the
corpus folder, or the member name) must end with ``.txt`` (case matters),
contain no ``/`` and not start with ``.``.  Decoding is the same for both
origins and runs in the JVM: UTF-8 with each maximal ill-formed byte
subsequence replaced by one U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.text import decode_utf8
from textlens.sources.archives import archive_entries
from textlens.sources.tables import read_table, spread

DOCUMENT_KEY = ["origin", "source_id", "path"]


def top_level_text_name(name: Column) -> Column:
    """Whether a name is that of a document (see module docstring)."""
    return name.endswith(".txt") & ~name.contains("/") & ~name.startswith(".")


# --------------------------------------------------------------------------
# folders
# --------------------------------------------------------------------------

def folder_files(corpora: DataFrame, book_files: DataFrame) -> DataFrame:
    """Rows of ``book_files`` that are top-level ``.txt`` files of their
    corpus folder, with the raw ``content`` still undecoded.

    Where the catalog is measured as small, as it is with one row per author,
    it is joined by broadcast and the file table is not shuffled.
    """
    folders = corpora.select("corpus", "folder").where(F.col("folder").isNotNull())
    files = book_files.join(folders, "corpus", "inner")
    name = F.expr("substring(path, length(folder) + 1)")
    return (files.where(F.col("path").startswith(F.col("folder")))
            .where(top_level_text_name(name))
            .drop("folder"))


def folder_documents_from(corpora: DataFrame, book_files: DataFrame) -> DataFrame:
    files = folder_files(corpora, book_files)
    return files.select("file_id", "corpus", "path", decode_utf8("content").alias("text"))


def folder_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top-level ``.txt`` file of a corpus folder as one decoded document.

    Columns: file_id, corpus, path, text.
    """
    return folder_documents_from(read_table(spark, data_dir, "corpora"),
                                 spread(read_table(spark, data_dir, "book_files")))


# --------------------------------------------------------------------------
# archives
# --------------------------------------------------------------------------

def documents_of(entries: DataFrame) -> DataFrame:
    """The members among archive entries as decoded documents."""
    return entries.where(F.col("member").isNotNull()).select(
        "archive_id", "corpus", "member", decode_utf8("content").alias("text"))


def unreadable_of(entries: DataFrame) -> DataFrame:
    """The archives among archive entries that have to be fetched again."""
    return entries.where(~F.col("readable")).select("archive_id", "corpus", "url")


def archive_members_from(archives: DataFrame) -> DataFrame:
    return documents_of(archive_entries(archives))


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top-level ``.txt`` member of each readable archive as one decoded
    document.  Columns: archive_id, corpus, member, text."""
    return archive_members_from(read_table(spark, data_dir, "archives"))


def unreadable_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives whose content cannot be opened as ZIP, to be fetched again.
    Columns: archive_id, corpus, url."""
    return unreadable_of(archive_entries(read_table(spark, data_dir, "archives")))


# --------------------------------------------------------------------------
# all documents
# --------------------------------------------------------------------------

def raw_documents(spark: SparkSession, data_dir: str, corpus: str | None = None) -> DataFrame:
    """Documents of every configured corpus, or of one, with their raw bytes.

    Corpora are chosen before their archives are unpacked.

    Columns: corpus, lang, origin, source_id, path, content (binary).
    """
    def read(name: str) -> DataFrame:
        rows = read_table(spark, data_dir, name)
        return rows if corpus is None else rows.where(F.col("corpus") == corpus)

    corpora = read("corpora")
    folder = (folder_files(corpora, spread(read("book_files")))
              .select("corpus", F.lit("folder").alias("origin"),
                      F.col("file_id").alias("source_id"), "path", "content"))
    archives = read("archives").join(corpora.select("corpus"), "corpus", "left_semi")
    archived = (archive_entries(archives)
                .where(F.col("member").isNotNull())
                .select("corpus", F.lit("archive").alias("origin"),
                        F.col("archive_id").alias("source_id"),
                        F.col("member").alias("path"), "content"))
    langs = corpora.select("corpus", "lang")
    docs = folder.unionByName(archived).join(langs, "corpus", "inner")
    return docs.select("corpus", "lang", "origin", "source_id", "path", "content")


def documents_from_raw(raw: DataFrame) -> DataFrame:
    return raw.select("corpus", "lang", "origin", "source_id", "path",
                      decode_utf8("content").alias("text"))


def corpus_documents(spark: SparkSession, data_dir: str, corpus: str | None = None) -> DataFrame:
    """Every configured corpus's documents (or those of one ``corpus``) from its
    folder files and its archives, tagged with corpus and language; nothing is
    deduplicated.

    Columns: corpus, lang, origin, source_id, path, text.
    """
    return documents_from_raw(raw_documents(spark, data_dir, corpus))


def write_documents(docs: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Sink: write a document table as Parquet partitioned by corpus, so later
    jobs prune to the corpora they read.  The rows are rebalanced by corpus
    first, so adaptive execution splits a hot corpus over several writers."""
    docs.hint("rebalance", "corpus").write.mode(mode).partitionBy("corpus").parquet(path)
