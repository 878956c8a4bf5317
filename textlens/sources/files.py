"""Corpus documents straight from storage: folders of text files and ZIP files.

The table sources in :mod:`textlens.sources.documents` read files that were
already loaded into ``book_files`` and ``archives``.  These functions read the
same things where they lie: ``<root>/<folder>`` holds a corpus's text files
and ``<root>/<archive_name>`` its ZIP archive, as named by the catalog.

Files are read with Spark's ``binaryFile`` source so that the bytes are
decoded by the same rule as the tables (ill-formed UTF-8 becomes U+FFFD, a
byte-order mark stays).  Only top-level ``*.txt`` files of a folder are read:
the glob does not descend into subfolders, and Spark's file listing skips
names starting with ``.`` or ``_``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.sources.archives import archive_entries
from textlens.sources.documents import documents_from_raw


def _catalog_rows(corpora: DataFrame) -> list:
    # The catalog has one row per author: small, and the paths to list are
    # needed by the driver, which plans the file scan.
    return corpora.select("corpus", "folder", "archive_name").collect()


def scan_corpus_files(spark: SparkSession, root: str, corpora: DataFrame) -> DataFrame:
    """Raw documents of every catalog corpus from its folder and its archive
    under ``root``.  Columns: corpus, lang, origin, source_id, path, content.

    ``source_id`` is NULL for files read from storage; ``path`` is the file
    path relative to ``root`` or the archive member name.
    """
    root = root.rstrip("/")
    rows = _catalog_rows(corpora)
    folders = _one_glob(root, [f"{r.folder.rstrip('/')}/*.txt" for r in rows if r.folder])
    zips = _one_glob(root, [r.archive_name for r in rows if r.archive_name])
    langs = corpora.select("corpus", "lang", "folder", "archive_name")
    parts = []
    if folders:
        files = (_binary_files(spark, folders)
                 .select(F.regexp_replace("path", "^.*?" + _quote(root) + "/", "").alias("rel"),
                         "content"))
        files = files.withColumn("folder", F.regexp_extract("rel", r"^(.*/)[^/]*$", 1))
        folders_of = langs.drop("archive_name").withColumn("folder", F.concat(F.rtrim("folder", F.lit("/")), F.lit("/")))
        parts.append(files.join(folders_of, "folder", "inner")
                     .select("corpus", "lang", F.lit("folder").alias("origin"),
                             F.lit(None).cast("long").alias("source_id"),
                             F.col("rel").alias("path"), "content"))
    if zips:
        blobs = (_binary_files(spark, zips)
                 .select(F.regexp_replace("path", "^.*?" + _quote(root) + "/", "").alias("archive_name"),
                         "content"))
        tagged = blobs.join(F.broadcast(langs.drop("folder")), "archive_name", "inner")
        entries = archive_entries(tagged.select(
            F.lit(None).cast("long").alias("archive_id"), "corpus",
            F.col("archive_name").alias("url"), "content"))
        members = (entries.where(F.col("member").isNotNull())
                   .join(F.broadcast(langs.select("corpus", "lang")), "corpus", "inner")
                   .select("corpus", "lang", F.lit("archive").alias("origin"),
                           F.lit(None).cast("long").alias("source_id"),
                           F.col("member").alias("path"), "content")
                   .repartition(spark.sparkContext.defaultParallelism))
        parts.append(members)
    if not parts:
        raise ValueError("the catalog names no folder and no archive")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one_glob(root: str, names: list[str]) -> str | None:
    """One Hadoop glob for several names under ``root`` (one listing pass)."""
    if not names:
        return None
    return f"{root}/{{{','.join(names)}}}" if len(names) > 1 else f"{root}/{names[0]}"


def _binary_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``binaryFile`` scan of a glob; a glob that matches nothing gives an
    empty table instead of an error."""
    from pyspark.errors import AnalysisException

    reader = spark.read.format("binaryFile")
    try:
        return reader.load(pattern)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], "path string, modificationTime timestamp, "
                                         "length long, content binary")


def _quote(s: str) -> str:
    return r"\Q" + s + r"\E"


def corpus_documents_from_files(spark: SparkSession, root: str, corpora: DataFrame) -> DataFrame:
    """Decoded documents of every catalog corpus read from storage.
    Columns: corpus, lang, origin, source_id, path, text."""
    return documents_from_raw(scan_corpus_files(spark, root, corpora))


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Line scan of text files: one row per line (blank lines kept), with the
    file path.  Columns: path, line."""
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"),
                                         F.col("value").alias("line"))
