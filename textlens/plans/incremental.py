"""Re-runnable batch job that folds newly arrived folder files into a stored
per-corpus word-count table.

Layout of the store (any Hadoop-compatible path):

``versions/<run>/counts``     counts of the files that a run added (corpus, word, n)
``versions/<run>/processed``  the ids of these files
``commits/<N>``               written last; lists the runs that make up version N

The table is the sum of its runs.  A run reads the newest committed version,
counts only the files whose id no run has processed (an anti join) and writes
just their words, then commits the longer list.  So that the list stays short,
MERGED_RUNS runs of one level are added up to one of the next level: a word is
written again only each time the number of runs has grown that many times.

A run that fails before the commit leaves nothing visible; repeating it redoes
the same version.  Of two runs that overlap, the second to commit fails and is
to be repeated.  A repeated run after success finds no new files and adds
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.operators.frequency import word_counts
from textlens.session import hadoop_fs, materialize, new_work_path
from textlens.sources.documents import folder_documents_from
from textlens.sources.tables import read_table, spread

COUNTS = T.StructType([T.StructField("corpus", T.StringType()),
                       T.StructField("word", T.StringType()),
                       T.StructField("n", T.LongType())])
PROCESSED = T.StructType([T.StructField("file_id", T.LongType())])
#: Runs of one level that are added up to one of the next.
MERGED_RUNS = 8


def committed_versions(spark: SparkSession, store: str) -> list[int]:
    fs, p = hadoop_fs(spark, f"{store}/commits")
    if not fs.exists(p):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(p)
                  if s.getPath().getName().isdigit())


def current_version(spark: SparkSession, store: str) -> int | None:
    versions = committed_versions(spark, store)
    return versions[-1] if versions else None


def version_runs(spark: SparkSession, store: str, version: int | None) -> list[tuple[int, str]]:
    """(level, name) of the runs that make up a version, oldest first."""
    if version is None:
        return []
    fs, p = hadoop_fs(spark, f"{store}/commits/{version}")
    commit = fs.open(p)
    listed = commit.readUTF()
    commit.close()
    runs = (run.rpartition(":") for run in listed.split())
    return [(int(level or 0), name) for level, _, name in runs]


def _read(spark: SparkSession, store: str, runs: list[tuple[int, str]], part: str, schema: T.StructType) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{store}/versions/{name}/{part}" for _, name in runs])


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("corpus", "word").agg(F.sum("n").alias("n"))


def stored_counts(spark: SparkSession, store: str) -> DataFrame:
    """The committed word-count table (empty before the first run)."""
    runs = version_runs(spark, store, current_version(spark, store))
    counts = _read(spark, store, runs, "counts", COUNTS)
    return _added_up(counts) if len(runs) > 1 else counts


def _merge_runs(spark: SparkSession, store: str, runs: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Add up the newest runs for as long as MERGED_RUNS of them have one level."""
    while len(runs) >= MERGED_RUNS and len({level for level, _ in runs[-MERGED_RUNS:]}) == 1:
        old, merged = runs[-MERGED_RUNS:], (runs[-1][0] + 1, uuid.uuid4().hex)
        _added_up(_read(spark, store, old, "counts", COUNTS)).write.parquet(f"{store}/versions/{merged[1]}/counts")
        _read(spark, store, old, "processed", PROCESSED).write.parquet(f"{store}/versions/{merged[1]}/processed")
        runs = [*runs[:-MERGED_RUNS], merged]
    return runs


def update_word_counts(spark: SparkSession, store: str, corpora: DataFrame,
                       book_files: DataFrame) -> int:
    """Fold the not-yet-processed rows of ``book_files`` into the store and
    return the committed version number."""
    v = current_version(spark, store)
    runs = version_runs(spark, store, v)
    done = _read(spark, store, runs, "processed", PROCESSED)
    # The ids of this run are fixed first, so files that land while the run
    # is going are neither counted nor recorded until the next run.
    new_ids = materialize(book_files.select("file_id").join(done, "file_id", "left_anti"))
    if not new_ids.isEmpty():
        run = uuid.uuid4().hex
        new_files = book_files.join(new_ids, "file_id", "left_semi")
        new_counts = word_counts(folder_documents_from(corpora, new_files), ["corpus"])
        new_counts.write.parquet(f"{store}/versions/{run}/counts")
        new_ids.write.parquet(f"{store}/versions/{run}/processed")
        runs = _merge_runs(spark, store, [*runs, (0, run)])
    nxt = 0 if v is None else v + 1
    fs, p = hadoop_fs(spark, f"{store}/commits/{nxt}")
    commit = fs.create(p, False)  # fails if another run has committed this version
    commit.writeUTF(" ".join(f"{level}:{name}" for level, name in runs))
    commit.close()
    return nxt


def incremental_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental job over the folder files of ``data_dir`` into a
    fresh store and return the stored table.  Columns: corpus, word, n."""
    store = new_work_path(spark, "incremental_word_frequencies")
    update_word_counts(spark, store, read_table(spark, data_dir, "corpora"),
                       spread(read_table(spark, data_dir, "book_files")))
    return stored_counts(spark, store)
