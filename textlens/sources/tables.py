"""Declared schemas of the input tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so the schema is fixed
up front (no inference pass over the data) and Parquet column pruning and
filter pushdown apply from the first operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # corpus catalog: one row per author's corpus
    "corpora": _schema(("corpus", S), ("author", S), ("lang", S), ("folder", S),
                       ("archive_name", S), ("archive_url", S)),
    # word senses keyed by surface form
    "lexicon": _schema(("word", S), ("lang", S), ("sense_rank", I), ("head", S), ("pos", S)),
    # raw files as found in corpus folders
    "book_files": _schema(("file_id", L), ("corpus", S), ("path", S), ("modified_at", TS),
                          ("length", L), ("content", B)),
    # downloaded ZIP archives of corpora
    "archives": _schema(("archive_id", L), ("corpus", S), ("url", S), ("fetched_at", TS),
                        ("content", B)),
    # one crawl of an author's catalog page
    "crawl_requests": _schema(("request_id", L), ("corpus", S), ("catalog_url", S),
                              ("requested_at", TS)),
    # numbered supplementary pages of a crawl request
    "page_ranges": _schema(("request_id", L), ("template", S), ("first_no", I),
                           ("page_count", I)),
    # fetched HTML pages
    "web_pages": _schema(("url", S), ("fetched_at", TS), ("status", I), ("html", S)),
    # fetch log of book text URLs
    "http_responses": _schema(("url", S), ("fetched_at", TS), ("status", I), ("content", B),
                              ("error", S)),
    # raw responses of the country-statistics feed
    "feed_snapshots": _schema(("snapshot_id", L), ("fetched_at", TS), ("source_url", S),
                              ("body", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan is too coarse.

    A table written as one Parquet row group is read by one task, which would
    leave every other core idle during tokenization.  Such a scan is spread
    over four partitions per core, so that files of very different sizes even
    out.  Large inputs already arrive in many splits and are returned
    unchanged (no extra shuffle).
    """
    spark = df.sparkSession
    target = min_partitions or 4 * spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
