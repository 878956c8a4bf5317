"""Structured Streaming jobs.

Each ``start_*`` function starts one streaming query that reads arriving
Parquet files of a table, keeps its progress and state in ``checkpoint`` and
writes a :class:`~textlens.streaming.tables.KeyedTable`.  A stopped query
restarted with the same checkpoint resumes where it stopped: files are read
once (the file source records them in the checkpoint), aggregation state is
restored, and a micro-batch replayed after a failure overwrites its own
output partition, so nothing is lost or counted twice.

The functions without ``start_`` run a job over the tables of a data folder
to completion (``availableNow``) and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.functions import text as tx
from textlens.operators.frequency import word_counts
from textlens.plans.crawl import (TEXT_URL_PREFIX, TEXT_URL_SUFFIX, page_facts, response_facts,
                                  slug_of, word_totals_from)
from textlens.plans.feed import current_from, extremes_from, rates_from
from textlens.session import new_work_path
from textlens.sources.documents import folder_documents_from
from textlens.sources.feed import quarantine_from, records_from
from textlens.sources.tables import read_table
from textlens.sources.web import latest_by_url, url_manifest
from textlens.streaming.tables import KeyedTable, run_to_end, stream_table

S, L, I, TS, D = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


WORD_COUNTS = _schema(("corpus", S), ("word", S), ("n", L))
TOKEN_TOTALS = _schema(("corpus", S), ("documents", L), ("tokens", L))
CURRENT_RATES = _schema(("name", S), ("updated_at", TS), ("snapshot_id", L),
                        ("population", L), ("cases_per_million", D))
QUARANTINE = _schema(("snapshot_id", L), ("fetched_at", TS), ("reason", S))
EXTREMES = _schema(("snapshot_id", L), ("kind", S), ("name", S), ("cases_per_million", D))
PAGE_FACTS = _schema(("url", S), ("fetched_at", TS), ("links", T.ArrayType(S)),
                     ("quote_words", L))
RESPONSE_FACTS = _schema(("url", S), ("fetched_at", TS), ("status", I), ("words", L))
WORD_TOTALS = _schema(("request_id", L), ("corpus", S), ("book_words", L),
                      ("page_words", L), ("total_words", L))


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "append", once: bool = True):
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


# --------------------------------------------------------------------------
# corpus folders
# --------------------------------------------------------------------------

def start_word_frequencies(spark: SparkSession, source: str, corpora: DataFrame,
                           table: KeyedTable, checkpoint: str, glob: str | None = None,
                           max_files_per_trigger: int | None = None, once: bool = True):
    """Per-corpus word counts of arriving folder files (top-level ``.txt``
    files only).  The aggregation state holds one count per corpus and word;
    each micro-batch upserts the counts it changed."""
    files = stream_table(spark, source, "book_files", glob, max_files_per_trigger)
    counts = word_counts(folder_documents_from(corpora, files), ["corpus"])
    return _start(counts, table.write_batch, checkpoint, "update", once)


def start_token_totals(spark: SparkSession, source: str, corpora: DataFrame,
                       table: KeyedTable, checkpoint: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None, once: bool = True):
    """Per-corpus document and single-space token totals of arriving folder
    files."""
    files = stream_table(spark, source, "book_files", glob, max_files_per_trigger)
    docs = folder_documents_from(corpora, files)
    totals = docs.groupBy("corpus").agg(F.count(F.lit(1)).alias("documents"),
                                        F.sum(tx.token_count("text")).alias("tokens"))
    return _start(totals, table.write_batch, checkpoint, "update", once)


def streaming_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept by a stream over the folder files of ``data_dir``.
    Columns: corpus, word, n."""
    base = new_work_path(spark, "streaming_word_frequencies")
    table = KeyedTable(f"{base}/table", ["corpus", "word"], WORD_COUNTS)
    run_to_end(start_word_frequencies(spark, data_dir, read_table(spark, data_dir, "corpora"),
                                      table, f"{base}/checkpoint"))
    return table.current(spark)


def streaming_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document and token totals kept by a stream over the folder files.
    Columns: corpus, documents, tokens."""
    base = new_work_path(spark, "streaming_token_totals")
    table = KeyedTable(f"{base}/table", ["corpus"], TOKEN_TOTALS)
    run_to_end(start_token_totals(spark, data_dir, read_table(spark, data_dir, "corpora"),
                                  table, f"{base}/checkpoint"))
    return table.current(spark)


# --------------------------------------------------------------------------
# country feed
# --------------------------------------------------------------------------

def merge_latest_rates(batch: DataFrame, batch_id: int, table: KeyedTable,
                       quarantine: KeyedTable) -> None:
    """Upsert one micro-batch of feed snapshots into the current-rate table.

    A record replaces the stored row of its country only when it is newer:
    greater ``updated_at``, then greater ``snapshot_id``.  A repeated snapshot
    therefore changes nothing, and a stale record never wins.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        quarantine.write_batch(quarantine_from(batch), batch_id)
        best = current_from(records_from(batch)).alias("c")
        stored = table.current(spark, before_batch=batch_id).alias("o")
        newer = best.join(stored, F.col("c.name") == F.col("o.name"), "left").where(
            F.col("o.name").isNull()
            | (F.struct("c.updated_at", "c.snapshot_id") > F.struct("o.updated_at", "o.snapshot_id")))
        table.write_batch(newer.select("c.*"), batch_id)
    finally:
        batch.unpersist()


def start_latest_rates(spark: SparkSession, source: str, table: KeyedTable,
                       quarantine: KeyedTable, checkpoint: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None, once: bool = True):
    snaps = stream_table(spark, source, "feed_snapshots", glob, max_files_per_trigger)
    return _start(snaps, lambda df, bid: merge_latest_rates(df, bid, table, quarantine),
                  checkpoint, "append", once)


def streaming_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-rate table kept by a stream over the feed snapshots.
    Columns: name, updated_at, snapshot_id, population, cases_per_million."""
    base = new_work_path(spark, "streaming_latest_rates")
    table = KeyedTable(f"{base}/table", ["name"], CURRENT_RATES)
    quarantine = KeyedTable(f"{base}/quarantine", ["snapshot_id"], QUARANTINE, compact_every=0)
    run_to_end(start_latest_rates(spark, data_dir, table, quarantine, f"{base}/checkpoint"))
    return table.current(spark)


def write_extremes(batch: DataFrame, batch_id: int, table: KeyedTable) -> None:
    rates = rates_from(records_from(batch))
    hi = extremes_from(rates, highest=True).withColumn("kind", F.lit("highest"))
    lo = extremes_from(rates, highest=False).withColumn("kind", F.lit("lowest"))
    table.write_batch(hi.unionByName(lo), batch_id)


def start_rate_extremes(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                        glob: str | None = None, max_files_per_trigger: int | None = None,
                        once: bool = True):
    """Each new snapshot's highest and lowest rate, appended.  Snapshots are
    deduplicated by id in the stream's state (one entry per snapshot, not
    per record), so a snapshot that arrives again adds nothing."""
    snaps = stream_table(spark, source, "feed_snapshots", glob, max_files_per_trigger)
    unique = snaps.dropDuplicates(["snapshot_id"])
    return _start(unique, lambda df, bid: write_extremes(df, bid, table), checkpoint,
                  "append", once)


def streaming_rate_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest rate of every snapshot, published by a stream.
    Columns: snapshot_id, kind, name, cases_per_million."""
    base = new_work_path(spark, "streaming_rate_extremes")
    table = KeyedTable(f"{base}/table", ["snapshot_id", "kind"], EXTREMES, compact_every=0)
    run_to_end(start_rate_extremes(spark, data_dir, table, f"{base}/checkpoint"))
    return table.appended(spark)


# --------------------------------------------------------------------------
# crawl
# --------------------------------------------------------------------------

def _newer_facts(facts: DataFrame, table: KeyedTable, batch_id: int) -> DataFrame:
    stored = table.current(facts.sparkSession, before_batch=batch_id).select(
        "url", F.col("fetched_at").alias("_stored_at"))
    joined = facts.join(stored, "url", "left")
    return joined.where(F.col("_stored_at").isNull()
                        | (F.col("fetched_at") > F.col("_stored_at"))).drop("_stored_at")


def _affected_requests(requests: DataFrame, manifest: DataFrame, pages: DataFrame,
                       changed_pages: DataFrame, changed_responses: DataFrame) -> DataFrame:
    """Request ids whose totals a batch can change: a changed catalog page,
    a changed numbered page of their manifest, or a changed response for a
    book text their current catalog page links to."""
    page_urls = changed_pages.select("url")
    by_catalog = requests.join(page_urls.withColumnRenamed("url", "catalog_url"),
                               "catalog_url", "left_semi").select("request_id")
    by_manifest = manifest.join(page_urls, "url", "left_semi").select("request_id")
    links = (requests.select("request_id", "catalog_url")
             .join(pages.select(F.col("url").alias("catalog_url"), "links"), "catalog_url")
             .select("request_id", F.explode("links").alias("href")))
    book_urls = links.select("request_id", F.concat(
        F.lit(TEXT_URL_PREFIX), slug_of("href"), F.lit(TEXT_URL_SUFFIX)).alias("url"))
    by_books = book_urls.join(changed_responses.select("url"), "url", "left_semi") \
        .select("request_id")
    return by_catalog.unionByName(by_manifest).unionByName(by_books).distinct()


def merge_crawl_batch(batch: DataFrame, batch_id: int, requests: DataFrame,
                      manifest: DataFrame, pages: KeyedTable, responses: KeyedTable,
                      totals: KeyedTable) -> None:
    """Fold one micro-batch of fetched pages and fetch-log rows into the
    current page and response facts (a later ``fetched_at`` replaces an
    earlier one), then refresh the totals of the requests the batch touches.
    The first batch writes every request, so requests without any fetched
    data still have a row (zeros)."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        new_pages = latest_by_url(batch.where(F.col("kind") == "page"))
        pages.write_batch(_newer_facts(page_facts(new_pages), pages, batch_id), batch_id)
        new_resp = latest_by_url(batch.where(F.col("kind") == "response"))
        responses.write_batch(_newer_facts(response_facts(new_resp), responses, batch_id),
                              batch_id)
        current_pages = pages.current(spark)
        if totals.has_batches_before(spark, batch_id):
            affected = _affected_requests(requests, manifest, current_pages,
                                          pages.batch_rows(spark, batch_id),
                                          responses.batch_rows(spark, batch_id))
            scope = requests.join(affected, "request_id", "left_semi")
        else:
            scope = requests
        fresh = word_totals_from(scope, manifest, current_pages, responses.current(spark))
        totals.write_batch(fresh, batch_id)
    finally:
        batch.unpersist()


def start_crawl_word_count(spark: SparkSession, source: str, requests: DataFrame,
                           manifest: DataFrame, pages: KeyedTable, responses: KeyedTable,
                           totals: KeyedTable, checkpoint: str, glob_pages: str | None = None,
                           glob_responses: str | None = None,
                           max_files_per_trigger: int | None = None, once: bool = True):
    """Word totals per crawl request while pages and fetch-log rows arrive in
    any order.  Both streams are read as one, tagged by kind."""
    p = stream_table(spark, source, "web_pages", glob_pages, max_files_per_trigger).select(
        F.lit("page").alias("kind"), "url", "fetched_at", "status", "html",
        F.lit(None).cast("binary").alias("content"))
    r = stream_table(spark, source, "http_responses", glob_responses,
                     max_files_per_trigger).select(
        F.lit("response").alias("kind"), "url", "fetched_at", "status",
        F.lit(None).cast("string").alias("html"), "content")
    both = p.unionByName(r)
    return _start(both, lambda df, bid: merge_crawl_batch(
        df, bid, requests, manifest, pages, responses, totals), checkpoint, "append", once)


def streaming_crawl_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-request crawl word totals kept current by a stream.
    Columns: request_id, corpus, book_words, page_words, total_words."""
    base = new_work_path(spark, "streaming_crawl_word_count")
    pages = KeyedTable(f"{base}/pages", ["url"], PAGE_FACTS)
    responses = KeyedTable(f"{base}/responses", ["url"], RESPONSE_FACTS)
    totals = KeyedTable(f"{base}/totals", ["request_id"], WORD_TOTALS)
    run_to_end(start_crawl_word_count(
        spark, data_dir, read_table(spark, data_dir, "crawl_requests"),
        url_manifest(spark, data_dir), pages, responses, totals, f"{base}/checkpoint"))
    return totals.current(spark)
