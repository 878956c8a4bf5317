"""Jobs that fetch from the web and save what the analysis jobs read.

A fetcher takes a table of URLs (column ``url``) and returns their responses
(url, fetched_at, status, content, error); :func:`textlens.sources.fetch.fetch`
is the one for HTTP.  Responses are written before anything reads them, since
Spark may run a task more than once and a fetch is a side effect.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.text import decode_utf8
from textlens.plans.crawl import catalog_links_from, link_slugs_from
from textlens.plans.feed import rates_from
from textlens.sources.archives import archive_entries
from textlens.sources.feed import records_from
from textlens.sources.fetch import fetch, fetch_catalog_archives, fetch_missing, save_responses
from textlens.sources.tables import read_table, table_path
from textlens.sources.web import expand_ranges, latest_by_url

Fetcher = Callable[[DataFrame], DataFrame]


def _distinct_urls(*columns: DataFrame) -> DataFrame:
    urls = columns[0].toDF("url")
    for more in columns[1:]:
        urls = urls.unionByName(more.toDF("url"))
    return urls.where(F.col("url").isNotNull()).distinct()


def crawl_library(requests: DataFrame, ranges: DataFrame, folder: str,
                  fetch_pages: Fetcher = fetch, fetch_texts: Fetcher = fetch,
                  since: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Fetch catalog pages, numbered pages and then the book texts that the
    catalog pages just fetched link to; every distinct URL once.

    Adds to the tables ``web_pages`` and ``http_responses`` in ``folder``,
    which the crawl jobs read, and returns both.  A page that gives no answer
    is not saved; a book text that gives none is saved with its error.

    To go on with a crawl that failed, give the time at which it began as
    ``since``: what has been answered since then is not asked for again.
    """
    since = since or datetime.now(timezone.utc)

    def as_pages(answers: DataFrame) -> DataFrame:
        return answers.where(F.col("status").isNotNull()).select(
            "url", "fetched_at", "status", decode_utf8("content").alias("html"))

    def as_texts(answers: DataFrame) -> DataFrame:
        return answers.withColumn("content", F.when(F.col("status").isNotNull(), F.col("content")))

    pages = fetch_missing(_distinct_urls(requests.select("catalog_url"), expand_ranges(ranges).select("url")),
                          folder, "web_pages", fetch_pages, since, as_pages)

    links = link_slugs_from(catalog_links_from(requests, latest_by_url(pages)))
    texts = fetch_missing(_distinct_urls(links.select("text_url")), folder, "http_responses", fetch_texts, since, as_texts)
    return pages, texts


def update_feed(snapshots: DataFrame, folder: str, fetcher: Fetcher = fetch) -> DataFrame:
    """Fetch every source of the feed once, save the responses as new snapshots
    and rank their countries by cases per million.

    Adds to the table ``feed_snapshots`` in ``folder``, under identifiers above
    all known ones.  Ties take consecutive ranks; a country without a rate has
    none.  Columns: source_url, rank, name, population, cases_per_million.
    """
    spark = snapshots.sparkSession
    last = snapshots.agg(F.max("snapshot_id")).first()[0] or 0
    answers = fetcher(_distinct_urls(snapshots.select("source_url"))).where(F.col("content").isNotNull())
    new = answers.select((F.monotonically_increasing_id() + last + 1).alias("snapshot_id"), "fetched_at",
                         F.col("url").alias("source_url"), decode_utf8("content").alias("body"))
    save_responses(new, table_path(folder, "feed_snapshots"))
    saved = read_table(spark, folder, "feed_snapshots").where(F.col("snapshot_id") > last)
    rates = rates_from(records_from(saved)).join(saved.select("snapshot_id", "source_url"), "snapshot_id")
    # A source's countries come from one response, which one task has parsed.
    order = Window.partitionBy("source_url").orderBy(
        F.desc_nulls_last("cases_per_million"), F.asc_nulls_last("name"))
    return (rates.withColumn("rank", F.row_number().over(order))
            .select("source_url", F.when(F.col("cases_per_million").isNotNull(), F.col("rank")).alias("rank"),
                    "name", "population", "cases_per_million"))


def download_corpora(corpora: DataFrame, folder: str, fetcher: Fetcher | None = None) -> DataFrame:
    """Download the archive of every corpus that names one, save them and say
    what they hold.

    Adds to the table ``archives`` in ``folder``.  A failed download has no
    ``bytes`` and is not readable.
    Columns: corpus, archive_url, bytes, readable, documents.
    """
    save_responses(fetch_catalog_archives(corpora, fetcher), table_path(folder, "archives"))
    saved = read_table(corpora.sparkSession, folder, "archives")
    held = (archive_entries(saved).groupBy("corpus", F.col("url").alias("archive_url"))
            .agg(F.min("readable").alias("readable"), F.count("member").alias("documents")))
    sizes = saved.select("corpus", F.col("url").alias("archive_url"),
                         F.octet_length("content").cast("long").alias("bytes"))
    return (corpora.where(F.col("archive_url").isNotNull()).select("corpus", "archive_url")
            .join(sizes, ["corpus", "archive_url"], "left").join(held, ["corpus", "archive_url"], "left")
            .select("corpus", "archive_url", "bytes", F.coalesce("readable", F.lit(False)).alias("readable"),
                    F.coalesce("documents", F.lit(0)).cast("long").alias("documents")))
