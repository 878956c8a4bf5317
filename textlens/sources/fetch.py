"""Fetch a table of URLs over HTTP and save the responses.

Every distinct URL is fetched once.  URLs are dealt to a fixed number of tasks
by host, and each task runs a few requests at a time with a timeout per
request, so neither the web nor a single host sees more requests at once than
allowed, however large the cluster.  The result - status, body and error per URL - is written to a table
before anything reads it, because Spark may run a task more than once and a
fetch is a side effect; analysis jobs only ever read the saved log.

The transport is a plain function ``(url, timeout) -> (status, body, error)``
so that tests and other protocols can replace the HTTP client.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.session import materialize, new_work_path, path_exists, ship_package
from textlens.sources.tables import SCHEMAS, read_table, table_path
from textlens.sources.web import url_manifest

Transport = Callable[[str, float], tuple]

USER_AGENT = "textlens/0.1"


#: A longer body is not kept: its response is an error that begins with TOO_LONG.
MAX_BODY_BYTES = 256 * 1024 * 1024
TOO_LONG = "BodyTooLong"
#: Responses that are saved together; a run that fails loses at most these.
RESPONSES_A_ROUND = 100_000


class BodyTooLong(Exception):
    """A response is longer than allowed."""


def read_body(response, most: int) -> bytes:
    """The body of a response, read in pieces until it ends or exceeds ``most`` bytes."""
    parts, size = [], 0
    while part := response.read(1 << 16):
        size += len(part)
        if size > most:
            raise BodyTooLong(f"more than {most} bytes")
        parts.append(part)
    return b"".join(parts)


def http_get(url: str, timeout: float, most: int = MAX_BODY_BYTES) -> tuple[int | None, bytes | None, str | None]:
    """GET ``url``: (status, body, None) for any HTTP answer, or
    (None, None, error) when no answer came or its body exceeds ``most`` bytes."""
    req = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
    try:
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, read_body(resp, most), None
        except urllib.error.HTTPError as e:
            return e.code, read_body(e, most), None
    except Exception as e:
        return None, None, f"{type(e).__name__}: {e}"


def _fetch_batches(transport: Transport, concurrency: int, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                # One row for each request in flight, so few bodies are held at once.
                for start in range(0, len(batch), concurrency):
                    urls = list(batch["url"][start:start + concurrency])
                    results = list(pool.map(lambda u: transport(u, timeout), urls))
                    now = datetime.now(timezone.utc)
                    yield pd.DataFrame({
                        "url": urls,
                        "fetched_at": [now] * len(urls),
                        "status": pd.array([r[0] for r in results], dtype="Int32"),
                        "content": [r[1] for r in results],
                        "error": [r[2] for r in results],
                    })
    return run


def fetch(urls: DataFrame, transport: Transport = http_get, concurrency: int = 8,
          timeout: float = 10.0, at_once: int = 256, per_host: int = 16) -> DataFrame:
    """Responses for the distinct non-null ``url`` values of ``urls``
    (lazy: write the result once with :func:`save_responses`).  A task runs
    ``concurrency`` requests at a time; all tasks together run at most
    ``at_once``, and at most ``per_host`` to one host (neither limit goes
    below ``concurrency``).
    Columns: url, fetched_at, status, content, error."""
    spark = urls.sparkSession
    ship_package(spark)
    host = F.lower(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")))
    lane = F.pmod(F.xxhash64("url"), F.lit(max(1, per_host // concurrency)))
    distinct = (urls.select("url").where(F.col("url").isNotNull()).distinct()
                .repartition(max(1, at_once // concurrency), host, lane))
    return distinct.mapInPandas(_fetch_batches(transport, concurrency, timeout),
                                SCHEMAS["http_responses"])


def save_responses(responses: DataFrame, path: str, mode: str = "append") -> None:
    """Sink: add fetched responses to a fetch log table."""
    responses.write.mode(mode).parquet(path)


def unanswered(urls: DataFrame, saved: DataFrame, since: datetime | None = None) -> DataFrame:
    """The distinct ``urls`` without a final answer among ``saved`` responses.

    Any status below 500 is final, and so is a body that was too long; other
    errors are worth another try.  With ``since``, older responses do not count.
    """
    final = F.col("status") < 500
    if "error" in saved.columns:
        final = final | F.col("error").startswith(TOO_LONG)
    if since is not None:
        final = final & (F.col("fetched_at") >= F.lit(since))
    return (urls.select("url").where(F.col("url").isNotNull()).distinct()
            .join(saved.where(final).select("url"), "url", "left_anti"))


def fetch_missing(urls: DataFrame, folder: str, table: str = "http_responses",
                  fetcher: Callable[[DataFrame], DataFrame] = fetch, since: datetime | None = None,
                  shape: Callable[[DataFrame], DataFrame] = lambda responses: responses) -> DataFrame:
    """Fetch the ``urls`` that ``table`` in ``folder`` has no answer for, and return the whole table.

    Responses are saved in rounds, so a repeated run after a failure goes on
    where the last one stopped.  ``shape`` turns them into rows of the table;
    ``since`` limits the answers that count as saved (see :func:`unanswered`).
    """
    spark, path = urls.sparkSession, table_path(folder, table)
    saved = read_table(spark, folder, table) if path_exists(spark, path) else spark.createDataFrame([], SCHEMAS[table])
    missing = materialize(unanswered(urls, saved, since))
    rounds = missing.count() // RESPONSES_A_ROUND + 1
    for i in range(rounds):
        of_round = F.pmod(F.xxhash64(F.lit("round"), "url"), F.lit(rounds)) == i
        save_responses(shape(fetcher(missing.where(of_round))), path)
    return read_table(spark, folder, table)


def crawl_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every URL of the crawl: catalog pages, the book texts their saved
    pages link to, and the numbered supplementary pages."""
    from textlens.plans.crawl import link_slugs

    catalog = read_table(spark, data_dir, "crawl_requests").select(F.col("catalog_url").alias("url"))
    books = link_slugs(spark, data_dir).select(F.col("text_url").alias("url"))
    return (catalog.unionByName(books)
            .unionByName(url_manifest(spark, data_dir).select("url")))


def fetch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the crawl's page URLs once, save the responses to the work
    folder and return the saved table.
    Columns: url, fetched_at, status, content, error."""
    return fetch_missing(crawl_urls(spark, data_dir), new_work_path(spark, "fetch_urls"))


def fetch_catalog_archives(corpora: DataFrame,
                           fetcher: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Download the ZIP archive each catalog corpus names (``archive_url``)
    into rows shaped like the ``archives`` table, ready for
    :func:`textlens.sources.archives.archive_entries`.  Failed downloads
    (no answer, or a status other than 200) give no row; ``archive_id`` is a
    64-bit hash of corpus and URL.  ``fetcher`` turns URLs into responses, by
    default over HTTP with more time for each.
    Columns: archive_id, corpus, url, fetched_at, content."""
    urls = (corpora.select("corpus", F.col("archive_url").alias("url"))
            .where(F.col("url").isNotNull()))
    fetcher = fetcher or (lambda table: fetch(table, concurrency=4, timeout=60.0))
    got = fetcher(urls.select("url").distinct())
    ok = got.where((F.col("status") == 200) & F.col("content").isNotNull())
    return ok.join(urls, "url", "inner").select(
        F.xxhash64("corpus", "url").alias("archive_id"), "corpus", "url", "fetched_at", "content")
