"""Crawl jobs: catalog links, followed book texts, supplementary pages and
per-request word totals, all computed from saved crawl tables.

A crawl request names an author's catalog page.  Book links sit in the first
``div`` whose class list holds ``plain-list``; each link's slug (the
second-to-last ``/`` piece of the href) names a plain-text download URL whose
saved response is the book.  Numbered supplementary pages come from the range
manifest; their text is the first ``blockquote``.

Book texts are cut before the licence footer (``-----``), lose their em
dashes and count only when their latest fetch answered 200; pages get none
of these steps.  Repeated links and overlapping ranges count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.functions.html import first_block_links, first_element_text
from textlens.sources.tables import read_table
from textlens.sources.web import URL_MANIFEST_SQL, latest_pages, latest_responses, url_manifest

#: Download URL of a book's plain text: prefix, slug, suffix.
TEXT_URL_PREFIX = "https://lib.example.org/texts/plain/"
TEXT_URL_SUFFIX = ".txt"
#: Block of the catalog page that lists the books.
LINK_BLOCK_TAG, LINK_BLOCK_CLASS = "div", "plain-list"
#: Element of a supplementary page that holds its text.
PAGE_TEXT_TAG = "blockquote"


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_requests")


def catalog_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book links of each request's latest catalog page, in document order,
    repeats kept.  Columns: request_id, link_no, href."""
    return catalog_links_from(_requests(spark, data_dir), latest_pages(spark, data_dir))


def catalog_links_from(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Book links of each request's catalog page among ``pages`` (one row per URL)."""
    joined = requests.select("request_id", "catalog_url").join(
        pages.select(F.col("url").alias("catalog_url"), "html"), "catalog_url", "inner")
    links = joined.select("request_id", F.posexplode(
        first_block_links("html", LINK_BLOCK_TAG, LINK_BLOCK_CLASS)).alias("p", "href"))
    return links.select("request_id", (F.col("p") + 1).cast("int").alias("link_no"), "href")


def slug_of(href) -> F.Column:
    """Second-to-last ``/`` piece of the href (empty pieces kept); NULL when
    the href has no ``/``."""
    h = F.col(href) if isinstance(href, str) else href
    return F.when(h.contains("/"), F.try_element_at(F.split(h, "/", -1), F.lit(-2)))


def link_slugs_from(links: DataFrame, prefix: str = TEXT_URL_PREFIX,
                    suffix: str = TEXT_URL_SUFFIX) -> DataFrame:
    out = links.withColumn("slug", slug_of("href"))
    return out.withColumn("text_url", F.concat(F.lit(prefix), F.col("slug"), F.lit(suffix)))


def link_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog link with its slug and plain-text download URL.
    Columns: request_id, link_no, href, slug, text_url."""
    return link_slugs_from(catalog_links(spark, data_dir)).select(
        "request_id", "link_no", "href", "slug", "text_url")


def _ok_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of every URL whose latest response is a 200."""
    ok = latest_responses(spark, data_dir).where(F.col("ok"))
    text = tx.delete_em_dashes(tx.cut_footer(tx.decode_utf8("content")))
    return ok.select(F.col("url").alias("text_url"), text.alias("text"))


def followed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose book text was fetched successfully, with the text's word
    count.  Columns: request_id, link_no, text_url, words.

    Words are counted once for each URL; only the number meets the links."""
    books = (_ok_texts(spark, data_dir)
             .select("text_url", tx.whitespace_word_count("text").alias("words")))
    return (link_slugs(spark, data_dir).join(books, "text_url", "inner")
            .select("request_id", "link_no", "text_url", "words"))


def crawled_book_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned text of every successfully fetched book, once per URL,
    however often it is linked (the smallest linking request is kept).
    Columns: text_url, request_id, text, words."""
    urls = (link_slugs(spark, data_dir).where(F.col("text_url").isNotNull())
            .groupBy("text_url").agg(F.min("request_id").alias("request_id")))
    joined = urls.join(_ok_texts(spark, data_dir), "text_url", "inner")
    return joined.select("text_url", "request_id", "text",
                         tx.whitespace_word_count("text").alias("words"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of the first blockquote of every fetched manifest page (latest
    fetch, whatever its status) and its word count.  Columns: url, text,
    words."""
    urls = url_manifest(spark, data_dir).select("url").distinct()
    pages = latest_pages(spark, data_dir).select("url", "html")
    joined = urls.join(pages, "url", "inner")
    withtext = joined.select("url", first_element_text("html", PAGE_TEXT_TAG).alias("text"))
    return withtext.select("url", "text", tx.whitespace_word_count("text").alias("words"))


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest URLs that were never fetched.  Columns: url, request_id."""
    urls = url_manifest(spark, data_dir).groupBy("url").agg(
        F.min("request_id").alias("request_id"))
    fetched = read_table(spark, data_dir, "web_pages").select("url")
    return urls.join(fetched, "url", "left_anti").select("url", "request_id")


def crawl_link_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, its catalog links counted by the state of their book
    fetch: ok (latest 200), not_ok (another status), failed (no status) or
    unfetched (never fetched, or no URL).  Columns: request_id, links, ok,
    not_ok, failed, unfetched."""
    links = link_slugs(spark, data_dir).select("request_id", "text_url")
    latest = latest_responses(spark, data_dir).select(
        F.col("url").alias("text_url"), "status", F.lit(True).alias("fetched"))
    joined = links.join(latest, "text_url", "left")
    fetched = F.coalesce(F.col("fetched"), F.lit(False))
    per = joined.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.count(F.when(F.col("status") == 200, 1)).alias("ok"),
        F.count(F.when(F.col("status").isNotNull() & (F.col("status") != 200), 1)).alias("not_ok"),
        F.count(F.when(fetched & F.col("status").isNull(), 1)).alias("failed"),
        F.count(F.when(~fetched, 1)).alias("unfetched"))
    req = _requests(spark, data_dir).select("request_id")
    out = req.join(per, "request_id", "left")
    return out.select("request_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                      for c in ["links", "ok", "not_ok", "failed", "unfetched"]])


def page_facts(pages: DataFrame) -> DataFrame:
    """What the word totals need from fetched pages, parsed once per page:
    its catalog links and the word count of its first blockquote.
    Columns: url, fetched_at, links, quote_words."""
    quote = first_element_text("html", PAGE_TEXT_TAG)
    return pages.select("url", "fetched_at",
                        first_block_links("html", LINK_BLOCK_TAG, LINK_BLOCK_CLASS).alias("links"),
                        tx.whitespace_word_count(quote).alias("quote_words"))


def response_facts(responses: DataFrame) -> DataFrame:
    """What the word totals need from fetched book texts: the status and the
    word count of the cleaned text of a 200.
    Columns: url, fetched_at, status, words."""
    text = tx.delete_em_dashes(tx.cut_footer(tx.decode_utf8("content")))
    return responses.select("url", "fetched_at", "status",
                            F.when(F.col("status") == 200, tx.whitespace_word_count(text))
                            .alias("words"))


def word_totals_from(requests: DataFrame, manifest: DataFrame, pages: DataFrame,
                     responses: DataFrame) -> DataFrame:
    """Per-request totals from the current page facts and response facts
    (one row per URL each; see :func:`page_facts`, :func:`response_facts`)."""
    catalog = requests.select("request_id", "catalog_url").join(
        pages.select(F.col("url").alias("catalog_url"), "links"), "catalog_url", "inner")
    links = catalog.select("request_id", F.explode("links").alias("href"))
    urls = links.select("request_id", F.concat(F.lit(TEXT_URL_PREFIX), slug_of("href"),
                                               F.lit(TEXT_URL_SUFFIX)).alias("url"))
    ok = responses.where(F.col("status") == 200).select("url", "words")
    book_words = (urls.join(ok, "url", "inner").groupBy("request_id")
                  .agg(F.sum("words").alias("book_words")))
    page_words = (manifest.select("request_id", "url")
                  .join(pages.select("url", "quote_words"), "url", "inner")
                  .groupBy("request_id").agg(F.sum("quote_words").alias("page_words")))
    return totals_per_request(requests, book_words, page_words)


def crawl_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the words an author published: followed book texts (each
    link occurrence counts) plus numbered pages (each manifest row counts).
    Columns: request_id, corpus, book_words, page_words, total_words."""
    book_words = (followed_books(spark, data_dir).groupBy("request_id")
                  .agg(F.sum("words").alias("book_words")))
    page_words = (url_manifest(spark, data_dir).select("request_id", "url")
                  .join(page_texts(spark, data_dir).select("url", "words"), "url", "inner")
                  .groupBy("request_id").agg(F.sum("words").alias("page_words")))
    return totals_per_request(_requests(spark, data_dir), book_words, page_words)


def totals_per_request(requests: DataFrame, book_words: DataFrame,
                       page_words: DataFrame) -> DataFrame:
    """Join per-request book and page word sums onto the request table."""
    out = (requests.select("request_id", "corpus")
           .join(book_words, "request_id", "left").join(page_words, "request_id", "left"))
    b = F.coalesce("book_words", F.lit(0)).cast("long")
    p = F.coalesce("page_words", F.lit(0)).cast("long")
    return out.select("request_id", "corpus", b.alias("book_words"), p.alias("page_words"),
                      (b + p).alias("total_words"))


#: Manifest URLs never fetched, in SQL (DuckDB dialect).
MISSING_PAGES_SQL = f"""
WITH manifest AS ({URL_MANIFEST_SQL})
SELECT url, min(request_id) AS request_id
FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM web_pages w WHERE w.url = m.url)
GROUP BY url
"""
