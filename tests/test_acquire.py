"""Jobs that fetch, with made-up answers in place of the web."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from textlens.plans import acquire, crawl
from textlens.plans.feed import world_rate_from


def _answers(spark, bodies: dict[str, tuple[int, str]]):
    """A fetcher that knows the given URLs only."""
    known = spark.createDataFrame([(u, s, b.encode()) for u, (s, b) in bodies.items()],
                                  "url string, status int, content binary")
    return lambda urls: urls.join(known, "url", "left").select(
        "url", F.current_timestamp().alias("fetched_at"), "status", "content",
        F.when(F.col("status").isNull(), "no answer").alias("error"))


def test_crawl_follows_links_of_fetched_pages(spark, scratch):
    text_url = crawl.TEXT_URL_PREFIX + "{}" + crawl.TEXT_URL_SUFFIX
    pages = {"cat": (200, "<div class='plain-list'><a href='/b/one/'></a><a href='/b/two/'></a><a href='x'></a></div>"),
             "p1": (404, "<blockquote>not here</blockquote>")}
    requests = spark.createDataFrame([(1, "c", "cat", None), (2, "d", "gone", None)],
                                     "request_id long, corpus string, catalog_url string, requested_at timestamp")
    ranges = spark.createDataFrame([(1, "p%d", 1, 2)], "request_id long, template string, first_no int, page_count int")
    web, books = acquire.crawl_library(requests, ranges, scratch, _answers(spark, pages),
                                       _answers(spark, {text_url.format("one"): (200, "a book")}))
    assert {(r.url, r.status, r.html) for r in web.collect()} == {(u, *page) for u, page in pages.items()}
    assert {(r.url, r.status, r.content and bytes(r.content), r.error) for r in books.collect()} == {
        (text_url.format("one"), 200, b"a book", None), (text_url.format("two"), None, None, "no answer")}
    requests.write.parquet(f"{scratch}/crawl_requests.parquet")
    ranges.write.parquet(f"{scratch}/page_ranges.parquet")
    assert {tuple(r) for r in crawl.crawl_word_count(spark, scratch).collect()} == {(1, "c", 2, 2, 4), (2, "d", 0, 0, 0)}


def _body(*countries) -> str:
    return json.dumps({"data": [
        {"name": n, "population": p, "updated_at": t, "latest_data": {
            "confirmed": c, "calculated": {"cases_per_million_population": rate}}} for n, p, t, c, rate in countries]})


SNAPSHOTS = "snapshot_id long, fetched_at timestamp, source_url string, body string"


def test_feed_update_adds_a_snapshot(spark, scratch):
    old = spark.createDataFrame([(7, datetime(2026, 1, 1), "f", "{}"), (3, datetime(2026, 1, 2), "g", "{}")], SNAPSHOTS)
    body = _body(("B", 10, None, 1, 5.0), ("A", 10, None, 1, 5.0), ("C", 10, None, 1, None), ("D", None, None, 1, 9.0))
    ranked = acquire.update_feed(old, scratch, _answers(spark, {"f": (200, body), "g": (200, "no json")}))
    assert {(r.source_url, r["rank"], r.name) for r in ranked.collect()} == {("f", 1, "A"), ("f", 2, "B"), ("f", None, "C")}
    saved = spark.read.parquet(f"{scratch}/feed_snapshots.parquet").collect()
    assert {r.source_url: r.body for r in saved} == {"f": body, "g": "no json"}
    assert len({r.snapshot_id for r in saved} - {3, 7}) == 2


def test_world_rate_keeps_newest_records(spark):
    day = "2026-01-0{}T00:00:00Z".format
    rows = [(1, datetime(2026, 1, 1), "f", "broken"),
            (2, datetime(2026, 1, 2), "f", _body(("A", 100, day(2), 10, 1.0), ("B", 300, day(2), 30, 1.0))),
            (2, datetime(2026, 1, 2), "f", _body(("A", 100, day(2), 10, 1.0), ("B", 300, day(2), 30, 1.0))),
            (3, datetime(2026, 1, 3), "f", _body(("A", 100, day(1), 5, 1.0), ("C", 0, day(3), 5, 1.0))),
            (4, datetime(2026, 1, 4), "f", _body(("A", 200, day(4), 20, 1.0))),
            (5, datetime(2026, 1, 5), "f", "broken")]
    got = {r.snapshot_id: (r.countries, r.population, r.confirmed, r.cases_per_million)
           for r in world_rate_from(spark.createDataFrame(rows, SNAPSHOTS)).collect()}
    assert got == {2: (2, 400, 40, 1e5), 3: (2, 400, 40, 1e5), 4: (2, 500, 50, 1e5), 5: (2, 500, 50, 1e5)}
