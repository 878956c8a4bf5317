"""Crawl and feed jobs against brute-force versions, plus small made-up cases."""

from __future__ import annotations

import collections
import json
from datetime import timezone

import pytest

from tests import plain_python as pp
from textlens.functions.html import first_block_links_py, first_element_text_py
from textlens.plans import crawl, feed
from textlens.sources import feed as feed_source
from textlens.sources import web
from textlens.sources.feed import quarantine_from, records_from

# A made-up catalog page and supplementary page.
INDEX_PAGE = """<a href="/b/out/">O</a>
<script>var t = "<div class='plain-list'><a href='/x/y/'>x</a></div>";</script>
<div class="wide plain-list"><div><a href="/b/alpha/">A</a></div>
<a href="/b/beta/">B</a><a href="/b/alpha/">A</a><a>no target</a><a href="/b/&amp;x/">E</a></div>
<div class="plain-list"><a href="/b/gamma/">G</a></div>"""
QUOTE_PAGE = ("<p>skip</p><blockquote>one — <b>t</b>wo<br>three &amp; "
              "<blockquote>four</blockquote> five</blockquote><blockquote>six</blockquote>")


def test_html_extraction():
    assert first_block_links_py(INDEX_PAGE) == ["/b/alpha/", "/b/beta/", "/b/alpha/", "/b/&x/"]
    assert first_block_links_py("<div class='plain-listing'><a href='/a/'>") == []
    text = first_element_text_py(QUOTE_PAGE)
    assert text == "one — twothree & four five"
    assert len(text.split()) == 6
    assert first_element_text_py("<p>none</p>") is None
    assert first_element_text_py(
        "<blockquote>a<script>var x = '<b>';</script>b<style>p {}</style>c</blockquote>") == "abc"


def test_slugs(spark):
    df = spark.createDataFrame([(1, 1, "/k/l/alpha/"), (1, 2, "/k/l/alpha"), (1, 3, "/de"),
                                (1, 4, "x"), (1, 5, None)], "request_id long, link_no int, href string")
    rows = crawl.link_slugs_from(df).orderBy("link_no").collect()
    assert [r.slug for r in rows] == ["alpha", "l", "", None, None]
    assert rows[0].text_url == crawl.TEXT_URL_PREFIX + "alpha.txt"
    assert rows[3].text_url is None


def test_url_manifest(spark):
    df = spark.createDataFrame(
        [(1, "d/%03d.htm", 1, 5), (2, "w/%04d.htm", 7, 12), (2, "w/%04d.htm", 31, 16),
         (2, "w/%04d.htm", 26, 6), (2, "w/%04d.htm", 74, 12), (3, "z/%02d", 5, 0)],
        "request_id long, template string, first_no int, page_count int")
    urls = [r.url for r in web.expand_ranges(df).collect()]
    assert len(urls) == 51 and urls.count("w/0031.htm") == 2 and "d/001.htm" in urls


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir", "small_dir"])
def test_crawl_word_count(spark, request, which):
    d = request.getfixturevalue(which)
    want = pp.crawl_word_count(d)
    got = {r.request_id: (r.corpus, r.book_words, r.page_words, r.total_words)
           for r in crawl.crawl_word_count(spark, d).collect()}
    assert got == want


def test_crawl_link_status_adds_up(spark, small_dir):
    for r in crawl.crawl_link_status(spark, small_dir).collect():
        assert r.ok + r.not_ok + r.failed + r.unfetched == r.links
    links = crawl.catalog_links(spark, small_dir).count()
    assert sum(r.links for r in crawl.crawl_link_status(spark, small_dir).collect()) == links


def test_missing_pages(spark, small_dir):
    fetched = {r["url"] for r in pp.table(small_dir, "web_pages")}
    want = {url for _, _, url in pp.manifest(small_dir) if url not in fetched}
    assert {r.url for r in crawl.missing_pages(spark, small_dir).collect()} == want


def test_latest_responses(spark, odd_dir):
    want = pp.latest(pp.table(odd_dir, "http_responses"))
    rows = web.latest_responses(spark, odd_dir).collect()
    assert {r.url for r in rows} == set(want)
    for r in rows:
        assert r.status == want[r.url]["status"]
        assert r.ok == (r.status == 200)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir", "small_dir"])
def test_feed_records_and_rates(spark, request, which):
    d = request.getfixturevalue(which)
    want = pp.feed_records(d)
    got = feed_source.feed_records(spark, d).collect()
    key = lambda r: (r["snapshot_id"], r["name"], r["population"], r["cases_per_million"])
    assert sorted(map(key, [r.asDict() for r in got]), key=str) == sorted(map(key, want), key=str)
    rated = [r for r in want if r["population"] is not None and r["cases_per_million"] is not None]
    by_snap = collections.defaultdict(list)
    for r in rated:
        by_snap[r["snapshot_id"]].append(r)
    hi = {r.snapshot_id: (r.name, r.cases_per_million) for r in feed.highest_rate(spark, d).collect()}
    lo = {r.snapshot_id: (r.name, r.cases_per_million) for r in feed.lowest_rate(spark, d).collect()}
    for sid, rows in by_snap.items():
        best = min(rows, key=lambda r: (-r["cases_per_million"], r["name"]))
        worst = min(rows, key=lambda r: (r["cases_per_million"], r["name"]))
        assert hi[sid] == (best["name"], best["cases_per_million"])
        assert lo[sid] == (worst["name"], worst["cases_per_million"])
    assert set(hi) == set(by_snap)


def test_current_country_rates(spark, small_dir):
    want = {}
    for r in pp.feed_records(small_dir):
        if r["population"] is None or r["updated_at"] is None:
            continue
        k = (r["updated_at"], r["snapshot_id"])
        if r["name"] not in want or k > want[r["name"]][0]:
            want[r["name"]] = (k, r["cases_per_million"])
    got = {r.name: r.cases_per_million for r in feed.current_country_rates(spark, small_dir).collect()}
    assert got == {n: v[1] for n, v in want.items()}


def test_feed_edge_cases(spark):
    # Made-up feed bodies covering each way a body or record can be broken.
    rec = {"name": "A", "population": 1000, "updated_at": "2026-01-01T00:00:00.000Z",
           "latest_data": {"calculated": {"cases_per_million_population": 250}}}
    bodies = [
        (1, json.dumps({"data": [rec, {"name": "B", "population": None, "latest_data": {}},
                                 {"name": "C", "population": 500},
                                 {"name": "D", "population": 0,
                                  "latest_data": {"calculated": {"cases_per_million_population": 0}}},
                                 {"name": "E", "population": 2000,
                                  "latest_data": {"calculated": {"cases_per_million_population": 250.0}}},
                                 7]})),
        (1, None), (2, '{"data": null}'), (3, '{"data": [1, 2'), (4, '{"data": {"a": 1}}'),
        (5, '[1, 2]'), (6, '{"data": []} trailing'),
    ]
    rows = [(sid, None, "u", b) for sid, b in bodies if b is not None]
    rows.append((1, None, "u", bodies[0][1]))
    df = spark.createDataFrame(rows, "snapshot_id long, fetched_at timestamp, source_url string, body string")
    recs = records_from(df)
    assert recs.count() == 6
    rates = feed.rates_from(recs)
    assert sorted(r.name for r in rates.collect()) == ["A", "C", "D", "E"]
    assert [(r.name, r.cases_per_million) for r in feed.extremes_from(rates, True).collect()] == [("A", 250.0)]
    assert [(r.name, r.cases_per_million) for r in feed.extremes_from(rates, False).collect()] == [("D", 0.0)]
    reasons = {r.snapshot_id: r.reason for r in quarantine_from(df).collect()}
    assert reasons == {2: "no_data", 3: "invalid_json", 4: "no_data", 5: "no_data", 6: "invalid_json"}


def test_country_rate_history(spark):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    recs = [r for r in pp.feed_records(d) if r["population"] is not None and r["updated_at"] is not None]
    by_name = collections.defaultdict(dict)
    for r in recs:
        by_name[r["name"]][(r["updated_at"], r["snapshot_id"])] = r["cases_per_million"]
    rows = feed.country_rate_history(spark, d).collect()
    assert len(rows) == sum(len(v) for v in by_name.values())
    for r in rows:
        hist = sorted(by_name[r.name].items())
        keys = [k for k, _ in hist]
        i = keys.index((r.updated_at.replace(tzinfo=timezone.utc), r.snapshot_id))
        prev = hist[i - 1][1] if i else None
        cur = hist[i][1]
        want = None if prev is None or cur is None else cur - prev
        assert r.change == want
