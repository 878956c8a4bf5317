"""Streaming jobs: files arrive in shuffled pieces over two runs that share a
checkpoint (a stop and a restart); the final tables must equal the batch
results, with nothing lost or counted twice."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from textlens.operators.frequency import word_counts
from textlens.plans import crawl, feed
from textlens.sources.documents import folder_documents
from textlens.sources.tables import read_table
from textlens.sources.web import url_manifest
from textlens.streaming import jobs as J
from textlens.streaming.tables import KeyedTable


def _pieces(data_dir: str, name: str, parts: int, seed: int, repeat_first: bool = False):
    rows = pq.read_table(f"{data_dir}/{name}.parquet")
    order = list(range(rows.num_rows))
    random.Random(seed).shuffle(order)
    chunks = [rows.take(pa.array(order[i::parts])) for i in range(parts)]
    if repeat_first:
        chunks.append(chunks[0])
    return chunks


def _write(folder: str, name: str, chunks, start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{folder}/{name}-{start + i:03d}.parquet")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_word_frequencies_and_token_totals_restart(spark, odd_dir, scratch):
    src = f"{scratch}/src"
    chunks = _pieces(odd_dir, "book_files", 4, seed=7)
    corpora = read_table(spark, odd_dir, "corpora")
    words = KeyedTable(f"{scratch}/words", ["corpus", "word"], J.WORD_COUNTS, compact_every=1)
    totals = KeyedTable(f"{scratch}/totals", ["corpus"], J.TOKEN_TOTALS)
    for start, part in [(0, chunks[:2]), (2, chunks[2:])]:
        _write(src, "book_files", part, start)
        J.run_to_end(J.start_word_frequencies(spark, src, corpora, words, f"{scratch}/ck1",
                                              glob="book_files-*.parquet",
                                              max_files_per_trigger=1))
        J.run_to_end(J.start_token_totals(spark, src, corpora, totals, f"{scratch}/ck2",
                                          glob="book_files-*.parquet"))
    want = word_counts(folder_documents(spark, odd_dir), ["corpus"])
    assert _rows(words.current(spark)) == _rows(want)
    docs = folder_documents(spark, odd_dir)
    from textlens.functions.text import token_count
    want_totals = docs.groupBy("corpus").agg(F.count(F.lit(1)).cast("long"),
                                             F.sum(token_count("text")).cast("long"))
    assert _rows(totals.current(spark)) == _rows(want_totals)


def test_feed_streams_with_repeated_snapshots(spark, scratch):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    src = f"{scratch}/src"
    chunks = _pieces(data, "feed_snapshots", 5, seed=3, repeat_first=True)
    rates = KeyedTable(f"{scratch}/rates", ["name"], J.CURRENT_RATES, compact_every=2)
    quarantine = KeyedTable(f"{scratch}/quarantine", ["snapshot_id"], J.QUARANTINE,
                            compact_every=0)
    extremes = KeyedTable(f"{scratch}/extremes", ["snapshot_id", "kind"], J.EXTREMES,
                          compact_every=0)
    for start, part in [(0, chunks[:3]), (3, chunks[3:])]:
        _write(src, "feed_snapshots", part, start)
        J.run_to_end(J.start_latest_rates(spark, src, rates, quarantine, f"{scratch}/ck1",
                                          glob="feed_snapshots-*.parquet",
                                          max_files_per_trigger=1))
        J.run_to_end(J.start_rate_extremes(spark, src, extremes, f"{scratch}/ck2",
                                           glob="feed_snapshots-*.parquet",
                                           max_files_per_trigger=2))
    assert _rows(rates.current(spark)) == _rows(feed.current_country_rates(spark, data))
    want = (feed.highest_rate(spark, data).withColumn("kind", F.lit("highest"))
            .unionByName(feed.lowest_rate(spark, data).withColumn("kind", F.lit("lowest"))))
    cols = ["snapshot_id", "kind", "name", "cases_per_million"]
    assert _rows(extremes.appended(spark).select(cols)) == _rows(want.select(cols))
    assert quarantine.appended(spark).select("snapshot_id").distinct().count() >= 1


def test_crawl_stream_out_of_order(spark, small_dir, scratch):
    src = f"{scratch}/src"
    pages = _pieces(small_dir, "web_pages", 4, seed=11)
    resp = _pieces(small_dir, "http_responses", 3, seed=5)
    tables = dict(pages=KeyedTable(f"{scratch}/p", ["url"], J.PAGE_FACTS, compact_every=2),
                  responses=KeyedTable(f"{scratch}/r", ["url"], J.RESPONSE_FACTS, compact_every=3),
                  totals=KeyedTable(f"{scratch}/t", ["request_id"], J.WORD_TOTALS, compact_every=2))
    requests = read_table(spark, small_dir, "crawl_requests")
    manifest = url_manifest(spark, small_dir)
    for first in (True, False):
        _write(src, "web_pages", pages[:2] if first else pages[2:], 0 if first else 2)
        _write(src, "http_responses", resp[:1] if first else resp[1:], 0 if first else 1)
        J.run_to_end(J.start_crawl_word_count(
            spark, src, requests, manifest, checkpoint=f"{scratch}/ck",
            glob_pages="web_pages-*.parquet", glob_responses="http_responses-*.parquet",
            max_files_per_trigger=1, **tables))
    assert _rows(tables["totals"].current(spark)) == _rows(crawl.crawl_word_count(spark, small_dir))


def test_snapshots_are_used_and_exact(spark, scratch):
    schema = J.WORD_COUNTS
    table = KeyedTable(f"{scratch}/t", ["corpus", "word"], schema, compact_every=2)
    batches = [[("c", "a", 1), ("c", "b", 1)], [("c", "a", 2)], [("c", "c", 5)],
               [("c", "b", 7)], [("d", "a", 1)]]
    for i, rows in enumerate(batches):
        table.write_batch(spark.createDataFrame(rows, schema), i)
    assert os.path.isdir(f"{scratch}/t_snapshots/upto=2")
    assert os.path.isdir(f"{scratch}/t_snapshots/upto=4")
    assert _rows(table.current(spark)) == [("c", "a", 2), ("c", "b", 7), ("c", "c", 5), ("d", "a", 1)]
    # a reader asking for the state before batch 3 must not see later rows
    assert _rows(table.current(spark, before_batch=3)) == [("c", "a", 2), ("c", "b", 1), ("c", "c", 5)]


def test_replayed_first_crawl_batch_keeps_every_request(spark, small_dir, scratch):
    # Running the merge for batch 0 twice (as after a failure) must still
    # leave one totals row per request.
    from textlens.sources.tables import read_table as rt
    tables = dict(pages=KeyedTable(f"{scratch}/p", ["url"], J.PAGE_FACTS),
                  responses=KeyedTable(f"{scratch}/r", ["url"], J.RESPONSE_FACTS),
                  totals=KeyedTable(f"{scratch}/t", ["request_id"], J.WORD_TOTALS))
    requests = rt(spark, small_dir, "crawl_requests")
    pages = rt(spark, small_dir, "web_pages").select(
        F.lit("page").alias("kind"), "url", "fetched_at", "status", "html",
        F.lit(None).cast("binary").alias("content"))
    for _ in range(2):
        J.merge_crawl_batch(pages, 0, requests, url_manifest(spark, small_dir), **tables)
    assert tables["totals"].current(spark).count() == requests.count()
