"""Queries that SQL can state, compared with their DuckDB SQL."""

from __future__ import annotations

import duckdb
import pytest

from textlens.plans import crawl, feed
from textlens.sources import feed as feed_source
from textlens.sources import web

CASES = [
    (web.url_manifest, web.URL_MANIFEST_SQL),
    (crawl.missing_pages, crawl.MISSING_PAGES_SQL),
    (feed.highest_rate, feed.HIGHEST_RATE_SQL),
    (feed.lowest_rate, feed.LOWEST_RATE_SQL),
    (feed.rate_ranking, feed.RATE_RANKING_SQL),
    (feed.country_rates, feed.COUNTRY_RATES_SQL),
    (feed.current_country_rates, feed.CURRENT_COUNTRY_RATES_SQL),
    (feed.country_rate_history, feed.COUNTRY_RATE_HISTORY_SQL),
    (feed_source.feed_quarantine, feed_source.FEED_QUARANTINE_SQL),
]
TABLES = ["page_ranges", "web_pages", "feed_snapshots", "crawl_requests"]


def _duck(data_dir: str, sql: str):
    import os

    con = duckdb.connect()
    for t in TABLES:
        if os.path.exists(f"{data_dir}/{t}.parquet"):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return sorted(map(tuple, con.sql(sql).fetchall()), key=str)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    got = sorted(map(tuple, job(spark, d).collect()), key=str)
    assert got == _duck(d, sql)


def test_feed_sql_on_many_snapshots(spark):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    for job, sql in CASES[2:]:
        assert sorted(map(tuple, job(spark, d).collect()), key=str) == _duck(d, sql)


def test_quarantine_sql_on_broken_bodies(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from datetime import datetime, timezone

    # Made-up feed responses: valid, truncated, trailing text, no data array.
    bodies = ['{"data": []}', '{"data": [1', '{"data": []} x', '{"data": null}', '[1]']
    now = datetime(2026, 5, 1, 12, 0, tzinfo=timezone.utc)
    pq.write_table(pa.table({
        "snapshot_id": pa.array(range(len(bodies)), pa.int64()),
        "fetched_at": pa.array([now] * len(bodies), pa.timestamp("us", tz="UTC")),
        "source_url": ["u"] * len(bodies), "body": bodies}), f"{scratch}/feed_snapshots.parquet")
    got = sorted(map(tuple, feed_source.feed_quarantine(spark, scratch).collect()), key=str)
    assert got == _duck(scratch, feed_source.FEED_QUARANTINE_SQL)
    assert [r[2] for r in got] == ["invalid_json", "invalid_json", "no_data", "no_data"]
