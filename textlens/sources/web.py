"""Crawl inputs: the saved fetch log, fetched pages and the page manifest.

Nothing here fetches.  Analysis always works from saved tables, since Spark
may run a task more than once and a fetch is a side effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators.ranking import top_k
from textlens.sources.tables import read_table


def latest_by_url(df: DataFrame) -> DataFrame:
    """The row with the greatest ``fetched_at`` per ``url``.

    Written as a top-1 per url, so a partial limit runs before the shuffle and
    a URL fetched many times sends one body per task, not all of them.  Rows
    with equal url and fetched_at are identical, so the choice among them
    does not matter.
    """
    return top_k(df, ["url"], [F.desc("fetched_at")], 1, rank_col="_r").drop("_r")


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current response per URL of the fetch log; ``ok`` is true exactly
    when the status is 200.  Columns: url, fetched_at, status, content,
    error, ok."""
    log = read_table(spark, data_dir, "http_responses")
    latest = latest_by_url(log)
    return latest.select("url", "fetched_at", "status", "content", "error",
                         F.coalesce(F.col("status") == 200, F.lit(False)).alias("ok"))


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent fetch of every page URL, whatever its status.
    Columns: url, fetched_at, status, html."""
    return latest_by_url(read_table(spark, data_dir, "web_pages"))


def expand_ranges(ranges: DataFrame) -> DataFrame:
    """One row per page number of each range row: ``page_no`` runs from
    ``first_no`` to ``first_no + page_count - 1`` and ``url`` is the template
    with its printf-style integer conversion applied.  Ranges with a count of
    0 or less give nothing; overlaps and repeats are kept (bag semantics)."""
    nums = F.when(F.col("page_count") > 0, F.sequence(
        F.col("first_no"), F.col("first_no") + F.col("page_count") - 1)).otherwise(
        F.array().cast("array<int>"))
    ex = ranges.select("request_id", "template", F.explode(nums).alias("page_no"))
    return ex.select("request_id", F.col("page_no").cast("int").alias("page_no"),
                     F.expr("format_string(template, page_no)").alias("url"))


def url_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplementary page URLs to crawl.  Columns: request_id, page_no, url."""
    return expand_ranges(read_table(spark, data_dir, "page_ranges"))


#: The URL manifest in SQL (DuckDB dialect), over a ``page_ranges`` table.
URL_MANIFEST_SQL = """
SELECT request_id, CAST(page_no AS INTEGER) AS page_no, printf(template, page_no) AS url
FROM (SELECT request_id, template,
             unnest(range(first_no, first_no + greatest(page_count, 0))) AS page_no
      FROM page_ranges)
"""
