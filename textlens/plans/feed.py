"""Country-rate jobs over the feed: the rate table, its extremes and ranks,
and the current rate of every country.

A rate is ``latest_data.calculated.cases_per_million_population``.  Records
without a population are dropped (zero is kept).  NULL rates stay in the
rate table but are never an extreme or ranked.  Ties go to the smallest name
in code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.operators.ranking import top_k
from textlens.sources.feed import distinct_snapshots, feed_records, records_from
from textlens.sources.tables import read_table


def rates_from(records: DataFrame) -> DataFrame:
    return records.where(F.col("population").isNotNull()).select(
        "snapshot_id", "fetched_at", "name", "population", "cases_per_million")


def country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with a known population and its cases per million.
    Columns: snapshot_id, fetched_at, name, population, cases_per_million."""
    return rates_from(feed_records(spark, data_dir))


def extremes_from(rates: DataFrame, highest: bool) -> DataFrame:
    """Per snapshot, the rated country with the highest (or lowest) rate."""
    rated = rates.where(F.col("cases_per_million").isNotNull())
    order = [F.desc("cases_per_million") if highest else F.asc("cases_per_million"),
             F.asc("name")]
    return top_k(rated, ["snapshot_id"], order, 1, rank_col="_r").select(
        "snapshot_id", "name", "cases_per_million")


def highest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, the country with the most cases per million.
    Columns: snapshot_id, name, cases_per_million."""
    return extremes_from(country_rates(spark, data_dir), highest=True)


def lowest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, the country with the fewest cases per million (0 counts).
    Columns: snapshot_id, name, cases_per_million."""
    return extremes_from(country_rates(spark, data_dir), highest=False)


def rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated country of each snapshot, ranked highest first; ties and
    repeated entries take consecutive ranks.
    Columns: snapshot_id, rank, name, cases_per_million.

    A snapshot's records come from one response body, which is parsed in one
    task already, so a window per snapshot adds no concentration.
    """
    rated = country_rates(spark, data_dir).where(F.col("cases_per_million").isNotNull())
    w = Window.partitionBy("snapshot_id").orderBy(F.desc("cases_per_million"), F.asc("name"))
    return rated.select("snapshot_id", F.row_number().over(w).alias("rank"), "name",
                        "cases_per_million")


def current_from(records: DataFrame) -> DataFrame:
    """Per country name, its record with the greatest ``updated_at`` (then
    the greatest snapshot_id), among records with population and time."""
    usable = records.where(F.col("population").isNotNull() & F.col("updated_at").isNotNull())
    latest = top_k(usable, ["name"], [F.desc("updated_at"), F.desc("snapshot_id")], 1,
                   rank_col="_r")
    return latest.select("name", "updated_at", "snapshot_id", "population", "cases_per_million")


def current_country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rate table: each country's most recently updated record
    across all snapshots, so stale entries never win.
    Columns: name, updated_at, snapshot_id, population, cases_per_million."""
    return current_from(feed_records(spark, data_dir))


#: Rated records of usable, distinct snapshots in SQL (DuckDB dialect): the
#: shared first part of the extreme and ranking queries below.  A field of the
#: wrong JSON type counts as missing, as in the DataFrame version.
RATES_SQL = """
WITH snaps AS (SELECT DISTINCT snapshot_id, body FROM feed_snapshots),
valid AS (SELECT snapshot_id, body FROM snaps
          WHERE json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
elems AS (SELECT snapshot_id, unnest(json_extract(body, '$.data[*]')) AS e FROM valid),
rates AS (
  SELECT snapshot_id,
         CASE WHEN json_type(e, '$.name') = 'VARCHAR'
              THEN json_extract_string(e, '$.name') END AS name,
         CASE WHEN json_type(e, '$.latest_data.calculated.cases_per_million_population')
                   IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(
                     e, '$.latest_data.calculated.cases_per_million_population') AS DOUBLE)
         END AS cases_per_million
  FROM elems
  WHERE json_type(e, '$.population') IN ('BIGINT', 'UBIGINT'))
"""

#: Per snapshot, the highest rate, in SQL (DuckDB dialect).
HIGHEST_RATE_SQL = RATES_SQL + """
SELECT snapshot_id, name, cases_per_million FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id
                               ORDER BY cases_per_million DESC, name ASC) AS r
  FROM rates WHERE cases_per_million IS NOT NULL)
WHERE r = 1
"""

#: Per snapshot, the lowest rate, in SQL (DuckDB dialect).
LOWEST_RATE_SQL = RATES_SQL + """
SELECT snapshot_id, name, cases_per_million FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id
                               ORDER BY cases_per_million ASC, name ASC) AS r
  FROM rates WHERE cases_per_million IS NOT NULL)
WHERE r = 1
"""

#: Every rated country of each snapshot ranked, in SQL (DuckDB dialect).
RATE_RANKING_SQL = RATES_SQL + """
SELECT snapshot_id,
       CAST(row_number() OVER (PARTITION BY snapshot_id
                               ORDER BY cases_per_million DESC, name ASC) AS INTEGER) AS rank,
       name, cases_per_million
FROM rates WHERE cases_per_million IS NOT NULL
"""


def country_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's rate in every usable snapshot, in time order, with the
    change since its previous record.  One row per country record that has a
    population and an update time; ``change`` is NULL for a country's first
    record or when either rate is NULL.

    A country's history holds one row per snapshot, so the per-country window
    is bounded by the number of feed fetches, not by the data volume.

    Columns: name, updated_at, snapshot_id, cases_per_million, change.
    """
    recs = (feed_records(spark, data_dir)
            .where(F.col("population").isNotNull() & F.col("updated_at").isNotNull())
            .dropDuplicates(["name", "updated_at", "snapshot_id"]))
    w = Window.partitionBy("name").orderBy("updated_at", "snapshot_id")
    prev = F.lag("cases_per_million").over(w)
    return recs.select("name", "updated_at", "snapshot_id", "cases_per_million",
                       (F.col("cases_per_million") - prev).alias("change"))


#: Typed records of usable, distinct snapshots in SQL (DuckDB dialect), with
#: timestamps as UTC wall-clock values: the shared first part of the rate
#: table queries below.
RECORDS_SQL = """
WITH snaps AS (SELECT DISTINCT snapshot_id, fetched_at, body FROM feed_snapshots),
valid AS (SELECT * FROM snaps
          WHERE json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
elems AS (SELECT snapshot_id, fetched_at,
                 unnest(json_extract(body, '$.data[*]')) AS e FROM valid),
records AS (
  SELECT snapshot_id, timezone('UTC', fetched_at) AS fetched_at,
         CASE WHEN json_type(e, '$.name') = 'VARCHAR'
              THEN json_extract_string(e, '$.name') END AS name,
         CASE WHEN json_type(e, '$.population') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(e, '$.population') AS BIGINT) END AS population,
         CASE WHEN json_type(e, '$.updated_at') = 'VARCHAR'
              THEN timezone('UTC', TRY_CAST(json_extract_string(e, '$.updated_at')
                                            AS TIMESTAMPTZ)) END AS updated_at,
         CASE WHEN json_type(e, '$.latest_data.calculated.cases_per_million_population')
                   IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(
                     e, '$.latest_data.calculated.cases_per_million_population') AS DOUBLE)
         END AS cases_per_million
  FROM elems)
"""

#: The country rate table in SQL (DuckDB dialect).
COUNTRY_RATES_SQL = RECORDS_SQL + """
SELECT snapshot_id, fetched_at, name, population, cases_per_million
FROM records WHERE population IS NOT NULL
"""

#: The current rate per country in SQL (DuckDB dialect).
CURRENT_COUNTRY_RATES_SQL = RECORDS_SQL + """
SELECT name, updated_at, snapshot_id, population, cases_per_million FROM (
  SELECT *, row_number() OVER (PARTITION BY name
                               ORDER BY updated_at DESC, snapshot_id DESC) AS r
  FROM records WHERE population IS NOT NULL AND updated_at IS NOT NULL)
WHERE r = 1
"""

#: Each country's rate history with the change since its previous record, in
#: SQL (DuckDB dialect).
COUNTRY_RATE_HISTORY_SQL = RECORDS_SQL + """
SELECT name, updated_at, snapshot_id, cases_per_million,
       cases_per_million - lag(cases_per_million) OVER (
           PARTITION BY name ORDER BY updated_at, snapshot_id) AS change
FROM (SELECT DISTINCT name, updated_at, snapshot_id, cases_per_million
      FROM records WHERE population IS NOT NULL AND updated_at IS NOT NULL)
"""


def world_rate_from(snapshots: DataFrame) -> DataFrame:
    """Cases per million of all countries together, as known at each snapshot.

    A country counts with the newest record that any snapshot had brought by
    then.  Each country's history gives only what its record changes in the
    world's sums; adding up those changes, one row per fetch time, gives the
    sums at each time.
    """
    newest = F.struct("updated_at", "snapshot_id", "confirmed", "population")
    usable = records_from(snapshots).where(
        F.col("name").isNotNull() & F.col("updated_at").isNotNull() & F.col("confirmed").isNotNull()
        & (F.col("population") > 0))
    history = Window.partitionBy("name").orderBy("fetched_at")
    known = (usable.groupBy("name", "fetched_at").agg(F.max(newest).alias("best"))
             .withColumn("best", F.max("best").over(history))
             .withColumn("last", F.lag("best").over(history)))

    def change(field: str) -> Column:
        return F.sum(F.col(f"best.{field}") - F.coalesce(f"last.{field}", F.lit(0))).alias(field)

    changes = known.groupBy("fetched_at").agg(
        F.count(F.when(F.col("last").isNull(), 1)).alias("countries"), change("population"), change("confirmed"))
    names = ["countries", "population", "confirmed"]
    times = distinct_snapshots(snapshots).select("snapshot_id", "fetched_at")
    # One row per fetch time, however many countries or records there are.
    so_far = Window.orderBy("fetched_at")
    sums = (times.select("fetched_at").distinct().join(changes, "fetched_at", "left")
            .select("fetched_at", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in names]))
    return (times.join(sums, "fetched_at").where(F.col("countries") > 0)
            .select("snapshot_id", "fetched_at", *names,
                    (F.col("confirmed") * 1000000 / F.col("population")).alias("cases_per_million")))


def world_case_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The world's cases per million at each feed snapshot.
    Columns: snapshot_id, fetched_at, countries, population, confirmed,
    cases_per_million."""
    return world_rate_from(read_table(spark, data_dir, "feed_snapshots"))
