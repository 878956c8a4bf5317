"""The country-statistics feed: raw JSON responses to typed records.

Each snapshot is one saved response ``{"data": [record, ...], ...}``.  Rows
with the same ``snapshot_id`` are one snapshot stored more than once, so they
are reduced to one first.  A body is usable when it is one complete JSON value
that is an object whose ``data`` member is an array; other bodies are set
aside with a reason.  Records are parsed with a declared schema: fields that
are absent, null or of another JSON type are NULL, and each element of
``data`` is parsed on its own, so one malformed element cannot hide the
others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.sources.tables import read_table

RECORD_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("latest_data", T.StructType([
        T.StructField("confirmed", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("calculated", T.StructType([
            T.StructField("cases_per_million_population", T.DoubleType()),
            T.StructField("death_rate", T.DoubleType()),
            T.StructField("recovery_rate", T.DoubleType()),
        ])),
    ])),
])

#: Envelope with each ``data`` element kept as its own JSON text.
ENVELOPE_SCHEMA = T.StructType([T.StructField("data", T.ArrayType(T.StringType()))])

INVALID_JSON, NO_DATA = "invalid_json", "no_data"


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot_id (stored copies are identical)."""
    return snapshots.dropDuplicates(["snapshot_id"])


def classify_bodies(snapshots: DataFrame) -> DataFrame:
    """Add ``data``, the JSON text of each element of the body's ``data`` array,
    and ``problem``: NULL for a usable body, else ``invalid_json`` (not one
    complete JSON value) or ``no_data`` (JSON, but no ``data`` array)."""
    def elements(before: str, after: str) -> Column:
        return F.json_array_length(F.concat(F.lit(before), F.col("body"), F.lit(after)))

    # One complete value adds exactly one element to an array, at its end as
    # well as in its middle; truncated bodies and trailing text do not.
    complete = (elements("[", "]") == 1) & (elements("[0,", ",0]") == 3)
    parsed = snapshots.withColumn("data", F.from_json("body", ENVELOPE_SCHEMA)["data"])
    return parsed.withColumn("problem", F.when(~F.coalesce(complete, F.lit(False)), F.lit(INVALID_JSON))
                             .when(F.col("data").isNull(), F.lit(NO_DATA)))


def _text(field: str) -> Column:
    """A field of the record if it is a JSON string.

    A search through an array keeps the quotes of strings, which tells them
    from numbers and objects."""
    raw = F.get_json_object(F.concat(F.lit("["), F.col("elem"), F.lit("]")), f"$[*].{field}")
    return F.when(raw.startswith('"'), F.col(f"r.{field}"))


def _finite(value: Column) -> Column:
    """JSON has no NaN or infinite numbers; such values were strings."""
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def records_from(snapshots: DataFrame) -> DataFrame:
    """Flat typed records of usable snapshots (see module docstring)."""
    ok = classify_bodies(distinct_snapshots(snapshots)).where(F.col("problem").isNull())
    elems = ok.select("snapshot_id", "fetched_at", F.explode("data").alias("elem"))
    rec = elems.select("snapshot_id", "fetched_at", "elem", F.from_json("elem", RECORD_SCHEMA).alias("r"))
    calc = F.col("r.latest_data.calculated")
    return rec.select(
        "snapshot_id", "fetched_at",
        _text("name").alias("name"), _text("code").alias("code"),
        F.col("r.population").alias("population"),
        _text("updated_at").try_cast("timestamp").alias("updated_at"),
        F.col("r.latest_data.confirmed").alias("confirmed"),
        F.col("r.latest_data.deaths").alias("deaths"),
        _finite(calc["cases_per_million_population"]).alias("cases_per_million"),
        _finite(calc["death_rate"]).alias("death_rate"),
        _finite(calc["recovery_rate"]).alias("recovery_rate"))


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per element of each usable snapshot.
    Columns: snapshot_id, fetched_at, name, code, population, updated_at,
    confirmed, deaths, cases_per_million, death_rate, recovery_rate."""
    return records_from(read_table(spark, data_dir, "feed_snapshots"))


def quarantine_from(snapshots: DataFrame) -> DataFrame:
    bad = classify_bodies(distinct_snapshots(snapshots)).where(F.col("problem").isNotNull())
    return bad.select("snapshot_id", "fetched_at", F.col("problem").alias("reason"))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots whose body cannot be used, with the reason.
    Columns: snapshot_id, fetched_at, reason."""
    return quarantine_from(read_table(spark, data_dir, "feed_snapshots"))


#: Unusable feed responses with the reason, in SQL (DuckDB dialect), with
#: timestamps as UTC wall-clock values.
FEED_QUARANTINE_SQL = """
SELECT DISTINCT snapshot_id, timezone('UTC', fetched_at) AS fetched_at,
       CASE WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'no_data' END AS reason
FROM feed_snapshots
WHERE NOT json_valid(body) OR coalesce(json_type(body, '$.data'), '') <> 'ARRAY'
"""
