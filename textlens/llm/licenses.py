"""Find licences: entire texts whose canonical digest is that of a known licence."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.license_texts import EQUIVALENT_SPELLINGS, LICENSE_TEXTS

COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(?:copyright (?:\(c\)|©|[0-9])|\(c\) |© |all rights reserved).*$"


def canonical_text(text: Column) -> Column:
    """``text`` without what copies of a licence differ in; lines are kept apart.

    Lower case; copyright lines left out; anything but letters and digits
    becomes one space; equivalent spellings become one.
    """
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    variants = "|".join(old for old, _ in EQUIVALENT_SPELLINGS)
    same = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT_SPELLINGS, text)
    return F.when(text.rlike(variants), same).otherwise(text)


def _digest(canonical: Column) -> Column:
    """Digest of a canonical text as one line."""
    return F.sha2(F.trim(F.regexp_replace(canonical, r"[ \n]+", " ")).cast("binary"), 256)


def known_digests(known: DataFrame) -> DataFrame:
    """``license`` and ``digest`` for a table of licences (``license``, ``text``)."""
    return (known.where(F.length(F.trim("text")) > 0)
            .select("license", _digest(canonical_text(F.col("text"))).alias("digest")).distinct())


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Say which known licences a document is or holds.

    Looked up are the whole text and each of its lines, since most works
    state their licence in a line of its own; each must be a known text from
    beginning to end.  Returns ``doc_id``, ``licenses`` (sorted identifiers)
    and ``is_license`` (the whole text is one).  Null and empty texts hold
    none.  Rows that repeat a ``doc_id`` share what they hold; an empty table
    gives an empty one.
    """
    canonical = docs.select("doc_id", canonical_text(F.col("text")).alias("text"))
    whole = F.struct(_digest(F.col("text")).alias("digest"), F.lit(True).alias("whole"))
    lines = F.transform(F.array_distinct(F.split("text", "\n")),
                        lambda line: F.struct(F.sha2(F.trim(line).cast("binary"), 256).alias("digest"),
                                              F.lit(False).alias("whole")))
    found = (canonical.select("doc_id", F.explode(F.concat(F.array(whole), lines)).alias("part"))
             .select("doc_id", "part.*").join(known_digests(known), "digest")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("licenses"),
                                    F.max("whole").alias("whole")))
    ids = docs.select(F.col("doc_id").alias("id"))
    return ids.join(found, F.col("id").eqNullSafe(F.col("doc_id")), "left").select(
        F.col("id").alias("doc_id"), F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("whole", F.lit(False)).alias("is_license"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the licences that they are or state."""
    known = spark.createDataFrame(LICENSE_TEXTS, "license string, text string")
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), known)
