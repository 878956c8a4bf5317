"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.llm.common import connected_components, map_texts, star_links
from textlens.session import materialize, ship_package

#: Fingerprints of one tile that a task holds at a time.
BLOCK = 16_384


def fingerprint(text: bytes, width: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * np.add.reduce(bits, axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``left`` and ``right`` that differ in 1 to ``radius`` bits."""
    found = []
    rows = max(1, (1 << 22) // max(1, len(right)))
    for start in range(0, len(left), rows):
        differing = np.bitwise_count(left[start:start + rows, None] ^ right[None, :])
        a, b = np.nonzero((differing <= radius) & (differing > 0))
        found.append((left[start + a], right[b]))
    return tuple(map(np.concatenate, zip(*found))) if found else (left, left)


def _tile(ones_low: Column, ones_high: Column) -> Column:
    return ones_low * 64 + ones_high


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links between distinct fingerprints (column ``print``) that connect all close ones.

    Fingerprints are laid out in tiles by how many bits are set in their lower
    and in their upper half.  Two that differ in at most ``radius`` bits lie in
    tiles whose counts differ by at most ``radius`` in total, so other pairs of
    tiles are skipped; the rest are compared bit by bit.  A tile is cut into
    blocks of bounded size.  Each comparison returns at most one link for each
    fingerprint, so groups of any size stay connected without all their pairs.
    """
    ship_package(prints.sparkSession)
    low = F.bit_count(F.col("print").bitwiseAND(0xFFFFFFFF))
    high = F.bit_count(F.shiftrightunsigned("print", 32))
    tiled = prints.select("print", _tile(low, high).alias("tile"))
    # At most 33 x 33 tiles, whatever the number of fingerprints.
    blocks = tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    steps = [(a, b) for a in range(-radius, radius + 1) for b in range(-radius, radius + 1)
             if abs(a) + abs(b) <= radius]
    other = F.explode(F.array(*[F.col("tile") + 64 * a + b for a, b in steps]))
    placed = (tiled.join(F.broadcast(blocks), "tile")
              .withColumn("block", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
              .drop("blocks").withColumn("other", other)
              .join(F.broadcast(blocks.withColumnRenamed("tile", "other")), "other")
              .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    mine, theirs = F.struct("tile", "block"), F.struct(F.col("other").alias("tile"),
                                                        F.col("other_block").alias("block"))
    pairs = placed.select("print", F.least(mine, theirs).alias("a"), F.greatest(mine, theirs).alias("b"),
                          (mine <= theirs).alias("first"), (mine == theirs).alias("same"))

    def compare(table: pa.Table) -> pa.Table:
        prints = table.column("print").to_numpy().view(np.uint64)
        first = table.column("first").to_numpy()
        same = len(first) > 0 and table.column("same")[0].as_py()
        a, b = close_pairs(prints[first], prints if same else prints[~first], radius)
        a, b = star_links(a.view(np.int64), b.view(np.int64))
        return pa.table({"one": pa.array(a, pa.int64()), "two": pa.array(b, pa.int64())})

    return pairs.groupBy("a", "b").applyInArrow(compare, "one long, two long")


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` of the group.  Words are lower-cased in A-Z only.
    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay.  Null identifiers never name a group unless all its
    identifiers are null.  An empty table gives an empty one.
    """
    printed = materialize(map_texts(
        docs, [("print", T.LongType(), pa.int64())],
        lambda texts: [[fingerprint(text, width) for text in texts]], carry=["doc_id"]))
    prints = materialize(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(prints, radius)).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("print", "component_id")
    return printed.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their fingerprint and the group of near copies that they belong to."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
