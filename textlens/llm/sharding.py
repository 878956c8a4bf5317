"""Cut a table into shards along a Hilbert curve through several of its columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.common import small, with_positions

#: Bits to which each dimension is quantised.
BITS = 8


def hilbert_index(axes: Sequence[Column], bits: int = BITS) -> Column:
    """Place of a cell on the Hilbert curve through a grid of ``2**bits`` cells a side.

    Bit by bit from the top, the axes are exchanged or inverted as the curve
    turns; the Gray code of what is left, with the bits of all axes
    interleaved, is the index.  Neighbours on the curve are neighbours in the
    grid.
    """
    n = len(axes)
    turns = F.array(*[F.struct(F.lit(1 << bit).alias("bit"), F.lit(i).alias("axis"))
                      for bit in range(bits - 1, 0, -1) for i in range(n)])

    def turn(cell: Column, step: Column) -> Column:
        below, first, own = step["bit"] - 1, F.get(cell, F.lit(0)), F.get(cell, step["axis"])
        inverted = own.bitwiseAND(step["bit"]) != 0
        change = F.when(inverted, below).otherwise(first.bitwiseXOR(own).bitwiseAND(below))
        return F.transform(cell, lambda value, i: F.when(
            (i == 0) | ((i == step["axis"]) & ~inverted), value.bitwiseXOR(change)).otherwise(value))

    def gray(cell: Column) -> Column:
        return F.aggregate(cell, F.array().cast("array<int>"), lambda done, value: F.concat(
            done, F.array(value.bitwiseXOR(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))))))

    def interleaved(cell: Column) -> Column:
        last = F.get(cell, F.lit(n - 1))
        flips = F.aggregate(F.array(*[F.lit(1 << bit) for bit in range(bits - 1, 0, -1)]), F.lit(0),
                            lambda flip, bit: F.when(last.bitwiseAND(bit) != 0, flip.bitwiseXOR(bit - 1)).otherwise(flip))
        places = F.array(*[F.struct(F.lit(1 << bit).alias("bit"), F.lit(i).alias("axis"))
                           for bit in range(bits - 1, -1, -1) for i in range(n)])
        return F.aggregate(places, F.lit(0).cast("long"), lambda index, p: index * 2 + F.when(
            F.get(cell, p["axis"]).bitwiseXOR(flips).bitwiseAND(p["bit"]) != 0, 1).otherwise(0))

    cell = F.array(*[axis.cast("int") for axis in axes])
    # Each step binds its array once by passing it through a one-element array.
    for step in (lambda c: F.aggregate(turns, c, turn), gray, interleaved):
        cell = F.get(F.transform(F.array(cell), step), F.lit(0))
    return cell


def _scaled(rows: DataFrame, column: str, bits: int) -> DataFrame:
    """Every value of ``column`` and its place among the distinct ones, as a cell number."""
    values = with_positions(rows.select(F.col(f"row.{column}").alias("value")).distinct(),
                            [F.col("value").asc_nulls_last()])
    count = values.count()
    return small(values.select("value", F.floor(F.col("position") * (1 << bits) / max(count, 1)).cast("int").alias("cell")))


def shard_rows(table: DataFrame, shards: int, names: Sequence[str], sizes: Sequence[str],
               ties: Sequence[str], bits: int = BITS) -> DataFrame:
    """Add ``shard`` and ``slot`` so that each shard covers a compact part of several columns.

    ``names`` are columns whose distinct values are spread evenly over an
    axis in their order; ``sizes`` are counts, which are laid out by their
    logarithm.  Rows are sorted by their place on the curve, then by ``ties``,
    and cut into ``shards`` runs whose row counts differ by at most one.
    Readers that filter on any of the columns can skip most shards by their
    files' minima and maxima.

    ``slot`` numbers the rows of a shard from 0.  Nulls are an axis' last
    name or its smallest size.  Equal rows get neighbouring slots.  Input
    columns ``shard`` and ``slot`` are replaced; an empty table gives an empty
    one.
    """
    rows = table.drop("shard", "slot").select(F.struct("*").alias("row"))
    cells = []
    for i, column in enumerate(names):
        scaled = _scaled(rows, column, bits).toDF(f"value{i}", f"cell{i}")
        rows = rows.join(scaled, F.col(f"row.{column}").eqNullSafe(F.col(f"value{i}"))).drop(f"value{i}")
        cells.append(F.col(f"cell{i}"))
    for column in sizes:
        # Sizes up to 2**32 have cells of their own.
        log = F.log2(F.greatest(F.col(f"row.{column}"), F.lit(0)) + 1)
        cells.append(F.coalesce(F.least(F.floor(log * ((1 << bits) / 32)), F.lit((1 << bits) - 1)), F.lit(0)))
    placed = with_positions(rows.select("row", hilbert_index(cells, bits).alias("curve")),
                            [F.col("curve"), *[F.col(f"row.{c}") for c in ties]])
    count = placed.count()
    shard = F.floor(F.col("position") * shards / F.lit(max(count, 1))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(count) / shards).cast("long")
    return (placed.select("row", "position", shard.alias("shard"))
            .select("row.*", "shard", (F.col("position") - first).alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files for each shard, rows in the order of their slots."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts by source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return (shard_rows(docs, 24, names=["source", "lang"], sizes=["size"], ties=["text_crc32", "doc_id"])
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
