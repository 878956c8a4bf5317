"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.session import materialize, ship_package

#: A word is a run of anything but the six ASCII white-space characters.
#: ``bytes.split()`` cuts UTF-8 text at the same places.
WORD = r"[^\x20\x09-\x0D]+"

#: Tables of at most this many narrow rows are sent to every executor; larger
#: ones are joined with a shuffle.
BROADCAST_ROWS = 100_000

#: Texts of an Arrow batch that a worker has as Python objects at once.
TEXTS = 1_000


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; null becomes empty."""
    return [t or b"" for t in batch.column(column).cast(pa.large_binary()).to_pylist()]


def map_texts(docs: DataFrame, fields: Sequence[tuple[str, T.DataType, pa.DataType]],
              compute: Callable[[list[bytes]], Iterable], carry: Sequence[str],
              column: str = "text") -> DataFrame:
    """``carry`` columns of ``docs`` plus the columns ``compute`` makes of the texts.

    ``compute`` gets up to ``TEXTS`` texts at a time and returns one sequence for
    each of ``fields``.  A carried column with the name of a result is left
    out.  Rows stay where they are: no shuffle.
    """
    ship_package(docs.sparkSession)
    made = {name for name, _, _ in fields}
    carry = [c for c in carry if c not in made]
    schema = T.StructType([docs.schema[c] for c in carry]
                          + [T.StructField(name, kind) for name, kind, _ in fields])
    kinds = [arrow for _, _, arrow in fields]
    names = schema.names

    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS):
                batch = whole.slice(start, TEXTS)
                results = compute(texts_of(batch, column))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) for c in carry]
                    + [pa.array(values, kind) for values, kind in zip(results, kinds, strict=True)],
                    names=names)

    return docs.select(*dict.fromkeys([*carry, column])).mapInArrow(run, schema)


def small(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if it has been counted as small."""
    few = table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(table) if few else table


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows from 0 in ``order``, without gathering them in one task.

    The rows are range-partitioned and sorted; each row's place in its
    partition plus the size of the partitions before it is its position.  Only
    one row per partition takes part in the running sum.
    """
    placed = materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = F.col("_id").bitwiseAND((1 << 33) - 1)
    return (placed.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + inside).drop("_id", "_part", "_start"))


def star_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as ``left[i] - right[i]``, at most one per node.

    Every node of a connected group is linked with the group's smallest node,
    so a dense group of n nodes leaves a task as n - 1 links, not as n * n.
    """
    if len(left) == 0:
        return left, right
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        lower = label.copy()
        np.minimum.at(lower, a, least)
        np.minimum.at(lower, b, least)
        np.minimum.at(lower, label[a], least)
        np.minimum.at(lower, label[b], least)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    other = label != np.arange(len(nodes))
    return nodes[other], nodes[label[other]]


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it reaches.

    ``links`` has two columns of one type, in any direction.  Returns ``node``
    and ``root`` (roots themselves are left out).  Each round first links a
    node's larger neighbours with its smallest one, then its smaller
    neighbours, until nothing changes; the number of rounds grows with the
    logarithm of the longest chain.  Only minima are aggregated, so a node
    with very many links is not gathered in one task.
    """
    one, two = links.columns
    edges = materialize(links.where(F.col(one) != F.col(two))
                        .select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
                        .distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = (both.where(F.col("b") > F.col("a")).join(least, "a")
              .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lower = up.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(
            up.join(lower, "a").where(F.col("b") != F.col("m"))
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(lower.select("a", F.col("m").alias("b"))).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
