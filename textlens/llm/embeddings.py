"""Near-duplicate embeddings: exact pairs above a cosine threshold, found with cover trees."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.common import connected_components, star_links
from textlens.session import materialize, ship_package

#: Vectors of a seeded sample from which the upper levels of the tree are made,
#: vectors of one leaf that a task holds at a time, and children of a node.
#: A node whose cover at half its radius needs more children stays a leaf,
#: since its parts would overlap too much for any bound to tell them apart.
SAMPLE, BLOCK, FANOUT = 2_048, 8_192, 16
LEAF = 64
#: Vectors without an identifier are numbered from here on; identifiers are smaller.
UNNAMED = 1 << 62


@dataclass
class Node:
    center: np.ndarray
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, members: np.ndarray | None = None,
               center: np.ndarray | None = None) -> Node:
    """Nested covers of ``points``: every child's radius is at most half its parent's."""
    members = np.arange(len(points)) if members is None else members
    center = points[members[0]] if center is None else center
    own = points[members]
    away = np.linalg.norm(own - center, axis=1)
    node = Node(center, float(away.max()), members)
    if len(members) <= LEAF or node.radius < 1e-6:
        return node
    centers, nearest, owner = [center], away, np.zeros(len(members), int)
    while nearest.max() > node.radius / 2:
        if len(centers) == FANOUT:
            return node
        centers.append(own[nearest.argmax()])
        distance = np.linalg.norm(own - centers[-1], axis=1)
        closer = distance < nearest
        owner[closer] = len(centers) - 1
        nearest = np.where(closer, distance, nearest)
    node.children = [cover_tree(points, members[owner == i], c) for i, c in enumerate(centers) if (owner == i).any()]
    return node


def leaves(node: Node) -> list[Node]:
    return [leaf for child in node.children for leaf in leaves(child)] if node.children else [node]


def near_leaves(a: Node, b: Node, reach: float):
    """Pairs of leaves below ``a`` and ``b`` that may hold vectors within ``reach``.

    Both trees are walked together; a pair of nodes is dropped, with all below
    it, when the covering radii cannot bridge the distance of the centers.
    """
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        if np.linalg.norm(a.center - b.center) > a.radius + b.radius + reach + 1e-6:
            continue
        if a is b and a.children:
            pairs += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
        elif a.children and (a.radius >= b.radius or not b.children):
            pairs += [(x, b) for x in a.children]
        elif b.children:
            pairs += [(a, y) for y in b.children]
        else:
            yield a, b


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # else squares may overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` with a cosine of ``threshold`` or more.

    Two cover trees are walked together.  Single precision picks candidates
    with a margin far above its error; double precision decides.
    """
    same = left is right
    tree = cover_tree(left)
    other = tree if same else cover_tree(right)
    left32, right32 = left.astype(np.float32), right.astype(np.float32)
    found = []
    for a, b in near_leaves(tree, other, np.sqrt(max(0.0, 2 - 2 * threshold))):
        against = right32[b.members].T
        for start in range(0, len(a.members), 1_024):
            rows = a.members[start:start + 1_024]
            x, y = np.nonzero(left32[rows] @ against >= threshold - 1e-4)
            x, y = rows[x], b.members[y]
            if same:
                x, y = (x[x < y], y[x < y]) if a is b else (x, y)
            sure = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
            found.append((x[sure], y[sure]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, int),) * 2


def _route(node: Node, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaf that each point belongs to and its distance from the leaf's center."""
    names = {id(leaf): i for i, leaf in enumerate(leaves(node))}
    leaf, distance = np.zeros(len(points), int), np.zeros(len(points))
    waiting = [(node, np.arange(len(points)))]
    while waiting:
        node, rows = waiting.pop()
        away = np.stack([np.linalg.norm(points[rows] - n.center, axis=1) for n in node.children or [node]])
        if node.children:
            nearest = away.argmin(axis=0)
            waiting += [(child, rows[nearest == i]) for i, child in enumerate(node.children)]
        else:
            leaf[rows], distance[rows] = names[id(node)], away[0]
    return leaf, distance


def _cover_all(node: Node) -> None:
    """Widen the radii of inner nodes so that they cover all that their leaves do."""
    for child in node.children:
        _cover_all(child)
    if node.children:
        node.radius = max(np.linalg.norm(node.center - c.center) + c.radius for c in node.children)


def similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links of every distinct vector (columns ``vec_id``, ``copies``, ``embedding`` of one length).

    The upper levels of a cover tree are made from a sample; every vector is
    sent down to a leaf, and the leaves' radii are then measured over all of
    them, so that no pair is lost.  Pairs of leaves that the radii cannot rule
    out are compared by tasks, in blocks of bounded size.

    Returns for each comparison and linked vector ``node``, ``root`` (a vector
    connected with it) and ``links``, the copies that it is linked with.
    """
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    tree = cover_tree(unit_vectors(sample.column(0)))

    def route(batches):
        for batch in batches:
            if batch.num_rows:
                leaf, distance = _route(tree, unit_vectors(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(leaf, pa.int32()), pa.array(distance, pa.float64())],
                    names=[*batch.schema.names, "leaf", "distance"])

    routed = materialize(vectors.select("vec_id", "copies", "embedding").mapInArrow(
        route, "vec_id long, copies long, embedding array<float>, leaf int, distance double"))
    # At most as many leaves as the sample has vectors.
    measured = {row["leaf"]: row for row in routed.groupBy("leaf").agg(
        F.max("distance").alias("radius"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).collect()}
    ends = leaves(tree)
    for i, leaf in enumerate(ends):
        leaf.radius = measured[i]["radius"] if i in measured else -np.inf
    _cover_all(tree)
    names = {id(leaf): i for i, leaf in enumerate(ends)}
    near = sorted({tuple(sorted((names[id(a)], names[id(b)])))
                   for a, b in near_leaves(tree, tree, np.sqrt(max(0.0, 2 - 2 * threshold)))})
    tasks = [(a, i, b, j) for a, b in near for i in range(measured[a]["blocks"])
             for j in range(i if a == b else 0, measured[b]["blocks"])]
    roles = spark.createDataFrame(
        [(a, i, n, True) for n, (a, i, _, _) in enumerate(tasks)]
        + [(b, j, n, False) for n, (a, i, b, j) in enumerate(tasks) if (a, i) != (b, j)],
        "leaf int, block int, task long, first boolean")
    blocks = spark.createDataFrame([(i, row["blocks"]) for i, row in measured.items()], "leaf int, blocks int")
    placed = (routed.join(F.broadcast(blocks), "leaf")
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
              .join(roles, ["leaf", "block"]).select("task", "first", "vec_id", "copies", "embedding"))

    def compare(table: pa.Table) -> pa.Table:
        first = table.column("first").to_numpy()
        points = unit_vectors(table.column("embedding"))
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        if first.all():
            a, b = similar_pairs(points, points, threshold)
        else:
            one, two = np.flatnonzero(first), np.flatnonzero(~first)
            a, b = similar_pairs(points[one], points[two], threshold)
            a, b = one[a], two[b]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        root = np.arange(len(ids))
        nodes, roots = star_links(a, b)
        root[nodes] = roots
        linked = links > 0
        return pa.table({"node": ids[linked], "root": ids[root[linked]], "links": links[linked]})

    return placed.groupBy("task").applyInArrow(compare, "node long, root long, links long")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """For each vector, how many others are within the threshold and the group that links form.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest ``vec_id``
    reachable by links) and ``kept`` (the vector names its group).  Vectors
    that are null, zero or hold null or non-finite components have no links;
    nor do vectors of different length with one another.  Equal vectors are
    compared once and counted as often as they occur.  Vectors with a null
    ``vec_id`` are linked like others but name no group: where no member has an
    identifier, ``component_id`` is null and ``kept`` false.  An empty table gives an empty one.
    """
    ship_package(embeddings.sparkSession)
    embedding = F.col("embedding").cast("array<float>")
    sound = F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists(embedding, lambda x: x != 0), F.lit(False))
    rows = embeddings.select("vec_id", F.when(sound, embedding).alias("embedding"))
    # Vectors without an identifier get one above all others, so that none of them names a group that has one.
    unnamed = F.lit(UNNAMED) + F.monotonically_increasing_id()
    distinct = materialize(rows.where("embedding is not null").groupBy("embedding")
                           .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
                           .withColumn("vec_id", F.coalesce("vec_id", unnamed)))
    found = None
    # One pass for each length; a table of embeddings has one, or very few.
    for (length,) in distinct.select(F.size("embedding")).distinct().collect():
        links = materialize(similar_vectors(distinct.where(F.size("embedding") == length), threshold))
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("node != root").select("node", "root"))
    named = (distinct.join(counts, distinct.vec_id == counts.node, "left").drop("node")
             .join(roots, F.col("vec_id") == roots.node, "left")
             .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("root", "vec_id").alias("component_id"))
             .withColumn("component_id", F.when(F.col("component_id") < UNNAMED, F.col("component_id"))))
    joined = rows.join(named, "embedding", "left")
    group = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         group.alias("component_id"), F.coalesce(F.col("vec_id") == group, F.lit(False)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with their links at a cosine of 0.95 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
