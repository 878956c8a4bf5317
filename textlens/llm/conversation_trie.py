"""Share the common beginnings of conversations in a trie, and sum up its subtrees.

Conversations that begin alike (a system prompt, a branched chat) need those
turns only once.  The trie has one node for each distinct beginning.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.llm.common import WORD
from textlens.session import materialize, ship_package

#: Nodes that one task sums up at a time, on average.
TASK_NODES = 100_000
NODE = ["a", "b"]       # 128 bits that name a beginning of a conversation


def _running(rows: DataFrame, total: Callable[[Column | str], Column], add: Callable[[Column, Column], Column],
             **values: Column) -> DataFrame:
    """Replace or add columns: ``total`` of each value over the rows of a conversation up to each row.

    ``rows`` are sorted by conversation, with their partition ``part`` and
    order ``id``.  A conversation is summed up in every partition by itself;
    only conversations at the edge of a partition can go on in the next one,
    so what is carried over has at most two rows a partition.  ``add`` joins
    two such totals.
    """
    rows = rows.withColumns({f"of_{name}": value for name, value in values.items()})
    edges = (rows.groupBy("part").agg(F.array_distinct(F.array(F.min("conv_id"), F.max("conv_id"))).alias("ends"))
             .select(F.explode("ends").alias("conv_id")).groupBy("conv_id").count().where("count > 1").select("conv_id"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.join(F.broadcast(edges), "conv_id")
               .groupBy("part", "conv_id").agg(*[total(f"of_{name}").alias(name) for name in values])
               .select("part", "conv_id", *[total(name).over(before).alias(f"before_{name}") for name in values]))
    inside = Window.partitionBy("part", "conv_id").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    totals = {name: add(F.col(name), F.coalesce(f"before_{name}", F.lit(0).cast("long"))) for name in values}
    return (rows.withColumns({name: total(f"of_{name}").over(inside) for name in values})
            .join(F.broadcast(carried), ["part", "conv_id"], "left").withColumns(totals)
            .drop(*[f"{kind}_{name}" for name in values for kind in ("of", "before")]))


def beginnings(turns: DataFrame) -> DataFrame:
    """One row for each turn: ``conv_id``, ``depth`` from 1, ``words`` and the names of its node and of the one above.

    Turns are ordered by ``turn``, null first; equal ones by a hash of role and
    text.  A beginning is named by the exclusive or of the hashes of its turns,
    each taken together with its depth, so very long conversations need not be
    gathered in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = materialize(turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")))
    rows = materialize(narrow.orderBy("conv_id", F.asc_nulls_first("turn"), "x", "y")
                       .select("*", F.monotonically_increasing_id().alias("id")))
    rows = _running(rows.withColumn("part", F.shiftright("id", 33)), F.sum, lambda one, two: one + two,
                    depth=F.lit(1).cast("long"))
    own = {"a": F.xxhash64("depth", "x", "y"), "b": F.xxhash64("y", "depth", "x")}
    rows = _running(rows, F.bit_xor, lambda one, two: one.bitwiseXOR(two), **own)
    return rows.select("conv_id", "depth", "words", *NODE,
                       *[F.col(name).bitwiseXOR(value).alias(f"above_{name}") for name, value in own.items()])


def _tops(parent: np.ndarray) -> np.ndarray:
    """The top of every node's component."""
    top = np.where(parent < 0, np.arange(len(parent)), parent)
    while True:
        higher = top[top]
        if (higher == top).all():
            return top
        top = higher


def subtree_totals(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (a row for each node) over the subtree of every node of a forest.

    ``parent`` is -1 at a top.  ``weight`` is a weight of each node's whole
    subtree, greater than that of its children together.  Every component is
    split at its centroid, the lowest node whose subtree holds half the
    component's weight: the totals of the parts under it are added to the
    centroid, and the centroid's total to all nodes on the path from it to the
    component's top.  Then the parts are split in turn.  The weight of a part
    is at most half of its component's, so the number of steps grows with the
    logarithm of the weight, however deep the forest is.
    """
    totals, weight, parent = values.copy(), weight.copy(), parent.copy()
    left = np.ones(len(parent), bool)
    top = _tops(parent)
    while left.any():
        path = np.flatnonzero(left & (2 * weight >= weight[top]))
        lowest = np.full(len(parent), np.iinfo("int64").max)
        np.minimum.at(lowest, top[path], weight[path])
        at_end = weight[path] == lowest[top[path]]
        centroids, path = path[at_end], path[~at_end]
        centroid_of = np.full(len(parent), -1)
        centroid_of[top[centroids]] = centroids
        over = centroid_of[top[path]]

        below = np.flatnonzero(left & np.isin(parent, centroids))
        above = parent[below]
        parent[below] = parent[centroids] = -1
        left[centroids] = False
        top = _tops(parent)
        sums = np.zeros_like(values)
        np.add.at(sums, top[left], values[left])
        under = np.zeros_like(values)
        np.add.at(under, above, sums[below])
        totals[centroids] += under[centroids]
        totals[path] += values[over] + under[over]
        weight[path] -= weight[over]
    return totals


def _summed(nodes: DataFrame, values: list[str], group: Column) -> DataFrame:
    """Replace ``values`` by their sums over subtrees, a task for each ``group`` of whole components.

    A node is known by ``conv_id`` and ``depth``, its parent by
    ``parent_conv_id`` and ``parent_depth``, which is 0 at a component's top.
    """
    def solve(table: pa.Table) -> pa.Table:
        def longs(name: str) -> np.ndarray:
            return table.column(name).to_numpy().astype("int64")

        n, parent_depth, weight = table.num_rows, longs("parent_depth"), longs("weight")
        names, place = np.unique(np.concatenate([longs("conv_id"), longs("parent_conv_id")]), return_inverse=True)
        key, up = longs("depth") * len(names) + place[:n], parent_depth * len(names) + place[n:]
        order = np.argsort(key)
        parent = order[np.minimum(np.searchsorted(key, up, sorter=order), n - 1)]
        parent = np.where(parent_depth == 0, -1, parent)
        # What hangs from the lowest node weighs on all nodes alike and would keep a path from being halved.
        least, top = np.full(n, np.iinfo("int64").max), _tops(parent)
        np.minimum.at(least, top, weight)
        totals = subtree_totals(parent, weight - least[top] + 1, np.stack([longs(v) for v in values], axis=1))
        for i, name in enumerate(values):
            table = table.set_column(table.schema.get_field_index(name), name, pa.array(totals[:, i]))
        return table

    ship_package(nodes.sparkSession)
    nodes = nodes.withColumn("task", group)
    return nodes.groupBy("task").applyInArrow(solve, nodes.schema).drop("task")


def _with_lower_components(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Add to every node's ``values`` the totals of the components that hang from it.

    Components of cut 0 are whole subtrees.  The others form a tree of about
    as many components as the square root of the number of turns.
    """
    zero = F.lit(0).cast("long")

    def components(nodes: DataFrame) -> DataFrame:
        at_top = F.col("depth") == F.col("top_depth")
        return nodes.groupBy("top_conv_id", "top_depth").agg(
            F.max(F.when(at_top, F.col("parent_conv_id"))).alias("parent_conv_id"), F.max("weight").alias("weight"),
            *[F.sum(v).alias(v) for v in values])

    def hang(nodes: DataFrame, below: DataFrame) -> DataFrame:
        """``nodes`` with the totals of the components ``below`` them added."""
        below = (below.where("top_depth > 1").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("top_depth") - 1).alias("depth"))
                 .agg(*[F.sum(v).alias(f"below_{v}") for v in values]))
        return (nodes.join(below, ["conv_id", "depth"], "left")
                .withColumns({v: F.col(v) + F.coalesce(f"below_{v}", zero) for v in values})
                .drop(*[f"below_{v}" for v in values]))

    stretches = materialize(hang(nodes.where("cut > 0"), components(nodes.where("cut = 0"))))
    holders = stretches.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("top_depth"),
                               F.col("top_conv_id").alias("over_conv_id"), F.col("top_depth").alias("over_depth"))
    tree = (components(stretches).join(holders, ["parent_conv_id", "top_depth"], "left")
            .select(F.col("top_conv_id").alias("conv_id"), F.col("top_depth").alias("depth"), "weight", *values,
                    F.coalesce("over_conv_id", zero).alias("parent_conv_id"), F.coalesce("over_depth", zero).alias("parent_depth"),
                    F.col("parent_conv_id").alias("node")))
    tree = _summed(tree, values, F.lit(0))
    below = tree.select(F.col("conv_id").alias("top_conv_id"), F.col("depth").alias("top_depth"),
                        F.col("node").alias("parent_conv_id"), *values)
    return nodes.where("cut = 0").unionByName(hang(stretches, below))


def _with_ends(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``ends_sha256``, the digest of the identifiers of the conversations that end in each node.

    ``ends`` has a node and a ``conv_id``.  Identifiers are first joined to
    longer strings where they lie sorted, in many tasks for a node with very
    many; then these strings run through the node's digest one after another.
    """
    def join_ids(batches):
        for batch in batches:
            a, b, ids = (batch.column(i).to_numpy() for i in range(3))
            starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(a) else []
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(a) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(texts, pa.string())],
                names=[*NODE, "conv_id", "ids"])

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids")), strict=True):
                if (a, b) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
            yield rows(done)
        yield rows([(*node, state.hexdigest())] if node else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], kind) for i, kind in enumerate(
            (pa.int64(), pa.int64(), pa.string()))], names=[*NODE, "ends_sha256"])

    joined = (ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
              .mapInArrow(join_ids, "a long, b long, conv_id long, ids string"))
    digests = (joined.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
               .mapInArrow(digest, "a long, b long, ends_sha256 string"))
    return (nodes.join(digests, NODE, "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all beginnings of conversations, one row for each node.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; null
    roles and texts are empty ones, equal turn numbers are ordered by a hash of
    role and text, and turns without ``conv_id`` belong to no conversation.
    Repeated rows are repeated turns.  ``conversations`` may list all
    ``conv_id``, those without turns included.  Without conversations there is
    no node.

    A node stands for the first ``depth`` turns of its ``n_convs``
    conversations and is named by the smallest of them, ``conv_id``;
    ``parent_conv_id`` names the node above.  ``n_children`` and ``n_leaves``
    count its children and the childless nodes of its subtree;
    ``saved_tokens`` are the words that storing each node of the subtree once
    saves; ``ends_sha256`` is the digest of the comma-joined, ascending
    identifiers of the conversations that end here.

    The forest under the root is cut into components of at most the square
    root of the number of turns: cuts lie where the weight of the subtree
    passes a multiple of that size.  Most components are whole subtrees; the
    few others are stretches of a single path, about as many as the square
    root again.  Their tree is summed up first, then every component with the
    totals of those below it (see subtree_totals).
    """
    rows = materialize(beginnings(turns))
    lengths = rows.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("end"))
    lengths = materialize(lengths.select("conv_id", F.col("end.depth").alias("length"), "end.a", "end.b"))
    if conversations is not None:
        none = conversations.select("conv_id").where("conv_id is not null").distinct().join(lengths, "conv_id", "left_anti")
        zero = F.lit(0).cast("long")
        lengths = materialize(lengths.unionByName(none.select("conv_id", zero.alias("length"), zero.alias("a"), zero.alias("b"))))
    n_convs, first, n_turns = lengths.agg(F.count("conv_id"), F.min("conv_id"), F.sum("length")).first()
    size = math.isqrt(n_turns or 0) + 1

    # Every node has a conversation that names it, and names all nodes further down that conversation.
    nodes = materialize(
        rows.join(lengths.select("conv_id", "length"), "conv_id").groupBy("depth", *NODE).agg(
            F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"),
            F.min(F.struct("conv_id", "length"))["length"].alias("length"),
            F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
        .withColumn("cut", F.floor(F.col("weight") / size)))
    names = nodes.select("conv_id").distinct()
    paths = rows.join(names, "conv_id", "left_semi").select("conv_id", *NODE).join(
        nodes.select(*NODE, "depth", "cut", F.col("conv_id").alias("name")), NODE)
    paths = materialize(paths.groupBy("conv_id", "cut").agg(
        F.min(F.struct("depth", "name")).alias("top"),
        F.max(F.when(F.col("name") != F.col("conv_id"), F.struct("depth", "name"))).alias("joint")))
    joints = paths.groupBy("conv_id").agg(F.max("joint").alias("joint"))
    branches = (joints.where("joint is not null").groupBy(F.col("joint.name").alias("conv_id"), F.col("joint.depth").alias("depth"))
                .agg(F.count(F.lit(1)).alias("branches")))
    goes_on = (F.col("depth") < F.col("length")).cast("long")
    nodes = materialize(
        nodes.join(paths.select("conv_id", "cut", "top"), ["conv_id", "cut"]).join(joints, "conv_id")
        .join(branches, ["conv_id", "depth"], "left")
        .withColumn("n_children", goes_on + F.coalesce("branches", F.lit(0).cast("long")))
        .select(*NODE, "conv_id", "depth", "n_convs", "n_children", "weight", "cut",
                F.when(F.col("depth") == 1, first).when(F.col("joint.depth") == F.col("depth") - 1, F.col("joint.name"))
                .otherwise(F.col("conv_id")).alias("parent_conv_id"),
                F.col("top.name").alias("top_conv_id"), F.col("top.depth").alias("top_depth"),
                (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")))
    values = ["n_leaves", "saved_tokens"]
    groups = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")) + (n_turns or 0) // TASK_NODES
    inside = F.when(F.col("depth") == F.col("top_depth"), 0).otherwise(F.col("depth") - 1).alias("parent_depth")
    nodes = _summed(_with_lower_components(nodes, values).select("*", inside), values,
                    F.pmod(F.xxhash64("top_conv_id", "top_depth"), F.lit(groups)))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *values]
    nodes = materialize(nodes.select(*NODE, *columns))
    no_name = F.lit(None).cast("long")
    root = (nodes.where("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), *[F.sum(v).alias(v) for v in values])
            .where(F.lit(n_convs > 0))
            .select(*[F.lit(0).cast("long").alias(name) for name in NODE], F.lit(first).cast("long").alias("conv_id"),
                    F.lit(0).cast("long").alias("depth"), no_name.alias("parent_conv_id"),
                    F.lit(n_convs).cast("long").alias("n_convs"), "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens")))
    return _with_ends(root.unionByName(nodes), lengths).select(*columns, "ends_sha256")
