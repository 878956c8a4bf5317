"""Mixing, sharding and embedding groups against plain Python."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.llm.common import TEXTS, connected_components, map_texts
from textlens.llm.embeddings import cover_tree, near_duplicate_vectors, near_leaves, similar_pairs
from textlens.llm.mixing import cyclic_weights, mix_sources, mixing_rules, repeat_documents
from textlens.llm.sharding import hilbert_index, shard_rows
from tests.llm.test_documents import components, words_of


def filled(sizes, weights, budget, cap):
    """Water level by bisection: targets that add up to the budget, none above its cap."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(cap * sizes[s], weights[s] * level) for s in sizes) < budget:
            low = level
        else:
            high = level
    return {s: min(cap * sizes[s], weights[s] * level) for s in sizes}


def test_mixing(docs, no_docs, texts):
    weights = cyclic_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 3, "b": 1, "c": 2, "é": 3, None: 1}
    rules = mixing_rules(docs, weights)
    rows = mix_sources(docs, rules).select("row.*", F.struct("size", "target", "copies").alias("mix")).collect()
    source = [None, "b", "a", "c", "é"]
    sizes = dict.fromkeys(source, 0)
    taken = dict.fromkeys(source, 0)
    for row in rows:
        assert row.mix.size == len(words_of(texts[row.doc_id])) and row.mix.copies <= 2
        sizes[row.source] += row.mix.size
        taken[row.source] += row.mix.copies * row.mix.size
    wanted = filled(sizes, {"a": 3, "b": 1, "c": 2, "é": 3, None: 1}, 1.5 * sum(sizes.values()), 2)
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row.mix.target == pytest.approx(wanted[row.source])
    for name in source:
        largest = max(row.mix.size for row in rows if row.source == name)
        assert abs(taken[name] - wanted[name]) <= largest / 2
    mixed = repeat_documents(docs, rules)
    assert mixed.columns == docs.columns and mixed.count() == sum(row.mix.copies for row in rows)
    assert repeat_documents(no_docs, mixing_rules(no_docs, cyclic_weights(no_docs))).count() == 0


@pytest.mark.parametrize(("seed", "share"), [(1, 0.3), (1, 0.5), (2, 0.5), (3, 0.9), (4, 1.4)])
def test_very_long_text_does_not_keep_a_source_from_its_target(spark, seed, share):
    # Half of the words are in one text; all identifiers are missing.
    texts = [f"w{i} " * 100 for i in range(3_000)] + ["long " * 300_000]
    docs = spark.createDataFrame([(None, text, "a") for text in texts], "doc_id long, text string, source string")
    rules = mixing_rules(docs, cyclic_weights(docs), share=share, seed=seed)
    mix = mix_sources(docs, rules, seed=seed).agg(F.sum(F.col("size") * F.col("copies")), F.max("target")).first()
    assert mix[1] == pytest.approx(600_000 * share) and abs(mix[0] - mix[1]) < 100


def test_hilbert_curve_visits_every_cell_by_single_steps(spark):
    cells = spark.range(512).select(*[(F.floor(F.col("id") / 8**i) % 8).cast("int").alias(c) for i, c in enumerate("abc")])
    walk = cells.withColumn("at", hilbert_index([F.col(c) for c in "abc"], 3)).orderBy("at").collect()
    assert [row.at for row in walk] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(a[:3], b[:3])) == 1 for a, b in zip(walk, walk[1:]))


def test_shards(docs, no_docs):
    rows = shard_rows(docs, 7, names=["source", "lang"], sizes=["doc_id"], ties=["doc_id"])
    slots = {}
    for row in rows.collect():
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert rows.count() == docs.count() and sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shard_rows(no_docs, 7, ["source"], ["n_chars"], ["doc_id"]).count() == 0


def test_embeddings(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(400, 8))
    points[100:200] = points[rng.integers(0, 50, 100)] + 0.1 * rng.normal(size=(100, 8))
    points[200:230] = points[5]
    values = [p.astype(np.float32).tolist() for p in points]
    values += [None, [], [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [1.0] * 4, [2.0] * 4]
    table = spark.createDataFrame([(i * 3, v, i) for i, v in enumerate(values)], "vec_id long, embedding array<float>, links int")
    unit = np.array(values[:400], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    links = [(int(a) * 3, int(b) * 3) for a, b in np.argwhere(close)] + [(1215, 1218)]
    label = components([i * 3 for i in range(len(values))], links)
    counts = {i * 3: int(n) for i, n in enumerate(close.sum(axis=1))} | {1215: 1, 1218: 1}
    rows = near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows} == {
        i: (counts.get(i, 0), root, i == root) for i, root in label.items()}
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_embeddings_without_identifiers(spark):
    one, two, three = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    near = [1.0, 0.1, 0.0]
    rows = [(None, one), (None, one), (7, near), (None, two), (None, [0.0, 1.0, 0.1]), (9, three), (None, None)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 2, 7, False), (None, 2, 7, False), (7, 2, 7, True), (None, 1, None, False), (None, 1, None, False),
         (9, 0, 9, True), (None, 0, None, False)], key=str)


def test_cover_trees_lose_no_pair_and_skip_distant_ones():
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(10, 6))
    points = np.repeat(centers, 100, axis=0) + 0.02 * rng.normal(size=(1_000, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    a, b = similar_pairs(points, points, 0.9995)
    wanted = np.argwhere(np.triu(points @ points.T >= 0.9995, 1))
    assert {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())} == {tuple(p) for p in wanted.tolist()}
    tree = cover_tree(points)
    compared = sum(len(x.members) * len(y.members) for x, y in near_leaves(tree, tree, 0.03))
    assert compared < 0.3 * len(points) ** 2


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 160)]
    found = connected_components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 1 for i in range(2, 61)} | {i: 100 for i in range(101, 160)}


def test_texts_are_handed_over_in_small_groups(spark):
    # made-up texts; one partition, which Spark sends in batches of up to 10,000 rows
    docs = spark.range(0, 2 * TEXTS + 5, 1, 1).selectExpr("id", "if(id % 7 = 0, null, concat('t', id)) as text")
    rows = map_texts(docs, [("together", T.LongType(), pa.int64()), ("copy", T.StringType(), pa.string())],
                     lambda texts: [[len(texts)] * len(texts), [text.decode() for text in texts]], carry=["id"]).collect()
    assert [(r.id, r.copy) for r in rows] == [(i, f"t{i}" if i % 7 else "") for i in range(2 * TEXTS + 5)]
    assert max(r.together for r in rows) <= TEXTS
