"""The trie of conversations against plain Python; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from textlens.llm import conversation_trie
from textlens.llm.conversation_trie import prefix_trie, subtree_totals

SCHEMA = "turn int, depth int, conv_id long, role string, text string, a string"


def trie(conversations):
    """Rows as prefix_trie gives them, from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
    return sorted((ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(str(i) for i in ids if len(conversations[i]) == len(node)).encode()).hexdigest())
                  for node, ids in members.items())


def built(spark, conversations, partitions=5, extra=()):
    rows = [(None if i == 0 and random.random() < .5 else i, 7, conv_id, role or None, text or None, "x")
            for conv_id, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame([*rows, *extra], SCHEMA).repartition(partitions)
    found = prefix_trie(turns, spark.createDataFrame([(i,) for i in conversations], "conv_id long"))
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found.collect())


def branching(rng, n, length):
    """Conversations that often go on from the beginning of an earlier one."""
    made = {}
    for i in rng.sample(range(10 * n), n):
        start = rng.choice(list(made.values())) if made and rng.random() < .8 else []
        start = start[:rng.randint(0, len(start))]
        made[i] = start + [(rng.choice(["user", "", "assistant"]), " ".join(["word"] * rng.randint(0, 3)))
                           for _ in range(rng.randint(0, length))]
    return made


@pytest.mark.parametrize("n, length", [(60, 4), (25, 40)])
def test_nodes(spark, n, length):
    random.seed(n)
    conversations = branching(random.Random(n), n, length)
    lost = [(1, 1, None, "user", "no conversation", "x")]
    assert built(spark, conversations, extra=lost) == trie(conversations)


def test_hot_beginnings_and_a_long_conversation(spark, monkeypatch):
    """One conversation holds most turns, many are equal, and all of it lies in small pieces."""
    monkeypatch.setattr(conversation_trie, "TASK_NODES", 50)
    same = [("user", "hello there"), ("assistant", "hello")]
    long = [*same, *[("user", f"turn {i}") for i in range(1_500)]]
    conversations = {i: list(same) for i in range(10, 300)} | {5: long, 4: long[:700] + [("user", "else")], 301: [], 302: same[:1]}
    assert built(spark, conversations, partitions=12) == trie(conversations)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert built(spark, {3: []}) == trie({3: []})


@pytest.mark.parametrize("shape", ["random", "path", "star", "forest"])
def test_subtree_totals(shape):
    rng, n = random.Random(shape), 700
    parent = [-1] + [{"random": rng.randrange(i), "path": i - 1, "star": 0, "forest": rng.randrange(-1, i)}[shape] for i in range(1, n)]
    values = np.array([[1, rng.randrange(100)] for _ in range(n)])
    totals = values.copy()
    for i in range(n - 1, 0, -1):
        if parent[i] >= 0:
            totals[parent[i]] += totals[i]
    assert (subtree_totals(np.array(parent), totals[:, 0], values) == totals).all()
