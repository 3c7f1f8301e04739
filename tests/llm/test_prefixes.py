"""The trie of shared prefixes against a brute-force count of all prefixes."""

import hashlib
import random

import pytest

from peerstats.llm import prefixes
from peerstats.llm.digests import joined_digests
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, n long, node string"


def brute_force(conversations):
    """All prefixes of ``conversations``, a mapping of ids to lists of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for prefix, ids in members.items():
        subtree = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in subtree if len(p) == len(prefix) + 1]
        leaves = [p for p in subtree if not any(len(q) == len(p) + 1 and q[:-1] == p for q in subtree)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in subtree if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(ids), len(prefix), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard_turns", [10, 100_000])
def test_trie_of_made_up_conversations(spark, shard_turns):
    draw = random.Random(4)
    turn = lambda: (draw.choice(["user", "assistant", "é", ""]), draw.choice(["", "a", "ü b", "long " * 50]))
    conversations = {i: [turn() for _ in range(draw.randint(0, 5))] for i in range(0, 400, 3)}
    conversations |= {10_000 + i: [("user", "same")] * 3 for i in range(50)}  # copies
    conversations |= {20_000 + i: [("user", "same")] * (i % 7) for i in range(20)}  # each the start of the next
    conversations[5] = [("user", str(i)) for i in range(300)]
    rows = [(i, t, r, x, 1, "x") for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    trie = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, shard_turns)
    assert sorted(map(tuple, trie.collect()), key=repr) == brute_force(conversations)


def test_no_node_is_lost_between_batches(spark):
    turns = spark.range(25_000).selectExpr("0L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text")
    trie = prefixes.prefix_trie(turns)
    assert sorted(r["depth"] for r in trie.select("depth").collect()) == list(range(25_001))


def test_trie_of_odd_rows(spark):
    rows = [(1, 0, None, "a", 1, "x"), (1, None, "user", None, 1, "x"), (2, 0, "user", "", 1, "x"), (2, 0, "user", "", 1, "x"), (None, 0, "user", "b", 1, "x")]
    trie = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    expected = brute_force({1: [("user", ""), ("", "a")], 2: [("user", ""), ("user", "")]})
    assert sorted(map(tuple, trie.collect()), key=repr) == expected
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_trees_stay_flat():
    trie, order = prefixes.Trie(), list(prefixes.medians_first(1000))
    assert sorted(order) == list(range(1000))
    for key in order:
        trie.insert([key])
    depth = {trie.below[0]: 1}
    for node in range(1, 1001):
        for links in (trie.smaller, trie.larger):
            if links[node] >= 0:
                depth[links[node]] = depth[node] + 1
    assert len(depth) == 1000 and max(depth.values()) == 10


def test_digests_of_joined_texts(spark):
    rows = [(k, i, t) for k in range(30) for i, t in enumerate(["b", None, "é", "x" * k])] + [(None, 0, "a")]
    table = spark.createDataFrame(rows, "k int, i int, t string").repartition(6)
    found = dict(map(tuple, joined_digests(table, "k", "i", F.col("t"), ";").collect()))
    assert found == {k: hashlib.sha256(f"b;;é;{'x' * k}".encode()).hexdigest() for k in range(30)}
