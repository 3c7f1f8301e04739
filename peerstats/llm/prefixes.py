"""Trie of the prefixes that conversations share.

A conversation is the sequence of its turns; equal sequences count once, with the
number of conversations behind them.  The sequences are sorted and cut into ranges,
so that conversations with a long common start are in the same shard.  A shard
numbers its different turns and builds ternary search trees of these numbers, one
level of the trie after the other, with the median sequence inserted first to keep
them balanced.  One pass over the nodes, children before parents, adds up members,
leaves and savings.

A prefix at the edge of a shard may go on in the next one.  A shard knows how many
turns its first and last sequence share with the neighbouring shards; the nodes
up to there are merged over all shards, and every sum counts a shared node once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerstats.llm.digests import joined_digests
from peerstats.llm.inputs import settled

#: Turns of different sequences per shard.
SHARD_TURNS = 200_000
#: Ids of conversations that are sorted and joined at once for a digest.
ID_RANGE = 4096
#: Nodes that a shard hands over at once.
BATCH_NODES = 10_000
#: Bytes that stand for a turn in a sequence.
CODE = 16


class Trie:
    """The prefixes of sequences of numbers; node 0 is the empty prefix."""

    def __init__(self) -> None:
        self.parent, self.depth, self.key = [-1], [0], [-1]
        # First node of the search tree over a node's children, and the links inside such a tree.
        self.below, self.smaller, self.larger = [-1], [-1], [-1]

    def child(self, node: int, key: int) -> int:
        """The child of ``node`` for ``key``, made if there is none."""
        links, at = self.below, node
        while (found := links[at]) >= 0:
            if self.key[found] == key:
                return found
            links, at = (self.smaller if key < self.key[found] else self.larger), found
        links[at] = new = len(self.key)
        self.parent.append(node)
        self.depth.append(self.depth[node] + 1)
        self.key.append(key)
        for tree in (self.below, self.smaller, self.larger):
            tree.append(-1)
        return new

    def insert(self, sequence: Sequence[int]) -> int:
        """The node of ``sequence``."""
        node = 0
        for key in sequence:
            node = self.child(node, key)
        return node


def medians_first(n: int) -> Iterator[int]:
    """0 to ``n - 1``, the middle of each range before its halves."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of turns that two sequences have in common at their start."""
    n = 0
    while len(a) >= (n + 1) * CODE <= len(b) and a[n * CODE : (n + 1) * CODE] == b[n * CODE : (n + 1) * CODE]:
        n += 1
    return n


_NODES = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64())]
    + [(c, pa.int64()) for c in ("depth", "n_convs", "n_children", "n_leaves", "saved")]
    + [("ends", pa.binary())]
)
_NODE_COLUMNS = (
    "node binary, parent binary, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
    "saved long, ends binary"
)


def shard_nodes(sequences: list[dict], before: int, after: int) -> Iterator[tuple]:
    """The nodes of a shard's different sequences, given sorted, in the order of ``_NODES``.

    ``before`` and ``after`` tell how many turns the first and the last sequence share
    with the shards beside this one.  Nodes up to there, and the empty prefix, get a
    name under which they are merged; their parents are named too.
    """
    trie, numbers, sizes = Trie(), {}, {}
    coded = []
    for row in sequences:
        codes = [row["codes"][at : at + CODE] for at in range(0, len(row["codes"]), CODE)]
        coded.append([numbers.setdefault(code, len(numbers)) for code in codes])
        sizes.update(zip(coded[-1], row["sizes"]))
    ends = {}
    for i in medians_first(len(coded)):
        ends[trie.insert(coded[i])] = i

    n = len(trie.key)
    names: dict[int, bytes] = {0: b""}
    known = set()  # nodes that an earlier shard counts
    for row, shared in ((0, before), (-1, after)):
        node, path = 0, hashlib.md5()
        for depth, key in enumerate(coded[row][: max(shared, 0)], 1):
            node = trie.child(node, key)
            path.update(sequences[row]["codes"][(depth - 1) * CODE : depth * CODE])
            names[node] = path.digest()
            if row == 0:
                known.add(node)
    if before >= 0:
        known.add(0)

    members, first = [0] * n, [None] * n
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node, i in ends.items():
        members[node], first[node] = sequences[i]["n"], sequences[i]["conv_id"]
    last = trie.insert(coded[-1])
    for node in range(n - 1, -1, -1):  # a node is made after its parent
        goes_on = trie.below[node] >= 0 or (node == last and after == len(coded[-1]))
        leaves[node] += not goes_on
        if node:
            up, size = trie.parent[node], sizes[trie.key[node]]
            saved[node] += (members[node] - (node not in known)) * size
            members[up] += members[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
            children[up] += node not in known
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    for node in range(n):
        up = trie.parent[node]
        inner = up >= 0 and up not in names
        yield (
            names.get(node), names.get(up), first[node], first[up] if inner else None, trie.depth[node],
            members[node], children[node], leaves[node], saved[node], sequences[ends[node]]["ends"] if node in ends else None,
        )


def turn_sequences(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """``(conv_id, codes, sizes)``: a code per turn, joined in order, and the bytes of the turns' texts."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    code = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"))
    turn = F.struct(F.col("turn"), role.alias("role"), code.alias("code"), F.octet_length(text).cast("long").alias("size"))
    ordered = turns.filter(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns")
    )
    everyone = conv_ids.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return everyone.join(ordered, "conv_id", "left").select(
        "conv_id",
        F.coalesce(F.unhex(F.array_join("turns.code", "")), F.lit(b"")).alias("codes"),
        F.coalesce("turns.size", F.array().cast("array<long>")).alias("sizes"),
    )


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per different prefix of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Columns: conv_id (the smallest member, a member being a conversation that starts
    with the prefix), depth (turns), parent_conv_id (that of the prefix without its
    last turn), n_convs, n_children, n_leaves (prefixes in the node's subtree that
    none extends), saved_bytes (text that needn't be stored or processed again in
    the subtree: bytes of a node's last text times its members but one), and
    ends_sha256, the digest of the members that end here, as ascending numbers
    joined by commas.

    Turns go by ``turn``, null first; equal ones by role, then in a fixed order.  A
    null role or text is empty.  Turns without a conversation id take no part.  ``conv_ids`` names
    all conversations, also those without a turn; they end at the empty prefix.
    Without conversations there are no rows.  A conversation's codes, 24 bytes a
    turn, are held in one task; its texts never are.
    """
    everyone = settled(turn_sequences(turns, turns if conv_ids is None else conv_ids), "turn-sequences")
    name = F.md5("codes").alias("name")
    ids = everyone.groupBy(name, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_set("conv_id")), lambda x: x.cast("string")), ",").alias("ids")
    )
    ends = joined_digests(ids, "name", "range", F.col("ids"), ",")
    different = (
        everyone.groupBy(name, "codes", "sizes")
        .agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
        .join(ends, "name")
        .select("codes", "sizes", "n", "conv_id", F.unhex("sha256").alias("ends"))
    )
    n_turns = everyone.agg(F.coalesce(F.sum(F.size("sizes")), F.lit(0))).first()[0]
    n_shards = max(turns.sparkSession.sparkContext.defaultParallelism, n_turns // shard_turns)
    ranged = different.repartitionByRange(n_shards, "codes").withColumn("shard", F.spark_partition_id()).checkpoint()
    # Two sequences per shard, as Spark's own range bounds: they tell what neighbouring shards share.
    edges = ranged.groupBy("shard").agg(F.min("codes").alias("first"), F.max("codes").alias("last")).orderBy("shard").collect()
    shared = [shared_turns(bytes(a["last"]), bytes(b["first"])) for a, b in zip(edges, edges[1:])]
    beside = {row["shard"]: pair for row, pair in zip(edges, zip([-1, *shared], [*shared, -1]))}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [row for batch in batches for row in batch.to_pylist()]
        if held:
            nodes = shard_nodes(sorted(held, key=lambda row: row["codes"]), *beside[held[0]["shard"]])
            while part := list(islice(nodes, BATCH_NODES)):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), _NODES)], schema=_NODES)

    nodes = settled(ranged.mapInArrow(build, _NODE_COLUMNS), "shard-nodes")
    total = lambda c: F.sum(c).alias(c)
    merged = nodes.filter("node IS NOT NULL").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[total(c) for c in ("n_convs", "n_children", "n_leaves", "saved")], F.max("ends").alias("ends"),
    )
    named = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("named_conv_id"))
    inner = nodes.filter("node IS NULL").drop("node")
    under_merged = inner.filter("parent IS NOT NULL").drop("parent_conv_id").unionByName(merged.drop("node"))
    placed = under_merged.join(named, "parent", "left").withColumnRenamed("named_conv_id", "parent_conv_id")
    return inner.filter("parent IS NULL").unionByName(placed).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_bytes"),
        F.coalesce(F.lower(F.hex("ends")), F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
