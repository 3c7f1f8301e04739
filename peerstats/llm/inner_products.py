"""Exact search for the greatest inner products by aggregation of sorted lists, without random access.

Vectors are spread over shards.  In a shard every component has a sorted list of
its values, which a query reads from the top where its own component is positive
and from the bottom where it is negative.  After each stretch of the lists, what
has been read gives every vector a lower bound of its score, and the last values
read bound what the rest can add.  Reading stops once few vectors can still be
among the best; only these are scored in full, and the shards' best are merged.

The vectors of a shard and all queries meet in one task, which holds the shard
and takes the queries in blocks as they stream by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 16_384
QUERY_BLOCK = 128
#: Share of the lists that each stretch reads, and the number of candidates that are scored in full.
STRETCH = 0.125
FEW = 64
#: Sums below this are exact in double precision.
EXACT = 1 << 53


def scaled(vector: Column, scale: float = 256.0) -> Column:
    """Each component's floor after multiplication, as a whole number; null if a component isn't finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(scale)).cast("long")))


class SortedLists:
    """The vectors of a shard with the sorted values of every component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.values = vectors.astype(float)
        self.sorted = np.sort(self.values, axis=0)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score of each vector for each query after ``depth`` values of every list."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        if depth >= len(self.values):
            exact = queries @ self.values.T
            return exact, exact
        least, greatest = self.sorted[0], self.sorted[-1]
        from_top, from_bottom = self.sorted[-depth], self.sorted[depth - 1]
        lowest = np.where(self.values >= from_top, self.values, least), np.where(self.values <= from_bottom, self.values, greatest)
        highest = np.maximum(self.values, from_top), np.minimum(self.values, from_bottom)
        return up @ lowest[0].T + down @ lowest[1].T, up @ highest[0].T + down @ highest[1].T

    def candidates(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """Positions of the vectors that can be among the ``k`` best of each query."""
        n = len(self.values)
        everything = [np.arange(n)] * len(queries)
        largest = float(np.abs(queries).max(initial=0)) * float(np.abs(self.values).max(initial=0)) * queries.shape[1]
        if n <= max(k, FEW) or largest >= EXACT:
            return everything
        found, active, depth = everything, np.arange(len(queries)), 0
        while len(active):
            depth += max(1, int(n * STRETCH))
            lowest, highest = self.bounds(queries[active].astype(float), depth)
            needed = np.partition(lowest, n - k, axis=1)[:, n - k]
            possible = highest >= needed[:, None]
            done = (possible.sum(axis=1) <= max(k, FEW)) | (depth >= n)
            for i in np.flatnonzero(done).tolist():
                found[active[i]] = np.flatnonzero(possible[i])
            active = active[~done]
        return found

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """``(query_id, vec_id, score)`` of the ``k`` best vectors of each query, its own id left out."""
        for query_id, query, at in zip(query_ids.tolist(), queries, self.candidates(queries, k + 1)):
            at = at[self.ids[at] != query_id]
            largest = float(np.abs(query).max(initial=0)) * float(np.abs(self.values).max(initial=0)) * len(query)
            exact = np.int64 if largest < EXACT else object  # Python's own numbers don't overflow
            scores = self.vectors[at].astype(exact) @ query.astype(exact)
            for i in np.lexsort((self.ids[at], -scores))[:k].tolist():
                yield query_id, int(self.ids[at[i]]), int(scores[i])


def greatest_products(
    rows: DataFrame, is_query: Column, k: int = 5, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the greatest inner product for each query row.

    ``rows`` has ``vec_id`` and ``vector`` (whole numbers); ``is_query`` selects the
    queries, which are compared with all rows but those of their own id.  Equal
    scores go by ``vec_id``.  The result is exact.  Rows without id or vector and
    vectors with a null component take no part; vectors are compared with those of
    their own length only, and empty ones with each other.  Of rows that share an id
    the one with the least vector counts.  A score beyond 64 bits fails.
    """
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    vectors = rows.filter(whole).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asked"),
    )
    # Small tables are cut finer, so that every core has a shard.
    n_vectors = vectors.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_shards = max(1, -(-n_vectors // shard_vectors), min(cores, n_vectors // 1000))
    size = F.size("vector").alias("size")
    held = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int").alias("shard"), size, F.lit(0).alias("turn"), "vec_id", "vector")
    asked = vectors.filter("asked").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"), size, F.lit(1).alias("turn"), "vec_id", "vector")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, ids, parts, lists = None, [], [], None
        for batch in batches:
            for (shard, size, turn), part in batch.groupby(["shard", "size", "turn"]):
                if key != (shard, size):
                    key, ids, parts, lists = (shard, size), [], [], None
                matrix = np.array(part["vector"].tolist(), dtype=np.int64).reshape(len(part), size)
                if turn == 0:
                    ids.append(part["vec_id"].to_numpy())
                    parts.append(matrix)
                    continue
                if lists is None and ids:
                    all_ids, first = np.unique(np.concatenate(ids), return_index=True)
                    lists = SortedLists(all_ids, np.concatenate(parts)[first])
                for at in range(0, len(part) if lists else 0, QUERY_BLOCK):
                    block = slice(at, at + QUERY_BLOCK)
                    best = lists.best(part["vec_id"].to_numpy()[block], matrix[block], k)
                    yield pd.DataFrame(best, columns=["query_id", "vec_id", "score"])

    meeting = held.unionByName(asked).repartition(n_shards, "shard", "size")
    found = meeting.sortWithinPartitions("shard", "size", "turn", "vec_id", "vector").mapInPandas(
        search, "query_id long, vec_id long, score long"
    )
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
