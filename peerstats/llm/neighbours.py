"""Approximate nearest neighbours by navigable small-world graphs, one per shard.

Vectors are spread over shards of bounded size by a hash.  Each shard gets a
hierarchical navigable small-world graph: every vector is linked to near and
varied neighbours, a few vectors also belong to sparser layers above, and a
search descends from the top layer, walking towards the query and keeping the
best vectors seen.  A graph is stored as one row of flat arrays: the vectors
and, per layer, one neighbour array of fixed width.  Queries meet the graphs in
blocks, and the shards' results are merged per query.

Equal vectors are indexed once with the ids that can still be among the
nearest, so a vector shared by many rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 8192
QUERY_BLOCK = 512
LINKS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 128
INSERT_BLOCK = 256


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between each row of ``a`` and the rows of ``b`` beside it."""
    return ((a[:, None, :] - b) ** 2).sum(axis=2)


def walk(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best vectors each query finds from its entry points, nearest first.

    All queries walk at once: each step follows the links of every query's best
    vector not followed yet.  Missing results are -1 at infinite distance.
    """
    n = len(queries)
    rows = np.arange(n)
    seen = np.zeros((n, len(vectors) + 1), dtype=bool)
    seen[:, -1] = True
    found = np.full((n, width), -1)
    best = np.full((n, width), np.inf, dtype=vectors.dtype)
    done = np.ones((n, width), dtype=bool)
    found[:, 0], best[:, 0], done[:, 0] = entry, ((queries - vectors[entry]) ** 2).sum(axis=1), False
    seen[rows, entry] = True
    active = rows
    while len(active):
        at = np.where(done[active], np.inf, best[active]).argmin(axis=1)
        going = ~done[active, at]
        active, at = active[going], at[going]
        if not len(active):
            break
        done[active, at] = True
        near = links[found[active, at]]
        new = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        far = np.where(new, _distances(queries[active], vectors[near]), np.inf)
        all_best = np.concatenate((best[active], far), axis=1)
        all_found = np.concatenate((found[active], near), axis=1)
        all_done = np.concatenate((done[active], ~new), axis=1)
        kept = np.argpartition(all_best, width - 1, axis=1)[:, :width]
        best[active] = np.take_along_axis(all_best, kept, 1)
        found[active] = np.take_along_axis(all_found, kept, 1)
        done[active] = np.take_along_axis(all_done, kept, 1)
    found[np.isinf(best)] = -1
    order = np.argsort(best, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(best, order, 1)


def _varied(vectors: np.ndarray, point: int, candidates: np.ndarray, far: np.ndarray, limit: int) -> np.ndarray:
    """Up to ``limit`` candidates, nearest first, preferring those nearer to ``point`` than to one chosen before."""
    order = np.argsort(far, kind="stable")
    candidates, far = candidates[order], far[order]
    between = ((vectors[candidates][:, None] - vectors[candidates][None]) ** 2).sum(axis=2)
    chosen: list[int] = []
    for i in range(len(candidates)):
        if len(chosen) == limit:
            break
        if not chosen or far[i] < between[i, chosen].min():
            chosen.append(i)
    rest = [i for i in range(len(candidates)) if i not in set(chosen)]
    return candidates[chosen + rest[: limit - len(chosen)]]


def build_layer(vectors: np.ndarray, members: np.ndarray, width: int) -> np.ndarray:
    """Neighbour array over all vectors, -1 where there is none, linking ``members`` in order."""
    links = np.full((len(vectors) + 1, width), -1)
    degree = np.zeros(len(vectors), dtype=np.int64)

    def link(a: int, b: int) -> None:
        if degree[a] < width:
            links[a, degree[a]] = b
            degree[a] += 1
            return
        candidates = np.append(links[a], b)
        far = ((vectors[candidates] - vectors[a]) ** 2).sum(axis=1)
        links[a] = _varied(vectors, a, candidates, far, width)

    at = 1
    while at < len(members):
        block = members[at : at + min(at, INSERT_BLOCK)]
        entry = np.full(len(block), members[0])
        found, far = walk(vectors, links, vectors[block], entry, BUILD_WIDTH)
        within = ((vectors[block][:, None] - vectors[block][None]) ** 2).sum(axis=2)
        for i, point in enumerate(block.tolist()):
            known = found[i] >= 0
            candidates = np.concatenate((found[i][known], block[:i]))
            distances = np.concatenate((far[i][known], within[i, :i]))
            nearest = np.argsort(distances, kind="stable")[: 2 * LINKS]
            for other in _varied(vectors, point, candidates[nearest], distances[nearest], LINKS).tolist():
                link(point, other)
                link(other, point)
        at += len(block)
    return links


def build_graph(vectors: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Layers from the sparsest to the one of all vectors, and the vector at which searches begin."""
    levels = np.random.default_rng(11).geometric(1 - 1 / LINKS, len(vectors)) - 1
    layers = []
    for level in range(int(levels.max(initial=0)), -1, -1):
        members = np.flatnonzero(levels >= level)
        order = np.argsort(-levels[members], kind="stable")
        layers.append(build_layer(vectors, members[order], LINKS if level else 2 * LINKS))
    return layers, int(levels.argmax())


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], top: int, queries: np.ndarray, width: int) -> np.ndarray:
    """Positions of the vectors nearest to each query, nearest first, -1 where there are fewer."""
    entry = np.full(len(queries), top)
    for links in layers[:-1]:
        entry = walk(vectors, links, queries, entry, 1)[0][:, 0]
    return walk(vectors, layers[-1], queries, entry, width)[0]


_GRAPH = "shard string, ids array<array<long>>, vectors binary, links binary, n_layers int, top int"


def shard_graphs(vectors: DataFrame, n_shards: int, n_ids: int) -> DataFrame:
    """One row of flat arrays per shard from columns ``vec_id`` and ``vector`` (array of doubles)."""
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    ids = (
        vectors.withColumn("place", F.dense_rank().over(by_vector))
        .filter(F.col("place") <= n_ids)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    )
    sharded = ids.withColumn("shard", _shard(F.size("vector"), F.pmod(F.xxhash64("vector"), F.lit(n_shards))))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ids", key=lambda c: c.map(lambda x: x[0]))
        matrix = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        layers, top = build_graph(matrix.astype(np.float32))
        flat = np.concatenate([x.astype("<i4").ravel() for x in layers])
        return pd.DataFrame(
            {
                "shard": [rows["shard"].iloc[0]],
                "ids": [[list(map(int, x)) for x in rows["ids"]]],
                "vectors": [matrix.astype("<f8").tobytes()],
                "links": [flat.tobytes()],
                "n_layers": [len(layers)],
                "top": [top],
            }
        )

    return sharded.groupBy("shard").applyInPandas(build, _GRAPH)


def _shard(size: Column, part: Column) -> Column:
    return F.concat_ws("/", size.cast("string"), part.cast("string"))


def _search_block(row: pd.Series, k: int) -> Iterator[tuple[int, int, float]]:
    matrix = np.frombuffer(row["vectors"], dtype="<f8").reshape(len(row["ids"]), -1)
    queries = np.stack(row["query_vectors"]).astype(np.float64)
    flat, layers, at = np.frombuffer(row["links"], dtype="<i4"), [], 0
    for level in range(row["n_layers"] - 1, -1, -1):
        width = LINKS if level else 2 * LINKS
        size = (len(matrix) + 1) * width
        layers.append(flat[at : at + size].reshape(-1, width))
        at += size
    near = search_graph(matrix.astype(np.float32), layers, row["top"], queries.astype(np.float32), max(SEARCH_WIDTH, 2 * k))
    for query_id, query, found in zip(row["query_ids"], queries, near):
        found = found[found >= 0]
        exact = np.sqrt(((matrix[found] - query) ** 2).sum(axis=1))
        results = []
        for i in np.argsort(exact, kind="stable"):
            if len(results) >= k and exact[i] > results[k - 1][0]:
                break
            results += [(float(exact[i]), int(x)) for x in row["ids"][found[i]] if x != query_id]
            results.sort()
        for score, vec_id in results[:k]:
            yield int(query_id), vec_id, score


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 10, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each query row.

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` selects the queries,
    which are searched for among all rows but those of their own id.  ``score``
    is the Euclidean distance in double precision; equal scores go by ``vec_id``.
    Null ids and vectors that are null, zero or not finite take no part.
    Vectors are compared with those of their own length only.  Repeated rows
    count once.
    """
    vectors = rows.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        is_query.alias("asked"),
    )
    n_shards = max(1, -(-vectors.count() // shard_vectors))
    graphs = shard_graphs(vectors.select("vec_id", "vector"), n_shards, k + 1)
    asked = vectors.filter("asked").select("vec_id", "vector").distinct()
    n_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    blocks = (
        asked.groupBy(F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("q"))
        .select(
            F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("part"),
            "size",
            F.col("q.vec_id").alias("query_ids"),
            F.col("q.vector").alias("query_vectors"),
        )
        .select(_shard(F.col("size"), F.col("part")).alias("shard"), "query_ids", "query_vectors")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                yield pd.DataFrame(_search_block(row, k), columns=["query_id", "vec_id", "score"])

    found = graphs.join(blocks, "shard").mapInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    each = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = each.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
