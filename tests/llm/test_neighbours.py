"""Nearest neighbours against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerstats.llm import neighbours
from peerstats.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(vectors, query, k):
    far = sorted((float(np.sqrt(((np.float64(v) - np.float64(vectors[query])) ** 2).sum())), i) for i, v in vectors.items() if i != query)
    return far[:k]


def test_recall_on_the_embeddings(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.1", "embeddings")
    vectors = {r["vec_id"]: np.array(r["embedding"]) for r in rows.collect()}
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") % 100 == 0, shard_vectors=700).collect()
    hits, queries = 0, [i for i in vectors if i % 100 == 0]
    for q in queries:
        own = {r["vec_id"]: r["score"] for r in found if r["query_id"] == q}
        best = brute_force(vectors, q, 10)
        hits += len(own.keys() & {i for _, i in best})
        assert len(own) == 10 and all(own[i] == pytest.approx(s) for s, i in best if i in own)
    assert hits >= 0.95 * 10 * len(queries)


def test_odd_and_equal_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0], "x") for i in range(30)] + [(30, [1.0, 1.0], "x"), (31, [5.0, 1.0], "x"), (31, [5.0, 1.0], "x")]
    rows += [(40, None, "x"), (41, [0.0, 0.0], "x"), (42, [nan, 1.0], "x"), (43, [inf, 1.0], "x"), (44, [None, 1.0], "x"), (45, [], "x")]
    rows += [(None, [1.0, 0.0], "x"), (50, [1.0, 2.0, 3.0], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = neighbours.nearest_neighbours(table, F.col("vec_id").isin(3, 31, 41, 50)).orderBy("query_id", "rank").collect()
    by_query = lambda q: [(r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q]
    assert by_query(3) == [(n, i, 0.0) for n, i in enumerate((0, 1, 2, 4, 5, 6, 7, 8, 9, 10), 1)]
    assert [x[1] for x in by_query(31)] == [30, *range(9)]
    assert by_query(41) == by_query(50) == []
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0], "x") for i in range(5)], SCHEMA)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0)]
