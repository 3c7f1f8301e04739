"""Exact search for inner products against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from peerstats.llm import inner_products
from peerstats.sources.tables import read_table

SCHEMA = "vec_id long, vector array<long>, score string, shard string"


def brute_force(vectors, queries, k):
    found = {}
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(v, vectors[q])), i) for i, v in vectors.items() if i != q)
        found[q] = [(i, -s) for s, i in scores[:k]]
    return found


def by_query(rows):
    found = {}
    for r in sorted(rows.collect(), key=lambda r: (r["query_id"], r["rank"])):
        assert r["rank"] == len(found.setdefault(r["query_id"], [])) + 1
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    return found


def test_greatest_products_of_the_embeddings(spark, data_root):
    given = read_table(spark, f"{data_root}/sf0.1", "embeddings")
    vectors = {r["vec_id"]: [math.floor(256 * float(x)) for x in r["embedding"]] for r in given.collect()}
    rows = given.select("vec_id", inner_products.scaled(F.col("embedding")).alias("vector"))
    expected = brute_force(vectors, [i for i in vectors if i % 50 == 0], 5)
    for shard_vectors in (300, 100_000):
        assert by_query(inner_products.greatest_products(rows, F.col("vec_id") % 50 == 0, shard_vectors=shard_vectors)) == expected


def test_reading_stops_before_the_end_of_the_lists():
    draw = np.random.default_rng(3)
    vectors = draw.integers(-50, 50, (2000, 4))
    vectors[:20] *= 5
    lists = inner_products.SortedLists(np.arange(2000), vectors)
    depths, whole = [], lists.bounds
    lists.bounds = lambda queries, depth: depths.append(depth) or whole(queries, depth)
    found = lists.candidates(vectors[:10], 6)
    assert max(depths) < 2000
    for query, at in zip(vectors[:10], found):
        scores = vectors @ query
        assert set(np.flatnonzero(scores >= np.sort(scores)[-6])) <= set(at.tolist()) and len(at) <= inner_products.FEW


def test_odd_vectors(spark):
    equal = [(i, [1, 0], "x", "x") for i in range(200)]
    others = [(300, None, "x", "x"), (301, [None, 1], "x", "x"), (None, [9, 9], "x", "x"), (302, [], "x", "x"), (303, [1, 2, 3], "x", "x")]
    large = [(400, [2**31, 0], "x", "x"), (401, [-(2**31), 1], "x", "x"), (402, [0, 0], "x", "x"), (402, [0, 0], "x", "x"), (402, [7, 7], "x", "x")]
    table = spark.createDataFrame(equal + others + large, SCHEMA)
    found = by_query(inner_products.greatest_products(table, F.col("vec_id").isin(3, 300, 301, 302, 303, 401, 402)))
    assert found == {
        3: [(400, 2**31), (0, 1), (1, 1), (2, 1), (4, 1)],
        401: [(402, 0), *[(i, -(2**31)) for i in range(4)]],
        402: [(i, 0) for i in range(5)],
    }
    assert by_query(inner_products.greatest_products(table.limit(0), F.lit(True))) == {}


def test_components_become_whole_numbers(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[0.5, -0.001], [nan, 1.0], [inf], [None, 1.0], None, []]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "i int, v array<float>")
    found = [r["w"] for r in table.orderBy("i").select(inner_products.scaled(F.col("v")).alias("w")).collect()]
    assert found == [[128, -1], None, None, None, None, []]
