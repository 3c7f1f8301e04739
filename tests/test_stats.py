"""Quantiles, means, bandwidth and density against NumPy and stated error bounds."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peerstats.operators.density import bandwidth_stats, binned_density, exact_density
from peerstats.operators.stats import PROFILE_PROBS, exact_mean, quantile_profile, quartile_band


def _values_df(spark, values):
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, x double")


def test_small_case_statistics(spark):
    df = _values_df(spark, [1, 2, 3, 10])
    row = df.agg(F.avg("x"), F.median("x"), F.stddev_samp("x"), F.percentile("x", [0.25, 0.5, 0.75])).first()
    assert row[0] == 4 and row[1] == 2.5
    assert row[2] == pytest.approx(4.082483, abs=1e-6)
    assert row[3] == pytest.approx([1.75, 2.5, 4.75])


def test_bandwidth_and_density_small_case(spark):
    df = _values_df(spark, [1, 2, 3, 10])
    stats = bandwidth_stats(df, "x", "id")
    bw = stats.first()["bandwidth"]
    assert bw == pytest.approx(1.527028, abs=1e-6)
    curve = {r["grid_value"]: r["density"] for r in exact_density(df, "x", stats).collect()}
    assert len(curve) == 512
    assert curve[1.0] == pytest.approx(0.145724, abs=1e-6)
    assert curve[10.0] == pytest.approx(0.065315, abs=1e-6)


def test_density_needs_two_values(spark):
    df = _values_df(spark, [5])
    stats = bandwidth_stats(df, "x", "id")
    assert stats.first()["bandwidth"] is None and stats.first()["sd"] is None
    assert exact_density(df, "x", stats).count() == 0


def test_bandwidth_fallbacks(spark):
    # All values equal: sd and iqr are 0, so the first value's magnitude is used.
    df = _values_df(spark, [4, 4, 4])
    assert bandwidth_stats(df, "x", "id").first()["bandwidth"] == pytest.approx(0.9 * 4 * 3 ** -0.2)
    zeros = _values_df(spark, [0, 0])
    assert bandwidth_stats(zeros, "x", "id").first()["bandwidth"] == pytest.approx(0.9 * 2 ** -0.2)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3000), min_size=2, max_size=200))
def test_exact_density_matches_numpy(spark, values):
    df = _values_df(spark, values)
    stats = bandwidth_stats(df, "x", "id")
    h = stats.first()["bandwidth"]
    x = np.array(values, dtype=float)
    grid = x.min() + (np.arange(1, 513) - 1) * (x.max() - x.min()) / 511
    expected = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    got = [r["density"] for r in exact_density(df, "x", stats).orderBy("grid_index").collect()]
    assert np.allclose(got, expected, rtol=1e-9, atol=1e-15 * expected.max())


def test_binned_density_error_bound(spark, data_root):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(900, 150, 4000).round(), rng.normal(1600, 80, 500).round(2), [0, 5000]])
    df = _values_df(spark, values)
    stats = bandwidth_stats(df, "x", "id")
    exact = [r["density"] for r in exact_density(df, "x", stats).orderBy("grid_index").collect()]
    binned = [r["density"] for r in binned_density(df, "x", stats).orderBy("grid_index").collect()]
    assert len(binned) == 512 and min(binned) >= 0
    assert max(abs(a - b) for a, b in zip(exact, binned)) <= 1e-3 * max(exact)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-1e5, max_value=1e5, allow_nan=False), min_size=0, max_size=60))
def test_profile_matches_numpy_type7(spark, values):
    df = _values_df(spark, values)
    rows = quantile_profile(df, "x").orderBy("prob").collect()
    assert [r["prob"] for r in rows] == list(PROFILE_PROBS) and rows[-1]["prob"] == 1.0
    if not values:
        assert all(r["value"] is None for r in rows)
        return
    expected = np.quantile(np.array(values), PROFILE_PROBS, method="linear")
    assert np.allclose([r["value"] for r in rows], expected, rtol=1e-9, atol=1e-9)
    assert all(a["value"] <= b["value"] for a, b in zip(rows, rows[1:]))


def test_profile_independent_of_partitioning(spark):
    values = list(range(1000))
    base = sorted(quantile_profile(_values_df(spark, values), "x").collect())
    again = sorted(quantile_profile(_values_df(spark, values).repartition(37), "x").collect())
    assert base == again


def test_exact_mean_gives_equal_doubles_for_equal_means(spark):
    # Equal means from groups of different sizes must compare equal.
    rows = [("a", 0.93), ("a", 0.965), ("b", 0.9), ("b", 0.995), ("b", 0.93), ("b", 0.965), ("c", 0.1), ("c", 0.2), ("c", 0.3)]
    df = spark.createDataFrame(rows, "g string, x double")
    means = dict(df.groupBy("g").agg(exact_mean("x")).collect())
    assert means["a"] == means["b"] == 0.9475
    assert means["c"] == pytest.approx(0.2)


def test_quartile_band(spark):
    df = spark.createDataFrame(
        [(0.5,), (1.0,), (1.5,), (2.0,), (2.5,), (None,)], "v double"
    ).select(quartile_band(F.col("v"), F.lit(1.0), F.lit(1.5), F.lit(2.0)).alias("b"), "v")
    assert {r["v"]: r["b"] for r in df.collect()} == {0.5: 1, 1.0: 1, 1.5: 2, 2.0: 3, 2.5: 4, None: None}
