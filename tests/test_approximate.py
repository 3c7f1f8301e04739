"""Approximate queries stay within their stated error against exact brute force."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerstats import jobs
from peerstats.plans import stipends
from peerstats.operators.stats import PROFILE_PROBS


def _rank_ok(sorted_values, prob, value):
    n = len(sorted_values)
    a = max(1, math.ceil((prob - 0.01) * n))
    b = min(n, math.ceil((prob + 0.01) * n))
    return sorted_values[a - 1] <= value <= sorted_values[b - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lw_ratio_profile_approx_rank_error(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    values = sorted(r[0] for r in jobs.stipends_clean(spark, source).select("lw_ratio").collect())
    rows = jobs.lw_ratio_profile_approx(spark, source).orderBy("prob").collect()
    assert [r["prob"] for r in rows] == list(PROFILE_PROBS)
    for r in rows:
        assert _rank_ok(values, r["prob"], r["value"])
    assert all(a["value"] <= b["value"] for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_university_quartiles_approx_rank_error(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    clean = jobs.stipends_clean(spark, source).select("university", "lw_ratio").collect()
    groups = {}
    for u, v in clean:
        groups.setdefault(u, []).append(v)
    for r in jobs.university_lw_quartiles_approx(spark, source).collect():
        vals = sorted(groups[r["university"]])
        assert r["n"] == len(vals)
        assert r["q25"] <= r["q50"] <= r["q75"]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert _rank_ok(vals, p, q)


def test_rent_median_approx_rank_error(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    clean = jobs.survey_clean(spark, source).filter("stipend_term IS NOT NULL").select("stipend_term", "status", "rent").collect()
    groups = {}
    for t, s, rent in clean:
        groups.setdefault((t, s), []).append(rent)
    for r in jobs.rent_median_by_cohort_approx(spark, source).collect():
        vals = groups[(r["stipend_term"], r["status"])]
        assert r["n"] == len(vals)
        present = sorted(v for v in vals if v is not None)
        if not present:
            assert r["approx_median_rent"] is None
        else:
            assert _rank_ok(present, 0.5, r["approx_median_rent"])


def test_university_count_approx_within_five_percent(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    reports = spark.read.parquet(os.path.join(source, "stipend_reports.parquet"))
    exact_u = reports.select("university").dropna().distinct().count()
    exact_d = reports.select("department").dropna().distinct().count()
    row = jobs.university_count_approx(spark, source).first()
    assert abs(row["n_universities"] - exact_u) <= 0.05 * exact_u
    assert abs(row["n_departments"] - exact_d) <= 0.05 * exact_d


def test_binned_rent_density_against_exact(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    exact = {r["grid_index"]: r for r in jobs.rent_distribution(spark, source).collect()}
    binned = {r["grid_index"]: r for r in jobs.rent_density_binned(spark, source).collect()}
    assert exact.keys() == binned.keys() and len(exact) == 512
    peak = max(r["density"] for r in exact.values())
    for i, r in binned.items():
        assert r["rent"] == exact[i]["rent"]
        assert r["density"] >= 0
        assert abs(r["density"] - exact[i]["density"]) <= 1e-3 * peak


def test_fee_basis_mixture_separates_semester_and_year(spark):
    # Made-up fees: a semester cluster near 600 and a yearly cluster near 1,800.
    rng = np.random.default_rng(5)
    semester = rng.normal(600, 60, 300)
    year = rng.normal(1800, 150, 150)
    # Parse outliers outside the cleaning bounds must not pull a component away.
    outliers = [52000.0, 61000.0, 48000.0, 5.0]
    labelled = [(v, "semester") for v in semester] + [(v, "year") for v in year] + [(v, "out_of_range") for v in outliers]
    rows = [(i, "r", f"${v:.2f}", t) for i, (v, t) in enumerate(labelled)]
    reports = spark.createDataFrame(
        [(i, f, "0.9", "x") for i, _, f, _ in rows], "report_id long, fees string, lw_ratio string, gross_pay_12m string"
    ).withColumn("exported_at", F.current_timestamp())
    truth = {i: t for i, _, _, t in rows}
    from peerstats.plans.fees import fee_basis_mixture

    out = fee_basis_mixture(reports).collect()
    assert len(out) == len(rows)
    accuracy = sum(r["basis"] == truth[r["report_id"]] for r in out) / len(out)
    assert accuracy > 0.97
    assert all(r["basis"] == "out_of_range" and r["p_year"] is None for r in out if truth[r["report_id"]] == "out_of_range")
    assert 500 < out[0]["semester_center"] < 700 < 1600 < out[0]["year_center"] < 2000


def test_fee_basis_by_university_counts_the_mixture_labels(spark):
    # Made-up fees: school a answers per semester, b per year, c mixes both; a null school, an
    # out-of-range fee and an unparseable answer are the odd rows.
    rng = np.random.default_rng(11)
    rows = []
    for school, centres in (("a", [600]), ("b", [1800]), ("c", [600, 1800]), (None, [600, 1800])):
        for k in range(60):
            rows.append((school, f"${rng.normal(centres[k % len(centres)], 50):.2f}"))
    rows += [("c", "$52000"), ("a", "not given")]
    reports = spark.createDataFrame(
        [(i, u, f, "0.9", "x") for i, (u, f) in enumerate(rows)],
        "report_id long, university string, fees string, lw_ratio string, gross_pay_12m string",
    ).withColumn("exported_at", F.current_timestamp())
    from peerstats.plans.fees import fee_basis_by_university, fee_basis_mixture

    school = {i: u for i, (u, _) in enumerate(rows)}
    expected = {}
    for r in fee_basis_mixture(reports).collect():
        e = expected.setdefault(school[r["report_id"]], {"n_fees": 0, "n_in_bounds": 0, "n_year": 0, "n_out_of_range": 0})
        e["n_fees"] += 1
        e["n_out_of_range"] += r["basis"] == "out_of_range"
        e["n_in_bounds"] += r["basis"] != "out_of_range"
        e["n_year"] += r["basis"] == "year"
    got = {r["university"]: r for r in fee_basis_by_university(reports).collect()}
    assert set(got) == set(expected)
    for u, e in expected.items():
        for k, v in e.items():
            assert got[u][k] == v, (u, k)
        assert got[u]["year_share"] == pytest.approx(e["n_year"] / e["n_in_bounds"])
    assert got["a"]["year_share"] == 0.0 and got["b"]["year_share"] == 1.0
    assert 0.4 < got["c"]["year_share"] < 0.6 and got["c"]["n_out_of_range"] == 1
    assert got["a"]["n_fees"] == 60
