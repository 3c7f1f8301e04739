"""Survey weights, shrunken ratios, intervals of percentiles and audits, on small made-up rows and the tables."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from peerstats import jobs
from peerstats.operators.raking import fit_margins
from peerstats.operators.segments import cheapest_cut
from peerstats.plans import reliability, stipends

CLEAN = "university string, lw_ratio double"


def test_margins_are_met_by_products_of_two_factors():
    draw = np.random.default_rng(1)
    for shape in ((1, 1), (3, 2), (200, 4), (40, 4)):
        counts = draw.integers(0, 4, shape) * draw.integers(1, 50, shape)
        counts[0] = np.maximum(counts[0], 1)
        counts[:, 0] = np.maximum(counts[:, 0], 1)
        heads = np.where(counts > 0, draw.integers(1, 10_000, shape), 0)
        weights = fit_margins(counts, heads.sum(axis=1), heads.sum(axis=0))
        assert np.allclose((weights * counts).sum(axis=1), heads.sum(axis=1), rtol=1e-9)
        assert np.allclose((weights * counts).sum(axis=0), heads.sum(axis=0), rtol=1e-9)
        assert np.allclose(weights, weights[:, :1] * weights[:1] / weights[0, 0]) and (weights > 0).all()


def test_margins_of_loosely_linked_and_separate_blocks():
    linked = np.array([[1000, 1, 0, 0], [900, 0, 0, 0], [0, 0, 800, 700], [0, 1, 1, 900]])
    separate = np.array([[5, 2, 0, 0], [1, 7, 0, 0], [0, 0, 3, 3], [0, 0, 1, 9]])
    for counts in (linked, separate):
        heads = np.where(counts > 0, np.arange(1, 17).reshape(4, 4) ** 3, 0)
        weighted = counts * fit_margins(counts, heads.sum(axis=1), heads.sum(axis=0))
        assert np.allclose(weighted.sum(axis=0), heads.sum(axis=0), rtol=1e-9) and np.allclose(weighted.sum(axis=1), heads.sum(axis=1), rtol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survey_weights_match_enrolment(spark, data_root, folder):
    rows = jobs.survey_weights(spark, os.path.join(data_root, folder)).toPandas()
    assert len(rows) and rows["response_id"].is_unique and (rows["weight"] > 0).all()
    classes = jobs.read_table(spark, os.path.join(data_root, folder), "stipend_classes").toPandas()
    classes["year"] = classes["academic_year"].str.split("-").str[0].astype(int)
    cell = ["institution", "year", "degree", "term_months"]
    heads = classes.groupby(cell)["n_students"].sum().rename("heads").reset_index()
    used = rows.groupby(cell)["weight"].agg(["sum", "nunique"]).reset_index().merge(heads, on=cell)
    assert (used["nunique"] == 1).all() and (used["heads"] > 0).all()
    for margin in (["year", "institution"], ["year", "degree", "term_months"]):
        sums = used.groupby(margin)[["sum", "heads"]].sum()
        assert np.allclose(sums["sum"], sums["heads"], rtol=1e-8)


def test_shrunk_ratios_without_enough_groups(spark):
    one = spark.createDataFrame([("A", 1.0), ("A", 1.2), (None, 0.7), (stipends.FOCAL_UNIVERSITY, 0.9)], CLEAN)
    singles = spark.createDataFrame([("A", 1.0), ("B", 1.2)], CLEAN)
    for rows in (one, singles):
        assert all(r["trust"] is None and r["adjusted_lw_ratio"] is None for r in reliability.university_ratios_shrunk(rows).collect())
    equal = spark.createDataFrame([(u, 0.7) for u in "AABBBC"], CLEAN)
    assert {(r["trust"], r["adjusted_lw_ratio"]) for r in reliability.university_ratios_shrunk(equal).collect()} == {(0.0, 0.7)}
    assert reliability.university_ratios_shrunk(equal.limit(0)).count() == 0


def test_intervals_hold_against_plain_resampling(spark):
    draw = np.random.default_rng(6)
    groups = {f"U{i}": np.round(draw.normal(0.8 + i / 50, 0.1, size), 2) for i, size in enumerate([2, 3, 5, 8, 40, 200, 3, 9, 2, 30])}
    rows = [(u, float(x)) for u, values in groups.items() for x in values] + [("lone", 0.9), (stipends.FOCAL_UNIVERSITY, 1.0), (None, 0.8)]
    clean = spark.createDataFrame(rows, CLEAN)
    peers = stipends.living_wage_by_university(clean)
    found = {(r["university"], r["is_focal"]): r for r in reliability.benchmark_intervals(clean, peers).collect()}
    assert len(found) == len(groups) + 1

    values = np.array([x for _, x in rows])
    owner = np.array([list(groups).index(u) if u in groups else -1 for u, _ in rows])
    means = np.full((4000, len(groups) + 1), np.nan)
    for i in range(len(means)):
        at = draw.integers(0, len(rows), len(rows))
        for g in range(len(groups)):
            hit = at[owner[at] == g]
            means[i, g] = values[hit].mean() if len(hit) else np.nan
    means[:, -1] = stipends.FOCAL_LW_RATIO
    means = np.vstack([[*(v.mean() for v in groups.values()), stipends.FOCAL_LW_RATIO], means])
    known = ~np.isnan(means[:, :-1])
    for g, key in enumerate([*((u, False) for u in groups), (stipends.FOCAL_UNIVERSITY, True)]):
        away = means[:, :-1] - means[:, g : g + 1]
        percentile = 100 * ((away <= -1e-9).sum(axis=1) + (np.abs(away) < 1e-9).sum(axis=1) / 2) / known.sum(axis=1)
        resampled = percentile[1:][~np.isnan(means[1:, g])]
        row = found[key]
        assert row["avg_lw_ratio"] == pytest.approx(means[0, g]) and row["percentile"] == pytest.approx(percentile[0])
        assert np.percentile(resampled, 0.5) <= row["low"] <= np.percentile(resampled, 5)
        assert np.percentile(resampled, 95) <= row["high"] <= np.percentile(resampled, 99.5)
    alone = reliability.benchmark_intervals(clean.limit(0), peers.limit(0)).collect()
    assert [(r["is_focal"], r["percentile"], r["low"], r["high"]) for r in alone] == [(True, None, None, None)]


def test_audit_takes_the_living_wage_in_force(spark):
    reports = [(1, "Alder (A)", "$20,000", "0.9", "2020-2021", "x"), (2, "alder", "n/a", "n/a", "2017-18", "x"), (3, "alder", "10", "1", "2015-2016", "x"),
               (4, "Elsewhere", "10", "1", "2020", "x"), (5, "alder", "10", "1", "20-21", "x"), (6, "alder", "10", "1", "2020-2021", "n/a")]
    current = spark.createDataFrame(reports, "report_id long, university string, overall_pay string, lw_ratio string, academic_year string, gross_pay_12m string")
    listed = spark.createDataFrame([("Alder", "Town, AA")], "institution string, location string")
    single = "1 adult, 0 children"
    wages = [("Town, AA", 2016, single, 10.0, None), ("Town, AA", 2018, single, 10.0, 25_000.0), ("Town, AA", 2022, single, 10.0, 1.0), ("Town, AA", 2020, "other", 10.0, 1.0)]
    wages = spark.createDataFrame(wages, "location string, year int, household string, hourly_wage double, annual_wage double")
    rows = {r[0]: tuple(r)[2:] for r in reliability.reported_ratio_audit(current, listed, wages).collect()}
    assert rows[1] == (20000.0, 0.9, 2018, 25000.0, 0.8, pytest.approx(0.1))
    assert rows[2] == (None, None, 2016, 20800.0, None, None)
    assert rows[3] == rows[5] == (10.0, 1.0, None, None, None, None) and rows.keys() == {1, 2, 3, 4, 5}


def all_cuts(counts, means, spreads, price):
    """The starts of the best cut by trying every one."""
    n, found = len(counts), []
    for inner in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        starts, cost = [0, *inner], 0.0
        for a, b in zip(starts, [*starts[1:], n]):
            level = np.average(means[a:b], weights=counts[a:b])
            cost += price + spreads[a:b].sum() + (counts[a:b] * (means[a:b] - level) ** 2).sum()
        found.append((cost, starts))
    least = min(c for c, _ in found)
    return min((s for c, s in found if c <= least + 1e-9), key=lambda s: (len(s), s))


def test_cuts_equal_an_exhaustive_search():
    draw = np.random.default_rng(9)
    for i in range(300):
        n = draw.integers(1, 9)
        means = np.round(draw.normal(0, 1, n), i % 3) if i % 4 else np.zeros(n)
        args = draw.integers(1, 5, n), means, draw.integers(0, 2, n) / 3, [0.0, 0.3, 1.0, 4.0][i % 4]
        assert cheapest_cut(*args) == all_cuts(*args)


def test_pay_shift_of_a_made_up_university(spark):
    rows = [("A", f"{y} - {y + 1}", 0.8 + 0.2 * (y >= 2015) + d) for y in (2010, 2012, 2015, 2016) for d in (-0.01, 0.01, 0.0)]
    rows += [("B", "2010-11", 0.9), ("B", "20-21", 0.1), (None, "2010", 0.9), ("B", None, 0.9)]
    clean = spark.createDataFrame(rows, "university string, academic_year string, lw_ratio double")
    found = sorted(map(tuple, reliability.university_pay_shifts(clean).collect()))
    assert found == [
        ("A", 2010, 2012, 6, pytest.approx(0.8), None), ("A", 2015, 2016, 6, pytest.approx(1.0), pytest.approx(0.2)), ("B", 2010, 2010, 1, 0.9, None)
    ]
    assert reliability.university_pay_shifts(clean.limit(0)).count() == 0


def test_drift_reads_only_new_snapshots(spark, tmp_path):
    time = lambda day: dt.datetime(2020, 1, day)
    rows = [(1, time(1), "0.5"), (2, time(1), "0.7"), (2, time(1), "0.7"), (3, time(1), "n/a"), (1, time(5), "0.7"), (4, time(5), "0.9"), (5, time(9), None)]
    schema = "report_id long, exported_at timestamp, lw_ratio string"
    table, summary = str(tmp_path / "reports"), str(tmp_path / "summary")
    spark.createDataFrame(rows, schema).write.parquet(table)
    drift = lambda: [tuple(r)[1:] for r in reliability.snapshot_drift(reliability.summarise_snapshots(spark.read.parquet(table), summary)).orderBy("exported_at").collect()]
    first = drift()
    assert first == [(3, 2, 0, None), (2, 2, 2, 0.5), (1, 0, 4, None)]
    written = lambda: {f: os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(summary) for f in files if f.endswith(".parquet")}
    before = written()
    spark.createDataFrame([(7, time(12), "0.5"), (8, time(12), "0.5")], schema).write.mode("append").parquet(table)
    assert drift() == [*first, (2, 2, 4, 0.75)]
    assert before.items() <= written().items() and len(written()) == len(before) + 1
    empty = spark.createDataFrame([], schema)
    assert reliability.snapshot_drift(reliability.summarise_snapshots(empty, str(tmp_path / "none"))).count() == 0


def hide(rows, least):
    """Cells of all subtotals with the hidden ones, by the rounds as they are stated."""
    cells = {}
    for row in rows:
        for fixed in itertools.product([False, True], repeat=3):
            cells.setdefault(tuple((f, v if f else None) for f, v in zip(fixed, row)), []).append(1)
    n = {c: len(v) for c, v in cells.items()}
    hidden = {c for c in n if n[c] < least}
    while True:
        more = set()
        for parent in n:
            for t in range(3):
                if parent[t][0]:
                    continue
                line = [c for c in n if c[t][0] and c[:t] + c[t + 1 :] == parent[:t] + parent[t + 1 :]] + [parent]
                if sum(c in hidden for c in line) == 1:
                    more.add(min((c for c in line if c not in hidden), key=lambda c: (n[c], c[t][1] is not None, c[t][1] or "")))
        if not more:
            return n, hidden
        hidden |= more


def test_published_tables_hide_what_subtraction_would_show(spark):
    draw = np.random.default_rng(12)
    places = {"A": "Town, AA", "B": "City, BB", "C": "Place, CC", "D": None}
    state = {k: v and v[-2:] for k, v in places.items()}
    rows = [(draw.choice(list("ABCD"), p=[0.5, 0.3, 0.15, 0.05]), draw.choice(["art", "law", None]), draw.choice(["2019", "2020", "2021"])) for _ in range(150)]
    clean = spark.createDataFrame([(str(u), s, f"{y}-x", 0.9) for u, s, y in rows], "university string, department_clean string, academic_year string, lw_ratio double")
    listed = spark.createDataFrame(list(places.items()), "institution string, location string")
    found = reliability.published_ratio_tables(clean, listed).collect()
    n, hidden = hide([(state[u], s, str(y)) for u, s, y in rows], 5)
    expected = {(*[f for f, _ in c], *[v for _, v in c], c in hidden, None if c in hidden else n[c]) for c in n}
    assert {tuple(r)[:8] for r in found} == expected and len(found) == len(n)
    assert any(n[c] >= 5 for c in hidden)
    assert reliability.published_ratio_tables(clean.limit(0), listed).count() == 0
