"""Operators without reference SQL, checked against brute-force versions and exact round trips."""

import datetime as dt
import os
import random
import re
import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerstats.operators.clusters import connected_components, name_clusters
from peerstats.operators.ordinal import row_ordinal
from peerstats.sources import csv as csv_io
from peerstats.sources.tables import read_table, shared_dir


def test_row_ordinal_matches_sorted_position(spark):
    rng = random.Random(11)
    # Many repeated first keys, so the ranges split inside a value of the first key.
    rows = [(rng.randrange(40), i, rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, id long, x double").repartition(13)
    got = {r["id"]: r["ordinal"] for r in row_ordinal(df, ["k", "id"], partitions=7).collect()}
    expected = {id_: pos + 1 for pos, (_, id_, _) in enumerate(sorted(rows, key=lambda r: (r[0], r[1])))}
    assert got == expected


def test_row_ordinal_with_more_partitions_than_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    got = sorted((r["k"], r["ordinal"]) for r in row_ordinal(df, ["k"], partitions=16).collect())
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    vertices = list(range(60))
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[int, list[int]] = {}
    for v in vertices:
        members.setdefault(find(v), []).append(v)
    expected = {v: min(group) for group in members.values() for v in group}

    vdf = spark.createDataFrame([(v,) for v in vertices], "v long")
    edf = spark.createDataFrame(edges, "src long, dst long")
    got = {r["v"]: r["label"] for r in connected_components(vdf, edf).collect()}
    assert got == expected


def _brute_clusters(names: list[str | None]) -> set[tuple[str, str, int]]:
    counts: dict[str, int] = {}
    for n in names:
        if n is not None:
            counts[n] = counts.get(n, 0) + 1

    def norm(s: str) -> str:
        s = re.sub(r"\s+", " ", s.lower().strip())
        return re.sub(r"^u of ", "university of ", s)

    info = {}
    for n in counts:
        m = re.match(r"(?s)^(.*) \((.*)\)$", norm(n))
        info[n] = (norm(n), m.group(1) if m else norm(n), m.group(2) if m else None)
    bases_of_abbr: dict[str, set[str]] = {}
    for _, base, abbr in info.values():
        if abbr is not None:
            bases_of_abbr.setdefault(abbr, set()).add(base)
    parent = {base: base for _, base, _ in info.values()}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for abbr, bases in bases_of_abbr.items():
        if len(bases) != 1:
            continue
        owner = next(iter(bases))
        for norm_name, base, _ in info.values():
            if norm_name == abbr:
                ra, rb = find(owner), find(base)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for n, (_, base, _) in info.items():
        groups.setdefault(find(base), []).append(n)
    out = set()
    for group in groups.values():
        lead = min(group, key=lambda n: (-counts[n], n))
        out |= {(n, lead, counts[n]) for n in group}
    return out


def test_name_clusters_match_brute_force(spark):
    names = (
        ["University of Alder (UA)"] * 3
        + ["university of alder"] * 2
        + ["UA"] * 4
        + ["  University   of Alder "]
        + ["U of Alder"]
        + ["Birch College (BC)", "Birch Institute (BC)", "BC", "BC"]  # shared abbreviation links nothing
        + ["Cedar State", "cedar state", "CEDAR STATE"]
        + ["Dogwood (DW) (X)", "Dogwood (DW)", "x"]
        + [None, None]
    )
    df = spark.createDataFrame([(n,) for n in names], "university string")
    got = {(r["university"], r["cluster"], r["n_rows"]) for r in name_clusters(df, "university").collect()}
    assert got == _brute_clusters(names)


def test_csv_round_trip_is_exact(spark):
    schema = T.StructType(
        [
            T.StructField("school", T.StringType()),
            T.StructField("fee", T.DoubleType()),
            T.StructField("note", T.StringType()),
        ]
    )
    rows = [
        ("Alder, North", 1234.5, 'said "about" this'),
        ("  padded  ", None, None),
        ("Birch", 0.1 + 0.2, "line one\nline two"),
        ("Cedar", -0.0, ""),
        (None, 1e-300, "NA-ish"),
    ]
    df = spark.createDataFrame(rows, schema)
    path = f"{shared_dir(spark)}/csv-round-trip-{uuid.uuid4().hex}"
    csv_io.write_csv(df.repartition(3), path)
    back = csv_io.read_csv_back(spark, path, schema)
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    # Empty text is written quoted, so it stays apart from a missing value.
    assert got == sorted(rows, key=repr)


def test_csv_files_hold_few_rows(spark, monkeypatch):
    monkeypatch.setattr(csv_io, "FILE_ROWS", 2)
    path = f"{shared_dir(spark)}/csv-files-{uuid.uuid4().hex}"
    csv_io.write_csv(spark.range(5).coalesce(1), path)
    back = csv_io.read_csv_back(spark, path, T.StructType([T.StructField("id", T.LongType())]))
    assert len(back.inputFiles()) == 3
    assert sorted(r["id"] for r in back.collect()) == [0, 1, 2, 3, 4]


def test_peer_fee_csv_reader(spark, tmp_path):
    # Made-up peer list in the source file's layout: quoted commas, NA and empty cells.
    text = (
        "School,location,semester_fee,waiver\n"
        '"Alder University","Alder, ST",512.5,Yes\n'
        'Birch College,"Birch, ST",NA,\n'
        ' Cedar State , "Cedar, ST" ,0,No\n'
    )
    path = os.path.join(str(tmp_path), "fees.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    df = csv_io.read_peer_fees_csv(spark, path)
    assert df.columns == ["school", "location", "semester_fee", "waiver"]
    got = [tuple(r) for r in df.orderBy("school").collect()]
    assert got == [
        ("Alder University", "Alder, ST", 512.5, "Yes"),
        ("Birch College", "Birch, ST", None, None),
        ("Cedar State", "Cedar, ST", 0.0, "No"),
    ]


def test_stipend_export_reader_rejects_changed_header(spark, tmp_path):
    path = os.path.join(str(tmp_path), "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("report_id,Univ\n1,Alder\n")
    try:
        csv_io.read_stipend_export_csv(spark, path).collect()
    except Exception as exc:
        assert "header" in str(exc).lower() or "schema" in str(exc).lower() or "missing" in str(exc).lower()
    else:
        raise AssertionError("a header without the declared columns was accepted")


def test_cleaned_table_reads_only_needed_columns(spark, data_root):
    from peerstats.plans import stipends

    reports = read_table(spark, os.path.join(data_root, "sf0.001"), "stipend_reports")
    clean = stipends.stipends_clean(stipends.current_reports(reports))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan, plan
    # Only the columns the cleaned table needs are read.
    assert "comments" not in scan[0] and "gross_pay_9m" not in scan[0]


def _numpy_em(x, w, steps):
    import numpy as np

    order = np.argsort(x)
    xs, ws = x[order], w[order]
    cum = np.cumsum(ws)

    def wq(p):
        # Type-7 quantile of the values repeated by their integer weights.
        pos = p * (cum[-1] - 1)
        lo = int(np.floor(pos))
        i_lo = np.searchsorted(cum, lo + 1)
        i_hi = np.searchsorted(cum, lo + 2)
        return xs[i_lo] + (pos - lo) * (xs[min(i_hi, len(xs) - 1)] - xs[i_lo])

    total = w.sum()
    var = (w * x * x).sum() / total - ((w * x).sum() / total) ** 2
    pi, mu, v = np.array([0.5, 0.5]), np.array([wq(0.25), wq(0.75)]), np.array([var, var])
    for _ in range(steps):
        logs = np.log(pi) - 0.5 * np.log(v) - 0.5 * np.log(2 * np.pi) - (x[:, None] - mu) ** 2 / (2 * v)
        r = 1.0 / (1.0 + np.exp(logs[:, 0] - logs[:, 1]))
        resp = np.stack([1 - r, r], axis=1) * w[:, None]
        n = resp.sum(axis=0)
        mu = (resp * x[:, None]).sum(axis=0) / n
        v = (resp * x[:, None] ** 2).sum(axis=0) / n - mu**2
        pi = n / total
    return pi, mu, v


def test_two_gaussian_fit_matches_a_long_em_run(spark):
    import numpy as np

    from peerstats.operators.mixture import fit_two_gaussians

    rng = np.random.default_rng(3)
    x = np.round(np.concatenate([rng.normal(6.3, 0.3, 400), rng.normal(7.4, 0.2, 250)]), 2)
    values, counts = np.unique(x, return_counts=True)
    df = spark.createDataFrame([(float(a), int(c)) for a, c in zip(values, counts)], "x double, n long").repartition(5)
    model = fit_two_gaussians(df, "x", "n")
    pi, mu, v = _numpy_em(values, counts.astype(float), 5000)
    assert np.allclose(model.weight, pi, rtol=1e-4)
    assert np.allclose(model.mean, mu, rtol=1e-4)
    assert np.allclose(model.variance, v, rtol=1e-3)


def test_name_clusters_on_tables_match_brute_force(spark, data_root):

    for folder in ("sf0.001", "odd"):
        reports = read_table(spark, os.path.join(data_root, folder), "stipend_reports")
        names = [r[0] for r in reports.select("university").collect()]
        got = {(r["university"], r["cluster"], r["n_rows"]) for r in name_clusters(reports, "university").collect()}
        assert got == _brute_clusters(names), folder


def test_overlapping_components_are_fitted_to_convergence(spark):
    import numpy as np

    from peerstats.operators.mixture import fit_two_gaussians

    # Made-up overlapping components, whose likelihood ridge plain EM climbs slowly.
    rng = np.random.default_rng(8)
    x = np.round(np.concatenate([rng.normal(6.4, 0.45, 700), rng.normal(7.3, 0.35, 300)]), 2)
    values, counts = np.unique(x, return_counts=True)
    df = spark.createDataFrame([(float(a), int(c)) for a, c in zip(values, counts)], "x double, n long")
    fast = fit_two_gaussians(df, "x", "n")
    pi, mu, v = _numpy_em(values, counts.astype(float), 5000)
    assert np.allclose(fast.mean, mu, rtol=1e-3)
    assert np.allclose(fast.weight, pi, atol=2e-3)


def test_connected_components_of_a_long_chain(spark):
    n = 3000
    vertices = spark.range(n + 1).withColumnRenamed("id", "v")
    edges = spark.range(n).selectExpr("id AS src", "id + 1 AS dst")
    labels = connected_components(vertices, edges)
    assert [tuple(r) for r in labels.groupBy("label").count().collect()] == [(0, n + 1)]


def _reports(rows):
    """Made-up reports: id, snapshot day and pay."""
    return [(i, dt.datetime(2020, 1, day), pay) for i, day, pay in rows]


def test_snapshot_merge_takes_split_and_late_snapshots(spark, tmp_path):
    from peerstats.streaming.merge import merge_snapshots

    source, table = str(tmp_path / "reports.parquet"), str(tmp_path / "table")
    schema = "report_id long, exported_at timestamp, pay string"
    arrivals = [
        [(1, 10, "a"), (2, 10, "a")],
        [(3, 10, "a"), (1, 10, "a")],  # the rest of the newest snapshot
        [(4, 5, "a"), (2, 5, "old")],  # an older snapshot, late
        [(2, 20, "new")],
    ]
    for rows in arrivals:
        spark.createDataFrame(_reports(rows), schema).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):  # again with nothing new
            current = merge_snapshots(spark, spark.read.parquet(source), table)
            current = {r["report_id"]: r["pay"] for r in current.collect()}
    assert current == {1: "a", 2: "new", 3: "a", 4: "a"}
    assert len([f for f in os.listdir(table) if f.startswith("v=")]) == len(arrivals)


def test_survey_queries_take_the_rent_by_place_whatever_its_header(spark, data_root, tmp_path):
    from peerstats import jobs

    given = os.path.join(data_root, "sf0.001")
    survey = read_table(spark, given, "survey_responses")
    names = ["Rent per month?" if c == "rent_text" else c for c in survey.columns]
    survey.toDF(*names).write.parquet(str(tmp_path / "survey_responses.parquet"))
    os.symlink(os.path.join(given, "answer_corrections.parquet"), tmp_path / "answer_corrections.parquet")
    for job in (jobs.survey_clean, jobs.clean_rent_amount, jobs.apply_answer_corrections, jobs.rent_by_cohort,
                jobs.rent_burden_by_wave, jobs.rent_by_housing_type, jobs.survey_department_rent, jobs.rent_quantile_profile,
                jobs.survey_public_release, jobs.survey_daily_counts, jobs.survey_stream_clean):
        renamed, expected = job(spark, str(tmp_path)), job(spark, given)
        assert renamed.schema == expected.schema
        assert sorted(map(repr, renamed.collect())) == sorted(map(repr, expected.collect())), job.__name__


def test_fee_mixture_without_a_fee_in_bounds_has_no_fit(spark):
    from peerstats.plans.fees import fee_basis_by_university, fee_basis_mixture

    schema = "report_id long, university string, fees string"
    empty = spark.createDataFrame([], schema)
    assert fee_basis_mixture(empty).count() == fee_basis_by_university(empty).count() == 0
    row = fee_basis_mixture(spark.createDataFrame([(1, "A", "$90,000"), (2, "A", None)], schema)).collect()
    assert [(r["report_id"], r["basis"], r["p_year"], r["year_center"]) for r in row] == [(1, "out_of_range", None, None)]


def test_leading_bits_keep_the_order(spark):
    import numpy as np

    from peerstats.operators.quantiles import leading_bits

    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(size=3000) * 10.0 ** rng.integers(-300, 300, 3000), [0.0, -0.0, 1e300, float("inf"), float("-inf")]])
    values = np.sort(np.concatenate([values, np.nextafter(values, 1), np.linspace(1, 1 + 1e-12, 500)]))
    rows = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, v double")
    cut = np.array([r["p"] for r in rows.select("i", leading_bits(F.col("v")).alias("p")).orderBy("i").collect()])
    assert (cut[1:] >= cut[:-1]).all()
    assert len(np.unique(cut[(values >= 1) & (values < 1 + 1e-12)])) == 1


def test_survey_profile_reads_only_the_rent_answer(spark, data_root):
    from peerstats import jobs

    plan = jobs.rent_quantile_profile(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "survey_responses" in line and "ReadSchema" in line]
    assert schemas and all(s.startswith("struct<response_id:bigint,started_at:timestamp,rent_text:string>") for s in schemas)


def test_grouped_quantiles_match_numpy_with_a_hot_group(spark):
    import numpy as np

    from peerstats.operators.quantiles import grouped_quantiles

    rng = np.random.default_rng(1)
    groups = {"hot": rng.normal(size=5000), "small": np.array([3.0, 1.0]), None: rng.integers(0, 4, 101).astype(float)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("empty", None), ("hot", None)]
    probs = [0.0, 0.1, 0.5, 0.77, 1.0]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: r["q"] for r in grouped_quantiles(df, "g", "v", probs, "q").collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert np.allclose(got[g], np.quantile(values, probs))


def test_raw_export_with_another_schema_fails(spark, tmp_path):
    spark.range(3).withColumnRenamed("id", "report_id").write.parquet(str(tmp_path / "stipend_reports.parquet"))
    try:
        read_table(spark, str(tmp_path), "stipend_reports")
    except ValueError as error:
        assert "university" in str(error)
    else:
        raise AssertionError("an export without the declared columns was read")


def test_quoted_empty_text_reads_as_missing(spark, tmp_path):
    (tmp_path / "fees.csv").write_text('School,location,semester_fee,waiver\nAlder,"",1,""\n')
    assert csv_io.read_peer_fees_csv(spark, str(tmp_path / "fees.csv")).first()["waiver"] is None


def test_version_history_shuffles_once(spark, data_root):
    from peerstats import jobs

    plan = jobs.report_versions(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_state_summary_of_made_up_universities(spark):
    from peerstats.plans.stipends import lw_ratio_by_state

    clean = spark.createDataFrame(
        [("Alder University (AU)", 1.0), (" alder university", 2.0), ("Birch", 0.5), ("Twice", 0.7), (None, 0.9), ("No Place", 0.8)],
        "university string, lw_ratio double",
    )
    listed = [("Alder University", "Town, AA"), ("BIRCH", "City, BB"), ("Twice", "X, CC"), ("twice ", "Y, DD"), ("No Place", None)]
    got = lw_ratio_by_state(clean, spark.createDataFrame(listed, "institution string, location string")).collect()
    rows = {r["state"]: (r["n_universities"], r["n_reports"], r["avg_lw_ratio"], r["median_lw_ratio"]) for r in got}
    assert rows.pop(None) == (1, 3, (0.7 + 0.9 + 0.8) / 3, 0.8)
    assert rows == {"AA": (1, 2, 1.5, 1.5), "BB": (1, 1, 0.5, 0.5)}


def test_computed_benchmark_sets_focal_rows_beside_the_peers(spark):
    from peerstats.plans.stipends import computed_living_wage_benchmark

    peers = spark.createDataFrame([("A", 1.0, 2), ("B", 2.0, 3), ("C", 3.0, 4)], "university string, avg_lw_ratio double, n long")
    focal = spark.createDataFrame([("Town, AA", 2.1), ("City, BB", None)], "location string, lw_ratio double")
    rows = computed_living_wage_benchmark(peers, focal, "F").orderBy("university", "location").collect()
    assert [(r["university"], r["location"], r["band"], r["is_focal"]) for r in rows] == [
        ("A", None, 1, False), ("B", None, 2, False), ("C", None, 4, False), ("F", "City, BB", None, True), ("F", "Town, AA", 3, True),
    ]
    assert {(r["q25"], r["q50"], r["q75"]) for r in rows} == {(1.5, 2.0, 2.5)}
