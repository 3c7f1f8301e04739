"""Expected pay and comparison schools, on small made-up rows and the tables."""

import os

import numpy as np
from pyspark.sql import functions as F

from peerstats import jobs
from peerstats.plans import comparisons, offers

REPORT = "report_id long, university string, department string, overall_pay double, academic_year string, program_year string"


def made_up_reports(spark, change=lambda i, pay: pay):
    """Pay that depends on university and year, one report in ten typed 100 times too high (made up for the test)."""
    rows = []
    for i in range(600):
        pay = 20_000.0 * (1 + i % 4 / 4) * (1 + i % 3 / 10) * (100 if i % 10 == 7 else 1)
        rows.append((i, f"School {i % 4}" if i % 50 else None, "Biology", None if i % 41 == 5 else change(i, pay), f"{2018 + i % 3}-{2019 + i % 3}", "1st"))
    return offers.offer_traits(spark.createDataFrame(rows, REPORT)).withColumn("fold", (F.col("report_id") % offers.FOLDS).cast("int"))


def estimates(reports, folder):
    model = offers.fit_pay_model(reports, str(folder))
    rows = offers.estimated_pay(reports, model, F.col("fold")).collect()
    return {r["report_id"]: r["expected_pay"] for r in rows}, model


def test_pay_is_expected_from_other_folds_alone(spark, tmp_path):
    before, _ = estimates(made_up_reports(spark), tmp_path / "a")
    after, _ = estimates(made_up_reports(spark, lambda i, pay: pay * 3 if i % 5 == 2 else pay), tmp_path / "b")
    assert len(before) == 600 and None not in before.values()
    assert all(before[i] == after[i] for i in before if i % 5 == 2)
    assert any(before[i] != after[i] for i in before if i % 5 != 2)


def test_new_offers_are_estimated_by_the_kept_model(spark, tmp_path):
    estimates(made_up_reports(spark), tmp_path / "kept")
    rows = [(1, "School 0", "Biology", None, "2018-2019", "1st"), (2, "School 3", "Biology", None, "2018-2019", None), (3, "Unheard of", None, None, None, None)]
    asked = offers.offer_traits(spark.createDataFrame(rows, REPORT))
    model = offers.pay_model(spark, str(tmp_path / "kept"))
    low, high, unknown = [r["expected_pay"] for r in offers.estimated_pay(asked, model).orderBy("report_id").collect()]
    assert abs(low / 20_000 - 1) < 0.15 and abs(high / 35_000 - 1) < 0.15 and low < unknown < high


def test_no_pay_to_learn_from(spark, tmp_path):
    for reports in (made_up_reports(spark).filter("report_id < 0"), made_up_reports(spark, lambda i, pay: None).limit(3)):
        found, _ = estimates(reports, tmp_path / str(len(os.listdir(tmp_path))))
        assert set(found.values()) <= {None}


def test_expected_pay_beats_the_median_of_all(spark, data_root):
    rows = jobs.expected_stipend(spark, os.path.join(data_root, "sf0.1")).toPandas()
    assert rows["report_id"].is_unique and rows["expected_pay"].notna().all()
    known = rows.dropna(subset=["overall_pay"])
    plain = known["fold"].map({f: known.loc[known["fold"] != f, "overall_pay"].median() for f in range(5)})
    error, plain_error = [(x - known["overall_pay"]).abs().median() for x in (known["expected_pay"], plain)]
    assert len(known) >= 3000 and error <= 0.95 * plain_error


def test_nearest_places_with_ties_and_few_rows():
    places = np.array([[0.0, 0], [1, 0], [0, 1], [1 + 1e-11, 0], [5, 5]])
    found, far = comparisons.nearest_places(places, 2)
    assert found.tolist() == [[1, 2], [3, 0], [0, 1], [1, 0], [1, 2]] and far[1].tolist() == [places[3, 0] - 1, 1]
    assert comparisons.nearest_places(places[:1], 10)[0].shape == (1, 0)
    assert comparisons.nearest_places(places[:3], 10)[0].shape == (3, 2)
