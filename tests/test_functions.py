"""Literal cases for the amount parsers, department rules and cohort labels."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peerstats.functions.amounts import fee_amount, pay_amount, rent_amount
from peerstats.functions.categories import (
    DEPARTMENT_RULES,
    DEPARTMENT_RULES_BROAD,
    add_subject_column,
    add_subject_column_sequential,
    apply_rules_to_text,
)
from peerstats.functions.labels import degree_label, term_label


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


RENT_CASES = [
    ("$850", 850.0),
    ("850/month", 850.0),
    ("about $ 900", 900.0),
    ("725.50", 725.5),
    ("800 or 900", 800900.0),
    ("1.2k", 1.2),
    ("$850.00", 850.0),
    ("850 USD", 850.0),
    ("$ 850", 850.0),
    ("850\t", 850.0),
    ("1,200", None),
    ("0", None),
    ("n/a", None),
    ("N.A", None),
    ("800-900", None),
    ("700/mo/person", None),
    ("~850", None),
    ("８５０", None),
    ("words only", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", RENT_CASES)
def test_rent_amount(spark, text, expected):
    assert _apply(spark, rent_amount, [text]) == [expected]


PAY_CASES = [
    ("$25,000", 25000.0),
    ("$25,000.50", 2500050.0),
    ("-$1,200", 1200.0),
    ("$ 28,500", 28500.0),
    ("28500", 28500.0),
    ("28.5k", None),
    ("$2,375/month", None),
    ("n/a", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", PAY_CASES)
def test_pay_amount(spark, text, expected):
    assert _apply(spark, pay_amount, [text]) == [expected]


FEE_CASES = [
    ("$1,173", 1173.0),
    ("$707.29", 707.29),
    ("-$50", -50.0),
    ("$ 900", 900.0),
    ("0", 0.0),
    ("$1234", 1234.0),
    ("$1,000,000", None),
    ("waived", None),
    ("NaN", None),
    ("1,050 per semester", None),
    ("n/a", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", FEE_CASES)
def test_fee_amount(spark, text, expected):
    assert _apply(spark, fee_amount, [text]) == [expected]


SUBJECT_CASES = [
    ("Molecular Biology", "biology", "biology"),
    ("Neurobiology", "biology", "biology"),
    ("Miscellaneous", "biology", "biology"),
    ("Biological Sciences", "biological sciences", "biology"),
    ("Agricultural and Biological Engineering", "agriculture", "biology"),
    ("Neuroscience", "neuro", "neuro"),
    ("Pharmacology", "pharmacycology", "pharmacycology"),
    ("Pharmacy", "pharmacycy", "pharmacycy"),
    ("Pharmaceutical Chemistry", "chemistry", "chemistry"),
    ("Biochemistry", "chemistry", "chemistry"),
    ("Geophysics", "physics", "physics"),
    ("Earth and Space Sciences", "aerospace", "aerospace"),
    ("Geography", "geoscience", "geoscience"),
    ("Health Communication", "health", "health"),
    ("Plant Pathology", "agriculture", "agriculture"),
    ("Electrical and Computer Engineering", "computer science", "computer science"),
    ("History", "history", "history"),
    (None, None, None),
]


def test_subject_rules_literal_cases(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in SUBJECT_CASES], "department string")
    narrow = dict(add_subject_column(df, "department", "c", DEPARTMENT_RULES).select("department", "c").collect())
    broad = dict(add_subject_column(df, "department", "c", DEPARTMENT_RULES_BROAD).select("department", "c").collect())
    for dep, expect_narrow, expect_broad in SUBJECT_CASES:
        assert narrow[dep] == expect_narrow, dep
        assert broad[dep] == expect_broad, dep


_alphabet = st.sampled_from(
    ["bio", "logy", "l", "cell", "neuro", "aero", "space", "health", "pharm", "a", "chemistry", "geo", "earth",
     "psych", "crop", " ", "x", "É", "\n", "english", "agri", "physics", "computer", "ph", "arm"]
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(_alphabet, max_size=6).map("".join), min_size=1, max_size=25))
def test_fast_rules_equal_sequential_fold(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "department string")
    for rules in (DEPARTMENT_RULES, DEPARTMENT_RULES_BROAD):
        fast = add_subject_column(df, "department", "c", rules).select("department", "c").collect()
        slow = add_subject_column_sequential(df, "department", "c", rules).select("department", "c").collect()
        assert sorted(fast, key=str) == sorted(slow, key=str)
        for dep, c in fast:
            assert apply_rules_to_text(dep.lower(), rules) == c


LABEL_CASES = [
    ("12 month stipend.", "12 month"),
    ("9 month stipend.", "9 month"),
    ("12 month stipend", "12 month stipend"),
    ("I do not receive a stipend", "I do not receive a stipend"),
    ("Other", "Other"),
    (None, None),
]


@pytest.mark.parametrize("text,expected", LABEL_CASES)
def test_term_label(spark, text, expected):
    assert _apply(spark, term_label, [text]) == [expected]


@pytest.mark.parametrize(
    "text,expected",
    [("Doctoral student", "Doctoral"), ("Masters student", "Masters"), ("Other", "Other"), ("student  ", " "), (None, None)],
)
def test_degree_label(spark, text, expected):
    assert _apply(spark, degree_label, [text]) == [expected]


@pytest.mark.parametrize(
    "text,expected",
    [("2018-2019", 2018), ("2018 - 2019", 2018), ("2016-17", 2016), (" 2020-21 ", 2020), ("n/a", None), ("", None), (None, None)],
)
def test_academic_start_year(spark, text, expected):
    from peerstats.plans.stipends import academic_start_year

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(academic_start_year(F.col("t"))).first()[0] == expected
