"""Plan shape: work stays in the JVM and no window pulls raw rows into one task."""

import os

import pytest

from peerstats import jobs
from peerstats.plans import fees, stipends, survey
from peerstats.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Jobs that write their table return a read of it; their plans are checked before the write below.
PLANNED_JOBS = [
    "report_versions",
    "snapshot_changes",
    "stipend_duplicate_audit",
    "university_count_approx",
    "clean_pay_amount",
    "canonicalize_departments",
    "stipend_rejects",
    "lw_ratio_profile",
    "lw_ratio_profile_approx",
    "living_wage_benchmark",
    "department_lw_summary",
    "department_benchmark",
    "university_pay_summary",
    "lw_ratio_by_academic_year",
    "university_lw_quartiles_approx",
    "trim_lw_ratio_by_quantile",
    "lw_ratio_by_university_year",
    "focal_lw_percentile",
    "department_lw_gap",
    "university_lw_trend",
    "clean_fee_amount",
    "fee_profile",
    "focal_fee_lookup",
    "fee_rejects",
    "fee_share_of_pay",
    "fee_vs_living_wage",
    "trim_fees_by_quantile",
    "peer_fee_benchmark",
    "peer_fee_by_state",
    "institution_living_wage_ratios",
    "focal_living_wage_ratio",
    "clean_rent_amount",
    "apply_answer_corrections",
    "rent_by_cohort",
    "rent_by_cohort_quartiles",
    "rent_median_by_cohort_approx",
    "tidy_cohort_labels",
    "rent_burden",
    "rent_burden_vs_threshold",
    "first_four_cohorts",
    "rent_burden_by_wave",
    "cohort_rent_change",
    "peer_fee_waiver_summary",
    "rent_distribution",
    "rent_density_bandwidth",
    "rent_density_binned",
    "rent_quantile_profile",
    "rent_by_housing_type",
    "rent_by_wave",
    "survey_department_rent",
    "survey_daily_counts",
    "survey_row_ordinal",
]


def _seq(s):
    return [s.apply(i) for i in range(s.size())]


def _nodes(plan):
    """Every physical node, subquery plans included."""
    out, todo = [], [plan]
    while todo:
        node = todo.pop()
        out.append(node)
        todo.extend(_seq(node.children()))
        todo.extend(_seq(node.subqueries()))
    return out


def _bounded_below(node) -> bool:
    """True when the rows reaching ``node`` come from a grouped aggregate or a top-k."""
    while True:
        kids = _seq(node.children())
        if len(kids) != 1:
            return False
        node = kids[0]
        name = node.nodeName()
        if name.split(" ")[0] in ("Sort", "Exchange", "Project", "Filter", "WholeStageCodegen", "InputAdapter"):
            continue
        if name in ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit"):
            return True
        return name.endswith("HashAggregate") and node.groupingExpressions().size() > 0


def _physical(df):
    spark = df.sparkSession
    qe = df._jdf.queryExecution()
    return qe.executedPlan(), qe.executedPlan().toString()


@pytest.fixture(scope="module")
def no_aqe(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", before)


def _check(df):
    plan, text = _physical(df)
    for node_name in PYTHON_NODES:
        assert node_name not in text, text
    for node in _nodes(plan):
        if node.nodeName() == "Window" and node.partitionSpec().size() == 0:
            assert _bounded_below(node), text


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_job_plan_shape(no_aqe, data_root, name):
    _check(getattr(jobs, name)(no_aqe, os.path.join(data_root, "sf0.001")))


def test_written_tables_plan_shape(no_aqe, data_root):
    source = os.path.join(data_root, "sf0.001")
    current = stipends.current_reports(read_table(no_aqe, source, "stipend_reports"))
    _check(stipends.stipends_clean(current))
    _check(fees.fees_clean(current))
    responses = read_table(no_aqe, source, "survey_responses")
    corrections = read_table(no_aqe, source, "answer_corrections")
    _check(survey.survey_clean_table(survey.clean_survey(responses, corrections)))


def test_latest_versions_limited_before_shuffle(no_aqe, data_root):
    current = stipends.current_reports(read_table(no_aqe, os.path.join(data_root, "sf0.001"), "stipend_reports"))
    _, text = _physical(current)
    assert "WindowGroupLimit" in text and "Partial" in text, text


def test_fixed_bounds_pushed_to_scan(no_aqe, data_root):
    responses = read_table(no_aqe, os.path.join(data_root, "sf0.001"), "survey_responses")
    corrections = read_table(no_aqe, os.path.join(data_root, "sf0.001"), "answer_corrections")
    cohorts = survey.rent_by_cohort(survey.clean_survey(responses, corrections))
    _, text = _physical(cohorts)
    assert "PushedFilters" in text, text


@pytest.mark.parametrize(
    "name", ["survey_row_ordinal", "university_name_clusters", "fee_basis_mixture", "department_benchmark", "report_versions"]
)
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    from tests.compare import compare_rows, spark_rows

    source = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(spark_rows(getattr(jobs, name)(spark, source)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    problem = compare_rows(results[0], results[1])
    assert problem is None, problem
