"""Self-reported stipends: current reports, the cleaned 12-month table and its summaries.

The export carries every report once per snapshot; later snapshots may edit
a report.  Analyses start from the current reports (the latest version of
each report), keep rows that state a 12-month pay and a usable living-wage
ratio inside fixed outlier bounds, parse pay, map departments to subjects
and drop duplicate rows.  Summaries then group by university, subject, year
or program year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerstats.functions.amounts import pay_amount, ratio_value
from peerstats.functions.categories import DEPARTMENT_RULES, add_subject_column
from peerstats.functions.text import trim_white_space
from peerstats.operators.quantiles import all_quantiles, count_quantiles, counted, value_ranks
from peerstats.operators.stats import (
    PROFILE_PROBS,
    QUARTILE_PROBS,
    approx_quantiles,
    exact_mean,
    exact_quantiles,
    quantile_profile,
    quartile_band,
    quartile_columns,
    with_scalars,
)
from peerstats.operators.versions import latest_versions

# Exclusive bounds on the living-wage ratio that remove the clear outliers.
LW_RATIO_LOW = 0.57
LW_RATIO_HIGH = 1.58
# The focal institution as spelled in stipend reports, and its own ratio
# (head-count-weighted 12-month PhD stipend over the local living wage).
FOCAL_UNIVERSITY = "University of Brennick Vale (UBV)"
FOCAL_LW_RATIO = 0.986

CLEAN_COLUMNS = (
    "university",
    "department",
    "overall_pay",
    "lw_ratio",
    "academic_year",
    "program_year",
    "department_clean",
)


def current_reports(reports: DataFrame) -> DataFrame:
    """One row per report_id: its version from the latest export snapshot."""
    return latest_versions(reports, "report_id", "exported_at")


def text_present(col: str) -> F.Column:
    """Neither null nor exactly the sentinel ``n/a``."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit("n/a"))


def ratio_in_bounds(ratio: F.Column, low: float = LW_RATIO_LOW, high: float = LW_RATIO_HIGH) -> F.Column:
    return (ratio > F.lit(low)) & (ratio < F.lit(high))


def clean_reports(current: DataFrame, low: float = LW_RATIO_LOW, high: float = LW_RATIO_HIGH) -> DataFrame:
    """Reports that state a 12-month pay and a ratio strictly inside ``(low, high)``, pay and ratio parsed.

    A pay that can't be parsed keeps its row, as null.
    """
    return current.filter(text_present("gross_pay_12m") & text_present("lw_ratio")).select(
        "report_id",
        "university",
        "department",
        pay_amount(F.col("overall_pay")).alias("overall_pay"),
        ratio_value(F.col("lw_ratio")).alias("lw_ratio"),
        "academic_year",
        "program_year",
    ).filter(ratio_in_bounds(F.col("lw_ratio"), low, high))


def stipends_clean(current: DataFrame, low: float = LW_RATIO_LOW, high: float = LW_RATIO_HIGH) -> DataFrame:
    """The cleaned table of 12-month stipends.

    These are ``clean_reports`` without their ids and without duplicates.  The
    subject is derived after deduplication: it is a function of the department
    alone, so this gives the same rows while canonicalising fewer of them.
    """
    kept = clean_reports(current, low, high).drop("report_id")
    return add_subject_column(kept.distinct(), "department", "department_clean", DEPARTMENT_RULES).select(
        *CLEAN_COLUMNS
    )


def first_failures(reports: DataFrame, *keep: str) -> DataFrame:
    """Each report with the first check of the cleaned table that it fails, null if it passes all."""
    raw = F.col("lw_ratio")
    ratio = ratio_value(raw)
    reason = (
        F.when(~text_present("gross_pay_12m"), F.lit("no_12m_pay"))
        .when(~text_present("lw_ratio"), F.lit("no_lw_ratio"))
        .when(ratio.isNull(), F.lit("lw_ratio_unparseable"))
        .when(~ratio_in_bounds(ratio), F.lit("lw_ratio_out_of_range"))
    )
    return reports.select("report_id", *keep, reason.alias("reason"), raw.alias("lw_ratio"))


def stipend_rejects(current: DataFrame) -> DataFrame:
    """Current reports the cleaned table leaves out, with the first check each fails."""
    return first_failures(current).filter(F.col("reason").isNotNull())


def lw_ratio_profile(clean: DataFrame) -> DataFrame:
    """Twenty-point type-7 profile of the cleaned ratios (the check behind the bounds)."""
    return quantile_profile(clean, "lw_ratio", PROFILE_PROBS)


def lw_ratio_profile_approx(clean: DataFrame) -> DataFrame:
    """Twenty-point profile from a bounded sketch; rank error at most 0.01% of n."""
    return quantile_profile(clean, "lw_ratio", PROFILE_PROBS, approximate=True)


def living_wage_by_university(clean: DataFrame, focal: str = FOCAL_UNIVERSITY) -> DataFrame:
    """Mean ratio and report count per university with n > 1, focal and null excluded.

    The exclusions are on the grouping key, so Catalyst applies them before
    the aggregation.  Means are exact (decimal sums), so equal means compare
    equal against the peer quartiles.
    """
    return (
        clean.groupBy("university")
        .agg(exact_mean("lw_ratio").alias("avg_lw_ratio"), F.count(F.lit(1)).cast("long").alias("n"))
        .filter((F.col("n") > 1) & (F.col("university") != F.lit(focal)))
    )


def living_wage_benchmark(
    peers: DataFrame, focal: str = FOCAL_UNIVERSITY, focal_value: float = FOCAL_LW_RATIO
) -> DataFrame:
    """Peers' mean ratios, their quartiles (focal excluded) and each row's band, plus the focal row."""
    stats = peers.agg(exact_quantiles("avg_lw_ratio", QUARTILE_PROBS).alias("q")).select(
        *[c.alias(n) for n, c in quartile_columns(F.col("q")).items()]
    )
    focal_row = peers.sparkSession.range(1).select(
        F.lit(focal).alias("university"),
        F.lit(float(focal_value)).alias("avg_lw_ratio"),
        F.lit(None).cast("long").alias("n"),
        F.lit(True).alias("is_focal"),
    )
    rows = peers.select("university", "avg_lw_ratio", "n", F.lit(False).alias("is_focal")).unionByName(focal_row)
    out = with_scalars(rows, stats, ["q25", "q50", "q75"])
    return out.withColumn(
        "band", quartile_band(F.col("avg_lw_ratio"), F.col("q25"), F.col("q50"), F.col("q75"))
    )


def computed_living_wage_benchmark(peers: DataFrame, focal: DataFrame, name: str = FOCAL_UNIVERSITY) -> DataFrame:
    """The benchmark with the focal institution's ratios taken from ``focal`` (``location``, ``lw_ratio``).

    Every focal row is set beside the peers; the quartiles are the peers' alone.
    """
    stats = peers.agg(exact_quantiles("avg_lw_ratio", QUARTILE_PROBS).alias("q")).select(
        *[c.alias(n) for n, c in quartile_columns(F.col("q")).items()]
    )
    rows = peers.select(
        "university", F.lit(None).cast("string").alias("location"), "avg_lw_ratio", "n", F.lit(False).alias("is_focal")
    ).unionByName(
        focal.select(
            F.lit(name).alias("university"),
            "location",
            F.col("lw_ratio").alias("avg_lw_ratio"),
            F.lit(None).cast("long").alias("n"),
            F.lit(True).alias("is_focal"),
        )
    )
    out = with_scalars(rows, stats, ["q25", "q50", "q75"])
    return out.withColumn("band", quartile_band(F.col("avg_lw_ratio"), F.col("q25"), F.col("q50"), F.col("q75")))


def plain_name(name: F.Column) -> F.Column:
    """An institution's name without case, outer white space and a trailing ``(...)``."""
    return F.regexp_replace(trim_white_space(F.lower(name)), r"(?s)\s*\([^()]*\)$", "")


def with_location(reports: DataFrame, universities: DataFrame) -> DataFrame:
    """``reports`` with the ``location`` of their university, its name as ``key`` and ``n_listed``.

    Names are compared without case, outer white space and a trailing ``(...)``.
    Where a university fits no listed institution, or several, all but the key are null.
    """
    listed = (
        universities.groupBy(plain_name(F.col("institution")).alias("key"))
        .agg(F.count(F.lit(1)).alias("n_listed"), F.min("location").alias("location"))
        .filter(F.col("n_listed") == 1)
    )
    return reports.withColumn("key", plain_name(F.col("university"))).join(listed, "key", "left")


def state_of(location: F.Column) -> F.Column:
    """The text after a location's last comma, or null."""
    return F.when(F.instr(location, ",") > 0, trim_white_space(F.substring_index(location, ",", -1)))


def lw_ratio_by_state(clean: DataFrame, universities: DataFrame) -> DataFrame:
    """Cleaned ratios per state, the state taken from the institution's listed location.

    Reports of a university that isn't listed once, and of one without a state in its
    location, form the group of the null state.
    """
    joined = with_location(clean, universities).withColumn("state", state_of(F.col("location")))
    return joined.groupBy("state").agg(
        F.count_distinct(F.when(F.col("n_listed") == 1, F.col("key"))).cast("long").alias("n_universities"),
        F.count(F.lit(1)).cast("long").alias("n_reports"),
        F.avg("lw_ratio").alias("avg_lw_ratio"),
        F.median("lw_ratio").alias("median_lw_ratio"),
    )


def department_lw_summary(clean: DataFrame) -> DataFrame:
    """Ratio level and spread per subject (null subject is a group)."""
    return clean.groupBy("department_clean").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("lw_ratio").alias("avg_lw_ratio"),
        exact_quantiles("lw_ratio", QUARTILE_PROBS).alias("q"),
    ).select(
        "department_clean",
        "n",
        "avg_lw_ratio",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("median_lw_ratio"),
        F.col("q")[2].alias("q75"),
    )


def department_benchmark(clean: DataFrame) -> DataFrame:
    """Within each subject, each university's mean ratio against that subject's quartiles."""
    groups = (
        clean.filter(F.col("university").isNotNull())
        .groupBy("department_clean", "university")
        .agg(exact_mean("lw_ratio").alias("avg_lw_ratio"), F.count(F.lit(1)).cast("long").alias("n"))
        .filter(F.col("n") > 1)
    )
    q = exact_quantiles("avg_lw_ratio", QUARTILE_PROBS).over(Window.partitionBy("department_clean"))
    return groups.withColumn("q", q).select(
        "department_clean",
        "university",
        "avg_lw_ratio",
        "n",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
        quartile_band(F.col("avg_lw_ratio"), F.col("q")[0], F.col("q")[1], F.col("q")[2]).alias("band"),
    )


def university_pay_summary(clean: DataFrame) -> DataFrame:
    """Per university: rows, median pay, and median, least and greatest ratio."""
    return (
        counted(clean, "university", "overall_pay", "lw_ratio")
        .groupBy("university")
        .agg(
            F.sum("n").alias("n"),
            count_quantiles("overall_pay", [0.5])[0].alias("median_pay"),
            count_quantiles("lw_ratio", [0.5])[0].alias("median_lw_ratio"),
            F.min("lw_ratio").alias("min_lw_ratio"),
            F.max("lw_ratio").alias("max_lw_ratio"),
        )
    )


def lw_ratio_by(clean: DataFrame, key: str) -> DataFrame:
    """Ratio count, mean and exact median per value of ``key`` (null is a group)."""
    return clean.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("lw_ratio").alias("avg_lw_ratio"),
        F.median("lw_ratio").alias("median_lw_ratio"),
    )


def university_lw_quartiles_approx(clean: DataFrame) -> DataFrame:
    """Sketch-based ratio quartiles for every university, however large the group."""
    return clean.groupBy("university").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        approx_quantiles("lw_ratio", QUARTILE_PROBS).alias("q"),
    ).select("university", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def university_count_approx(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated numbers of distinct university and department spellings (HyperLogLog++)."""
    return reports.agg(
        F.approx_count_distinct("university", rsd).cast("double").alias("n_universities"),
        F.approx_count_distinct("department", rsd).cast("double").alias("n_departments"),
    )


def trim_lw_ratio_by_quantile(current: DataFrame, p_lo: float = 0.05, p_hi: float = 0.95) -> DataFrame:
    """Current 12-month reports with a ratio strictly between its p_lo and p_hi quantiles."""
    ratios = current.filter(text_present("gross_pay_12m")).select(
        "report_id", ratio_value(F.col("lw_ratio")).alias("lw_ratio")
    ).filter(F.col("lw_ratio").isNotNull())
    bounds = all_quantiles(ratios, "lw_ratio", (p_lo, p_hi)).select(F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"))
    return with_scalars(ratios, bounds, ["lo", "hi"]).filter(
        (F.col("lw_ratio") > F.col("lo")) & (F.col("lw_ratio") < F.col("hi"))
    )


def lw_ratio_by_university_year(clean: DataFrame) -> DataFrame:
    """Ratio count, exact mean and median per (university, academic year); null keys are groups."""
    return clean.groupBy("university", "academic_year").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        exact_mean("lw_ratio").alias("avg_lw_ratio"),
        F.median("lw_ratio").alias("median_lw_ratio"),
    )


def focal_lw_percentile(
    peers: DataFrame, focal: str = FOCAL_UNIVERSITY, focal_value: float = FOCAL_LW_RATIO
) -> DataFrame:
    """The focal ratio's mid-rank percentile among the peers' mean ratios (one row).

    ``percentile`` is (peers below + half the peers equal) / peers, null with
    no peers.  One global aggregate over the per-university table.
    """
    value = F.lit(float(focal_value))
    stats = peers.agg(
        F.count(F.lit(1)).cast("long").alias("n_peers"),
        F.count(F.when(F.col("avg_lw_ratio") < value, F.lit(1))).cast("long").alias("n_below"),
        F.count(F.when(F.col("avg_lw_ratio") == value, F.lit(1))).cast("long").alias("n_equal"),
    )
    return stats.select(
        F.lit(focal).alias("university"),
        value.alias("lw_ratio"),
        "n_peers",
        "n_below",
        "n_equal",
        F.try_divide(F.col("n_below") + F.col("n_equal") * F.lit(0.5), F.col("n_peers")).alias("percentile"),
    )


def department_lw_gap(clean: DataFrame) -> DataFrame:
    """Each subject's median ratio beside the median of all cleaned reports, and the gap."""
    counts = counted(clean, "department_clean", "lw_ratio")
    median = count_quantiles("lw_ratio", [0.5])[0]
    overall = counts.agg(median.alias("overall_median"))
    by_subject = counts.groupBy("department_clean").agg(F.sum("n").alias("n"), median.alias("median_lw_ratio"))
    return with_scalars(by_subject, overall, ["overall_median"]).withColumn(
        "gap", F.col("median_lw_ratio") - F.col("overall_median")
    )


def academic_start_year(year_text: F.Column) -> F.Column:
    """The first four-digit year in an academic-year answer (``2018 - 2019``, ``2018-19``), or null."""
    return F.regexp_extract(year_text, r"([0-9]{4})", 1).try_cast("int")


def university_lw_trend(clean: DataFrame, min_reports: int = 2) -> DataFrame:
    """Per university: mean ratio in its first and latest start year with ``min_reports`` reports, and the change.

    Years are academic start years; universities with fewer than two such
    years are left out.  Both aggregations combine on the map side, so a
    university holding most reports costs no more than its distinct years.
    """
    yearly = (
        clean.select("university", academic_start_year(F.col("academic_year")).alias("start_year"), "lw_ratio")
        .filter(F.col("university").isNotNull() & F.col("start_year").isNotNull())
        .groupBy("university", "start_year")
        .agg(exact_mean("lw_ratio").alias("avg_lw_ratio"), F.count(F.lit(1)).cast("long").alias("n"))
        .filter(F.col("n") >= F.lit(min_reports))
    )
    return (
        yearly.groupBy("university")
        .agg(
            F.min("start_year").alias("first_year"),
            F.max("start_year").alias("last_year"),
            F.count(F.lit(1)).cast("long").alias("n_years"),
            F.min_by("avg_lw_ratio", "start_year").alias("first_avg_lw_ratio"),
            F.max_by("avg_lw_ratio", "start_year").alias("last_avg_lw_ratio"),
        )
        .filter(F.col("n_years") >= 2)
        .withColumn("change", F.col("last_avg_lw_ratio") - F.col("first_avg_lw_ratio"))
    )


def year_text(academic_year: F.Column) -> F.Column:
    """An academic year's text up to its first ``-``, trimmed."""
    return trim_white_space(F.substring_index(academic_year, "-", 1))


def subject_adjusted_ratios(clean: DataFrame) -> DataFrame:
    """Each university's mean ratio against what its subjects and start years earn over all universities.

    ``expected_lw_ratio`` is the mean, over the university's reports, of the mean
    ratio of all reports with the same subject and start year; ``adjusted_ratio``
    is above 1 where the university pays more than that.  Universities with one
    report, and reports without a university, have no row of their own.
    The reports are summed per university, subject and year first, so the join
    and the later sums only see these groups.
    """
    cells = clean.groupBy("university", "department_clean", year_text(F.col("academic_year")).alias("start_year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("lw_ratio").alias("total")
    )
    overall = cells.groupBy(F.col("department_clean").alias("__subject"), F.col("start_year").alias("__year")).agg(
        (F.sum("total") / F.sum("n")).alias("expected")
    )
    same = F.col("department_clean").eqNullSafe(F.col("__subject")) & F.col("start_year").eqNullSafe(F.col("__year"))
    n = F.sum("n")
    return (
        cells.filter(F.col("university").isNotNull())
        .join(overall, same)
        .groupBy("university")
        .agg(
            n.cast("long").alias("n"),
            (F.sum("total") / n).alias("avg_lw_ratio"),
            (F.sum(F.col("expected") * F.col("n")) / n).alias("expected_lw_ratio"),
        )
        .filter(F.col("n") > 1)
        .withColumn("adjusted_ratio", F.col("avg_lw_ratio") / F.col("expected_lw_ratio"))
    )


def _with_percentile(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``df`` with the mid-rank percentile of ``value`` among the rows of the same non-null ``group``."""
    ranks = value_ranks(df.filter(F.col(group).isNotNull()), group, value).select(
        F.col("g").alias("__g"),
        F.col("v").alias("__v"),
        (F.lit(100.0) * (F.col("below") + F.col("n") / 2) / F.col("total")).alias(name),
    )
    return df.join(ranks, (F.col(group) == F.col("__g")) & (F.col(value) == F.col("__v")), "left").drop("__g", "__v")


def offer_standing(current: DataFrame) -> DataFrame:
    """Where each 12-month stipend stands: its pay within the university, its ratio within the subject.

    A percentile is the share of smaller values plus half that of equal ones, the
    report's own included, so a lone value has 50.  It is null without a group
    or a value.
    """
    rows = add_subject_column(clean_reports(current), "department", "department_clean", DEPARTMENT_RULES).select(
        "report_id", "university", "department_clean", "overall_pay", "lw_ratio"
    )
    placed = _with_percentile(rows, "university", "overall_pay", "pay_percentile")
    return _with_percentile(placed, "department_clean", "lw_ratio", "ratio_percentile")
