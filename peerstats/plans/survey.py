"""Student survey: corrected answers, parsed rent, cohort rent summaries and burden.

The survey export holds one row per response (a re-export may repeat a row
verbatim).  Manual corrections override single answers; the latest
correction of an answer wins.  Rent is typed as free text and cleaned with
the report's own rule.  Cohorts are (stipend term, status) pairs; the
burden compares median rent with the monthly minimum stipend of each
funded cohort, gross and net of the annual fee.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerstats.functions.amounts import rent_amount
from peerstats.functions.categories import DEPARTMENT_RULES, add_subject_column
from peerstats.functions.labels import degree_label, term_label
from peerstats.functions.text import parse_decimal
from peerstats.operators.density import bandwidth_stats, binned_density, exact_density
from peerstats.operators.ordinal import row_ordinal
from peerstats.operators.stats import (
    PROFILE_PROBS,
    QUARTILE_PROBS,
    approx_quantiles,
    exact_quantiles,
    quantile_profile,
    with_scalars,
)

CORRECTABLE = ("rent_text", "stipend_term", "status", "department")

# Yearly minimum stipend per (term label, degree label), and the annual fee.
MIN_STIPENDS: tuple[tuple[str, str, float], ...] = (
    ("12 month", "Doctoral", 27377.0),
    ("12 month", "Masters", 22233.0),
    ("9 month", "Doctoral", 20525.0),
    ("9 month", "Masters", 16675.0),
)
ANNUAL_FEE = 2346.0
MONTHS_PER_YEAR = 12
RENT_SHARE_THRESHOLD = 0.35

SURVEY_CLEAN_COLUMNS = (
    "response_id",
    "started_at",
    "submitted_at",
    "department",
    "status",
    "stipend_term",
    "rent_text",
    "rent",
    "corrected",
)
# Answers that the typed survey table keeps.
CLEAN_ANSWERS = ("submitted_at", "department", "status", "stipend_term", "rent_text")


def utc_date(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id, rows without response_id or started_at rejected.

    Repeated rows of a response are identical, so a distinct over the
    columns in use keeps exactly one per response (a hash aggregate with
    map-side combining).
    """
    return responses.filter(F.col("response_id").isNotNull() & F.col("started_at").isNotNull()).distinct()


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Per (response_id, question): the applied value and the number of corrections.

    The latest ``corrected_at`` wins; ties go to the greatest value in
    code-point order, null below any text (struct ordering does both).
    """
    return corrections.groupBy("response_id", "question").agg(
        F.max(F.struct("corrected_at", "corrected_value")).alias("latest"),
        F.count(F.lit(1)).cast("long").alias("n_corrections"),
    ).select("response_id", "question", F.col("latest.corrected_value").alias("value_after"), "n_corrections")


def apply_answer_corrections(responses: DataFrame, corrections: DataFrame) -> DataFrame:
    """Applied corrections of existing responses, with the answer they replace."""
    answers = distinct_responses(responses.select("response_id", "started_at", *CORRECTABLE))
    long = answers.select(
        "response_id",
        F.explode(
            F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("value_before")) for q in CORRECTABLE])
        ).alias("a"),
    ).select("response_id", "a.question", "a.value_before")
    return latest_corrections(corrections).join(long, ["response_id", "question"], "inner").select(
        "response_id", "question", "value_before", "value_after", "n_corrections"
    )


def clean_survey(responses: DataFrame, corrections: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per response with corrections applied and rent parsed.

    Keeps ``response_id``, ``started_at`` and the named export columns, or all
    of them if none is named, and adds ``rent`` (if ``rent_text`` is kept) and
    ``corrected`` (whether any kept answer was).  Columns are chosen before
    repeated rows are removed, so the others are neither read nor shuffled.  A
    corrected rent is parsed from its corrected value with the strict number rule.
    """
    base = distinct_responses(responses.select("response_id", "started_at", *columns) if columns else responses)
    kept = [q for q in CORRECTABLE if q in base.columns]
    applied = latest_corrections(corrections).filter(F.col("question").isin(*kept))
    wide = applied.groupBy("response_id").agg(
        *[F.max(F.when(F.col("question") == q, F.lit(True))).alias(f"__has_{q}") for q in kept],
        *[F.max(F.when(F.col("question") == q, F.col("value_after"))).alias(f"__val_{q}") for q in kept],
    )
    fixed = {
        q: F.when(F.col(f"__has_{q}"), F.col(f"__val_{q}")).otherwise(F.col(q)) for q in kept if q != "rent_text"
    }
    if "rent_text" in kept:
        fixed["rent"] = F.when(F.col("__has_rent_text"), parse_decimal(F.col("__val_rent_text"))).otherwise(
            rent_amount(F.col("rent_text"))
        )
    fixed["corrected"] = F.coalesce(*[F.col(f"__has_{q}") for q in kept], F.lit(False))
    helpers = [f"__has_{q}" for q in kept] + [f"__val_{q}" for q in kept]
    return base.join(wide, "response_id", "left").withColumns(fixed).drop(*helpers)


def survey_clean_table(clean: DataFrame) -> DataFrame:
    """The typed survey table's columns."""
    return clean.select(*SURVEY_CLEAN_COLUMNS)


def clean_rent_amount(responses: DataFrame) -> DataFrame:
    """Raw rent text and its parsed value per response (no corrections)."""
    return distinct_responses(responses.select("response_id", "started_at", "rent_text")).select(
        "response_id", "rent_text", rent_amount(F.col("rent_text")).alias("rent")
    )


def rent_by_cohort(clean: DataFrame) -> DataFrame:
    """Median, count and sample sd of rent per (stipend_term, status)."""
    return clean.filter(F.col("stipend_term").isNotNull()).groupBy("stipend_term", "status").agg(
        F.median("rent").alias("median_rent"),
        F.count(F.lit(1)).cast("long").alias("n"),
        F.stddev_samp("rent").alias("sd_rent"),
    )


def rent_by_cohort_quartiles(clean: DataFrame) -> DataFrame:
    """Rent quartiles per cohort beside response and rent counts."""
    return clean.filter(F.col("stipend_term").isNotNull()).groupBy("stipend_term", "status").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count("rent").cast("long").alias("n_rent"),
        exact_quantiles("rent", QUARTILE_PROBS).alias("q"),
    ).select("stipend_term", "status", "n", "n_rent", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def rent_median_by_cohort_approx(clean: DataFrame) -> DataFrame:
    """Sketch-based median rent per cohort, with exact counts."""
    return clean.filter(F.col("stipend_term").isNotNull()).groupBy("stipend_term", "status").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        approx_quantiles("rent", (0.5,)).getItem(0).alias("approx_median_rent"),
    )


def tidy_cohort_labels(responses: DataFrame) -> DataFrame:
    """Distinct (stipend_term, status) pairs with their short cohort labels."""
    return responses.select("stipend_term", "status").distinct().select(
        "stipend_term",
        "status",
        term_label(F.col("stipend_term")).alias("term_label"),
        degree_label(F.col("status")).alias("degree_label"),
    )


def minimum_stipends(spark, table: Sequence[tuple[str, str, float]] = MIN_STIPENDS) -> DataFrame:
    """The fixed table of yearly minimum stipends per cohort label."""
    return spark.createDataFrame(list(table), "stipend_term string, degree string, min_stipend double")


def rent_burden(cohorts: DataFrame, minimums: DataFrame, annual_fee: float = ANNUAL_FEE) -> DataFrame:
    """Median rent over the monthly minimum stipend, gross and net of the fee, per funded cohort.

    The minimum table has a handful of rows, so it is broadcast.
    """
    labelled = cohorts.select(
        term_label(F.col("stipend_term")).alias("stipend_term"),
        degree_label(F.col("status")).alias("degree"),
        "median_rent",
        "n",
        "sd_rent",
    )
    month = F.lit(float(MONTHS_PER_YEAR))
    return labelled.join(F.broadcast(minimums), ["stipend_term", "degree"], "inner").select(
        "stipend_term",
        "degree",
        "median_rent",
        "n",
        "sd_rent",
        "min_stipend",
        F.try_divide(F.col("median_rent"), F.col("min_stipend") / month).alias("rent_ratio"),
        F.try_divide(F.col("median_rent"), (F.col("min_stipend") - F.lit(annual_fee)) / month).alias("rent_ratio_net"),
    )


def rent_burden_vs_threshold(burden: DataFrame, threshold: float = RENT_SHARE_THRESHOLD) -> DataFrame:
    """Each cohort's gross and net ratio against the recommended maximum share."""
    long = burden.unpivot(
        ["stipend_term", "degree"],
        [F.col("rent_ratio").alias("gross"), F.col("rent_ratio_net").alias("net")],
        "basis",
        "ratio",
    )
    return long.select(
        "stipend_term",
        "degree",
        "basis",
        "ratio",
        F.lit(float(threshold)).alias("threshold"),
        (F.col("ratio") > F.lit(float(threshold))).alias("exceeds"),
    )


def first_k_cohorts(cohorts: DataFrame, k: int = 4) -> DataFrame:
    """The first ``k`` cohorts ordered by term then status, nulls last, numbered from 1.

    Planned as a top-k (each partition keeps its first k), so the ordinal
    window only ever sees k rows.
    """
    from pyspark.sql import Window

    order = [F.asc_nulls_last("stipend_term"), F.asc_nulls_last("status")]
    top = cohorts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("ordinal"),
        "stipend_term",
        "status",
        "median_rent",
        "n",
        "sd_rent",
    )


def finite_rents(clean: DataFrame) -> DataFrame:
    return clean.select("response_id", "rent").filter(
        F.col("rent").isNotNull() & ~F.isnan("rent") & (F.abs(F.col("rent")) < F.lit(float("inf")))
    )


def rent_density_bandwidth(clean: DataFrame) -> DataFrame:
    """The default bandwidth of the rent density and the statistics it comes from."""
    return bandwidth_stats(finite_rents(clean), "rent", "response_id").select("n", "sd", "iqr", "bandwidth")


def rent_distribution(clean: DataFrame) -> DataFrame:
    """Exact kernel density of all cleaned rents on 512 points, with the overall median."""
    values = finite_rents(clean)
    stats = bandwidth_stats(values, "rent", "response_id")
    curve = exact_density(values, "rent", stats)
    return with_scalars(curve, stats.select(F.col("median").alias("median_rent")), ["median_rent"]).select(
        "grid_index", F.col("grid_value").alias("rent"), "density", "median_rent"
    )


def rent_density_binned(clean: DataFrame) -> DataFrame:
    """The same grid from linearly binned rents (error far below 0.1% of the peak)."""
    values = finite_rents(clean)
    stats = bandwidth_stats(values, "rent", "response_id")
    return binned_density(values, "rent", stats).select(
        "grid_index", F.col("grid_value").alias("rent"), "density"
    )


def rent_quantile_profile(clean: DataFrame) -> DataFrame:
    """Twenty-point type-7 profile of all non-null rents."""
    return quantile_profile(clean, "rent", PROFILE_PROBS)


def rent_by_housing_type(clean: DataFrame) -> DataFrame:
    return clean.groupBy("housing_type").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count("rent").cast("long").alias("n_rent"),
        F.median("rent").alias("median_rent"),
        F.avg("rent").alias("mean_rent"),
    )


def rent_by_wave(clean: DataFrame) -> DataFrame:
    """Rent level and spread per yearly wave (UTC year of the start)."""
    return clean.groupBy(F.year(utc_date(F.col("started_at"))).cast("int").alias("wave")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count("rent").cast("long").alias("n_rent"),
        exact_quantiles("rent", QUARTILE_PROBS).alias("q"),
    ).select("wave", "n", "n_rent", F.col("q")[1].alias("median_rent"), F.col("q")[0].alias("q25"), F.col("q")[2].alias("q75"))


def survey_department_rent(clean: DataFrame) -> DataFrame:
    """Median rent per subject, survey departments mapped by the stipend rules."""
    mapped = add_subject_column(clean.select("department", "rent"), "department", "department_clean", DEPARTMENT_RULES)
    return mapped.groupBy("department_clean").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count("rent").cast("long").alias("n_rent"),
        F.median("rent").alias("median_rent"),
    )


def survey_daily_counts(responses: DataFrame) -> DataFrame:
    """Responses started, finished and consented per UTC start day."""
    one = distinct_responses(responses.select("response_id", "started_at", "submitted_at", "consent"))
    return one.groupBy(utc_date(F.col("started_at")).alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("started"),
        F.count("submitted_at").cast("long").alias("finished"),
        F.count(F.when(F.col("consent") == F.lit("Yes"), F.lit(1))).cast("long").alias("consented"),
    )


def survey_row_ordinal(responses: DataFrame) -> DataFrame:
    """A gap-free 1-based number per response in (started_at, response_id) order."""
    one = distinct_responses(responses.select("response_id", "started_at"))
    return row_ordinal(one, ["started_at", "response_id"]).select("response_id", "started_at", "ordinal")


def rent_burden_by_wave(clean: DataFrame, minimums: DataFrame, annual_fee: float = ANNUAL_FEE) -> DataFrame:
    """Gross and net rent burden per yearly wave for each funded cohort.

    Responses are labelled with the tidied cohort labels first and grouped by
    (wave, term label, degree label), so a cohort has one row per wave even
    when several raw answers tidy to the same label.  Responses without a
    stipend term are left out, as in the cohort summary.
    """
    labelled = clean.filter(F.col("stipend_term").isNotNull()).select(
        F.year(utc_date(F.col("started_at"))).cast("int").alias("wave"),
        term_label(F.col("stipend_term")).alias("stipend_term"),
        degree_label(F.col("status")).alias("degree"),
        "rent",
    )
    grouped = labelled.groupBy("wave", "stipend_term", "degree").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.median("rent").alias("median_rent"),
    )
    month = F.lit(float(MONTHS_PER_YEAR))
    return grouped.join(F.broadcast(minimums), ["stipend_term", "degree"], "inner").select(
        "wave",
        "stipend_term",
        "degree",
        "n",
        "median_rent",
        "min_stipend",
        F.try_divide(F.col("median_rent"), F.col("min_stipend") / month).alias("rent_ratio"),
        F.try_divide(F.col("median_rent"), (F.col("min_stipend") - F.lit(annual_fee)) / month).alias("rent_ratio_net"),
    )


def cohort_rent_change(clean: DataFrame, minimums: DataFrame, min_rents: int = 1) -> DataFrame:
    """Per funded cohort, median rent in its first and latest well-answered wave and the change.

    A wave counts for a cohort when at least ``min_rents`` of its responses
    give a rent.  The change is also stated as a share of the monthly minimum
    stipend, i.e. how much of the stipend a rent rise took.  A cohort with a
    single qualifying wave keeps its row with a null change.  The first
    aggregate shrinks the responses to one row per (wave, cohort) before the
    second groups those few rows per cohort; the minimum table has a handful
    of rows and is broadcast.
    """
    labelled = clean.filter(F.col("stipend_term").isNotNull()).select(
        F.year(utc_date(F.col("started_at"))).cast("int").alias("wave"),
        term_label(F.col("stipend_term")).alias("stipend_term"),
        degree_label(F.col("status")).alias("degree"),
        "rent",
    )
    per_wave = (
        labelled.groupBy("wave", "stipend_term", "degree")
        .agg(F.count("rent").cast("long").alias("n_rent"), F.median("rent").alias("median_rent"))
        .filter(F.col("wave").isNotNull() & (F.col("n_rent") >= F.lit(min_rents)))
    )
    span = per_wave.groupBy("stipend_term", "degree").agg(
        F.count(F.lit(1)).cast("long").alias("n_waves"),
        F.min("wave").alias("first_wave"),
        F.max("wave").alias("latest_wave"),
        F.min_by("n_rent", "wave").alias("first_n_rent"),
        F.max_by("n_rent", "wave").alias("latest_n_rent"),
        F.min_by("median_rent", "wave").alias("first_median_rent"),
        F.max_by("median_rent", "wave").alias("latest_median_rent"),
    )
    change = F.when(
        F.col("latest_wave") > F.col("first_wave"), F.col("latest_median_rent") - F.col("first_median_rent")
    )
    month = F.lit(float(MONTHS_PER_YEAR))
    return span.join(F.broadcast(minimums), ["stipend_term", "degree"], "inner").select(
        "stipend_term",
        "degree",
        "n_waves",
        "first_wave",
        "latest_wave",
        "first_n_rent",
        "latest_n_rent",
        "first_median_rent",
        "latest_median_rent",
        change.alias("rent_change"),
        "min_stipend",
        F.try_divide(change, F.col("min_stipend") / month).alias("rent_change_share"),
    )


def survey_public_release(clean: DataFrame, min_shared: int = 5) -> DataFrame:
    """Consented answers fit to publish: no combination of traits is shared by fewer than ``min_shared`` responses.

    Traits are wave, subject, status and stipend term.  Rare combinations first
    lose their subject; responses whose traits are still rare are withheld.
    Both decisions are made on the counted combinations, and one join brings
    them back to the responses.
    """
    answers = add_subject_column(
        clean.filter(F.col("consent") == F.lit("Yes")), "department", "department_clean", DEPARTMENT_RULES
    ).select(
        F.year(utc_date(F.col("started_at"))).cast("int").alias("wave"), "department_clean", "status", "stipend_term", "rent"
    )
    traits = ["wave", "department_clean", "status", "stipend_term"]
    counted = answers.groupBy(*traits).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.withColumn("released", F.when(F.col("n") >= min_shared, F.col("department_clean")))
    rest = ["wave", "released", "status", "stipend_term"]
    enough = counted.groupBy(*[F.col(c).alias(f"__{c}") for c in rest]).agg(F.sum("n").alias("total"))
    enough = enough.filter(F.col("total") >= min_shared)
    kept = counted.join(enough, reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in rest]), "left_semi")
    kept = kept.select(*[F.col(c).alias(f"__{c}") for c in traits], "released")
    return answers.join(kept, reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in traits])).select(
        "wave", F.col("released").alias("department_clean"), "status", "stipend_term", "rent"
    )
