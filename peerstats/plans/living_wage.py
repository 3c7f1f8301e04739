"""Institutions' living-wage ratios from stipend classes and local living wages.

The focal value of the peer benchmark is the head-count-weighted mean
stipend of an institution's classes divided by the living wage of its
location; this module computes it for every institution, year, degree and
contract length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerstats.functions.text import trim_white_space

HOUSEHOLD = "1 adult, 0 children"
HOURS_PER_YEAR = 2080
FOCAL_INSTITUTION = "University of Brennick Vale"
CLASS_KEYS = ("institution", "location", "academic_year", "degree", "term_months")


def local_living_wages(wages: DataFrame, household: str = HOUSEHOLD) -> DataFrame:
    """``(location, year, living_wage)``: the yearly living wage, from the hourly one where it is missing."""
    # Exact repeats of a living-wage row are identical, so max() picks the value.
    return (
        wages.filter(F.col("household") == F.lit(household))
        .groupBy("location", "year")
        .agg(F.max("annual_wage").alias("annual_wage"), F.max("hourly_wage").alias("hourly_wage"))
        .select(
            "location",
            "year",
            F.coalesce(F.col("annual_wage"), F.col("hourly_wage") * F.lit(HOURS_PER_YEAR)).alias("living_wage"),
        )
    )


def start_year(academic_year: F.Column) -> F.Column:
    """The number before an academic year's first ``-``, or null."""
    return F.split(academic_year, "-", 2)[0].try_cast("int")


def institution_living_wage_ratios(classes: DataFrame, wages: DataFrame, household: str = HOUSEHOLD) -> DataFrame:
    """Weighted mean stipend over the local living wage per institution, location, year, degree, term."""
    counted = F.col("n_students").isNotNull()
    groups = classes.groupBy(*CLASS_KEYS).agg(
        F.sum("n_students").cast("long").alias("n_students"),
        F.sum(F.when(counted, F.col("annual_stipend") * F.col("n_students"))).alias("stipend_total"),
    )
    local = local_living_wages(wages, household)
    weighted = F.when(F.col("n_students") != 0, F.col("stipend_total") / F.col("n_students"))
    return (
        groups.withColumn("year", start_year(F.col("academic_year")))
        .join(local, ["location", "year"], "left")
        .select(
            *CLASS_KEYS,
            "n_students",
            weighted.alias("weighted_stipend"),
            "living_wage",
        )
        .withColumn("lw_ratio", F.try_divide(F.col("weighted_stipend"), F.col("living_wage")))
    )


def focal_living_wage_ratio(
    ratios: DataFrame,
    institution: str = FOCAL_INSTITUTION,
    academic_year: str = "2020-2021",
    degree: str = "PhD",
    term_months: int = 12,
) -> DataFrame:
    """The focal institution's rows for one year, degree and contract length.

    The filter is on grouping keys, so Catalyst pushes it below the
    aggregation and into the scan of the classes.
    """
    return ratios.filter(
        (F.col("institution") == F.lit(institution))
        & (F.col("academic_year") == F.lit(academic_year))
        & (F.col("degree") == F.lit(degree))
        & (F.col("term_months") == F.lit(term_months))
    )


def living_wage_gap_cost(classes: DataFrame, wages: DataFrame) -> DataFrame:
    """Yearly cost per institution of lifting every stipend below the local living wage up to it.

    ``n_below`` students are concerned, and ``gap_share`` sets the cost against
    the present payroll.  A class without a head count adds nothing.  All three are
    null where no living wage is known.  A 9-month stipend is held against the
    whole year's living wage.
    """
    students = F.coalesce(F.col("n_students"), F.lit(0))
    below = F.when(F.col("annual_stipend") < F.col("living_wage"), students).otherwise(0)
    keys = ["institution", "location", "academic_year"]
    summed = (
        classes.withColumn("year", start_year(F.col("academic_year")))
        .join(local_living_wages(wages), ["location", "year"], "left")
        .groupBy(*keys, "living_wage")
        .agg(
            F.sum(students).cast("long").alias("n_students"),
            F.sum(students * F.col("annual_stipend")).cast("double").alias("payroll"),
            F.sum(below).cast("long").alias("n_below"),
            F.sum(below * (F.col("living_wage") - F.col("annual_stipend"))).cast("double").alias("gap_cost"),
        )
    )
    known = lambda c: F.when(F.col("living_wage").isNotNull(), F.col(c)).alias(c)
    return summed.select(*keys, "living_wage", "n_students", "payroll", known("n_below"), known("gap_cost")).withColumn(
        "gap_share", F.try_divide("gap_cost", "payroll")
    )


def lw_ratio_after_fees(ratios: DataFrame, fees: DataFrame) -> DataFrame:
    """Living-wage ratios of 12-month PhD stipends before and after the fees that students pay back.

    ``ratios`` are those of ``institution_living_wage_ratios``.  A school that
    waives the fee outright charges none; others charge two semester fees a
    year.  A school listed with several fees has a row for each.
    """
    waived = F.lower(trim_white_space(F.col("waiver"))) == F.lit("yes")
    charged = fees.select(
        F.regexp_replace("school", r"\bU\b", "University").alias("institution"),
        "location",
        F.when(waived, F.lit(0.0)).otherwise(F.col("semester_fee") * 2).cast("double").alias("yearly_fee"),
    ).filter(F.col("yearly_fee").isNotNull()).distinct()
    left = F.col("weighted_stipend") - F.col("yearly_fee")
    return (
        ratios.filter((F.col("degree") == F.lit("PhD")) & (F.col("term_months") == 12))
        .join(charged, ["institution", "location"])
        .select("institution", "location", "academic_year", "yearly_fee", "weighted_stipend", "living_wage", "lw_ratio")
        .withColumn("lw_ratio_net", F.try_divide(left, F.col("living_wage")))
    )
