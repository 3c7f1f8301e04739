"""What students of each school pay in rent, beside what they earn and who they are.

Survey responses are set beside reported stipends, living wages and enrolment by
the institution that each response came from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerstats.operators.quantiles import with_medians
from peerstats.operators.raking import fit_margins
from peerstats.plans.living_wage import local_living_wages, start_year
from peerstats.plans.stipends import plain_name, year_text
from peerstats.plans.survey import utc_date

# Survey answers that name a degree and a contract length of the stipend classes.
DEGREE_OF_STATUS = {"Doctoral student": "PhD", "Masters student": "Masters"}
MONTHS_OF_TERM = {"12 month stipend.": 12, "9 month stipend.": 9}
ENROLMENT_CELL = ["institution", "year", "degree", "term_months"]


def _chosen(col: str, values: dict) -> F.Column:
    """The value that ``values`` gives for the column's text, else null."""
    return F.coalesce(*[F.when(F.col(col) == F.lit(text), F.lit(value)) for text, value in values.items()])


def at_known_schools(survey: DataFrame, schools: DataFrame) -> DataFrame:
    """Responses with a known institution, with the UTC year in which they were started."""
    known = schools.filter(F.col("institution").isNotNull()).select("response_id", "institution")
    return survey.join(known, "response_id").withColumn("year", F.year(utc_date(F.col("started_at"))).cast("int"))


def school_rents(survey: DataFrame, schools: DataFrame) -> DataFrame:
    """Responses with a rent and a known institution."""
    return at_known_schools(survey.filter(F.col("rent").isNotNull()), schools)


def with_enrolment_cell(responses: DataFrame) -> DataFrame:
    """``responses`` with the degree and contract length that their status and stipend term name, else null."""
    return responses.withColumns({"degree": _chosen("status", DEGREE_OF_STATUS), "term_months": _chosen("stipend_term", MONTHS_OF_TERM)})


def enrolment(classes: DataFrame) -> DataFrame:
    """Head counts ``heads`` per institution, year, degree and contract length."""
    return (
        classes.withColumn("year", start_year(F.col("academic_year"))).groupBy(*ENROLMENT_CELL).agg(F.sum("n_students").alias("heads"))
    )


def school_affordability(
    rents: DataFrame, clean_stipends: DataFrame, universities: DataFrame, wages: DataFrame
) -> DataFrame:
    """Median rent, reported pay and living wage per institution and survey year.

    Reports belong to the year in which their academic year starts, and to the
    institution of the same name without case, outer white space and a trailing
    ``(...)``.  ``rent_ratio`` is the share of the median monthly pay that the
    median rent takes.  What has no data is null.
    """
    # Rents are typed in as whole or half amounts, so a group has few distinct ones.
    paid_rents = rents.groupBy("institution", "year").agg(
        F.count(F.lit(1)).cast("long").alias("n_rents"), F.median("rent").alias("median_rent")
    )
    reports = clean_stipends.select(
        F.struct(plain_name(F.col("university")).alias("name"), year_text(F.col("academic_year")).alias("year")).alias("cell"),
        "overall_pay",
        "lw_ratio",
    ).filter(F.col("cell.name").isNotNull() & F.col("cell.year").isNotNull())
    summary = reports.groupBy("cell").agg(
        F.count(F.lit(1)).cast("long").alias("n_reports"), F.avg("lw_ratio").alias("avg_lw_ratio")
    )
    earned = with_medians(summary, reports, "cell", {"median_pay": "overall_pay"})
    same = (plain_name(F.col("institution")) == F.col("cell.name")) & (F.col("year").cast("string") == F.col("cell.year"))
    places = universities.select("institution", "location")
    return (
        paid_rents.join(earned, same, "left")
        .join(places, "institution", "left")
        .join(local_living_wages(wages), ["location", "year"], "left")
        .select(
            "institution",
            "year",
            "n_rents",
            "median_rent",
            F.coalesce("n_reports", F.lit(0)).cast("long").alias("n_reports"),
            "median_pay",
            "avg_lw_ratio",
            "living_wage",
            F.try_divide(F.col("median_rent"), F.col("median_pay") / 12).alias("rent_ratio"),
        )
    )


def enrollment_weighted_rent(rents: DataFrame, classes: DataFrame) -> DataFrame:
    """Typical rent per institution and year, each degree and stipend term weighted by its enrolment.

    ``weighted_rent`` is the mean of the median rents per degree and term,
    weighted by head count; ``covered_share`` is the share of the institution's
    students that these degrees and terms hold.  Responses of other students,
    or without enrolment figures, are left out.
    """
    school, cell = ["institution", "year"], ENROLMENT_CELL
    enrolled = enrolment(classes)
    everyone = enrolled.groupBy(*school).agg(F.sum("heads").alias("all_heads"))
    counted = (
        with_enrolment_cell(rents)
        .groupBy(*cell, "rent")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(enrolled.filter(F.col("heads") > 0), cell)
    )
    cells = counted.groupBy(*cell, "heads").agg(F.percentile("rent", F.lit(0.5), F.col("n")).alias("median"))
    weighted = cells.groupBy(*school).agg(
        (F.sum(F.col("median") * F.col("heads")) / F.sum("heads")).alias("weighted_rent"), F.sum("heads").alias("covered")
    )
    overall = counted.groupBy(*school).agg(
        F.sum("n").cast("long").alias("n_rents"), F.percentile("rent", F.lit(0.5), F.col("n")).alias("median_rent")
    )
    return (
        overall.join(weighted, school)
        .join(everyone, school)
        .select(*school, "n_rents", "median_rent", "weighted_rent", (F.col("covered") / F.col("all_heads")).alias("covered_share"))
    )


def _year_weights(cells: pd.DataFrame) -> pd.DataFrame:
    """The cells of one year, with the weight of a response in each."""
    school, _ = pd.factorize(cells["institution"])
    kind, _ = pd.factorize(pd.MultiIndex.from_frame(cells[["degree", "term_months"]]))
    counts = np.zeros((school.max() + 1, kind.max() + 1))
    heads = np.zeros_like(counts)
    counts[school, kind], heads[school, kind] = cells["n"], cells["heads"]
    weights = fit_margins(counts, heads.sum(axis=1), heads.sum(axis=0))
    return cells[ENROLMENT_CELL].assign(weight=weights[school, kind])


def survey_weights(responses: DataFrame, classes: DataFrame) -> DataFrame:
    """A weight per response, so that a year's weighted answers match enrolment by school and by degree and term.

    ``responses`` are those of ``at_known_schools``.  Only degrees and terms of a
    school that have both responses and students count.  Their weights add up to the
    school's students there, and over all schools to the students of each degree and
    term.  The fit sees a year's counted cells, whose number doesn't grow with the
    survey.  Responses without enrolment figures are left out.
    """
    placed = with_enrolment_cell(responses).select("response_id", *ENROLMENT_CELL).filter("degree IS NOT NULL AND term_months IS NOT NULL")
    counted = placed.groupBy(*ENROLMENT_CELL).agg(F.count(F.lit(1)).alias("n")).join(enrolment(classes).filter("heads > 0"), ENROLMENT_CELL)
    weights = counted.groupBy("year").applyInPandas(
        _year_weights, "institution string, year int, degree string, term_months int, weight double"
    )
    return placed.join(weights, ENROLMENT_CELL).select("response_id", *ENROLMENT_CELL, "weight")
