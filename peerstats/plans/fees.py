"""Reported fees: parsing, the cleaned fee table, its summaries and the basis mix.

The fee branch starts again from the current reports, without the
12-month filter, keeps reports whose fee parses and lies strictly inside
fixed bounds, and uses the broad department rules.  The authors found
these fees mix per-semester and per-year amounts; ``fee_basis_mixture``
separates the two with a two-component Gaussian mixture on log fees.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerstats.functions.amounts import fee_amount, fee_text_present, pay_amount, ratio_value
from peerstats.functions.categories import DEPARTMENT_RULES_BROAD, add_subject_column
from peerstats.operators.quantiles import all_quantiles, grouped_quantiles
from peerstats.operators.stats import PROFILE_PROBS, quantile_profile, with_scalars
from peerstats.plans.stipends import FOCAL_UNIVERSITY, LW_RATIO_HIGH, LW_RATIO_LOW, ratio_in_bounds, text_present

# Exclusive bounds on the parsed fee that remove the clear outliers.
FEE_LOW = 90.0
FEE_HIGH = 4000.0

FEE_COLUMNS = (
    "university",
    "department",
    "overall_pay",
    "lw_ratio",
    "academic_year",
    "program_year",
    "fees",
    "department_clean",
)


def parsed_fees(reports: DataFrame) -> DataFrame:
    """Reports whose fee text parses to a number: ``report_id, exported_at, fees, fee``."""
    return (
        reports.select("report_id", "exported_at", "fees", fee_amount(F.col("fees")).alias("fee"))
        .filter(F.col("fee").isNotNull() & ~F.isnan("fee"))
    )


def clean_fee_amount(reports: DataFrame) -> DataFrame:
    """One row per distinct (report_id, exported_at) whose fee parses."""
    return parsed_fees(reports.dropDuplicates(["report_id", "exported_at"]))


def fees_clean(
    current: DataFrame,
    fee_low: float = FEE_LOW,
    fee_high: float = FEE_HIGH,
    ratio_low: float = LW_RATIO_LOW,
    ratio_high: float = LW_RATIO_HIGH,
) -> DataFrame:
    """The cleaned fee table: any contract length, fee and ratio inside their bounds."""
    fee = fee_amount(F.col("fees"))
    kept = current.filter(text_present("lw_ratio")).select(
        "university",
        "department",
        pay_amount(F.col("overall_pay")).alias("overall_pay"),
        ratio_value(F.col("lw_ratio")).alias("lw_ratio"),
        "academic_year",
        "program_year",
        fee.alias("fees"),
    ).filter(
        ratio_in_bounds(F.col("lw_ratio"), ratio_low, ratio_high)
        & (F.col("fees") > F.lit(fee_low))
        & (F.col("fees") < F.lit(fee_high))
    )
    return add_subject_column(kept.distinct(), "department", "department_clean", DEPARTMENT_RULES_BROAD).select(
        *FEE_COLUMNS
    )


def fee_rejects(current: DataFrame, fee_low: float = FEE_LOW, fee_high: float = FEE_HIGH) -> DataFrame:
    """Current reports the cleaned fee table leaves out, with the first check each fails."""
    fee = fee_amount(F.col("fees"))
    ratio = ratio_value(F.col("lw_ratio"))
    reason = (
        F.when(~fee_text_present(F.col("fees")), F.lit("no_fee"))
        .when(fee.isNull(), F.lit("fee_unparseable"))
        .when(~text_present("lw_ratio"), F.lit("no_lw_ratio"))
        .when(ratio.isNull(), F.lit("lw_ratio_unparseable"))
        .when(~ratio_in_bounds(ratio), F.lit("lw_ratio_out_of_range"))
        .when(~((fee > F.lit(fee_low)) & (fee < F.lit(fee_high))), F.lit("fee_out_of_range"))
    )
    return current.select("report_id", reason.alias("reason"), "fees").filter(F.col("reason").isNotNull())


def fee_profile(clean: DataFrame) -> DataFrame:
    """Twenty-point type-7 profile of the cleaned fees."""
    return quantile_profile(clean, "fees", PROFILE_PROBS)


def fees_by_university(clean: DataFrame) -> DataFrame:
    """Mean fee and row count per university with n > 1 (focal and null groups stay)."""
    return (
        clean.groupBy("university")
        .agg(F.avg("fees").alias("avg_fee"), F.count(F.lit(1)).cast("long").alias("n"))
        .filter(F.col("n") > 1)
    )


def focal_fee_lookup(by_university: DataFrame, focal: str = FOCAL_UNIVERSITY) -> DataFrame:
    """The focal institution's row of ``fees_by_university``, if it has one."""
    return by_university.filter(F.col("university") == F.lit(focal))


def fee_share_of_pay(clean: DataFrame) -> DataFrame:
    """Median share of parsed pay taken by the parsed fee, per university."""
    paid = clean.filter(F.col("overall_pay") > 0).withColumn("share", F.col("fees") / F.col("overall_pay"))
    found = grouped_quantiles(paid, "university", "share", [0.5], "q")
    return found.select(F.col("g").alias("university"), "n", F.col("q")[0].alias("median_share"))


def fee_vs_living_wage(lw_by_university: DataFrame, by_university: DataFrame) -> DataFrame:
    """Universities in both tables: mean ratio beside mean fee."""
    lw = lw_by_university.select("university", "avg_lw_ratio", F.col("n").alias("n_lw"))
    fee = by_university.select("university", "avg_fee", F.col("n").alias("n_fee"))
    return lw.join(fee, "university", "inner").select("university", "avg_lw_ratio", "n_lw", "avg_fee", "n_fee")


def trim_fees_by_quantile(current: DataFrame, p_lo: float = 0.05, p_hi: float = 0.95) -> DataFrame:
    """Current reports with a parsed fee strictly between its p_lo and p_hi quantiles."""
    fees = parsed_fees(current).select("report_id", "fee")
    bounds = all_quantiles(fees, "fee", (p_lo, p_hi)).select(F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"))
    return with_scalars(fees, bounds, ["lo", "hi"]).filter(
        (F.col("fee") > F.col("lo")) & (F.col("fee") < F.col("hi"))
    )


def fee_basis_mixture(
    current: DataFrame,
    fee_low: float = FEE_LOW,
    fee_high: float = FEE_HIGH,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split positive parsed fees into a per-semester and a per-year component.

    Fits a two-component Gaussian mixture to ``log(fee)`` by EM on the fees
    strictly inside the cleaning bounds, so that a handful of parse outliers
    (pay typed into the fee field) cannot claim a component of their own.
    The fit runs on the log fees counted in fixed bins and always to
    convergence; the start is fixed, so the same data give the same result.

    Every report with a positive fee is kept: those inside the bounds are
    labelled by their more probable component, the lower one being
    ``semester``; those outside are ``out_of_range`` with no probability.
    Output per report: the fee, the basis, the probability that it is a
    yearly amount, and the fitted component medians ``exp(mean)`` in dollars.
    Columns named in ``keep`` are carried through from the reports.  Without a
    fee inside the bounds there is no fit, and its columns are null.
    """
    from peerstats.operators.mixture import fit_two_gaussians, high_probability

    fees = (
        current.select("report_id", *keep, fee_amount(F.col("fees")).alias("fee"))
        .filter(F.col("fee").isNotNull() & ~F.isnan("fee") & (F.col("fee") > 0))
        .select("report_id", *keep, "fee", F.log(F.col("fee")).alias("log_fee"))
    )
    inside = (F.col("fee") > F.lit(fee_low)) & (F.col("fee") < F.lit(fee_high))
    distinct = fees.filter(inside).groupBy("log_fee").agg(F.count(F.lit(1)).alias("n_reports"))
    model = fit_two_gaussians(distinct, "log_fee", "n_reports")
    fitted = lambda value: (F.lit(value(model)) if model else F.lit(None)).cast("double")
    p_year = F.when(inside, high_probability(F.col("log_fee"), model)) if model else F.lit(None).cast("double")
    basis = (
        F.when(~inside, F.lit("out_of_range"))
        .when(p_year > 0.5, F.lit("year"))
        .otherwise(F.lit("semester"))
    )
    return fees.select(
        "report_id",
        *keep,
        "fee",
        basis.alias("basis"),
        p_year.alias("p_year"),
        fitted(lambda m: math.exp(m.mean[0])).alias("semester_center"),
        fitted(lambda m: math.exp(m.mean[1])).alias("year_center"),
        fitted(lambda m: m.weight[1]).alias("year_weight"),
    )


def fee_basis_by_university(current: DataFrame, fee_low: float = FEE_LOW, fee_high: float = FEE_HIGH) -> DataFrame:
    """Per university, how its in-bound positive fees split between the fitted bases.

    The reports are labelled by the fee basis mixture with their university
    carried along, so no join back to the reports is needed; one aggregate per
    university follows.  ``year_share`` is the share of the in-bound fees the
    mixture calls yearly: a share far from 0 and 1 flags a school whose fee
    answers mix per-semester and per-year amounts.  Out-of-range fees are
    counted but not shared out.
    """
    labelled = fee_basis_mixture(current, fee_low, fee_high, keep=("university",))
    in_bound = F.col("basis") != F.lit("out_of_range")
    n_in = F.count(F.when(in_bound, F.lit(1))).cast("long")
    n_year = F.count(F.when(F.col("basis") == F.lit("year"), F.lit(1))).cast("long")
    return labelled.groupBy("university").agg(
        F.count(F.lit(1)).cast("long").alias("n_fees"),
        n_in.alias("n_in_bounds"),
        n_year.alias("n_year"),
        F.count(F.when(~in_bound, F.lit(1))).cast("long").alias("n_out_of_range"),
        F.try_divide(n_year.cast("double"), n_in.cast("double")).alias("year_share"),
        F.avg(F.when(in_bound, F.col("p_year"))).alias("mean_p_year"),
    )
