"""What pay to expect for a stipend offer, from what others reported.

The logarithm of a pay is taken as the sum of an overall level and one effect each
for year, university, subject and year of study.  Every effect is a median of what
the ones before it leave, so that typing errors of any size move it little, and is
drawn towards zero where few reports stand behind it.

The model is a table of effects.  It holds one set learned from all reports, for new
offers, and one for each fold of the reports, learned from the other folds, so that
no reported pay has a part in its own estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerstats.functions.categories import DEPARTMENT_RULES
from peerstats.plans.living_wage import start_year
from peerstats.plans.stipends import add_subject_column, clean_reports, plain_name
from peerstats.sources.tables import write_table

FOLDS = 5
#: Stands for a fold where a set of effects leaves none out.
ALL_REPORTS = -1
TRAITS = ("overall", "year", "university", "subject", "program_year")
BY = [f"by_{trait}" for trait in TRAITS]
#: Reports at which an effect counts half, and the width of the bins of logarithms from which medians are taken.
HALF_TRUSTED = 5
BIN = 0.005


def offer_traits(offers: DataFrame) -> DataFrame:
    """``offers`` with a column ``by_...`` for each trait that the model knows an offer by, blank where nothing is stated."""
    named = add_subject_column(offers, "department", "subject", DEPARTMENT_RULES)
    known = {
        "overall": F.lit(""),
        "year": start_year(F.col("academic_year")).cast("string"),
        "university": plain_name(F.col("university")),
        "subject": F.col("subject"),
        "program_year": F.col("program_year"),
    }
    return named.withColumns({by: F.coalesce(known[t], F.lit("")) for t, by in zip(TRAITS, BY)}).drop("subject")


def _effects(rest: DataFrame, trait: str) -> DataFrame:
    """Median of ``rest`` per fold left out and value of the trait, from counts per bin."""
    keys = ["left_out", "value"]
    counts = rest.groupBy("left_out", F.col(f"by_{trait}").alias("value"), F.round(F.col("rest") / BIN).cast("long").alias("bin")).count()
    group = Window.partitionBy(*keys)
    so_far = F.sum("count").over(group.orderBy("bin"))
    reached = counts.withColumns({"so_far": so_far, "n": F.sum("count").over(group)}).filter(F.col("so_far") * 2 >= F.col("n"))
    trust = F.lit(1.0) if trait == "overall" else F.col("n") / (F.col("n") + HALF_TRUSTED)
    return reached.groupBy(*keys, "n").agg(F.min("bin").alias("bin")).select(
        *keys, (F.col("bin") * BIN * trust).alias("effect"), F.col("n").alias("n_reports")
    )


def _with_effect(rows: DataFrame, effects: DataFrame, trait: str) -> DataFrame:
    """``rows`` with the column ``effect`` of their value of the trait, null where no report has it."""
    own = effects.select(F.col("left_out").alias("__fold"), F.col("value").alias("__value"), "effect")
    same = (F.col("left_out") == F.col("__fold")) & (F.col(f"by_{trait}") == F.col("__value"))
    return rows.join(own, same, "left").drop("__fold", "__value")


def fit_pay_model(reports: DataFrame, folder: str) -> DataFrame:
    """The effects learned from ``reports`` (those of ``offer_traits``, with fold and overall_pay), kept as a table in ``folder``.

    Columns: left_out (the fold that had no part, or ALL_REPORTS), trait, value,
    effect (on the natural logarithm of the yearly pay) and n_reports.
    """
    sets = F.array(*[F.lit(f) for f in (ALL_REPORTS, *range(FOLDS))])
    rest = reports.filter(F.col("overall_pay").isNotNull()).select(
        *BY,
        F.log(F.greatest("overall_pay", F.lit(1.0))).alias("rest"),
        F.explode(F.filter(sets, lambda f: f != F.col("fold"))).alias("left_out"),
    )
    for trait in TRAITS:
        effects = write_table(_effects(rest, trait), f"{folder}/trait={trait}")
        left = F.col("rest") - F.coalesce("effect", F.lit(0.0))
        rest = _with_effect(rest, effects, trait).select(*BY, left.alias("rest"), "left_out")
    return pay_model(reports.sparkSession, folder)


def pay_model(spark: SparkSession, folder: str) -> DataFrame:
    """The model that ``fit_pay_model`` kept in ``folder``."""
    return spark.read.schema("left_out int, value string, effect double, n_reports long, trait string").parquet(folder)


def estimated_pay(offers: DataFrame, model: DataFrame, left_out: Column | None = None) -> DataFrame:
    """``offers`` (those of ``offer_traits``) and their ``expected_pay`` in dollars, by the effects that leave out the given fold.

    Without a fold, all reports count, as befits a new offer.  An offer whose
    university or subject is new gets what its other traits lead one to expect.
    The estimate is null only if the model has no report at all to go by.
    """
    rows = offers.withColumns({"left_out": F.lit(ALL_REPORTS) if left_out is None else left_out, "__sum": F.lit(0.0)})
    for trait in TRAITS:
        effect = F.col("effect") if trait == "overall" else F.coalesce("effect", F.lit(0.0))
        rows = _with_effect(rows, model.filter(F.col("trait") == trait), trait).withColumn("__sum", F.col("__sum") + effect).drop("effect")
    return rows.withColumn("expected_pay", F.exp("__sum")).drop("__sum", "left_out")


def expected_stipend(current: DataFrame, folder: str) -> DataFrame:
    """Each 12-month report's pay beside what reports of the other folds lead one to expect.

    Reports with a usable ratio take part, whether or not their pay could be
    parsed.  The fitted model stays in ``folder``, for ``pay_model``.
    """
    fold = F.pmod("report_id", F.lit(FOLDS)).cast("int")
    reports = write_table(
        offer_traits(clean_reports(current)).select("report_id", fold.alias("fold"), "overall_pay", *BY), f"{folder}/reports"
    )
    model = fit_pay_model(reports, f"{folder}/effects")
    return estimated_pay(reports, model, F.col("fold")).select("report_id", "fold", "overall_pay", "expected_pay")
