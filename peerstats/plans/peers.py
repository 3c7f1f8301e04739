"""Peer schools' semester fees: the focal school against the peer distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerstats.functions.text import trim_white_space
from peerstats.operators.stats import QUARTILE_PROBS, exact_quantiles, quartile_band, with_scalars

# The focal school as spelled in the peer fee list, and its semester fee.
FOCAL_SCHOOL = "University of Brennick Vale"


def flag_entity(col: F.Column, name: str) -> F.Column:
    """``yes`` for the named entity, ``no`` for others, null for a null name."""
    match = col == F.lit(name)
    return F.when(match, F.lit("yes")).when(~match, F.lit("no"))


def peer_fee_benchmark(fees: DataFrame, focal: str = FOCAL_SCHOOL) -> DataFrame:
    """Every school row beside the focal flag, the mean fee, the quartiles and its band.

    The statistics include the focal school and zero fees, each row counted.
    """
    stats = fees.agg(
        F.avg("semester_fee").alias("mean_fee"),
        exact_quantiles("semester_fee", QUARTILE_PROBS).alias("q"),
    ).select("mean_fee", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    rows = fees.select("school", "location", "semester_fee", flag_entity(F.col("school"), focal).alias("focal_flag"))
    out = with_scalars(rows, stats, ["mean_fee", "q25", "q50", "q75"])
    return out.withColumn("band", quartile_band(F.col("semester_fee"), F.col("q25"), F.col("q50"), F.col("q75")))


def state_of(location: F.Column) -> F.Column:
    """Text after the last comma, trimmed; null when there is no comma."""
    return F.when(location.contains(","), trim_white_space(F.substring_index(location, ",", -1)))


def peer_fee_by_state(fees: DataFrame) -> DataFrame:
    """Schools, fees present, mean and median fee per state."""
    return fees.groupBy(state_of(F.col("location")).alias("state")).agg(
        F.count(F.lit(1)).cast("long").alias("n_schools"),
        F.count("semester_fee").cast("long").alias("n_fees"),
        F.avg("semester_fee").alias("mean_fee"),
        F.median("semester_fee").alias("median_fee"),
    )


def waiver_class(waiver: F.Column) -> F.Column:
    """``none`` for a plain no, ``full`` for a plain yes, ``partial`` for a qualified answer, ``unknown`` if missing.

    Answers are compared trimmed and lower-cased, so `` no `` and ``Yes`` count as plain.
    """
    text = F.lower(trim_white_space(waiver))
    return (
        F.when(waiver.isNull(), F.lit("unknown"))
        .when(text == F.lit("no"), F.lit("none"))
        .when(text == F.lit("yes"), F.lit("full"))
        .otherwise(F.lit("partial"))
    )


def peer_fee_waiver_summary(fees: DataFrame) -> DataFrame:
    """Schools, fees present, share of all schools, mean fee and fee quartiles per waiver class."""
    total = fees.agg(F.count(F.lit(1)).cast("long").alias("n_total"))
    by_class = fees.groupBy(waiver_class(F.col("waiver")).alias("waiver_class")).agg(
        F.count(F.lit(1)).cast("long").alias("n_schools"),
        F.count("semester_fee").cast("long").alias("n_fees"),
        F.avg("semester_fee").alias("mean_fee"),
        exact_quantiles("semester_fee", QUARTILE_PROBS).alias("q"),
    )
    return with_scalars(by_class, total, ["n_total"]).select(
        "waiver_class",
        "n_schools",
        (F.col("n_schools") / F.col("n_total")).alias("share_of_schools"),
        "n_fees",
        "mean_fee",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("median_fee"),
        F.col("q")[2].alias("q75"),
    )
