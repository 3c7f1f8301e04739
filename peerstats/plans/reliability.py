"""How far the living-wage benchmark can be trusted.

Small universities are drawn towards the overall mean, each percentile gets an
interval, and reported ratios are held against pay and local living wages.  Export
snapshots are compared with those before them, years in which a university's level
moved are found, and tables are made fit to publish.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerstats.functions.amounts import pay_amount, ratio_value
from peerstats.operators.disclosure import with_hidden_cells
from peerstats.operators.quantiles import counted
from peerstats.operators.segments import cheapest_cut
from peerstats.operators.stats import exact_mean, with_scalars
from peerstats.plans.living_wage import local_living_wages
from peerstats.plans.stipends import FOCAL_LW_RATIO, FOCAL_UNIVERSITY, state_of, text_present, with_location, year_text

# Means that differ by less are equal; typed-in ratios have few decimals.
SAME_RATIO = 1e-9
DRAWS = 2000
INTERVAL = (0.025, 0.975)


def four_digit_year(academic_year: F.Column) -> F.Column:
    """The year in which an academic year starts, or null if it isn't given in four digits."""
    year = year_text(academic_year)
    return F.when(year.rlike(r"\A[0-9]{4}\z"), year.try_cast("int"))


def university_ratios_shrunk(clean: DataFrame, focal: str = FOCAL_UNIVERSITY) -> DataFrame:
    """Every university's mean ratio, drawn towards the overall mean the more, the fewer reports it has.

    ``trust`` is the share of a mean that counts: the variance between universities
    over that variance plus the one of a mean of so many reports.  Both variances
    come from sums per university (analysis of variance), so single reports needn't
    be dropped.  The focal institution and reports without a university are left out.
    Without two universities, or without one that has two reports, there is no trust
    and no adjusted ratio.
    """
    groups = (
        clean.filter(F.col("university") != F.lit(focal))
        .groupBy("university")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n"),
            exact_mean("lw_ratio").alias("avg_lw_ratio"),
            (F.var_pop("lw_ratio") * F.count(F.lit(1))).alias("spread"),
        )
        .checkpoint()  # one row per university, read three times below
    )
    n, mean = F.col("n"), F.col("avg_lw_ratio")
    totals = groups.agg(
        F.sum("n").alias("n_all"),
        F.count(F.lit(1)).alias("n_groups"),
        (F.sum(n * mean) / F.sum("n")).alias("mu"),
        F.sum("spread").alias("spread_all"),
        F.sum(n * n).alias("n_squares"),
    )
    away = mean - F.col("mu")
    beside = with_scalars(groups, totals, ["n_all", "n_groups", "mu", "spread_all", "n_squares"]).withColumn(
        "away", F.when(F.abs(away) < 1e-12, 0.0).otherwise(away)  # equal means may differ by rounding
    )
    between = with_scalars(beside, beside.agg(F.sum(n * F.col("away") * F.col("away")).alias("apart")), ["apart"])
    within = F.try_divide(F.col("spread_all"), F.col("n_all") - F.col("n_groups"))
    others = F.col("n_groups") - 1
    size = F.try_divide(F.col("n_all") - F.col("n_squares") / F.col("n_all"), others)
    variance = F.greatest(F.try_divide(F.try_divide(F.col("apart"), others) - within, size), F.lit(0.0))
    known = (F.col("n_groups") > 1) & (F.col("n_all") > F.col("n_groups"))
    trust = F.when(known, F.coalesce(F.try_divide(variance, variance + within / n), F.lit(0.0)))
    return between.withColumn("trust", trust).select(
        "university", "n", "avg_lw_ratio", "trust", (mean - (F.lit(1.0) - F.col("trust")) * F.col("away")).alias("adjusted_lw_ratio")
    )


def _drawn_means(draws: int):
    """Means of ``draws`` resamples of a university's counted ratios; null where none of its reports is drawn."""

    @F.pandas_udf("array<double>")
    def means(university: pd.Series, ratios: pd.Series, counts: pd.Series) -> pd.Series:
        out = []
        for seed, values, n in zip(university, ratios, counts):
            # As many draws as reports hit a ratio with n reports about Poisson(n) times.
            times = np.random.default_rng(seed % (1 << 63)).poisson(n, (draws, len(n)))
            total = times.sum(axis=1)
            drawn = (times @ values) / np.maximum(total, 1)
            out.append([x if t else None for x, t in zip(drawn.tolist(), total.tolist())])
        return pd.Series(out)

    return means


def benchmark_intervals(
    clean: DataFrame, peers: DataFrame, focal: str = FOCAL_UNIVERSITY, focal_value: float = FOCAL_LW_RATIO, draws: int = DRAWS
) -> DataFrame:
    """Each benchmark row's percentile among the peers, with a 95% interval from resampled reports.

    ``peers`` is ``living_wage_by_university`` of ``clean``.  The reports of a university
    are counted per ratio first, so a resample costs a university's different ratios
    and not its reports.  Every resample ranks the peers anew; those without a report in
    it are left out.  A percentile counts smaller means and half the equal ones.  Without
    peers it is null.
    """
    ratios = counted(clean, "university", "lw_ratio").groupBy("university").agg(
        F.array_sort(F.collect_list(F.struct("lw_ratio", F.col("n").alias("times")))).alias("r")
    )
    means = _drawn_means(draws)(F.xxhash64("university"), "r.lw_ratio", "r.times")
    drawn = peers.join(ratios, "university").select(
        "university", F.posexplode(F.concat(F.array("avg_lw_ratio"), means)).alias("draw", "mean"), F.lit(1).alias("peer")
    )
    fixed = peers.sparkSession.range(draws + 1).select(
        F.lit(focal).alias("university"), F.col("id").cast("int").alias("draw"), F.lit(float(focal_value)).alias("mean"), F.lit(0).alias("peer")
    )
    up_to = lambda end: F.expr(
        f"coalesce(sum(peer) OVER (PARTITION BY draw ORDER BY mean RANGE BETWEEN UNBOUNDED PRECEDING AND {SAME_RATIO} {end}), 0)"
    )
    ranked = drawn.filter("mean IS NOT NULL").unionByName(fixed).select(
        "university", "draw", "mean", "peer", up_to("PRECEDING").alias("below"), up_to("FOLLOWING").alias("reached"),
        F.expr("sum(peer) OVER (PARTITION BY draw)").alias("total"),
    )
    percentile = F.try_divide(F.lit(50.0) * (F.col("below") + F.col("reached")), F.col("total"))
    given, resampled = F.when(F.col("draw") == 0, percentile), F.when(F.col("draw") > 0, percentile)
    return (
        ranked.groupBy("university", (F.col("peer") == 0).alias("is_focal"))
        .agg(
            F.max(F.when(F.col("draw") == 0, F.col("mean"))).alias("avg_lw_ratio"),
            F.max(given).alias("percentile"),
            F.percentile(resampled, list(INTERVAL)).alias("interval"),
        )
        .select("university", "avg_lw_ratio", "is_focal", "percentile", F.col("interval")[0].alias("low"), F.col("interval")[1].alias("high"))
    )


def reported_ratio_audit(current: DataFrame, universities: DataFrame, wages: DataFrame) -> DataFrame:
    """Each 12-month report's ratio as typed, beside its pay over the living wage in force at the time.

    That is the latest living wage of the university's location whose year isn't after
    the academic year's start.  A location's few yearly wages travel with it as one row,
    so the reports are joined once, by location.  What isn't known is null.
    """
    by_location = local_living_wages(wages).groupBy("location").agg(
        F.array_sort(F.collect_list(F.struct(F.col("year").alias("wage_year"), "living_wage"))).alias("wages")
    )
    start = four_digit_year(F.col("academic_year"))
    reports = current.filter(text_present("gross_pay_12m")).select(
        "report_id", "university", pay_amount(F.col("overall_pay")).alias("pay"), ratio_value(F.col("lw_ratio")).alias("lw_ratio"), start.alias("start")
    )
    in_force = F.try_element_at(F.filter("wages", lambda w: w["wage_year"] <= F.col("start")), F.lit(-1))
    return (
        with_location(reports, universities)
        .join(by_location, "location", "left")
        .withColumn("wage", in_force)
        .select("report_id", "location", "pay", "lw_ratio", F.col("wage.wage_year").cast("int").alias("wage_year"), "wage.living_wage")
        .withColumn("computed_ratio", F.try_divide("pay", "living_wage"))
        .withColumn("difference", F.col("lw_ratio") - F.col("computed_ratio"))
    )


def university_pay_shifts(clean: DataFrame) -> DataFrame:
    """Periods in which each university's mean ratio kept its level, with the change from one to the next.

    A university's reported years are cut where that lowers the squared error of the
    ratios by more than a period costs: twice the variance of reports of the same
    university and year, times the logarithm of the university's reports.  The reports
    are summed per university and year first, so the cut sees years only.
    """
    years = (
        clean.select("university", four_digit_year(F.col("academic_year")).alias("year"), "lw_ratio")
        .filter("university IS NOT NULL AND year IS NOT NULL")
        .groupBy("university", "year")
        .agg(F.count(F.lit(1)).alias("n"), exact_mean("lw_ratio").alias("mean"), (F.var_pop("lw_ratio") * F.count(F.lit(1))).alias("spread"))
    )
    noise = years.agg(F.coalesce(F.try_divide(F.sum("spread"), F.sum("n") - F.count(F.lit(1))), F.lit(0.0)).alias("noise"))
    series = years.groupBy("university").agg(F.array_sort(F.collect_list(F.struct("year", "n", "mean", "spread"))).alias("s"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for university, noise, year, n, mean, spread in batch.itertuples(index=False):
                starts = cheapest_cut(n, mean, spread, 2 * noise * math.log(n.sum()))
                before = None
                for at, end in zip(starts, [*starts[1:], len(year)]):
                    level = float(np.average(mean[at:end], weights=n[at:end]))
                    change = None if before is None else level - before
                    rows.append((university, year[at], year[end - 1], n[at:end].sum(), level, change))
                    before = level
            yield pd.DataFrame(rows, columns=["university", "first_year", "last_year", "n_reports", "avg_lw_ratio", "change"])

    return with_scalars(series, noise, ["noise"]).select("university", "noise", "s.year", "s.n", "s.mean", "s.spread").mapInPandas(
        cut, "university string, first_year int, last_year int, n_reports long, avg_lw_ratio double, change double"
    )


_SUMMARY = "snapshot long, n_rows long, value double, n long"


def summarise_snapshots(reports: DataFrame, summary_dir: str) -> DataFrame:
    """``(snapshot, n_rows, value, n)``: how many reports of each export snapshot have each ratio, kept in ``summary_dir``.

    ``snapshot`` is the export time in microseconds, and a null value stands for reports
    without a ratio.  Only snapshots that are new, or whose number of rows changed
    since, are read; of the others just the export time is.  A snapshot's folder is
    replaced as a whole, so a run that broke off is made good by the next one.
    """
    spark = reports.sparkSession
    snapshot = F.unix_micros("exported_at").alias("snapshot")
    present = {r["snapshot"]: r["n"] for r in counted(reports, snapshot).collect()}
    try:
        kept = spark.read.schema(_SUMMARY).parquet(summary_dir).groupBy("snapshot").agg(F.max("n_rows").alias("n")).collect()
    except AnalysisException:  # nothing kept yet
        kept = []
    known = {r["snapshot"]: r["n"] for r in kept}
    new = [s for s, n in present.items() if known.get(s) != n]
    if new:
        unread = reports.filter(F.col("exported_at").isin(*[F.timestamp_micros(F.lit(s)) for s in new]))
        rows = F.element_at(F.create_map(*[F.lit(x) for s in new for x in (s, present[s])]), F.col("snapshot"))
        values = unread.select(snapshot, "report_id", ratio_value(F.col("lw_ratio")).alias("value")).distinct()
        counts = counted(values, "snapshot", "value").withColumn("n_rows", rows.cast("long"))
        counts.repartition("snapshot").write.partitionBy("snapshot").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(summary_dir)
    found = spark.read.schema(_SUMMARY).parquet(summary_dir) if new or known else spark.createDataFrame([], _SUMMARY)
    return found.filter(F.col("snapshot").isin(*present))


def snapshot_drift(summary: DataFrame) -> DataFrame:
    """How far each snapshot's ratios are from those of all earlier snapshots together.

    ``summary`` is that of ``summarise_snapshots``.  The distance is the greatest gap
    between the two cumulative distributions (Kolmogorov and Smirnov), null if
    either has no value.  Work grows with the different ratios, not with the reports.
    """
    totals = summary.groupBy("snapshot").agg(F.sum("n").alias("n_reports"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_values"))
    totals = totals.checkpoint()  # one row per snapshot
    snapshots = sorted(r["snapshot"] for r in totals.select("snapshot").collect())
    by_value = summary.filter("value IS NOT NULL").groupBy("value").agg(F.map_from_entries(F.collect_list(F.struct("snapshot", "n"))).alias("n"))
    every = F.array(*[F.lit(s) for s in snapshots]).cast("array<long>")
    grid = by_value.select("value", F.explode(every).alias("snapshot"), "n").select(
        "value", "snapshot", F.coalesce(F.try_element_at("n", F.col("snapshot")), F.lit(0)).alias("own")
    )
    before = Window.partitionBy("value").orderBy("snapshot").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy("snapshot").orderBy("value")
    whole = Window.partitionBy("snapshot")
    earlier = F.coalesce(F.sum("own").over(before), F.lit(0))
    gap = F.try_divide(F.sum("own").over(up_to), F.sum("own").over(whole)) - F.try_divide(F.sum("earlier").over(up_to), F.sum("earlier").over(whole))
    gaps = grid.withColumn("earlier", earlier).select("snapshot", "earlier", F.abs(gap).alias("gap"))
    found = gaps.groupBy("snapshot").agg(F.sum("earlier").alias("n_earlier"), F.max("gap").alias("distance"))
    return totals.join(found, "snapshot", "left").select(
        F.timestamp_micros("snapshot").alias("exported_at"), "n_reports", "n_values", F.coalesce("n_earlier", F.lit(0)).cast("long").alias("n_earlier"), "distance"
    )


def published_ratio_tables(clean: DataFrame, universities: DataFrame, least: int = 5) -> DataFrame:
    """Counts and mean ratios by state, subject and start year with all subtotals, small groups hidden.

    Hidden cells keep their row without figures.  See ``with_hidden_cells`` for what
    is hidden so that none can be worked out.
    """
    traits = ["state", "subject", "year"]
    rows = with_location(clean, universities).select(
        state_of(F.col("location")).alias("state"), F.col("department_clean").alias("subject"), year_text(F.col("academic_year")).alias("year"), "lw_ratio"
    )
    fixed = [(F.grouping(t) == 0).alias(f"by_{t}") for t in traits]
    cells = rows.cube(*traits).agg(*fixed, F.count(F.lit(1)).alias("n"), exact_mean("lw_ratio").alias("avg_lw_ratio")).filter("n > 0")
    shown = lambda c: F.when(~F.col("hidden"), F.col(c)).alias(c)
    return with_hidden_cells(cells, traits, least).select(*[f"by_{t}" for t in traits], *traits, "hidden", shown("n"), shown("avg_lw_ratio"))
