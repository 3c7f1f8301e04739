"""Entry points: one function per report table, taking ``(spark, source_dir)``.

``source_dir`` holds the raw input tables as Parquet datasets named after
the table.  Each function builds its plan lazily and returns the result
DataFrame; jobs whose table is part of the published report also write it
(replacing earlier output) under the session's shared folder and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerstats.plans import comparisons, fees, living_wage, offers, peers, reliability, schools, stipends, survey
from peerstats.operators import versions
from peerstats.sources import csv as csv_io
from peerstats.sources.tables import (
    ANSWER_CORRECTIONS,
    LIVING_WAGES,
    RESPONSE_SCHOOLS,
    SCHOOL_FEES,
    STIPEND_COLUMNS,
    STIPEND_CLASSES,
    STIPEND_REPORTS,
    SURVEY_RESPONSES,
    UNIVERSITIES,
    output_dir,
    read_table,
    write_table,
)

# ---------------------------------------------------------------- inputs


def _reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, STIPEND_REPORTS)


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.current_reports(_reports(spark, source_dir))


def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, SURVEY_RESPONSES)


def _corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, ANSWER_CORRECTIONS)


def _survey(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """The corrected survey with the named answers only."""
    return survey.clean_survey(_responses(spark, source_dir), _corrections(spark, source_dir), columns)


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.stipends_clean(_current(spark, source_dir))


def _fees_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return fees.fees_clean(_current(spark, source_dir))


def _cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.rent_by_cohort(_survey(spark, source_dir, "stipend_term", "status", "rent_text"))


# ---------------------------------------------------------------- stipend reports


def stipend_export_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current reports: the latest version of every report, written as a table."""
    from peerstats.streaming.merge import merge_snapshots

    return merge_snapshots(spark, _reports(spark, source_dir), output_dir(spark, source_dir, "current_reports"))


def report_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    tracked = [c for c in STIPEND_COLUMNS if c not in ("report_id", "submitted_at", "exported_at")]
    return versions.version_history(_reports(spark, source_dir), "report_id", "exported_at", tracked)


def snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return versions.snapshot_changes(_reports(spark, source_dir), "report_id", "exported_at")


def stipend_duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return versions.duplicate_audit(_reports(spark, source_dir), "report_id", "exported_at")


def university_count_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.university_count_approx(_reports(spark, source_dir))


def clean_pay_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from peerstats.functions.amounts import pay_amount

    rows = _reports(spark, source_dir).select("report_id", "exported_at", "overall_pay").dropDuplicates(
        ["report_id", "exported_at"]
    )
    return rows.withColumn("pay", pay_amount(F.col("overall_pay")))


def canonicalize_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    from peerstats.functions.categories import DEPARTMENT_RULES, add_subject_column

    names = _reports(spark, source_dir).select("department").distinct()
    return add_subject_column(names, "department", "department_clean", DEPARTMENT_RULES)


def canonicalize_departments_broad(spark: SparkSession, source_dir: str) -> DataFrame:
    from peerstats.functions.categories import DEPARTMENT_RULES_BROAD, add_subject_column

    names = _reports(spark, source_dir).select("department").distinct()
    return add_subject_column(names, "department", "department_clean", DEPARTMENT_RULES_BROAD)


def stipends_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned 12-month stipend table, written under the shared folder."""
    return write_table(_clean(spark, source_dir), output_dir(spark, source_dir, "stipends_clean"))


def stipend_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.stipend_rejects(_current(spark, source_dir))


def lw_ratio_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.lw_ratio_profile(_clean(spark, source_dir))


def lw_ratio_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.lw_ratio_profile_approx(_clean(spark, source_dir))


def living_wage_by_university(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.living_wage_by_university(_clean(spark, source_dir))


def living_wage_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.living_wage_benchmark(stipends.living_wage_by_university(_clean(spark, source_dir)))


def department_lw_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.department_lw_summary(_clean(spark, source_dir))


def department_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.department_benchmark(_clean(spark, source_dir))


def university_pay_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.university_pay_summary(_clean(spark, source_dir))


def lw_ratio_by_academic_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.lw_ratio_by(_clean(spark, source_dir), "academic_year")


def lw_ratio_by_program_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.lw_ratio_by(_clean(spark, source_dir), "program_year")


def lw_ratio_by_university_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.lw_ratio_by_university_year(_clean(spark, source_dir))


def focal_lw_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.focal_lw_percentile(stipends.living_wage_by_university(_clean(spark, source_dir)))


def department_lw_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.department_lw_gap(_clean(spark, source_dir))


def university_lw_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.university_lw_trend(_clean(spark, source_dir))


def university_lw_quartiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.university_lw_quartiles_approx(_clean(spark, source_dir))


def trim_lw_ratio_by_quantile(spark: SparkSession, source_dir: str) -> DataFrame:
    return stipends.trim_lw_ratio_by_quantile(_current(spark, source_dir))


def university_name_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    from peerstats.operators.clusters import name_clusters

    return name_clusters(_reports(spark, source_dir), "university")


def stipends_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned stipend table as CSV and read the folder back."""
    from pyspark.sql import types as T

    path = output_dir(spark, source_dir, "stipends_csv")
    csv_io.write_csv(_clean(spark, source_dir), path)
    schema = T.StructType(
        [
            T.StructField(c, T.DoubleType() if c in ("overall_pay", "lw_ratio") else T.StringType())
            for c in stipends.CLEAN_COLUMNS
        ]
    )
    return csv_io.read_csv_back(spark, path, schema)


# ---------------------------------------------------------------- fees


def clean_fee_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return fees.clean_fee_amount(_reports(spark, source_dir))


def fees_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned fee table, written under the shared folder."""
    return write_table(_fees_clean(spark, source_dir), output_dir(spark, source_dir, "fees_clean"))


def fee_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return fees.fee_profile(_fees_clean(spark, source_dir))


def fees_by_university(spark: SparkSession, source_dir: str) -> DataFrame:
    return fees.fees_by_university(_fees_clean(spark, source_dir))


def focal_fee_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return fees.focal_fee_lookup(fees.fees_by_university(_fees_clean(spark, source_dir)))


def fee_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return fees.fee_rejects(_current(spark, source_dir))


def fee_share_of_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    return fees.fee_share_of_pay(_fees_clean(spark, source_dir))


def fee_vs_living_wage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean living-wage ratio beside mean fee, both from one pass over the reports."""
    used = [c for c in STIPEND_COLUMNS if c not in ("gross_pay_9m", "gross_pay_3m", "comments", "submitted_at", "exported_at")]
    current = _current(spark, source_dir).select(*used).checkpoint()
    return fees.fee_vs_living_wage(
        stipends.living_wage_by_university(stipends.stipends_clean(current)),
        fees.fees_by_university(fees.fees_clean(current)),
    )


def trim_fees_by_quantile(spark: SparkSession, source_dir: str) -> DataFrame:
    return fees.trim_fees_by_quantile(_current(spark, source_dir))


def fee_basis_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    return fees.fee_basis_mixture(_current(spark, source_dir))


def fee_basis_by_university(spark: SparkSession, source_dir: str) -> DataFrame:
    return fees.fee_basis_by_university(_current(spark, source_dir))


# ---------------------------------------------------------------- peers and living wages


def peer_fee_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return peers.peer_fee_benchmark(read_table(spark, source_dir, SCHOOL_FEES))


def peer_fee_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return peers.peer_fee_by_state(read_table(spark, source_dir, SCHOOL_FEES))


def peer_fee_waiver_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return peers.peer_fee_waiver_summary(read_table(spark, source_dir, SCHOOL_FEES))


def institution_living_wage_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    return living_wage.institution_living_wage_ratios(
        read_table(spark, source_dir, STIPEND_CLASSES), read_table(spark, source_dir, LIVING_WAGES)
    )


def focal_living_wage_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return living_wage.focal_living_wage_ratio(institution_living_wage_ratios(spark, source_dir))


def computed_living_wage_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The peer benchmark with the focal ratio computed from its stipend classes."""
    peer_ratios = living_wage_by_university(spark, source_dir)
    return stipends.computed_living_wage_benchmark(peer_ratios, focal_living_wage_ratio(spark, source_dir))


def lw_ratio_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Living-wage ratios of the cleaned reports per state of the institution."""
    return stipends.lw_ratio_by_state(_clean(spark, source_dir), read_table(spark, source_dir, UNIVERSITIES))


def living_wage_gap_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """What it would cost each institution to lift all stipends to the living wage."""
    return living_wage.living_wage_gap_cost(
        read_table(spark, source_dir, STIPEND_CLASSES), read_table(spark, source_dir, LIVING_WAGES)
    )


def lw_ratio_after_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peer schools' living-wage ratios before and after fees."""
    return living_wage.lw_ratio_after_fees(
        institution_living_wage_ratios(spark, source_dir), read_table(spark, source_dir, SCHOOL_FEES)
    )


def subject_adjusted_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Universities compared at equal mix of subjects and years."""
    return stipends.subject_adjusted_ratios(_clean(spark, source_dir))


def offer_standing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentile of every reported stipend within its university and its subject."""
    return stipends.offer_standing(_current(spark, source_dir))


def expected_stipend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pay to expect for every reported 12-month stipend; the model stays under the shared folder, for new offers."""
    return offers.expected_stipend(_current(spark, source_dir), output_dir(spark, source_dir, "pay_model"))


def comparison_schools(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten institutions most like each one, per year, with their living-wage ratios."""
    return comparisons.comparison_schools(institution_living_wage_ratios(spark, source_dir))


# ---------------------------------------------------------------- reliability


def university_ratios_shrunk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean ratios of all universities, those with few reports drawn towards the overall mean."""
    return reliability.university_ratios_shrunk(_clean(spark, source_dir))


def benchmark_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentile of every benchmark row among the peers, with a 95% interval."""
    clean = _clean(spark, source_dir)
    return reliability.benchmark_intervals(clean, stipends.living_wage_by_university(clean))


def reported_ratio_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported ratios beside those that follow from pay and the local living wage."""
    return reliability.reported_ratio_audit(
        _current(spark, source_dir), read_table(spark, source_dir, UNIVERSITIES), read_table(spark, source_dir, LIVING_WAGES)
    )


def university_pay_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of equal living-wage ratio per university, and the changes between them."""
    return reliability.university_pay_shifts(_clean(spark, source_dir))


def snapshot_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance of each export snapshot's ratios from all earlier ones, from a summary kept under the shared folder."""
    summary = reliability.summarise_snapshots(_reports(spark, source_dir), output_dir(spark, source_dir, "snapshot_values"))
    return reliability.snapshot_drift(summary)


def published_ratio_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Living-wage ratios by state, subject and year fit to publish, written under the shared folder."""
    tables = reliability.published_ratio_tables(_clean(spark, source_dir), read_table(spark, source_dir, UNIVERSITIES))
    return write_table(tables, output_dir(spark, source_dir, "published_ratio_tables"))


# ---------------------------------------------------------------- schools


def _school_rents(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return schools.school_rents(
        _survey(spark, source_dir, "rent_text", *columns), read_table(spark, source_dir, RESPONSE_SCHOOLS)
    )


def school_affordability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rent beside reported pay and the living wage, per school and year."""
    return schools.school_affordability(
        _school_rents(spark, source_dir),
        _clean(spark, source_dir),
        read_table(spark, source_dir, UNIVERSITIES),
        read_table(spark, source_dir, LIVING_WAGES),
    )


def enrollment_weighted_rent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical rent per school and year, weighted to real enrolment."""
    return schools.enrollment_weighted_rent(
        _school_rents(spark, source_dir, "status", "stipend_term"), read_table(spark, source_dir, STIPEND_CLASSES)
    )


def survey_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """A weight per survey response that makes answers match real enrolment."""
    responses = _survey(spark, source_dir, "status", "stipend_term")
    placed = schools.at_known_schools(responses, read_table(spark, source_dir, RESPONSE_SCHOOLS))
    return schools.survey_weights(placed, read_table(spark, source_dir, STIPEND_CLASSES))


# ---------------------------------------------------------------- survey


def survey_public_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """The survey table fit to publish, written under the shared folder."""
    answers = _survey(spark, source_dir, "consent", "department", "status", "stipend_term", "rent_text")
    return write_table(survey.survey_public_release(answers), output_dir(spark, source_dir, "survey_public_release"))


def clean_rent_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.clean_rent_amount(_responses(spark, source_dir))


def apply_answer_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.apply_answer_corrections(_responses(spark, source_dir), _corrections(spark, source_dir))


def survey_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed, corrected survey table, written under the shared folder."""
    table = survey.survey_clean_table(_survey(spark, source_dir, *survey.CLEAN_ANSWERS))
    return write_table(table, output_dir(spark, source_dir, "survey_clean"))


def rent_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cohorts(spark, source_dir)


def rent_by_cohort_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.rent_by_cohort_quartiles(_survey(spark, source_dir, "stipend_term", "status", "rent_text"))


def rent_median_by_cohort_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.rent_median_by_cohort_approx(_survey(spark, source_dir, "stipend_term", "status", "rent_text"))


def tidy_cohort_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.tidy_cohort_labels(_responses(spark, source_dir))


def rent_burden(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.rent_burden(_cohorts(spark, source_dir), survey.minimum_stipends(spark))


def rent_burden_vs_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.rent_burden_vs_threshold(rent_burden(spark, source_dir))


def rent_burden_by_wave(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.rent_burden_by_wave(_survey(spark, source_dir, "stipend_term", "status", "rent_text"), survey.minimum_stipends(spark))


def cohort_rent_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.cohort_rent_change(_survey(spark, source_dir, "stipend_term", "status", "rent_text"), survey.minimum_stipends(spark))


def first_four_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.first_k_cohorts(_cohorts(spark, source_dir), 4)


def rent_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.rent_distribution(_survey(spark, source_dir, "rent_text"))


def rent_density_bandwidth(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.rent_density_bandwidth(_survey(spark, source_dir, "rent_text"))


def rent_density_binned(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.rent_density_binned(_survey(spark, source_dir, "rent_text"))


def rent_quantile_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.rent_quantile_profile(_survey(spark, source_dir, "rent_text"))


def rent_by_housing_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.rent_by_housing_type(_survey(spark, source_dir, "housing_type", "rent_text"))


def rent_by_wave(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.rent_by_wave(_survey(spark, source_dir, "rent_text"))


def survey_department_rent(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.survey_department_rent(_survey(spark, source_dir, "department", "rent_text"))


def survey_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.survey_daily_counts(_responses(spark, source_dir))


def survey_row_ordinal(spark: SparkSession, source_dir: str) -> DataFrame:
    return survey.survey_row_ordinal(_responses(spark, source_dir))


# ---------------------------------------------------------------- streaming


def _stream(name: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        from peerstats.streaming import pipelines

        return getattr(pipelines, name)(spark, source_dir, output_dir(spark, source_dir, f"streams/{name}"))

    run.__name__ = name
    run.__doc__ = f"Run the ``{name}`` pipeline over all input that it hasn't read yet, from its own checkpoint."
    return run


stipend_stream_merge = _stream("stipend_stream_merge")
stipend_stream_rejects = _stream("stipend_stream_rejects")
stipend_stream_university_means = _stream("stipend_stream_university_means")
snapshot_changes_stream = _stream("snapshot_changes_stream")
survey_stream_clean = _stream("survey_stream_clean")
survey_daily_counts_stream = _stream("survey_daily_counts_stream")
rent_by_cohort_stream = _stream("rent_by_cohort_stream")


# ---------------------------------------------------------------- full refresh


REFRESH_CONCURRENCY = 4


def report_refresh(spark: SparkSession, source_dir: str, concurrency: int = REFRESH_CONCURRENCY) -> DataFrame:
    """Rebuild every report table from the raw inputs and list what was written.

    The tables are written in dependency levels: the shared intermediate
    tables first (current reports, the corrected survey), then the tables
    derived from them, reading the written copies so that lineage is cut and
    nothing is computed twice.  Tables within a level do not depend on one
    another, so they are submitted as concurrent Spark jobs (up to
    ``concurrency`` at a time) and the scheduler can run their stages side
    by side.  Returns ``(table, path, n_rows)`` per written table.
    """
    from concurrent.futures import ThreadPoolExecutor
    from functools import reduce

    from pyspark.sql import functions as F

    root = output_dir(spark, source_dir, "report")
    written: list[tuple[str, str]] = []

    def level(plans: dict[str, DataFrame]) -> dict[str, DataFrame]:
        paths = {name: f"{root}/{name}" for name in plans}
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            done = {name: pool.submit(write_table, df, paths[name]) for name, df in plans.items()}
            out = {name: future.result() for name, future in done.items()}
        written.extend(paths.items())
        return out

    first = level(
        {
            "current_reports": stipends.current_reports(_reports(spark, source_dir)),
            "survey_clean": survey.survey_clean_table(_survey(spark, source_dir, *survey.CLEAN_ANSWERS)),
            "peer_fee_benchmark": peers.peer_fee_benchmark(read_table(spark, source_dir, SCHOOL_FEES)),
            "institution_living_wage_ratios": living_wage.institution_living_wage_ratios(
                read_table(spark, source_dir, STIPEND_CLASSES), read_table(spark, source_dir, LIVING_WAGES)
            ),
        }
    )
    current, clean_survey = first["current_reports"], first["survey_clean"]
    second = level(
        {
            "stipends_clean": stipends.stipends_clean(current),
            "stipend_rejects": stipends.stipend_rejects(current),
            "fees_clean": fees.fees_clean(current),
            "rent_by_cohort": survey.rent_by_cohort(clean_survey),
            "rent_distribution": survey.rent_distribution(clean_survey),
        }
    )
    clean, fee_table, cohorts = second["stipends_clean"], second["fees_clean"], second["rent_by_cohort"]
    third = level(
        {
            "living_wage_by_university": stipends.living_wage_by_university(clean),
            "lw_ratio_profile": stipends.lw_ratio_profile(clean),
            "department_lw_summary": stipends.department_lw_summary(clean),
            "fees_by_university": fees.fees_by_university(fee_table),
            "fee_profile": fees.fee_profile(fee_table),
            "rent_burden": survey.rent_burden(cohorts, survey.minimum_stipends(spark)),
        }
    )
    peers_lw = third["living_wage_by_university"]
    level(
        {
            "living_wage_benchmark": stipends.living_wage_benchmark(peers_lw),
            "fee_vs_living_wage": fees.fee_vs_living_wage(peers_lw, third["fees_by_university"]),
            "rent_burden_vs_threshold": survey.rent_burden_vs_threshold(third["rent_burden"]),
        }
    )
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "n_rows"
        )
        for name, path in written
    ]
    return reduce(DataFrame.unionByName, counts)
