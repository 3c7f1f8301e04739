"""DuckDB SQL stating what each report query returns, for comparison tests.

Each constant is a complete query over the raw tables registered as views
under their table names.  The SQL is written independently of the Spark
plans: the department rules are the literal rule-by-rule regular-expression
fold, latest versions come from a window, and quantiles from DuckDB's
``quantile_cont``.  DuckDB uses RE2, so the Java character classes are
spelled out (``\\p{L}\\p{Nl}`` for alphabetic, an explicit white-space set).
"""

from __future__ import annotations

from peerstats.functions.categories import DEPARTMENT_RULES, DEPARTMENT_RULES_BROAD, Keyword

_SPACE = r"[ \t\n\x0B\f\r]"
_WHITE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_DECIMAL = "^" + _SPACE + r"*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)" + _SPACE + "*$"


def _num(x: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, '{_DECIMAL}', 1) AS DOUBLE)"


def _rent(x: str) -> str:
    s = f"regexp_replace({x}, '\\$', '', 'g')"
    s = f"regexp_replace({s}, '^([^/]*)/', '\\1')"
    s = f"regexp_replace({s}, '[\\p{{Zs}}\\t]', '', 'g')"
    s = f"regexp_replace({s}, '[\\p{{L}}\\p{{Nl}}]', '', 'g')"
    s = f"regexp_replace({s}, '(?s)^.$', '')"
    return _num(s)


def _pay(x: str) -> str:
    return _num(f"regexp_replace(regexp_replace({x}, '\\p{{P}}', '', 'g'), '\\$', '', 'g')")


def _fee(x: str) -> str:
    return _num(f"regexp_replace(regexp_replace({x}, '^([^$]*)\\$', '\\1'), '^([^,]*),', '\\1')")


def _subject_table(rules, source: str) -> str:
    """``(dep_key, department_clean)`` for each distinct department of ``source``.

    One nested SELECT per rule, each reading the previous result, so the SQL
    grows linearly with the number of rules.
    """
    q = f"(SELECT department AS dep_key, lower(department) AS d FROM (SELECT DISTINCT department FROM {source}))"
    for rule in rules:
        if isinstance(rule, Keyword):
            step = f"CASE WHEN strpos(d, '{rule.keyword}') > 0 THEN '{rule.label}' ELSE d END"
        else:
            step = f"regexp_replace(d, '(?s)^.*pharma*', '{rule.label}')"
        q = f"(SELECT dep_key, {step} AS d FROM {q})"
    return f"(SELECT dep_key, d AS department_clean FROM {q})"


def _band(value: str, qs: str) -> str:
    # Means of short decimals that differ at all differ by far more than
    # 1e-12, so rounding removes only the summation noise of equal means.
    v = f"round({value}, 12)"
    return "(1 + " + " + ".join(f"(round({qs}[{i}], 12) < {v})::INT" for i in (1, 2, 3)) + ")::INT"


def _trailing(x: str) -> str:
    return f"regexp_replace({x}, '{_WHITE}$', '')"


def _trim_white(x: str) -> str:
    return f"regexp_replace({x}, '^{_WHITE}+|{_WHITE}+$', '', 'g')"


def _term(x: str) -> str:
    return _trailing(f"regexp_replace({x}, '^((?s:.*?))stipend(?s:.)', '\\1')")


def _degree(x: str) -> str:
    return _trailing(f"regexp_replace({x}, '^((?s:.*?))student', '\\1')")


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> 'n/a')"


_CURRENT = """current_reports AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY exported_at DESC) AS rn FROM stipend_reports)
  WHERE rn = 1)"""

_CLEAN = f"""{_CURRENT},
clean_base AS (
  SELECT DISTINCT university, department, {_pay('overall_pay')} AS overall_pay, {_num('lw_ratio')} AS lw_ratio,
         academic_year, program_year
  FROM current_reports
  WHERE {_present('gross_pay_12m')} AND {_present('lw_ratio')}
    AND {_num('lw_ratio')} > 0.57 AND {_num('lw_ratio')} < 1.58),
stipends_clean AS (
  SELECT b.university, b.department, b.overall_pay, b.lw_ratio, b.academic_year, b.program_year, s.department_clean
  FROM clean_base b LEFT JOIN {_subject_table(DEPARTMENT_RULES, 'clean_base')} s ON b.department IS NOT DISTINCT FROM s.dep_key)"""

_FEES = f"""{_CURRENT},
fee_base AS (
  SELECT DISTINCT university, department, {_pay('overall_pay')} AS overall_pay, {_num('lw_ratio')} AS lw_ratio,
         academic_year, program_year, {_fee('fees')} AS fees
  FROM current_reports
  WHERE {_present('fees')} AND {_present('lw_ratio')}
    AND {_num('lw_ratio')} > 0.57 AND {_num('lw_ratio')} < 1.58
    AND {_fee('fees')} > 90 AND {_fee('fees')} < 4000),
fees_clean AS (
  SELECT b.*, s.department_clean
  FROM fee_base b LEFT JOIN {_subject_table(DEPARTMENT_RULES_BROAD, 'fee_base')} s ON b.department IS NOT DISTINCT FROM s.dep_key)"""

_LW_BY_UNI = """lw_by_university AS (
  SELECT university, avg(lw_ratio) AS avg_lw_ratio, count(*)::BIGINT AS n FROM stipends_clean
  GROUP BY university HAVING count(*) > 1 AND university <> 'University of Brennick Vale (UBV)')"""

_FEES_BY_UNI = """fees_by_university AS (
  SELECT university, avg(fees) AS avg_fee, count(*)::BIGINT AS n FROM fees_clean GROUP BY university HAVING count(*) > 1)"""

_PROFILE_PROBS = "[" + ", ".join(repr(k / 20) for k in range(1, 21)) + "]"


def _profile(table: str, col: str) -> str:
    return f"""SELECT p.prob, q.qs[p.i] AS value
FROM (SELECT unnest(range(1, 21)) AS i, unnest({_PROFILE_PROBS}::DOUBLE[]) AS prob) p,
     (SELECT quantile_cont({col}, {_PROFILE_PROBS}::DOUBLE[]) AS qs FROM {table}) q"""


_RESPONSES = """responses AS (
  SELECT DISTINCT * FROM survey_responses WHERE response_id IS NOT NULL AND started_at IS NOT NULL)"""

_LATEST_FIX = """latest_fix AS (
  SELECT response_id, question, corrected_value AS value_after, n_corrections FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id, question
                                 ORDER BY corrected_at DESC, corrected_value DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY response_id, question) AS n_corrections
    FROM answer_corrections) WHERE rn = 1)"""

_SURVEY = f"""{_RESPONSES},
{_LATEST_FIX},
survey_clean AS (
  SELECT r.response_id, r.started_at, r.submitted_at,
         CASE WHEN fd.question IS NOT NULL THEN fd.value_after ELSE r.department END AS department,
         CASE WHEN fs.question IS NOT NULL THEN fs.value_after ELSE r.status END AS status,
         CASE WHEN ft.question IS NOT NULL THEN ft.value_after ELSE r.stipend_term END AS stipend_term,
         r.rent_text,
         CASE WHEN fr.question IS NOT NULL THEN {_num('fr.value_after')} ELSE {_rent('r.rent_text')} END AS rent,
         (fd.question IS NOT NULL OR fs.question IS NOT NULL OR ft.question IS NOT NULL OR fr.question IS NOT NULL) AS corrected,
         r.housing_type
  FROM responses r
  LEFT JOIN latest_fix fd ON fd.response_id = r.response_id AND fd.question = 'department'
  LEFT JOIN latest_fix fs ON fs.response_id = r.response_id AND fs.question = 'status'
  LEFT JOIN latest_fix ft ON ft.response_id = r.response_id AND ft.question = 'stipend_term'
  LEFT JOIN latest_fix fr ON fr.response_id = r.response_id AND fr.question = 'rent_text')"""

_COHORTS = """cohorts AS (
  SELECT stipend_term, status, median(rent) AS median_rent, count(*)::BIGINT AS n, stddev_samp(rent) AS sd_rent
  FROM survey_clean WHERE stipend_term IS NOT NULL GROUP BY stipend_term, status)"""

_BURDEN = f"""burden AS (
  SELECT c.stipend_term, c.degree, c.median_rent, c.n, c.sd_rent, m.min_stipend,
         c.median_rent / (m.min_stipend / 12.0) AS rent_ratio,
         c.median_rent / ((m.min_stipend - 2346.0) / 12.0) AS rent_ratio_net
  FROM (SELECT {_term('stipend_term')} AS stipend_term, {_degree('status')} AS degree, median_rent, n, sd_rent FROM cohorts) c
  JOIN (SELECT stipend_term, degree, min_stipend::DOUBLE AS min_stipend
        FROM (VALUES ('12 month', 'Doctoral', 27377), ('12 month', 'Masters', 22233),
                     ('9 month', 'Doctoral', 20525), ('9 month', 'Masters', 16675)) v(stipend_term, degree, min_stipend)) m
    ON c.stipend_term = m.stipend_term AND c.degree = m.degree)"""

_IDENTITY = "SELECT * FROM {t}"

STIPEND_EXPORT_MERGE_SQL = f"WITH {_CURRENT} SELECT * FROM current_reports"

STIPENDS_CLEAN_SQL = f"WITH {_CLEAN} SELECT * FROM stipends_clean"

STIPEND_REJECTS_SQL = f"""WITH {_CURRENT}
SELECT report_id, reason, lw_ratio FROM (
  SELECT report_id, lw_ratio, CASE
    WHEN NOT {_present('gross_pay_12m')} THEN 'no_12m_pay'
    WHEN NOT {_present('lw_ratio')} THEN 'no_lw_ratio'
    WHEN {_num('lw_ratio')} IS NULL THEN 'lw_ratio_unparseable'
    WHEN NOT ({_num('lw_ratio')} > 0.57 AND {_num('lw_ratio')} < 1.58) THEN 'lw_ratio_out_of_range' END AS reason
  FROM current_reports) WHERE reason IS NOT NULL"""

CLEAN_PAY_AMOUNT_SQL = f"""SELECT report_id, exported_at, overall_pay, {_pay('overall_pay')} AS pay
FROM (SELECT DISTINCT report_id, exported_at, overall_pay FROM stipend_reports)"""

CLEAN_FEE_AMOUNT_SQL = f"""SELECT * FROM (
  SELECT report_id, exported_at, fees, {_fee('fees')} AS fee
  FROM (SELECT DISTINCT report_id, exported_at, fees FROM stipend_reports) WHERE {_present('fees')})
WHERE fee IS NOT NULL AND NOT isnan(fee)"""

CANONICALIZE_DEPARTMENTS_SQL = (
    f"SELECT dep_key AS department, department_clean FROM {_subject_table(DEPARTMENT_RULES, 'stipend_reports')}"
)

CANONICALIZE_DEPARTMENTS_BROAD_SQL = (
    f"SELECT dep_key AS department, department_clean FROM {_subject_table(DEPARTMENT_RULES_BROAD, 'stipend_reports')}"
)

LW_RATIO_PROFILE_SQL = f"WITH {_CLEAN} {_profile('stipends_clean', 'lw_ratio')}"

LIVING_WAGE_BY_UNIVERSITY_SQL = f"WITH {_CLEAN}, {_LW_BY_UNI} SELECT * FROM lw_by_university"

LIVING_WAGE_BENCHMARK_SQL = f"""WITH {_CLEAN}, {_LW_BY_UNI},
q AS (SELECT quantile_cont(avg_lw_ratio, [0.25, 0.5, 0.75]) AS qs FROM lw_by_university),
rows_ AS (
  SELECT university, avg_lw_ratio, n, false AS is_focal FROM lw_by_university
  UNION ALL SELECT 'University of Brennick Vale (UBV)', 0.986::DOUBLE, NULL::BIGINT, true)
SELECT r.*, q.qs[1] AS q25, q.qs[2] AS q50, q.qs[3] AS q75, {_band('r.avg_lw_ratio', 'q.qs')} AS band
FROM rows_ r, q"""

DEPARTMENT_LW_SUMMARY_SQL = f"""WITH {_CLEAN}
SELECT department_clean, count(*)::BIGINT AS n, avg(lw_ratio) AS avg_lw_ratio,
       quantile_cont(lw_ratio, 0.25) AS q25, quantile_cont(lw_ratio, 0.5) AS median_lw_ratio,
       quantile_cont(lw_ratio, 0.75) AS q75
FROM stipends_clean GROUP BY department_clean"""

DEPARTMENT_BENCHMARK_SQL = f"""WITH {_CLEAN},
g AS (SELECT department_clean, university, avg(lw_ratio) AS avg_lw_ratio, count(*)::BIGINT AS n
      FROM stipends_clean WHERE university IS NOT NULL GROUP BY department_clean, university HAVING count(*) > 1),
q AS (SELECT department_clean, quantile_cont(avg_lw_ratio, [0.25, 0.5, 0.75]) AS qs FROM g GROUP BY department_clean)
SELECT g.*, q.qs[1] AS q25, q.qs[2] AS q50, q.qs[3] AS q75, {_band('g.avg_lw_ratio', 'q.qs')} AS band
FROM g JOIN q ON g.department_clean IS NOT DISTINCT FROM q.department_clean"""

UNIVERSITY_PAY_SUMMARY_SQL = f"""WITH {_CLEAN}
SELECT university, count(*)::BIGINT AS n, median(overall_pay) AS median_pay, median(lw_ratio) AS median_lw_ratio,
       min(lw_ratio) AS min_lw_ratio, max(lw_ratio) AS max_lw_ratio
FROM stipends_clean GROUP BY university"""

LW_RATIO_BY_ACADEMIC_YEAR_SQL = f"""WITH {_CLEAN}
SELECT academic_year, count(*)::BIGINT AS n, avg(lw_ratio) AS avg_lw_ratio, median(lw_ratio) AS median_lw_ratio
FROM stipends_clean GROUP BY academic_year"""

LW_RATIO_BY_PROGRAM_YEAR_SQL = f"""WITH {_CLEAN}
SELECT program_year, count(*)::BIGINT AS n, avg(lw_ratio) AS avg_lw_ratio, median(lw_ratio) AS median_lw_ratio
FROM stipends_clean GROUP BY program_year"""

LW_RATIO_BY_UNIVERSITY_YEAR_SQL = f"""WITH {_CLEAN}
SELECT university, academic_year, count(*)::BIGINT AS n, avg(lw_ratio) AS avg_lw_ratio, median(lw_ratio) AS median_lw_ratio
FROM stipends_clean GROUP BY university, academic_year"""

FOCAL_LW_PERCENTILE_SQL = f"""WITH {_CLEAN}, {_LW_BY_UNI}
SELECT 'University of Brennick Vale (UBV)' AS university, 0.986::DOUBLE AS lw_ratio, count(*)::BIGINT AS n_peers,
       count(*) FILTER (WHERE avg_lw_ratio < 0.986)::BIGINT AS n_below,
       count(*) FILTER (WHERE avg_lw_ratio = 0.986)::BIGINT AS n_equal,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE avg_lw_ratio < 0.986)
            + 0.5 * count(*) FILTER (WHERE avg_lw_ratio = 0.986)) / count(*) END AS percentile
FROM lw_by_university"""

DEPARTMENT_LW_GAP_SQL = f"""WITH {_CLEAN},
o AS (SELECT median(lw_ratio) AS overall_median FROM stipends_clean)
SELECT department_clean, count(*)::BIGINT AS n, median(lw_ratio) AS median_lw_ratio,
       any_value(o.overall_median) AS overall_median, median(lw_ratio) - any_value(o.overall_median) AS gap
FROM stipends_clean, o GROUP BY department_clean"""

UNIVERSITY_LW_TREND_SQL = f"""WITH {_CLEAN},
y AS (SELECT university, TRY_CAST(regexp_extract(academic_year, '([0-9]{{4}})', 1) AS INT) AS start_year, lw_ratio
      FROM stipends_clean),
g AS (SELECT university, start_year, avg(lw_ratio) AS avg_lw_ratio, count(*) AS n FROM y
      WHERE university IS NOT NULL AND start_year IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT university, min(start_year) AS first_year, max(start_year) AS last_year, count(*)::BIGINT AS n_years,
       arg_min(avg_lw_ratio, start_year) AS first_avg_lw_ratio, arg_max(avg_lw_ratio, start_year) AS last_avg_lw_ratio,
       arg_max(avg_lw_ratio, start_year) - arg_min(avg_lw_ratio, start_year) AS change
FROM g GROUP BY university HAVING count(*) >= 2"""

TRIM_LW_RATIO_BY_QUANTILE_SQL = f"""WITH {_CURRENT},
r AS (SELECT report_id, {_num('lw_ratio')} AS lw_ratio FROM current_reports
      WHERE {_present('gross_pay_12m')} AND {_num('lw_ratio')} IS NOT NULL),
b AS (SELECT quantile_cont(lw_ratio, 0.05) AS lo, quantile_cont(lw_ratio, 0.95) AS hi FROM r)
SELECT r.report_id, r.lw_ratio, b.lo, b.hi FROM r, b WHERE r.lw_ratio > b.lo AND r.lw_ratio < b.hi"""

FEES_CLEAN_SQL = f"WITH {_FEES} SELECT * FROM fees_clean"

FEE_PROFILE_SQL = f"WITH {_FEES} {_profile('fees_clean', 'fees')}"

FEES_BY_UNIVERSITY_SQL = f"WITH {_FEES}, {_FEES_BY_UNI} SELECT * FROM fees_by_university"

FOCAL_FEE_LOOKUP_SQL = (
    f"WITH {_FEES}, {_FEES_BY_UNI} SELECT * FROM fees_by_university "
    "WHERE university = 'University of Brennick Vale (UBV)'"
)

FEE_REJECTS_SQL = f"""WITH {_CURRENT}
SELECT report_id, reason, fees FROM (
  SELECT report_id, fees, CASE
    WHEN NOT {_present('fees')} THEN 'no_fee'
    WHEN {_fee('fees')} IS NULL THEN 'fee_unparseable'
    WHEN NOT {_present('lw_ratio')} THEN 'no_lw_ratio'
    WHEN {_num('lw_ratio')} IS NULL THEN 'lw_ratio_unparseable'
    WHEN NOT ({_num('lw_ratio')} > 0.57 AND {_num('lw_ratio')} < 1.58) THEN 'lw_ratio_out_of_range'
    WHEN NOT ({_fee('fees')} > 90 AND {_fee('fees')} < 4000) THEN 'fee_out_of_range' END AS reason
  FROM current_reports) WHERE reason IS NOT NULL"""

FEE_SHARE_OF_PAY_SQL = f"""WITH {_FEES}
SELECT university, count(*)::BIGINT AS n, median(fees / overall_pay) AS median_share
FROM fees_clean WHERE overall_pay IS NOT NULL AND overall_pay > 0 GROUP BY university"""

FEE_VS_LIVING_WAGE_SQL = f"""WITH {_CLEAN}, {_LW_BY_UNI}, {_FEES.replace(_CURRENT + ',', '', 1)}, {_FEES_BY_UNI}
SELECT l.university, l.avg_lw_ratio, l.n AS n_lw, f.avg_fee, f.n AS n_fee
FROM lw_by_university l JOIN fees_by_university f ON l.university = f.university"""

TRIM_FEES_BY_QUANTILE_SQL = f"""WITH {_CURRENT},
f AS (SELECT * FROM (SELECT report_id, {_fee('fees')} AS fee FROM current_reports WHERE {_present('fees')})
      WHERE fee IS NOT NULL AND NOT isnan(fee)),
b AS (SELECT quantile_cont(fee, 0.05) AS lo, quantile_cont(fee, 0.95) AS hi FROM f)
SELECT f.report_id, f.fee, b.lo, b.hi FROM f, b WHERE f.fee > b.lo AND f.fee < b.hi"""

PEER_FEE_BENCHMARK_SQL = """WITH s AS (
  SELECT avg(semester_fee) AS mean_fee, quantile_cont(semester_fee, [0.25, 0.5, 0.75]) AS qs FROM school_fees)
SELECT f.school, f.location, f.semester_fee,
       CASE WHEN f.school = 'University of Brennick Vale' THEN 'yes' WHEN f.school <> 'University of Brennick Vale' THEN 'no' END AS focal_flag,
       s.mean_fee, s.qs[1] AS q25, s.qs[2] AS q50, s.qs[3] AS q75,
       (1 + (s.qs[1] < f.semester_fee)::INT + (s.qs[2] < f.semester_fee)::INT + (s.qs[3] < f.semester_fee)::INT)::INT AS band
FROM school_fees f, s"""

PEER_FEE_WAIVER_SUMMARY_SQL = f"""WITH c AS (
  SELECT semester_fee,
         CASE WHEN waiver IS NULL THEN 'unknown'
              WHEN lower({_trim_white('waiver')}) = 'no' THEN 'none'
              WHEN lower({_trim_white('waiver')}) = 'yes' THEN 'full'
              ELSE 'partial' END AS waiver_class
  FROM school_fees)
SELECT waiver_class, count(*)::BIGINT AS n_schools, count(*) / (SELECT count(*) FROM school_fees) AS share_of_schools,
       count(semester_fee)::BIGINT AS n_fees, avg(semester_fee) AS mean_fee,
       quantile_cont(semester_fee, 0.25) AS q25, quantile_cont(semester_fee, 0.5) AS median_fee,
       quantile_cont(semester_fee, 0.75) AS q75
FROM c GROUP BY waiver_class"""

PEER_FEE_BY_STATE_SQL = f"""SELECT state, count(*)::BIGINT AS n_schools, count(semester_fee)::BIGINT AS n_fees,
       avg(semester_fee) AS mean_fee, median(semester_fee) AS median_fee
FROM (SELECT *, CASE WHEN strpos(location, ',') > 0
                     THEN regexp_replace(regexp_extract(location, '[^,]*$'), '^{_WHITE}+|{_WHITE}+$', '', 'g') END AS state
      FROM school_fees)
GROUP BY state"""

_INSTITUTION = """g AS (
  SELECT institution, location, academic_year, degree, term_months,
         sum(n_students)::BIGINT AS n_students,
         sum(CASE WHEN n_students IS NOT NULL THEN annual_stipend * n_students END) AS total
  FROM stipend_classes GROUP BY ALL),
w AS (
  SELECT location, year, coalesce(max(annual_wage), max(hourly_wage) * 2080) AS living_wage
  FROM living_wages WHERE household = '1 adult, 0 children' GROUP BY location, year),
ratios AS (
  SELECT g.institution, g.location, g.academic_year, g.degree, g.term_months, g.n_students,
         CASE WHEN g.n_students <> 0 THEN g.total / g.n_students END AS weighted_stipend,
         w.living_wage,
         (CASE WHEN g.n_students <> 0 THEN g.total / g.n_students END) / w.living_wage AS lw_ratio
  FROM g LEFT JOIN w ON w.location = g.location
                     AND w.year = TRY_CAST(split_part(g.academic_year, '-', 1) AS INTEGER))"""

INSTITUTION_LIVING_WAGE_RATIOS_SQL = f"WITH {_INSTITUTION} SELECT * FROM ratios"

COMPARISON_SCHOOLS_SQL = f"""WITH {_INSTITUTION},
sized AS (
  SELECT institution, location, academic_year, ln(sum(n_students)) AS x, ln(max(living_wage)) AS y,
         max(lw_ratio) FILTER (degree = 'PhD' AND term_months = 12) AS lw_ratio
  FROM ratios GROUP BY ALL HAVING sum(n_students) > 0 AND max(living_wage) > 0),
s AS (
  SELECT * EXCLUDE (x, y),
         CASE WHEN max(x) OVER v > min(x) OVER v THEN x / stddev_pop(x) OVER v ELSE 0 END AS x,
         CASE WHEN max(y) OVER v > min(y) OVER v THEN y / stddev_pop(y) OVER v ELSE 0 END AS y
  FROM sized WINDOW v AS (PARTITION BY academic_year)),
pairs AS (
  SELECT a.institution, a.location, a.academic_year, b.institution AS peer, b.location AS peer_location,
         sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance, a.lw_ratio, b.lw_ratio AS peer_lw_ratio
  FROM s a JOIN s b ON a.academic_year = b.academic_year AND (a.institution, a.location) <> (b.institution, b.location)),
-- Nearest 40 of each school: enough to hold every tie at the tenth place in the tables compared.
near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY institution, location, academic_year ORDER BY distance) <= 40),
steps AS (
  SELECT *, coalesce(distance - lag(distance) OVER d >= 1e-9, false)::INT AS step
  FROM near WINDOW d AS (PARTITION BY institution, location, academic_year ORDER BY distance, peer, peer_location)),
levels AS (
  SELECT *, sum(step) OVER (PARTITION BY institution, location, academic_year ORDER BY distance, peer, peer_location) AS level FROM steps),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY institution, location, academic_year ORDER BY level, peer, peer_location)::INT AS rank FROM levels)
SELECT institution, location, academic_year, rank, peer, peer_location, distance, lw_ratio, peer_lw_ratio
FROM ranked WHERE rank <= 10"""

FOCAL_LIVING_WAGE_RATIO_SQL = f"""WITH {_INSTITUTION} SELECT * FROM ratios
WHERE institution = 'University of Brennick Vale' AND academic_year = '2020-2021' AND degree = 'PhD' AND term_months = 12"""

CLEAN_RENT_AMOUNT_SQL = f"""WITH {_RESPONSES}
SELECT response_id, rent_text, {_rent('rent_text')} AS rent FROM responses"""

APPLY_ANSWER_CORRECTIONS_SQL = f"""WITH {_RESPONSES}, {_LATEST_FIX},
answers AS (
  SELECT response_id, 'rent_text' AS question, rent_text AS value_before FROM responses
  UNION ALL SELECT response_id, 'stipend_term', stipend_term FROM responses
  UNION ALL SELECT response_id, 'status', status FROM responses
  UNION ALL SELECT response_id, 'department', department FROM responses)
SELECT f.response_id, f.question, a.value_before, f.value_after, f.n_corrections::BIGINT AS n_corrections
FROM latest_fix f JOIN answers a ON a.response_id = f.response_id AND a.question = f.question"""

SURVEY_CLEAN_SQL = f"WITH {_SURVEY} SELECT * EXCLUDE (housing_type) FROM survey_clean"

RENT_BY_COHORT_SQL = f"WITH {_SURVEY}, {_COHORTS} SELECT * FROM cohorts"

RENT_BY_COHORT_QUARTILES_SQL = f"""WITH {_SURVEY}
SELECT stipend_term, status, count(*)::BIGINT AS n, count(rent)::BIGINT AS n_rent,
       quantile_cont(rent, 0.25) AS q25, quantile_cont(rent, 0.5) AS q50, quantile_cont(rent, 0.75) AS q75
FROM survey_clean WHERE stipend_term IS NOT NULL GROUP BY stipend_term, status"""

TIDY_COHORT_LABELS_SQL = f"""SELECT stipend_term, status, {_term('stipend_term')} AS term_label, {_degree('status')} AS degree_label
FROM (SELECT DISTINCT stipend_term, status FROM survey_responses)"""

RENT_BURDEN_SQL = f"WITH {_SURVEY}, {_COHORTS}, {_BURDEN} SELECT * FROM burden"

RENT_BURDEN_VS_THRESHOLD_SQL = f"""WITH {_SURVEY}, {_COHORTS}, {_BURDEN}
SELECT stipend_term, degree, basis, ratio, 0.35::DOUBLE AS threshold, ratio > 0.35::DOUBLE AS exceeds FROM (
  SELECT stipend_term, degree, 'gross' AS basis, rent_ratio AS ratio FROM burden
  UNION ALL SELECT stipend_term, degree, 'net', rent_ratio_net FROM burden)"""

RENT_BURDEN_BY_WAVE_SQL = f"""WITH {_SURVEY},
w AS (SELECT year(started_at AT TIME ZONE 'UTC')::INT AS wave, {_term('stipend_term')} AS stipend_term,
             {_degree('status')} AS degree, rent
      FROM survey_clean WHERE stipend_term IS NOT NULL),
g AS (SELECT wave, stipend_term, degree, count(*)::BIGINT AS n, median(rent) AS median_rent FROM w GROUP BY ALL),
m AS (SELECT stipend_term, degree, min_stipend::DOUBLE AS min_stipend
      FROM (VALUES ('12 month', 'Doctoral', 27377), ('12 month', 'Masters', 22233),
                   ('9 month', 'Doctoral', 20525), ('9 month', 'Masters', 16675)) v(stipend_term, degree, min_stipend))
SELECT g.wave, g.stipend_term, g.degree, g.n, g.median_rent, m.min_stipend,
       g.median_rent / (m.min_stipend / 12.0) AS rent_ratio,
       g.median_rent / ((m.min_stipend - 2346.0) / 12.0) AS rent_ratio_net
FROM g JOIN m ON g.stipend_term = m.stipend_term AND g.degree = m.degree"""

COHORT_RENT_CHANGE_SQL = f"""WITH {_SURVEY},
w AS (SELECT year(started_at AT TIME ZONE 'UTC')::INT AS wave, {_term('stipend_term')} AS stipend_term,
             {_degree('status')} AS degree, rent
      FROM survey_clean WHERE stipend_term IS NOT NULL),
g AS (SELECT wave, stipend_term, degree, count(rent)::BIGINT AS n_rent, median(rent) AS median_rent
      FROM w GROUP BY ALL HAVING wave IS NOT NULL AND count(rent) >= 1),
s AS (SELECT stipend_term, degree, count(*)::BIGINT AS n_waves, min(wave) AS first_wave, max(wave) AS latest_wave,
             arg_min(n_rent, wave) AS first_n_rent, arg_max(n_rent, wave) AS latest_n_rent,
             arg_min(median_rent, wave) AS first_median_rent, arg_max(median_rent, wave) AS latest_median_rent
      FROM g GROUP BY ALL),
m AS (SELECT stipend_term, degree, min_stipend::DOUBLE AS min_stipend
      FROM (VALUES ('12 month', 'Doctoral', 27377), ('12 month', 'Masters', 22233),
                   ('9 month', 'Doctoral', 20525), ('9 month', 'Masters', 16675)) v(stipend_term, degree, min_stipend)),
c AS (SELECT s.*, m.min_stipend,
             CASE WHEN latest_wave > first_wave THEN latest_median_rent - first_median_rent END AS rent_change
      FROM s JOIN m ON s.stipend_term = m.stipend_term AND s.degree = m.degree)
SELECT stipend_term, degree, n_waves, first_wave, latest_wave, first_n_rent, latest_n_rent,
       first_median_rent, latest_median_rent, rent_change, min_stipend, rent_change / (min_stipend / 12.0) AS rent_change_share
FROM c"""

FIRST_FOUR_COHORTS_SQL = f"""WITH {_SURVEY}, {_COHORTS}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY stipend_term ASC NULLS LAST, status ASC NULLS LAST)::BIGINT AS ordinal,
         stipend_term, status, median_rent, n, sd_rent FROM cohorts) WHERE ordinal <= 4"""

RENT_QUANTILE_PROFILE_SQL = f"WITH {_SURVEY} {_profile('survey_clean', 'rent')}"

RENT_BY_HOUSING_TYPE_SQL = f"""WITH {_SURVEY}
SELECT housing_type, count(*)::BIGINT AS n, count(rent)::BIGINT AS n_rent, median(rent) AS median_rent, avg(rent) AS mean_rent
FROM survey_clean GROUP BY housing_type"""

RENT_BY_WAVE_SQL = f"""WITH {_SURVEY}
SELECT year(started_at AT TIME ZONE 'UTC')::INT AS wave, count(*)::BIGINT AS n, count(rent)::BIGINT AS n_rent,
       median(rent) AS median_rent, quantile_cont(rent, 0.25) AS q25, quantile_cont(rent, 0.75) AS q75
FROM survey_clean GROUP BY ALL"""

SURVEY_DEPARTMENT_RENT_SQL = f"""WITH {_SURVEY}
SELECT s.department_clean, count(*)::BIGINT AS n, count(c.rent)::BIGINT AS n_rent, median(c.rent) AS median_rent
FROM survey_clean c LEFT JOIN {_subject_table(DEPARTMENT_RULES, 'survey_clean')} s ON c.department IS NOT DISTINCT FROM s.dep_key
GROUP BY s.department_clean"""

SURVEY_DAILY_COUNTS_SQL = """SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS started,
       count(submitted_at)::BIGINT AS finished, count(CASE WHEN consent = 'Yes' THEN 1 END)::BIGINT AS consented
FROM (SELECT DISTINCT response_id, started_at, submitted_at, consent FROM survey_responses
      WHERE response_id IS NOT NULL AND started_at IS NOT NULL)
GROUP BY ALL"""

SURVEY_ROW_ORDINAL_SQL = """SELECT response_id, started_at, row_number() OVER (ORDER BY started_at, response_id)::BIGINT AS ordinal
FROM (SELECT DISTINCT response_id, started_at FROM survey_responses WHERE response_id IS NOT NULL AND started_at IS NOT NULL)"""

SNAPSHOT_CHANGES_SQL = """WITH p AS (
  SELECT report_id, exported_at, count(*) AS rows_, min(exported_at) OVER (PARTITION BY report_id) AS first_seen
  FROM stipend_reports GROUP BY report_id, exported_at)
SELECT exported_at, sum(rows_)::BIGINT AS n_rows, count(*)::BIGINT AS n_reports,
       count(CASE WHEN exported_at = first_seen THEN 1 END)::BIGINT AS new_reports,
       count(CASE WHEN exported_at <> first_seen THEN 1 END)::BIGINT AS edited_reports,
       (sum(rows_) - count(*))::BIGINT AS repeated_rows
FROM p GROUP BY exported_at"""

STIPEND_DUPLICATE_AUDIT_SQL = """SELECT
  (SELECT count(*) FROM stipend_reports)::BIGINT AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM stipend_reports))::BIGINT AS n_distinct_rows,
  (SELECT count(DISTINCT report_id) FROM stipend_reports)::BIGINT AS n_reports,
  (SELECT count(*) FROM (SELECT report_id FROM stipend_reports GROUP BY report_id HAVING count(DISTINCT exported_at) > 1))::BIGINT AS n_edited_reports,
  (SELECT count(DISTINCT exported_at) FROM stipend_reports)::BIGINT AS n_snapshots,
  (SELECT min(exported_at) FROM stipend_reports) AS first_snapshot,
  (SELECT max(exported_at) FROM stipend_reports) AS last_snapshot"""

_TRACKED = ("university", "department", "overall_pay", "lw_ratio", "academic_year", "program_year",
            "gross_pay_12m", "gross_pay_9m", "gross_pay_3m", "fees", "comments")

REPORT_VERSIONS_SQL = """WITH d AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY report_id, exported_at) AS rn FROM stipend_reports) WHERE rn = 1),
v AS (
  SELECT *, row_number() OVER w AS version, lead(exported_at) OVER w AS valid_to,
  """ + ",\n  ".join(f"lag({c}) OVER w AS prev_{c}" for c in _TRACKED) + """
  FROM d WINDOW w AS (PARTITION BY report_id ORDER BY exported_at))
SELECT report_id, exported_at, version::INT AS version, valid_to, valid_to IS NULL AS is_current,
  CASE WHEN version = 1 THEN []::VARCHAR[] ELSE list_filter([""" + ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END" for c in _TRACKED
) + """], lambda x: x IS NOT NULL) END AS changed
FROM v"""

RENT_DENSITY_BANDWIDTH_SQL = f"""WITH {_SURVEY},
x AS (SELECT response_id, rent FROM survey_clean WHERE rent IS NOT NULL AND isfinite(rent)),
s AS (SELECT count(*)::BIGINT AS n, stddev_samp(rent) AS sd0,
             quantile_cont(rent, 0.75) - quantile_cont(rent, 0.25) AS iqr, arg_min(rent, response_id) AS first_value FROM x),
l AS (SELECT *, CASE WHEN n >= 2 THEN sd0 END AS sd, least(CASE WHEN n >= 2 THEN sd0 END, iqr / 1.34) AS lo0 FROM s)
SELECT n, sd, iqr,
  CASE WHEN n >= 2 THEN 0.9 * (CASE WHEN lo0 <> 0 THEN lo0 WHEN sd <> 0 THEN sd
                                    WHEN abs(first_value) <> 0 THEN abs(first_value) ELSE 1.0 END) * pow(n, -0.2) END AS bandwidth
FROM l"""

RENT_DISTRIBUTION_SQL = f"""WITH {_SURVEY},
x AS (SELECT response_id, rent FROM survey_clean WHERE rent IS NOT NULL AND isfinite(rent)),
s AS (SELECT count(*)::BIGINT AS n, stddev_samp(rent) AS sd, quantile_cont(rent, 0.75) - quantile_cont(rent, 0.25) AS iqr,
             arg_min(rent, response_id) AS first_value, min(rent) AS mn, max(rent) AS mx, median(rent) AS med FROM x),
h AS (SELECT *, 0.9 * (CASE WHEN least(sd, iqr / 1.34) <> 0 THEN least(sd, iqr / 1.34) WHEN sd <> 0 THEN sd
                            WHEN abs(first_value) <> 0 THEN abs(first_value) ELSE 1.0 END) * pow(n, -0.2) AS bw FROM s WHERE n >= 2),
g AS (SELECT i AS grid_index, mn + (i - 1) * (mx - mn) / 511 AS rent, bw, n, med FROM h, range(1, 513) t(i))
SELECT g.grid_index::BIGINT AS grid_index, g.rent,
       sum(exp(-0.5 * pow((g.rent - x.rent) / g.bw, 2))) / (g.n * g.bw * sqrt(2 * pi())) AS density, g.med AS median_rent
FROM g, x GROUP BY g.grid_index, g.rent, g.n, g.bw, g.med"""

LIVING_WAGE_GAP_COST_SQL = f"""WITH {_INSTITUTION},
c AS (
  SELECT c.institution, c.location, c.academic_year, w.living_wage, coalesce(c.n_students, 0) AS n, c.annual_stipend AS s
  FROM stipend_classes c LEFT JOIN w ON w.location = c.location
    AND w.year = TRY_CAST(split_part(c.academic_year, '-', 1) AS INTEGER)),
t AS (
  SELECT institution, location, academic_year, living_wage, sum(n)::BIGINT AS n_students, sum(n * s)::DOUBLE AS payroll,
         CASE WHEN living_wage IS NOT NULL THEN coalesce(sum(n) FILTER (s < living_wage), 0) END::BIGINT AS n_below,
         CASE WHEN living_wage IS NOT NULL THEN coalesce(sum(n * (living_wage - s)) FILTER (s < living_wage), 0) END::DOUBLE AS gap_cost
  FROM c GROUP BY institution, location, academic_year, living_wage)
SELECT *, CASE WHEN payroll <> 0 THEN gap_cost / payroll END AS gap_share FROM t"""

LW_RATIO_AFTER_FEES_SQL = f"""WITH {_INSTITUTION},
f AS (
  SELECT DISTINCT regexp_replace(school, '\\bU\\b', 'University', 'g') AS institution, location,
         CASE WHEN lower({_trim_white('waiver')}) = 'yes' THEN 0.0 ELSE 2 * semester_fee END::DOUBLE AS yearly_fee
  FROM school_fees)
SELECT r.institution, r.location, r.academic_year, f.yearly_fee, r.weighted_stipend, r.living_wage, r.lw_ratio,
       (r.weighted_stipend - f.yearly_fee) / r.living_wage AS lw_ratio_net
FROM ratios r JOIN f ON f.institution = r.institution AND f.location = r.location
WHERE f.yearly_fee IS NOT NULL AND r.degree = 'PhD' AND r.term_months = 12"""

_YEAR_TEXT = _trim_white("split_part(academic_year, '-', 1)")

SUBJECT_ADJUSTED_RATIOS_SQL = f"""WITH {_CLEAN},
e AS (
  SELECT university, lw_ratio, avg(lw_ratio) OVER (PARTITION BY department_clean, {_YEAR_TEXT}) AS expected
  FROM stipends_clean)
SELECT university, count(*)::BIGINT AS n, avg(lw_ratio) AS avg_lw_ratio, avg(expected) AS expected_lw_ratio,
       avg(lw_ratio) / avg(expected) AS adjusted_ratio
FROM e WHERE university IS NOT NULL GROUP BY university HAVING count(*) > 1"""


def _percentile(value: str, group: str) -> str:
    own = f"PARTITION BY {group}, {value}"
    below = f"(rank() OVER (PARTITION BY {group} ORDER BY {value} NULLS LAST) - 1)"
    share = f"100.0 * ({below} + count(*) OVER ({own}) / 2.0) / count({value}) OVER (PARTITION BY {group})"
    return f"CASE WHEN {group} IS NOT NULL AND {value} IS NOT NULL THEN {share} END"


OFFER_STANDING_SQL = f"""WITH {_CURRENT},
kept AS (
  SELECT report_id, university, department, {_pay('overall_pay')} AS overall_pay, {_num('lw_ratio')} AS lw_ratio
  FROM current_reports
  WHERE {_present('gross_pay_12m')} AND {_present('lw_ratio')} AND {_num('lw_ratio')} > 0.57 AND {_num('lw_ratio')} < 1.58),
r AS (
  SELECT k.report_id, k.university, s.department_clean, k.overall_pay, k.lw_ratio
  FROM kept k LEFT JOIN {_subject_table(DEPARTMENT_RULES, 'kept')} s ON k.department IS NOT DISTINCT FROM s.dep_key)
SELECT *, {_percentile('overall_pay', 'university')} AS pay_percentile,
       {_percentile('lw_ratio', 'department_clean')} AS ratio_percentile FROM r"""

_RENTS = f"""{_SURVEY},
rents AS (
  SELECT s.institution, year(c.started_at AT TIME ZONE 'UTC')::INTEGER AS year, c.status, c.stipend_term, c.rent
  FROM survey_clean c JOIN response_schools s ON s.response_id = c.response_id
  WHERE c.rent IS NOT NULL AND s.institution IS NOT NULL)"""


def _plain_name(x: str) -> str:
    return f"regexp_replace({_trim_white(f'lower({x})')}, '(?s)\\s*\\([^()]*\\)$', '')"


SCHOOL_AFFORDABILITY_SQL = f"""WITH {_RENTS}, {_CLEAN}, {_INSTITUTION},
paid AS (SELECT institution, year, count(*)::BIGINT AS n_rents, median(rent) AS median_rent FROM rents GROUP BY ALL),
earned AS (
  SELECT {_plain_name('university')} AS name, {_YEAR_TEXT} AS year, count(*)::BIGINT AS n_reports,
         median(overall_pay) AS median_pay, avg(lw_ratio) AS avg_lw_ratio
  FROM stipends_clean GROUP BY ALL)
SELECT p.institution, p.year, p.n_rents, p.median_rent, coalesce(e.n_reports, 0)::BIGINT AS n_reports, e.median_pay,
       e.avg_lw_ratio, w.living_wage, CASE WHEN e.median_pay <> 0 THEN p.median_rent / (e.median_pay / 12) END AS rent_ratio
FROM paid p
LEFT JOIN earned e ON e.name = {_plain_name('p.institution')} AND e.year = p.year::VARCHAR
LEFT JOIN universities u ON u.institution = p.institution
LEFT JOIN w ON w.location = u.location AND w.year = p.year"""

ENROLLMENT_WEIGHTED_RENT_SQL = f"""WITH {_RENTS},
heads AS (
  SELECT institution, TRY_CAST(split_part(academic_year, '-', 1) AS INTEGER) AS year,
         CASE degree WHEN 'PhD' THEN 'Doctoral student' WHEN 'Masters' THEN 'Masters student' END AS status,
         term_months || ' month stipend.' AS stipend_term, sum(n_students) AS heads
  FROM stipend_classes GROUP BY ALL),
used AS (SELECT r.*, h.heads FROM rents r JOIN heads h USING (institution, year, status, stipend_term) WHERE h.heads > 0),
cells AS (SELECT institution, year, status, stipend_term, heads, median(rent) AS m FROM used GROUP BY ALL),
weighted AS (SELECT institution, year, sum(m * heads) / sum(heads) AS weighted_rent, sum(heads) AS covered FROM cells GROUP BY ALL),
everyone AS (SELECT institution, year, sum(heads) AS all_heads FROM heads GROUP BY ALL)
SELECT u.institution, u.year, count(*)::BIGINT AS n_rents, median(u.rent) AS median_rent, any_value(w.weighted_rent) AS weighted_rent,
       any_value(w.covered / e.all_heads)::DOUBLE AS covered_share
FROM used u JOIN weighted w USING (institution, year) JOIN everyone e USING (institution, year)
GROUP BY u.institution, u.year"""

SURVEY_PUBLIC_RELEASE_SQL = f"""WITH {_SURVEY},
a AS (
  SELECT year(c.started_at AT TIME ZONE 'UTC')::INTEGER AS wave, s.department_clean, c.status, c.stipend_term, c.rent
  FROM survey_clean c JOIN (SELECT DISTINCT response_id FROM survey_responses WHERE consent = 'Yes') y USING (response_id)
  LEFT JOIN {_subject_table(DEPARTMENT_RULES, 'survey_clean')} s ON c.department IS NOT DISTINCT FROM s.dep_key),
b AS (
  SELECT wave, CASE WHEN count(*) OVER (PARTITION BY wave, department_clean, status, stipend_term) >= 5 THEN department_clean END
         AS department_clean, status, stipend_term, rent FROM a)
SELECT * FROM b QUALIFY count(*) OVER (PARTITION BY wave, department_clean, status, stipend_term) >= 5"""


UNIVERSITY_RATIOS_SHRUNK_SQL = f"""WITH {_CLEAN},
g AS (
  SELECT university, count(*)::BIGINT AS n, avg(lw_ratio) AS m, var_pop(lw_ratio) * count(*) AS spread
  FROM stipends_clean WHERE university <> 'University of Brennick Vale (UBV)' GROUP BY university),
t AS (SELECT sum(n) AS n_all, count(*) AS k, sum(n * m) / sum(n) AS mu, sum(spread) AS spread, sum(n * n) AS squares FROM g),
b AS (
  SELECT t.*, t.spread / nullif(t.n_all - t.k, 0) AS within,
         ((SELECT sum(n * (m - t.mu) ** 2) FROM g) / nullif(t.k - 1, 0) - t.spread / nullif(t.n_all - t.k, 0))
         / ((t.n_all - t.squares / t.n_all) / nullif(t.k - 1, 0)) AS between_
  FROM t),
r AS (
  SELECT g.*, b.mu, CASE WHEN b.k < 2 OR b.n_all = b.k THEN NULL WHEN b.between_ <= 0 THEN 0
                         ELSE b.between_ / (b.between_ + b.within / g.n) END AS trust
  FROM g, b)
SELECT university, n, m AS avg_lw_ratio, trust::DOUBLE AS trust, mu + trust * (m - mu) AS adjusted_lw_ratio FROM r"""

REPORTED_RATIO_AUDIT_SQL = f"""WITH {_CURRENT}, {_INSTITUTION},
listed AS (
  SELECT {_plain_name('institution')} AS key, min(location) AS location FROM universities GROUP BY key HAVING count(*) = 1),
r AS (
  SELECT c.report_id, l.location, {_pay('overall_pay')} AS pay, {_num('lw_ratio')} AS lw_ratio,
         CASE WHEN regexp_full_match({_YEAR_TEXT}, '[0-9]{{4}}') THEN {_YEAR_TEXT}::INTEGER END AS start
  FROM current_reports c LEFT JOIN listed l ON l.key = {_plain_name('c.university')}
  WHERE {_present('gross_pay_12m')})
SELECT r.report_id, r.location, r.pay, r.lw_ratio, w.year::INTEGER AS wage_year, w.living_wage,
       r.pay / nullif(w.living_wage, 0) AS computed_ratio, r.lw_ratio - r.pay / nullif(w.living_wage, 0) AS difference
FROM r LEFT JOIN w ON w.location = r.location AND w.year <= r.start
QUALIFY row_number() OVER (PARTITION BY r.report_id ORDER BY w.year DESC NULLS LAST) = 1"""

_REGISTRY = {
    "stipend_export_merge": STIPEND_EXPORT_MERGE_SQL,
    "stipend_stream_merge": STIPEND_EXPORT_MERGE_SQL,
    "stipends_clean": STIPENDS_CLEAN_SQL,
    "stipends_csv_export": STIPENDS_CLEAN_SQL,
    "stipend_rejects": STIPEND_REJECTS_SQL,
    "stipend_stream_rejects": STIPEND_REJECTS_SQL,
    "clean_pay_amount": CLEAN_PAY_AMOUNT_SQL,
    "clean_fee_amount": CLEAN_FEE_AMOUNT_SQL,
    "canonicalize_departments": CANONICALIZE_DEPARTMENTS_SQL,
    "canonicalize_departments_broad": CANONICALIZE_DEPARTMENTS_BROAD_SQL,
    "lw_ratio_profile": LW_RATIO_PROFILE_SQL,
    "living_wage_by_university": LIVING_WAGE_BY_UNIVERSITY_SQL,
    "stipend_stream_university_means": LIVING_WAGE_BY_UNIVERSITY_SQL,
    "living_wage_benchmark": LIVING_WAGE_BENCHMARK_SQL,
    "department_lw_summary": DEPARTMENT_LW_SUMMARY_SQL,
    "department_benchmark": DEPARTMENT_BENCHMARK_SQL,
    "university_pay_summary": UNIVERSITY_PAY_SUMMARY_SQL,
    "lw_ratio_by_academic_year": LW_RATIO_BY_ACADEMIC_YEAR_SQL,
    "lw_ratio_by_program_year": LW_RATIO_BY_PROGRAM_YEAR_SQL,
    "trim_lw_ratio_by_quantile": TRIM_LW_RATIO_BY_QUANTILE_SQL,
    "lw_ratio_by_university_year": LW_RATIO_BY_UNIVERSITY_YEAR_SQL,
    "focal_lw_percentile": FOCAL_LW_PERCENTILE_SQL,
    "department_lw_gap": DEPARTMENT_LW_GAP_SQL,
    "university_lw_trend": UNIVERSITY_LW_TREND_SQL,
    "fees_clean": FEES_CLEAN_SQL,
    "fee_profile": FEE_PROFILE_SQL,
    "fees_by_university": FEES_BY_UNIVERSITY_SQL,
    "focal_fee_lookup": FOCAL_FEE_LOOKUP_SQL,
    "fee_rejects": FEE_REJECTS_SQL,
    "fee_share_of_pay": FEE_SHARE_OF_PAY_SQL,
    "fee_vs_living_wage": FEE_VS_LIVING_WAGE_SQL,
    "trim_fees_by_quantile": TRIM_FEES_BY_QUANTILE_SQL,
    "peer_fee_benchmark": PEER_FEE_BENCHMARK_SQL,
    "peer_fee_by_state": PEER_FEE_BY_STATE_SQL,
    "institution_living_wage_ratios": INSTITUTION_LIVING_WAGE_RATIOS_SQL,
    "focal_living_wage_ratio": FOCAL_LIVING_WAGE_RATIO_SQL,
    "living_wage_gap_cost": LIVING_WAGE_GAP_COST_SQL,
    "lw_ratio_after_fees": LW_RATIO_AFTER_FEES_SQL,
    "subject_adjusted_ratios": SUBJECT_ADJUSTED_RATIOS_SQL,
    "offer_standing": OFFER_STANDING_SQL,
    "comparison_schools": COMPARISON_SCHOOLS_SQL,
    "university_ratios_shrunk": UNIVERSITY_RATIOS_SHRUNK_SQL,
    "reported_ratio_audit": REPORTED_RATIO_AUDIT_SQL,
    "school_affordability": SCHOOL_AFFORDABILITY_SQL,
    "enrollment_weighted_rent": ENROLLMENT_WEIGHTED_RENT_SQL,
    "survey_public_release": SURVEY_PUBLIC_RELEASE_SQL,
    "clean_rent_amount": CLEAN_RENT_AMOUNT_SQL,
    "apply_answer_corrections": APPLY_ANSWER_CORRECTIONS_SQL,
    "survey_clean": SURVEY_CLEAN_SQL,
    "survey_stream_clean": SURVEY_CLEAN_SQL,
    "rent_by_cohort": RENT_BY_COHORT_SQL,
    "rent_by_cohort_stream": RENT_BY_COHORT_SQL,
    "rent_by_cohort_quartiles": RENT_BY_COHORT_QUARTILES_SQL,
    "tidy_cohort_labels": TIDY_COHORT_LABELS_SQL,
    "rent_burden": RENT_BURDEN_SQL,
    "rent_burden_vs_threshold": RENT_BURDEN_VS_THRESHOLD_SQL,
    "first_four_cohorts": FIRST_FOUR_COHORTS_SQL,
    "rent_quantile_profile": RENT_QUANTILE_PROFILE_SQL,
    "rent_by_housing_type": RENT_BY_HOUSING_TYPE_SQL,
    "rent_by_wave": RENT_BY_WAVE_SQL,
    "rent_burden_by_wave": RENT_BURDEN_BY_WAVE_SQL,
    "cohort_rent_change": COHORT_RENT_CHANGE_SQL,
    "peer_fee_waiver_summary": PEER_FEE_WAIVER_SUMMARY_SQL,
    "survey_department_rent": SURVEY_DEPARTMENT_RENT_SQL,
    "survey_daily_counts": SURVEY_DAILY_COUNTS_SQL,
    "survey_daily_counts_stream": SURVEY_DAILY_COUNTS_SQL,
    "survey_row_ordinal": SURVEY_ROW_ORDINAL_SQL,
    "snapshot_changes": SNAPSHOT_CHANGES_SQL,
    "snapshot_changes_stream": SNAPSHOT_CHANGES_SQL,
    "stipend_duplicate_audit": STIPEND_DUPLICATE_AUDIT_SQL,
    "report_versions": REPORT_VERSIONS_SQL,
    "rent_density_bandwidth": RENT_DENSITY_BANDWIDTH_SQL,
    "rent_distribution": RENT_DISTRIBUTION_SQL,
}


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the raw tables registered as views."""
    return dict(_REGISTRY)
