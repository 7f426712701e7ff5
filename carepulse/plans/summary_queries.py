"""Queries over precomputed monthly summary rows (``visit_summaries``).

Rows are judged one at a time by the two quality rules unless a query says
otherwise; the high-count threshold is the exact 0.99 percentile of all
non-null counts of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators import checks as C
from carepulse.operators import quality as Q
from carepulse.operators import report as R
from carepulse.sources.tables import read_encounters, read_visit_summaries

# Months the summary rows are expected to cover.
COVERED_FIRST_MONTH = "2023-01"
COVERED_LAST_MONTH = "2025-12"


def flag_negative_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows with a negative total cost, tagged ``negative_cost``."""
    return Q.flag_negative_costs(read_visit_summaries(spark, data_dir))


def flag_high_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows whose count is strictly above the global 99th percentile."""
    return Q.flag_high_counts(read_visit_summaries(spark, data_dir))


def high_count_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact interpolated threshold of the high-count rule and its printed value."""
    return Q.high_count_threshold(read_visit_summaries(spark, data_dir))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the high-count rule flags at percentiles 0.5, 0.9, 0.95 and 0.99."""
    return Q.threshold_sensitivity(read_visit_summaries(spark, data_dir))


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per summary row and failed rule."""
    return Q.rule_hits(read_visit_summaries(spark, data_dir))


def quality_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing a rule, with all reasons sorted and joined by '; '."""
    return Q.quality_flagged(read_visit_summaries(spark, data_dir))


def quality_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing both rules."""
    return Q.quality_cleaned(read_visit_summaries(spark, data_dir))


def quality_flagged_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per failing patient, facility and month, reasons merged over its rows."""
    return Q.quality_flagged_by_key(read_visit_summaries(spark, data_dir))


def quality_cleaned_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose key has no failing row anywhere."""
    return Q.quality_cleaned_by_key(read_visit_summaries(spark, data_dir))


def flag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reason string: rows carrying it exactly and rows containing its first reason."""
    return R.flag_breakdown(Q.quality_flagged(read_visit_summaries(spark, data_dir)))


def report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct patients and facilities, and months covered."""
    return R.report_overview(read_visit_summaries(spark, data_dir))


def report_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, count, mean, min and max of summary cost (NaN as null)."""
    return R.report_costs(read_visit_summaries(spark, data_dir))


def report_costs_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost statistics printed as in the run report."""
    return R.report_costs_text(read_visit_summaries(spark, data_dir))


def report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input, cleaned, flagged and per-rule counts."""
    return R.report_quality(read_visit_summaries(spark, data_dir))


def month_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: rows, patients, encounters and flagged rows."""
    return R.month_overview(read_visit_summaries(spark, data_dir))


def approx_high_count_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 99th percentile of counts and the exact rows above it."""
    return Q.approx_high_count_threshold(read_visit_summaries(spark, data_dir))


def approx_monthly_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: exact rows and estimated distinct patients (within a few percent)."""
    return Q.approx_monthly_patients(read_visit_summaries(spark, data_dir))


# ---------------------------------------------------------------- checks


def check_value_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict: summary months stay within the covered period and include its first month."""
    months = C.month_range(COVERED_FIRST_MONTH, COVERED_LAST_MONTH)
    return C.check_value_set(read_visit_summaries(spark, data_dir), "year_month", months, COVERED_FIRST_MONTH)


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict: no patient, facility and month occurs twice."""
    return C.check_unique_key(read_visit_summaries(spark, data_dir))


def check_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts: summary encounters fit within distinct raw ids; the quality split conserves rows."""
    from carepulse.operators.summary import monthly_summary

    raw = read_encounters(spark, data_dir)
    visits = read_visit_summaries(spark, data_dir)
    cleaned, flagged = Q.quality_split(visits)
    return C.check_reconciliation(raw, monthly_summary(raw), visits, cleaned, flagged)


# ---------------------------------------------------------------- reference statements
#
# DuckDB statements that state what the queries above return, over the input
# tables registered as views under their own names. Tests compare each query
# with its statement.


def annotated_cte(source: str, percentile: float = 0.99) -> str:
    """``threshold`` and ``annotated`` CTE bodies: rows of ``source`` with ``flag_reason``."""
    p = f"{percentile!r}"
    return f"""threshold AS (
    SELECT quantile_cont(total_encounters, {p}) AS t,
           'high_encounter_count (>' || CAST(round_even(quantile_cont(total_encounters, {p}), 0) AS BIGINT)
           || ', p' || CAST(round_even({p} * 100, 0) AS BIGINT) || ')' AS label
    FROM {source}
),
annotated AS (
    SELECT s.*,
           nullif(concat_ws('; ',
                  CASE WHEN s.total_encounters > t.t THEN t.label END,
                  CASE WHEN s.total_cost < 0 THEN 'negative_cost' END), '') AS flag_reason,
           coalesce(s.total_encounters > t.t, false) AS high,
           coalesce(s.total_cost < 0, false) AS negative
    FROM {source} s, threshold t
)"""


SUMMARY_FIELDS = "patient_id, facility_id, year_month, total_encounters, total_cost, distinct_diagnosis_count"

FLAG_NEGATIVE_COSTS_SQL = f"""SELECT {SUMMARY_FIELDS}, 'negative_cost' AS flag_reason
FROM visit_summaries WHERE total_cost < 0"""

FLAG_HIGH_COUNTS_SQL = f"""WITH {annotated_cte('visit_summaries')}
SELECT {SUMMARY_FIELDS}, (SELECT label FROM threshold) AS flag_reason FROM annotated WHERE high"""

HIGH_COUNT_THRESHOLD_SQL = """SELECT 0.99::DOUBLE AS percentile, quantile_cont(total_encounters, 0.99) AS threshold,
       CAST(round_even(quantile_cont(total_encounters, 0.99), 0) AS BIGINT) AS label_threshold,
       count(total_encounters)::BIGINT AS "values"
FROM visit_summaries"""

THRESHOLD_SENSITIVITY_SQL = " UNION ALL ".join(
    f"""SELECT {p}::DOUBLE AS percentile, t AS threshold,
       (SELECT count(*) FROM visit_summaries WHERE total_encounters > t)::BIGINT AS flagged_rows
FROM (SELECT quantile_cont(total_encounters, {p}) AS t FROM visit_summaries)"""
    for p in (0.5, 0.9, 0.95, 0.99)
)

RULE_HITS_SQL = f"""SELECT * FROM ({FLAG_NEGATIVE_COSTS_SQL})
UNION ALL
SELECT * FROM ({FLAG_HIGH_COUNTS_SQL})"""

QUALITY_FLAGGED_SQL = f"""WITH {annotated_cte('visit_summaries')}
SELECT {SUMMARY_FIELDS}, flag_reason FROM annotated WHERE flag_reason IS NOT NULL"""

QUALITY_CLEANED_SQL = f"""WITH {annotated_cte('visit_summaries')}
SELECT {SUMMARY_FIELDS} FROM annotated WHERE flag_reason IS NULL"""

QUALITY_CLEANED_BY_KEY_SQL = f"""WITH {annotated_cte('visit_summaries')},
failing AS (SELECT DISTINCT patient_id, facility_id, year_month FROM annotated WHERE flag_reason IS NOT NULL)
SELECT {SUMMARY_FIELDS} FROM visit_summaries v
WHERE NOT EXISTS (
    SELECT 1 FROM failing f
    WHERE f.patient_id IS NOT DISTINCT FROM v.patient_id
      AND f.facility_id IS NOT DISTINCT FROM v.facility_id
      AND f.year_month IS NOT DISTINCT FROM v.year_month)"""

FLAG_BREAKDOWN_SQL = f"""WITH {annotated_cte('visit_summaries')},
flagged AS (SELECT flag_reason FROM annotated WHERE flag_reason IS NOT NULL),
reasons AS (
    SELECT flag_reason, trim(split_part(flag_reason, ';', 1)) AS first_reason, count(*)::BIGINT AS exact_count
    FROM flagged GROUP BY flag_reason
)
SELECT r.flag_reason, r.first_reason, r.exact_count,
       (SELECT count(*) FROM flagged f WHERE contains(f.flag_reason, r.first_reason))::BIGINT AS first_reason_count
FROM reasons r"""

REPORT_OVERVIEW_SQL = """SELECT count(*)::BIGINT AS summary_rows,
       count(DISTINCT patient_id)::BIGINT AS distinct_patients,
       count(DISTINCT facility_id)::BIGINT AS distinct_facilities,
       coalesce((SELECT string_agg(year_month, ', ' ORDER BY year_month)
                 FROM (SELECT DISTINCT year_month FROM visit_summaries WHERE year_month IS NOT NULL)), '') AS months
FROM visit_summaries"""

REPORT_COSTS_SQL = """SELECT coalesce(sum(c), 0)::DOUBLE AS total_cost_sum, count(c)::BIGINT AS cost_rows,
       (sum(c) / nullif(count(c), 0))::DOUBLE AS mean_cost, min(c) AS min_cost, max(c) AS max_cost
FROM (SELECT CASE WHEN isnan(total_cost) THEN NULL ELSE total_cost END AS c FROM visit_summaries)"""

REPORT_COSTS_TEXT_SQL = f"""SELECT format('{{:,}}', (SELECT count(*) FROM visit_summaries)) AS summary_rows,
       coalesce(format('{{:,.2f}}', total_cost_sum), 'nan') AS total_cost_sum,
       coalesce(format('{{:,.2f}}', mean_cost), 'nan') AS mean_cost,
       coalesce(format('{{:,.2f}}', min_cost), 'nan') AS min_cost,
       coalesce(format('{{:,.2f}}', max_cost), 'nan') AS max_cost
FROM ({REPORT_COSTS_SQL})"""

REPORT_QUALITY_SQL = f"""WITH {annotated_cte('visit_summaries')}
SELECT count(*)::BIGINT AS input_rows,
       count(*) FILTER (WHERE NOT negative AND NOT high)::BIGINT AS cleaned_rows,
       count(*) FILTER (WHERE negative OR high)::BIGINT AS flagged_rows,
       count(*) FILTER (WHERE negative)::BIGINT AS negative_cost_rows,
       count(*) FILTER (WHERE high)::BIGINT AS high_count_rows,
       count(*) FILTER (WHERE negative AND high)::BIGINT AS both_rows
FROM annotated"""

MONTH_OVERVIEW_SQL = f"""WITH {annotated_cte('visit_summaries')}
SELECT year_month, count(*)::BIGINT AS summary_rows, count(DISTINCT patient_id)::BIGINT AS distinct_patients,
       coalesce(sum(total_encounters), 0)::BIGINT AS encounters,
       count(*) FILTER (WHERE flag_reason IS NOT NULL)::BIGINT AS flagged_rows
FROM annotated GROUP BY year_month"""

CHECK_VALUE_SET_SQL = """SELECT 'months_in_range' AS "check", observed, includes_first,
       observed = 0 AND includes_first AS passed
FROM (
    SELECT count(*) FILTER (WHERE year_month IS NULL OR year_month NOT IN (
               SELECT strftime(DATE '2023-01-01' + to_months(m::INTEGER), '%Y-%m') FROM range(36) t(m)))::BIGINT AS observed,
           coalesce(bool_or(year_month = '2023-01'), false) AS includes_first
    FROM visit_summaries
)"""

CHECK_UNIQUE_KEY_SQL = """SELECT 'unique_key' AS "check", count(*)::BIGINT AS observed, count(*) = 0 AS passed
FROM (SELECT patient_id, facility_id, year_month FROM visit_summaries GROUP BY ALL HAVING count(*) > 1)"""


def _check_reconciliation_sql() -> str:
    from carepulse.plans.encounter_queries import SUMMARY_OF_CURRENT_SQL, current_versions_cte

    return f"""WITH {current_versions_cte('encounters')},
summary AS ({SUMMARY_OF_CURRENT_SQL}),
{annotated_cte('visit_summaries')}
SELECT 'encounters_vs_ids' AS "check",
       (SELECT coalesce(sum(total_encounters), 0) FROM summary)::BIGINT AS observed,
       (SELECT count(DISTINCT encounter_id) FROM encounters)::BIGINT AS expected,
       (SELECT coalesce(sum(total_encounters), 0) FROM summary) <= (SELECT count(DISTINCT encounter_id) FROM encounters) AS passed
UNION ALL
SELECT 'split_conserves_rows', count(*)::BIGINT, (SELECT count(*) FROM visit_summaries)::BIGINT,
       count(*) = (SELECT count(*) FROM visit_summaries)
FROM annotated"""


CHECK_RECONCILIATION_SQL = _check_reconciliation_sql()
