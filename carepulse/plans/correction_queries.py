"""Queries and jobs over late correction batches (``encounter_corrections``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators import corrections as K
from carepulse.operators.quality import with_flag_reason
from carepulse.plans.state import CurrentVersionStore, apply_correction_batches
from carepulse.sources.storage import new_run_dir
from carepulse.sources.tables import read_corrections, read_encounters


def merge_all_batches(
    spark: SparkSession, data_dir: str, keep_summary: bool
) -> CurrentVersionStore:
    """Initialise a store from the raw table and apply every correction batch in order."""
    store = CurrentVersionStore(spark, new_run_dir(spark, "corrections"), keep_summary=keep_summary)
    store.initialize(read_encounters(spark, data_dir))
    apply_correction_batches(store, read_corrections(spark, data_dir))
    return store


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every encounter after merging all correction batches into
    a stored current-version table (commit log records the last batch)."""
    return merge_all_batches(spark, data_dir, keep_summary=False).current()


def refreshed_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summary after all batches, refreshed only where encounters left or entered groups."""
    return merge_all_batches(spark, data_dir, keep_summary=True).summary()


def refreshed_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged groups of the refreshed summary, reasons sorted and joined; stored, as are the cleaned ones."""
    folder = new_run_dir(spark, "refreshed-quality")
    summary = refreshed_monthly_summary(spark, data_dir).persist()  # read for the threshold and for both tables
    annotated = with_flag_reason(summary)
    annotated.where("flag_reason IS NULL").drop("flag_reason").write.mode("overwrite").parquet(f"{folder}/cleaned")
    annotated.where("flag_reason IS NOT NULL").write.mode("overwrite").parquet(f"{folder}/flagged")
    summary.unpersist()
    return spark.read.parquet(f"{folder}/flagged")


def stale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections older than the version already held, which change nothing."""
    return K.stale_corrections(read_encounters(spark, data_dir), read_corrections(spark, data_dir))


def correction_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows, ids touched, new ids and stale rows."""
    return K.correction_merge_counts(read_encounters(spark, data_dir), read_corrections(spark, data_dir))


def correction_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows and the distribution of days between visit date and correction stamp."""
    return K.correction_lag(read_corrections(spark, data_dir))


def summary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary groups whose measures change once all batches are merged, before and after."""
    return K.changed_groups(read_encounters(spark, data_dir), read_corrections(spark, data_dir))


# ---------------------------------------------------------------- reference statements
#
# DuckDB statements that state what the queries above return, over the input
# tables registered as views under their own names. Tests compare each query
# with its statement.


def _correction_sql() -> dict[str, str]:
    from carepulse.plans.encounter_queries import SUMMARY_OF_CURRENT_SQL, current_versions_cte
    from carepulse.plans.summary_queries import annotated_cte

    fields = "encounter_id, patient_id, facility_id, encounter_date, diagnosis_code, cost, updated_at"
    all_versions = f"""all_versions AS (
    SELECT {fields} FROM encounters UNION ALL SELECT {fields} FROM encounter_corrections
)"""
    merged = f"WITH {all_versions},\n{current_versions_cte('all_versions')}"
    refreshed = f"{merged},\nsummary AS ({SUMMARY_OF_CURRENT_SQL})"
    before = current_versions_cte("encounters").replace("current_versions AS", "before_versions AS", 1)
    return {
        "apply": f"{merged}\nSELECT * FROM current_versions",
        "refreshed": f"{refreshed}\nSELECT * FROM summary",
        "flags": f"""{refreshed},
{annotated_cte('summary')}
SELECT patient_id, facility_id, year_month, total_encounters, total_cost, distinct_diagnosis_count, flag_reason
FROM annotated WHERE flag_reason IS NOT NULL""",
        "changes": f"""{refreshed},
{before},
before_summary AS ({SUMMARY_OF_CURRENT_SQL.replace('FROM current_versions', 'FROM before_versions')})
SELECT coalesce(b.patient_id, a.patient_id) AS patient_id,
       coalesce(b.facility_id, a.facility_id) AS facility_id,
       coalesce(b.year_month, a.year_month) AS year_month,
       CASE WHEN b.total_encounters IS NULL THEN 'added' WHEN a.total_encounters IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       b.total_encounters AS before_encounters, a.total_encounters AS after_encounters,
       b.total_cost AS before_cost, a.total_cost AS after_cost,
       b.distinct_diagnosis_count AS before_diagnoses, a.distinct_diagnosis_count AS after_diagnoses
FROM before_summary b FULL OUTER JOIN summary a
  ON b.patient_id IS NOT DISTINCT FROM a.patient_id
 AND b.facility_id IS NOT DISTINCT FROM a.facility_id
 AND b.year_month IS NOT DISTINCT FROM a.year_month
WHERE b.total_encounters IS DISTINCT FROM a.total_encounters
   OR b.total_cost IS DISTINCT FROM a.total_cost
   OR b.distinct_diagnosis_count IS DISTINCT FROM a.distinct_diagnosis_count""",
    }


_STATEMENTS = _correction_sql()
APPLY_CORRECTIONS_SQL = _STATEMENTS["apply"]
REFRESHED_MONTHLY_SUMMARY_SQL = _STATEMENTS["refreshed"]
REFRESHED_QUALITY_FLAGS_SQL = _STATEMENTS["flags"]
SUMMARY_CHANGES_SQL = _STATEMENTS["changes"]

STALE_CORRECTIONS_SQL = """SELECT c.encounter_id, c.updated_at, c.batch_no, h.held_updated_at
FROM encounter_corrections c
JOIN (SELECT encounter_id, max(updated_at) AS held_updated_at FROM encounters GROUP BY encounter_id) h
  ON c.encounter_id = h.encounter_id
WHERE c.updated_at < h.held_updated_at"""

CORRECTION_MERGE_COUNTS_SQL = """WITH held AS (
    SELECT encounter_id, max(updated_at) AS held FROM encounters GROUP BY encounter_id
),
per_batch AS (
    SELECT encounter_id, batch_no, max(updated_at) AS top FROM encounter_corrections GROUP BY encounter_id, batch_no
),
judged AS (
    SELECT c.batch_no, c.encounter_id, c.updated_at,
           h.held,
           (SELECT max(p.top) FROM per_batch p
             WHERE p.encounter_id = c.encounter_id AND p.batch_no < c.batch_no) AS earlier
    FROM encounter_corrections c LEFT JOIN held h USING (encounter_id)
)
SELECT batch_no::INTEGER AS batch_no, count(*)::BIGINT AS rows,
       count(DISTINCT encounter_id)::BIGINT AS distinct_ids,
       count(DISTINCT CASE WHEN held IS NULL AND earlier IS NULL THEN encounter_id END)::BIGINT AS new_ids,
       count(*) FILTER (WHERE updated_at < greatest(held, earlier))::BIGINT AS stale_rows
FROM judged GROUP BY batch_no"""

CORRECTION_LAG_SQL = """SELECT batch_no, count(*)::BIGINT AS rows, count(lag_days)::BIGINT AS dated_rows,
       min(lag_days) AS min_lag_days,
       quantile_cont(lag_days, 0.5) AS median_lag_days,
       quantile_cont(lag_days, 0.9) AS p90_lag_days,
       max(lag_days) AS max_lag_days,
       avg(lag_days) AS mean_lag_days
FROM (
    SELECT batch_no, date_diff('day', encounter_date, CAST(updated_at AS DATE)) AS lag_days
    FROM encounter_corrections
)
GROUP BY batch_no"""
