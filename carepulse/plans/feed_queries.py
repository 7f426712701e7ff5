"""Queries and jobs over the landed extract feed (``encounter_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators import checks as C
from carepulse.operators.summary import summarize_current
from carepulse.operators.versions import latest_version
from carepulse.plans.ingest import FEED_OUTPUT_COLUMNS, FeedIngest
from carepulse.schema import RAW_COLUMNS
from carepulse.sources import landing as L
from carepulse.sources.storage import new_run_dir
from carepulse.sources.tables import read_feed


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and validate landed lines, append the valid ones to a new raw table
    (quarantining the rest and logging the loaded files) and return the appended rows."""
    ingest = FeedIngest(spark, new_run_dir(spark, "feed-ingest"))
    ingest.run(read_feed(spark, data_dir))
    return ingest.raw_rows().select(*FEED_OUTPUT_COLUMNS)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that fail typing or validation, with every reason; stored with their raw text."""
    path = f"{new_run_dir(spark, 'quarantine')}/lines"
    L.quarantined_lines(read_feed(spark, data_dir), keep_text=True).write.parquet(path)
    return spark.read.parquet(path).select("record_id", "source_file", "line_no", "reasons")


def repair_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused lines whose only fault was a known date, time or amount form, loaded into the raw table after all."""
    ingest = FeedIngest(spark, new_run_dir(spark, "feed-repair"))
    ingest.run(read_feed(spark, data_dir))
    ingest.repair()
    return ingest.repaired()


def feed_current_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each encounter delivered through the feed (valid lines only)."""
    return latest_version(L.valid_lines(read_feed(spark, data_dir)).select(*RAW_COLUMNS))


def feed_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summary built from the valid, version-resolved feed lines."""
    return summarize_current(feed_current_encounters(spark, data_dir))


def feed_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """File positions delivered more than once, and whether the copies agree."""
    return L.duplicate_lines(read_feed(spark, data_dir))


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per refusal reason: invalid landed lines carrying it and the files they came from."""
    return L.reason_counts(read_feed(spark, data_dir))


def check_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict: every landed visit date text reads ``dddd-dd-dd``."""
    return C.check_format(read_feed(spark, data_dir), "encounter_date")


# ---------------------------------------------------------------- reference statements
#
# DuckDB statements that state what the queries above return, over the input
# tables registered as views under their own names. Tests compare each query
# with its statement.

CHECKED_FEED_CTE = r"""typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(encounter_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(encounter_date, '%Y-%m-%d')::DATE END AS typed_date,
           CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     AND substr(updated_at, 18, 2) <= '59'
                THEN try_strptime(updated_at, '%Y-%m-%d %H:%M:%S')::TIMESTAMP END AS typed_stamp,
           CASE WHEN regexp_full_match(cost, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                THEN cost::DECIMAL(12,2) END AS typed_cost
    FROM encounter_feed
),
checked AS (
    SELECT *, list_sort(list_filter([
        CASE WHEN coalesce(encounter_id, '') = '' THEN 'missing:encounter_id' END,
        CASE WHEN coalesce(patient_id, '') = '' THEN 'missing:patient_id' END,
        CASE WHEN coalesce(facility_id, '') = '' THEN 'missing:facility_id' END,
        CASE WHEN coalesce(encounter_date, '') = '' THEN 'missing:encounter_date' END,
        CASE WHEN coalesce(diagnosis_code, '') = '' THEN 'missing:diagnosis_code' END,
        CASE WHEN coalesce(cost, '') = '' THEN 'missing:cost' END,
        CASE WHEN coalesce(updated_at, '') = '' THEN 'missing:updated_at' END,
        CASE WHEN length(encounter_id) > 20 THEN 'too_long:encounter_id' END,
        CASE WHEN length(patient_id) > 20 THEN 'too_long:patient_id' END,
        CASE WHEN length(facility_id) > 20 THEN 'too_long:facility_id' END,
        CASE WHEN length(diagnosis_code) > 10 THEN 'too_long:diagnosis_code' END,
        CASE WHEN coalesce(encounter_date, '') <> '' AND typed_date IS NULL THEN 'bad_date' END,
        CASE WHEN coalesce(updated_at, '') <> '' AND typed_stamp IS NULL THEN 'bad_timestamp' END,
        CASE WHEN coalesce(cost, '') <> '' AND typed_cost IS NULL THEN 'bad_cost' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM typed
),
valid_lines AS (
    SELECT record_id, encounter_id, patient_id, facility_id, typed_date AS encounter_date, diagnosis_code,
           typed_cost AS cost, typed_stamp AS updated_at, source_file, line_no
    FROM checked WHERE len(reasons) = 0
)"""

FEED_INGEST_SQL = f"""WITH {CHECKED_FEED_CTE}
SELECT * FROM valid_lines"""

FEED_QUARANTINE_SQL = f"""WITH {CHECKED_FEED_CTE}
SELECT record_id, source_file, line_no, array_to_string(reasons, '; ') AS reasons
FROM checked WHERE len(reasons) > 0"""


REPAIR_QUARANTINED_LINES_SQL = rf"""WITH forms AS (
    SELECT record_id,
           regexp_full_match(cost, '-?[0-9]{{1,3}}(,[0-9]{{3}})+(\.[0-9]+)?') AS grouped,
           regexp_full_match(encounter_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AS slashed,
           regexp_full_match(updated_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') AS zoned
    FROM encounter_feed
),
rewritten AS (
    SELECT f.* REPLACE (
               CASE WHEN grouped THEN replace(cost, ',', '') ELSE cost END AS cost,
               CASE WHEN slashed THEN encounter_date[7:10] || '-' || encounter_date[1:2] || '-' || encounter_date[4:5]
                    ELSE encounter_date END AS encounter_date,
               CASE WHEN zoned THEN updated_at[1:10] || ' ' || updated_at[12:19] ELSE updated_at END AS updated_at),
           concat_ws('; ', CASE WHEN grouped THEN 'cost' END, CASE WHEN slashed THEN 'encounter_date' END,
                     CASE WHEN zoned THEN 'updated_at' END) AS repairs
    FROM encounter_feed f JOIN forms USING (record_id)
),
{CHECKED_FEED_CTE.replace('FROM encounter_feed', 'FROM rewritten')}
SELECT v.*, r.repairs FROM valid_lines v JOIN rewritten r USING (record_id) WHERE r.repairs <> ''"""


def _feed_current_sql() -> str:
    from carepulse.plans.encounter_queries import SUMMARY_OF_CURRENT_SQL, current_versions_cte

    current = f"""WITH {CHECKED_FEED_CTE},
{current_versions_cte('valid_lines')}"""
    return (
        f"{current}\nSELECT * FROM current_versions",
        f"{current},\nsummary AS ({SUMMARY_OF_CURRENT_SQL})\nSELECT * FROM summary",
    )


FEED_CURRENT_ENCOUNTERS_SQL, FEED_MONTHLY_SUMMARY_SQL = _feed_current_sql()

FEED_DUPLICATE_LINES_SQL = """WITH positions AS (
    SELECT source_file, line_no, count(*)::BIGINT AS copies, min(record_id) AS first_record_id
    FROM encounter_feed GROUP BY source_file, line_no HAVING count(*) >= 2
),
contents AS (
    SELECT source_file, line_no, count(*) AS distinct_contents
    FROM (SELECT DISTINCT source_file, line_no, encounter_id, patient_id, facility_id, encounter_date,
                          diagnosis_code, cost, updated_at FROM encounter_feed)
    GROUP BY source_file, line_no
)
SELECT p.source_file, p.line_no, p.copies, p.first_record_id, c.distinct_contents = 1 AS same_content
FROM positions p JOIN contents c USING (source_file, line_no)"""

CHECK_FORMAT_SQL = """SELECT 'date_format' AS "check",
       count(*) FILTER (WHERE encounter_date IS NOT NULL
                        AND NOT regexp_full_match(encounter_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))::BIGINT AS observed,
       count(*) FILTER (WHERE encounter_date IS NOT NULL
                        AND NOT regexp_full_match(encounter_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) = 0 AS passed
FROM encounter_feed"""

QUARANTINE_REASON_COUNTS_SQL = f"""WITH {CHECKED_FEED_CTE},
reasons AS (SELECT source_file, unnest(reasons) AS reason FROM checked)
SELECT reason, count(*)::BIGINT AS lines, count(DISTINCT source_file)::BIGINT AS source_files
FROM reasons GROUP BY reason"""
