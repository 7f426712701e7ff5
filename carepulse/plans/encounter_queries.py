"""Queries over the raw versioned encounter table (``encounters``).

Each function takes ``(spark, data_dir)``, reads the table from ``data_dir``
and returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import checks as C
from carepulse.operators import summary as S
from carepulse.operators import versions as V
from carepulse.sources.tables import read_encounters


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters, total cost and distinct diagnoses per patient, facility and month,
    counting each corrected encounter once (its current version only)."""
    return S.monthly_summary(read_encounters(spark, data_dir))


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version (whole row) of every encounter."""
    return V.latest_version(read_encounters(spark, data_dir))


def version_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row numbered within its encounter, newest first (``version_no`` 1 is current)."""
    return V.version_row_number(read_encounters(spark, data_dir)).withColumn(
        "version_no", F.col("version_no").cast("int")
    )


def superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that are not the current version of their encounter (audit and pruning)."""
    return V.superseded_versions(read_encounters(spark, data_dir))


def version_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters whose latest stamp is shared by different rows, so the tie rule decides."""
    return V.version_ties(read_encounters(spark, data_dir))


def moved_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters whose corrections moved them to another patient, facility or month."""
    return V.moved_encounters(read_encounters(spark, data_dir))


def version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounter: raw rows, distinct versions, first and last stamp."""
    return V.version_counts(read_encounters(spark, data_dir))


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's id, stamp and visit month (``YYYY-MM``)."""
    return V.month_labels(read_encounters(spark, data_dir))


def ordered_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly summary numbered in published order (patient, facility, month; nulls last)."""
    return S.ordered_summary(monthly_summary(spark, data_dir))


def top_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview: the first ten summary rows in published order."""
    return S.top_summary_rows(monthly_summary(spark, data_dir), 10)


def negative_cost_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions with a negative cost (reversals), before any summarising."""
    return V.latest_version(read_encounters(spark, data_dir)).where(F.col("cost") < 0)


def facility_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility and month: distinct patients, current encounters, total cost and reversals."""
    return S.facility_monthly_summary(V.latest_version(read_encounters(spark, data_dir)))


def top_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten patients with the most current encounters, with cost and facilities visited."""
    return S.top_patients(V.latest_version(read_encounters(spark, data_dir)), 10)


def facility_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility: current encounters, summary rows and patients, with shares of the whole."""
    return S.facility_skew(V.latest_version(read_encounters(spark, data_dir)))


def patient_month_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: encounters, active months, first and last month, span and longest gap."""
    return S.patient_month_history(V.latest_version(read_encounters(spark, data_dir)))


def diagnosis_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility and month: encounters, distinct diagnoses and the leading diagnosis with its share."""
    return S.diagnosis_mix(V.latest_version(read_encounters(spark, data_dir)))


# ---------------------------------------------------------------- checks


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict: the raw table holds between 1 and 10 billion rows."""
    return C.check_row_count(read_encounters(spark, data_dir))


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict: the raw table has exactly the seven record columns."""
    from carepulse.sources.tables import read_table

    return C.check_columns(read_table(spark, data_dir, "encounters"))


def check_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict: the raw table carries later versions (repeated ids) to resolve."""
    return C.check_versions(read_encounters(spark, data_dir))


def check_negative_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict: negative raw costs exist and stay under 5% of rows."""
    return C.check_negative_costs(read_encounters(spark, data_dir))


def check_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict: the summary covers exactly the patients of the current versions."""
    current = V.latest_version(read_encounters(spark, data_dir))
    return C.check_cardinality(current, S.summarize_current(current))


def check_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict: every summary row has positive counts and no more diagnoses than encounters."""
    return C.check_all_rows(monthly_summary(spark, data_dir))


def check_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the summary: summed encounters and whether that is positive."""
    return C.check_group_totals(monthly_summary(spark, data_dir))


# ---------------------------------------------------------------- reference statements
#
# DuckDB statements that state what the queries above return, over the input
# tables registered as views under their own names. Tests compare each query
# with its statement.


def current_versions_cte(source: str) -> str:
    """``current_versions`` CTE body: the current row of each encounter of ``source``."""
    return f"""current_versions AS (
    SELECT encounter_id, patient_id, facility_id, encounter_date, diagnosis_code, cost, updated_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY encounter_id
            ORDER BY updated_at DESC NULLS LAST, patient_id DESC NULLS LAST, facility_id DESC NULLS LAST,
                     encounter_date DESC NULLS LAST, diagnosis_code DESC NULLS LAST, cost DESC NULLS LAST
        ) AS rn
        FROM {source}
    ) WHERE rn = 1
)"""


SUMMARY_OF_CURRENT_SQL = """SELECT patient_id, facility_id, strftime(encounter_date, '%Y-%m') AS year_month,
       count(*)::BIGINT AS total_encounters,
       sum(cost)::DECIMAL(22,2) AS total_cost,
       count(DISTINCT diagnosis_code)::BIGINT AS distinct_diagnosis_count
FROM current_versions
GROUP BY 1, 2, 3"""

MONTHLY_SUMMARY_SQL = f"""WITH {current_versions_cte('encounters')},
summary AS ({SUMMARY_OF_CURRENT_SQL})
SELECT * FROM summary"""

LATEST_VERSION_SQL = f"""WITH {current_versions_cte('encounters')}
SELECT * FROM current_versions"""

VERSION_ROW_NUMBER_SQL = """SELECT *, row_number() OVER (
    PARTITION BY encounter_id
    ORDER BY updated_at DESC NULLS LAST, patient_id DESC NULLS LAST, facility_id DESC NULLS LAST,
             encounter_date DESC NULLS LAST, diagnosis_code DESC NULLS LAST, cost DESC NULLS LAST
)::INTEGER AS version_no
FROM encounters"""

SUPERSEDED_VERSIONS_SQL = f"""SELECT * EXCLUDE (version_no) FROM ({VERSION_ROW_NUMBER_SQL}) WHERE version_no > 1"""

VERSION_TIES_SQL = """WITH latest AS (
    SELECT encounter_id, max(updated_at) AS latest_updated_at FROM encounters GROUP BY encounter_id
),
tied AS (
    SELECT DISTINCT e.* FROM encounters e
    JOIN latest l ON e.encounter_id = l.encounter_id AND e.updated_at = l.latest_updated_at
)
SELECT encounter_id, updated_at AS latest_updated_at, count(*)::BIGINT AS tied_rows
FROM tied GROUP BY encounter_id, updated_at HAVING count(*) >= 2"""

MOVED_ENCOUNTERS_SQL = f"""WITH {current_versions_cte('encounters')},
first_versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY encounter_id
            ORDER BY updated_at ASC NULLS FIRST, patient_id ASC NULLS FIRST, facility_id ASC NULLS FIRST,
                     encounter_date ASC NULLS FIRST, diagnosis_code ASC NULLS FIRST, cost ASC NULLS FIRST
        ) AS rn FROM encounters
    ) WHERE rn = 1
)
SELECT f.encounter_id,
       f.patient_id AS first_patient_id, f.facility_id AS first_facility_id,
       strftime(f.encounter_date, '%Y-%m') AS first_year_month,
       c.patient_id, c.facility_id, strftime(c.encounter_date, '%Y-%m') AS year_month
FROM first_versions f JOIN current_versions c USING (encounter_id)
WHERE NOT (f.patient_id IS NOT DISTINCT FROM c.patient_id
           AND f.facility_id IS NOT DISTINCT FROM c.facility_id
           AND strftime(f.encounter_date, '%Y-%m') IS NOT DISTINCT FROM strftime(c.encounter_date, '%Y-%m'))"""

VERSION_COUNTS_SQL = """WITH copies AS (
    SELECT encounter_id, count(*)::BIGINT AS copies, min(updated_at) AS first_updated_at,
           max(updated_at) AS last_updated_at
    FROM encounters GROUP BY encounter_id
),
versions AS (
    SELECT encounter_id, count(*)::BIGINT AS versions FROM (SELECT DISTINCT * FROM encounters) GROUP BY encounter_id
)
SELECT encounter_id, copies, versions, first_updated_at, last_updated_at
FROM copies JOIN versions USING (encounter_id)"""

MONTH_LABEL_SQL = """SELECT encounter_id, updated_at, strftime(encounter_date, '%Y-%m') AS year_month FROM encounters"""

ORDERED_SUMMARY_SQL = f"""WITH {current_versions_cte('encounters')},
summary AS ({SUMMARY_OF_CURRENT_SQL})
SELECT row_number() OVER (ORDER BY patient_id ASC NULLS LAST, facility_id ASC NULLS LAST,
                                   year_month ASC NULLS LAST)::BIGINT AS row_no, *
FROM summary"""

TOP_SUMMARY_ROWS_SQL = f"""SELECT * FROM ({ORDERED_SUMMARY_SQL}) WHERE row_no <= 10"""

NEGATIVE_COST_ENCOUNTERS_SQL = f"""WITH {current_versions_cte('encounters')}
SELECT * FROM current_versions WHERE cost < 0"""

CHECK_ROW_COUNT_SQL = """SELECT 'row_count' AS "check", count(*)::BIGINT AS observed,
       count(*) BETWEEN 1 AND 10000000000 AS passed
FROM encounters"""

CHECK_COLUMNS_SQL = """SELECT 'columns' AS "check",
       string_agg(column_name, ',' ORDER BY column_name) AS observed,
       count(*) = 7 AND bool_and(column_name IN ('encounter_id', 'patient_id', 'facility_id', 'encounter_date',
                                                 'diagnosis_code', 'cost', 'updated_at')) AS passed
FROM information_schema.columns WHERE table_name = 'encounters'"""

CHECK_VERSIONS_SQL = """SELECT 'repeated_ids' AS "check", (count(*) - count(DISTINCT encounter_id))::BIGINT AS observed,
       count(*) - count(DISTINCT encounter_id) > 0 AS passed
FROM encounters"""

CHECK_NEGATIVE_COSTS_SQL = """SELECT 'negative_costs' AS "check", observed, rows, observed > 0 AND observed < 0.05 * rows AS passed
FROM (SELECT count(*) FILTER (WHERE cost < 0)::BIGINT AS observed, count(*)::BIGINT AS rows FROM encounters)"""

CHECK_CARDINALITY_SQL = f"""WITH {current_versions_cte('encounters')},
summary AS ({SUMMARY_OF_CURRENT_SQL})
SELECT 'patient_cardinality' AS "check",
       (SELECT count(DISTINCT patient_id) FROM summary)::BIGINT AS observed,
       (SELECT count(DISTINCT patient_id) FROM current_versions)::BIGINT AS expected,
       (SELECT count(DISTINCT patient_id) FROM summary) = (SELECT count(DISTINCT patient_id) FROM current_versions) AS passed"""

CHECK_ALL_ROWS_SQL = f"""WITH {current_versions_cte('encounters')},
summary AS ({SUMMARY_OF_CURRENT_SQL})
SELECT 'positive_counts' AS "check", count(*)::BIGINT AS observed, count(*) = 0 AS passed
FROM summary
WHERE NOT coalesce(total_encounters > 0 AND distinct_diagnosis_count > 0
                   AND distinct_diagnosis_count <= total_encounters, false)"""

CHECK_GROUP_TOTALS_SQL = f"""WITH {current_versions_cte('encounters')},
summary AS ({SUMMARY_OF_CURRENT_SQL})
SELECT year_month, sum(total_encounters)::BIGINT AS encounters, coalesce(sum(total_encounters) > 0, false) AS passed
FROM summary GROUP BY year_month"""

FACILITY_MONTHLY_SUMMARY_SQL = f"""WITH {current_versions_cte('encounters')}
SELECT facility_id, strftime(encounter_date, '%Y-%m') AS year_month,
       count(DISTINCT patient_id)::BIGINT AS patients, count(*)::BIGINT AS encounters,
       sum(cost)::DECIMAL(22,2) AS total_cost,
       count(*) FILTER (WHERE cost < 0)::BIGINT AS negative_cost_encounters
FROM current_versions GROUP BY 1, 2"""

TOP_PATIENTS_SQL = f"""WITH {current_versions_cte('encounters')},
per_patient AS (
    SELECT patient_id, count(*)::BIGINT AS encounters, sum(cost)::DECIMAL(22,2) AS total_cost,
           count(DISTINCT facility_id)::BIGINT AS facilities
    FROM current_versions WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY encounters DESC, patient_id ASC)::BIGINT AS rank, * FROM per_patient
) WHERE rank <= 10"""

FACILITY_SKEW_REPORT_SQL = f"""WITH {current_versions_cte('encounters')},
summary AS ({SUMMARY_OF_CURRENT_SQL}),
per_facility AS (
    SELECT facility_id, sum(total_encounters)::BIGINT AS encounters, count(*)::BIGINT AS summary_rows,
           count(DISTINCT patient_id)::BIGINT AS patients
    FROM summary GROUP BY facility_id
)
SELECT facility_id, encounters,
       encounters / (SELECT sum(encounters) FROM per_facility) AS encounter_share,
       summary_rows,
       summary_rows / (SELECT sum(summary_rows) FROM per_facility) AS summary_row_share,
       patients
FROM per_facility"""

PATIENT_MONTH_HISTORY_SQL = f"""WITH {current_versions_cte('encounters')},
patient_months AS (
    SELECT patient_id, year(encounter_date) * 12 + month(encounter_date) - 1 AS m, count(*) AS n
    FROM current_versions
    WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL
    GROUP BY 1, 2
),
gaps AS (
    SELECT *, m - lag(m) OVER (PARTITION BY patient_id ORDER BY m) - 1 AS gap FROM patient_months
)
SELECT patient_id, sum(n)::BIGINT AS encounters, count(*)::BIGINT AS active_months,
       strftime(make_date(min(m) // 12, min(m) % 12 + 1, 1), '%Y-%m') AS first_month,
       strftime(make_date(max(m) // 12, max(m) % 12 + 1, 1), '%Y-%m') AS last_month,
       (max(m) - min(m) + 1)::BIGINT AS span_months,
       coalesce(max(gap), 0)::BIGINT AS longest_gap_months
FROM gaps GROUP BY patient_id"""

DIAGNOSIS_MIX_SQL = f"""WITH {current_versions_cte('encounters')},
per_code AS (
    SELECT facility_id, strftime(encounter_date, '%Y-%m') AS year_month, diagnosis_code, count(*) AS n
    FROM current_versions GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY facility_id, year_month
                                 ORDER BY (diagnosis_code IS NULL), n DESC, diagnosis_code) AS r
    FROM per_code
)
SELECT facility_id, year_month, sum(n)::BIGINT AS encounters,
       count(diagnosis_code)::BIGINT AS distinct_diagnoses,
       max(CASE WHEN r = 1 THEN diagnosis_code END) AS top_diagnosis,
       max(CASE WHEN r = 1 AND diagnosis_code IS NOT NULL THEN n END)::BIGINT AS top_diagnosis_encounters,
       max(CASE WHEN r = 1 AND diagnosis_code IS NOT NULL THEN n END)::DOUBLE / sum(n) AS top_share
FROM ranked GROUP BY 1, 2"""
