"""Stored tables, published files, the stored query text and the sample generator.

Jobs that write work in a fresh folder under the session's shared work root
(``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators.quality import quality_flagged
from carepulse.operators.summary import monthly_summary
from carepulse.schema import FLAGGED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, SUMMARY_COLUMNS, SUMMARY_SCHEMA
from carepulse.sources import generator as G
from carepulse.sources import raw_table as RT
from carepulse.sources import sinks
from carepulse.sources.storage import new_run_dir
from carepulse.sources.tables import read_encounters, read_visit_summaries

SUMMARY_SQL_FILE = os.path.join(os.path.dirname(__file__), "monthly_summary.sql")
SUMMARY_SQL_VIEW = "raw_encounters"
ROWS_PER_BUCKET = 5_000_000  # a file of some 100 MB
MAX_BUCKETS = 100_000  # Spark's own limit


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish flagged summary rows as CSV with a header, then read them back by header name."""
    path = os.path.join(new_run_dir(spark, "csv"), "flagged")
    sinks.write_csv(quality_flagged(read_visit_summaries(spark, data_dir)), path, order=["patient_id", "facility_id", "year_month"])
    return sinks.read_csv(spark, path, FLAGGED_SCHEMA)


def summary_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly summary partitioned by month (overwrite) and read it back whole."""
    path = os.path.join(new_run_dir(spark, "summary"), "monthly_summary")
    sinks.write_partitioned(monthly_summary(read_encounters(spark, data_dir)), path)
    return sinks.read_partitioned(spark, path, SUMMARY_SCHEMA)


def clustered_raw_layout(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Rewrite the raw table bucketed by encounter id, sorted by stamp, and read it back."""
    raw = read_encounters(spark, data_dir)
    buckets = buckets or min(MAX_BUCKETS, raw.count() // ROWS_PER_BUCKET + 1)
    path = os.path.join(new_run_dir(spark, "clustered"), "raw")
    table = sinks.write_clustered_raw(raw, _table_name("clustered_raw"), path, buckets)
    return table.select(*RAW_COLUMNS)


def double_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw rows twice to one new table; its summary equals a single load's."""
    path = os.path.join(new_run_dir(spark, "double-load"), "raw")
    table = _table_name("raw_double")
    RT.create_raw_table(spark, table, path)
    raw = read_encounters(spark, data_dir)
    RT.append_rows(raw, table)
    RT.append_rows(raw, table)
    return monthly_summary(spark.table(table).select(*RAW_COLUMNS))


def checked_load(spark: SparkSession, load: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load a new raw table under ``folder`` all-or-nothing; returns it and the stored violations.

    A load with violations writes no row to the table. Its violations are stored beside it.
    """
    table = _table_name("raw_checked")
    RT.create_raw_table(spark, table, os.path.join(folder, "raw"))
    violations = os.path.join(folder, "violations")
    RT.append_checked(load, table).violations.write.parquet(violations)
    return spark.table(table).select(*RAW_COLUMNS), spark.read.parquet(violations)


def raw_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed raw table after two loads, each taken whole or not at all.

    The first has the rows that break no constraint, the second all rows; it is refused if any of them breaks one.
    """
    folder = new_run_dir(spark, "raw-append")
    table = _table_name("raw_checked")
    RT.create_raw_table(spark, table, os.path.join(folder, "raw"))
    raw = read_encounters(spark, data_dir)
    for name, load in (("sound", RT.sound_rows(raw)), ("all", raw)):
        result = RT.append_checked(load, table)
        if not result.appended:
            result.violations.write.parquet(os.path.join(folder, f"violations-{name}"))
    return spark.table(table).select(*RAW_COLUMNS)


def patient_date_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw table so that reads of one patient or of one month skip most of it, and read it back."""
    path = os.path.join(new_run_dir(spark, "patient-date"), "raw")
    sinks.write_by_patient_and_date(read_encounters(spark, data_dir), path)
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def raw_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the raw table refuses a load: every breach of its constraints, one row per row and rule."""
    return checked_load(spark, read_encounters(spark, data_dir), new_run_dir(spark, "raw-check"))[1]


def sql_text_summary(spark: SparkSession, data_dir: str, sql_file: str = SUMMARY_SQL_FILE) -> DataFrame:
    """Register the raw table by name and run the stored summary query text from ``sql_file``."""
    read_encounters(spark, data_dir).createOrReplaceTempView(SUMMARY_SQL_VIEW)
    with open(sql_file, encoding="utf-8") as fh:
        text = fh.read()
    return spark.sql(text).select(*SUMMARY_COLUMNS)


def integer_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers 1 .. n, n being the raw table's row count."""
    n = read_encounters(spark, data_dir).count()
    return G.integer_range(spark, n)


def generate_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """A deterministic sample as large as the raw table."""
    n = read_encounters(spark, data_dir).count()
    return G.generate_encounters(spark, n)


# ---------------------------------------------------------------- reference statements
#
# DuckDB statements that state what the queries above return, over the input
# tables registered as views under their own names. Tests compare each query
# with its statement.

RAW_SCHEMA_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT encounter_id, updated_at, '{c}' AS column_name, 'null' AS rule FROM encounters WHERE {c} IS NULL"
        for c in ("encounter_id", "patient_id", "facility_id", "encounter_date", "diagnosis_code", "cost", "updated_at")
    ]
    + [
        f"SELECT encounter_id, updated_at, '{c}' AS column_name, 'too_long' AS rule FROM encounters WHERE length({c}) > {n}"
        for c, n in (("encounter_id", 20), ("patient_id", 20), ("facility_id", 20), ("diagnosis_code", 10))
    ]
)

STORED_RAW_ROWS_SQL = "SELECT * FROM encounters"

RAW_TABLE_APPEND_SQL = f"""WITH broken AS ({RAW_SCHEMA_VIOLATIONS_SQL}),
sound AS (
    SELECT * FROM encounters WHERE COLUMNS(*) IS NOT NULL
      AND length(encounter_id) <= 20 AND length(patient_id) <= 20 AND length(facility_id) <= 20 AND length(diagnosis_code) <= 10
)
SELECT * FROM sound UNION ALL SELECT * FROM encounters WHERE NOT EXISTS (SELECT 1 FROM broken)"""

INTEGER_RANGE_SQL = "SELECT row_number() OVER ()::BIGINT AS i FROM encounters"

GENERATE_ENCOUNTERS_SQL = """WITH ids AS (SELECT row_number() OVER () AS i FROM encounters)
SELECT 'E' || lpad(((i % 850) + 1)::VARCHAR, 4, '0') AS encounter_id,
       'P' || lpad(((i % 50) + 1)::VARCHAR, 3, '0') AS patient_id,
       'F' || lpad(((i % 5) + 1)::VARCHAR, 3, '0') AS facility_id,
       (DATE '2025-01-01' + (i % 90)::INTEGER) AS encounter_date,
       ['A01', 'B02', 'C03', 'D04', 'E05', 'F06', 'G07'][(i % 7) + 1] AS diagnosis_code,
       (CASE WHEN i % 50 = 0 THEN -(20 + (i % 80)) ELSE 30 + (i % 450) END)::DECIMAL(12,2) AS cost,
       TIMESTAMP '2025-01-01 08:00:00'
           + to_days(((i % 90) + CASE WHEN i % 6 = 0 THEN 5 ELSE 0 END)::INTEGER)
           + to_hours((i % 48)::BIGINT) + to_minutes((i % 20)::BIGINT) AS updated_at
FROM ids"""


def _stored_summary_sql() -> tuple[str, str]:
    from carepulse.plans.encounter_queries import MONTHLY_SUMMARY_SQL
    from carepulse.plans.summary_queries import QUALITY_FLAGGED_SQL

    return MONTHLY_SUMMARY_SQL, QUALITY_FLAGGED_SQL


STORED_SUMMARY_SQL, PUBLISHED_FLAGGED_SQL = _stored_summary_sql()
