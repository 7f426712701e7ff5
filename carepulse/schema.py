"""Schemas and column names shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw encounter record: one row per version of an encounter.
RAW_COLUMNS = (
    "encounter_id",
    "patient_id",
    "facility_id",
    "encounter_date",
    "diagnosis_code",
    "cost",
    "updated_at",
)
VERSION_COLUMN = "updated_at"
ENCOUNTER_KEY = "encounter_id"
# Tie-break columns after the version stamp, in schema order.
TIE_COLUMNS = ("patient_id", "facility_id", "encounter_date", "diagnosis_code", "cost")

RAW_SCHEMA = T.StructType(
    [
        T.StructField("encounter_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("encounter_date", T.DateType()),
        T.StructField("diagnosis_code", T.StringType()),
        T.StructField("cost", T.DecimalType(12, 2)),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

# Declared limits of the raw table: text columns and their maximum length.
RAW_TEXT_LIMITS = (
    ("encounter_id", 20),
    ("patient_id", 20),
    ("facility_id", 20),
    ("diagnosis_code", 10),
)

# Monthly summary grain.
SUMMARY_KEY = ("patient_id", "facility_id", "year_month")
SUMMARY_MEASURES = ("total_encounters", "total_cost", "distinct_diagnosis_count")
SUMMARY_COLUMNS = SUMMARY_KEY + SUMMARY_MEASURES

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("total_encounters", T.LongType()),
        T.StructField("total_cost", T.DecimalType(22, 2)),
        T.StructField("distinct_diagnosis_count", T.LongType()),
    ]
)

# Precomputed summary rows handed to the quality checks carry a float cost.
VISIT_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("total_encounters", T.LongType()),
        T.StructField("total_cost", T.DoubleType()),
        T.StructField("distinct_diagnosis_count", T.LongType()),
    ]
)

FLAGGED_SCHEMA = T.StructType(
    VISIT_SUMMARY_SCHEMA.fields + [T.StructField("flag_reason", T.StringType())]
)

# Landed extract line: the record fields as raw text plus landing metadata.
FEED_RECORD_COLUMNS = RAW_COLUMNS
FEED_COLUMNS = ("record_id",) + RAW_COLUMNS + ("source_file", "line_no")
FEED_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
)

CORRECTION_COLUMNS = RAW_COLUMNS + ("batch_no",)
CORRECTION_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("batch_no", T.IntegerType())])
