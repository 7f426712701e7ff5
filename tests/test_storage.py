"""Stored tables and published files: round trips, layouts, checked loads, JDBC."""

import glob
import os

import pyarrow.parquet as pq

from builders import raw

from carepulse.operators.quality import quality_flagged
from carepulse.operators.summary import monthly_summary
from carepulse.sources import raw_table
from carepulse.sources.storage import new_run_dir


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_checked_load_is_all_or_nothing(spark):
    good = raw(spark, [("E1", "P1", "F1", "2025-01-10", "A01", 10, "2025-01-11 00:00:00")])
    bad = raw(
        spark,
        [
            (None, "P1", "F1", "2025-01-10", "A01", 10, "2025-01-11 00:00:00"),
            ("E" + "1" * 20, "P1", "F1", "2025-01-10", "A01", None, "2025-01-11 00:00:00"),
        ],
    )
    path = os.path.join(new_run_dir(spark, "test-load"), "raw")
    raw_table.create_raw_table(spark, "test_checked_raw", path)
    result = raw_table.append_checked(bad, "test_checked_raw")
    assert not result.appended and result.violation_count == 3
    assert sorted((r["column_name"], r["rule"]) for r in result.violations.collect()) == [
        ("cost", "null"),
        ("encounter_id", "null"),
        ("encounter_id", "too_long"),
    ]
    assert spark.table("test_checked_raw").count() == 0
    assert raw_table.append_checked(good, "test_checked_raw").appended
    raw_table.create_raw_table(spark, "test_checked_raw", path)
    assert spark.table("test_checked_raw").count() == 1


def test_wide_cost_is_reported_out_of_range(spark):
    from pyspark.sql import types as T

    wide = T.StructType([f if f.name != "cost" else T.StructField("cost", T.DecimalType(20, 2)) for f in raw(spark, []).schema.fields])
    good = raw(spark, [("E1", "P1", "F1", "2025-01-10", "A01", 10, "2025-01-11 00:00:00")]).collect()[0]
    from decimal import Decimal

    rows = [tuple(good), tuple(good)[:5] + (Decimal("10000000000.00"),) + tuple(good)[6:]]
    df = spark.createDataFrame(rows, wide)
    hits = [(r["column_name"], r["rule"]) for r in raw_table.schema_violations(df).collect()]
    assert hits == [("cost", "out_of_range")]


def test_refused_load_stores_its_violations(spark):
    from carepulse.plans.storage_queries import checked_load

    bad = raw(spark, [("E1", None, "F1", "2025-01-10", "A01", 10, "2025-01-11 00:00:00")])
    table, violations = checked_load(spark, bad, new_run_dir(spark, "test-refused"))
    assert table.count() == 0
    assert [(r["column_name"], r["rule"]) for r in violations.collect()] == [("patient_id", "null")]
