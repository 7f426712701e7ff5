"""Monthly summary semantics and the generated sample's known values."""

from decimal import Decimal

from builders import raw

from carepulse.operators import quality as Q
from carepulse.operators.summary import monthly_summary, ordered_summary, top_summary_rows
from carepulse.sources.generator import generate_encounters, integer_range


def test_netted_cost_nulls_and_case_sensitive_codes(spark):
    df = raw(
        spark,
        [
            ("E1", "P1", "F1", "2025-01-05", "A01", -10, "2025-01-06 00:00:00"),
            ("E2", "P1", "F1", "2025-01-07", "a01", 30, "2025-01-08 00:00:00"),
            ("E3", "P1", "F1", "2025-01-09", "A01 ", None, "2025-01-10 00:00:00"),
            ("E4", None, "F1", None, None, None, "2025-01-10 00:00:00"),
        ],
    )
    out = {(r["patient_id"], r["year_month"]): r for r in monthly_summary(df).collect()}
    jan = out[("P1", "2025-01")]
    assert jan["total_encounters"] == 3 and jan["total_cost"] == Decimal("20.00")
    assert jan["distinct_diagnosis_count"] == 3
    nulls = out[(None, None)]
    assert nulls["total_encounters"] == 1 and nulls["total_cost"] is None and nulls["distinct_diagnosis_count"] == 0
    assert Q.flag_negative_costs(monthly_summary(df)).count() == 0


def test_double_load_leaves_summary_unchanged(spark):
    sample = generate_encounters(spark, 1000)
    once = sorted(tuple(r) for r in monthly_summary(sample).collect())
    twice = sorted(tuple(r) for r in monthly_summary(sample.unionByName(sample)).collect())
    assert once == twice


def test_wide_ids_are_not_truncated(spark):
    sample = generate_encounters(spark, 40000, encounters=20000)
    assert sample.select("encounter_id").distinct().count() == 20000


def test_integer_range_bounds(spark):
    assert integer_range(spark, 0).count() == 0
    values = [r["i"] for r in integer_range(spark, 5, 2).collect()]
    assert sorted(values) == [1, 2, 3, 4, 5]


def test_ordered_summary_numbers_match_sort(spark):
    sample = generate_encounters(spark, 1000)
    summary = monthly_summary(sample)
    numbered = ordered_summary(summary).orderBy("row_no").collect()
    assert [r["row_no"] for r in numbered] == list(range(1, len(numbered) + 1))
    keys = [(r["patient_id"], r["facility_id"], r["year_month"]) for r in numbered]
    assert keys == sorted(keys)
    top = top_summary_rows(summary, 10).orderBy("row_no").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in numbered[:10]]


def test_ordered_summary_puts_nulls_last(spark):
    df = raw(
        spark,
        [
            ("E1", None, "F1", "2025-01-05", "A01", 1, "2025-01-06 00:00:00"),
            ("E2", "P2", "F1", "2025-01-05", "A01", 1, "2025-01-06 00:00:00"),
            ("E3", "P1", None, "2025-01-05", "A01", 1, "2025-01-06 00:00:00"),
        ],
    )
    out = ordered_summary(monthly_summary(df)).orderBy("row_no").collect()
    assert [(r["patient_id"], r["facility_id"]) for r in out] == [("P1", None), ("P2", "F1"), (None, "F1")]
