"""Each table check on rows that pass and on rows that fail (all rows are made up)."""

import pytest
from builders import feed, raw, summaries

from carepulse.operators import checks as C

STAMP = "2024-03-01 00:00:00"


def encounters(spark, *rows):
    """rows: (id, patient, cost)"""
    return raw(spark, [(i, patient, "north", "2024-01-05", "A1", cost, STAMP) for i, patient, cost in rows])


def passed(verdict):
    return [r.passed for r in verdict.collect()]


def test_row_count(spark):
    three = encounters(spark, *[(f"E{k}", "ann", 1) for k in range(3)])
    assert passed(C.check_row_count(three, 3, 3)) == [True]
    assert passed(C.check_row_count(three, 4, 9)) == [False]
    assert passed(C.check_row_count(three, 1, 2)) == [False]


def test_columns(spark):
    rows = encounters(spark, ("E1", "ann", 1))
    assert passed(C.check_columns(rows.select(*reversed(rows.columns)))) == [True]
    assert passed(C.check_columns(rows.drop("cost"))) == [False]
    assert passed(C.check_columns(rows.withColumnRenamed("cost", "Cost"))) == [False]


def test_versions(spark):
    assert passed(C.check_versions(encounters(spark, ("E1", "ann", 1), ("E1", "ann", 2)))) == [True]
    assert passed(C.check_versions(encounters(spark, ("E1", "ann", 1), ("E2", "ann", 2)))) == [False]


@pytest.mark.parametrize("negative,expected", [(0, False), (1, True), (5, False)])
def test_negative_costs(spark, negative, expected):
    rows = [(f"E{k}", "ann", -1 if k < negative else 1) for k in range(100)]
    assert passed(C.check_negative_costs(encounters(spark, *rows))) == [expected]


@pytest.mark.parametrize(
    "months,expected", [(["2024-01", "2024-02"], True), (["2024-02"], False), (["2024-01", "2024-04"], False), (["2024-01", None], False)]
)
def test_value_set(spark, months, expected):
    rows = summaries(spark, [("ann", "north", month, 1, 1, 1) for month in months])
    assert passed(C.check_value_set(rows, "year_month", C.month_range("2024-01", "2024-03"), "2024-01")) == [expected]


def test_cardinality(spark):
    current = encounters(spark, ("E1", "ann", 1), ("E2", "bob", 1))
    both = [(patient, "north", "2024-01", 1, 1, 1) for patient in ("ann", "bob")]
    assert passed(C.check_cardinality(current, summaries(spark, both))) == [True]
    assert passed(C.check_cardinality(current, summaries(spark, both[:1]))) == [False]


def test_unique_key(spark):
    row = ("ann", "north", "2024-01", 1, 1, 1)
    assert passed(C.check_unique_key(summaries(spark, [row, ("ann", "south", *row[2:])]))) == [True]
    assert passed(C.check_unique_key(summaries(spark, [row, row]))) == [False]


@pytest.mark.parametrize("text,expected", [("2024-01-05", True), (None, True), ("01/05/2024", False), ("2024-01-05\n", False)])
def test_format(spark, text, expected):
    line = feed(spark, [(1, "E1", "ann", "north", text, "A1", "1.00", STAMP, "a.csv", 2)])
    assert passed(C.check_format(line, "encounter_date")) == [expected]


@pytest.mark.parametrize("encounters_,diagnoses,expected", [(2, 2, True), (0, 0, False), (1, 2, False), (2, None, False)])
def test_all_rows(spark, encounters_, diagnoses, expected):
    rows = summaries(spark, [("ann", "north", "2024-01", encounters_, 1, diagnoses)])
    assert passed(C.check_all_rows(rows)) == [expected]


def test_reconciliation(spark):
    ids = encounters(spark, ("E1", "ann", 1), ("E1", "ann", 2), ("E2", "ann", 1))
    two = summaries(spark, [("ann", "north", "2024-01", 2, 1, 1)])
    three = summaries(spark, [("ann", "north", "2024-01", 3, 1, 1)])
    none = two.limit(0)
    assert passed(C.check_reconciliation(ids, two, two, two, none)) == [True, True]
    assert passed(C.check_reconciliation(ids, three, two, none, none)) == [False, False]


def test_group_totals(spark):
    rows = summaries(spark, [("ann", "north", "2024-01", 2, 1, 1), ("ann", "north", "2024-02", 0, 1, 1), ("ann", "north", None, None, 1, 1)])
    assert {r.year_month: r.passed for r in C.check_group_totals(rows).collect()} == {"2024-01": True, "2024-02": False, None: False}
