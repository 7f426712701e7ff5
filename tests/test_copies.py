"""Differences between copies of a table, and distinct patients from merged sketches, against brute force on made-up rows."""

import random
from collections import Counter, defaultdict

import pytest

from builders import raw

from carepulse.operators.copies import copy_differences
from carepulse.operators.reach import patient_sketches, patients_over_months

SCHEMA = "id string, bucket int, status string"  # the last two clash with names used inside


def by_key(rows):
    found = defaultdict(Counter)
    for row in rows:
        found[row[0]][row] += 1
    return found


@pytest.mark.parametrize("buckets", [1, 7, 65_536])
def test_differences_match_brute_force(spark, buckets):
    rng = random.Random(buckets)
    original = [(rng.choice([None, *map(str, range(60))]), rng.choice([None, 0, 1]), rng.choice([None, "", "a"])) for _ in range(150)]
    copy = [row for row in original if rng.random() > 0.05] + [("new", 1, "a"), ("0", None, "a")]
    rng.shuffle(copy)
    got = copy_differences(spark.createDataFrame(copy, SCHEMA), spark.createDataFrame(original, SCHEMA), "id", buckets).collect()
    left, right = by_key(copy), by_key(original)
    expected = {k: "missing" if k not in left else "extra" if k not in right else "changed" for k in {*left, *right} if left.get(k) != right.get(k)}
    assert {r[0]: r[1] for r in got} == expected
    assert len(got) == len(expected)


def test_changed_columns_are_named(spark):
    original = spark.createDataFrame([("a", 1, None), ("b", None, "x"), ("c", 1, "x"), ("c", 2, "y")], SCHEMA)
    copy = spark.createDataFrame([("a", None, "x"), ("b", None, "y"), ("c", 1, "y"), ("c", 2, "x")], SCHEMA)
    got = {tuple(r) for r in copy_differences(copy, original, "id").collect()}
    assert got == {("a", "changed", "bucket,status"), ("b", "changed", "status"), ("c", "changed", "")}


def test_equal_and_empty_copies(spark):
    rows = spark.createDataFrame([("a", 1, None), ("a", 1, None), (None, None, None)], SCHEMA)
    assert copy_differences(rows, rows.repartition(3), "id").collect() == []
    assert copy_differences(rows.limit(0), rows.limit(0), "id").collect() == []
    assert {tuple(r)[:2] for r in copy_differences(rows.limit(0), rows, "id").collect()} == {("a", "missing"), (None, "missing")}


def test_patients_over_months(spark):
    rng = random.Random(3)
    visits = [(rng.choice(["F1", "F2", None]), f"{rng.choice([2023, 2024])}-{rng.randint(1, 12):02}", f"P{rng.randint(1, 3000)}") for _ in range(6000)]
    visits += [("closed", "2023-02", "P1"), ("closed", "2023-02", None), ("F1", None, "P1")]
    rows = [(f"E{k}", p, f, m and f"{m}-15", "A01", 1, "2025-01-01 00:00:00") for k, (f, m, p) in enumerate(visits)]
    got = {(r.facility_id, r.year_month): (r.encounters, r.patients) for r in patients_over_months(patient_sketches(raw(spark, rows))).collect()}

    months = [f"{y}-{m:02}" for y in (2023, 2024) for m in range(1, 13)]
    expected = {}
    for end, month in enumerate(months):
        for facility in ("F1", "F2", None, "closed"):
            span = [p for f, m, p in visits if f == facility and m in months[max(0, end - 11) : end + 1]]
            if span:
                expected[facility, month] = (len(span), len({*span} - {None}))
    assert got.keys() == expected.keys()
    for key, (encounters, patients) in expected.items():
        assert got[key][0] == encounters
        assert abs(got[key][1] - patients) <= 0.08 * patients  # five standard errors
    assert patients_over_months(patient_sketches(raw(spark, []))).collect() == []
