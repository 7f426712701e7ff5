"""Version resolution: latest wins, deterministic ties, moves between groups."""

import random

from builders import raw

from carepulse.operators import versions as V
from carepulse.operators.summary import monthly_summary


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_wins_even_when_listed_first(spark):
    df = raw(
        spark,
        [
            ("E1", "P1", "F1", "2025-01-10", "A01", 50, "2025-02-01 00:00:00"),
            ("E1", "P1", "F1", "2025-01-10", "B02", 40, "2025-01-15 00:00:00"),
        ],
    )
    out = V.latest_version(df).collect()
    assert len(out) == 1
    assert out[0]["diagnosis_code"] == "A01" and float(out[0]["cost"]) == 50.0


def test_tie_on_stamp_goes_to_greater_remaining_columns_under_any_partitioning(spark):
    rows = [
        ("E1", "P1", "F1", "2025-01-10", "A01", 10, "2025-02-01 00:00:00"),
        ("E1", "P1", "F1", "2025-01-10", "A01", 20, "2025-02-01 00:00:00"),
    ]
    for parts in (1, 2, 7):
        for order in (rows, rows[::-1]):
            df = raw(spark, order).repartition(parts)
            out = V.latest_version(df).collect()
            assert [float(r["cost"]) for r in out] == [20.0]


def test_null_is_lowest_in_ties(spark):
    df = raw(
        spark,
        [
            ("E1", None, "F1", "2025-01-10", "A01", 10, "2025-02-01 00:00:00"),
            ("E1", "P0", "F1", "2025-01-10", "A01", 10, "2025-02-01 00:00:00"),
        ],
    )
    assert V.latest_version(df).collect()[0]["patient_id"] == "P0"


def test_moved_encounter_counts_only_in_new_month(spark):
    df = raw(
        spark,
        [
            ("E1", "P1", "F1", "2025-01-20", "A01", 10, "2025-01-21 00:00:00"),
            ("E1", "P1", "F1", "2025-02-03", "A01", 10, "2025-02-04 00:00:00"),
        ],
    )
    out = monthly_summary(df).collect()
    assert [(r["year_month"], r["total_encounters"]) for r in out] == [("2025-02", 1)]
    moved = V.moved_encounters(df).collect()
    assert [(r["first_year_month"], r["year_month"]) for r in moved] == [("2025-01", "2025-02")]


def test_latest_version_is_idempotent_and_ignores_exact_repeats(spark):
    row = ("E1", "P1", "F1", "2025-01-10", "A01", 10, "2025-02-01 00:00:00")
    older = ("E1", "P2", "F1", "2025-01-10", "A01", 10, "2025-01-01 00:00:00")
    df = raw(spark, [row, row, older, ("E2", "P1", "F1", None, None, None, "2025-01-01 00:00:00")])
    once = V.latest_version(df)
    assert rows_of(once) == rows_of(V.latest_version(once))
    assert once.count() == 2


def test_row_numbers_superseded_ties_and_counts(spark):
    row = ("E1", "P1", "F1", "2025-01-10", "A01", 10, "2025-02-01 00:00:00")
    tie = ("E1", "P1", "F1", "2025-01-10", "A01", 20, "2025-02-01 00:00:00")
    old = ("E1", "P1", "F1", "2025-01-10", "A01", 5, "2025-01-01 00:00:00")
    df = raw(spark, [row, row, tie, old, ("E2", "P9", "F9", "2025-03-01", "Z99", 1, "2025-03-02 00:00:00")])
    numbered = V.version_row_number(df).where("encounter_id = 'E1'").orderBy("version_no").collect()
    assert [float(r["cost"]) for r in numbered] == [20.0, 10.0, 10.0, 5.0]
    assert [r["version_no"] for r in numbered] == [1, 2, 3, 4]
    assert V.superseded_versions(df).count() == df.count() - 2
    ties = V.version_ties(df).collect()
    assert [(r["encounter_id"], r["tied_rows"]) for r in ties] == [("E1", 2)]
    counts = {r["encounter_id"]: (r["copies"], r["versions"]) for r in V.version_counts(df).collect()}
    assert counts == {"E1": (4, 3), "E2": (1, 1)}


def test_row_numbers_of_hot_encounters_are_split_and_match_the_window(spark):
    from collections import Counter

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from carepulse.functions.ordering import newest_first

    rng = random.Random(5)
    rows = []
    for i in range(600):
        # E1 is a hot encounter made of many exact copies plus a few real versions.
        eid = "E1" if i < 250 else ("E2" if i < 400 else rng.choice(["E3", "E4", "E5", None]))
        stamp = "2025-01-01 00:00:00" if (eid == "E1" and i % 5) else f"2025-01-{rng.randint(1, 28):02d} 00:00:00"
        cost = 1 if eid == "E1" and i % 5 else rng.choice([1, 2, None])
        rows.append((eid, "P1", "F1", "2025-01-01", "A01", cost, stamp))
    df = raw(spark, rows)
    # Small inputs would be merged back into one partition at run time; keep
    # the range partitions apart so a hot id really spans several of them.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = V.version_row_number(df, hot_floor=40)
        expected = df.withColumn(
            "version_no", F.row_number().over(Window.partitionBy("encounter_id").orderBy(*newest_first()))
        )
        as_counter = lambda d: Counter(tuple(r) for r in d.select(*expected.columns).collect())
        assert as_counter(got) == as_counter(expected)
        got_rows = got.collect()
    finally:
        spark.conf.set(setting, before)
    # Every id's numbers are exactly 1..n.
    per_id = {}
    for r in got_rows:
        per_id.setdefault(r["encounter_id"], []).append(r["version_no"])
    for numbers in per_id.values():
        assert sorted(numbers) == list(range(1, len(numbers) + 1))
