"""Quality rules and the split, on small frames with hand-worked expectations."""

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import CLINIC_TOTALS, summaries

from carepulse.operators import quality as Q
from carepulse.operators.checks import check_unique_key


def test_threshold_and_reasons_on_clinic_totals(spark):
    df = summaries(spark, CLINIC_TOTALS)
    t = Q.high_count_threshold(df).first()
    assert abs(t["threshold"] - 29) < 1e-9 and t["label_threshold"] == 29 and t["values"] == 11
    assert {r["patient_id"]: r["flag_reason"] for r in Q.quality_flagged(df).collect()} == {
        "both": "high_encounter_count (>29, p99); negative_cost",
        "loss": "negative_cost",
    }
    assert Q.quality_cleaned(df).count() == 9


def test_lower_percentile_flags_more(spark):
    df = summaries(spark, CLINIC_TOTALS)
    assert {r["patient_id"] for r in Q.flag_high_counts(df, 0.8).collect()} == {"busy", "both"}
    rows = {r["percentile"]: r["flagged_rows"] for r in Q.threshold_sensitivity(df).collect()}
    assert rows[0.5] >= rows[0.9] >= rows[0.95] >= rows[0.99] == 1


def test_sensitivity_has_a_row_per_percentile_without_counts(spark):
    rows = Q.threshold_sensitivity(summaries(spark, [])).collect()
    assert len(rows) == len(Q.SENSITIVITY_PERCENTILES)
    assert {(r["threshold"], r["flagged_rows"]) for r in rows} == {(None, 0)}


def test_approximate_figures_are_near_the_exact_ones(spark):
    df = summaries(spark, [(f"P{k}", "F1", "2024-06", k, 1, 1) for k in range(1, 1001)])
    t = Q.approx_high_count_threshold(df).first()
    assert abs(t["threshold"] - 990) <= 1 and t["flagged_rows"] == 1000 - t["threshold"]
    month = Q.approx_monthly_patients(df).first()
    assert month["rows"] == 1000 and abs(month["distinct_patients"] - 1000) <= 50


def test_inline_cases(spark):
    one = summaries(spark, [("P1", "F1", "2025-01", 1, 150, 1)])
    assert Q.flag_negative_costs(one).count() == 0
    both = summaries(spark, [("P1", "F1", "2025-01", 1, -10, 1), ("P2", "F1", "2025-01", 1, -20, 1)])
    assert Q.flag_negative_costs(both).count() == 2
    zero = summaries(spark, [("P1", "F1", "2025-01", 1, 0, 1)])
    assert Q.flag_negative_costs(zero).count() == 0
    uniform = summaries(spark, [(f"P{i}", "F1", "2025-01", 5, 10, 1) for i in range(10)])
    assert Q.flag_high_counts(uniform).count() == 0
    empty = summaries(spark, [])
    cleaned, flagged = Q.quality_split(empty)
    assert cleaned.count() == 0 and flagged.count() == 0
    clean = summaries(spark, [("P1", "F1", "2025-01", 3, 100, 1), ("P2", "F1", "2025-01", 3, 200, 1)])
    cleaned, flagged = Q.quality_split(clean)
    assert cleaned.count() == 2 and flagged.count() == 0


def test_label_rounds_half_to_even(spark):
    df = summaries(spark, [("P1", "F1", "2025-01", 2, 1, 1), ("P2", "F1", "2025-01", 3, 1, 1)])
    out = Q.flag_high_counts(df, 0.5).collect()
    assert [(r["patient_id"], r["flag_reason"]) for r in out] == [("P2", "high_encounter_count (>2, p50)")]


def test_repeated_key_per_row_and_by_key(spark):
    df = summaries(spark, [("P1", "F1", "2025-01", 2, -1, 1), ("P1", "F1", "2025-01", 2, 1, 1)])
    cleaned, flagged = Q.quality_split(df)
    assert cleaned.count() == 1 and flagged.count() == 1
    assert Q.quality_cleaned_by_key(df).count() == 0
    assert Q.quality_flagged_by_key(df).count() == 1
    assert check_unique_key(df).first()["passed"] is False


def test_missing_measures_stay_clean(spark):
    df = summaries(
        spark,
        [("P1", "F1", "2025-01", None, None, 1), ("P2", "F1", "2025-01", 1, float("nan"), 1), ("P3", "F1", "2025-01", 1, 5, 1)],
    )
    cleaned, flagged = Q.quality_split(df)
    assert cleaned.count() == 3 and flagged.count() == 0


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["P1", "P2", "P3"]),
            st.sampled_from(["F1", "F2"]),
            st.sampled_from(["2025-01", "2025-02"]),
            st.one_of(st.none(), st.integers(0, 60)),
            st.one_of(st.none(), st.floats(-100, 100), st.just(float("nan"))),
            st.integers(0, 5),
        ),
        max_size=25,
    )
)
def test_split_conserves_rows_and_matches_brute_force(spark, rows):
    df = summaries(spark, rows)
    cleaned, flagged = Q.quality_split(df)
    assert cleaned.count() + flagged.count() == len(rows)
    counts = sorted(r[3] for r in rows if r[3] is not None)
    if counts:
        pos = 0.99 * (len(counts) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(counts) - 1)
        t = counts[lo] + (counts[hi] - counts[lo]) * (pos - lo)
    expected = 0
    for r in rows:
        neg = r[4] is not None and r[4] == r[4] and r[4] < 0
        high = r[3] is not None and bool(counts) and r[3] > t
        expected += neg or high
    assert flagged.count() == expected
