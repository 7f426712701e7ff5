"""Patient month history, facility shares, diagnosis mix and correction lag on hand-worked rows."""

import random

import pytest

from builders import corrections, raw

from carepulse.operators.corrections import correction_lag
from carepulse.operators.summary import diagnosis_mix, facility_skew, patient_month_history
from carepulse.operators.versions import latest_version


def test_month_history_gaps_cross_years_and_follow_current_versions(spark):
    rows = [
        ("E1", "P1", "F1", "2024-11-03", "A01", 10, "2024-11-04 00:00:00"),
        ("E2", "P1", "F1", "2025-01-20", "A01", 10, "2025-01-21 00:00:00"),
        ("E2", "P1", "F1", "2025-01-20", "A01", 10, "2025-01-21 00:00:00"),  # loaded twice
        ("E3", "P1", "F2", "2025-01-28", "B02", 5, "2025-01-29 00:00:00"),
        ("E4", "P1", "F1", "2025-02-02", "A01", 1, "2025-02-03 00:00:00"),
        # E4 is corrected to June: its February version no longer counts.
        ("E4", "P1", "F1", "2025-06-02", "A01", 1, "2025-07-01 00:00:00"),
        ("E5", "P1", "F1", None, "A01", 1, "2025-02-03 00:00:00"),
        ("E6", "P2", "F1", "2025-03-15", None, None, "2025-03-16 00:00:00"),
        ("E7", None, "F1", "2025-03-15", "A01", 1, "2025-03-16 00:00:00"),
    ]
    out = {r["patient_id"]: r.asDict() for r in patient_month_history(latest_version(raw(spark, rows))).collect()}
    assert set(out) == {"P1", "P2"}
    p1 = out["P1"]
    assert p1["encounters"] == 4 and p1["active_months"] == 3
    assert (p1["first_month"], p1["last_month"], p1["span_months"]) == ("2024-11", "2025-06", 8)
    # 2024-11 -> 2025-01 skips one month; 2025-01 -> 2025-06 skips four.
    assert p1["longest_gap_months"] == 4
    p2 = out["P2"]
    assert (p2["encounters"], p2["active_months"], p2["span_months"], p2["longest_gap_months"]) == (1, 1, 1, 0)
    assert p2["first_month"] == p2["last_month"] == "2025-03"


def test_month_history_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        patient = rng.choice(["P1", "P2", "P3", "P4", None])
        if rng.random() < 0.4:
            patient = "P1"  # one hot patient
        year, month = rng.choice([2023, 2024, 2025]), rng.randint(1, 12)
        date = None if rng.random() < 0.03 else f"{year}-{month:02d}-{rng.randint(1, 28):02d}"
        rows.append((f"E{i}", patient, "F1", date, "A01", 1, "2025-01-01 00:00:00"))
    got = {r["patient_id"]: r.asDict() for r in patient_month_history(raw(spark, rows)).collect()}

    expected = {}
    for _, patient, _, date, *_ in rows:
        if patient is None or date is None:
            continue
        index = int(date[:4]) * 12 + int(date[5:7]) - 1
        entry = expected.setdefault(patient, {"n": 0, "months": set()})
        entry["n"] += 1
        entry["months"].add(index)
    assert set(got) == set(expected)
    for patient, entry in expected.items():
        months = sorted(entry["months"])
        gaps = [b - a - 1 for a, b in zip(months, months[1:])]
        row = got[patient]
        assert row["encounters"] == entry["n"]
        assert row["active_months"] == len(months)
        assert row["span_months"] == months[-1] - months[0] + 1
        assert row["longest_gap_months"] == max(gaps, default=0)
        assert row["first_month"] == f"{months[0] // 12:04d}-{months[0] % 12 + 1:02d}"
        assert row["last_month"] == f"{months[-1] // 12:04d}-{months[-1] % 12 + 1:02d}"


def test_facility_shares_sum_to_one_and_keep_null_facility(spark):
    rows = [
        ("E1", "P1", "F1", "2025-01-05", "A01", 10, "2025-01-06 00:00:00"),
        ("E2", "P1", "F1", "2025-01-07", "A02", 10, "2025-01-08 00:00:00"),
        ("E3", "P2", "F1", "2025-02-07", "A02", 10, "2025-02-08 00:00:00"),
        ("E4", "P2", "F2", "2025-02-07", "A02", 10, "2025-02-08 00:00:00"),
        ("E5", "P3", None, "2025-02-07", "A02", 10, "2025-02-08 00:00:00"),
    ]
    out = {r["facility_id"]: r for r in facility_skew(raw(spark, rows)).collect()}
    assert set(out) == {"F1", "F2", None}
    f1 = out["F1"]
    assert (f1["encounters"], f1["summary_rows"], f1["patients"]) == (3, 2, 2)
    assert f1["encounter_share"] == pytest.approx(3 / 5) and f1["summary_row_share"] == pytest.approx(2 / 4)
    assert out[None]["encounters"] == 1
    assert sum(r["encounter_share"] for r in out.values()) == pytest.approx(1.0)
    assert sum(r["summary_row_share"] for r in out.values()) == pytest.approx(1.0)


def test_correction_lag_percentiles_and_undated_rows(spark):
    rows = [
        ("E1", "P1", "F1", "2025-01-01", "A01", 1, "2025-01-01 08:00:00", 1),
        ("E2", "P1", "F1", "2025-01-01", "A01", 1, "2025-01-11 23:59:59", 1),
        ("E3", "P1", "F1", "2025-01-01", "A01", 1, "2025-01-21 00:00:00", 1),
        ("E3", "P1", "F1", "2025-01-01", "A01", 1, "2025-01-21 00:00:00", 1),  # delivered twice
        ("E4", "P1", "F1", "2025-01-01", "A01", 1, "2025-01-31 00:00:00", 1),
        ("E5", "P1", "F1", None, "A01", 1, "2025-01-31 00:00:00", 1),
        ("E6", "P1", "F1", "2025-03-10", "A01", 1, "2025-03-08 00:00:00", 2),  # stamped before the visit
    ]
    out = {r["batch_no"]: r for r in correction_lag(corrections(spark, rows)).collect()}
    b1 = out[1]
    assert (b1["rows"], b1["dated_rows"], b1["min_lag_days"], b1["max_lag_days"]) == (6, 5, 0, 30)
    # Lags 0, 10, 20, 20, 30: median 20, p90 at position 3.6 -> 20 + 0.6 * 10.
    assert b1["median_lag_days"] == pytest.approx(20.0) and b1["p90_lag_days"] == pytest.approx(26.0)
    assert b1["mean_lag_days"] == pytest.approx(16.0)
    b2 = out[2]
    assert (b2["rows"], b2["min_lag_days"], b2["median_lag_days"]) == (1, -2, -2.0)


def test_diagnosis_mix_leader_ties_nulls_and_current_versions(spark):
    rows = [
        ("E1", "P1", "F1", "2025-01-03", "B02", 10, "2025-01-04 00:00:00"),
        ("E2", "P2", "F1", "2025-01-05", "A01", 10, "2025-01-06 00:00:00"),
        ("E3", "P3", "F1", "2025-01-07", "B02", 10, "2025-01-08 00:00:00"),
        ("E4", "P4", "F1", "2025-01-09", "A01", 10, "2025-01-10 00:00:00"),
        ("E5", "P5", "F1", "2025-01-11", None, 10, "2025-01-12 00:00:00"),
        ("E6", "P6", "F1", "2025-01-12", None, 10, "2025-01-13 00:00:00"),
        ("E7", "P7", "F1", "2025-01-13", None, 10, "2025-01-14 00:00:00"),
        # E8 was first coded C03 in January, then moved to February: January loses it.
        ("E8", "P8", "F1", "2025-01-14", "C03", 10, "2025-01-15 00:00:00"),
        ("E8", "P8", "F1", "2025-02-14", "C03", 10, "2025-03-01 00:00:00"),
        ("E9", "P9", "F2", "2025-01-03", None, 10, "2025-01-04 00:00:00"),
        ("E10", "P9", None, None, "A01", 10, "2025-01-04 00:00:00"),
    ]
    out = {(r["facility_id"], r["year_month"]): r.asDict() for r in diagnosis_mix(latest_version(raw(spark, rows))).collect()}
    assert set(out) == {("F1", "2025-01"), ("F1", "2025-02"), ("F2", "2025-01"), (None, None)}
    jan = out[("F1", "2025-01")]
    # A01 and B02 tie at two encounters; the smaller code leads. Three null codes never lead.
    assert (jan["encounters"], jan["distinct_diagnoses"]) == (7, 2)
    assert (jan["top_diagnosis"], jan["top_diagnosis_encounters"]) == ("A01", 2)
    assert jan["top_share"] == pytest.approx(2 / 7)
    feb = out[("F1", "2025-02")]
    assert (feb["encounters"], feb["distinct_diagnoses"], feb["top_diagnosis"], feb["top_share"]) == (1, 1, "C03", 1.0)
    only_null = out[("F2", "2025-01")]
    assert (only_null["encounters"], only_null["distinct_diagnoses"]) == (1, 0)
    assert only_null["top_diagnosis"] is None and only_null["top_diagnosis_encounters"] is None
    assert only_null["top_share"] is None
    assert out[(None, None)]["top_diagnosis"] == "A01"


def test_diagnosis_mix_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(500):
        facility = "F1" if rng.random() < 0.5 else rng.choice(["F2", "F3", None])  # one hot facility
        code = rng.choice(["A01", "A01", "B02", "C03", "D04", None])
        rows.append((f"E{i}", "P1", facility, f"2025-0{rng.randint(1, 3)}-10", code, 1, "2025-04-01 00:00:00"))
    got = {(r["facility_id"], r["year_month"]): r.asDict() for r in diagnosis_mix(raw(spark, rows)).collect()}
    groups = {}
    for _, _, facility, date, code, _, _ in rows:
        groups.setdefault((facility, date[:7]), []).append(code)
    assert set(got) == set(groups)
    for key, codes in groups.items():
        counts = {}
        for c in codes:
            if c is not None:
                counts[c] = counts.get(c, 0) + 1
        row = got[key]
        assert row["encounters"] == len(codes) and row["distinct_diagnoses"] == len(counts)
        if counts:
            best = min(counts, key=lambda c: (-counts[c], c))
            assert (row["top_diagnosis"], row["top_diagnosis_encounters"]) == (best, counts[best])
            assert row["top_share"] == pytest.approx(counts[best] / len(codes))
        else:
            assert row["top_diagnosis"] is None
