"""Landed-line validation against a plain Python validator, and duplicate detection."""

import datetime as dt
import re

from builders import feed

from carepulse.plans.ingest import FeedIngest
from carepulse.sources import landing as L
from carepulse.sources.storage import new_run_dir

FIELDS = ("encounter_id", "patient_id", "facility_id", "encounter_date", "diagnosis_code", "cost", "updated_at")
LIMITS = {"encounter_id": 20, "patient_id": 20, "facility_id": 20, "diagnosis_code": 10}


def python_reasons(rec: dict) -> list[str]:
    out = []
    for f in FIELDS:
        if rec[f] is None or rec[f] == "":
            out.append(f"missing:{f}")
        elif f in LIMITS and len(rec[f]) > LIMITS[f]:
            out.append(f"too_long:{f}")
    date, stamp, cost = rec["encounter_date"], rec["updated_at"], rec["cost"]
    if date:
        ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date) is not None
        if ok:
            try:
                dt.date(int(date[:4]), int(date[5:7]), int(date[8:10]))
            except ValueError:
                ok = False
        if not ok:
            out.append("bad_date")
    if stamp:
        ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", stamp) is not None
        if ok:
            try:
                dt.datetime(int(stamp[:4]), int(stamp[5:7]), int(stamp[8:10]), int(stamp[11:13]), int(stamp[14:16]), int(stamp[17:19]))
            except ValueError:
                ok = False
        if not ok:
            out.append("bad_timestamp")
    if cost and re.fullmatch(r"-?[0-9]{1,10}(\.[0-9]{1,2})?", cost) is None:
        out.append("bad_cost")
    return sorted(out)


# Landed lines made up for the test, each with one kind of defect (or none).
GOOD = ("E000000000001", "P000000001", "F00001", "2024-03-05", "K25.0", "-93.99", "2024-03-06 10:11:12")
VARIANTS = [
    {},
    {"encounter_id": None},
    {"patient_id": ""},
    {"facility_id": "F 0001"},
    {"encounter_id": "E" + "9" * 20},
    {"diagnosis_code": "K25.0, long text"},
    {"encounter_date": "03/05/2024"},
    {"encounter_date": "2023-02-30"},
    {"encounter_date": "2024-02-29"},
    {"encounter_date": "2024-03-05\n"},
    {"updated_at": "2024-03-06T10:11:12Z"},
    {"updated_at": "2024-03-06 24:00:00"},
    {"updated_at": "2024-03-06 10:11:60"},
    {"updated_at": "2023-02-29 10:11:12"},
    {"cost": "n/a"},
    {"cost": "1,234.50"},
    {"cost": "12.345"},
    {"cost": "12345678901"},
    {"cost": "1234567890.12"},
    {"cost": ".5"},
    {"cost": "5."},
    {"cost": "-0"},
    {"patient_id": " P000000001 "},
    {"diagnosis_code": "k25.0"},
    {"cost": None, "updated_at": "", "encounter_date": "2024-13-01"},
]


def build(spark):
    rows = []
    for i, change in enumerate(VARIANTS):
        rec = dict(zip(FIELDS, GOOD))
        rec.update(change)
        rows.append((i, *[rec[f] for f in FIELDS], f"landing/20240306/extract_{i % 3}.csv", i + 2))
    return feed(spark, rows), rows


def test_reasons_match_python_validator(spark):
    df, rows = build(spark)
    got = {r["record_id"]: r["reasons"] for r in L.quarantined_lines(df).collect()}
    for row in rows:
        rec = dict(zip(FIELDS, row[1:8]))
        expected = python_reasons(rec)
        assert got.get(row[0], "") == "; ".join(expected), (row, got.get(row[0]))
    valid = {r["record_id"] for r in L.valid_lines(df).collect()}
    assert valid == {row[0] for row in rows if not python_reasons(dict(zip(FIELDS, row[1:8])))}
    assert valid.isdisjoint(got)
    assert len(valid) + len(got) == len(rows)


def test_valid_lines_are_typed_exactly(spark):
    df, _ = build(spark)
    first = L.valid_lines(df).where("record_id = 0").first()
    assert first["encounter_date"] == dt.date(2024, 3, 5)
    assert first["updated_at"] == dt.datetime(2024, 3, 6, 10, 11, 12)
    assert str(first["cost"]) == "-93.99"
    padded = L.valid_lines(df).where(f"record_id = {VARIANTS.index({'patient_id': ' P000000001 '})}").first()
    assert padded["patient_id"] == " P000000001 "


def test_duplicate_lines(spark):
    base = ("E1", "P1", "F1", "2024-01-01", "A01", "1.00", "2024-01-02 00:00:00")
    rows = [
        (1, *base, "landing/a.csv", 2),
        (2, *base, "landing/a.csv", 2),
        (3, *base[:5], None, base[6], "landing/a.csv", 3),
        (4, *base[:5], None, base[6], "landing/a.csv", 3),
        (5, *base, "landing/a.csv", 4),
        (6, *base[:5], "2.00", base[6], "landing/a.csv", 4),
        (7, *base, "landing/b.csv", 2),
    ]
    out = {(r["source_file"], r["line_no"]): (r["copies"], r["first_record_id"], r["same_content"]) for r in L.duplicate_lines(feed(spark, rows)).collect()}
    assert out == {("landing/a.csv", 2): (2, 1, True), ("landing/a.csv", 3): (2, 3, True), ("landing/a.csv", 4): (2, 5, False)}


def test_ingest_loads_each_file_once(spark):
    df, rows = build(spark)
    ingest = FeedIngest(spark, new_run_dir(spark, "test-ingest"))
    first = ingest.run(df)
    assert first is not None
    assert ingest.run(df) is None
    n_valid = L.valid_lines(df).count()
    assert ingest.raw_rows().count() == n_valid
    assert ingest.quarantine().count() == len(rows) - n_valid
    extra = feed(spark, [(100, *GOOD, "landing/20240307/extract_9.csv", 2)])
    assert ingest.run(df.unionByName(extra)) is not None
    assert ingest.raw_rows().count() == n_valid + 1


def test_repaired_lines_leave_quarantine_once(spark):
    df, rows = build(spark)
    ingest = FeedIngest(spark, new_run_dir(spark, "test-repair"))
    assert ingest.repair() is None
    ingest.run(df)
    loaded, refused = ingest.raw_rows().count(), ingest.quarantine().count()
    assert ingest.repair() is not None
    mended = {r["record_id"]: r for r in ingest.repaired().collect()}
    assert {k: r["repairs"] for k, r in mended.items()} == {
        VARIANTS.index({"encounter_date": "03/05/2024"}): "encounter_date",
        VARIANTS.index({"updated_at": "2024-03-06T10:11:12Z"}): "updated_at",
        VARIANTS.index({"cost": "1,234.50"}): "cost",
    }
    assert str(mended[VARIANTS.index({"cost": "1,234.50"})]["cost"]) == "1234.50"
    for _ in range(2):
        assert (ingest.raw_rows().count(), ingest.quarantine().count()) == (loaded + 3, refused - 3)
        assert ingest.repair() is None
        assert ingest.run(df) is None


def test_rest_of_a_file_is_loaded_when_it_lands(spark):
    lines = [(k, *GOOD, "landing/20240308/extract_1.csv", k + 2) for k in range(4)]
    ingest = FeedIngest(spark, new_run_dir(spark, "test-parts"))
    ingest.run(feed(spark, lines[:2]))
    ingest.run(feed(spark, lines[1:]))
    assert sorted(r["record_id"] for r in ingest.raw_rows().collect()) == [0, 1, 2, 3]


def test_a_load_reads_only_loads_that_share_its_files(spark):
    ingest = FeedIngest(spark, new_run_dir(spark, "test-pruned"))
    loads = [ingest.run(feed(spark, [(k, *GOOD, f"landing/extract_{k}.csv", 2), (10 + k, None, *GOOD[1:], f"landing/extract_{k}.csv", 3)])) for k in range(3)]
    known = ingest.known_lines(feed(spark, [(99, *GOOD, "landing/extract_1.csv", 4)]))
    assert {r.record_id for r in known.collect()} == {1, 11}
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert f"= {loads[1]})" in plan and loads[0] not in plan
    assert ingest.known_lines(feed(spark, [(99, *GOOD, "landing/new.csv", 2)])).count() == 0
