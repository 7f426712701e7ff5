"""Correction merging: order independence, restartable commits, incremental refresh."""

import random

import pytest
from builders import corrections, raw

from carepulse.operators import corrections as K
from carepulse.operators.quality import with_flag_reason
from carepulse.operators.sieve import split_by_keys
from carepulse.operators.summary import monthly_summary
from carepulse.operators.versions import latest_version
from carepulse.plans import correction_queries
from carepulse.plans.state import CurrentVersionStore, apply_correction_batches
from carepulse.sources.storage import new_run_dir
from carepulse.streaming.corrections_stream import start_corrections_stream


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def random_versions(seed: int, n: int, batches: int = 0):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        eid = f"E{rng.randint(1, n // 3 + 1):03d}"
        row = (
            eid,
            rng.choice(["P1", "P2", None]),
            rng.choice(["F1", "F2"]),
            rng.choice(["2025-01-15", "2025-02-15", None]),
            rng.choice(["A01", "a01", None]),
            rng.choice([-5, 10, 20, None]),
            f"2025-03-{rng.randint(1, 5):02d} 00:00:00",
        )
        out.append(row + ((rng.randint(1, batches),) if batches else ()))
    return out


def test_merge_equals_single_resolution_and_ignores_order(spark):
    base = raw(spark, random_versions(1, 60))
    fixes_rows = random_versions(2, 40, batches=4)
    fixes = corrections(spark, fixes_rows)
    expected = rows_of(latest_version(base.unionByName(K.as_records(fixes))))
    assert rows_of(K.apply_corrections(latest_version(base), fixes)) == expected
    shuffled = corrections(spark, list(reversed(fixes_rows)))
    assert rows_of(K.apply_corrections(base, shuffled.unionByName(shuffled))) == expected


def test_store_commits_per_batch_restarts_and_ignores_replays(spark):
    base = raw(spark, random_versions(3, 60))
    fixes = corrections(spark, random_versions(4, 40, batches=4))
    expected = rows_of(latest_version(base.unionByName(K.as_records(fixes))))
    root = new_run_dir(spark, "test-store")
    store = CurrentVersionStore(spark, root, keep_summary=True)
    store.initialize(base)
    first = apply_correction_batches(store, fixes.where("batch_no <= 2"))
    assert [c.last_batch for c in first] == [1, 2]
    restarted = CurrentVersionStore(spark, root, keep_summary=True)
    rest = apply_correction_batches(restarted, fixes)
    assert [c.last_batch for c in rest] == [3, 4]
    assert rows_of(restarted.current()) == expected
    assert rows_of(restarted.summary()) == rows_of(monthly_summary(base.unionByName(K.as_records(fixes))))
    restarted.apply(fixes.where("batch_no = 2"), last_batch=4)
    assert rows_of(restarted.current()) == expected


def test_commit_writes_only_what_changed_and_compaction_keeps_rows(spark):
    base = raw(spark, random_versions(7, 300))
    root = new_run_dir(spark, "test-small-commit")
    store = CurrentVersionStore(spark, root, keep_summary=True)
    store.initialize(base)
    fix = corrections(spark, [("E001", "P9", "F1", "2025-05-01", "A01", 3, "2026-01-01 00:00:00", 0)])
    assert [c.last_batch for c in apply_correction_batches(store, fix)] == [0]
    assert apply_correction_batches(store, fix) == []
    assert spark.read.parquet(f"{root}/changes/files={store.last_commit().files}").count() == 1
    before = rows_of(store.current()), rows_of(store.summary())
    store.compact()
    fresh = CurrentVersionStore(spark, root, keep_summary=True)
    assert (rows_of(fresh.current()), rows_of(fresh.summary())) == before
    assert before[1] == rows_of(monthly_summary(base.unionByName(K.as_records(fix))))


def test_a_dead_commit_leaves_no_trace(spark, monkeypatch):
    """The first run moves an encounter from A to B and dies before its log row; the next also has a batch that moves it on to C."""
    base = raw(spark, [("E1", "A", "F1", "2025-01-10", "A01", 5, "2025-01-11 00:00:00"), ("E2", "B", "F1", "2025-01-10", "A01", 7, "2025-01-11 00:00:00")])
    fixes = corrections(
        spark,
        [
            ("E1", "B", "F1", "2025-01-10", "A01", 5, "2025-02-01 00:00:00", 1),
            ("E1", "C", "F1", "2025-01-10", "A01", 5, "2025-03-01 00:00:00", 2),
        ],
    )
    root = new_run_dir(spark, "test-crash")
    CurrentVersionStore(spark, root, keep_summary=True).initialize(base)
    dying = CurrentVersionStore(spark, root, keep_summary=True)
    monkeypatch.setattr(dying, "_log", lambda commits: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        apply_correction_batches(dying, fixes.where("batch_no = 1"))
    with pytest.raises(ZeroDivisionError):
        dying.compact()
    store = CurrentVersionStore(spark, root, keep_summary=True)
    assert rows_of(store.summary()) == rows_of(monthly_summary(base))
    apply_correction_batches(store, fixes)
    assert rows_of(store.summary()) == rows_of(monthly_summary(base.unionByName(K.as_records(fixes))))
    assert {r.patient_id: r.total_encounters for r in store.summary().collect()} == {"B": 1, "C": 1}


def test_groups_are_refreshed_batch_by_batch(spark):
    base, fixes = raw(spark, random_versions(31, 120)), corrections(spark, random_versions(32, 90, batches=6))
    root = new_run_dir(spark, "test-steps")
    store = CurrentVersionStore(spark, root, keep_summary=True, buckets=3)
    store.initialize(base)
    commits = apply_correction_batches(store, fixes)
    groups = spark.read.parquet(f"{root}/groups/files={commits[-1].files}")
    before = monthly_summary(base)
    for commit in commits:
        merged = base.unionByName(K.as_records(fixes.where(fixes.batch_no <= commit.last_batch)))
        before = spark.createDataFrame(K.replace_groups(before, groups.where(groups.v == commit.version)).collect(), before.schema)
        assert rows_of(before) == rows_of(monthly_summary(merged))
    assert rows_of(store.summary()) == rows_of(before)


def test_a_small_commit_reads_few_buckets(spark, monkeypatch):
    root = new_run_dir(spark, "test-pruned")
    store = CurrentVersionStore(spark, root, keep_summary=True, buckets=16)
    store.initialize(raw(spark, random_versions(41, 900)))
    read, held = [], store._held

    def noting(whole, since, schema, only=None):
        read.append((whole, held(whole, since, schema, only)))
        return read[-1][1]

    monkeypatch.setattr(store, "_held", noting)
    fix = corrections(spark, [("E001", "P1", "F1", "2025-05-01", "A01", 3, "2026-01-01 00:00:00", 1)])
    apply_correction_batches(store, fix)
    plans = {whole: rows._jdf.queryExecution().executedPlan().toString() for whole, rows in read}
    assert set(plans) == {"current", "details"} and all("PartitionFilters: [" in p and "bucket" in p for p in plans.values())
    stored = {whole: spark.read.parquet(f"{root}/{whole}") for whole in plans}
    for whole, rows in read:
        assert 0 < rows.count() < stored[whole].count() / 4


def test_stream_with_a_new_checkpoint_merges_into_an_old_store(spark):
    root = new_run_dir(spark, "test-stream")
    store = CurrentVersionStore(spark, f"{root}/store")
    store.initialize(raw(spark, [("E1", "P1", "F1", "2025-01-10", "A01", 50, "2025-01-11 00:00:00")]))
    for k, cost in enumerate((70, 99)):
        row = ("E1", "P1", "F1", "2025-01-10", "A01", cost, f"2025-02-1{k} 00:00:00", k)
        corrections(spark, [row]).write.parquet(f"{root}/landing{k}/batch")
        stream = start_corrections_stream(spark, f"{root}/landing{k}/*", store, f"{root}/checkpoint{k}")
        assert stream.awaitTermination(120)
        assert [int(r["cost"]) for r in store.current().collect()] == [cost]


def test_incremental_refresh_equals_full_recompute(spark):
    for seed in range(3):
        base = raw(spark, random_versions(10 + seed, 80))
        fixes = corrections(spark, random_versions(20 + seed, 30, batches=2))
        current = latest_version(base)
        summary = monthly_summary(base)
        refreshed = K.replace_groups(summary, K.refreshed_groups(current, fixes))
        assert rows_of(refreshed) == rows_of(monthly_summary(base.unionByName(K.as_records(fixes))))


def test_stale_rows_and_batch_counts_match_brute_force(spark):
    base_rows = random_versions(5, 50)
    fix_rows = random_versions(6, 40, batches=5)
    base, fixes = raw(spark, base_rows), corrections(spark, fix_rows)
    held = {}
    for r in base_rows:
        held[r[0]] = max(held.get(r[0], r[6]), r[6])
    stale = sorted((r[0], r[6], r[7]) for r in fix_rows if r[0] in held and r[6] < held[r[0]])
    got = sorted((r[0], r[1].isoformat(sep=" "), r[2]) for r in K.stale_corrections(base, fixes).collect())
    assert got == stale
    expected = {}
    for b in sorted({r[7] for r in fix_rows}):
        rows = [r for r in fix_rows if r[7] == b]
        seen = dict(held)
        for r in fix_rows:
            if r[7] < b:
                seen[r[0]] = max(seen.get(r[0], r[6]), r[6])
        ids = {r[0] for r in rows}
        expected[b] = (len(rows), len(ids), len(ids - set(seen)), sum(1 for r in rows if r[0] in seen and r[6] < seen[r[0]]))
    got = {r["batch_no"]: (r["rows"], r["distinct_ids"], r["new_ids"], r["stale_rows"]) for r in K.correction_merge_counts(base, fixes).collect()}
    assert got == expected


def test_summary_changes_kinds(spark):
    base = raw(
        spark,
        [
            ("E1", "P1", "F1", "2025-01-10", "A01", 10, "2025-01-11 00:00:00"),
            ("E2", "P2", "F1", "2025-01-10", "A01", 10, "2025-01-11 00:00:00"),
        ],
    )
    fixes = corrections(
        spark,
        [
            ("E1", "P1", "F1", "2025-02-10", "A01", 10, "2025-02-11 00:00:00", 1),
            ("E2", "P2", "F1", "2025-01-10", "A01", 12, "2025-02-11 00:00:00", 1),
        ],
    )
    before = monthly_summary(base)
    after = monthly_summary(base.unionByName(K.as_records(fixes)))
    kinds = {(r["patient_id"], r["year_month"]): r["change"] for r in K.summary_changes(before, after).collect()}
    assert kinds == {("P1", "2025-01"): "removed", ("P1", "2025-02"): "added", ("P2", "2025-01"): "changed"}


def test_split_by_keys_loses_no_match_and_leaves_most_others(spark):
    keys = ["patient_id", "facility_id"]
    rows = spark.range(20_000).selectExpr("IF(id % 7 = 0, NULL, concat('P', id)) AS patient_id", "concat('F', id % 5) AS facility_id", "id")
    wanted = rows.where("id % 100 = 0")
    maybe, rest = split_by_keys(rows, wanted, keys)
    assert maybe.columns == rows.columns and maybe.unionByName(rest).exceptAll(rows).count() == 0
    assert maybe.count() + rest.count() == 20_000
    same = [rest[k].eqNullSafe(wanted[k]) for k in keys]
    assert rest.join(wanted.select(*keys).distinct(), same, "left_semi").count() == 0
    assert maybe.where("patient_id IS NOT NULL").count() < 2_000
    assert split_by_keys(rows, wanted.limit(0), keys)[0].count() == 0


def test_whole_tables_are_shuffled_once_by_their_key(spark, monkeypatch):
    store = CurrentVersionStore(spark, new_run_dir(spark, "test-shuffles"), keep_summary=True, buckets=16)
    plans, write = {}, store._write_buckets

    def noting(df, files, table, bucket):
        stored = write(df, files, table, bucket)
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        plans[f"{table} files"] = len(stored.inputFiles())
        return stored

    monkeypatch.setattr(store, "_write_buckets", noting)
    store.initialize(raw(spark, random_versions(51, 900)))
    for table in ("current", "details", "summary"):
        assert plans[table].count("Exchange") == 1
        assert plans[f"{table} files"] <= 16


def test_untouched_rows_are_read_without_a_shuffle(spark):
    base, fixes = raw(spark, random_versions(61, 3_000)), corrections(spark, random_versions(62, 20, batches=2))
    store = CurrentVersionStore(spark, new_run_dir(spark, "test-untouched"), keep_summary=True)
    store.initialize(base)
    apply_correction_batches(store, fixes)
    for rows, expected in ((store.current(), latest_version), (store.summary(), monthly_summary)):
        top = rows._jdf.queryExecution().optimizedPlan()
        assert top.nodeName() == "Union"
        first = top.children().head().toString()
        assert "Window" not in first and "LeftAnti" not in first
        assert rows_of(rows) == rows_of(expected(base.unionByName(K.as_records(fixes))))


def test_a_single_step_moves_encounters_with_one_shuffle(spark):
    base, fixes = raw(spark, random_versions(71, 200)), corrections(spark, random_versions(72, 90, batches=1))
    changes = fixes.withColumn("v", fixes.batch_no.cast("bigint"))
    single = K.versions_after(base, changes)
    assert single._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert rows_of(single) == rows_of(K.successive_versions(base, changes)) != []


def test_refreshed_groups_are_merged_without_a_second_join(spark):
    base, fixes = raw(spark, random_versions(81, 300)), corrections(spark, random_versions(82, 60, batches=3))
    store = CurrentVersionStore(spark, new_run_dir(spark, "test-merged-groups"), keep_summary=True)
    store.initialize(base)
    apply_correction_batches(store, fixes)
    assert "LeftAnti" not in store.summary()._jdf.queryExecution().optimizedPlan().toString()
    assert rows_of(store.summary()) == rows_of(monthly_summary(base.unionByName(K.as_records(fixes))))


def test_quality_flags_read_a_kept_summary(spark, tmp_path, monkeypatch):
    raw(spark, random_versions(91, 200)).write.parquet(f"{tmp_path}/encounters.parquet")
    corrections(spark, random_versions(92, 40, batches=2)).write.parquet(f"{tmp_path}/encounter_corrections.parquet")
    kept = []

    def noting(summary):
        kept.append(summary.is_cached)
        return with_flag_reason(summary)

    monkeypatch.setattr(correction_queries, "with_flag_reason", noting)
    assert correction_queries.refreshed_quality_flags(spark, str(tmp_path)).count() > 0
    assert kept == [True]


def test_a_commit_notes_rows_and_buckets_as_it_writes(spark):
    store = CurrentVersionStore(spark, new_run_dir(spark, "test-noted"), keep_summary=True, buckets=16)
    base, fixes = raw(spark, random_versions(101, 300)), corrections(spark, random_versions(102, 5, batches=1))
    store.initialize(base)
    for k, rows in enumerate((fixes, fixes.limit(0))):
        changes = K.as_records(rows)
        written, touched, n = store._write(changes, f"try{k}", "changes", store._bucket("encounter_id"))
        assert n == written.count() == changes.count()
        assert written.where(touched).count() == n
        assert store._whole("current", base.schema).where(touched).count() < base.count() / 2


def test_batches_are_listed_and_written_in_two_readings(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    base, fixes = raw(spark, random_versions(111, 60)), corrections(spark, random_versions(112, 40, batches=4))
    store = CurrentVersionStore(spark, new_run_dir(spark, "test-readings"))
    store.initialize(base)
    commits = apply_correction_batches(store, fixes.mapInArrow(counted, fixes.schema))
    assert [c.last_batch for c in commits] == [1, 2, 3, 4] and read.value == 2 * 40
    assert rows_of(store.current()) == rows_of(latest_version(base.unionByName(K.as_records(fixes))))
    for per_write in (2, 3):  # as many batches as fill their writes, and fewer
        store = CurrentVersionStore(spark, new_run_dir(spark, "test-readings"))
        store.initialize(base)
        assert [c.last_batch for c in apply_correction_batches(store, fixes, per_write)] == [1, 2, 3, 4]
