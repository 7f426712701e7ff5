"""Late corrections: merging them into current versions and refreshing the summary.

A correction is just another version of an encounter. Merging keeps, per
encounter, the greatest version under the version order, which is associative,
commutative and idempotent: batch order, row order and replays cannot change
the result, and ``latest(latest(a) + b) == latest(a + b)``. That lets a stored
current-version table absorb batches one at a time.

The summary refresh only recomputes the groups that a touched encounter
leaves or enters; every other group is carried over unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from carepulse.functions.labels import month_label
from carepulse.functions.ordering import version_struct
from carepulse.operators.versions import latest_version
from carepulse.schema import ENCOUNTER_KEY, RAW_COLUMNS, SUMMARY_COLUMNS, SUMMARY_KEY, SUMMARY_SCHEMA, VERSION_COLUMN


def as_records(df: DataFrame, *more: str) -> DataFrame:
    """The seven record columns (drops batch numbers and lineage) and ``more``."""
    return df.select(*RAW_COLUMNS, *more)


def apply_corrections(current_or_raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Current version of every encounter present in either input."""
    return latest_version(as_records(current_or_raw).unionByName(as_records(corrections)))


def with_late_versions(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Per encounter: its current version in ``raw``, ``before``, and the greatest one in ``changes``, ``late``; either may be null.

    Both sides are shuffled by encounter to resolve versions, at most one row per encounter from each task, and joined
    where they then are. The greater of the two is the current version once ``changes`` are merged.
    """
    before, late = (
        latest_version(as_records(rows)).select(ENCOUNTER_KEY, version_struct().alias(name)) for rows, name in ((raw, "before"), (changes, "late"))
    )
    return before.join(late, ENCOUNTER_KEY, "full_outer")


def _key_match(left: DataFrame, right: DataFrame, keys=SUMMARY_KEY) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def changed_groups(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Summary groups whose measures differ once ``changes`` are merged into ``raw``.

    An encounter that keeps its version counts once for both sides. So the table is shuffled once by encounter and once by
    group, whatever share of it changes.
    """
    before, after = F.col("before"), F.greatest("before", "late")

    def part(name: str, version: Column) -> Column:
        return F.struct(F.lit(name).alias("part"), version.alias("version"))

    parts = F.when(before.eqNullSafe(after), F.array(part("kept", before))).otherwise(F.array(part("left", before), part("entered", after)))
    rows = with_late_versions(raw, changes).select(F.inline(parts)).where("version IS NOT NULL").select("part", "version.*")
    measures = []
    for name in ("kept", "left", "entered"):
        own = F.col("part") == name
        measures += [
            F.count_if(own).alias(f"{name}_n"),
            F.sum(F.when(own, F.col("cost"))).alias(f"{name}_cost"),
            F.collect_set(F.when(own, F.col("diagnosis_code"))).alias(f"{name}_codes"),
        ]
    groups = rows.groupBy("patient_id", "facility_id", month_label("encounter_date").alias("year_month")).agg(*measures)

    def side(prefix: str, name: str) -> list[Column]:
        n, kept, own = F.col("kept_n") + F.col(f"{name}_n"), F.col("kept_cost"), F.col(f"{name}_cost")
        return [
            F.when(n > 0, n).alias(f"{prefix}_total_encounters"),
            F.coalesce(kept + own, kept, own).cast("decimal(22,2)").alias(f"{prefix}_total_cost"),
            F.when(n > 0, F.size(F.array_union("kept_codes", f"{name}_codes"))).cast("bigint").alias(f"{prefix}_distinct_diagnosis_count"),
            F.when(n > 0, True).alias(f"_{prefix}"),
        ]

    touched = groups.where("left_n > 0 OR entered_n > 0")
    return _differing(touched.select(*SUMMARY_KEY, *side("b", "left"), *side("a", "entered")), [F.col(k) for k in SUMMARY_KEY])


# What a summary group holds of one diagnosis code. Rows for the same group and code add up, so a change is a row as well.
DETAIL_MEASURES = ("encounters", "priced", "cost")
DETAIL_SCHEMA = StructType(
    [
        *SUMMARY_SCHEMA.fields[:3],
        StructField("diagnosis_code", StringType()),
        StructField("encounters", LongType()),
        StructField("priced", LongType()),
        StructField("cost", DecimalType(22, 2)),
    ]
)


def _details(rows: DataFrame, sign: Column, *steps: str) -> DataFrame:
    """Encounters, those with a cost, and their costs, by group and code; ``rows`` have the month, ``sign`` is 1 or -1 for each."""
    cost = F.coalesce(F.when(sign > 0, F.col("cost")).otherwise(-F.col("cost")), F.lit(0))
    return rows.groupBy(*SUMMARY_KEY, "diagnosis_code", *steps).agg(
        F.sum(sign).cast("bigint").alias("encounters"),
        F.coalesce(F.sum(F.when(F.col("cost").isNotNull(), sign)), F.lit(0)).cast("bigint").alias("priced"),
        F.sum(cost).cast("decimal(22,2)").alias("cost"),
    )


def summary_details(current: DataFrame) -> DataFrame:
    """The summary of current versions, split by diagnosis code, in a form that can be added to.

    Rows are dealt by group, so one task has all codes of a group.
    """
    rows = current.select("patient_id", "facility_id", month_label("encounter_date").alias("year_month"), "diagnosis_code", "cost")
    return _details(rows.repartition(*SUMMARY_KEY), F.lit(1))


def _measures(encounters: Column, priced: Column, cost: Column, codes: Column) -> list[Column]:
    """Summary measures, null for a group without encounters."""
    filled = encounters > 0
    return [
        F.when(filled, encounters).alias("total_encounters"),
        F.when(priced > 0, cost).cast("decimal(22,2)").alias("total_cost"),
        F.when(filled, codes).cast("bigint").alias("distinct_diagnosis_count"),
    ]


def summarize_details(details: DataFrame) -> DataFrame:
    """The monthly summary that ``details``, one row per group and code, add up to."""
    sums = details.groupBy(*SUMMARY_KEY).agg(
        *[F.sum(m).alias(m) for m in DETAIL_MEASURES], F.count_if(F.col("diagnosis_code").isNotNull()).alias("codes")
    )
    return sums.select(*SUMMARY_KEY, *_measures(*[F.col(c) for c in (*DETAIL_MEASURES, "codes")]))


def successive_versions(held: DataFrame, changes: DataFrame) -> DataFrame:
    """Each time that a step of ``changes`` gives an encounter another current version: ``v``, ``before`` and ``now``.

    ``held`` has at least the encounters that change. ``v`` numbers the steps. Versions are first combined by encounter and step, so an encounter has a row for each
    step at most. ``before`` is null for a new encounter.
    """
    held = held.withColumn("v", F.lit(-1).cast("bigint"))
    tops = as_records(held, "v").unionByName(as_records(changes, "v")).groupBy(ENCOUNTER_KEY, "v").agg(F.max(version_struct()).alias("top"))
    in_order = Window.partitionBy(ENCOUNTER_KEY).orderBy("v")
    standing = tops.withColumn("now", F.max("top").over(in_order)).withColumn("before", F.lag("now").over(in_order))
    return standing.where((F.col("v") >= 0) & ~F.col("now").eqNullSafe(F.col("before"))).select("v", "before", "now")


def versions_after(held: DataFrame, changes: DataFrame) -> DataFrame:
    """What :func:`successive_versions` gives for ``changes`` of a single step, with one shuffle and no window."""
    rows = as_records(held.withColumn("v", F.lit(None).cast("bigint")), "v").unionByName(as_records(changes, "v"))
    late = F.col("v").isNotNull()
    tops = rows.groupBy(ENCOUNTER_KEY).agg(
        F.max("v").alias("v"), F.max(F.when(~late, version_struct())).alias("before"), F.max(F.when(late, version_struct())).alias("late")
    )
    standing = tops.where("v IS NOT NULL").select("v", "before", F.greatest("before", "late").alias("now"))
    return standing.where(~F.col("now").eqNullSafe(F.col("before")))


def detail_moves(versions: DataFrame) -> DataFrame:
    """What each step takes from the group and code that an encounter leaves and adds to those that it enters."""
    ends = [F.struct(F.col(c).alias("version"), F.lit(sign).alias("sign")) for c, sign in (("before", -1), ("now", 1))]
    rows = versions.select("v", F.inline(F.array(*ends))).where("version IS NOT NULL").select("v", "sign", "version.*")
    return _details(rows.withColumn("year_month", month_label("encounter_date")), F.col("sign"), "v")


def groups_by_step(details: DataFrame, moves: DataFrame) -> DataFrame:
    """Summary groups that ``moves`` touch, as they are after each step that touches them.

    ``details`` hold at least these groups before the first step, in any number of rows. A group left empty has null for all measures.
    """
    held = details.withColumn("v", F.lit(-1).cast("bigint"))
    # Dealt by group once, which is all that the steps below need.
    rows = held.unionByName(moves.select(*held.columns)).repartition(*SUMMARY_KEY)
    rows = rows.groupBy(*SUMMARY_KEY, "diagnosis_code", "v").agg(*[F.sum(c).alias(c) for c in DETAIL_MEASURES])
    of_code = Window.partitionBy(*SUMMARY_KEY, "diagnosis_code").orderBy("v")
    after = F.sum("encounters").over(of_code)
    appeared = (after > 0).cast("int") - (after - F.col("encounters") > 0).cast("int")
    rows = rows.withColumn("codes", F.when(F.col("diagnosis_code").isNotNull(), appeared).otherwise(0))
    steps = rows.groupBy(*SUMMARY_KEY, "v").agg(*[F.sum(c).alias(c) for c in (*DETAIL_MEASURES, "codes")])
    so_far = Window.partitionBy(*SUMMARY_KEY).orderBy("v")
    totals = steps.select(*SUMMARY_KEY, "v", *[F.sum(c).over(so_far).alias(c) for c in (*DETAIL_MEASURES, "codes")])
    return totals.where("v >= 0").select(*SUMMARY_KEY, *_measures(*[F.col(c) for c in (*DETAIL_MEASURES, "codes")]), "v")


def groups_after(details: DataFrame, moves: DataFrame) -> DataFrame:
    """What :func:`groups_by_step` gives for ``moves`` of a single step, with sums alone and no sorting."""
    held = details.withColumn("v", F.lit(-1).cast("bigint"))
    rows = held.unionByName(moves.select(*held.columns)).repartition(*SUMMARY_KEY)
    sums = [*[F.sum(c).alias(c) for c in DETAIL_MEASURES], F.max("v").alias("v")]
    present = F.col("diagnosis_code").isNotNull() & (F.col("encounters") > 0)
    by_code = rows.groupBy(*SUMMARY_KEY, "diagnosis_code").agg(*sums).withColumn("codes", present.cast("int"))
    totals = by_code.groupBy(*SUMMARY_KEY).agg(*sums, F.sum("codes").alias("codes")).where("v >= 0")
    return totals.select(*SUMMARY_KEY, *_measures(*[F.col(c) for c in (*DETAIL_MEASURES, "codes")]), "v")


def refreshed_groups(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Summary groups that an encounter leaves or enters once ``changes`` are merged into ``current``.

    Each has its new measures; a group left empty has null for all of them.
    """
    held = current.join(changes.select(ENCOUNTER_KEY).distinct(), ENCOUNTER_KEY, "left_semi")
    moves = detail_moves(versions_after(held, changes.withColumn("v", F.lit(0).cast("bigint"))))
    d, m = summary_details(current).alias("d"), moves.select(*SUMMARY_KEY).distinct().alias("m")
    return groups_after(d.join(m, _key_match(d, m), "left_semi"), moves).drop("v")


def replace_groups(summary: DataFrame, groups: DataFrame) -> DataFrame:
    """``summary`` with the groups of :func:`refreshed_groups` in place of its own."""
    s, g = summary.alias("s"), groups.alias("g")
    kept = s.join(g, _key_match(s, g), "left_anti").select(*SUMMARY_COLUMNS)
    return kept.unionByName(groups.where(F.col("total_encounters").isNotNull()).select(*SUMMARY_COLUMNS))


def newest_groups(summary: DataFrame, groups: DataFrame) -> DataFrame:
    """``summary`` with the groups of :func:`groups_by_step` in place of its own, each as its last step left it.

    One shuffle by group, to which each task sends a group once.
    """
    rows = summary.select(*SUMMARY_COLUMNS, F.lit(-1).cast("bigint").alias("v")).unionByName(groups.select(*SUMMARY_COLUMNS, "v"))
    newest = Window.partitionBy(*SUMMARY_KEY).orderBy(F.desc("v"))
    last = rows.withColumn("_n", F.row_number().over(newest)).where("_n = 1")
    return last.where("total_encounters IS NOT NULL").select(*SUMMARY_COLUMNS)


def stale_corrections(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Correction rows older than the greatest stamp already held for their id.

    The raw table is reduced to one stamp per id in each task before any
    shuffle, so an id with very many rows costs no more than others.
    """
    held = raw.groupBy(ENCOUNTER_KEY).agg(F.max(VERSION_COLUMN).alias("held_updated_at"))
    return (
        corrections.select(ENCOUNTER_KEY, VERSION_COLUMN, "batch_no")
        .join(held, ENCOUNTER_KEY)
        .where(F.col(VERSION_COLUMN) < F.col("held_updated_at"))
    )


def correction_merge_counts(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per batch: rows, distinct ids, ids new to everything before, and stale rows.

    "Before" is the raw table plus all earlier batches. Corrections are first
    aggregated per (id, batch) - partial before the shuffle, so a hot id is
    collapsed per task - and the running "seen before" stamp is a window over
    those few rows per id. Each correction row is then compared with the
    stamp seen before its batch through an equi-join on (id, batch).
    """
    c = corrections.select(ENCOUNTER_KEY, VERSION_COLUMN, "batch_no")
    held = raw.groupBy(ENCOUNTER_KEY).agg(F.max(VERSION_COLUMN).alias("_held"))
    per_batch = c.groupBy(ENCOUNTER_KEY, "batch_no").agg(F.max(VERSION_COLUMN).alias("_top"))
    earlier = Window.partitionBy(ENCOUNTER_KEY).orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    seen = (
        per_batch.withColumn("_prior_max", F.max("_top").over(earlier))
        .join(held, ENCOUNTER_KEY, "left")
        .select(
            ENCOUNTER_KEY,
            "batch_no",
            F.greatest(F.col("_held"), F.col("_prior_max")).alias("_seen"),
        )
    )
    j = c.join(seen, [ENCOUNTER_KEY, "batch_no"])
    stale = F.coalesce(F.col(VERSION_COLUMN) < F.col("_seen"), F.lit(False))
    is_new = F.col("_seen").isNull()
    return j.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(ENCOUNTER_KEY).alias("distinct_ids"),
        F.count_distinct(F.when(is_new, F.col(ENCOUNTER_KEY))).alias("new_ids"),
        F.count_if(stale).alias("stale_rows"),
    )


def correction_lag(corrections: DataFrame) -> DataFrame:
    """Per batch: how many days after the visit date its corrections were stamped.

    Rows received (exact repeats included, as delivered), rows with a visit
    date, and the minimum, median, 90th percentile (exact, linearly
    interpolated), maximum and mean lag in days. The exact percentile keeps a
    value -> count map per batch, so its state grows with the number of
    distinct lags, not with rows, and it aggregates partially before the
    shuffle. Guides how long published months should stay open to corrections.
    """
    lag = F.datediff(F.to_date(F.col(VERSION_COLUMN)), F.col("encounter_date"))
    c = corrections.select("batch_no", lag.alias("lag_days"))
    return c.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("lag_days").alias("dated_rows"),
        F.min("lag_days").alias("min_lag_days"),
        F.percentile("lag_days", 0.5).alias("median_lag_days"),
        F.percentile("lag_days", 0.9).alias("p90_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.avg("lag_days").alias("mean_lag_days"),
    )


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups whose measures differ between two summaries, with both sides' values.

    A full outer join on the null-safe key; a side missing a group gives null
    measures and the change is ``added`` or ``removed``.
    """
    b = before.select(*SUMMARY_KEY, *[F.col(m).alias(f"b_{m}") for m in SUMMARY_COLUMNS[3:]], F.lit(True).alias("_b")).alias("b")
    a = after.select(*SUMMARY_KEY, *[F.col(m).alias(f"a_{m}") for m in SUMMARY_COLUMNS[3:]], F.lit(True).alias("_a")).alias("a")
    keys = [F.coalesce(F.col(f"b.{k}"), F.col(f"a.{k}")).alias(k) for k in SUMMARY_KEY]
    return _differing(b.join(a, _key_match(b, a), "full_outer"), keys)


def _differing(sides: DataFrame, keys: list[Column]) -> DataFrame:
    """The groups of ``sides`` whose measures ``b_*`` and ``a_*`` differ; ``_b`` and ``_a`` are null where a side has no such group."""
    same = (
        F.col("b_total_encounters").eqNullSafe(F.col("a_total_encounters"))
        & F.col("b_total_cost").eqNullSafe(F.col("a_total_cost"))
        & F.col("b_distinct_diagnosis_count").eqNullSafe(F.col("a_distinct_diagnosis_count"))
        & F.col("_b").isNotNull()
        & F.col("_a").isNotNull()
    )
    change = (
        F.when(F.col("_b").isNull(), F.lit("added"))
        .when(F.col("_a").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return sides.where(~same).select(
        *keys,
        change.alias("change"),
        F.col("b_total_encounters").alias("before_encounters"),
        F.col("a_total_encounters").alias("after_encounters"),
        F.col("b_total_cost").alias("before_cost"),
        F.col("a_total_cost").alias("after_cost"),
        F.col("b_distinct_diagnosis_count").alias("before_diagnoses"),
        F.col("a_distinct_diagnosis_count").alias("after_diagnoses"),
    )
