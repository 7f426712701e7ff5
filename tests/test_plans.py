"""Plan shapes that matter at scale: pruned scans, pushed filters, no single-task or pairing steps."""

import pytest

from builders import raw

from carepulse.operators.copies import copy_differences
from carepulse.plans import correction_queries, encounter_queries, feed_queries, summary_queries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(spark, build) -> int:
    """Shuffles by key in the plan of ``build()``, when no side of a join is small enough to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        return plan_of(build()).count("Exchange hashpartitioning")
    finally:
        spark.conf.set(name, before)


def test_latest_version_limits_rows_before_the_shuffle(spark, sf_small):
    plan = plan_of(encounter_queries.latest_version(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = plan_of(encounter_queries.check_versions(spark, sf_small))
    assert "ReadSchema: struct<encounter_id:string>" in plan


def test_negative_cost_filter_reaches_the_scan(spark, sf_small):
    plan = plan_of(summary_queries.flag_negative_costs(spark, sf_small))
    assert "PushedFilters: [IsNotNull(total_cost), LessThan(total_cost,0.0)]" in plan


def test_changed_groups_shuffle_each_table_once(spark, sf_small):
    # Encounters and corrections by encounter, then both by group.
    assert shuffles(spark, lambda: correction_queries.summary_changes(spark, sf_small)) == 3


def test_copies_are_compared_in_two_shuffles(spark):
    rows = raw(spark, [])
    # Four more are for the sums of the buckets and their join.
    assert shuffles(spark, lambda: copy_differences(rows, rows, "encounter_id")) <= 6


QUERIES = [
    encounter_queries.monthly_summary,
    encounter_queries.moved_encounters,
    encounter_queries.version_ties,
    encounter_queries.check_cardinality,
    summary_queries.quality_flagged,
    summary_queries.quality_cleaned_by_key,
    summary_queries.flag_breakdown,
    summary_queries.threshold_sensitivity,
    summary_queries.month_overview,
    summary_queries.check_reconciliation,
    feed_queries.feed_monthly_summary,
    feed_queries.feed_quarantine,
    correction_queries.summary_changes,
    correction_queries.correction_merge_counts,
    correction_queries.stale_corrections,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_rows_or_pairings(spark, sf_small, query):
    df = query(spark, sf_small)
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan_of(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned
