"""Comparing a monthly summary from elsewhere with the one computed here."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.schema import SUMMARY_KEY, SUMMARY_MEASURES

LEAST_COST_DIFFERENCE = 0.005


def reconcile_summaries(given: DataFrame, computed: DataFrame) -> DataFrame:
    """Groups on which the two disagree, each with a ``status``; exact repeats in ``given`` count once.

    ``missing`` is only computed, ``extra`` only given, ``repeated`` given with different measures, and ``different`` has
    another count or cost. Null equals only null, and NaN equals no cost. Each side has one row per group before they meet.
    """
    measures = F.struct(*SUMMARY_MEASURES)
    g = given.select(*SUMMARY_KEY, *SUMMARY_MEASURES).distinct().groupBy(*SUMMARY_KEY).agg(F.count("*").alias("rows"), F.max(measures).alias("m")).alias("g")
    c = computed.alias("c")
    joined = g.join(c, reduce(and_, (F.col(f"g.{k}").eqNullSafe(F.col(f"c.{k}")) for k in SUMMARY_KEY)), "full_outer")
    once = F.col("rows") == 1
    cost, expected = F.col("m.total_cost"), F.col("c.total_cost").cast("double")
    same_cost = F.coalesce(F.abs(cost - expected) < LEAST_COST_DIFFERENCE, cost.isNull() & expected.isNull())
    counts = [F.col(f"m.{m}").eqNullSafe(F.col(f"c.{m}")) for m in ("total_encounters", "distinct_diagnosis_count")]
    status = (
        F.when(F.col("rows").isNull(), "missing")
        .when(F.col("c.total_encounters").isNull(), "extra")
        .when(~once, "repeated")
        .when(~reduce(and_, [*counts, same_cost]), "different")
    )
    return joined.select(
        *[F.coalesce(f"g.{k}", f"c.{k}").alias(k) for k in SUMMARY_KEY],
        status.alias("status"),
        F.when(once, F.col("m.total_encounters")).alias("given_encounters"),
        F.col("c.total_encounters").alias("computed_encounters"),
        F.when(once, cost).alias("given_cost"),
        F.col("c.total_cost").alias("computed_cost"),
    ).where("status IS NOT NULL")
