"""Quality rules over monthly summary rows.

Two rules, both judged on summary rows (after aggregation):

* ``negative_cost``: ``total_cost < 0``. Zero passes; null and NaN pass.
* ``high_encounter_count (>T, pP)``: ``total_encounters`` strictly above the
  exact, linearly interpolated percentile ``p`` (default 0.99) of all non-null
  counts, T being that percentile rounded half to even.

The percentile is a single global value. It is computed as one aggregate (the
exact ``percentile`` keeps a value -> count map, so its state grows with the
number of distinct counts, not with rows) and handed to the row predicate as a
scalar subquery. Spark runs the subquery once and ships one value to every
task: no window without a partition, no cross join, no driver round trip.

Rows are judged one at a time by default, so a repeated key can land on both
sides of the split; the ``*_by_key`` variants judge whole keys instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.labels import (
    NEGATIVE_COST_LABEL,
    REASON_SEPARATOR,
    half_even_whole,
    high_count_label,
)
from carepulse.schema import SUMMARY_KEY, SUMMARY_MEASURES

DEFAULT_PERCENTILE = 0.99
SENSITIVITY_PERCENTILES = (0.5, 0.9, 0.95, 0.99)


# ---------------------------------------------------------------- threshold


def high_count_threshold(summary: DataFrame, percentile: float = DEFAULT_PERCENTILE) -> DataFrame:
    """One row: percentile, exact threshold, its half-even whole label value, number of counts."""
    counts = F.col("total_encounters")
    return summary.agg(
        F.lit(float(percentile)).alias("percentile"),
        F.percentile(counts, float(percentile)).alias("threshold"),
        F.count(counts).alias("values"),
    ).select(
        "percentile",
        "threshold",
        half_even_whole(F.col("threshold")).alias("label_threshold"),
        "values",
    )


def _threshold_scalar(summary: DataFrame, percentile: float) -> Column:
    """Struct(threshold, label) computed once over ``summary`` as a scalar subquery."""
    stats = summary.agg(F.percentile("total_encounters", float(percentile)).alias("t")).select(
        F.struct(
            F.col("t").alias("threshold"),
            high_count_label(F.col("t"), F.lit(float(percentile))).alias("label"),
        )
    )
    return stats.scalar()


def with_rule_inputs(summary: DataFrame, percentile: float = DEFAULT_PERCENTILE) -> DataFrame:
    """Attach the global threshold and its label as columns ``_threshold`` and ``_high_label``.

    The values come from one scalar subquery, evaluated once per query.
    """
    scalar = _threshold_scalar(summary, percentile)
    return summary.withColumn("_threshold", scalar.getField("threshold")).withColumn(
        "_high_label", scalar.getField("label")
    )


def negative_rule() -> Column:
    """``total_cost < 0``; null for a null cost and false for NaN, so neither fails."""
    return F.col("total_cost") < F.lit(0)


def high_rule() -> Column:
    """Count strictly above the attached threshold; null counts never fail."""
    return F.col("total_encounters") > F.col("_threshold")


def _failed_labels() -> Column:
    """Array of failed labels of a row prepared by :func:`with_rule_inputs`.

    Predicates are null (not failing) when the measure is null; NaN costs
    compare false in Spark, so they pass as well.
    """
    return F.array_compact(
        F.array(
            F.when(negative_rule(), F.lit(NEGATIVE_COST_LABEL)),
            F.when(high_rule(), F.col("_high_label")),
        )
    )


_RULE_INPUTS = ("_threshold", "_high_label")


# ---------------------------------------------------------------- single rules


def flag_negative_costs(summary: DataFrame) -> DataFrame:
    """Rows with ``total_cost < 0`` plus ``flag_reason = 'negative_cost'``; repeats kept."""
    return summary.where(negative_rule()).withColumn(
        "flag_reason", F.lit(NEGATIVE_COST_LABEL)
    )


def flag_high_counts(summary: DataFrame, percentile: float = DEFAULT_PERCENTILE) -> DataFrame:
    """Rows whose count is strictly above the global percentile, tagged with the threshold."""
    prepared = with_rule_inputs(summary, percentile)
    return (
        prepared.where(high_rule())
        .withColumn("flag_reason", F.col("_high_label"))
        .drop(*_RULE_INPUTS)
    )


def rule_hits(summary: DataFrame, percentile: float = DEFAULT_PERCENTILE) -> DataFrame:
    """One row per summary row and failed rule (the two rules' hits stacked).

    Built in one scan: each row explodes into its failed labels.
    """
    prepared = with_rule_inputs(summary, percentile)
    return prepared.select(*summary.columns, F.explode(_failed_labels()).alias("flag_reason"))


# ---------------------------------------------------------------- split


def with_flag_reason(summary: DataFrame, percentile: float = DEFAULT_PERCENTILE) -> DataFrame:
    """Add ``flag_reason``: failed labels sorted and joined by '; ', null when none failed."""
    labels = _failed_labels()
    reason = F.when(F.size(labels) > 0, F.array_join(F.array_sort(labels), REASON_SEPARATOR))
    return with_rule_inputs(summary, percentile).withColumn("flag_reason", reason).drop(*_RULE_INPUTS)


def quality_flagged(summary: DataFrame, percentile: float = DEFAULT_PERCENTILE) -> DataFrame:
    """Rows failing at least one rule, with all reasons in alphabetical order."""
    return with_flag_reason(summary, percentile).where(F.col("flag_reason").isNotNull())


def quality_cleaned(summary: DataFrame, percentile: float = DEFAULT_PERCENTILE) -> DataFrame:
    """Rows failing no rule (a null measure never fails)."""
    return (
        with_flag_reason(summary, percentile)
        .where(F.col("flag_reason").isNull())
        .drop("flag_reason")
    )


def split_annotated(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned, flagged) from rows that already carry ``flag_reason``."""
    cleaned = annotated.where(F.col("flag_reason").isNull()).drop("flag_reason")
    flagged = annotated.where(F.col("flag_reason").isNotNull())
    return cleaned, flagged


def quality_split(summary: DataFrame, percentile: float = DEFAULT_PERCENTILE) -> tuple[DataFrame, DataFrame]:
    """(cleaned, flagged), each row judged alone; together they hold every input row."""
    return split_annotated(with_flag_reason(summary, percentile))


# ---------------------------------------------------------------- keyed split


def _key_match(left: DataFrame, right: DataFrame, keys=SUMMARY_KEY) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def quality_flagged_by_key(summary: DataFrame, percentile: float = DEFAULT_PERCENTILE) -> DataFrame:
    """One row per failing key: merged distinct reasons and the measures of one failing row."""
    hits = rule_hits(summary, percentile)
    measures = F.struct(*[F.col(c) for c in SUMMARY_MEASURES])
    merged = hits.groupBy(*SUMMARY_KEY).agg(
        F.max(measures).alias("_m"),
        F.array_join(F.array_sort(F.collect_set("flag_reason")), REASON_SEPARATOR).alias("flag_reason"),
    )
    return merged.select(*SUMMARY_KEY, *[F.col(f"_m.{c}").alias(c) for c in SUMMARY_MEASURES], "flag_reason")


def quality_cleaned_by_key(summary: DataFrame, percentile: float = DEFAULT_PERCENTILE) -> DataFrame:
    """Rows whose key has no failing row anywhere in the input (null-safe key match)."""
    failing = rule_hits(summary, percentile).select(*SUMMARY_KEY).distinct()
    s, f = summary.alias("s"), failing.alias("f")
    return s.join(f, _key_match(s, f), "left_anti").select(*[F.col(f"s.{c}") for c in summary.columns])


# ---------------------------------------------------------------- threshold studies


def threshold_sensitivity(summary: DataFrame, percentiles=SENSITIVITY_PERCENTILES) -> DataFrame:
    """Rows flagged by the count rule at several percentiles, in one pass for all of them."""
    ps = [float(p) for p in percentiles]
    unknown = F.array(*[F.lit(None).cast("double") for _ in ps])  # without any count
    thresholds = summary.agg(F.coalesce(F.percentile("total_encounters", ps), unknown).alias("t")).scalar()
    counts = summary.agg(
        *[F.count_if(F.col("total_encounters") > thresholds[i]).alias(f"n{i}") for i in range(len(ps))]
    )
    rows = counts.select(
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in ps]).alias("percentile"),
                thresholds.alias("threshold"),
                F.array(*[F.col(f"n{i}") for i in range(len(ps))]).alias("flagged_rows"),
            )
        ).alias("r")
    )
    return rows.select(
        F.col("r.percentile").alias("percentile"),
        F.col("r.threshold").alias("threshold"),
        F.col("r.flagged_rows").cast("long").alias("flagged_rows"),
    )


def approx_high_count_threshold(
    summary: DataFrame, percentile: float = DEFAULT_PERCENTILE, accuracy: int = 10000
) -> DataFrame:
    """Approximate percentile (rank error <= n/accuracy) and exact counts for that value.

    ``percentile_approx`` keeps a fixed-size quantile sketch per task instead
    of a value map, so it suits measures with very many distinct values.
    """
    counts = F.col("total_encounters")
    t = summary.agg(F.percentile_approx(counts, float(percentile), accuracy).alias("t")).scalar()
    return summary.agg(
        t.cast("long").alias("threshold"),
        F.count(counts).alias("values"),
        F.count_if(counts > t).alias("flagged_rows"),
    )


def approx_monthly_patients(summary: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per month: exact row count and a HyperLogLog++ estimate of distinct patients."""
    return summary.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("patient_id", rsd=relative_sd).alias("distinct_patients"),
    )

