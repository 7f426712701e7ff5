"""Monthly summary per patient, facility and month.

Input is one current row per encounter (see :mod:`carepulse.operators.versions`),
so the encounter count is a plain row count and needs no distinct aggregate.
Distinct diagnoses are gathered as a set per group, which is bounded by the
codes of one patient, facility and month. So the summary needs one shuffle, and
partial aggregates collapse a hot patient's rows before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.indexing import with_global_row_number
from carepulse.functions.labels import month_label
from carepulse.operators.versions import latest_version
from carepulse.schema import SUMMARY_COLUMNS, SUMMARY_KEY


def summarize_current(current: DataFrame) -> DataFrame:
    """Aggregate current encounter rows per (patient_id, facility_id, year_month).

    Null key values form groups of their own. ``total_cost`` is the exact
    decimal sum of non-null costs (null when every cost is null);
    ``distinct_diagnosis_count`` counts non-null codes exactly as stored.
    """
    return (
        current.groupBy(
            F.col("patient_id"),
            F.col("facility_id"),
            month_label("encounter_date").alias("year_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.sum("cost").alias("total_cost"),
            F.size(F.collect_set("diagnosis_code")).cast("bigint").alias("distinct_diagnosis_count"),
        )
        .select(*SUMMARY_COLUMNS)
    )


def monthly_summary(raw: DataFrame) -> DataFrame:
    """Raw versioned rows -> current versions -> monthly summary."""
    return summarize_current(latest_version(raw))


def facility_monthly_summary(current: DataFrame) -> DataFrame:
    """Per facility and month over current versions: patients, encounters, cost and reversals.

    The facility view of the same current rows the patient summary uses; a
    skewed facility is absorbed by map-side partial aggregation.
    """
    return current.groupBy(
        F.col("facility_id"), month_label("encounter_date").alias("year_month")
    ).agg(
        F.count_distinct("patient_id").alias("patients"),
        F.count(F.lit(1)).alias("encounters"),
        F.sum("cost").alias("total_cost"),
        F.count_if(F.col("cost") < 0).alias("negative_cost_encounters"),
    )


def diagnosis_mix(current: DataFrame) -> DataFrame:
    """Per facility and month over current versions: encounters, distinct diagnoses and the
    leading diagnosis (most encounters, ties to the smallest code) with its share.

    Two aggregations, each partial before its shuffle: first per (facility,
    month, code), then per (facility, month) over those counts, where the
    leader is the least of ``(-count, code)``. A hot code or a hot facility
    month is collapsed per task before it moves; no window and no pairing.
    A null code counts as an encounter but never leads; a group with only
    null codes has no leader.
    """
    group = [F.col("facility_id"), month_label("encounter_date").alias("year_month")]
    per_code = current.groupBy(*group, F.col("diagnosis_code")).agg(F.count(F.lit(1)).alias("_n"))
    leader = F.when(
        F.col("diagnosis_code").isNotNull(),
        F.struct((-F.col("_n")).alias("neg"), F.col("diagnosis_code").alias("code")),
    )
    mix = per_code.groupBy("facility_id", "year_month").agg(
        F.sum("_n").alias("encounters"),
        F.count("diagnosis_code").alias("distinct_diagnoses"),
        F.min(leader).alias("_top"),
    )
    return mix.select(
        "facility_id",
        "year_month",
        "encounters",
        "distinct_diagnoses",
        F.col("_top.code").alias("top_diagnosis"),
        (-F.col("_top.neg")).alias("top_diagnosis_encounters"),
        ((-F.col("_top.neg")) / F.col("encounters")).alias("top_share"),
    )


def top_patients(current: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` patients with the most current encounters (ties by patient id), ranked.

    Aggregation is partial per task, and ``orderBy().limit()`` keeps at most
    ``n`` rows per task, so a patient holding a large share of all rows costs
    no more than any other.
    """
    from pyspark.sql import Window

    per_patient = (
        current.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.sum("cost").alias("total_cost"),
            F.count_distinct("facility_id").alias("facilities"),
        )
    )
    order = [F.col("encounters").desc(), F.col("patient_id").asc()]
    top = per_patient.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), *per_patient.columns)


def facility_skew(current: DataFrame) -> DataFrame:
    """Per facility: current encounters, summary rows and patients, with each
    facility's share of all encounters and of all summary rows.

    Sizing aid for partitioning and for watching hot facilities. The patient
    summary is aggregated first (partial per task), then per facility; the two
    grand totals are one scalar subquery over the per-facility rows, so no
    window over the whole table and no join are needed. A null facility is a
    group of its own.
    """
    per_facility = summarize_current(current).groupBy("facility_id").agg(
        F.sum("total_encounters").alias("encounters"),
        F.count(F.lit(1)).alias("summary_rows"),
        F.count_distinct("patient_id").alias("patients"),
    )
    totals = per_facility.agg(
        F.struct(F.sum("encounters").alias("encounters"), F.sum("summary_rows").alias("rows"))
    ).scalar()
    return per_facility.select(
        "facility_id",
        "encounters",
        (F.col("encounters") / totals.getField("encounters")).alias("encounter_share"),
        "summary_rows",
        (F.col("summary_rows") / totals.getField("rows")).alias("summary_row_share"),
        "patients",
    )


def _month_index(date_col: str) -> Column:
    """Months since year 0: ``year * 12 + month - 1``."""
    return F.year(date_col) * F.lit(12) + F.month(date_col) - F.lit(1)


def _index_label(index: Column) -> Column:
    """``YYYY-MM`` of a month index."""
    return F.format_string("%04d-%02d", F.floor(index / F.lit(12)), F.pmod(index, F.lit(12)) + F.lit(1))


def patient_month_history(current: DataFrame) -> DataFrame:
    """Per patient over current versions with a visit date: encounters, months
    with activity, first and last month, the span between them, and the longest
    run of calendar months without a visit between two active months.

    One shuffle by patient: ``collect_set`` of month indexes aggregates partially
    per task, so a patient with a large share of all rows sends at most one
    value per month from each task, and a patient's state is bounded by the
    months of history, not by visits. Gaps come from array functions over the
    sorted months (no window). Rows with a null patient or date are skipped.
    """
    per_patient = (
        current.where(F.col("patient_id").isNotNull() & F.col("encounter_date").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.array_sort(F.collect_set(_month_index("encounter_date"))).alias("_months"),
        )
    )
    months = F.col("_months")
    pairs = F.size(months) - F.lit(1)
    gaps = F.zip_with(
        F.slice(months, F.lit(2), pairs), F.slice(months, F.lit(1), pairs), lambda later, earlier: later - earlier - 1
    )
    first, last = F.element_at(months, 1), F.element_at(months, -1)
    return per_patient.select(
        "patient_id",
        "encounters",
        F.size(months).cast("long").alias("active_months"),
        _index_label(first).alias("first_month"),
        _index_label(last).alias("last_month"),
        (last - first + F.lit(1)).cast("long").alias("span_months"),
        F.coalesce(F.array_max(gaps), F.lit(0)).cast("long").alias("longest_gap_months"),
    )


def summary_order():
    """Published order: key columns ascending by code point, nulls last."""
    return [F.col(c).asc_nulls_last() for c in SUMMARY_KEY]


def ordered_summary(summary: DataFrame) -> DataFrame:
    """Summary rows numbered 1, 2, 3 ... in published order (distributed numbering)."""
    return with_global_row_number(summary, summary_order(), name="row_no")


def top_summary_rows(summary: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in published order, numbered.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``), so at
    most ``n`` rows per task travel; numbering then runs over those ``n`` rows.
    """
    from pyspark.sql import Window

    top = summary.orderBy(*summary_order()).limit(n)
    w = Window.orderBy(*summary_order())
    return top.select(F.row_number().over(w).cast("long").alias("row_no"), *SUMMARY_COLUMNS)
