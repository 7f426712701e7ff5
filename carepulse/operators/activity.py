"""Patterns of visits over current encounter versions: returns, unusual diagnoses, unusually busy groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.labels import month_label
from carepulse.schema import SUMMARY_KEY
from carepulse.sources.storage import shared_root

RETURN_DAYS = 30
CARE_MONTHS = 12
BASELINE_MONTHS = 12


def _computed_once(grouped: DataFrame) -> DataFrame:
    """Checkpoint a grouped table that several steps read, so that versions are resolved a single time."""
    shared_root(grouped.sparkSession)
    return grouped.checkpoint(eager=True)


def return_visits(current: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Per facility and month: encounters, and those followed by another of the same patient within ``days``.

    Encounters are first counted by patient, facility and day, so a patient's window holds at most one row per
    facility and day, however many encounters there are.
    """
    daily = (
        current.where("patient_id IS NOT NULL AND encounter_date IS NOT NULL")
        .groupBy("patient_id", "facility_id", "encounter_date")
        .agg(F.count("*").alias("n"))
        .withColumn("day", F.unix_date("encounter_date"))
    )
    later_anywhere = Window.partitionBy("patient_id").orderBy("day").rangeBetween(1, days)
    later_here = Window.partitionBy("patient_id", "facility_id").orderBy("day").rangeBetween(1, days)
    followed = daily.withColumns(
        {"anywhere": F.count("*").over(later_anywhere) > 0, "here": F.count("*").over(later_here) > 0}
    )
    return followed.groupBy("facility_id", month_label("encounter_date").alias("year_month")).agg(
        F.sum("n").alias("encounters"),
        F.sum(F.when(F.col("anywhere"), F.col("n")).otherwise(0)).alias("returned"),
        F.sum(F.when(F.col("here"), F.col("n")).otherwise(0)).alias("returned_here"),
    )


def diagnosis_alerts(current: DataFrame, months: int = BASELINE_MONTHS) -> DataFrame:
    """Per diagnosis code and month: encounters, the level expected from the ``months`` before, and whether they exceed it.

    The level is the mean plus twice the population standard deviation; months without an encounter count as 0. With
    s the sum and q the sum of squares over k months it is (s + 2 * sqrt(k * q - s * s)) / k. The alert compares
    squares of whole numbers, so no rounding can tip it. The first ``months`` of the data have no full baseline and no row.
    """
    number = F.year("encounter_date") * 12 + F.month("encounter_date")
    monthly = _computed_once(
        current.where("encounter_date IS NOT NULL AND diagnosis_code IS NOT NULL")
        .groupBy("diagnosis_code", number.alias("number"), month_label("encounter_date").alias("year_month"))
        .agg(F.count("*").alias("encounters"))
    )
    earliest = monthly.agg(F.min("number")).scalar()
    before = Window.partitionBy("diagnosis_code").orderBy("number").rangeBetween(-months, -1)
    n = F.col("encounters").cast("decimal(18,0)")
    judged = monthly.withColumns(
        {
            "s": F.coalesce(F.sum(n).over(before), F.lit(0)).cast("decimal(18,0)"),
            "q": F.coalesce(F.sum(n * n).over(before), F.lit(0)).cast("decimal(36,0)"),
        }
    ).withColumn("spread", F.col("q") * months - F.col("s") * F.col("s"))
    above = n * months - F.col("s")
    return judged.where(F.col("number") >= earliest + months).select(
        "diagnosis_code",
        "year_month",
        "encounters",
        ((F.col("s").cast("double") + 2 * F.sqrt(F.col("spread").cast("double"))) / months).alias("threshold"),
        ((above > 0) & (above.cast("decimal(19,0)") * above.cast("decimal(19,0)") > F.col("spread") * 4)).alias("alert"),
    )


def high_count_review(current: DataFrame, percentile: float = 0.99) -> DataFrame:
    """Groups of patient, facility and month with a count above the percentile, and what may explain it.

    Encounters are first counted by day and code, which gives the days, the possible duplicates and the
    counts from one shuffled table.
    """
    same_day = current.groupBy("patient_id", "facility_id", "encounter_date", "diagnosis_code").agg(
        F.count("*").alias("n"), F.count_if(F.col("cost") < 0).alias("negative")
    )
    known = F.col("encounter_date").isNotNull() & F.col("diagnosis_code").isNotNull()
    groups = same_day.groupBy("patient_id", "facility_id", month_label("encounter_date").alias("year_month")).agg(
        F.sum("n").alias("total_encounters"),
        F.size(F.collect_set("encounter_date")).cast("bigint").alias("visit_days"),  # at most 31
        F.sum(F.when(known, F.col("n") - 1).otherwise(0)).alias("possible_duplicates"),
        F.sum("negative").alias("negative_encounters"),
    )
    groups = _computed_once(groups)
    high = groups.where(F.col("total_encounters") > groups.agg(F.percentile("total_encounters", percentile)).scalar())
    active = groups.where("patient_id IS NOT NULL").groupBy("patient_id").agg(F.count_distinct("year_month").alias("active_months"))
    return high.join(active, "patient_id", "left").select(
        *SUMMARY_KEY, "total_encounters", "visit_days", "possible_duplicates", "negative_encounters", "active_months"
    )


def active_patients(current: DataFrame, months: int = CARE_MONTHS) -> DataFrame:
    """Per facility and month: patients with a visit there in the last ``months`` months, and who joined, came back or lapsed.

    A patient's months at a facility give the few months in which they join, lapse and come back. Running
    totals over these changes are the active patients, so nothing is repeated for each month of care.
    """
    number = F.year("encounter_date") * 12 + F.month("encounter_date") - 1
    visits = current.where("patient_id IS NOT NULL AND facility_id IS NOT NULL AND encounter_date IS NOT NULL")
    visits = _computed_once(visits.groupBy("facility_id", "patient_id", number.alias("month")).agg(F.lit(1).alias("one")).drop("one"))
    latest = visits.agg(F.max("month")).scalar()
    in_order = Window.partitionBy("facility_id", "patient_id").orderBy("month")
    after = visits.withColumns({"last": F.lag("month").over(in_order), "next": F.lead("month").over(in_order)})
    lapses = F.col("next").isNull() | (F.col("next") > F.col("month") + months)
    kinds = {
        "new_patients": F.when(F.col("last").isNull(), F.col("month")),
        "returned_patients": F.when(F.col("month") > F.col("last") + months, F.col("month")),
        "lapsed_patients": F.when(lapses, F.col("month") + months),
    }
    events = F.array(*[F.struct(month.alias("month"), *[F.lit(int(k == kind)).alias(k) for k in kinds]) for kind, month in kinds.items()])
    changes = after.select("facility_id", F.inline(events)).where(F.col("month") <= latest)
    monthly = changes.groupBy("facility_id", "month").agg(*[F.sum(k).alias(k) for k in kinds])

    # From here on there is at most one row per facility and month.
    by_month = Window.partitionBy("facility_id").orderBy("month")
    balance = F.col("new_patients") + F.col("returned_patients") - F.col("lapsed_patients")
    monthly = monthly.withColumns({"active_patients": F.sum(balance).over(by_month), "until": F.coalesce(F.lead("month").over(by_month) - 1, latest)})
    filled = monthly.withColumn("shown", F.explode(F.sequence("month", "until")))
    changed = F.col("shown") == F.col("month")
    counts = [F.when(changed, F.col(k)).otherwise(0).alias(k) for k in kinds]
    label = F.format_string("%04d-%02d", F.floor(F.col("shown") / 12), F.col("shown") % 12 + 1)
    rows = filled.select("facility_id", label.alias("year_month"), "active_patients", *counts)
    return rows.where("active_patients > 0 OR lapsed_patients > 0")
