"""Distinct patients over any span of months, from small sketches that are stored once for each month.

Distinct counts of single months can't be added up, as most patients come again. Sketches of them can be merged, so a new
span needs no encounter to be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 12  # 4,096 registers: at most 4 kB each, and a standard error of 1.6%
MONTHS = 12


def patient_sketches(current: DataFrame) -> DataFrame:
    """Per ``facility_id`` and ``month`` (its first day): ``encounters`` and a sketch of their ``patients``.

    Encounters without a date are left out. Those without a patient count as encounters only. A null facility is one of its own.
    """
    dated = current.where("encounter_date IS NOT NULL").groupBy("facility_id", F.trunc("encounter_date", "month").alias("month"))
    return dated.agg(F.count("*").alias("encounters"), F.hll_sketch_agg("patient_id", F.lit(SKETCH_BITS)).alias("patients"))


def patients_over_months(sketches: DataFrame, months: int = MONTHS) -> DataFrame:
    """Per facility and month: ``encounters`` and estimated distinct ``patients`` in the ``months`` that end with it.

    A facility has a row for each month whose span holds an encounter, up to the last month of the table.
    """
    last = sketches.select(F.max("month")).scalar()
    ends = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("INTERVAL 1 MONTH")))
    spans = sketches.select("facility_id", ends.alias("end"), "encounters", "patients").where(F.col("end") <= last)
    merged = spans.groupBy("facility_id", "end").agg(
        F.sum("encounters").alias("encounters"), F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients")
    )
    return merged.select("facility_id", F.date_format("end", "yyyy-MM").alias("year_month"), "encounters", "patients")
