"""Deterministic sample of raw encounters, generated on the cluster.

Row ``i`` (1-based) of the sample is a pure function of ``i``, so the sample
is produced by ``spark.range`` and one projection: any size, any number of
partitions, identical on every run. It has repeated ids (later versions),
versions whose newer row is not the last generated, and negative costs.

The id cardinalities are parameters; ids are zero-padded to the larger of the
classic width and the number of digits the cardinality needs, so a large
sample never merges ids through truncation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.schema import RAW_COLUMNS

# Diagnosis codes cycled through by the sample, in order.
SAMPLE_DIAGNOSES = ("A01", "B02", "C03", "D04", "E05", "F06", "G07")
SAMPLE_FIRST_DATE = "2025-01-01"
SAMPLE_FIRST_STAMP = "2025-01-01 08:00:00"


def integer_range(spark: SparkSession, n: int, num_partitions: int | None = None) -> DataFrame:
    """Integers ``1 .. n`` inclusive as column ``i`` (empty when ``n`` is 0)."""
    return spark.range(1, max(int(n), 0) + 1, 1, num_partitions).select(F.col("id").alias("i"))


def _padded_id(prefix: str, i: Column, modulus: int, width: int) -> Column:
    width = max(width, len(str(modulus)))
    return F.concat(F.lit(prefix), F.lpad(((i % modulus) + 1).cast("string"), width, "0"))


def sample_encounters(
    ids: DataFrame,
    encounters: int = 850,
    patients: int = 50,
    facilities: int = 5,
    days: int = 90,
) -> DataFrame:
    """Raw encounter rows for each ``i`` of ``ids``.

    * ids ``E`` + ((i mod encounters) + 1), patients and facilities likewise;
    * visit date: first date plus (i mod days) days;
    * code: element (i mod 7) of the code list;
    * cost: -(20 + (i mod 80)) when 50 divides i, else 30 + (i mod 450);
    * stamp: first stamp plus (i mod days) days, (i mod 48) hours and
      (i mod 20) minutes, five days later again when 6 divides i.
    """
    i = F.col("i")
    codes = F.array(*[F.lit(c) for c in SAMPLE_DIAGNOSES])
    late_days = F.when(i % 6 == 0, F.lit(5)).otherwise(F.lit(0))
    stamp = F.lit(SAMPLE_FIRST_STAMP).cast("timestamp_ntz") + F.make_dt_interval(
        ((i % days) + late_days).cast("int"), (i % 48).cast("int"), (i % 20).cast("int")
    )
    return ids.select(
        _padded_id("E", i, encounters, 4).alias("encounter_id"),
        _padded_id("P", i, patients, 3).alias("patient_id"),
        _padded_id("F", i, facilities, 3).alias("facility_id"),
        F.date_add(F.lit(SAMPLE_FIRST_DATE).cast("date"), (i % days).cast("int")).alias("encounter_date"),
        F.element_at(codes, (i % len(SAMPLE_DIAGNOSES)).cast("int") + 1).alias("diagnosis_code"),
        F.when(i % 50 == 0, -(20 + (i % 80))).otherwise(30 + (i % 450)).cast("decimal(12,2)").alias("cost"),
        stamp.alias("updated_at"),
    ).select(*RAW_COLUMNS)


def generate_encounters(spark: SparkSession, n: int, num_partitions: int | None = None, **sizes) -> DataFrame:
    """``n`` sample rows (see :func:`sample_encounters`)."""
    return sample_encounters(integer_range(spark, n, num_partitions), **sizes)
