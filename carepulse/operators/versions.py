"""Version resolution over raw encounter rows.

The raw table holds one row per version of an encounter and has no key. All
operators here partition by ``encounter_id`` only: a later version can move an
encounter to another patient, facility or month, so filtering on those columns
before resolving versions would revive old versions.

Plan shape: one shuffle on ``encounter_id``. For the current version Spark
inserts a ``WindowGroupLimit`` on both sides of that shuffle, so each task
keeps only the best row per id before and after the exchange. If the raw
table is stored bucketed by ``encounter_id`` (see
:func:`carepulse.sources.sinks.write_clustered_raw`) the shuffle disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.indexing import with_row_number_per_key
from carepulse.functions.labels import month_label
from carepulse.functions.ordering import newest_first, version_struct
from carepulse.schema import ENCOUNTER_KEY, RAW_COLUMNS, TIE_COLUMNS, VERSION_COLUMN


def version_row_number(
    raw: DataFrame,
    key: str = ENCOUNTER_KEY,
    version: str = VERSION_COLUMN,
    ties=TIE_COLUMNS,
    name: str = "version_no",
    hot_floor: int = 1_000_000,
) -> DataFrame:
    """Number every row of each encounter 1, 2, 3 ... newest first.

    Exact repeats take consecutive numbers; number 1 is the current version.
    An encounter with a very large number of rows is split over many tasks
    instead of being numbered by one (see :func:`with_row_number_per_key`).
    """
    return with_row_number_per_key(raw, key, newest_first(version, ties), name, hot_floor)


def _window_version_number(raw: DataFrame, key: str, version: str, ties, name: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*newest_first(version, ties))
    return raw.withColumn(name, F.row_number().over(w))


def latest_version(
    raw: DataFrame, key: str = ENCOUNTER_KEY, version: str = VERSION_COLUMN, ties=TIE_COLUMNS
) -> DataFrame:
    """Keep the whole current row of each encounter.

    Idempotent: applied to its own output it changes nothing. Only number 1
    is kept, which Spark plans as a per-task limit before the shuffle, so a
    hot encounter sends one row per task.
    """
    return (
        _window_version_number(raw, key, version, ties, name="_version_no")
        .where(F.col("_version_no") == 1)
        .drop("_version_no")
    )


def superseded_versions(raw: DataFrame) -> DataFrame:
    """Every raw row except one copy of each encounter's current version.

    A multiset difference (``exceptAll``): identical rows are counted by a
    partial aggregation before any shuffle, so an encounter or a group of
    copies holding a large share of all rows never lands whole in one task.
    """
    return raw.select(*RAW_COLUMNS).exceptAll(latest_version(raw).select(*RAW_COLUMNS))


def version_ties(raw: DataFrame) -> DataFrame:
    """Encounters whose greatest stamp is carried by two or more different rows.

    Two aggregations, both partial before their shuffle: distinct rows per
    (encounter, stamp), then per encounter the count at its greatest stamp.
    """
    per_stamp = raw.groupBy(ENCOUNTER_KEY, VERSION_COLUMN).agg(
        F.count_distinct(F.struct(*[F.col(c) for c in TIE_COLUMNS])).alias("_rows")
    )
    return (
        per_stamp.groupBy(ENCOUNTER_KEY)
        .agg(
            F.max(VERSION_COLUMN).alias("latest_updated_at"),
            F.max_by("_rows", VERSION_COLUMN).alias("tied_rows"),
        )
        .where(F.col("tied_rows") >= 2)
    )


def version_counts(raw: DataFrame) -> DataFrame:
    """Per encounter: rows, distinct rows, first and last stamp."""
    return raw.groupBy(ENCOUNTER_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*[F.col(c) for c in RAW_COLUMNS])).alias("versions"),
        F.min(VERSION_COLUMN).alias("first_updated_at"),
        F.max(VERSION_COLUMN).alias("last_updated_at"),
    )


def moved_encounters(raw: DataFrame) -> DataFrame:
    """Encounters whose current group differs from the group of their first version.

    First and current versions come from ``min`` and ``max`` of the version
    struct in one aggregation, so no window and a single shuffle are needed.
    Groups compare null-safely.
    """
    vs = version_struct()
    ends = raw.groupBy(ENCOUNTER_KEY).agg(F.min(vs).alias("_first"), F.max(vs).alias("_last"))
    first = [
        F.col("_first.patient_id").alias("first_patient_id"),
        F.col("_first.facility_id").alias("first_facility_id"),
        month_label(F.col("_first.encounter_date")).alias("first_year_month"),
    ]
    last = [
        F.col("_last.patient_id").alias("patient_id"),
        F.col("_last.facility_id").alias("facility_id"),
        month_label(F.col("_last.encounter_date")).alias("year_month"),
    ]
    out = ends.select(ENCOUNTER_KEY, *first, *last)
    same = (
        F.col("first_patient_id").eqNullSafe(F.col("patient_id"))
        & F.col("first_facility_id").eqNullSafe(F.col("facility_id"))
        & F.col("first_year_month").eqNullSafe(F.col("year_month"))
    )
    return out.where(~same)


def month_labels(raw: DataFrame) -> DataFrame:
    """Each raw row's id, stamp and ``YYYY-MM`` of its visit date."""
    return raw.select(ENCOUNTER_KEY, VERSION_COLUMN, month_label("encounter_date").alias("year_month"))
