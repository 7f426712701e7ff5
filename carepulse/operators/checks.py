"""Table checks: one verdict row ``(check, observed, ..., passed)`` per check.

Each check is a single aggregation on the cluster; nothing but the verdict row
leaves the executors. They guard loads and published tables (row counts,
column sets, repeated ids, value ranges, uniqueness of keys, text formats,
reconciliation between tables).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.schema import RAW_COLUMNS, SUMMARY_KEY

# Visit-date text form: four digits, hyphen, two digits, hyphen, two digits.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _verdict(df: DataFrame, name: str, observed: Column, passed, *extra: Column) -> DataFrame:
    """One-row verdict from aggregate expressions; ``passed`` maps the observed column to a boolean."""
    agg = df.agg(observed.alias("observed"), *extra)
    cols = [F.lit(name).alias("check"), "observed", *[e for e in agg.columns if e != "observed"]]
    return agg.select(*cols).withColumn("passed", passed(F.col("observed")))


def check_row_count(df: DataFrame, low: int = 1, high: int = 10_000_000_000) -> DataFrame:
    """Row count (repeats included) lies within ``[low, high]``."""
    return _verdict(df, "row_count", F.count(F.lit(1)), lambda o: o.between(low, high))


def check_columns(df: DataFrame, expected=RAW_COLUMNS) -> DataFrame:
    """Column set equals ``expected`` exactly (order ignored, case significant).

    The schema is known when the plan is built, so this needs no scan.
    """
    names = sorted(df.columns)
    spark = df.sparkSession
    return spark.range(1).select(
        F.lit("columns").alias("check"),
        F.lit(",".join(names)).alias("observed"),
        F.lit(set(df.columns) == set(expected) and len(df.columns) == len(expected)).alias("passed"),
    )


def check_versions(df: DataFrame, key: str = "encounter_id") -> DataFrame:
    """Rows minus distinct ids; passes when some id has later versions."""
    return _verdict(
        df, "repeated_ids", F.count(F.lit(1)) - F.count_distinct(key), lambda o: o > 0
    )


def check_negative_costs(df: DataFrame, max_share: float = 0.05) -> DataFrame:
    """Negative costs exist but stay below ``max_share`` of all rows."""
    return _verdict(
        df,
        "negative_costs",
        F.count_if(F.col("cost") < 0),
        lambda o: (o > 0) & (o < F.col("rows") * F.lit(max_share)),
        F.count(F.lit(1)).alias("rows"),
    ).select("check", "observed", "rows", "passed")


def check_value_set(df: DataFrame, column: str, allowed: list, required: str) -> DataFrame:
    """Values outside ``allowed`` (null counts as outside) and presence of ``required``."""
    c = F.col(column)
    outside = F.count_if(c.isNull() | ~c.isin(*allowed))
    return _verdict(
        df,
        "months_in_range",
        outside,
        lambda o: (o == 0) & F.col("includes_first"),
        F.coalesce(F.bool_or(c == F.lit(required)), F.lit(False)).alias("includes_first"),
    ).select("check", "observed", "includes_first", "passed")


def month_range(first: str, last: str) -> list[str]:
    """Every ``YYYY-MM`` from ``first`` to ``last`` inclusive."""
    y, m = int(first[:4]), int(first[5:7])
    ly, lm = int(last[:4]), int(last[5:7])
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def check_cardinality(current: DataFrame, summary: DataFrame, column: str = "patient_id") -> DataFrame:
    """Distinct non-null ``column`` of the summary equals that of the current versions."""
    expected = current.agg(F.count_distinct(column)).scalar()
    return summary.agg(F.count_distinct(column).alias("observed")).select(
        F.lit("patient_cardinality").alias("check"),
        "observed",
        expected.alias("expected"),
        (F.col("observed") == expected).alias("passed"),
    )


def check_unique_key(df: DataFrame, keys=SUMMARY_KEY) -> DataFrame:
    """Number of keys occurring in two or more rows; passes at zero."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return _verdict(repeated, "unique_key", F.count(F.lit(1)), lambda o: o == 0)


def check_format(df: DataFrame, column: str, pattern: str = DATE_TEXT_PATTERN, name: str = "date_format") -> DataFrame:
    """Non-null values not wholly matching ``pattern``; passes at zero."""
    c = F.col(column)
    return _verdict(df, name, F.count_if(c.isNotNull() & ~c.rlike(pattern)), lambda o: o == 0)


def summary_rows_valid() -> Column:
    """Positive counts and no more diagnoses than encounters (null is not valid)."""
    return F.coalesce(
        (F.col("total_encounters") > 0)
        & (F.col("distinct_diagnosis_count") > 0)
        & (F.col("distinct_diagnosis_count") <= F.col("total_encounters")),
        F.lit(False),
    )


def check_all_rows(summary: DataFrame) -> DataFrame:
    """Summary rows breaking :func:`summary_rows_valid`; passes at zero."""
    return _verdict(summary, "positive_counts", F.count_if(~summary_rows_valid()), lambda o: o == 0)


def check_reconciliation(raw: DataFrame, summary: DataFrame, visit_rows: DataFrame, cleaned: DataFrame, flagged: DataFrame) -> DataFrame:
    """Summary encounters do not exceed distinct raw ids; the quality split conserves rows."""
    ids = raw.agg(F.count_distinct("encounter_id")).scalar()
    first = summary.agg(F.coalesce(F.sum("total_encounters"), F.lit(0)).cast("long").alias("observed")).select(
        F.lit("encounters_vs_ids").alias("check"),
        "observed",
        ids.alias("expected"),
        (F.col("observed") <= ids).alias("passed"),
    )
    split_rows = cleaned.agg(F.count(F.lit(1))).scalar() + flagged.agg(F.count(F.lit(1))).scalar()
    second = visit_rows.agg(F.count(F.lit(1)).alias("expected")).select(
        F.lit("split_conserves_rows").alias("check"),
        split_rows.alias("observed"),
        "expected",
        (split_rows == F.col("expected")).alias("passed"),
    )
    return first.unionByName(second)


def check_group_totals(summary: DataFrame, group: str = "year_month", measure: str = "total_encounters") -> DataFrame:
    """Per group value (null its own group): summed measure and whether it is positive."""
    return summary.groupBy(group).agg(F.sum(measure).cast("long").alias("encounters")).select(
        group, "encounters", F.coalesce(F.col("encounters") > 0, F.lit(False)).alias("passed")
    )
