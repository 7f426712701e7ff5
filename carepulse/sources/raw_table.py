"""The typed raw encounter table: declaration, constraint checks and loads.

Spark does not enforce ``NOT NULL`` or text lengths on file-based tables, so
the declared constraints are checked explicitly before a load: no column may
be null, the ids may hold at most 20 characters and the diagnosis code at most
10. A load with any violation writes nothing and hands back its violations.

Appends are by column name, so the column order of the load does not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.schema import RAW_COLUMNS, RAW_SCHEMA, RAW_TEXT_LIMITS


def create_raw_table(spark: SparkSession, table: str, path: str) -> None:
    """Declare the raw table at ``path`` if the catalog does not have it yet."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet LOCATION '{path}'")


def _breaches(df: DataFrame) -> Column:
    """The rules that a row breaks, as an array of ``column_name`` and ``rule``."""
    limits = dict(RAW_TEXT_LIMITS)

    def breach(name: str, rule: str) -> Column:
        return F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"))

    hits = []
    declared_cost = T.DecimalType(12, 2)
    if df.schema["cost"].dataType != declared_cost:
        unfit = F.col("cost").isNotNull() & F.col("cost").try_cast(declared_cost).isNull()
        hits.append(F.when(unfit, breach("cost", "out_of_range")))
    for name in RAW_COLUMNS:
        hits.append(F.when(F.col(name).isNull(), breach(name, "null")))
        if name in limits:
            hits.append(F.when(F.length(name) > limits[name], breach(name, "too_long")))
    return F.array_compact(F.array(*hits))


def schema_violations(df: DataFrame) -> DataFrame:
    """One row per row and broken rule: encounter_id, updated_at, column_name, rule.

    Rules are ``null`` (any column) and ``too_long`` (text longer than its
    declared limit, counting characters, blanks included). A load whose cost
    column is wider than the declared ``decimal(12,2)`` (text, a wider
    decimal) is also checked for ``out_of_range`` costs that would not fit.
    """
    return df.select("encounter_id", "updated_at", F.inline(_breaches(df)))


def sound_rows(df: DataFrame) -> DataFrame:
    """The rows that break no rule of :func:`schema_violations`."""
    return df.where(F.size(_breaches(df)) == 0)


@dataclass
class LoadResult:
    """Outcome of a checked load: whether rows were appended and the violations found."""

    appended: bool
    violation_count: int
    violations: DataFrame


def append_checked(df: DataFrame, table: str) -> LoadResult:
    """Append ``df`` to ``table`` by column name, all or nothing.

    The whole load is checked in one aggregation pass first; only a clean
    load is written.
    """
    violations = schema_violations(df)
    count = violations.agg(F.count(F.lit(1))).first()[0]
    if count == 0:
        df.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields]).write.mode("append").saveAsTable(table)
    return LoadResult(appended=count == 0, violation_count=count, violations=violations)


def append_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` by column name without constraint checks."""
    df.select(*RAW_COLUMNS).write.mode("append").saveAsTable(table)
