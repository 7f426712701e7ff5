"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.sources.storage import stored


def numbered(df: DataFrame, group: str, order: list[str], label: str) -> DataFrame:
    """``df`` with ``place``, from 0 in each ``group`` by ``order`` (nulls first), and ``size``, the group's number of rows.

    Rows are dealt by ranges of both, so a large group lies in many partitions. Its rows in earlier
    partitions are counted there, so only these counts come together. ``group`` must not be null.
    """
    ranges = [F.col(c).asc_nulls_first() for c in (group, *order)]
    rows = df.repartitionByRange(*ranges).sortWithinPartitions(*ranges).withColumn("at", F.monotonically_increasing_id())
    rows = stored(rows, label).withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy(group, "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy(group)
    so_far = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumns({"size": F.sum("n").over(whole), "before": F.sum("n").over(so_far) - F.col("n")})
    placed = rows.join(parts, [group, "part"]).withColumn("place", F.col("at") - F.col("first") + F.col("before"))
    return placed.select(*df.columns, "place", "size")


def rows_by_key(docs: DataFrame, keys: dict[str, Column], wanted: DataFrame, repeated: DataFrame) -> DataFrame:
    """Whole rows of ``docs`` whose ``keys`` are in ``wanted``, null matching null, and one row for each key.

    ``repeated`` has the keys that several rows share, which few tables have; only their rows are compared.
    """
    packed = docs.select(F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items()))

    def matches(other: DataFrame, how: str) -> DataFrame:
        # Merged at every size, as the keys grow with the table.
        return found.join(other.hint("merge"), reduce(and_, (found[k].eqNullSafe(other[k]) for k in keys)), how)

    found = packed
    found = matches(wanted, "left_semi")
    if not repeated.isEmpty():
        found = matches(repeated, "left_anti").unionByName(matches(repeated, "left_semi").dropDuplicates(list(keys)))
    return found.select("row.*")
