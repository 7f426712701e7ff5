"""Dense row numbers over a global order without a single-task window.

``row_number()`` over a window with no partition moves every row into one
task. Here the rows are range-partitioned and sorted instead, each row gets its
position inside its partition, and a per-partition offset (the running count
of the partitions before it) is added. The offsets table holds one row per
partition, so its size is bounded by the partition count and it can be
broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.sources.storage import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def with_global_row_number(
    df: DataFrame, order: list[Column], name: str = "row_no", num_partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... following ``order`` across the whole DataFrame.

    The sorted, id-tagged rows are checkpointed once to the shared checkpoint
    folder so that the counting pass and the numbering pass see the same
    partitioning, even if executors are lost and work is recomputed.
    """
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    tagged = ranged.sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)

    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + local + F.lit(1)).alias(name),
        *[c for c in df.columns],
    )


# At most this many keys are handled as hot, so the hot-key table that is
# broadcast has a fixed upper size whatever the input size.
MAX_HOT_KEYS = 10_000


def _null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def with_row_number_per_key(
    df: DataFrame, key: str, order: list[Column], name: str, hot_floor: int = 1_000_000
) -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... within each value of ``key`` following ``order``.

    A plain ``row_number()`` window sends every row of one key to one task,
    so a key holding a large share of all rows becomes a single straggler.
    Here keys are first counted (partial aggregation, one row per key per
    task). Keys above ``max(hot_floor, rows / MAX_HOT_KEYS)`` rows are hot:
    there are at most ``MAX_HOT_KEYS`` of them, so that set is broadcast.

    * Other keys are numbered by the window, partitioned by key.
    * Rows of hot keys are range-partitioned by ``(key, order, random
      spread)``, so a hot key, even one made of identical copies, is split
      over many tasks. Each row's number is its position inside its
      partition, minus the position of the key's first row there, plus the
      key's rows in earlier partitions. Those per (partition, key) figures
      form a table bounded by partitions plus hot keys, which is broadcast.

    Null is a key like any other. Rows that compare equal under ``order``
    take consecutive numbers in either path.
    """
    spark = df.sparkSession
    shared_root(spark)
    threshold = max(int(hot_floor), df.count() // MAX_HOT_KEYS)
    # At most MAX_HOT_KEYS rows; stored once so both joins below read the same set.
    hot_keys = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > F.lit(threshold))
        .select(key)
        .checkpoint(eager=True)
    )
    if hot_keys.isEmpty():
        return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(*order)))

    hot_keys = F.broadcast(hot_keys)
    cold = df.join(hot_keys, _null_safe_match(df, hot_keys, [key]), "left_anti")
    hot = df.join(hot_keys, _null_safe_match(df, hot_keys, [key]), "left_semi")
    cold_numbered = cold.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(*order)))

    ordering = [F.col(key).asc_nulls_first(), *order, F.col("_spread")]
    tagged = (
        hot.withColumn("_spread", F.rand(17))
        .repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    runs = tagged.groupBy(part.alias("_part"), F.col(key)).agg(
        F.count(F.lit(1)).alias("_n"), F.min(local).alias("_start")
    )
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(
        runs.select(
            F.col("_part").alias("_o_part"),
            F.col(key).alias("_o_key"),
            "_start",
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        )
    )
    t = tagged.withColumn("_part", part).withColumn("_local", local)
    joined = t.join(
        offsets, (t["_part"] == offsets["_o_part"]) & t[key].eqNullSafe(offsets["_o_key"]), "inner"
    )
    hot_numbered = joined.select(
        *[t[c] for c in df.columns],
        (F.col("_local") - F.col("_start") + F.col("_before") + F.lit(1)).alias(name),
    )
    return cold_numbered.unionByName(hot_numbered)
