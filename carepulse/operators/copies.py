"""Finding the rows in which two copies of a table differ without moving those in which they agree.

Each copy sums up its rows in buckets by key, where they lie, and only these sums are exchanged. Rows are shuffled and
compared where the sums of a bucket differ.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 65_536  # also the most rows that are broadcast


def _hash(*names: str) -> Column:
    """Hash of these columns as a number that can be summed; a null counts, which ``xxhash64`` alone passes over."""
    marked = [part for name in names for part in (F.col(name).isNull(), F.col(name))]
    return F.xxhash64(*marked).cast("decimal(20,0)")


def bucket_digests(rows: DataFrame, key: str, columns: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Per ``bucket`` of ``key``: number of ``rows`` and the ``digest`` of these columns, which doesn't depend on order.

    Can be stored beside a table, so that later comparisons need not read it again.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    return rows.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("rows"), F.sum(_hash(*columns)).alias("digest"))


def copy_differences(copy: DataFrame, original: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Keys whose rows differ: ``key``, ``status`` and the ``changed_columns``, joined by commas in the original's order.

    ``missing`` keys are only in the original and ``extra`` ones only in the copy; ``changed`` keys are in both, with other rows or another
    number of them. Order doesn't matter, and null equals null, as a key too. Only columns of the original are compared.
    Where the rows of a repeated key hold the same values in other combinations, no column is named. Buckets and
    columns are equal if their 64-bit hashes are.
    """
    columns = original.columns
    sums = ["rows", "digest"]
    left, right = (bucket_digests(t, key, columns, buckets).alias(side) for t, side in ((copy, "c"), (original, "o")))
    differ = [~F.col(f"c.{s}").eqNullSafe(F.col(f"o.{s}")) for s in sums]
    suspects = left.join(right, F.col("c.bucket") == F.col("o.bucket"), "full_outer").where(reduce(or_, differ))
    suspects = F.broadcast(suspects.select(F.coalesce("c.bucket", "o.bucket").alias("suspect")))

    def rows_of(table: DataFrame, copied: int) -> DataFrame:
        found = table.join(suspects, F.pmod(F.xxhash64(key), F.lit(buckets)) == F.col("suspect"), "left_semi")
        counts = (F.lit(n).cast("bigint").alias(side) for side, n in (("in_copy", copied), ("in_original", 1 - copied)))
        return found.select(*[F.col(c).alias(f"value_{n}") for n, c in enumerate(columns)], *counts)

    # Rows that both have equally often cancel out here, so of most keys only the numbers of rows go on.
    values, counts = [f"value_{n}" for n in range(len(columns))], ["in_copy", "in_original"]
    distinct = rows_of(copy, 1).unionByName(rows_of(original, 0)).groupBy(*values).agg(*[F.sum(c).alias(c) for c in counts])
    surplus = F.col("in_copy") - F.col("in_original")
    moved = [F.sum(F.when(surplus != 0, surplus * _hash(v))).alias(f"moved_{v}") for v in values]
    by_key = distinct.groupBy(F.col(f"value_{columns.index(key)}").alias("key")).agg(
        *[F.sum(c).alias(c) for c in counts], F.count_if(surplus != 0).alias("differing"), *moved
    )
    status = F.when(F.col("in_copy") == 0, "missing").when(F.col("in_original") == 0, "extra").otherwise("changed")
    changed = [F.when((status == "changed") & (F.col(f"moved_{v}") != 0), c) for v, c in zip(values, columns, strict=True)]
    return by_key.where("differing > 0").select(F.col("key").alias(key), status.alias("status"), F.concat_ws(",", *changed).alias("changed_columns"))
