"""What facilities typically charge for a diagnosis, with exact medians at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.sources.storage import shared_root

CLASS_BITS = 16  # amounts are first counted in classes of 2 ** 16 cents


def exact_medians(amounts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, their number of ``encounters`` and the exact ``median`` of ``cents``, given ``n`` times in each row.

    A histogram of coarse classes tells in which of them the middle lies, and only the amounts of that class are
    then put in order. So a group with very many different amounts is never held or sorted as a whole.
    The middle of an even number of amounts is the mean of two, which may lie in different classes. ``keys`` must not be null.
    """
    amounts = amounts.withColumn("class", F.shiftright("cents", CLASS_BITS))
    so_far = Window.partitionBy(*keys).orderBy("class")
    classes = amounts.groupBy(*keys, "class").agg(F.sum("n").alias("held")).withColumn("upto", F.sum("held").over(so_far))
    classes = classes.withColumn("encounters", F.sum("held").over(Window.partitionBy(*keys)))
    lower, upper = F.expr("(encounters + 1) div 2"), F.expr("encounters div 2 + 1")  # counted from 1
    middle = F.filter(F.array(lower, upper), lambda rank: (rank <= F.col("upto")) & (rank > F.col("upto") - F.col("held")))
    found = classes.withColumn("ranks", F.transform(middle, lambda rank: rank - (F.col("upto") - F.col("held")))).where("size(ranks) > 0")

    inside = Window.partitionBy(*keys, "class").orderBy("cents")
    near = amounts.join(found.select(*keys, "class", "encounters", "ranks"), [*keys, "class"]).withColumn("last", F.sum("n").over(inside))
    hits = F.size(F.filter("ranks", lambda rank: (rank <= F.col("last")) & (rank > F.col("last") - F.col("n"))))
    total = F.sum(F.col("cents") * hits)
    return near.groupBy(*keys).agg(F.max("encounters").alias("encounters"), (total / F.lit(200.0)).alias("median"))


def facility_cost_comparison(current: DataFrame) -> DataFrame:
    """Median cost per diagnosis code and facility, the code's median at all facilities, and their ratio.

    Encounters without a code or with a cost below zero or none don't count. A null facility is one of its own.
    """
    priced = current.where("diagnosis_code IS NOT NULL AND cost >= 0")
    place = F.when(F.col("facility_id").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), "facility_id"))
    amounts = priced.groupBy("diagnosis_code", place.alias("place"), (F.col("cost") * 100).cast("bigint").alias("cents")).agg(F.count("*").alias("n"))
    shared_root(current.sparkSession)
    amounts = amounts.checkpoint(eager=True)  # read by both medians, so versions are resolved once
    own = exact_medians(amounts, ["diagnosis_code", "place"])
    overall = exact_medians(amounts.groupBy("diagnosis_code", "cents").agg(F.sum("n").alias("n")), ["diagnosis_code"])
    joined = own.join(overall.select("diagnosis_code", F.col("median").alias("overall_median")), "diagnosis_code")
    return joined.select(
        "diagnosis_code",
        F.when(F.col("place") != "", F.expr("substring(place, 2)")).alias("facility_id"),
        "encounters",
        F.col("median").alias("median_cost"),
        "overall_median",
        (F.col("median") / F.nullif("overall_median", F.lit(0.0))).alias("ratio"),
    )
