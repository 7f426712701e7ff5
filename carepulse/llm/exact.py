"""Exact duplicates: documents whose texts are the same but for white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.tables import rows_by_key, stored


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Documents are grouped by a 128-bit hash of their normalised text. Only texts whose hash occurs
    again are compared: inside a hash group they are grouped by their bytes, so texts that merely
    share a hash stay apart. Of equal texts the row with the smallest id stays. Groups are combined
    in each task before they are shuffled, however many copies there are.

    Null and empty texts are equal to each other. A null id stays only if its text has no other id. Of
    repeated rows, with the same id and text, one stays.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("content"))
    rows = rows.withColumn("hash", content_hash("content"))
    repeated = stored(rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated-hashes")
    # Merged at every size, as these hashes grow with the corpus and are never safe to broadcast.
    marked = rows.join(repeated.withColumn("again", F.lit(True)).hint("merge"), "hash", "left").select(
        "doc_id", "hash", F.sha2("content", 256).alias("text_sha256"), F.when(F.col("again"), F.col("content")).alias("content")
    )
    marked = stored(marked, "hashed-documents")

    alone = marked.where("content IS NULL").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    copies = marked.where("content IS NOT NULL")
    groups = stored(
        copies.groupBy("hash", "content").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "equal-texts"
    )
    copies = stored(copies.join(groups, ["hash", "content"]).select("doc_id", "keep_id", "group_size", "text_sha256"), "copies")
    first = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    later = copies.where(~first).withColumn("kept", F.lit(False))
    # One row of each group is left here, unless ids repeat.
    one = Window.partitionBy("text_sha256", "keep_id").orderBy("doc_id")
    stay = copies.where(first).withColumn("kept", F.row_number().over(one) == 1)
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return alone.unionByName(later.select(columns)).unionByName(stay.select(columns))


def keep_first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    judged = exact_duplicates(docs, id_col, text_col)
    keys = {"doc_id": F.col(id_col), "text_sha256": F.sha2(normalised(F.col(text_col)), 256)}
    repeated = judged.where("NOT kept AND doc_id <=> keep_id").select(*keys).distinct()
    return rows_by_key(docs, keys, judged.where("kept").select(*keys), repeated)
