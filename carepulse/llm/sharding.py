"""Dealing documents into shards of even size that keep linked documents together.

Balanced label propagation: documents are first dealt evenly. Then, round by round, linked documents move to the shard
that holds most of their neighbours, as far as its quota of bytes allows. Documents without links fill what is left.

Here, documents with equal texts are linked. Those of one text in one shard are alike, so a round moves counts of
them and not documents: a text has at most one row for each shard, however many copies it has.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.tables import numbered, stored

SHARDS = 40
ROUNDS = 12
BINS = 1000  # for each shard; what is dealt or admitted together
ROW_BYTES = 16  # what a row takes besides its text


def _bin(*key: str | Column, bins: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(bins)).cast("int")


def _dealt(docs: DataFrame, loads: list[int]) -> DataFrame:
    """``docs`` with a ``shard`` that evens out the ``loads`` that the shards have.

    Bins of documents go to the emptiest shard, largest first. Their number is fixed, so the plan stays small.
    """
    bins = BINS * len(loads)
    docs = docs.withColumn("bin", _bin("doc_id", "content", bins=bins))
    sums = sorted((-r.bytes, r.bin) for r in docs.groupBy("bin").agg(F.sum("bytes").alias("bytes")).collect())
    emptiest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(emptiest)
    plan = []
    for less, number in sums:
        load, shard = emptiest[0]
        heapq.heapreplace(emptiest, (load - less, shard))
        plan.append((number, shard))
    return docs.join(F.broadcast(docs.sparkSession.createDataFrame(plan, "bin int, shard int")), "bin").drop("bin")


def _loads(parts: DataFrame, shards: int) -> list[int]:
    found = {r.shard: r.bytes for r in parts.groupBy("shard").agg(F.sum(F.col("n") * F.col("bytes")).alias("bytes")).collect()}
    return [found.get(shard, 0) for shard in range(shards)]


def _propagated(parts: DataFrame, quota: int, shards: int, rounds: int) -> DataFrame:
    """Let the documents of each text gather. ``parts`` has their number ``n`` by ``content`` and ``shard``, each of so many ``bytes``."""
    parts, before = stored(parts, "shard-parts"), None
    for number in range(rounds):
        state = parts.agg(F.count("*"), F.sum(F.col("n") * F.col("n"))).first()  # the second grows with every move
        if state == before:
            break
        before = state
        room = F.array(*[F.lit(quota - load).cast("bigint") for load in _loads(parts, shards)])
        # Neighbours in shards without room attract nobody.
        pull = F.when(room[F.col("shard")] >= F.col("bytes"), F.struct("n", F.xxhash64("content", "shard").alias("tie"), "shard"))
        goals = parts.groupBy("content").agg(F.max(pull).alias("goal"), F.count("*").alias("shards")).where("shards > 1 AND goal IS NOT NULL")
        moves = parts.join(goals.select("content", "goal"), "content").where("shard <> goal.shard AND n <= goal.n")
        moves = moves.withColumns({"to": F.col("goal.shard"), "bin": _bin("content", F.lit(number), bins=BINS)})

        # Texts are admitted bin by bin until the shard is full. Those of the last bin get an even share of its room.
        upto = F.sum("wanted").over(Window.partitionBy("to").orderBy("bin"))
        bins = moves.groupBy("to", "bin").agg(F.sum(F.col("n") * F.col("bytes")).alias("wanted")).withColumn("upto", upto)
        share = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 1 - (F.col("upto") - room[F.col("to")]) / F.col("wanted")))
        moves = moves.join(F.broadcast(bins.select("to", "bin", share.alias("share"))), ["to", "bin"])
        own = Window.partitionBy("content")  # a row for each shard at most
        left = F.floor(F.col("share") * F.sum("n").over(own)) - F.sum("n").over(own.orderBy("shard")) + F.col("n")
        moves = moves.withColumn("moved", F.least("n", left).cast("bigint")).where("moved > 0")
        ends = F.array(F.struct("shard", (-F.col("moved")).alias("n")), F.struct(F.col("to").alias("shard"), F.col("moved").alias("n")))
        changes = moves.select("content", "bytes", F.inline(ends))
        parts = parts.unionByName(changes).groupBy("content", "bytes", "shard").agg(F.sum("n").alias("n")).where("n > 0")
        parts = stored(parts, "shard-parts")
    return parts


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` from 0 and ``slot``, its place in the shard.

    ``size`` is the text's bytes and 16 more. Shards are as even in size as whole documents allow. Equal texts
    share a shard unless they would overfill it. Null and empty texts are equal to each other, and a null id is an id like any other.
    Repeated rows are documents of their own. The same rows give the same shards. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("bigint").alias("bytes"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("content"),
    )
    rows = stored(numbered(rows, "content", ["doc_id"], "texts-in-order"), "texts-with-copies")
    total = rows.agg(F.sum("bytes")).first()[0] or 0

    linked, single = rows.where("size > 1"), rows.where("size = 1")
    parts = _dealt(rows, [0] * shards).where("size > 1").groupBy("content", "bytes", "shard").agg(F.count("*").alias("n"))
    parts = _propagated(parts, -(-total // shards), shards, rounds)
    # Of a text's documents in order, the first go to its first shard, and so on.
    so_far = Window.partitionBy("content").orderBy("shard")
    spans = parts.withColumn("upto", F.sum("n").over(so_far)).groupBy("content").agg(F.array_sort(F.collect_list(F.struct("upto", "shard"))).alias("spans"))
    own = F.filter("spans", lambda span: span.upto > F.col("place"))[0]
    # Stored first, so that the join can deal a text with very many copies to many tasks.
    linked = linked.join(stored(spans, "shard-spans").hint("merge"), "content").withColumn("shard", own.shard).drop("spans")

    placed = _dealt(single, _loads(parts, shards)).unionByName(linked)
    placed = placed.select("doc_id", F.col("bytes"), "text_crc32", "shard")
    slots = numbered(placed, "shard", ["doc_id", "text_crc32"], "shard-slots")
    return slots.select("doc_id", F.col("bytes").alias("size"), "text_crc32", "shard", F.col("place").alias("slot"))
