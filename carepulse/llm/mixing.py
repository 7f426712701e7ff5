"""Mixing overlapping sources of documents to target weights.

A document may belong to several sources. Documents are added up by their membership
pattern (the set of their sources), which gives a small flow network: patterns supply words,
sources demand their targets. Using a pattern's words a second or third time costs more each time, so
the cheapest flow repeats text only where a source runs short, and evenly. Each pattern's flow
is then filled with whole documents in a seeded random order.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from carepulse.llm.tables import stored

MAX_COPIES = 3
START = object()  # where a path through the sources begins; None is a source
GROUP = 500  # documents, about, among which a pattern's last words are chosen one by one


def capped_targets(sizes: dict, weights: dict, total: int, most: int = MAX_COPIES) -> dict:
    """Share ``total`` by weight, with no source above ``most`` times its size; what is over is shared again."""
    targets, free = {}, sorted(sizes, key=lambda s: most * sizes[s] / weights[s])
    left, weight = float(total), float(sum(weights.values()))
    for source in free:
        targets[source] = min(float(most * sizes[source]), left * weights[source] / weight) if weight > 0 else 0.0
        left -= targets[source]
        weight -= weights[source]
    return targets


def cheapest_flow(supply: dict[tuple, int], demand: dict, most: int = MAX_COPIES) -> dict[tuple, int]:
    """Words to take of each pattern so that the sources' demands are met at the lowest repetition cost.

    The ``k``-th use of a pattern's words costs ``k`` per word. Successive shortest paths: each
    path runs from a pattern's cheapest free words to a source that still needs some, maybe rerouting
    words of other patterns on its way.
    """
    flow: dict[tuple, int] = {}
    taken = dict.fromkeys(supply, 0)
    need = {s: round(x) for s, x in demand.items()}
    members: dict = {s: [] for s in need}
    for pattern in supply:
        for source in pattern:
            members[source].append(pattern)
    starts = [(1, k) for k, p in enumerate(supply) if supply[p] > 0]
    patterns = list(supply)
    heapq.heapify(starts)
    while starts:
        cost, k = heapq.heappop(starts)
        pattern = patterns[k]
        room = cost * supply[pattern] - taken[pattern]
        while room > 0:
            # Breadth first over sources; a source without need may pass words of another pattern on.
            came: dict = {source: (pattern, START) for source in pattern}
            queue = list(pattern)
            end = START
            for source in queue:
                if need[source] > 0:
                    end = source
                    break
                for other in members[source]:
                    if flow.get((other, source), 0) > 0:
                        for further in other:
                            if further not in came:
                                came[further] = (other, source)
                                queue.append(further)
            if end is START:
                break
            path, source = [], end
            while source is not START:
                via, previous = came[source]
                path.append((via, previous, source))
                source = previous
            amount = min([room, need[end]] + [flow[via, previous] for via, previous, _ in path if previous is not START])
            for via, previous, source in path:
                flow[via, source] = flow.get((via, source), 0) + amount
                if previous is not START:
                    flow[via, previous] -= amount
            taken[pattern] += amount
            need[end] -= amount
            room -= amount
        if room == 0 and cost < most:
            heapq.heappush(starts, (cost + 1, k))
    return taken


def _choose(table: pa.Table) -> pa.Table:
    """Of the documents around the point where a pattern's words run out, those that still fit, in seeded order."""
    rows = sorted(zip(table["place"].to_pylist(), table["doc_id"].to_pylist(), table["size"].to_pylist(), strict=True), key=str)
    left = table["rest"][0].as_py()
    extra = [0] * len(rows)
    for _ in range(MAX_COPIES - table["base"][0].as_py()):  # what is left after one round goes to small documents again
        for k, (_, _, size) in enumerate(rows):
            if 0 < size <= left:
                extra[k] += 1
                left -= size
    return pa.table(
        {
            "doc_id": pa.array([r[1] for r in rows], pa.int64()),
            "size": pa.array([r[2] for r in rows], pa.int64()),
            "key": pa.array([table["key"][0].as_py()] * len(rows), pa.string()),
            "extra": pa.array(extra, pa.int64()),
        }
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """Per document: ``doc_id``, ``size`` in words, ``sources``, their ``source_sizes`` and ``targets``, ``copies`` and ``taken``.

    ``source_col`` holds one source or an array of them. The sources in code point order, null last,
    take the ``weights`` in turn and share as many words as all documents have; a target ends at
    three times its source's size, and what is over is shared by the others. ``taken`` is the
    document's size times the copies that the mix holds, at most three.

    A null source is a source of its own, and so is an empty array. Null and empty texts have size 0 and
    are never taken. Repeated rows count as documents of their own. The same rows, weights and seed give the same mix.
    """
    source = F.col(source_col)
    if not isinstance(docs.schema[source_col].dataType, ArrayType):
        source = F.array(source.cast("string"))
    source = F.when(F.size(source) > 0, F.array_sort(F.array_distinct(source))).otherwise(F.array(F.lit(None).cast("string")))
    sized = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"),
        F.to_json(source).alias("key"),
    ).withColumn("place", F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 33))
    sized = stored(sized, "sized-documents")

    # One row for each combination of sources.
    totals = {tuple(json.loads(r.key)): (r.words, r.n) for r in sized.groupBy("key").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    supply = {pattern: words for pattern, (words, _) in totals.items()}
    names = sorted({s for pattern in supply for s in pattern}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(words for pattern, words in supply.items() if s in pattern) for s in names}
    shares = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets = capped_targets(sizes, shares, sum(supply.values()))
    taken = cheapest_flow(supply, targets)

    plan = []
    for pattern, (words, n) in totals.items():
        copies, rest = divmod(taken[pattern], words) if words else (0, 0)
        key = json.dumps(pattern, ensure_ascii=False, separators=(",", ":"))
        plan.append((key, list(pattern), [sizes[s] for s in pattern], [targets[s] for s in pattern], copies, rest, n // GROUP + 1))
    plan = docs.sparkSession.createDataFrame(
        plan, "key string, sources array<string>, source_sizes array<bigint>, targets array<double>, base bigint, rest bigint, groups bigint"
    )

    # Seeded order by groups of documents: those before the point where the words run out are taken whole.
    placed = sized.join(F.broadcast(plan.select("key", "base", "rest", "groups")), "key")
    placed = placed.withColumn("part", F.shiftright(F.col("place") * F.col("groups"), 31))
    so_far = Window.partitionBy("key").orderBy("part")
    parts = placed.groupBy("key", "part").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(so_far))
    parts = stored(parts.select("key", "part", (F.col("upto") - F.col("words")).alias("before"), "upto"), "groups")
    placed = placed.join(parts, ["key", "part"])
    split = (F.col("before") < F.col("rest")) & (F.col("upto") > F.col("rest"))
    whole = placed.where(~split).select("doc_id", "size", "key", (F.col("upto") <= F.col("rest")).cast("bigint").alias("extra"))
    last = placed.where(split).select("doc_id", "size", "key", "place", "base", (F.col("rest") - F.col("before")).alias("rest"))
    last = last.groupBy("key").applyInArrow(_choose, "doc_id bigint, size bigint, key string, extra bigint")
    copies = F.when(F.col("size") > 0, F.col("base") + F.col("extra")).otherwise(0).cast("int")
    mixed = whole.unionByName(last).join(F.broadcast(plan), "key").withColumn("copies", copies)
    return mixed.select("doc_id", "size", "sources", "source_sizes", "targets", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def repeat_by_mix(docs: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix_sources` takes its document.

    Rows that share an id are all taken as often as the one taken most.
    """
    mixed = mix_sources(docs, id_col=id_col, **options).where("copies > 0")
    times = mixed.groupBy("doc_id").agg(F.max("copies").alias("copies"))
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("id"))
    repeated = packed.join(times.hint("merge"), F.col("id").eqNullSafe(F.col("doc_id")))
    return repeated.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
