"""Repairing the structure of conversations at the lowest cost.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn. Others are repaired by
keeping, deleting, inserting or giving another role to turns, each at a price.

The repair is found as a lightest derivation. An item says that some turns lead the grammar from one state
to another. Axioms are single edits; a rule joins an item with an edit that follows it. Weights are pairs of cost
and audit, the edits' initials. Joining adds up the costs and strings the audits together, so no conclusion is
lighter than what it comes from, and of two repairs of the same turns the lighter one stays so whatever follows: at
equal cost, neither audit begins with the other, as all that could follow there are inserts, which cost something. An
agenda hands out items by weight, and the first complete repair that it hands out is the lightest.

Long conversations are cut into segments, which tasks solve at the same time for every pair of
states. The results are the axioms of one more derivation, over the segments.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.tables import numbered, stored

SEGMENT = 256  # turns
ROLES = {"u": "user", "a": "assistant"}
# The grammar s?(ua)+ or nothing: what may follow in each state, and the states in which a conversation may end.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
MISSING = "uuau"  # the role that an inserted or changed turn takes in each state
COMPLETE = (0, 3)
INSERT, CHANGE_ROLE, DELETE, LEAVE_TRUNCATED = 3, 3, 4, 3  # costs
Weight = tuple[int, str]
Step = tuple[int, int, int, int]  # from a place and a state to a place and a state


def edits(code: str) -> dict[Step, Weight]:
    """The lightest single edit for each step through turns, given by two letters each: role and fault."""
    found: dict[Step, Weight] = {}
    for at in range(len(code) // 2 + 1):
        for state, role in enumerate(MISSING):
            found[at, state, at, NEXT[state, role]] = (INSERT, "I")
    for at in range(len(code) // 2):
        role, fault = code[2 * at : 2 * at + 2]
        for state, missing in enumerate(MISSING):
            found[at, state, at + 1, state] = (DELETE, "D")
            if fault in "bd":
                continue
            more = LEAVE_TRUNCATED * (fault == "t")
            found[at, state, at + 1, NEXT[state, missing]] = (CHANGE_ROLE + more, "R")
            if (state, role) in NEXT:
                found[at, state, at + 1, NEXT[state, role]] = (more, "K")
    return found


def lightest(steps: dict[Step, Weight], length: int, starts: tuple[int, ...], goals: tuple[int, ...] = ()) -> dict[tuple[int, int], Weight]:
    """Weight of the lightest repair of all turns for each pair of first and last state, or of the first to reach a goal."""
    # Items are a start state, a place and a state there; steps have no start state.
    agenda: list = [((0, ""), (start, 0, start)) for start in starts]
    agenda += [(weight, step) for step, weight in steps.items()]
    heapq.heapify(agenda)
    done: dict[tuple, Weight] = {}
    reached: dict[tuple[int, int], list] = {}  # items by the place and state that they end in
    leaving: dict[tuple[int, int], list] = {}  # steps by those that they begin in
    while agenda:
        weight, item = heapq.heappop(agenda)
        if item in done:
            continue
        done[item] = weight
        if len(item) == 4:
            leaving.setdefault(item[:2], []).append(item)
            pairs = [(other, item) for other in reached.get(item[:2], ())]
        else:
            if item[1] == length and item[2] in goals:
                return {(item[0], item[2]): weight}
            reached.setdefault(item[1:], []).append(item)
            pairs = [(item, step) for step in leaving.get(item[1:], ())]
        for first, step in pairs:
            conclusion = (first[0], *step[2:])
            if conclusion not in done:
                (cost, audit), (more, initials) = done[first], done[step]
                heapq.heappush(agenda, ((cost + more, audit + initials), conclusion))
    return {(item[0], item[2]): weight for item, weight in done.items() if len(item) == 3 and item[1] == length}


@lru_cache(20_000)
def solved(code: str) -> list[dict]:
    """All repairs of a segment that may be part of the lightest one. Short conversations are often alike, so they are kept."""
    found = lightest(edits(code), len(code) // 2, (0, 1, 2, 3))
    return [{"start": a, "end": b, "cost": cost, "audit": audit} for (a, b), (cost, audit) in found.items()]


def replay(code: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """The turns that a repair leaves: place of the turn, None for a new one, and its new role, None if it keeps its own."""
    at = state = 0
    for edit in audit:
        if edit in "KRI":
            role = code[2 * at] if edit == "K" else MISSING[state]
            yield None if edit == "I" else at, None if edit == "K" else ROLES[role]
            state = NEXT[state, role]
        at += edit != "I"


REPAIRS = "array<struct<start: int, end: int, cost: bigint, audit: string>>"


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        repairs = pa.array([solved(code) for code in batch["code"].to_pylist()], kind)
        yield pa.RecordBatch.from_arrays([*batch.columns, repairs], [*batch.schema.names, "repairs"])


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
LEFT = "array<struct<place: bigint, role: string>>"


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.struct([("place", pa.int64()), ("role", pa.string())])
    schema = pa.schema([("conv", pa.string()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("left", pa.list_(turn))])
    for batch in batches:
        rows = []
        for conv, segments in zip(batch["conv"].to_pylist(), batch["segments"], strict=True):
            parts = segments.as_py()
            code = "".join(part["code"] for part in parts)
            steps = {(k, r["start"], k + 1, r["end"]): (r["cost"], r["audit"]) for k, part in enumerate(parts) for r in part["repairs"]}
            ((cost, audit),) = lightest(steps, len(parts), (0,), COMPLETE).values()
            dated = [part for part in parts if part["turns"]]
            distinct = sum(part["turns"] for part in dated) - sum(a["last"] == b["first"] for a, b in zip(dated, dated[1:]))
            gaps = dated[-1]["last"] - dated[0]["first"] + 1 - distinct if dated else 0
            roles, faults = code[::2], code[1::2]
            illegal = len(roles) - 1 - sum(a + b in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            left = [{"place": place, "role": role} for place, role in replay(code, audit)]
            rows.append((conv, gaps, *map(faults.count, "bdt"), illegal, cost, audit, left))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", segment: int = SEGMENT
) -> tuple[DataFrame, DataFrame]:
    """Find each conversation's lightest repair and apply it.

    The first table has one row per conversation: ``conv`` (its id as text, empty for null), the number of ``gaps`` in its turn
    numbers, of turns that are ``blank``, a ``duplicate`` or ``truncated`` and of ``illegal`` neighbours, and the repair's
    ``cost`` and ``audit``. The second has the turns of the repaired conversations: ``conv``, ``position`` from 0, ``role``, ``text``.

    Turns stand in order of their numbers, nulls first; those with the same number by role and then by a digest of their text. A null
    role or text counts as one space. A role that begins with none of s, u and a, such as an empty one, can't be kept. A turn
    is truncated if its last character that isn't white space is none of ``.!?``. Repeated rows are duplicates.
    A conversation may have so many turns that its audit still fits a value; its texts never come together.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    conv = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    said = turns.select(conv.alias("conv"), F.col(turn_col).cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    said = said.withColumn("content", F.md5(F.concat(F.length("role"), F.lit(" "), "role", "text")))
    blank, sound = ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    light = said.select("conv", "turn", "role", "content", F.when(blank, "b").when(~sound, "t").otherwise("-").alias("fault"))
    light = stored(numbered(light, "conv", ["turn", "role", "content"], "turns-in-order"), "turns")

    repeated = light.groupBy("conv", "content").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    judged = light.join(repeated.hint("merge"), ["conv", "content"], "left")
    fault = F.when((F.col("fault") != "b") & (F.col("place") > F.col("first")), "d").otherwise(F.col("fault"))
    initial = F.substring("role", 1, 1)
    judged = judged.withColumn("code", F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault))
    segments = judged.groupBy("conv", F.expr(f"place div {segment}").alias("segment")).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("place", "code"))).code, "").alias("code"),
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        F.size(F.collect_set("turn")).cast("bigint").alias("turns"),
    )
    columns = "conv string, segment bigint, code string, first bigint, last bigint, turns bigint"
    segments = stored(segments.mapInArrow(_solve, f"{columns}, repairs {REPAIRS}"), "turn-segments")
    whole = segments.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("segment", "code", "first", "last", "turns", "repairs"))).alias("segments"))
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    repairs = stored(whole.mapInArrow(_join_segments, f"conv string, {counts}, audit string, left {LEFT}"), "repairs")

    left = repairs.select("conv", F.posexplode("left").alias("position", "turn")).select("conv", "position", "turn.place", F.col("turn.role").alias("new_role"))
    places = light.select("conv", "place", F.col("turn").alias("number"), "content")
    kept = left.where("place IS NOT NULL").join(places, ["conv", "place"]).drop("place")
    # One text for each number and content, as repeated rows are alike.
    texts = said.withColumn("number", F.coalesce("turn", F.lit(-(2**63)))).groupBy("conv", "number", "content").agg(F.any_value("role").alias("role"), F.any_value("text").alias("text"))
    kept = kept.withColumn("number", F.coalesce("number", F.lit(-(2**63)))).join(texts.hint("merge"), ["conv", "number", "content"])
    kept = kept.select("conv", "position", F.coalesce("new_role", "role").alias("role"), "text")
    new = left.where("place IS NULL").select("conv", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return repairs.drop("left"), kept.unionByName(new)


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, hashed = ["conv", "sha256"], None
    current = None
    for batch in batches:
        done = []
        for conv, line in zip(batch["conv"].to_pylist(), batch["line"].to_pylist(), strict=True):
            if conv != current:
                if hashed:
                    done.append((current, hashed.hexdigest()))
                current, hashed = conv, hashlib.sha256(line.encode())
            else:
                hashed.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], names)
    if hashed:
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.string()) for x in (current, hashed.hexdigest())], names)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv`` and ``sha256`` of its lines ``role:text``, read one after the other however many there are."""
    lines = turns.select("conv", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv").sortWithinPartitions("conv", "position").select("conv", "line").mapInArrow(_hash_lines, "conv string, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For every ``conv_id`` in ``conversations``, once: faults, the repair's cost and audit, and ``repaired_sha256`` of its transcript.

    Conversations without a turn in ``turns`` have zeros, an empty audit and the digest of an empty text.
    """
    repairs, repaired = repair_conversations(turns)
    ids = conversations.select("conv_id").distinct().withColumn("conv", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    joined = ids.join(repairs, "conv", "left").join(transcript_digests(repaired), "conv", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS]
    nothing = F.lit(hashlib.sha256().hexdigest())
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", nothing).alias("repaired_sha256"))
