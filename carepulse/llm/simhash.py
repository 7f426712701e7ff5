"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are searched by the generalised pigeonhole principle. Their 64 bits are
grouped into parts, correlated bits together, and each part ``i`` gets a threshold
``t_i`` of its own, with the sum of ``t_i + 1`` being the allowed distance plus one. Two
fingerprints within that distance then agree in at least one part up to its threshold. A
dynamic programme over estimated counts of candidates chooses the thresholds that cost the
least for probes and candidates. The more fingerprints there are, the fewer and wider parts pay, so
their number is chosen by the same cost. Candidates are verified on all 64 bits.

Documents with the same fingerprint are represented by one, and a group of candidates gives
the links of a spanning forest instead of all pairs, so many copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.components import connected_components
from carepulse.llm.tables import rows_by_key, stored
from carepulse.llm.words import split_words

SHINGLE = 4
MAX_BITS = 4
PARTS = (4, 3, 2)  # numbers of parts to choose from
SAMPLE = 50_000  # fingerprints from which candidates are estimated
PROBE_COST = 20  # moving a probe costs as much as comparing so many candidates
GROUP_COST = 300_000  # and so does a group of candidates, so that few probes are preferred
SEED = 42
BLOCK = 20_000  # fingerprints of one candidate group that are compared in one task


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bits that more than half of the text's word shingles have set in their XXH64; 0 without words."""
    words = split_words(text)
    if not words:
        return 0
    joined = b" ".join(words).lower()
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - shingle + 1)
    last = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist(), strict=True)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for a in range(0, n, 65_536):
        bits = np.unpackbits(hashes[a : a + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number, one row per row of ``docs``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks, pa.int64())], ["doc_id", "bits"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(mark, "doc_id bigint, bits bigint")


def correlations(marks: DataFrame) -> np.ndarray:
    """How strongly each two bits of the fingerprints go together, from 0 to 1."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((65, 65))
        for batch in batches:
            data = batch["bits"].to_numpy(zero_copy_only=False).astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(data, axis=1)[:, ::-1].astype(np.float32)
            bits = np.hstack([bits, np.ones((len(bits), 1), np.float32)])
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(65 * 65)), pa.array(total.ravel())], ["cell", "n"])

    counted = marks.select("bits").mapInArrow(together, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    total = np.zeros(65 * 65)
    for row in counted.collect():  # always 65 x 65 sums
        total[row.cell] = row.n
    total = total.reshape(65, 65) / max(total[-1], 1)
    mean = total[-1, :64]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return np.abs(total[:64, :64] - np.outer(mean, mean)) / np.outer(spread, spread)


def correlated_parts(alike: np.ndarray, parts: int) -> list[list[int]]:
    """Bit positions in ``parts`` groups of equal size, each grown around a bit by the strongest correlation."""
    left, groups = set(range(64)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            best = max(sorted(left), key=lambda b: alike[b, group].sum())
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def _part_values(bits: np.ndarray, group: list[int]) -> np.ndarray:
    """The bits at the positions of ``group`` as one number."""
    return sum(((bits >> position) & 1) << k for k, position in enumerate(group))


def _by_part(marks: DataFrame, groups: list[list[int]], flips: list[list[int]]) -> DataFrame:
    """For each fingerprint, part and flip of the part: ``part``, ``value`` with the flip, and ``bits``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bits"].to_numpy(zero_copy_only=False)
            for part, (group, masks) in enumerate(zip(groups, flips, strict=True)):
                values = _part_values(bits, group)
                for mask in masks:
                    columns = [pa.array(np.full(len(bits), part, np.int32)), pa.array(values ^ mask), batch["bits"]]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "value", "bits"])

    return marks.select("bits").mapInArrow(spread, "part int, value bigint, bits bigint")


def _costs(sample: np.ndarray, count: int, group: list[int], most: int) -> list[float]:
    """Cost of not probing a part, and of probing it with each threshold up to ``most``, for ``count`` fingerprints.

    Pairs of the sample that fall together tell how many candidates there are; as a large part may have
    none in it, pairs that do so by chance are added.
    """
    values, times = np.unique(_part_values(sample, group), return_counts=True)
    costs, pairs, probes = [0.0], 0.0, 0
    for t in range(most + 1):
        for some in combinations(range(len(group)), t):
            flipped = values ^ sum(1 << f for f in some)
            at = np.minimum(np.searchsorted(values, flipped), len(values) - 1)
            pairs += float(times @ np.where(values[at] == flipped, times[at], 0))
            probes += 1
        chance = pairs / max(1, len(sample)) ** 2 + probes / 2.0 ** len(group)
        costs.append(chance * count**2 + PROBE_COST * probes * count)
    return costs


def thresholds(sample: np.ndarray, count: int, groups: list[list[int]], max_bits: int = MAX_BITS) -> tuple[float, list[int]]:
    """The lowest cost, and the threshold of each part at that cost, -1 for one that isn't probed."""
    most = max(min(max_bits, 2), -(-(max_bits + 1) // len(groups)) - 1)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        step: dict[int, tuple[float, list[int]]] = {}
        cost = _costs(sample, count, group, most)
        for used, (so_far, chosen) in best.items():
            for more, extra in enumerate(cost):
                option = (so_far + extra, [*chosen, more - 1])
                if used + more <= max_bits + 1 and option < step.get(used + more, (np.inf, [])):
                    step[used + more] = option
        best = step
    return best[max_bits + 1]


def search_plan(marks: DataFrame, max_bits: int = MAX_BITS, parts: Sequence[int] = PARTS) -> tuple[list[list[int]], list[int]]:
    """Groups of bits and their thresholds, for the number of ``parts`` that costs the least."""
    count = marks.count()
    nth = F.pmod(F.xxhash64("bits"), F.lit(-(-count // SAMPLE) or 1)) == 0
    sample = np.array([r.bits for r in marks.where(nth).select("bits").collect()], np.int64)
    alike = correlations(marks)
    plans = []
    for number in parts:
        groups = correlated_parts(alike, number)
        cost, limits = thresholds(sample, count, groups, max_bits)
        probes = [sum(comb(len(group), t) for t in range(limit + 1)) for group, limit in zip(groups, limits, strict=True)]
        started = sum(min(n * count, 2 ** len(group)) for n, group in zip(probes, groups, strict=True))
        plans.append((cost + GROUP_COST * started, groups, limits))
    return min(plans)[1:]


def _forest(max_bits: int):
    """Links that connect all fingerprints of each candidate group which few bits apart steps connect."""

    def link(table: pa.Table) -> pa.Table:
        part, value, marks = (table[c].to_numpy() for c in ("part", "value", "bits"))
        order = np.lexsort((marks, value, part))
        part, value, marks = part[order], value[order], marks[order]
        starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (value[1:] != value[:-1])])
        ends = np.append(starts[1:], len(marks))
        several = ends - starts > 1
        a, b = [], []
        for start, end in zip(starts[several].tolist(), ends[several].tolist(), strict=True):
            left = np.unique(marks[start:end])
            while len(left) > 1:
                reached, left = [left[0]], left[1:]
                while reached and len(left):
                    one = reached.pop()
                    near = np.bitwise_count((left ^ one).view(np.uint64)) <= max_bits
                    if near.any():
                        found, left = left[near], left[~near]
                        a.extend([one] * len(found))
                        b.extend(found)
                        reached.extend(found)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def near_links(marks: DataFrame, max_bits: int = MAX_BITS, parts: Sequence[int] = PARTS, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints such that their components are those of all close pairs.

    A candidate group of more than ``block`` fingerprints is cut into blocks, and every two
    blocks are compared by themselves. Smaller groups go together in batches of about ``block`` fingerprints, as most have only a few.
    """
    groups, limits = search_plan(marks, max_bits, parts)
    flips = [
        [sum(1 << f for f in some) for t in range(limit + 1) for some in combinations(range(len(group)), t)]
        for group, limit in zip(groups, limits, strict=True)
    ]
    probes = _by_part(marks, groups, flips)
    large = probes.groupBy("part", "value").agg(F.count("*").alias("n")).where(F.col("n") > block)
    large = stored(large.select("part", "value", F.ceil(F.col("n") / block).cast("int").alias("blocks")), "large-groups")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    batches = -(-marks.count() * sum(map(len, flips)) // block) or 1
    value = F.xxhash64("part", "value")
    dealt = (
        probes.join(large, ["part", "value"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("batch", F.when(F.col("blocks") > 1, value).otherwise(F.pmod(value, F.lit(batches))))
        .select("batch", "part", "value", "bits", own.alias("own"), other.alias("other"))
        .select("batch", "part", "value", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    return dealt.groupBy("batch", "i", "j").applyInArrow(_forest(max_bits), "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    max_bits: int = MAX_BITS,
    parts: Sequence[int] = PARTS,
    block: int = BLOCK,
) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among the documents that links of at most ``max_bits``
    differing bits reach, itself included. Texts without words, null ones too, have the fingerprint
    zero and are linked like any others. Null ids are ignored in finding the smallest id, and
    get null only where no other document is near. Repeated rows stay separate rows.
    """
    marks = stored(with_fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = stored(marks.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    reached = stored(connected_components(near_links(distinct, max_bits, parts, block)), "components")
    rooted = distinct.join(reached.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    rooted = stored(rooted, "rooted")
    lowest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "lowest-ids")
    named = stored(rooted.join(lowest, "root").select("bits", "component_id"), "named")
    return marks.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Of each group that :func:`near_duplicates` finds, the row with the smallest id, with all its columns.

    Of rows that share an id, one stays.
    """
    grouped = stored(near_duplicates(docs, id_col, text_col), "near-duplicates")
    first = grouped.where("doc_id <=> component_id").select("doc_id")
    repeated = grouped.groupBy("doc_id").count().where("count > 1").select("doc_id")
    return rows_by_key(docs, {"doc_id": F.col(id_col).cast("bigint")}, first, repeated)
