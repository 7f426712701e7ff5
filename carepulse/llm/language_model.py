"""Keeping fluent documents by their perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over characters, folded to ``SYMBOLS`` classes. Its table
of n-grams grows with the trusted texts, so it is never in one place:

1. Documents are dealt into shards of a few megabytes. Each counts the n-grams of its trusted documents.
2. Counts are added up in buckets. A bucket holds all n-grams with the same ``SHARED`` symbols before the last one.
   These are in the context of each of the three highest orders, so whatever these orders need of each
   other is in one bucket. Lower orders are a table bounded by the alphabet.
3. Each shard asks, once for every distinct n-gram of its documents, for its probability. Questions are joined to
   the counts by bucket, and the answers go back to the shard, which adds them up by document.

All steps read the same shuffled shards, which Spark reuses within the query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.tables import stored

SYMBOLS = 40
ORDER = 6
SHARED = 3
QUANTILE = 0.995
HELD_OUT = 5  # one in so many trusted documents is not counted, but shows what unseen good text scores
SHARD_BYTES = 8 << 20
MOST_BUCKETS = 4096  # also how many shards ask one copy of a bucket
SPREAD = 39553  # shares no factor with the number of shared parts, so it deals neighbours to different buckets
COUNTS = "bucket int, grams binary, counts binary"


def _alphabet() -> np.ndarray:
    """Class of each UTF-8 byte. 0 stands before a text."""
    classes = np.full(256, 35, np.uint32)  # other signs
    for k in range(26):
        classes[ord("a") + k], classes[ord("A") + k] = 1 + k, 27
    for signs, k in (("0123456789", 28), (" \t\r\v\f", 29), ("\n", 30), (".", 31), (",", 32), (";:'\"()-?", 33), ("!", 34)):
        classes[[ord(c) for c in signs]] = k
    classes[0x80:0xA8], classes[0xA8:0xC0], classes[0xC0:0xE0], classes[0xE0:] = 36, 37, 38, 39
    return classes


ALPHABET = _alphabet()


def _number(symbols: list[np.ndarray]) -> np.ndarray:
    number = symbols[0]
    for more in symbols[1:]:
        number = number * np.uint32(SYMBOLS) + more
    return number


def gram_codes(text: str | None) -> np.ndarray:
    """For each character class of the text, the number of the n-gram that ends there.

    The shared part leads in it, so the n-grams of a bucket are neighbours and take little space when packed.
    """
    classes = ALPHABET[np.frombuffer((text or "").encode("utf-8"), np.uint8)]
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint32), classes])
    symbols = [padded[k : k + len(classes)] for k in range(ORDER)]
    shared = symbols[-1 - SHARED : -1]
    return _number([_number(shared) * np.uint32(SPREAD) % np.uint32(SYMBOLS**SHARED), *symbols[: -1 - SHARED], symbols[-1]])


def _shorter(grams: np.ndarray, order: int) -> np.ndarray:
    """Numbers of n-grams of this order without their first symbol."""
    rest = SYMBOLS ** (order - SHARED - 1)
    if rest > 1:
        return grams // (rest * SYMBOLS) * rest + grams % rest
    # The first symbol is of the shared part. What's left of that is put in its plain order.
    shared = grams // SYMBOLS * pow(SPREAD, -1, SYMBOLS**SHARED) % SYMBOLS**SHARED
    return shared % SYMBOLS ** (SHARED - 1) * SYMBOLS + grams % SYMBOLS


def discounts(times: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, given how many n-grams occur 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = np.maximum(times, 1)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Probability of each n-gram's last symbol after the others, from counts with one axis for each symbol.

    Orders below the highest count in how many contexts an n-gram occurs. Each order has its three discounts, for
    counts of one, two and more, and hands what they take to the next lower order.
    """
    levels = [counts]
    while levels[-1].ndim > 1:
        levels.append((levels[-1] > 0).sum(axis=0))
    below = np.full(SYMBOLS, 1 / SYMBOLS)
    for level in reversed(levels):
        taken = discounts(np.array([(level == k).sum() for k in (1, 2, 3, 4)]))[np.minimum(level, 3)]
        total = level.sum(axis=-1, keepdims=True)
        share = taken.sum(axis=-1, keepdims=True)
        known = np.maximum(total, 1)
        below = np.where(total > 0, (level - taken) / known + share / known * below, below)
    return below


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is in the sorted ``values``, and whether it is there."""
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


def _one_order(grams: np.ndarray, counts: np.ndarray, less: np.ndarray, asked: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Probabilities of the ``asked`` n-grams by the counts of one order and those of the order ``below``."""
    if not len(grams):
        return below
    taken = less[np.minimum(counts, 3)]
    contexts, first = np.unique(grams // SYMBOLS, return_index=True)
    total, share = np.add.reduceat(counts, first), np.add.reduceat(taken, first)
    at, seen = _find(grams, asked)
    own = np.where(seen, (counts - taken)[at], 0)
    at, known = _find(contexts, asked // SYMBOLS)
    return np.where(known, (own + share[at] * below) / total[at], below)


def _orders(grams: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of a bucket with their counts, then those of the lower orders with their numbers of contexts."""
    levels = [(grams, counts)]
    for order in range(ORDER, SHARED, -1):
        levels.append(np.unique(_shorter(levels[-1][0], order), return_counts=True))
    return levels


def _pack(values: np.ndarray) -> bytes:
    """The numbers with all their first bytes together, then all second ones, compressed."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpack(data: bytes, kind: type = np.uint32) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=values[:1] * 0))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data), dtype=np.uint32)


def _cuts(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins and ends among the sorted n-grams."""
    shared = np.arange(buckets + 1) * SYMBOLS**SHARED // buckets
    return np.searchsorted(grams.astype(np.int64) // SYMBOLS ** (ORDER - SHARED), shared)


def _distinct(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of the texts in order, and how often each occurs."""
    found = [np.unique(gram_codes(t.as_py()), return_counts=True) for t in texts]
    if not found:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in found]), len(grams)).astype(np.int64)


def _documents(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a shard, and which of them are trusted."""
    listed = np.array(table["listed"].to_pylist(), bool)
    trusted = set(table.filter(pa.array(listed))["id"].to_pylist())
    docs = table.filter(pa.array(~listed))
    return docs, np.array([i is not None and i in trusted for i in docs["id"].to_pylist()], bool)


def _count(buckets: int):
    """Counts of a shard's trusted n-grams, with a row for each bucket even if that's empty."""

    def count(table: pa.Table) -> pa.Table:
        docs, trusted = _documents(table)
        learned = trusted & ~np.array(docs["held_out"].to_pylist(), bool)
        grams, counts = _distinct(docs.filter(pa.array(learned))["text"])
        cuts = _cuts(grams, buckets)[1:-1]
        packed = [map(_pack_sorted, np.split(grams, cuts)), map(_pack, np.split(counts, cuts))]
        return pa.table([pa.array(np.arange(buckets, dtype=np.int32)), *(pa.array(x, pa.binary()) for x in packed)], ["bucket", "grams", "counts"])

    return count


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one bucket over all shards. Holds each n-gram once, however many shards there are."""
    grams, counts = np.empty(0, np.uint32), np.empty(0, np.int64)
    for batch in batches:
        bucket = batch["bucket"][:1]
        more = [_unpack_sorted(x.as_py()) for x in batch["grams"]]
        sums = [_unpack(x.as_py(), np.int64) for x in batch["counts"]]
        grams, at = np.unique(np.concatenate([grams, *more]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, *sums]), len(grams)).astype(np.int64)
    packed = (pa.array([x], pa.binary()) for x in (_pack_sorted(grams), _pack(counts)))
    yield pa.RecordBatch.from_arrays([bucket, *packed], ["bucket", "grams", "counts"])


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many n-grams of each order occur 1, 2, 3 and 4 times, then the counts of the next lower order."""
    orders = ORDER - SHARED
    times, lower = np.zeros((orders, 4), np.int64), np.zeros(SYMBOLS**SHARED, np.int64)
    for batch in batches:
        for packed, counted in zip(batch["grams"], batch["counts"], strict=True):
            levels = _orders(_unpack_sorted(packed.as_py()), _unpack(counted.as_py(), np.int64))
            for k, (_, counts) in enumerate(levels[:orders]):
                times[k] += np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
            grams, counts = levels[orders]
            lower[grams] += counts
    total = np.concatenate([times.ravel(), lower])
    cells = np.union1d([0], np.flatnonzero(total))  # at least one, for a model without any text
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])


def _lower_orders(table: pa.Table) -> pa.Table:
    """One row: discounts of the highest orders, then the probabilities by all others."""
    orders = ORDER - SHARED
    total = np.zeros(4 * orders + SYMBOLS**SHARED, np.int64)
    total[table["cell"].to_numpy()] = table["n"].to_numpy()
    less = [discounts(times) for times in total[: 4 * orders].reshape(orders, 4)]
    lower = kneser_ney(total[4 * orders :].reshape((SYMBOLS,) * SHARED))
    return pa.table({"base": pa.array([_pack(np.concatenate([*less, lower.ravel()]).astype(np.float32))], pa.binary())})


def _ask(buckets: int, copies: int):
    schema = pa.schema([("bucket", pa.int32()), ("copy", pa.int32()), ("shard", pa.int64()), ("grams", pa.binary())])

    def ask(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        grams, _ = _distinct(_documents(table)[0]["text"])
        parts = np.split(grams, _cuts(grams, buckets)[1:-1])
        rows = [(k, shard % copies, shard, _pack_sorted(part)) for k, part in enumerate(parts) if len(part)]
        return pa.table([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)

    return ask


def _answer(questions: pa.Table, model: pa.Table) -> pa.Table:
    """Bits of surprise at each n-gram that the shards ask a bucket for, in half precision."""
    surprises = []
    if questions.num_rows:
        orders = ORDER - SHARED
        base = _unpack(model["base"][0].as_py(), np.float32).astype(float)
        less, lower = base[: 4 * orders].reshape(orders, 4), base[4 * orders :]
        levels = _orders(_unpack_sorted(model["grams"][0].as_py()), _unpack(model["counts"][0].as_py(), np.int64))
        for packed in questions["grams"]:
            asked = [_unpack_sorted(packed.as_py())]
            for order in range(ORDER, SHARED, -1):
                asked.append(_shorter(asked[-1], order))
            chance = lower[asked[orders]]
            for k in reversed(range(orders)):
                chance = _one_order(*levels[k], less[k], asked[k], chance)
            surprises.append(_pack((-np.log2(chance)).astype(np.float16)))
    return pa.table({"shard": questions["shard"], "bucket": questions["bucket"], "bits": pa.array(surprises, pa.binary())})


def _score(buckets: int, columns: list[str]):
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        docs, trusted = _documents(table)
        grams, _ = _distinct(docs["text"])
        cuts = _cuts(grams, buckets)
        bits = np.zeros(len(grams), np.float32)
        for k, found in zip(answers["bucket"].to_pylist(), answers["bits"].to_pylist(), strict=True):
            bits[cuts[k] : cuts[k + 1]] = _unpack(found, np.float16)
        codes = (gram_codes(t.as_py()) for t in docs["text"])
        means = [float(2 ** bits[np.searchsorted(grams, c)].mean(dtype=np.float64)) if len(c) else None for c in codes]
        added = {"perplexity": pa.array(means, pa.float64()), "trusted": pa.array(trusted, pa.bool_())}
        return pa.table({c: docs[c] for c in columns} | added)

    return score


def with_perplexity(docs: DataFrame, trusted_ids: DataFrame, columns: list[str], shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``columns`` of ``docs`` with ``perplexity``, per character and null for a text without any, and ``trusted``.

    ``docs`` has the columns ``id``, ``text`` and ``held_out`` among others, and ``trusted_ids`` has ``id``. The model
    learns from trusted documents that aren't held out; without any, all symbols are equally probable.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // shard_bytes) + 1
    buckets, copies = min(shards // 2 + 1, MOST_BUCKETS), (shards - 1) // MOST_BUCKETS + 1
    rows = docs.withColumn("listed", F.lit(False)).unionByName(trusted_ids.withColumn("listed", F.lit(True)), allowMissingColumns=True)
    shard = F.pmod(F.xxhash64(F.coalesce("id", F.xxhash64("text"))), F.lit(shards))
    dealt = rows.withColumn("shard", shard).groupBy("shard")

    counted = dealt.applyInArrow(_count(buckets), COUNTS).groupBy("bucket").applyInArrow(_add_up, COUNTS).repartition("bucket")
    cells = counted.mapInArrow(_summarise, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    base = cells.withColumn("one", F.lit(0)).groupBy("one").applyInArrow(_lower_orders, "base binary")  # at most SYMBOLS ** SHARED + 12 rows
    model = counted.select("*", base.scalar().alias("base"), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))

    asked = dealt.applyInArrow(_ask(buckets, copies), "bucket int, copy int, shard bigint, grams binary")
    answers = asked.groupBy("bucket", "copy").cogroup(model.groupBy("bucket", "copy")).applyInArrow(_answer, "shard bigint, bucket int, bits binary")
    fields = docs.select(*columns, F.lit(None).cast("double").alias("perplexity"), F.lit(None).cast("boolean").alias("trusted")).schema
    return dealt.cogroup(answers.groupBy("shard")).applyInArrow(_score(buckets, columns), fields)


def _judged(docs: DataFrame, trusted_ids: DataFrame, quantile: float, columns: list[str]) -> DataFrame:
    """``columns`` of the documents with ``perplexity``, ``threshold`` and ``kept``."""
    trusted = trusted_ids.select(F.col(trusted_ids.columns[0]).cast("bigint").alias("id")).where("id IS NOT NULL").distinct()
    scored = stored(with_perplexity(docs, trusted, [*columns, "lang", "held_out"]), "perplexities")
    # Counted documents read more fluently than unseen ones, so the held-out ones nearly always set the threshold.
    limit = F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")
    limits = scored.where("trusted").groupBy("lang", "held_out").agg(limit)
    own = limits.where("lang IS NOT NULL").groupBy("lang").agg(F.max("threshold").alias("own"))
    overall = scored.where("trusted").groupBy("held_out").agg(limit).agg(F.max("threshold")).first()[0]
    limits = scored.select("lang").distinct().join(own, "lang", "left")
    limits = stored(limits.select(F.col("lang").alias("of"), F.coalesce("own", F.lit(overall).cast("double")).alias("threshold")), "thresholds")
    fluent = F.col("perplexity") <= F.coalesce("threshold", F.lit(float("inf")))
    joined = scored.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("of")))  # one row for each language
    return joined.withColumn("kept", F.coalesce(fluent, F.lit(False)))


def _texts(id_col: str, text_col: str, lang_col: str) -> list[Column]:
    number = F.col(id_col).cast("bigint")
    held_out = F.pmod(F.xxhash64(number), F.lit(HELD_OUT)) == 0
    return [number.alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), held_out.alias("held_out")]


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    quantile: float = QUANTILE,
) -> DataFrame:
    """Per document: ``doc_id``, ``lang``, ``perplexity``, its language's ``threshold`` and ``kept``.

    Documents whose id is in the first column of ``trusted_ids`` are trusted. The model learns from four in five of them.
    A language's threshold is the ``quantile`` of the perplexity of its trusted documents, the higher one of those that
    the model learned from and the others; a language without any, and null, take that of all trusted documents. Null and
    empty texts have no perplexity and are not kept. Without any trusted text there's no threshold,
    and all texts that have a perplexity are kept. Every row is judged on its own text.
    """
    judged = _judged(docs.select(*_texts(id_col, text_col, lang_col)), trusted_ids, quantile, ["id"])
    return judged.select(F.col("id").alias("doc_id"), "lang", "perplexity", "threshold", "kept")


def keep_fluent(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    quantile: float = QUANTILE,
) -> DataFrame:
    """The rows of ``docs`` that :func:`classify_quality` keeps, with all their columns."""
    others = F.struct(*(c for c in docs.columns if c != text_col))
    packed = docs.select(others.alias("row"), *_texts(id_col, text_col, lang_col))
    kept = _judged(packed, trusted_ids, quantile, ["row", "text"]).where("kept")
    return kept.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
