"""Removing passages that an earlier document already holds.

A *window* is a fixed number of consecutive words. Every word covered by a window
that also occurs in a document with a smaller id is removed, so the first document
keeps the passage and all later ones lose it.

1. Documents are dealt into shards of a few megabytes by their id. Each shard asks,
   once for every distinct window, whether another shard has it in an earlier
   document. Questions are packed as arrays of 64-bit hashes and dealt by hash range,
   so a window that half the corpus repeats costs one entry for each shard.
2. The answers confirm which windows recur. Each shard compiles the passages that they make up
   into Aho-Corasick automata, in which a word is one character, and streams its documents
   through them to find every occurrence. A passage is compiled as phrases of half a window, end
   to end: every window of it holds one of them whole. Only windows around a find are looked up
   among the confirmed ones, to see whether an earlier document has them.

Both steps read the same shuffled shards, which Spark reuses within the query.
"""

from __future__ import annotations

from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.words import WordHashes, covered, split_words, window_hashes

WINDOW = 13
SHARD_BYTES = 2 << 20
BUCKET_BYTES = 6 << 20
WORDS_PER_AUTOMATON = 1_000_000  # fewer than there are characters

LAST = np.iinfo(np.int64).max  # stands for a null id


class _Shard:
    """The documents of one shard in order of their ids, and their distinct windows."""

    def __init__(self, table: pa.Table, window: int):
        ids = np.array([LAST if i is None else i for i in table["id"].to_pylist()], np.int64)
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        self.words = [split_words(table["text"][int(i)].as_py()) for i in self.order]
        cache = WordHashes()
        found = [window_hashes(cache.of(words), window) for words in self.words]
        self.counts = np.array([len(x) for x in found], np.int64)
        hashes = np.concatenate(found) if found else np.empty(0, np.uint64)
        # The first place of a hash is in the document with the smallest id.
        self.hashes, self.first, self.times = np.unique(hashes, return_index=True, return_counts=True)
        self.ends = np.cumsum(self.counts)
        self.first_ids = self.ids[np.searchsorted(self.ends, self.first, side="right")] if len(hashes) else self.ids[:0]
        self.all_hashes = hashes

    def buckets(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash ranges that the sorted distinct hashes lie in, and where each begins among them, with the end."""
        of = ((self.hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        found, begins = np.unique(of, return_index=True)
        return found, np.append(begins, len(of))


def _planes(values: np.ndarray) -> bytes:
    """Bytes of the numbers with all first bytes together, then all second ones: sorted numbers compress so."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _ask(window: int, buckets: int):
    schema = pa.schema([("bucket", pa.int64()), ("shard", pa.int64()), ("hashes", pa.binary()), ("ids", pa.binary())])

    def ask(table: pa.Table) -> pa.Table:
        shard, number = _Shard(table, window), table["shard"][0].as_py()
        found, cuts = shard.buckets(buckets)
        rows = [
            (k, number, _planes(shard.hashes[a:b]), _planes(shard.first_ids[a:b]))
            for k, a, b in zip(found.tolist(), cuts[:-1], cuts[1:], strict=True)
        ]
        return pa.table([pa.array(x, f.type) for x, f in zip(zip(*rows), schema, strict=True)] if rows else [[]] * 4, schema=schema)

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """For each window that a shard asked about: does an earlier document outside the shard have it?"""
    hashes = [_from_planes(x.as_py(), np.uint64) for x in table["hashes"]]
    ids = np.concatenate([_from_planes(x.as_py(), np.int64) for x in table["ids"]])
    sizes = [len(x) for x in hashes]
    together = np.concatenate(hashes)
    order = np.argsort(together, kind="stable")
    ranked = together[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    earliest = np.minimum.reduceat(ids[order], starts)
    earlier = np.empty(len(ids), bool)
    earlier[order] = np.repeat(earliest, np.diff(np.append(starts, len(ids)))) < ids[order]
    bits = [np.packbits(x).tobytes() for x in np.split(earlier, np.cumsum(sizes)[:-1])]
    return pa.table({"shard": table["shard"], "bucket": table["bucket"], "earlier": pa.array(bits, pa.binary())})


def _clean(window: int, buckets: int):
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return schema.empty_table()
        shard = _Shard(table, window)
        found, cuts = shard.buckets(buckets)
        elsewhere = np.zeros(len(shard.hashes), bool)
        for k, bits in zip(answers["bucket"].to_pylist(), answers["earlier"].to_pylist(), strict=True):
            place = np.searchsorted(found, k)
            a, b = cuts[place], cuts[place + 1]
            elsewhere[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        begins = shard.ends - shard.counts
        recurring = elsewhere | (shard.times > 1)

        # Runs of recurring windows, each at its first place, and the phrases that they are made of.
        places = np.sort(shard.first[recurring])
        owners = np.searchsorted(shard.ends, places, side="right")
        breaks = np.flatnonzero((np.diff(places) > 1) | (np.diff(owners) > 0)) + 1
        runs = np.split(np.arange(len(places)), breaks) if len(places) else []
        half = (window + 1) // 2
        phrases = [
            (int(owners[run[0]]), int(places[run[0]] - begins[owners[run[0]]]) + k) for run in runs for k in range(0, len(run) + half - 1, half)
        ]
        near: list[list[int]] = [[] for _ in shard.words]
        for k in range(0, len(phrases), WORDS_PER_AUTOMATON // half):
            _locate(shard, half, phrases[k : k + WORDS_PER_AUTOMATON // half], near)

        rows = []
        for k, (number, words, found) in enumerate(zip(shard.ids.tolist(), shard.words, near, strict=True)):
            removed = np.zeros(len(words), bool)
            if found:
                around = covered(np.maximum(np.array(found) - (window - half), 0), window - half + 1, len(words))
                near_find = np.flatnonzero(around[: shard.counts[k]])
                own = shard.all_hashes[begins[k] : shard.ends[k]][near_find]
                # A document loses the windows that an earlier one has, in this shard or elsewhere.
                at = np.searchsorted(shard.hashes, own)
                removed = covered(near_find[elsewhere[at] | (number > shard.first_ids[at])], window, len(words))
            kept = [w for w, gone in zip(words, removed.tolist(), strict=True) if not gone] if found else words
            rows.append((None if number == LAST else number, len(words), int(removed.sum()), b" ".join(kept).decode("utf-8")))
        return pa.table([pa.array(x, f.type) for x, f in zip(zip(*rows), schema, strict=True)], schema=schema)

    return clean


def _locate(shard: _Shard, length: int, phrases: list[tuple[int, int]], found: list[list[int]]) -> None:
    """Add to ``found`` where each document holds one of these phrases, given by a document and a place in it."""
    codes: dict[bytes, int] = {}
    for owner, place in phrases:
        for word in shard.words[owner][place : place + length]:
            codes.setdefault(word, len(codes) + 1)
    coded = []
    for words in shard.words:
        code = np.fromiter(map(codes.get, words, repeat(0)), np.uint32, len(words))
        code[code >= 0xD800] += 0x800  # these are no characters
        coded.append(code.tobytes().decode("utf-32-le"))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for owner, place in phrases:
        automaton.add_word(coded[owner][place : place + length])
    automaton.make_automaton()
    for text, places in zip(coded, found, strict=True):
        places.extend(end - length + 1 for end, _ in automaton.iter(text))


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, its remaining words joined by one space.

    Texts that are null, empty or shorter than the window lose nothing. A null id counts
    as later than all others. Rows that share an id are one document in this respect: they don't
    take words from each other. Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, buckets = int(size // shard_bytes) + 1, int(size // BUCKET_BYTES) + 1
    dealt = texts.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).groupBy("shard")
    asked = dealt.applyInArrow(_ask(window, buckets), "bucket bigint, shard bigint, hashes binary, ids binary")
    answers = asked.groupBy("bucket").applyInArrow(_answer, "shard bigint, bucket bigint, earlier binary")
    cleaned = dealt.cogroup(answers.groupBy("shard")).applyInArrow(
        _clean(window, buckets), "id bigint, n_words bigint, n_removed bigint, kept_text string"
    )
    return cleaned.withColumnRenamed("id", "doc_id")
