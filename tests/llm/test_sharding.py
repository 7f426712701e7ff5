"""Shards are even, complete and gapless, and copies stay together, with made-up texts of very different lengths."""

import random
import zlib
from collections import Counter

from carepulse.llm.sharding import assign_shards

SCHEMA = "doc_id bigint, text string, shard string, bytes int, place int"  # the last three clash


def shards_of(spark, texts, shards):
    docs = spark.createDataFrame([(k, t, "x", 1, None) for k, t in texts], SCHEMA).repartition(3)
    got = assign_shards(docs, shards).collect()
    assert Counter((r.doc_id, r.text_crc32, r.size) for r in got) == Counter(
        (k, zlib.crc32((t or "").encode()), len((t or "").encode()) + 16) for k, t in texts
    )
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    return got


def test_copies_stay_together_in_even_shards(spark):
    rng = random.Random(3)
    texts = [f"{k} " + "é" * rng.choice([0, 10, 200, 3000]) for k in range(300)]
    texts += [f"copy {k % 40} " + "y" * 300 for k in range(140)] + [None, "", None]
    docs = list(enumerate(texts, start=-3))
    got = shards_of(spark, docs, 8)
    loads = Counter()
    for r in got:
        loads[r.shard] += r.size
    assert len(loads) == 8 and max(loads.values()) - min(loads.values()) <= 3016
    where = {}
    of = dict(docs)
    for r in got:
        where.setdefault(of[r.doc_id] or "", set()).add(r.shard)
    assert all(len(v) == 1 for v in where.values())
    assert sorted(got) == sorted(shards_of(spark, docs[::-1], 8))


def test_a_text_with_half_of_all_copies_fills_few_shards(spark):
    texts = [(k, "the same text again" if k % 2 else f"text number {k:07}") for k in range(2000)]
    got = shards_of(spark, texts, 10)
    loads = Counter(r.shard for r in got)
    assert max(loads.values()) - min(loads.values()) <= 1
    assert len({r.shard for r in got if r.doc_id % 2}) <= 6


def test_repeated_rows_null_ids_and_empty_tables(spark):
    got = shards_of(spark, [(1, "a"), (1, "a"), (None, "b"), (None, None)], 3)
    assert len(got) == 4
    assert shards_of(spark, [], 3) == []
