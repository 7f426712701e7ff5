"""Duplicate finders against brute force, on small made-up texts with nulls, repeats and odd white space."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carepulse.llm.components import connected_components
from carepulse.llm.exact import exact_duplicates, keep_first_copies
from carepulse.llm.line_runs import remove_repeated_runs
from carepulse.llm.passages import remove_repeated_passages
from carepulse.llm.simhash import keep_one_of_each_group, near_duplicates, near_links, search_plan, thresholds

SCHEMA = "doc_id bigint, text string, source string, kept boolean, size string"  # the last two clash with results


def table(spark, texts):
    return spark.createDataFrame([(k, t, "s", None, "x") for k, t in texts], SCHEMA).repartition(3)


def some_texts(seed=5, n=60):
    """Made-up documents that share passages, with copies, near copies and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    shared = [" ".join(word() for _ in range(rng.randint(5, 40))) for _ in range(8)]
    texts = []
    for _ in range(n):
        parts = [rng.choice(shared) if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randint(1, 25))) for _ in range(rng.randint(1, 5))]
        texts.append(rng.choice(["\n", " ", "\n\n", "\t"]).join(parts))
    texts += texts[:5] + [texts[0].replace(" ", "  "), None, "", " \n ", "one", "x " * 3000, "x " * 2990 + "y"]
    return list(enumerate(texts, start=-2))


def test_passages_match_brute_force(spark):
    texts = some_texts()
    words = {k: (t or "").encode().split() for k, t in texts}
    first = {}
    for k in sorted(words):
        for i in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][i : i + 13]), k)
    for shard_bytes in (1, 500, 1 << 20):  # many shards or one
        got = {r.doc_id: r for r in remove_repeated_passages(table(spark, texts), shard_bytes=shard_bytes if shard_bytes > 1 else 2000).collect()}
        assert len(got) == len(texts)
        for k, w in words.items():
            gone = set()
            for i in range(len(w) - 12):
                if first[tuple(w[i : i + 13])] < k:
                    gone |= set(range(i, i + 13))
            kept = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
            assert (got[k].n_words, got[k].n_removed, got[k].kept_text) == (len(w), len(gone), kept)


def test_null_ids_are_last_and_repeated_ids_take_nothing_from_each_other(spark):
    text = " ".join(f"w{k}" for k in range(20))
    got = remove_repeated_passages(table(spark, [(None, text), (7, text), (7, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 20), (7, 0), (7, 0)]


@pytest.mark.parametrize("content_hash", [F.md5, lambda c: F.length(c)])
def test_exact_copies_match_brute_force_even_if_hashes_collide(spark, content_hash):
    texts = some_texts()
    groups = {}
    for k, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(k)
    expected = {(k, min(g), len(g), k == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    got = exact_duplicates(table(spark, texts), content_hash=content_hash).collect()
    assert len(got) == len(texts) and set(map(tuple, got)) == expected


def test_one_of_repeated_rows_stays_with_its_columns(spark):
    docs = table(spark, [(1, "a b"), (1, "a b"), (2, "a  b"), (None, "c"), (None, "c"), (3, None), (4, "")])
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "c"), (1, "a b"), (3, "")]


def test_line_runs_match_brute_force(spark):
    texts = some_texts()
    lines = {k: (t or "").split("\n") for k, t in texts}
    for n, long_line in ((2, 13), (3, 6), (2, 1000), (3, 1000)):
        filled = {k: [i for i, x in enumerate(v) if x.strip(" \t\r\x0b\x0c")] for k, v in lines.items()}
        first, gone = {}, {k: set() for k in lines}
        for k in sorted(lines):
            for a in range(len(filled[k]) - n + 1):
                run = filled[k][a : a + n]
                owner, place = first.setdefault(tuple(lines[k][i] for i in run), (k, a))
                if (owner, place) != (k, a):
                    gone[k] |= set(run) - set(filled[k][place : place + n] if owner == k else ())
            for i in filled[k]:
                if len(lines[k][i].split()) >= long_line and first.setdefault(lines[k][i], (k, i)) != (k, i):
                    gone[k].add(i)
        got = {r.doc_id: r for r in remove_repeated_runs(table(spark, texts), min_lines=n, long_line=long_line).collect()}
        assert len(got) == len(texts)
        for k, v in lines.items():
            assert got[k].removed_lines == sorted(gone[k])
            assert got[k].kept_text == "\n".join(x for i, x in enumerate(v) if i not in gone[k])


def test_a_long_line_is_a_run_by_itself(spark):
    long, dense, ruler = " ".join(f"word{k}" for k in range(13)), "漢字" * 80, "- " * 200 + "=" * 200
    texts = [long, f"a\n{long}\nb", long, f"c\n{dense}", f"{dense}\nd", f"e\n{ruler}", f"{ruler}\nf", "short line\ng", "h\nshort line"]
    got = {r.doc_id: r.removed_lines for r in remove_repeated_runs(table(spark, enumerate(texts))).collect()}
    assert got == {0: [], 1: [1], 2: [0], 3: [], 4: [0], 5: [], 6: [], 7: [], 8: []}


def test_a_run_that_overlaps_itself_stays_once(spark):
    texts = [(None, "z\nz\nz"), (1, "a\na\n\na"), (2, "b\nc\nb\nc\nb"), (3, "a\na\na")]
    got = {r.doc_id: r.kept_text for r in remove_repeated_runs(table(spark, texts)).collect()}
    assert got == {None: "z\nz", 1: "a\na\n", 2: "b\nc", 3: ""}


def components(keys, linked):
    root = {k: k for k in keys}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in keys:
        for b in keys:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: find(k) for k in keys}


def test_near_copies_match_brute_force(spark):
    texts = some_texts(n=25)
    marks = {}
    for k, t in texts:
        w = (t or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        marks[k] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    expected = components(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    docs = table(spark, texts)
    got = near_duplicates(docs).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {k: (f"{marks[k]:016x}", expected[k]) for k in marks}
    assert {r.doc_id for r in keep_one_of_each_group(docs).collect()} == set(expected.values())


def test_close_fingerprints_are_linked_whatever_the_blocks(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-(2**62), 2**62, 12)
    marks = {int(c ^ np.int64(sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 6), replace=False)))) for c in centres for _ in range(12)}
    expected = components(sorted(marks), lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    df = spark.createDataFrame([(m,) for m in marks], "bits bigint")
    for parts in (2, 3, 4):
        groups, limits = search_plan(df, parts=[parts])
        assert len(groups) == parts and sorted(b for g in groups for b in g) == list(range(64))
        assert sum(t + 1 for t in limits) == 5
    for block, parts in ((5, [4]), (20_000, [4, 3, 2]), (20_000, [3])):
        roots = {r.node: r.root for r in connected_components(near_links(df, parts=parts, block=block)).collect()}
        assert {m: roots.get(m, m) for m in marks} == expected


def test_many_fingerprints_are_searched_by_fewer_parts():
    """Random fingerprints: the number of parts with the lowest cost falls as they grow in number, and so does a group's share."""
    sample = np.random.default_rng(6).integers(-(2**62), 2**62, 20_000)
    bits = list(range(64))
    cheapest = []
    for count in (10**5, 10**7, 10**9, 10**11):
        costs = {k: thresholds(sample, count, [bits[a * 64 // k : (a + 1) * 64 // k] for a in range(k)])[0] for k in (4, 3, 2)}
        cheapest.append(min(costs, key=costs.get))
    assert cheapest[0] == 4 and cheapest[-1] == 2 and cheapest == sorted(cheapest, reverse=True)
    _, limits = thresholds(sample, 1000, [bits[k::4] for k in range(4)], max_bits=12)
    assert sum(t + 1 for t in limits) == 13


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, [(1, "x")]).where("doc_id = 0")
    for find in (remove_repeated_passages, exact_duplicates, remove_repeated_runs, near_duplicates, keep_first_copies):
        assert find(docs).count() == 0
