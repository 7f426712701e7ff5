"""Repeated runs of lines against a brute-force list of all runs, on small made-up texts."""

import random
from collections import defaultdict

import pytest

from carepulse.llm.run_report import repeated_runs

SCHEMA = "doc_id bigint, text string, row string, copies int, name string"  # the last three clash with names used inside


def brute_force(texts):
    places = defaultdict(list)
    lines = [(k, t.split("\n")) for k, t in texts if t is not None]
    for row, (k, v) in enumerate(lines):
        for a in range(len(v)):
            for b in range(a + 1, len(v) + 1):
                places[tuple(v[a:b])].append((k is not None, k or 0, a, row))
    repeated = {run: at for run, at in places.items() if len(at) > 1}
    covered = set()
    for run, at in repeated.items():  # one line longer is enough, as counts only fall with length
        for part in (run[1:], run[:-1]):
            if part and len(repeated[part]) == len(at):
                covered.add(part)
    result = []
    for run, at in repeated.items():
        if run not in covered and any(run):
            known, k, a, _ = min(at)
            result.append((k if known else None, a + 1, len(run), len(at), len({x[3] for x in at}), run[0]))
    return sorted(result, key=str)


def found(spark, texts):
    docs = spark.createDataFrame([(k, t, "x", 1, "y") for k, t in texts], SCHEMA).repartition(3)
    return sorted(map(tuple, repeated_runs(docs).collect()), key=str)


def test_equal_lines_in_a_row(spark):
    assert found(spark, [(7, "A\nA\nA\nA")]) == [(7, 1, 1, 4, 1, "A"), (7, 1, 2, 3, 1, "A"), (7, 1, 3, 2, 1, "A")]


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    blocks = [[rng.choice(["a", "b", "A", " a", "", "é"]) for _ in range(rng.randint(1, 9))] for _ in range(6)]
    texts = []
    for k in range(25):
        lines = [line for _ in range(rng.randint(1, 4)) for line in rng.choice([*blocks, [f"own {k}"], ["", "", ""]])]
        texts.append((k, "\n".join(lines)))
    whole = "\n".join(f"line {k}" for k in range(45))
    texts += [texts[0], (texts[1][0], texts[2][1]), (None, texts[3][1]), (None, "b\n"), (90, None), (91, ""), (92, "\n\n")]
    texts += [(93, whole), (94, whole), (95, f"{whole}\nmore"), (96, f"{whole[7:]}\nmore")]
    assert found(spark, texts) == brute_force(texts)


def test_tables_without_repeats_give_nothing(spark):
    assert found(spark, [(1, "a\nb"), (2, "c"), (3, None)]) == []
    assert found(spark, [(1, None)]) == []


def test_long_texts_with_copies(spark):
    text = "\n".join(f"line {k}" for k in range(30_000))
    assert found(spark, [(1, text), (2, text)]) == [(1, 1, 30_000, 2, 2, "line 0")]
