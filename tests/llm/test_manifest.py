"""The hash tree manifest against a plain one, with blocks of every height, and damaged copies."""

import hashlib

from pyspark.sql import functions as F

from carepulse.llm.manifest import Subtree, check_copies, fold

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, place string, leaf int"  # the last two clash


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def plain_tree(nodes):
    """Root, and for each leaf the runs on its way with None in its own place."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k, leaves in enumerate(below):
            start = k - k % 16
            for i in leaves:
                paths[i].append(nodes[start:k] + [None] + nodes[k + 1 : start + 16])
        below = [sum(below[k : k + 16], []) for k in range(0, len(below), 16)]
        nodes = [digest(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows, copies):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[name] = ordered, *plain_tree([leaf(r) for r in ordered])
    root, tops = plain_tree([trees[name][1] for name in names])
    out = []
    for name, top in zip(names, tops):
        ordered, subroot, paths = trees[name]
        for row, path in zip(ordered, paths):
            node = leaf((*row[:4], copies.get(row[0], row[4])))
            for run in path + top:
                node = digest(*[x or node for x in run])
            proof = digest(*[x for run in path + top for x in run if x])
            out.append((row[0], leaf(row), subroot, root, proof, node, node == root))
    return sorted(map(str, out))


def test_manifest_matches_a_plain_tree(spark):
    texts = [None, "", "short", "été  \n", "x" * 50_000]
    rows = [(k, "large", "en", k, texts[k % 5], "x", 1) for k in range(4096 + 17)]  # one block and a part of the next
    rows += [(10_000 + k, "block", None, None, f"t{k}", "x", 1) for k in range(4096)]
    rows += [(20_000 + k, f"s{k % 20}", "de", 1, "same", None, None) for k in range(60)]
    rows += [(30_000, None, None, None, None, None, None), (None, None, "en", 2, "no id", None, None)]
    rows += [(40_000, "twice", "en", 3, "a", "x", 1)] * 2 + [(40_000, "twice", "en", 3, "b", "x", 1)]
    damaged = {k: "damaged" for k in (0, 4095, 4110, 10_001, 20_007, 30_000)}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    received = F.when(F.col("doc_id").isin(list(damaged)), F.lit("damaged")).otherwise(F.col("text"))
    got = check_copies(docs, received).collect()
    assert sorted(str(tuple(r)) for r in got) == expected(rows, damaged)
    assert {r.doc_id for r in got if not r.verified} == set(damaged)


def test_a_lone_document_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "a", "x", 1)], SCHEMA)
    row = check_copies(docs, F.col("text")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest()
    assert check_copies(docs.where("doc_id = 2"), F.col("text")).count() == 0


def test_witnesses_grow_while_nodes_are_appended():
    nodes = [digest(str(k)) for k in range(40)]
    tree = Subtree(nodes[:20])
    assert len(tree.witnesses[0]) == 16 and len(tree.open[0]) == 4  # the first run is complete, the second is open
    for node in nodes[20:]:
        tree.append(node)
    root = tree.finish()
    assert root == plain_tree(nodes)[0] and all(fold(node, tree.witness(k)) == root for k, node in enumerate(nodes))
