"""A manifest of a data set as a hash tree, and a check of received copies against it.

Each document is a leaf. The leaves of a source, in order of their ids, form its tree, in which every 16
neighbours become one node, and the sources' roots form a tree above those in the same way. A document's
*witness* is the siblings on its way to the root: with them, its digest alone gives the root again.

Nodes are appended one by one. An open subtree keeps the partial witnesses of all that lies below it,
and they are extended together when its siblings are complete. A source's leaves are cut into blocks that
are whole subtrees of three levels, so tasks build them on their own; the blocks' roots are then
appended to trees of blocks in the same way, until one node is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.tables import numbered, stored

FANOUT = 16
HEIGHT = 3  # levels of a block
BLOCK = FANOUT**HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
Witness = list[tuple[str, str]]  # for each level, the digests before and after the node, joined


def digest(parts: Sequence[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


class Subtree:
    """Nodes appended so far, and the witnesses of those whose siblings are complete."""

    def __init__(self, nodes: Sequence[str] = ()):
        self.open: list[list[str]] = [[]]  # the last nodes of each level, which wait for siblings
        self.witnesses: list[Witness] = [[]]  # by level, for all nodes before those
        for node in nodes:
            self.append(node)

    def append(self, node: str, level: int = 0) -> None:
        self.open[level].append(node)
        if len(self.open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        self.witnesses[level] += [("".join(run[:k]), "".join(run[k + 1 :])) for k in range(len(run))]
        if level + 1 == len(self.open):
            self.open.append([])
            self.witnesses.append([])
        self.append(digest(run), level + 1)

    def finish(self, height: int | None = None) -> str:
        """Complete what is open and return the root, at ``height`` or where a single node is left."""
        level = 0
        while level != height and (height is not None or len(self.witnesses[level]) + len(self.open[level]) > 1):
            if self.open[level]:
                self._complete(level)
            level += 1
        self.height = level
        return self.open[level][0]

    def witness(self, leaf: int) -> Witness:
        return [self.witnesses[level][leaf // FANOUT**level] for level in range(self.height)]


def fold(node: str, witness: Witness) -> str:
    """The root that a node and its witness give."""
    for before, after in witness:
        node = digest((before, node, after))
    return node


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Blocks one by one, since a batch may hold many."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _subtree(block: dict) -> tuple[Subtree, str]:
    tree = Subtree(block["digests"])
    return tree, tree.finish(HEIGHT if block["size"] > BLOCK else None)


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's root, as a node of the tree of blocks."""
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])
    for block in _rows(batches):
        root = {"tree": block["tree"], "place": block["block"], "size": -(-block["size"] // BLOCK), "digest": _subtree(block)[1]}
        yield pa.RecordBatch.from_pylist([root], schema)


def _blocks(nodes: DataFrame, *more: str) -> DataFrame:
    """One row for each ``BLOCK`` neighbouring nodes of a tree, with lists of their columns in order."""
    members = F.array_sort(F.collect_list(F.struct("place", "digest", *more)))
    blocks = nodes.groupBy("tree", "size", F.expr(f"place div {BLOCK}").alias("block")).agg(members.alias("members"))
    return blocks.select("tree", "size", "block", F.col("members.digest").alias("digests"), *(f"members.{c}" for c in more))


def _build(nodes: DataFrame, *more: str) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of each height, lowest first, and the root of each tree."""
    levels = []
    while True:
        levels.append(stored(_blocks(nodes, *(more if not levels else ())), "manifest-blocks"))
        nodes = stored(levels[-1].select("tree", "size", "block", "digests").mapInArrow(_roots, "tree string, place bigint, size bigint, digest string"), "manifest-roots")
        if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
            return levels, nodes


WITNESS = "array<struct<before: string, after: string>>"


def _extended(blocks: DataFrame, above: DataFrame, name: str) -> DataFrame:
    """The witness of each node in these blocks, given those of the blocks' roots."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("witness", pairs)])
        for block in _rows(batches):
            tree, _ = _subtree(block)
            names, first = block["names"], block["block"] * BLOCK
            rows = [
                {
                    "tree": names[k] if names else block["tree"],
                    "place": 0 if names else first + k,
                    "witness": [{"before": a, "after": b} for a, b in tree.witness(k)] + block["witness"],
                }
                for k in range(len(block["digests"]))
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    names = F.col(name) if name else F.lit(None).cast("array<string>")
    joined = blocks.withColumn("names", names).join(above.withColumnRenamed("place", "block"), ["tree", "block"])
    return joined.select("tree", "size", "block", "digests", "names", "witness").mapInArrow(extend, f"tree string, place bigint, witness {WITNESS}")


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document of a block, a digest of its witness and the root that its copy gives with it."""
    kinds = [("doc_id", pa.int64()), *((c, pa.string()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root"))]
    for block in _rows(batches):
        tree, _ = _subtree(block)
        rest = [(w["before"], w["after"]) for w in block["witness"]]
        rows = []
        for k, (leaf, copy, doc_id) in enumerate(zip(block["digests"], block["copy"], block["doc_id"], strict=True)):
            witness = tree.witness(k) + rest
            siblings = digest([part for pair in witness for part in pair])
            rows.append((doc_id, leaf, block["subroot"], block["root"], siblings, fold(copy, witness)))
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, (_, kind) in zip(zip(*rows, strict=True), kinds, strict=True)], schema=pa.schema(kinds))


def check_copies(docs: DataFrame, received: Column, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Build the manifest of ``docs`` and check ``received``, the text that arrived of each document, against it.

    Per document: ``doc_id``, its ``leaf``, its source's ``subroot``, the ``root``, ``proof_sha256`` (digest of its
    witness), ``folded_root`` (what the received copy and the witness give) and ``verified`` (whether that is the root).

    A digest covers the ``fields``. Nulls in them differ from empty text. A null source is a source of its own, before all
    others. Documents with the same id, or none, stand in order of their digests; repeated rows are leaves of
    their own. An empty table has no root and gives an empty result.
    """
    copies = [received if c == text_col else F.col(c) for c in fields]
    leaves = docs.select(
        F.when(F.col(source_col).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(source_col).cast("string"))).alias("tree"),
        F.col(id_col).cast("bigint").alias("doc_id"),
        leaf_digest([F.col(c) for c in fields]).alias("digest"),
        leaf_digest(copies).alias("copy"),
    )
    leaves = numbered(leaves, "tree", ["doc_id", "digest"], "manifest-leaves")
    levels, subroots = _build(leaves, "doc_id", "copy")
    sources = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", ["name"], "manifest-sources")
    top, root = _build(sources, "name")

    above = root.select("tree", "place", F.array().cast(WITNESS).alias("witness"))
    for blocks in reversed(top[1:]):
        above = _extended(blocks, above, "")
    above = _extended(top[0], above, "name")
    for blocks in reversed(levels[1:]):
        above = _extended(blocks, above, "")
    above = above.withColumnRenamed("place", "block")
    roots = subroots.select("tree", F.col("digest").alias("subroot")).crossJoin(F.broadcast(root.select(F.col("digest").alias("root"))))
    blocks = levels[0].join(above, ["tree", "block"]).join(roots, "tree")
    proofs = blocks.mapInArrow(_proofs, "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
