"""Every run of lines that recurs in a corpus, with its number of copies.

Each place in a document begins a suffix, its lines from there on. Prefix doubling names the first 1, 2, 4, 8 ... lines
of all suffixes. Suffixes that share a name are an interval of the suffix array, whose common prefix is a repeated run. Where
the next length has fewer copies, some suffixes part in between, so the lengths between them are halved until each parting is
found. A stretch in which no suffix parts is skipped at once, so a long document with copies costs little more than a short one.

A run at which suffixes part is as long as it can be to the right, and different lines before its copies make it so to the left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.tables import stored

PLACE = ["doc_id", "row", "place", "before"]
BLANK = 0  # name of all runs of nothing but empty lines


def _joined(name: Column, other: Column) -> Column:
    """Name of a run and the one that follows it."""
    return F.when((name == BLANK) & (other == BLANK), F.lit(BLANK).cast("bigint")).otherwise(F.xxhash64(name, other))


def _doubled(levels: Column, _: Column) -> Column:
    """``levels`` with the names of runs twice as long as those in its last entry."""
    names = F.element_at(levels, -1)
    length = F.size(levels[0]) - F.size(names) + 1
    left = F.size(names) - length
    return F.concat(levels, F.array(F.zip_with(F.slice(names, 1, left), F.slice(names, length + 1, left), _joined)))


def _power(length: Column) -> Column:
    """Exponent of the highest power of two in ``length``."""
    return F.length(F.bin(length)) - 1


def _places(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each line with its place, the id of the line before it, and the names of the 1, 2, 4 ... lines from there on."""
    lines = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.split(text_col, "\n").alias("lines")
    )
    ids = F.transform("lines", lambda line: F.when(line == "", F.lit(BLANK).cast("bigint")).otherwise(F.xxhash64(line)))
    doublings = F.slice(F.sequence(F.lit(0), _power(F.size("lines"))), 1, _power(F.size("lines")))
    # Output of a generator is computed once, and not again for each place that uses it.
    named = lines.select("*", F.explode(F.array(F.aggregate(doublings, F.array(ids), _doubled))).alias("levels"))

    def place(line: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get(F.col("levels")[0], k - 1))
        names = F.filter(F.transform("levels", lambda level: F.get(level, k)), lambda name: name.isNotNull())
        return F.struct(k.alias("place"), line.alias("line"), before.alias("before"), names.alias("names"))

    return named.select("doc_id", "row", F.inline(F.transform("lines", place)))


def _copies(runs: DataFrame) -> DataFrame:
    """Names of repeated runs with their number of places."""
    counted = runs.where("name IS NOT NULL").groupBy("length", "name").agg(F.count("*").alias("copies"))
    return stored(counted.where("copies > 1"), "run-copies").hint("merge")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per distinct run of lines with two places or more: ``doc_id``, ``line_no``, ``n_lines``, ``copies``, ``documents``, ``first_line``.

    Lines are what stands between line feeds, compared exactly. Places may overlap. A run is left out if a longer one that contains
    it has as many places, or if all its lines are empty. ``doc_id`` and ``line_no`` (from 1) are its first place, null being the smallest
    id. Null texts have no lines. Every row is a document of its own, repeated rows and ids too. An empty table gives an empty result.

    Runs are told apart by 64-bit hashes. A line repeated n times in a row has n - 1 runs with up to n places each,
    so the work grows with the square of n there, and otherwise in proportion to the text.
    """
    places = stored(_places(docs, id_col, text_col), "line-places")

    doubled = places.select(*PLACE, F.posexplode("names").alias("level", "name"))
    doubled = doubled.select(*PLACE, F.pow(F.lit(2), "level").cast("int").alias("length"), "name")
    longer = F.lead("copies").over(Window.partitionBy("row", "place").orderBy("length"))
    spans = doubled.join(_copies(doubled), ["length", "name"]).withColumn("copies_at_end", F.coalesce(longer, F.lit(0)))
    # Suffixes part somewhere in the next ``width`` lines, as fewer share those.
    spans = stored(spans.where("copies <> copies_at_end").withColumn("width", F.col("length")), "run-spans")

    found = [spans.where("width = 1")]
    while not (wide := spans.where("width > 1")).isEmpty():
        half = F.expr("width DIV 2").cast("int")
        following = places.select("row", F.col("place").alias("next"), "names")
        wide = wide.withColumns({"next": F.col("place") + F.col("length"), "half": half}).join(following, ["row", "next"], "left")
        middle = F.get("names", _power(F.col("half")))
        middle = F.struct((F.col("length") + F.col("half")).alias("length"), F.when(middle.isNotNull(), _joined(F.col("name"), middle)).alias("name"))
        wide = stored(wide.select(*PLACE, "half", F.struct("length", "name", "copies").alias("start"), "copies_at_end", middle.alias("middle")), "run-middles")

        wide = wide.select("*", "middle.*").join(_copies(wide.select("middle.*")), ["length", "name"], "left")
        copies = F.coalesce("copies", F.lit(0))
        first = F.struct("start.*", copies.alias("copies_at_end"))
        second = F.struct("length", "name", copies.alias("copies"), "copies_at_end")
        halves = F.filter(F.array(first, second), lambda x: (x.copies > 0) & (x.copies != x.copies_at_end))
        spans = stored(wide.select(*PLACE, F.col("half").alias("width"), F.inline(halves)), "run-spans")
        found.append(spans.where("width = 1"))

    runs = reduce(DataFrame.unionByName, found).where(F.col("name") != BLANK).groupBy("length", "name")
    runs = runs.agg(
        F.min(F.struct("doc_id", "place", "row")).alias("first"),
        F.count("*").alias("copies"),
        F.count_distinct("row").alias("documents"),
        F.count("before").alias("continued"),
        (F.min("before") == F.max("before")).alias("alike"),
    )
    runs = runs.where("continued < copies OR NOT alike").select("first.*", "length", "copies", "documents")
    line_no, n_lines = (F.col("place") + 1).cast("bigint"), F.col("length").cast("bigint")
    texts = places.select("row", "place", F.col("line").alias("first_line"))
    return runs.join(texts, ["row", "place"]).select("doc_id", line_no.alias("line_no"), n_lines.alias("n_lines"), "copies", "documents", "first_line")
