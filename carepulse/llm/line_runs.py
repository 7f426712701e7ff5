"""Deleting runs of lines that an earlier document, or an earlier place of the same one, already holds.

Each line has an id, so a document is a sequence of line ids, and each place in it begins a suffix. Prefix doubling
names a suffix's first 2, 4, 8 ... lines by the names of its halves. Suffixes with
the same name for their first ``min_lines`` lines stand together in the suffix array, as one interval
with a common prefix of at least that length. The first suffix of an interval in document order keeps its lines,
and the others lose theirs. Intervals of neighbouring suffixes overlap, so together they delete each repeated run to its full
length. A line of many words, such as a paragraph, is a run by itself, whatever its neighbours are.

Names are hashes that are the same all over the corpus. This makes each interval a group by name, which is combined in
each task before it is shuffled, and needs no sort of all suffixes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.tables import stored

MIN_LINES = 2
LONG_LINE = 13  # words; as long as the passages that count as repeated elsewhere
SPACE = r"\x20\x09-\x0D"


def _prefix_names(line_ids: Column, length: int) -> Column:
    """For each place, one name for its next ``length`` lines; null where fewer are left."""

    def join(names: Column, step: int) -> Column:
        others = F.slice(names, step + 1, F.size(names))
        return F.zip_with(names, others, lambda name, other: F.when(name.isNotNull() & other.isNotNull(), F.xxhash64(name, other)))

    names, known = line_ids, 1
    while known < length:
        step = min(known, length - known)  # the last step's halves may overlap
        names, known = join(names, step), known + step
    return names


def _is_long(line: Column, words: int) -> Column:
    """Whether a line has so many words, not counting signs that stand alone. Every 12 characters without a space count as one, as some scripts have none."""
    return line.rlike(rf"^(?:[^\p{{L}}\p{{N}}]*+[\p{{L}}\p{{N}}][^{SPACE}]{{0,11}}+){{{words}}}")


def remove_repeated_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = MIN_LINES, long_line: int = LONG_LINE
) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines``, ``removed_lines`` (their numbers, from 0) and ``kept_text``.

    A run has at least ``min_lines`` lines that hold more than white space, or one of at least ``long_line`` words; blank
    lines between them don't matter and stay. Lines are equal if all their characters are. Of equal runs the one in the document with the smallest id stays, null
    being the smallest, and within a document the first, whole even if the next one overlaps it. Null and empty texts have one blank line and give an empty text. Repeated
    rows, with the same id and text, count as one document, and each keeps what that keeps.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("content")).alias("row"), F.split(text, "\n").alias("lines"))
    numbered = F.transform("lines", lambda line, k: F.struct(k.alias("line"), F.when(line.rlike(f"[^{SPACE}]"), F.xxhash64(line)).alias("id"), _is_long(line, long_line).alias("long")))
    # Output of a generator is computed once, and not again for each place of the document that uses it.
    filled = rows.select("row", F.explode(F.array(F.filter(numbered, lambda x: x.id.isNotNull()))).alias("filled"))
    parts = F.struct(F.col("filled.line").alias("numbers"), F.col("filled.id").alias("ids"), F.transform("filled", lambda x: F.when(x.long, x.id)).alias("alone"))
    names = filled.select("row", F.inline(F.array(parts)))
    # Long lines go one by one, so a run of nothing else needs no name.
    runs = F.zip_with(_prefix_names(F.col("ids"), min_lines), _prefix_names(F.col("alone"), min_lines), lambda name, all_long: F.when(all_long.isNull(), name))
    names = names.select("row", F.inline(F.array(F.struct("numbers", runs.alias("runs"), "alone"))))

    def suffix(length: int) -> Callable[[Column, Column], Column]:
        return lambda name, k: F.struct(k.alias("place"), name.alias("name"), F.slice("numbers", k + 1, F.lit(length)).alias("run"))

    suffixes = F.concat(F.transform("runs", suffix(min_lines)), F.transform("alone", suffix(1)))
    suffixes = stored(names.select("row", F.inline(suffixes)).where("name IS NOT NULL"), "line-suffixes")

    at = F.struct("row", "place")
    intervals = suffixes.groupBy("name").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
    intervals = stored(intervals.select("name", "first"), "line-intervals")
    later = suffixes.join(intervals, "name").where(at > F.col("first"))
    # A run that overlaps its own first copy leaves that whole.
    shared = F.when(F.col("row") == F.col("first.row"), F.greatest(F.lit(0), F.col("first.place") + F.size("run") - F.col("place"))).otherwise(0)
    later = later.select("row", F.explode(F.slice("run", shared + 1, F.size("run"))).alias("line"))
    removed = stored(later.groupBy("row").agg(F.array_sort(F.collect_set("line")).alias("removed_lines")), "removed-lines")

    # Merged at every size, as the removed lines grow with the corpus.
    marked = rows.join(removed.hint("merge"), "row", "left").withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
    marked = marked.select("*", F.explode(F.array(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"))).alias("left"))
    kept = F.transform("left", lambda k: F.get("lines", k))
    return marked.select("row.doc_id", F.size("lines").alias("n_lines"), "removed_lines", F.array_join(kept, "\n").alias("kept_text"))
