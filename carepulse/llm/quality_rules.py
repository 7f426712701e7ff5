"""Quality of documents by weak supervision: rules vote, and how far each is right is learned from the votes.

Each rule looks at one trait of a text and votes for good, for bad, or not at all. No rule
decides alone. Expectation-maximisation over the votes of all documents estimates how often each rule
is right about good and about bad texts, without labels; a document's posterior probability of being
good then weighs its votes by that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.tables import stored
from carepulse.llm.words import WordHashes, covered, split_words, window_hashes

SYMBOLS = "#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII = re.compile(r"[\x00-\x7f]+")
EXCLAMATIONS = "!！"
STOPS = ".?!。？！।॥؟۔։።"  # what ends a sentence, in several scripts
LEAST_LETTERS = 20  # below it, nothing is said about the share of capitals or marks
REPEAT_WINDOW = 5
TRAITS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_exclamations", "n_stops")

# Trait, the value up to which it speaks for a good text, and the one from which it speaks for a bad one.
RULES: dict[str, tuple[str, float, float]] = {
    "symbols": ("n_symbols / n_words", 0.03, 0.1),
    # Some scripts need few letters for a word, so a word counts as four at least.
    "marks_in_text": ("(n_symbols + n_exclamations + n_stops) / greatest(n_letters, 4 * n_words)", 0.06, 0.1),
    "repeated_lines": ("n_dup_lines / n_lines", 0.05, 0.3),
    "repeated_words": ("n_repeat_words / n_words", 0.05, 0.2),
    "capitals": ("n_capitals / n_letters", 0.12, 0.3),
    "exclamations": ("n_exclamations / n_words", 0.02, 0.1),
    "word_length": ("abs(word_chars / n_words - 6)", 3.0, 6.0),
    "unended_text": ("1 / (1 + 50 * n_stops / n_words)", 0.6, 0.95),
}
GOOD, BAD, NO_VOTE = 0, 1, 2
# Shares of good, bad and no votes that a rule is believed to cast on good texts, and on bad ones. Rules are set to
# hit good texts rarely, but each knows only one kind of bad text.
BELIEF = ((0.8, 0.001, 0.199), (0.5, 0.25, 0.25))


def letters_and_capitals(text: str) -> tuple[int, int]:
    """Letters and capitals of any script. Those of ASCII are counted in bulk."""
    data = text.encode("utf-8")
    capitals = len(data) - len(data.translate(None, CAPITALS))
    letters = capitals + len(data) - len(data.translate(None, CAPITALS.lower()))
    if len(data) > len(text):
        others = ASCII.sub("", text)
        letters += sum(map(str.isalpha, others))
        capitals += sum(map(str.isupper, others))
    return letters, capitals


def text_traits(text: str | None, cache: WordHashes) -> tuple[int, ...]:
    """The values of ``TRAITS`` for a text; all 0 for null."""
    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    windows = window_hashes(cache.of(words), REPEAT_WINDOW)
    _, at, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[at] > 1) if len(windows) else np.empty(0, np.int64)
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        int(covered(again, REPEAT_WINDOW, len(words)).sum()) if len(again) else 0,
        len(lines),
        *letters_and_capitals(text),
        sum(map(text.count, EXCLAMATIONS)),
        sum(map(text.count, STOPS)),
    )


def _vote(trait: str, good: float, bad: float) -> Column:
    value = F.expr(trait)  # null, so no vote, where it divides by 0
    return F.when(value <= good, GOOD).when(value >= bad, BAD).otherwise(NO_VOTE)


def posterior_of_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of good for each row of ``votes`` (documents x rules), rows weighted by ``counts``.

    Each round estimates how often the rules vote which way on good and on bad texts, then how probably each text is good.
    What is believed of the rules beforehand (``BELIEF``) weighs as much as the documents do.
    """
    cast = np.stack([votes == k for k in range(3)], axis=2).astype(float)
    good = np.where((votes == BAD).any(axis=1), 0.1, 0.95)
    for _ in range(rounds if len(votes) else 0):
        log_odds = np.zeros(len(votes))
        for sign, weight, belief in ((1, good * counts, BELIEF[0]), (-1, (1 - good) * counts, BELIEF[1])):
            chance = np.einsum("d,drk->rk", weight, cast) + (weight.sum() + 1) * np.array(belief)
            chance /= chance.sum(axis=1, keepdims=True)
            log_odds += sign * (np.log(weight.sum() + 1) + np.einsum("drk,rk->d", cast, np.log(chance)))
        new = 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_quality: float = 0.5) -> DataFrame:
    """Per document: ``doc_id``, the ``TRAITS`` counts, ``base_failed``, ``quality`` (posterior probability) and ``kept``.

    A text fails the base rule with fewer than 10 words, or if over a fifth of its words lie in 5-word
    windows that it repeats. Null and empty texts so fail. Others are kept if ``quality`` is at least ``least_quality``.
    Every row is judged on its own text, whatever its id; an empty table gives an empty result.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for batch in batches:
            traits = np.array([text_traits(t.as_py(), cache) for t in batch["text"]], np.int64).reshape(-1, len(TRAITS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, traits.T)], ["doc_id", *TRAITS])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    measured = texts.mapInArrow(measure, "doc_id bigint, " + ", ".join(f"{t} bigint" for t in TRAITS))
    least = {"n_words": 1, "n_lines": 1, "n_letters": LEAST_LETTERS}
    safe = {t: F.when(F.col(t) >= n, F.col(t)) for t, n in least.items()}
    votes = F.lit(0)
    for trait, good, bad in RULES.values():
        votes = votes * 3 + _vote(trait, good, bad)
    coded = measured.withColumns({f"_{t}": F.col(t) for t in safe}).withColumns(safe).withColumn("votes", votes)
    coded = coded.withColumns({t: F.col(f"_{t}") for t in safe}).select("doc_id", *TRAITS, "votes")
    coded = stored(coded, "quality-traits")

    patterns = coded.groupBy("votes").count().orderBy("votes").collect()  # at most 3 ** rules
    codes = np.array([r.votes for r in patterns], np.int64)
    each = np.stack([codes // 3**k % 3 for k in reversed(range(len(RULES)))], axis=1)
    quality = posterior_of_votes(each, np.array([r["count"] for r in patterns], float))
    weighed = docs.sparkSession.createDataFrame(list(zip(codes.tolist(), quality.tolist(), strict=True)), "votes int, quality double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = coded.join(F.broadcast(weighed), "votes").withColumn("base_failed", failed)
    return judged.select("doc_id", *TRAITS, "base_failed", "quality", (~failed & (F.col("quality") >= least_quality)).alias("kept"))
