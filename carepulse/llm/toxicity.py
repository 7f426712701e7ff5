"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

Labelled rows teach three steps: a lexicon of word stems that mark toxic texts, trees over the features, and an
isotonic curve that turns the trees' output into a probability. The curve has its own share of the rows, which the
other steps don't see, so that the trees are no surer there than on new texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.tables import numbered, stored

MAX_LABELLED = 20_000  # labelled rows to learn from; more hardly change so few features
STEMS = (4, 5, 6, 99)  # lengths of word beginnings that can enter the lexicon
INSULTS = "idiot idiots moron morons stupid dumb trash scum loser losers pathetic worthless disgusting clown ugly freak filth vermin".split()
SECOND_PERSON = frozenset("you your yours yourself u ur du dein deine dich dir tu ton ta te toi vous votre tú tu te ti usted su".split())
WORD = re.compile(r"\S+")
EDGE = ".,;:!?\"'()[]"
FEATURES = ("hits", "hit_density", "strongest", "near_you", "capitals", "exclamations", "punctuation", "obfuscated", "log_words")


def _stems(word: str) -> set[str]:
    return {word[:k] for k in STEMS if len(word) >= min(k, 5) - 1}


def _plain(word: str) -> str:
    return word.lower().strip(EDGE)


def learn_lexicon(labelled: DataFrame, least: int = 3) -> dict[str, float]:
    """Word stems and the log odds of their share of all words in toxic texts, from ``text`` and ``toxic``.

    A stem must be in ``least`` toxic texts, so their number is bounded by the labelled rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, texts = (Counter(), Counter()), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                words = Counter(_plain(w) for w in WORD.findall(text.as_py() or ""))
                found: Counter = Counter({"": words.total()})  # all words; no stem is empty
                for word, n in words.items():
                    found.update(dict.fromkeys(_stems(word), n))
                uses[toxic].update(found)
                texts.update(found.keys() if toxic else ())
        stems = list(uses[0].keys() | uses[1].keys())
        columns = [stems, *([counter[s] for s in stems] for counter in (*uses, texts))]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["stem", "clean", "toxic", "texts"])

    counted = labelled.mapInArrow(count, "stem string, clean bigint, toxic bigint, texts bigint").groupBy("stem")
    counted = stored(counted.agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "texts"))), "stem-counts")
    words = counted.where("stem = ''").first()
    if words is None:
        return dict.fromkeys(INSULTS, 3.0)
    odds = F.log(((F.col("toxic") + 0.1) / (words.toxic + 1)) / ((F.col("clean") + 0.5) / (words.clean + 1)))
    telling = counted.withColumn("odds", odds).where((F.col("texts") >= least) & (F.col("odds") > 2.5) & (F.col("stem") != ""))
    return dict.fromkeys(INSULTS, 3.0) | {r.stem: r.odds for r in telling.collect()}


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The values of ``FEATURES``; all 0 for null and for a text without words."""
    words = WORD.findall(text or "")
    if not words:
        return [0.0] * len(FEATURES)
    plain = [_plain(w) for w in words]
    hits, strongest = [], 0.0
    for k, word in enumerate(plain):
        weight = max([lexicon[s] for s in (word, word[:4], word[:5], word[:6]) if s in lexicon], default=0.0)
        if weight:
            hits.append(k)
            strongest = max(strongest, weight)
    near = sum(not SECOND_PERSON.isdisjoint(plain[max(0, k - 3) : k + 4]) for k in hits)
    joined, n = "".join(words), len(words)
    data = joined.encode("utf-8")
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = len(data) - len(data.translate(None, b".,;:!?\"'()-#*$%&|@_"))
    obfuscated = sum(not w.isalpha() and w[:1].isalpha() and w[-1:].isalpha() for w in plain)
    return [len(hits), len(hits) / n, strongest, near, capitals / len(joined), joined.count("!") / n, marks / len(joined), obfuscated / n, float(np.log(n))]


def _with_features(docs: DataFrame, lexicon: dict[str, float], keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and the vector ``features`` of its ``text``."""
    schema = docs.select(*keep, F.array(F.lit(0.0)).alias("values")).schema

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_features(t.as_py(), lexicon) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(values, pa.list_(pa.float64()))], [*keep, "values"])

    return docs.select(*keep, "text").mapInArrow(measure, schema).select(*keep, array_to_vector("values").alias("features"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def _learn(learned: DataFrame, seed: int) -> tuple[dict[str, float], GBTClassificationModel, IsotonicRegressionModel]:
    """Lexicon, trees and curve from ``text``, ``toxic`` and ``fold`` (0 to 3), which says what steps a row is for."""
    lexicon = learn_lexicon(learned.where("fold < 2"))
    featured = stored(_with_features(learned, lexicon, ["fold", "toxic"]), "labelled-features")
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, seed=seed).fit(featured.where("fold IN (1, 2)").coalesce(4))
    held = trees.transform(featured.where("fold = 3")).select(_raw(), F.col("toxic").cast("double").alias("toxic"))
    return lexicon, trees, IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(held)


def _scores(docs: DataFrame, model: tuple[dict[str, float], GBTClassificationModel, IsotonicRegressionModel], keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``score`` and ``predicted``."""
    lexicon, trees, curve = model
    found = trees.transform(_with_features(docs, lexicon, keep)).select(*keep, _raw())
    # The curve has flat steps; a little of the trees' own output keeps the order within a step.
    own = 1 / (1 + F.exp(-2 * F.col("raw")))
    score = curve.transform(found).withColumn("score", 0.98 * F.col("calibrated") + 0.02 * own)
    return score.select(*keep, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _raw() -> Column:
    return vector_to_array("rawPrediction")[1].alias("raw")


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_labelled: int = MAX_LABELLED, seed: int = 17
) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.5.

    Learns from the ``toxic`` column (0 or 1) of ``labels``, which has ``doc_id``, except for a fifth of the ids, those held out for
    judging the model. Of more than ``max_labelled`` labelled rows a seeded sample is used. Null labels
    are ignored. Null and empty texts have a score too, that of a text without any feature. If the labels lack either
    class, every score is the share of toxic labels. Every row is scored on its own text.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    marks = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int").alias("toxic"))
    marks = marks.where(~_held_out(F.col("doc_id")))
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    share = min(1.0, max_labelled / max(1, marks.count()))
    chosen = marks.where(place < int(share * 1_000_000)).withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(4)))
    learned = stored(texts.join(F.broadcast(chosen), "doc_id"), "labelled-texts")

    scored = texts.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "text")
    classes = {r.toxic: r["count"] for r in learned.groupBy("toxic").count().collect()}
    if len(classes) < 2:
        share = float(classes.get(1, 0) > 0)
        return scored.select("doc_id", "held_out", F.lit(share).alias("score"), F.lit(int(share)).alias("predicted"))

    return _scores(scored, _learn(learned, seed), ["doc_id", "held_out"])


def score_by_fold(docs: DataFrame, labels: DataFrame, folds: int = 3, max_labelled: int = MAX_LABELLED, seed: int = 17) -> DataFrame:
    """Per labelled document: ``lang``, ``toxic``, ``score`` and ``predicted``, from a model that has not seen its label.

    Equal texts are in the same fold, and each fold is scored by a model of the others, learned from at most ``max_labelled`` rows. Null
    texts count as empty. Documents without a ``toxic`` label of 0 or 1 are left out. If the other folds lack either class, every score is
    their share of toxic labels. Repeated ids in ``docs`` are scored one by one.
    """
    marks = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    part = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(folds)).cast("int").alias("part")
    rows = stored(texts.join(marks, "doc_id").select("*", part), "labelled-folds")
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    share = min(1.0, max_labelled / max(1, rows.count()))
    chosen = rows.where(place < int(share * 1_000_000)).withColumn("fold", F.pmod(F.xxhash64("text", F.lit(seed + 1)), F.lit(4)))
    sizes = {(r.part, r.toxic): r["count"] for r in chosen.groupBy("part", "toxic").count().collect()}

    results = []
    for k in range(folds):
        clean, toxic = (sum(n for (other, label), n in sizes.items() if other != k and label == t) for t in (0, 1))
        held = rows.where(F.col("part") == k)
        if clean and toxic:
            results.append(_scores(held, _learn(chosen.where(F.col("part") != k), seed), ["lang", "toxic"]))
        else:
            constant = float(toxic > 0)
            results.append(held.select("lang", "toxic", F.lit(constant).alias("score"), F.lit(int(constant)).alias("predicted")))
    return reduce(DataFrame.unionByName, results)


def accuracy_by_language(scored: DataFrame) -> DataFrame:
    """Per ``lang`` (null is one too): ``documents``, ``toxic``, ``found``, ``false_alarms`` and ``auc``.

    ``auc`` is the share of pairs of a toxic and another document in which the toxic one has the higher score, equal scores
    counting half, and null without such a pair. It comes from the places of all documents in the order of their scores, which are
    numbered in many tasks, so that one language can hold most of them.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("key")
    placed = stored(numbered(scored.select(key, "lang", "toxic", "score", "predicted"), "key", ["score"], "scores-in-order"), "placed-scores")
    toxic = F.sum("toxic").alias("toxic")
    ties = placed.groupBy("key", "score").agg(F.avg("place").alias("place"), toxic)
    places = ties.groupBy("key").agg(F.sum(F.col("place") * F.col("toxic")).alias("places"))
    found, false_alarms = F.expr("count_if(toxic = 1 AND predicted = 1)"), F.expr("count_if(toxic = 0 AND predicted = 1)")
    counts = placed.groupBy("key", "lang").agg(F.count("*").alias("documents"), toxic, found.alias("found"), false_alarms.alias("false_alarms"))
    pairs = F.col("toxic") * (F.col("documents") - F.col("toxic"))
    auc = F.when(pairs > 0, (F.col("places") - F.col("toxic") * (F.col("toxic") - 1) / 2) / pairs)
    return counts.join(places, "key").select("lang", "documents", "toxic", "found", "false_alarms", auc.alias("auc"))
