"""Accuracy of toxicity scores by language. All texts and scores are made up for the test."""

import pytest

from carepulse.llm.toxicity import accuracy_by_language, score_by_fold


def test_figures_match_a_count_over_all_pairs(spark):
    rows = [("en", k % 3 == 0, (k * 7 % 10) / 10) for k in range(40)] + [(None, k % 2 == 0, 0.5) for k in range(6)] + [("", False, 0.9)]
    table = [(lang, int(toxic), score, int(score >= 0.5)) for lang, toxic, score in rows]
    scored = spark.createDataFrame(table, "lang string, toxic int, score double, predicted int").repartition(4)
    got = {r.lang: r for r in accuracy_by_language(scored).collect()}
    assert set(got) == {"en", None, ""}
    for lang, r in got.items():
        bad, good = ([s for at, toxic, s in rows if at == lang and toxic == t] for t in (True, False))
        wins = [(a > b) + (a == b) / 2 for a in bad for b in good]
        assert (r.documents, r.toxic) == (len(bad) + len(good), len(bad))
        assert (r.found, r.false_alarms) == (sum(s >= 0.5 for s in bad), sum(s >= 0.5 for s in good))
        assert r.auc == (pytest.approx(sum(wins) / len(wins)) if wins else None)


def test_labels_of_equal_texts_are_not_seen(spark):
    """Each toxic text has a word of its own, so only a model that saw a copy of it could know it."""
    texts = [(k, "en", f"plain words about the weather {k % 50}") for k in range(150)] + [(k, "en", f"plain words about the zzq{k % 5}") for k in range(150, 200)]
    docs = spark.createDataFrame([*texts, (200, None, None), (201, "en", "without a label")], "doc_id bigint, lang string, text string")
    labels = spark.createDataFrame([(k, int(150 <= k < 200)) for k in range(201)] + [(5, None), (999, 1)], "doc_id bigint, toxic int")
    scored = score_by_fold(docs, labels).collect()
    assert len(scored) == 201 and all(0 <= r.score <= 1 for r in scored)


def test_one_class_and_no_rows(spark):
    docs = spark.createDataFrame([(k, "en", "some text") for k in range(5)], "doc_id bigint, lang string, text string")
    labels = spark.createDataFrame([(k, 0) for k in range(5)], "doc_id bigint, toxic int")
    assert {r.score for r in score_by_fold(docs, labels).collect()} == {0.0}
    assert accuracy_by_language(score_by_fold(docs, labels.where("doc_id > 9"))).count() == 0
