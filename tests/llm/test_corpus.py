"""Quality, toxicity, mixing, encoding and page rendering on small made-up texts."""

import json
import math
import os
import random
import time
from collections import Counter

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carepulse.llm.bpe import encode_documents, load_bpe
from carepulse.llm.html_text import extract_text, visible_text
from carepulse.llm.language_model import ALPHABET, ORDER, SYMBOLS, classify_quality, discounts, keep_fluent, with_perplexity
from carepulse.llm.mixing import capped_targets, cheapest_flow, mix_sources, repeat_by_mix
from carepulse.llm.quality_rules import judge_quality
from carepulse.llm.toxicity import score_toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, perplexity string"  # the last clashes with a result


def prose(rng, n=60):
    words = "the river runs past old mills and quiet farms where people grow barley for bread".split()
    return " ".join(rng.choice(words) + ("." if k % 9 == 8 else "") for k in range(n)).capitalize()


@pytest.fixture(scope="module")
def corpus(spark):
    """Plain prose; every fifth text is made-up junk: signs after each word, or shouting."""
    rng = random.Random(1)
    rows = []
    for k in range(200):
        text = prose(rng)
        if k % 10 == 0:
            text = text.replace(" ", "### ")
        elif k % 10 == 5:
            text = text.upper().replace(" ", "!! ")
        rows.append((k, text, "en" if k % 2 else None, f"s{k % 3}", "x"))
    odd = [(900, None, "en", None, None), (901, "", None, "s0", None), (902, "Short.", "xx", "s1", None), (None, prose(rng), "en", None, None)]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(3)


def test_votes_tell_junk_from_prose(corpus):
    got = {r.doc_id: r for r in judge_quality(corpus).collect()}
    assert len(got) == 204
    assert [got[k].kept for k in range(200)] == [k % 5 > 0 for k in range(200)]
    assert not any(got[k].kept for k in (900, 901, 902)) and got[900].base_failed and got[None].kept


# Ordinary words, so that made-up sentences look like prose in each script.
SCRIPTS = {
    "Cyrillic": "река течёт мимо старых мельниц и тихих ферм где люди растят ячмень для хлеба",
    "Greek": "το ποτάμι κυλά δίπλα σε παλιούς μύλους και ήσυχα χωράφια όπου φυτρώνει κριθάρι",
    "Hindi": "नदी पुरानी चक्कियों और शांत खेतों के पास से बहती है जहाँ लोग जौ उगाते हैं",
    "Chinese": "河流 经过 古老 的 磨坊 和 安静 的 农场 人们 在 那里 种植 大麦 做 面包",
}
ENDS = {"Hindi": "।", "Chinese": "。"}


def test_votes_tell_junk_from_prose_in_every_script(spark, corpus):
    rng = random.Random(8)
    rows, good = [], {}
    for number, (script, words) in enumerate(SCRIPTS.items()):
        for k in range(20):
            said = [rng.choice(words.split()) + (ENDS.get(script, ".") if i % 9 == 8 else "") for i in range(60)]
            text = " ".join(said).capitalize()
            if k % 5 == 1:
                text = text.replace(" ", " IBM ", 1) + " Rue Victor Hugo" + ENDS.get(script, ".")  # a foreign name or two
            junk = k % 10 == 0
            rows.append((1000 + 100 * number + k, text.replace(" ", "### ") if junk else text, script, "s1", "x"))
            good[rows[-1][0]] = not junk
    docs = corpus.unionByName(spark.createDataFrame(rows, SCHEMA))
    got = {r.doc_id: r.kept for r in judge_quality(docs).collect()}
    assert {k: got[k] for k in good} == good


def test_judging_odd_tables(spark, corpus):
    assert judge_quality(corpus.where("doc_id < 0")).count() == 0
    long = "A quiet river runs past old mills near the town. " * 20_000
    docs = corpus.unionByName(corpus.where("doc_id = 1")).unionByName(spark.createDataFrame([(2000, long, "en", "s1", "x")], SCHEMA))
    got = judge_quality(docs).collect()
    assert len(got) == 206 and len({r.kept for r in got if r.doc_id == 1}) == 1
    assert [r.base_failed for r in got if r.doc_id == 2000] == [True]  # all of it repeats


def test_rule_counts(spark):
    text = "a b c d e a b c d e\n#x é\n#x é\n \n"
    row = judge_quality(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (14, 16, 2, 1, 10)


def test_language_model_keeps_prose(spark, corpus):
    good = spark.createDataFrame([(k,) for k in range(200) if k % 5], "doc_id int")
    got = {r.doc_id: r for r in classify_quality(corpus, good, quantile=1.0).collect()}
    assert [got[k].kept for k in range(200)] == [k % 5 > 0 for k in range(200)]
    assert got[900].perplexity is None and not got[900].kept and not got[901].kept
    kept = keep_fluent(corpus, good, quantile=1.0)
    assert kept.columns == corpus.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, r in got.items() if r.kept}
    assert classify_quality(corpus, good.where("doc_id < 0")).where("kept").count() == 202  # nothing to compare with
    nothing = corpus.where("doc_id < 0")
    assert classify_quality(nothing, good).count() == 0 and keep_fluent(nothing, good).count() == 0
    clashing = corpus.withColumns({"row": F.lit(1), "id": F.lit("x"), "held_out": F.lit(None).cast("string"), "kept": F.lit(2)})
    again = keep_fluent(clashing, good, quantile=1.0)
    assert again.columns == clashing.columns and again.where("row = 1 AND id = 'x' AND kept = 2").count() == kept.count()


def plain_perplexities(trusted, texts):
    """Interpolated modified Kneser-Ney by its definition, one symbol at a time."""

    def grams(text):
        signs = [0] * (ORDER - 1) + [int(ALPHABET[b]) for b in text.encode()]
        return [tuple(signs[k : k + ORDER]) for k in range(len(signs) - ORDER + 1)]

    levels = [Counter(g for text in trusted for g in grams(text))]
    for _ in range(ORDER - 1):
        levels.append(Counter(g[1:] for g in levels[-1]))
    less = [discounts([sum(n == k for n in level.values()) for k in (1, 2, 3, 4)]) for level in levels]

    def chance(gram):
        if not gram:
            return 1 / SYMBOLS
        level, taken = levels[ORDER - len(gram)], less[ORDER - len(gram)]
        follow = [n for g, n in level.items() if g[:-1] == gram[:-1]]
        below = chance(gram[1:])
        if not follow:
            return below
        share = sum(taken[min(n, 3)] for n in follow)
        return (level[gram] - taken[min(level[gram], 3)] + share * below) / sum(follow)

    return [2 ** -(sum(math.log2(chance(g)) for g in grams(text)) / len(grams(text))) for text in texts]


@pytest.mark.parametrize("shard_bytes", [300, 1 << 20])
def test_sharded_counts_give_the_plain_perplexity(spark, shard_bytes):
    rng = random.Random(5)
    texts = [prose(rng, 12) for _ in range(12)] + ["Zebra #12 été", "q"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string").withColumn("held_out", F.col("id") >= 6)
    trusted = spark.createDataFrame([(k,) for k in range(9)], "id bigint")
    got = {r.id: r for r in with_perplexity(docs, trusted, ["id"], shard_bytes).collect()}
    assert [got[k].trusted for k in range(14)] == [k < 9 for k in range(14)]
    for k, expected in enumerate(plain_perplexities(texts[:6], texts)):
        assert got[k].perplexity == pytest.approx(expected, rel=5e-3)


def test_toxic_texts_score_higher_on_held_out_rows(spark):
    rng = random.Random(2)
    rows = [(k, f"You {rng.choice(['idiot', 'grobzak', 'grobzen'])} {prose(rng, 30)}" if k % 3 == 0 else prose(rng, 30)) for k in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(600)] + [(1000, None), (None, 1)], "doc_id bigint, toxic int")
    got = score_toxicity(docs, labels).collect()
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert len(got) == 602 and 60 < len(held) < 180 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in held) >= 0.95 * len(held)
    assert {r.score for r in score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}


def test_the_trees_leave_rows_for_the_curve(spark, monkeypatch):
    fit, folds = GBTClassifier.fit, set()

    def noting_fit(self, rows):
        folds.update(r.fold for r in rows.select("fold").distinct().collect())
        return fit(self, rows)

    monkeypatch.setattr(GBTClassifier, "fit", noting_fit)
    docs = spark.createDataFrame([(k, f"{'You idiot' if k % 3 == 0 else 'Good'} day {k}") for k in range(200)], "doc_id bigint, text string")
    score_toxicity(docs, docs.select("doc_id", F.expr("int(doc_id % 3 = 0)").alias("toxic")))
    assert folds == {1, 2}  # the curve is fitted on fold 3


def test_targets_stop_at_three_times_a_source():
    targets = capped_targets({"a": 10, "b": 100, "c": 90}, {"a": 3, "b": 1, "c": 1}, 200)
    assert targets == {"a": 30.0, "b": 85.0, "c": 85.0}


def test_flow_repeats_shared_documents_last():
    # "b" alone is too small, so it takes what "a" can spare before anything is repeated.
    taken = cheapest_flow({("a",): 100, ("a", "b"): 50, ("b",): 20}, {"a": 100, "b": 70})
    assert taken == {("a",): 100, ("a", "b"): 50, ("b",): 20}
    assert cheapest_flow({("a",): 10}, {"a": 25}) == {("a",): 25}


def test_mix_meets_targets_again_and_again(corpus):
    first, second = (sorted(map(str, mix_sources(corpus).collect())) for _ in range(2))
    assert first == second and len(first) == 204
    rows = mix_sources(corpus).collect()
    for source in {r.sources[0] for r in rows}:
        own = [r for r in rows if r.sources[0] == source]
        assert abs(sum(r.taken for r in own) - own[0].targets[0]) <= 60 and all(r.taken <= 3 * r.size for r in own)
    mixed = repeat_by_mix(corpus)
    assert mixed.columns == corpus.columns and mixed.count() == sum(r.copies for r in rows)
    assert mix_sources(corpus.where("doc_id < 0")).count() == 0


def test_encoding_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    # Made-up texts, some with one very long word that has to be joined from parts.
    texts = [None, "", " ", "It's <|endoftext|> 12 été\n\n  x ", "a" * 5000, "Aa1" * 2000, "  \n" * 1500 + "x", "漢字" * 1500]
    texts += ["".join(rng.choice("abcdehilnorst") for _ in range(n)) for n in (1999, 2000, 2001, 9000)] + ["the" * 3000 + " end"]
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[k].ids == ",".join(map(str, ids)) and got[k].n_tokens == len(ids)
        assert got[k].decoded == (text or "") == library.decode(ids, skip_special_tokens=False)


def test_vocabulary_ids_follow_the_merges():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    assert [model["vocab"][m] for m in merged] == list(range(256, 256 + len(merged)))
    assert load_bpe(path).decode([model["vocab"]["a"]]) == "a"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("<title>t</title><p>One<p>Two <b>bold</b>face", "One\n\nTwo boldface"),
        ("<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>after", "- a\n- b\n  3. x\n  4. y\n\nafter"),
        ("<table><tr><th>Name<th>n<tr><td>long name<td>1</table>", "Name       n\nlong name  1"),
        ("<table><thead><th>Name<th>Age</thead><td>Ann<td>7</table>", "Name  Age\nAnn   7"),
        ("<table><tr><form><td>a</td><td>b</td></form></tr><form hidden><tr><td>c</form></table>d", "a  b\nc\n\nd"),
        ("<table><tr>loose <b>text</b><td>a</td> and<td>b<tbody> more<div>part<tr><td>c</table>", "loose text and more\npart\n\na  b\nc"),
        ("<table><caption>Ages<colgroup><col><tr><td>a<table><td>b</table><td>c<tr><table><td>d</table>e", "Ages\na  c\n\nb\n\nd\n\ne"),
        ("<div>" * 148 + "<table><td>a<td>b<tr><td>c", "a  b\nc"),
        ("a<script>var x='</p>'</script><span hidden>no</span><i style='DISPLAY : none'>no</i> b", "a b"),
        ("<pre> x\n   y</pre>z &lt; &eacute;", " x\n   y\n\nz < é"),
        ("a<br>b<br><br>c", "a\nb\n\nc"),
        ("<div>" * 3000 + "deep", "deep"),
        ("<p>open <a href='x", "open"),
        ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table>", "a  b  c\n   d  e\nf  g  h"),
        ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>", "a  b\n   c\n   d"),
        ("a<textarea>b\n  c</textarea><select><option>d<option selected>e</select><svg><title>t</title><text>f</text></svg>", "a\nb\n  c\ne\nf"),
        ("<pre>a<p>b</p><p>c</p><table><tr><td>d<td>e<tr><td>f</table>g</pre>", "a\nb\nc\nd  e\nf\ng"),
        ("<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>d", "b\nd"),
        ("<style>/* x */ .h, p#i {display:none} @media print {.k {display:none}}</style><b class='k h'>a</b><p id=i>b</p><i id=i class=k>c</i>", "c"),
        ("<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>", "a\nc\nd"),
        ("<ul><li><pre>a\n\nb</pre><li>c</ul>", "- a\n\n  b\n- c"),
        ("<div>" * 400 + "<ul><li>a<ul><li>b", "- a\n  - b"),
    ],
)
def test_visible_text(html, text):
    assert visible_text(html) == text


def test_a_cell_over_several_columns_moves_no_other():
    rows = visible_text("<table><tr><th colspan=2>both<th>n<tr><td>a<td>b<td>1<tr><td colspan=2>a longer one<td>2</table>").split("\n")
    assert [row.split()[-1] for row in rows] == ["n", "1", "2"] and len({len(row) for row in rows}) == 1


def test_long_pages_take_linear_time():
    """Half a million inline elements in one line; time for each is as for a tenth of them, but for noise."""
    seconds = []
    for n in (50_000, 500_000):
        began = time.process_time()
        assert visible_text("<p>" + "<b>x</b> " * n) == " ".join("x" * n)
        seconds.append(time.process_time() - began)
    assert seconds[1] < 30 * seconds[0]


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (1, "<p>a"), (None, None)], "page_id bigint, html string")
    assert sorted(((r.page_id or 0), r.text) for r in extract_text(pages).collect()) == [(0, ""), (1, "a"), (1, "a")]
