"""The whole corpus pipeline on a small made-up table with copies, junk, nulls and a column that clashes."""

import random

import corpus_pipeline
from carepulse.sources.storage import new_run_dir


def test_all_stages_in_a_row(spark):
    rng = random.Random(9)
    words = "the river runs past old mills and quiet farms where people grow barley for bread near town".split()
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(60)]
    texts += [texts[3], texts[3].replace(" ", "  "), "#@%&" * 80, None, ""]
    docs = spark.createDataFrame([(k, t, "en", f"s{k % 3}", 1) for k, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, kept int")
    folder = new_run_dir(spark, "test-pipeline")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(0, 60, 2)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    got = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in got}
    assert ids and ids <= set(range(60)) and all(r.n_tokens == len(r.ids.split(",")) for r in got)
    kept = corpus_pipeline.without_copies(spark, docs, folder)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(61)) - {60} | {62, 63}
