"""From raw documents to token counts: filter, remove copies, mix the sources, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written before the next stage
reads it. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.bpe import encode_documents
from carepulse.llm.exact import keep_first_copies
from carepulse.llm.language_model import keep_fluent
from carepulse.llm.mixing import repeat_by_mix
from carepulse.llm.simhash import keep_one_of_each_group
from carepulse.sources.storage import new_run_dir


def fluent(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like those labelled as good."""
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id")
    return keep_fluent(docs, good)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of documents that differ in white space at most."""
    return keep_first_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of near-duplicate documents."""
    return keep_one_of_each_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_by_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document with digests of them and of the text that they decode to."""
    tokens = encode_documents(docs)
    digests = (F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
    return tokens.select("doc_id", "n_tokens", "ids", *digests)


STAGES = [
    ("quality classifier", fluent),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared work folder first."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
