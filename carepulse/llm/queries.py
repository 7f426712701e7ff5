"""One query for each operator over the corpus tables, with the parameters used in production.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet dataset per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.bpe import encode_documents
from carepulse.llm.exact import exact_duplicates
from carepulse.llm.html_text import extract_text
from carepulse.llm.language_model import classify_quality
from carepulse.llm.line_runs import remove_repeated_runs
from carepulse.llm.mixing import mix_sources
from carepulse.llm.passages import remove_repeated_passages
from carepulse.llm.quality_rules import judge_quality
from carepulse.llm.run_report import repeated_runs
from carepulse.llm.sharding import assign_shards
from carepulse.llm.simhash import near_duplicates
from carepulse.llm.toxicity import accuracy_by_language, score_by_fold, score_toxicity


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages of 13 words or more that an earlier one holds, as counts and a digest."""
    cleaned = remove_repeated_passages(_read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another but for white space, and which one stays."""
    return exact_duplicates(_read(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most four differing bits."""
    return near_duplicates(_read(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of each document, with digests of its ids and of the text that they decode to."""
    encoded = encode_documents(_read(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 1, 2, 3 and so on again."""
    mixed = mix_sources(_read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), "taken")


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that the quality rules look at, and whether their votes keep each document."""
    judged = judge_quality(_read(spark, data_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "quality")


def fluent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of those labelled as good, and whether its language's threshold keeps it."""
    good = _read(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return classify_quality(_read(spark, data_dir, "documents"), good)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated toxicity of each document, learned from the labels that aren't held out."""
    return score_toxicity(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the runs of two lines or more, and the long lines, that stand earlier in the corpus."""
    return remove_repeated_runs(_read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of each web page, laid out as shown."""
    return extract_text(_read(spark, data_dir, "pages"))


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 40 shards of even size in bytes that keep equal texts together."""
    laid = assign_shards(_read(spark, data_dir, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return laid.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def line_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of lines that recur in the documents, with copies and first place, to strip boilerplate at the source."""
    return repeated_runs(_read(spark, data_dir, "documents"))


def toxicity_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well toxicity scores fit labels that their model has not seen, for each language."""
    return accuracy_by_language(score_by_fold(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")))
