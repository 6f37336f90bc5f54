"""Prepare a document collection for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir), with docs as the stage before left them, and
returns a DataFrame that is written as Parquet before the next one reads it. All stages but
the last keep the columns of the documents. Documents without an id pass unjudged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.llm import bpe, decontamination, language_id, secret_scan, simhash_dedup
from urbangrid.session import ensure_local_checkpoint_dir, scratch_path

#: Pooled probability below which no language is recognised.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language. Without any labelled text nothing can be learned, and all stay."""
    model = language_id.learn_languages(docs)
    if model is None:
        return docs
    found = language_id.identify_languages(docs, model)
    rejected = found.where((F.col("lang_pred") == language_id.UNDETERMINED) | (F.col("score") < MIN_LANGUAGE_SCORE))
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    groups = simhash_dedup.group_near_duplicates(docs, 4, 4)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mark; the documents stay."""
    return secret_scan.mask_findings(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text decoded from them."""
    return bpe.encode_documents(docs, bpe.Vocabulary.from_file(bpe.tokenizer_path()))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared scratch folder and read again."""
    ensure_local_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{i}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
