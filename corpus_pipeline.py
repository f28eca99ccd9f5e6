"""From raw documents to token ids, stage by stage.

Each stage takes (spark, docs, tables_dir), where ``docs`` is what the stage
before it kept.  ``tables_dir`` holds the tables ``documents``, ``labels`` and
``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospect_spark.llm import byte_bpe, decontamination, near_copies, quality_rules, surrogates
from prospect_spark.llm.queries import SURROGATE_KEY, table, tokenizer
from prospect_spark.session import work_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.kept_documents(docs, table(spark, tables_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id; documents without words all stay."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_items(docs, table(spark, tables_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates; the character count follows the new text."""
    replaced, _ = surrogates.replace_entities(docs, SURROGATE_KEY)
    return replaced.select(docs.columns).withColumn("n_chars", F.length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the byte at which each token starts, from which they can be decoded."""
    return byte_bpe.encode_texts(docs, tokenizer("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents.  Each stage's result is written to the shared folder and read again by the next."""
    docs, folder = table(spark, tables_dir, "documents"), work_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
