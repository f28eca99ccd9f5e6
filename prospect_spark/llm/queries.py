"""One function for each operator over a folder of Parquet tables, with the settings used in production.

Tokenizer files come from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospect_spark.llm import (
    anchored_repeats, byte_bpe, decontamination, language_model, near_copies, quality_rules, repeated_passages,
    source_divergence, surrogates, token_counts, token_store, warc, whitening,
)
from prospect_spark.session import work_folder

#: Separates one corpus's surrogates from another's; set SURROGATE_KEY to a secret of your own.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "corpus")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token store and give each one's place, length and checksum as read back."""
    path = work_folder(spark, "token-store")
    token_store.write_token_store(table(spark, tables_dir, "documents"), path, tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_store.token_digests(token_store.read_token_store(spark, path))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents and decode them again: token counts, and digests of the ids and of the decoded bytes."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, storing repeated payloads once, and list the records as read back."""
    path = work_folder(spark, "web-archives")
    warc.write_archives(warc.plan_revisits(table(spark, tables_dir, "pages")), path)
    return warc.read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.contained_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copies.near_copy_classes(table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    judged, measures, kept = quality_rules.judge(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    counts = [F.col(measures)[n].cast("bigint").alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, quality_rules.base_failed(measures).alias("base_failed"), F.col(kept).alias("kept"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a language model of six of seven folds; the seventh shows how it does on new text."""
    docs, held_out = table(spark, tables_dir, "documents"), language_model.in_fold("doc_id", 2, 7)
    model = language_model.LanguageModel.train(docs, learned=~held_out)
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced, and the number of replacements."""
    replaced, count = surrogates.replace_entities(table(spark, tables_dir, "documents"), SURROGATE_KEY)
    return replaced.select("doc_id", "text", F.col(count).cast("bigint").alias("n_replaced"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the passages of 200 bytes that occur elsewhere too."""
    kept = repeated_passages.without_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_earlier_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the runs of 20 words that occurred earlier."""
    kept = anchored_repeats.without_earlier_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along the 16 directions in which they vary most, in units of the standard deviation."""
    vectors = table(spark, tables_dir, "embeddings")
    return whitening.Whitening.fit(vectors, "embedding").transform(vectors, "vec_id", "embedding")


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return source_divergence.source_divergence(table(spark, tables_dir, "documents"))
