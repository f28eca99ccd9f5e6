"""Token ids of a corpus as ORC files that many readers can share.

Each row is one document: its id, its number of tokens and all its token ids.
Rows lie in ascending id order, so the stripes' minimum and maximum ids prune
range reads; the row index and a Bloom filter on the id do so for single
documents.  ORC's integer run-length encoding packs the ids, and Spark splits
a read by stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospect_spark.llm.text_arrays import blocks
from prospect_spark.llm.word_pieces import piece_encoder
from prospect_spark.operators.ordering import with_running_sum

def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int | None, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids) of every row; a null text is an empty one and has only the end id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        end = b"" if end_id is None else np.array([end_id], "<i4").tobytes()
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                rows = [ids + end for ids in encoder.encode(texts)]
                counts = np.array([len(r) // 4 for r in rows], np.int32)
                bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                ids = pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(rows), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(counts), ids], ["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "doc_id bigint, n_tokens int, ids array<int>")


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text", rows_per_index: int = 1000) -> None:
    """Encode ``docs`` and write the ids to a new folder ``path`` in ascending document order.

    The texts are put in order before they are encoded, as they are smaller
    than their ids.  Null ids come first; repeated ids stay side by side.
    """
    ordered = docs.select(id_column, text_column).repartitionByRange(F.col(id_column)).sortWithinPartitions(id_column)
    (encode_documents(ordered, tokenizer_path, end_id, id_column, text_column)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.row.index.stride", str(rows_per_index)).option("orc.compress", "ZSTD").orc(path))


def read_token_store(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """Rows of a token store, those with ids from ``first_id`` to ``last_id`` where given; other stripes are skipped."""
    rows = spark.read.schema("doc_id bigint, n_tokens int, ids array<int>").orc(path)
    if first_id is not None:
        rows = rows.where(F.col("doc_id") >= first_id)
    return rows if last_id is None else rows.where(F.col("doc_id") <= last_id)


def token_digests(store: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): where each document's ids begin in the whole sequence, and their checksum.

    Rows with equal ids follow each other in the order of length and checksum.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            bounds = ids.offsets.to_numpy()
            values = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            sums = [zlib.crc32(values[4 * a: 4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "n_tokens", "ids_crc32"])

    found = store.select("doc_id", "ids").mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_crc32 bigint")
    placed = with_running_sum(found, ["doc_id", "n_tokens", "ids_crc32"], "n_tokens", "start")
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")
