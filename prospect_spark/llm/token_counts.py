"""Exact token counts of whole documents, however long, with bounded memory for the tokenizer.

A huge document is encoded in overlapping chunks with offsets.  Two chunks are
joined where both start a token at the same place and the text proves that the
whole document's encoding does so too: before a single space that stands
between two visible characters, where byte-level pre-tokenisation always
splits.  If an overlap has no such place, it is widened, at most back to the
last joint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospect_spark.llm.text_arrays import blocks
from prospect_spark.llm.word_pieces import piece_encoder

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256


def _proven(text: str, at: int) -> bool:
    return text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace()


def count_in_chunks(
    token_starts: Callable[[str], np.ndarray], text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> int:
    """Tokens of ``text``, where ``token_starts`` gives the character at which each token of a chunk starts."""
    total, joint, end = 0, 0, min(chunk, len(text))
    left = token_starts(text[:end])
    while end < len(text):
        width, reach = overlap, min(len(text), end + chunk)
        while True:
            begin = max(joint, end - width)
            right = token_starts(text[begin:reach]) + begin
            if begin == joint:  # encoded anew from a joint: nothing of the earlier chunk is needed
                cut = joint
                break
            common = np.intersect1d(left, right)
            common = common[(common > begin) & (common < end - 1)]
            cut = next((int(p) for p in common[::-1] if _proven(text, int(p))), None)
            if cut is not None:
                break
            width *= 2
        total += int(np.searchsorted(left, cut))
        left, joint, end = right[np.searchsorted(right, cut):], cut, reach
    return total + len(left)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 512, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    A null or empty text has 0 bytes and 0 tokens.  Repeated rows and null ids
    give a row each; other columns are not read.  Strings of special tokens in a
    text are counted as the tokenizer's defaults have them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)

        def token_starts(part: str) -> np.ndarray:
            return np.array([o[0] for o in encoder.tokenizer.encode(part, add_special_tokens=False).offsets], np.int64)

        for batch in batches:
            texts = batch.column(1).to_pylist()
            counts = np.zeros(len(texts), np.int64)
            for first, block in blocks(texts):
                short = [i for i, t in enumerate(block) if len(t) <= chunk]
                for i, ids in zip(short, encoder.encode([block[i] for i in short])):
                    counts[first + i] = len(ids) // 4
                for i, text in enumerate(block):
                    if len(text) > chunk:
                        counts[first + i] = count_in_chunks(token_starts, text, chunk, overlap)
            n_bytes = pa.array([len((t or "").encode("utf-8", "surrogatepass")) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    counted = rows.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
