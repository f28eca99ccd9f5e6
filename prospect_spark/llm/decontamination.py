"""Benchmark items that occur inside documents, however long the documents are.

An item counts as contained when at least 80 % of its distinct runs of five
words occur in the document.  The items are partitioned by their number of
runs, and each partition has its own MinHash size: enough of the lowest
hashes that a contained item must share at least one of them with the
document.  So the search misses nothing, and every candidate is then checked
against all runs of the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from prospect_spark.llm.text_arrays import blocks, mix, plain_words, shingles

WORDS = 5
CONTAINMENT = 0.8
#: Characters of benchmark text that are sent to all tasks at a time; a larger benchmark takes several passes.
BROADCAST_CHARS = 16 << 20


class ItemSketches:
    """MinHash sketches of items, sized by partition, and the items' full sets of word runs."""

    def __init__(self, texts: list[str | None], containment: float, words: int):
        self.containment, self.words, self.runs = containment, words, []
        for _, block in blocks(texts):
            runs, bounds = shingles(*plain_words(block), words)
            self.runs += [np.unique(runs[a:b]) for a, b in zip(bounds, bounds[1:])]
        keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for i, runs in enumerate(self.runs):
            if len(runs):
                largest = 2 ** int(len(runs)).bit_length() - 1  # of the partition
                size = int((1 - containment) * largest + 1e-9) + 1
                keys.append(runs[np.argsort(mix(runs))[:size]])
                owners.append(np.full(len(keys[-1]), i))
        order = np.argsort(keys := np.concatenate(keys), kind="stable")
        self.keys, self.owners = keys[order], np.concatenate(owners)[order]

    def find(self, texts: list[str]) -> list[tuple[int, int, int]]:
        """(text, item, shared runs) for every item that a text contains."""
        runs, bounds = shingles(*plain_words(texts), self.words)
        low = np.searchsorted(self.keys, runs)
        hits = np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == runs) if len(self.keys) else []
        candidates = set()
        for at, text in zip(hits, np.searchsorted(bounds, hits, "right") - 1):
            last = np.searchsorted(self.keys, runs[at], "right")
            candidates.update((int(text), int(item)) for item in self.owners[low[at]:last])
        found = []
        for text, item in sorted(candidates):
            shared = int(np.isin(self.runs[item], runs[bounds[text]:bounds[text + 1]]).sum())
            if shared >= self.containment * len(self.runs[item]):
                found.append((text, item, shared))
        return found


def _item_blocks(items: DataFrame) -> Iterator[list]:
    """The (item_id, text) rows in parts of a bounded number of characters."""
    size = items.select(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // BROADCAST_CHARS
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()


def _items(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return items.select(F.col(id_column).alias("item_id"), F.col(text_column).cast("string").alias("text"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, words: int = WORDS,
                    id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id",
                    item_text_column: str = "text") -> DataFrame:
    """(doc_id, item_id, n_shared, containment) for every item that a document contains; documents without any have no row.

    Words are runs of letters and digits in lower case.  Items of fewer words
    than a run, and null or empty texts, match nothing.  A repeated row is a
    document or an item of its own.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    items = _items(items, item_id_column, item_text_column)
    item_type = items.schema["item_id"].dataType
    found = None
    for part in _item_blocks(items):
        sent = docs.sparkSession.sparkContext.broadcast(
            ([r.item_id for r in part], ItemSketches([r.text for r in part], containment, words)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, sketches = sent.value
            for batch in batches:
                for first, texts in blocks(batch.column(1)):
                    if hits := sketches.find(texts):
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": batch.column(0).take(pa.array([first + t for t, _, _ in hits])),
                            "item_id": pa.array([ids[i] for _, i, _ in hits], to_arrow_type(item_type)), "n_shared": [n for _, _, n in hits],
                            "containment": [n / len(sketches.runs[i]) for _, i, n in hits]})

        matches = rows.mapInArrow(search, f"doc_id bigint, item_id {item_type.simpleString()}, n_shared bigint, containment double")
        found = matches if found is None else found.unionAll(matches)
    return found


def without_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, words: int = WORDS,
                  text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no item."""
    at = docs.columns.index(text_column)
    for part in _item_blocks(_items(items, item_id_column, item_text_column)):
        sent = docs.sparkSession.sparkContext.broadcast(ItemSketches([r.text for r in part], containment, words))

        def keep(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for first, texts in blocks(batch.column(at)):
                    clean[[first + t for t, _, _ in sent.value.find(texts)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
