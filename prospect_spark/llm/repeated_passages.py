"""Bytes of documents that lie in a passage found elsewhere too, removed exactly.

A passage is a string of ``length`` bytes.  Each one has an anchor: of its
48-byte grams, the one whose hash is lowest.  Equal passages have equal anchors
at equal places, so only texts around a shared anchor need comparing.
Neighbouring passages with one anchor form a stretch.  Stretches that are equal
as a whole are settled by their hash.  The others meet in one task, which sorts
their suffixes: a mergesort from the anchors on, where prefix hashes and binary
search find how far two suffixes agree, then one stable step for each earlier
byte.  Equal passages are then neighbours, and their bytes are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospect_spark.llm.text_arrays import BASE, SliceHashes, blocks, mix
from prospect_spark.session import work_folder

LENGTH = 200
GRAM = 48
#: Different stretches around one anchor that are sorted together; around a more frequent anchor, each passage is grouped by its own hash.
TOGETHER = 20_000
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _lowest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def stretches(texts: list[bytes], length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """For every run of passages with one anchor: text, first start, number of passages, bytes to the anchor, hashes of anchor and whole."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    n_starts = np.maximum(sizes - length + 1, 0)
    first = np.cumsum(n_starts) - n_starts
    starts = np.arange(n_starts.sum()) + np.repeat(ends - sizes - first, n_starts)
    if not len(starts):
        return {c: np.empty(0, np.int64) for c in ("text", "start", "n", "to_anchor", "anchor", "whole")}
    hashes = SliceHashes(_BYTE_VALUES[data])
    grams = mix((hashes.sums[gram:] - hashes.sums[:-gram]) * hashes.inverse[:len(data) - gram + 1])
    place = np.uint64((1 << int(len(data)).bit_length()) - 1)
    lowest = _lowest_in_windows(grams & ~place | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
    anchors = (lowest[starts] & place).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)))
    counts = np.diff(np.append(new, len(starts)))
    begin, at = starts[new], anchors[new]
    text = np.searchsorted(ends, begin, "right")
    return {"text": text, "start": begin - (ends - sizes)[text], "n": counts, "to_anchor": at - begin,
            "anchor": grams[at].view(np.int64), "whole": hashes.of(begin, begin + counts - 1 + length).view(np.int64)}


def _merge_sorted(rows: int, less) -> np.ndarray:
    """Bottom-up mergesort of row numbers: all merges of a level find their elements' ranks by binary search at once."""
    order, width, place = np.arange(rows), 1, np.arange(rows)
    while width < rows:
        own = place // width * width
        other = np.minimum((place // width ^ 1) * width, rows)
        low, high = other.copy(), np.minimum(other + width, rows)
        from_left = own < other
        while (open_ := np.flatnonzero(low < high)).size:
            middle = low[open_] + high[open_] >> 1
            mine, theirs, left = order[open_], order[middle], from_left[open_]
            before = np.where(left, less(theirs, mine), ~less(mine, theirs))  # equal rows keep their order
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = np.empty_like(order)
        merged[np.minimum(own, other) + place - own + low - other] = order
        order, width = merged, 2 * width
    return order


def repeated_starts(pieces: list[bytes], to_anchor: np.ndarray, counts: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> np.ndarray:
    """By [piece, bytes before the anchor]: whether the passage that starts there equals one of another piece."""
    widest = length - gram
    table = np.zeros((len(pieces), widest + length), np.uint8)
    for i, piece in enumerate(pieces):
        table[i, widest - to_anchor[i]:widest - to_anchor[i] + len(piece)] = np.frombuffer(piece, np.uint8)
    sums = np.zeros((len(pieces), widest + length + 1), np.uint64)
    weights = np.full(table.shape[1], BASE, np.uint64)
    np.cumsum(_BYTE_VALUES[table] * np.multiply.accumulate(weights), axis=1, out=sums[:, 1:])

    def less(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same, differ = np.zeros(len(a), np.int64), np.full(len(a), length)
        base = sums[a, widest] - sums[b, widest]
        for _ in range(length.bit_length()):  # the longest common extension from the anchors on
            middle = same + differ + 1 >> 1
            equal = sums[a, widest + middle] - sums[b, widest + middle] == base
            same, differ = np.where(equal, middle, same), np.where(equal, differ, middle - 1)
            differ = np.maximum(same, differ)
        at = np.minimum(widest + same, table.shape[1] - 1)
        return (same < length) & (table[a, at] < table[b, at])

    order = _merge_sorted(len(pieces), less)
    found = np.zeros((len(pieces), widest + 1), bool)
    for before in range(widest + 1):
        if before:
            order = order[np.argsort(table[order, widest - before], kind="stable")]
        start = widest - before
        rows = order[(before <= to_anchor[order]) & (before > to_anchor[order] - counts[order])]
        value = sums[rows, start + length] - sums[rows, start]
        near = np.flatnonzero(value[1:] == value[:-1])
        same = (table[rows[near], start:start + length] == table[rows[near + 1], start:start + length]).all(axis=1)
        found[rows[near[same]], before] = found[rows[near[same] + 1], before] = True
    return found


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    return docs.select(F.xxhash64(id_column, text_column).alias("row"), F.col(id_column).cast("bigint").alias("doc_id"), text.alias("text"))


def _stretch_table(rows: DataFrame, length: int, gram: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                found = stretches(texts, length, gram)
                keys = batch.column(0).take(pa.array(found.pop("text") + first))
                yield pa.RecordBatch.from_arrays(
                    [keys, *(pa.array(found[c], pa.int32()) for c in ("start", "n", "to_anchor")), pa.array(found["anchor"]), pa.array(found["whole"])],
                    ["row", "start", "n", "to_anchor", "anchor", "whole"])

    return rows.select("row", "text").mapInArrow(find, "row bigint, start int, n int, to_anchor int, anchor bigint, whole bigint")


def _small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, whose Python objects take little memory."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def _cut(length: int):
    """Cuts the asked stretches out of their texts; those of very frequent anchors into single passages, grouped by their own hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            out: list[tuple] = []
            for row, _, text, asked in zip(*(c.to_pylist() for c in batch.columns)):
                for s in asked:
                    if not s["frequent"]:
                        out.append((s["anchor"], False, row, s["start"], s["n"], s["to_anchor"], text[s["start"]:s["start"] + s["n"] - 1 + length]))
                        continue
                    for i in range(s["n"]):
                        passage = text[s["start"] + i:s["start"] + i + length]
                        key = int.from_bytes(hashlib.blake2b(passage, digest_size=8).digest(), "little", signed=True)
                        out.append((key, True, row, s["start"] + i, 1, s["to_anchor"] - i, passage))
                if len(out) > 5_000:
                    yield _pieces(out)
                    out = []
            if out:
                yield _pieces(out)

    return cut


_PIECE = pa.schema([("anchor", pa.int64()), ("single", pa.bool_()), ("row", pa.int64()), ("start", pa.int32()), ("n", pa.int32()),
                    ("to_anchor", pa.int32()), ("piece", pa.binary())])


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECE)], schema=_PIECE)


def _sort(length: int, gram: int):
    """Sorts the pieces of whole anchors together; they arrive in the order of anchors."""

    def spans(part: pa.Table) -> pa.RecordBatch:
        to_anchor, counts = part["to_anchor"].to_numpy(), part["n"].to_numpy()
        found = np.zeros((part.num_rows, length - gram + 3), np.int8)
        found[:, 1:-1] = repeated_starts(part["piece"].to_pylist(), to_anchor, counts, length, gram)[:, ::-1]  # in the order of the text
        piece, first = np.nonzero(np.diff(found, axis=1) == 1)
        _, last = np.nonzero(np.diff(found, axis=1) == -1)
        begin = part["start"].to_numpy()[piece] + to_anchor[piece] - (length - gram)
        return pa.RecordBatch.from_arrays([pa.array(part["row"].to_numpy()[piece]), pa.array(begin + first, pa.int32()),
                                           pa.array(begin + last - 1 + length, pa.int32())], ["row", "first", "last"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _small(batches, 2000):
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held.num_rows < 2000:
                continue
            anchors = held["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
            if whole:
                yield spans(held.slice(0, whole))
                held = held.slice(whole)
            elif held["single"][0].as_py():  # equal passages: one of them is enough to compare the next with
                yield spans(held)
                held = held.slice(held.num_rows - 1)
        if held is not None and held.num_rows:
            yield spans(held)

    return sort


def repeated_spans(rows: DataFrame, length: int, gram: int, together: int) -> DataFrame:
    """(row, first, last): spans of bytes, possibly overlapping, that repeated passages cover."""
    found = _stretch_table(rows, length, gram)
    shared = found.groupBy("anchor").agg(F.count("*").alias("n_anchor")).where("n_anchor > 1")
    path = work_folder(rows.sparkSession, "shared-anchors")  # most anchors occur once and need no further step
    found.join(shared, "anchor").write.parquet(path)
    found = rows.sparkSession.read.parquet(path)
    wholes = found.groupBy("anchor", "whole").agg(
        F.count("*").alias("n_whole"), F.max("n_anchor").alias("n_anchor"), F.min(F.struct("row", "start", "n", "to_anchor")).alias("one"))
    copied = found.join(wholes.where("n_whole > 1").select("anchor", "whole"), ["anchor", "whole"])
    settled = copied.select("row", F.col("start").alias("first"), F.expr(f"start + n - 1 + {length}").alias("last"))

    differing = wholes.where("n_whole < n_anchor")
    asked = differing.select("one.*", "anchor", (F.col("n_anchor") > together).alias("frequent"))
    by_row = asked.groupBy("row").agg(F.collect_list(F.struct("start", "n", "to_anchor", "anchor", "frequent")).alias("asked"))
    # The same columns as where passages are removed, so that Spark shuffles the texts once for both.
    pieces = rows.join(by_row, "row").select("row", "doc_id", "text", "asked").mapInArrow(
        _cut(length), "anchor bigint, single boolean, row bigint, start int, n int, to_anchor int, piece binary")
    sorted_out = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sort(length, gram), "row bigint, first int, last int")
    return settled.unionAll(sorted_out)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH,
                    gram: int = GRAM, together: int = TOGETHER) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs``: ``kept`` is what remains of the UTF-8 text.

    A byte goes if a string of ``length`` bytes around it also starts anywhere
    else, in the same document or another; all strings are judged on the input.
    Null texts are empty, shorter texts stay whole, and repeated rows are copies of each other.
    """
    rows = _rows(docs, id_column, text_column)
    spans = repeated_spans(rows, length, gram, together).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2)):
                kept, at, n_spans = [], 0, 0
                if spans.is_valid:
                    first, last = (spans.values.field(i).to_numpy() for i in (0, 1))
                    order = np.argsort(first, kind="stable")
                    first, last = first[order], np.maximum.accumulate(last[order])
                    new = np.flatnonzero(np.append(True, first[1:] > last[:-1]))
                    for a, b in zip(first[new].tolist(), last[np.append(new[1:], len(last)) - 1].tolist()):
                        kept.append(text[at:a])
                        at, n_spans = b, n_spans + 1
                kept.append(text[at:])
                whole = b"".join(kept)
                out.append((len(text), len(text) - len(whole), n_spans, whole))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(spans, "row", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
