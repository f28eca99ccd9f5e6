"""Groups of nearly equal documents by order MinHash and alignment.

Documents of equal words form one class at once.  For each distinct text, every
sketch takes the two lowest runs of five words under its own hash order, a
repeated run counting as another one each time, and keeps them in the order in
which they stand in the text.  Texts a few edits apart are likely to agree in
such a sketch, while moved passages change it.  Texts that share a sketch are
candidates and are linked if at most a fifth of the words differ.

Each text is first aligned with a few centres of its sketch's group, which
settles a group of copies of one text at a cost that grows with its size.  In a
group that still spans several classes, all pairs of texts of different classes
are compared, block by block, so no link between two candidates is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospect_spark.llm.text_arrays import blocks, mix, plain_words, shingles
from prospect_spark.operators.components import connected_components
from prospect_spark.session import cut_lineage

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 24
#: Texts of a group that all its others are aligned with first.
CENTRES = 4
#: Texts in a block; a task compares two blocks at a time.
BLOCK_TEXTS = 512
_HIGHEST = np.uint64(2**64 - 1)


def _occurrences(runs: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How many equal runs precede each run in its text."""
    key = mix(runs ^ mix(texts.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    earlier = np.empty(len(key), np.uint64)
    earlier[order] = np.arange(len(key)) - np.repeat(new, np.diff(np.append(new, len(key))))
    return earlier


def order_sketches(words: np.ndarray, bounds: np.ndarray, n_sketches: int = SKETCHES, width: int = WORDS) -> np.ndarray:
    """One row of sketches for each text that has a run of ``width`` words; others have none."""
    runs, run_bounds = shingles(words, bounds, width)
    counts = np.diff(run_bounds)
    full = counts > 0
    starts, counts = run_bounds[:-1][full], counts[full]
    out = np.empty((len(starts), n_sketches), np.uint64)
    if not len(starts):
        return out
    labelled = mix(runs + _occurrences(runs, np.repeat(np.arange(len(starts)), counts)))
    for i, factor in enumerate(mix(np.arange(1, n_sketches + 1)) | np.uint64(1)):
        value = labelled * factor
        lowest, places = [], []
        for _ in range(2):
            least = np.minimum.reduceat(value, starts)
            at = np.flatnonzero(value == np.repeat(least, counts))
            at = at[np.searchsorted(at, starts)]
            lowest.append(least)
            places.append(at)
            value[at] = _HIGHEST
        in_order = places[0] <= places[1]
        first, second = np.where(in_order, lowest[0], lowest[1]), np.where(in_order, lowest[1], lowest[0])
        out[:, i] = mix(mix(first) + second + np.uint64(i))
    return out


def _sketched(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, words_key, sketches) of documents that have words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                words, bounds = plain_words(texts)
                sketches = iter(order_sketches(words, bounds).view(np.int64).tolist())
                kept, keys, rows = [], [], []
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    if a < b:
                        kept.append(first + i)
                        keys.append(hashlib.md5(words[a:b].tobytes()).digest())
                        rows.append(next(sketches) if b - a >= WORDS else [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(kept, pa.int64())), pa.array(keys, pa.binary()), pa.array(rows, pa.list_(pa.int64()))],
                    ["doc_id", "words_key", "sketches"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.where("doc_id is not null").mapInArrow(sketch, "doc_id bigint, words_key binary, sketches array<bigint>")


def _word_arrays(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, words): 16 bits of each word's hash, which alignment compares."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                words, bounds = plain_words(texts)
                words = words.astype("<u2")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)),
                     pa.array([words[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], ["doc_id", "words"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(shorten, "doc_id bigint, words binary")


def _candidates(texts: DataFrame) -> DataFrame:
    """(centre, member): each text of a sketch's group with the group's centres."""
    groups = texts.select("doc_id", F.explode("sketches").alias("sketch"))
    ranks = [F.min(F.struct(F.xxhash64(F.lit(i), "doc_id"), "doc_id"))["doc_id"] for i in range(CENTRES)]
    centres = groups.groupBy("sketch").agg(F.count("*").alias("n"), F.array_distinct(F.array(*ranks)).alias("centres")).where("n > 1")
    pairs = groups.join(centres, "sketch").select(F.explode("centres").alias("centre"), F.col("doc_id").alias("member"))
    return pairs.where("centre != member").select(F.least("centre", "member").alias("centre"), F.greatest("centre", "member").alias("member")).distinct()


def _common_words(a: np.ndarray, b: np.ndarray) -> int:
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return int(np.minimum(n[i], m[j]).sum())


def banded_distances(pairs: list[tuple[np.ndarray, np.ndarray]], band: int) -> np.ndarray:
    """Word edit distances of all pairs at once, exact up to ``band``; larger ones come out above it.

    Row i of the alignment holds the cells at most ``band`` off the diagonal.
    """
    n = [len(a) for a, _ in pairs]
    width = 2 * band + 1
    left = np.full((len(pairs), max(n, default=0) + 1), -1, np.int32)
    right = np.full((len(pairs), max([len(b) for _, b in pairs] + n, default=0) + width + 1), -2, np.int32)
    for i, (a, b) in enumerate(pairs):
        left[i, 1:len(a) + 1] = a
        right[i, band + 1:band + 1 + len(b)] = b
    steps = np.arange(width, dtype=np.int32)
    far = np.int32(1 << 29)
    row = np.where(steps >= band, steps - band, far).astype(np.int32) + np.zeros((len(pairs), 1), np.int32)
    out = np.full(len(pairs), far)
    ends = np.array([len(b) - len(a) + band for a, b in pairs])
    lengths = np.array(n)
    for i in range(left.shape[1]):
        if i:
            above = row + (right[:, i:i + width] != left[:, i:i + 1])
            np.minimum(above[:, :-1], row[:, 1:] + 1, out=above[:, :-1])
            if i <= band:
                above[:, :band - i] = far
            row = np.minimum.accumulate(above - steps, axis=1) + steps
        at = np.flatnonzero((lengths == i) & (ends >= 0) & (ends < width))
        out[at] = row[at, ends[at]]
    return out


def _aligned(pairs: list[tuple[np.ndarray, np.ndarray]], similarity: float) -> np.ndarray:
    """Which pairs differ in at most 1 - ``similarity`` of the longer one's words."""
    most = np.array([int((1 - similarity) * max(len(a), len(b)) + 1e-9) for a, b in pairs])
    alike = np.zeros(len(pairs), bool)
    todo = [i for i, (a, b) in enumerate(pairs)
            if abs(len(a) - len(b)) <= most[i] and max(len(a), len(b)) - _common_words(a, b) <= most[i]]
    todo.sort(key=lambda i: most[i])
    while todo:
        band = int(most[todo[0]]) * 5 // 4 + 4
        part = [i for i in todo[:max(1, (1 << 20) // (2 * band))] if most[i] <= band]
        alike[part] = banded_distances([pairs[i] for i in part], band) <= most[part]
        todo = todo[len(part):]
    return alike


def near_copy_links(docs: DataFrame, candidates: DataFrame, similarity: float = SIMILARITY,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The (centre, member) rows of ``candidates`` whose texts align."""
    named = candidates.select(F.explode(F.array("centre", "member")).alias("doc_id")).distinct()
    words = cut_lineage(_word_arrays(docs, id_column, text_column).join(named, "doc_id", "left_semi"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [[np.frombuffer(x.as_buffer(), "<u2") for x in part.column(i)] for i in (2, 3)]
                yield part.select([0, 1]).filter(pa.array(_aligned(list(zip(*texts)), similarity)))

    both = (candidates.join(words.select(F.col("doc_id").alias("member"), F.col("words").alias("b")), "member")
            .join(words.select(F.col("doc_id").alias("centre"), F.col("words").alias("a")), "centre"))
    return both.select("centre", "member", "a", "b").mapInArrow(align, "centre bigint, member bigint")


def _cells(texts: DataFrame, block_texts: int) -> DataFrame:
    """(sketch, a, b, block, doc_id, class_id): the texts of blocks ``a`` and ``b`` of each group that spans several classes.

    Every two blocks meet in one cell, but for those of the group's largest
    class, whose texts need no comparison with each other.  Groups of the same
    texts count once, and a group of two has been settled by its centre.
    """
    members = texts.select("doc_id", "class_id", F.explode("sketches").alias("sketch"))
    classes = members.groupBy("sketch", "class_id").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("texts"))
    groups = classes.groupBy("sketch").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"), F.max(F.struct("n", "class_id")).alias("largest"))
    groups = groups.where("n > 2 and n > largest.n").groupBy("n", "texts", "largest").agg(F.min("sketch").alias("sketch"))
    groups = groups.selectExpr("sketch", "largest.class_id as largest", f"ceil((n - largest.n) / {block_texts}) as n_other",
                               f"ceil(largest.n / {block_texts}) as n_largest")
    place = F.xxhash64("doc_id", F.lit("block"))
    inside = F.col("class_id") == F.col("largest")
    placed = members.join(groups, "sketch").withColumn(
        "block", F.when(inside, F.col("n_other") + F.pmod(place, "n_largest")).otherwise(F.pmod(place, "n_other")))
    met = F.sequence(F.lit(0).cast("bigint"), F.col("n_other") - 1 + F.when(inside, 0).otherwise(F.col("n_largest")))
    return (placed.select("sketch", "block", "doc_id", "class_id", F.explode(met).alias("other"))
            .select("sketch", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "doc_id", "class_id"))


def _possible_pairs(texts: list[np.ndarray], blocks_of: np.ndarray, classes: np.ndarray, similarity: float) -> np.ndarray:
    """Pairs of different classes, and of different blocks if there are two, that may align by their lengths and words.

    Words are counted in buckets, which can only overstate what two texts have in common.
    """
    lengths = np.array([len(t) for t in texts])
    buckets = 1 << min(12, max(8, int(lengths.mean()).bit_length() + 1))
    counts = np.stack([np.bincount(t & (buckets - 1), minlength=buckets) for t in texts]).astype(np.int32)
    one_block = blocks_of.min() == blocks_of.max()
    found = [np.empty((0, 2), np.int64)]
    for i in range(len(texts) - 1):
        longer = np.maximum(lengths[i + 1:], lengths[i])
        most = ((1 - similarity) * longer + 1e-9).astype(np.int64)
        fits = (classes[i + 1:] != classes[i]) & (np.abs(lengths[i + 1:] - lengths[i]) <= most)
        if not one_block:
            fits &= blocks_of[i + 1:] != blocks_of[i]
        at = np.flatnonzero(fits)
        at = at[longer[at] - np.minimum(counts[i + 1 + at], counts[i]).sum(axis=1) <= most[at]]
        found.append(np.stack([np.full(len(at), i), i + 1 + at], axis=1))
    return np.concatenate(found)


def _links_between_classes(docs: DataFrame, cells: DataFrame, similarity: float, id_column: str, text_column: str) -> DataFrame:
    """(centre, member) rows that connect all classes of each cell that near copies connect."""

    def compare(cell: pa.Table) -> pa.Table:
        ids, blocks_of, classes = (cell[c].to_numpy() for c in ("doc_id", "block", "class_id"))
        texts = [np.frombuffer(x.as_buffer(), "<u2") for x in cell["words"]]
        classes, links = classes.copy(), []
        pairs = _possible_pairs(texts, blocks_of, classes, similarity)
        while len(pairs):
            part, pairs = pairs[:512], pairs[512:]
            for i, j in part[_aligned([(texts[i], texts[j]) for i, j in part], similarity)]:
                if classes[i] != classes[j]:
                    links.append((ids[i], ids[j]))
                    classes[classes == classes[i]] = classes[j]
            pairs = pairs[classes[pairs[:, 0]] != classes[pairs[:, 1]]]
        links = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"centre": links[:, 0], "member": links[:, 1]})

    rows = cells.join(_word_arrays(docs, id_column, text_column), "doc_id")
    return rows.groupBy("sketch", "a", "b").applyInArrow(compare, "centre bigint, member bigint")


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id",
                      text_column: str = "text", block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """(doc_id, class_id) for each document; a class is named by its smallest id and holds what links of near copies connect.

    Words are runs of letters and digits in lower case.  Documents without
    words are classes of their own, and documents of fewer than five words join
    only equal ones.  Repeated ids are one document; a null id has no class.
    """
    sketched = cut_lineage(_sketched(docs, id_column, text_column))
    texts = sketched.groupBy("words_key").agg(F.min("doc_id").alias("doc_id"), F.any_value("sketches").alias("sketches"))
    texts = cut_lineage(texts)
    links = cut_lineage(near_copy_links(docs, cut_lineage(_candidates(texts)), similarity, id_column, text_column))
    merged = connected_components(links, "centre", "member").withColumnRenamed("node", "doc_id")
    classed = texts.join(merged, "doc_id", "left").select("doc_id", "sketches", F.coalesce("component", "doc_id").alias("class_id"))
    cells = cut_lineage(_cells(classed, block_texts))
    if not cells.isEmpty():
        links = links.unionAll(cut_lineage(_links_between_classes(docs, cells, similarity, id_column, text_column)))
        merged = connected_components(links, "centre", "member").withColumnRenamed("node", "doc_id")
    named = (texts.join(merged, "doc_id", "left")
             .select("words_key", F.coalesce("component", "doc_id").alias("class_id")))
    found = sketched.join(named, "words_key").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    ids = docs.select(F.col(id_column).cast("bigint").alias("doc_id")).distinct()
    return ids.join(found, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near copies: that with the smallest id, the first such row if ids repeat.

    Rows are judged by their texts alone, so a repeated row goes, and different
    texts stay even if they have the same id.  A row without an id stays only if
    no copy has one.  Rows without words have no copies and stay.  ``docs`` must
    give its rows in the same order whenever it is read, as a stored table does.
    """
    row = "_row"
    while row in (c.lower() for c in docs.columns):
        row = "_" + row
    rows = docs.withColumn(row, F.monotonically_increasing_id())
    classes = near_copy_classes(rows, similarity, row, text_column)
    shared = cut_lineage(classes.join(classes.where("doc_id != class_id").select("class_id").distinct(), "class_id", "left_semi"))
    ids = rows.select(F.col(row).alias("doc_id"), F.col(id_column).alias("id"))
    first = shared.join(ids, "doc_id").groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id"))["doc_id"].alias("doc_id"))
    copies = shared.join(first.select("doc_id"), "doc_id", "left_anti").select(F.col("doc_id").alias(row))
    return rows.join(copies, row, "left_anti").select(docs.columns)
