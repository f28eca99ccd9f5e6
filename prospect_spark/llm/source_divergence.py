"""How far the sources of each language differ in the words they use.

White space cuts texts into chunks ("word,"), and a chunk may hold several
terms ("up-to-date").  Tasks count the chunks of their documents, Spark adds the
counts up, and each distinct chunk is split into terms once.  Occurrences of
terms follow from those of chunks.  The number of documents with a term lies
between that of its most frequent chunk and the sum over its chunks, which
settles for nearly all terms whether they are frequent enough; documents with
one of the others are counted one by one.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospect_spark.llm.text_arrays import pieces
from prospect_spark.session import work_folder

#: Runs of ASCII letters and characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 30
#: Shares are whole numbers in units of a billionth, smoothed by so many occurrences of every term.
UNIT = 1_000_000_000
SMOOTHING = 5
TOP = 50
#: Chunks of documents that a task holds before it passes their counts on.
HELD = 4_000_000
#: Slots by which tasks tell chunks that may need counting from all others.
SLOTS = 1 << 24


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


class _Chunks:
    """The chunks of one source's documents: each chunk's number, and for every document that has it a number and a count."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.seen, self.counts = array("i"), array("q")

    def add(self, found: Counter) -> None:
        self.seen.extend(map(self.numbers.__getitem__, found))
        self.counts.extend(found.values())

    def batch(self, lang: str, source: str) -> pa.RecordBatch:
        seen, size = np.frombuffer(self.seen, np.int32), len(self.numbers)
        n = np.bincount(seen, np.frombuffer(self.counts, np.int64), size).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.repeat(lang, size), pa.repeat(source, size), pa.array(self.numbers, pa.binary(), size=size), pa.array(np.bincount(seen, minlength=size)), pa.array(n)],
            ["lang", "source", "chunk", "docs", "n"])


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, str], _Chunks] = defaultdict(_Chunks)
    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            found: Counter = Counter()
            for piece in pieces(text.as_py()):
                found.update(piece.split())  # bytes split at ASCII white space only
            if found:
                held[lang.as_py(), source.as_py()].add(found)
        if sum(len(c.seen) for c in held.values()) > HELD:
            yield from (c.batch(*group) for group, c in held.items())
            held.clear()
    yield from (c.batch(*group) for group, c in held.items())


def _terms(chunk: Column) -> Column:
    lower = F.translate(chunk.cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as written to the shared work folder, for several uses."""
    path = work_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def frequent_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n): occurrences by source of each term found in ``min_documents`` documents of its language."""
    counted = _texts(docs).mapInArrow(_count_chunks, "lang string, source string, chunk binary, docs bigint, n bigint")
    by_group = counted.repartition("chunk").groupBy("chunk", "lang", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    # One row for each distinct chunk, with one entry for each source that has it.
    chunks = by_group.groupBy("chunk").agg(F.collect_list(F.struct("lang", "source", "docs", "n")).alias("groups"))
    split = _stored(chunks.select("chunk", "groups", F.explode(_terms(F.col("chunk"))).alias("term")), "chunk-terms")
    found = _stored(split.select("term", F.inline("groups")).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("most"), F.max("docs").alias("least")), "term-counts")

    bounds = found.groupBy("lang", "term").agg(F.sum("most").alias("most"), F.sum("least").alias("least")).where(F.col("most") >= min_documents)
    open_terms = bounds.where(F.col("least") < min_documents).select("lang", "term")
    open_chunks = _stored(split.select(F.explode(F.array_distinct("groups.lang")).alias("lang"), "chunk", "term").join(
        open_terms, ["lang", "term"]), "open-chunks")
    frequent = bounds.where(F.col("least") >= min_documents).select("lang", "term").unionAll(
        _document_counts(docs, open_chunks).where(F.col("docs") >= min_documents).select("lang", "term"))
    return found.join(frequent, ["lang", "term"]).select("lang", "source", "term", "n")


def _document_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, term, docs): the number of documents with one of the chunks that ``terms`` (lang, chunk, term) lists.

    Tasks pass on only chunks whose checksum falls into a slot that a listed
    chunk has.  The table of slots has a fixed size; the join decides.
    """
    taken = np.zeros(SLOTS, np.uint8)
    taken[terms.select((F.crc32("chunk") % SLOTS).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = 1
    slots = taken.tobytes()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes] = []
            counts = []
            for text in batch.column(2):
                before = len(found)
                found += [c for c in {c for piece in pieces(text.as_py()) for c in piece.split()} if slots[crc32(c) % SLOTS]]
                counts.append(len(found) - before)
            rows = pa.array(np.repeat(np.arange(len(counts)), counts))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(found, pa.binary())], ["lang", "row", "chunk"])

    rows = _texts(docs).select("lang", F.monotonically_increasing_id().alias("row"), "text")
    found = rows.mapInArrow(listed, "lang string, row bigint, chunk binary").join(terms, ["lang", "chunk"])
    return found.select("lang", "term", "row").distinct().groupBy("lang", "term").agg(F.count("*").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (n + SMOOTHING) / (total + SMOOTHING * terms)), in whole numbers of any size."""
    parts = [c.cast("decimal(38,0)") for c in (n + SMOOTHING, total + SMOOTHING * terms)]
    return 1 + F.call_function("div", (parts[0] * UNIT).cast("decimal(38,0)"), parts[1])


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a task's terms of the difference between each two sources' shares, by the sources' places."""
    for batch in batches:
        langs = batch.column(0).to_numpy(zero_copy_only=False)
        for lang in set(langs):
            part = batch.column(1).filter(pa.array(langs == lang))
            p = part.flatten().to_numpy().reshape(len(part), -1)
            a, b = np.indices((p.shape[1],) * 2)
            sums = np.array([np.abs(p - p[:, i:i + 1]).sum(axis=0) for i in range(p.shape[1])])
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, a.size), pa.array(a.ravel(), pa.int32()), pa.array(b.ravel(), pa.int32()), pa.array(sums.ravel())], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP) -> DataFrame:
    """Differences between the sources of each language: (lang, source, part, item, value, rank).

    Part ``pair`` ranks the other sources by the sum over all frequent terms of
    the difference in their shares; part ``term`` ranks the ``top`` frequent
    terms that a source uses more than its language does.  Null text, language
    and source are empty strings; repeated rows count as documents of their own.
    A source without frequent terms still has its pairs.
    """
    counts = _stored(frequent_terms(docs, min_documents), "frequent-terms")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = _texts(docs).select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    sizes = counts.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    # One row for each language, as long as its list of sources: the result has the square of that.
    langs = _stored(groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups")).join(sizes, "lang", "left"), "languages")

    by_term = counts.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"), F.sum("n").alias("lang_n"))
    rows = by_term.join(F.broadcast(langs), "lang")
    shares = _stored(rows.select("lang", "term", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"), F.transform("groups", lambda g: F.struct(
        g["source"].alias("source"), F.coalesce(F.col("by_source")[g["source"]], F.lit(0)).alias("n"),
        _share(F.coalesce(F.col("by_source")[g["source"]], F.lit(0)), g["total"], F.col("terms")).alias("p"))).alias("shares")), "term-shares")

    apart = shares.select("lang", F.col("shares.p").alias("p")).mapInArrow(_distances, "lang string, a int, b int, value bigint")
    apart = apart.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    names = langs.select("lang", F.posexplode("groups.source").alias("a", "source"), F.col("groups.source").alias("others"))
    pairs = names.select("lang", "a", "source", F.posexplode("others").alias("b", "item")).where("a <> b").join(
        apart, ["lang", "a", "b"], "left").fillna(0, ["value"])

    more = shares.select("lang", "term", "q", F.inline("shares")).where("n > 0 AND p > q")
    terms = more.select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").unionAll(ranked(terms, "term").where(F.col("rank") <= top))
