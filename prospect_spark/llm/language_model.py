"""Smoothed n-gram language model of a corpus, and its scores of documents.

Every n-gram of the corpus counts, however rare, so the model grows with the
corpus and is never held as a whole.  It lies in parts by the hashes of the
n-grams.  Texts are dealt into groups of bounded size.  A group asks each part
once, with all its distinct n-grams in one packed row, and gets numbers back in
the same order: how often each n-gram occurs in the corpus, and how many
different words follow it.  From these the group scores its own texts.

The followers of an n-gram are added up in the same way.  Of all groups that
hold an n-gram, one stands for it and counts it as a follower of the words
before its last one; so a frequent word is one number for each group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospect_spark.llm.text_arrays import blocks, mix, spaced_words

#: Words in the longest n-gram.
ORDER = 3
DISCOUNT = 0.75
#: Stands for the end of a document.
END = np.uint64(0x656E64206F662074)
#: Text of a group, which takes about thirty times as much of a worker's memory.  There are as many parts of the
#: model as groups, and a row for each pair of them: raise it for many terabytes.
GROUP_BYTES = 8 << 20
#: Words that are counted at a time.
_COUNTED = 1 << 22
#: Parts in which distinct words are counted.
_WORD_PARTS = 128
#: Bits of the hash that tells n-grams apart.  The highest one marks those of full length, which nothing follows.
_KEY_BITS = 60
_PACKED = "part int, grp int, n int, keys binary, numbers binary"


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts, each text with an end, and the number of them in each text."""
    words, bounds = spaced_words(texts)
    out = np.full(len(words) + len(texts), END)
    out[np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(bounds))] = words
    return out, np.diff(bounds) + 1


def _pack(numbers: np.ndarray, plain: int = 0) -> bytes:
    """Integers as byte planes: the lowest ``plain`` ones as they are, the others, with many equal bytes, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return planes[:plain].tobytes() + pa.compress(planes[plain:].tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int, plain: int = 0) -> np.ndarray:
    rest = pa.decompress(data[plain * n:], decompressed_size=(8 - plain) * n, codec="zstd", asbytes=True)
    planes = np.frombuffer(data[:plain * n] + rest, np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys by their distances, whose lowest five bytes look random."""
    return _pack(np.diff(keys, prepend=np.uint64(0)), 5)


def _unpack_keys(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(_unpack(data, n, 5), dtype=np.uint64)


def _slices(keys: np.ndarray, bits: int, parts: int) -> Iterator[tuple[int, int, int]]:
    """(part, first, last + 1) of the ascending keys of ``bits`` bits that fall to each part."""
    edges = np.searchsorted(keys, np.array([(p << bits) // parts for p in range(parts)], np.uint64)).tolist() + [len(keys)]
    return ((p, a, b) for p, (a, b) in enumerate(zip(edges, edges[1:])) if a < b)


def _word_counts(texts: DataFrame) -> tuple[int, int]:
    """(words, distinct words) of all texts, with their ends."""

    def packed(tokens: np.ndarray) -> pa.RecordBatch:
        keys = np.sort(tokens)
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        rows = [(p, len(tokens) if a == 0 else 0, b - a, _pack_keys(keys[a:b])) for p, a, b in _slices(keys, 64, _WORD_PARTS)]
        types = (pa.int32(), pa.int64(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["part", "n_tokens", "n", "keys"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, block in blocks(batch.column(0)):
                held.append(_tokens(block)[0])
                size += len(held[-1])
                if size >= _COUNTED:
                    yield packed(np.concatenate(held))
                    held, size = [], 0
        if held:
            yield packed(np.concatenate(held))

    def count(table: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([_unpack_keys(k, n) for k, n in zip(table["keys"].to_pylist(), table["n"].to_pylist())]))
        return pa.table({"n_tokens": [sum(table["n_tokens"].to_pylist())], "n_words": [1 + np.count_nonzero(keys[1:] != keys[:-1])]})

    words = texts.mapInArrow(split, "part int, n_tokens bigint, n int, keys binary").groupBy("part").applyInArrow(count, "n_tokens bigint, n_words bigint")
    return tuple(x or 0 for x in words.agg(F.sum("n_tokens"), F.sum("n_words")).first())


def _column(table: pa.Table, name: str) -> np.ndarray:
    """The packed numbers of all rows, one row after the other."""
    return np.concatenate([np.zeros(0, np.uint64), *(_unpack(x, n) for x, n in zip(table[name].to_pylist(), table["n"].to_pylist()))])


class _Group:
    """The n-grams of a group of texts: ``keys`` has the distinct ones in ascending order.

    ``numbers[k]`` tells for each word which of them is the one of k + 1 words
    that ends there, and ``ends[k]`` lists the words where there is one.
    """

    def __init__(self, table: pa.Table, order: int):
        self.table = table
        texts = [pa.decompress(t, decompressed_size=n, codec="zstd", asbytes=True).decode("utf-8", "surrogatepass") if n else ""
                 for t, n in zip(table["text"].to_pylist(), table["size"].to_pylist())]
        tokens, lengths = map(np.concatenate, zip(*(_tokens(block) for _, block in blocks(texts))))
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        places = np.arange(len(tokens)) - np.repeat(self.starts, lengths)
        self.ends, keys, latest = [np.arange(len(tokens))], [tokens], tokens
        for length in range(2, order + 1):
            at = np.flatnonzero(places >= length - 1)
            keys.append(mix(mix(latest[at - 1]) + latest[at] + np.uint64(length)))
            self.ends.append(at)
            latest = np.zeros(len(tokens), np.uint64)
            latest[at] = keys[-1]
        keys = [k >> np.uint64(65 - _KEY_BITS) for k in keys]
        keys[-1] |= np.uint64(1 << (_KEY_BITS - 1))
        self.keys, numbers = np.unique(np.concatenate(keys), return_inverse=True)
        self.numbers = []
        for at, part in zip(self.ends, np.split(numbers, np.cumsum([len(k) for k in keys[:-1]]))):
            self.numbers.append(np.zeros(len(tokens), np.int64))
            self.numbers[-1][at] = part

    def counts(self) -> np.ndarray:
        """How often each n-gram occurs in the texts that the model learns from."""
        learned = np.repeat(self.table["learned"].to_numpy(), self.lengths)
        return sum(np.bincount(numbers[at[learned[at]]], minlength=len(self.keys)) for at, numbers in zip(self.ends, self.numbers))

    def followers(self, counted_here: np.ndarray) -> np.ndarray:
        """For each n-gram, how many of those that ``counted_here`` marks continue it by one word."""
        context = np.full(len(self.keys), -1)
        for at, numbers, shorter in zip(self.ends[1:], self.numbers[1:], self.numbers):
            context[numbers[at]] = shorter[at - 1]
        return np.bincount(context[counted_here & (context >= 0)], minlength=len(self.keys))

    def rows(self, grp: int, parts: int, numbers: np.ndarray, with_keys: bool) -> pa.Table:
        """The numbers of the n-grams, packed for each part of the model."""
        rows = [(p, grp, b - a, _pack_keys(self.keys[a:b]) if with_keys else None, _pack(numbers[a:b])) for p, a, b in _slices(self.keys, _KEY_BITS, parts)]
        return _table(*zip(*rows))


def _table(*columns: list) -> pa.Table:
    types = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["part", "grp", "n", "keys", "numbers"])


class _Part:
    """What the groups ask of one part of the model."""

    def __init__(self, asked: pa.Table):
        self.asked = asked.sort_by("grp")
        self.sizes = self.asked["n"].to_pylist()
        keys = np.concatenate([_unpack_keys(k, n) for k, n in zip(self.asked["keys"].to_pylist(), self.sizes)])
        self.order = np.argsort(keys)
        keys = keys[self.order]
        self.first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.times = np.diff(np.append(self.first, len(keys)))

    def spread(self, combine: np.ufunc, numbers: np.ndarray) -> np.ndarray:
        """The numbers of equal n-grams combined, for each place where one is asked."""
        out = np.empty(len(numbers), numbers.dtype)
        out[self.order] = np.repeat(combine.reduceat(numbers[self.order], self.first), self.times)
        return out

    def answers(self, *numbers: np.ndarray) -> pa.Table:
        """One or two numbers for each n-gram asked, in the columns ``numbers`` and ``keys``."""
        packed = [[_pack(x) for x in np.split(column, np.cumsum(self.sizes)[:-1])] for column in numbers]
        return _table(self.asked["part"].to_pylist(), self.asked["grp"].to_pylist(), self.sizes,
                      packed[1] if len(packed) > 1 else [None] * len(self.sizes), packed[0])


def _stand_ins(asked: pa.Table) -> pa.Table:
    """For each n-gram asked: does this group stand for it?  None does for those that the corpus lacks."""
    part = _Part(asked)
    group = np.repeat(np.arange(len(part.sizes)), part.sizes)
    known = part.spread(np.add, _column(part.asked, "numbers")) > 0
    return part.answers(known & (part.spread(np.minimum, group) == group))


def _totals(asked: pa.Table, followers: pa.Table) -> pa.Table:
    """For each n-gram asked: how often it occurs in the corpus, and how many different words follow it."""
    part = _Part(asked)
    return part.answers(*(part.spread(np.add, _column(t, "numbers")) for t in (part.asked, followers.sort_by("grp"))))


def _squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with their texts compressed one by one."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        columns = [*batch.columns[:-1], pa.array([len(t) for t in texts], pa.int64()),
                   pa.array([pa.compress(t, codec="zstd", asbytes=True) if t else b"" for t in texts], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["grp", "doc_id", "learned", "scored", "size", "text"])


class LanguageModel:
    """A model of the texts of a corpus, or of those that ``learned`` marks, with their numbers of words.

    It stays with its corpus: n-grams are counted when documents are scored.
    """

    def __init__(self, corpus: DataFrame, text_column: str, learned: Column, n_tokens: int, n_words: int, order: int):
        self.corpus, self.text_column, self.learned = corpus, text_column, learned
        self.n_tokens, self.n_words, self.order = n_tokens, n_words, order

    @classmethod
    def train(cls, docs: DataFrame, text_column: str = "text", order: int = ORDER, learned: Column | None = None) -> LanguageModel:
        """Interpolated absolute discounting over the rows of ``docs`` (those where ``learned`` holds, if given); without rows every word is unknown."""
        learned = F.lit(True) if learned is None else F.coalesce(learned, F.lit(False))
        return cls(docs, text_column, learned, *_word_counts(docs.where(learned).select(text_column)), order)

    def score(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", group_bytes: int = GROUP_BYTES) -> DataFrame:
        """(doc_id, n_tokens, n_known, base_score, score): log10 probabilities by single words and by the model.

        Every document has its end as last token, so a null or empty text has
        one.  Every row of ``docs`` gives one row, repeated ones too.  If
        ``docs`` is the corpus of the model itself, each text is split once for
        both uses.
        """
        order, all_words = self.order, self.n_tokens + self.n_words + 1
        row = lambda i, learned, scored, text: (
            i.cast("bigint").alias("doc_id"), learned.alias("learned"), F.lit(scored).alias("scored"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
        if docs is self.corpus and text_column == self.text_column:
            rows = docs.select(*row(F.col(id_column), self.learned, True, F.col(text_column)))
        else:
            rows = self.corpus.where(self.learned).select(*row(F.lit(None), F.lit(True), False, F.col(self.text_column))).unionAll(
                docs.select(*row(F.col(id_column), F.lit(False), True, F.col(text_column))))
        groups = (rows.select(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes + 1
        rows = rows.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int").alias("grp"), "*")

        def ask(key: tuple, table: pa.Table) -> pa.Table:
            group = _Group(table, order)
            return group.rows(key[0].as_py(), groups, group.counts(), True)

        def count_followers(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
            group = _Group(table, order)
            return group.rows(key[0].as_py(), groups, group.followers(_column(answers.sort_by("part"), "numbers") > 0), False)

        def judge(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
            group, answers = _Group(table, order), answers.sort_by("part")
            times, followers = (_column(answers, c).astype(float) for c in ("numbers", "keys"))
            single = times[group.numbers[0]]
            chance = (single + 1) / all_words
            for at, numbers, shorter in zip(group.ends[1:], group.numbers[1:], group.numbers):
                # Only the end of a text has no word after it, so a context occurs as often as it is continued.
                context = shorter[at - 1]
                at, numbers, context = (x[times[context] > 0] for x in (at, numbers[at], context))
                chance[at] = (np.maximum(times[numbers] - DISCOUNT, 0) + DISCOUNT * followers[context] * chance[at]) / times[context]
            summed = lambda x: np.add.reduceat(x, group.starts)
            base = summed(np.log10(single + 1)) - group.lengths * math.log10(all_words)
            out = pa.table([table["doc_id"], pa.array(group.lengths, pa.int64()), pa.array(summed((single > 0).astype(np.int64))),
                            pa.array(base), pa.array(summed(np.log10(chance)))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])
            return out.filter(table["scored"])

        by_group = rows.mapInArrow(_squeezed, "grp int, doc_id bigint, learned boolean, scored boolean, size bigint, text binary").groupBy("grp")
        asked = by_group.applyInArrow(ask, _PACKED).groupBy("part")
        stand_ins = asked.applyInArrow(_stand_ins, _PACKED).groupBy("grp")
        followers = by_group.cogroup(stand_ins).applyInArrow(count_followers, _PACKED).groupBy("part")
        totals = asked.cogroup(followers).applyInArrow(_totals, _PACKED).groupBy("grp")
        return by_group.cogroup(totals).applyInArrow(judge, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")


def in_fold(id_column: str, fold: int, folds: int) -> Column:
    """Whether a document belongs to a fold by its id's checksum; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds == fold
