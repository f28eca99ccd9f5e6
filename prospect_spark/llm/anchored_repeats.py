"""Words of documents that lie in a run of words which already occurred earlier, removed exactly.

A window is a run of ``WINDOW`` words.  Every window holds a whole reference
block: documents are cut into blocks of ``BLOCK`` words without overlap, and
BLOCK is half of WINDOW.  So a repeated window shares the content of some block.
First every run of BLOCK words, at any place, is looked up in the index of the
blocks.  Then hits are extended: the windows around them are looked up in turn,
which tells where each one occurs first.  Neighbouring repeated windows make up
the maximal repeats.

Documents are dealt into groups of bounded size.  A group asks each part of the
index once, with all its distinct keys in one packed row, and gets one bit per
key back; a passage that is common in many documents is one key of each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospect_spark.llm.text_arrays import SliceHashes, mix, pieces

WINDOW = 20
BLOCK = WINDOW // 2
#: Text of a group, which takes about twenty times as much of a worker's memory.  A group sends a row to each
#: part of the index, and there are as many parts as groups: raise it for many terabytes.
GROUP_BYTES = 8 << 20
#: Text whose words are hashed at a time.
_HASHED = 1 << 18
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_INSIDE = np.ones(256, bool)
_INSIDE[[0x20, *range(0x09, 0x0E)]] = False
_STEP = 0xD6E8FEB86659FD93
_ASKED = "part int, grp int, keys binary, more binary"
_ANSWERED = "grp int, part int, stage int, n int, bits binary"


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between ASCII white space, and the number of words in each text."""
    counts, hashes, held, size = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint64)], [], 0

    def flush() -> None:
        data = np.frombuffer(b"\n".join([*(p for _, p in held), b""]), np.uint8)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[1:] = _INSIDE[data]
        edges = np.diff(inside)
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        hashes.append(SliceHashes(_BYTES[data]).of(first, last))
        ends = np.cumsum([len(p) + 1 for _, p in held])
        np.add.at(counts, [i for i, _ in held], np.diff(np.searchsorted(first, ends), prepend=0))

    for i, text in enumerate(texts):
        for piece in pieces(text, _HASHED):
            held.append((i, piece))
            size += len(piece)
            if size >= _HASHED:
                flush()
                held, size = [], 0
    if held:
        flush()
    return np.concatenate(hashes), counts


def _runs(words: np.ndarray, width: int, step: int = _STEP) -> np.ndarray:
    """Hash of the ``width`` words from each place on; the last places lack words and get 0."""
    out = np.zeros(len(words), np.uint64)
    n = len(words) - width + 1
    if n > 0:
        total = np.zeros(n, np.uint64)
        for i in range(width):
            total = total * np.uint64(step) + words[i:i + n]
        out[:n] = mix(total)
    return out


def _distinct(keys: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first place of each distinct pair, in ascending order of pairs; number of the pair at each place)."""
    order = np.lexsort((checks, keys))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(checks[order]) != 0)
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


class _Group:
    """The words of a group of documents, in the order of ids, and the places where runs of words start."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending")])
        ids = table["doc_id"]
        self.ids, self.texts = ids, table["text"].to_pylist()
        # Rows without an id come last and are not earlier than each other.
        self.order = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        self.words, self.counts = word_hashes(self.texts)
        self.ends = np.cumsum(self.counts)
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)
        self.place = np.arange(len(self.words)) - np.repeat(self.ends - self.counts, self.counts)
        self.left = np.repeat(self.ends, self.counts) - np.arange(len(self.words))

    def blocks(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """(starts of runs of ``block`` words, their keys of 48 bits)."""
        starts = np.flatnonzero(self.left >= block)
        return starts, _runs(self.words, block)[starts] >> np.uint64(16)

    def windows(self, block: int, window: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, keys, further bits of the keys) of the windows that hold a run which ``shared`` marks."""
        hits = np.zeros(len(self.words) + 1, np.int64)
        starts, keys = self.blocks(block)
        distinct, inverse = np.unique(keys, return_inverse=True)
        hits[starts + 1] = shared[inverse]
        hits = np.cumsum(hits)
        starts = np.flatnonzero(self.left >= window)
        starts = starts[hits[starts + window - block + 1] > hits[starts]]
        checks = _runs(mix(self.words), window, _STEP ^ 0x5A5A)[starts] >> np.uint64(32)
        return starts, _runs(self.words, window)[starts], checks.astype("<u4")


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of sorted integers, one byte plane after the other, which compresses well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _values(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def _parts(keys: np.ndarray, bits: int, parts: int) -> Iterator[tuple[int, slice]]:
    """The slices of sorted keys that belong to each part of the index."""
    edges = np.searchsorted(keys, [np.uint64((p << bits) // parts) for p in range(parts)] + [np.uint64((1 << bits) - 1)], "left")
    edges[-1] = len(keys)
    return ((p, slice(a, b)) for p, (a, b) in enumerate(zip(edges, edges[1:])) if a < b)


def _asked(rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                    ["part", "grp", "keys", "more"])


def _answered(table: pa.Table, stage: int, bits: np.ndarray, sizes: list[int]) -> pa.Table:
    ends = np.cumsum(sizes)
    packed = [np.packbits(bits[e - s:e]).tobytes() for s, e in zip(sizes, ends)]
    return pa.table([table["grp"], table["part"], pa.array([stage] * len(sizes), pa.int32()), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())],
                    ["grp", "part", "stage", "n", "bits"])


def _shared_blocks(table: pa.Table) -> pa.Table:
    """For each key asked: is it the content of a block, and does it occur twice?"""
    keys = [_values(k, 6) for k in table["keys"].to_pylist()]
    flags = [np.unpackbits(np.frombuffer(m, np.uint8))[:2 * len(k)].reshape(2, -1) for k, m in zip(keys, table["more"].to_pylist())]
    sizes = [len(k) for k in keys]
    keys, (block, twice) = np.concatenate(keys), np.concatenate(flags, axis=1)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    count = np.diff(np.append(first, len(keys)))
    shared = np.maximum.reduceat(block[order], first) & ((count > 1) | (np.maximum.reduceat(twice[order], first) > 0))
    bits = np.empty(len(keys), bool)
    bits[order] = np.repeat(shared, count)
    return _answered(table, 1, bits, sizes)


def _earlier_windows(table: pa.Table) -> pa.Table:
    """For each window asked: does a document of another group with a lower id hold it?"""
    keys, checks, docs = [], [], []
    for key, more in zip(table["keys"].to_pylist(), table["more"].to_pylist()):
        keys.append(_values(key, 8))
        n = len(keys[-1])
        checks.append(np.frombuffer(more, "<u4", n))
        docs.append(_values(more[4 * n:], 8).view(np.int64))
    sizes = [len(k) for k in keys]
    keys, checks, docs = map(np.concatenate, (keys, checks, docs))
    order = np.lexsort((docs, checks, keys))
    new = np.append(True, (keys[order][1:] != keys[order][:-1]) | (checks[order][1:] != checks[order][:-1]))
    first = np.flatnonzero(new)
    lowest = np.repeat(docs[order][first], np.diff(np.append(first, len(order))))
    bits = np.empty(len(order), bool)
    bits[order] = docs[order] > lowest
    return _answered(table, 2, bits, sizes)


def _bits(answers: pa.Table, stage: int) -> np.ndarray:
    """The answers to all keys of a group, in the order of the keys."""
    rows = sorted((p, n, b) for p, s, n, b in zip(*(answers[c].to_pylist() for c in ("part", "stage", "n", "bits"))) if s == stage)
    return np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for _, n, b in rows)])


def without_earlier_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW,
                            group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``docs``; ``kept`` holds the remaining words, joined by one space, in UTF-8.

    A word goes if a window of ``window`` words around it also starts earlier:
    at a lower place of the same row, or in a row with a lower id.  Windows are
    judged on the input.  Rows with equal ids are not earlier than each other,
    and rows without an id come after all others.  Null texts have no words.
    """
    block = window // 2
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    size = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    groups = size // group_bytes + 1
    rows = docs.select(F.pmod(F.xxhash64(id_column, text_column), F.lit(groups)).cast("int").alias("grp"),
                       F.col(id_column).cast("bigint").alias("doc_id"), text.alias("text"))

    def ask_blocks(key: tuple, table: pa.Table) -> pa.Table:
        group = _Group(table)
        starts, keys = group.blocks(block)
        distinct, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        aligned = np.zeros(len(distinct), bool)
        aligned[inverse[group.place[starts] % block == 0]] = True
        return _asked([(p, key[0].as_py(), _planes(distinct[s], 6), np.packbits(np.concatenate([aligned[s], counts[s] > 1])).tobytes())
                       for p, s in _parts(distinct, 48, groups)])

    def ask_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(table)
        starts, keys, checks = group.windows(block, window, _bits(answers, 1))
        first, _ = _distinct(keys, checks)
        keys, checks, lowest = keys[first], checks[first], group.order[group.doc[starts[first]]].view(np.uint64)
        return _asked([(p, key[0].as_py(), _planes(keys[s], 8), checks[s].tobytes() + _planes(lowest[s], 8)) for p, s in _parts(keys, 64, groups)])

    def remove(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(table)
        starts, keys, checks = group.windows(block, window, _bits(answers, 1))
        first, number = _distinct(keys, checks)
        doc = group.doc[starts]
        lowest = group.order[doc[first]]
        later = _bits(answers, 2)[number] | (group.order[doc] > lowest[number])
        order = np.argsort(number, kind="stable")  # an earlier start in the same row
        again = (np.diff(number[order]) == 0) & (np.diff(doc[order]) == 0)
        later[order[1:][again]] = True
        change = np.zeros(len(group.words) + 1, np.int64)
        np.add.at(change, starts[later], 1)
        np.add.at(change, starts[later] + window, -1)
        stays = np.cumsum(change)[:-1] == 0
        out = []
        for text, end, n in zip(group.texts, group.ends.tolist(), group.counts.tolist()):
            mask = stays[end - n:end]
            out.append((n, n - int(mask.sum()), b" ".join(compress(text.split(), mask.tolist()))))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary()))]
        return pa.table([group.ids, *columns], ["doc_id", "n_words", "n_removed", "kept"])

    by_group = rows.groupBy("grp")
    shared = by_group.applyInArrow(ask_blocks, _ASKED).groupBy("part").applyInArrow(_shared_blocks, _ANSWERED)
    earlier = by_group.cogroup(shared.groupBy("grp")).applyInArrow(ask_windows, _ASKED).groupBy("part").applyInArrow(_earlier_windows, _ANSWERED)
    return by_group.cogroup(shared.unionAll(earlier).groupBy("grp")).applyInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept binary")
