"""Byte-level BPE from a file of ranks: encoding with offsets, and decoding.

Pre-tokenisation needs no regular expression.  Every character becomes one of
nine symbols, which already hold what the split rules look ahead for.  A
symbol is a function from the kind of token that is open before it to the kind
that is open after it.  Functions compose associatively, so blocks of a text
are composed side by side and then joined by a prefix scan, which gives the
token boundaries.  The slices between them are merged by rank, each distinct
slice once.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospect_spark.llm.text_arrays import CODE_POINTS, blocks, code_points

#: Slices that a task remembers.
REMEMBERED = 1_000_000
_COLUMNS = 256

# Kinds of open token: a run of letters, numbers, others or white space; a space that the next
# run takes along; an apostrophe that still takes one or two letters; nothing open.
_LETTERS, _NUMBERS, _OTHERS, _SPACES, _PREFIX, _ONE_MORE, _TWO_MORE, _NONE = range(8)
# Symbols: letter, number, other; apostrophe of a two- or three-letter ending; the last white space
# before a visible character, if a plain space or not; earlier white space; the end of a text.
_LETTER, _NUMBER, _OTHER, _SHORT_END, _LONG_END, _LAST_SPACE, _LAST_WHITE, _WHITE, _STOP = range(9)


def _step(kind: int, symbol: int) -> tuple[int, bool]:
    """The kind of token open after ``symbol``, and whether the symbol starts a token."""
    if kind in (_ONE_MORE, _TWO_MORE) and symbol == _LETTER:
        return (_NONE if kind == _ONE_MORE else _ONE_MORE), False
    if symbol in (_LETTER, _NUMBER, _OTHER, _SHORT_END, _LONG_END):
        run = min(symbol, _OTHER)
        if kind in (run, _PREFIX):
            return run, False
        return {_SHORT_END: _ONE_MORE, _LONG_END: _TWO_MORE}.get(symbol, run), True
    if symbol == _WHITE:
        return _SPACES, kind != _SPACES
    return (_PREFIX if symbol == _LAST_SPACE else _NONE), True


@lru_cache(maxsize=1)
def _machine() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Next kind and token start by [kind, symbol]; every composed function as a row of kinds; their composition."""
    steps = [[_step(k, s) for s in range(9)] for k in range(8)]
    after = np.array([[x[0] for x in row] for row in steps], np.uint8)
    starts = np.array([[x[1] for x in row] for row in steps], bool)
    functions = [tuple(range(8))] + [tuple(int(k) for k in after[:, s]) for s in range(9)]
    functions = list(dict.fromkeys(functions))
    index = {f: i for i, f in enumerate(functions)}
    for f in functions:  # grows until composition leads to nothing new
        for s in range(9):
            g = tuple(int(after[k, s]) for k in f)
            if g not in index:
                index[g] = len(functions)
                functions.append(g)
    then = np.array([[index[tuple(g[k] for k in f)] for g in functions] for f in functions], np.uint16)
    return after, starts, np.array(functions, np.uint8), then


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The symbol of each code point by the Unicode tables of tiktoken, whose version differs from Python's."""
    import tiktoken

    table = np.full(CODE_POINTS, _OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, CODE_POINTS)]))
    single_bytes = {bytes([i]): i for i in range(256)}
    for symbol, members in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_WHITE, r"\s+")):
        finder = tiktoken.Encoding("class", pat_str=members, mergeable_ranks=single_bytes, special_tokens={})
        table[list(map(ord, bytes(finder.encode_ordinary(everything)).decode()))] = symbol
    return table


def _symbols(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    out = _classes()[points]
    out[text_starts[1:] - 1] = _STOP
    visible = np.append(out[1:] < _WHITE, False)
    white = out == _WHITE
    quotes = np.flatnonzero(points == 0x27)
    out[white & visible] = _LAST_WHITE
    out[white & visible & (points == 0x20)] = _LAST_SPACE
    padded = np.append(points, [0, 0])
    one, two = padded[quotes + 1], padded[quotes + 2]
    out[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = _SHORT_END
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    out[quotes[long]] = _LONG_END
    return out


def token_boundaries(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions at which pre-tokens start, in texts as ``code_points`` gives them; each text's end counts as one."""
    after, starts, functions, then = _machine()
    symbols = _symbols(points, text_starts)
    n_rows = -(-len(symbols) // _COLUMNS)
    grid = np.full(n_rows * _COLUMNS, _STOP, np.uint8)
    grid[: len(symbols)] = symbols
    grid = np.ascontiguousarray(grid.reshape(n_rows, _COLUMNS).T)
    as_function = np.array([int(np.flatnonzero((functions == after[:, s]).all(axis=1))[0]) for s in range(9)], np.uint16)
    composed = np.zeros(n_rows, np.uint16)  # function 0 changes nothing
    for column in grid:
        composed = then[composed, as_function[column]]
    width = 1
    while width < n_rows:
        composed[width:] = then[composed[:-width], composed[width:]]
        width *= 2
    kinds = np.full(n_rows, _NONE, np.uint8)
    kinds[1:] = functions[composed[:-1], _NONE]
    found = np.empty(grid.shape, bool)
    for i, column in enumerate(grid):
        found[i] = starts[kinds, column]
        kinds = after[kinds, column]
    return np.flatnonzero(found.T.reshape(-1)[: len(symbols)])


class RankVocabulary:
    """Token bytes by rank, with merging of a pre-token's bytes in the order of ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int32)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])[:-1].astype(np.int64)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: of all neighbours that join to a token, the lowest rank joins first, the leftmost of equals."""
        ranks = self.ranks
        if (whole := ranks.get(piece)) is not None:
            return [whole]
        ends = list(range(1, len(piece) + 1))  # by a part's start: its end, 0 once it is joined to the left
        before = list(range(-1, len(piece) - 1))
        heap = [(r, i, i + 2) for i in range(len(piece) - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two parts has changed since
            ends[start], ends[middle] = end, 0
            if end < len(piece):
                before[end] = start
                if (r := ranks.get(piece[start:ends[end]])) is not None:
                    heapq.heappush(heap, (r, start, ends[end]))
            if (left := before[start]) >= 0 and (r := ranks.get(piece[left:end])) is not None:
                heapq.heappush(heap, (r, left, end))
        ids, start = [], 0
        while start < len(piece):
            ids.append(ranks[piece[start:ends[start]]])
            start = ends[start]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        points, text_starts = code_points(texts)
        cuts = token_boundaries(points, text_starts)
        joined = "\n".join([*texts, ""])
        edges = [*cuts.tolist(), len(joined)]
        slices = [joined[a:b] for a, b in zip(edges, edges[1:])]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        for piece in set(slices).difference(known):
            known[piece] = np.array(self.merge(piece.encode("utf-8", "surrogatepass")), "<i4").tobytes()
        first = np.searchsorted(cuts, text_starts).tolist()
        # The last slice of each text is the line feed that code_points adds.
        return [b"".join(map(known.__getitem__, slices[a:b - 1])) for a, b in zip(first, first[1:])]


def encode_texts(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids, offsets) of every row: token ids, and the byte of the text at which each token starts.

    A null or empty text has empty arrays.  Repeated rows and null ids give a
    row each; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = RankVocabulary(ranks_path)
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                rows = vocabulary.encode(texts)
                bounds = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])])
                ids = np.frombuffer(b"".join(rows), "<i4")
                ends = np.concatenate([[0], np.cumsum(vocabulary.lengths[ids], dtype=np.int64)])
                offsets = (ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds))).astype(np.int32)
                arrow_bounds = pa.array(bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.ListArray.from_arrays(arrow_bounds, pa.array(ids)),
                     pa.ListArray.from_arrays(arrow_bounds, pa.array(offsets))], ["doc_id", "ids", "offsets"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "doc_id bigint, ids array<int>, offsets array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, decoded): the bytes of each row's tokens, each put at its offset."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = RankVocabulary(ranks_path)
        for batch in batches:
            decoded = []
            for ids, offsets in zip(batch.column(1), batch.column(2)):
                tokens, at = ids.values.to_numpy(), offsets.values.to_numpy()
                lengths = vocabulary.lengths[tokens]
                size = int(at[-1] + lengths[-1]) if len(at) else 0
                source = np.repeat(vocabulary.starts[tokens] - at, lengths) + np.arange(size)
                decoded.append(vocabulary.bytes[source].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(decoded, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids", "offsets").mapInArrow(decode, "doc_id bigint, ids array<int>, decoded binary")
