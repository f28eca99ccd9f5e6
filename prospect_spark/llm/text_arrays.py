"""Words and hashes of many texts at once, as numpy arrays inside a task.

Texts are joined into one array of code points.  The hash of any slice comes
from prefix sums of ``coefficient(symbol) * BASE ** position`` modulo 2**64,
multiplied by the inverse power of its start, so a slice costs two look-ups.
The result does not depend on the process, so tasks can join on it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
CODE_POINTS = 0x110000
#: Characters that are handled at a time; a longer text is a block of its own.
BLOCK_CHARS = 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (BASE, BASE_INVERSE):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


class SliceHashes:
    """64-bit hashes of slices of one array of symbol coefficients."""

    def __init__(self, coefficients: np.ndarray):
        size = 1 << max(16, int(len(coefficients)).bit_length())
        power, self.inverse = _powers(size)
        self.sums = np.zeros(len(coefficients) + 1, np.uint64)
        np.cumsum(coefficients * power[: len(coefficients)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


@lru_cache(maxsize=1)
def _coefficients() -> np.ndarray:
    return mix(np.arange(1, CODE_POINTS + 1, dtype=np.uint64))


@lru_cache(maxsize=1)
def _alphanumeric() -> np.ndarray:
    return np.fromiter((chr(i).isalnum() for i in range(CODE_POINTS)), bool, CODE_POINTS)


@lru_cache(maxsize=1)
def _not_ascii_space() -> np.ndarray:
    table = np.ones(CODE_POINTS, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def blocks(texts: pa.Array | list, limit: int = BLOCK_CHARS) -> Iterator[tuple[int, list]]:
    """(index of the first text, texts) of consecutive blocks of about ``limit`` characters or bytes; null becomes ''."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py() if isinstance(text, pa.Scalar) else text
        text = "" if text is None else text
        if held and size + len(text) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


_SPACE = re.compile(rb"[ \t-\r]")


def pieces(text: bytes, limit: int = 1 << 20) -> Iterator[bytes]:
    """A long text in pieces of about ``limit`` bytes, cut before ASCII white space, so that no word is split."""
    at = 0
    while len(text) - at > limit and (cut := _SPACE.search(text, at + limit)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, each followed by a line feed, and where each text starts (one more entry at the end)."""
    joined = "\n".join([*texts, ""])
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4"), starts


def _words(points: np.ndarray, starts: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(points) + 1, np.int8)
    inside[1:] = is_word[points]
    edges = np.diff(inside)
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return SliceHashes(_coefficients()[points]).of(first, last), np.searchsorted(first, starts)


def plain_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased runs of letters and digits; text i has those from bounds[i] to bounds[i + 1]."""
    return _words(*code_points([t.lower() for t in texts]), _alphanumeric())


def spaced_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII white space with A-Z in lower case, and the bounds of each text's words."""
    points, starts = code_points(texts)
    return _words(np.where((points >= 65) & (points <= 90), points + 32, points), starts, _not_ascii_space())


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words that lie in one text, and the bounds of each text's runs."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    offsets = np.zeros(len(bounds), np.int64)
    np.cumsum(counts, out=offsets[1:])
    at = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], counts)
    return SliceHashes(words).of(at, at + width), offsets
