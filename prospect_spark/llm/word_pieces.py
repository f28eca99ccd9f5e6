"""Encoding with a byte-level tokenizer, each distinct word once."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: Pre-tokenisation always splits before a single space that a visible character follows.
_WORD_START = re.compile(r" (?=\S)")
#: Encoded pieces that a worker remembers.
REMEMBERED = 600_000


def load_tokenizer(path: str):
    """The tokenizer of a .json file, on one thread: Spark runs a worker for each core already."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class PieceEncoder:
    """Cuts texts before each word, and has the tokenizer encode the pieces that it has not seen yet."""

    def __init__(self, tokenizer):
        self.tokenizer, self.known = tokenizer, {}

    def _encode(self, parts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(x.ids, "<i4").tobytes() for x in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text, as the tokenizer gives them for the whole text."""
        split = [_WORD_START.split(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*(s[1:] for s in split)).difference(self.known))
        self.known.update(zip(new, self._encode([" " + p for p in new])))
        heads = self._encode([s[0] for s in split])
        return [head + b"".join(map(self.known.__getitem__, s[1:])) for head, s in zip(heads, split)]


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process, so that later tasks find the pieces of earlier ones."""
    return PieceEncoder(load_tokenizer(path))
