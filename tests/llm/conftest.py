"""Small tables of documents that the tests build."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, words int, _row string"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n_words))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Copies, near copies, shared passages, odd characters, nulls and repeated rows; all texts are made up."""
    base, passage = prose(1, 300), prose(2, 60)
    words = base.split(" ")
    near = " ".join("zz" if i % 40 == 7 else w for i, w in enumerate(words))
    rows = [(1, base), (2, base), (3, near), (4, prose(3, 200) + " " + passage + " " + prose(4, 50)),
            (5, passage + "\n" + prose(5, 20)), (6, None), (7, ""), (8, " \n\t "), (9, "é日本 <|endoftext|> it's  x"),
            (10, "ab" * 400), (11, prose(6, 9000)), (12, prose(7, 80)), (12, prose(7, 80)), (None, prose(8, 70)), (None, None)]
    return [(i, t, "en" if i != 9 else None, 7, "kept") for i, t in rows]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
