"""The company-name key against a word-by-word model of the suffix walk, on generated names."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prospect_spark.functions.names import ASCII_LETTERS, LEGAL_SUFFIXES, POLISH_LETTERS, normalized_name

FOLD = str.maketrans(POLISH_LETTERS, ASCII_LETTERS)


def model_key(name: str) -> str:
    s = name.replace("İ", "i").lower().translate(FOLD)
    s = re.sub(r"[^a-z0-9]+", " ", s).strip()
    words = s.split(" ") if s else []
    changed = True
    while changed:
        changed = False
        for suffix in LEGAL_SUFFIXES:
            tail = suffix.split(" ")
            if len(words) >= len(tail) and words[len(words) - len(tail):] == tail:
                words = words[: len(words) - len(tail)]
                changed = True
    return " ".join(words)


# Generated names mix ordinary words, legal-form pieces and punctuation.
WORDS = ["alfa", "Beta", "ŻÓŁW", "sp", "Sp.", "z", "o.o.", "S.A.", "spółka", "jawna", "k", "j", "a", "s", "c",
         "komandytowa", "akcyjna", "z o.o.", "Sp. k.", "-", "  ", "Müller", "İzmir", "2"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), min_size=0, max_size=7).map(" ".join), min_size=1, max_size=25))
def test_key_equals_word_model(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string").withColumn("key", normalized_name(F.col("name")))
    got = {r.name: r.key for r in df.collect()}
    for n in names:
        assert got[n] == model_key(n), n
