"""Connected components against a union-find model, and numbering in a session without a checkpoint folder."""

from __future__ import annotations

import random
import subprocess
import sys

from prospect_spark.operators.components import connected_components


def _model(links):
    top = {}

    def find(x):
        while top.setdefault(x, x) != x:
            x = top[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            a, b = find(a), find(b)
            top[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(top)}


def test_components_equal_a_union_find_model(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1100)]
    star = [(5000, 5001 + i) for i in range(300)]
    loose = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    links = chain + star + loose + [(7, 7), (9999, 9999), (None, 3), (4, None)]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    assert len({r.node for r in got}) == len(got)
    assert {r.node: r.component for r in got} == _model(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0


NUMBERING = """
from pyspark.sql import functions as F
from prospect_spark.operators.ordering import with_sequence
from prospect_spark.session import build_session
spark = build_session("local[4]", shuffle_partitions=8)
rows = with_sequence(spark.range(30000).withColumn("key", F.xxhash64("id")), ["key"], "seq")
got = rows.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).first()
assert tuple(got) == (1, 30000, 30000), got
"""


def test_numbering_is_right_without_a_checkpoint_folder():
    subprocess.run([sys.executable, "-c", NUMBERING], check=True, timeout=300)
