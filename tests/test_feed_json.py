"""Which texts count as valid free-form JSON of an offer."""

from __future__ import annotations

from pyspark.sql import functions as F

from prospect_spark.sources.feeds import extra_is_valid, feed_validate


def test_text_after_the_value_is_a_fault(spark):
    texts = {None: True, '{"a":1}': True, ' {"a":[1,2]} ': True, "3": True, '{"a":1} x': False, '{"a":1}}': False, "1,2": False, "{": False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "extra string").select("extra", extra_is_valid(F.col("extra")).alias("ok")).collect()
    assert {r.extra: r.ok for r in rows} == texts


def test_a_file_has_one_source(spark):
    rows = [("a", 0, "cbop"), ("a", 1, "cbop"), ("b", 0, "cbop"), ("b", 1, "olx"), ("c", 0, None), ("c", 1, "olx"), ("d", 0, "olx")]
    feed = spark.createDataFrame(rows, "feed_file string, offer_index bigint, source string").selectExpr(
        "*", "1L AS contract_version", "'x' AS external_id", "'y' AS company_name", "CAST(NULL AS string) AS extra")
    assert {r.feed_file: r.fault for r in feed_validate(feed).collect()} == {"a": None, "b": "source", "c": "source", "d": None}
