"""Enrichment runs that share a stored cache of registry answers.

Every run leaves its company table and its answer cache in a folder, and the
next one reads both: it asks the registries only for keys whose cached answer
is missing or too old.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospect_spark.operators import enrichment
from prospect_spark.schemas import REGISTRY_CACHE
from prospect_spark.sources import registry
from prospect_spark.sources.changes import changed_rows, with_changes
from prospect_spark.sources.tables import read_table, write_table

REGISTRIES = {"statistical": registry.STAT_SEARCH, "court": registry.COURT_EXTRACT}


def lookup_counts(lookups: DataFrame, as_of: datetime) -> DataFrame:
    """One row per registry: keys needed, and how each was answered."""
    names = lookups.sparkSession.createDataFrame(list(REGISTRIES.items()), "registry string, api string")
    asked = ~F.col("cached")
    counts = {"needed": F.col("identifier").isNotNull(), "cached": F.col("cached"), "found": asked & (F.col("status") == "ok"),
              "not_found": asked & (F.col("status") == "not_found"), "failed": asked & (F.col("status") == "error")}
    return names.join(lookups, "api", "left").groupBy("registry").agg(*[F.count_if(c).alias(n) for n, c in counts.items()]).select(
        F.lit(as_of.date()).alias("run_day"), "registry", *counts)


def cached_enrichment_runs(
    spark: SparkSession, companies: DataFrame, stored: DataFrame, responses: DataFrame, runs: list[datetime], ttl_days: int, work_dir: str
) -> DataFrame:
    """Enrich the companies once per time in ``runs``, starting with an empty cache; returns each run's lookups by registry."""
    cache = spark.createDataFrame([], REGISTRY_CACHE)
    out = None
    for number, as_of in enumerate(runs):
        folder = f"{work_dir}/run={number}"
        result = enrichment.enrich_companies(companies, stored, responses, cache, as_of, ttl_days)
        write_table(result.companies, folder, "companies")
        entries = changed_rows("registry_cache", registry.cache_entries(result.lookups))
        write_table(with_changes("registry_cache", cache, entries), folder, "registry_cache")
        companies, cache = (read_table(spark, folder, name) for name in ("companies", "registry_cache"))
        counts = lookup_counts(result.lookups, as_of)
        out = counts if out is None else out.unionByName(counts)
    return out
