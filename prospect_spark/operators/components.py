"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospect_spark.session import cut_lineage


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("lowest"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every value that a link names; a component's name is its smallest node.

    Each round hangs all higher neighbours of a node on its lowest one, then
    each node and its lower neighbours on their lowest.  Long chains fold up in
    a logarithmic number of rounds, and no node's neighbours are ever collected.
    Links with a null end are left out; a node linked only to itself is its own component.
    """
    named = links.select(F.col(left).alias("node"), F.col(right).alias("other")).where("node is not null and other is not null")
    alone = named.where("node = other").select("node", F.col("node").alias("component"))
    down = named.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    down, before = cut_lineage(down.distinct()), None
    while True:
        both = down.unionAll(down.select("other", "node"))
        higher = both.join(_lowest_neighbour(both), "node").where("other > node")
        down = higher.select(F.col("other").alias("node"), F.least("node", "lowest").alias("other")).distinct()
        lower = down.join(_lowest_neighbour(down), "node")
        down = lower.select("node", F.col("lowest").alias("other")).unionAll(
            lower.where("other != lowest").select(F.col("other").alias("node"), F.col("lowest").alias("other")))
        down = cut_lineage(down.distinct())
        state = down.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    tops = down.select(F.col("other").alias("node"), F.col("other").alias("component"))
    members = down.select("node", F.col("other").alias("component"))
    return members.unionAll(tops).unionAll(alone).groupBy("node").agg(F.min("component").alias("component"))
