"""Candidate duplicates among unconfirmed companies: names within one edit of each other.

Two normalised names are linked when they are equal or one insertion,
deletion or substitution apart.  Instead of comparing all pairs, every name
emits keys from its one-deletion neighbourhood:

* ``(name)`` as itself, and ``(name minus char i)`` as a deletion: a name equal
  to another's deletion is one insertion/deletion away;
* ``(name minus char i, i)``: two names sharing it differ only at position i.

Names sharing a key are linked to one representative of the key (a star, not
all pairs), so the edge count is linear in total name length even for a name
shared by many companies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospect_spark.functions.names import normalized_name
from prospect_spark.operators.components import connected_components
from prospect_spark.session import cut_lineage


def _neighbourhood(nodes: DataFrame) -> DataFrame:
    # The name with its i-th character removed, for every position i.
    deleted = F.expr(
        "transform(sequence(1, length(nn)), i -> named_struct('pos', i, 'v', concat(substring(nn, 1, i - 1), substring(nn, i + 1))))"
    )
    dels = nodes.select("id", "nn", F.explode(deleted).alias("d"))
    as_self = nodes.select("id", F.col("nn").alias("v"), F.lit("self").alias("role"))
    as_deletion = dels.select("id", F.col("d.v").alias("v"), F.lit("deletion").alias("role"))
    substitution = dels.select("id", F.concat(F.col("d.v"), F.lit("\u0000"), F.col("d.pos").cast("string")).alias("v"), F.lit("sub").alias("role"))
    return as_self.unionByName(as_deletion).unionByName(substitution)


def edit_one_edges(nodes: DataFrame) -> DataFrame:
    """Edges (src, dst) such that the connected components equal those of the edit-distance-1 graph."""
    keys = _neighbourhood(nodes)
    # Equal names and name-equals-deletion: link every member of a value group to its smallest
    # 'self' member; without a 'self' member, deletions alone prove nothing.
    plain = keys.where(F.col("role") != "sub")
    reps = plain.where(F.col("role") == "self").groupBy("v").agg(F.min("id").alias("rep"))
    star1 = plain.join(reps, "v").select(F.col("id").alias("src"), F.col("rep").alias("dst"))
    subs = keys.where(F.col("role") == "sub")
    sub_reps = subs.groupBy("v").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("n")).where("n > 1")
    star2 = subs.join(sub_reps, "v").select(F.col("id").alias("src"), F.col("rep").alias("dst"))
    edges = star1.unionByName(star2).where(F.col("src") != F.col("dst"))
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def fuzzy_name_clusters(companies: DataFrame) -> DataFrame:
    nodes = companies.where(F.col("nip_status").isin("pending", "unresolved")).select(
        "id", normalized_name(F.col("name")).alias("nn")
    ).where(F.col("nn") != "")
    nodes = cut_lineage(nodes)
    # Companies of equal names stand behind the lowest id, so each name emits its keys once.
    names = nodes.groupBy("nn").agg(F.min("id").alias("id"))
    labels = connected_components(edit_one_edges(names), "src", "dst")
    members = nodes.join(names.withColumnRenamed("id", "first_id"), "nn").join(
        labels.withColumnRenamed("node", "first_id"), "first_id", "left"
    ).select("id", F.coalesce("component", "first_id").alias("label"))
    sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    return members.join(sizes, "label").select(F.col("id").alias("company_id"), F.col("label").alias("cluster_id"), F.col("size").cast("bigint"))
