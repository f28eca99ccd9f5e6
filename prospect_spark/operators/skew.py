"""Joins that stay balanced when one key holds a large share of the rows.

One employer can own a third of all offers.  A shuffle join on its company id
would send all of them to one task.  ``join_split_hot`` finds the hot keys from
a sample of the large side (a key can only be hot if it holds at least
``min_share`` of the rows, so there are at most ``1 / min_share`` of them),
joins the rows of those keys against a broadcast of the small side's matching
rows, and joins everything else with an ordinary shuffle join.  The broadcast
holds only the hot keys' rows of a per-key table, so its size is bounded by
the number of hot keys, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_share: float = 0.02, sample_fraction: float = 0.01, seed: int = 17) -> list:
    """Keys holding at least ``min_share`` of the rows, estimated from a sample (at most 1/min_share keys)."""
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=sample_fraction, seed=seed)
    counts = sample.groupBy(key).count()
    total = sample.count()
    if total == 0:
        return []
    threshold = max(1, int(total * min_share))
    limit = int(1 / min_share) + 1
    rows = counts.where(F.col("count") >= threshold).orderBy(F.col("count").desc()).limit(limit).collect()
    return [r[0] for r in rows]


def left_join_present(big: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """``big.join(small, key, "left")`` without moving the rows whose key is NULL, which would all meet in one task."""
    joined = big.where(F.col(key).isNotNull()).join(small, key, "left")
    absent = {f.name: F.lit(None).cast(f.dataType) for f in small.schema if f.name != key}
    return joined.unionByName(big.where(F.col(key).isNull()).withColumns(absent))


def join_split_hot(
    big: DataFrame, small: DataFrame, key: str, how: str = "inner", min_share: float = 0.02,
    sample_fraction: float = 0.01, hot: list | None = None,
) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` joined against a broadcast.

    ``small`` must have at most a few rows per key (a per-key table), and ``how``
    keeps ``big``'s rows (inner, left, left_semi or left_anti).  ``hot`` passes
    keys already found (several joins of one table on one key share them).
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if hot is None:
        hot = hot_keys(big, key, min_share, sample_fraction)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.where(is_hot).join(F.broadcast(small.where(is_hot)), key, how)
    cold_part = big.where(~is_hot | F.col(key).isNull()).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
