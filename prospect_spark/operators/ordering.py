"""Consecutive numbering and running sums in a total order, without a one-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
Here rows are range-partitioned on the sort key instead, so each range bucket
is numbered (or summed) on its own and a small table of per-bucket totals
supplies the offsets.  That table has one row per bucket, so broadcasting it
is bounded by the bucket count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospect_spark.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _ranged(df: DataFrame, order: list[Column | str], buckets: int | None) -> DataFrame:
    n = _bucket_count(df, buckets)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id is (partition << 33) + position within the
    # sorted partition, which is exactly (bucket, local rank - 1).
    tagged = ranged.withColumn("_pos", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_bucket", F.shiftright(F.col("_pos"), 33)).withColumn(
        "_local", F.col("_pos").bitwiseAND(F.lit(_LOW_BITS)) + 1
    )
    # Both the rows and the bucket totals must see the same partitioning.
    return cut_lineage(tagged.drop("_pos"))


def _exclusive_offsets(per_bucket: DataFrame, value: str) -> DataFrame:
    # One row per bucket: a window over it is bounded by the bucket count.
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.withColumn("_offset", F.coalesce(F.sum(value).over(w), F.lit(0).cast(per_bucket.schema[value].dataType)))


def with_sequence(
    df: DataFrame, order: list[Column | str], name: str = "seq", start: Column | int = 1, buckets: int | None = None
) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ``order`` (which must be a total order for a unique result)."""
    tagged = _ranged(df, order, buckets)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _exclusive_offsets(counts, "_n").select("_bucket", "_offset")
    start_col = F.lit(start) if isinstance(start, int) else start
    out = tagged.join(F.broadcast(offsets), "_bucket")
    out = out.withColumn(name, (start_col + F.col("_offset") + F.col("_local") - 1).cast("bigint"))
    return out.drop("_bucket", "_local", "_offset")


def with_running_sum(
    df: DataFrame, order: list[Column | str], value: str, name: str, exclusive: bool = True, buckets: int | None = None
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over earlier rows in ``order`` (or up to this row when not exclusive)."""
    tagged = _ranged(df, order, buckets)
    totals = tagged.groupBy("_bucket").agg(F.sum(value).alias("_total"))
    offsets = _exclusive_offsets(totals, "_total").select("_bucket", "_offset")
    frame_end = -1 if exclusive else Window.currentRow
    w = Window.partitionBy("_bucket").orderBy("_local").rowsBetween(Window.unboundedPreceding, frame_end)
    dtype = df.schema[value].dataType
    local = F.coalesce(F.sum(value).over(w), F.lit(0).cast(dtype))
    out = tagged.withColumn("_within", local).join(F.broadcast(offsets), "_bucket")
    out = out.withColumn(name, (F.col("_offset") + F.col("_within")).cast(dtype))
    return out.drop("_bucket", "_local", "_offset", "_within")
