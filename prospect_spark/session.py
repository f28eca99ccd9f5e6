"""Spark session settings the library relies on, and lineage cutting.

All timestamps in the tables are UTC instants and every day boundary the jobs
compute is a UTC day, so the session time zone is pinned to UTC.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "prospect_spark",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the library's defaults; for tools and tests on one machine.

    On a cluster, pass your own session to the jobs instead and set
    ``spark.checkpoint.dir`` to a shared folder.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.setdefault("spark.driver.memory", "8g")
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Settings the jobs depend on: UTC day boundaries, and JSON with repeated keys
    read as valid (the last value wins), as the feed contract's decoder does."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a job's intermediate tables and stream checkpoints.

    It lives under the cluster's shared checkpoint folder.  Only a session in
    local mode with no checkpoint folder configured falls back to a fresh
    temporary folder on this machine.
    """
    base = checkpoint_dir(spark)
    if base:
        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"{name}-")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so that every later use sees the same rows in the same partitions.

    Long plans are cut here too: a lost executor recomputes from the
    checkpoint rather than from the raw feeds.  A session in local mode without
    a configured folder gets a fresh temporary one; on a cluster the job
    refuses to run without a shared folder, as numbering would go wrong.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir(df.sparkSession) or work_folder(df.sparkSession, "checkpoints"))
    return df.checkpoint(eager=True)
