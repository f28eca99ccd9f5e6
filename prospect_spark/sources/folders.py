"""Completion markers for folders that jobs write, on any Hadoop-compatible file system.

A job writes its tables into a fresh attempt folder and only then drops a
marker naming that attempt; readers trust marked attempts only.  Nothing is
ever overwritten or deleted, so a stopped job leaves at worst an unmarked
attempt folder that no reader looks at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MARKER_PREFIX = "_DONE_"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_attempt(folder: str) -> tuple[str, str]:
    """(attempt id, attempt folder) for one try at writing ``folder``."""
    attempt = uuid.uuid4().hex
    return attempt, f"{folder.rstrip('/')}/attempt={attempt}"


def mark_done(spark: SparkSession, folder: str, attempt: str) -> None:
    path, fs = _fs(spark, f"{folder.rstrip('/')}/{MARKER_PREFIX}{attempt}")
    fs.create(path, False).close()


def done_attempt(spark: SparkSession, folder: str) -> str | None:
    """The attempt folder of the earliest completed attempt, or None."""
    root, fs = _fs(spark, folder)
    if not fs.exists(root):
        return None
    marks = sorted(
        (s.getModificationTime(), s.getPath().getName()) for s in fs.listStatus(root)
        if s.getPath().getName().startswith(MARKER_PREFIX)
    )
    if not marks:
        return None
    return f"{folder.rstrip('/')}/attempt={marks[0][1][len(MARKER_PREFIX):]}"


def committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of ``batch=<id>`` sub-folders of ``folder`` that have a completed attempt, in order."""
    root, fs = _fs(spark, folder)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and done_attempt(spark, f"{folder.rstrip('/')}/{name}"):
            ids.append(int(name[len("batch="):]))
    return sorted(ids)


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def landing_stream(spark: SparkSession, schema, path: str, files_per_batch: int | None = None):
    """A file stream over a landing folder of Parquet files; a single landed file is
    streamed from its folder with a file-name filter."""
    p, fs = _fs(spark, path)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)
