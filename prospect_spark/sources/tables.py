"""Reading and writing table snapshots.

A snapshot folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Runs never overwrite a snapshot that may be read: each run writes a new folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospect_spark.functions.values import ts
from prospect_spark.schemas import OFFER_KEY, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a snapshot with its declared schema."""
    schema = TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


class Snapshot:
    """Lazy access to the tables of one snapshot folder: ``Snapshot(spark, root).companies``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


# Columns added after a table's first layout, with the value older snapshots get for them.
LATER_COLUMNS = {
    "companies": {"headcount": "", "share_capital": "", "registered_since": ""},
    "stored_offers": {"url": None, "contact_person": None, "work_location": None, "website": None},
}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bring a snapshot of ``name`` written under an older layout to the current schema.

    Missing later columns get their default ('' for company business columns,
    NULL for offer contact columns); companies' later columns that are NULL
    become ''.  Other values are kept exactly.  Applying it twice equals once.
    """
    schema = TABLES[name]
    defaults = LATER_COLUMNS.get(name, {})
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            col = F.col(field.name)
            if defaults.get(field.name) == "":
                col = F.coalesce(col, F.lit(""))
        else:
            col = F.lit(defaults.get(field.name))
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


#: The partition column of stored offers that a daily run has written.
INGESTED_ON = "ingested_on"


#: Offers of one day that are written to one file, by one task.
OFFERS_PER_FILE = 200_000


def by_ingestion_day(offers: DataFrame, sizes: DataFrame) -> DataFrame:
    """Offers with their partition column and ``_slice``, dealt so that a day is neither many small files nor one task's work.

    ``sizes`` has the ``ingested_at`` of about as many offers.  Rows of one offer stay together.
    """
    day = F.to_date("ingested_at").alias(INGESTED_ON)
    # One row per day.
    slices = sizes.groupBy(day).agg(F.ceil(F.count(F.lit(1)) / OFFERS_PER_FILE).alias("_slices"))
    dealt = offers.select("*", day).join(F.broadcast(slices), INGESTED_ON, "left")
    dealt = dealt.withColumn("_slice", F.pmod(F.xxhash64(*OFFER_KEY), F.coalesce("_slices", F.lit(1)))).drop("_slices")
    return dealt.repartition(INGESTED_ON, "_slice")


def ingested_since(offers: DataFrame, since: datetime) -> DataFrame:
    """Offers ingested at ``since`` or later; whole days are skipped if the table is partitioned by day."""
    if INGESTED_ON in offers.columns:
        offers = offers.where(F.col(INGESTED_ON) >= F.to_date(ts(since)))
    return offers.where(F.col("ingested_at") >= ts(since)).drop(INGESTED_ON)


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write one table into a snapshot folder that this run owns; returns its path."""
    path = table_path(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
