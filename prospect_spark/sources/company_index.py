"""A stored index of companies by tax id and by normalised name.

Matching a day's offers needs the owner of each tax id and the head of each
name.  The index keeps both in Parquet tables that are bucketed by their key,
so a look-up moves the offers' keys to the buckets and leaves the companies
where they are, and a company's name is normalised only when the company
changes.

The first part of an index holds all companies.  Each run adds a part with its
changes; a later part's entry for a company and key replaces an earlier one.
``rebuilt`` merges the parts of a long-lived index into one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospect_spark.functions.names import normalized_name
from prospect_spark.operators.matching import KnownCompanies
from prospect_spark.sources import folders

#: The tables of a part, and the column that each is bucketed by.
TABLE_KEYS = {"owners": "nip", "names": "nn"}
BUCKETS = 64


def _entries(companies: DataFrame, alive: bool) -> dict[str, DataFrame]:
    """(key, id, alive, has_nip) of each company in both tables; companies without the key have no entry."""
    rows = companies.select(
        "nip", normalized_name(F.col("name")).alias("nn"), "id", F.lit(alive).alias("alive"), F.col("nip").isNotNull().alias("has_nip"))
    present = {"owners": F.col("has_nip"), "names": F.col("nn") != ""}
    return {name: rows.where(present[name]).select(key, "id", "alive", "has_nip") for name, key in TABLE_KEYS.items()}


def _current(entries: DataFrame, key: str) -> DataFrame:
    """The entries that hold after all parts."""
    latest = entries.groupBy(key, "id").agg(F.max(F.struct("part", "alive", "has_nip")).alias("_last"))
    return latest.where("_last.alive").select(key, "id", "_last.has_nip")


class CompanyIndex:
    """The index in ``folder``; every part is complete or ignored, so a stopped job can add it again."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets

    @classmethod
    def build(cls, companies: DataFrame, folder: str, buckets: int = BUCKETS) -> CompanyIndex:
        """A new index of all ``companies``."""
        index = cls(companies.sparkSession, folder, buckets)
        index._add(0, _entries(companies, True), companies.agg(F.max("id").alias("high_id")))
        return index

    def _part(self, number: int) -> str:
        return f"{self.folder}/batch={number}"

    def _add(self, number: int, entries: dict[str, DataFrame], high_id: DataFrame) -> None:
        attempt, path = folders.new_attempt(self._part(number))
        for name, key in TABLE_KEYS.items():
            # One task writes each bucket, so a bucket is one file.
            writer = entries[name].repartition(self.buckets, key).write.bucketBy(self.buckets, key).sortBy(key)
            writer.option("path", f"{path}/{name}").saveAsTable(f"company_{name}_{attempt}", format="parquet")
        high_id.write.parquet(f"{path}/high_id")
        folders.mark_done(self.spark, self._part(number), attempt)

    def _paths(self) -> dict[int, str]:
        return {number: folders.done_attempt(self.spark, self._part(number)) for number in folders.committed_batches(self.spark, self.folder)}

    def _table(self, path: str, name: str) -> DataFrame:
        """A table of a part; a session that did not write it learns of its buckets first."""
        key, table = TABLE_KEYS[name], f"company_{name}_{path.rpartition('=')[2]}"
        if not self.spark.catalog.tableExists(table):
            location = f"{path}/{name}".replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {table} ({key} STRING, id BIGINT, alive BOOLEAN, has_nip BOOLEAN) USING parquet "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        return self.spark.table(table)

    def _found(self, name: str, wanted: DataFrame | None = None) -> DataFrame:
        """Current entries of a table, of the ``wanted`` keys only if given."""
        key, parts = TABLE_KEYS[name], []
        if wanted is not None:
            # As many partitions as buckets, or Spark would move the index to the partitions of the wanted keys.
            wanted = wanted.distinct().repartition(self.buckets, key)
        for number, path in self._paths().items():
            entries = self._table(path, name)
            entries = entries if wanted is None else entries.join(wanted, key, "left_semi")
            parts.append(entries.withColumn("part", F.lit(number)))
        return _current(reduce(DataFrame.unionByName, parts), key)

    def _high_id(self) -> DataFrame:
        return self.spark.read.parquet(*[f"{path}/high_id" for path in self._paths().values()]).agg(F.max("high_id").alias("high_id"))

    def known(self, offers: DataFrame) -> KnownCompanies:
        """Owners of the offers' tax ids, and heads of their names."""
        owners = self._found("owners", offers.select("nip").where(F.col("nip").isNotNull()))
        names = self._found("names", offers.select(normalized_name(F.col("company_name")).alias("nn")).where("nn != ''"))
        heads = names.groupBy("nn").agg(F.min("id").alias("head_id"), F.min_by("has_nip", "id").alias("head_has_nip"))
        return KnownCompanies(owners.select("nip", F.col("id").alias("owner_id")), heads, int(self._high_id().first()[0] or 0))

    def add_changes(self, run_id: int, stored: DataFrame, changes: DataFrame) -> None:
        """Add what a run changed in the ``stored`` companies; adding the same run again does nothing."""
        if run_id in self._paths():
            return
        before = _entries(stored.join(changes.select("id"), "id", "left_semi"), False)
        after = _entries(changes.where("not _deleted"), True)
        # An entry that a company keeps is in both; the living one wins.
        self._add(run_id, {name: before[name].unionByName(after[name]) for name in TABLE_KEYS}, changes.agg(F.max("id").alias("high_id")))

    def rebuilt(self, folder: str) -> CompanyIndex:
        """The same index in one part, in a new folder."""
        index = CompanyIndex(self.spark, folder, self.buckets)
        entries = {name: self._found(name).select(key, "id", F.lit(True).alias("alive"), "has_nip") for name, key in TABLE_KEYS.items()}
        index._add(max(self._paths()), entries, self._high_id())
        return index
