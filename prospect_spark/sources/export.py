"""Packing stored offers back into version-1 feed documents, and reading documents.

Export is the inverse of the feed reader: per source, offers sorted by
external id are cut into shards of a fixed size, and each shard becomes one
JSON document.  A shard is bounded, so no document grows with the data; the
hot employer only adds shards.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prospect_spark.operators.delivery import number_within
from prospect_spark.sources.feeds import (
    FEED_KEYS, accepted_rows, extra_is_valid, feed_validate, upsert_landed,
)

_OFFER_DOC = T.StructType(
    [
        T.StructField(key, T.LongType() if col in ("vacancies", "score") else T.DoubleType() if col.startswith("salary") else T.StringType())
        for col, key in FEED_KEYS if col != "extra"
    ]
    + [T.StructField("extra", T.VariantType())]
)

FEED_DOCUMENT = T.StructType(
    [
        T.StructField("contractVersion", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("exportedAt", T.StringType()),
        T.StructField("offers", T.ArrayType(_OFFER_DOC)),
    ]
)


def feed_documents(stored: DataFrame, as_of: datetime, shard_size: int = 1000) -> DataFrame:
    """One row per (source, shard): n_offers and the JSON document."""
    numbered = number_within(stored, ["source"], [F.col("external_id").asc()], "_n")
    numbered = numbered.withColumn("shard", F.floor((F.col("_n") - 1) / shard_size).cast("bigint"))
    extra = F.try_variant_get(F.try_parse_json(F.col("payload")), "$.extra", "variant")
    offer = F.struct(*[(extra if col == "extra" else F.col(col)).alias(key) for col, key in FEED_KEYS])
    grouped = numbered.groupBy("source", "shard").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("external_id").alias("k"), offer.alias("o"))),
            lambda a, b: F.when(a.getField("k") < b.getField("k"), -1).when(a.getField("k") > b.getField("k"), 1).otherwise(0),
        ).alias("_offers")
    )
    exported_at = as_of.strftime("%Y-%m-%dT%H:%M:%SZ")
    doc = F.struct(
        F.lit(1).alias("contractVersion"), F.col("source").alias("source"), F.lit(exported_at).alias("exportedAt"),
        F.transform(F.col("_offers"), lambda x: x.getField("o")).alias("offers"),
    )
    return grouped.select(
        "source", "shard", F.size("_offers").cast("bigint").alias("n_offers"),
        F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"),
    )


def write_feed_documents(documents: DataFrame, folder: str) -> None:
    """Write one text file per document, under ``source=<s>/shard=<n>/``."""
    per_doc = documents.repartition("source", "shard")
    per_doc.select("source", "shard", "document").write.partitionBy("source", "shard").text(folder)


def exported_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents written to ``folder``: source, shard, n_offers and the text."""
    docs = spark.read.schema("value string, source string, shard bigint").option("wholetext", True).text(folder)
    document = F.rtrim(F.col("value"), F.lit("\n"))
    n_offers = F.json_array_length(F.get_json_object(document, "$.offers")).cast("bigint")
    return docs.select("source", "shard", n_offers.alias("n_offers"), document.alias("document"))


def read_feed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read feed documents (one JSON document per file) as landed rows, one per offer.

    Unknown keys are ignored.  A document without offers, or one that is not
    valid JSON, gives one row without an ``offer_index``; ``readable`` tells
    the two apart.  A landing folder split by ``received_at`` and ``feed_file``
    names those itself; otherwise they are the file's time and path.
    """
    return offers_of_documents(spark.read.option("wholetext", True).text(path))


def offers_of_documents(files: DataFrame) -> DataFrame:
    """Landed rows of whole text files, read at once or as a stream."""
    named = {"feed_file": F.col("_metadata.file_path"), "received_at": F.col("_metadata.file_modification_time")}
    origin = [(F.col(c) if c in files.columns else at).alias(c) for c, at in named.items()]
    docs = files.select(*origin, extra_is_valid(F.col("value")).alias("readable"), "value")
    parsed = docs.withColumn("d", F.when(F.col("readable"), F.from_json("value", FEED_DOCUMENT))).drop("value")
    rows = parsed.select(
        "feed_file", "received_at", "readable", F.col("d.contractVersion").alias("contract_version"), F.col("d.source").alias("source"),
        F.col("d.exportedAt").alias("exported_at"), F.posexplode_outer("d.offers").alias("offer_index", "o"),
    )
    cols = [(F.to_json(F.col("o.extra")) if col == "extra" else F.col(f"o.{key}")).alias(col) for col, key in FEED_KEYS]
    return rows.select(
        "feed_file", F.col("offer_index").cast("bigint"), "contract_version", "source", "exported_at", "received_at", *cols, "readable"
    )


def ingest_documents(landed: DataFrame, stored: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Upsert the offers of accepted documents.  Returns (stored offers, log).

    ``landed``: rows of ``read_feed_documents``, materialised by the caller.
    The log has one row per document: its fault (NULL when accepted), offers
    read, and the distinct offers it brought that were new or already known,
    from the store or an accepted document that arrived earlier.
    """
    verdicts = feed_validate(landed).select("feed_file", "fault", "ok")
    accepted = accepted_rows(landed.drop("readable"), verdicts)
    key = ["source", "external_id"]
    arrivals = accepted.groupBy(*key).agg(F.min(F.struct("received_at", "feed_file")).alias("_first"))
    new = arrivals.join(stored.select(*key), key, "left_anti").groupBy(F.col("_first.feed_file").alias("feed_file")).agg(
        F.count(F.lit(1)).alias("new_offers")
    )
    read = accepted.groupBy("feed_file", *key).agg(F.count(F.lit(1)).alias("_n")).groupBy("feed_file").agg(
        F.sum("_n").alias("offers"), F.count(F.lit(1)).alias("_distinct")
    )
    log = verdicts.join(read, "feed_file", "left").join(new, "feed_file", "left").fillna(0, ["offers", "_distinct", "new_offers"])
    log = log.select("feed_file", "fault", "offers", "new_offers", (F.col("_distinct") - F.col("new_offers")).alias("updated_offers"))
    return upsert_landed(stored, accepted, as_of), log
