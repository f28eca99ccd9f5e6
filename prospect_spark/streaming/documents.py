"""The daily run on JSON feed documents that arrive as a stream.

Documents are ingested as they arrive; after the last one the other stages of
the daily run work on the offers that the stream left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospect_spark.operators.qualification import fresh_offers
from prospect_spark.plans import daily
from prospect_spark.schemas import OFFER_KEY
from prospect_spark.settings import Settings
from prospect_spark.sources.tables import Snapshot
from prospect_spark.streaming.ingest import ARRIVAL_COL, FeedIngestStream

CARRIED = ["companies", "leads", "deliveries", "spend_log", "directory_cache", *daily.REMOTE_TABLES]


def run_on_documents(
    spark: SparkSession, landing_path: str, snap: Snapshot, settings: Settings, work_dir: str, files_per_batch: int | None = None
) -> tuple[FeedIngestStream, daily.DailyRun]:
    """Ingest all documents in ``landing_path``, then match, resolve, enrich, qualify and deliver; safe to call again after a stop."""
    stream = FeedIngestStream(spark, snap.stored_offers, f"{work_dir}/documents", settings.as_of)
    stream.run_documents(landing_path, files_per_batch)
    tables = {name: getattr(snap, name) for name in CARRIED}
    tables |= {"stored_offers": stream.state().drop(ARRIVAL_COL), "feed_offers": stream.landed(), "verdicts": stream.verdicts()}
    stages = [s for s in daily.STAGES if s != "ingest"]
    return stream, daily.DailyRun(spark, daily.Tables(tables), settings, f"{work_dir}/stages", stages=stages).run()


def document_results(stream: FeedIngestStream, run: daily.DailyRun) -> DataFrame:
    """What each document brought: its fault, the offers whose current values are its own, and the leads those led to.

    A lead whose company has fresh offers of several documents counts for each.
    """
    current = stream.state().where(F.col(ARRIVAL_COL).isNotNull()).select(*OFFER_KEY, F.col(f"{ARRIVAL_COL}.feed_file").alias("feed_file"))
    fresh = fresh_offers(run.table("stored_offers", "enrich"), run.table("companies", "enrich"), run.table("leads", "enrich"))
    sources = fresh.select(*OFFER_KEY, "company_id").join(current, OFFER_KEY).select("feed_file", "company_id").distinct()
    leads = run.output("new_leads").select("id", "company_id").join(run.output("leads").select("id", "status"), "id")
    led = sources.join(leads, "company_id").groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col("status") == "delivered").alias("delivered"))
    counts = current.groupBy("feed_file").agg(F.count(F.lit(1)).alias("offers"))
    return stream.verdicts().select("feed_file", "fault").join(counts, "feed_file", "left").join(led, "feed_file", "left").fillna(
        0, ["offers", "leads", "delivered"])
