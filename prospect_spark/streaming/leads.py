"""Streaming daily leads: each micro-batch of landed feed files is ingested, matched,
qualified and delivered, with the state tables carried from batch to batch.

Matching is keyed by both tax id and name, and merges rekey history, so the
state does not fit a per-key state store.  It is kept in tables instead: a
batch writes what has changed since the stream began, and later ones read the
stored tables with these changes laid over them.  Batch ``b`` runs at ``as_of + b minutes`` with
run id ``run_id + b``, so a replayed batch produces exactly the same rows, and
freshness (offers newer than the latest lead), suppression (recent deliveries)
and rollover (new leads not yet delivered) carry across batches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospect_spark.plans import daily
from prospect_spark.schemas import FEED_OFFERS
from prospect_spark.settings import Settings
from prospect_spark.sources import folders
from prospect_spark.sources.changes import changed_rows, later_over, with_changes

CARRIED = ["stored_offers", "companies", "leads", "deliveries", "spend_log"]


class DailyLeadsStream:
    def __init__(self, spark: SparkSession, initial: dict[str, DataFrame], crm_orgs: DataFrame, crm_deals: DataFrame,
                 state_dir: str, settings: Settings):
        self.spark = spark
        self.initial = {name: initial[name] for name in CARRIED}
        self.crm_orgs, self.crm_deals = crm_orgs, crm_deals
        self.state_dir = state_dir.rstrip("/")
        self.settings = settings

    def _dir(self, batch_id: int) -> str:
        return f"{self.state_dir}/state/batch={batch_id:012d}"

    def committed_batches(self) -> list[int]:
        return folders.committed_batches(self.spark, f"{self.state_dir}/state")

    def state(self, before: int | None = None) -> dict[str, DataFrame]:
        done = [b for b in self.committed_batches() if before is None or b < before]
        if not done:
            return dict(self.initial)
        return {name: with_changes(name, self.initial[name], self._changes(name, done[-1])) for name in CARRIED}

    def _changes(self, name: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{folders.done_attempt(self.spark, self._dir(batch_id))}/{name}.changes.parquet")

    def batch_settings(self, batch_id: int) -> Settings:
        s = self.settings
        return s.with_(as_of=s.as_of + timedelta(minutes=batch_id), run_id=s.run_id + batch_id)

    def process(self, landed: DataFrame, batch_id: int) -> None:
        """foreachBatch body: the day's stages (without the remote-backed resolve and enrich)
        on this batch's landed rows and the previous batch's tables, materialised stage by stage."""
        if batch_id in self.committed_batches():
            return
        inputs = {**self.state(before=batch_id), "feed_offers": landed, "crm_orgs": self.crm_orgs, "crm_deals": self.crm_deals}
        folder = self._dir(batch_id)
        run = daily.DailyRun(
            self.spark, daily.Tables(inputs), self.batch_settings(batch_id), f"{folder}/stages",
            stages=["ingest", "match", "qualify", "deliver"],
        ).run()
        done = [b for b in self.committed_batches() if b < batch_id]
        attempt, path = folders.new_attempt(folder)
        for name in CARRIED:
            earlier = self._changes(name, done[-1]) if done else changed_rows(name, self.initial[name].limit(0))
            new = run.changes(name)
            changes = earlier if new is None else later_over(name, earlier, new)
            changes.write.parquet(f"{path}/{name}.changes.parquet")
        folders.mark_done(self.spark, folder, attempt)

    def run(self, landing_path: str, files_per_batch: int | None = None) -> None:
        stream = folders.landing_stream(self.spark, FEED_OFFERS, landing_path, files_per_batch)
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def new_leads(self) -> DataFrame:
        """Leads appended by the stream so far."""
        first_new = self.initial["leads"].agg(F.max("id")).first()[0] or 0
        return self.state()["leads"].where(F.col("id") > first_new)
