"""Streaming upsert of landed feed files.

Landed files, or JSON documents, are read as a file stream.  Each micro-batch is
validated document by document and upserted into the stored offers.  A batch
writes only what it changes: the offers, the verdicts, and its landed rows.  The
changes since the last merge are laid over the stored offers when they are
read, and merged into them every ``merge_every`` batches.

A document may arrive in pieces.  When more rows of one arrive, its verdict is
revised on all its rows, and the offers that it touches are worked out again
from the rows of all accepted documents; a document that turns out faulty takes
its offers back.  Every offer carries its arrival ``(received_at, feed_file,
offer_index)``, and a landed row wins only over an older arrival, so the result
does not depend on how rows were grouped into batches.

A restart resumes from the stream checkpoint: a batch whose folder was
completely written is skipped; an unfinished one is recomputed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospect_spark.functions.values import ts
from prospect_spark.schemas import FEED_OFFERS, OFFER_KEY, STORED_OFFERS
from prospect_spark.session import cut_lineage
from prospect_spark.sources import export, feeds, folders
from prospect_spark.sources.changes import DELETED

ARRIVAL_COL = "last_arrival"
ARRIVAL_TYPE = "struct<received_at:timestamp,feed_file:string,offer_index:bigint>"


def upsert_with_arrival(state: DataFrame, accepted: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert offers of accepted documents into a state that records each key's last arrival."""
    arrival = F.struct("received_at", "feed_file", "offer_index")
    latest = feeds.latest_offers(accepted).withColumn(ARRIVAL_COL, arrival).drop(*feeds.ARRIVAL)
    s, b = state.alias("s"), latest.alias("b")
    joined = s.join(b, OFFER_KEY, "full_outer")
    newer = F.col("b.company_name").isNotNull() & (
        F.col(f"s.{ARRIVAL_COL}").isNull() | (F.col(f"b.{ARRIVAL_COL}") > F.col(f"s.{ARRIVAL_COL}"))
    )
    cols = []
    for name in [*(f.name for f in STORED_OFFERS.fields), ARRIVAL_COL]:
        if name in OFFER_KEY:
            cols.append(F.col(name))
        elif name == "ingested_at":
            cols.append(F.coalesce(F.col("s.ingested_at"), ts(as_of)).alias(name))
        elif name == "company_id":
            cols.append(F.col("s.company_id").alias(name))
        else:
            cols.append(F.when(newer, F.col(f"b.{name}")).otherwise(F.col(f"s.{name}")).alias(name))
    return joined.select(*cols)


def initial_state(stored: DataFrame) -> DataFrame:
    return stored.withColumn(ARRIVAL_COL, F.lit(None).cast(ARRIVAL_TYPE))


class FeedIngestStream:
    """Runs the streaming upsert; what each committed batch wrote lives under ``state_dir``.

    Each batch writes into a fresh attempt folder and then marks it complete; a
    replayed batch finds its mark and does nothing, and nothing is ever
    overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, stored: DataFrame, state_dir: str, as_of: datetime, merge_every: int = 50):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.as_of = as_of
        self.merge_every = merge_every
        self.initial = initial_state(stored)

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.state_dir}/state/batch={batch_id:012d}"

    def committed_batches(self) -> list[int]:
        return folders.committed_batches(self.spark, f"{self.state_dir}/state")

    def _read(self, name: str, batches: list[int]) -> DataFrame | None:
        paths = [f"{folders.done_attempt(self.spark, self._batch_dir(b))}/{name}.parquet" for b in batches]
        return self.spark.read.parquet(*paths) if paths else None

    def _base(self, batches: list[int]) -> tuple[DataFrame, DataFrame | None]:
        """The offers as last merged by ``batches``, and the changes since then."""
        merges = [i for i in range(len(batches)) if (i + 1) % self.merge_every == 0]
        base = self._read("offers", [batches[merges[-1]]]) if merges else self.initial
        later = batches[merges[-1] + 1:] if merges else batches
        return base, self._read("changes", later[-1:])

    def state(self, batch_id: int | None = None) -> DataFrame:
        """Offers after ``batch_id`` (default: the last committed batch)."""
        base, changes = self._base([b for b in self.committed_batches() if batch_id is None or b <= batch_id])
        return base if changes is None else _laid_over(base, changes)

    def landed(self) -> DataFrame | None:
        """All rows that arrived, as they arrived."""
        return self._read("landed", self.committed_batches())

    def verdicts(self) -> DataFrame | None:
        """The verdict of every document on all its rows so far."""
        found = self._read("verdicts", self.committed_batches())
        return None if found is None else _latest_verdicts(found)

    def rejections(self) -> DataFrame | None:
        """A warning for each rejected document, with its first fault."""
        verdicts = self.verdicts()
        return None if verdicts is None else feeds.rejection_warnings(verdicts)

    def process(self, landed: DataFrame, batch_id: int) -> None:
        """foreachBatch body: skip a committed batch, else work out what it changes and commit that."""
        done = self.committed_batches()
        if batch_id in done:
            return
        done = [b for b in done if b < batch_id]
        folder = self._batch_dir(batch_id)
        attempt, path = folders.new_attempt(folder)
        landed.write.parquet(f"{path}/landed.parquet")
        landed = self.spark.read.schema(landed.schema).parquet(f"{path}/landed.parquet")
        base, earlier = self._base(done)
        state = base if earlier is None else _laid_over(base, earlier)

        judged = self._read("verdicts", done)
        reopened = judged.select("feed_file").distinct().join(landed.select("feed_file"), "feed_file", "left_semi") if done else None
        if reopened is None or reopened.isEmpty():
            verdicts = cut_lineage(feeds.feed_validate(landed))
            accepted = feeds.accepted_rows(landed, verdicts)
            known = state.join(accepted.select(*OFFER_KEY), OFFER_KEY, "left_semi")
            changes = upsert_with_arrival(known, accepted, self.as_of).withColumn(DELETED, F.lit(False))
        else:
            log = self._read("landed", done).unionByName(landed)
            whole = log.join(landed.select("feed_file"), "feed_file", "left_semi")
            verdicts = cut_lineage(feeds.feed_validate(whole))
            current = _latest_verdicts(judged.unionByName(verdicts.withColumn("batch_id", F.lit(batch_id).cast("bigint"))))
            changes = self._worked_out_again(whole.select(*OFFER_KEY).distinct(), feeds.accepted_rows(log, current))
        if earlier is not None:
            changes = cut_lineage(changes)
            changes = changes.unionByName(earlier.join(changes.select(*OFFER_KEY), OFFER_KEY, "left_anti"))
        changes.write.parquet(f"{path}/changes.parquet")
        verdicts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(f"{path}/verdicts.parquet")
        if (len(done) + 1) % self.merge_every == 0:
            _laid_over(base, self.spark.read.parquet(f"{path}/changes.parquet")).write.parquet(f"{path}/offers.parquet")
        folders.mark_done(self.spark, folder, attempt)

    def _worked_out_again(self, keys: DataFrame, accepted: DataFrame) -> DataFrame:
        """Changes that bring the offers ``keys`` to what the stored offers and all ``accepted`` rows make of them."""
        keys = cut_lineage(keys.where(F.col("source").isNotNull() & F.col("external_id").isNotNull()))
        offers = cut_lineage(upsert_with_arrival(
            self.initial.join(keys, OFFER_KEY, "left_semi"), accepted.join(keys, OFFER_KEY, "left_semi"), self.as_of))
        gone = keys.join(offers.select(*OFFER_KEY), OFFER_KEY, "left_anti")
        return offers.withColumn(DELETED, F.lit(False)).unionByName(gone.withColumn(DELETED, F.lit(True)), allowMissingColumns=True)

    def run(self, landing_path: str, files_per_batch: int | None = None) -> None:
        """Process every landed Parquet file available now, then stop; safe to call again after a stop."""
        self._run(folders.landing_stream(self.spark, FEED_OFFERS, landing_path, files_per_batch))

    def run_documents(self, landing_path: str, files_per_batch: int | None = None) -> None:
        """The same for JSON documents, one file each, in folders named by ``received_at`` and ``feed_file``."""
        reader = self.spark.readStream.schema("value string, received_at timestamp, feed_file string").option("wholetext", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        self._run(export.offers_of_documents(reader.text(landing_path)))

    def _run(self, stream: DataFrame) -> None:
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def _laid_over(base: DataFrame, changes: DataFrame) -> DataFrame:
    kept = base.join(changes.select(*OFFER_KEY), OFFER_KEY, "left_anti")
    return kept.unionByName(changes.where(~F.col(DELETED)).drop(DELETED))


def _latest_verdicts(verdicts: DataFrame) -> DataFrame:
    latest = verdicts.groupBy("feed_file").agg(F.max_by(F.struct("ok", "fault", "fault_index"), "batch_id").alias("_v"))
    return latest.select("feed_file", "_v.*")
