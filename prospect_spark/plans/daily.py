"""The daily run: landed feeds in; offers, companies, leads, digest, CRM plan and delivery log out.

Stages, each a DataFrame plan over the previous stage's tables:

ingest   validate landed files, upsert offers of accepted ones;
match    attach unattached offers to companies (tax id, name head, promotion, creation);
resolve  budgeted tax-id resolution of pending and unresolved companies;
enrich   fill company gaps from feed extras, statistical and court registries;
qualify  leads for companies with fresh offers, decided and appended;
deliver  route deliverable leads, number and render the digest, plan CRM actions,
         split messages and log deliveries;
merge    write the stored tables anew, with the day's changes.

Stored offers are partitioned by the day of their ingestion.  Once every
company with fresh offers has its lead, only offers without a company can still
become fresh, so the run notes when the oldest of them was ingested, and the
next run's qualify stage skips all earlier days.

``DailyRun`` writes what each stage changes in the stored tables into a stage
folder under a work folder in the cluster's shared checkpoint location.  The
next stage reads the stored tables with these changes laid over them, so a day
that touches one offer in a hundred rewrites the others only once, in the merge.
With a company index, the match looks up the tax ids and names of new offers
there instead of reading all companies, and the merge adds the day's changes.
An interrupted run restarts from the last complete stage.  A preview runs the
same stages but the merge, and leaves the lead and delivery tables as they were.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from prospect_spark.functions.values import ts
from prospect_spark.operators import delivery, enrichment, matching, qualification, reports
from prospect_spark.operators import messages
from prospect_spark.plans.resolution import resolve_tax_ids
from prospect_spark.schemas import MONEY, OFFER_KEY, TABLES
from prospect_spark.session import cut_lineage
from prospect_spark.settings import Settings
from prospect_spark.sources import feeds, folders, registry
from prospect_spark.sources.changes import KEYS as CHANGED_TABLES
from prospect_spark.sources.changes import OFFER_LINKS, change_feed, changed_rows, columns_of, later_over, linked_changes, merged_offers, with_changes, with_links
from prospect_spark.sources.company_index import CompanyIndex
from prospect_spark.sources.tables import INGESTED_ON, Snapshot, ingested_since, table_path

STATE_TABLES = ["stored_offers", "companies", "leads", "deliveries", "spend_log"]


class Tables:
    """Input tables given as DataFrames, with the same attribute access as a snapshot folder."""

    def __init__(self, tables: dict[str, DataFrame]):
        self._tables = dict(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._tables:
            raise AttributeError(name)
        return self._tables[name]


def _state(snap: Snapshot) -> dict[str, DataFrame]:
    return {name: getattr(snap, name).drop(INGESTED_ON) for name in STATE_TABLES}


def ingest(state: dict[str, DataFrame], feed: DataFrame, settings: Settings) -> tuple[dict[str, DataFrame], DataFrame]:
    """(changes, verdicts) of the landed feeds."""
    # Verdicts feed both the upsert and the run summary: computed once (one row per landed file).
    verdicts = cut_lineage(feeds.feed_validate(feed))
    latest = feeds.latest_offers(feeds.accepted_rows(feed, verdicts))
    offers = feeds.changed_offers(state["stored_offers"], latest, settings.as_of)
    return {"stored_offers": changed_rows("stored_offers", offers)}, verdicts


def match(state: dict[str, DataFrame], settings: Settings, id_floor: int = 0, index: CompanyIndex | None = None) -> dict[str, DataFrame]:
    # The links feed both the offers and the companies written by this stage: computed once.
    known = index.known(matching.unattached(state["stored_offers"])) if index else None
    result = matching.attach_offers(
        state["stored_offers"], state["companies"], settings.as_of, keep=cut_lineage, id_floor=id_floor, known=known
    )
    return {
        OFFER_LINKS: result.links,
        "companies": changed_rows("companies", result.changed_companies),
    }


def company_high_id(companies: DataFrame, marks: DataFrame) -> DataFrame:
    """One-row id mark: the highest company id ever issued (merged-away ids included)."""
    current = companies.agg(F.max("id").alias("high_id"))
    current = current.unionByName(marks.where(F.col("table_name") == "companies").select("high_id"))
    return current.agg(F.max("high_id").alias("high_id")).select(F.lit("companies").alias("table_name"), "high_id")


def resolve(
    state: dict[str, DataFrame], directory: DataFrame, cache: DataFrame, settings: Settings
) -> tuple[dict[str, DataFrame], DataFrame]:
    """(changes, outcomes) of the resolution; the next run reads today's answers from the directory cache."""
    r = resolve_tax_ids(
        state["companies"], state["stored_offers"], state["leads"], directory, cache, state["spend_log"], settings
    )
    changes = {"leads": changed_rows("leads", r.changed["leads"])}
    changes[OFFER_LINKS] = r.changed["stored_offers"].select(*OFFER_KEY, "company_id")
    changes["companies"] = changed_rows("companies", r.changed["companies"], deleted=r.merged.select(F.col("company_id").alias("id")))
    changes["spend_log"] = changed_rows("spend_log", r.spend)
    changes["directory_cache"] = changed_rows("directory_cache", r.fetched)
    return changes, r.outcomes


def enrich(state: dict[str, DataFrame], responses: DataFrame, cache: DataFrame, settings: Settings) -> tuple[dict[str, DataFrame], DataFrame]:
    """(changes, counters) of the enrichment; the next run finds today's answers in the registry cache."""
    # The filled rows feed both the company table and the counters written by this stage.
    # Each row carries a hash of its former values, which tells whether a value was filled.
    values = F.xxhash64(*columns_of("companies"))
    before = state["companies"].withColumn("_was", values)
    r = enrichment.enrich_companies(before, state["stored_offers"], responses, cache, settings.as_of, settings.cache_ttl_days)
    return {
        "companies": changed_rows("companies", r.companies.where(values != F.col("_was"))),
        "registry_cache": changed_rows("registry_cache", registry.cache_entries(r.lookups)),
    }, r.counters


def qualify(state: dict[str, DataFrame], settings: Settings) -> tuple[dict[str, DataFrame], DataFrame]:
    decisions = qualification.build_leads(
        state["companies"], state["stored_offers"], state["leads"], state["deliveries"], settings
    )
    new_leads = cut_lineage(qualification.append_leads(state["leads"], decisions, settings.run_id, settings.as_of))
    return {"leads": changed_rows("leads", new_leads)}, new_leads


def fresh_since(offers: DataFrame, as_of: datetime) -> DataFrame:
    """One row: when the oldest offer was ingested that may be fresh in a run after ``as_of``."""
    waiting = F.min(F.when(F.col("company_id").isNull(), F.col("ingested_at")))
    return offers.agg(F.least(waiting, ts(as_of)).alias("fresh_since"))


def summary_row(feed: DataFrame, verdicts: DataFrame, spend_log: DataFrame, warnings: DataFrame, settings: Settings) -> DataFrame:
    """One row per digest key: date, offers read per source, spend against the cap, warnings."""
    rows = feeds.distinct_offers(feeds.accepted_rows(feed, verdicts))
    counts = rows.agg(
        F.count_if(F.col("source") == "cbop").alias("cbop"), F.count_if(F.col("source") == "olx").alias("olx")
    )
    spent = reports.spend_on(spend_log, settings.run_day)
    warn = reports.warning_lines(warnings).agg(F.array_sort(F.collect_list("warning")).alias("warnings"))
    k = F.lit(1).alias("_k")
    one = counts.select("*", k).join(spent.select("*", k), "_k").join(warn.select("*", k), "_k")
    return one.select(
        F.lit(settings.run_day.isoformat()).alias("digest_key"), F.lit(settings.run_day.isoformat()).alias("date"),
        "cbop", "olx", "spent", F.lit(str(settings.daily_cap)).cast(MONEY).alias("cap"), "warnings",
    )


def deliver(state: dict[str, DataFrame], feed: DataFrame, verdicts: DataFrame, crm_orgs: DataFrame, crm_deals: DataFrame,
            settings: Settings, record: bool = True, outcomes: DataFrame | None = None, enriched: DataFrame | None = None) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    view = delivery.lead_view(state["leads"], state["companies"], state["stored_offers"])
    # Routed leads feed the digest, the CRM plan and the delivery log: computed once.
    routed = cut_lineage(delivery.route(view, settings.crm_enabled))
    numbered = delivery.section_numbering(routed)
    cards = cut_lineage(messages.render_lead_cards(numbered).withColumn("digest_key", F.lit(settings.run_day.isoformat())))
    warnings = cut_lineage(reports.run_warnings(verdicts, routed, outcomes, enriched))
    digests = cut_lineage(messages.assemble_digests(cards, summary_row(feed, verdicts, state["spend_log"], warnings, settings)))
    last_page = digests.agg(F.max("page")).first()[0]
    rejected = messages.rejection_pages(feeds.rejection_warnings(verdicts), settings.run_day.isoformat(), last_page + 1)
    digests = digests.unionByName(rejected)
    outbox = messages.split_messages(digests, "text", settings.max_message_bytes)
    crm_leads = state["leads"].join(
        routed.where("to_crm").select(F.col("lead_id").alias("id")), "id", "left_semi"
    )
    plan = cut_lineage(delivery.crm_sync_plan(crm_leads, state["companies"], crm_orgs, crm_deals))
    payload = delivery.crm_payload(crm_leads, state["companies"], settings.crm_source_label)
    bodies = delivery.crm_request_bodies(payload, dict(settings.crm_field_keys), settings.crm_stage_id)
    out = {"routed": cards, "digests": digests, "outbox": outbox, "crm_plan": plan, "crm_payload": payload,
           "crm_bodies": bodies, "warnings": warnings}
    if not record:
        out["new_deliveries"] = state["deliveries"].limit(0)
        return {}, out
    receipts = delivery.receipts_for(routed, plan)
    appended, _, leads = delivery.record_deliveries(state["leads"], state["deliveries"], receipts, settings.as_of)
    appended = cut_lineage(appended)
    out["new_deliveries"] = appended
    told = leads.join(appended.select(F.col("lead_id").alias("id")), "id", "left_semi")
    return {"deliveries": changed_rows("deliveries", appended), "leads": changed_rows("leads", told)}, out


STAGES = ["ingest", "match", "resolve", "enrich", "qualify", "deliver", "merge"]

#: Stored tables that each stage changes.
STAGE_CHANGES = {
    "ingest": ["stored_offers"],
    "match": [OFFER_LINKS, "companies"],
    "resolve": ["companies", OFFER_LINKS, "leads", "spend_log", "directory_cache"],
    "enrich": ["companies", "registry_cache"],
    "qualify": ["leads"],
    "deliver": ["leads", "deliveries"],
    "merge": [],
}
#: Tables that a stage writes as a whole.
STAGE_OUTPUTS = {
    "ingest": ["verdicts"],
    "match": ["id_marks"],
    "resolve": ["resolution"],
    "enrich": ["enrichment"],
    "qualify": ["new_leads", "offer_marks"],
    "deliver": ["routed", "digests", "outbox", "crm_plan", "crm_payload", "crm_bodies", "new_deliveries", "warnings"],
    "merge": [*STATE_TABLES, "directory_cache", "registry_cache"],
}

#: Figures of a run by the table they describe, taken while the table is written.
FIGURES = {
    "verdicts": {"accepted_files": "count_if(ok)", "rejected_files": "count_if(NOT ok)"},
    "resolution": {
        "resolved": "count_if(outcome = 'resolved')", "unresolved": "count_if(outcome = 'unresolved')", "skipped": "count_if(outcome = 'skipped')",
        "failed": "count_if(outcome = 'error')", "paid_rows": "coalesce(sum(paid_rows), 0)",
    },
    "new_leads": {"new_leads": "count(*)", "leads_new": "count_if(status = 'new')", "leads_suppressed": "count_if(status = 'suppressed')"},
    "routed": {"routed_leads": "count(*)"},
    "digests": {"digest_pages": "count(*)"},
    "outbox": {"message_parts": "count(*)"},
    "crm_plan": {"crm_actions": "count(*)"},
    "new_deliveries": {"new_deliveries": "count(*)"},
    "companies": {"companies": "count(*)"},
    "stored_offers": {"stored_offers": "count(*)"},
}


class DailyRun:
    """The daily run over the snapshot in ``root``, materialised stage by stage under ``work_dir``.

    Each stage reads the tables written by earlier stages, writes its own into
    a fresh attempt folder and marks it complete.  Running again with the same
    ``work_dir`` skips completed stages, so a stopped run resumes from the last
    complete stage and ends in the same state as an uninterrupted one.  With
    ``record=False`` (a preview) today's leads are decided for the digest and CRM
    plan, nothing counts as delivered, and ``state()`` has the tables as they were.
    ``index`` must cover the companies in ``root``.
    """

    def __init__(self, spark: SparkSession, root: str | Tables, settings: Settings, work_dir: str, record: bool = True,
                 stages: list[str] | None = None, index: CompanyIndex | None = None):
        self.spark = spark
        self.snap = Snapshot(spark, root) if isinstance(root, str) else root
        self.settings = settings
        self.work_dir = work_dir.rstrip("/")
        self.record = record
        self.index = index
        # A preview leaves no new state behind, so nothing is merged.
        self.stages = [s for s in STAGES if (record or s != "merge") and (stages is None or s in stages)]

    def _stage_folder(self, stage: str) -> str:
        return f"{self.work_dir}/{stage}"

    def completed(self) -> list[str]:
        return [s for s in self.stages if folders.done_attempt(self.spark, self._stage_folder(s))]

    def _written(self, name: str, outputs: dict[str, list[str]], upto: str | None) -> str | None:
        """The folder of the latest completed stage (up to ``upto``) that ``outputs`` lists for ``name``."""
        stages = self.stages if upto is None else self.stages[: self.stages.index(upto) + 1]
        for stage in reversed(stages):
            if name in outputs[stage]:
                attempt = folders.done_attempt(self.spark, self._stage_folder(stage))
                if attempt:
                    return attempt
        return None

    def _written_changes(self, name: str, upto: str | None = None) -> DataFrame | None:
        attempt = self._written(name, STAGE_CHANGES, upto)
        return self.spark.read.parquet(f"{attempt}/{name}.changes.parquet") if attempt else None

    def changes(self, name: str, upto: str | None = None) -> DataFrame | None:
        """Everything that the completed stages (up to ``upto``) changed in a stored table; None if no stage could."""
        changes = self._written_changes(name, upto)
        links = self._written_changes(OFFER_LINKS, upto) if name == "stored_offers" else None
        return changes if links is None else linked_changes(self.snap.stored_offers, changes, links)

    def table(self, name: str, upto: str | None = None) -> DataFrame:
        """A table as the completed stages (up to ``upto``) leave it, else the input."""
        attempt = self._written(name, STAGE_OUTPUTS, upto)
        if attempt:
            reader = self.spark.read.schema(TABLES[name]) if name in TABLES else self.spark.read
            return reader.parquet(f"{attempt}/{name}.parquet").drop(INGESTED_ON)
        changes = self._written_changes(name, upto) if name in CHANGED_TABLES else None
        stored = self._optional(name) if name == "registry_cache" else getattr(self.snap, name).drop(INGESTED_ON)
        links = self._written_changes(OFFER_LINKS, upto) if name == "stored_offers" else None
        if links is not None:
            # Both are joined before they are put together, as they are then already grouped by offer.
            stored, changes = with_links(stored, links), None if changes is None else with_links(changes, links)
        return stored if changes is None else with_changes(name, stored, changes)

    def _optional(self, name: str) -> DataFrame:
        """A table that only earlier runs write; empty if the input has none."""
        if isinstance(self.snap, Snapshot):
            found = folders.exists(self.spark, table_path(self.snap.root, name))
        else:
            found = name in self.snap._tables
        return getattr(self.snap, name) if found else self.spark.createDataFrame([], TABLES[name])

    def merged_offers(self) -> DataFrame:
        """The stored offers after the run, with the column that they are partitioned by."""
        return self.spark.read.schema(TABLES["stored_offers"]).parquet(f"{self._written('stored_offers', STAGE_OUTPUTS, None)}/stored_offers.parquet")

    def _fresh_offers(self) -> DataFrame:
        """The offers that can be fresh: those since the last run's mark, and all that this run changed."""
        since = self._optional("offer_marks").agg(F.min("fresh_since")).first()[0]
        if since is None:
            return self.table("stored_offers")
        stored, changes = ingested_since(self.snap.stored_offers, since), self.changes("stored_offers")
        return stored if changes is None else with_changes("stored_offers", stored, changes)

    def _state(self, before: str) -> dict[str, DataFrame]:
        prior = self.stages[self.stages.index(before) - 1] if self.stages.index(before) > 0 else None
        if prior is None:
            return _state(self.snap)
        return {name: self.table(name, prior) for name in STATE_TABLES}

    def _write(self, stage: str, changes: dict[str, DataFrame], tables: dict[str, DataFrame]) -> None:
        folder = self._stage_folder(stage)
        attempt, path = folders.new_attempt(folder)
        for name, rows in changes.items():
            earlier = self._written_changes(name)
            rows = rows if earlier is None else later_over(name, earlier, rows)
            rows.write.parquet(f"{path}/{name}.changes.parquet")
        observed = {}
        for name in STAGE_OUTPUTS[stage]:
            df = tables[name]
            if name in TABLES and name != "stored_offers":
                df = df.select(*[f.name for f in TABLES[name].fields])
            if name in FIGURES:
                observed[name] = Observation()
                df = df.observe(observed[name], *[F.expr(value).alias(figure) for figure, value in FIGURES[name].items()])
            writer = df.write
            if name == "stored_offers":
                writer = writer.partitionBy(INGESTED_ON)
            if name == "spend_log":
                # The spend log is read by day (today's spend against the cap): one folder per day.
                writer = writer.partitionBy("day")
            writer.parquet(f"{path}/{name}.parquet")
        figures = [(figure, int(value)) for o in observed.values() for figure, value in o.get.items()]
        self.spark.createDataFrame(figures, "figure string, value bigint").coalesce(1).write.parquet(f"{path}/figures.parquet")
        folders.mark_done(self.spark, folder, attempt)

    def _run_stage(self, stage: str) -> None:
        if stage == "merge":
            if self.index:
                self.index.add_changes(self.settings.run_id, self.snap.companies, self.changes("companies"))
            offers = merged_offers(self.snap.stored_offers, self._written_changes("stored_offers"), self._written_changes(OFFER_LINKS))
            return self._write(stage, {}, {name: offers if name == "stored_offers" else self.table(name) for name in STAGE_OUTPUTS[stage]})
        s, settings = self._state(stage), self.settings
        feed = self.snap.feed_offers
        if stage == "ingest":
            changes, verdicts = ingest(s, feed, settings)
            out = {"verdicts": verdicts}
        elif stage == "match":
            marks = self._optional("id_marks")
            floor = marks.agg(F.max("high_id")).first()[0]
            changes = match(s, settings, int(floor or 0), self.index)
            changes["companies"] = cut_lineage(changes["companies"])
            ids = s["companies"].select("id").unionByName(changes["companies"].select("id"))
            out = {"id_marks": company_high_id(ids, marks)}
        elif stage == "resolve":
            changes, outcomes = resolve(s, self.snap.directory_answers, self.snap.directory_cache, settings)
            out = {"resolution": outcomes}
        elif stage == "enrich":
            changes, counters = enrich(s, self.snap.registry_responses, self._optional("registry_cache"), settings)
            out = {"enrichment": counters}
        elif stage == "qualify":
            # Read for hot companies, leads and marks, which need few of the values: laid together once.
            s["stored_offers"] = cut_lineage(self._fresh_offers().select("company_id", "ingested_at", "position", "score"))
            changes, new_leads = qualify(s, settings)
            out = {"new_leads": new_leads, "offer_marks": fresh_since(s["stored_offers"], settings.as_of)}
        else:
            verdicts = self.table("verdicts")
            outcomes = self.table("resolution") if "resolve" in self.stages else None
            enriched = self.table("enrichment") if "enrich" in self.stages else None
            changes, out = deliver(
                s, feed, verdicts, self.snap.crm_orgs, self.snap.crm_deals, settings, self.record, outcomes, enriched
            )
        return self._write(stage, changes, out)

    def run(self, stop_after: str | None = None) -> "DailyRun":
        """Run the stages not yet complete, in order (optionally stopping after one)."""
        done = set(self.completed())
        for stage in self.stages:
            if stage not in done:
                self._run_stage(stage)
            if stage == stop_after:
                break
        return self

    def output(self, name: str) -> DataFrame:
        return self.table(name)

    def figures(self) -> DataFrame:
        """(figure, value) of all completed stages, which were counted while their tables were written."""
        attempts = [folders.done_attempt(self.spark, self._stage_folder(stage)) for stage in self.stages]
        return self.spark.read.schema("figure string, value bigint").parquet(*[f"{attempt}/figures.parquet" for attempt in attempts if attempt])

    def state(self) -> dict[str, DataFrame]:
        """Tables after the run; a preview leaves leads and deliveries as they were."""
        tables = {name: self.table(name) for name in STATE_TABLES}
        if not self.record:
            tables["leads"] = self.snap.leads
            tables["deliveries"] = self.snap.deliveries
        return tables


def run_changes(run: DailyRun) -> DataFrame:
    """What a run changed in offers, companies and leads: a change feed for copies of these tables."""
    parts = [change_feed(name, getattr(run.snap, name), run.changes(name)) for name in ("stored_offers", "companies", "leads")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


OVERVIEW = ["accepted_files", "rejected_files", "new_leads", "routed_leads", "digest_pages", "message_parts", "crm_actions", "new_deliveries",
            "companies", "stored_offers"]


def run_overview(run: DailyRun) -> DataFrame:
    """One row per output of the run with its row count, as a compact record of what the run did."""
    return run.figures().where(F.col("figure").isin(OVERVIEW)).select(F.col("figure").alias("output"), F.col("value").alias("n"))


REMOTE_TABLES = ["directory_answers", "registry_responses", "crm_orgs", "crm_deals"]


def run_record(run: DailyRun) -> DataFrame:
    """One row on a complete run: what it read, created, looked up, paid for and decided."""
    offers = feeds.distinct_offers(feeds.accepted_rows(run.snap.feed_offers, run.output("verdicts")))
    created = run.table("companies", "match").join(run.snap.companies, "id", "left_anti")
    counted = ["resolved", "unresolved", "skipped", "failed", "paid_rows", "leads_new", "leads_suppressed"]
    parts = [
        offers.agg(F.count_distinct("feed_file", "offer_index").alias("offers")),
        created.agg(F.count(F.lit(1)).alias("companies_created")),
        run.figures().agg(*[F.max(F.when(F.col("figure") == name, F.col("value"))).alias(name) for name in counted]),
    ]
    row = run.spark.range(1).select(F.lit(run.settings.run_day).alias("run_day"), F.lit(1).alias("_k"))
    for part in parts:
        row = row.join(part.withColumn("_k", F.lit(1)), "_k")
    return row.drop("_k")


def newly_attached(run: DailyRun) -> DataFrame:
    """Offers that a run attached to a company, and whether it created the company for them."""
    attached = run.snap.stored_offers.where(F.col("company_id").isNotNull())
    offers = run.changes("stored_offers", "match").where(F.col("company_id").isNotNull()).join(attached, OFFER_KEY, "left_anti")
    created = run.changes("companies", "match").select(F.col("id").alias("company_id"), (F.col("first_seen") == ts(run.settings.as_of)).alias("new_company"))
    return offers.join(created, "company_id").select(F.lit(run.settings.run_day).alias("run_day"), *OFFER_KEY, "company_id", "new_company")


def consecutive_runs(
    spark: SparkSession, snap: Snapshot, split_at: datetime, settings: Settings, work_dir: str, stages: list[str] | None = None,
    index: CompanyIndex | None = None,
) -> tuple[DailyRun, DailyRun]:
    """Two daily runs, the second a day later on the state that the first wrote.

    The first reads the feed rows received before ``split_at``, the second the
    others.  Offers, companies, leads, deliveries, spend and paid directory
    answers carry over, so no answer is paid for twice.
    """
    remote = {name: getattr(snap, name) for name in REMOTE_TABLES}
    early = F.col("received_at") < ts(split_at)
    before = {**_state(snap), "directory_cache": snap.directory_cache, "feed_offers": snap.feed_offers.where(early)}
    first = DailyRun(spark, Tables({**remote, **before}), settings, f"{work_dir}/day=1", stages=stages, index=index).run()
    carried = {name: first.output(name) for name in [*STATE_TABLES, "directory_cache", "registry_cache", "id_marks"]}
    next_day = settings.with_(as_of=settings.as_of + timedelta(days=1), run_id=settings.run_id + 1)
    carried["stored_offers"] = first.merged_offers()
    if "qualify" in first.stages:
        carried["offer_marks"] = first.output("offer_marks")
    later = {**carried, "feed_offers": snap.feed_offers.where(~early)}
    second = DailyRun(spark, Tables({**remote, **later}), next_day, f"{work_dir}/day=2", stages=stages, index=index).run()
    return first, second
