"""Batch jobs over a snapshot folder: each takes (spark, root) and returns a DataFrame.

``root`` holds one Parquet dataset per table (``feed_offers.parquet``,
``stored_offers.parquet``, ``companies.parquet``, ...).  Each job reads the
tables it needs with their declared schemas, applies the library's operators
with the documented default parameters (``prospect_spark.settings.DEFAULTS``)
and returns the result lazily.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospect_spark.functions.names import normalize_names
from prospect_spark.functions.values import has_text
from prospect_spark.operators import audit, delivery, enrichment, fuzzy, matching, planning, qualification, reports, resolution, scoring, signals
from prospect_spark.operators import messages as messages_ops
from prospect_spark.operators.ordering import with_sequence
from prospect_spark.plans import daily
from prospect_spark.plans.cached_enrichment import cached_enrichment_runs
from prospect_spark.plans.resolution import resolve_tax_ids, scan_and_bill
from prospect_spark.schemas import REGISTRY_CACHE
from prospect_spark.session import use_utc, work_folder
from prospect_spark.settings import DEFAULTS, Settings
from prospect_spark.sources import export, feeds, listings, registry
from prospect_spark.sources.company_index import CompanyIndex
from prospect_spark.sources.tables import Snapshot, read_table, table_path, write_table
from prospect_spark.streaming import ingest as stream_ingest
from prospect_spark.streaming import leads as stream_leads


def _open(spark: SparkSession, root: str) -> Snapshot:
    use_utc(spark)
    return Snapshot(spark, root)


# --- feeds -----------------------------------------------------------------


def feed_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed offers with the registry fields carried in ``extra``."""
    return feeds.feed_scan(_open(spark, root).feed_offers)


def feed_validate_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per landed feed file."""
    return feeds.feed_validate(_open(spark, root).feed_offers)


def offer_projection_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted landed offers mapped onto stored-offer columns."""
    projected = feeds.offer_projection(_open(spark, root).feed_offers)
    return projected.select("feed_file", "offer_index", "received_at", *[c for c in projected.columns if c not in (
        "feed_file", "offer_index", "received_at", "payload")])


def offer_upsert_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Upsert every well-formed landed offer, whatever its file's verdict."""
    snap = _open(spark, root)
    out = feeds.upsert_landed(snap.stored_offers, feeds.upsert_batch(snap.feed_offers), settings.as_of)
    return out.select(
        "source", "external_id", "nip", "company_name", "position", "phone", "email",
        "vacancies", "score", "ingested_at", "company_id",
    )


def feed_ingest_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Validate landed files and upsert offers of accepted ones."""
    snap = _open(spark, root)
    stored, _ = feeds.feed_ingest(snap.feed_offers, snap.stored_offers, settings.as_of)
    return stored.drop("payload")


def feed_union_job(spark: SparkSession, root: str) -> DataFrame:
    """Per landed source: files, accepted, rejected, offers read."""
    return feeds.feed_union(_open(spark, root).feed_offers)


def normalize_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Matching key of every landed company name."""
    return normalize_names(_open(spark, root).feed_offers, "company_name")


# --- matching --------------------------------------------------------------


def unattached_offers_job(spark: SparkSession, root: str) -> DataFrame:
    """Offers not yet attached to a company, numbered in the order the match takes them."""
    return matching.unattached_offers(_open(spark, root).stored_offers)


def match_by_tax_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Unattached offers with a tax id, linked to the company holding exactly that tax id."""
    snap = _open(spark, root)
    return matching.match_by_tax_id(snap.stored_offers, snap.companies)


def match_by_name_job(spark: SparkSession, root: str) -> DataFrame:
    """Unattached offers without a tax id, linked to the lowest-id company of the same name key."""
    snap = _open(spark, root)
    return matching.match_by_name(snap.stored_offers, snap.companies)


def promote_provisional_job(spark: SparkSession, root: str) -> DataFrame:
    """Existing companies without a tax id that the first unseen tax id of their name promotes."""
    snap = _open(spark, root)
    return matching.promote_provisional(snap.stored_offers, snap.companies)


def create_companies_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Companies the daily match creates for identities it cannot attach."""
    snap = _open(spark, root)
    result = matching.attach_offers(snap.stored_offers, snap.companies, settings.as_of)
    return result.created.select("id", "name", "nip", "nip_status", "first_seen", "last_seen")


def offer_matching_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The company each unattached offer is attached to by the daily match."""
    snap = _open(spark, root)
    return matching.attach_offers(snap.stored_offers, snap.companies, settings.as_of).links


# --- registries --------------------------------------------------------------


def flatten_search_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Directory search answers as ordered lists of court register numbers."""
    return registry.flatten_search_results(_open(spark, root).registry_responses)


def flatten_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Directory profiles, in any of their three attribute encodings, as one typed table."""
    return registry.flatten_profiles(_open(spark, root).registry_responses)


def flatten_xml_responses_job(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of statistical registry SOAP answers, each marked ok, not found or error."""
    return registry.flatten_xml_responses(_open(spark, root).registry_responses)


def statistical_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """One statistical registry report per tax id, with formatted address and field fallbacks."""
    return registry.statistical_reports(_open(spark, root).registry_responses)


def flatten_court_extracts_job(spark: SparkSession, root: str) -> DataFrame:
    """Board members and share capital from court register extracts."""
    return registry.flatten_court_extracts(_open(spark, root).registry_responses)


def cache_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """The response cache, written as a new snapshot: newest cacheable answer per (api, identifier); errors never cached."""
    folder = work_folder(spark, "response-cache")
    write_table(registry.cache_upsert(_open(spark, root).registry_responses), folder, "registry_cache")
    return read_table(spark, folder, "registry_cache")


def cache_lookup_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Cache state of the statistical and court lookups verified companies need."""
    snap = _open(spark, root)
    verified = snap.companies.where(F.col("nip_status") == "verified")
    keys = verified.where(F.col("nip").isNotNull()).select(
        F.lit(registry.STAT_SEARCH).alias("api"), F.col("nip").alias("identifier")
    ).unionByName(
        verified.where(has_text("krs")).select(F.lit(registry.COURT_EXTRACT).alias("api"), F.col("krs").alias("identifier"))
    )
    cache = registry.cache_upsert(snap.registry_responses)
    out = registry.cache_lookup(keys, cache, settings.as_of, settings.cache_ttl_days)
    return out.drop("payload")


# --- qualification -----------------------------------------------------------


def lead_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    """Companies with offers newer than their latest lead (or with no lead yet)."""
    snap = _open(spark, root)
    return qualification.lead_candidates(snap.companies, snap.stored_offers, snap.leads)


def lead_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct positions and top score of each company's fresh offers."""
    snap = _open(spark, root)
    return qualification.lead_rollup(snap.stored_offers, snap.leads, snap.companies)


def recent_delivery_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Whether each company had a successful delivery inside the suppression window."""
    snap = _open(spark, root)
    return qualification.recent_delivery(snap.leads, snap.deliveries, settings.as_of, settings.suppression_days)


def industry_exclusion_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The excluded industry prefix (staffing, rental) each company's main code starts with."""
    return qualification.industry_exclusion(_open(spark, root).companies, settings.excluded_pkd_prefixes)


def score_gate_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Whether each stored lead passes the score threshold (unscored passes)."""
    return qualification.score_gate(_open(spark, root).leads, settings.score_threshold)


def lead_decision_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Suppressed, qualified or unqualified, for each company with attached offers."""
    snap = _open(spark, root)
    return qualification.lead_decision(snap.companies, snap.stored_offers, snap.leads, snap.deliveries, settings)


def lead_building_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Today's lead decisions for companies with fresh offers."""
    snap = _open(spark, root)
    return qualification.build_leads(snap.companies, snap.stored_offers, snap.leads, snap.deliveries, settings)


# --- delivery ----------------------------------------------------------------


def deliverable_leads_job(spark: SparkSession, root: str) -> DataFrame:
    """New leads of any run that are qualified or belong to an unconfirmed company."""
    snap = _open(spark, root)
    return delivery.deliverable_leads(snap.leads, snap.companies).select(
        "lead_id", "company_id", "run_id", "qualified", "score", "company_name", "nip_status"
    )


def contact_fallback_job(spark: SparkSession, root: str) -> DataFrame:
    """Each company's best contacts: its own first, then field by field from its offers."""
    snap = _open(spark, root)
    return delivery.contact_fallback(snap.companies, snap.stored_offers)


def lead_view_job(spark: SparkSession, root: str) -> DataFrame:
    """The presentation row of every deliverable lead."""
    snap = _open(spark, root)
    view = delivery.lead_view(snap.leads, snap.companies, snap.stored_offers)
    return view.select(
        "lead_id", "company", "nip", "location", "employment", "phone", "email", "website", "url",
        "contact_person", "work_location", "positions", "score",
    )


def channel_routing_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Digest section and CRM flag of every deliverable lead."""
    snap = _open(spark, root)
    return delivery.channel_routing(snap.leads, snap.companies, snap.stored_offers, settings.crm_enabled)


def lead_priority_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivery rank of every deliverable lead: score, then company name, then lead id."""
    snap = _open(spark, root)
    return delivery.lead_priority(snap.leads, snap.companies)


def section_numbering_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Card numbers within each digest section, in priority order."""
    snap = _open(spark, root)
    routed = delivery.route(delivery.lead_view(snap.leads, snap.companies, snap.stored_offers), settings.crm_enabled)
    return delivery.section_numbering(routed).select("lead_id", "section", "ordinal")


def crm_payload_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Organisation, deal and note contents of every CRM-bound lead."""
    snap = _open(spark, root)
    return delivery.crm_payload(snap.leads, snap.companies, settings.crm_source_label)


def crm_sync_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Per CRM-bound lead: create organisation and deal, only a deal, or only a note."""
    snap = _open(spark, root)
    return delivery.crm_sync_plan(snap.leads, snap.companies, snap.crm_orgs, snap.crm_deals)


def message_outbox_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Stored offer payloads as outgoing messages, split under the byte limit."""
    stored = _open(spark, root).stored_offers.where(F.col("payload").isNotNull())
    messages = stored.select("source", "external_id", F.col("payload").alias("text"))
    out = messages_ops.split_messages(messages, "text", settings.max_message_bytes)
    return out.select("source", "external_id", "part", "parts", "text")


# --- reports -----------------------------------------------------------------


def daily_spend_job(spark: SparkSession, root: str) -> DataFrame:
    """Directory spend per day and api over the reporting window, zero-filled."""
    return reports.daily_spend(_open(spark, root).spend_log, date(2026, 4, 1), DEFAULTS.run_day)


def monthly_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Paid lookups and their cost per calendar month and api."""
    return reports.monthly_usage(_open(spark, root).spend_log)


def stage_counters_job(spark: SparkSession, root: str) -> DataFrame:
    """Qualification counters of every run."""
    return reports.stage_counters(_open(spark, root).leads)


def run_summary_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Footer figures of the run that closes the landing day before ``as_of``."""
    snap = _open(spark, root)
    run_day = settings.run_day - timedelta(days=1)
    return reports.run_summary(snap.feed_offers, snap.spend_log, run_day, settings.daily_cap)


def delivery_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """Funnel counts from stored offers to successful deliveries."""
    snap = _open(spark, root)
    return reports.delivery_funnel(snap.stored_offers, snap.companies, snap.leads, snap.deliveries)


def resolution_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Per source: companies that came with a tax id, were resolved later, or stayed unresolved."""
    snap = _open(spark, root)
    return reports.resolution_rate(snap.stored_offers, snap.companies)


def field_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill rate of each enrichment field among verified companies."""
    return reports.field_coverage(_open(spark, root).companies)


def score_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered leads per score band."""
    return reports.score_distribution(_open(spark, root).leads)


def hiring_activity_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored offers, hiring companies and vacancies per ingestion day and source."""
    return reports.hiring_activity_daily(_open(spark, root).stored_offers)


def top_hiring_companies_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The twenty companies with most offers ingested in the last thirty days."""
    snap = _open(spark, root)
    return reports.top_hiring_companies(snap.stored_offers, snap.companies, settings.as_of)


def approx_distinct_employers_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct employers per landing day and source."""
    return reports.approx_distinct_employers(_open(spark, root).feed_offers)


def approx_salary_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of the lower salary per location."""
    return reports.approx_salary_quantiles(_open(spark, root).stored_offers)


def crm_duplicate_organisations_job(spark: SparkSession, root: str) -> DataFrame:
    """CRM organisations that share a tax id once dashes and spaces are removed."""
    return reports.crm_duplicate_organisations(_open(spark, root).crm_orgs)


def feed_landing_delay_job(spark: SparkSession, root: str) -> DataFrame:
    """How late each day's feed files landed after their export."""
    return reports.feed_landing_delay(_open(spark, root).feed_offers)


def feed_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Landing quality per day and source: files, rows, repeats, re-sent offers, rejections."""
    return reports.feed_quality_report(_open(spark, root).feed_offers)


# --- enrichment --------------------------------------------------------------


def enrichment_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    """Verified companies with registry gaps and the registry that could fill them."""
    return enrichment.enrichment_backlog(_open(spark, root).companies)


def fill_from_feed_extras_job(spark: SparkSession, root: str) -> DataFrame:
    """Industry code, size, legal form and registration date filled from feed extras."""
    snap = _open(spark, root)
    out = enrichment.fill_from_feed_extras(snap.companies, snap.stored_offers)
    return out.select("id", "pkd_main", "company_size", "legal_form", "registered_since")


def enrich_from_statistical_job(spark: SparkSession, root: str) -> DataFrame:
    """Company gaps filled by tax id from statistical registry reports."""
    snap = _open(spark, root)
    out = enrichment.enrich_from_statistical(snap.companies, registry.statistical_reports(snap.registry_responses))
    return out.select("id", *enrichment.STATISTICAL_FIELDS, "enriched")


def enrich_from_court_job(spark: SparkSession, root: str) -> DataFrame:
    """Board and share capital filled by court register number."""
    snap = _open(spark, root)
    out = enrichment.enrich_from_court(snap.companies, enrichment.newest_extracts(snap.registry_responses))
    return out.select("id", "board_members", "share_capital", "enriched")


def snapshot_conform_job(spark: SparkSession, root: str) -> DataFrame:
    """Company snapshots of the older layout brought to the current one."""
    out = enrichment.conform_companies(_open(spark, root).companies)
    return out.select("id", "headcount", "share_capital", "registered_since")


# --- resolution --------------------------------------------------------------


def resolution_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    """Companies awaiting a confirmed tax id, in resolution order."""
    backlog = resolution.resolution_backlog(_open(spark, root).companies).select("id", "name", "nip_status")
    return with_sequence(backlog, ["id"], "seq")


def directory_candidates_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The first directory search hits of each company awaiting resolution."""
    snap = _open(spark, root)
    out = resolution.directory_candidates(snap.companies, snap.registry_responses, settings.max_candidates)
    return out.select("company_id", "rank", "krs")


def verify_candidates_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Resolution outcome per company from its candidates' profiles."""
    snap = _open(spark, root)
    candidates = resolution.directory_candidates(snap.companies, snap.registry_responses, settings.max_candidates)
    out = resolution.verify_candidates(candidates, resolution.profile_state(snap.registry_responses))
    return out.select("company_id", "outcome", "krs", "nip")


def lookup_billing_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Paid directory rows per awaiting company, each uncached lookup billed once."""
    snap = _open(spark, root)
    *_, billed = scan_and_bill(snap.companies, snap.directory_answers, snap.directory_cache, settings)
    return billed


def tax_id_resolution_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Outcome per awaiting company of one budgeted resolution run."""
    snap = _open(spark, root)
    result = resolve_tax_ids(
        snap.companies, snap.stored_offers, snap.leads, snap.directory_answers, snap.directory_cache,
        snap.spend_log, settings,
    )
    return result.outcomes


def company_enrichment_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Company table after feed extras, statistical and court registry fills; the answers are stored for the next run."""
    snap = _open(spark, root)
    folder = work_folder(spark, "company-enrichment")
    cache = spark.createDataFrame([], REGISTRY_CACHE)
    result = enrichment.enrich_companies(
        snap.companies, snap.stored_offers, snap.registry_responses, cache, settings.as_of, settings.cache_ttl_days)
    write_table(registry.cache_entries(result.lookups), folder, "registry_cache")
    return result.companies


def registry_cache_runs_job(
    spark: SparkSession, root: str, settings: Settings = DEFAULTS,
    runs: tuple[datetime, ...] = tuple(datetime(2026, m, d, tzinfo=timezone.utc) for m, d in ((7, 1), (7, 2), (10, 1))),
) -> DataFrame:
    """Three enrichment runs that share an answer cache: what each asks the registries, and what the cache saves."""
    snap = _open(spark, root)
    return cached_enrichment_runs(
        spark, snap.companies, snap.stored_offers, snap.registry_responses, list(runs), settings.cache_ttl_days, work_folder(spark, "cached-enrichment"))


# --- the daily run -------------------------------------------------------------


def daily_lead_run_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Every stage of the daily run, written stage by stage; one row per output with its size."""
    use_utc(spark)
    run = daily.DailyRun(spark, root, settings, work_folder(spark, "daily-run")).run()
    return daily.run_overview(run)


def daily_preview_run_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Today's digest messages and CRM actions, without touching leads or deliveries.

    One row per output item: kind 'digest' (name: page and part, content: the
    message) or 'crm' (name: lead id, content: the action as JSON).
    """
    use_utc(spark)
    run = daily.DailyRun(spark, root, settings, work_folder(spark, "daily-preview"), record=False).run()
    return _delivered_items(run.output("outbox"), run.output("crm_plan"))


def _delivered_items(outbox: DataFrame, crm_plan: DataFrame) -> DataFrame:
    digest = outbox.select(
        F.lit("digest").alias("kind"), F.format_string("%s page %d part %d", "digest_key", "page", "part").alias("name"),
        F.col("text").alias("content"),
    )
    crm = crm_plan.select(F.lit("crm").alias("kind"), F.col("lead_id").cast("string").alias("name"), F.to_json(F.struct(*crm_plan.columns)).alias("content"))
    return digest.unionByName(crm)


def resume_daily_run_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """A run stopped after the resolve stage and started again: the restart skips the
    finished stages and completes the rest; one row per output with its size."""
    use_utc(spark)
    folder = work_folder(spark, "daily-resume")
    daily.DailyRun(spark, root, settings, folder).run(stop_after="resolve")
    run = daily.DailyRun(spark, root, settings, folder).run()
    return daily.run_overview(run)


def run_warnings_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """What went wrong in today's run, counted per kind of warning."""
    use_utc(spark)
    run = daily.DailyRun(spark, root, settings, work_folder(spark, "run-warnings"), record=False).run()
    return run.output("warnings")


def run_changes_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """What the daily run changes in offers, companies and leads, for copies of these tables that follow it."""
    use_utc(spark)
    return daily.run_changes(daily.DailyRun(spark, root, settings, work_folder(spark, "run-changes")).run())


def consecutive_runs_job(
    spark: SparkSession, root: str, settings: Settings = DEFAULTS, split_at: datetime = datetime(2026, 6, 24, tzinfo=timezone.utc)
) -> DataFrame:
    """Two daily runs in a row, one row each: what is paid, suppressed and carried over between days."""
    runs = daily.consecutive_runs(spark, _open(spark, root), split_at, settings, work_folder(spark, "consecutive-runs"))
    first, second = [daily.run_record(run) for run in runs]
    return first.unionByName(second)


def indexed_matching_job(
    spark: SparkSession, root: str, settings: Settings = DEFAULTS, split_at: datetime = datetime(2026, 6, 24, tzinfo=timezone.utc)
) -> DataFrame:
    """The offers that two days in a row attach to companies, which each day finds through the stored company index."""
    snap, folder = _open(spark, root), work_folder(spark, "indexed-matching")
    index = CompanyIndex.build(snap.companies, f"{folder}/index")
    runs = daily.consecutive_runs(spark, snap, split_at, settings, folder, stages=["ingest", "match", "merge"], index=index)
    first, second = [daily.newly_attached(run) for run in runs]
    return first.unionByName(second)


def lead_delivery_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Everything one delivery sends and logs: digest messages, CRM actions and delivery rows.

    One row per item: kind 'digest', 'crm' or 'delivery' (name: lead id and channel, content: the log row as JSON).
    """
    snap = _open(spark, root)
    state = {name: getattr(snap, name) for name in daily.STATE_TABLES}
    verdicts = feeds.feed_validate(snap.feed_offers)
    _, out = daily.deliver(state, snap.feed_offers, verdicts, snap.crm_orgs, snap.crm_deals, settings, record=True)
    logged = out["new_deliveries"]
    rows = logged.select(
        F.lit("delivery").alias("kind"), F.concat_ws(" ", F.col("lead_id").cast("string"), "channel").alias("name"),
        F.to_json(F.struct(*logged.columns)).alias("content"),
    )
    return _delivered_items(out["outbox"], out["crm_plan"]).unionByName(rows)


def render_lead_cards_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """One digest card per routed lead."""
    snap = _open(spark, root)
    routed = delivery.route(delivery.lead_view(snap.leads, snap.companies, snap.stored_offers), settings.crm_enabled)
    cards = messages_ops.render_lead_cards(delivery.section_numbering(routed))
    return cards.where(F.col("card").isNotNull()).select("lead_id", "section", "ordinal", "card")


def assemble_digests_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Digest texts (header, sections, footer, warnings) per digest key and page."""
    snap = _open(spark, root)
    state = {name: getattr(snap, name) for name in daily.STATE_TABLES}
    verdicts = feeds.feed_validate(snap.feed_offers)
    _, out = daily.deliver(state, snap.feed_offers, verdicts, snap.crm_orgs, snap.crm_deals, settings, record=False)
    return out["digests"]


def fuzzy_name_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Unconfirmed companies whose names are within one edit, grouped into candidate clusters."""
    return fuzzy.fuzzy_name_clusters(_open(spark, root).companies)


def offer_score_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted scores for unscored (classifieds) offers from a model of scored ones."""
    stored = _open(spark, root).stored_offers
    model = scoring.train_offer_score(stored)
    return scoring.predict_offer_scores(model, stored)


# --- signals and checks of the stored state ---------------------------------------


def contact_identity_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Free tax id candidates: companies that share contacts with exactly one verified company."""
    snap = _open(spark, root)
    return signals.contact_identity_matches(snap.companies, snap.stored_offers)


def hard_to_fill_vacancies_job(spark: SparkSession, root: str) -> DataFrame:
    """Positions that a company keeps advertising anew over weeks."""
    snap = _open(spark, root)
    return signals.hard_to_fill_vacancies(snap.stored_offers, snap.companies)


def lead_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    """Won, lost and open deals of pushed leads, by score band and industry."""
    snap = _open(spark, root)
    return signals.lead_conversion(snap.leads, snap.deliveries, snap.crm_deals, snap.companies)


def crm_retry_queue_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered leads that should be in the CRM but never got there."""
    snap = _open(spark, root)
    return signals.crm_retry_queue(snap.leads, snap.companies, snap.deliveries)


def state_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows examined and broken per check of the stored state."""
    snap = _open(spark, root)
    return audit.state_audit(audit.checked_rows(snap.companies, snap.stored_offers, snap.leads, snap.deliveries))


def late_tax_ids_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Tax ids that offers gained after they were matched, whose companies still wait for a paid lookup."""
    snap = _open(spark, root)
    offers, _ = feeds.feed_ingest(snap.feed_offers, snap.stored_offers, settings.as_of)
    return signals.late_tax_ids(snap.companies, offers)


def offer_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every offer, and what changed in it."""
    snap = _open(spark, root)
    return feeds.offer_history(snap.feed_offers, snap.stored_offers)


def rolling_employers_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate employers over one and two weeks, from stored summaries of each day."""
    path = work_folder(spark, "employer-sketches")
    reports.employer_sketches(_open(spark, root).feed_offers).write.parquet(path)
    return reports.rolling_employers(spark.read.parquet(path))


def lead_policy_replay_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Leads that other score thresholds and suppression periods would have delivered since April."""
    snap = _open(spark, root)
    return planning.lead_policy_replay(
        snap.stored_offers, snap.companies, [40, 50, 60, 70], [7, 14, 30, 60, 90], date(2026, 4, 2), date(2026, 6, 15), settings.excluded_pkd_prefixes)


def resolution_calendar_job(
    spark: SparkSession, root: str, settings: Settings = DEFAULTS, caps: tuple[Decimal, ...] = (Decimal(10), Decimal(20), Decimal(50))
) -> DataFrame:
    """Days and money that the whole backlog of missing tax ids takes under different daily caps."""
    snap = _open(spark, root)
    *_, billed = scan_and_bill(snap.companies, snap.directory_answers, snap.directory_cache, settings)
    backlog = with_sequence(resolution.resolution_backlog(snap.companies).select("id"), ["id"], "seq")
    return planning.resolution_calendar(
        backlog, billed, list(caps), settings.cost_per_row, settings.reserve, 2 * settings.max_candidates, settings.run_day)


# --- scrapers and export -------------------------------------------------------


def listing_extract_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Recently fetched classifieds jobs as offers."""
    snap = _open(spark, root)
    return listings.listing_extract(snap.listing_jobs, snap.listing_employers, snap.listing_phones, settings.as_of)


def scored_offer_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed government-feed offers, with registry contacts, as feed offers."""
    snap = _open(spark, root)
    scored = feeds.distinct_offers(snap.feed_offers.where(F.col("source") == "cbop"))
    return listings.scored_offer_extract(scored, registry.statistical_reports(snap.registry_responses))


def feed_export_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Stored offers packed into version-1 feed documents, written as one file per source and shard."""
    folder = work_folder(spark, "feed-export") + "/documents"
    export.write_feed_documents(export.feed_documents(_open(spark, root).stored_offers, settings.as_of), folder)
    return export.exported_documents(spark, folder)


# --- streaming -------------------------------------------------------------------


def stream_feed_ingest_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Landed feed files streamed into the stored offers; the state after all files."""
    snap = _open(spark, root)
    stream = stream_ingest.FeedIngestStream(spark, snap.stored_offers, work_folder(spark, "feed-stream"), settings.as_of)
    stream.run(table_path(root, "feed_offers"))
    return stream.state().select(
        "source", "external_id", "nip", "company_name", "position", "phone", "email", "url", "vacancies",
        "score", "scraped_at", "company_id",
    )


def stream_daily_leads_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Landed feed files streamed through ingest, match, qualify and delivery; the leads it created."""
    snap = _open(spark, root)
    initial = {name: getattr(snap, name) for name in stream_leads.CARRIED}
    stream = stream_leads.DailyLeadsStream(
        spark, initial, snap.crm_orgs, snap.crm_deals, work_folder(spark, "lead-stream"), settings
    )
    stream.run(table_path(root, "feed_offers"))
    return stream.new_leads()


def apply_resolution_job(spark: SparkSession, root: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Statuses, tax ids and merge targets after applying resolution outcomes."""
    snap = _open(spark, root)
    candidates = resolution.directory_candidates(snap.companies, snap.registry_responses, settings.max_candidates)
    outcomes = resolution.verify_candidates(candidates, resolution.profile_state(snap.registry_responses))
    return resolution.apply_resolution(snap.companies, outcomes)
