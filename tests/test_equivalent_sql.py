"""Each job against its equivalent DuckDB SQL on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import os

import pytest

from prospect_spark import jobs
from prospect_spark.functions import names
from prospect_spark.operators import audit, delivery, enrichment, matching, qualification, reports, resolution, signals
from prospect_spark.sources import feeds, listings, registry

CASES = [
    ("feed_validate", jobs.feed_validate_job, feeds.FILE_VERDICTS_SQL),
    ("feed_union", jobs.feed_union_job, feeds.SOURCE_UNION_SQL),
    ("feed_ingest", jobs.feed_ingest_job, feeds.UPSERTED_OFFERS_SQL),
    ("normalize_names", jobs.normalize_names_job, names.NAME_KEYS_SQL),
    ("lead_candidates", jobs.lead_candidates_job, qualification.FRESH_COMPANIES_SQL),
    ("lead_rollup", jobs.lead_rollup_job, qualification.FRESH_ROLLUP_SQL),
    ("recent_delivery", jobs.recent_delivery_job, qualification.RECENT_DELIVERY_SQL),
    ("lead_decision", jobs.lead_decision_job, qualification.COMPANY_DECISIONS_SQL),
    ("lead_building", jobs.lead_building_job, qualification.TODAYS_LEADS_SQL),
    ("industry_exclusion", jobs.industry_exclusion_job, qualification.EXCLUDED_INDUSTRY_SQL),
    ("score_gate", jobs.score_gate_job, qualification.PASSING_SCORES_SQL),
    ("deliverable_leads", jobs.deliverable_leads_job, delivery.DELIVERABLE_LEADS_SQL),
    ("contact_fallback", jobs.contact_fallback_job, delivery.BEST_CONTACTS_SQL),
    ("lead_view", jobs.lead_view_job, delivery.LEAD_VIEWS_SQL),
    ("channel_routing", jobs.channel_routing_job, delivery.ROUTED_LEADS_SQL),
    ("lead_priority", jobs.lead_priority_job, delivery.LEAD_RANKS_SQL),
    ("section_numbering", jobs.section_numbering_job, delivery.SECTION_ORDINALS_SQL),
    ("crm_sync_plan", jobs.crm_sync_plan_job, delivery.CRM_ACTIONS_SQL),
    ("daily_spend", jobs.daily_spend_job, reports.DAILY_SPEND_SQL),
    ("monthly_usage", jobs.monthly_usage_job, reports.MONTHLY_USAGE_SQL),
    ("stage_counters", jobs.stage_counters_job, reports.STAGE_COUNTERS_SQL),
    ("delivery_funnel", jobs.delivery_funnel_job, reports.DELIVERY_FUNNEL_SQL),
    ("resolution_rate", jobs.resolution_rate_job, reports.RESOLUTION_RATE_SQL),
    ("score_distribution", jobs.score_distribution_job, reports.SCORE_BANDS_SQL),
    ("hiring_activity_daily", jobs.hiring_activity_daily_job, reports.HIRING_ACTIVITY_SQL),
    ("top_hiring_companies", jobs.top_hiring_companies_job, reports.TOP_HIRING_SQL),
    ("offer_projection", jobs.offer_projection_job, feeds.PROJECTED_OFFERS_SQL),
    ("offer_upsert", jobs.offer_upsert_job, feeds.BATCH_UPSERT_SQL),
    ("feed_scan", jobs.feed_scan_job, feeds.SCANNED_OFFERS_SQL),
    ("run_summary", jobs.run_summary_job, feeds.RUN_FOOTER_SQL),
    ("feed_quality_report", jobs.feed_quality_report_job, feeds.LANDING_QUALITY_SQL),
    ("unattached_offers", jobs.unattached_offers_job, matching.UNATTACHED_ORDER_SQL),
    ("match_by_tax_id", jobs.match_by_tax_id_job, matching.TAX_ID_LINKS_SQL),
    ("enrichment_backlog", jobs.enrichment_backlog_job, enrichment.ENRICHMENT_BACKLOG_SQL),
    ("snapshot_conform", jobs.snapshot_conform_job, enrichment.CONFORMED_COMPANIES_SQL),
    ("fill_from_feed_extras", jobs.fill_from_feed_extras_job, enrichment.FEED_EXTRAS_FILL_SQL),
    ("field_coverage", jobs.field_coverage_job, reports.FIELD_COVERAGE_SQL),
    ("listing_extract", jobs.listing_extract_job, listings.RECENT_LISTINGS_SQL),
    ("cache_upsert", jobs.cache_upsert_job, registry.RESPONSE_CACHE_SQL),
    ("cache_lookup", jobs.cache_lookup_job, registry.CACHE_STATES_SQL),
    ("flatten_search_results", jobs.flatten_search_results_job, registry.SEARCH_LISTS_SQL),
    ("crm_payload", jobs.crm_payload_job, delivery.CRM_BODIES_SQL),
    ("match_by_name", jobs.match_by_name_job, matching.NAME_LINKS_SQL),
    ("promote_provisional", jobs.promote_provisional_job, matching.PROMOTIONS_SQL),
    ("resolution_backlog", jobs.resolution_backlog_job, resolution.BACKLOG_ORDER_SQL),
    ("directory_candidates", jobs.directory_candidates_job, resolution.CANDIDATES_SQL),
    ("crm_duplicate_organisations", jobs.crm_duplicate_organisations_job, reports.CRM_DUPLICATES_SQL),
    ("feed_landing_delay", jobs.feed_landing_delay_job, reports.LANDING_DELAY_SQL),
    ("contact_identity_matches", jobs.contact_identity_matches_job, signals.CONTACT_MATCHES_SQL),
    ("hard_to_fill_vacancies", jobs.hard_to_fill_vacancies_job, signals.HARD_TO_FILL_SQL),
    ("lead_conversion", jobs.lead_conversion_job, signals.LEAD_CONVERSION_SQL),
    ("crm_retry_queue", jobs.crm_retry_queue_job, signals.CRM_RETRIES_SQL),
    ("state_audit", jobs.state_audit_job, audit.STATE_AUDIT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, data_dir, folder_name, name, job, sql):
    from tests.compare import assert_same

    folder = os.path.join(data_dir, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir), folder_name)
    if name in ("feed_union", "run_summary") and not _any_accepted(folder):
        # A landing with no accepted file at all must fail the job rather than return rows.
        with pytest.raises(Exception, match="no landed feed file was accepted"):
            job(spark, folder).collect()
        return
    assert_same(job(spark, folder), folder, sql)


def _any_accepted(folder: str) -> bool:
    from tests.compare import duckdb_rows

    _, rows = duckdb_rows(folder, f"SELECT bool_or(ok) FROM ({feeds.FILE_VERDICTS_SQL})")
    return bool(rows[0][0])
