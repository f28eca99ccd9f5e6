"""Turning companies with fresh offers into leads.

An attached offer is *fresh* when its company has no lead yet, or when it was
ingested strictly after the company's latest lead of any status (suppressed
and unqualified leads advance freshness too, so their offers are not
reconsidered).  Each company with fresh offers gets one lead per run: its
distinct positions, top score and a decision, first matching rule wins:

1. main industry code (dots removed) starts with an excluded prefix -> suppressed;
2. a successful delivery to any lead of the company inside the suppression window -> suppressed;
3. otherwise new, qualified when unscored or scored at least the threshold.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospect_spark.functions.values import has_text, ts
from prospect_spark.operators.ordering import with_sequence
from prospect_spark.operators.skew import join_split_hot
from prospect_spark.settings import DEFAULTS, Settings

SUPPRESSED, NEW = "suppressed", "new"
REASON_RECENT = "delivered recently"
REASON_AGENCY = "agency PKD "


def attached_offers(stored: DataFrame, companies: DataFrame, hot: list | None = None) -> DataFrame:
    """Stored offers whose company exists."""
    ids = companies.select(F.col("id").alias("company_id"))
    return join_split_hot(stored.where(F.col("company_id").isNotNull()), ids, "company_id", "left_semi", hot=hot)


def last_lead_times(leads: DataFrame) -> DataFrame:
    return leads.groupBy("company_id").agg(F.max("created_at").alias("last_lead_at"))


def fresh_offers(stored: DataFrame, companies: DataFrame, leads: DataFrame) -> DataFrame:
    """Attached offers ingested strictly after their company's latest lead (or with no lead at all)."""
    # One row per existing company with its latest lead; a single join with the offers, in which
    # the hot employer's offers meet their one row through a broadcast instead of one task.
    per_company = companies.select(F.col("id").alias("company_id")).join(last_lead_times(leads), "company_id", "left")
    offers = join_split_hot(stored.where(F.col("company_id").isNotNull()), per_company, "company_id", "inner")
    return offers.where(F.col("last_lead_at").isNull() | (F.col("ingested_at") > F.col("last_lead_at")))


def lead_candidates(companies: DataFrame, stored: DataFrame, leads: DataFrame) -> DataFrame:
    fresh = fresh_offers(stored, companies, leads)
    return fresh.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("fresh_offers"), F.max("last_lead_at").alias("last_lead_at")
    )


def rollup(offers: DataFrame) -> DataFrame:
    """Distinct non-empty positions (sorted by code point) and top score per company."""
    return offers.groupBy("company_id").agg(
        F.array_sort(F.collect_set(F.when(has_text("position"), F.col("position")))).alias("positions"),
        F.max("score").alias("score"),
    )


def lead_rollup(stored: DataFrame, leads: DataFrame, companies: DataFrame) -> DataFrame:
    return rollup(fresh_offers(stored, companies, leads))


def recent_delivery(leads: DataFrame, deliveries: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Per company with leads: a successful delivery strictly inside the window, and the latest one."""
    ok = deliveries.where(F.col("status") == "ok").select("lead_id", "delivered_at")
    start = ts(as_of - timedelta(days=days))
    per_company = leads.select(F.col("id").alias("lead_id"), "company_id").join(ok, "lead_id", "left")
    return per_company.groupBy("company_id").agg(
        F.coalesce(F.max(F.col("delivered_at") > start), F.lit(False)).alias("recent"),
        F.max("delivered_at").alias("last_ok_at"),
    )


def recently_delivered(leads: DataFrame, deliveries: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Companies with a successful delivery strictly after ``as_of - days``."""
    start = ts(as_of - timedelta(days=days))
    ok = deliveries.where((F.col("status") == "ok") & (F.col("delivered_at") > start)).select("lead_id")
    lead_company = leads.select(F.col("id").alias("lead_id"), "company_id")
    return lead_company.join(ok, "lead_id", "left_semi").select("company_id").distinct()


def excluded_prefix(pkd_main: Column, prefixes: tuple[str, ...]) -> Column:
    """First listed prefix the dot-less industry code starts with; NULL when none or no code."""
    code = F.replace(pkd_main, F.lit("."), F.lit(""))
    matches = [F.when(code.startswith(p), F.lit(p)) for p in prefixes if p]
    if not matches:
        return F.lit(None).cast("string")
    return F.when(pkd_main.isNotNull() & (pkd_main != ""), F.coalesce(*matches))


def industry_exclusion(companies: DataFrame, prefixes: tuple[str, ...] = DEFAULTS.excluded_pkd_prefixes) -> DataFrame:
    return companies.select("id", "pkd_main", excluded_prefix(F.col("pkd_main"), prefixes).alias("matched_prefix"))


def passes_score(score: Column, threshold: int) -> Column:
    return score.isNull() | (score >= threshold)


def score_gate(leads: DataFrame, threshold: int = DEFAULTS.score_threshold) -> DataFrame:
    return leads.select("id", "score", passes_score(F.col("score"), threshold).alias("passes"))


def decide(scored: DataFrame, companies: DataFrame, recent: DataFrame, settings: Settings) -> DataFrame:
    """Decision columns for (company_id, score, ...) rows."""
    pkd = companies.select(F.col("id").alias("company_id"), "pkd_main")
    flagged = recent.select("company_id", F.lit(True).alias("_recent"))
    rows = scored.join(pkd, "company_id", "left").join(flagged, "company_id", "left")
    prefix = excluded_prefix(F.col("pkd_main"), settings.excluded_pkd_prefixes)
    is_recent = F.coalesce(F.col("_recent"), F.lit(False))
    status = F.when(prefix.isNotNull() | is_recent, SUPPRESSED).otherwise(NEW)
    reason = (
        F.when(prefix.isNotNull(), F.concat(F.lit(REASON_AGENCY), F.col("pkd_main")))
        .when(is_recent, REASON_RECENT)
        .otherwise(F.lit(""))
    )
    qualified = F.when(status == SUPPRESSED, F.lit(False)).otherwise(passes_score(F.col("score"), settings.score_threshold))
    return rows.withColumn("status", status).withColumn("reason", reason).withColumn("qualified", qualified).drop(
        "pkd_main", "_recent"
    )


def lead_decision(
    companies: DataFrame, stored: DataFrame, leads: DataFrame, deliveries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decision per company with attached offers, scored over all of them."""
    scored = attached_offers(stored, companies).groupBy("company_id").agg(F.max("score").alias("score"))
    recent = recently_delivered(leads, deliveries, settings.as_of, settings.suppression_days)
    return decide(scored, companies, recent, settings).select("company_id", "score", "status", "qualified", "reason")


def build_leads(
    companies: DataFrame, stored: DataFrame, leads: DataFrame, deliveries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Today's lead decisions: companies with fresh offers, their positions and top fresh score."""
    rolled = rollup(fresh_offers(stored, companies, leads))
    recent = recently_delivered(leads, deliveries, settings.as_of, settings.suppression_days)
    return decide(rolled, companies, recent, settings).select(
        "company_id", "positions", "score", "qualified", "status", "reason"
    )


def append_leads(leads: DataFrame, decisions: DataFrame, run_id: int, as_of: datetime) -> DataFrame:
    """New lead rows for ``decisions``: ids continue after the highest lead id, in company id order."""
    top = leads.agg(F.max("id")).first()[0] or 0
    numbered = with_sequence(decisions, ["company_id"], "id", start=int(top) + 1)
    return numbered.select(
        "id", "company_id", F.lit(run_id).cast("bigint").alias("run_id"), "positions",
        F.col("score").cast("bigint").alias("score"), "qualified", "status", "reason",
        ts(as_of).alias("created_at"),
    )


# Equivalent SQL (DuckDB, tables as views; run time 2026-07-01T00:00:00Z, 30-day window,
# threshold 50, excluded prefixes 77 and 78) stating what the qualification jobs return.

_FRESH_OFFERS = """
WITH last_lead AS (SELECT company_id, max(created_at) AS last_lead_at FROM leads GROUP BY company_id),
fresh AS (
  SELECT o.*, l.last_lead_at FROM stored_offers o
  JOIN companies c ON c.id = o.company_id
  LEFT JOIN last_lead l ON l.company_id = o.company_id
  WHERE l.last_lead_at IS NULL OR o.ingested_at > l.last_lead_at
)"""

FRESH_COMPANIES_SQL = _FRESH_OFFERS + """
SELECT company_id, count(*) AS fresh_offers, max(last_lead_at) AS last_lead_at FROM fresh GROUP BY company_id
"""

FRESH_ROLLUP_SQL = _FRESH_OFFERS + """
SELECT company_id,
       coalesce(list_sort(list_distinct(list(position) FILTER (WHERE coalesce(position, '') <> ''))), []) AS positions,
       max(score) AS score
FROM fresh GROUP BY company_id
"""

RECENT_DELIVERY_SQL = """
SELECT l.company_id,
       coalesce(bool_or(d.delivered_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY), false) AS recent,
       max(d.delivered_at) AS last_ok_at
FROM leads l LEFT JOIN deliveries d ON d.lead_id = l.id AND d.status = 'ok'
GROUP BY l.company_id
"""

_DECISION = """
recent AS (
  SELECT DISTINCT l.company_id FROM leads l JOIN deliveries d ON d.lead_id = l.id
  WHERE d.status = 'ok' AND d.delivered_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY
), decided AS (
  SELECT s.*, c.pkd_main,
         replace(c.pkd_main, '.', '') LIKE '77%' OR replace(c.pkd_main, '.', '') LIKE '78%' AS agency,
         r.company_id IS NOT NULL AS is_recent
  FROM scored s JOIN companies c ON c.id = s.company_id LEFT JOIN recent r ON r.company_id = s.company_id
)"""

COMPANY_DECISIONS_SQL = """
WITH scored AS (
  SELECT o.company_id, max(o.score) AS score FROM stored_offers o JOIN companies c ON c.id = o.company_id
  GROUP BY o.company_id
), """ + _DECISION + """
SELECT company_id, score,
       CASE WHEN coalesce(agency, false) OR is_recent THEN 'suppressed' ELSE 'new' END AS status,
       CASE WHEN coalesce(agency, false) OR is_recent THEN false ELSE score IS NULL OR score >= 50 END AS qualified,
       CASE WHEN coalesce(agency, false) THEN 'agency PKD ' || pkd_main WHEN is_recent THEN 'delivered recently' ELSE '' END AS reason
FROM decided
"""

TODAYS_LEADS_SQL = _FRESH_OFFERS + """, scored AS (
  SELECT company_id,
         coalesce(list_sort(list_distinct(list(position) FILTER (WHERE coalesce(position, '') <> ''))), []) AS positions,
         max(score) AS score
  FROM fresh GROUP BY company_id
), """ + _DECISION + """
SELECT company_id, positions, score,
       CASE WHEN coalesce(agency, false) OR is_recent THEN false ELSE score IS NULL OR score >= 50 END AS qualified,
       CASE WHEN coalesce(agency, false) OR is_recent THEN 'suppressed' ELSE 'new' END AS status,
       CASE WHEN coalesce(agency, false) THEN 'agency PKD ' || pkd_main WHEN is_recent THEN 'delivered recently' ELSE '' END AS reason
FROM decided
"""

EXCLUDED_INDUSTRY_SQL = """
SELECT id, pkd_main,
       CASE WHEN coalesce(pkd_main, '') = '' THEN NULL
            WHEN replace(pkd_main, '.', '') LIKE '77%' THEN '77'
            WHEN replace(pkd_main, '.', '') LIKE '78%' THEN '78' END AS matched_prefix
FROM companies
"""

PASSING_SCORES_SQL = "SELECT id, score, score IS NULL OR score >= 50 AS passes FROM leads"
