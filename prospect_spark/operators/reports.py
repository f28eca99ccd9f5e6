"""Aggregate reports: spend, run counters, funnel, coverage and hiring activity.

All of them are one or two grouped aggregations over whole tables; partial
aggregation on the map side keeps shuffles to one row per group and task.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospect_spark.functions.values import has_text, is_blank, ts
from prospect_spark.schemas import MONEY
from prospect_spark.sources import feeds


def _money(value: Decimal | float | int) -> Column:
    return F.lit(str(Decimal(value))).cast(MONEY)


def daily_spend(spend_log: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Spend per day and api for every requested day and every api of the log; 0 when none."""
    apis = spend_log.select("api").distinct()
    days = F.sequence(F.lit(first_day), F.lit(last_day), F.expr("interval 1 day"))
    keys = apis.select(F.explode(days).alias("day"), "api")
    sums = spend_log.groupBy("day", "api").agg(F.sum("pln").alias("pln"))
    out = keys.join(sums, ["day", "api"], "left")
    return out.select("day", "api", F.coalesce(F.col("pln"), _money(0)).cast(MONEY).alias("pln"))


WARNING_TEXTS = {
    "feed_rejected": "%d feed files rejected",
    "budget_skipped": "%d companies not looked up: daily directory budget reached",
    "resolution_failed": "%d companies not resolved: directory lookup failed",
    "enrichment_failed": "%d registry lookups failed",
    "no_contact": "%d leads dropped: no phone, email or URL",
}


def run_warnings(
    verdicts: DataFrame, routed: DataFrame, outcomes: DataFrame | None = None, enrichment: DataFrame | None = None
) -> DataFrame:
    """What went wrong in a daily run: one row per kind of ``WARNING_TEXTS`` with its count, zeros included.

    ``outcomes`` and ``enrichment`` are the results of the resolve and enrich
    stages; a run without them counts none of their failures.
    """
    counts = [
        verdicts.agg(F.count_if(~F.col("ok")).alias("feed_rejected")),
        routed.agg(F.count_if(F.col("section") == "dropped").alias("no_contact")),
    ]
    if outcomes is not None:
        counts.append(outcomes.agg(
            F.count_if(F.col("outcome") == "skipped").alias("budget_skipped"),
            F.count_if(F.col("outcome") == "error").alias("resolution_failed"),
        ))
    if enrichment is not None:
        counts.append(enrichment.agg(F.sum("failed").alias("enrichment_failed")))
    found = None
    for one in counts:
        kinds = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("n")) for c in one.columns])).alias("_w")
        rows = one.select(kinds).select("_w.*")
        found = rows if found is None else found.unionByName(rows)
    every = found.sparkSession.range(1).select(F.explode(F.array(*[F.lit(k) for k in WARNING_TEXTS])).alias("kind"), F.lit(0).alias("n"))
    return found.unionByName(every).groupBy("kind").agg(F.sum("n").cast("bigint").alias("n"))


def warning_lines(warnings: DataFrame) -> DataFrame:
    """One line of text per kind of warning that occurred."""
    text = F.coalesce(*[F.when(F.col("kind") == k, F.format_string(t, F.col("n"))) for k, t in WARNING_TEXTS.items()])
    return warnings.where("n > 0").select(text.alias("warning"))


def spend_on(spend_log: DataFrame, day: date) -> DataFrame:
    """One row: the exact spend of one day (0 when none)."""
    total = spend_log.where(F.col("day") == F.lit(day)).agg(F.sum("pln").alias("spent"))
    return total.select(F.coalesce(F.col("spent"), _money(0)).cast(MONEY).alias("spent"))


def monthly_usage(spend_log: DataFrame) -> DataFrame:
    month = F.trunc(F.col("day"), "month").alias("month")
    return spend_log.groupBy(month, "api").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("pln").cast(MONEY).alias("cost")
    )


def stage_counters(leads: DataFrame) -> DataFrame:
    suppressed = F.col("status") == "suppressed"
    return leads.groupBy("run_id").agg(
        F.count_if(~suppressed).alias("created"),
        F.count_if(suppressed & F.col("reason").startswith("agency PKD")).alias("suppressed_pkd"),
        F.count_if(F.col("reason") == "delivered recently").alias("suppressed_recent"),
        F.count_if(~suppressed & ~F.col("qualified")).alias("unqualified"),
    )


def run_summary(feed: DataFrame, spend_log: DataFrame, run_day: date, cap: Decimal) -> DataFrame:
    """One row of run-footer figures; fails when no landed file was accepted."""
    verdicts = feeds.feed_validate(feed)
    rows = feeds.distinct_offers(feed).select("feed_file", "offer_index", "source").join(
        verdicts.select("feed_file", "ok"), "feed_file"
    )
    offers = rows.agg(
        F.count_if(F.col("ok") & (F.col("source") == "cbop")).alias("cbop_offers"),
        F.count_if(F.col("ok") & (F.col("source") == "olx")).alias("olx_offers"),
    )
    files = verdicts.agg(
        F.count_if(~F.col("ok")).alias("rejected_files"), F.count_if(F.col("ok")).alias("_accepted")
    )
    spent = spend_on(spend_log, run_day)
    # Each side is a single aggregate row, so joining them on a constant is a one-row join.
    k = F.lit(1).alias("_k")
    one = offers.select("*", k).join(files.select("*", k), "_k").join(spent.select("*", k), "_k")
    guard = F.when(F.col("_accepted") > 0, F.lit(True)).otherwise(F.raise_error(F.lit("no landed feed file was accepted")))
    one = one.withColumn("_guard", guard).where("_guard")
    return one.select(
        F.col("cbop_offers").cast("bigint"), F.col("olx_offers").cast("bigint"),
        F.col("rejected_files").cast("bigint"), "spent", _money(cap).alias("cap"),
        (F.col("spent") > _money(cap)).alias("over_cap"),
    )


FUNNEL_STEPS = [
    "offers", "companies_verified", "companies_pending", "companies_unresolved", "leads", "leads_new",
    "leads_delivered", "leads_suppressed", "delivered_signal", "delivered_pipedrive",
]


def delivery_funnel(stored: DataFrame, companies: DataFrame, leads: DataFrame, deliveries: DataFrame) -> DataFrame:
    """All ten funnel steps with their counts (0 when empty)."""
    parts = [
        stored.agg(F.count(F.lit(1)).alias("offers")),
        companies.agg(*[F.count_if(F.col("nip_status") == s).alias(f"companies_{s}") for s in ("verified", "pending", "unresolved")]),
        leads.agg(
            F.count(F.lit(1)).alias("leads"),
            *[F.count_if(F.col("status") == s).alias(f"leads_{s}") for s in ("new", "delivered", "suppressed")],
        ),
        deliveries.where(F.col("status") == "ok").agg(
            *[F.count_distinct(F.when(F.col("channel") == c, F.col("lead_id"))).alias(f"delivered_{c}") for c in ("signal", "pipedrive")]
        ),
    ]
    k = F.lit(1).alias("_k")
    wide = parts[0].select("*", k)
    for p in parts[1:]:
        wide = wide.join(p.select("*", k), "_k")
    stack = ", ".join(f"'{s}', cast({s} as bigint)" for s in FUNNEL_STEPS)
    return wide.selectExpr(f"stack({len(FUNNEL_STEPS)}, {stack}) as (step, n)")


def resolution_rate(stored: DataFrame, companies: DataFrame) -> DataFrame:
    per = stored.where(F.col("company_id").isNotNull()).groupBy("source", "company_id").agg(
        F.max(F.col("nip").isNotNull()).alias("with_nip")
    )
    status = companies.select(F.col("id").alias("company_id"), "nip_status")
    joined = per.join(status, "company_id")
    out = joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("with_nip")).alias("with_nip"),
        F.count_if((F.col("nip_status") == "verified") & ~F.col("with_nip")).alias("resolved"),
        F.count_if(F.col("nip_status") == "unresolved").alias("unresolved"),
    )
    denom = F.col("resolved") + F.col("unresolved")
    return out.withColumn("resolved_share", F.when(denom > 0, F.col("resolved") / denom))


COVERAGE_FIELDS = [
    "address", "regon", "krs", "legal_form", "pkd_main", "company_size", "website", "email", "phone",
    "board_members", "headcount", "share_capital", "registered_since",
]


def field_coverage(companies: DataFrame) -> DataFrame:
    base = companies.where(F.col("nip_status") == "verified")

    def filled(c: str) -> Column:
        if c == "board_members":
            return F.count_if(F.col(c).isNotNull() & (F.size(F.col(c)) > 0))
        return F.count_if(has_text(c))

    wide = base.agg(F.count(F.lit(1)).alias("_base"), *[filled(c).alias(c) for c in COVERAGE_FIELDS])
    stack = ", ".join(f"'{c}', cast({c} as bigint)" for c in COVERAGE_FIELDS)
    long = wide.selectExpr("_base", f"stack({len(COVERAGE_FIELDS)}, {stack}) as (field, filled)")
    return long.select("field", "filled", F.when(F.col("_base") > 0, 100.0 * F.col("filled") / F.col("_base")).alias("pct"))


SCORE_BANDS = ["80+", "65-79", "50-64", "below 50 or null"]


def score_band(score: Column) -> Column:
    return (
        F.when(score >= 80, "80+").when(score >= 65, "65-79").when(score >= 50, "50-64").otherwise("below 50 or null")
    )


def score_distribution(leads: DataFrame) -> DataFrame:
    delivered = leads.where(F.col("status") == "delivered")
    wide = delivered.agg(*[F.count_if(score_band(F.col("score")) == b).alias(f"b{i}") for i, b in enumerate(SCORE_BANDS)])
    stack = ", ".join(f"'{b}', cast(b{i} as bigint)" for i, b in enumerate(SCORE_BANDS))
    return wide.selectExpr(f"stack({len(SCORE_BANDS)}, {stack}) as (band, n)")


def hiring_activity_daily(stored: DataFrame) -> DataFrame:
    return stored.groupBy(F.to_date("ingested_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("company_id").alias("companies"),
        F.sum(F.coalesce(F.col("vacancies"), F.lit(0))).cast("bigint").alias("vacancies"),
        F.count_if(F.col("salary_from").isNotNull()).alias("salaried"),
    )


def top_hiring_companies(stored: DataFrame, companies: DataFrame, as_of: datetime, days: int = 30, k: int = 20) -> DataFrame:
    """The k companies with most offers ingested in (as_of - days, as_of]; a top-k report."""
    start = ts(as_of - timedelta(days=days))
    recent = stored.where((F.col("ingested_at") > start) & (F.col("ingested_at") <= ts(as_of)) & F.col("company_id").isNotNull())
    names = companies.select(F.col("id").alias("company_id"), "name")
    per = recent.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("offers"), F.sum(F.coalesce(F.col("vacancies"), F.lit(0))).cast("bigint").alias("vacancies")
    ).join(names, "company_id")
    # orderBy + limit runs as a per-partition top-k followed by one small merge.
    top = per.orderBy(F.col("offers").desc(), F.col("vacancies").desc(), F.col("company_id").asc()).limit(k)
    # At most k rows remain, so numbering them in one window is bounded.
    order = Window.orderBy(F.col("offers").desc(), F.col("vacancies").desc(), F.col("company_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.select("rank", "company_id", "name", "offers", "vacancies")


def employer_key(nip: Column, name: Column) -> Column:
    """Tax id digits when they make ten digits, else the name lower-cased with white space collapsed."""
    digits = F.regexp_replace(nip, r"[^0-9]", "")
    by_name = F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
    return F.when(F.length(digits) == 10, digits).otherwise(by_name)


def employer_sketches(feed: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """One HyperLogLog sketch of 2 ** ``lg_buckets`` buckets per landing day and source: day, source, employers.

    Sketches can be merged, so a stored one serves every period its day is in.
    """
    key = employer_key(F.col("nip"), F.col("company_name"))
    rows = feed.select(F.to_date("received_at").alias("day"), "source", F.nullif(key, F.lit("")).alias("k"))
    return rows.groupBy("day", "source").agg(F.hll_sketch_agg("k", F.lit(lg_buckets)).alias("employers"))


def approx_distinct_employers(feed: DataFrame) -> DataFrame:
    """Employers per landing day and source, from their sketches."""
    return employer_sketches(feed).select("day", "source", F.coalesce(F.hll_sketch_estimate("employers"), F.lit(0)).cast("double").alias("employers"))


def rolling_employers(sketches: DataFrame, periods: tuple[int, ...] = (7, 14)) -> DataFrame:
    """Employers of each source in the ``periods`` of days that end with each of its landing days, from daily sketches."""
    period = sketches.withColumn("days", F.explode(F.array(*map(F.lit, periods))))
    counted = period.withColumn("later", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
    merged = counted.groupBy(F.expr("date_add(day, later)").alias("day"), "source", F.col("days").cast("bigint").alias("days")).agg(
        F.bool_or(F.col("later") == 0).alias("_landed"), F.hll_union_agg("employers").alias("employers"))
    return merged.where("_landed").select("day", "source", "days", F.coalesce(F.hll_sketch_estimate("employers"), F.lit(0)).cast("double").alias("employers"))


def approx_salary_quantiles(stored: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = stored.where(F.col("salary_from").isNotNull() & has_text("location"))
    q = F.percentile_approx("salary_from", [0.5, 0.9], accuracy)
    out = rows.groupBy("location").agg(F.count(F.lit(1)).alias("offers"), q.alias("_q"))
    return out.select("location", "offers", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Landing quality per UTC day and source as landed."""
    verdicts = feeds.feed_validate(feed).select("feed_file", F.col("ok"))
    first_seen = feed.where(has_text("source") & has_text("external_id")).groupBy("source", "external_id").agg(
        F.min("received_at").alias("_first_at")
    )
    # Rows of one file, position and landing time are copies of each other.
    copies = feed.groupBy("feed_file", "offer_index", "received_at").agg(
        F.count(F.lit(1)).alias("_n"), *(F.any_value(c).alias(c) for c in ("source", "external_id", "nip"))
    )
    rows = copies.join(verdicts, "feed_file", "left").join(first_seen, ["source", "external_id"], "left")
    position = F.struct("feed_file", "offer_index")
    resent = F.col("_first_at").isNotNull() & (F.col("received_at") > F.col("_first_at"))
    return rows.groupBy(F.to_date("received_at").alias("day"), "source").agg(
        F.count_distinct("feed_file").alias("files"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("exact_repeats"),
        F.count_distinct(F.when(resent, position)).alias("resent"),
        F.count_distinct(F.when(~F.col("ok"), F.col("feed_file"))).alias("rejected_files"),
        F.count_distinct(F.when(is_blank("nip"), position)).alias("missing_nip"),
    )


# Equivalent SQL (DuckDB, tables as views) stating what the report jobs return.

DAILY_SPEND_SQL = """
SELECT CAST(d.day AS DATE) AS day, a.api, coalesce(sum(s.pln), 0)::DECIMAL(18,4) AS pln
FROM (SELECT DISTINCT api FROM spend_log) a
CROSS JOIN generate_series(DATE '2026-04-01', DATE '2026-07-01', INTERVAL 1 DAY) d(day)
LEFT JOIN spend_log s ON s.api = a.api AND s.day = CAST(d.day AS DATE)
GROUP BY 1, 2
"""

MONTHLY_USAGE_SQL = """
SELECT CAST(date_trunc('month', day) AS DATE) AS month, api, count(*) AS requests, sum(pln)::DECIMAL(18,4) AS cost
FROM spend_log GROUP BY 1, 2
"""

STAGE_COUNTERS_SQL = """
SELECT run_id,
       count(*) FILTER (WHERE status <> 'suppressed') AS created,
       count(*) FILTER (WHERE status = 'suppressed' AND starts_with(reason, 'agency PKD')) AS suppressed_pkd,
       count(*) FILTER (WHERE reason = 'delivered recently') AS suppressed_recent,
       count(*) FILTER (WHERE status <> 'suppressed' AND NOT qualified) AS unqualified
FROM leads GROUP BY run_id
"""

DELIVERY_FUNNEL_SQL = """
SELECT * FROM (VALUES
  ('offers', (SELECT count(*) FROM stored_offers)),
  ('companies_verified', (SELECT count(*) FROM companies WHERE nip_status = 'verified')),
  ('companies_pending', (SELECT count(*) FROM companies WHERE nip_status = 'pending')),
  ('companies_unresolved', (SELECT count(*) FROM companies WHERE nip_status = 'unresolved')),
  ('leads', (SELECT count(*) FROM leads)),
  ('leads_new', (SELECT count(*) FROM leads WHERE status = 'new')),
  ('leads_delivered', (SELECT count(*) FROM leads WHERE status = 'delivered')),
  ('leads_suppressed', (SELECT count(*) FROM leads WHERE status = 'suppressed')),
  ('delivered_signal', (SELECT count(DISTINCT lead_id) FROM deliveries WHERE status = 'ok' AND channel = 'signal')),
  ('delivered_pipedrive', (SELECT count(DISTINCT lead_id) FROM deliveries WHERE status = 'ok' AND channel = 'pipedrive'))
) t(step, n)
"""

RESOLUTION_RATE_SQL = """
WITH per AS (
  SELECT o.source, o.company_id, bool_or(o.nip IS NOT NULL) AS with_nip, any_value(c.nip_status) AS nip_status
  FROM stored_offers o JOIN companies c ON c.id = o.company_id GROUP BY o.source, o.company_id
)
SELECT source, count(*) AS companies, count(*) FILTER (WHERE with_nip) AS with_nip,
       count(*) FILTER (WHERE nip_status = 'verified' AND NOT with_nip) AS resolved,
       count(*) FILTER (WHERE nip_status = 'unresolved') AS unresolved,
       CASE WHEN count(*) FILTER (WHERE nip_status = 'verified' AND NOT with_nip) + count(*) FILTER (WHERE nip_status = 'unresolved') > 0
            THEN (count(*) FILTER (WHERE nip_status = 'verified' AND NOT with_nip))::DOUBLE
                 / (count(*) FILTER (WHERE nip_status = 'verified' AND NOT with_nip) + count(*) FILTER (WHERE nip_status = 'unresolved')) END
         AS resolved_share
FROM per GROUP BY source
"""

SCORE_BANDS_SQL = """
SELECT b.band, count(l.id) AS n
FROM (VALUES ('80+'), ('65-79'), ('50-64'), ('below 50 or null')) b(band)
LEFT JOIN (SELECT id, CASE WHEN score >= 80 THEN '80+' WHEN score >= 65 THEN '65-79' WHEN score >= 50 THEN '50-64'
                           ELSE 'below 50 or null' END AS band FROM leads WHERE status = 'delivered') l USING (band)
GROUP BY b.band
"""

HIRING_ACTIVITY_SQL = """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, source, count(*) AS offers, count(DISTINCT company_id) AS companies,
       sum(coalesce(vacancies, 0)) AS vacancies, count(salary_from) AS salaried
FROM stored_offers GROUP BY 1, 2
"""

TOP_HIRING_SQL = """
SELECT row_number() OVER (ORDER BY offers DESC, vacancies DESC, company_id) AS rank, * FROM (
  SELECT o.company_id, c.name, count(*) AS offers, sum(coalesce(o.vacancies, 0)) AS vacancies
  FROM stored_offers o JOIN companies c ON c.id = o.company_id
  WHERE o.ingested_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY AND o.ingested_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
  GROUP BY 1, 2
) ORDER BY rank LIMIT 20
"""

FIELD_COVERAGE_SQL = """
WITH base AS (SELECT * FROM companies WHERE nip_status = 'verified'),
counts AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE coalesce(address, '') <> '') AS address, count(*) FILTER (WHERE coalesce(regon, '') <> '') AS regon,
    count(*) FILTER (WHERE coalesce(krs, '') <> '') AS krs, count(*) FILTER (WHERE coalesce(legal_form, '') <> '') AS legal_form,
    count(*) FILTER (WHERE coalesce(pkd_main, '') <> '') AS pkd_main, count(*) FILTER (WHERE coalesce(company_size, '') <> '') AS company_size,
    count(*) FILTER (WHERE coalesce(website, '') <> '') AS website, count(*) FILTER (WHERE coalesce(email, '') <> '') AS email,
    count(*) FILTER (WHERE coalesce(phone, '') <> '') AS phone, count(*) FILTER (WHERE len(board_members) > 0) AS board_members,
    count(*) FILTER (WHERE coalesce(headcount, '') <> '') AS headcount, count(*) FILTER (WHERE coalesce(share_capital, '') <> '') AS share_capital,
    count(*) FILTER (WHERE coalesce(registered_since, '') <> '') AS registered_since
  FROM base
)
SELECT field, filled, CASE WHEN n > 0 THEN 100.0 * filled / n END AS pct
FROM counts UNPIVOT (filled FOR field IN (address, regon, krs, legal_form, pkd_main, company_size, website, email, phone,
                                          board_members, headcount, share_capital, registered_since))
"""


def crm_duplicate_organisations(crm_orgs: DataFrame) -> DataFrame:
    """CRM organisations that share one tax id once its formatting is removed.

    The CRM plan reuses the organisation holding exactly an offer's tax id; an
    organisation saved with dashes or spaces is missed and a duplicate gets
    created.  One row per organisation in a group of two or more, with the
    organisation to keep (the lowest id).
    """
    digits = F.regexp_replace(F.col("nip"), r"[^0-9]", "")
    orgs = crm_orgs.select("org_id", F.when(F.length(digits) == 10, digits).alias("nip_digits")).where(
        F.col("nip_digits").isNotNull()
    )
    groups = orgs.groupBy("nip_digits").agg(F.min("org_id").alias("keep_org_id"), F.count(F.lit(1)).alias("organisations"))
    return orgs.join(groups.where(F.col("organisations") >= 2), "nip_digits").select(
        "nip_digits", "org_id", "keep_org_id", "organisations"
    )


def feed_landing_delay(feed: DataFrame) -> DataFrame:
    """Delay between a feed's export and its landing, per UTC landing day and source.

    Freshness follows landing time, so a feed that lands late makes its offers
    look new days after they were scraped; this shows how late each day's files were.
    """
    files = feed.groupBy("feed_file", "source").agg(
        F.min("received_at").alias("received_at"), F.min(F.try_to_timestamp(F.col("exported_at"))).alias("exported")
    )
    delay = F.col("received_at").cast("double") - F.col("exported").cast("double")
    rows = files.select(F.to_date("received_at").alias("day"), "source", delay.alias("delay_s"))
    return rows.groupBy("day", "source").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("delay_s").isNull()).alias("unreadable_export_time"),
        F.round(F.avg("delay_s"), 3).alias("avg_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
        F.count_if(F.col("delay_s") > 86400).alias("late_files"),
    )


CRM_DUPLICATES_SQL = """
WITH orgs AS (
  SELECT org_id, regexp_replace(nip, '[^0-9]', '', 'g') AS d FROM crm_orgs
), valid AS (SELECT org_id, d AS nip_digits FROM orgs WHERE length(d) = 10),
groups AS (SELECT nip_digits, min(org_id) AS keep_org_id, count(*) AS organisations FROM valid GROUP BY 1 HAVING count(*) >= 2)
SELECT v.nip_digits, v.org_id, g.keep_org_id, g.organisations FROM valid v JOIN groups g USING (nip_digits)
"""

LANDING_DELAY_SQL = """
WITH files AS (
  SELECT feed_file, source, min(received_at) AS received_at, min(TRY_CAST(exported_at AS TIMESTAMPTZ)) AS exported
  FROM feed_offers GROUP BY feed_file, source
), rows AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, source,
         epoch(received_at) - epoch(exported) AS delay_s FROM files
)
SELECT day, source, count(*) AS files, count(*) FILTER (WHERE delay_s IS NULL) AS unreadable_export_time,
       round(avg(delay_s), 3) AS avg_delay_s, max(delay_s) AS max_delay_s,
       count(*) FILTER (WHERE delay_s > 86400) AS late_files
FROM rows GROUP BY day, source
"""
