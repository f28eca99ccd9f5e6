"""Sales signals from the stored state: what to call about, what converts, and what got lost.

Every result reduces offers or leads to one row per key before any join, so
that an employer with very many offers is not gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospect_spark.functions.values import digits_only, has_text, is_blank, nonblank
from prospect_spark.operators.resolution import AWAITING
from prospect_spark.operators.skew import left_join_present

PHONE_DIGITS = 9


def phone_key(phone: Column) -> Column:
    """The last nine digits, however the number is written; NULL when there are fewer."""
    digits = digits_only(phone)
    return F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))


def mail_domain(email: Column) -> Column:
    return F.when(F.contains(email, F.lit("@")), nonblank(F.substring_index(F.lower(F.trim(email)), "@", -1)))


def site_domain(website: Column) -> Column:
    bare = F.regexp_replace(F.regexp_replace(F.lower(F.trim(website)), "^https?://", ""), r"^www\.", "")
    return nonblank(F.substring_index(bare, "/", 1))


def contact_keys(companies: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct contact keys per company, its own and those of its offers: company_id, kind, key."""
    contacts = companies.select(F.col("id").alias("company_id"), "phone", "email", "website").unionByName(
        stored.where(F.col("company_id").isNotNull()).select("company_id", "phone", "email", "website")
    )
    keys = F.array(*[
        F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in (
            ("phone", phone_key(F.col("phone"))), ("domain", mail_domain(F.col("email"))), ("domain", site_domain(F.col("website"))),
        )
    ])
    return contacts.select("company_id", F.explode(keys).alias("_k")).select("company_id", "_k.*").where(F.col("key").isNotNull()).distinct()


def contact_identity_matches(companies: DataFrame, stored: DataFrame) -> DataFrame:
    """Companies without a confirmed tax id that share contacts with exactly one verified company.

    A key is reduced to the lowest and highest verified company that uses it,
    which is enough to tell one from several, so no pairs are built.
    """
    keys = contact_keys(companies, stored)
    verified = companies.where((F.col("nip_status") == "verified") & has_text("nip")).select(F.col("id").alias("company_id"), "nip")
    owners = keys.join(verified, "company_id").groupBy("kind", "key").agg(
        F.min(F.struct("company_id", "nip")).alias("_low"), F.max(F.struct("company_id", "nip")).alias("_high")
    )
    awaiting = companies.where(F.col("nip_status").isin(*AWAITING)).select(F.col("id").alias("company_id"))
    shared = keys.join(awaiting, "company_id", "left_semi").join(owners, ["kind", "key"]).groupBy("company_id").agg(
        F.min("_low").alias("_low"), F.max("_high").alias("_high"),
        F.bool_or(F.col("kind") == "phone").alias("shared_phone"), F.bool_or(F.col("kind") == "domain").alias("shared_domain"),
    )
    return shared.where(F.col("_low.company_id") == F.col("_high.company_id")).select(
        "company_id", F.col("_low.company_id").alias("verified_id"), F.col("_low.nip").alias("nip"), "shared_phone", "shared_domain"
    )


def hard_to_fill_vacancies(
    stored: DataFrame, companies: DataFrame, max_gap_days: int = 21, min_offers: int = 3, min_days: int = 28
) -> DataFrame:
    """Positions that a company keeps advertising anew: campaigns of offers, each at most ``max_gap_days`` after the one before.

    Offers are first reduced to one row per position, day and place: the window
    that finds the gaps then sees days, not offers.
    """
    position = F.trim(F.regexp_replace(F.lower("position"), r"\s+", " "))
    offers = stored.where(F.col("company_id").isNotNull() & F.col("ingested_at").isNotNull()).select(
        "company_id", position.alias("position"), "ingested_at", nonblank("location").alias("location")
    ).where(has_text("position"))
    days = offers.groupBy("company_id", "position", F.to_date("ingested_at").alias("_day"), "location").agg(
        F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    in_time = Window.partitionBy("company_id", "position").orderBy("_first", "_last", "location")
    so_far = F.max("_last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = days.withColumn("_starts", so_far.isNull() | (F.col("_first") > so_far + F.make_dt_interval(F.lit(max_gap_days))))
    campaigns = starts.withColumn("_campaign", F.count_if("_starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    found = campaigns.groupBy("company_id", "position", "_campaign").agg(
        F.min("_first").alias("started_at"), F.max("_last").alias("last_at"), F.sum("_n").alias("offers"),
        F.count_distinct("location").alias("locations"),
    )
    long_running = (F.col("offers") >= min_offers) & (F.col("last_at") >= F.col("started_at") + F.make_dt_interval(F.lit(min_days)))
    names = companies.select(F.col("id").alias("company_id"), "name")
    return found.where(long_running).join(names, "company_id").select(
        "company_id", "name", "position", "started_at", "last_at", "offers", "locations"
    )


def lead_conversion(leads: DataFrame, deliveries: DataFrame, crm_deals: DataFrame, companies: DataFrame) -> DataFrame:
    """What became of the deals that leads were pushed to, by the lead's score band and its company's industry.

    A deal named by several pushes belongs to the earliest one.
    """
    score = F.col("score")
    band = (
        F.when(score.isNull(), "unscored").when(score >= 80, "80+").when(score >= 65, "65-79")
        .when(score >= 50, "50-64").otherwise("below 50")
    )
    industry = F.when(is_blank("pkd_main"), "unknown").otherwise(F.left("pkd_main", F.lit(2)))
    labelled = leads.select(F.col("id").alias("lead_id"), "company_id", band.alias("score")).join(
        companies.select(F.col("id").alias("company_id"), industry.alias("industry")), "company_id"
    )
    pushes = deliveries.where((F.col("channel") == "pipedrive") & (F.col("status") == "ok")).select(
        "lead_id", F.col("pipedrive_deal_id").alias("deal_id"), "delivered_at", "id"
    )
    owned = pushes.join(labelled, "lead_id").groupBy("deal_id").agg(
        F.min_by(F.struct("score", "industry"), F.struct("delivered_at", "id")).alias("_lead")
    )
    deals = owned.join(crm_deals.select("deal_id", "status"), "deal_id")
    both = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"_lead.{d}").alias("value")) for d in ("score", "industry")]))
    counts = deals.select("status", both.alias("_d")).groupBy("_d.dimension", "_d.value").agg(
        F.count(F.lit(1)).alias("deals"), *[F.count_if(F.col("status") == s).alias(s) for s in ("won", "lost", "open")]
    )
    return counts.withColumn("win_rate", F.try_divide(F.col("won").cast("double"), F.col("won") + F.col("lost")))


def crm_retry_queue(leads: DataFrame, companies: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered, qualified leads of verified companies that no push brought into the CRM."""
    crm, ok = F.col("channel") == "pipedrive", F.col("status") == "ok"
    log = deliveries.groupBy("lead_id").agg(
        F.bool_or(crm & ok).alias("_pushed"), F.count_if(crm).alias("attempts"),
        F.max(F.when(crm, F.col("delivered_at"))).alias("last_attempt"),
        F.min(F.when((F.col("channel") == "signal") & ok, F.col("delivered_at"))).alias("digest_at"),
    )
    logged = leads.withColumnRenamed("id", "lead_id").join(log, "lead_id", "left")
    age = F.struct("created_at", "lead_id")
    newest_pushed = logged.where("_pushed").groupBy("company_id").agg(F.max(age).alias("_newest"))
    verified = companies.where(F.col("nip_status") == "verified").select(F.col("id").alias("company_id"))
    lost = logged.where((F.col("status") == "delivered") & F.col("qualified") & ~F.coalesce(F.col("_pushed"), F.lit(False)))
    return lost.join(verified, "company_id").join(newest_pushed, "company_id", "left").select(
        "lead_id", "company_id", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_attempt", "digest_at",
        F.coalesce(F.col("_newest") > age, F.lit(False)).alias("superseded"),
    )


def late_tax_ids(companies: DataFrame, offers: DataFrame) -> DataFrame:
    """Companies without a tax id whose offers have gained one since they were matched, and what to do with it.

    ``verify``: the company may take the tax id.  ``merge``: another company
    holds it, or takes it first.  ``conflict``: the offers name several.
    """
    def ten_digits(c: str) -> Column:
        digits = digits_only(F.col(c))
        return F.when(F.length(digits) == 10, digits)

    waiting = companies.where(F.col("nip_status").isin(*AWAITING) & ten_digits("nip").isNull()).select(F.col("id").alias("company_id"))
    named = offers.select("company_id", ten_digits("nip").alias("nip")).where(F.col("company_id").isNotNull() & F.col("nip").isNotNull())
    # Counted by company and tax id first, so that a busy employer's offers are one row.
    counted = named.groupBy("company_id", "nip").agg(F.count(F.lit(1)).alias("offers"))
    found = counted.groupBy("company_id").agg(
        F.sum("offers").alias("offers"), F.count(F.lit(1)).alias("tax_ids"), F.min("nip").alias("_nip")).join(waiting, "company_id", "left_semi")
    found = found.withColumn("nip", F.when(F.col("tax_ids") == 1, F.col("_nip"))).drop("_nip")
    owners = companies.select(ten_digits("nip").alias("nip"), "id").where(F.col("nip").isNotNull()).groupBy("nip").agg(F.min("id").alias("_owner"))
    first = found.where(F.col("nip").isNotNull()).groupBy("nip").agg(F.min("company_id").alias("_first"))
    rows = left_join_present(left_join_present(found, owners, "nip"), first, "nip")
    target = F.coalesce("_owner", "_first")
    outcome = F.when(F.col("tax_ids") > 1, "conflict").when(target == F.col("company_id"), "verify").otherwise("merge")
    return rows.select("company_id", "offers", "tax_ids", outcome.alias("outcome"), "nip",
                       F.when(outcome == "merge", target).alias("merged_into"))


# Equivalent SQL (DuckDB, tables as views).

CONTACT_MATCHES_SQL = r"""
WITH contacts AS (
  SELECT id AS company_id, phone, email, website FROM companies
  UNION ALL SELECT company_id, phone, email, website FROM stored_offers WHERE company_id IS NOT NULL
), keys AS (
  SELECT DISTINCT company_id, 'phone' AS kind, right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS key
  FROM contacts WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 9
  UNION SELECT company_id, 'domain', regexp_extract(lower(trim(email)), '@([^@]*)$', 1) FROM contacts
  UNION SELECT company_id, 'domain', regexp_extract(lower(trim(website)), '^(?:https?://)?(?:www\.)?([^/]*)', 1) FROM contacts
), pairs AS (
  SELECT c.id AS company_id, v.id AS verified_id, v.nip, bool_or(a.kind = 'phone') AS shared_phone, bool_or(a.kind = 'domain') AS shared_domain
  FROM companies c JOIN keys a ON a.company_id = c.id JOIN keys b ON a.kind = b.kind AND a.key = b.key AND a.key <> ''
  JOIN companies v ON v.id = b.company_id
  WHERE c.nip_status IN ('pending', 'unresolved') AND v.nip_status = 'verified' AND v.nip <> '' GROUP BY ALL
)
SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY company_id) = 1
"""

HARD_TO_FILL_SQL = r"""
WITH offers AS (
  SELECT company_id, trim(regexp_replace(lower(position), '\s+', ' ', 'g')) AS position, ingested_at, nullif(location, '') AS location
  FROM stored_offers WHERE company_id IS NOT NULL
), marked AS (
  SELECT *, ingested_at <= lag(ingested_at) OVER w + INTERVAL 21 DAY AS continues FROM offers WHERE position <> ''
  WINDOW w AS (PARTITION BY company_id, position ORDER BY ingested_at)
), numbered AS (
  SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (
    PARTITION BY company_id, position ORDER BY ingested_at ROWS UNBOUNDED PRECEDING) AS campaign FROM marked
)
SELECT n.company_id, c.name, n.position, min(ingested_at) AS started_at, max(ingested_at) AS last_at, count(*) AS offers,
       count(DISTINCT location) AS locations
FROM numbered n JOIN companies c ON c.id = n.company_id
GROUP BY n.company_id, c.name, n.position, campaign
HAVING count(*) >= 3 AND max(ingested_at) >= min(ingested_at) + INTERVAL 28 DAY
"""

LEAD_CONVERSION_SQL = """
WITH pushes AS (
  SELECT g.deal_id, g.status, l.score, c.pkd_main
  FROM deliveries d JOIN crm_deals g ON g.deal_id = d.pipedrive_deal_id JOIN leads l ON l.id = d.lead_id JOIN companies c ON c.id = l.company_id
  WHERE d.channel = 'pipedrive' AND d.status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY g.deal_id ORDER BY d.delivered_at, d.id) = 1
), labelled AS (
  SELECT 'score' AS dimension, CASE WHEN score IS NULL THEN 'unscored' WHEN score >= 80 THEN '80+' WHEN score >= 65 THEN '65-79'
         WHEN score >= 50 THEN '50-64' ELSE 'below 50' END AS value, status FROM pushes
  UNION ALL SELECT 'industry', CASE WHEN coalesce(pkd_main, '') = '' THEN 'unknown' ELSE left(pkd_main, 2) END, status FROM pushes
)
SELECT dimension, value, count(*) AS deals, count_if(status = 'won') AS won, count_if(status = 'lost') AS lost, count_if(status = 'open') AS open,
       count_if(status = 'won') / nullif(count_if(status IN ('won', 'lost')), 0) AS win_rate
FROM labelled GROUP BY dimension, value
"""

CRM_RETRIES_SQL = """
WITH pushed AS (
  SELECT DISTINCT l.id, l.company_id, l.created_at FROM leads l JOIN deliveries d ON d.lead_id = l.id WHERE d.channel = 'pipedrive' AND d.status = 'ok'
)
SELECT l.id AS lead_id, l.company_id,
       (SELECT count(*) FROM deliveries d WHERE d.lead_id = l.id AND d.channel = 'pipedrive') AS attempts,
       (SELECT max(delivered_at) FROM deliveries d WHERE d.lead_id = l.id AND d.channel = 'pipedrive') AS last_attempt,
       (SELECT min(delivered_at) FROM deliveries d WHERE d.lead_id = l.id AND d.channel = 'signal' AND d.status = 'ok') AS digest_at,
       EXISTS (SELECT 1 FROM pushed p WHERE p.company_id = l.company_id AND (p.created_at, p.id) > (l.created_at, l.id)) AS superseded
FROM leads l JOIN companies c ON c.id = l.company_id
WHERE l.status = 'delivered' AND l.qualified AND c.nip_status = 'verified' AND l.id NOT IN (SELECT id FROM pushed)
"""
