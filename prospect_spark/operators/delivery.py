"""From deliverable leads to digest sections, CRM actions and the delivery log.

A lead is *deliverable* while it is ``new`` and either qualified or owned by a
company whose tax id is not yet confirmed (pending or unresolved); new leads of
every earlier run roll over until delivered.  Contacts fall back from the
company to its offers field by field.  Leads are ranked by score (unscored
last), company name and lead id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospect_spark.functions.values import first_text, has_text, or_empty, ts
from prospect_spark.operators.ordering import with_sequence

UNCONFIRMED = ("pending", "unresolved")
VERIFIED, UNVERIFIED, DROPPED = "verified", "unverified", "dropped"

# Order of delivery: highest score first, unscored last, then company name, then lead id.
def priority() -> list[Column]:
    return [F.col("score").desc_nulls_last(), F.col("company_name").asc(), F.col("lead_id").asc()]

COMPANY_CONTACTS = ["website", "email", "phone"]
OFFER_CONTACTS = ["url", "contact_person", "work_location"]


def deliverable_leads(leads: DataFrame, companies: DataFrame) -> DataFrame:
    """New leads that are qualified or whose company is unconfirmed, with the company's name and status."""
    comp = companies.select(
        F.col("id").alias("company_id"), F.col("name").alias("company_name"), "nip_status"
    )
    new = leads.where(F.col("status") == "new").select(
        F.col("id").alias("lead_id"), "company_id", "run_id", "qualified", "score", "positions"
    )
    joined = new.join(comp, "company_id")
    return joined.where(F.col("qualified") | F.col("nip_status").isin(*UNCONFIRMED))


def offer_contacts(stored: DataFrame) -> DataFrame:
    """Per company: each contact field's non-empty value from its offer lowest in (source, external_id)."""
    key = [F.col("source"), F.col("external_id")]
    aggs = [
        F.min(F.when(has_text(c), F.struct(*key, F.col(c).alias("v")))).getField("v").alias(f"offer_{c}")
        for c in COMPANY_CONTACTS + OFFER_CONTACTS
    ]
    return stored.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(*aggs)


def with_contacts(df: DataFrame, stored: DataFrame, company_cols_prefix: str = "") -> DataFrame:
    """Resolve website/email/phone (company first, then offers) and url/contact_person/work_location (offers)."""
    joined = df.join(offer_contacts(stored), "company_id", "left")
    for c in COMPANY_CONTACTS:
        joined = joined.withColumn(c, first_text(F.col(f"{company_cols_prefix}{c}"), F.col(f"offer_{c}")))
    for c in OFFER_CONTACTS:
        joined = joined.withColumn(c, or_empty(F.col(f"offer_{c}")))
    return joined.drop(*[f"offer_{c}" for c in COMPANY_CONTACTS + OFFER_CONTACTS])


def contact_fallback(companies: DataFrame, stored: DataFrame) -> DataFrame:
    comp = companies.select(F.col("id").alias("company_id"), *[F.col(c).alias(f"c_{c}") for c in COMPANY_CONTACTS])
    with_offers = comp.join(stored.select("company_id").distinct(), "company_id", "left_semi")
    out = with_contacts(with_offers, stored, "c_")
    return out.select("company_id", *COMPANY_CONTACTS, *OFFER_CONTACTS)


def lead_view(leads: DataFrame, companies: DataFrame, stored: DataFrame) -> DataFrame:
    """Presentation row per deliverable lead; location is the company address."""
    deliverable = deliverable_leads(leads, companies)
    facts = companies.select(
        F.col("id").alias("company_id"), F.col("nip"), F.col("address"), F.col("headcount"),
        F.col("company_size"), F.col("legal_form"), F.col("share_capital"), F.col("pkd_main"),
        F.col("registered_since"), *[F.col(c).alias(f"c_{c}") for c in COMPANY_CONTACTS],
    )
    rows = with_contacts(deliverable.join(facts, "company_id"), stored, "c_")
    return rows.select(
        "lead_id", "company_id", "run_id", "qualified", "nip_status",
        or_empty("company_name").alias("company"),
        or_empty("nip").alias("nip"),
        or_empty("address").alias("location"),
        first_text("headcount", "company_size").alias("employment"),
        *COMPANY_CONTACTS, *OFFER_CONTACTS,
        or_empty("legal_form").alias("legal_form"), or_empty("share_capital").alias("share_capital"),
        or_empty("pkd_main").alias("pkd"), or_empty("registered_since").alias("registered_since"),
        "positions", "score",
    )


def section_of(nip_status: Column, phone: Column, email: Column, url: Column) -> Column:
    """Digest section: verified; else unverified with a phone, email or URL; else dropped."""
    reachable = has_text(phone) | has_text(email) | has_text(url)
    return F.when(nip_status == VERIFIED, VERIFIED).when(reachable, UNVERIFIED).otherwise(DROPPED)


def route(view: DataFrame, crm_enabled: bool = True) -> DataFrame:
    """Add section and to_crm to lead views."""
    section = section_of(F.col("nip_status"), F.col("phone"), F.col("email"), F.col("url"))
    out = view.withColumn("section", section)
    to_crm = (F.col("section") == VERIFIED) & F.col("qualified") & F.lit(crm_enabled)
    return out.withColumn("to_crm", to_crm)


def channel_routing(leads: DataFrame, companies: DataFrame, stored: DataFrame, crm_enabled: bool = True) -> DataFrame:
    return route(lead_view(leads, companies, stored), crm_enabled).select("lead_id", "section", "to_crm")


def lead_priority(leads: DataFrame, companies: DataFrame) -> DataFrame:
    deliverable = deliverable_leads(leads, companies)
    ranked = with_sequence(deliverable.select("lead_id", "score", "company_name"), priority(), "rank")
    return ranked.select("lead_id", "score", F.col("company_name").alias("name"), "rank")


def number_within(df: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """1..n within each group in ``order``, without a window per group.

    Groups are few (sources, sections of a digest), but each may be huge.  So the
    rows stay in the ranges in which they were numbered, and each group's start,
    one row, is sent to them; joining by group would bring a whole group to one task.
    """
    numbered = with_sequence(df, [*[F.col(g).asc() for g in group], *order], "_global")
    starts = numbered.groupBy(*group).agg(F.min("_global").alias("_start"))
    out = numbered.join(F.broadcast(starts), group)
    return out.withColumn(name, F.col("_global") - F.col("_start") + 1).drop("_global", "_start")


def section_numbering(routed: DataFrame) -> DataFrame:
    """Add ``ordinal``, 1..n per section in priority order.  Only the sort keys are moved to number them."""
    keys = routed.select("lead_id", "section", "score", F.col("company").alias("company_name"))
    ordinals = number_within(keys, ["section"], priority(), "ordinal").select("lead_id", "ordinal")
    return routed.join(ordinals, "lead_id")


# --- CRM ----------------------------------------------------------------------------


def crm_bound(leads: DataFrame, companies: DataFrame) -> DataFrame:
    """New qualified leads of verified companies."""
    comp = companies.where(F.col("nip_status") == VERIFIED).select(
        F.col("id").alias("company_id"), F.col("name").alias("company_name"), "nip", "address", "regon", "krs", "pkd_main"
    )
    new = leads.where((F.col("status") == "new") & F.col("qualified")).select(
        F.col("id").alias("lead_id"), "company_id", "score", "positions"
    )
    return new.join(comp, "company_id")


def crm_payload(leads: DataFrame, companies: DataFrame, source_label: str = "feeds") -> DataFrame:
    """Organisation, deal and note contents per CRM-bound lead; the board is never sent."""
    rows = crm_bound(leads, companies)
    fields = F.map_filter(
        F.create_map(
            F.lit("nip"), F.col("nip"), F.lit("regon"), F.col("regon"), F.lit("krs"), F.col("krs"),
            F.lit("pkd"), F.col("pkd_main"), F.lit("source"), F.lit(source_label),
        ),
        lambda k, v: v.isNotNull() & (v != ""),
    )
    positions = F.coalesce(F.col("positions"), F.array().cast("array<string>"))
    return rows.select(
        "lead_id",
        F.col("company_name").alias("org_name"),
        F.col("address").alias("org_address"),
        fields.alias("org_fields"),
        F.concat(F.array_join(positions, ", "), F.lit(" — "), F.col("company_name")).alias("deal_title"),
        F.concat(F.lit(f"Source: {source_label} | positions: "), F.array_join(positions, "; ")).alias("note"),
    )


def crm_request_bodies(payload: DataFrame, field_keys: dict[str, str], stage_id: int = 0) -> DataFrame:
    """JSON request bodies for the CRM per lead: organisation, deal and note.

    ``payload`` is ``crm_payload``'s output.  ``field_keys`` maps our custom field
    names (nip, regon, krs, pkd, source) to the CRM's field keys; fields without
    a key or without a value are left out.  The deal carries ``stage_id`` only
    when it is not 0.
    """
    keys = F.create_map(*[x for k, v in field_keys.items() for x in (F.lit(k), F.lit(v))]) if field_keys else None
    mapped = (
        F.map_from_entries(
            F.filter(
                F.transform(F.map_entries(F.col("org_fields")), lambda e: F.struct(keys[e.getField("key")].alias("k"), e.getField("value").alias("v"))),
                lambda e: e.getField("k").isNotNull(),
            )
        )
        if keys is not None
        else F.create_map().cast("map<string,string>")
    )
    org = F.to_json(F.map_concat(
        F.create_map(F.lit("name"), F.col("org_name"), F.lit("address"), F.coalesce(F.col("org_address"), F.lit(""))),
        mapped,
    ))
    deal_fields = [F.col("deal_title").alias("title")]
    if stage_id:
        deal_fields.append(F.lit(stage_id).alias("stage_id"))
    deal = F.to_json(F.struct(*deal_fields))
    note = F.to_json(F.struct(F.col("note").alias("content")))
    return payload.select("lead_id", org.alias("org_body"), deal.alias("deal_body"), note.alias("note_body"))


def crm_sync_plan(leads: DataFrame, companies: DataFrame, crm_orgs: DataFrame, crm_deals: DataFrame) -> DataFrame:
    """Per CRM-bound lead: create organisation+deal+note, deal+note, or only a note.

    Only the first lead of a tax id in priority order may create anything;
    organisations and deals already in the CRM are reused, never updated.
    """
    rows = crm_bound(leads, companies).where(F.col("nip").isNotNull())
    orgs = crm_orgs.where(F.col("nip").isNotNull()).groupBy("nip").agg(F.min("org_id").alias("org_id"))
    open_deals = crm_deals.where(F.col("status") == "open").groupBy("org_id").agg(F.min("deal_id").alias("deal_id"))
    order_key = F.struct(
        F.col("score").isNull().alias("unscored"), (-F.col("score")).alias("neg_score"),
        F.col("company_name").alias("name"), F.col("lead_id").alias("lead_id"),
    )
    first = rows.groupBy("nip").agg(F.min(order_key).getField("lead_id").alias("_first_lead"))
    planned = rows.join(first, "nip").join(orgs, "nip", "left").join(open_deals, "org_id", "left")
    is_first = F.col("lead_id") == F.col("_first_lead")
    action = (
        F.when(~is_first, "note")
        .when(F.col("org_id").isNull(), "org_deal_note")
        .when(F.col("deal_id").isNull(), "deal_note")
        .otherwise("note")
    )
    return planned.select("lead_id", "nip", action.alias("action"), "org_id", "deal_id")


# --- delivery log -------------------------------------------------------------------


def record_deliveries(
    leads: DataFrame, deliveries: DataFrame, receipts: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Log receipts and mark their leads delivered; new leads without a receipt stay new.

    ``receipts``: lead_id, channel, org_id, deal_id (CRM id 0 means none).
    Returns (new delivery rows, all deliveries, leads after the update).
    """
    top = deliveries.agg(F.max("id")).first()[0] or 0
    rows = receipts.select(
        "lead_id", "channel", ts(as_of).alias("delivered_at"),
        F.nullif(F.col("org_id"), F.lit(0)).cast("bigint").alias("pipedrive_org_id"),
        F.nullif(F.col("deal_id"), F.lit(0)).cast("bigint").alias("pipedrive_deal_id"),
        F.lit("ok").alias("status"),
    )
    appended = with_sequence(rows, ["lead_id", "channel"], "id", start=int(top) + 1)
    appended = appended.select("id", "lead_id", "channel", "delivered_at", "pipedrive_org_id", "pipedrive_deal_id", "status")
    delivered = receipts.select(F.col("lead_id").alias("id")).distinct().withColumn("_got", F.lit(True))
    updated = leads.join(delivered, "id", "left").withColumn(
        "status", F.when(F.col("_got") & (F.col("status") == "new"), F.lit("delivered")).otherwise(F.col("status"))
    ).drop("_got").select(*leads.columns)
    return appended, deliveries.unionByName(appended), updated


def receipts_for(routed: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """Receipts of one delivery: every routed lead went into the digest (dropped ones included,
    which starts their suppression window) and CRM-bound ones were pushed."""
    digest = routed.select("lead_id", F.lit("signal").alias("channel"), F.lit(0).alias("org_id"), F.lit(0).alias("deal_id"))
    if plan is None:
        return digest
    crm = plan.select(
        "lead_id", F.lit("pipedrive").alias("channel"),
        F.coalesce(F.col("org_id"), F.lit(0)).alias("org_id"), F.coalesce(F.col("deal_id"), F.lit(0)).alias("deal_id"),
    )
    return digest.unionByName(crm)



# Equivalent SQL (DuckDB, tables as views) stating what the delivery jobs return.

DELIVERABLE_LEADS_SQL = """
SELECT l.id AS lead_id, l.company_id, l.run_id, l.qualified, l.score, c.name AS company_name, c.nip_status
FROM leads l JOIN companies c ON c.id = l.company_id
WHERE l.status = 'new' AND (l.qualified OR c.nip_status IN ('pending', 'unresolved'))
"""

_OFFER_CONTACTS = """
offer_contacts AS (
  SELECT company_id,
         arg_min(website, (source, external_id)) FILTER (WHERE coalesce(website, '') <> '') AS o_website,
         arg_min(email, (source, external_id)) FILTER (WHERE coalesce(email, '') <> '') AS o_email,
         arg_min(phone, (source, external_id)) FILTER (WHERE coalesce(phone, '') <> '') AS o_phone,
         arg_min(url, (source, external_id)) FILTER (WHERE coalesce(url, '') <> '') AS o_url,
         arg_min(contact_person, (source, external_id)) FILTER (WHERE coalesce(contact_person, '') <> '') AS o_contact_person,
         arg_min(work_location, (source, external_id)) FILTER (WHERE coalesce(work_location, '') <> '') AS o_work_location
  FROM stored_offers WHERE company_id IS NOT NULL GROUP BY company_id
)"""

BEST_CONTACTS_SQL = "WITH " + _OFFER_CONTACTS + """
SELECT c.id AS company_id,
       coalesce(nullif(c.website, ''), o_website, '') AS website,
       coalesce(nullif(c.email, ''), o_email, '') AS email,
       coalesce(nullif(c.phone, ''), o_phone, '') AS phone,
       coalesce(o_url, '') AS url, coalesce(o_contact_person, '') AS contact_person,
       coalesce(o_work_location, '') AS work_location
FROM companies c JOIN offer_contacts o ON o.company_id = c.id
"""

_VIEW = "WITH " + _OFFER_CONTACTS + """, view AS (
  SELECT l.id AS lead_id, coalesce(c.name, '') AS company, coalesce(c.nip, '') AS nip, coalesce(c.address, '') AS location,
         coalesce(nullif(c.headcount, ''), nullif(c.company_size, ''), '') AS employment,
         coalesce(nullif(c.phone, ''), o_phone, '') AS phone, coalesce(nullif(c.email, ''), o_email, '') AS email,
         coalesce(nullif(c.website, ''), o_website, '') AS website, coalesce(o_url, '') AS url,
         coalesce(o_contact_person, '') AS contact_person, coalesce(o_work_location, '') AS work_location,
         l.positions, l.score, l.qualified, c.nip_status, c.name AS company_name
  FROM leads l JOIN companies c ON c.id = l.company_id LEFT JOIN offer_contacts o ON o.company_id = l.company_id
  WHERE l.status = 'new' AND (l.qualified OR c.nip_status IN ('pending', 'unresolved'))
), routed AS (
  SELECT *, CASE WHEN nip_status = 'verified' THEN 'verified'
                 WHEN phone <> '' OR email <> '' OR url <> '' THEN 'unverified' ELSE 'dropped' END AS section
  FROM view
)"""

LEAD_VIEWS_SQL = _VIEW + """
SELECT lead_id, company, nip, location, employment, phone, email, website, url, contact_person, work_location,
       positions, score FROM routed
"""

ROUTED_LEADS_SQL = _VIEW + """
SELECT lead_id, section, section = 'verified' AND qualified AS to_crm FROM routed
"""

LEAD_RANKS_SQL = """
SELECT l.id AS lead_id, l.score, c.name,
       row_number() OVER (ORDER BY l.score DESC NULLS LAST, c.name COLLATE "C" ASC, l.id ASC) AS rank
FROM leads l JOIN companies c ON c.id = l.company_id
WHERE l.status = 'new' AND (l.qualified OR c.nip_status IN ('pending', 'unresolved'))
"""

SECTION_ORDINALS_SQL = _VIEW + """
SELECT lead_id, section,
       row_number() OVER (PARTITION BY section ORDER BY score DESC NULLS LAST, company_name COLLATE "C" ASC, lead_id ASC) AS ordinal
FROM routed
"""

CRM_ACTIONS_SQL = """
WITH bound AS (
  SELECT l.id AS lead_id, l.score, c.name, c.nip FROM leads l JOIN companies c ON c.id = l.company_id
  WHERE l.status = 'new' AND l.qualified AND c.nip_status = 'verified' AND c.nip IS NOT NULL
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY nip ORDER BY score DESC NULLS LAST, name COLLATE "C", lead_id) = 1 AS first FROM bound
), orgs AS (SELECT nip, min(org_id) AS org_id FROM crm_orgs WHERE nip IS NOT NULL GROUP BY nip),
deals AS (SELECT org_id, min(deal_id) AS deal_id FROM crm_deals WHERE status = 'open' GROUP BY org_id)
SELECT f.lead_id, f.nip,
       CASE WHEN NOT first THEN 'note' WHEN o.org_id IS NULL THEN 'org_deal_note'
            WHEN d.deal_id IS NULL THEN 'deal_note' ELSE 'note' END AS action,
       o.org_id, d.deal_id
FROM firsts f LEFT JOIN orgs o ON o.nip = f.nip LEFT JOIN deals d ON d.org_id = o.org_id
"""

CRM_BODIES_SQL = """
SELECT l.id AS lead_id, c.name AS org_name, c.address AS org_address,
       map_from_entries(list_filter([('nip', c.nip), ('regon', c.regon), ('krs', c.krs), ('pkd', c.pkd_main), ('source', 'feeds')],
                                    lambda e: e[2] IS NOT NULL AND e[2] <> '')) AS org_fields,
       array_to_string(l.positions, ', ') || ' — ' || c.name AS deal_title,
       'Source: feeds | positions: ' || array_to_string(l.positions, '; ') AS note
FROM leads l JOIN companies c ON c.id = l.company_id
WHERE l.status = 'new' AND l.qualified AND c.nip_status = 'verified'
"""
