"""Declared schemas of the stored tables and the landed feed.  Readers never infer one."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()
MONEY = T.DecimalType(18, 4)

BOARD = T.ArrayType(T.StructType([T.StructField("name", S), T.StructField("role", S)]))


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


# Columns every offer carries, in feed order; shared by landed rows and stored offers.
OFFER_FIELDS = [
    ("nip", S), ("company_name", S), ("position", S), ("location", S), ("vacancies", L),
    ("salary_from", D), ("salary_to", D), ("phone", S), ("email", S), ("url", S),
    ("contact_person", S), ("work_location", S), ("website", S), ("score", L), ("scraped_at", S),
]
OFFER_COLUMNS = [name for name, _ in OFFER_FIELDS]
OFFER_STRING_COLUMNS = [name for name, dtype in OFFER_FIELDS if dtype == S and name != "nip"]

FEED_OFFERS = _struct(
    ("feed_file", S), ("offer_index", L), ("contract_version", L), ("source", S),
    ("exported_at", S), ("received_at", TS), ("external_id", S), *OFFER_FIELDS, ("extra", S),
)

STORED_OFFERS = _struct(
    ("source", S), ("external_id", S), *OFFER_FIELDS,
    ("ingested_at", TS), ("company_id", L), ("payload", S),
)

COMPANIES = _struct(
    ("id", L), ("nip", S), ("name", S), ("nip_status", S), ("address", S), ("regon", S),
    ("krs", S), ("legal_form", S), ("pkd_main", S), ("company_size", S), ("website", S),
    ("email", S), ("phone", S), ("board_members", BOARD), ("headcount", S),
    ("share_capital", S), ("registered_since", S), ("first_seen", TS), ("last_seen", TS),
)

# The thirteen columns enrichment may fill, in table order.
FILLABLE_COLUMNS = [
    "address", "regon", "krs", "legal_form", "pkd_main", "company_size", "website", "email",
    "phone", "board_members", "headcount", "share_capital", "registered_since",
]

LEADS = _struct(
    ("id", L), ("company_id", L), ("run_id", L), ("positions", T.ArrayType(S)), ("score", L),
    ("qualified", B), ("status", S), ("reason", S), ("created_at", TS),
)

DELIVERIES = _struct(
    ("id", L), ("lead_id", L), ("channel", S), ("delivered_at", TS),
    ("pipedrive_org_id", L), ("pipedrive_deal_id", L), ("status", S),
)

REGISTRY_RESPONSES = _struct(
    ("api", S), ("identifier", S), ("status", S), ("payload", S), ("fetched_at", TS),
)

# What the paid directory answers when asked, and the answers that earlier runs paid for.
DIRECTORY_ANSWERS = _struct(("api", S), ("identifier", S), ("status", S), ("payload", S))
DIRECTORY_CACHE = _struct(("api", S), ("identifier", S), ("payload", S), ("fetched_at", TS))
# What the statistical and the court registry answered, 'null' for a tax id that they do not know.
REGISTRY_CACHE = DIRECTORY_CACHE

SPEND_LOG = _struct(("day", T.DateType()), ("api", S), ("pln", MONEY))

CRM_ORGS = _struct(("org_id", L), ("nip", S), ("name", S), ("add_time", TS))
CRM_DEALS = _struct(("deal_id", L), ("org_id", L), ("title", S), ("status", S), ("add_time", TS))

LISTING_JOBS = _struct(
    ("job_id", S), ("title", S), ("location_city", S), ("location_region", S),
    ("employer_id", S), ("fetched_at", TS),
)
LISTING_EMPLOYERS = _struct(("employer_id", S), ("name", S), ("nip", S), ("phone", S), ("email", S))
LISTING_PHONES = _struct(("job_id", S), ("phone", S))

# Highest id ever issued per table; company ids of merged-away companies are never reused.
ID_MARKS = _struct(("table_name", S), ("high_id", L))

#: No stored offer that was ingested earlier can lead to a lead.
OFFER_MARKS = _struct(("fresh_since", TS))

#: What identifies an offer.
OFFER_KEY = ["source", "external_id"]

TABLES: dict[str, T.StructType] = {
    "feed_offers": FEED_OFFERS,
    "stored_offers": STORED_OFFERS,
    "companies": COMPANIES,
    "leads": LEADS,
    "deliveries": DELIVERIES,
    "registry_responses": REGISTRY_RESPONSES,
    "directory_answers": DIRECTORY_ANSWERS,
    "directory_cache": DIRECTORY_CACHE,
    "registry_cache": REGISTRY_CACHE,
    "spend_log": SPEND_LOG,
    "crm_orgs": CRM_ORGS,
    "crm_deals": CRM_DEALS,
    "listing_jobs": LISTING_JOBS,
    "listing_employers": LISTING_EMPLOYERS,
    "listing_phones": LISTING_PHONES,
    "id_marks": ID_MARKS,
    "offer_marks": OFFER_MARKS,
}
