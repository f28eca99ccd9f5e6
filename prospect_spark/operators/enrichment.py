"""Filling empty company fields from feed extras and registry data.

The first non-empty value wins for good: a fill only ever writes into a column
that is NULL or '', never over a value.  Order within a run: registry block of
the company's first government-feed offer, then the statistical registry (by
tax id), then the court registry (by court number, including a number the
statistical registry has just supplied).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospect_spark.functions.values import fill_empty, has_text, is_blank
from prospect_spark.session import cut_lineage
from prospect_spark.sources import registry
from prospect_spark.sources.feeds import json_string_at
from prospect_spark.sources.tables import conform

EXTRA_FIELDS = [
    ("pkd_main", "pkdMain"), ("company_size", "companySize"),
    ("legal_form", "legalForm"), ("registered_since", "registeredSince"),
]

STATISTICAL_FIELDS = ["regon", "krs", "phone", "email", "website", "address", "headcount", "legal_form", "registered_since"]

BACKLOG_FIELDS = [
    "phone", "email", "website", "address", "krs", "regon", "board_members", "headcount", "share_capital",
    "registered_since",
]


def enrichment_backlog(companies: DataFrame) -> DataFrame:
    """Verified companies with a registry gap, flagged with the registry that could fill it.

    A string is empty when NULL or ''; a board is empty only when NULL ([] means fetched).
    """
    def empty(c: str):
        return F.col(c).isNull() if c == "board_members" else is_blank(c)

    verified = companies.where(F.col("nip_status") == "verified")
    gaps = verified.where(F.greatest(*[empty(c) for c in BACKLOG_FIELDS]))
    stat_fields = ["regon", "krs", "phone", "email", "website", "address", "headcount", "registered_since"]
    return gaps.select(
        "id",
        F.greatest(*[empty(c) for c in stat_fields]).alias("needs_statistical"),
        (has_text("krs") & (empty("board_members") | empty("share_capital"))).alias("needs_court"),
    )


def conform_companies(companies: DataFrame) -> DataFrame:
    """Bring a company snapshot of the older layout to the current one: the later
    business columns become '' where NULL or missing.  Idempotent."""
    return conform(companies, "companies")


def fill_missing(companies: DataFrame, patches: DataFrame, columns: list[str]) -> DataFrame:
    """Write patch values into empty company columns only.

    ``patches``: id plus ``columns`` (one row per id at most).  Idempotent, and
    a non-empty company value never changes.
    """
    p = patches.select("id", *[F.col(c).alias(f"_p_{c}") for c in columns])
    joined = companies.join(p, "id", "left")
    for c in columns:
        joined = joined.withColumn(c, fill_empty(F.col(c), F.col(f"_p_{c}")))
    return joined.drop(*[f"_p_{c}" for c in columns])


def first_cbop_extras(stored: DataFrame) -> DataFrame:
    """Registry block of each company's first government-feed offer (lowest external id)."""
    cbop = stored.where((F.col("source") == "cbop") & F.col("company_id").isNotNull())
    first = cbop.groupBy("company_id").agg(F.min_by("payload", "external_id").alias("payload"))
    parsed = first.withColumn("_v", F.try_parse_json(F.col("payload")))
    return parsed.select(
        F.col("company_id").alias("id"),
        *[json_string_at(F.col("_v"), f"$.extra.regon.{key}").alias(f"x_{col}") for col, key in EXTRA_FIELDS],
    )


def fill_from_feed_extras(companies: DataFrame, stored: DataFrame) -> DataFrame:
    """Companies missing industry code, size band or legal form, filled from feed extras.

    Returns the rows of such companies that have a government-feed offer, with
    the four columns after filling (others unchanged).
    """
    needy = companies.where(is_blank("pkd_main") | is_blank("company_size") | is_blank("legal_form"))
    extras = first_cbop_extras(stored)
    joined = needy.join(extras, "id")
    for col, _ in EXTRA_FIELDS:
        joined = joined.withColumn(col, fill_empty(F.col(col), F.col(f"x_{col}")))
    return joined.drop(*[f"x_{c}" for c, _ in EXTRA_FIELDS])


def apply_feed_extras(companies: DataFrame, stored: DataFrame) -> DataFrame:
    """The whole company table with feed extras applied where they fill a gap."""
    filled = fill_from_feed_extras(companies, stored).select("id", *[F.col(c).alias(f"_f_{c}") for c, _ in EXTRA_FIELDS])
    out = companies.join(filled, "id", "left")
    for col, _ in EXTRA_FIELDS:
        out = out.withColumn(col, F.coalesce(F.col(f"_f_{col}"), F.col(col)))
    return out.drop(*[f"_f_{c}" for c, _ in EXTRA_FIELDS])


def statistical_backlog(companies: DataFrame) -> DataFrame:
    return companies.where(
        (F.col("nip_status") == "verified") & F.col("nip").isNotNull()
        & F.greatest(*[is_blank(c) for c in STATISTICAL_FIELDS])
    )


def enrich_from_statistical(companies: DataFrame, reports: DataFrame) -> DataFrame:
    """Verified companies with a gap the statistical registry covers, filled by tax id.

    Returns those companies (all columns) with ``enriched``: a report with
    status 'ok' arrived while ``regon`` was empty; and ``failed``: the lookup
    ended in an error.
    """
    backlog = statistical_backlog(companies)
    rep = reports.select("nip", F.col("status").alias("_status"), *[F.col(c).alias(f"_r_{c}") for c in STATISTICAL_FIELDS])
    joined = backlog.join(rep, "nip", "left")
    ok = F.col("_status") == "ok"
    enriched = ok & is_blank("regon")
    joined = joined.withColumn("enriched", F.coalesce(enriched, F.lit(False)))
    joined = joined.withColumn("failed", F.coalesce(F.col("_status") == "error", F.lit(False)))
    for c in STATISTICAL_FIELDS:
        joined = joined.withColumn(c, F.when(ok, fill_empty(F.col(c), F.col(f"_r_{c}"))).otherwise(F.col(c)))
    return joined.drop("_status", *[f"_r_{c}" for c in STATISTICAL_FIELDS])


def court_backlog(companies: DataFrame) -> DataFrame:
    return companies.where(
        (F.col("nip_status") == "verified") & has_text("krs")
        & (F.col("board_members").isNull() | is_blank("share_capital"))
    )


def newest_extracts(responses: DataFrame) -> DataFrame:
    return extracts_from(registry.court_answers(responses))


def extracts_from(answers: DataFrame) -> DataFrame:
    """Board and share capital of each court number that was found: krs, _board, _capital."""
    board, capital = registry.court_columns(F.col("payload"))
    return answers.where(F.col("status") == "ok").select(F.col("identifier").alias("krs"), board.alias("_board"), capital.alias("_capital"))


def enrich_from_court(companies: DataFrame, extracts: DataFrame) -> DataFrame:
    """Verified companies with a court number and a missing board or capital, filled from the extract.

    ``extracts``: krs, _board, _capital.  A NULL board becomes the extract's
    board ([] when it lists nobody); an empty capital takes a non-empty one.
    """
    backlog = court_backlog(companies)
    joined = backlog.join(extracts, "krs", "left")
    have = F.col("_board").isNotNull() | F.col("_capital").isNotNull()
    new_board = F.coalesce(F.col("_board"), F.array().cast(registry.BOARD_TYPE))
    board_written = F.col("board_members").isNull() & have
    capital_written = is_blank("share_capital") & has_text("_capital")
    out = joined.withColumn("enriched", F.coalesce(board_written | capital_written, F.lit(False)))
    out = out.withColumn("board_members", F.when(board_written, new_board).otherwise(F.col("board_members")))
    out = out.withColumn("share_capital", F.when(capital_written, F.col("_capital")).otherwise(F.col("share_capital")))
    return out.drop("_board", "_capital")


def merge_rows(companies: DataFrame, changed: DataFrame, columns: list[str]) -> DataFrame:
    """The company table with ``columns`` taken from ``changed`` rows (by id) where present."""
    c = changed.select("id", *[F.col(x).alias(f"_n_{x}") for x in columns], F.lit(True).alias("_changed"))
    out = companies.join(c, "id", "left")
    for x in columns:
        out = out.withColumn(x, F.when(F.col("_changed"), F.col(f"_n_{x}")).otherwise(F.col(x)))
    return out.drop("_changed", *[f"_n_{x}" for x in columns])


@dataclass
class Enrichment:
    companies: DataFrame
    #: One row with statistical_enriched, court_enriched and failed (companies whose lookup
    #: ended in an error; one failing in both registries counts twice).
    counters: DataFrame
    #: Every key looked up: api, identifier, status, payload, fetched_at, cached.
    lookups: DataFrame


def enrich_companies(
    companies: DataFrame, stored: DataFrame, responses: DataFrame, cache: DataFrame, as_of: datetime, ttl_days: int,
) -> Enrichment:
    """Feed extras, then the statistical registry, then the court registry.

    Answers come from ``cache`` while they are valid; ``registry.cache_entries``
    of the lookups are what the next run finds there.  Lookups and filled rows are
    materialised, as several results read them.
    """
    # Read by both registries and by the result; the offers' JSON texts are gone through once for all of them.
    after_extras = cut_lineage(apply_feed_extras(companies, stored))
    nips = statistical_backlog(after_extras).select(F.col("nip").alias("identifier")).distinct()
    reports = cut_lineage(registry.look_up(registry.STAT_SEARCH, nips, partial(registry.statistical_answers, responses), cache, as_of, ttl_days))
    stat = cut_lineage(enrich_from_statistical(after_extras, registry.reports_from(reports)))
    after_stat = merge_rows(after_extras, stat, STATISTICAL_FIELDS)
    numbers = court_backlog(after_stat).select(F.col("krs").alias("identifier")).distinct()
    extracts = cut_lineage(registry.look_up(registry.COURT_EXTRACT, numbers, partial(registry.court_answers, responses), cache, as_of, ttl_days))
    court = cut_lineage(enrich_from_court(after_stat, extracts_from(extracts)))
    after_court = merge_rows(after_stat, court, ["board_members", "share_capital"])
    k = F.lit(1).alias("_k")
    failed = extracts.where(F.col("status") == "error").select(F.col("identifier").alias("krs"))
    counters = (
        stat.agg(F.count_if("enriched").alias("statistical_enriched"), F.count_if("failed").alias("_stat_failed")).select("*", k)
        .join(court.agg(F.count_if("enriched").alias("court_enriched")).select("*", k), "_k")
        .join(court.join(failed, "krs", "left_semi").agg(F.count(F.lit(1)).alias("_court_failed")).select("*", k), "_k")
        .select("statistical_enriched", "court_enriched", (F.col("_stat_failed") + F.col("_court_failed")).alias("failed"))
    )
    return Enrichment(after_court, counters, reports.unionByName(extracts))


# Equivalent SQL (DuckDB, tables as views) for the backlog and layout jobs.

ENRICHMENT_BACKLOG_SQL = """
SELECT id,
       coalesce(regon, '') = '' OR coalesce(krs, '') = '' OR coalesce(phone, '') = '' OR coalesce(email, '') = ''
         OR coalesce(website, '') = '' OR coalesce(address, '') = '' OR coalesce(headcount, '') = ''
         OR coalesce(registered_since, '') = '' AS needs_statistical,
       coalesce(krs, '') <> '' AND (board_members IS NULL OR coalesce(share_capital, '') = '') AS needs_court
FROM companies
WHERE nip_status = 'verified'
  AND (coalesce(phone, '') = '' OR coalesce(email, '') = '' OR coalesce(website, '') = '' OR coalesce(address, '') = ''
       OR coalesce(krs, '') = '' OR coalesce(regon, '') = '' OR board_members IS NULL OR coalesce(headcount, '') = ''
       OR coalesce(share_capital, '') = '' OR coalesce(registered_since, '') = '')
"""

CONFORMED_COMPANIES_SQL = """
SELECT id, coalesce(headcount, '') AS headcount, coalesce(share_capital, '') AS share_capital,
       coalesce(registered_since, '') AS registered_since
FROM companies
"""

FEED_EXTRAS_FILL_SQL = """
WITH first AS (
  SELECT company_id, arg_min({'p': payload}, external_id).p AS payload FROM stored_offers
  WHERE source = 'cbop' AND company_id IS NOT NULL GROUP BY company_id
), x AS (
  SELECT company_id,
         CASE WHEN json_valid(payload) AND json_type(payload::JSON, '$.extra.regon.pkdMain') = 'VARCHAR' THEN json_extract_string(payload, '$.extra.regon.pkdMain') END AS pkd,
         CASE WHEN json_valid(payload) AND json_type(payload::JSON, '$.extra.regon.companySize') = 'VARCHAR' THEN json_extract_string(payload, '$.extra.regon.companySize') END AS size,
         CASE WHEN json_valid(payload) AND json_type(payload::JSON, '$.extra.regon.legalForm') = 'VARCHAR' THEN json_extract_string(payload, '$.extra.regon.legalForm') END AS form,
         CASE WHEN json_valid(payload) AND json_type(payload::JSON, '$.extra.regon.registeredSince') = 'VARCHAR' THEN json_extract_string(payload, '$.extra.regon.registeredSince') END AS since
  FROM first
)
SELECT c.id,
       CASE WHEN coalesce(c.pkd_main, '') <> '' THEN c.pkd_main WHEN coalesce(x.pkd, '') <> '' THEN x.pkd ELSE c.pkd_main END AS pkd_main,
       CASE WHEN coalesce(c.company_size, '') <> '' THEN c.company_size WHEN coalesce(x.size, '') <> '' THEN x.size ELSE c.company_size END AS company_size,
       CASE WHEN coalesce(c.legal_form, '') <> '' THEN c.legal_form WHEN coalesce(x.form, '') <> '' THEN x.form ELSE c.legal_form END AS legal_form,
       CASE WHEN coalesce(c.registered_since, '') <> '' THEN c.registered_since WHEN coalesce(x.since, '') <> '' THEN x.since ELSE c.registered_since END AS registered_since
FROM companies c JOIN x ON x.company_id = c.id
WHERE coalesce(c.pkd_main, '') = '' OR coalesce(c.company_size, '') = '' OR coalesce(c.legal_form, '') = ''
"""
