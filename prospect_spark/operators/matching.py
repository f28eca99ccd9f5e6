"""Attaching stored offers to companies.

The daily match takes unattached offers one at a time in ``(source,
external_id)`` order; each offer sees the companies made or changed by earlier
ones.  Because a tax id's owner and a name's lowest-id company (its *head*)
never change once set, the sequential loop has an equivalent set form, which
is what is computed here with a fixed number of joins and aggregations:

1. A *first sighting* is the earliest offer of each tax id no company holds.
2. *Events* are the first sightings plus every offer without a tax id; other
   offers follow the company of their tax id.
3. A non-empty normalised name's head is its lowest-id existing company; if it
   has none, the name's earliest event creates the head.
4. A head without a tax id is promoted by the earliest first sighting of its
   name (verified, name kept).  Every other first sighting creates a company.
5. An offer without a tax id joins its name's head; with an empty normalised
   name it creates its own company.
6. New ids continue from the highest id so far, in the order of the creating offers.

Two tax ids sharing a name stay two companies: this is not connected components.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospect_spark.functions.names import name_key_sql, normalized_name
from prospect_spark.functions.values import ts
from prospect_spark.operators.ordering import with_sequence
from prospect_spark.operators.skew import left_join_present
from prospect_spark.schemas import COMPANIES, OFFER_KEY



def _key() -> Column:
    return F.struct(F.col("source"), F.col("external_id"))


def unattached(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("company_id").isNull())


def unattached_offers(stored: DataFrame) -> DataFrame:
    """Unattached offers numbered from 1 in the order the match processes them."""
    offers = unattached(stored).select(*OFFER_KEY)
    return with_sequence(offers, OFFER_KEY, "seq")


def company_names(companies: DataFrame) -> DataFrame:
    return companies.select("id", "nip", normalized_name(F.col("name")).alias("nn"))


def name_heads(companies: DataFrame) -> DataFrame:
    """Lowest-id company per non-empty normalised name, and whether it has a tax id."""
    named = company_names(companies).where(F.col("nn") != "")
    return named.groupBy("nn").agg(
        F.min("id").alias("head_id"),
        F.min_by(F.col("nip").isNotNull(), F.col("id")).alias("head_has_nip"),
    )


def match_by_tax_id(stored: DataFrame, companies: DataFrame) -> DataFrame:
    """Unattached offers with a tax id linked to the company holding exactly that tax id."""
    offers = unattached(stored).where(F.col("nip").isNotNull()).select(*OFFER_KEY, "nip")
    owners = companies.where(F.col("nip").isNotNull()).select("nip", F.col("id").alias("company_id"))
    return offers.join(owners, "nip").select(*OFFER_KEY, "company_id")


def match_by_name(stored: DataFrame, companies: DataFrame) -> DataFrame:
    """Unattached offers without a tax id linked to the lowest-id company of the same normalised name."""
    offers = unattached(stored).where(F.col("nip").isNull()).select(
        *OFFER_KEY, normalized_name(F.col("company_name")).alias("nn")
    )
    heads = name_heads(companies).select("nn", F.col("head_id").alias("company_id"))
    return offers.where(F.col("nn") != "").join(heads, "nn").select(*OFFER_KEY, "company_id")


@dataclass
class KnownCompanies:
    """What the match needs to know about the companies: each tax id's owner, each name's head and the highest id so far."""

    owners: DataFrame  # nip, owner_id
    heads: DataFrame  # nn, head_id, head_has_nip
    high_id: int


def known_companies(companies: DataFrame) -> KnownCompanies:
    return KnownCompanies(tax_id_owners(companies), name_heads(companies), _max_company_id(companies))


@dataclass
class MatchResult:
    links: DataFrame  # source, external_id, company_id for every offer that was unattached
    created: DataFrame  # new company rows in the companies layout
    promoted: DataFrame  # company_id, nip: existing or new heads given a tax id
    companies: DataFrame  # the company table after the match
    offers: DataFrame  # the stored offers after the match
    changed_companies: DataFrame  # of companies, those that offers were attached to
    changed_offers: DataFrame  # of offers, those that were attached


def tax_id_owners(companies: DataFrame) -> DataFrame:
    return companies.where(F.col("nip").isNotNull()).select("nip", F.col("id").alias("owner_id"))


def _events(stored: DataFrame, owners: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    offers = unattached(stored).select(
        *OFFER_KEY, "nip", "company_name", normalized_name(F.col("company_name")).alias("nn")
    )
    # Most new offers have no tax id; they stay where they are.
    offers = keep(left_join_present(offers, owners, "nip"))
    sightings = (
        offers.where(F.col("nip").isNotNull() & F.col("owner_id").isNull())
        .groupBy("nip")
        .agg(F.min_by(F.struct("source", "external_id", "company_name", "nn"), _key()).alias("_e"))
        .select("nip", "_e.*")
        .withColumn("kind", F.lit("sighting"))
    )
    nipless = offers.where(F.col("nip").isNull()).select(
        "nip", *OFFER_KEY, "company_name", "nn", F.lit("nipless").alias("kind")
    )
    return offers, sightings.unionByName(nipless)


def _event_roles(events: DataFrame, heads: DataFrame) -> DataFrame:
    """For every event: 'create', 'promote' (a head) or 'join' (a head), and which head."""
    per_name = events.where(F.col("nn") != "").groupBy("nn").agg(
        F.min_by(F.struct("source", "external_id", "kind"), _key()).alias("_first"),
        F.min(F.when(F.col("kind") == "sighting", _key())).alias("_first_sighting"),
    )
    # Both tables have one row per name and are joined first, so that events meet names in a single join:
    # adaptive execution splits a hot name's events there, which it cannot do before another join on the name.
    per_name = per_name.join(heads, "nn", "left")
    ev = events.join(per_name, "nn", "left")
    key = _key()
    named = F.col("nn") != ""
    existing = F.col("head_id").isNotNull()
    is_first = (F.col("_first.source") == F.col("source")) & (F.col("_first.external_id") == F.col("external_id"))
    is_first_sighting = F.col("_first_sighting") == key
    head_nipless = F.when(existing, ~F.col("head_has_nip")).otherwise(F.col("_first.kind") == "nipless")
    sighting = F.col("kind") == "sighting"
    role = (
        F.when(~named, "create")
        .when(~existing & is_first, "create")
        .when(sighting & head_nipless & is_first_sighting, "promote")
        .when(sighting, "create")
        .otherwise("join")
    )
    return ev.withColumn("role", role).select(
        "nip", *OFFER_KEY, "company_name", "nn", "kind", "role", "head_id",
        F.col("_first.source").alias("head_source"), F.col("_first.external_id").alias("head_external_id"),
    )


def _max_company_id(companies: DataFrame) -> int:
    # One scalar: the highest id ever issued continues the sequence.
    value = companies.agg(F.max("id")).first()[0]
    return int(value or 0)


def attach_offers(
    stored: DataFrame, companies: DataFrame, as_of: datetime, keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    id_floor: int = 0, known: KnownCompanies | None = None,
) -> MatchResult:
    """Run the daily match on every unattached stored offer.

    ``keep`` is applied to the offers, their roles and the links, which several
    results read; a caller writing more than one passes ``cut_lineage`` so they are
    computed once.
    New ids continue after the highest current id, or after ``id_floor`` (the
    highest id ever issued) when that is higher.  ``known`` comes from a stored
    index, if there is one; otherwise it is worked out from all companies.
    """
    known = known or known_companies(companies)
    offers, events = _events(stored, known.owners, keep)
    roles = keep(_event_roles(events, known.heads))

    creators = roles.where(F.col("role") == "create")
    created_ids = with_sequence(
        creators.select(*OFFER_KEY, "nip", "company_name", "nn"), OFFER_KEY, "new_id",
        start=max(known.high_id, id_floor) + 1,
    )

    # Heads created in this batch, by name.
    created_heads = created_ids.select(
        F.col("source").alias("head_source"), F.col("external_id").alias("head_external_id"),
        F.col("new_id").alias("created_head_id"),
    )
    resolved = roles.join(created_heads, ["head_source", "head_external_id"], "left").join(
        created_ids.select(*OFFER_KEY, "new_id"), OFFER_KEY, "left"
    )
    head = F.coalesce(F.col("head_id"), F.col("created_head_id"))
    resolved = resolved.withColumn(
        "event_company", F.when(F.col("role") == "create", F.col("new_id")).otherwise(head)
    )

    sighting_company = resolved.where(F.col("kind") == "sighting").select("nip", F.col("event_company").alias("nip_company"))
    event_company = resolved.select(*OFFER_KEY, F.col("event_company"))
    links = keep(
        left_join_present(offers, sighting_company, "nip")
        .join(event_company, OFFER_KEY, "left")
        .select(
            *OFFER_KEY,
            F.when(F.col("nip").isNotNull(), F.coalesce("owner_id", "nip_company"))
            .otherwise(F.col("event_company")).alias("company_id"),
        )
    )

    promoted = resolved.where(F.col("role") == "promote").select(
        F.col("event_company").alias("company_id"), "nip"
    )

    created = created_ids.select(
        F.col("new_id").alias("id"), "nip", F.col("company_name").alias("name"),
        F.when(F.col("nip").isNotNull(), "verified").otherwise("pending").alias("nip_status"),
    )
    created = new_company_rows(created, as_of)

    touched = links.select(F.col("company_id").alias("id")).distinct().withColumn("_touched", F.lit(True))
    promo = promoted.select(F.col("company_id").alias("id"), F.col("nip").alias("_promoted_nip"))
    all_companies = companies.unionByName(created)
    company_cols = []
    for field in COMPANIES.fields:
        name = field.name
        if name == "nip":
            company_cols.append(F.coalesce(F.col("nip"), F.col("_promoted_nip")).alias("nip"))
        elif name == "nip_status":
            company_cols.append(
                F.when(F.col("_promoted_nip").isNotNull(), "verified").otherwise(F.col("nip_status")).alias(name)
            )
        elif name == "last_seen":
            company_cols.append(F.when(F.col("_touched"), ts(as_of)).otherwise(F.col("last_seen")).alias(name))
        else:
            company_cols.append(F.col(name))

    def seen(how: str) -> DataFrame:
        return all_companies.join(touched, "id", how).join(promo, "id", "left").select(*company_cols)

    def attached(how: str) -> DataFrame:
        return stored.join(links.withColumnRenamed("company_id", "_linked"), OFFER_KEY, how).withColumn(
            "company_id", F.coalesce(F.col("company_id"), F.col("_linked"))
        ).select(*stored.columns)

    return MatchResult(
        links=links, created=created, promoted=promoted, companies=seen("left"), offers=attached("left"),
        changed_companies=seen("inner"), changed_offers=attached("inner"),
    )


def new_company_rows(df: DataFrame, as_of: datetime) -> DataFrame:
    """Complete (id, nip, name, nip_status) rows to the companies layout: unknown fields ''."""
    cols = []
    present = set(df.columns)
    for field in COMPANIES.fields:
        name = field.name
        if name in present:
            cols.append(F.col(name).cast(field.dataType))
        elif name in ("first_seen", "last_seen"):
            cols.append(ts(as_of).alias(name))
        elif name == "board_members":
            cols.append(F.lit(None).cast(field.dataType).alias(name))
        else:
            cols.append(F.lit("").alias(name))
    return df.select(*cols)


def promote_provisional(stored: DataFrame, companies: DataFrame) -> DataFrame:
    """Existing tax-id-less heads that the earliest first sighting of their name promotes."""
    _, events = _events(stored, tax_id_owners(companies))
    sightings = events.where((F.col("kind") == "sighting") & (F.col("nn") != ""))
    first = sightings.groupBy("nn").agg(F.min_by(F.col("nip"), _key()).alias("nip"))
    heads = name_heads(companies).where(~F.col("head_has_nip"))
    names = companies.select(F.col("id").alias("head_id"), "name")
    return (
        first.join(heads, "nn")
        .join(names, "head_id")
        .select(F.col("head_id").alias("company_id"), "nip", F.lit("verified").alias("nip_status"), "name")
    )


# Equivalent SQL (DuckDB, tables as views) for the simple matching jobs.

UNATTACHED_ORDER_SQL = """
SELECT source, external_id, row_number() OVER (ORDER BY source COLLATE "C", external_id COLLATE "C") AS seq
FROM stored_offers WHERE company_id IS NULL
"""

TAX_ID_LINKS_SQL = """
SELECT o.source, o.external_id, c.id AS company_id
FROM stored_offers o JOIN companies c ON c.nip = o.nip
WHERE o.company_id IS NULL AND o.nip IS NOT NULL
"""

NAME_LINKS_SQL = f"""
WITH heads AS (
  SELECT {name_key_sql('name')} AS nn, min(id) AS company_id FROM companies GROUP BY 1
), offers AS (
  SELECT source, external_id, {name_key_sql('company_name')} AS nn FROM stored_offers
  WHERE company_id IS NULL AND nip IS NULL
)
SELECT o.source, o.external_id, h.company_id FROM offers o JOIN heads h ON h.nn = o.nn WHERE o.nn <> ''
"""

PROMOTIONS_SQL = f"""
WITH firsts AS (
  SELECT o.nip, arg_min({{'k': (o.source, o.external_id), 'nn': {name_key_sql('o.company_name')}}}, (o.source, o.external_id)) AS f
  FROM stored_offers o WHERE o.company_id IS NULL AND o.nip IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.nip = o.nip)
  GROUP BY o.nip
), first_per_name AS (
  SELECT f.nn AS nn, arg_min(nip, f.k) AS nip FROM firsts WHERE f.nn <> '' GROUP BY f.nn
), heads AS (
  SELECT {name_key_sql('name')} AS nn, arg_min({{'id': id, 'nip': nip, 'name': name}}, id) AS h FROM companies GROUP BY 1
)
SELECT h.h.id AS company_id, p.nip, 'verified' AS nip_status, h.h.name AS name
FROM first_per_name p JOIN heads h ON h.nn = p.nn WHERE h.h.nip IS NULL
"""
