"""Budgeted, cached resolution of missing tax ids (the resolve stage of the daily run).

Steps, all as joins and aggregations over whole tables:

1. backlog: pending and unresolved companies with their normalised names;
2. the directory search per name (an error stops that company), its
   first ``k`` hits, and the profile per hit;
3. the scan outcome per company (resolved, unresolved or error) and how far it read;
4. billing of uncached lookups to the first company in id order that needs them;
5. admission under the daily cap (an id prefix), using today's logged spend;
6. for admitted companies only: statuses, tax ids, merges into owners, the
   accepted profile applied to survivors, spend rows per kind of lookup, and the
   fetched answers, which the next run reads from the cache for free.

A company whose normalised name is empty is marked unresolved at no cost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospect_spark.functions.values import fill_empty
from prospect_spark.operators import resolution as ops
from prospect_spark.schemas import MONEY
from prospect_spark.session import cut_lineage
from prospect_spark.settings import Settings
from prospect_spark.sources import registry

PROFILE_FIELDS = ["regon", "krs", "legal_form", "pkd_main", "website", "email", "address"]


@dataclass
class ResolutionResult:
    outcomes: DataFrame  # company_id, admitted, outcome (skipped when not admitted), status, nip, merged_into, paid_rows
    companies: DataFrame
    stored_offers: DataFrame
    leads: DataFrame
    spend: DataFrame  # new spend_log rows
    cache: DataFrame  # the directory cache after the run (api, identifier, payload, fetched_at)
    fetched: DataFrame  # of the cache, the answers fetched today
    merged: DataFrame  # company_id, merged_into: companies that are gone
    changed: dict[str, DataFrame]  # of companies, stored_offers and leads, the rows that differ from before


def scan_and_bill(companies: DataFrame, directory: DataFrame, cache: DataFrame, settings: Settings):
    """Today's directory answers, candidates, profiles, scan outcomes and billed rows per company.

    A lookup returns the cached answer while it is valid (free), else what the directory
    answers: a result is billed (once, to the first company in id order that needs it), an
    error stops that company's scan.
    """
    answers = cut_lineage(registry.directory_lookups(directory, cache, settings.as_of, settings.cache_ttl_days))
    # Read by the scan, the bills and the results: names and payloads are gone through once.
    candidates = cut_lineage(ops.directory_candidates(companies, answers, settings.max_candidates))
    profiles = cut_lineage(ops.profile_state(answers))
    verified = ops.verify_candidates(candidates, profiles)
    cached = answers.where("cached")

    def keys(api: str) -> DataFrame:
        return cached.where(F.col("api") == api).select(F.col("identifier").alias("_key"), F.lit(True).alias("_cached"))

    billed = ops.lookup_billing(
        candidates, verified, profiles, keys(registry.DIRECTORY_SEARCH), keys(registry.DIRECTORY_PROFILE)
    )
    return answers, candidates, profiles, verified, billed


def admitted_ids(outcomes: DataFrame) -> DataFrame:
    """Companies that the admitted outcomes may change, survivors of merges included: id."""
    rows = outcomes.where("admitted")
    return rows.select(F.explode(F.array("company_id", "merged_into")).alias("id")).where(F.col("id").isNotNull()).distinct()


def resolve_tax_ids(
    companies: DataFrame, stored: DataFrame, leads: DataFrame, directory: DataFrame, cache: DataFrame,
    spend_log: DataFrame, settings: Settings,
) -> ResolutionResult:
    backlog = ops.resolution_backlog(companies).select(F.col("id").alias("company_id"), "nn")
    answers, candidates, profiles, verified, billed = scan_and_bill(companies, directory, cache, settings)
    search_state = answers.where(F.col("api") == registry.DIRECTORY_SEARCH).select(
        F.col("identifier").alias("nn"), F.col("status").alias("search_status")
    )

    price = F.lit(str(settings.cost_per_row)).cast(MONEY)
    # Scan outcome and bill per company; admission and every output read it, so it is computed once.
    per_company = cut_lineage(
        backlog.join(search_state, "nn", "left")
        .join(verified, "company_id", "left")
        .join(billed, "company_id", "left")
        .fillna(0, ["search_rows", "profile_rows", "paid_rows"])
        .withColumn(
            "outcome",
            F.when(F.col("nn") == "", "unresolved")
            .when(F.col("search_status") == "error", "error")
            .otherwise(F.coalesce(F.col("outcome"), F.lit("unresolved"))),
        )
    )
    costs = per_company.select("company_id", (F.col("paid_rows") * price).cast(MONEY).alias("cost"))
    admission = ops.budget_admission(costs, spend_log, settings.run_day, settings.daily_cap, settings.reserve)
    decided = per_company.join(admission.select("company_id", "admitted"), "company_id")

    admitted = decided.where("admitted")
    applied = ops.apply_resolution(companies, admitted.select("company_id", "outcome", "nip"))
    # Every output of the stage derives from the outcomes: computed once.
    outcomes = cut_lineage(
        decided.select(
            "company_id", "admitted", F.when(F.col("admitted"), F.col("outcome")).otherwise("skipped").alias("outcome"),
            F.when(F.col("admitted"), F.col("paid_rows")).otherwise(0).alias("paid_rows"), "krs",
        ).join(applied, "company_id", "left")
    )

    # New company states: statuses and tax ids, then merges, then the accepted profile on the survivor.
    changes = outcomes.where("admitted").select(
        F.col("company_id").alias("id"), F.col("status").alias("_status"), F.col("nip").alias("_nip"),
        F.col("merged_into"), F.col("krs").alias("_krs"),
    )
    updated = companies.join(changes, "id", "left").withColumn(
        "nip_status", F.when(F.col("_status").isNotNull() & (F.col("_status") != "merged"), F.col("_status")).otherwise(F.col("nip_status"))
    ).withColumn("nip", F.when(F.col("_status") == "verified", F.col("_nip")).otherwise(F.col("nip")))
    updated = updated.drop("_status", "_nip", "merged_into", "_krs")

    merge_map = outcomes.where(F.col("merged_into").isNotNull()).select("company_id", "merged_into")
    merged = ops.merge_companies(merge_map, updated, stored, leads)

    accepted = (
        outcomes.where(F.col("admitted") & (F.col("outcome") == "resolved"))
        .join(profiles.withColumnRenamed("identifier", "krs"), "krs")
        .select(
            F.coalesce(F.col("merged_into"), F.col("company_id")).alias("id"), "company_id",
            *[F.col(f"p_{c}").alias(c) for c in PROFILE_FIELDS],
        )
    )
    # Several companies may merge into one survivor; the lowest company id's profile fills first.
    patches = accepted.groupBy("id").agg(
        *[F.min_by(F.col(c), F.col("company_id")).alias(c) for c in PROFILE_FIELDS]
    )
    p = patches.select("id", *[F.col(c).alias(f"_p_{c}") for c in PROFILE_FIELDS])
    final = merged["companies"].join(p, "id", "left")
    for c in PROFILE_FIELDS:
        final = final.withColumn(c, fill_empty(F.col(c), F.col(f"_p_{c}")))
    final = final.drop(*[f"_p_{c}" for c in PROFILE_FIELDS])

    bills = admitted.select(F.explode(F.array(
        F.struct(F.lit(registry.DIRECTORY_SEARCH).alias("api"), F.col("search_rows").alias("paid_rows")),
        F.struct(F.lit(registry.DIRECTORY_PROFILE).alias("api"), F.col("profile_rows").alias("paid_rows")),
    )).alias("_b"))
    spend = ops.billed_spend(bills.select(F.lit(settings.run_day).alias("day"), "_b.*"), settings.cost_per_row)
    fetched = ops.answers_read(answers, candidates, profiles, admitted.select("company_id", "nn", "stop_rank"))
    touched = admitted_ids(outcomes)
    gone = merge_map.select(F.col("company_id").alias("_from"), F.col("merged_into").alias("_to"))

    def moved(rows: DataFrame) -> DataFrame:
        return rows.join(gone, rows.company_id == gone._from).withColumn("company_id", F.col("_to")).drop("_from", "_to")

    return ResolutionResult(
        fetched=fetched, merged=merge_map,
        changed={"companies": final.join(touched, "id", "left_semi"), "stored_offers": moved(stored), "leads": moved(leads)},
        outcomes=outcomes.drop("krs"), companies=final, stored_offers=merged["stored_offers"],
        leads=merged["leads"], spend=spend,
        cache=registry.newest_cached(cache.unionByName(fetched)),
    )
