"""Resolving missing tax ids from the commercial directory, under a daily spending cap.

For each company awaiting resolution (pending or unresolved, in id order) the
directory is searched by normalised name; its first ``k`` hits are court
numbers whose profiles are read in rank order.  A missing profile is skipped;
an error stops the scan (the company is left as it was); the first profile
whose name normalises to the company's name is accepted.  An accepted profile
with a tax id resolves the company - onto the tax id's current owner when
there is one (a merge), else the lowest company id resolving to a free tax id
takes it and the others merge into it.

Cost model: an uncached search bills one row per returned hit, an uncached
profile bills one row when it exists and the scan reaches it; both are then
cached, so the first company in id order that needs a lookup pays for it.  A
company is admitted only while today's spend plus a worst-case reserve stays
within the cap; costs never fall, so the admitted companies form an id prefix.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospect_spark.functions.names import name_key_sql, normalized_name
from prospect_spark.operators.ordering import with_running_sum
from prospect_spark.operators.skew import left_join_present
from prospect_spark.schemas import MONEY
from prospect_spark.sources import registry

AWAITING = ("pending", "unresolved")


def resolution_backlog(companies: DataFrame) -> DataFrame:
    """Companies still lacking a confirmed tax id, with their normalised name."""
    return companies.where(F.col("nip_status").isin(*AWAITING)).withColumn("nn", normalized_name(F.col("name")))


def directory_candidates(companies: DataFrame, responses: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` search hits (digits-only court numbers) per awaiting company with a non-empty name."""
    backlog = resolution_backlog(companies).where(F.col("nn") != "").select(F.col("id").alias("company_id"), "nn")
    search = registry.newest(responses, registry.DIRECTORY_SEARCH, ("ok",))
    krs_list, _ = registry.search_krs_list(F.col("payload"))
    hits = search.select(F.col("identifier").alias("nn"), F.slice(krs_list, 1, k).alias("_hits"))
    joined = backlog.join(hits, "nn")
    exploded = joined.select("company_id", "nn", F.posexplode("_hits").alias("_pos", "krs"))
    return exploded.select("company_id", "nn", (F.col("_pos") + 1).cast("bigint").alias("rank"), "krs")


def profile_state(responses: DataFrame) -> DataFrame:
    """Newest directory-profile answer per court number: 'absent', 'error' or a readable profile."""
    newest = registry.newest(responses, registry.DIRECTORY_PROFILE)
    parsed = registry.read_profiles(newest)
    ok = F.col("status") == "ok"
    state = (
        F.when((F.col("status") == "error") | (ok & ~F.col("readable")), "error")
        .when(ok & F.col("has_profile"), "ok")
        .otherwise("absent")
    )
    found = ok & F.col("has_profile")
    return parsed.select(
        "identifier", state.alias("p_state"), F.when(found, F.col("nip")).alias("p_nip"), F.when(found, normalized_name(F.col("name"))).alias("p_nn"),
        *[F.when(found, F.col(c)).alias(f"p_{c}") for c in ("regon", "legal_form", "pkd_main", "website", "email", "address", "krs")],
    )


def scan_candidates(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each candidate with what its profile does to the scan: skip, stop with error, or stop with a match."""
    joined = candidates.join(profiles.withColumnRenamed("identifier", "krs"), "krs", "left")
    step = (
        F.when(F.col("p_state").isNull() | (F.col("p_state") == "absent"), "skip")
        .when(F.col("p_state") == "error", "error")
        .when(F.col("p_nn") == F.col("nn"), "match")
        .otherwise("skip")
    )
    return joined.withColumn("step", step)


def verify_candidates(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Outcome per company with candidates: resolved (krs, nip), unresolved (krs or NULL), or error."""
    scanned = scan_candidates(candidates, profiles)
    stop = F.when(F.col("step") != "skip", F.struct("rank", "step", "krs", "p_nip"))
    per = scanned.groupBy("company_id").agg(F.min(stop).alias("_stop"))
    outcome = (
        F.when(F.col("_stop").isNull(), "unresolved")
        .when(F.col("_stop.step") == "error", "error")
        .when(F.coalesce(F.col("_stop.p_nip"), F.lit("")) != "", "resolved")
        .otherwise("unresolved")
    )
    return per.select(
        "company_id",
        outcome.alias("outcome"),
        F.when(F.col("_stop.step") == "match", F.col("_stop.krs")).alias("krs"),
        F.when(outcome == "resolved", F.col("_stop.p_nip")).alias("nip"),
        F.col("_stop.rank").alias("stop_rank"),
    )


def apply_resolution(companies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per company with an outcome: its status, tax id after the step, and the company it merges into."""
    owners = companies.where(F.col("nip").isNotNull()).select("nip", F.col("id").alias("_owner"))
    current = companies.select(F.col("id").alias("company_id"), F.col("nip").alias("_nip"), F.col("nip_status").alias("_status"))
    # Unresolved companies and errors have no tax id, and are most of the rows.
    rows = left_join_present(outcomes.join(current, "company_id"), owners, "nip")
    free_winner = rows.where((F.col("outcome") == "resolved") & F.col("_owner").isNull()).groupBy("nip").agg(
        F.min("company_id").alias("_winner")
    )
    rows = left_join_present(rows, free_winner, "nip")
    target = F.coalesce(F.col("_owner"), F.col("_winner"))
    resolved = F.col("outcome") == "resolved"
    merged = resolved & (target != F.col("company_id"))
    status = (
        F.when(F.col("outcome") == "error", F.col("_status"))
        .when(F.col("outcome") == "unresolved", "unresolved")
        .when(merged, "merged")
        .otherwise("verified")
    )
    nip = (
        F.when(F.col("outcome") != "resolved", F.col("_nip"))
        .when(merged, F.lit(None).cast("string"))
        .otherwise(F.col("nip"))
    )
    return rows.select(
        "company_id", status.alias("status"), nip.alias("nip"),
        F.when(merged, target).cast("bigint").alias("merged_into"),
    )


def merge_companies(merge_map: DataFrame, companies: DataFrame, stored: DataFrame, leads: DataFrame) -> dict[str, DataFrame]:
    """Repoint offers and leads of merged companies to their survivors and delete the duplicates.

    ``merge_map``: company_id, merged_into.  The survivor keeps all its own
    columns; the duplicate's columns (first_seen included) are discarded.
    Returns companies, stored_offers, leads and a per-duplicate summary.
    """
    m = merge_map.select(F.col("company_id").alias("_from"), F.col("merged_into").alias("_to"))
    offers = stored.join(m, stored.company_id == m._from, "left").withColumn(
        "company_id", F.coalesce(F.col("_to"), F.col("company_id"))
    ).drop("_from", "_to")
    moved_leads = leads.join(m, leads.company_id == m._from, "left").withColumn(
        "company_id", F.coalesce(F.col("_to"), F.col("company_id"))
    ).drop("_from", "_to")
    kept = companies.join(m, companies.id == m._from, "left_anti")
    offer_counts = stored.groupBy("company_id").agg(F.count(F.lit(1)).alias("offers_moved"))
    lead_counts = leads.groupBy("company_id").agg(F.count(F.lit(1)).alias("leads_moved"))
    summary = (
        merge_map.select("company_id", "merged_into")
        .join(offer_counts, "company_id", "left")
        .join(lead_counts, "company_id", "left")
        .select(
            "company_id", "merged_into",
            F.coalesce("offers_moved", F.lit(0)).cast("bigint").alias("offers_moved"),
            F.coalesce("leads_moved", F.lit(0)).cast("bigint").alias("leads_moved"),
        )
    )
    return {"companies": kept, "stored_offers": offers, "leads": moved_leads, "summary": summary}


def lookup_billing(
    candidates: DataFrame, outcomes: DataFrame, profiles: DataFrame, search_cache: DataFrame, profile_cache: DataFrame
) -> DataFrame:
    """Paid search and profile rows per company, billing each uncached lookup to the first company in id order that needs it.

    ``candidates``: company_id, nn, rank, krs.  ``outcomes``: company_id, stop_rank.
    ``search_cache`` / ``profile_cache``: keys (``_key``) whose cached answer is still valid.
    """
    first_by_name = candidates.groupBy("nn").agg(F.min("company_id").alias("_payer"), F.count(F.lit(1)).alias("_hits"))
    # Hits of one name are the same for every company sharing it; count them once per name.
    hits = candidates.groupBy("nn", "company_id").agg(F.count(F.lit(1)).alias("_n")).groupBy("nn").agg(F.max("_n").alias("_rows"))
    search_bill = (
        first_by_name.join(hits, "nn").join(search_cache.withColumnRenamed("_key", "nn"), "nn", "left")
        .where(F.col("_cached").isNull())
        .select(F.col("_payer").alias("company_id"), F.col("_rows").alias("search_rows"))
    )
    reached = candidates.join(outcomes.select("company_id", "stop_rank"), "company_id", "left").where(
        F.col("stop_rank").isNull() | (F.col("rank") <= F.col("stop_rank"))
    )
    existing = profiles.where(F.col("p_state") == "ok").select(F.col("identifier").alias("krs"))
    profile_bill = (
        reached.join(existing, "krs", "left_semi")
        .join(profile_cache.withColumnRenamed("_key", "krs"), "krs", "left")
        .where(F.col("_cached").isNull())
        .groupBy("krs").agg(F.min("company_id").alias("company_id"))
        .groupBy("company_id").agg(F.count(F.lit(1)).alias("profile_rows"))
    )
    companies = candidates.select("company_id").distinct()
    billed = companies.join(search_bill, "company_id", "left").join(profile_bill, "company_id", "left")
    counted = billed.select(
        "company_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("search_rows", "profile_rows")]
    )
    return counted.withColumn("paid_rows", F.col("search_rows") + F.col("profile_rows"))


def answers_read(answers: DataFrame, candidates: DataFrame, profiles: DataFrame, scans: DataFrame) -> DataFrame:
    """The answers that ``scans`` (company_id, nn, stop_rank) had to fetch and that may be kept: api, identifier, payload, fetched_at.

    Search results are kept even when empty; missing profiles and errors are asked for again.
    """
    reached = candidates.join(scans.select("company_id", "stop_rank"), "company_id").where(
        F.col("stop_rank").isNull() | (F.col("rank") <= F.col("stop_rank"))
    )
    existing = profiles.where(F.col("p_state") == "ok").select(F.col("identifier").alias("krs"))
    keys = scans.where(F.col("nn") != "").select(F.lit(registry.DIRECTORY_SEARCH).alias("api"), F.col("nn").alias("identifier")).unionByName(
        reached.join(existing, "krs", "left_semi").select(F.lit(registry.DIRECTORY_PROFILE).alias("api"), F.col("krs").alias("identifier"))
    )
    fetched = answers.where(~F.col("cached") & (F.col("status") == "ok"))
    return fetched.join(keys, ["api", "identifier"], "left_semi").select("api", "identifier", "payload", "fetched_at")


def budget_admission(costs: DataFrame, spend_log: DataFrame, day: date, cap: Decimal, reserve: Decimal) -> DataFrame:
    """Admit companies in id order while spend so far plus the reserve stays within the cap.

    ``costs``: company_id, cost (decimal).  The opening balance is the spend
    logged on ``day``.  ``spent_before`` is the opening balance plus the costs
    of earlier admitted companies; equality with the cap passes.
    """
    staged = costs.select("company_id", F.col("cost").cast(MONEY).alias("cost"))
    summed = with_running_sum(staged, ["company_id"], "cost", "_before", exclusive=True)
    k = F.lit(1).alias("_k")
    # Single-row side tables (the day's opening balance, the stopping balance) join on a constant key.
    opening = spend_log.where(F.col("day") == F.lit(day)).agg(
        F.coalesce(F.sum("pln"), F.lit(0).cast(MONEY)).cast(MONEY).alias("_opening")
    )
    summed = summed.select("*", k).join(F.broadcast(opening.select("*", k)), "_k")
    summed = summed.withColumn("_running", (F.col("_opening") + F.col("_before")).cast(MONEY))
    cap_col = F.lit(str(cap)).cast(MONEY)
    reserve_col = F.lit(str(reserve)).cast(MONEY)
    summed = summed.withColumn("_fits", F.col("_running") + reserve_col <= cap_col)
    stop = summed.where(~F.col("_fits")).agg(F.min("_running").alias("_stop"))
    out = summed.join(F.broadcast(stop.select("*", k)), "_k", "left")
    spent_before = F.when(F.col("_fits"), F.col("_running")).otherwise(F.col("_stop"))
    return out.select(
        "company_id", "cost", spent_before.cast(MONEY).alias("spent_before"), F.col("_fits").alias("admitted")
    )


def billed_spend(billed: DataFrame, cost_per_row: Decimal) -> DataFrame:
    """Spend rows for billed lookups (day, api, paid_rows): paid_rows * cost_per_row; zero bills are skipped."""
    price = F.lit(str(cost_per_row)).cast(MONEY)
    return billed.where(F.col("paid_rows") > 0).select(
        F.col("day").cast("date").alias("day"), "api", (F.col("paid_rows") * price).cast(MONEY).alias("pln")
    )


# Equivalent SQL (DuckDB, tables as views) for the backlog and the candidate lists.

BACKLOG_ORDER_SQL = """
SELECT id, name, nip_status, row_number() OVER (ORDER BY id) AS seq
FROM companies WHERE nip_status IN ('pending', 'unresolved')
"""

CANDIDATES_SQL = f"""
WITH backlog AS (
  SELECT id AS company_id, {name_key_sql('name')} AS nn FROM companies WHERE nip_status IN ('pending', 'unresolved')
), search AS (
  SELECT identifier, arg_max(payload, (fetched_at, payload)) AS payload FROM registry_responses
  WHERE api = 'directory-search' AND status = 'ok' GROUP BY identifier
), lists AS (
  SELECT identifier, CASE WHEN json_valid(payload) THEN payload END AS p FROM search
), hits AS (
  SELECT identifier,
         list_filter(list_transform(CAST(json_extract(p, '$.data[*].krs') AS VARCHAR[]),
                                    lambda k: regexp_replace(k, '[^0-9]', '', 'g')), lambda k: k IS NOT NULL AND k <> '')[1:5] AS krs_list
  FROM lists WHERE json_type(p, '$.data') = 'ARRAY'
)
SELECT b.company_id, CAST(r.rank AS BIGINT) AS rank, r.krs
FROM backlog b JOIN hits h ON h.identifier = b.nn,
     LATERAL (SELECT unnest(h.krs_list) AS krs, unnest(range(1, len(h.krs_list) + 1)) AS rank) r
WHERE b.nn <> ''
"""
