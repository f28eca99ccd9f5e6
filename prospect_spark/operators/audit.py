"""Checks of the stored state before a run builds on it: broken references and contradictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospect_spark.operators.resolution import AWAITING
from prospect_spark.operators.skew import join_split_hot

CHECKS = [
    "offer_company", "lead_company", "delivery_lead", "nip_unique", "nip_format", "verified_nip", "unverified_nip",
    "delivered_logged", "new_not_logged",
]


def _checked(rows: DataFrame, check: str, row: Column, holds: Column) -> DataFrame:
    return rows.select(F.lit(check).alias("check"), row.cast("string").alias("row"), F.coalesce(holds, F.lit(False)).alias("holds"))


def checked_rows(companies: DataFrame, stored: DataFrame, leads: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every row that a check applies to: check, row (its key as text) and whether the check holds."""
    ids = companies.select(F.col("id").alias("company_id"), F.lit(True).alias("_found"))
    lead_ids = leads.select(F.col("id").alias("lead_id"), F.lit(True).alias("_found"))
    offers = stored.where(F.col("company_id").isNotNull()).select("company_id", F.concat_ws(" ", "source", "external_id").alias("_row"))
    with_nip = companies.where(F.col("nip").isNotNull())
    shared = with_nip.groupBy("nip").agg(F.count(F.lit(1)).alias("_n"))
    logged = deliveries.where(F.col("status") == "ok").select(F.col("lead_id").alias("id"), F.lit(True).alias("_logged")).distinct()
    lead_log = leads.where(F.col("status").isin("delivered", "new")).select("id", "status").join(logged, "id", "left")
    parts = [
        _checked(join_split_hot(offers, ids, "company_id", "left"), "offer_company", F.col("_row"), F.col("_found")),
        _checked(leads.select("id", "company_id").join(ids, "company_id", "left"), "lead_company", F.col("id"), F.col("_found")),
        _checked(deliveries.select("id", "lead_id").join(lead_ids, "lead_id", "left"), "delivery_lead", F.col("id"), F.col("_found")),
        _checked(with_nip.join(shared, "nip"), "nip_unique", F.col("id"), F.col("_n") == 1),
        _checked(with_nip, "nip_format", F.col("id"), F.col("nip").rlike(r"\A[0-9]{10}\z")),
        _checked(companies.where(F.col("nip_status") == "verified"), "verified_nip", F.col("id"), F.col("nip").isNotNull()),
        _checked(companies.where(F.col("nip_status").isin(*AWAITING)), "unverified_nip", F.col("id"), F.col("nip").isNull()),
        _checked(lead_log.where("status = 'delivered'"), "delivered_logged", F.col("id"), F.col("_logged")),
        _checked(lead_log.where("status = 'new'"), "new_not_logged", F.col("id"), F.col("_logged").isNull()),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def broken_rows(checked: DataFrame) -> DataFrame:
    """The rows that fail, with their check."""
    return checked.where("not holds").select("check", "row")


def state_audit(checked: DataFrame) -> DataFrame:
    """Rows examined and broken per check; a check that applies to no row has zeros."""
    counts = checked.groupBy("check").agg(F.count(F.lit(1)).alias("examined"), F.count_if(~F.col("holds")).alias("broken"))
    every = checked.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in CHECKS])).alias("check"))
    return every.join(counts, "check", "left").fillna(0, ["examined", "broken"])


# Equivalent SQL (DuckDB, tables as views).

STATE_AUDIT_SQL = """
SELECT 'offer_company' AS "check", count(*) AS examined, count_if(company_id NOT IN (SELECT id FROM companies)) AS broken
FROM stored_offers WHERE company_id IS NOT NULL
UNION ALL SELECT 'lead_company', count(*), count_if(company_id NOT IN (SELECT id FROM companies)) FROM leads
UNION ALL SELECT 'delivery_lead', count(*), count_if(lead_id NOT IN (SELECT id FROM leads)) FROM deliveries
UNION ALL SELECT 'nip_unique', count(*), count_if(n > 1) FROM (SELECT count(*) OVER (PARTITION BY nip) AS n FROM companies WHERE nip IS NOT NULL)
UNION ALL SELECT 'nip_format', count(*), count_if(NOT regexp_full_match(nip, '[0-9]{10}')) FROM companies WHERE nip IS NOT NULL
UNION ALL SELECT 'verified_nip', count(*), count_if(nip IS NULL) FROM companies WHERE nip_status = 'verified'
UNION ALL SELECT 'unverified_nip', count(*), count_if(nip IS NOT NULL) FROM companies WHERE nip_status IN ('pending', 'unresolved')
UNION ALL SELECT 'delivered_logged', count(*), count_if(id NOT IN (SELECT lead_id FROM deliveries WHERE status = 'ok')) FROM leads WHERE status = 'delivered'
UNION ALL SELECT 'new_not_logged', count(*), count_if(id IN (SELECT lead_id FROM deliveries WHERE status = 'ok')) FROM leads WHERE status = 'new'
"""
