"""Scraper tables shaped into feed offers.

Classifieds scraper: jobs, employers and the phone numbers seen on job pages.
Government scraper: its scored offers (qualified or not), with contacts taken
from the statistical registry by tax id.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospect_spark.functions.values import first_text, has_text, or_empty, ts


def listing_extract(jobs: DataFrame, employers: DataFrame, phones: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Jobs fetched in the last ``days`` as offers: employer fields, the job's smallest phone
    (else the employer's), city else region as location, one vacancy each."""
    recent = jobs.where(F.col("fetched_at") >= ts(as_of - timedelta(days=days)))
    # Phones are pre-aggregated to one row per job before the join.
    job_phone = phones.where(has_text("phone")).groupBy("job_id").agg(F.min("phone").alias("_job_phone"))
    emp = employers.select(
        "employer_id", F.col("name").alias("_name"), F.col("nip").alias("_nip"),
        F.col("phone").alias("_emp_phone"), F.col("email").alias("_email"),
    )
    joined = recent.join(job_phone, "job_id", "left").join(emp, "employer_id", "left")
    return joined.select(
        "job_id", "title",
        first_text("location_city", "location_region").alias("location"),
        or_empty("_name").alias("company_name"),
        or_empty("_nip").alias("nip"),
        first_text("_job_phone", "_emp_phone").alias("phone"),
        or_empty("_email").alias("email"),
        F.lit(1).cast("bigint").alias("vacancies"),
        "fetched_at",
    )


def scored_offer_extract(scored: DataFrame, reports: DataFrame, id_prefix: str = "cbop:") -> DataFrame:
    """Scored government-feed offers, qualified or not, as feed offers.

    ``scored``: landed or stored government offers (source, external_id, nip,
    company_name, position, location, vacancies, salaries, score, scraped_at,
    extra JSON text).  The id gets ``id_prefix`` unless it has it already;
    missing or zero vacancies become 1; phone, email and website come from the
    statistical report of the offer's tax id when the offer has none.
    """
    rep = reports.where(F.col("status") == "ok").select(
        "nip", F.col("phone").alias("_r_phone"), F.col("email").alias("_r_email"), F.col("website").alias("_r_website")
    )
    joined = scored.join(rep, "nip", "left")
    ext = F.col("external_id")
    return joined.select(
        F.lit("cbop").alias("source"),
        F.when(ext.startswith(id_prefix), ext).otherwise(F.concat(F.lit(id_prefix), ext)).alias("external_id"),
        "nip", "company_name", "position", "location",
        F.when(F.coalesce(F.col("vacancies"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("vacancies")).cast("bigint").alias("vacancies"),
        "salary_from", "salary_to",
        first_text("phone", "_r_phone").alias("phone"),
        first_text("email", "_r_email").alias("email"),
        first_text("website", "_r_website").alias("website"),
        "score", "scraped_at",
        F.to_json(F.struct(
            F.try_parse_json(F.col("extra")).alias("scraper"), F.col("score").alias("score"),
            # Where feed readers look for the registry fields.
            F.try_variant_get(F.try_parse_json(F.col("extra")), "$.regon", "variant").alias("regon"),
        )).alias("extra"),
    )


# Equivalent SQL (DuckDB, tables as views; run time 2026-07-01T00:00:00Z, 7-day window).
RECENT_LISTINGS_SQL = """
SELECT j.job_id, j.title, coalesce(nullif(j.location_city, ''), nullif(j.location_region, ''), '') AS location,
       coalesce(e.name, '') AS company_name, coalesce(e.nip, '') AS nip,
       coalesce(p.phone, nullif(e.phone, ''), '') AS phone, coalesce(e.email, '') AS email, 1::BIGINT AS vacancies, j.fetched_at
FROM listing_jobs j
LEFT JOIN listing_employers e ON e.employer_id = j.employer_id
LEFT JOIN (SELECT job_id, min(phone COLLATE "C") AS phone FROM listing_phones WHERE phone <> '' GROUP BY job_id) p ON p.job_id = j.job_id
WHERE j.fetched_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY
"""
