"""Exact rows of the spend log, the delivery log and merged companies on made-up rows, and of a whole delivery."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from prospect_spark import jobs
from prospect_spark.operators import delivery, resolution
from prospect_spark.schemas import DELIVERIES
from prospect_spark.settings import DEFAULTS
from prospect_spark.sources.tables import Snapshot

DAY = date(2026, 7, 1)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_spend_is_logged_for_paid_rows_only(spark):
    billed = spark.createDataFrame([(DAY, "search", 3), (DAY, "profile", 0), (DAY, "search", 3), (DAY, "profile", None)], "day date, api string, paid_rows bigint")
    assert rows(resolution.billed_spend(billed, Decimal("0.1234"))) == [(DAY, "search", Decimal("0.3702"))] * 2


def test_receipts_become_delivery_rows_and_deliver_new_leads(spark):
    leads = spark.createDataFrame([(1, "new"), (2, "new"), (3, "suppressed"), (4, "new")], "id bigint, status string")
    earlier = spark.createDataFrame([(40, 9, "signal", DEFAULTS.as_of, None, None, "failed")], DELIVERIES)
    receipts = spark.createDataFrame([(2, "signal", 0, 0), (1, "signal", 0, 0), (1, "pipedrive", 7, 0), (3, "pipedrive", 7, 8)],
                                     "lead_id bigint, channel string, org_id bigint, deal_id bigint")
    appended, log, after = delivery.record_deliveries(leads, earlier, receipts, DEFAULTS.as_of)
    want = [(41, 1, "pipedrive", 7, None, "ok"), (42, 1, "signal", None, None, "ok"), (43, 2, "signal", None, None, "ok"), (44, 3, "pipedrive", 7, 8, "ok")]
    assert rows(appended.drop("delivered_at")) == want
    assert appended.where(F.col("delivered_at") == F.lit(DEFAULTS.as_of)).count() == 4
    assert [r.id for r in log.orderBy("id").collect()] == [40, 41, 42, 43, 44]
    assert rows(after) == [(1, "delivered"), (2, "delivered"), (3, "suppressed"), (4, "new")]


def test_a_merged_company_leaves_its_offers_and_leads_to_the_survivor(spark):
    merged = spark.createDataFrame([(5, 1), (6, 1)], "company_id bigint, merged_into bigint")
    companies = spark.createDataFrame([(1, "a"), (2, "b"), (5, "c"), (6, None)], "id bigint, name string")
    offers = spark.createDataFrame([("o1", 5), ("o2", 5), ("o3", 2), ("o4", None), ("o5", 1)], "external_id string, company_id bigint")
    leads = spark.createDataFrame([(10, 6), (11, 2), (12, 1)], "id bigint, company_id bigint")
    got = resolution.merge_companies(merged, companies, offers, leads)
    assert rows(got["companies"]) == [(1, "a"), (2, "b")]
    assert {r.external_id: r.company_id for r in got["stored_offers"].collect()} == {"o1": 1, "o2": 1, "o3": 2, "o4": None, "o5": 1}
    assert {r.id: r.company_id for r in got["leads"].collect()} == {10: 1, 11: 2, 12: 1}
    assert rows(got["summary"]) == [(5, 1, 2, 0), (6, 1, 0, 1)]


def test_a_delivery_logs_every_deliverable_lead_once(spark, sf001):
    snap = Snapshot(spark, sf001)
    unsettled = {r.id: r.nip_status in ("pending", "unresolved") for r in snap.companies.select("id", "nip_status").collect()}
    want = {r.id for r in snap.leads.collect() if r.status == "new" and r.company_id in unsettled and (r.qualified or unsettled[r.company_id])}
    items = jobs.lead_delivery_job(spark, sf001).collect()
    logged = [r.name.split(" ") for r in items if r.kind == "delivery"]
    assert want and sorted(int(i) for i, channel in logged if channel == "signal") == sorted(want)
    assert sum(channel == "pipedrive" for _, channel in logged) == sum(r.kind == "crm" for r in items) > 0
