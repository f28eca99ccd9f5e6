"""Small scenarios of enrichment, qualification and the CRM plan on made-up rows."""

from __future__ import annotations

import json
from datetime import timedelta

from prospect_spark.operators import delivery, enrichment, qualification
from prospect_spark.schemas import COMPANIES, CRM_DEALS, CRM_ORGS, DELIVERIES, LEADS, REGISTRY_CACHE, REGISTRY_RESPONSES, STORED_OFFERS
from prospect_spark.settings import DEFAULTS

AS_OF = DEFAULTS.as_of


def _rows(schema, dicts):
    out = []
    for d in dicts:
        row = {f.name: None for f in schema.fields}
        row.update(d)
        out.append(tuple(row[f.name] for f in schema.fields))
    return out


def _company(**kw):
    base = {f.name: "" for f in COMPANIES.fields}
    base.update(board_members=None, headcount=None, share_capital=None, registered_since=None,
                first_seen=AS_OF, last_seen=AS_OF, nip_status="verified")
    base.update(kw)
    return base


def _soap(tag, inner):
    esc = inner.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    return f"<s:Envelope><s:Body><{tag}>{esc}</{tag}></s:Body></s:Envelope>"


def test_court_registry_uses_the_number_the_statistical_registry_just_gave(spark):
    # Registry answers made up for the test.
    companies = spark.createDataFrame(_rows(COMPANIES, [_company(id=1, name="Alfa", nip="1111111111")]), COMPANIES)
    responses = spark.createDataFrame(_rows(REGISTRY_RESPONSES, [
        dict(api="stat-search", identifier="1111111111", status="ok", fetched_at=AS_OF,
             payload=_soap("DaneSzukajPodmiotyResult", "<root><dane><Regon>1</Regon><Typ>P</Typ></dane></root>")),
        dict(api="stat-report", identifier="1", status="ok", fetched_at=AS_OF,
             payload=_soap("DanePobierzPelnyRaportResult",
                           "<root><dane><praw_numerWRejestrzeEwidencji>0000000042</praw_numerWRejestrzeEwidencji></dane></root>")),
        dict(api="court-extract", identifier="0000000042", status="ok", fetched_at=AS_OF,
             payload=json.dumps({"odpis": {"dane": {"dzial2": {"reprezentacja": {"sklad": []}}}}})),
    ]), REGISTRY_RESPONSES)
    stored = spark.createDataFrame([], STORED_OFFERS)
    none = spark.createDataFrame([], REGISTRY_CACHE)

    def enriched(table):
        result = enrichment.enrich_companies(table, stored, responses, none, DEFAULTS.as_of, DEFAULTS.cache_ttl_days)
        return result.companies, result.counters

    once, counters = enriched(companies)
    row = once.first()
    assert row.krs == "0000000042" and row.board_members == [] and row.regon == "1"
    c = counters.first()
    assert (c.statistical_enriched, c.court_enriched) == (1, 1)
    # A second run finds the board fetched ([] is not "missing") and the regon filled: nothing more to do.
    twice, counters2 = enriched(once)
    assert twice.first().board_members == []
    assert (counters2.first().statistical_enriched, counters2.first().court_enriched) == (0, 0)


def test_qualification_and_rerun(spark):
    companies = spark.createDataFrame(_rows(COMPANIES, [
        _company(id=1, name="A", pkd_main="10.11.Z"), _company(id=2, name="B", pkd_main=""),
        _company(id=3, name="C", pkd_main=""), _company(id=4, name="D", pkd_main="78.20.Z"),
    ]), COMPANIES)
    offers = spark.createDataFrame(_rows(STORED_OFFERS, [
        dict(source="cbop", external_id="1", company_name="A", position="Spawacz", score=80, ingested_at=AS_OF - timedelta(days=1), company_id=1),
        dict(source="cbop", external_id="2", company_name="B", position="Kelner", score=10, ingested_at=AS_OF - timedelta(days=1), company_id=2),
        dict(source="olx", external_id="3", company_name="C", position="Kierowca", score=None, ingested_at=AS_OF - timedelta(days=1), company_id=3),
        dict(source="cbop", external_id="4", company_name="D", position="Magazynier", score=80, ingested_at=AS_OF - timedelta(days=1), company_id=4),
    ]), STORED_OFFERS)
    leads = spark.createDataFrame([], LEADS)
    deliveries = spark.createDataFrame([], DELIVERIES)
    decided = {r.company_id: r for r in qualification.build_leads(companies, offers, leads, deliveries, DEFAULTS).collect()}
    assert (decided[1].status, decided[1].qualified) == ("new", True)
    assert (decided[2].status, decided[2].qualified) == ("new", False)
    assert (decided[3].status, decided[3].qualified) == ("new", True)
    assert (decided[4].status, decided[4].reason) == ("suppressed", "agency PKD 78.20.Z")
    appended = qualification.append_leads(leads, qualification.build_leads(companies, offers, leads, deliveries, DEFAULTS),
                                          DEFAULTS.run_id, DEFAULTS.as_of)
    later = DEFAULTS.with_(as_of=AS_OF + timedelta(days=1))
    assert qualification.build_leads(companies, offers, appended, deliveries, later).count() == 0


def test_crm_plan_creates_an_organisation_once_per_tax_id(spark):
    companies = spark.createDataFrame(_rows(COMPANIES, [
        _company(id=1, name="A", nip="1111111111"), _company(id=2, name="B", nip="2222222222"),
    ]), COMPANIES)
    leads = spark.createDataFrame(_rows(LEADS, [
        dict(id=10, company_id=1, run_id=1, positions=["x"], score=90, qualified=True, status="new", reason="", created_at=AS_OF),
        dict(id=11, company_id=1, run_id=2, positions=["y"], score=70, qualified=True, status="new", reason="", created_at=AS_OF),
        dict(id=12, company_id=2, run_id=2, positions=["z"], score=None, qualified=True, status="new", reason="", created_at=AS_OF),
    ]), LEADS)
    orgs = spark.createDataFrame(_rows(CRM_ORGS, [dict(org_id=5, nip="2222222222", name="B", add_time=AS_OF)]), CRM_ORGS)
    deals = spark.createDataFrame(_rows(CRM_DEALS, [dict(deal_id=7, org_id=5, title="t", status="open", add_time=AS_OF)]), CRM_DEALS)
    plan = {r.lead_id: (r.action, r.org_id, r.deal_id) for r in delivery.crm_sync_plan(leads, companies, orgs, deals).collect()}
    assert plan == {10: ("org_deal_note", None, None), 11: ("note", None, None), 12: ("note", 5, 7)}


def test_scored_offer_extract_shapes_every_government_offer(spark):
    from prospect_spark.sources.listings import scored_offer_extract

    # Scraper offers and a registry report made up for the test.
    scored = spark.createDataFrame([
        ("cbop", "abc", "1111111111", "Alfa", "Spawacz", "Radom", 0, None, None, "", "", "", 42, "t", '{"regon": {}}'),
        ("cbop", "cbop:def", "2222222222", "Beta", "Kelner", "Łódź", None, None, None, "600", "", "", 91, "t", None),
    ], "source string, external_id string, nip string, company_name string, position string, location string, "
       "vacancies bigint, salary_from double, salary_to double, phone string, email string, website string, "
       "score bigint, scraped_at string, extra string")
    reports = spark.createDataFrame([("1111111111", "ok", "500", "a@x.example", "x.example")],
                                    "nip string, status string, phone string, email string, website string")
    out = {r.external_id: r for r in scored_offer_extract(scored, reports).collect()}
    assert set(out) == {"cbop:abc", "cbop:def"}
    assert [out[k].vacancies for k in ("cbop:abc", "cbop:def")] == [1, 1]
    assert (out["cbop:abc"].phone, out["cbop:abc"].email, out["cbop:abc"].website) == ("500", "a@x.example", "x.example")
    assert out["cbop:def"].phone == "600" and out["cbop:def"].score == 91


def test_crm_request_bodies_omit_unmapped_fields_and_zero_stage(spark):
    import json as _json

    # A CRM payload row made up for the test.
    payload = spark.createDataFrame(
        [(1, "Alfa", "ul. Prosta 1", {"nip": "1111111111", "krs": "0000000042", "source": "feeds"}, "Spawacz — Alfa", "Source: feeds | positions: Spawacz")],
        "lead_id bigint, org_name string, org_address string, org_fields map<string,string>, deal_title string, note string",
    )
    keys = {"nip": "abc123_nip", "source": "abc123_source"}
    row = delivery.crm_request_bodies(payload, keys).first()
    assert _json.loads(row.org_body) == {"name": "Alfa", "address": "ul. Prosta 1", "abc123_nip": "1111111111", "abc123_source": "feeds"}
    assert _json.loads(row.deal_body) == {"title": "Spawacz — Alfa"}
    assert _json.loads(delivery.crm_request_bodies(payload, keys, stage_id=7).first().deal_body)["stage_id"] == 7
