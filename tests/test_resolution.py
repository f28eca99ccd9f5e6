"""Budgeted, cached tax-id resolution on small made-up registry answers."""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from prospect_spark.plans.resolution import resolve_tax_ids
from prospect_spark.schemas import COMPANIES, DIRECTORY_ANSWERS, DIRECTORY_CACHE, LEADS, SPEND_LOG, STORED_OFFERS
from prospect_spark.settings import DEFAULTS

AS_OF = DEFAULTS.as_of


def _company(cid, name, status="pending", nip=None):
    row = {f.name: "" for f in COMPANIES.fields}
    row.update(id=cid, name=name, nip=nip, nip_status=status, board_members=None, first_seen=AS_OF, last_seen=AS_OF)
    return tuple(row[f.name] for f in COMPANIES.fields)


def _profile(krs, name, nip):
    return json.dumps({"data": [{"krs": krs, "nip": nip, "kod_pkd": "10.11.Z",
                                 "informacje_o_firmie": [{"nazwa_pola": "nazwa", "wartosc": name}]}]})


def _inputs(spark):
    # Companies and directory answers made up for the test.
    companies = spark.createDataFrame([
        _company(1, "Alfa Sp. z o.o."), _company(2, "ALFA"), _company(3, "Beta"), _company(4, "Gamma"),
        _company(9, "Omega", "verified", "9999999999"),
    ], COMPANIES)
    directory = spark.createDataFrame([
        ("directory-search", "alfa", "ok", json.dumps({"data": [{"krs": "0000000001"}]})),
        ("directory-profile", "0000000001", "ok", _profile("0000000001", "ALFA S.A.", "1234567890")),
        ("directory-search", "beta", "error", '{"error":"Too Many Requests"}'),
        ("directory-search", "gamma", "ok", json.dumps({"data": [{"krs": "0000000002"}]})),
        ("directory-profile", "0000000002", "ok", _profile("0000000002", "Delta", "5555555555")),
    ], DIRECTORY_ANSWERS)
    empty_offers = spark.createDataFrame([], STORED_OFFERS)
    empty_leads = spark.createDataFrame([], LEADS)
    spend = spark.createDataFrame([], SPEND_LOG)
    cache = spark.createDataFrame([], DIRECTORY_CACHE)
    return companies, empty_offers, empty_leads, directory, cache, spend


def test_resolution_bills_once_and_merges_into_the_lowest_id(spark):
    companies, offers, leads, directory, cache, spend = _inputs(spark)
    result = resolve_tax_ids(companies, offers, leads, directory, cache, spend, DEFAULTS)
    got = {r.company_id: r for r in result.outcomes.collect()}
    assert (got[1].outcome, got[1].status, got[1].nip, got[1].merged_into) == ("resolved", "verified", "1234567890", None)
    assert (got[2].outcome, got[2].status, got[2].merged_into) == ("resolved", "merged", 1)
    assert (got[3].outcome, got[3].status) == ("error", "pending")
    assert (got[4].outcome, got[4].status) == ("unresolved", "unresolved")
    # Search and profile billed once each, to the first company needing them; the second Alfa is free.
    assert [got[i].paid_rows for i in (1, 2, 3, 4)] == [2, 0, 0, 2]
    assert sum(r.pln for r in result.spend.collect()) == Decimal("2.0000")
    after = {r.id: r for r in result.companies.collect()}
    assert 2 not in after and after[1].nip == "1234567890" and after[1].pkd_main == "10.11.Z"


@pytest.mark.parametrize("cap,admitted", [(Decimal("10"), {1, 2, 3, 4}), (Decimal("5.9"), {1}), (Decimal("0.01"), set())])
def test_budget_admits_an_id_prefix(spark, cap, admitted):
    companies, offers, leads, directory, cache, spend = _inputs(spark)
    result = resolve_tax_ids(companies, offers, leads, directory, cache, spend, DEFAULTS.with_(daily_cap=cap))
    rows = {r.company_id: r for r in result.outcomes.collect()}
    assert {cid for cid, r in rows.items() if r.admitted} == admitted
    assert all(r.status is None for r in rows.values() if not r.admitted)
    assert {r.outcome for r in rows.values() if not r.admitted} <= {"skipped"}


def test_paid_answers_are_kept_and_billed_again_only_when_too_old(spark):
    companies, offers, leads, directory, cache, spend = _inputs(spark)
    first = resolve_tax_ids(companies, offers, leads, directory, cache, spend, DEFAULTS)
    billed = {(r.api, r.pln) for r in first.spend.collect()}
    # Two searches with one hit each, and two profiles.
    assert billed == {("directory-search", Decimal("0.5000")), ("directory-profile", Decimal("0.5000"))}
    kept = {(r.api, r.identifier): r.fetched_at for r in first.cache.collect()}
    assert set(kept) == {
        ("directory-search", "alfa"), ("directory-search", "gamma"),
        ("directory-profile", "0000000001"), ("directory-profile", "0000000002"),
    }
    for days, paid in ((1, 0), (90, 0), (91, 4)):
        later = DEFAULTS.with_(as_of=AS_OF + timedelta(days=days))
        again = resolve_tax_ids(companies, offers, leads, directory, first.cache, spend, later)
        assert sum(r.paid_rows for r in again.outcomes.collect()) == paid, days
