"""The set-based daily match against a one-offer-at-a-time model of it, on small made-up inputs."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest

from prospect_spark.operators import matching
from prospect_spark.schemas import COMPANIES, STORED_OFFERS

AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)

# Made-up company names and the matching key each one has.
NAMES = {
    "Alfa": "alfa",
    "ALFA Sp. z o.o.": "alfa",
    "alfa spółka akcyjna": "alfa",
    "Beta S.A.": "beta",
    "Beta": "beta",
    "Gamma Sp. k.": "gamma",
    "Sp. z o.o.": "",
    "S.A.": "",
    "Delta-Serwis": "delta serwis",
}
NIPS = ["1111111111", "2222222222", "3333333333", "4444444444", "555-555-55-55"]


def sequential_model(companies, offers):
    """Offers one at a time in (source, external_id) order; each sees earlier changes."""
    comps = [dict(c) for c in companies]
    next_id = max([c["id"] for c in comps], default=0) + 1
    links, created = {}, []
    for o in sorted(offers, key=lambda o: (o["source"], o["external_id"])):
        key = (o["source"], o["external_id"])
        nn = NAMES[o["company_name"]]
        heads = [c for c in comps if nn != "" and c["nn"] == nn]
        head = min(heads, key=lambda c: c["id"]) if heads else None
        if o["nip"] is not None:
            owners = [c for c in comps if c["nip"] == o["nip"]]
            if owners:
                links[key] = owners[0]["id"]
                continue
            if head is not None and head["nip"] is None:
                head["nip"] = o["nip"]
                links[key] = head["id"]
                continue
        elif head is not None:
            links[key] = head["id"]
            continue
        new = {"id": next_id, "nip": o["nip"], "nn": nn, "name": o["company_name"]}
        next_id += 1
        comps.append(new)
        created.append((new["id"], new["name"], new["nip"]))
        links[key] = new["id"]
    return links, sorted(created)


def random_case(seed: int):
    rng = random.Random(seed)
    companies, used_nips = [], set()
    cid = 0
    for _ in range(rng.randint(0, 5)):
        cid += rng.randint(1, 3)  # ids have gaps
        name = rng.choice(list(NAMES))
        nip = rng.choice(NIPS + [None, None])
        if nip in used_nips:
            nip = None
        if nip:
            used_nips.add(nip)
        companies.append({"id": cid, "nip": nip, "name": name, "nn": NAMES[name]})
    offers = []
    for i in range(rng.randint(1, 14)):
        offers.append({
            "source": rng.choice(["cbop", "olx"]),
            "external_id": f"x{rng.randint(0, 99):02d}-{i}",
            "nip": rng.choice(NIPS + [None, None, None]),
            "company_name": rng.choice(list(NAMES)),
            "company_id": None,
        })
    return companies, offers


def _frames(spark, companies, offers):
    comp_rows = []
    for c in companies:
        row = {f.name: None for f in COMPANIES.fields}
        row.update(id=c["id"], nip=c["nip"], name=c["name"], nip_status="verified" if c["nip"] else "pending")
        row.update(first_seen=AS_OF, last_seen=AS_OF)
        comp_rows.append(tuple(row[f.name] for f in COMPANIES.fields))
    offer_rows = []
    for o in offers:
        row = {f.name: None for f in STORED_OFFERS.fields}
        row.update(o)
        row["ingested_at"] = AS_OF
        offer_rows.append(tuple(row[f.name] for f in STORED_OFFERS.fields))
    return spark.createDataFrame(offer_rows, STORED_OFFERS), spark.createDataFrame(comp_rows, COMPANIES)


@pytest.mark.parametrize("seed", range(12))
def test_set_form_equals_sequential_model(spark, seed):
    companies, offers = random_case(seed)
    want_links, want_created = sequential_model(companies, offers)
    stored, comps = _frames(spark, companies, offers)
    result = matching.attach_offers(stored, comps, AS_OF)
    got_links = {(r.source, r.external_id): r.company_id for r in result.links.collect()}
    got_created = sorted((r.id, r.name, r.nip) for r in result.created.collect())
    assert got_links == want_links
    assert got_created == want_created


def test_rerun_attaches_nothing(spark):
    companies, offers = random_case(99)
    stored, comps = _frames(spark, companies, offers)
    first = matching.attach_offers(stored, comps, AS_OF)
    again = matching.attach_offers(first.offers, first.companies, AS_OF)
    assert again.links.count() == 0
    assert again.created.count() == 0


def test_empty_names_stay_apart(spark):
    offers = [
        {"source": "olx", "external_id": "a", "nip": None, "company_name": "Sp. z o.o.", "company_id": None},
        {"source": "olx", "external_id": "b", "nip": None, "company_name": "S.A.", "company_id": None},
    ]
    stored, comps = _frames(spark, [], offers)
    result = matching.attach_offers(stored, comps, AS_OF)
    assert result.created.count() == 2


def test_two_sources_one_company(spark):
    # One employer: the government feed carries the tax id, the classifieds feed only the name.
    offers = [
        {"source": "cbop", "external_id": "1", "nip": "1111111111", "company_name": "ALFA Sp. z o.o.", "company_id": None},
        {"source": "olx", "external_id": "2", "nip": None, "company_name": "Alfa", "company_id": None},
    ]
    stored, comps = _frames(spark, [], offers)
    result = matching.attach_offers(stored, comps, AS_OF)
    assert {r.company_id for r in result.links.collect()} == {1}
    assert [(r.nip, r.nip_status) for r in result.created.collect()] == [("1111111111", "verified")]
