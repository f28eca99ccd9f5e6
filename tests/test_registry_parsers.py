"""Registry parsers against Python's own JSON and XML parsers, row by row, on the sf0.01 and odd answers."""

from __future__ import annotations

import html
import json
import os
import re
import xml.etree.ElementTree as ET
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from prospect_spark import jobs
from prospect_spark.operators.resolution import profile_state
from prospect_spark.sources import registry
from prospect_spark.sources.tables import Snapshot

FOLDERS = pytest.mark.parametrize("name", ["sf0.01", "odd"])


@pytest.fixture
def folder(data_dir, name):
    path = os.path.join(data_dir, name)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_dir), name)


RESULT = re.compile(r"(?s)<(?:\w+:)?\w+Result(?:\s[^>]*)?>(.*?)</(?:\w+:)?\w+Result>")


def _answers(spark, folder, api):
    rows = Snapshot(spark, folder).registry_responses.where(f"api = '{api}'").collect()
    return rows


def _xml_rows(payload):
    m = RESULT.search(payload)
    if not m:
        return None
    inner = html.unescape(m.group(1))
    try:
        root = ET.fromstring(inner)
    except ET.ParseError:
        return None
    rows = [{child.tag: child.text or "" for child in dane} for dane in root.iter("dane")]
    return rows or None


def _status(fields):
    if fields is None:
        return "error"
    code = fields.get("ErrorCode")
    if code is None:
        return "ok"
    return "not_found" if code.strip() == "4" else "error"


@FOLDERS
def test_xml_rows_match_an_xml_parser(spark, folder):
    got = {}
    for r in jobs.flatten_xml_responses_job(spark, folder).collect():
        got.setdefault((r.api, r.identifier, r.fetched_at), []).append((r.row_no, r.fields, r.status))
    want = {}
    for api in ("stat-search", "stat-report"):
        for r in _answers(spark, folder, api):
            rows = _xml_rows(r.payload)
            key = (api, r.identifier, r.fetched_at)
            if rows is None:
                want.setdefault(key, []).append((None, None, "error"))
            else:
                want.setdefault(key, []).extend((i, f, _status(f)) for i, f in enumerate(rows))
    assert {k: sorted(v, key=str) for k, v in got.items()} == {k: sorted(v, key=str) for k, v in want.items()}


def _text(v):
    if isinstance(v, str):
        return v.strip()
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return ("%f" % v).rstrip("0").rstrip(".")
    return ""


def _profile(payload):
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    data = doc.get("data") if isinstance(doc, dict) else None
    if not data:
        return None
    item = data[0]
    info = item.get("informacje_o_firmie")
    attrs = {}
    if isinstance(info, list):
        for pair in info:
            attrs[pair.get("nazwa_pola")] = pair.get("wartosc") or ""
    else:
        if isinstance(info, str):
            try:
                info = json.loads(info)
            except ValueError:
                info = None
        if isinstance(info, dict):
            attrs = {k: _text(v) for k, v in info.items()}
    nip = _text(item.get("nip")) if item.get("nip") is not None else ""
    if nip == "":
        nip = attrs.get("nip", "")
    address = ", ".join(p for p in (attrs.get("ulica", ""), attrs.get("kod_pocztowy", ""), attrs.get("miejscowosc", "")) if p.strip()).strip()
    return (
        re.sub(r"[^0-9]", "", item.get("krs") or ""), nip, attrs.get("nazwa", ""), attrs.get("regon", ""),
        attrs.get("forma_prawna", ""), address, attrs.get("email", ""), attrs.get("adres_strony_internetowej", ""),
        item.get("kod_pkd") or "",
    )


@FOLDERS
def test_profiles_match_a_json_parser(spark, folder):
    got = sorted(
        (r.identifier, r.krs, r.nip, r.name, r.regon, r.legal_form, r.address, r.email, r.website, r.pkd_main)
        for r in jobs.flatten_profiles_job(spark, folder).collect()
    )
    want = []
    for r in _answers(spark, folder, "directory-profile"):
        if r.status != "ok":
            continue
        p = _profile(r.payload)
        if p is not None:
            want.append((r.identifier, *p))
    assert got == sorted(want)


def _extract(payload):
    try:
        doc = json.loads(payload)
    except ValueError:
        return None, None
    dane = ((doc or {}).get("odpis") or {}).get("dane") or {}
    members = ((dane.get("dzial2") or {}).get("reprezentacja") or {}).get("sklad") or []
    board = []
    for m in members:
        name = ((m.get("imiona") or {}).get("imie") or "") + " " + ((m.get("nazwisko") or {}).get("nazwiskoICzlon") or "")
        name = name.strip()
        if name:
            board.append((name, m.get("funkcjaWOrganie") or ""))
    amount = ((dane.get("dzial1") or {}).get("kapital") or {}).get("wysokoscKapitaluZakladowego") or {}
    value = amount.get("wartosc") or ""
    capital = (value + " " + (amount.get("waluta") or "")).strip() if value.strip() else ""
    return board, capital


@FOLDERS
def test_court_extracts_match_a_json_parser(spark, folder):
    got = sorted(
        (r.krs, str(r.fetched_at), tuple((m.name, m.role) for m in r.board) if r.board is not None else None, r.share_capital)
        for r in jobs.flatten_court_extracts_job(spark, folder).collect()
    )
    want = []
    for r in _answers(spark, folder, "court-extract"):
        if r.status != "ok":
            continue
        board, capital = _extract(r.payload)
        want.append((r.identifier, str(r.fetched_at), tuple(board) if board is not None else None, capital))
    assert got == sorted(want)


def _soap(*rows: str) -> str:
    inner = "<root>" + "".join(f"<dane>{r}</dane>" for r in rows) + "</root>"
    return f"<Body><DaneSzukajResult>{html.escape(inner)}</DaneSzukajResult></Body>"


def test_numeric_references_become_characters(spark):
    texts = ["&#321;&#xF3;d&#378;", "a&#x1F600;b", "&#0; &#xD800; &#1114112; &#12", "&amp;#321; &#38;lt;", "x&#39;y&#X41;", "&#0000000065;"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in frame.select(registry.unescape_entities(F.col("t"))).collect()]
    assert got == ["Łódź", "a😀b", "&#0; &#xD800; &#1114112; &#12", "&#321; &lt;", "x'yA", "A"]


def test_a_failed_report_fails_the_lookup(spark):
    # Made-up registry answers.
    found = "<Regon>{0}</Regon><Typ>{1}</Typ>"
    at = datetime(2026, 6, 1, tzinfo=timezone.utc)
    rows = [("stat-search", nip, "ok", _soap(found.format(*r)), at) for nip, r in (("1", "1P"), ("2", "2P"), ("3", "3P"), ("4", "4F"), ("5", "5P"))]
    rows += [("stat-report", "1", "ok", _soap("<praw_numerTelefonu>77</praw_numerTelefonu>"), at),
             ("stat-report", "2", "error", _soap("<ErrorCode>4</ErrorCode>"), at), ("stat-report", "3", "error", _soap("<ErrorCode>7</ErrorCode>"), at),
             ("stat-report", "4", "error", _soap("<ErrorCode>7</ErrorCode>"), at), ("stat-report", "5", "ok", "", at)]
    answers = spark.createDataFrame(rows, "api string, identifier string, status string, payload string, fetched_at timestamp")
    got = {r.nip: (r.status, r.regon, r.typ, r.phone) for r in registry.statistical_reports(answers).collect()}
    assert got == {"1": ("ok", "1", "P", "77"), "2": ("not_found", "", "", ""), "3": ("error", "", "", ""), "4": ("ok", "4", "F", ""), "5": ("ok", "5", "P", "")}


def test_an_address_is_trimmed_as_a_whole(spark):
    info = json.dumps({"data": [{"krs": "1", "informacje_o_firmie": [{"nazwa_pola": k, "wartosc": v} for k, v in (("ulica", "\u00a0Prosta 1 "), ("miejscowosc", " Opole\t"))]}]})
    rows = spark.createDataFrame([("x", info)], "identifier string, payload string")
    assert registry.profiles_of(rows).first().address == "Prosta 1 ,  Opole"


def test_only_keys_without_a_cached_answer_are_asked(spark):
    # Made up for this test: two tax ids, one of which has a valid answer in the cache.
    at = datetime(2026, 6, 1, tzinfo=timezone.utc)
    keys = spark.createDataFrame([("1",), ("2",)], "identifier string")
    cache = spark.createDataFrame([(registry.STAT_SEARCH, "1", "{}", at)], "api string, identifier string, payload string, fetched_at timestamp")
    asked = []

    def answers(wanted):
        asked.extend(r.identifier for r in wanted.collect())
        return wanted.select("identifier", F.lit("ok").alias("status"), F.lit("{}").alias("payload"))

    found = registry.look_up(registry.STAT_SEARCH, keys, answers, cache, at, 90)
    assert asked == ["2"] and {(r.identifier, r.cached) for r in found.collect()} == {("1", True), ("2", False)}


def test_each_answer_is_parsed_once(spark):
    rows = spark.createDataFrame([], "api string, identifier string, status string, payload string, fetched_at timestamp")

    def plan(answers):
        return answers._jdf.queryExecution().optimizedPlan().toString()

    # The answer, and the company's attributes where they are JSON within a text.
    assert plan(profile_state(rows)).count("parseJson(") == 2
    # Once for the searches and once for the full reports.
    assert plan(registry.statistical_reports(rows)).count("<dane>") == 2
