"""Message splitting, digest layout, budget admission and registry parsing on small made-up inputs."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from prospect_spark.operators import delivery, messages, resolution
from prospect_spark.sources import registry


def _split(spark, text, limit=4000):
    df = spark.createDataFrame([("k", text)], "key string, text string")
    rows = messages.split_messages(df, "text", limit).orderBy("part").collect()
    return [(r.part, r.parts, r.text) for r in rows]


def test_short_message_is_one_part_unchanged(spark):
    assert _split(spark, "hello") == [(1, 1, "hello")]


def test_ascii_message_splits_in_three(spark):
    text = "x" * 9000
    parts = _split(spark, text)
    assert [p[:2] for p in parts] == [(1, 3), (2, 3), (3, 3)]
    assert all(len(p[2].encode()) <= 4000 for p in parts)
    assert "".join(p[2].split("\n", 1)[1] for p in parts) == text
    assert parts[0][2].startswith("(1/3)\n")


def test_multibyte_characters_are_never_cut(spark):
    text = "a" + "ł" * 4500
    parts = _split(spark, text)
    assert len(parts) == 3
    for _, _, t in parts:
        assert len(t.encode("utf-8")) <= 4000
        t.encode("utf-8").decode("utf-8")
    assert "".join(p[2].split("\n", 1)[1] for p in parts) == text


def test_a_long_message_is_encoded_once(spark, capsys):
    df = spark.createDataFrame([("k", "ł" * 9000), ("none", None)], "key string, text string")
    parts = messages.split_messages(df)
    parts.explain()
    assert capsys.readouterr().out.count("Encode.encode") == 1
    assert parts.columns == ["key", "text", "parts", "part"] and {r.key for r in parts.collect()} == {"k"}


def test_budget_admission_stops_at_the_cap(spark):
    costs = spark.createDataFrame(
        [(1, Decimal("2.5")), (2, Decimal("0")), (3, Decimal("2.5")), (4, Decimal("0.5")), (5, Decimal("0"))],
        "company_id bigint, cost decimal(18,4)",
    )
    spend = spark.createDataFrame([], "day date, api string, pln decimal(18,4)")
    from datetime import date

    out = resolution.budget_admission(costs, spend, date(2026, 7, 1), Decimal("10"), Decimal("5"))
    got = {r.company_id: (r.spent_before, r.admitted) for r in out.collect()}
    # 0 + 5 <= 10, 2.5 + 5 <= 10, 2.5 + 5 <= 10, 5.0 + 5 <= 10 (equal passes), 5.5 + 5 > 10.
    assert got[1] == (Decimal("0.0000"), True)
    assert got[3] == (Decimal("2.5000"), True)
    assert got[4] == (Decimal("5.0000"), True)
    assert got[5] == (Decimal("5.5000"), False)


def test_statistical_report_address_and_fallbacks(spark):
    # Registry answers made up for the test, in the shape of the archived SOAP responses.
    def soap(result_tag, inner):
        escaped = inner.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
        return f"<s:Envelope><s:Body><{result_tag}>{escaped}</{result_tag}></s:Body></s:Envelope>"

    search = soap("DaneSzukajPodmiotyResult", "<root><dane><Regon>123</Regon><Typ>P</Typ></dane></root>")
    report = soap(
        "DanePobierzPelnyRaportResult",
        "<root><dane><praw_adSiedzUlica_Nazwa>ul. Prosta</praw_adSiedzUlica_Nazwa>"
        "<praw_adSiedzNumerNieruchomosci>1</praw_adSiedzNumerNieruchomosci>"
        "<praw_adSiedzKodPocztowy>00001</praw_adSiedzKodPocztowy>"
        "<praw_adSiedzMiejscowosc_Nazwa>Warszawa</praw_adSiedzMiejscowosc_Nazwa>"
        "<praw_dataWpisuDoREGON> </praw_dataWpisuDoREGON><praw_dataWpisuDoRegon>2001-02-03</praw_dataWpisuDoRegon>"
        "<praw_adresEmail>a&amp;b@x.example</praw_adresEmail></dane></root>",
    )
    missing = soap("DaneSzukajPodmiotyResult", "<root><dane><ErrorCode>4</ErrorCode></dane></root>")
    rows = [
        ("stat-search", "1234567890", "ok", search), ("stat-report", "123", "ok", report),
        ("stat-search", "999", "not_found", missing),
    ]
    responses = spark.createDataFrame(rows, "api string, identifier string, status string, payload string").withColumn(
        "fetched_at", F.current_timestamp()
    )
    out = {r.nip: r for r in registry.statistical_reports(responses).collect()}
    assert out["1234567890"].address == "ul. Prosta 1, 00-001 Warszawa"
    assert out["1234567890"].registered_since == "2001-02-03"
    assert out["1234567890"].email == "a&b@x.example"
    assert out["999"].status == "not_found" and out["999"].regon == ""


def test_profile_encodings_agree(spark):
    # Directory profiles made up for the test, one per attribute encoding.
    pairs = '{"data":[{"krs":"00-12","nip":"","kod_pkd":"1","informacje_o_firmie":[{"nazwa_pola":"nazwa","wartosc":"A"},{"nazwa_pola":"nazwa","wartosc":"B "},{"nazwa_pola":"nip","wartosc":"77"}]}]}'
    obj = '{"data":[{"krs":"12","nip":1234567890,"kod_pkd":"1","informacje_o_firmie":{"nazwa":" B ","kapital_zakladowy":50000.0,"ulica":"X","miejscowosc":"Y"}}]}'
    text = '{"data":[{"krs":"12","informacje_o_firmie":"{\\"nazwa\\": \\"B\\", \\"regon\\": 12.50}"}]}'
    empty = '{"data":[]}'
    rows = [("directory-profile", k, "ok", p) for k, p in [("a", pairs), ("b", obj), ("c", text), ("d", empty)]]
    responses = spark.createDataFrame(rows, "api string, identifier string, status string, payload string").withColumn(
        "fetched_at", F.current_timestamp()
    )
    out = {r.identifier: r for r in registry.flatten_profiles(responses).collect()}
    assert set(out) == {"a", "b", "c"}
    assert (out["a"].krs, out["a"].name, out["a"].nip) == ("0012", "B ", "77")  # last duplicate wins, untrimmed
    assert (out["b"].name, out["b"].nip, out["b"].address) == ("B", "1234567890", "X, Y")
    assert (out["c"].name, out["c"].regon) == ("B", "12.5")


def test_hot_key_split_join_equals_plain_join(spark):
    from prospect_spark.operators.skew import hot_keys, join_split_hot

    # Made-up skew: key 1 holds a third of the rows, key NULL a few.
    big = spark.range(0, 30000).selectExpr("CASE WHEN id % 3 = 0 THEN 1 WHEN id % 101 = 0 THEN NULL ELSE id END AS k", "id")
    small = spark.range(0, 20000).selectExpr("id AS k", "id * 2 AS v")
    assert 1 in hot_keys(big, "k", sample_fraction=0.05)
    for how in ("inner", "left", "left_semi", "left_anti"):
        want = Counter(tuple(r) for r in big.join(small, "k", how).collect())
        got = Counter(tuple(r) for r in join_split_hot(big, small, "k", how, sample_fraction=0.05).collect())
        assert got == want, how


def test_older_layouts_conform(spark):
    from prospect_spark.sources.tables import conform

    # Made-up rows in the first layouts, before the later columns existed.
    old_companies = spark.createDataFrame([(1, "Alfa", "verified")], "id bigint, name string, nip_status string")
    once = conform(old_companies, "companies")
    assert [once.first()[c] for c in ("headcount", "share_capital", "registered_since")] == ["", "", ""]
    assert conform(once, "companies").collect() == once.collect()
    old_offers = spark.createDataFrame([("olx", "1", "Beta")], "source string, external_id string, company_name string")
    offers = conform(old_offers, "stored_offers").first()
    assert (offers.url, offers.website, offers.company_name) == (None, None, "Beta")


# One lead in each section and two warnings; companies, people and figures are made up for the test.
EXPECTED_DIGEST = """Nowe firmy do kontaktu, 2031-02-03
Potwierdzone firmy: 1; do sprawdzenia: 1

-----
FIRMY POTWIERDZONE W REJESTRZE
-----

1. Piekarnia Wzorcowa SA
  - siedziba: Testowo
  - stanowiska: piekarz; kierowca
  - numer podatkowy: 0000000017
  - telefon: 000 111 222
  - liczba pracowników: 12
  - ocena: 61

-----
FIRMY DO SPRAWDZENIA
-----

1. Warsztat Próbny: lakiernik, Przykładów
  - e-mail: biuro@warsztat.invalid

Wczytane oferty: cbop 7, olx 9. Wydatki na zapytania dzisiaj: 0.50 z 3.00 PLN.
Uwaga: first warning
Uwaga: second warning
"""


def test_digest_layout(spark):
    fields = ("company", "nip", "location", "work_location", "contact_person", "phone", "email", "website", "legal_form",
              "employment", "share_capital", "pkd", "registered_since", "url")
    leads = [
        ("verified", ["piekarz", "kierowca"], 61, {"company": "Piekarnia Wzorcowa SA", "nip": "0000000017", "location": "Testowo",
                                                   "phone": "000 111 222", "employment": "12"}),
        ("unverified", ["lakiernik"], None, {"company": "Warsztat Próbny", "location": "Przykładów", "email": "biuro@warsztat.invalid"}),
    ]
    cards = spark.createDataFrame(
        [("k", section, 1, positions, score, *(facts.get(f, "") for f in fields)) for section, positions, score, facts in leads],
        "digest_key string, section string, ordinal int, positions array<string>, score bigint, " + ", ".join(f"{f} string" for f in fields),
    )
    summary = spark.createDataFrame(
        [("k", "2031-02-03", 7, 9, Decimal("0.5"), Decimal("3"), ["first warning", "second warning"])],
        "digest_key string, date string, cbop bigint, olx bigint, spent decimal(18,4), cap decimal(18,4), warnings array<string>",
    )
    assert messages.assemble_digests(messages.render_lead_cards(cards), summary).first().text == EXPECTED_DIGEST


def test_settings_refuse_unbounded_spending():
    import pytest

    from prospect_spark.settings import DEFAULTS

    for bad in ({"daily_cap": Decimal("0")}, {"cost_per_row": Decimal("-1")}, {"max_candidates": 0}):
        with pytest.raises(ValueError):
            DEFAULTS.with_(**bad)
    assert DEFAULTS.reserve == Decimal("5.0")


def test_numbering_leaves_a_huge_group_in_many_tasks(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 990, "big").otherwise("small").alias("g"), "id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for rows too many to be sent to every task
    try:
        numbered = delivery.number_within(rows, ["g"], [F.col("id").desc()], "n")
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert all(r.n == (990 - r.id if r.g == "big" else 1000 - r.id) for r in numbered.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
