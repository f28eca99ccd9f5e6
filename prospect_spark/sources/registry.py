"""Archived registry responses turned into typed tables, and the response cache.

Remote lookups are not made here: every response the registries gave is an
input row ``(api, identifier, status, payload, fetched_at)``.  Each parser
below is a column expression over the whole table, so a payload is parsed on
the executors next to the row it came from.

APIs: ``directory-search`` (name search, JSON list of court numbers),
``directory-profile`` (JSON company profile in three attribute encodings),
``stat-search`` / ``stat-report`` (SOAP XML with entity-escaped data rows),
``court-extract`` (nested JSON extract with board and share capital).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prospect_spark.functions.values import digits_only, trim_space, ts

DIRECTORY_SEARCH = "directory-search"
DIRECTORY_PROFILE = "directory-profile"
STAT_SEARCH = "stat-search"
STAT_REPORT = "stat-report"
COURT_EXTRACT = "court-extract"


# --- newest response per key --------------------------------------------------


def newest(responses: DataFrame, api: str, statuses: tuple[str, ...] | None = None) -> DataFrame:
    """Newest row per identifier of one api (ties: greatest payload), optionally among some statuses."""
    rows = responses.where(F.col("api") == api)
    if statuses:
        rows = rows.where(F.col("status").isin(*statuses))
    latest = rows.groupBy("identifier").agg(
        F.max_by(F.struct("status", "payload", "fetched_at"), F.struct("fetched_at", "payload")).alias("_r")
    )
    return latest.select("identifier", "_r.status", "_r.payload", "_r.fetched_at")


# --- directory search ---------------------------------------------------------

_SEARCH_SCHEMA = "data array<struct<krs: string>>, dane_uciete boolean"


def search_krs_list(payload: Column) -> tuple[Column, Column]:
    """(krs_list, truncated) of a search payload; both NULL when it is not JSON or has no data array."""
    parsed = F.from_json(payload, _SEARCH_SCHEMA)
    data = parsed.getField("data")
    ids = F.transform(data, lambda hit: digits_only(hit.getField("krs")))
    krs_list = F.filter(ids, lambda k: k.isNotNull() & (k != ""))
    truncated = F.when(data.isNotNull(), F.coalesce(parsed.getField("dane_uciete"), F.lit(False)))
    return krs_list, truncated


def flatten_search_results(responses: DataFrame) -> DataFrame:
    rows = responses.where((F.col("api") == DIRECTORY_SEARCH) & (F.col("status") == "ok"))
    krs_list, truncated = search_krs_list(F.col("payload"))
    return rows.select("identifier", "fetched_at", krs_list.alias("krs_list"), truncated.alias("truncated"))


# --- directory profile --------------------------------------------------------

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _number_text(node: Column) -> Column:
    # A JSON number printed with six decimals, then trailing zeros and the dot removed.
    fixed = F.format_string("%f", F.try_variant_get(node, "$", "double"))
    return F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), r"\.$", "")


def variant_text(node: Column) -> Column:
    """Text of a JSON scalar in an object-form profile: strings trimmed, numbers without
    exponent or trailing decimal zeros, booleans 'true'/'false', anything else ''."""
    kind = F.schema_of_variant(node)
    return (
        F.when(kind == "STRING", trim_space(F.try_variant_get(node, "$", "string")))
        .when(kind.isin(*_INTEGRAL), F.try_variant_get(node, "$", "string"))
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), _number_text(node))
        .when(kind == "BOOLEAN", F.try_variant_get(node, "$", "string"))
        .otherwise(F.lit(""))
    )


PROFILE_ATTRIBUTES = [
    ("name", "nazwa"), ("nip_attr", "nip"), ("regon", "regon"), ("legal_form", "forma_prawna"),
    ("street", "ulica"), ("postcode", "kod_pocztowy"), ("city", "miejscowosc"),
    ("email", "email"), ("website", "adres_strony_internetowej"),
]

_PAIRS = "array<struct<nazwa_pola: string, wartosc: string>>"


def _named(key: str):
    return lambda pair: pair.getField("nazwa_pola") == F.lit(key)


def profiles_of(rows: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the first profile's columns of a directory-profile payload; rows without a profile are dropped."""
    return read_profiles(rows, payload).where("has_profile").drop("readable", "has_profile")


def read_profiles(rows: DataFrame, payload: str = "payload") -> DataFrame:
    """Add whether a directory-profile payload is JSON (``readable``) and ``has_profile``, and the first profile's columns.

    The payload is parsed once per row and each stage selects from the last,
    so no JSON is parsed twice.
    """
    staged = rows.withColumn("_json", F.try_parse_json(F.col(payload)))
    staged = staged.withColumn("_item", F.try_variant_get(F.col("_json"), "$.data[0]", "variant"))
    staged = staged.withColumn("_info", F.try_variant_get(F.col("_item"), "$.informacje_o_firmie", "variant"))
    staged = staged.withColumn("_kind", F.schema_of_variant(F.col("_info")))
    staged = staged.withColumn("_pairs", F.when(F.col("_kind").startswith("ARRAY"), F.try_variant_get(F.col("_info"), "$", _PAIRS)))
    staged = staged.withColumn(
        "_object",
        F.when(F.col("_kind").startswith("OBJECT"), F.col("_info")).when(
            F.col("_kind") == "STRING", F.try_parse_json(F.try_variant_get(F.col("_info"), "$", "string"))
        ),
    )
    staged = staged.withColumn("_object", F.when(F.schema_of_variant(F.col("_object")).startswith("OBJECT"), F.col("_object")))
    attrs = {}
    for out, key in PROFILE_ATTRIBUTES:
        from_pairs = F.try_element_at(F.filter(F.col("_pairs"), _named(key)), F.lit(-1)).getField("wartosc")
        from_object = variant_text(F.try_variant_get(F.col("_object"), f"$.{key}", "variant"))
        attrs[out] = F.when(F.col("_pairs").isNotNull(), F.coalesce(from_pairs, F.lit(""))).otherwise(
            F.coalesce(from_object, F.lit(""))
        )
    top_nip = F.coalesce(variant_text(F.try_variant_get(F.col("_item"), "$.nip", "variant")), F.lit(""))
    staged = staged.select(
        *rows.columns, F.col("_json").isNotNull().alias("readable"), F.col("_item").isNotNull().alias("has_profile"),
        *[c.alias(n) for n, c in attrs.items()],
        top_nip.alias("_top_nip"),
        digits_only(F.coalesce(F.try_variant_get(F.col("_item"), "$.krs", "string"), F.lit(""))).alias("krs"),
        F.coalesce(F.try_variant_get(F.col("_item"), "$.kod_pkd", "string"), F.lit("")).alias("pkd_main"),
    )
    parts = [F.col("street"), F.col("postcode"), F.col("city")]
    return staged.select(
        *rows.columns, "readable", "has_profile",
        "krs",
        F.when(F.col("_top_nip") != "", F.col("_top_nip")).otherwise(F.col("nip_attr")).alias("nip"),
        "name", "regon", "legal_form",
        trim_space(F.concat_ws(", ", *[F.when(trim_space(p) != "", p) for p in parts])).alias("address"),
        "email", "website", "pkd_main",
    )


PROFILE_COLUMNS = ["krs", "nip", "name", "regon", "legal_form", "address", "email", "website", "pkd_main"]


def flatten_profiles(responses: DataFrame) -> DataFrame:
    rows = responses.where((F.col("api") == DIRECTORY_PROFILE) & (F.col("status") == "ok"))
    return profiles_of(rows.select("identifier", "fetched_at", "payload")).drop("payload")


# --- statistical registry (SOAP) --------------------------------------------------

_RESULT = r"(?s)<(?:[A-Za-z0-9_]+:)?[A-Za-z0-9_]+Result(?:\s[^>]*)?>(.*?)</(?:[A-Za-z0-9_]+:)?[A-Za-z0-9_]+Result>"


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _numeric_reference(piece: Column) -> Column:
    """A piece of text that starts with a numeric character reference, which becomes its character; others stay."""
    number = F.regexp_extract(piece, r"(?s)^&#(?:[xX]0*([0-9A-Fa-f]{1,6})|0*[0-9]{1,7});", 1)
    decimal = F.regexp_extract(piece, r"(?s)^&#0*([0-9]{1,7});", 1)
    code = F.when(number != "", F.conv(number, 16, 10)).otherwise(F.nullif(decimal, F.lit(""))).cast("int")
    known = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(F.when(known, code)), 8, "0")), "UTF-32")
    decoded = F.coalesce(F.concat(char, F.regexp_replace(piece, r"(?s)^&#[^;]*;", "")), piece)
    return F.when(piece.startswith("&#"), decoded).otherwise(piece)


def unescape_entities(text: Column) -> Column:
    """Undo XML entity escaping: the five named entities (``&amp;`` last) and numeric character references."""
    out = text
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    decoded = F.array_join(F.transform(F.split(out, "(?=&#)"), _numeric_reference), "")
    decoded = F.when(F.contains(text, F.lit("&#")), decoded).otherwise(out)
    # Most values have nothing to undo.
    return F.when(F.contains(text, F.lit("&")), F.replace(decoded, F.lit("&amp;"), F.lit("&"))).otherwise(text)


def dane_rows(payload: Column) -> Column:
    """Array of field maps, one per ``<dane>`` row of the escaped result; NULL when there is none."""
    inner = _once(F.regexp_extract(payload, _RESULT, 1), unescape_entities)
    blocks = F.regexp_extract_all(inner, F.lit(r"(?s)<dane>(.*?)</dane>"), 1)
    pair = r"(?s)<([A-Za-z0-9_]+)>(.*?)</\1>"

    def to_map(block: Column) -> Column:
        keys = F.regexp_extract_all(block, F.lit(pair), 1)
        values = F.transform(F.regexp_extract_all(block, F.lit(pair), 2), unescape_entities)
        return F.map_from_arrays(keys, values)

    return _once(blocks, lambda found: F.when(F.size(found) > 0, F.transform(found, to_map)))


def row_status(fields: Column) -> Column:
    code = F.trim(fields.getItem("ErrorCode"))
    return (
        F.when(fields.isNull(), "error")
        .when(code.isNull(), "ok")
        .when(code == "4", "not_found")
        .otherwise("error")
    )


def flatten_xml_responses(responses: DataFrame) -> DataFrame:
    rows = responses.where(F.col("api").isin(STAT_SEARCH, STAT_REPORT))
    exploded = rows.select(
        "api", "identifier", "fetched_at", F.posexplode_outer(dane_rows(F.col("payload"))).alias("row_no", "fields")
    )
    return exploded.select(
        "api", "identifier", "fetched_at", F.col("row_no").cast("bigint"), "fields",
        row_status(F.col("fields")).alias("status"),
    )


REPORT_FIELDS = ["krs", "phone", "email", "website", "address", "headcount", "legal_form", "registered_since"]


def _first_nonblank(fields: Column, *keys: str) -> Column:
    return F.coalesce(*[F.when(trim_space(fields.getItem(k)) != "", trim_space(fields.getItem(k))) for k in keys], F.lit(""))


def _report_columns(fields: Column) -> dict[str, Column]:
    def get(key: str) -> Column:
        return F.coalesce(fields.getItem(key), F.lit(""))

    street = trim_space(F.concat(get("praw_adSiedzUlica_Nazwa"), F.lit(" "), get("praw_adSiedzNumerNieruchomosci")))
    zip_ = get("praw_adSiedzKodPocztowy")
    zip_ = F.when(F.octet_length(zip_) == 5, F.concat(F.substring(zip_, 1, 2), F.lit("-"), F.substring(zip_, 3, 3))).otherwise(zip_)
    city = trim_space(F.concat(zip_, F.lit(" "), get("praw_adSiedzMiejscowosc_Nazwa")))
    return {
        "krs": get("praw_numerWRejestrzeEwidencji"),
        "phone": get("praw_numerTelefonu"),
        "email": get("praw_adresEmail"),
        "website": get("praw_adresStronyinternetowej"),
        "address": F.concat_ws(", ", F.when(street != "", street), F.when(city != "", city)),
        "headcount": _first_nonblank(fields, "praw_liczbaZatrudnionych", "fiz_liczbaZatrudnionych"),
        "legal_form": _first_nonblank(fields, "praw_podstawowaFormaPrawna_Nazwa", "praw_szczegolnaFormaPrawna_Nazwa"),
        "registered_since": _first_nonblank(
            fields, "praw_dataWpisuDoREGON", "praw_dataWpisuDoRegon", "praw_dataPowstania",
            "praw_dataWpisuDoRejestruEwidencji",
        ),
    }


def statistical_reports(responses: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """One report per tax id: the newest search, and for legal persons (type P) the newest full report.

    ``asked`` (identifier) limits the reports to some tax ids, so that only their answers are parsed.
    """
    searches = newest(responses, STAT_SEARCH)
    if asked is not None:
        searches = searches.join(asked, "identifier", "left_semi")
    search = searches.select(
        F.col("identifier").alias("nip"), dane_rows(F.col("payload")).getItem(0).alias("s")
    )
    search = search.withColumn("status", row_status(F.col("s")))
    search = search.select("nip", "status", *[F.coalesce(F.col("s").getItem(tag), F.lit("")).alias(c) for c, tag in (("regon", "Regon"), ("typ", "Typ"))])
    report = newest(responses, STAT_REPORT).select(F.col("identifier").alias("_regon"), F.col("payload").alias("_report"))
    legal_person = (F.col("status") == "ok") & (F.col("typ") == "P")
    joined = search.join(report, (F.col("regon") == F.col("_regon")) & legal_person, "left")
    joined = joined.withColumn("r", dane_rows(F.col("_report")).getItem(0))
    # A failed report fails the lookup.
    joined = joined.withColumn("status", F.when(F.col("r").isNotNull(), row_status(F.col("r"))).otherwise(F.col("status")))
    ok, have = F.col("status") == "ok", F.col("r").isNotNull()
    return joined.select(
        "nip", "status", *[F.when(ok, F.col(c)).otherwise(F.lit("")).alias(c) for c in ("regon", "typ")],
        *[F.when(ok & have, c).otherwise(F.lit("")).alias(n) for n, c in _report_columns(F.col("r")).items()],
    )


# --- court register -----------------------------------------------------------------

_EXTRACT_SCHEMA = (
    "odpis struct<dane: struct<"
    "dzial1: struct<kapital: struct<wysokoscKapitaluZakladowego: struct<wartosc: string, waluta: string>>>, "
    "dzial2: struct<reprezentacja: struct<sklad: array<struct<"
    "nazwisko: struct<nazwiskoICzlon: string>, imiona: struct<imie: string>, funkcjaWOrganie: string>>>>>>"
)

BOARD_TYPE = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("role", T.StringType())]))


def court_columns(payload: Column) -> tuple[Column, Column]:
    """(board, share_capital) of a court extract; both NULL when the payload is not JSON."""
    readable = F.try_parse_json(payload).isNotNull()
    dane = F.from_json(payload, _EXTRACT_SCHEMA).getField("odpis").getField("dane")
    members = dane.getField("dzial2").getField("reprezentacja").getField("sklad")
    named = F.transform(
        members,
        lambda m: F.struct(
            trim_space(F.concat(
                F.coalesce(m.getField("imiona").getField("imie"), F.lit("")), F.lit(" "),
                F.coalesce(m.getField("nazwisko").getField("nazwiskoICzlon"), F.lit("")),
            )).alias("name"),
            F.coalesce(m.getField("funkcjaWOrganie"), F.lit("")).alias("role"),
        ),
    )
    board = F.coalesce(F.filter(named, lambda m: m.getField("name") != ""), F.array().cast(BOARD_TYPE))
    amount = dane.getField("dzial1").getField("kapital").getField("wysokoscKapitaluZakladowego")
    value = F.coalesce(amount.getField("wartosc"), F.lit(""))
    capital = F.when(
        trim_space(value) != "",
        trim_space(F.concat(value, F.lit(" "), F.coalesce(amount.getField("waluta"), F.lit("")))),
    ).otherwise(F.lit(""))
    return F.when(readable, board.cast(BOARD_TYPE)), F.when(readable, capital)


def flatten_court_extracts(responses: DataFrame) -> DataFrame:
    rows = responses.where((F.col("api") == COURT_EXTRACT) & (F.col("status") == "ok"))
    board, capital = court_columns(F.col("payload"))
    return rows.select(F.col("identifier").alias("krs"), "fetched_at", board.alias("board"), capital.alias("share_capital"))


# --- response cache -----------------------------------------------------------------

# APIs whose definite "not found" is cached (as JSON null) rather than fetched again.
NEGATIVE_CACHED = (STAT_SEARCH,)


def cacheable(responses: DataFrame) -> DataFrame:
    return responses.where(
        (F.col("status") == "ok") | ((F.col("status") == "not_found") & F.col("api").isin(*NEGATIVE_CACHED))
    )


def cache_upsert(responses: DataFrame, cache: DataFrame | None = None) -> DataFrame:
    """Newest cacheable response per (api, identifier); errors never enter the cache.

    ``cache`` (api, identifier, payload, fetched_at), when given, competes on
    fetch time with the new responses so the result is the merged cache.
    """
    rows = cacheable(responses).select(
        "api", "identifier",
        F.when(F.col("status") == "not_found", F.lit("null")).otherwise(F.col("payload")).alias("cached"),
        "payload", "fetched_at",
    )
    if cache is not None:
        rows = rows.unionByName(cache.select("api", "identifier", F.col("payload").alias("cached"), "payload", "fetched_at"))
    latest = rows.groupBy("api", "identifier").agg(
        F.max_by(F.struct("cached", "fetched_at"), F.struct("fetched_at", "payload")).alias("_c")
    )
    return latest.select("api", "identifier", F.col("_c.cached").alias("payload"), F.col("_c.fetched_at").alias("fetched_at"))


def cache_lookup(keys: DataFrame, cache: DataFrame, as_of: datetime, ttl_days: int = 90) -> DataFrame:
    """State of each (api, identifier) key: 'hit', 'negative', 'expired' or 'miss'.

    An entry exactly ``ttl_days`` old is still valid.
    """
    entries = cache.select("api", "identifier", "payload", "fetched_at")
    joined = keys.select("api", "identifier").distinct().join(entries, ["api", "identifier"], "left")
    cutoff = ts(as_of - timedelta(days=ttl_days))
    state = (
        F.when(F.col("fetched_at").isNull(), "miss")
        .when(F.col("fetched_at") < cutoff, "expired")
        .when(F.col("api").isin(*NEGATIVE_CACHED) & (F.col("payload") == "null"), "negative")
        .otherwise("hit")
    )
    return joined.select("api", "identifier", state.alias("state"), "fetched_at", "payload")


def newest_cached(cache: DataFrame) -> DataFrame:
    """The newest entry per (api, identifier) of a cache whose keys may recur."""
    latest = cache.groupBy("api", "identifier").agg(F.max(F.struct("fetched_at", "payload")).alias("_c"))
    return latest.select("api", "identifier", "_c.payload", "_c.fetched_at")


def directory_lookups(answers: DataFrame, cache: DataFrame, as_of: datetime, ttl_days: int) -> DataFrame:
    """What a directory lookup of each (api, identifier) returns at ``as_of``.

    The cached answer while it is at most ``ttl_days`` old, which is free
    (``cached``), otherwise the directory's own answer.  A recurring answer
    counts once, a result before a miss before an error.
    """
    valid = newest_cached(cache).where(F.col("fetched_at") >= ts(as_of - timedelta(days=ttl_days))).select(
        "api", "identifier", F.lit("ok").alias("status"), "payload", "fetched_at", F.lit(True).alias("cached")
    )
    rank = F.when(F.col("status") == "ok", 2).when(F.col("status") == "not_found", 1).otherwise(0)
    asked = answers.groupBy("api", "identifier").agg(F.max(F.struct(rank, "payload", "status")).alias("_r")).select(
        "api", "identifier", "_r.status", "_r.payload", ts(as_of).alias("fetched_at"), F.lit(False).alias("cached")
    )
    return valid.unionByName(asked.join(valid, ["api", "identifier"], "left_anti"))


def statistical_answers(responses: DataFrame, asked: DataFrame) -> DataFrame:
    """What the statistical registry answers per ``asked`` tax id: identifier, status, and the whole report as JSON."""
    reports = statistical_reports(responses, asked)
    fields = [c for c in reports.columns if c not in ("nip", "status")]
    return reports.select(F.col("nip").alias("identifier"), "status", F.to_json(F.struct(*fields)).alias("payload"))


def reports_from(lookups: DataFrame) -> DataFrame:
    """Statistical reports, as ``statistical_reports`` gives them, from looked-up answers."""
    fields = ["regon", "typ", *REPORT_FIELDS]
    parsed = F.from_json("payload", ", ".join(f"{c} string" for c in fields))
    return lookups.select(F.col("identifier").alias("nip"), "status", parsed.alias("_r")).select("nip", "status", "_r.*")


def court_answers(responses: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """What the court registry answers per court number: its newest extract, or an error if it never gave one."""
    rows = responses.where((F.col("api") == COURT_EXTRACT) & F.col("status").isin("ok", "error"))
    order = F.struct(F.col("status") == "ok", "fetched_at", "payload")
    latest = rows.groupBy("identifier").agg(F.max_by(F.struct("status", "payload"), order).alias("_r"))
    latest = latest if asked is None else latest.join(asked, "identifier", "left_semi")
    return latest.select("identifier", "_r.status", "_r.payload")


def look_up(
    api: str, keys: DataFrame, answers: Callable[[DataFrame], DataFrame], cache: DataFrame, as_of: datetime, ttl_days: int,
) -> DataFrame:
    """What a lookup of each key (identifier) returns: api, identifier, status, payload, fetched_at, cached.

    A cached answer counts until it is older than ``ttl_days``, a cached miss
    too.  Only the other keys are asked (``answers`` has the registry's answers to
    given keys); one without an answer is not found.
    """
    valid = newest_cached(cache.where(F.col("api") == api)).where(F.col("fetched_at") >= ts(as_of - timedelta(days=ttl_days)))
    valid = valid.select("identifier", F.when(F.col("payload") == "null", "not_found").otherwise("ok").alias("status"), "payload", "fetched_at",
                         F.lit(True).alias("cached"))
    known = keys.join(valid, "identifier")
    asked = keys.join(valid, "identifier", "left_anti")
    asked = asked.join(answers(asked), "identifier", "left").select(
        "identifier", F.coalesce("status", F.lit("not_found")).alias("status"), "payload", ts(as_of).alias("fetched_at"), F.lit(False).alias("cached"))
    return known.unionByName(asked).select(F.lit(api).alias("api"), "*")


def cache_entries(lookups: DataFrame) -> DataFrame:
    """The asked answers that enter the cache: those found, and misses where they are definite."""
    return cacheable(lookups.where(~F.col("cached"))).select(
        "api", "identifier", F.when(F.col("status") == "ok", F.col("payload")).otherwise("null").alias("payload"), "fetched_at")


# Equivalent SQL (DuckDB, tables as views) for the response cache jobs.

RESPONSE_CACHE_SQL = """
SELECT api, identifier, arg_max(CASE WHEN status = 'not_found' THEN 'null' ELSE payload END, (fetched_at, payload)) AS payload,
       max(fetched_at) AS fetched_at
FROM registry_responses
WHERE status = 'ok' OR (status = 'not_found' AND api = 'stat-search')
GROUP BY api, identifier
"""

CACHE_STATES_SQL = """
WITH cache AS (""" + RESPONSE_CACHE_SQL + """),
keys AS (
  SELECT DISTINCT 'stat-search' AS api, nip AS identifier FROM companies WHERE nip_status = 'verified' AND nip IS NOT NULL
  UNION
  SELECT DISTINCT 'court-extract', krs FROM companies WHERE nip_status = 'verified' AND coalesce(krs, '') <> ''
)
SELECT k.api, k.identifier,
       CASE WHEN c.fetched_at IS NULL THEN 'miss'
            WHEN c.fetched_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 90 DAY THEN 'expired'
            WHEN k.api = 'stat-search' AND c.payload = 'null' THEN 'negative' ELSE 'hit' END AS state,
       c.fetched_at
FROM keys k LEFT JOIN cache c ON c.api = k.api AND c.identifier = k.identifier
"""

SEARCH_LISTS_SQL = """
WITH rows AS (
  SELECT identifier, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS p
  FROM registry_responses WHERE api = 'directory-search' AND status = 'ok'
), typed AS (SELECT identifier, fetched_at, p, json_type(p, '$.data') = 'ARRAY' AS has_data FROM rows)
SELECT identifier, fetched_at,
       CASE WHEN has_data THEN
         list_filter(list_transform(CAST(json_extract(p, '$.data[*].krs') AS VARCHAR[]), lambda k: regexp_replace(k, '[^0-9]', '', 'g')),
                     lambda k: k IS NOT NULL AND k <> '') END AS krs_list,
       CASE WHEN has_data THEN coalesce(CAST(json_extract(p, '$.dane_uciete') AS BOOLEAN), false) END AS truncated
FROM typed
"""
