"""Landed offer feeds: scan, validate, project and upsert.

A feed document (one ``feed_file``) carries a contract version, a source and a
list of offers.  Landed documents arrive flattened, one row per offer, with the
file-level fields repeated on every row.  A document is accepted or rejected as
a whole; offers of accepted documents are upserted into the stored offers on
``(source, external_id)``: the latest arrival wins, blanks included, while the
original ingestion time and company link are kept.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospect_spark.functions.values import has_text, is_blank, or_empty, ts
from prospect_spark.schemas import OFFER_COLUMNS, OFFER_KEY, OFFER_STRING_COLUMNS, STORED_OFFERS

VALID_SOURCES = ("cbop", "olx")
CONTRACT_VERSION = 1

# Feed-document key of each offer column, in document order.
FEED_KEYS = [
    ("external_id", "externalId"), ("nip", "nip"), ("company_name", "companyName"),
    ("position", "position"), ("location", "location"), ("vacancies", "vacancies"),
    ("salary_from", "salaryFrom"), ("salary_to", "salaryTo"), ("phone", "phone"),
    ("email", "email"), ("url", "url"), ("contact_person", "contactPerson"),
    ("work_location", "workLocation"), ("website", "website"), ("score", "score"),
    ("scraped_at", "scrapedAt"), ("extra", "extra"),
]

# Registry block fields carried in an offer's ``extra.regon`` object.
EXTRA_REGISTRY_KEYS = [
    ("pkd_main", "pkdMain"), ("company_size", "companySize"),
    ("legal_form", "legalForm"), ("registered_since", "registeredSince"),
]

ARRIVAL = ["received_at", "feed_file", "offer_index"]


def parsed_json(text: Column) -> Column:
    """VARIANT of a JSON text; NULL when the text is NULL or not JSON."""
    return F.try_parse_json(text)


def json_string_at(variant: Column, path: str) -> Column:
    """The string at ``path``; NULL when missing, JSON null or not a string (numbers included)."""
    node = F.try_variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(variant, path, "string"))


def extra_is_valid(extra: Column) -> Column:
    """NULL or exactly one JSON value.  The parser ignores text after a value, so the text
    is read as the first item of a list, whose second and last item must then be the mark."""
    in_list = parsed_json(F.concat(F.lit("["), extra, F.lit(',"~end~"]')))
    return extra.isNull() | F.coalesce(F.try_variant_get(in_list, "$[1]", "string") == "~end~", F.lit(False))


def distinct_offers(feed: DataFrame) -> DataFrame:
    """One row per landed offer position; a document landed twice counts once."""
    return feed.dropDuplicates(["feed_file", "offer_index"])


def feed_scan(feed: DataFrame) -> DataFrame:
    """Landed offers with the validity of ``extra`` and its registry fields exposed."""
    rows = distinct_offers(feed)
    extra = parsed_json(F.col("extra"))
    fields = [json_string_at(extra, f"$.regon.{key}").alias(col) for col, key in EXTRA_REGISTRY_KEYS]
    return rows.select(
        "feed_file", "offer_index", "source", "external_id",
        extra_is_valid(F.col("extra")).alias("extra_valid"), *fields,
    )


def feed_validate(feed: DataFrame) -> DataFrame:
    """Verdict per feed file: first fault in check order, or accepted.

    Order: unreadable ``extra`` JSON, contract version, source, then the first
    offer (by position) lacking an external id or a company name.
    """
    missing_id = is_blank("external_id")
    missing_name = is_blank("company_name")
    # A document without offers has one row without a position, which lacks nothing.
    lacking = F.col("offer_index").isNotNull() & (missing_id | missing_name)
    readable = extra_is_valid(F.col("extra"))
    if "readable" in feed.columns:  # documents read as text
        readable = readable & F.col("readable")
    per_file = feed.groupBy("feed_file").agg(
        F.max(F.when(~readable, 1)).isNotNull().alias("_bad_json"),
        F.max(F.when(F.col("contract_version").isNull() | (F.col("contract_version") != CONTRACT_VERSION), 1))
        .isNotNull().alias("_bad_version"),
        (F.max(F.when(F.col("source").isNull() | ~F.col("source").isin(*VALID_SOURCES), 1)).isNotNull()
         | (F.min("source") != F.max("source"))).alias("_bad_source"),
        F.min(F.when(lacking, F.struct(F.col("offer_index").alias("offer_index"), (~missing_id).alias("has_id"))))
        .alias("_first_lacking"),
    )
    fault = (
        F.when(F.col("_bad_json"), "json")
        .when(F.col("_bad_version"), "version")
        .when(F.col("_bad_source"), "source")
        .when(F.col("_first_lacking").isNotNull(),
              F.when(F.col("_first_lacking.has_id"), "company_name").otherwise("external_id"))
    )
    out = per_file.withColumn("fault", fault)
    return out.select(
        "feed_file",
        F.col("fault").isNull().alias("ok"),
        "fault",
        F.when(F.col("fault").isin("external_id", "company_name"), F.col("_first_lacking.offer_index"))
        .cast("bigint").alias("fault_index"),
    )


def accepted_rows(feed: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Landed offers of accepted files only (a document without offers has a row, but no offer)."""
    verdicts = feed_validate(feed) if verdicts is None else verdicts
    accepted = verdicts.where("ok").select("feed_file")
    return feed.where(F.col("offer_index").isNotNull()).join(accepted, "feed_file", "left_semi")


def offer_payload(extra_col: str = "extra") -> Column:
    """The offer as JSON text with feed key names and ``extra`` nested as an object."""
    fields = []
    for col, key in FEED_KEYS:
        value = parsed_json(F.col(extra_col)) if col == "extra" else F.col(col)
        fields.append(value.alias(key))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def project_offers(rows: DataFrame) -> DataFrame:
    """Map landed rows onto stored-offer columns with the null rules.

    Strings: NULL becomes ''.  ``nip``: NULL or '' becomes NULL, otherwise kept
    as given.  ``vacancies``: NULL becomes 0.  Salaries and score keep NULL.
    Nothing is trimmed or case-folded.  The arrival columns are kept for ordering
    and the offer is kept as JSON in ``payload``.
    """
    return _with_payload(_mapped(rows))


def _mapped(rows: DataFrame) -> DataFrame:
    projected = [
        or_empty("source").alias("source"),
        or_empty("external_id").alias("external_id"),
        F.when(has_text("nip"), F.col("nip")).alias("nip"),
    ]
    for name in OFFER_COLUMNS:
        if name == "nip":
            continue
        if name in OFFER_STRING_COLUMNS:
            projected.append(or_empty(name).alias(name))
        elif name == "vacancies":
            projected.append(F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))
        else:
            projected.append(F.col(name))
    return rows.select(*ARRIVAL, *projected, "extra")


def _with_payload(mapped: DataFrame) -> DataFrame:
    return mapped.withColumn("payload", offer_payload()).drop("extra")


def offer_projection(feed: DataFrame) -> DataFrame:
    """Projected offers of accepted files, one per landed offer position."""
    return project_offers(distinct_offers(accepted_rows(feed)))


def latest_per_key(projected: DataFrame) -> DataFrame:
    """The last arrival of each (source, external_id); only repeated rows arrive at the same place."""
    value_cols = [c for c in projected.columns if c not in (*OFFER_KEY, *ARRIVAL)]
    latest = projected.groupBy(*OFFER_KEY).agg(F.max(F.struct(*ARRIVAL, *value_cols)).alias("_v"))
    return latest.select(*OFFER_KEY, "_v.*")


def latest_offers(rows: DataFrame) -> DataFrame:
    """The last arrival of each offer in landed ``rows``, projected.

    Repeated rows may stay in ``rows``.  The JSON text, which holds every value a
    second time, is written for the last arrivals only, after they have been found.
    """
    return _with_payload(latest_per_key(_mapped(rows)))


def upsert_offers(stored: DataFrame, projected: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert projected offers into stored offers on (source, external_id).

    The last arrival sets every offer column and the payload, blanks included.
    New keys get ``ingested_at = as_of`` and no company; existing keys keep both.
    Stored rows without a batch row are returned unchanged.  Idempotent.
    """
    return _upserted(stored, latest_per_key(projected), as_of)


def upsert_landed(stored: DataFrame, rows: DataFrame, as_of: datetime) -> DataFrame:
    """``upsert_offers`` for landed rows that are not projected yet."""
    return _upserted(stored, latest_offers(rows), as_of)


def changed_offers(stored: DataFrame, latest: DataFrame, as_of: datetime) -> DataFrame:
    """The rows that ``upsert_offers`` adds or changes, for one ``latest`` row per key.

    Offers that were sent again unchanged are left out.  A hash stands for the
    values of a stored offer, so that its texts stay where they are.
    """
    values = [f.name for f in STORED_OFFERS.fields if f.name not in (*OFFER_KEY, "ingested_at", "company_id")]
    # A hash passes over NULL, so it also covers which values are NULL.
    digest = F.xxhash64(*values, *[F.col(c).isNull() for c in values])
    known = stored.select(*OFFER_KEY, F.col("ingested_at").alias("_since"), "company_id", digest.alias("_was"))
    joined = latest.join(known, OFFER_KEY, "left").where(~F.col("_was").eqNullSafe(digest))
    return joined.withColumn("ingested_at", F.coalesce("_since", ts(as_of))).select(*[f.name for f in STORED_OFFERS.fields])


def _upserted(stored: DataFrame, latest: DataFrame, as_of: datetime) -> DataFrame:
    b = latest.drop(*ARRIVAL).alias("b")
    s = stored.alias("s")
    joined = s.join(b, OFFER_KEY, "full_outer")
    in_batch = F.col("b.company_name").isNotNull()
    out = []
    for field in STORED_OFFERS.fields:
        name = field.name
        if name in ("source", "external_id"):
            out.append(F.col(name))
        elif name == "ingested_at":
            out.append(F.coalesce(F.col("s.ingested_at"), ts(as_of)).alias(name))
        elif name == "company_id":
            out.append(F.col("s.company_id").alias(name))
        else:
            out.append(F.when(in_batch, F.col(f"b.{name}")).otherwise(F.col(f"s.{name}")).alias(name))
    return joined.select(*out)


def upsert_batch(feed: DataFrame) -> DataFrame:
    """Landed rows that a batch upsert applies whatever their file's verdict: a
    known source and a non-empty external id and company name."""
    return feed.where(F.col("source").isin(*VALID_SOURCES) & has_text("external_id") & has_text("company_name"))


def feed_ingest(feed: DataFrame, stored: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Validate landed files and upsert offers of accepted ones.  Returns (stored offers, verdicts)."""
    verdicts = feed_validate(feed)
    return upsert_landed(stored, accepted_rows(feed, verdicts), as_of), verdicts


VERSION_COLUMNS = ["nip", *[c for c in OFFER_COLUMNS if c not in ("nip", "scraped_at")]]


def offer_history(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Every version of every offer: the stored row, then each accepted arrival that changed a value.

    ``changed`` names the columns that differ from the version before, and
    ``lost`` those of them that had a value and no longer do.
    """
    kinds = {f.name: f.dataType.simpleString() for f in STORED_OFFERS.fields}
    unified = [
        (F.when(has_text(c), F.col(c)) if c == "nip" else or_empty(c) if kinds[c] == "string" else F.coalesce(c, F.lit(0)) if c == "vacancies" else F.col(c))
        .alias(c) for c in VERSION_COLUMNS
    ]
    first = stored.select(*OFFER_KEY, F.lit(None).cast("struct<received_at:timestamp,feed_file:string,offer_index:bigint>").alias("_at"),
                          F.col("ingested_at").alias("since"), *unified)
    landed = project_offers(distinct_offers(accepted_rows(feed)))
    states = first.unionByName(landed.select(*OFFER_KEY, F.struct(*ARRIVAL).alias("_at"), F.col("received_at").alias("since"), *unified))

    in_order = Window.partitionBy(*OFFER_KEY).orderBy(F.col("_at").asc_nulls_first())
    values = F.struct(*VERSION_COLUMNS)
    compared = states.withColumn("_before", F.lag(values).over(in_order))

    def named(test) -> Column:
        names = [F.when(test(c), F.lit(c)) for c in VERSION_COLUMNS]
        return F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_sort(F.array_compact(F.array(*names))))

    def differs(c: str) -> Column:
        return ~F.col(c).eqNullSafe(F.col(f"_before.{c}"))

    def emptied(c: str) -> Column:
        gone = is_blank(c) & has_text(F.col(f"_before.{c}")) if kinds[c] == "string" else F.col(c).isNull() & F.col(f"_before.{c}").isNotNull()
        return F.coalesce(gone, F.lit(False))

    versions = compared.select("*", named(differs).alias("changed"), named(emptied).alias("lost")).where(
        F.col("_before").isNull() | (F.size("changed") > 0))
    return versions.select(
        *OFFER_KEY, F.row_number().over(in_order).cast("bigint").alias("version"), "since", *VERSION_COLUMNS, "changed", "lost")


def feed_union(feed: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Per landed source: files, accepted, rejected and offers read from accepted files.

    Rejected files are warnings; a landing with no accepted file at all fails the job.
    """
    verdicts = feed_validate(feed) if verdicts is None else verdicts
    rows = distinct_offers(feed).select("feed_file", "offer_index", "source").join(
        verdicts.select("feed_file", "ok"), "feed_file"
    )
    per_source = rows.groupBy("source").agg(
        F.count_distinct("feed_file").alias("files"),
        F.count_distinct(F.when(F.col("ok"), F.col("feed_file"))).alias("accepted"),
        F.count_distinct(F.when(~F.col("ok"), F.col("feed_file"))).alias("rejected"),
        F.count_if(F.col("ok")).alias("offers"),
    )
    # Per-source rows are few (one per landed source value), so a global window is cheap.
    any_accepted = F.sum("accepted").over(Window.partitionBy()) > 0
    guarded = per_source.withColumn(
        "_guard", F.when(any_accepted, F.lit(True)).otherwise(F.raise_error(F.lit("no landed feed file was accepted")))
    ).where("_guard")
    return guarded.select(
        "source", *[F.col(c).cast("bigint").alias(c) for c in ("files", "accepted", "rejected", "offers")]
    )


def rejection_warnings(verdicts: DataFrame) -> DataFrame:
    """One warning line per rejected file, for the run summary."""
    text = F.concat(
        F.lit("feed rejected: "), F.col("feed_file"), F.lit(" ("), F.col("fault"),
        F.when(F.col("fault_index").isNotNull(), F.concat(F.lit(" at offer "), F.col("fault_index").cast("string")))
        .otherwise(F.lit("")),
        F.lit(")"),
    )
    return verdicts.where(~F.col("ok")).select("feed_file", text.alias("warning"))


# Equivalent SQL (DuckDB, tables as views) stating what the feed jobs return.

FILE_VERDICTS_SQL = """
WITH per_file AS (
  SELECT feed_file,
         bool_or(extra IS NOT NULL AND NOT coalesce(json_valid(extra), false)) AS bad_json,
         bool_or(contract_version IS NULL OR contract_version <> 1) AS bad_version,
         bool_or(source IS NULL OR source NOT IN ('cbop', 'olx')) OR min(source) <> max(source) AS bad_source,
         min(offer_index) FILTER (WHERE coalesce(external_id, '') = '' OR coalesce(company_name, '') = '') AS first_lacking
  FROM feed_offers GROUP BY feed_file
), lacking_id AS (
  SELECT feed_file, offer_index, bool_or(coalesce(external_id, '') = '') AS no_id
  FROM feed_offers GROUP BY feed_file, offer_index
), faults AS (
  SELECT p.feed_file, p.first_lacking,
         CASE WHEN bad_json THEN 'json' WHEN bad_version THEN 'version' WHEN bad_source THEN 'source'
              WHEN first_lacking IS NOT NULL THEN CASE WHEN l.no_id THEN 'external_id' ELSE 'company_name' END END AS fault
  FROM per_file p LEFT JOIN lacking_id l ON l.feed_file = p.feed_file AND l.offer_index = p.first_lacking
)
SELECT feed_file, fault IS NULL AS ok, fault,
       CASE WHEN fault IN ('external_id', 'company_name') THEN first_lacking END AS fault_index
FROM faults
"""

SOURCE_UNION_SQL = """
WITH v AS (""" + FILE_VERDICTS_SQL + """),
rows AS (SELECT DISTINCT f.feed_file, f.offer_index, f.source FROM feed_offers f)
SELECT r.source, count(DISTINCT r.feed_file) AS files,
       count(DISTINCT r.feed_file) FILTER (WHERE v.ok) AS accepted,
       count(DISTINCT r.feed_file) FILTER (WHERE NOT v.ok) AS rejected,
       count(*) FILTER (WHERE v.ok) AS offers
FROM rows r JOIN v USING (feed_file) GROUP BY r.source
"""

UPSERTED_OFFERS_SQL = """
WITH v AS (""" + FILE_VERDICTS_SQL + """),
batch AS (
  SELECT DISTINCT f.* FROM feed_offers f JOIN v USING (feed_file) WHERE v.ok
), latest AS (
  SELECT * FROM batch
  QUALIFY row_number() OVER (PARTITION BY coalesce(source, ''), coalesce(external_id, '')
                             ORDER BY received_at DESC, feed_file DESC, offer_index DESC) = 1
), proj AS (
  SELECT coalesce(source, '') AS source, coalesce(external_id, '') AS external_id,
         CASE WHEN coalesce(nip, '') = '' THEN NULL ELSE nip END AS nip,
         coalesce(company_name, '') AS company_name, coalesce(position, '') AS position,
         coalesce(location, '') AS location, coalesce(vacancies, 0) AS vacancies, salary_from, salary_to,
         coalesce(phone, '') AS phone, coalesce(email, '') AS email, coalesce(url, '') AS url,
         coalesce(contact_person, '') AS contact_person, coalesce(work_location, '') AS work_location,
         coalesce(website, '') AS website, score, coalesce(scraped_at, '') AS scraped_at
  FROM latest
)
SELECT coalesce(p.source, s.source) AS source, coalesce(p.external_id, s.external_id) AS external_id,
       CASE WHEN p.source IS NULL THEN s.nip ELSE p.nip END AS nip,
       CASE WHEN p.source IS NULL THEN s.company_name ELSE p.company_name END AS company_name,
       CASE WHEN p.source IS NULL THEN s.position ELSE p.position END AS position,
       CASE WHEN p.source IS NULL THEN s.location ELSE p.location END AS location,
       CASE WHEN p.source IS NULL THEN s.vacancies ELSE p.vacancies END AS vacancies,
       CASE WHEN p.source IS NULL THEN s.salary_from ELSE p.salary_from END AS salary_from,
       CASE WHEN p.source IS NULL THEN s.salary_to ELSE p.salary_to END AS salary_to,
       CASE WHEN p.source IS NULL THEN s.phone ELSE p.phone END AS phone,
       CASE WHEN p.source IS NULL THEN s.email ELSE p.email END AS email,
       CASE WHEN p.source IS NULL THEN s.url ELSE p.url END AS url,
       CASE WHEN p.source IS NULL THEN s.contact_person ELSE p.contact_person END AS contact_person,
       CASE WHEN p.source IS NULL THEN s.work_location ELSE p.work_location END AS work_location,
       CASE WHEN p.source IS NULL THEN s.website ELSE p.website END AS website,
       CASE WHEN p.source IS NULL THEN s.score ELSE p.score END AS score,
       CASE WHEN p.source IS NULL THEN s.scraped_at ELSE p.scraped_at END AS scraped_at,
       coalesce(s.ingested_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS ingested_at,
       s.company_id
FROM stored_offers s FULL OUTER JOIN proj p ON s.source = p.source AND s.external_id = p.external_id
"""

_PROJECTED_COLUMNS = """
  coalesce(source, '') AS source, coalesce(external_id, '') AS external_id,
  CASE WHEN coalesce(nip, '') = '' THEN NULL ELSE nip END AS nip,
  coalesce(company_name, '') AS company_name, coalesce(position, '') AS position,
  coalesce(location, '') AS location, coalesce(vacancies, 0) AS vacancies, salary_from, salary_to,
  coalesce(phone, '') AS phone, coalesce(email, '') AS email, coalesce(url, '') AS url,
  coalesce(contact_person, '') AS contact_person, coalesce(work_location, '') AS work_location,
  coalesce(website, '') AS website, score, coalesce(scraped_at, '') AS scraped_at"""

PROJECTED_OFFERS_SQL = """
WITH v AS (""" + FILE_VERDICTS_SQL + """),
rows AS (
  SELECT f.* FROM feed_offers f JOIN v USING (feed_file) WHERE v.ok
  QUALIFY row_number() OVER (PARTITION BY f.feed_file, f.offer_index ORDER BY f.received_at) = 1
)
SELECT feed_file, offer_index, received_at, """ + _PROJECTED_COLUMNS + """
FROM rows
"""

BATCH_UPSERT_SQL = """
WITH latest AS (
  SELECT * FROM feed_offers
  WHERE source IN ('cbop', 'olx') AND coalesce(external_id, '') <> '' AND coalesce(company_name, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY source, external_id ORDER BY received_at DESC, feed_file DESC, offer_index DESC) = 1
), proj AS (SELECT """ + _PROJECTED_COLUMNS + """ FROM latest)
SELECT coalesce(p.source, s.source) AS source, coalesce(p.external_id, s.external_id) AS external_id,
       CASE WHEN p.source IS NULL THEN s.nip ELSE p.nip END AS nip,
       CASE WHEN p.source IS NULL THEN s.company_name ELSE p.company_name END AS company_name,
       CASE WHEN p.source IS NULL THEN s.position ELSE p.position END AS position,
       CASE WHEN p.source IS NULL THEN s.phone ELSE p.phone END AS phone,
       CASE WHEN p.source IS NULL THEN s.email ELSE p.email END AS email,
       CASE WHEN p.source IS NULL THEN s.vacancies ELSE p.vacancies END AS vacancies,
       CASE WHEN p.source IS NULL THEN s.score ELSE p.score END AS score,
       coalesce(s.ingested_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS ingested_at, s.company_id
FROM stored_offers s FULL OUTER JOIN proj p ON s.source = p.source AND s.external_id = p.external_id
"""

SCANNED_OFFERS_SQL = """
WITH rows AS (
  SELECT feed_file, offer_index, source, external_id, extra,
         CASE WHEN extra IS NOT NULL AND coalesce(json_valid(extra), false) THEN extra::JSON END AS j
  FROM feed_offers
  QUALIFY row_number() OVER (PARTITION BY feed_file, offer_index ORDER BY received_at) = 1
)
SELECT feed_file, offer_index, source, external_id, extra IS NULL OR j IS NOT NULL AS extra_valid,
       CASE WHEN json_type(j, '$.regon.pkdMain') = 'VARCHAR' THEN json_extract_string(j, '$.regon.pkdMain') END AS pkd_main,
       CASE WHEN json_type(j, '$.regon.companySize') = 'VARCHAR' THEN json_extract_string(j, '$.regon.companySize') END AS company_size,
       CASE WHEN json_type(j, '$.regon.legalForm') = 'VARCHAR' THEN json_extract_string(j, '$.regon.legalForm') END AS legal_form,
       CASE WHEN json_type(j, '$.regon.registeredSince') = 'VARCHAR' THEN json_extract_string(j, '$.regon.registeredSince') END AS registered_since
FROM rows
"""

RUN_FOOTER_SQL = """
WITH v AS (""" + FILE_VERDICTS_SQL + """),
rows AS (SELECT DISTINCT f.feed_file, f.offer_index, f.source FROM feed_offers f JOIN v USING (feed_file) WHERE v.ok)
SELECT (SELECT count(*) FROM rows WHERE source = 'cbop') AS cbop_offers,
       (SELECT count(*) FROM rows WHERE source = 'olx') AS olx_offers,
       (SELECT count(*) FROM v WHERE NOT ok) AS rejected_files,
       (SELECT coalesce(sum(pln), 0) FROM spend_log WHERE day = DATE '2026-06-30')::DECIMAL(18,4) AS spent,
       10.0000::DECIMAL(18,4) AS cap,
       (SELECT coalesce(sum(pln), 0) FROM spend_log WHERE day = DATE '2026-06-30') > 10 AS over_cap
"""

LANDING_QUALITY_SQL = """
WITH v AS (""" + FILE_VERDICTS_SQL + """),
first_seen AS (
  SELECT source, external_id, min(received_at) AS first_at FROM feed_offers
  WHERE coalesce(source, '') <> '' AND coalesce(external_id, '') <> '' GROUP BY 1, 2
), copies AS (
  SELECT *, count(*) AS n FROM feed_offers GROUP BY ALL
), rows AS (
  SELECT c.*, v.ok, fs.first_at FROM copies c LEFT JOIN v USING (feed_file)
  LEFT JOIN first_seen fs ON fs.source = c.source AND fs.external_id = c.external_id
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, source,
       count(DISTINCT feed_file) AS files, sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS exact_repeats,
       count(DISTINCT (feed_file, offer_index)) FILTER (WHERE first_at IS NOT NULL AND received_at > first_at) AS resent,
       count(DISTINCT feed_file) FILTER (WHERE NOT ok) AS rejected_files,
       count(DISTINCT (feed_file, offer_index)) FILTER (WHERE coalesce(nip, '') = '') AS missing_nip
FROM rows GROUP BY 1, 2
"""
