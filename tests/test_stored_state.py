"""Change tables, the registry cache between runs, and queries on the history of offers, against plain Python."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from prospect_spark import jobs
from prospect_spark.operators import planning, reports
from prospect_spark.plans import daily
from prospect_spark.schemas import TABLES
from prospect_spark.settings import DEFAULTS
from prospect_spark.sources import feeds, tables
from prospect_spark.sources.tables import Snapshot, ingested_since


def _plain(value):
    return "" if value is None else value


def _same(a, b):
    """NULL and '' mean the same in text columns."""
    return _plain(a) == _plain(b) if isinstance(a, str) or isinstance(b, str) else a == b


@pytest.fixture(scope="module")
def run(spark, sf0001):
    return daily.DailyRun(spark, sf0001, DEFAULTS, tempfile.mkdtemp(prefix="changes-")).run()


def test_figures_taken_while_writing_equal_counts_of_what_was_written(run):
    figures = {r.figure: r.value for r in run.figures().collect()}
    assert len(figures) == sum(map(len, daily.FIGURES.values()))
    for name, wanted in daily.FIGURES.items():
        counted = run.output(name).agg(*[F.expr(value).alias(figure) for figure, value in wanted.items()]).first()
        assert {figure: figures[figure] for figure in wanted} == {k: int(v) for k, v in counted.asDict().items()}
    assert {r.output: r.n for r in daily.run_overview(run).collect()} == {name: figures[name] for name in daily.OVERVIEW}


def test_offers_sent_again_unchanged_are_not_written(spark, sf0001):
    snap = Snapshot(spark, sf0001)
    landed = feeds.offer_projection(snap.feed_offers)
    stored, latest = feeds.upsert_offers(snap.stored_offers, landed, DEFAULTS.as_of), feeds.latest_per_key(landed)
    assert feeds.changed_offers(stored, latest, DEFAULTS.as_of).count() == 0
    one = latest.first()
    edited = latest.withColumn("position", F.when(F.col("external_id") == one.external_id, "Welder").otherwise(F.col("position")))
    assert [(r.external_id, r.position) for r in feeds.changed_offers(stored, edited, DEFAULTS.as_of).collect()] == [(one.external_id, "Welder")]


def test_offers_that_only_get_a_company_are_not_written_again(run):
    written = {str(p.relative_to(run.work_dir)).split("/")[0]: p for p in Path(run.work_dir).rglob("*.changes.parquet") if "offer" in p.name}
    assert {stage: p.name for stage, p in written.items()} == {
        "ingest": "stored_offers.changes.parquet", "match": "offer_links.changes.parquet", "resolve": "offer_links.changes.parquet"}
    assert run.spark.read.parquet(str(written["resolve"])).columns == ["source", "external_id", "company_id"]


def test_a_document_that_lands_twice_applies_in_order_of_arrival(spark):
    start = datetime(2026, 6, 1, tzinfo=timezone.utc)
    # Made up for this test: the first offer of one document, as it landed on three days.
    landed = [("a", "Baker", start), ("b", "Cook", start + timedelta(days=1)), ("a", "Welder", start + timedelta(days=2))]
    rows = [{"feed_file": "f", "offer_index": 0, "contract_version": 1, "source": "olx", "external_id": i, "company_name": "Firm",
             "position": position, "received_at": at} for i, position, at in landed]
    schema = TABLES["feed_offers"]
    feed = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows * 2], schema)
    stored, _ = feeds.feed_ingest(feed, spark.createDataFrame([], TABLES["stored_offers"]), DEFAULTS.as_of)
    assert {(r.external_id, r.position) for r in stored.collect()} == {("a", "Welder"), ("b", "Cook")}
    assert stored.where("payload like '%Welder%'").count() == 1


def test_cached_answers_are_not_asked_for_again(spark, sf0001):
    rows = {(r.run_day, r.registry): r for r in jobs.registry_cache_runs_job(spark, sf0001).collect()}
    assert len(rows) == 6
    assert all(r.needed == r.cached + r.found + r.not_found + r.failed for r in rows.values())
    first, second, late = (date(2026, 7, 1), date(2026, 7, 2), date(2026, 10, 1))
    assert rows[first, "statistical"].cached == 0 < rows[first, "statistical"].found
    assert rows[second, "statistical"].found == rows[second, "statistical"].not_found == 0 < rows[second, "statistical"].cached
    assert rows[late, "statistical"].cached == 0 and rows[late, "court"].cached == 0


def test_a_days_run_leaves_its_answers_in_the_cache(spark, run):
    entries = run.output("registry_cache")
    assert {r.api for r in entries.select("api").distinct().collect()} <= {"stat-search", "court-extract"}
    assert entries.count() == entries.select("api", "identifier").distinct().count() > 0


def test_rolling_employers_stay_within_their_error(spark, sf001):
    feed = Snapshot(spark, sf001).feed_offers
    key = F.nullif(reports.employer_key(F.col("nip"), F.col("company_name")), F.lit(""))
    seen = defaultdict(set)
    for r in feed.select(F.to_date("received_at").alias("day"), "source", key.alias("k")).distinct().collect():
        seen[r.day, r.source].add(r.k)
    got = {(r.day, r.source, r.days): r.employers for r in jobs.rolling_employers_job(spark, sf001).collect()}
    assert set(got) == {(*k, d) for k in seen for d in (7, 14)}
    for (day, source, days), n in got.items():
        exact = len(set().union(*(seen.get((day - timedelta(days=i), source), ()) for i in range(days))) - {None})
        assert abs(n - exact) <= max(2, 0.05 * exact)


def test_the_last_version_is_the_stored_offer(spark, sf001):
    snap = Snapshot(spark, sf001)
    rows = defaultdict(list)
    for r in jobs.offer_history_job(spark, sf001).collect():
        rows[r.source, r.external_id].append(r)
    ingested, _ = feeds.feed_ingest(snap.feed_offers, snap.stored_offers, DEFAULTS.as_of)
    final = {(r.source, r.external_id): r for r in ingested.collect()}
    assert set(rows) == set(final) and max(map(len, rows.values())) > 2
    for k, versions in rows.items():
        versions.sort(key=lambda r: r.version)
        assert [r.version for r in versions] == list(range(1, len(versions) + 1)) and versions[0].changed == []
        assert all(_plain(versions[-1][c]) == _plain(final[k][c]) for c in feeds.VERSION_COLUMNS)
        for a, b in zip(versions, versions[1:]):
            differing = sorted(c for c in feeds.VERSION_COLUMNS if a[c] != b[c])
            assert b.changed == differing != [] and b.lost == [c for c in differing if a[c] not in (None, "") and b[c] in (None, "")]


def test_late_tax_ids_equal_a_plain_count(spark, sf001):
    snap = Snapshot(spark, sf001)
    ingested, _ = feeds.feed_ingest(snap.feed_offers, snap.stored_offers, DEFAULTS.as_of)

    def clean(nip):
        digits = "".join(c for c in nip or "" if c in "0123456789")
        return digits if len(digits) == 10 else None

    companies = snap.companies.select("id", "nip", "nip_status").collect()
    owners, named = defaultdict(list), defaultdict(list)
    for c in companies:
        owners[clean(c.nip)].append(c.id)
    for o in ingested.select("company_id", "nip").collect():
        if clean(o.nip):
            named[o.company_id].append(clean(o.nip))
    waiting = {c.id: named[c.id] for c in companies if c.nip_status in ("pending", "unresolved") and not clean(c.nip) and named.get(c.id)}
    single = defaultdict(list)
    for i, nips in waiting.items():
        if len(set(nips)) == 1:
            single[nips[0]].append(i)
    expected = {}
    for i, nips in waiting.items():
        if len(set(nips)) > 1:
            expected[i] = (len(nips), len(set(nips)), "conflict", None, None)
        else:
            target = min(owners[nips[0]] or single[nips[0]])
            expected[i] = (len(nips), 1, "verify" if target == i else "merge", nips[0], None if target == i else target)
    got = {r.company_id: tuple(r)[1:] for r in jobs.late_tax_ids_job(spark, sf001).collect()}
    assert got == expected and got


def test_replayed_policies_equal_a_day_by_day_run(spark, sf001):
    snap = Snapshot(spark, sf001)
    companies = {c.id: c for c in snap.companies.collect() if (c.pkd_main or "").replace(".", "")[:2] not in ("77", "78")}
    offers = [(o.company_id, o.ingested_at.astimezone(timezone.utc), o.score) for o in snap.stored_offers.where("company_id IS NOT NULL").collect()]
    days = [datetime(2026, 4, 2, tzinfo=timezone.utc) + timedelta(days=i) for i in range(75)]
    fresh = defaultdict(dict)
    for c, at, score in offers:
        run = next((d for d in days if at <= d), None)
        if run and c in companies:
            scores = fresh[run].setdefault(c, [])
            scores += [score] if score is not None else []
    expected = set()
    for threshold in (40, 50, 60, 70):
        for period in (7, 14, 30, 60, 90):
            last, n = {}, defaultdict(int)
            for d in days:
                for c, scores in fresh[d].items():
                    if c in last and d - last[c] < timedelta(days=period):
                        n["suppressed"] += 1
                    elif not scores or max(scores) >= threshold or companies[c].nip_status != "verified":
                        n["delivered"], last[c] = n["delivered"] + 1, d
                    else:
                        n["unqualified"] += 1
            expected.add((threshold, period, sum(n.values()), n["delivered"], n["suppressed"], n["unqualified"], len(last)))
    assert {tuple(r) for r in jobs.lead_policy_replay_job(spark, sf001).collect()} == expected


def test_the_calendar_equals_a_company_by_company_plan(spark):
    paid = [0, 10, 0, 3, 7, 1, 0, 0, 10, 10, 10, 2, 0, 5, 6, 0, 1, 10] * 9
    backlog = spark.createDataFrame([(10 * i, i) for i in range(1, len(paid) + 1)], "id bigint, seq bigint").repartition(3)
    billed = spark.createDataFrame([(10 * i, n) for i, n in enumerate(paid, 1) if n], "company_id bigint, paid_rows bigint")
    expected = set()
    for cap in (Decimal(10), Decimal(20), Decimal(50)):
        days = [[]]
        for n in paid:
            if sum(days[-1]) * Decimal("0.5") + 5 > cap:
                days.append([])
            days[-1].append(n)
        left = len(paid)
        for i, day in enumerate(days):
            left -= len(day)
            expected.add((cap, date(2026, 7, 1) + timedelta(days=i), len(day), sum(day), sum(day) * Decimal("0.5"), left))
    settings = ([Decimal(10), Decimal(20), Decimal(50)], Decimal("0.5"), Decimal(5), 10, date(2026, 7, 1))
    assert {tuple(r) for r in planning.resolution_calendar(backlog, billed, *settings).collect()} == expected
    assert planning.resolution_calendar(backlog.limit(0), billed, *settings).collect() == []


def test_a_mark_skips_days_and_loses_no_lead(spark, sf0001):
    """The second day finds its leads in the offers since the first day's mark; reading all offers gives the same."""
    stages = ["ingest", "match", "qualify", "merge"]
    first, second = daily.consecutive_runs(
        spark, Snapshot(spark, sf0001), DEFAULTS.as_of - timedelta(days=7), DEFAULTS, tempfile.mkdtemp(prefix="marks-"), stages=stages)
    since = first.output("offer_marks").first().fresh_since
    recent = ingested_since(first.merged_offers(), since)
    assert 0 < recent.count() < first.output("stored_offers").count()
    scan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingested_on" in scan
    _, leads = daily.qualify(second._state("qualify"), second.settings)
    found = {r.company_id: r for r in second.output("new_leads").collect()}
    assert found and found == {r.company_id: r for r in leads.collect()}


def test_an_offer_without_a_company_holds_the_mark_back(spark):
    day = lambda n: datetime(2026, 6, n, tzinfo=timezone.utc)
    mark = lambda rows: daily.fresh_since(spark.createDataFrame(rows, "company_id bigint, ingested_at timestamp"), day(20)).select(
        F.unix_timestamp("fresh_since")).first()[0]
    assert mark([(1, day(2)), (None, day(5)), (None, day(8)), (None, None)]) == day(5).timestamp()
    assert mark([(1, day(2)), (None, day(25))]) == mark([]) == day(20).timestamp()
