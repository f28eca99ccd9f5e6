"""Whole-job laws on the sf0.01 tables: round trips, streaming equals batch, resume equals
one uninterrupted run, approximate reports within their error, clusters equal brute force."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from prospect_spark import jobs
from prospect_spark.operators import fuzzy, reports
from prospect_spark.plans import daily
from prospect_spark.settings import DEFAULTS
from prospect_spark.sources import export, feeds
from prospect_spark.sources.tables import Snapshot
from prospect_spark.streaming.ingest import FeedIngestStream

OFFER_COLS = ["source", "external_id", "nip", "company_name", "position", "vacancies", "score", "scraped_at"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_feed_export_round_trips(spark, sf001):
    stored = Snapshot(spark, sf001).stored_offers
    docs = export.feed_documents(stored, DEFAULTS.as_of, shard_size=500)
    assert docs.agg(F.max("n_offers")).first()[0] <= 500
    folder = tempfile.mkdtemp(prefix="export-") + "/docs"
    export.write_feed_documents(docs, folder)
    back = export.read_feed_documents(spark, folder + "/*/*/*.txt")
    read = feeds.project_offers(back)
    assert _rows(read, OFFER_COLS) == _rows(stored, OFFER_COLS)
    assert back.select("feed_file").distinct().count() == docs.count()


def test_stream_ingest_equals_batch_with_restart(spark, sf001):
    snap = Snapshot(spark, sf001)
    landing = tempfile.mkdtemp(prefix="landing-")
    files = [r.feed_file for r in snap.feed_offers.select("feed_file").distinct().orderBy("feed_file").collect()]
    # Land the feed documents as separate files, a few at a time.
    for i, f in enumerate(files):
        snap.feed_offers.where(F.col("feed_file") == f).coalesce(1).write.parquet(f"{landing}/part-{i:04d}")
    state_dir = tempfile.mkdtemp(prefix="stream-state-")
    first = FeedIngestStream(spark, snap.stored_offers, state_dir, DEFAULTS.as_of)
    first.run(f"{landing}/part-000*", files_per_batch=3)
    # A restart with the same state folder picks up the rest and replays nothing.
    again = FeedIngestStream(spark, snap.stored_offers, state_dir, DEFAULTS.as_of)
    again.run(f"{landing}/part-*", files_per_batch=5)
    streamed = again.state()
    batch, _ = feeds.feed_ingest(snap.feed_offers, snap.stored_offers, DEFAULTS.as_of)
    cols = OFFER_COLS + ["ingested_at", "company_id"]
    assert _rows(streamed, cols) == _rows(batch, cols)
    assert len(again.committed_batches()) >= 2


def test_documents_that_arrive_in_pieces_end_as_in_one_batch(spark, sf0001):
    snap = Snapshot(spark, sf0001)
    feed = snap.feed_offers.withColumn("_half", F.pmod(F.xxhash64("feed_file", "offer_index"), F.lit(2)))
    # Made up for the test: a document whose second half has an offer without an external id.
    spoiled = feed.where("external_id <> ''").agg(F.min("feed_file")).first()[0]
    late = (F.col("feed_file") == spoiled) & (F.col("_half") == 1)
    feed = feed.withColumn("external_id", F.when(late, F.lit("")).otherwise(F.col("external_id")))
    stream = FeedIngestStream(spark, snap.stored_offers, tempfile.mkdtemp(prefix="pieces-"), DEFAULTS.as_of, merge_every=2)
    for batch, half in enumerate((0, 1, 1)):  # the second half arrives twice
        stream.process(feed.where(F.col("_half") == half).drop("_half"), batch)
        stream.process(feed.drop("_half"), batch)  # a replayed batch changes nothing
    offers, verdicts = feeds.feed_ingest(feed.drop("_half"), snap.stored_offers, DEFAULTS.as_of)
    assert _rows(stream.state(), [*OFFER_COLS[:2], "position", "ingested_at", "payload"]) == _rows(offers, [*OFFER_COLS[:2], "position", "ingested_at", "payload"])
    assert {(r.feed_file, r.fault) for r in stream.verdicts().collect()} == {(r.feed_file, r.fault) for r in verdicts.collect()}


def test_resumed_run_equals_uninterrupted_run(spark, sf001):
    whole = daily.DailyRun(spark, sf001, DEFAULTS, tempfile.mkdtemp(prefix="run-a-")).run()
    folder = tempfile.mkdtemp(prefix="run-b-")
    daily.DailyRun(spark, sf001, DEFAULTS, folder).run(stop_after="match")
    resumed = daily.DailyRun(spark, sf001, DEFAULTS, folder).run()
    for name in ("companies", "leads", "deliveries"):
        cols = [c for c in whole.output(name).columns if c != "board_members"]
        assert _rows(whole.output(name), cols) == _rows(resumed.output(name), cols), name


def test_approximate_reports_within_error(spark, sf001):
    feed = Snapshot(spark, sf001).feed_offers
    approx = {(r.day, r.source): r.employers for r in reports.approx_distinct_employers(feed).collect()}
    key = reports.employer_key(F.col("nip"), F.col("company_name"))
    exact_df = feed.select(F.to_date("received_at").alias("day"), "source", F.nullif(key, F.lit("")).alias("k"))
    exact = {(r.day, r.source): r.n for r in exact_df.groupBy("day", "source").agg(F.count_distinct("k").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (0.05 * n if n >= 1000 else 2), (k, approx[k], n)

    stored = Snapshot(spark, sf001).stored_offers
    q = {r.location: r for r in reports.approx_salary_quantiles(stored).collect()}
    values = defaultdict(list)
    for r in stored.where(F.col("salary_from").isNotNull() & (F.col("location") != "")).select("location", "salary_from").collect():
        values[r.location].append(r.salary_from)
    for loc, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, 0.01 * n)
        for p, got in ((0.5, q[loc].p50), (0.9, q[loc].p90)):
            ranks = [i for i, v in enumerate(vs, start=1) if v == got]
            assert ranks and min(abs(i - p * n) for i in ranks) <= tol + 1, (loc, p)
        assert q[loc].offers == n


def _levenshtein_le1(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_fuzzy_clusters_equal_brute_force(spark, sf001):
    companies = Snapshot(spark, sf001).companies
    from prospect_spark.functions.names import normalized_name

    nodes = [
        (r.id, r.nn) for r in companies.where(F.col("nip_status").isin("pending", "unresolved"))
        .select("id", normalized_name(F.col("name")).alias("nn")).where(F.col("nn") != "").collect()
    ]
    parent = {i: i for i, _ in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (a, na) in enumerate(nodes):
        for b, nb in nodes[i + 1:]:
            if _levenshtein_le1(na, nb):
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for i, _ in nodes:
        groups[find(i)].append(i)
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g}
    got = {r.company_id: (r.cluster_id, r.size) for r in fuzzy.fuzzy_name_clusters(companies).collect()}
    assert got == want


def test_every_registered_job_runs_on_the_smallest_tables(spark, sf0001):
    names = [n for n in dir(jobs) if n.endswith("_job") and not n.startswith(("stream_", "daily_", "resume_", "consecutive_", "run_", "indexed_"))]
    assert len(names) > 60
    for name in names:
        df = getattr(jobs, name)(spark, sf0001)
        df.limit(1).collect()
    assert os.path.isdir(sf0001)


def test_stream_leads_equal_batch_for_the_same_boundaries(spark, sf001):
    from prospect_spark.streaming.leads import CARRIED, DailyLeadsStream

    snap = Snapshot(spark, sf001)
    initial = {name: getattr(snap, name) for name in CARRIED}
    stream = DailyLeadsStream(spark, initial, snap.crm_orgs, snap.crm_deals, tempfile.mkdtemp(prefix="lead-stream-"), DEFAULTS)
    stream.run(os.path.join(sf001, "feed_offers.parquet"))
    # One landed file is one micro-batch (batch 0), so the same stages over the whole table must agree.
    batch = daily.DailyRun(
        spark, sf001, stream.batch_settings(0), tempfile.mkdtemp(prefix="lead-batch-"),
        stages=["ingest", "match", "qualify", "deliver"],
    ).run()
    cols = ["id", "company_id", "run_id", "score", "qualified", "status", "reason", "created_at"]
    assert _rows(stream.state()["leads"], cols) == _rows(batch.output("leads"), cols)
    assert _rows(stream.state()["deliveries"], ["id", "lead_id", "channel", "status"]) == _rows(
        batch.output("deliveries"), ["id", "lead_id", "channel", "status"]
    )


def test_ids_of_merged_away_companies_are_never_reused(spark, sf0001):
    snap = Snapshot(spark, sf0001)
    names = ["feed_offers", "stored_offers", "companies", "leads", "deliveries", "spend_log", "crm_orgs", "crm_deals"]
    tables = {n: getattr(snap, n) for n in names}
    top = snap.companies.agg(F.max("id")).first()[0]
    # A made-up mark: ids up to top + 1000 were issued before, then merged away.
    tables["id_marks"] = spark.createDataFrame([("companies", top + 1000)], "table_name string, high_id bigint")
    run = daily.DailyRun(spark, daily.Tables(tables), DEFAULTS, tempfile.mkdtemp(prefix="marks-"), stages=["ingest", "match"]).run()
    new_ids = [r.id for r in run.output("companies").where(F.col("id") > top).collect()]
    assert new_ids and all(i > top + 1000 for i in new_ids)
    assert run.output("id_marks").first().high_id >= top + 1000


def test_second_day_pays_for_no_answer_again(spark, sf0001):
    split_at = DEFAULTS.as_of - timedelta(days=7)
    first, second = daily.consecutive_runs(spark, Snapshot(spark, sf0001), split_at, DEFAULTS, tempfile.mkdtemp(prefix="two-days-"))
    days = [{(r.api, r.identifier): r.fetched_at for r in run.output("directory_cache").collect()} for run in (first, second)]
    bought = {k for k, at in days[0].items() if at == max(days[0].values())}
    assert bought and all(days[1][k] == days[0][k] for k in bought)
    rows = [daily.run_record(run).first() for run in (first, second)]
    assert [r.run_day for r in rows] == [DEFAULTS.run_day, DEFAULTS.run_day + timedelta(days=1)]
    spent = sum(r.pln for r in second.output("spend_log").where(F.col("day") >= F.lit(DEFAULTS.run_day)).collect())
    assert spent == sum(r.paid_rows for r in rows) * DEFAULTS.cost_per_row
    assert all(r.paid_rows * DEFAULTS.cost_per_row <= DEFAULTS.daily_cap for r in rows)
    warnings = {r.kind: r.n for r in first.output("warnings").collect()}
    assert set(warnings) == set(reports.WARNING_TEXTS)
    assert (warnings["budget_skipped"], warnings["resolution_failed"]) == (rows[0].skipped, rows[0].failed)


def test_scans_read_only_needed_columns(spark, sf0001):
    # The qualification plan never reads the offer payload or contact columns from Parquet.
    plan = jobs.lead_building_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas
    assert not any("payload" in line for line in schemas)
    assert not any("contact_person" in line for line in schemas)


def test_registry_filters_reach_the_scan(spark, sf0001):
    # Only court extracts are read: the api filter is pushed into the Parquet scan.
    plan = jobs.flatten_court_extracts_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("PushedFilters" in line and "court-extract" in line for line in scans)
