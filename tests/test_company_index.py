"""The stored company index against matching over all companies, on made-up companies and a small snapshot."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from prospect_spark import jobs
from prospect_spark.operators import matching
from prospect_spark.plans import daily
from prospect_spark.settings import DEFAULTS
from prospect_spark.sources.company_index import CompanyIndex
from prospect_spark.sources.tables import Snapshot
from tests.test_matching import AS_OF, _frames, random_case


def found(known: matching.KnownCompanies) -> tuple:
    return sorted(map(tuple, known.owners.collect())), sorted(map(tuple, known.heads.collect())), known.high_id


def company(i: int, nip: str | None, name: str | None) -> dict:
    return {"id": i, "nip": nip, "name": name}


def offer(i: int, nip: str | None, name: str | None) -> dict:
    return {"source": "olx", "external_id": str(i), "nip": nip, "company_name": name, "company_id": None}


def test_match_through_the_index_equals_match_over_all_companies(spark, tmp_path):
    for seed in (1, 2, 3):
        companies, offers = random_case(seed)
        stored, comps = _frames(spark, companies, offers)
        index = CompanyIndex.build(comps, f"{tmp_path}/{seed}", buckets=3)
        got = matching.attach_offers(stored, comps, AS_OF, known=index.known(stored)).links.collect()
        assert sorted(got) == sorted(matching.attach_offers(stored, comps, AS_OF).links.collect())


def test_changes_replace_move_and_remove_entries(spark, tmp_path):
    stored, before = _frames(spark, [company(1, None, "Alfa"), company(2, "22", "Alfa S.A."), company(3, "33", "Beta"), company(4, None, None),
                                     company(5, "55", "S.A.")],
                             [offer(1, None, "alfa"), offer(2, "22", "x"), offer(3, "33", "BETA"), offer(4, "11", None), offer(5, "99", ""), offer(6, "55", "Nowa")])
    index = CompanyIndex.build(before, f"{tmp_path}/it's", buckets=3)
    assert found(index.known(stored)) == ([("22", 2), ("33", 3), ("55", 5)], [("alfa", 1, False), ("beta", 3, True)], 5)
    # Company 1 gains a tax id, 2 vanishes, 3 changes its tax id and name, and 9 is new.
    _, after = _frames(spark, [], [])[0], _frames(spark, [company(1, "11", "Alfa"), company(3, "99", "Nowa"), company(9, None, "Beta"), company(2, None, None)], [])[1]
    index.add_changes(7, before, after.withColumn("_deleted", F.col("id") == 2))
    want = [("11", 1), ("55", 5), ("99", 3)], [("alfa", 1, True), ("beta", 9, False), ("nowa", 3, True)], 9
    assert found(index.known(stored)) == want
    index.add_changes(7, before, after.limit(0).withColumn("_deleted", F.lit(False)))
    assert found(index.known(stored)) == want
    assert found(index.rebuilt(f"{tmp_path}/rebuilt").known(stored)) == want
    # A session that did not write the tables reads them with their buckets.
    assert found(CompanyIndex(spark.newSession(), index.folder, buckets=3).known(stored)) == want


def test_empty_tables(spark, tmp_path):
    stored, companies = _frames(spark, [], [])
    assert found(CompanyIndex.build(companies, str(tmp_path)).known(stored)) == ([], [], 0)


def test_look_ups_leave_the_index_in_its_buckets(spark, tmp_path):
    stored, companies = _frames(spark, [company(1, "11", "Alfa")], [offer(1, "11", "Alfa")])
    index = CompanyIndex.build(companies, str(tmp_path), buckets=3)
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = index.known(stored).owners._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    index_side = plan[plan.index("SortMergeJoin"):plan.index("company_owners")]
    assert "Exchange" not in index_side and "Exchange" in plan[plan.index("company_owners"):]


def test_two_days_through_the_index_equal_two_days_without(spark, sf0001, tmp_path):
    split_at = datetime(2026, 6, 24, tzinfo=timezone.utc)
    plain = daily.consecutive_runs(spark, Snapshot(spark, sf0001), split_at, DEFAULTS, str(tmp_path), stages=["ingest", "match", "merge"])
    want = [r for run in plain for r in daily.newly_attached(run).collect()]
    assert sorted(jobs.indexed_matching_job(spark, sf0001).collect()) == sorted(want)
    assert {r.run_day for r in want} == {DEFAULTS.run_day, plain[1].settings.run_day} and {r.new_company for r in want} == {True, False}
