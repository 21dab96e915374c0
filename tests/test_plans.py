"""Physical plans: no Python in the hot path, filters and pruning reach the scans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from showlake import jobs
from showlake.operators.snapshots import latest_snapshot, stored_latest_dates
from showlake.plans.history import Documents
from tests.fixtures import RUN, documents, write_landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["rating_by_season", "director_ranking", "full_view", "season_episode_rollup",
                                  "votes_rating_relation", "snapshot_vote_growth", "late_document_report"])
def test_no_python_udf(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_run_date_filter_reaches_scan(spark, small):
    plan = _plan(jobs.read_series_documents(spark, small))
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date," in plan


def test_fact_prunes_document_columns(spark, small):
    plan = _plan(jobs.director_ratings(spark, small))
    scans = [line for line in plan.splitlines() if "episode_docs" in line and "ReadSchema" in line]
    assert scans, plan
    for line in scans:
        read_schema = line.split("ReadSchema:")[1]
        assert "fetched_at" not in read_schema and "guest_stars" not in read_schema


def test_rating_by_season_skips_episode_documents(spark, small):
    assert "episode_docs" not in _plan(jobs.rating_by_season(spark, small))


def test_latest_snapshot_is_pushed_before_the_detail_join(spark, small):
    plan = jobs.rating_by_season(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftSemi") >= 2


@pytest.mark.parametrize("name", ["rating_by_season", "series_rating_summary", "director_ratings", "catalogue_rating_by_year"])
def test_groupings_combine_before_the_shuffle(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "partial_" in plan


def test_dense_ids_order_only_range_sizes_globally(spark, small):
    plan = _plan(jobs.actor_ids(spark, small))
    assert "row_number()" not in plan and "windowspecdefinition(_range" in plan
    assert "BroadcastExchange" in plan


def test_details_are_read_without_unused_fields(spark, small):
    from showlake.plans.history import Documents

    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "1000")  # the scan's whole schema
    try:
        plan = _plan(Documents.load(spark, small).extraction())
    finally:
        spark.conf.set(key, before)
    assert "crew:array<struct<name:string,job:string>>" in plan
    assert "guest_stars:array<struct<name:string,character:string>>" in plan


def test_details_are_dealt_out_before_they_are_sorted(spark, small):
    from showlake.plans.history import Documents

    plan = _plan(Documents.load(spark, small).extraction()).splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "episode_docs" in line)
    shuffle = max(i for i, line in enumerate(plan[:scan]) if "Exchange" in line)
    assert not any("Sort" in line for line in plan[shuffle:scan])


def test_dated_extraction_moves_each_document_once(spark, tmp_path):
    """Made-up fetches of two days, one landed twice and one without an episode's details."""
    first = documents()
    second = documents(run_date=RUN + dt.timedelta(days=1), series_id=2, skip_details={(1, 2)})
    docs = Documents.load(spark, write_landing(spark, str(tmp_path), first, first, second))
    by_date = docs.extraction_by_date()
    assert _plan(by_date).count("Exchange hashpartitioning") == 1
    tasks = by_date.select("run_date", F.spark_partition_id().alias("task")).distinct().groupBy("run_date").count()
    assert tasks.count() == 2 and tasks.where("count > 1").isEmpty()
    rows = lambda df: sorted(map(str, df.select(*docs.extraction().columns).collect()))
    assert len(rows(by_date)) == 10 and rows(by_date) == rows(docs.extraction())


def test_dated_extraction_sorts_documents_once(spark, small):
    plan = _plan(Documents.load(spark, small).extraction_by_date())
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_kept_snapshot_does_not_move_the_history(spark, tmp_path):
    """Made-up history that takes more room than Spark broadcasts, of few series."""
    rows = spark.range(20_000).selectExpr("id % 20 AS series_id", "id AS episode_number", "date_add('2024-01-01', int(id % 3)) AS processing_date")
    rows.write.parquet(str(tmp_path / "history"))
    history = spark.read.parquet(str(tmp_path / "history"))
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        assert "SortMergeJoin" in _plan(latest_snapshot(history, history)[0])
        with stored_latest_dates(history) as latest:
            kept, _ = latest_snapshot(history, history, latest=latest)
            plan = _plan(kept)
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
            newest = {r.series_id: r.processing_date for r in latest.collect()}
            assert len(newest) == 20 and all(newest[r.series_id] == r.processing_date for r in kept.collect())
    finally:
        spark.conf.set(key, before)


def test_most_credited_people_read_episode_numbers_only(spark, small, monkeypatch):
    monkeypatch.setattr(Documents, "episodes", lambda self: pytest.fail("whole season documents were moved"))
    assert jobs.most_credited(spark, small)
