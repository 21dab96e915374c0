"""Zone runs: raw JSON, trusted partitions, refined star, reruns and merges."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from showlake.plans import zones
from showlake.sources.raw import raw_day_path, read_raw_json, write_raw_json
from showlake.sources.trusted import read_trusted, write_trusted_day
from tests.fixtures import EPISODES, RUN, documents, write_landing

NEXT = RUN + dt.timedelta(days=1)


def _second_snapshot():
    """Made-up second fetch: 1x1 gained ten votes and all guests are gone."""
    eps = [
        (s, e, t, r, (v + 10 if (s, e) == (1, 1) else v), a, c, [])
        for s, e, t, r, v, a, c, _ in EPISODES
    ]
    return documents(episodes=eps, run_date=NEXT)


def test_raw_json_round_trip_keeps_nulls_and_text(spark, tmp_path):
    root = str(tmp_path)
    rows = [(1, 1, 1, " Névoa ", None, None, None, "", None)]
    df = spark.createDataFrame(rows, "series_id long, season long, episode_number long, title string, "
                                     "vote_average double, vote_count long, air_date string, directors string, "
                                     "total_season_vote_count long")
    path = write_raw_json(df, root, "episodes", RUN)
    write_raw_json(df, root, "episodes", RUN)
    assert path.endswith("/2024/01/15/episodes")
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"vote_count":null' in text and "Névoa" in text
    back = read_raw_json(spark, path, "episodes").collect()
    assert [tuple(r) for r in back] == rows


def test_raw_json_accepts_arrays(spark, tmp_path):
    folder = tmp_path / "arrays"
    folder.mkdir()
    rows = [{"series_id": 1, "season": 1, "episode_number": 2, "actor": "Zoe", "character": None},
            {"series_id": 1, "season": 1, "episode_number": 2, "actor": "Zoe", "character": None}]
    (folder / "part.json").write_text(json.dumps(rows, ensure_ascii=False), encoding="utf-8")
    back = read_raw_json(spark, str(folder), "actors").collect()
    assert [tuple(r) for r in back] == [(1, 1, 2, "Zoe", None)] * 2


def test_trusted_day_replace_and_empty(spark, tmp_path):
    path = str(tmp_path / "actors")
    df = spark.createDataFrame([(1, 1, 1, "Zoe", "Guard")], "series_id long, season long, episode_number long, actor string, character string")
    write_trusted_day(df, path, RUN)
    write_trusted_day(df, path, RUN)
    write_trusted_day(df, path, NEXT)
    assert read_trusted(spark, path).count() == 2
    write_trusted_day(df.where(F.lit(False)), path, NEXT)
    assert read_trusted(spark, path, NEXT).count() == 0
    assert read_trusted(spark, path, RUN).count() == 1


def test_two_snapshots_latest_and_all(spark, tmp_path):
    landing = write_landing(spark, str(tmp_path / "landing"), documents(), _second_snapshot())
    lake = str(tmp_path / "lake")
    zones.backfill(spark, landing, lake)
    assert os.path.isdir(raw_day_path(zones.raw_root(lake), "actors", NEXT))
    zones.run_refined(spark, lake, NEXT)
    star = zones.refined_star(spark, lake)
    assert star["fact_episodes"].count() == 5
    assert star["dim_seasons"].count() == 2
    assert star["dim_cast"].count() == 0
    totals = {r.season_id: r.total_vote_count for r in star["dim_seasons"].collect()}
    assert totals == {1: 370, 2: 800}
    zones.run_refined(spark, lake, NEXT, snapshots="all")
    star = zones.refined_star(spark, lake)
    assert star["fact_episodes"].count() == 10
    assert star["dim_seasons"].count() == 3


def test_reruns_change_nothing(spark, tmp_path):
    landing = write_landing(spark, str(tmp_path / "landing"), documents(), _second_snapshot())
    lake = str(tmp_path / "lake")
    zones.backfill(spark, landing, lake)
    before = sorted(map(tuple, read_trusted(spark, zones.trusted_path(lake, "episodes")).collect()))
    zones.run_day(spark, landing, lake, RUN)
    zones.backfill(spark, landing, lake, [NEXT])
    zones.backfill(spark, landing, lake)
    after = sorted(map(tuple, read_trusted(spark, zones.trusted_path(lake, "episodes")).collect()))
    assert before == after
    assert read_trusted(spark, zones.trusted_path(lake, "actors"), NEXT).count() == 0


def test_day_run_matches_backfill(spark, tmp_path):
    landing = write_landing(spark, str(tmp_path / "landing"), documents(), _second_snapshot())
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    for d in (RUN, NEXT):
        zones.run_day(spark, landing, one, d)
    zones.backfill(spark, landing, many)
    for table in zones.RAW_TABLES:
        a = sorted(map(tuple, read_trusted(spark, zones.trusted_path(one, table)).collect()), key=str)
        b = sorted(map(tuple, read_trusted(spark, zones.trusted_path(many, table)).collect()), key=str)
        assert a == b


def test_raw_days_of_backfill_match_single_days(spark, tmp_path):
    """Also after the days are written again, and with fewer rows than before."""
    landing = write_landing(spark, str(tmp_path / "landing"), documents(), _second_snapshot())
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    for d in (RUN, NEXT):
        zones.run_raw(spark, landing, one, d)

    def days(lake):
        read = lambda t, d: read_raw_json(spark, raw_day_path(zones.raw_root(lake), t, d), t).collect()
        return {(t, d): sorted(map(tuple, read(t, d)), key=str) for t in zones.RAW_TABLES for d in (RUN, NEXT)}

    for _ in range(2):
        zones.backfill(spark, landing, many)
        assert days(many) == days(one)
    assert days(many)["actors", NEXT] == [] != days(many)["actors", RUN]
    fewer = write_landing(spark, str(tmp_path / "fewer"), documents(skip_details=[(s, e) for s, e, *_ in EPISODES]))
    zones.backfill(spark, fewer, many)
    assert days(many)["actors", RUN] == [] and len(days(many)["episodes", RUN]) == len(days(one)["episodes", RUN])
    assert sorted(os.listdir(zones.raw_root(many))) == ["2024"]


def test_first_backfill_runs_as_many_jobs_for_more_days(spark, tmp_path):
    """A made-up series fetched on 2 and on 12 days."""
    def jobs(days):
        fetches = [documents(run_date=RUN + dt.timedelta(days=i)) for i in range(days)]
        landing = write_landing(spark, str(tmp_path / f"landing{days}"), *fetches)
        newest = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        before = newest()
        zones.backfill(spark, landing, str(tmp_path / f"lake{days}"))
        return newest() - before

    assert jobs(12) <= jobs(2) + 2


def test_days_written_before_are_replaced_without_staging(spark, tmp_path, monkeypatch):
    from showlake.sources import raw

    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    schema = "series_id long, season long, episode_number long, actor string, character string, run_date date"
    rows = lambda actor: spark.createDataFrame([(1, 1, 1, actor, None, d) for d in days[:2]], schema)
    raw.write_raw_days(rows("Ann"), str(tmp_path), "actors", days)
    with monkeypatch.context() as patched:
        patched.setattr(raw, "read_raw_json", None)  # nothing is read back to be written again
        raw.write_raw_days(rows("Bob"), str(tmp_path), "actors", days)
    found = [[r.actor for r in raw.read_raw_json(spark, raw.raw_day_path(str(tmp_path), "actors", d), "actors").collect()] for d in days]
    assert found == [["Bob"], ["Bob"], []]


def test_merge_is_order_independent(spark, tmp_path):
    landing = write_landing(spark, str(tmp_path / "landing"), documents(), _second_snapshot())
    lake = str(tmp_path / "lake")
    zones.backfill(spark, landing, lake, raw_folders=False)
    zones.merge_snapshots(spark, lake, [NEXT])
    zones.merge_snapshots(spark, lake, [RUN])
    fact = zones.merged_fact(spark, lake)
    assert fact.count() == 5
    assert {r.processing_date for r in fact.collect()} == {NEXT}
    votes = {(r.season_id, r.episode_number): r.vote_count for r in fact.collect()}
    assert votes[(1, 1)] == 110


def test_merge_rewrites_few_buckets_of_a_large_fact(spark, tmp_path):
    """Forty made-up series; only one of them has a second snapshot."""
    landing = write_landing(spark, str(tmp_path / "landing"), *[documents(series_id=i) for i in range(1, 41)], _second_snapshot())
    lake = str(tmp_path / "lake")
    zones.backfill(spark, landing, lake, raw_folders=False)
    fact = f"{zones.merged_root(lake)}/fact_episodes"

    def files():
        buckets = [name for name in os.listdir(fact) if "series_bucket=" in name]
        return {(name, f) for name in buckets for f in os.listdir(f"{fact}/{name}") if f.endswith(".parquet")}

    zones.merge_snapshots(spark, lake, [RUN], bucket_rows=10)
    before = files()
    assert zones.stored_buckets(spark, fact) == 32
    zones.merge_snapshots(spark, lake, [NEXT], bucket_rows=10)
    assert len({name for name, _ in before - files()}) == 1
    rows = sorted(map(tuple, zones.merged_fact(spark, lake).collect()), key=str)
    assert len(rows) == 200 and sum(r[-1] == NEXT for r in rows) == 5
    # A table that has outgrown its buckets is dealt out anew.
    zones.merge_snapshots(spark, lake, [RUN], bucket_rows=1)
    assert zones.stored_buckets(spark, fact) == 512
    assert sorted(map(tuple, zones.merged_fact(spark, lake).collect()), key=str) == rows


def test_trusted_partition_is_pruned(spark, tmp_path):
    landing = write_landing(spark, str(tmp_path / "landing"), documents(), _second_snapshot())
    lake = str(tmp_path / "lake")
    zones.backfill(spark, landing, lake, raw_folders=False)
    df = read_trusted(spark, zones.trusted_path(lake, "episodes"), NEXT)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(processing_date" in plan
    assert df.count() == 5


def test_backfill_compresses_raw_history_also_when_repeated(spark, golden, tmp_path):
    lake = str(tmp_path)
    for _ in range(2):
        zones.backfill(spark, golden, lake)
        folder = raw_day_path(zones.raw_root(lake), "actors", RUN)
        files = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert files and all(f.endswith(".json.gz") for f in files)
        assert read_raw_json(spark, folder, "actors").count() == 8
