"""Versions of episodes, gaps in fetched seasons, people, rejected values and published sets, on made-up fetches."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from showlake import jobs
from showlake.operators import monitoring, people, star
from showlake.operators.versions import versions
from showlake.plans import zones
from showlake.plans.history import Documents, fact_from_documents, read_index, update_index
from tests.fixtures import EPISODES, RUN, documents, write_landing


def _day(n: int) -> dt.date:
    return RUN + dt.timedelta(days=n)


def test_a_returning_value_opens_a_new_version(spark):
    titles = ["Pilot", "Pilot", None, None, "Pilot", "pilot"]
    rows = [(1, _day(3 * i), t) for i, t in enumerate(titles)] + [(2, _day(1), None)]
    found = versions(spark.createDataFrame(rows[::-1], "k int, day date, title string"), ["k"], "day", ["title"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, _day(0), _day(6), "Pilot", 2), (1, _day(6), _day(12), None, 2), (1, _day(12), _day(15), "Pilot", 1),
        (1, _day(15), None, "pilot", 1), (2, _day(1), None, None, 1),
    ], key=str)


def test_history_is_the_same_after_a_rerun_and_in_any_order(spark, tmp_path):
    retitled = [(s, e, "Alba" if (s, e) == (1, 1) else t, *rest) for s, e, t, *rest in EPISODES]
    landing = write_landing(spark, str(tmp_path / "landing"), documents(), documents(retitled, run_date=_day(1)))
    lake = str(tmp_path / "lake")
    seen = []
    for days in ([_day(1)], [RUN], [_day(1), RUN]):
        zones.backfill(spark, landing, lake, days, raw_folders=False)
        seen.append(sorted(map(tuple, spark.read.parquet(zones.write_episode_history(spark, lake)).collect()), key=str))
    assert len(seen[0]) == 5 and len(seen[1]) == 6 and seen[1] == seen[2]
    assert [r[3:6] for r in seen[1] if r[:3] == (1, 1, 1)] == [(RUN, _day(1), "Aurora"), (_day(1), None, "Alba")]


def test_missing_seasons_do_not_depend_on_the_reported_count(spark):
    billions, largest = 3_000_000_000, 2**63 - 1
    series = [(1, RUN, billions), (1, RUN, billions), (2, RUN, 3), (3, RUN, largest), (4, RUN, 0), (5, RUN, None), (6, RUN, -2), (7, RUN, 2)]
    seasons = [(1, RUN, n) for n in (0, 2, 3, 3, 7, billions + 1)] + [(2, RUN, n) for n in (1, 2, 3)] + [(3, RUN, largest), (2, _day(1), 1)]
    found = monitoring.missing_seasons(
        spark.createDataFrame(series, "series_id long, run_date date, number_of_seasons long"),
        spark.createDataFrame(seasons, "series_id long, run_date date, season_number long"),
        spark.createDataFrame([(1, RUN), (7, _day(1))], "series_id long, run_date date"),
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, RUN, 1, 1, True), (1, RUN, 4, 6, True), (1, RUN, 8, billions, True), (3, RUN, 1, largest - 1, False), (7, RUN, 1, 2, False),
    ]


def test_spellings_of_a_name_are_one_person(spark, tmp_path):
    """Invented names: composed, decomposed, oddly spaced, with a comma, blank and missing."""
    composed, decomposed = "Zoë  Åkes", " Zoë Åkes　"
    episodes = [
        (1, 1, "a", 5.0, 1, None, [(composed, "Director"), (decomposed, "Director"), ("Max", "director")], [(decomposed, "x"), (None, "y")]),
        (1, 2, "b", 5.0, 1, None, [("Ray, Jr.", "Director"), (None, "Director"), ("  ", "Director")], [("RAY, Jr.", "z"), (composed, "x")]),
    ]
    path = write_landing(spark, str(tmp_path), *[documents(episodes, seasons=1)] * 2, documents(episodes[:1], series_id=2, seasons=1))
    assert sorted(map(tuple, jobs.people_directory(spark, path).collect())) == [
        ("RAY, Jr.", 0, 1, 1, 1), ("Ray, Jr.", 1, 0, 1, 1), ("Zoë Åkes", 2, 3, 2, 2),
    ]
    untouched = spark.createDataFrame([("plain",), (None,), ("é",)], "name string")
    assert [r.name for r in people.composed(untouched.coalesce(1), "name").collect()] == ["plain", None, "é"]


def test_quarantine_and_stored_nulls_make_up_the_nulls_of_the_fact(spark, odd):
    docs = Documents.load(spark, odd)
    history = docs.episodes().withColumn("directors", F.lit("")).withColumnRenamed("run_date", "processing_date")
    huge = history.limit(3).withColumn("season", F.lit(2**40)).withColumn("total_season_vote_count", F.lit(2**33))
    rows = history.unionByName(huge).checkpoint()
    fact, lost = star.fact_episodes(rows, RUN), star.rejected_values(rows)
    listed = {r.column_name: r["count"] for r in lost.groupBy("column_name").count().collect()}
    assert listed["season"] == 3 and listed["air_date"] > 0
    for column in ("season", "episode_number", "vote_count", "total_season_vote_count", "air_date"):
        typed = "season_id" if column == "season" else column
        assert fact.where(F.col(typed).isNull()).count() == listed.get(column, 0) + rows.where(F.col(column).isNull()).count()


def test_refined_run_writes_series_and_quarantine_beside_the_star(spark, tmp_path):
    odd_date = [(*EPISODES[1][:5], "TBA", *EPISODES[1][6:]), *EPISODES[2:]]
    landing = write_landing(spark, str(tmp_path / "landing"), documents(odd_date), documents([], run_date=_day(1)))
    lake = str(tmp_path / "lake")
    zones.backfill(spark, landing, lake, raw_folders=False)
    for _ in range(2):
        paths = zones.run_refined(spark, lake, RUN, series=Documents.load(spark, landing).series_rows)
    assert paths["dim_series"].rsplit("/", 1)[0] == paths["dim_dates"].rsplit("/", 1)[0]
    assert list(map(tuple, spark.read.parquet(paths["dim_series"]).collect())) == [(1, "Série", "Ended", "pt")]
    assert list(map(tuple, spark.read.parquet(paths["quarantine"]).collect())) == [(1, 1, 1, RUN, "air_date", "TBA")]


def test_analyses_with_a_kept_index_read_season_documents_once(spark, tmp_path):
    landing = write_landing(spark, str(tmp_path / "landing"), documents(), documents([], run_date=_day(1)))
    path = str(tmp_path / "index")
    for day in (RUN, _day(1), RUN):
        update_index(Documents.load(spark, landing, day), path)
    index = read_index(spark, path)
    assert sorted(map(tuple, index.select("run_date", "has_episodes").collect())) == [(RUN, True), (_day(1), False)]
    fact = fact_from_documents(Documents.load(spark, landing, index=index))
    assert fact.count() == 5
    for rows in (fact, jobs.rating_by_season(spark, landing)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall(r"Relation \[[^\]]*\bepisodes#", plan)) == 1


def test_episodes_without_a_number_stay_apart_in_the_rollup(spark, tmp_path):
    """Two made-up episodes whose numbers do not fit 32 bits."""
    episodes = [(1, 2**40, "a", 5.0, 1, None, [], []), (1, 2**41, "b", 7.0, 2, None, [], [])]
    landing = write_landing(spark, str(tmp_path), documents(episodes, seasons=1))
    rows = sorted((r.level, r.episode_number, r.mean_rating, r.total_votes) for r in jobs.season_episode_rollup(spark, landing).collect())
    assert rows == [(0, None, 5.0, 1), (0, None, 7.0, 2), (1, None, 6.0, 3)]


def test_episodes_without_directors_are_dealt_out(spark):
    rows = spark.createDataFrame([(i, 1, i, "" if i % 10 else "Ana") for i in range(2000)], "series_id long, season_id int, episode_number int, directors string")
    names = spark.createDataFrame([(1, ""), (2, "Ana")], "director_id int, director_name string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = star.join_directors(rows, names).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(joined) == 2000 and {(r.directors, r.director_id, r.director_name) for r in joined} == {("", 1, ""), ("Ana", 2, "Ana")}
    assert len({r.task for r in joined if r.directors == ""}) == 8
    alone = star.join_directors(rows, names.where("director_id = 2")).where("directors = ''").select("director_id", "director_name").distinct()
    assert list(map(tuple, alone.collect())) == [(None, None)]
