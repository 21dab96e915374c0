"""Extraction from nested documents to the raw tables."""

from __future__ import annotations

import datetime as dt

from showlake import jobs
from showlake.operators.flatten import season_vote_totals
from showlake.plans.history import Documents, extraction_history
from tests.fixtures import RUN, documents, write_landing


def _by_key(rows, *cols):
    return {tuple(r[c] for c in cols): r for r in rows}


def test_raw_tables_skip_specials(golden_docs):
    episodes, actors = extraction_history(golden_docs)
    assert episodes.count() == 5
    assert actors.count() == 8
    assert episodes.where("season = 0").count() == 0


def test_directors_text_keeps_order_and_blanks(golden_docs):
    episodes, _ = extraction_history(golden_docs)
    got = {(r.season, r.episode_number): r.directors for r in episodes.collect()}
    assert got == {(1, 1): "Ana", (1, 2): "Bruno, Ana", (1, 3): "Bruno", (2, 1): "Ana", (2, 2): ""}


def test_season_totals(golden_docs):
    episodes, _ = extraction_history(golden_docs)
    totals = {r.season: r.total_season_vote_count for r in episodes.select("season", "total_season_vote_count").distinct().collect()}
    assert totals == {1: 360, 2: 800}
    per_doc = {r.season: (r.total_vote_count, r.episode_count) for r in season_vote_totals(golden_docs.regular()).collect()}
    assert per_doc == {1: (360, 3), 2: (800, 2)}


def test_missing_detail_keeps_episode_with_empty_directors(spark, tmp_path):
    path = write_landing(spark, str(tmp_path), documents(skip_details={(1, 2)}))
    episodes, actors = extraction_history(Documents.load(spark, path))
    row = episodes.where("season = 1 AND episode_number = 2").first()
    assert row.directors == ""
    assert actors.where("season = 1 AND episode_number = 2").count() == 0


def test_zero_seasons_and_empty_lists_give_no_rows(spark, tmp_path):
    zero = write_landing(spark, str(tmp_path / "zero"), documents(seasons=0))
    assert extraction_history(Documents.load(spark, zero))[0].count() == 0
    empty = [(1, e, "t", 1.0, 1, None, [], []) for e in []]
    path = write_landing(spark, str(tmp_path / "empty"), documents(episodes=empty))
    assert extraction_history(Documents.load(spark, path))[0].count() == 0


def test_repeated_landing_counts_once(spark, tmp_path):
    path = write_landing(spark, str(tmp_path), documents(), documents())
    episodes, actors = extraction_history(Documents.load(spark, path))
    assert episodes.count() == 5
    assert actors.count() == 8


def test_director_job_matches_exactly(spark, tmp_path):
    crew = [("Lee", "director"), ("Kim", "Director "), (None, "Director"), ("Ana", None), ("Ana", "Director"),
            ("Ana", "Director"), ("X, Jr.", "Director"), ("Bo ", "Director")]
    eps = [(1, 1, "t", 5.0, 10, "2020-01-01", crew, [])]
    path = write_landing(spark, str(tmp_path), documents(episodes=eps, seasons=1))
    row = jobs.crew_director_names(spark, path).first()
    assert row.director_names == [None, "Ana", "Ana", "X, Jr.", "Bo "]
    text = jobs.join_names(spark, path).first().directors
    assert text == "Ana, Ana, X, Jr., Bo "


def test_typed_columns_turn_misfits_into_nulls(spark, tmp_path):
    eps = [
        (1, 1, "a", 5.0, 3_000_000_000, "", [], []),
        (1, 2, "b", 5.0, 7, "soon", [], []),
        (1, 3, "c", 5.0, 7, "2024-02-30", [], []),
        (1, 4, "d", 5.0, 7, "2024", [], []),
        (1, 5, "e", 5.0, 7, "2024-02-29", [], []),
    ]
    path = write_landing(spark, str(tmp_path), documents(episodes=eps, seasons=1))
    rows = _by_key(jobs.typed_columns(spark, path).collect(), "episode_number")
    assert rows[(1,)].vote_count is None and rows[(1,)].total_season_vote_count is None
    assert rows[(1,)].air_date is None and rows[(2,)].air_date is None
    assert rows[(3,)].air_date is None and rows[(4,)].air_date is None
    assert rows[(5,)].air_date == dt.date(2024, 2, 29)


def test_regular_seasons_need_same_day_series(spark, tmp_path):
    other_day = RUN + dt.timedelta(days=1)
    series, seasons, details = documents()
    moved = [(s[0], s[1], other_day, *s[3:]) for s in seasons]
    path = write_landing(spark, str(tmp_path), (series, moved, details))
    assert jobs.regular_seasons(spark, path).count() == 0


def test_clean_records(spark, tmp_path):
    eps = [(1, 1, "t", 5.0, 1, None, [], [("  Zoe ", " Guard"), ("Zoe", "Guard"), ("   ", ""), ("\tIvo", None)])]
    path = write_landing(spark, str(tmp_path), documents(episodes=eps, seasons=1))
    got = sorted(((r.actor, r.character) for r in jobs.clean_records(spark, path).collect()), key=str)
    assert got == sorted([("Zoe", "Guard"), (None, None), ("\tIvo", None)], key=str)


def test_unmatched_documents(spark, tmp_path):
    path = write_landing(spark, str(tmp_path), documents(skip_details={(1, 3)}))
    got = sorted((r.season, r.episode_number, r.reason) for r in jobs.unmatched_episode_documents(spark, path).collect())
    assert got == [(0, 1, "unlisted"), (1, 3, "missing")]


def test_unmatched_documents_with_repeats_and_nulls(spark):
    """Made-up keys: a repeated listing is reported as often, a repeated document once, and nulls match nothing."""
    from showlake.operators.monitoring import unmatched_episode_documents

    keys = "series_id long, {} long, episode_number long, run_date string"
    listed = spark.createDataFrame([(1, 1, 1, "a"), (1, 1, 2, "a"), (1, 1, 2, "a"), (1, 1, None, "a")], keys.format("season"))
    details = spark.createDataFrame([(1, 1, 1, "a"), (1, 1, 3, "a"), (1, 1, 3, "a"), (1, 1, None, "a")], keys.format("season_number"))
    found = unmatched_episode_documents(listed, details)
    assert sorted((r.episode_number or 0, r.reason) for r in found.collect()) == [
        (0, "missing"), (0, "unlisted"), (2, "missing"), (2, "missing"), (3, "unlisted")]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_view_over_all_snapshots_extracts_once(spark, small):
    """The star's tables read the stored extraction, not the landed documents again."""
    from showlake import jobs

    assert not [f for f in jobs.full_view_all_snapshots(spark, small).inputFiles() if "_docs" in f]
