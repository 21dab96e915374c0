"""The dashboard's analyses on the golden fixture; numbers worked out by hand."""

from __future__ import annotations

import math

from showlake import jobs
from showlake.operators import analytics
from tests.fixtures import documents, write_landing


def test_rating_by_season(spark, golden):
    got = {r.season_id: (r.mean_rating, r.min_rating, r.max_rating) for r in jobs.rating_by_season(spark, golden).collect()}
    assert got == {1: (8.0, 7.0, 9.0), 2: (5.0, 4.0, 6.0)}


def test_rating_by_year_has_null_year(spark, golden):
    got = {r.year: r.mean_rating for r in jobs.rating_by_year(spark, golden).collect()}
    assert got == {2020: 7.0, 2021: 8.5, 2022: 6.0, None: 4.0}


def test_director_counts_and_means(spark, golden):
    got = {r.director_name: (r.episodes, r.mean_rating) for r in jobs.director_ratings(spark, golden).collect()}
    assert got["Bruno"] == (2, 8.5)
    assert got["Ana"][0] == 3 and math.isclose(got["Ana"][1], 22 / 3)
    ranking = [(r.rank, r.director_name) for r in sorted(jobs.director_ranking(spark, golden).collect(), key=lambda r: r.rank)]
    assert ranking == [(1, "Bruno"), (2, "Ana")]


def test_director_season_ratings(spark, golden):
    got = {(r.season_id, r.director_name): (r.episodes, r.mean_rating)
           for r in jobs.director_season_ratings(spark, golden).collect()}
    assert got == {(1, "Bruno"): (2, 8.5), (1, "Ana"): (2, 8.0), (2, "Ana"): (1, 6.0)}


def test_view_grain_is_not_used(spark, golden):
    totals = {r.season_id: r.total_votes for r in jobs.season_summary(spark, golden).collect()}
    assert totals == {1: 360, 2: 800}


def test_votes_rating_relation(spark, golden):
    row = jobs.votes_rating_relation(spark, golden).first()
    assert row.n == 5
    assert round(row.r, 6) == -0.816318
    assert round(row.slope, 6) == -0.008901
    assert round(row.intercept, 6) == 8.865039


def test_relation_is_null_for_constant_or_single_points(spark, tmp_path):
    eps = [(1, 1, "a", 5.0, 10, None, [], []), (1, 2, "b", 5.0, 20, None, [], []), (2, 1, "c", 7.0, 5, None, [], [])]
    path = write_landing(spark, str(tmp_path), documents(episodes=eps, seasons=2))
    by_season = {r.season_id: r for r in jobs.votes_rating_relation_by_season(spark, path).collect()}
    assert by_season[1].n == 2 and by_season[1].r is None and by_season[1].slope == 0.0
    assert by_season[2].n == 1 and by_season[2].r is None and by_season[2].slope is None


def test_rollup_levels(spark, golden):
    rows = jobs.season_episode_rollup(spark, golden).collect()
    assert sorted(r.level for r in rows) == [0] * 5 + [1] * 2
    season1 = [r for r in rows if r.level == 1 and r.season_id == 1][0]
    assert season1.episode_number is None and season1.mean_rating == 8.0 and season1.total_votes == 360


def test_filter_before_aggregating(spark, golden):
    fact = jobs.refined_fact(spark, golden)
    filtered = analytics.rating_by_season(analytics.filter_seasons(fact, [2]))
    assert [(r.season_id, r.mean_rating) for r in filtered.collect()] == [(2, 5.0)]
    assert analytics.filter_seasons(fact, []).count() == 0
    assert analytics.filter_seasons(fact, [1, 2], series_id=99).count() == 0


def test_drilldown_orders_numerically(spark, tmp_path):
    eps = [(1, e, f"t{e}", 5.0, 1, None, [], []) for e in (10, 2, 1)]
    path = write_landing(spark, str(tmp_path), documents(episodes=eps, seasons=1))
    assert [r.episode_number for r in jobs.season_drilldown(spark, path).collect()] == [1, 2, 10]


def test_top_voted_season_and_change(spark, golden):
    top = jobs.top_voted_season(spark, golden).first()
    assert (top.season_id, top.total_votes) == (2, 800) and math.isclose(top.share, 800 / 1160)
    change = {r.season_id: r.change for r in jobs.season_rating_change(spark, golden).collect()}
    assert change == {1: None, 2: -3.0}


def test_series_description_and_vote_concentration(spark, tmp_path):
    """A second, newer fetch without episodes does not describe the series."""
    import datetime as dt

    newer = [(1, dt.date(2024, 2, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1), "New", "xx", "Gone", None, 2)]
    quiet = [(1, 1, "t", None, None, None, [], [])]
    path = write_landing(spark, str(tmp_path), documents(), (newer, [], []), documents(quiet, series_id=2, seasons=1))
    assert sorted(map(tuple, jobs.dim_series(spark, path).collect())) == [(1, "Série", "Ended", "pt"), (2, "Série", "Ended", "pt")]
    row = jobs.series_status_ratings(spark, path).first()
    assert tuple(row) == ("Ended", "pt", 2, 6, 6.8)
    one, two = sorted(jobs.season_vote_concentration(spark, path).collect())
    # Season totals 360 and 800: differences over ordered pairs 880, over 2 * 2 * 1160.
    assert one.seasons == 2 and math.isclose(one.top_share, 800 / 1160) and math.isclose(one.gini, 880 / 4640)
    assert tuple(two) == (2, 0, None, None)


def test_decline_onset(spark, tmp_path):
    eps = [(s, 1, "t", rating, 1, None, [], []) for s, rating in [(1, 7.0), (2, 8.0), (3, 9.0), (4, 6.0), (5, 5.0)]]
    path = write_landing(spark, str(tmp_path), documents(episodes=eps, seasons=5))
    row = jobs.rating_decline_onset(spark, path).first()
    assert (row.onset_season_id, row.peak_season_id, row.declining_seasons) == (4, 3, 2)
    assert row.total_drop == 4.0


def test_percentiles_are_exact_on_small_seasons(spark, tmp_path):
    eps = [(1, e, "t", float(e), 1, None, [], []) for e in range(1, 11)]
    path = write_landing(spark, str(tmp_path), documents(episodes=eps, seasons=1))
    row = jobs.rating_percentiles_by_season(spark, path).first()
    assert (row.n, row.median, row.p90) == (10, 5.0, 9.0)


def test_approx_distinct_guests_within_bound(spark, small):
    from pyspark.sql import functions as F

    est = {r.series_id: r.guests for r in jobs.approx_distinct_guests_by_series(spark, small).collect()}
    cast = jobs.dim_cast(spark, small)
    exact = {r.series_id: r.n for r in cast.groupBy("series_id").agg(F.count_distinct("actor").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_a_series_guests_are_estimated_in_one_task(spark):
    from showlake.operators.analytics import approx_distinct_guests_by_series

    cast = spark.range(100).selectExpr("id % 3 as series_id", "string(id % 30) as actor")
    guests = approx_distinct_guests_by_series(cast)
    assert {r.series_id: r.guests for r in guests.collect()} == {0: 10, 1: 10, 2: 10}
    plan = guests._jdf.queryExecution().sparkPlan().toString()
    above, below = plan.split("Exchange hashpartitioning(series_id")
    assert "Aggregate" in above and "Aggregate" not in below
