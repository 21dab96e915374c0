"""Ratings that allow for vote counts and for the seasons directors worked on, on made-up episodes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from showlake.operators.analytics import weighted_episode_ranking
from showlake.operators.effects import adjusted_director_ratings
from showlake.operators.keys import competition_ranks

SCHEMA = "series_id long, season long, episode_number long, title string, vote_average double, vote_count long, directors string"


def test_ranks_do_not_depend_on_the_ranges(spark):
    values = [float(i % 17) for i in range(300)] + [3.0] * 500
    df = spark.createDataFrame([(v,) for v in values], "v double")
    expected = {v: 1 + sum(o > v for o in values) for v in values}
    for ranges in (1, 5, None):
        assert {r.v: r["rank"] for r in competition_ranks(df, "v", "rank", ranges).collect()} == expected


def test_more_votes_move_a_rating_away_from_the_mean(spark):
    rated = [(8.1, 10), (8.1, 900), (8.1, 10), (3.3, 10), (3.3, 900), (6.0, 4_000_000_000)]
    rows = [(1, 1, i, None, r, v, "") for i, (r, v) in enumerate([*rated, (9.0, 0), (None, 5), (9.0, None)])]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [r["rank"] for r in weighted_episode_ranking(df).orderBy("episode_number").collect()] == [2, 1, 2, 5, 6, 4]
    assert [r["rank"] for r in weighted_episode_ranking(df, 0).orderBy("episode_number").collect()] == [1, 1, 1, 5, 5, 4]
    assert weighted_episode_ranking(df.where("vote_count = 0")).count() == 0


def _least_squares(rows, penalty):
    """The same minimum from the full system of equations."""
    rated = [(r[:2], sorted({t.strip(" ") for t in r[6].split(",")} - {""}), r[4]) for r in rows if r[4] is not None and r[5]]
    seasons, names = sorted({s for s, _, _ in rated}), sorted({n for _, d, _ in rated for n in d})
    x = np.zeros((len(rated) + len(names), len(seasons) + len(names)))
    y = np.zeros(len(x))
    for i, (season, directors, rating) in enumerate(rated):
        x[i, seasons.index(season)], y[i] = 1, rating
        for name in directors:
            x[i, len(seasons) + names.index(name)] = 1
    for i in range(len(names)):
        x[len(rated) + i, len(seasons) + i] = penalty**0.5
    effects = np.linalg.lstsq(x, y, rcond=None)[0][len(seasons):]
    return dict(zip(names, effects + np.mean([r for _, _, r in rated])))


@pytest.mark.parametrize("penalty", [0.1, 5.0])
def test_director_effects_are_the_least_squares_solution(spark, penalty):
    random = np.random.default_rng(3)
    rows = []
    for i in range(600):
        team = random.choice(30, size=random.integers(0, 4), replace=True)
        season = int(random.integers(0, 25)) if i % 3 else 0
        rows.append((season // 4, season, i, None, round(float(random.uniform(1, 10)), 1) if i % 50 else None, i % 40, ", ".join(f"D{t}" for t in team)))
    rows.append((99, 1, 1, None, 2.0, 9, "Only One"))
    found = {r.director_name: r for r in adjusted_director_ratings(spark.createDataFrame(rows, SCHEMA), penalty).collect()}
    expected = _least_squares(rows, penalty)
    assert found.keys() == expected.keys()
    assert all(abs(found[n].adjusted_rating - expected[n]) < 1e-4 for n in expected)
    assert (found["Only One"].episodes, found["Only One"].mean_rating) == (1, 2.0)


def test_no_rated_episodes_give_no_directors(spark):
    nobody = [(1, 1, 1, None, 5.0, 3, ""), (1, 1, 2, None, None, 3, "Ana")]
    for rows in ([], nobody):
        assert adjusted_director_ratings(spark.createDataFrame(rows, SCHEMA)).count() == 0
