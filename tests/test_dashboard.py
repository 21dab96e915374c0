"""End-to-end refresh and the incremental merge's dimensions, on made-up fetches."""

from __future__ import annotations

import datetime as dt

from showlake.operators import analytics
from showlake.plans import zones
from showlake.plans.dashboard import refresh
from tests.fixtures import EPISODES, RUN, documents, write_landing

NEXT = RUN + dt.timedelta(days=1)


def _second():
    """Made-up second fetch: every episode gained five votes; season 2 lost its guests."""
    eps = [(s, e, t, r, v + 5, a, c, g if s == 1 else []) for s, e, t, r, v, a, c, g in EPISODES]
    return documents(episodes=eps, run_date=NEXT)


def test_refresh_filters_before_aggregating(spark, tmp_path):
    landing = write_landing(spark, str(tmp_path / "landing"), documents(), _second())
    sets = refresh(spark, landing, str(tmp_path / "lake"), NEXT, seasons=[1])
    assert {r.season_id for r in sets["full_view"].collect()} == {1}
    summary = {r.season_id: (r.total_votes, r.episodes) for r in sets["season_summary"].collect()}
    assert summary == {1: (375, 3)}
    for name in ("fact_episodes", "dim_cast", "full_view"):
        assert spark.table(name).count() > 0


def test_merged_dimensions_follow_the_merged_fact(spark, tmp_path):
    landing = write_landing(spark, str(tmp_path / "landing"), documents(), _second())
    lake = str(tmp_path / "lake")
    zones.backfill(spark, landing, lake, raw_folders=False)
    zones.merge_snapshots(spark, lake, [RUN])
    zones.merge_snapshots(spark, lake, [NEXT])
    root = zones.merged_root(lake)
    seasons = {r.season_id: r.total_vote_count for r in spark.read.parquet(f"{root}/dim_seasons").collect()}
    assert seasons == {1: 375, 2: 810}
    cast = spark.read.parquet(f"{root}/dim_cast")
    assert {r.season for r in cast.collect()} == {1}
    fact = zones.merged_fact(spark, lake)
    by_season = {r.season_id: r.mean_rating for r in analytics.rating_by_season(fact).collect()}
    assert by_season == {1: 8.0, 2: 5.0}
