"""Lakes without episodes, constant figures, odd dates and multi-line JSON."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from showlake import jobs
from showlake.functions.columns import strict_date
from showlake.operators.analytics import votes_rating_relation
from showlake.sources.raw import read_raw_json
from tests.fixtures import documents, write_landing

WITHOUT_EPISODES = {
    "refined_star_run": 0, "refined_star_all_snapshots": 0, "write_fact": 0, "write_trusted": 0,
    "incremental_star_merge": 0, "dashboard_refresh": None, "register_views": None,
}


@pytest.fixture(scope="module")
def announced_only(spark, tmp_path_factory):
    """A landing whose series have no episodes yet."""
    return write_landing(spark, str(tmp_path_factory.mktemp("announced")), documents(episodes=[]))


@pytest.mark.parametrize("name", WITHOUT_EPISODES)
def test_no_kept_episode(spark, announced_only, name):
    rows = getattr(jobs, name)(spark, announced_only).count()
    assert rows == WITHOUT_EPISODES[name] or WITHOUT_EPISODES[name] is None


def test_constant_votes_have_no_relation(spark):
    rows = [(s, 1, 1234567 + s, 7.1 + i % 9) for s in range(40) for i in range(60)]
    fact = spark.createDataFrame(rows, "series_id long, season_id int, vote_count int, vote_average double").repartition(7)
    for per_season in (False, True):
        found = votes_rating_relation(fact, per_season).collect()
        assert len(found) == 40
        assert all((r.n, r.r, r.slope, r.intercept) == (60, None, None, None) for r in found)


def test_date_with_a_line_end_is_no_date(spark):
    df = spark.createDataFrame([("2024-01-01",), ("2024-01-01\n",), ("2024-02-30",)], "t string")
    assert [r[0] for r in df.select(strict_date("t")).collect()] == [dt.date(2024, 1, 1), None, None]


def test_array_over_several_lines(spark, tmp_path):
    rows = [{"series_id": i, "season": 1, "episode_number": i, "actor": f"Guest {i}", "character": None} for i in range(3)]
    (tmp_path / "actors.json").write_text(json.dumps(rows, indent=2))
    read = read_raw_json(spark, str(tmp_path), "actors", arrays=True).orderBy("series_id").collect()
    assert [r.asDict() for r in read] == rows
