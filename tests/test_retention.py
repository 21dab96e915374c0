"""Dropping old snapshots, the change feed and erased people, on made-up fetches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from showlake.operators.snapshots import latest_snapshot
from showlake.operators.versions import EPISODE_VALUES, episode_changes
from showlake.plans import retention, zones
from showlake.sources.raw import raw_day_path, read_raw_json
from tests.fixtures import EPISODES, RUN, documents, write_landing


def _day(n: int) -> dt.date:
    return RUN + dt.timedelta(days=n)


def _rows(df) -> list[str]:
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Series 1 is fetched on four days, the last time without episodes; series 2 on the first two."""
    fetches = [documents(), documents(EPISODES[:4], run_date=_day(1)), documents(run_date=_day(2)), documents([], run_date=_day(3))]
    fetches += [documents(EPISODES[4:], series_id=2, run_date=_day(n)) for n in (0, 1)]
    return write_landing(spark, str(tmp_path_factory.mktemp("landing")), *fetches)


def _lake(spark, landing, path, **options) -> str:
    zones.backfill(spark, landing, str(path), **options)
    return str(path)


def _left(spark, lake):
    return [sorted({(r.series_id, r.processing_date) for r in t.collect()}) for t in zones.trusted_history(spark, lake)]


def test_retiring_keeps_what_the_star_is_built_from(spark, landing, tmp_path):
    lake = _lake(spark, landing, tmp_path, raw_folders=False)
    before, newest = _left(spark, lake), list(map(_rows, latest_snapshot(*zones.trusted_history(spark, lake))))
    assert retention.retire_old_snapshots(spark, lake, RUN) == [] and _left(spark, lake) == before
    assert retention.retire_old_snapshots(spark, lake, _day(1)) == [RUN]
    assert _left(spark, lake)[0] == [(1, _day(1)), (1, _day(2)), (2, _day(1))]
    assert retention.retire_old_snapshots(spark, lake, _day(9)) == [_day(1)]
    assert retention.retire_old_snapshots(spark, lake, _day(9)) == []
    assert list(map(_rows, zones.trusted_history(spark, lake))) == newest
    stored = spark.read.option("recursiveFileLookup", True).parquet(retention.saved_root(lake) + "/episodes")
    assert stored.count() == 0


@pytest.mark.parametrize("stop", ["while saving", "before replacing", "between tables", "before emptying"])
def test_a_stopped_retirement_is_completed(spark, landing, tmp_path, monkeypatch, stop):
    lake = _lake(spark, landing, tmp_path, raw_folders=False)
    newest = list(map(_rows, latest_snapshot(*zones.trusted_history(spark, lake))))

    def fail(*_, **__):
        raise RuntimeError("stopped on purpose")

    write, calls = retention.write_trusted, []

    def second_fails(*args, **options):
        calls.append(1)
        return write(*args, **options) if len(calls) == 1 else fail()

    with monkeypatch.context() as patched:
        if stop == "while saving":
            patched.setattr(retention, "write_dimensions", fail)
        elif stop == "before replacing":
            patched.setattr(retention, "write_trusted", fail)
        elif stop == "between tables":
            patched.setattr(retention, "write_trusted", second_fails)
        else:
            patched.setattr(retention, "write_trusted_day", fail)
        with pytest.raises(RuntimeError, match="stopped on purpose"):
            retention.retire_old_snapshots(spark, lake, _day(9))
    if stop == "before replacing":
        # A date whose rows were deleted, but not yet written again, when the run was stopped.
        zones.write_trusted_day(zones._empty_raw(spark, "episodes"), zones.trusted_path(lake, "episodes"), _day(1))
    retention.retire_old_snapshots(spark, lake, _day(9))
    assert list(map(_rows, zones.trusted_history(spark, lake))) == newest


def test_applying_the_change_feed_rebuilds_the_newest_snapshot(spark, landing, tmp_path):
    lake = _lake(spark, landing, tmp_path, raw_folders=False)
    for _ in range(2):
        zones.write_change_feed(spark, lake)
    feed = zones.read_change_feed(spark, lake).collect()
    assert len({(r.series_id, r.season, r.episode_number, r.changed_on) for r in feed}) == len(feed)
    assert sorted((r.season, r.episode_number, r.changed_on, r.change) for r in feed if r.series_id == 1 and r.season == 2) == [
        (2, e, _day(n), c) for e in (1, 2) for n, c in enumerate(["added", "removed", "added"])]
    copy = {}
    for r in sorted(feed, key=lambda r: r.changed_on):
        key = (r.series_id, r.season, r.episode_number)
        assert (key in copy) == (r.change != "added")
        copy[key] = tuple(r[c] for c in EPISODE_VALUES)
        if r.change == "removed":
            assert set(copy.pop(key)) == {None}
    newest, _ = latest_snapshot(*zones.trusted_history(spark, lake))
    assert copy == {(r.series_id, r.season, r.episode_number): tuple(r[c] for c in EPISODE_VALUES) for r in newest.collect()}


def test_nulls_and_text_in_changes(spark):
    """Made-up titles: equal nulls are no change, other Unicode forms and blanks are."""
    titles = [None, None, "é", "e\u0301", "e\u0301 "]
    rows = [(1, 1, 1, t, 5.0, None, None, "", 0, _day(n)) for n, t in enumerate(titles)]
    schema = "series_id long, season long, episode_number long, title string, vote_average double, vote_count long, air_date string, directors string, total_season_vote_count long, processing_date date"
    found = episode_changes(spark.createDataFrame(rows, schema)).orderBy("changed_on").collect()
    assert [(r.changed_on, r.change, r.title) for r in found] == [
        (_day(0), "added", None), *((_day(n), "changed", titles[n]) for n in (2, 3, 4))]
    assert episode_changes(spark.createDataFrame([], schema)).count() == 0


def _zones(spark, lake):
    days = [{t: _rows(read_raw_json(spark, raw_day_path(zones.raw_root(lake), t, _day(n)), t)) for t in zones.RAW_TABLES} for n in range(2)]
    return days, list(map(_rows, zones.trusted_history(spark, lake))), {k: _rows(v) for k, v in zones.refined_star(spark, lake).items()}
