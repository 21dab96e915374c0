"""Streaming jobs on made-up landing files: late documents, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from showlake.plans import zones
from showlake.schemas import EPISODE_DOC, SEASON_DOC, SERIES_DOC
from showlake.sources.trusted import read_trusted
from showlake.streaming import episode_state, ingest
from tests.fixtures import EPISODES, RUN, documents, write_landing

NEXT = RUN + dt.timedelta(days=1)
SCHEMAS = {"series_docs": SERIES_DOC, "season_docs": SEASON_DOC, "episode_docs": EPISODE_DOC}


def _second():
    """Made-up second fetch: 1x1 gained ten votes and a new director."""
    eps = [
        (s, e, t, r, v + 10 if (s, e) == (1, 1) else v, a, [("Lia", "Director")] if (s, e) == (1, 1) else c, g)
        for s, e, t, r, v, a, c, g in EPISODES
    ]
    return documents(episodes=eps, run_date=NEXT)


def _land(spark, root, kind, rows, stamp):
    """Append one landing file of ``kind`` and date its modification time."""
    folder = os.path.join(root, kind)
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    spark.createDataFrame(rows, SCHEMAS[kind]).coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        if name.endswith(".parquet"):
            os.utime(os.path.join(folder, name), (stamp, stamp))


def _stream_root(spark, root):
    first, second = documents(), _second()
    late_detail = [d for d in second[2] if (d[1], d[2]) == (1, 1)]
    on_time = [d for d in second[2] if (d[1], d[2]) != (1, 1)]
    base = time.time() - 1000
    steps = [
        ("series_docs", first[0]), ("season_docs", first[1]), ("episode_docs", first[2]),
        ("season_docs", second[1]), ("series_docs", second[0]), ("episode_docs", on_time),
        ("season_docs", first[1]),          # the same file landed twice
        ("episode_docs", late_detail),      # a late detail document of the second day
    ]
    for i, (kind, rows) in enumerate(steps):
        _land(spark, root, kind, rows, base + 10 * i)
    return first, second


def test_ingest_matches_backfill_across_restart(spark, tmp_path):
    root, work = str(tmp_path / "stream"), str(tmp_path / "work")
    first, second = _stream_root(spark, root)
    query = ingest.start_ingest(spark, root, work, files_per_trigger=1, available_now=False)
    while query.lastProgress is None or query.lastProgress.get("batchId", -1) < 1:
        time.sleep(0.2)
    query.stop()
    streamed = ingest.run_to_completion(spark, root, work, files_per_trigger=1)

    landing = write_landing(spark, str(tmp_path / "landing"), first, second)
    lake = str(tmp_path / "lake")
    zones.backfill(spark, landing, lake, raw_folders=False)
    expected = read_trusted(spark, zones.trusted_path(lake, "episodes"))
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    late = streamed.where(f"processing_date = '{NEXT}' AND season = 1 AND episode_number = 1").first()
    assert late.directors == "Lia"


def test_rebuilt_dates_are_moved_once_for_both_tables(spark, tmp_path, monkeypatch):
    root, work = str(tmp_path / "stream"), str(tmp_path / "work")
    _stream_root(spark, root)
    monkeypatch.setattr(DataFrame, "repartitionByRange", lambda *_: pytest.fail("extracted rows were moved again"))
    streamed = ingest.run_to_completion(spark, root, work)
    assert streamed.count() == 10
    for day in (RUN, NEXT):
        folder = f"{work}/lake/trusted/episodes/processing_date={day}"
        assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 1


def test_episode_state_takes_any_season_count_and_restarts(spark, tmp_path):
    """Made-up counts of zero and of three billion; the first query is stopped after a batch."""
    root, work = str(tmp_path / "stream"), str(tmp_path / "work")
    base = time.time() - 1000
    counts = {1: 3_000_000_000, 2: 0, 3: 1}
    fetches = {series: documents(series_id=series, seasons=n) for series, n in counts.items()}
    for i, (kind, series) in enumerate([(0, 1), (1, 3), (1, 2), (1, 1), (0, 2), (1, 3), (0, 3), (0, 1)]):
        _land(spark, root, list(SCHEMAS)[kind], fetches[series][kind], base + 10 * i)
    query = episode_state.start_regular_check(spark, root, work, files_per_trigger=1)
    while query.isActive and query.lastProgress is None:
        time.sleep(0.1)
    query.stop()
    for _ in range(2):
        state = episode_state.run_to_completion(spark, root, work, 1).collect()
        found = sorted((r.series_id, r.season, r.episode_number) for r in state)
        assert found == [(1, 1, 1), (1, 1, 2), (1, 1, 3), (1, 2, 1), (1, 2, 2), (3, 1, 1), (3, 1, 2), (3, 1, 3)]


def test_episode_state_keeps_newest(spark, tmp_path):
    root, work = str(tmp_path / "stream"), str(tmp_path / "work")
    _stream_root(spark, root)
    state = {(r.season, r.episode_number): r for r in episode_state.run_to_completion(spark, root, work, 1).collect()}
    assert set(state) == {(1, 1), (1, 2), (1, 3), (2, 1), (2, 2)}
    assert state[(1, 1)].vote_count == 110 and state[(1, 1)].last_run_date == NEXT
    assert all(r.last_run_date == NEXT for r in state.values())
