"""Catalogue-wide analyses and landing reports on the made-up fixture; numbers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from showlake import jobs
from tests.fixtures import FETCHED, RUN, documents, write_landing


def test_guest_actors(spark, golden):
    """One actor plays two characters in one episode, another returns as somebody else."""
    assert sorted(map(tuple, jobs.actor_episode_counts(spark, golden).collect())) == [
        ("Ivo", 2, 1, 2), ("Zoe", 3, 1, 2), ("Érica", 1, 1, 1),
    ]
    lift = {r.actor: (r.episodes, r.mean_rating, r.series_baseline, r.lift) for r in jobs.guest_star_rating_lift(spark, golden).collect()}
    # All five episodes have a mean of 6.8.
    assert lift == {
        "Ivo": (2, 6.5, pytest.approx(6.8), pytest.approx(-0.3)),
        "Zoe": (3, pytest.approx(20 / 3), pytest.approx(6.8), pytest.approx(20 / 3 - 6.8)),
        "Érica": (1, 7.0, pytest.approx(6.8), pytest.approx(0.2)),
    }


def test_directors_and_years_across_series(spark, tmp_path):
    other = [(1, 1, "Outra", 3.0, 10, "2021-05-01", [("Ana", "Director")], [])]
    path = write_landing(spark, str(tmp_path), documents(), documents(other, series_id=2, seasons=1))
    trend = {(r.director_name, r.year): (r.episodes, r.mean_rating) for r in jobs.director_rating_trend(spark, path).collect()}
    assert trend == {("Ana", 2020): (1, 7.0), ("Ana", 2021): (2, 6.0), ("Ana", 2022): (1, 6.0), ("Bruno", 2021): (2, 8.5)}
    directors = {r.director_name: (r.episodes, r.series, r.mean_rating) for r in jobs.catalogue_director_ratings(spark, path).collect()}
    assert directors == {"Ana": (4, 2, 6.25), "Bruno": (2, 1, 8.5)}
    years = {r.year: r.mean_rating for r in jobs.catalogue_rating_by_year(spark, path).collect()}
    assert years == {2020: 7.0, 2021: pytest.approx(20 / 3), 2022: 6.0, None: 4.0}
    assert sorted(map(tuple, jobs.series_rating_summary(spark, path).collect())) == [
        (1, 2, 5, 6.8, 1160, dt.date(2020, 12, 27), dt.date(2022, 4, 10)),
        (2, 1, 1, 3.0, 10, dt.date(2021, 5, 1), dt.date(2021, 5, 1)),
    ]


def test_snapshots_of_a_series(spark, tmp_path):
    """The second fetch has new figures for one of two episodes; the third lists none."""
    first = [(1, 1, "a", 5.0, 10, None, [], []), (1, 2, "b", 6.0, 20, None, [], [])]
    second = [(1, 1, "a", 5.5, 17, None, [], []), (1, 2, "b", 6.0, 20, None, [], [])]
    days = [RUN, RUN + dt.timedelta(days=3), RUN + dt.timedelta(days=9)]
    fetches = [documents(e, run_date=d, seasons=1) for e, d in zip((first, second, []), days)]
    path = write_landing(spark, str(tmp_path), *fetches)
    assert [tuple(r) for r in jobs.series_snapshot_history(spark, path).collect()] == [(1, 3, days[0], days[2], days[1], 2)]
    assert sorted(map(tuple, jobs.snapshot_vote_growth(spark, path).collect())) == [
        (1, 1, 1, days[1], days[0], 7, 0.5), (1, 1, 2, days[1], days[0], 0, 0.0),
    ]


def test_late_and_repeated_documents(spark, tmp_path):
    """All files landed twice; the series document is two days late."""
    series, seasons, details = documents()
    late = [(*row[:3], FETCHED + dt.timedelta(days=2), *row[4:]) for row in series]
    path = write_landing(spark, str(tmp_path), *[(late, seasons, details)] * 2)
    assert sorted(map(tuple, jobs.late_document_report(spark, path).collect())) == [
        ("episode_docs", RUN, 12, 6, 0, 300), ("season_docs", RUN, 6, 3, 0, 300), ("series_docs", RUN, 2, 1, 1, 172800),
    ]
