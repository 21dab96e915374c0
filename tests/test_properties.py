"""Properties on random made-up catalogues, checked against brute force in Python."""

from __future__ import annotations

import itertools
import tempfile
from collections import defaultdict
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from showlake import jobs
from tests.fixtures import documents, write_landing

NAME = st.sampled_from(["Ana", "Bo", " Ana", "Ana ", "Lee, Jr.", "Zé", None])
JOB = st.sampled_from(["Director", "Writer", "director"])
GUEST = st.tuples(st.sampled_from(["Ivo", "Zoe", "Érica", "Ivo ", None]), st.sampled_from(["Guard", None]))
EPISODE = st.tuples(
    st.integers(min_value=0, max_value=3),                         # season
    st.one_of(st.none(), st.integers(min_value=0, max_value=100).map(lambda x: x / 10)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=1000)),
    st.lists(st.tuples(NAME, JOB), max_size=3),
    st.lists(GUEST, max_size=3),
)


def _catalogue(spec):
    counters = defaultdict(itertools.count)
    eps = []
    for season, rating, votes, crew, guests in spec:
        number = next(counters[season]) + 1
        eps.append((season, number, f"t{number}", rating, votes, "2021-05-01", crew, guests))
    return eps


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(spec=st.lists(EPISODE, min_size=1, max_size=12), seasons=st.integers(min_value=0, max_value=3))
def test_view_rows_and_director_means(spark, spec, seasons):
    eps = _catalogue(spec)
    with tempfile.TemporaryDirectory() as tmp:
        path = write_landing(spark, tmp, documents(episodes=eps, seasons=seasons))
        kept = [e for e in eps if 1 <= e[0] <= seasons]

        credits = defaultdict(set)
        for s, n, *_, guests in kept:
            for g in guests:
                credits[(s, n)].add(g)
        expected_rows = sum(max(1, len(credits[(s, n)])) for s, n, *_ in kept)
        assert jobs.full_view(spark, path).count() == expected_rows

        by_director = defaultdict(list)
        for s, n, _, rating, _, _, crew, _ in kept:
            names = [c for c, job in crew if job == "Director" and c is not None]
            tokens = {t.strip(" ") for t in ", ".join(names).split(",")} - {""}
            for t in tokens:
                by_director[t].append(rating)
        got = {r.director_name: (r.episodes, r.mean_rating) for r in jobs.director_ratings(spark, path).collect()}
        assert set(got) == set(by_director)
        for name, ratings in by_director.items():
            rated = [Fraction(str(r)) for r in ratings if r is not None]
            assert got[name][0] == len(ratings)
            if rated:
                assert abs(got[name][1] - float(sum(rated) / len(rated))) < 1e-12
            else:
                assert got[name][1] is None

        totals = {r.season_id: r.total_votes for r in jobs.season_summary(spark, path).collect()}
        for season in {s for s, *_ in kept}:
            votes = [e[4] for e in kept if e[0] == season and e[4] is not None]
            assert totals[season] == (sum(votes) if votes else None)
