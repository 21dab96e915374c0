"""The refined star, the consolidated view and its lookups, on the golden fixture."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import product

from showlake import jobs
from tests.fixtures import RUN, documents, write_landing


def test_actor_ids_follow_binary_order(spark, golden):
    got = {r.actor: r.actor_id for r in jobs.actor_ids(spark, golden).collect()}
    assert got == {"Ivo": 1, "Zoe": 2, "Érica": 3}


def test_null_actor_ranks_first(spark, tmp_path):
    eps = [(1, 1, "t", 5.0, 1, None, [], [(None, "Ghost"), ("Zoe", "Guard"), ("Ivo", "Smith")])]
    path = write_landing(spark, str(tmp_path), documents(episodes=eps, seasons=1))
    got = {r.actor: r.actor_id for r in jobs.actor_ids(spark, path).collect()}
    assert got == {None: 1, "Ivo": 2, "Zoe": 3}
    cast = {r.actor: r.actor_id for r in jobs.dim_cast(spark, path).collect()}
    assert cast == got


def test_dim_cast_keeps_distinct_credits(spark, golden):
    assert jobs.dim_cast(spark, golden).count() == 7


def test_dim_directors_keep_untrimmed_tokens(spark, golden):
    got = sorted((r.director_id, r.director_name) for r in jobs.dim_directors(spark, golden).collect())
    assert got == [(1, ""), (2, " Ana"), (3, "Ana"), (4, "Bruno")]


def test_dim_dates_has_one_null_row(spark, golden):
    rows = jobs.dim_dates(spark, golden).collect()
    assert len(rows) == 4
    assert sum(1 for r in rows if r.date is None and r.date_id is None and r.year is None) == 1
    keyed = {r.date: r.date_id for r in rows if r.date}
    assert keyed[dt.date(2021, 1, 3)] == 20210103


def test_full_view_fans_out_per_credit(spark, golden):
    view = jobs.full_view(spark, golden)
    rows = view.collect()
    assert len(rows) == 8
    assert sum(1 for r in rows if r.season_id == 1) == 5
    assert {r.episode_id for r in rows} == {"1x1", "1x2", "1x3", "2x1", "2x2"}
    no_cast = [r for r in rows if r.episode_id == "1x3"]
    assert len(no_cast) == 1 and no_cast[0].actor is None and no_cast[0].actor_id is None


def test_view_of_all_snapshots_multiplies_what_changed(spark, tmp_path):
    """Two fetches of two made-up episodes; the first episode changes, the second does not."""
    ana, zoe, ivo = ("Ana", "Director"), ("Zoe", "Guard"), ("Ivo", "Smith")
    same = (1, 2, "Same", 6.0, 5, None, [], [])
    before = [(1, 1, "Old", 7.0, 10, "2021-01-03", [ana], [zoe]), same]
    after = [(1, 1, "New", 8.0, 20, "2021-01-03", [ana], [zoe, ivo]), same]
    newest = RUN + dt.timedelta(days=1)
    path = write_landing(
        spark, str(tmp_path), documents(episodes=before, seasons=1), documents(episodes=after, run_date=newest, seasons=1)
    )
    got = Counter(tuple(r) for r in jobs.full_view_all_snapshots(spark, path).collect())

    aired = dt.date(2021, 1, 3)
    changed = Counter(
        (1, "1x1", 1, 1, *rated, newest, total, title, aired, *credit, 2, "Ana")
        for rated, total, title, credit in product(
            [(7.0, 10), (8.0, 20)], [15, 25], ["Old", "New"], [(1, "Ivo", "Smith"), (2, "Zoe", "Guard")]
        )
    )
    unchanged = {(1, "1x2", 1, 2, 6.0, 5, newest, total, "Same", None, None, None, None, 1, ""): 2 for total in (15, 25)}
    assert got == changed + Counter(unchanged)


def test_director_lookup_misses_codirected(spark, golden):
    got = {(r.season_id, r.episode_number): r.director_name for r in jobs.join_directors(spark, golden).collect()}
    assert got[(1, 2)] is None
    assert got[(2, 2)] == ""
    assert got[(1, 1)] == "Ana"


def test_episode_label_is_unpadded(spark, tmp_path):
    eps = [(12, 10, "t", 5.0, 1, None, [], [])]
    path = write_landing(spark, str(tmp_path), documents(episodes=eps, seasons=12))
    assert jobs.episode_label(spark, path).first().episode_id == "12x10"


def test_bridge_trims_and_dedups(spark, tmp_path):
    crew = [("Ana", "Director"), ("Ana", "Director"), (" Bo", "Director")]
    eps = [(1, 1, "t", 5.0, 1, None, crew, []), (1, 2, "u", 6.0, 1, None, [("Lee, Jr.", "Director")], [])]
    path = write_landing(spark, str(tmp_path), documents(episodes=eps, seasons=1))
    got = sorted((r.episode_number, r.director_name) for r in jobs.episode_directors(spark, path).collect())
    assert got == [(1, "Ana"), (1, "Bo"), (2, "Jr."), (2, "Lee")]
    split = jobs.split_names(spark, path).where("episode_number = 1").first().names
    assert split == ["Ana", " Ana", "  Bo"]
