"""Every job with expected-result SQL returns exactly what that SQL states."""

from __future__ import annotations

import pytest

from showlake import jobs, sql
from showlake.testing import check_against_sql

ORDERED = {"season_drilldown"}
NAMES = [n for n in sql.names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_small(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    assert check_against_sql(df, small, name, ordered=name in ORDERED) is None


@pytest.mark.parametrize("name", NAMES)
def test_odd(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert check_against_sql(df, odd, name, ordered=name in ORDERED) is None


ANSI_SENSITIVE = ["season_vote_totals", "typed_columns", "votes_rating_relation", "backfill_trusted_history", "dim_dates"]
