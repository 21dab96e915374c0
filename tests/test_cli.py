"""The command line knows every job and parses zone-run arguments."""

from __future__ import annotations

from showlake.__main__ import _job_names, _parser


def test_every_job_is_reachable():
    names = _job_names()
    assert "rating_by_season" in names and "full_view" in names and "refined_star_run" in names
    assert "refined_fact" in names
    assert not any(n.startswith("_") for n in names)


def test_zone_arguments():
    args = _parser().parse_args(["refine", "/lake", "2024-06-30", "--all-snapshots"])
    assert (args.command, args.lake, args.refine_date, args.all_snapshots) == ("refine", "/lake", "2024-06-30", True)
    args = _parser().parse_args(["backfill", "/landing", "/lake", "--format", "parquet_dir", "--no-raw"])
    assert args.format == "parquet_dir" and args.no_raw
