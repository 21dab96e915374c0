"""Command line: run a job or a zone run.

    python -m showlake job rating_by_season /data/landing --out /data/out/rating_by_season
    python -m showlake backfill /data/landing /data/lake
    python -m showlake day /data/landing /data/lake 2024-03-01
    python -m showlake refine /data/lake 2024-03-01 [--all-snapshots]
    python -m showlake merge /data/lake 2024-03-01 2024-03-02
    python -m showlake ingest /data/landing-stream /data/stream-work [--files-per-trigger 100]

Under spark-submit the master comes from the submit command; run directly, the
session is local. ``--cluster`` applies the large-cluster defaults.
"""

from __future__ import annotations

import argparse
import inspect

from showlake import jobs
from showlake.plans import dashboard, zones
from showlake.session import build_session
from showlake.sources.documents import load_documents
from showlake.streaming import ingest


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "landing"]
    )


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="showlake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit, else local[*])")
    p.add_argument("--cluster", action="store_true", help="use the large-cluster session defaults")
    sub = p.add_subparsers(dest="command", required=True)

    j = sub.add_parser("job", help="run one job over a landing folder")
    j.add_argument("name", choices=_job_names())
    j.add_argument("landing")
    j.add_argument("--out", help="write the result as Parquet here (replacing it)")
    j.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")

    b = sub.add_parser("backfill", help="raw and trusted zones for every run date")
    b.add_argument("landing")
    b.add_argument("lake")
    b.add_argument("--no-raw", action="store_true", help="build only the trusted history")
    b.add_argument("--format", default="parquet", choices=["parquet", "parquet_dir", "json"])

    d = sub.add_parser("day", help="raw and trusted zones for one run date")
    d.add_argument("landing")
    d.add_argument("lake")
    d.add_argument("run_date")
    d.add_argument("--format", default="parquet", choices=["parquet", "parquet_dir", "json"])

    r = sub.add_parser("refine", help="build the star from the trusted history")
    r.add_argument("lake")
    r.add_argument("refine_date")
    r.add_argument("--all-snapshots", action="store_true")
    r.add_argument("--landing", help="landing folder whose series documents give dim_series")

    u = sub.add_parser("publish", help="all zones, then the BI tool's data sets, published together")
    u.add_argument("landing")
    u.add_argument("lake")
    u.add_argument("refine_date")

    m = sub.add_parser("merge", help="upsert trusted snapshots into the merged star")
    m.add_argument("lake")
    m.add_argument("run_dates", nargs="+")

    s = sub.add_parser("ingest", help="process landed document files as a stream until caught up")
    s.add_argument("stream_root")
    s.add_argument("work")
    s.add_argument("--files-per-trigger", type=int, default=None)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, "showlake", cluster=args.cluster)
    try:
        if args.command == "job":
            df = getattr(jobs, args.name)(spark, args.landing)
            if args.out:
                df.write.mode("overwrite").parquet(args.out)
            else:
                df.show(args.show, truncate=False)
        elif args.command == "backfill":
            dates = zones.backfill(spark, args.landing, args.lake, fmt=args.format, raw_folders=not args.no_raw)
            print(f"processed {len(dates)} run dates")
        elif args.command == "day":
            zones.run_day(spark, args.landing, args.lake, args.run_date, args.format)
        elif args.command == "refine":
            series = load_documents(spark, args.landing, "series_docs", distinct=False) if args.landing else None
            snapshots = "all" if args.all_snapshots else "latest"
            paths = zones.run_refined(spark, args.lake, args.refine_date, snapshots, series)
            print("\n".join(f"{k}\t{v}" for k, v in paths.items()))
        elif args.command == "publish":
            number = dashboard.refresh_and_publish(spark, args.landing, args.lake, args.refine_date)
            print(f"published set {number} in {dashboard.published_root(args.lake)}")
        elif args.command == "merge":
            zones.merge_snapshots(spark, args.lake, args.run_dates)
        elif args.command == "ingest":
            ingest.run_to_completion(spark, args.stream_root, args.work, args.files_per_trigger)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
