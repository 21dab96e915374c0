"""Dropping old snapshots from the trusted zone without losing what the star is built from.

Spark replaces a date's files by deleting the old ones first, so a run stopped in between
would lose rows. Rows that stay are therefore saved under ``retiring/`` before any date is
replaced, and the list of dates is saved last. A run that finds such a list completes it
before anything else. Run it again after a stop before other runs write the trusted zone.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlake.operators.snapshots import as_date, keep_latest, stored_latest_dates
from showlake.plans.zones import CLUSTER_KEY, RAW_TABLES, trusted_history, trusted_path
from showlake.schemas import PARTITION_COLUMN, RAW_SCHEMAS
from showlake.sources.files import names_in
from showlake.sources.refined import table_path, write_dimensions
from showlake.sources.trusted import write_trusted, write_trusted_day

DATES = f"{PARTITION_COLUMN} date"


def saved_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/retiring"


def _dates(rows: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect())


def save_kept_rows(spark: SparkSession, lake: str, cutoff: dt.date | str) -> list[dt.date]:
    """Save what stays of the dates that lose rows; returns these dates. The zone isn't changed yet."""
    episodes, actors = trusted_history(spark, lake)
    with stored_latest_dates(episodes) as latest:
        old = episodes.where(F.col(PARTITION_COLUMN) < F.lit(as_date(cutoff))).select("series_id", PARTITION_COLUMN).distinct()
        dates = _dates(old.join(latest, ["series_id", PARTITION_COLUMN], "left_anti"))
        if dates:
            kept = {name: keep_latest(rows.where(F.col(PARTITION_COLUMN).isin(dates)), latest)
                    for name, rows in zip(RAW_TABLES, (episodes, actors))}
            write_dimensions(kept, saved_root(lake))
            write_dimensions({"dates": spark.createDataFrame([(d,) for d in dates], DATES).coalesce(1)}, saved_root(lake))
    return dates


def replace_saved_dates(spark: SparkSession, lake: str, threads: int = 8) -> None:
    """Put the saved rows in place of their dates' rows, then empty the saved tables."""
    root = saved_root(lake)
    if "dates" not in names_in(spark, root):
        return
    dates = _dates(spark.read.schema(DATES).parquet(table_path(root, "dates")))
    for name in RAW_TABLES if dates else ():
        kept = spark.read.parquet(table_path(root, name))
        write_trusted(kept, trusted_path(lake, name), cluster_by=CLUSTER_KEY)
        empty = spark.createDataFrame([], RAW_SCHEMAS[name])
        with ThreadPoolExecutor(max_workers=threads) as pool:
            list(pool.map(lambda d: write_trusted_day(empty, trusted_path(lake, name), d), set(dates) - set(_dates(kept))))
    write_dimensions({"dates": spark.createDataFrame([], DATES)}, root)
    write_dimensions({name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in RAW_TABLES}, root)


def retire_old_snapshots(spark: SparkSession, lake: str, cutoff: dt.date | str) -> list[dt.date]:
    """Drop snapshots from before ``cutoff``, except each series' newest one with episodes.

    Episodes and actors are cut back alike. The raw zone keeps everything. Returns the dates
    that lost rows; a second run with the same or an earlier cutoff finds none.
    """
    replace_saved_dates(spark, lake)
    dates = save_kept_rows(spark, lake, cutoff)
    if dates:
        replace_saved_dates(spark, lake)
    return dates
