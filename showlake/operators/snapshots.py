"""Snapshot handling between the trusted and refined zones."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlake.functions.columns import blank_to_null, trim_spaces
from showlake.schemas import PARTITION_COLUMN


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def stamp_processing_date(df: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Add the run date as ``yyyy-MM-dd`` text, the trusted zone's partition value."""
    return df.withColumn(PARTITION_COLUMN, F.lit(as_date(run_date).isoformat()))


def restamp_processing_date(df: DataFrame, refine_date: dt.date | str) -> DataFrame:
    """Overwrite the snapshot date with the refine run's date, as a date."""
    return df.withColumn(PARTITION_COLUMN, F.lit(as_date(refine_date)))


def clean_records(df: DataFrame, keys: list[str], text_columns: list[str]) -> DataFrame:
    """Trim spaces from text, turn blanks into nulls, drop rows lacking a key, keep each row once."""
    cleaned = df
    for c in text_columns:
        cleaned = cleaned.withColumn(c, blank_to_null(trim_spaces(c)))
    return cleaned.dropna(how="any", subset=keys).distinct()


def latest_dates(episodes: DataFrame, date_column: str = PARTITION_COLUMN) -> DataFrame:
    """Each series' newest date among its episode rows: one small row per series.

    A plain aggregate, so even a series holding a large share of the rows is reduced
    map-side before the shuffle.
    """
    return episodes.groupBy("series_id").agg(F.max(date_column).alias(date_column))


@contextmanager
def stored_latest_dates(episodes: DataFrame, date_column: str = PARTITION_COLUMN) -> Iterator[DataFrame]:
    """:func:`latest_dates`, worked out once and kept while the block runs.

    Before that, Spark takes it to be about as large as the episodes and moves every row of
    the tables joined with it. Knowing its size, Spark sends the dates to the rows instead.
    """
    latest = latest_dates(episodes, date_column).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        latest.count()
        yield latest
    finally:
        latest.unpersist()


def keep_latest(df: DataFrame, latest: DataFrame, date_column: str = PARTITION_COLUMN) -> DataFrame:
    """Rows of each series' kept date (a semi join on series and date)."""
    return df.join(latest, ["series_id", date_column], "left_semi").select(*df.columns)


def latest_snapshot(
    episodes: DataFrame, actors: DataFrame, date_column: str = PARTITION_COLUMN, latest: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Keep each series' newest snapshot that has episodes, in both tables.

    The date comes from the episodes and filters the actors too, so a guest dropped in
    the newest snapshot stays dropped. Series that never yielded episodes vanish.
    ``latest`` are the series' newest dates, if they are known already.
    """
    latest = latest_dates(episodes, date_column) if latest is None else latest
    return keep_latest(episodes, latest, date_column), keep_latest(actors, latest, date_column)
