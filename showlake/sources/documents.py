"""Landed API documents: series, season and episode-detail payloads.

A landing folder holds one dataset per document kind, as Parquet
(``<root>/<kind>.parquet``), as a Parquet folder (``fmt="parquet_dir"``:
``<root>/<kind>/``, typically partitioned as ``run_date=YYYY-MM-DD/``, so a one-day run
reads only that day's files) or as JSON (``<root>/<kind>/``). Documents are always read
with a declared schema: a file whose types disagree with it fails the read (JSON is
parsed in FAILFAST mode), so a malformed payload stops the run instead of turning into
nulls further down.

A landed file can arrive twice; copies are identical rows sharing their document key,
so a distinct over the pruned columns (a partial aggregate before the shuffle) keeps
each document once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlake.schemas import DOCUMENT_KEYS, DOCUMENT_SCHEMAS

DOCUMENT_KINDS = tuple(DOCUMENT_SCHEMAS)


def document_path(landing: str, kind: str, fmt: str = "parquet") -> str:
    if kind not in DOCUMENT_SCHEMAS:
        raise ValueError(f"unknown document kind {kind!r}; expected one of {DOCUMENT_KINDS}")
    root = landing.rstrip("/")
    return f"{root}/{kind}.parquet" if fmt == "parquet" else f"{root}/{kind}"


def load_documents(
    spark: SparkSession,
    landing: str,
    kind: str,
    run_date: dt.date | str | None = None,
    fmt: str = "parquet",
    columns: list[str] | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Read one document kind with its declared schema.

    ``run_date`` keeps one extraction day (the filter reaches the Parquet scan);
    ``columns`` prunes fields the caller does not need before any shuffle.
    """
    schema = DOCUMENT_SCHEMAS[kind]
    reader = spark.read.schema(schema)
    path = document_path(landing, kind, fmt)
    if fmt == "parquet":
        df = reader.parquet(path)
    elif fmt == "parquet_dir":
        df = reader.option("basePath", path).parquet(path)
    elif fmt == "json":
        df = reader.option("mode", "FAILFAST").json(path)
    else:
        raise ValueError(f"unsupported document format {fmt!r}")
    if run_date is not None:
        df = df.where(F.col("run_date") == F.lit(run_date).cast("date"))
    if columns is not None:
        keep = list(dict.fromkeys(DOCUMENT_KEYS[kind] + list(columns)))
        df = df.select(*keep)
    if distinct:
        # Copies of a document are identical rows, so a distinct over the (pruned)
        # columns keeps each document once; it runs as a hash aggregate.
        df = df.distinct()
    return df


def read_series_documents(spark, landing, run_date=None, fmt="parquet") -> DataFrame:
    """Series documents, one row per (series_id, run_date); keeps the season count."""
    return load_documents(spark, landing, "series_docs", run_date, fmt, ["number_of_seasons"])


def read_season_documents(spark, landing, run_date=None, fmt="parquet") -> DataFrame:
    """Season documents with their episode lists, order and nulls untouched."""
    return load_documents(spark, landing, "season_docs", run_date, fmt, ["episodes"])


def read_episode_documents(spark, landing, run_date=None, fmt="parquet") -> DataFrame:
    """Episode-detail documents with crew and guest-star lists."""
    return load_documents(spark, landing, "episode_docs", run_date, fmt, ["crew", "guest_stars"])
