"""The lake's zone runs: raw, trusted and refined, plus backfill and incremental merge.

Every write replaces instead of appending, so any run can be repeated, or restarted
after it was stopped at any point, and the tables end up as after one clean run.

Lake layout under ``lake``::

    raw/YYYY/MM/DD/{episodes,actors}/     JSON Lines, one folder per day
    trusted/{episodes,actors}/processing_date=YYYY-MM-DD/
    refined/{fact_episodes,dim_*,quarantine,dim_episodes_history,snapshot_changes}/
    merged/{fact_episodes,dim_*,merges}/  incremental star (see merge_snapshots)
    dashboard/                            published data sets (see plans/dashboard.py)
    erased_people/                        digests of names that no run may bring back
    retiring/                             rows saved while old snapshots are dropped
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlake.operators.flatten import raw_actor_rows, raw_episode_rows
from showlake.operators.people import without_people
from showlake.operators.snapshots import as_date, latest_snapshot, stored_latest_dates
from showlake.operators.star import build_dimensions, dim_series, fact_episodes, rejected_values, typed_columns, FACT_COLUMNS
from showlake.operators.versions import episode_changes, episode_versions
from showlake.plans.history import Documents, as_snapshots
from showlake.schemas import PARTITION_COLUMN, RAW_SCHEMAS, SNAPSHOT_CHANGES
from showlake.sources.erased import read_erased
from showlake.sources.files import names_in
from showlake.sources.raw import raw_day_path, read_raw_json, write_raw_days, write_raw_json
from showlake.sources.refined import read_fact, read_star, table_path, write_dimensions, write_star
from showlake.sources.trusted import read_trusted, write_trusted, write_trusted_day

RAW_TABLES = ("episodes", "actors")
# Trusted files are clustered on the date and then the episode key.
CLUSTER_KEY = ["series_id", "season", "episode_number"]
#: Rows in one bucket of the merged fact, about.
BUCKET_ROWS = 100_000


def raw_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/raw"


def trusted_path(lake: str, table: str) -> str:
    return f"{lake.rstrip('/')}/trusted/{table}"


def refined_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/refined"


def merged_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/merged"


def document_run_dates(spark: SparkSession, landing: str, fmt: str = "parquet") -> list[dt.date]:
    """Distinct run dates of the series documents (bounded by the extraction calendar)."""
    series = Documents.load(spark, landing, fmt=fmt).series_rows
    return sorted(r["run_date"] for r in series.select("run_date").distinct().collect())


def _documents(spark: SparkSession, landing: str, lake: str, run_date=None, fmt: str = "parquet") -> Documents:
    """The landed documents, without the people erased from this lake."""
    docs, erased = Documents.load(spark, landing, run_date, fmt), read_erased(spark, lake)
    return docs if erased is None else replace(docs, detail_rows=without_people(docs.detail_rows, erased))


# Raw zone ---------------------------------------------------------------------

def run_raw(spark: SparkSession, landing: str, lake: str, run_date, fmt: str = "parquet") -> dict[str, str]:
    """Extract one run date's documents into the raw episodes and actors folders.

    Returns the two folders written. Both tables come from one persisted extraction.
    """
    d = as_date(run_date)
    extracted = _documents(spark, landing, lake, d, fmt).extraction().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {
            "episodes": write_raw_json(raw_episode_rows(extracted).drop("run_date"), raw_root(lake), "episodes", d),
            "actors": write_raw_json(raw_actor_rows(extracted).drop("run_date"), raw_root(lake), "actors", d),
        }
    finally:
        extracted.unpersist()


# Trusted zone -----------------------------------------------------------------

def run_trusted(spark: SparkSession, lake: str, run_date) -> dict[str, str]:
    """Copy one raw day into the trusted tables as that date's partition, replacing it."""
    d = as_date(run_date)
    written = {}
    for table in RAW_TABLES:
        day = read_raw_json(spark, raw_day_path(raw_root(lake), table, d), RAW_SCHEMAS[table])
        written[table] = write_trusted_day(day, trusted_path(lake, table), d)
    return written


def run_day(spark: SparkSession, landing: str, lake: str, run_date, fmt: str = "parquet") -> None:
    run_raw(spark, landing, lake, run_date, fmt)
    run_trusted(spark, lake, run_date)


def backfill(
    spark: SparkSession,
    landing: str,
    lake: str,
    run_dates: list | None = None,
    fmt: str = "parquet",
    threads: int = 8,
    raw_folders: bool = True,
) -> list[dt.date]:
    """Build the raw and trusted zones for many run dates in one pass.

    The extraction of all requested dates is one plan. Its rows go to the raw folders
    first, so a trusted date never lacks its raw day; ``raw_folders=False`` skips them
    when only the trusted history is wanted. They then go to the trusted tables with
    dynamic partition overwrite (only those dates are replaced); dates that yield no rows
    get their partition emptied explicitly. Returns the dates processed.
    """
    docs = _documents(spark, landing, lake, fmt=fmt)
    if run_dates is None:
        dates = sorted(r["run_date"] for r in docs.series_rows.select("run_date").distinct().collect())
    else:
        dates = sorted({as_date(d) for d in run_dates})
        keep = F.col("run_date").isin(dates)
        docs = docs.where(keep)
    if not dates:
        return []

    extracted = docs.extraction_by_date().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {
            r["run_date"]: (r["episodes"], r["actors"])
            for r in extracted.groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("episodes"), F.sum(F.when(F.col("guest_stars").isNotNull(), F.size("guest_stars")).otherwise(0)).alias("actors"))
            .collect()
        }
        if raw_folders:
            for table, rows in (("episodes", raw_episode_rows(extracted)), ("actors", raw_actor_rows(extracted))):
                write_raw_days(rows, raw_root(lake), table, dates, threads)
        write_trusted(as_snapshots(raw_episode_rows(extracted)), trusted_path(lake, "episodes"))
        write_trusted(as_snapshots(raw_actor_rows(extracted)), trusted_path(lake, "actors"))
    finally:
        extracted.unpersist()

    empty_tables = [
        (table, d)
        for d in dates
        for table, n in zip(RAW_TABLES, counts.get(d, (0, 0)))
        if not n
    ]
    for table, d in empty_tables:
        write_trusted_day(_empty_raw(spark, table), trusted_path(lake, table), d)
    return dates


def _empty_raw(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], RAW_SCHEMAS[table])


def trusted_history(spark: SparkSession, lake: str) -> tuple[DataFrame, DataFrame]:
    return read_trusted(spark, trusted_path(lake, "episodes")), read_trusted(spark, trusted_path(lake, "actors"))


# Refined zone -----------------------------------------------------------------

def build_star(episodes: DataFrame, actors: DataFrame, refine_date) -> dict[str, DataFrame]:
    fact = fact_episodes(episodes, as_date(refine_date))
    return {"fact_episodes": fact, **build_dimensions(fact, actors)}


def run_refined(
    spark: SparkSession, lake: str, refine_date, snapshots: str = "latest", series: DataFrame | None = None
) -> dict[str, str]:
    """Build and write the star from the trusted history.

    ``snapshots="latest"`` keeps each series' newest snapshot, so reruns never double
    the fact; ``"all"`` refines every snapshot, restamped with the refine date.
    The kept rows are persisted while all tables are written from them: the star, and
    ``quarantine`` with every stored value that did not fit the star's types.
    ``series``, the landed series documents, adds ``dim_series`` (see :func:`dim_series`).
    """
    if snapshots not in ("latest", "all"):
        raise ValueError("snapshots must be 'latest' or 'all'")
    episodes, actors = trusted_history(spark, lake)
    with stored_latest_dates(episodes) as latest:
        extra = {} if series is None else {"dim_series": dim_series(series, latest.withColumnRenamed(PARTITION_COLUMN, "run_date"))}
        if snapshots == "latest":
            episodes, actors = latest_snapshot(episodes, actors, latest=latest)
        episodes = episodes.persist(StorageLevel.MEMORY_AND_DISK)
        actors = actors.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            extra["quarantine"] = rejected_values(episodes)
            return write_star(build_star(episodes, actors, refine_date) | extra, refined_root(lake))
        finally:
            episodes.unpersist()
            actors.unpersist()


def write_episode_history(spark: SparkSession, lake: str) -> str:
    """Write ``dim_episodes_history``: every version of each episode's title and air date.

    It comes from all trusted snapshots, in whatever order they were taken in, and
    replaces the earlier table.
    """
    episodes = read_trusted(spark, trusted_path(lake, "episodes"))
    return write_dimensions({"dim_episodes_history": episode_versions(episodes)}, refined_root(lake))["dim_episodes_history"]


def write_change_feed(spark: SparkSession, lake: str) -> str:
    """Write ``snapshot_changes``: each episode that a snapshot added, changed or removed.

    The table is partitioned by ``changed_on``, so that a copy of the lake elsewhere reads only
    the days it lacks. It comes from all trusted snapshots and replaces the earlier table.
    """
    path = table_path(refined_root(lake), "snapshot_changes")
    changes = episode_changes(read_trusted(spark, trusted_path(lake, "episodes")))
    # Clustered as the trusted tables are, so that each task writes files for few days.
    clustered = changes.repartitionByRange("changed_on", *CLUSTER_KEY)
    clustered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("changed_on").parquet(path)
    return path


def read_change_feed(spark: SparkSession, lake: str) -> DataFrame:
    """The change feed; with its declared schema, as a feed without rows has no files."""
    return spark.read.schema(SNAPSHOT_CHANGES).parquet(table_path(refined_root(lake), "snapshot_changes")).select(
        *SNAPSHOT_CHANGES.fieldNames())


def refined_star(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    return read_star(spark, refined_root(lake))


# Incremental merge --------------------------------------------------------------

def _bucket(buckets: int) -> F.Column:
    """A series' bucket; its name tells how many buckets the table has."""
    return F.concat(F.pmod(F.xxhash64("series_id"), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))


def stored_buckets(spark: SparkSession, fact_path: str) -> int:
    """Number of buckets of a merged fact, read off its folders' names; 0 for none."""
    return max((int(name.rpartition("-of-")[2]) for name in names_in(spark, fact_path) if "-of-" in name), default=0)


def merge_snapshots(spark: SparkSession, lake: str, run_dates: list, bucket_rows: int = BUCKET_ROWS) -> dict[str, str]:
    """Upsert trusted snapshots into the merged fact, keyed by series.

    A merge log records, per merged date, the series having episodes on it. A series'
    current snapshot is its newest logged date, so merging a date again, or an older
    date after a newer one, changes nothing. The fact is stored in hash buckets of
    series_id; each merge rewrites only the buckets of the series it touches (dynamic
    partition overwrite), reading their rows from the trusted partitions of just the
    dates that are now current. Dimensions are rebuilt from the merged fact.

    Buckets hold about ``bucket_rows`` rows. Their number, a power of two, is part of the
    folders' names. Once the fact has outgrown it four times, a merge deals all series into
    more buckets, so the share that later merges rewrite falls as the table grows.
    """
    root = merged_root(lake)
    dates = sorted({as_date(d) for d in run_dates})
    if not dates:
        return {}
    episodes, actors = trusted_history(spark, lake)
    arriving = episodes.where(F.col(PARTITION_COLUMN).isin(dates))
    touched = arriving.select("series_id", F.col(PARTITION_COLUMN).alias("merged_date")).distinct()
    log_path = f"{root}/merges"
    (
        touched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("merged_date").parquet(log_path)
    )
    log = spark.read.schema("series_id bigint, merged_date date").parquet(log_path)
    current = log.groupBy("series_id").agg(F.max("merged_date").alias(PARTITION_COLUMN))

    fact_path = table_path(root, "fact_episodes")
    buckets = stored_buckets(spark, fact_path)
    # Both counts come from the files' footers.
    rows_at_most = arriving.count() + (merged_fact(spark, lake).count() if buckets else 0)
    enough = 1 << max(0, math.ceil(math.log2(max(1, rows_at_most / bucket_rows))))
    if grown := not buckets or enough >= 4 * buckets:
        buckets, current_touched = enough, current
    else:
        changed = [r[0] for r in touched.select(_bucket(buckets)).distinct().collect()]
        current_touched = current.where(_bucket(buckets).isin(changed))
    current_dates = sorted(r[PARTITION_COLUMN] for r in current_touched.select(PARTITION_COLUMN).distinct().collect())

    rows = episodes.where(F.col(PARTITION_COLUMN).isin(current_dates)).join(
        current_touched, ["series_id", PARTITION_COLUMN], "left_semi"
    )
    merged = typed_columns(rows).select(*FACT_COLUMNS).withColumn("series_bucket", _bucket(buckets))
    (
        merged.write.mode("overwrite").option("partitionOverwriteMode", "static" if grown else "dynamic")
        .partitionBy("series_bucket").parquet(fact_path)
    )

    fact = merged_fact(spark, lake)
    kept_actors = actors.join(current, ["series_id", PARTITION_COLUMN], "left_semi")
    paths = {"fact_episodes": fact_path}
    paths.update(write_dimensions(build_dimensions(fact, kept_actors), root))
    return paths


def merged_fact(spark: SparkSession, lake: str) -> DataFrame:
    return read_fact(spark, table_path(merged_root(lake), "fact_episodes")).select(*FACT_COLUMNS)
