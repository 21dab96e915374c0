"""Raw zone: JSON Lines under ``<root>/YYYY/MM/DD/<table>/``, one folder per table and day.

Null fields are written explicitly and text is kept byte for byte, so what reads back
equals what was written. A day's folder is replaced as a whole on rewrite, which makes
reruns of a day idempotent. Readers accept JSON Lines and files holding one JSON array.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showlake.operators.snapshots import as_date
from showlake.schemas import RAW_SCHEMAS

JSON_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8"}
#: For whole histories: each row repeats the names of all fields, and the fastest level saves most of that.
COMPRESSED = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def raw_day_path(root: str, table: str, run_date: dt.date | str) -> str:
    d = as_date(run_date)
    return f"{root.rstrip('/')}/{d.year:04d}/{d.month:02d}/{d.day:02d}/{table}"


def write_raw_json(
    df: DataFrame, root: str, table: str, run_date: dt.date | str, options: dict[str, str] | None = None
) -> str:
    """Write one day of a raw table, replacing that day's folder; returns the folder.

    ``options`` are further ones of Spark's JSON writer, such as ``compression``.
    """
    path = raw_day_path(root, table, run_date)
    cols = [f.name for f in RAW_SCHEMAS[table].fields] if table in RAW_SCHEMAS else df.columns
    df.select(*cols).write.mode("overwrite").options(**JSON_OPTIONS, **(options or {})).json(path)
    return path


def write_raw_days(df: DataFrame, root: str, table: str, run_dates: list[dt.date], threads: int = 8) -> None:
    """Write many days of a raw table from rows carrying ``run_date``; every day gets its folder.

    One job writes the rows of all new days to a staging folder under ``root``, a subfolder
    for each day; what a killed run left there is replaced. The days get their folders by a
    rename, so a first load needs no more jobs for more days. Days written before are
    replaced straight from ``df``, a job each: callers should persist it. Files are compressed
    with gzip, which Spark's readers undo.
    """
    spark, schema = df.sparkSession, RAW_SCHEMAS[table]
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    staging = f"{root.rstrip('/')}/_staging-{table}"
    files = hadoop.Path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    earlier = {d for d in run_dates if files.exists(hadoop.Path(raw_day_path(root, table, d)))}

    def place(run_date: dt.date) -> None:
        source = hadoop.Path(f"{staging}/run_date={run_date.isoformat()}")
        target = hadoop.Path(raw_day_path(root, table, run_date))
        if run_date in earlier:
            write_raw_json(df.where(F.col("run_date") == F.lit(run_date)), root, table, run_date, COMPRESSED)
        elif files.exists(source):
            files.mkdirs(target.getParent())
            if not files.rename(source, target):
                raise OSError(f"could not move {source} to {target}")
        else:
            files.mkdirs(target)

    try:
        if new := [d for d in run_dates if d not in earlier]:
            df.where(F.col("run_date").isin(new)).select(*schema.fieldNames(), "run_date").write.mode("overwrite").option(
                "partitionOverwriteMode", "static").partitionBy("run_date").options(**JSON_OPTIONS, **COMPRESSED).json(staging)
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            list(pool.map(place, run_dates))
    finally:
        files.delete(hadoop.Path(staging), True)


def read_raw_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None, arrays: bool = False
) -> DataFrame:
    """Read raw JSON: JSON Lines, or one JSON array per line.

    ``arrays`` reads files that hold one JSON array over any number of lines. Such files
    cannot be split between tasks.

    With a schema (a ``StructType`` or a raw table name) columns get the declared types
    and malformed records fail the read; without one the schema is inferred.
    """
    reader = spark.read
    if isinstance(schema, str):
        schema = RAW_SCHEMAS[schema]
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return reader.option("multiLine", arrays).json(path)
