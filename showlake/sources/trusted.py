"""Trusted zone: Parquet partitioned by ``processing_date``.

Writes replace rather than append: a day's snapshot is replaced as a unit, so running a
day twice, or again after an interrupted attempt, leaves exactly one copy. Spark's
commit protocol stages files under hidden folders, so readers never see a half-written
attempt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from showlake.operators.snapshots import as_date
from showlake.schemas import DATE, PARTITION_COLUMN, RAW_SCHEMAS


def partition_path(path: str, processing_date: dt.date | str) -> str:
    return f"{path.rstrip('/')}/{PARTITION_COLUMN}={as_date(processing_date).isoformat()}"


def write_trusted_day(df: DataFrame, path: str, processing_date: dt.date | str) -> str:
    """Replace one date's partition with ``df`` (which lacks the partition column).

    The partition folder is overwritten directly, so an empty ``df`` leaves the date
    empty instead of keeping the previous attempt's rows.
    """
    target = partition_path(path, processing_date)
    df.drop(PARTITION_COLUMN).write.mode("overwrite").parquet(target)
    return target


def write_trusted(
    df: DataFrame, path: str, replace_partitions: bool = True, cluster_by: list[str] | None = None
) -> str:
    """Write rows carrying ``processing_date``, partitioned by it.

    With ``replace_partitions`` (the default) only the dates present in ``df`` are
    replaced (dynamic partition overwrite) and every other date is kept; otherwise rows
    are appended, which duplicates a date that is written twice.

    ``cluster_by`` range-partitions the rows on the date followed by these columns
    first, so each task writes files for one or two dates instead of every task writing
    a file per date; with fine-grained columns even a date dominated by one series is
    spread over many tasks.
    """
    if cluster_by:
        df = df.repartitionByRange(F.col(PARTITION_COLUMN), *[F.col(c) for c in cluster_by])
    writer = df.write.partitionBy(PARTITION_COLUMN)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)
    return path


def read_trusted(
    spark: SparkSession, path: str, processing_date: dt.date | str | None = None
) -> DataFrame:
    """All snapshots, or one date; the date filter prunes partitions before any file is opened.

    Tables named after a raw table have its declared schema, also when no date has rows.
    """
    reader = spark.read.option("basePath", path)
    declared = RAW_SCHEMAS.get(path.rstrip("/").rsplit("/", 1)[-1])
    if declared is not None:
        reader = reader.schema(StructType([*declared.fields, StructField(PARTITION_COLUMN, DATE)]))
    df = reader.parquet(path)
    if processing_date is not None:
        df = df.where(F.col(PARTITION_COLUMN) == F.lit(as_date(processing_date)))
    return df
