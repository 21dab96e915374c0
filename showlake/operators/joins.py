"""Joins on keys of which one value holds a large part of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that share the rows of a frequent value.
PARTS = 1024


def spread_lookup(rows: DataFrame, table: DataFrame, key: str, frequent: Column, spread_by: list[str]) -> DataFrame:
    """Left join of ``rows`` with ``table`` on ``key``, for a frequent value that has no match.

    Rows for which ``frequent`` holds get nulls. A plain left join would send them all to
    one task; here a hash of the columns ``spread_by`` deals them out. ``table`` must not
    have the frequent value.
    """
    part = F.when(frequent, F.pmod(F.xxhash64(*spread_by), F.lit(PARTS)) + 1).otherwise(F.lit(0).cast("bigint"))
    # A hash of the value as second key: Spark would take a constant on one side out of the keys.
    found = table.withColumn("_same", F.xxhash64(key, F.lit(0).cast("bigint"))).withColumnRenamed(key, "_key")
    same = (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_same"))
    return rows.withColumn("_part", F.xxhash64(key, part)).join(found, same, "left").drop("_part", "_key", "_same")
