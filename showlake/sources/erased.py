"""The people whom a lake must leave out, kept as digests of their names beside its zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showlake.operators.people import name_digests
from showlake.sources.files import names_in

TABLE = "erased_people"


def digests_of(spark: SparkSession, names: list[str | None]) -> DataFrame:
    return name_digests(spark.createDataFrame([(n,) for n in names], "name string")).select("digest").distinct()


def add_erased(spark: SparkSession, lake: str, names: list[str | None]) -> None:
    digests_of(spark, names).write.mode("append").parquet(f"{lake.rstrip('/')}/{TABLE}")


def read_erased(spark: SparkSession, lake: str) -> DataFrame | None:
    """Digests of the erased people, or None for a lake from which nobody was erased."""
    if TABLE not in names_in(spark, lake):
        return None
    return spark.read.schema("digest string").parquet(f"{lake.rstrip('/')}/{TABLE}")
