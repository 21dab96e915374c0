"""Refined zone: the fact partitioned by ``processing_date`` and five plain dimensions.

Every write replaces its table whole (static overwrite), so a rerun never leaves
partitions of an earlier refine date behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showlake.schemas import DIMENSION_NAMES, FACT_EPISODES, PARTITION_COLUMN


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_fact(df: DataFrame, path: str) -> str:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
    return path


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact table; with its declared schema, as a fact without rows has no files."""
    return spark.read.schema(FACT_EPISODES).parquet(path)


def write_dimensions(dims: dict[str, DataFrame], root: str) -> dict[str, str]:
    paths = {}
    for name, rows in dims.items():
        path = table_path(root, name)
        rows.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def write_star(star: dict[str, DataFrame], root: str) -> dict[str, str]:
    paths = {"fact_episodes": write_fact(star["fact_episodes"], table_path(root, "fact_episodes"))}
    paths.update(write_dimensions({k: v for k, v in star.items() if k != "fact_episodes"}, root))
    return paths


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    star = {"fact_episodes": read_fact(spark, table_path(root, "fact_episodes"))}
    return star | {name: spark.read.parquet(table_path(root, name)) for name in DIMENSION_NAMES}
