"""Files of the lake through Hadoop's file systems, wherever the lake is stored."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as its object."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    files, path = hadoop_path(spark, folder)
    return [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
