"""Tables kept in the cluster's shared folder between steps, and joins on uneven keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlake.session import new_work_dir

#: Rows of one key that a task should get at most, about.
PIECE = 50_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step's rows once, so that later steps and lost executors do not repeat it."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if the table has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_ids(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose doc_id, which may be null, occurs in ``wanted``."""
    ids = wanted.select(F.col("doc_id").alias("_wanted")).distinct()
    return documents.join(ids, documents["doc_id"].eqNullSafe(ids["_wanted"]), "left_semi")


def spread_join(rows: DataFrame, groups: DataFrame, key: str, size: str, row_id: str, piece: int = PIECE) -> DataFrame:
    """Inner join of rows with their groups, large groups dealt out to several tasks.

    ``groups`` has one row for each key, with the number of its rows in ``size``. Of the
    keys with more than ``piece`` rows there can be only ``rows / piece``, so their list
    is small against the data and is sent to all tasks.
    """
    large = groups.where(F.col(size) > piece).select(key, F.expr(f"{size} div {piece} + 1").alias("_parts"))
    dealt = rows.join(F.broadcast(large), key, "left").withColumn(
        "_part", F.pmod(F.xxhash64(row_id), F.coalesce("_parts", F.lit(1)))
    )
    copies = groups.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"{size} div {piece}"))))
    return dealt.join(copies, [key, "_part"]).drop("_part", "_parts")
