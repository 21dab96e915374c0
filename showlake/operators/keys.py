"""Dense, gapless ids in value order, computed without a single-partition sort.

``dense_rank().over(Window.orderBy(c))`` moves every row through one task. Here Spark
range-partitions and sorts the distinct values, numbers them inside each partition and
shifts each partition by the sizes of the ones before it. Only the table of partition
sizes is ordered globally. The ids do not depend on where the partitions are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the partition above these bits, the row below.
ROW_BITS = 33


def dense_ids(values: DataFrame, column: str, id_column: str, ranges: int | None = None) -> DataFrame:
    """One row per distinct ``column`` value (null included) with a 1-based dense id.

    Ids follow ascending binary string order with null first. ``ranges`` overrides the
    number of partitions, which is the session's shuffle width otherwise.
    """
    first = F.col(column).asc_nulls_first()
    distinct = values.select(column).distinct()
    parts = distinct.repartitionByRange(ranges, first) if ranges else distinct.repartitionByRange(first)
    # Checkpointed, so that every later step sees the same partitions.
    placed = parts.sortWithinPartitions(first).withColumn("_place", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = placed.select(
        column,
        F.shiftright("_place", ROW_BITS).alias("_range"),
        F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1)).alias("_row"),
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the only globally ordered step, and safe to broadcast.
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return numbered.join(F.broadcast(offsets), "_range").select(
        column, (F.col("_offset") + F.col("_row") + 1).cast("int").alias(id_column)
    )


def competition_ranks(values: DataFrame, column: str, rank_column: str, ranges: int | None = None) -> DataFrame:
    """One row per distinct ``column`` value with its rank: 1 plus the number of rows with a greater value.

    Rows are counted by value first, so a very frequent value is one row in its range.
    """
    greatest = F.col(column).desc()
    counted = values.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    parts = counted.repartitionByRange(ranges, greatest) if ranges else counted.repartitionByRange(greatest)
    placed = parts.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.sum("_rows").alias("_size"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    greater = Window.partitionBy("_range").orderBy(greatest).rowsBetween(Window.unboundedPreceding, -1)
    within = placed.withColumn("_greater", F.coalesce(F.sum("_rows").over(greater), F.lit(0)))
    return within.join(F.broadcast(offsets), "_range").select(
        column, (F.col("_offset") + F.col("_greater") + 1).alias(rank_column)
    )
