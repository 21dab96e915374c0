"""SQL access: the star's tables and the consolidated view under fixed names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showlake.operators.star import full_view
from showlake.schemas import FULL_VIEW_NAME, STAR_NAMES


def register_views(spark: SparkSession, star: dict[str, DataFrame]) -> list[str]:
    """Register the six star tables and ``full_view`` as temporary views, replacing old ones."""
    for name in STAR_NAMES:
        star[name].createOrReplaceTempView(name)
    view = full_view({name: spark.table(name) for name in STAR_NAMES})
    view.createOrReplaceTempView(FULL_VIEW_NAME)
    return [*STAR_NAMES, FULL_VIEW_NAME]
