"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlake.llm.staging import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Each round gives a node the smallest label around it, then the label of that label,
    so chains shorten by half and stars end after two rounds. Work and data stay in
    proportion to the links; nothing but a count comes to Spark's driver.
    """
    pairs = links.select("a", "b").where("a != b")
    both = stored(pairs.union(pairs.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("component", "near").alias("next"), "component")
        over = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        new = stored(lower.join(over, "next").select("node", F.least("next", "beyond").alias("next"), "component"), "labels")
        settled = new.where("next != component").isEmpty()
        labels = new.select("node", F.col("next").alias("component"))
        if settled:
            return labels
