"""Versions of slowly changing values, from repeated snapshots of the same things."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showlake.functions.columns import strict_date
from showlake.schemas import RAW_EPISODE_KEY


def versions(snapshots: DataFrame, key: list[str], date: str, values: list[str]) -> DataFrame:
    """One row for each longest unbroken stretch of a key's snapshots with equal ``values``.

    ``snapshots`` has one row for each key and date. Nulls equal each other. A value that
    returns after a change opens a new version. ``valid_to`` is the next version's
    ``valid_from``, null for the latest. A window never holds more than one key's
    snapshots, and all steps share one shuffle by key.
    """
    in_order = Window.partitionBy(*key).orderBy(date)
    value = F.struct(*values)
    before = F.lag(value).over(in_order)
    numbered = snapshots.select(*key, date, *values, F.when(value.eqNullSafe(before), 0).otherwise(1).alias("_new")).withColumn(
        "_version", F.sum("_new").over(in_order)
    )
    found = numbered.groupBy(*key, "_version").agg(
        F.min(date).alias("valid_from"), F.min_by(value, date).alias("_value"), F.count(F.lit(1)).alias("snapshots")
    )
    return found.select(
        *key, "valid_from", F.lead("valid_from").over(Window.partitionBy(*key).orderBy("_version")).alias("valid_to"),
        "_value.*", "snapshots",
    )


def episode_versions(episodes: DataFrame) -> DataFrame:
    """Every episode's titles and air dates over time, from trusted rows of all snapshots."""
    dated = episodes.select(*RAW_EPISODE_KEY, "processing_date", "title", strict_date("air_date").alias("air_date"))
    return versions(dated, RAW_EPISODE_KEY, "processing_date", ["title", "air_date"])


#: What a snapshot tells about an episode, besides its key.
EPISODE_VALUES = ["title", "vote_average", "vote_count", "air_date", "directors", "total_season_vote_count"]


def episode_changes(episodes: DataFrame) -> DataFrame:
    """What each snapshot of a series adds, changes or removes, from trusted rows of all snapshots.

    A snapshot is compared with the series' previous one that lists episodes, the first with
    nothing. Values are the newer snapshot's, null for a removed episode. Nulls equal each
    other. Applying the rows in order of ``changed_on`` rebuilds the newest snapshot.
    """
    date, key = "processing_date", RAW_EPISODE_KEY
    of_series = Window.partitionBy("series_id").orderBy(date)
    # One row per series and run date; windows over them stay small.
    calendar = episodes.select("series_id", date).distinct().select(
        "series_id", date, F.lag(date).over(of_series).alias("_previous"), F.lead(date).over(of_series).alias("_next")
    )
    of_episode = Window.partitionBy(*key).orderBy(date)
    value = F.struct(*EPISODE_VALUES)
    compared = episodes.join(calendar, ["series_id", date]).select(
        *key, date, "_previous", "_next", value.alias("_value"), F.lag(date).over(of_episode).alias("_seen"),
        F.lag(value).over(of_episode).alias("_before"), F.lead(date).over(of_episode).alias("_seen_next"),
    )
    is_new = F.col("_seen").isNull() | (F.col("_seen") != F.col("_previous"))
    arrived = F.when(is_new, "added").when(~F.col("_value").eqNullSafe(F.col("_before")), "changed")
    removed = F.when(F.col("_next").isNotNull() & ~F.col("_next").eqNullSafe(F.col("_seen_next")), "removed")
    nothing = F.when(F.lit(False), F.col("_value"))
    change = lambda day, name, new: F.struct(F.col(day).alias("changed_on"), name.alias("change"), new.alias("_new"))
    found = F.filter(F.array(change(date, arrived, F.col("_value")), change("_next", removed, nothing)), lambda c: c["change"].isNotNull())
    return compared.select(*key, F.inline(found)).select(*key, "changed_on", "change", "_new.*")
