"""Checks on the landing and extraction: lateness, unmatched documents, snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showlake.functions.columns import utc_date

EPISODE_RUN_KEY = ["series_id", "season", "episode_number", "run_date"]


def landing_report(docs: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Per run date: rows received, distinct documents, late documents and the longest delay.

    ``docs`` are the raw landed rows, repeats included. A document is late when it
    landed on a later UTC calendar day than its run date. Copies of one document share
    its key, so distinct documents are counted on the key.
    """
    late = utc_date("landed_at") > F.col("run_date")
    doc = F.struct(*keys)
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return docs.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(doc).alias("documents"),
        F.count_distinct(F.when(late, doc)).alias("late"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def unmatched_episode_documents(episodes: DataFrame, details: DataFrame) -> DataFrame:
    """Listed episodes without a detail document ('missing') and detail documents of
    episodes no regular season lists ('unlisted'), keyed by episode and run date."""
    listed = episodes.select(*EPISODE_RUN_KEY, F.lit(1).alias("listed"), F.lit(0).alias("detailed"))
    detailed = details.select(
        "series_id", F.col("season_number").alias("season"), "episode_number", "run_date",
        F.lit(0).alias("listed"), F.lit(1).alias("detailed"),
    )
    # One grouping of both sides keeps no rows to be sorted or joined. Keys with a null match nothing.
    met = listed.unionByName(detailed).groupBy(*EPISODE_RUN_KEY).agg(
        F.sum("listed").cast("int").alias("listed"), F.max("detailed").alias("detailed"))
    unknown = F.concat(*(F.col(c).cast("string") for c in EPISODE_RUN_KEY)).isNull()
    missing = F.when(unknown | (F.col("detailed") == 0), F.col("listed")).otherwise(0)
    unlisted = F.when(unknown | (F.col("listed") == 0), F.col("detailed")).otherwise(0)
    reasons = F.concat(F.array_repeat(F.lit("missing"), missing), F.array_repeat(F.lit("unlisted"), unlisted))
    return met.select(*EPISODE_RUN_KEY, F.explode(reasons).alias("reason"))


def series_snapshot_history(series: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per series: run dates fetched, and the snapshot the refined star keeps."""
    runs = series.groupBy("series_id").agg(
        F.count_distinct("run_date").alias("runs"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
    )
    per_day = episodes.groupBy("series_id", "run_date").agg(F.count(F.lit(1)).alias("n"))
    kept = per_day.groupBy("series_id").agg(F.max(F.struct("run_date", "n")).alias("_k")).select(
        "series_id", F.col("_k.run_date").alias("kept_run_date"), F.col("_k.n").alias("kept_episodes")
    )
    return runs.join(kept, "series_id", "left").select(
        "series_id", "runs", "first_run_date", "last_run_date", "kept_run_date",
        F.coalesce("kept_episodes", F.lit(0)).cast("long").alias("kept_episodes"),
    )


def snapshot_vote_growth(episodes: DataFrame) -> DataFrame:
    """Votes and rating gained by each episode since the previous snapshot listing it.

    The window is per episode, so its partitions hold one row per run date.
    """
    w = Window.partitionBy("series_id", "season", "episode_number").orderBy("run_date")
    prev = episodes.select(
        *EPISODE_RUN_KEY,
        "vote_count",
        "vote_average",
        F.lag("run_date").over(w).alias("prev_run_date"),
        F.lag("vote_count").over(w).alias("_prev_votes"),
        F.lag("vote_average").over(w).alias("_prev_rating"),
    )
    return prev.where(F.col("prev_run_date").isNotNull()).select(
        *EPISODE_RUN_KEY,
        "prev_run_date",
        (F.col("vote_count") - F.col("_prev_votes")).alias("vote_gain"),
        (F.col("vote_average") - F.col("_prev_rating")).alias("rating_change"),
    )


def missing_seasons(series: DataFrame, seasons: DataFrame, latest: DataFrame) -> DataFrame:
    """Ranges of seasons that a series reported on a run date but that were not fetched.

    A series document reporting n seasons expects 1 to n. The fetched numbers are put in
    order and the gaps between neighbours returned, so the work follows the documents and
    not n. ``latest`` has each series' kept run date, whose gaps are also gaps of the star.
    """
    expected = series.where("number_of_seasons >= 1").select("series_id", "run_date", "number_of_seasons").distinct()
    run = ["series_id", "run_date"]
    fetched = seasons.select(*run, "season_number").distinct().join(expected, run).where(
        "season_number between 1 and number_of_seasons"
    )
    # Each row closes the gap in front of it; a last one without season closes the run.
    ends = fetched.select(*run, "season_number", (F.col("season_number") - 1).alias("last_season")).unionByName(
        expected.select(*run, F.lit(None).cast("bigint").alias("season_number"), F.col("number_of_seasons").alias("last_season"))
    )
    in_order = Window.partitionBy(*run).orderBy("last_season", F.col("season_number").asc_nulls_last())
    before = F.coalesce(F.lag("season_number").over(in_order), F.lit(0).cast("bigint"))
    gaps = ends.withColumn("_before", before).where("last_season > _before")
    kept = latest.select(*run, F.lit(True).alias("_kept"))
    return gaps.join(kept, run, "left").select(
        *run, (F.col("_before") + 1).alias("first_season"), "last_season", F.coalesce("_kept", F.lit(False)).alias("in_star")
    )
