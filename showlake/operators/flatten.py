"""Extraction: nested API documents to the raw episodes and actors tables.

Every operator here is set-based over all run dates at once: the run date is part of
every key, so one plan extracts any number of days, and a single day is the same
plan behind a pushed-down ``run_date`` filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showlake.functions.columns import director_names, join_names

DETAIL_KEY = ["series_id", "season", "episode_number", "run_date"]


def regular_seasons(seasons: DataFrame, series: DataFrame) -> DataFrame:
    """Season documents numbered 1..number_of_seasons of the same series and run date.

    Specials (season 0), announced seasons above the count, and seasons whose series
    document is missing or has a null or zero count drop out. The series side is one
    row per series and day, small enough for Spark to broadcast when its size allows.
    """
    s, c = seasons.alias("s"), series.select("series_id", "run_date", "number_of_seasons").alias("c")
    cond = (
        (F.col("s.series_id") == F.col("c.series_id"))
        & (F.col("s.run_date") == F.col("c.run_date"))
        & F.col("s.season_number").between(F.lit(1), F.col("c.number_of_seasons"))
    )
    return s.join(c, cond, "left_semi").select("series_id", "season_number", "run_date", "episodes")


def season_total(episodes: Column | str) -> Column:
    """Sum of the non-null vote counts of one season document's episode list.

    Null when no episode has a count. Computed inside the row, so putting the
    season total on each episode needs neither a shuffle nor a window.
    """
    e = F.col(episodes) if isinstance(episodes, str) else episodes
    votes = F.filter(F.transform(e, lambda x: x["vote_count"]), lambda v: v.isNotNull())
    return F.when(F.size(votes) > 0, F.aggregate(votes, F.lit(0).cast("long"), lambda acc, v: acc + v))


def season_vote_totals(regular: DataFrame) -> DataFrame:
    """One row per regular season document listing at least one episode."""
    return regular.where(F.size("episodes") > 0).select(
        "series_id",
        F.col("season_number").alias("season"),
        "run_date",
        season_total("episodes").alias("total_vote_count"),
        F.size("episodes").cast("long").alias("episode_count"),
    )


def flatten_episodes(regular: DataFrame, with_season_totals: bool = False) -> DataFrame:
    """One row per listed episode, values taken from the season payload.

    ``with_season_totals`` adds ``total_season_vote_count``, the season document's vote
    sum, which every episode of that document carries.
    """
    # Added before the lists are taken apart, so that each list is summed once.
    totals = {"total_season_vote_count": season_total("episodes")} if with_season_totals else {}
    exploded = regular.withColumns(totals).select(
        "series_id",
        F.col("season_number").alias("season"),
        "run_date",
        *totals,
        F.explode("episodes").alias("e"),
    )
    cols = [
        "series_id",
        "season",
        F.col("e.episode_number").alias("episode_number"),
        "run_date",
        F.col("e.name").alias("title"),
        F.col("e.vote_average").alias("vote_average"),
        F.col("e.vote_count").alias("vote_count"),
        F.col("e.air_date").alias("air_date"),
    ]
    if with_season_totals:
        cols.append("total_season_vote_count")
    return exploded.select(*cols)


def attach_season_totals(regular: DataFrame) -> DataFrame:
    """Listed episodes, each with its season document's vote total."""
    return flatten_episodes(regular, with_season_totals=True)


def crew_director_names(details: DataFrame) -> DataFrame:
    """Each episode document's director credits, in order, repeats and null names kept."""
    return details.select(
        "series_id", "season_number", "episode_number", "run_date",
        director_names("crew").alias("director_names"),
    )


def flatten_guest_stars(details: DataFrame) -> DataFrame:
    """One row per guest credit of each episode document; no guests, no row."""
    return details.select(
        "series_id",
        F.col("season_number").alias("season"),
        "episode_number",
        "run_date",
        F.inline("guest_stars"),
    ).select(*DETAIL_KEY, F.col("name").alias("actor"), "character")


def _details_by_episode(details: DataFrame) -> DataFrame:
    return details.withColumnRenamed("season_number", "season")


def attach_episode_details(episodes: DataFrame, details: DataFrame) -> DataFrame:
    """Each listed episode with the crew and guest lists of its detail document.

    A left join: an episode whose detail document is missing keeps its row with null
    lists; detail documents of unlisted episodes are ignored.
    """
    d = _details_by_episode(details).select(*DETAIL_KEY, "crew", "guest_stars")
    return episodes.join(d, DETAIL_KEY, "left")


def slim_details(details: DataFrame) -> DataFrame:
    """Reduce detail documents to what the raw tables keep, before they are shuffled.

    The crew list becomes its directors text on the map side, so the join moves one
    string per episode instead of the whole crew. Guests keep their name and character.
    """
    return _details_by_episode(details).select(
        *DETAIL_KEY,
        join_names(director_names("crew")).alias("directors"),
        F.arrays_zip("guest_stars.name", "guest_stars.character").alias("guest_stars"),
    )


def extract(episodes: DataFrame, details: DataFrame) -> DataFrame:
    """Listed episodes joined to their slimmed detail documents (one row per episode).

    ``episodes`` must carry ``total_season_vote_count`` (see :func:`flatten_episodes`).
    ``details`` may still hold landed repeats: they are slimmed first and deduplicated
    on the join key afterwards, so the shuffle moves directors text instead of crew
    lists, and the join reuses the deduplication's partitioning and order. They are dealt
    out before that, as copies seldom meet earlier: the lists are then sorted only once.
    The result feeds both raw tables, so callers that write both should persist it.
    """
    slim = slim_details(details).repartition(*DETAIL_KEY).dropDuplicates(DETAIL_KEY)
    joined = episodes.join(slim, DETAIL_KEY, "left")
    return joined.withColumn("directors", F.coalesce("directors", F.lit("")))


def extract_by_date(regular: DataFrame, details: DataFrame, shares: int = 1) -> DataFrame:
    """:func:`extract` for writers of dated folders: a run date's rows are in ``shares`` tasks at most.

    ``regular`` are regular season documents, which may repeat as ``details`` may. Both go
    to the task of their run date and series, where episodes find their details. So each
    document is moved once, and the result needs no clustering before it is written.

    One sort by episode does the rest: details come first, then the lists' entries by
    document and place, so that an entry of a repeated document follows its equal.
    """
    # Details without a number belong to no episode.
    slim = slim_details(details).where(F.col("episode_number").isNotNull())
    seasons = regular.select(
        "series_id", F.col("season_number").alias("season"), "run_date", "episodes",
        season_total("episodes").alias("total_season_vote_count"),
    ).where(F.size("episodes") > 0)
    documents = seasons.unionByName(
        slim.select(*DETAIL_KEY, F.struct("directors", "guest_stars").alias("detail")), allowMissingColumns=True
    )
    dealt = documents.withColumn("_share", F.pmod(F.xxhash64("series_id"), F.lit(shares))).repartition("run_date", "_share")
    rows = dealt.select(
        "series_id", "season", "run_date", "_share", "total_season_vote_count", "detail",
        F.col("episode_number").alias("_number"), F.when(F.col("episodes").isNotNull(), F.xxhash64("episodes")).alias("_list"),
        F.posexplode_outer("episodes").alias("_place", "e"),
    ).withColumn("episode_number", F.coalesce("_number", "e.episode_number"))
    by_place = Window.partitionBy(*DETAIL_KEY, "_share").orderBy("_list", "_place")
    entry = F.struct("_list", "_place")
    found = rows.select(
        "*", F.first("detail", ignorenulls=True).over(by_place).alias("_found"),
        F.lag(entry).over(by_place).eqNullSafe(entry).alias("_repeated"),
    )
    return found.where(F.col("_list").isNotNull() & ~F.col("_repeated")).select(
        *DETAIL_KEY, F.col("e.name").alias("title"), "e.vote_average", "e.vote_count", "e.air_date",
        "total_season_vote_count", F.coalesce("_found.directors", F.lit("")).alias("directors"), "_found.guest_stars",
    )


def raw_episode_rows(extracted: DataFrame) -> DataFrame:
    """The raw episodes table (plus run_date) from :func:`extract` output."""
    return extracted.select(
        "series_id", "season", "episode_number", "run_date", "title", "vote_average",
        "vote_count", "air_date", "directors", "total_season_vote_count",
    )


def raw_actor_rows(extracted: DataFrame) -> DataFrame:
    """The raw actors table (plus run_date): one row per guest credit of a listed episode."""
    return extracted.select(*DETAIL_KEY, F.inline("guest_stars")).select(
        *DETAIL_KEY, F.col("name").alias("actor"), "character"
    )


def episode_directors_text(extracted: DataFrame) -> DataFrame:
    """Each listed episode's directors text (the ``join_names`` view of the extraction)."""
    return extracted.select(*DETAIL_KEY, "directors")
