"""The refined star: typed episode fact, five dimensions and the consolidated view.

The dimensions are derived from the same kept snapshot as the fact. Directors and
dates are deliberately built the way the dashboard has always seen them: director
tokens are untrimmed comma pieces, and the view looks the whole directors text up in
that dimension, so co-directed episodes find no director. Analyses that need correct
director credit use :func:`episode_directors` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlake.functions.columns import (
    clean_name_tokens,
    date_key,
    episode_label,
    split_names,
    strict_date,
    to_int_or_null,
)
from showlake.operators.joins import spread_lookup
from showlake.operators.keys import dense_ids
from showlake.operators.snapshots import as_date
from showlake.schemas import EPISODE_KEY, SEASON_KEY


def typed_columns(episodes: DataFrame) -> DataFrame:
    """Cast extracted episode values to the star's types; misfits become null, never errors.

    Works on raw or trusted episode rows; any columns besides the cast ones pass through.
    """
    casts = {
        "season_id": to_int_or_null("season"),
        "episode_number": to_int_or_null("episode_number"),
        "vote_count": to_int_or_null("vote_count"),
        "air_date": strict_date("air_date"),
    }
    if "total_season_vote_count" in episodes.columns:
        casts["total_season_vote_count"] = to_int_or_null("total_season_vote_count")
    out = episodes.withColumns(casts)
    cols = ["series_id", "season_id"] + [c for c in out.columns if c not in ("series_id", "season_id", "season")]
    return out.select(*cols)


FACT_COLUMNS = [
    "series_id", "season_id", "episode_number", "title", "vote_average", "vote_count",
    "air_date", "directors", "total_season_vote_count", "processing_date",
]


def rejected_values(episodes: DataFrame) -> DataFrame:
    """Stored values that :func:`typed_columns` turns into nulls, a row for each value.

    ``episodes`` are trusted rows. The value is kept as text, exactly as it is stored.
    """
    numbers = ["season", "episode_number", "vote_count", "total_season_vote_count"]
    typed = {c: to_int_or_null(c) for c in numbers} | {"air_date": strict_date("air_date")}
    lost = [
        F.when(F.col(c).isNotNull() & value.isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        for c, value in typed.items()
    ]
    rows = episodes.select(
        "series_id", "season", "episode_number", "processing_date",
        F.explode(F.filter(F.array(*lost), lambda v: v.isNotNull())).alias("lost"),
    )
    return rows.select("series_id", "season", "episode_number", "processing_date", "lost.*")


def fact_episodes(episodes: DataFrame, refine_date: dt.date | str | Column) -> DataFrame:
    """Typed fact rows stamped with the refine date; one row per input row, no dedup.

    ``refine_date`` may be a date or a date-valued Column, such as a scalar subquery.
    """
    stamp = refine_date.cast("date") if isinstance(refine_date, Column) else F.lit(as_date(refine_date))
    typed = typed_columns(episodes.drop("processing_date", "run_date"))
    return typed.withColumn("processing_date", stamp).select(*FACT_COLUMNS)


def dim_seasons(fact: DataFrame) -> DataFrame:
    return fact.select(
        "series_id", "season_id", F.col("season_id").alias("season"),
        F.col("total_season_vote_count").alias("total_vote_count"),
    ).distinct()


def dim_series(series: DataFrame, latest: DataFrame) -> DataFrame:
    """Name, status and original language of each series, from the fetch of its kept snapshot.

    ``series`` are landed series documents, ``latest`` each series' kept run date.
    """
    kept = series.join(latest, ["series_id", "run_date"], "left_semi")
    return kept.select("series_id", "name", "status", "original_language").distinct()


def dim_episodes(fact: DataFrame) -> DataFrame:
    return fact.select(*EPISODE_KEY, "title", "air_date").distinct()


def actor_ids(actors: DataFrame) -> DataFrame:
    """Catalogue-wide actor ids: dense rank of the actor name, null first."""
    return dense_ids(actors, "actor", "actor_id")


def cast_credits(actors: DataFrame) -> DataFrame:
    """Distinct guest credits."""
    return actors.select(
        "series_id",
        to_int_or_null("season").alias("season"),
        to_int_or_null("episode_number").alias("episode_number"),
        "actor",
        "character",
    ).distinct()


def dim_cast(actors: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Distinct guest credits, each with its catalogue-wide actor id.

    The ids come from the distinct credits, which have the same names as all rows. Credits
    of a null actor take the null row's id (always 1, since nulls rank first) without a
    match, and are dealt out to several tasks.
    """
    credits = cast_credits(actors)
    if ids is None:
        ids = actor_ids(credits)
    named = ids.where(F.col("actor").isNotNull())
    joined = spread_lookup(credits, named, "actor", F.col("actor").isNull(), ["series_id", "season", "episode_number"])
    return joined.select(
        "series_id", "season", "episode_number", "actor", "character",
        F.coalesce(F.col("actor_id"), F.when(F.col("actor").isNull(), F.lit(1))).cast("int").alias("actor_id"),
    )


def explode_directors(fact: DataFrame) -> DataFrame:
    """One row per untrimmed comma token of each episode's directors text."""
    return fact.select(*EPISODE_KEY, F.explode(split_names("directors")).alias("director"))


def split_names_frame(fact: DataFrame) -> DataFrame:
    return fact.select(*EPISODE_KEY, split_names("directors").alias("names"))


def director_ids(fact: DataFrame) -> DataFrame:
    """Dense ids of the untrimmed director tokens in binary order."""
    return dense_ids(explode_directors(fact), "director", "director_id")


def dim_directors(fact: DataFrame) -> DataFrame:
    ids = director_ids(fact)
    return ids.select("director_id", F.col("director").alias("director_name"))


def dim_dates(fact: DataFrame) -> DataFrame:
    """Each air date that occurs, with its key and parts; null dates give one all-null row."""
    d = F.col("air_date")
    return fact.select(d.alias("date")).distinct().select(
        date_key("date").alias("date_id"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


def director_credits(fact: DataFrame) -> DataFrame:
    """Clean director credits carrying the episode's rating: trimmed, non-empty, once per episode."""
    return fact.select(
        *EPISODE_KEY, "vote_average", "air_date", F.explode(clean_name_tokens("directors")).alias("director_name")
    )


def episode_directors(fact: DataFrame) -> DataFrame:
    """The episode-to-director bridge, keyed by name."""
    return director_credits(fact).select(*EPISODE_KEY, "director_name")


def build_dimensions(fact: DataFrame, actors: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_seasons": dim_seasons(fact),
        "dim_episodes": dim_episodes(fact),
        "dim_cast": dim_cast(actors),
        "dim_directors": dim_directors(fact),
        "dim_dates": dim_dates(fact),
    }


# Lookups of the consolidated view -------------------------------------------

def join_seasons(fact: DataFrame, seasons: DataFrame) -> DataFrame:
    s = seasons.select(*SEASON_KEY, F.col("total_vote_count").alias("season_total_vote_count"))
    return fact.join(s, SEASON_KEY, "left")


def join_episodes(fact: DataFrame, episodes: DataFrame) -> DataFrame:
    e = episodes.select(*EPISODE_KEY, "title", "air_date")
    return fact.drop("title", "air_date").join(e, EPISODE_KEY, "left")


def join_cast(fact: DataFrame, cast: DataFrame) -> DataFrame:
    """One row per matching credit; an episode without guests keeps one row of nulls."""
    c = cast.select(
        "series_id", F.col("season").alias("season_id"), "episode_number", "actor_id", "actor", "character"
    )
    return fact.join(c, EPISODE_KEY, "left")


def join_directors(fact: DataFrame, directors: DataFrame) -> DataFrame:
    """Look the whole directors text up among the tokens: co-directed episodes match nothing.

    Episodes without directors share the empty text, perhaps a large part of the table.
    They are dealt out to several tasks and get the empty token's id apart.
    """
    empty = F.col("directors") == ""
    named = directors.where("director_name <> ''").select(
        F.col("director_name").alias("directors"), F.col("director_id").alias("_id")
    )
    no_name = directors.where("director_name = ''").agg(F.max("director_id")).scalar()
    director_id = F.when(empty, no_name).otherwise(F.col("_id"))
    joined = spread_lookup(fact, named, "directors", empty, EPISODE_KEY)
    return joined.select(
        *fact.columns, director_id.alias("director_id"), F.when(director_id.isNotNull(), F.col("directors")).alias("director_name")
    )


def join_dates(fact: DataFrame, dates: DataFrame) -> DataFrame:
    d = dates.select("date_id", "date", "year", "month", "day")
    return fact.join(d, fact["air_date"] == d["date"], "left").drop("date")


VIEW_COLUMNS = [
    "series_id", "episode_id", "season_id", "episode_number", "vote_average", "vote_count",
    "processing_date", "season_total_vote_count", "title", "air_date", "actor_id", "actor",
    "character", "director_id", "director_name",
]


def full_view(star: dict[str, DataFrame]) -> DataFrame:
    """The consolidated table, one row per episode and guest credit.

    Lookups that cannot add rows go first; the cast, which multiplies rows, joins last.
    The two lookups keyed by episode run back to back, so when both are shuffle joins
    they share one partitioning of the fact. The date dimension contributes no column,
    so it is not joined at all.
    """
    fact = star["fact_episodes"]
    v = join_seasons(fact, star["dim_seasons"])
    v = join_directors(v, star["dim_directors"])
    v = join_episodes(v, star["dim_episodes"])
    v = join_cast(v, star["dim_cast"])
    return v.select(
        "series_id",
        episode_label("season_id", "episode_number").alias("episode_id"),
        *VIEW_COLUMNS[2:],
    )
