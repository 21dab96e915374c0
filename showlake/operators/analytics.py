"""The dashboard's analyses.

All of them read the fact (one row per kept episode) or the director bridge, never the
consolidated view: the view repeats an episode once per guest credit, which would
inflate sums and weight means by cast size. Every grouping is a plain aggregate, so
Spark combines partial results before the shuffle and a series holding a large share
of the episodes costs no more than a small one. Windows are only used over already
aggregated rows (one per season or per director).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showlake.functions.columns import episode_label, exact_mean
from showlake.operators.keys import competition_ranks
from showlake.operators.star import director_credits
from showlake.schemas import EPISODE_KEY, SEASON_KEY


def _rating_stats() -> list:
    v = F.col("vote_average")
    return [exact_mean(v).alias("mean_rating"), F.min(v).alias("min_rating"), F.max(v).alias("max_rating")]


def rating_by_season(fact: DataFrame) -> DataFrame:
    """Mean, minimum and maximum rating per season."""
    return fact.groupBy(*SEASON_KEY).agg(*_rating_stats())


def rating_by_year(fact: DataFrame) -> DataFrame:
    """The same per series and air year; undated episodes form the null year."""
    return fact.groupBy("series_id", F.year("air_date").alias("year")).agg(*_rating_stats())


def catalogue_rating_by_year(fact: DataFrame) -> DataFrame:
    """The whole catalogue's rating trend by air year, over episodes (not series means)."""
    return fact.groupBy(F.year("air_date").alias("year")).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct("series_id").alias("series"),
        *_rating_stats(),
    )


def _director_stats(credits: DataFrame, keys: list[str]) -> DataFrame:
    return credits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("episodes"), exact_mean("vote_average").alias("mean_rating")
    )


def director_episode_counts(fact: DataFrame) -> DataFrame:
    """Episodes per director within each series; co-directors each get full credit."""
    return director_credits(fact).groupBy("series_id", "director_name").agg(F.count(F.lit(1)).alias("episodes"))


def director_season_episode_counts(fact: DataFrame) -> DataFrame:
    return director_credits(fact).groupBy(*SEASON_KEY, "director_name").agg(F.count(F.lit(1)).alias("episodes"))


def director_ratings(fact: DataFrame) -> DataFrame:
    """Mean episode rating per director over each series."""
    return _director_stats(director_credits(fact), ["series_id", "director_name"])


def director_season_ratings(fact: DataFrame) -> DataFrame:
    return _director_stats(director_credits(fact), [*SEASON_KEY, "director_name"])


def catalogue_director_ratings(fact: DataFrame) -> DataFrame:
    """Directors across all series: episodes, series and mean rating; names merge as binary strings."""
    return director_credits(fact).groupBy("director_name").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct("series_id").alias("series"),
        exact_mean("vote_average").alias("mean_rating"),
    )


def _rank(ratings: DataFrame, partition: list[str]) -> DataFrame:
    order = [F.col("mean_rating").desc_nulls_last(), F.col("episodes").desc(), F.col("director_name").asc()]
    return ratings.withColumn("rank", F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))


def director_ranking(fact: DataFrame, per_season: bool = False) -> DataFrame:
    """Directors ranked by mean rating, best first; ties go to more episodes, then name."""
    if per_season:
        ranked = _rank(director_season_ratings(fact), SEASON_KEY)
        return ranked.select(*SEASON_KEY, "rank", "director_name", "episodes", "mean_rating")
    ranked = _rank(director_ratings(fact), ["series_id"])
    return ranked.select("series_id", "rank", "director_name", "episodes", "mean_rating")


def season_summary(fact: DataFrame) -> DataFrame:
    """Mean rating, total votes and episode count per season."""
    return fact.groupBy(*SEASON_KEY).agg(
        exact_mean("vote_average").alias("mean_rating"),
        F.sum(F.col("vote_count").cast("long")).alias("total_votes"),
        F.count(F.lit(1)).alias("episodes"),
    )


def season_episode_rollup(fact: DataFrame) -> DataFrame:
    """Season subtotals and episode rows in one table, marked by level (0 episode, 1 season).

    Episode rows come straight from the fact, so episodes whose number did not fit its type
    stay apart, and only the seasons are aggregated.
    """
    episodes = fact.select(
        *EPISODE_KEY, F.lit(0).alias("level"), F.col("vote_average").alias("mean_rating"),
        F.col("vote_count").cast("long").alias("total_votes"),
    )
    seasons = season_summary(fact).select(
        *SEASON_KEY, F.lit(None).cast("int").alias("episode_number"), F.lit(1).alias("level"), "mean_rating", "total_votes"
    )
    return episodes.unionByName(seasons)


def votes_vs_rating(fact: DataFrame) -> DataFrame:
    """Scatter points: one per episode, coloured by season."""
    return fact.select(
        *EPISODE_KEY,
        episode_label("season_id", "episode_number").alias("episode_id"),
        "title", "vote_count", "vote_average",
    )


def filter_seasons(fact: DataFrame, seasons: Iterable[int], series_id: int | None = None) -> DataFrame:
    """The dashboard-wide filter, applied to the fact before any aggregation."""
    wanted = sorted({int(s) for s in seasons})
    if not wanted:
        return fact.where(F.lit(False))
    cond = F.col("season_id").isin(wanted)
    if series_id is not None:
        cond = cond & (F.col("series_id") == F.lit(series_id).cast("long"))
    return fact.where(cond)


def season_drilldown(fact: DataFrame, series_id: int, season: int) -> DataFrame:
    """One season's episodes in episode order."""
    one = fact.where((F.col("series_id") == F.lit(series_id).cast("long")) & (F.col("season_id") == F.lit(season)))
    return one.select("episode_number", "title", "vote_average", "vote_count", "air_date").orderBy("episode_number")


def votes_rating_relation(fact: DataFrame, per_season: bool = False) -> DataFrame:
    """Count, Pearson r, slope and intercept of rating on votes per series (or season).

    A single point or a constant variable gives null. Constancy is told from minimum and
    maximum, since the variance of equal values can come out slightly above zero.
    """
    keys = SEASON_KEY if per_season else ["series_id"]
    both = F.col("vote_count").isNotNull() & F.col("vote_average").isNotNull()
    x = F.when(both, F.col("vote_count").cast("double"))
    y = F.when(both, F.col("vote_average"))
    stats = fact.groupBy(*keys).agg(
        F.count(x).alias("n"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        (F.min(x) < F.max(x)).alias("_x_varies"),
        (F.min(y) < F.max(y)).alias("_y_varies"),
    )
    enough = F.col("n") >= 2
    r = F.try_divide(F.col("_cxy"), F.sqrt(F.col("_vx")) * F.sqrt(F.col("_vy")))
    slope = F.try_divide(F.col("_cxy"), F.col("_vx"))
    return stats.select(
        *keys,
        "n",
        F.when(enough & F.col("_x_varies") & F.col("_y_varies"), r).alias("r"),
        F.when(enough & F.col("_x_varies"), slope).alias("slope"),
        F.when(enough & F.col("_x_varies"), F.col("_my") - slope * F.col("_mx")).alias("intercept"),
    )


def season_rating_change(fact: DataFrame) -> DataFrame:
    """Each season's mean rating beside the previous present season's, and the change."""
    seasons = rating_by_season(fact).select(*SEASON_KEY, "mean_rating")
    w = Window.partitionBy("series_id").orderBy("season_id")
    prev = seasons.select(
        *SEASON_KEY, "mean_rating",
        F.lag("season_id").over(w).alias("prev_season_id"),
        F.lag("mean_rating").over(w).alias("prev_mean_rating"),
    )
    return prev.withColumn("change", F.col("mean_rating") - F.col("prev_mean_rating"))


def top_voted_season(fact: DataFrame) -> DataFrame:
    """The season with the most votes in each series and its share of the series' votes."""
    seasons = season_summary(fact).where(F.col("total_votes").isNotNull())
    best = seasons.groupBy("series_id").agg(
        F.max(F.struct(F.col("total_votes"), (-F.col("season_id")).alias("neg_season"))).alias("_best"),
        F.sum("total_votes").alias("_all"),
    )
    return best.select(
        "series_id",
        (-F.col("_best.neg_season")).cast("int").alias("season_id"),
        F.col("_best.total_votes").alias("total_votes"),
        F.try_divide(F.col("_best.total_votes").cast("double"), F.col("_all").cast("double")).alias("share"),
    )


def season_vote_concentration(fact: DataFrame) -> DataFrame:
    """How unevenly a series' votes fall on its seasons: the top season's share and the Gini coefficient.

    With totals in ascending order, the i-th of n counts 2i - n - 1 times in the sum of
    all differences. Seasons without any vote count are left out.
    """
    ascending = Window.partitionBy("series_id", F.col("total_votes").isNull()).orderBy("total_votes")
    placed = season_summary(fact).withColumn("place", F.when(F.col("total_votes").isNotNull(), F.row_number().over(ascending)))
    votes, n = F.sum("total_votes"), F.count("total_votes")
    apart = 2 * F.sum(F.col("place") * F.col("total_votes")) - (n + 1) * votes
    return placed.groupBy("series_id").agg(
        n.alias("seasons"),
        F.try_divide(F.max("total_votes").cast("double"), votes.cast("double")).alias("top_share"),
        F.try_divide(apart.cast("double"), (n * votes).cast("double")).alias("gini"),
    )


def series_status_ratings(fact: DataFrame, series: DataFrame) -> DataFrame:
    """Episodes and their mean rating by series status and original language."""
    return fact.join(series, "series_id").groupBy("status", "original_language").agg(
        F.count_distinct("series_id").alias("series"),
        F.count(F.lit(1)).alias("episodes"),
        exact_mean("vote_average").alias("mean_rating"),
    )


def series_rating_summary(fact: DataFrame) -> DataFrame:
    """Catalogue overview: seasons, episodes, mean rating, votes and air-date span per series."""
    return fact.groupBy("series_id").agg(
        F.count_distinct("season_id").alias("seasons"),
        F.count(F.lit(1)).alias("episodes"),
        exact_mean("vote_average").alias("mean_rating"),
        F.sum(F.col("vote_count").cast("long")).alias("total_votes"),
        F.min("air_date").alias("first_air_date"),
        F.max("air_date").alias("last_air_date"),
    )


def rating_percentiles_by_season(fact: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile of ratings per season, from mergeable sketches.

    Each result is one of the season's own values; its rank is off by at most
    n / ``accuracy``, so seasons of fewer than ``accuracy`` episodes are exact.
    """
    v = F.col("vote_average")
    stats = fact.where(v.isNotNull()).groupBy(*SEASON_KEY).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, [0.5, 0.9], accuracy).alias("_p"),
    )
    return stats.select(*SEASON_KEY, "n", F.col("_p")[0].alias("median"), F.col("_p")[1].alias("p90"))


def rating_decline_onset(fact: DataFrame) -> DataFrame:
    """Where each series' ratings start to fall for good.

    Over seasons with a mean rating, the onset is the first season of the final run of
    seasons each rated below the one before it; the peak is the season just before.
    Series whose last rated season is not below its predecessor have no onset.
    """
    seasons = rating_by_season(fact).where(F.col("mean_rating").isNotNull()).select(*SEASON_KEY, "mean_rating")
    w = Window.partitionBy("series_id").orderBy("season_id")
    flagged = seasons.withColumn("_prev", F.lag("mean_rating").over(w)).withColumn(
        "_falls", F.coalesce(F.col("mean_rating") < F.col("_prev"), F.lit(False))
    )
    per_series = flagged.groupBy("series_id").agg(
        F.max(F.when(~F.col("_falls"), F.col("season_id"))).alias("peak_season_id"),
        F.max("season_id").alias("last_season_id"),
        F.max_by("mean_rating", "season_id").alias("last_mean_rating"),
    ).where(F.col("peak_season_id") < F.col("last_season_id"))
    peak = flagged.select("series_id", F.col("season_id").alias("peak_season_id"), F.col("mean_rating").alias("peak_mean_rating"))
    onset = flagged.alias("f").join(per_series.alias("p"), "series_id").where(
        F.col("f.season_id") > F.col("p.peak_season_id")
    ).groupBy("series_id").agg(
        F.min("f.season_id").alias("onset_season_id"), F.count(F.lit(1)).alias("declining_seasons")
    )
    return per_series.join(peak, ["series_id", "peak_season_id"]).join(onset, "series_id").select(
        "series_id", "onset_season_id", "peak_season_id", "peak_mean_rating", "last_season_id",
        "last_mean_rating", (F.col("peak_mean_rating") - F.col("last_mean_rating")).alias("total_drop"),
        "declining_seasons",
    )


def actor_episode_counts(cast: DataFrame) -> DataFrame:
    """Guest actors across the catalogue by episodes, series and distinct characters."""
    return cast.where(F.col("actor").isNotNull()).groupBy("actor").agg(
        F.count_distinct("series_id", "season", "episode_number").alias("episodes"),
        F.count_distinct("series_id").alias("series"),
        F.count_distinct("character").alias("characters"),
    )


def approx_distinct_guests_by_series(cast: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct guest actors per series (relative sd ``rsd``).

    An estimate takes more room than most series' credits. These are therefore brought together
    first, so that each series has one estimate in all and not one in every task.
    """
    return cast.select("series_id", "actor").repartition("series_id").groupBy("series_id").agg(F.approx_count_distinct("actor", rsd).alias("guests"))


def director_rating_trend(fact: DataFrame) -> DataFrame:
    """Each director's episodes and mean rating per air year, across the catalogue.

    Shows directors whose work is received better or worse over time; undated episodes
    form the null year. Names merge across series as binary strings.
    """
    credits = director_credits(fact).withColumn("year", F.year("air_date"))
    return credits.groupBy("director_name", "year").agg(
        F.count(F.lit(1)).alias("episodes"), exact_mean("vote_average").alias("mean_rating")
    )


def guest_star_rating_lift(fact: DataFrame, cast: DataFrame) -> DataFrame:
    """How episodes with a guest actor rate against their series' average.

    For each non-null actor: the distinct episodes they appear in, the mean rating of
    those episodes, the mean of their series' overall means taken over the same
    episodes, and the lift between the two. Both sides are plain aggregates; the cast
    is reduced to one row per actor and episode before joining.
    """
    series_mean = fact.groupBy("series_id").agg(exact_mean("vote_average").alias("_series_mean"))
    rated = fact.where(F.col("vote_average").isNotNull()).select(*EPISODE_KEY, "vote_average").join(
        series_mean, "series_id"
    )
    appearances = cast.where(F.col("actor").isNotNull()).select(
        "actor", "series_id", F.col("season").alias("season_id"), "episode_number"
    ).distinct()
    joined = appearances.join(rated, EPISODE_KEY)
    stats = joined.groupBy("actor").agg(
        F.count(F.lit(1)).alias("episodes"),
        exact_mean("vote_average").alias("mean_rating"),
        F.avg("_series_mean").alias("series_baseline"),
    )
    return stats.withColumn("lift", F.col("mean_rating") - F.col("series_baseline"))


def weighted_episode_ranking(episodes: DataFrame, prior_votes: float = 100) -> DataFrame:
    """All rated episodes ranked by a rating that allows for their number of votes.

    ``episodes`` are trusted rows of one snapshot per series; those without rating or votes
    aren't ranked. Each rating is drawn towards the mean of all, as if ``prior_votes`` more
    people had voted that mean. Equal ratings share a rank and the ranks after them are skipped.
    """
    if prior_votes < 0:
        raise ValueError("prior_votes must not be negative")
    rated = episodes.where("vote_average IS NOT NULL AND vote_count > 0").select(
        "series_id", "season", "episode_number", "title", "vote_average", "vote_count").checkpoint(eager=True)
    mean = F.lit(rated.agg(exact_mean("vote_average")).first()[0])
    # Written as a distance from the mean, so that episodes that must tie do so to the last bit.
    share = F.col("vote_count") / (F.col("vote_count") + F.lit(float(prior_votes)))
    weighted = rated.withColumn("weighted_rating", (mean + (F.col("vote_average") - mean) * share).cast("double"))
    return weighted.join(competition_ranks(weighted, "weighted_rating", "rank"), "weighted_rating").select(
        "rank", *rated.columns, "weighted_rating")
