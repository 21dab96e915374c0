"""Directors compared fairly: their ratings with the level of the seasons they worked on taken out.

An episode's expected rating is its season's level plus the effects of its directors. Levels
and effects minimise the squared differences to the ratings plus ``penalty`` times the squared
effects, which pulls directors of few episodes towards zero.

Levels follow from the effects, so only the effects are searched for, by conjugate gradients.
A season's episodes with the same directors count as one row with a weight. Every step is a few
joins and sums over these rows; only sums of the whole table come to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlake.functions.columns import EXACT_RATING, clean_name_tokens

SEASON = ["series_id", "season"]


def _teams(episodes: DataFrame) -> DataFrame:
    """Rated episodes by season and set of directors: their number and the sum of their ratings."""
    return episodes.where("vote_average IS NOT NULL AND vote_count > 0").groupBy(
        *SEASON, F.array_sort(clean_name_tokens("directors")).alias("team")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("vote_average").cast(EXACT_RATING)).alias("total"))


def _off_level(teams: DataFrame, total: str) -> DataFrame:
    """``off``: each team's ``total`` less its share of the season's mean."""
    levels = teams.groupBy(*SEASON).agg((F.sum(total) / F.sum("n")).alias("level"))
    return teams.join(levels, SEASON).withColumn("off", F.col(total) - F.col("n") * F.col("level"))


def _by_director(teams: DataFrame, *sums) -> DataFrame:
    return teams.withColumn("director_name", F.explode("team")).groupBy("director_name").agg(*sums)


def adjusted_director_ratings(
    episodes: DataFrame, penalty: float = 5.0, tolerance: float = 1e-5, most_steps: int = 1000
) -> DataFrame:
    """Each director's episodes, plain mean rating and adjusted rating over the whole catalogue.

    ``episodes`` are trusted rows of one snapshot per series; those without rating or votes
    don't count. The adjusted rating is the director's effect plus the mean of all these
    episodes. No effect is further than ``tolerance`` from the exact one.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    teams = _teams(episodes).checkpoint(eager=True)
    mean = teams.agg((F.sum("total").cast("double") / F.sum("n")).alias("mean")).first()["mean"]
    rated = teams.withColumn("total", F.col("total").cast("double") - F.col("n") * F.lit(mean))
    members = teams.where(F.size("team") > 0).select(*SEASON, "team", F.explode("team").alias("director_name"))

    # The weight of a director's own effect: their episodes, less what the season levels take up.
    sizes = teams.groupBy(*SEASON).agg(F.sum("n").alias("size"))
    shares = teams.withColumn("director_name", F.explode("team")).groupBy(*SEASON, "director_name").agg(F.sum("n").alias("n"))
    weights = shares.join(sizes, SEASON).groupBy("director_name").agg(
        (F.lit(float(penalty)) + F.sum(F.col("n") - F.col("n") * F.col("n") / F.col("size"))).alias("weight"))
    plain = _by_director(
        teams, F.sum("n").alias("episodes"), (F.sum("total").cast("double") / F.sum("n")).alias("mean_rating"))
    start = _by_director(_off_level(rated, "total"), F.sum("off").alias("rest"))
    state = plain.join(weights, "director_name").join(start, "director_name").select(
        "*", F.lit(0.0).alias("effect"), (F.col("rest") / F.col("weight")).alias("step")).checkpoint(eager=True)

    left = state.agg(F.sum(F.col("rest") * F.col("rest"))).first()[0] or 0.0
    for _ in range(most_steps):
        # The error of the effects is at most the length of ``rest`` divided by the penalty.
        if left <= (penalty * tolerance) ** 2:
            return state.select(
                "director_name", "episodes", "mean_rating", (F.col("effect") + F.lit(mean)).alias("adjusted_rating"))
        steps = members.join(state.select("director_name", "step"), "director_name").groupBy(*SEASON, "team").agg(F.sum("step").alias("step"))
        moved = teams.join(steps, [*SEASON, "team"], "left").withColumn("moved", F.col("n") * F.coalesce("step", F.lit(0.0)))
        pull = _by_director(_off_level(moved, "moved"), F.sum("off").alias("pull"))
        state = state.join(pull, "director_name").withColumn(
            "pull", F.col("pull") + F.lit(float(penalty)) * F.col("step")).checkpoint(eager=True)
        rest, pull, weight = F.col("rest"), F.col("pull"), F.col("weight")
        s = state.agg(
            F.sum(F.col("step") * pull).alias("curve"), F.sum(rest * rest / weight).alias("before"),
        ).first()
        length = F.lit(s["before"] / s["curve"])
        new_rest = rest - length * pull
        after = state.agg(F.sum(new_rest * new_rest / weight).alias("weighted"), F.sum(new_rest * new_rest).alias("plain")).first()
        left = after["plain"]
        state = state.select(
            "director_name", "episodes", "mean_rating", "weight", new_rest.alias("rest"),
            (F.col("effect") + length * F.col("step")).alias("effect"),
            (new_rest / weight + F.lit(after["weighted"] / s["before"]) * F.col("step")).alias("step"),
        )
    raise RuntimeError(f"no result within {tolerance} after {most_steps} steps")
