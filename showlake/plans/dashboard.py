"""End-to-end refresh: zones, SQL names and the dashboard's data sets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlake.operators import analytics
from showlake.operators.star import full_view
from showlake.plans import zones
from showlake.plans.history import Documents
from showlake.sources.published import publish
from showlake.sources.refined import table_path
from showlake.sources.views import register_views


def dashboard_sets(fact: DataFrame) -> dict[str, DataFrame]:
    """Every chart's data, computed from the (already filtered) fact."""
    return {
        "rating_by_season": analytics.rating_by_season(fact),
        "rating_by_year": analytics.rating_by_year(fact),
        "director_episode_counts": analytics.director_episode_counts(fact),
        "director_season_episode_counts": analytics.director_season_episode_counts(fact),
        "director_ratings": analytics.director_ratings(fact),
        "director_season_ratings": analytics.director_season_ratings(fact),
        "director_ranking": analytics.director_ranking(fact),
        "director_season_ranking": analytics.director_ranking(fact, per_season=True),
        "season_summary": analytics.season_summary(fact),
        "season_episode_rollup": analytics.season_episode_rollup(fact),
        "votes_vs_rating": analytics.votes_vs_rating(fact),
        "votes_rating_relation": analytics.votes_rating_relation(fact),
    }


def refresh(
    spark: SparkSession,
    landing: str,
    lake: str,
    refine_date,
    seasons: Iterable[int] | None = None,
    series_id: int | None = None,
) -> dict[str, DataFrame]:
    """Run every zone, register the star and ``full_view``, return the dashboard's sets.

    The optional season filter applies to the fact before any aggregation and to the
    returned view; the registered SQL names always show the whole star.
    """
    zones.backfill(spark, landing, lake)
    zones.run_refined(spark, lake, refine_date, series=Documents.load(spark, landing).series_rows)
    star = zones.refined_star(spark, lake)
    register_views(spark, star)
    if seasons is not None:
        star = dict(star)
        star["fact_episodes"] = analytics.filter_seasons(star["fact_episodes"], seasons, series_id)
    return {"full_view": full_view(star), **dashboard_sets(star["fact_episodes"])}


#: The data sets written for the BI tool.
PUBLISHED_SETS = (
    "rating_by_season", "rating_by_year", "votes_vs_rating", "director_ranking", "director_season_ranking",
    "season_summary", "season_episode_rollup",
)


def published_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/dashboard"


def with_series_name(rows: DataFrame, series: DataFrame) -> DataFrame:
    """Rows with their series' name as ``series_name``, after the id; null where it has none."""
    names = series.select("series_id", F.col("name").alias("series_name"))
    others = [c for c in rows.columns if c != "series_id"]
    return rows.join(names, "series_id", "left").select("series_id", "series_name", *others)


def publish_sets(spark: SparkSession, lake: str) -> int:
    """Write the BI tool's data sets from the refined star; readers see all of them change at once.

    The star must have been refined with its series documents. Returns the number of the
    published set (see :mod:`showlake.sources.published`).
    """
    sets = dashboard_sets(zones.refined_star(spark, lake)["fact_episodes"])
    series = spark.read.parquet(table_path(zones.refined_root(lake), "dim_series"))
    return publish(spark, {name: with_series_name(sets[name], series) for name in PUBLISHED_SETS}, published_root(lake))


def refresh_and_publish(spark: SparkSession, landing: str, lake: str, refine_date) -> int:
    """Run every zone and publish the BI tool's data sets."""
    refresh(spark, landing, lake, refine_date)
    return publish_sets(spark, lake)
