"""Runnable jobs: each takes a SparkSession and a landing folder and returns a DataFrame.

The landing folder holds the landed API documents as ``series_docs.parquet``,
``season_docs.parquet`` and ``episode_docs.parquet``. Jobs that write zones do so in a
fresh folder under the session's shared scratch root (``spark.checkpoint.dir``) and
return what reads back from the written tables.

Parameters that a scheduler would pass (the run date, the refine date, a season
filter) are derived from the documents here, so that every job is a complete,
repeatable run over whatever the landing folder holds:

* the refine date is the newest run date of the series documents;
* a single-day job processes the run date with the most series documents (the
  earliest such date on ties);
* old snapshots are retired 60 days before the refine date;
* the people erased are the most credited director and the most credited guest;
* the dashboard filter keeps seasons 1 to 3, and the drill-down opens the first
  season of the series with the most kept episodes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlake.operators import analytics, effects, monitoring, people, star
from showlake.operators.flatten import (
    raw_actor_rows as _actor_rows_of,
    raw_episode_rows as _episode_rows_of,
    attach_episode_details as _attach_episode_details,
    attach_season_totals as _attach_season_totals,
    crew_director_names as _crew_director_names,
    episode_directors_text,
    extract,
    flatten_guest_stars as _flatten_guest_stars,
    season_vote_totals as _season_vote_totals,
)
from showlake.operators.snapshots import (
    clean_records as _clean_records,
    latest_snapshot as _latest_snapshot,
    restamp_processing_date as _restamp,
    stamp_processing_date as _stamp,
)
from showlake.plans import erasure, retention, zones
from showlake.plans.history import (
    Documents,
    as_snapshots,
    extraction_history,
    fact_from_documents,
    kept_documents,
    kept_snapshot,
    series_dimension,
)
from showlake.schemas import DOCUMENT_KEYS, DIMENSION_NAMES, PARTITION_COLUMN
from showlake.session import new_work_dir
from showlake.sources import raw as raw_source
from showlake.sources.documents import load_documents
from showlake.sources.published import read_published
from showlake.sources.refined import read_fact, table_path
from showlake.sources.refined import write_dimensions as write_dimensions_to, write_fact as _write_fact
from showlake.sources.trusted import read_trusted as _read_trusted, write_trusted_day
from showlake.sources.views import register_views as _register_views

DASHBOARD_SEASONS = (1, 2, 3)
RETENTION = dt.timedelta(days=60)


# Parameters derived from the documents ------------------------------------------

def refine_date(spark: SparkSession, landing: str) -> dt.date:
    """The newest run date of the series documents: the day the refine runs for."""
    docs = Documents.load(spark, landing)
    return docs.series_rows.agg(F.max("run_date")).first()[0]


def busiest_run_date(spark: SparkSession, landing: str) -> dt.date:
    """The run date with the most series documents (earliest on ties): the day single-day jobs run."""
    docs = Documents.load(spark, landing)
    row = (
        docs.series.groupBy("run_date").count()
        .orderBy(F.col("count").desc(), F.col("run_date").asc())
        .first()
    )
    return row["run_date"]


# Shared inputs ------------------------------------------------------------------

def _docs(spark, landing) -> Documents:
    return Documents.load(spark, landing)


def _indexed(spark, landing) -> Documents:
    """The documents with their snapshot index, for jobs on the kept snapshots."""
    return _docs(spark, landing).indexed()


def _kept(spark, landing):
    return kept_snapshot(_indexed(spark, landing))


def refined_fact(spark: SparkSession, landing: str) -> DataFrame:
    """The refined fact: each series' newest snapshot, typed and stamped with the refine date."""
    return fact_from_documents(_indexed(spark, landing))


def _kept_actors(spark, landing) -> DataFrame:
    docs = kept_documents(_indexed(spark, landing))
    return as_snapshots(_actor_rows_of(extract(docs.listed(), docs.detail_rows)))


def _dim_cast(spark, landing) -> DataFrame:
    # Read for the ids and for the credits.
    return star.dim_cast(_kept_actors(spark, landing).checkpoint(eager=True))


def _kept_materialized(spark, landing):
    """The newest snapshot's episodes and actors from one checkpointed extraction.

    Jobs that need the fact and the cast together would otherwise extract the kept
    snapshot once per branch of their plan; the checkpoint (in the shared scratch
    folder) computes it once and cuts the lineage.
    """
    extracted = kept_documents(_indexed(spark, landing)).extraction().checkpoint(eager=True)
    return as_snapshots(_episode_rows_of(extracted)), as_snapshots(_actor_rows_of(extracted))


def _fact_and_actors(spark, landing) -> tuple[DataFrame, DataFrame]:
    episodes, actors = _kept_materialized(spark, landing)
    return star.fact_episodes(episodes, refine_date(spark, landing)), actors


def _star(spark, landing) -> dict[str, DataFrame]:
    episodes, actors = _kept_materialized(spark, landing)
    return zones.build_star(episodes, actors, refine_date(spark, landing))


# Extraction ---------------------------------------------------------------------

def read_series_documents(spark, landing):
    """One run date's series documents, deduplicated, with their season counts."""
    d = busiest_run_date(spark, landing)
    return load_documents(spark, landing, "series_docs", d, columns=["number_of_seasons"]).select(
        "series_id", "number_of_seasons", "run_date"
    )


def read_season_documents(spark, landing):
    """One run date's season documents with their nested episode lists."""
    d = busiest_run_date(spark, landing)
    df = load_documents(spark, landing, "season_docs", d, columns=["episodes"])
    episodes = F.transform(
        "episodes",
        lambda e: F.struct(
            e["episode_number"].alias("episode_number"), e["name"].alias("name"),
            e["vote_average"].alias("vote_average"), e["vote_count"].alias("vote_count"),
            e["air_date"].alias("air_date"),
        ),
    )
    return df.select("series_id", "season_number", episodes.alias("episodes"))


def read_episode_documents(spark, landing):
    """One run date's episode-detail documents with crew and guest lists."""
    d = busiest_run_date(spark, landing)
    df = load_documents(spark, landing, "episode_docs", d, columns=["crew", "guest_stars"])
    crew = F.transform("crew", lambda c: F.struct(c["name"].alias("name"), c["job"].alias("job")))
    guests = F.transform("guest_stars", lambda g: F.struct(g["name"].alias("name"), g["character"].alias("character")))
    return df.select("series_id", "season_number", "episode_number", crew.alias("crew"), guests.alias("guest_stars"))


def regular_seasons(spark, landing):
    """Season documents numbered 1..number_of_seasons on the same run date."""
    return _docs(spark, landing).regular()


def flatten_episodes(spark, landing):
    """One row per episode listed in a regular season document, every run date."""
    return _docs(spark, landing).episodes().drop("total_season_vote_count")


def crew_director_names(spark, landing):
    """Director credits of each episode document, in order."""
    return _crew_director_names(_docs(spark, landing).details)


def flatten_guest_stars(spark, landing):
    """One row per guest credit of each episode document."""
    return _flatten_guest_stars(_docs(spark, landing).details)


def attach_episode_details(spark, landing):
    """Each listed episode with its detail document's crew and guest lists."""
    docs = _docs(spark, landing)
    return _attach_episode_details(docs.episodes().select(
        "series_id", "season", "episode_number", "run_date"), docs.details)


def raw_actor_rows(spark, landing):
    """The raw actors table of every run date."""
    _, actors = extraction_history(_docs(spark, landing))
    return actors


def join_names(spark, landing):
    """Each listed episode's directors text, names joined by comma and space."""
    return episode_directors_text(_docs(spark, landing).extraction())


def season_vote_totals(spark, landing):
    """Vote totals and episode counts of each regular season document."""
    return _season_vote_totals(_docs(spark, landing).regular())


def attach_season_totals(spark, landing):
    """Listed episodes with their season document's vote total."""
    return _attach_season_totals(_docs(spark, landing).regular())


def typed_columns(spark, landing):
    """Listed episodes cast to the star's types, misfits becoming null."""
    typed = star.typed_columns(_attach_season_totals(_docs(spark, landing).regular()))
    return typed.select(
        "series_id", "season_id", "episode_number", "run_date", "title", "vote_average",
        "vote_count", "air_date", "total_season_vote_count",
    )


def stamp_processing_date(spark, landing):
    """One day's raw actor rows stamped with the day as yyyy-MM-dd text."""
    d = busiest_run_date(spark, landing)
    _, actors = extraction_history(Documents.load(spark, landing, d))
    return _stamp(actors.drop("run_date"), d)


def clean_records(spark, landing):
    """Raw actors of every run date with trimmed text, blanks as nulls, keys required, once each."""
    _, actors = extraction_history(_docs(spark, landing))
    return _clean_records(actors, ["series_id", "season", "episode_number", "run_date"], ["actor", "character"])


# Zones ------------------------------------------------------------------------------

def raw_zone_run(spark, landing):
    """Run the raw zone for one day and return the raw episodes read back from JSON."""
    d = busiest_run_date(spark, landing)
    lake = new_work_dir(spark, "raw-zone")
    paths = zones.run_raw(spark, landing, lake, d)
    return raw_source.read_raw_json(spark, paths["episodes"], "episodes")


def write_raw_json(spark, landing):
    """Write one day's raw episodes twice to their dated folder and read them back."""
    d = busiest_run_date(spark, landing)
    root = new_work_dir(spark, "raw-json")
    episodes, _ = extraction_history(Documents.load(spark, landing, d))
    rows = episodes.drop("run_date")
    raw_source.write_raw_json(rows, root, "episodes", d)
    path = raw_source.write_raw_json(rows, root, "episodes", d)
    return raw_source.read_raw_json(spark, path, "episodes")


def trusted_zone_run(spark, landing):
    """Raw then trusted zone for one day; returns that day's trusted episodes snapshot."""
    d = busiest_run_date(spark, landing)
    lake = new_work_dir(spark, "trusted-zone")
    zones.run_day(spark, landing, lake, d)
    return _read_trusted(spark, zones.trusted_path(lake, "episodes"), d)


def backfill_trusted_history(spark, landing):
    """Raw and trusted zones for every run date; returns the trusted episodes history."""
    lake = new_work_dir(spark, "backfill")
    zones.backfill(spark, landing, lake)
    return _read_trusted(spark, zones.trusted_path(lake, "episodes"))


def _history_lake(spark, landing) -> str:
    """A fresh lake holding the trusted history of every run date (no raw day folders)."""
    lake = new_work_dir(spark, "history")
    zones.backfill(spark, landing, lake, raw_folders=False)
    return lake


def write_trusted(spark, landing):
    """Trusted actors of every run date, each date replaced as a unit, one date written twice."""
    lake = new_work_dir(spark, "write-trusted")
    _, actors = extraction_history(_docs(spark, landing))
    actors = as_snapshots(actors)
    path = zones.trusted_path(lake, "actors")
    zones.write_trusted(actors, path)
    newest = _read_trusted(spark, path).agg(F.max(PARTITION_COLUMN)).first()[0]
    if newest is not None:
        write_trusted_day(actors.where(F.col(PARTITION_COLUMN) == F.lit(newest)), path, newest)
    return _read_trusted(spark, path)


def read_trusted(spark, landing):
    """The trusted episodes snapshot of one processing date, read with partition pruning."""
    lake = _history_lake(spark, landing)
    return _read_trusted(spark, zones.trusted_path(lake, "episodes"), busiest_run_date(spark, landing))


def latest_snapshot(spark, landing):
    """Each series' newest trusted episodes snapshot (actors are filtered alike)."""
    episodes, actors = extraction_history(_docs(spark, landing))
    kept, _ = _latest_snapshot(as_snapshots(episodes), as_snapshots(actors))
    return kept


def restamp_processing_date(spark, landing):
    """The trusted episodes history with every snapshot date replaced by the refine date."""
    episodes, _ = extraction_history(_docs(spark, landing))
    return _restamp(as_snapshots(episodes), refine_date(spark, landing))


def refined_star_run(spark, landing):
    """Full zone run ending with the refined star; returns the fact read back."""
    lake = _history_lake(spark, landing)
    zones.run_refined(spark, lake, refine_date(spark, landing))
    return zones.refined_star(spark, lake)["fact_episodes"].select(*star.FACT_COLUMNS)


def refined_star_all_snapshots(spark, landing):
    """The star refined from every trusted snapshot, each restamped with the refine date."""
    lake = _history_lake(spark, landing)
    zones.run_refined(spark, lake, refine_date(spark, landing), snapshots="all")
    return zones.refined_star(spark, lake)["fact_episodes"].select(*star.FACT_COLUMNS)


def full_view_all_snapshots(spark, landing):
    """The consolidated view over the star refined from every snapshot."""
    # The fact, each dimension and the cast read it, so it is extracted once; of a file they read only their columns.
    path, extracted = new_work_dir(spark, "extraction"), _docs(spark, landing).extraction()
    extracted.write.parquet(path)
    extracted = spark.read.schema(extracted.schema).parquet(path)
    episodes, actors = as_snapshots(_episode_rows_of(extracted)), as_snapshots(_actor_rows_of(extracted))
    built = zones.build_star(episodes, actors, refine_date(spark, landing))
    return star.full_view(built)


def write_fact(spark, landing):
    """The fact written for the refine date, then replaced by one for the next day."""
    lake = new_work_dir(spark, "write-fact")
    r1 = refine_date(spark, landing)
    episodes, _ = _kept(spark, landing)
    path = f"{lake}/fact_episodes"
    _write_fact(star.fact_episodes(episodes, r1), path)
    _write_fact(star.fact_episodes(episodes, r1 + dt.timedelta(days=1)), path)
    return read_fact(spark, path).select(*star.FACT_COLUMNS)


def write_dimensions(spark, landing):
    """The five dimensions written twice; row counts read back per table."""
    lake = new_work_dir(spark, "write-dims")
    built = _star(spark, landing)
    dims = {k: built[k] for k in DIMENSION_NAMES}
    write_dimensions_to(dims, lake)
    paths = write_dimensions_to(dims, lake)
    counts = [
        spark.read.parquet(paths[name]).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        .groupBy("table_name").agg(F.sum("row_count").alias("row_count"))
        for name in DIMENSION_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", F.col("row_count").cast("long"))


def register_views(spark, landing):
    """Register the star and the view twice; count each name's rows through SQL."""
    lake = _history_lake(spark, landing)
    zones.run_refined(spark, lake, refine_date(spark, landing))
    built = zones.refined_star(spark, lake)
    _register_views(spark, built)
    names = _register_views(spark, built)
    parts = [spark.sql(f"SELECT '{n}' AS name, count(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rerun_after_interruption(spark, landing):
    """Zone runs stopped part-way and repeated; returns the trusted history afterwards."""
    lake = new_work_dir(spark, "rerun")
    dates = zones.document_run_dates(spark, landing)
    half = len(dates) // 2
    zones.backfill(spark, landing, lake, dates[:half])
    if dates:
        # One run stops after the trusted episodes, before their actors ...
        episodes, _ = extraction_history(_docs(spark, landing).where(F.col("run_date").isin(dates[half:])))
        zones.write_trusted(as_snapshots(episodes), zones.trusted_path(lake, "episodes"))
        # ... and another after the raw folders.
        zones.run_raw(spark, landing, lake, dates[-1])
    zones.backfill(spark, landing, lake)
    if dates:
        zones.run_day(spark, landing, lake, dates[0])
        zones.run_day(spark, landing, lake, dates[half])
    zones.run_refined(spark, lake, refine_date(spark, landing))
    return _read_trusted(spark, zones.trusted_path(lake, "episodes"))


def incremental_star_merge(spark, landing):
    """Merge every trusted snapshot into the fact in date batches, then repeat old dates."""
    lake = _history_lake(spark, landing)
    dates = zones.document_run_dates(spark, landing)
    half = len(dates) // 2
    zones.merge_snapshots(spark, lake, dates[:half])
    zones.merge_snapshots(spark, lake, dates[half:])
    if dates:
        zones.merge_snapshots(spark, lake, [dates[0], dates[half]])
    return zones.merged_fact(spark, lake)


def retire_old_snapshots(spark, landing):
    """The trusted history without old snapshots, except those that the star is built from."""
    lake = _history_lake(spark, landing)
    newest = refine_date(spark, landing)
    if newest is not None:
        retention.retire_old_snapshots(spark, lake, newest - RETENTION)
    return _read_trusted(spark, zones.trusted_path(lake, "episodes"))


def snapshot_change_feed(spark, landing):
    """Each episode that a snapshot added, changed or removed, for copies of the lake elsewhere."""
    lake = _history_lake(spark, landing)
    zones.write_change_feed(spark, lake)
    return zones.read_change_feed(spark, lake)


def most_credited(spark: SparkSession, landing: str) -> list[str]:
    """The director and the guest with the most credited episodes (the first by name on ties)."""
    docs = _docs(spark, landing)
    credits = people.credited_names(docs.listed(), docs.detail_rows).where("name IS NOT NULL")
    counted = credits.groupBy("directed", "name").count().groupBy("directed")
    rows = counted.agg(F.min(F.struct(-F.col("count"), "name")).alias("first")).select("first.name").collect()
    return sorted({r["name"] for r in rows})


def erase_people(spark, landing):
    """Every zone run, then two people taken out of all of them; returns the consolidated view."""
    lake = new_work_dir(spark, "erase")
    zones.backfill(spark, landing, lake)
    erasure.erase_people(spark, landing, lake, most_credited(spark, landing), refine_date(spark, landing))
    return star.full_view(zones.refined_star(spark, lake))


def dashboard_refresh(spark, landing):
    """All zones end to end, views registered; returns the consolidated view."""
    from showlake.plans.dashboard import refresh

    lake = new_work_dir(spark, "dashboard")
    result = refresh(spark, landing, lake, refine_date(spark, landing))
    return result["full_view"]


def publish_dashboard_sets(spark, landing):
    """All zones, then the BI tool's data sets published together; returns the ranking per season."""
    from showlake.plans.dashboard import published_root, refresh_and_publish

    lake = new_work_dir(spark, "publish")
    refresh_and_publish(spark, landing, lake, refine_date(spark, landing))
    return read_published(spark, published_root(lake), "director_season_ranking")


# Star ------------------------------------------------------------------------------

def dim_seasons(spark, landing):
    """Season dimension of the kept snapshot: season ids with their vote totals."""
    return star.dim_seasons(refined_fact(spark, landing))


def _refined_lake(spark, landing) -> str:
    """A fresh lake with the trusted history and everything that the refined run writes."""
    lake = _history_lake(spark, landing)
    zones.run_refined(spark, lake, refine_date(spark, landing), series=_docs(spark, landing).series_rows)
    return lake


def dim_series(spark, landing):
    """Series dimension: name, status and original language, written beside the star's tables."""
    return spark.read.parquet(table_path(zones.refined_root(_refined_lake(spark, landing)), "dim_series"))


def refined_quarantine(spark, landing):
    """Stored values that the star's types turn into nulls, written by the refined run."""
    return spark.read.parquet(table_path(zones.refined_root(_refined_lake(spark, landing)), "quarantine"))


def dim_episodes_history(spark, landing):
    """Every version of each episode's title and air date, with its validity dates."""
    return spark.read.parquet(zones.write_episode_history(spark, _history_lake(spark, landing)))


def dim_episodes(spark, landing):
    """Episode dimension of the kept snapshot: episode key, title and air date."""
    return star.dim_episodes(refined_fact(spark, landing))


def dim_cast(spark, landing):
    """Cast bridge of the kept snapshot: distinct guest credits with catalogue-wide actor ids."""
    return _dim_cast(spark, landing)


def dim_directors(spark, landing):
    """Director dimension: untrimmed comma tokens of the directors text with rank ids."""
    return star.dim_directors(refined_fact(spark, landing))


def dim_dates(spark, landing):
    """Date dimension: each air date that occurs, with its integer key and parts."""
    return star.dim_dates(refined_fact(spark, landing))


def explode_directors(spark, landing):
    """One row per untrimmed comma token of each kept episode's directors text."""
    return star.explode_directors(refined_fact(spark, landing))


def split_names(spark, landing):
    """Each kept episode's directors text split into its untrimmed comma tokens."""
    return star.split_names_frame(refined_fact(spark, landing))


def actor_ids(spark, landing):
    """Gapless actor ids in binary name order (null first), numbered range by range."""
    return star.actor_ids(_kept_actors(spark, landing))


def director_ids(spark, landing):
    """Gapless ids of the untrimmed director tokens in binary order."""
    return star.director_ids(refined_fact(spark, landing))


def episode_directors(spark, landing):
    """Bridge of kept episodes to trimmed, non-empty, distinct director names."""
    return star.episode_directors(refined_fact(spark, landing))


def full_view(spark, landing):
    """The consolidated view over the refined star: one row per episode and guest credit."""
    return star.full_view(_star(spark, landing))


def join_seasons(spark, landing):
    """Each kept episode with its season vote total from the season dimension."""
    fact = refined_fact(spark, landing)
    return star.join_seasons(fact, star.dim_seasons(fact)).select(
        "series_id", "season_id", "episode_number", "season_total_vote_count")


def join_episodes(spark, landing):
    """Each kept episode's title and air date from the episode dimension."""
    fact = refined_fact(spark, landing)
    return star.join_episodes(fact, star.dim_episodes(fact)).select(
        "series_id", "season_id", "episode_number", "title", "air_date")


def join_cast(spark, landing):
    """Kept episodes fanned out to their guest credits; no guests, one row of nulls."""
    fact, actors = _fact_and_actors(spark, landing)
    return star.join_cast(fact, star.dim_cast(actors)).select(
        "series_id", "season_id", "episode_number", "actor_id", "actor", "character")


def join_directors(spark, landing):
    """The director looked up by the whole directors text (co-directed episodes miss)."""
    fact = refined_fact(spark, landing)
    return star.join_directors(fact, star.dim_directors(fact)).select(
        "series_id", "season_id", "episode_number", "directors", "director_id", "director_name")


def join_dates(spark, landing):
    """Each kept episode's calendar row looked up by air date."""
    fact = refined_fact(spark, landing)
    return star.join_dates(fact, star.dim_dates(fact)).select(
        "series_id", "season_id", "episode_number", "date_id", "year", "month", "day")


def episode_label(spark, landing):
    """Each kept episode's unpadded season-x-episode label."""
    from showlake.functions.columns import episode_label as label

    return refined_fact(spark, landing).select(
        "series_id", "season_id", "episode_number", label("season_id", "episode_number").alias("episode_id"))


# Analyses --------------------------------------------------------------------------

def rating_by_season(spark, landing):
    """Mean, minimum and maximum episode rating per season (the flagship question)."""
    return analytics.rating_by_season(refined_fact(spark, landing))


def rating_by_year(spark, landing):
    """Mean, minimum and maximum episode rating per series and air year."""
    return analytics.rating_by_year(refined_fact(spark, landing))


def director_episode_counts(spark, landing):
    """Episodes each director directed in each series, co-directors credited in full."""
    return analytics.director_episode_counts(refined_fact(spark, landing))


def director_season_episode_counts(spark, landing):
    """Episodes each director directed in each season of each series."""
    return analytics.director_season_episode_counts(refined_fact(spark, landing))


def director_ratings(spark, landing):
    """Mean episode rating and episode count of each director over a series."""
    return analytics.director_ratings(refined_fact(spark, landing)).select(
        "series_id", "director_name", "episodes", "mean_rating")


def director_season_ratings(spark, landing):
    """Mean episode rating and episode count of each director per season."""
    return analytics.director_season_ratings(refined_fact(spark, landing)).select(
        "series_id", "season_id", "director_name", "episodes", "mean_rating")


def director_ranking(spark, landing):
    """Directors of each series ranked by mean rating, then episodes, then name."""
    return analytics.director_ranking(refined_fact(spark, landing))


def director_season_ranking(spark, landing):
    """Directors ranked within each season by mean rating, then episodes, then name."""
    return analytics.director_ranking(refined_fact(spark, landing), per_season=True)


def season_summary(spark, landing):
    """Season table: mean rating, total votes and episode count per season."""
    return analytics.season_summary(refined_fact(spark, landing))


def season_episode_rollup(spark, landing):
    """Season subtotals and their episode rows together, marked by level."""
    return analytics.season_episode_rollup(refined_fact(spark, landing))


def catalogue_director_ratings(spark, landing):
    """Directors across the catalogue: episodes, series and mean rating."""
    return analytics.catalogue_director_ratings(refined_fact(spark, landing))


def catalogue_rating_by_year(spark, landing):
    """The catalogue's rating trend by air year."""
    return analytics.catalogue_rating_by_year(refined_fact(spark, landing))


def votes_vs_rating(spark, landing):
    """Scatter points of votes against rating, one per kept episode."""
    return analytics.votes_vs_rating(refined_fact(spark, landing))


def filter_seasons(spark, landing):
    """The fact restricted to the dashboard's default seasons."""
    return analytics.filter_seasons(refined_fact(spark, landing), DASHBOARD_SEASONS)


def drilldown_target(fact: DataFrame) -> tuple[int, int] | None:
    """The series with the most kept episodes (smallest id on ties) and its first season."""
    top = fact.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"), F.min("season_id").alias("s")).orderBy(
        F.col("n").desc(), F.col("series_id").asc()).first()
    return None if top is None else (top["series_id"], top["s"])


def season_drilldown(spark, landing):
    """The drill-down: one season's episodes in episode order."""
    fact = refined_fact(spark, landing)
    target = drilldown_target(fact)
    if target is None:
        return analytics.season_drilldown(fact, -1, -1)
    return analytics.season_drilldown(fact, *target)


def votes_rating_relation(spark, landing):
    """Per series: point count, Pearson r, slope and intercept of rating on votes."""
    return analytics.votes_rating_relation(refined_fact(spark, landing))


def votes_rating_relation_by_season(spark, landing):
    """The votes-versus-rating relation per season."""
    return analytics.votes_rating_relation(refined_fact(spark, landing), per_season=True)


def season_rating_change(spark, landing):
    """Each season's mean rating beside the previous season's, and the change."""
    return analytics.season_rating_change(refined_fact(spark, landing))


def top_voted_season(spark, landing):
    """Each series' most-voted season and its share of the series' votes."""
    return analytics.top_voted_season(refined_fact(spark, landing))


def season_vote_concentration(spark, landing):
    """Per series: the most-voted season's share of the votes and their Gini coefficient."""
    return analytics.season_vote_concentration(refined_fact(spark, landing))


def series_status_ratings(spark, landing):
    """Mean episode rating by series status and original language."""
    docs = _indexed(spark, landing)
    return analytics.series_status_ratings(fact_from_documents(docs), series_dimension(docs))


def series_rating_summary(spark, landing):
    """Catalogue overview per series: seasons, episodes, rating, votes, air-date span."""
    return analytics.series_rating_summary(refined_fact(spark, landing))


def rating_percentiles_by_season(spark, landing):
    """Approximate median and 90th percentile of ratings per season."""
    return analytics.rating_percentiles_by_season(refined_fact(spark, landing))


def rating_decline_onset(spark, landing):
    """The season from which each series' ratings fall for good."""
    return analytics.rating_decline_onset(refined_fact(spark, landing))


def director_rating_trend(spark, landing):
    """Each director's episodes and mean rating per air year."""
    return analytics.director_rating_trend(refined_fact(spark, landing))


def guest_star_rating_lift(spark, landing):
    """Guest actors' episodes rated against their series' average."""
    fact, actors = _fact_and_actors(spark, landing)
    return analytics.guest_star_rating_lift(fact, star.cast_credits(actors))


def actor_episode_counts(spark, landing):
    """Guest actors by episodes, series and distinct characters."""
    return analytics.actor_episode_counts(star.cast_credits(_kept_actors(spark, landing)))


def approx_distinct_guests_by_series(spark, landing):
    """Estimated number of distinct guest actors per series."""
    return analytics.approx_distinct_guests_by_series(star.cast_credits(_kept_actors(spark, landing)))


def people_directory(spark, landing):
    """Everyone credited as director or guest, spellings of a name brought together."""
    docs = kept_documents(_indexed(spark, landing))
    return people.directory(people.credited_names(docs.listed(), docs.detail_rows))


def weighted_episode_ranking(spark, landing):
    """The catalogue's rated episodes, best first, by a rating that allows for vote counts."""
    return analytics.weighted_episode_ranking(kept_documents(_indexed(spark, landing)).episodes())


def adjusted_director_ratings(spark, landing):
    """Directors' ratings with the level of the seasons they worked on taken out."""
    episodes, _ = _kept(spark, landing)
    return effects.adjusted_director_ratings(episodes)


# Monitoring -----------------------------------------------------------------------

def late_document_report(spark, landing):
    """Landing report per document table and run date."""
    parts = [
        monitoring.landing_report(
            load_documents(spark, landing, kind, distinct=False, columns=["fetched_at", "landed_at"]),
            kind, DOCUMENT_KEYS[kind])
        for kind in ("series_docs", "season_docs", "episode_docs")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def unmatched_episode_documents(spark, landing):
    """Listed episodes without detail documents, and detail documents never listed."""
    docs = _docs(spark, landing)
    return monitoring.unmatched_episode_documents(docs.listed(), docs.detail_rows)


def missing_seasons(spark, landing):
    """Ranges of seasons that a run failed to fetch, and whether the star lacks them."""
    docs = _indexed(spark, landing)
    return monitoring.missing_seasons(docs.series_rows, docs.season_rows, docs.latest_run_dates())


def series_snapshot_history(spark, landing):
    """Per series: run dates fetched and the snapshot the star keeps."""
    docs = _docs(spark, landing)
    return monitoring.series_snapshot_history(docs.series, docs.episodes())


def snapshot_vote_growth(spark, landing):
    """Votes and rating gained by each episode since its previous snapshot."""
    return monitoring.snapshot_vote_growth(_docs(spark, landing).episodes())
