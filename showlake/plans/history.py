"""Set-based extraction plans over the landed documents.

One plan extracts every run date at once, with the run date in every key, so the
whole snapshot history costs one pass over the documents instead of one pass per
day. When only each series' newest snapshot is wanted (the refined star), the newest
date is found from the small season documents first and pushed into the scan of the
large episode documents as a semi join, before the extraction join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showlake.operators.flatten import (
    extract,
    extract_by_date,
    flatten_episodes,
    raw_actor_rows,
    raw_episode_rows,
    regular_seasons,
)
from showlake.operators.snapshots import as_date
from showlake.operators.star import dim_series, fact_episodes
from showlake.sources.documents import load_documents
from showlake.schemas import DOCUMENT_KEYS, PARTITION_COLUMN

#: Episode documents of one run date that a task should get at most, about.
SHARE_ROWS = 100_000


@dataclass
class Documents:
    """The three document sets as landed (pruned to the fields the jobs use).

    Landed files can repeat; the ``series``, ``seasons`` and ``details`` properties
    give each document once. Steps whose result repeats cannot change (maxima, semi
    joins) read the landed rows directly and skip that shuffle; the extraction slims
    episode documents before removing repeats.
    """

    series_rows: DataFrame
    season_rows: DataFrame
    detail_rows: DataFrame
    index: DataFrame | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, landing: str, run_date=None, fmt: str = "parquet", index: DataFrame | None = None
    ) -> "Documents":
        """``index`` is the landing folder's snapshot index, if one is kept (see :meth:`snapshot_index`)."""
        def rows(kind: str, payload: list[str]) -> DataFrame:
            return load_documents(spark, landing, kind, run_date, fmt, payload, distinct=False)

        return cls(
            rows("series_docs", ["number_of_seasons", "name", "status", "original_language"]),
            rows("season_docs", ["episodes"]),
            rows("episode_docs", ["crew", "guest_stars"]),
            index,
        )

    # Series and season rows are pruned to their key and payload, so a plain distinct
    # (a hash aggregate on those columns) removes repeats without a sort.
    @property
    def series(self) -> DataFrame:
        return self.series_rows.select(*DOCUMENT_KEYS["series_docs"], "number_of_seasons").distinct()

    @property
    def seasons(self) -> DataFrame:
        return self.season_rows.distinct()

    @property
    def details(self) -> DataFrame:
        return self.detail_rows.dropDuplicates(DOCUMENT_KEYS["episode_docs"])

    def where(self, condition) -> "Documents":
        return Documents(
            self.series_rows.where(condition), self.season_rows.where(condition), self.detail_rows.where(condition),
            None if self.index is None else self.index.where(condition),
        )

    def regular(self) -> DataFrame:
        """Regular season documents, each once."""
        return regular_seasons(self.seasons, self.series_rows)

    def episodes(self) -> DataFrame:
        """Listed episodes of regular seasons on every run date, with season totals."""
        return flatten_episodes(self.regular(), with_season_totals=True)

    def listed(self) -> DataFrame:
        """Keys of the listed episodes of regular seasons; no other field of an episode is read or kept in memory."""
        slim = self.season_rows.select(
            "series_id", "season_number", "run_date",
            F.transform("episodes", lambda e: F.struct(e["episode_number"].alias("episode_number"))).alias("episodes"))
        return regular_seasons(slim.distinct(), self.series_rows).select(
            "series_id", F.col("season_number").alias("season"), "run_date", F.inline("episodes")
        ).select("series_id", "season", "episode_number", "run_date")

    def extraction(self) -> DataFrame:
        return extract(self.episodes(), self.detail_rows)

    def extraction_by_date(self) -> DataFrame:
        """The extraction with each run date's rows in few tasks, for writing a folder for each date."""
        largest = self.detail_rows.groupBy("run_date").count().agg(F.max("count")).first()[0] or 0
        regular = regular_seasons(self.season_rows, self.series_rows)
        return extract_by_date(regular, self.detail_rows, largest // SHARE_ROWS + 1)

    def snapshot_index(self) -> DataFrame:
        """Which fetches list episodes: (series_id, run_date, has_episodes), a row for each fetched series and day.

        Found from the season documents' numbers alone; no other field of an episode is read.
        """
        slim = self.season_rows.select(
            "series_id", "season_number", "run_date", F.col("episodes.episode_number").alias("episodes")
        )
        listing = regular_seasons(slim, self.series_rows).where(F.size("episodes") > 0)
        fetched = self.series_rows.select("series_id", "run_date", F.lit(False).alias("has_episodes"))
        found = fetched.unionByName(listing.select("series_id", "run_date", F.lit(True).alias("has_episodes")))
        return found.groupBy("series_id", "run_date").agg(F.max("has_episodes").alias("has_episodes"))

    def indexed(self) -> "Documents":
        """The same documents with their index worked out once, unless they have one already.

        Every later step then reads the small index in place of the season documents.
        """
        return self if self.index is not None else replace(self, index=self.snapshot_index().checkpoint(eager=True))

    def latest_run_dates(self) -> DataFrame:
        """Each series' newest run date listing at least one regular-season episode."""
        index = self.snapshot_index() if self.index is None else self.index
        return index.where("has_episodes").groupBy("series_id").agg(F.max("run_date").alias("run_date"))


def update_index(docs: Documents, path: str) -> None:
    """Put the snapshot index of newly landed documents into the table at ``path``.

    ``docs`` must hold whole run dates; their partitions are replaced, all others stay.
    """
    index = docs.snapshot_index().repartition("run_date")
    index.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("series_id bigint, has_episodes boolean, run_date date").parquet(path)


def extraction_history(docs: Documents) -> tuple[DataFrame, DataFrame]:
    """Raw episodes and raw actors of every run date, each row carrying its run_date."""
    extracted = docs.extraction()
    return raw_episode_rows(extracted), raw_actor_rows(extracted)


def as_snapshots(df: DataFrame) -> DataFrame:
    """Raw rows with their run date as the trusted zone's ``processing_date``, last."""
    cols = [c for c in df.columns if c != "run_date"]
    return df.select(*cols, F.col("run_date").alias(PARTITION_COLUMN))


def kept_documents(docs: Documents) -> Documents:
    """The documents of each series' newest snapshot with episodes, pruned before the join."""
    latest = docs.latest_run_dates()
    keep = ["series_id", "run_date"]
    # The series documents only tell which of these seasons are regular ones.
    return replace(
        docs,
        season_rows=docs.season_rows.join(latest, keep, "left_semi"),
        detail_rows=docs.detail_rows.join(latest, keep, "left_semi"),
    )


def kept_snapshot(docs: Documents) -> tuple[DataFrame, DataFrame]:
    """Trusted-style episodes and actors of each series' newest snapshot."""
    episodes, actors = extraction_history(kept_documents(docs))
    return as_snapshots(episodes), as_snapshots(actors)


def series_dimension(docs: Documents) -> DataFrame:
    """Name, status and original language of each series, as of the snapshot the star keeps."""
    return dim_series(docs.series_rows, docs.latest_run_dates())


def newest_run_date(docs: Documents) -> Column:
    """The newest run date of the series documents, as a scalar subquery column.

    It stays part of the plan that uses it, so no separate job fetches it first.
    """
    return docs.series_rows.agg(F.max("run_date")).scalar()


def fact_from_documents(docs: Documents, refine_date: dt.date | str | Column | None = None) -> DataFrame:
    """The refined fact straight from the documents, without writing zones.

    Without ``refine_date`` the fact is stamped with the documents' newest run date.
    """
    episodes, _ = kept_snapshot(docs)
    stamp = newest_run_date(docs) if refine_date is None else refine_date
    return fact_episodes(episodes, stamp if isinstance(stamp, Column) else as_date(stamp))
