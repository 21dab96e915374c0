"""A small made-up landing folder with known answers.

One series (id 1) reporting two seasons, fetched on 2024-01-15. Season 0 holds a
special that must never load. All names, titles and numbers are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from showlake.schemas import EPISODE_DOC, SEASON_DOC, SERIES_DOC

RUN = dt.date(2024, 1, 15)
FETCHED = dt.datetime(2024, 1, 15, 3, 0, 0)
LANDED = dt.datetime(2024, 1, 15, 3, 5, 0)

# (season, episode, title, rating, votes, air date, crew [(name, job)], guests [(name, character)])
EPISODES = [
    (0, 1, "Especial", 10.0, 5, "2020-12-01", [("Dora", "Director")], [("Max", "Host")]),
    (1, 1, "Aurora", 7.0, 100, "2020-12-27", [("Ana", "Director"), ("Wes", "Writer")],
     [("Zoe", "Guard"), ("Ivo", "Smith"), ("Érica", "Queen")]),
    (1, 2, "Maré", 9.0, 200, "2021-01-03", [("Bruno", "Director"), ("Ana", "Director")], [("Zoe", "Guard")]),
    (1, 3, "Névoa", 8.0, 60, "2021-01-03", [("Bruno", "Director"), ("Caio", "Assistant Director")], []),
    (2, 1, "Cinza", 6.0, 300, "2022-04-10", [("Ana", "Director")],
     [("Ivo", "Smith"), ("Ivo", "Ghost"), ("Ivo", "Ghost")]),
    (2, 2, "Fim", 4.0, 500, None, [("Wes", "Writer")], [("Zoe", "Captain")]),
]


def documents(episodes=EPISODES, run_date=RUN, series_id=1, seasons=2, skip_details=()):
    """Rows of the three document tables for one fetch of one series."""
    landed = (dt.datetime.combine(run_date, FETCHED.time()), dt.datetime.combine(run_date, LANDED.time()))
    series = [(series_id, run_date, *landed, "Série", "pt", "Ended", "2020-12-01", seasons)]
    by_season: dict[int, list] = {}
    for s, e, title, rating, votes, air, _, _ in episodes:
        by_season.setdefault(s, []).append((e, title, rating, votes, air, 50))
    season_rows = [(series_id, s, run_date, *landed, f"Temporada {s}", eps) for s, eps in sorted(by_season.items())]
    detail_rows = [
        (series_id, s, e, run_date, *landed,
         [(n, j, "Directing") for n, j in crew], [(n, c, i) for i, (n, c) in enumerate(guests)])
        for s, e, _, _, _, _, crew, guests in episodes
        if (s, e) not in skip_details
    ]
    return series, season_rows, detail_rows


def write_landing(spark: SparkSession, path: str, *fetches) -> str:
    """Write fetches (tuples from :func:`documents`) as a Parquet landing folder."""
    series, seasons, details = [], [], []
    for a, b, c in fetches:
        series += a
        seasons += b
        details += c
    spark.createDataFrame(series, SERIES_DOC).write.mode("overwrite").parquet(f"{path}/series_docs.parquet")
    spark.createDataFrame(seasons, SEASON_DOC).write.mode("overwrite").parquet(f"{path}/season_docs.parquet")
    spark.createDataFrame(details, EPISODE_DOC).write.mode("overwrite").parquet(f"{path}/episode_docs.parquet")
    return path
