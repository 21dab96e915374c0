"""Declared schemas and key lists for every table of the lake.

Documents are never read with schema inference: inference costs an extra pass over
the data and silently changes types when a day's files happen to lack a field.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Landed API documents -------------------------------------------------------

EPISODE_ENTRY = _struct(
    ("episode_number", LONG),
    ("name", STRING),
    ("vote_average", DOUBLE),
    ("vote_count", LONG),
    ("air_date", STRING),
    ("runtime", LONG),
)

CREW_ENTRY = _struct(("name", STRING), ("job", STRING), ("department", STRING))
GUEST_ENTRY = _struct(("name", STRING), ("character", STRING), ("order", LONG))

_LANDING = (("run_date", DATE), ("fetched_at", TIMESTAMP), ("landed_at", TIMESTAMP))

SERIES_DOC = _struct(
    ("series_id", LONG),
    *_LANDING,
    ("name", STRING),
    ("original_language", STRING),
    ("status", STRING),
    ("first_air_date", STRING),
    ("number_of_seasons", LONG),
)

SEASON_DOC = _struct(
    ("series_id", LONG),
    ("season_number", LONG),
    *_LANDING,
    ("name", STRING),
    ("episodes", T.ArrayType(EPISODE_ENTRY, True)),
)

EPISODE_DOC = _struct(
    ("series_id", LONG),
    ("season_number", LONG),
    ("episode_number", LONG),
    *_LANDING,
    ("crew", T.ArrayType(CREW_ENTRY, True)),
    ("guest_stars", T.ArrayType(GUEST_ENTRY, True)),
)

DOCUMENT_SCHEMAS = {
    "series_docs": SERIES_DOC,
    "season_docs": SEASON_DOC,
    "episode_docs": EPISODE_DOC,
}

# A document's identity: landed copies of one fetch share these columns.
DOCUMENT_KEYS = {
    "series_docs": ["series_id", "run_date"],
    "season_docs": ["series_id", "season_number", "run_date"],
    "episode_docs": ["series_id", "season_number", "episode_number", "run_date"],
}

# Raw zone (JSON Lines, one folder per table and day) -----------------------

RAW_EPISODES = _struct(
    ("series_id", LONG),
    ("season", LONG),
    ("episode_number", LONG),
    ("title", STRING),
    ("vote_average", DOUBLE),
    ("vote_count", LONG),
    ("air_date", STRING),
    ("directors", STRING),
    ("total_season_vote_count", LONG),
)

RAW_ACTORS = _struct(
    ("series_id", LONG),
    ("season", LONG),
    ("episode_number", LONG),
    ("actor", STRING),
    ("character", STRING),
)

RAW_SCHEMAS = {"episodes": RAW_EPISODES, "actors": RAW_ACTORS}

# Trusted zone: raw columns plus the processing_date partition column.
PARTITION_COLUMN = "processing_date"

# Refined star ----------------------------------------------------------------

FACT_EPISODES = _struct(
    ("series_id", LONG),
    ("season_id", INT),
    ("episode_number", INT),
    ("title", STRING),
    ("vote_average", DOUBLE),
    ("vote_count", INT),
    ("air_date", DATE),
    ("directors", STRING),
    ("total_season_vote_count", INT),
    ("processing_date", DATE),
)

SNAPSHOT_CHANGES = T.StructType([
    *RAW_EPISODES.fields[:3], T.StructField("changed_on", DATE), T.StructField("change", STRING), *RAW_EPISODES.fields[3:],
])

DIMENSION_NAMES = ("dim_seasons", "dim_episodes", "dim_cast", "dim_directors", "dim_dates")
STAR_NAMES = ("fact_episodes",) + DIMENSION_NAMES
FULL_VIEW_NAME = "full_view"

# Keys: SK identifies a season, EK an episode, in every zone.
SEASON_KEY = ["series_id", "season_id"]
EPISODE_KEY = ["series_id", "season_id", "episode_number"]
RAW_EPISODE_KEY = ["series_id", "season", "episode_number"]
