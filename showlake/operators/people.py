"""People credited on episodes, with the different spellings of a name brought together."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlake.functions.columns import director_names
from showlake.operators.flatten import DETAIL_KEY

#: All characters that Unicode calls white space.
WHITE_SPACE = r"[\u0009-\u000D\u0020\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def single_spaced(name: Column | str) -> Column:
    """The name without white space at its ends and with single spaces inside."""
    return F.btrim(F.regexp_replace(name, WHITE_SPACE, " "), F.lit(" "))


def composed(rows: DataFrame, column: str) -> DataFrame:
    """``column`` in Unicode form NFC, in which a letter with its accent is one character.

    Spark has no function for this, so rows pass through Python as Arrow batches; only
    names with characters beyond ASCII are looked at there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            names = batch.column(at)
            other = pc.fill_null(pc.invert(pc.string_is_ascii(names)), False)
            new = [unicodedata.normalize("NFC", name) for name in names.filter(other).to_pylist()]
            yield batch.set_column(at, column, pc.replace_with_mask(names, other, pa.array(new, names.type)))

    return rows.mapInArrow(run, rows.schema)


def credited_names(episodes: DataFrame, details: DataFrame) -> DataFrame:
    """Each listed episode's distinct credited names as written, with their roles.

    ``details`` may hold repeated documents. Only names are sent on; a director's job must
    be exactly ``Director``.
    """
    role = lambda names, directed: F.transform(F.array_distinct(names), lambda n: F.struct(F.lit(directed).alias("directed"), n.alias("name")))
    slim = details.select(
        "series_id", F.col("season_number").alias("season"), "episode_number", "run_date",
        F.concat(
            role(director_names("crew"), True),
            role(F.coalesce(F.col("guest_stars.name"), F.array().cast("array<string>")), False),
        ).alias("credits"),
    )
    listed = slim.dropDuplicates(DETAIL_KEY).join(episodes.select(*DETAIL_KEY), DETAIL_KEY, "left_semi")
    return listed.select("series_id", "season", "episode_number", F.inline("credits"))


def directory(credits: DataFrame) -> DataFrame:
    """One row per person: episodes directed, episodes as a guest, series and spellings.

    ``credits`` comes from :func:`credited_names`. Names differ by case and merge namesakes.
    """
    spaced = credits.withColumn("person", single_spaced("name")).where("person <> ''")
    episode = F.struct("series_id", "season", "episode_number")
    return composed(spaced, "person").groupBy("person").agg(
        F.count_distinct(F.when(F.col("directed"), episode)).alias("directed_episodes"),
        F.count_distinct(F.when(~F.col("directed"), episode)).alias("guest_episodes"),
        F.count_distinct("series_id").alias("series"),
        F.count_distinct("name").alias("spellings"),
    )


def name_digests(names: DataFrame) -> DataFrame:
    """Each non-blank ``name`` with a digest that all spellings of a person share."""
    spaced = names.select("name", single_spaced("name").alias("_person")).where("_person <> ''")
    return composed(spaced, "_person").select("name", F.sha2("_person", 256).alias("digest"))


def _credited(list_column: str) -> Column:
    return F.coalesce(F.col(list_column)["name"], F.array().cast("array<string>"))


def spellings(details: DataFrame, listed: DataFrame) -> Column:
    """All spellings, in episode documents, of the people whose ``digest`` is in ``listed``.

    The list is a scalar subquery: it grows with the people listed, not with the documents.
    """
    names = details.select(F.explode(F.array_distinct(F.concat(_credited("crew"), _credited("guest_stars")))).alias("name"))
    found = name_digests(names.distinct()).join(listed, "digest", "left_semi")
    return found.agg(F.collect_set("name")).scalar()


def without_people(details: DataFrame, listed: DataFrame) -> DataFrame:
    """Episode documents without the crew and guest credits of the people in ``listed``."""
    kept = lambda credit: ~F.coalesce(F.array_contains("_gone", credit["name"]), F.lit(False))
    marked = details.withColumn("_gone", spellings(details, listed))
    return marked.withColumns({c: F.filter(c, kept) for c in ("crew", "guest_stars")}).drop("_gone")


def dates_crediting(details: DataFrame, listed: DataFrame) -> DataFrame:
    """Run dates with a document that credits someone in ``listed``."""
    marked = details.withColumn("_gone", spellings(details, listed))
    return marked.where(F.arrays_overlap(F.concat(_credited("crew"), _credited("guest_stars")), "_gone")).select("run_date").distinct()
