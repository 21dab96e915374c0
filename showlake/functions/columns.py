"""Column expressions shared by the operators.

Every helper returns a built-in Spark ``Column``; none of them is a Python UDF, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIRECTOR_JOB = "Director"
NAME_SEPARATOR = ", "
TOKEN_SEPARATOR = ","
# Ratings carry at most three decimals; six keep every value exact.
EXACT_RATING = "decimal(18,6)"
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def director_names(crew: Column | str, job: str = DIRECTOR_JOB) -> Column:
    """Names of crew entries whose job equals ``job`` exactly, in credit order.

    Repeats and null names are kept; a null crew list gives an empty list. Only the two
    fields used are read from the documents.
    """
    credits = F.arrays_zip(_col(crew)["name"], _col(crew)["job"])
    picked = F.transform(F.filter(credits, lambda c: c["job"] == F.lit(job)), lambda c: c["name"])
    return F.coalesce(picked, F.array().cast("array<string>"))


def join_names(names: Column | str) -> Column:
    """Join a list of names with comma and space, skipping nulls; no names give ''."""
    return F.coalesce(F.array_join(_col(names), NAME_SEPARATOR), F.lit(""))


def split_names(text: Column | str) -> Column:
    """Split a directors text at every bare comma, without trimming; '' gives ['']."""
    return F.split(_col(text), TOKEN_SEPARATOR, -1)


def clean_name_tokens(text: Column | str) -> Column:
    """Trimmed, non-empty, distinct comma tokens of a directors text, in first-seen order."""
    trimmed = F.transform(split_names(text), lambda t: F.trim(t))
    return F.array_distinct(F.filter(trimmed, lambda t: t != F.lit("")))


def episode_label(season: Column | str, episode: Column | str) -> Column:
    """The view's episode id, ``<season>x<episode>`` unpadded: season 12 episode 10 is 12x10."""
    return F.concat(_col(season).cast("string"), F.lit("x"), _col(episode).cast("string"))


def to_int_or_null(c: Column | str) -> Column:
    """Cast to int; values outside the 32-bit range become null instead of failing."""
    return _col(c).try_cast("int")


def strict_date(text: Column | str) -> Column:
    """A date only when the text is a valid ``yyyy-MM-dd`` calendar date, else null."""
    t = _col(text)
    return F.when(t.rlike(STRICT_DATE_PATTERN), t.try_cast("date"))


def date_key(d: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def exact_mean(c: Column | str) -> Column:
    """Plain mean of the non-null values, null when there are none.

    The sum runs in decimal, so it does not depend on the order in which partial
    aggregates merge; equal means therefore compare exactly, which rankings need.
    """
    v = _col(c)
    total = F.sum(v.cast(EXACT_RATING)).cast("double")
    return F.try_divide(total, F.count(v).cast("double"))


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; other blanks are data."""
    return F.btrim(_col(c), F.lit(" "))


def blank_to_null(c: Column | str) -> Column:
    v = _col(c)
    return F.when(v != F.lit(""), v)
