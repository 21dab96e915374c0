"""Draw documents that resemble a target collection, by importance resampling.

Features are runs of one to three words, counted in a fixed number of hashed buckets. A
bucket's gain is the logarithm of its share in the target over its share in the corpus. A
document weighs the sum of its features' gains; with noise of the right kind added (the
Gumbel trick), the highest scores are a random draw in proportion to the weights. The
noise comes from a hash of the doc_id, so reruns draw the same documents.

The words are read from UTF-8 bytes: a table of 256 bytes lower-cases A-Z and blanks all
separators, ``bytes.split`` cuts, and the checksum of a longer run goes on from that of
the run without its last word.

Null and empty texts have no features, weigh 0 and are never drawn. Rows with the same
doc_id are scored alike and ranked one after the other; a null doc_id is hashed as an
empty one and comes after all others of its score. Without target texts, documents with
rarer features weigh more. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showlake.llm.staging import stored
from showlake.llm.words import plain_words, small_slices, text_bytes

BUCKETS = 10_000
LEAST_WORDS = 20
#: The part of a 64-bit row number that counts rows within a partition.
ROW_BITS = 33
WEIGHTS = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every run of one to three words, repeats included."""
    more = [b" " + word for word in words]
    one = list(map(crc32, words))
    two = list(map(crc32, more[1:], one))
    return np.fromiter(chain(one, two, map(crc32, more[2:], two)), np.int64) % BUCKETS


def count_buckets(texts: DataFrame) -> DataFrame:
    """(bucket, n) over all features of a table's texts; a task sends each bucket once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in small_slices(batches):
            for text in batch.column("text").to_pylist():
                counts.update(feature_buckets(plain_words(text_bytes(text))).tolist())
        columns = [pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "n"])

    return texts.select("text").mapInArrow(run, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def gains(corpus: dict[int, int], target: dict[int, int]) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down; every count is raised by one."""
    s_all, t_all = float(sum(corpus.values()) + BUCKETS), float(sum(target.values()) + BUCKETS)
    ratio = lambda b: (target.get(b, 0) + 1) * s_all / ((corpus.get(b, 0) + 1) * t_all)
    return np.array([math.floor(1000 * math.log(ratio(b))) for b in range(BUCKETS)], np.int64)


def weigh(documents: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            found = []
            for text in batch.column("text").to_pylist():
                words = plain_words(text_bytes(text))
                buckets = feature_buckets(words)
                found.append((len(words), len(buckets), int(gain[buckets].sum())))
            columns = [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*found))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, WEIGHTS)


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Score all documents against ``target`` and rank those drawn.

    ``percent`` of the documents with at least LEAST_WORDS words are drawn. Returns every
    document's doc_id, n_words, n_features, weight, score and rank (null if not drawn).
    Only bucket counts, at most BUCKETS rows a table, come to Spark's driver.
    """
    gain = gains(*(dict(count_buckets(texts).collect()) for texts in (documents, target)))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    part = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((part + 0.5) / F.lit(4294967296.0))))
    can_be_drawn = F.col("n_words") >= LEAST_WORDS
    scored = stored(
        weigh(documents, gain).select("*", (F.col("weight") + noise).alias("score"), can_be_drawn.alias("open")), "scores"
    )
    drawn = scored.where("open").count() * percent // 100

    # Ranges of the order are numbered in parallel and shifted by the sizes of those before.
    order = [F.col("open").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = stored(
        scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "ranks",
    )
    part_of = F.shiftright("place", ROW_BITS).alias("range")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part_of).agg(F.count("*").alias("size"))
    before = sizes.select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))  # a row for each range
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << ROW_BITS) - 1)) + 1
    ranked = placed.withColumn("range", part_of).join(F.broadcast(before), "range")
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
