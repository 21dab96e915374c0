"""Token totals by source, language and tokenizer version, kept up to date by changes.

A change is a document that came, went or was revised. Each batch of changes becomes
signed sums, which are appended under the batch's name; totals are the sums of all
batches. A batch that is committed again, after a crash or by mistake, counts once:
every attempt states how many rows it has, and the first whole attempt holds.

Nulls: a null text is no document (that side of a change is empty), while an empty text
is a document without tokens. A null source or language is a group of its own.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlake.llm.token_files import ENCODED_BYTES, library_encoder
from showlake.llm.words import small_slices

GROUP = ["source", "lang", "tokenizer"]
STORED = "source string, lang string, tokenizer string, documents bigint, tokens bigint, batch string, attempt string, n_rows bigint"


def inserts(documents: DataFrame) -> DataFrame:
    """New documents as signed changes; a null text counts as empty."""
    return documents.select("source", "lang", F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("sign"))


def deletes(documents: DataFrame) -> DataFrame:
    """Documents that went, as they were."""
    return inserts(documents).withColumn("sign", F.lit(-1))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Documents whose text, source or language changed: what they were, and what they are."""
    return deletes(before).unionByName(inserts(after))


def deltas(changes: DataFrame, definition: str, version: str) -> DataFrame:
    """Signed sums of documents and tokens by group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(definition)
        for batch in small_slices(batches, size=ENCODED_BYTES):
            counts = pa.array([len(ids) for ids in encode(batch.column("text").to_pylist())], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], counts], ["source", "lang", "sign", "tokens"])

    counted = changes.select("source", "lang", "sign", "text").mapInArrow(run, "source string, lang string, sign int, tokens bigint")
    return counted.groupBy("source", "lang", F.lit(version).alias("tokenizer")).agg(
        F.sum(F.col("sign").cast("bigint")).alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
    )


def commit(changes: DataFrame, path: str, batch: str) -> None:
    """Append the sums of one batch to the rollup in ``path``."""
    summed = changes.checkpoint()  # one row for each group
    attempt = f"{time.time_ns():020}-{uuid.uuid4().hex}"  # in order of time
    marks = {"batch": F.lit(batch), "attempt": F.lit(attempt), "n_rows": F.lit(summed.count())}
    summed.withColumns(marks).write.mode("append").parquet(path)


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens of each group after all batches."""
    rows = spark.read.schema(STORED).parquet(path)
    whole = rows.groupBy("batch", "attempt", "n_rows").agg(F.count(F.lit(1)).alias("found")).where("found = n_rows")
    valid = whole.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return rows.join(valid, ["batch", "attempt"]).groupBy(*GROUP).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
