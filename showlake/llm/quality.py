"""A ledger of quality rules: each rule is judged once, policies are applied afterwards.

``measure`` reads every text once and stores plain measurements. ``ledger`` turns them
into one bit for each failed rule. A policy is a set of rules under a version name;
applying another one, or asking what a rule alone removes, reads only the ledger.

Nulls count as empty text, which has no words and therefore fails ``too_few_words``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlake.llm.words import small_slices, text_bytes, window_hashes, word_hashes

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER, LOWER = (bytes(range(ord(a), ord(a) + 26)) for a in "Aa")

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_lower", "n_exclaims",
    "n_distinct_words",
]


def rules() -> dict[str, Column]:
    """Each rule's condition of failure, over the measurements.

    A rule's place gives its bit in ``failures``: only append new ones.
    """
    c = F.col
    return {
        "too_few_words": c("n_words") < 50,
        "repeated_phrases": 100 * c("n_repeat_words") > 50 * c("n_words"),
        "odd_word_length": (c("word_chars") < 2 * c("n_words")) | (c("word_chars") > 15 * c("n_words")),
        "many_symbols": 10 * c("n_symbols") > c("n_words"),
        "repeated_lines": 10 * c("n_dup_lines") > 3 * c("n_lines"),
        "shouting": c("n_upper") > c("n_lower"),
        "many_exclaims": 10 * c("n_exclaims") > c("n_words"),
        "few_distinct_words": 20 * c("n_distinct_words") < c("n_words"),
    }


BASE = ("too_few_words", "repeated_phrases")
POLICIES = {
    "base": BASE,
    "2024-1": (*BASE, "odd_word_length", "many_symbols", "repeated_lines", "shouting", "many_exclaims"),
}


def _measured(text: str | None) -> tuple[int, ...]:
    data = text_bytes(text)
    words = data.split()
    spaces = len(data) - len(data.translate(None, SPACES))
    lines = [line for line in data.split(b"\n") if line.strip()]
    hashes = word_hashes(words)
    windows = window_hashes(hashes, 3)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    found = np.flatnonzero(counts[which] > 1) if len(windows) else np.empty(0, np.int64)
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[found + i] = True
    without = lambda some: len(data) - len(data.translate(None, some))
    return (
        len(words), len(text or "") - spaces, without(SYMBOLS), len(lines), len(lines) - len(set(lines)),
        int(covered.sum()), without(UPPER), without(LOWER), data.count(b"!"), len(set(words)),
    )


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """doc_id and the MEASURES of each document's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, text):
            rows = np.array([_measured(t) for t in batch.column(text).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(rows[:, i]) for i in range(len(MEASURES)))], ["doc_id", *MEASURES]
            )

    columns = documents.select("doc_id", text)
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{m} bigint" for m in MEASURES))


def ledger(measured: DataFrame) -> DataFrame:
    """Add ``failures``, with one bit for each rule that a document fails."""
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(rules().values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failures", total.cast("bigint"))


def mask(names: tuple[str, ...]) -> int:
    """The bits of some rules."""
    places = {name: i for i, name in enumerate(rules())}
    return sum(1 << places[name] for name in names)


def apply_policy(entries: DataFrame, version: str) -> DataFrame:
    """Add ``kept``: whether a document fails no rule of the policy."""
    return entries.withColumn("kept", F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version]))) == 0)


def ablations(entries: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and that only it removes.

    Documents are first counted by their failure bits, so the work after the first
    aggregation depends on the number of rules alone.
    """
    policy = mask(POLICIES[version])
    counts = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy)).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    one = [F.struct(F.lit(name).alias("rule"), F.lit(mask((name,))).cast("bigint").alias("bit")) for name in POLICIES[version]]
    each = counts.select("failed", "n", F.explode(F.array(*one)).alias("r")).select("failed", "n", "r.*")
    count_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return each.groupBy("rule").agg(
        count_if(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        count_if(F.col("failed") == F.col("bit")).alias("n_removed_by_it_alone"),
    )


def judge(documents: DataFrame, version: str = "2024-1") -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    judged = apply_policy(ledger(measure(documents)), version)
    return judged.withColumn("base_failed", F.col("failures").bitwiseAND(F.lit(mask(BASE))) != 0)
