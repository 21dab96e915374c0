"""The corpus operators applied to whole tables, with the parameters used in production."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlake.llm import (
    bpe, clustering, decontamination, exact_dedup, importance, mixing, near_duplicates, perspectives, quality,
    repeated_passages, token_counts, token_files, toxicity,
)
from showlake.session import ensure_checkpoint_dir, new_work_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def tokenizer_definition(folder: str | None = None, name: str = TOKENIZER) -> str:
    """A tokenizer's JSON text; the folder defaults to the environment's TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files and describe each one as read back."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, sf_dir), path, tokenizer_definition(), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of shingles and its group of near-duplicates."""
    return near_duplicates.similar_groups(documents(spark, sf_dir))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays."""
    groups = exact_dedup.groups_of_copies(documents(spark, sf_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of each document."""
    return quality.judge(documents(spark, sf_dir))


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens by source and language, the table taken in as one batch."""
    path = new_work_dir(spark, "token-counts")
    changes = token_counts.inserts(documents(spark, sf_dir))
    token_counts.commit(token_counts.deltas(changes, tokenizer_definition(), TOKENIZER), path, "documents")
    return token_counts.totals(spark, path)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity; a quarter of the labels is held out of training."""
    texts = documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scores = toxicity.score(texts, toxicity.fit(texts, labels))
    predicted = (F.col("score") >= toxicity.SCORE_LIMIT).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "toxic")


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's words, how many of them repeat an earlier document, and a digest of the rest."""
    left = repeated_passages.remove_repeated(documents(spark, sf_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def encoding_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of tokens and digests of its ids and of the text they decode to."""
    return bpe.encoding_digests(documents(spark, sf_dir), tokenizer_definition())


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix to target weights takes, and in which slots."""
    return mixing.plan(documents(spark, sf_dir))


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation as a training sample from each speaker's side."""
    ensure_checkpoint_dir(spark)
    return perspectives.rotate(spark.read.parquet(f"{sf_dir}/conversations.parquet"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's cluster, its distance from the centroid and the inertia of the clustering."""
    ensure_checkpoint_dir(spark)
    placed = clustering.cluster(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return placed.withColumn("centroid_sha256", F.sha2("centroid", 256)).drop("centroid")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's words that stand in benchmark passages, and a digest of the items they are from."""
    leaks = decontamination.find_leaks(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return leaks.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's likeness to the benchmark's texts, and its rank if it is drawn."""
    drawn = importance.resample(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
