"""Exact deduplication as a stream with keyed state on disk.

Arriving documents are reduced to a digest of their text without white space, their
length and their doc_id. A streaming aggregation holds, for each digest ever seen, how
many documents have it and which of them stays: the longest original, then the smallest
doc_id. The doc_id is also where to find the content again. The state lies in RocksDB
and has no expiry, so a copy is found however late it comes. For digests that were hit
more than once the whole contents are compared, so two texts that share a digest by
accident both stay.

A null text counts as empty; all texts without other characters than white space are
equal. Rows are judged by their own text, also when they repeat a doc_id; fully repeated
rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlake.llm.staging import PIECE, spread_join, stored
from showlake.session import new_work_dir
from showlake.sources.files import names_in

STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Only partitions at work keep a database open in an executor's memory and local disk.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
ARRIVAL = "doc_id bigint, digest binary, length int"
LEDGER = "digest binary, n bigint, keeper struct<length: int, place: bigint>"


def normalised(text: str = "text") -> Column:
    """The text without white space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _best() -> Column:
    # The complement turns the order of doc_ids round.
    return F.max(F.struct("length", F.bitwise_not("doc_id").alias("place")))


def keep_ledger(arrivals: str, ledger: str, checkpoint: str, session, batch_bytes: int = 32 << 30) -> None:
    """Take in all arrivals that the state does not know yet; append changed entries to the ledger.

    A batch that is repeated after a crash appends the same entries again, which changes
    nothing: of a digest's entries, the one with the highest count holds.
    """
    new = session.newSession()  # these settings are for this stream only
    parallel = {"spark.sql.shuffle.partitions": session.conf.get("spark.sql.shuffle.partitions")}
    for key, value in (STATE | parallel).items():
        new.conf.set(key, value)
    stream = new.readStream.schema(ARRIVAL).option("maxBytesPerTrigger", batch_bytes).option("recursiveFileLookup", True).parquet(arrivals)
    entries = stream.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), _best().alias("keeper"))
    writer = entries.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    query = writer.foreachBatch(lambda changed, _: changed.write.mode("append").parquet(ledger)).trigger(availableNow=True).start()
    query.awaitTermination()


def groups_of_copies(
    documents: DataFrame,
    digest: Callable[[Column], Column] = sha256,
    piece: int = PIECE,
    state: str | None = None,
    batch: str = "documents",
    earlier: DataFrame | None = None,
) -> DataFrame:
    """For every document: doc_id, digest, keep_id, group_size and kept.

    With ``state``, a folder all executors share, later calls find copies of the documents
    of earlier ones. Each call then needs a ``batch`` name of its own; a call that was
    stopped goes on when it is repeated under the same name. ``earlier`` holds the earlier
    documents, whose contents are looked up for those that were hit; without it, texts
    that share a digest across batches count as equal.
    """
    spark = documents.sparkSession
    work = state or new_work_dir(spark, "exact-dedup")
    folder = f"{work}/arrivals/{batch}"
    if "_SUCCESS" not in names_in(spark, folder):
        documents.select(
            F.col("doc_id").cast("bigint"), digest(normalised()).alias("digest"), F.coalesce(F.char_length("text"), F.lit(0)).alias("length")
        ).write.mode("overwrite").parquet(folder)
    keep_ledger(f"{work}/arrivals", f"{work}/ledger", f"{work}/state", spark)

    # A stream without rows leaves no ledger.
    entries = spark.read.schema(LEDGER).parquet(f"{work}/ledger") if names_in(spark, f"{work}/ledger") else spark.createDataFrame([], LEDGER)
    latest = entries.groupBy("digest").agg(F.max(F.struct("n", "keeper")).alias("_last"))
    latest = latest.select("digest", F.col("_last.n").alias("group_size"), F.bitwise_not("_last.keeper.place").alias("keep_id"))
    arrivals = spark.read.schema(ARRIVAL).parquet(folder)
    assigned = spread_join(arrivals, latest, "digest", "group_size", "doc_id", piece)

    # Whole contents of all hits and of what they hit; copies collapse before they are sent.
    hit = assigned.where("group_size > 1")
    hits = hit.select("doc_id", "digest").union(hit.select("keep_id", "digest")).distinct()
    texts = documents.select("doc_id", "text")
    texts = texts if earlier is None else texts.unionByName(earlier.select("doc_id", "text"))
    contents = texts.select(
        F.col("doc_id").cast("bigint"), normalised().alias("content"), digest(normalised()).alias("digest"), F.coalesce(F.char_length("text"), F.lit(0)).alias("length")
    ).join(hits, ["doc_id", "digest"])
    distinct = contents.groupBy("digest", "content").agg(F.lit(1).alias("one")).groupBy("digest").agg(F.count(F.lit(1)).alias("texts"))
    accidents = stored(distinct.where("texts > 1").select("digest"), "digest-accidents")
    if not accidents.isEmpty():
        apart = contents.join(accidents, "digest")
        groups = apart.groupBy("digest", "content").agg(F.count(F.lit(1)).alias("group_size"), _best().alias("keeper"))
        own = documents.select("doc_id", normalised().alias("content"), digest(normalised()).alias("digest"))
        again = own.join(groups, ["digest", "content"]).select(
            "doc_id", "digest", "group_size", F.bitwise_not("keeper.place").alias("keep_id")
        )
        assigned = assigned.drop("length").join(accidents, "digest", "left_anti").unionByName(again)
    return assigned.select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of rows that repeat a doc_id and its text, one."""
    kept = groups_of_copies(documents).where("kept").groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    kept = stored(kept, "kept-documents")
    packed = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), sha256(normalised()).alias("digest")
    )
    joined = packed.join(kept, (F.col("digest") == F.col("_key")) & F.col("document.doc_id").cast("bigint").eqNullSafe(F.col("_id")))
    if kept.where("_rows > 1").isEmpty():
        return joined.select("document.*")
    once, more = joined.where("_rows = 1"), joined.where("_rows > 1").dropDuplicates(["_id", "_key"])
    return once.select("document.*").unionByName(more.select("document.*"))
