"""Streaming ingest of landed documents into the trusted snapshot history.

The three document kinds arrive as Parquet files under ``<stream_root>/<kind>/`` in
landing order, late and repeated files included. One streaming query reads all three
(a union of three file sources) and handles each micro-batch in ``foreachBatch``:

1. the batch's documents are appended to a bronze table partitioned by run date and
   then batch id (``run_date=D/batch_id=N``). Dynamic partition overwrite makes a
   replayed batch (after a restart) replace its own folders, so bronze holds each
   landed file once;
2. the run dates present in the batch are rebuilt: only those dates' bronze folders are
   listed and read, deduplicated and extracted exactly as the batch backfill does, and
   their trusted partitions are replaced.

A late document therefore revises only its own run date's snapshot, and the final
trusted tables equal a batch backfill over the same documents, however often the
stream was stopped and restarted. Progress lives in the query's checkpoint.

Each micro-batch rebuilds every run date it touches in full, so the work per batch
follows the size of those dates, not of the batch. Run it as scheduled catch-ups
(``availableNow``, the default, without a per-trigger file cap): all files landed
since the last run form one batch, and each touched date is rebuilt once per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from showlake.operators.flatten import raw_actor_rows, raw_episode_rows
from showlake.plans import zones
from showlake.plans.history import Documents, as_snapshots
from showlake.schemas import DOCUMENT_KEYS, DOCUMENT_SCHEMAS
from showlake.sources.trusted import write_trusted, write_trusted_day

KIND_COLUMN = "_kind"
PAYLOAD = {
    "series_docs": ["number_of_seasons"],
    "season_docs": ["episodes"],
    "episode_docs": ["crew", "guest_stars"],
}


def document_stream(spark: SparkSession, stream_root: str, kind: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DOCUMENT_SCHEMAS[kind])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{stream_root.rstrip('/')}/{kind}")


def landed_documents(spark: SparkSession, stream_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """All three document kinds as one stream, tagged by kind, payload columns side by side."""
    parts = [
        document_stream(spark, stream_root, kind, files_per_trigger).select(
            F.lit(kind).alias(KIND_COLUMN), *DOCUMENT_KEYS[kind], "landed_at", *PAYLOAD[kind]
        )
        for kind in DOCUMENT_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def bronze_path(work: str, kind: str) -> str:
    return f"{work.rstrip('/')}/bronze/{kind}"


def _bronze_schema(kind: str) -> T.StructType:
    fields = {f.name: f for f in DOCUMENT_SCHEMAS[kind].fields}
    cols = [c for c in DOCUMENT_KEYS[kind] if c != "run_date"] + ["landed_at", *PAYLOAD[kind]]
    return T.StructType(
        [fields[c] for c in cols]
        + [T.StructField("run_date", T.DateType()), T.StructField("batch_id", T.LongType())]
    )


def _existing(spark: SparkSession, paths: list[str]) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        if hpath.getFileSystem(conf).exists(hpath):
            out.append(p)
    return out


def bronze_documents(spark: SparkSession, work: str, run_dates: list[dt.date]) -> Documents:
    """Documents of the given run dates from bronze, repeats included.

    Only the folders of those dates are listed, so the cost of a rebuild does not grow
    with the number of batches the stream has seen.
    """
    def read(kind: str) -> DataFrame:
        base = bronze_path(work, kind)
        cols = DOCUMENT_KEYS[kind] + PAYLOAD[kind]
        paths = _existing(spark, [f"{base}/run_date={d.isoformat()}" for d in run_dates])
        if not paths:
            return spark.createDataFrame([], _bronze_schema(kind)).select(*cols)
        return spark.read.schema(_bronze_schema(kind)).option("basePath", base).parquet(*paths).select(*cols)

    return Documents(read("series_docs"), read("season_docs"), read("episode_docs"))


def rebuild_dates(spark: SparkSession, work: str, lake: str, run_dates: list[dt.date]) -> None:
    """Replace the trusted partitions of ``run_dates`` from everything landed for them."""
    if not run_dates:
        return
    extracted = bronze_documents(spark, work, run_dates).extraction_by_date().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {
            r["run_date"]: (r["episodes"], r["actors"])
            for r in extracted.groupBy("run_date").agg(
                F.count(F.lit(1)).alias("episodes"),
                F.sum(F.when(F.col("guest_stars").isNotNull(), F.size("guest_stars")).otherwise(0)).alias("actors"),
            ).collect()
        }
        write_trusted(as_snapshots(raw_episode_rows(extracted)), zones.trusted_path(lake, "episodes"))
        write_trusted(as_snapshots(raw_actor_rows(extracted)), zones.trusted_path(lake, "actors"))
    finally:
        extracted.unpersist()
    for d in run_dates:
        for table, n in zip(zones.RAW_TABLES, counts.get(d, (0, 0))):
            if not n:
                write_trusted_day(zones._empty_raw(spark, table), zones.trusted_path(lake, table), d)


def _handle_batch(work: str, lake: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            dates = sorted(r["run_date"] for r in batch.select("run_date").distinct().collect())
            for kind in DOCUMENT_KEYS:
                docs = batch.where(F.col(KIND_COLUMN) == kind).select(
                    *DOCUMENT_KEYS[kind], "landed_at", *PAYLOAD[kind], F.lit(batch_id).cast("long").alias("batch_id")
                )
                (
                    docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                    .partitionBy("run_date", "batch_id").parquet(bronze_path(work, kind))
                )
        finally:
            batch.unpersist()
        rebuild_dates(spark, work, lake, dates)

    return handle


def start_ingest(
    spark: SparkSession,
    stream_root: str,
    work: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest query; the trusted tables are written under ``<work>/lake``."""
    lake = f"{work.rstrip('/')}/lake"
    writer = (
        landed_documents(spark, stream_root, files_per_trigger)
        .writeStream.foreachBatch(_handle_batch(work, lake))
        .option("checkpointLocation", f"{work.rstrip('/')}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def trusted_episodes(spark: SparkSession, work: str) -> DataFrame:
    episodes, _ = zones.trusted_history(spark, f"{work.rstrip('/')}/lake")
    return episodes


def run_to_completion(spark: SparkSession, stream_root: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has landed, then return the trusted episodes history."""
    query = start_ingest(spark, stream_root, work, files_per_trigger)
    query.awaitTermination()
    return trusted_episodes(spark, work)
