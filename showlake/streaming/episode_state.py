"""Each episode's newest known rating, votes and title, kept from the document stream.

Two streaming queries, each with its own checkpointed state:

1. **Regular seasons.** Season documents are joined with the series document of the same
   series and run date, whichever lands first, if their number lies between 1 and the
   series' season count. Both sides stay in state without expiry, since a document may
   land at any time later. The output is an exactly-once Parquet file sink.
2. **Newest value per episode.** That sink is read as a stream and aggregated per
   (series_id, season, episode_number) with ``max_by(values, run_date)``: a late
   document of an older run date never replaces a newer one, and repeated documents
   change nothing. The state store keeps one row per episode across restarts; each
   trigger publishes the full current state to the output table.

State lies in RocksDB, on the executors' disks rather than in their memory. Nothing
depends on arrival order, so a restart at any point ends with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showlake.schemas import SEASON_DOC, SERIES_DOC

LISTED_SCHEMA = (
    "series_id bigint, season bigint, run_date date, episode_number bigint, title string, vote_average double, "
    "vote_count bigint, air_date string"
)
STATE_COLUMNS = [
    "series_id", "season", "episode_number", "last_run_date", "title", "vote_average", "vote_count", "air_date",
]
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _with_state_on_disk(spark: SparkSession) -> SparkSession:
    """A session for these streams only, as wide as the caller's."""
    session = spark.newSession()
    widths = {"spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}
    for key, value in (STATE_STORE | widths).items():
        session.conf.set(key, value)
    return session


def _regular_episodes(spark: SparkSession, stream_root: str, files_per_trigger: int | None) -> DataFrame:
    def read(kind, schema):
        reader = spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(f"{stream_root.rstrip('/')}/{kind}")

    counts = read("series_docs", SERIES_DOC).where("number_of_seasons >= 1").select(
        F.col("series_id").alias("_series"), F.col("run_date").alias("_run"), "number_of_seasons"
    )
    seasons = read("season_docs", SEASON_DOC).where("season_number >= 1 and size(episodes) > 0").select(
        "series_id", F.col("season_number").alias("season"), "run_date",
        F.transform("episodes", lambda e: F.struct(
            e["episode_number"].alias("episode_number"), e["name"].alias("title"), e["vote_average"].alias("vote_average"),
            e["vote_count"].alias("vote_count"), e["air_date"].alias("air_date"),
        )).alias("episodes"),
    )
    same_fetch = (F.col("series_id") == F.col("_series")) & (F.col("run_date") == F.col("_run"))
    regular = seasons.join(counts, same_fetch & (F.col("season") <= F.col("number_of_seasons")))
    return regular.select("series_id", "season", "run_date", F.inline("episodes"))


def start_regular_check(
    spark: SparkSession, stream_root: str, work: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    listed = _regular_episodes(_with_state_on_disk(spark), stream_root, files_per_trigger)
    return (
        listed.writeStream.format("parquet")
        .option("path", f"{work}/listed")
        .option("checkpointLocation", f"{work}/checkpoints/listed")
        .trigger(availableNow=True)
        .start()
    )


def _latest_values(spark: SparkSession, work: str) -> DataFrame:
    values = F.struct(F.col("run_date").alias("last_run_date"), "title", "vote_average", "vote_count", "air_date")
    listed = spark.readStream.schema(LISTED_SCHEMA).parquet(f"{work}/listed")
    return listed.groupBy("series_id", "season", "episode_number").agg(F.max_by(values, "run_date").alias("v"))


def start_latest_state(spark: SparkSession, work: str) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("series_id", "season", "episode_number", "v.*").write.mode("overwrite").parquet(
            f"{work}/state"
        )

    return (
        _latest_values(_with_state_on_disk(spark), work).writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{work}/checkpoints/state")
        .trigger(availableNow=True)
        .start()
    )


def current_state(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/state").select(*STATE_COLUMNS)


def run_to_completion(
    spark: SparkSession, stream_root: str, work: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Process everything landed so far through both queries and return the state."""
    start_regular_check(spark, stream_root, work, files_per_trigger).awaitTermination()
    start_latest_state(spark, work).awaitTermination()
    return current_state(spark, work)
