"""Session helpers: a tuned session for local runs and the shared scratch folder.

Jobs that must cut lineage or stage data write under the folder named by
``spark.checkpoint.dir``, which on a cluster is shared storage every executor can
reach. It is read from the session; a job only picks its own folder when the setting
is absent and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

LOCAL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


# Starting points for a large cluster (hundreds of executors, tens of TB of documents).
# AQE picks the real shuffle width from map output sizes, so the initial number only
# has to be large enough; skew splitting covers hot keys such as the empty directors
# text or a long-running daily serial.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = "local[*]", app: str = "showlake", conf: dict | None = None, cluster: bool = False
) -> SparkSession:
    """A session with this package's defaults; ``cluster=True`` uses CLUSTER_DEFAULTS.

    ``master=None`` leaves the master to spark-submit.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = CLUSTER_DEFAULTS if cluster else LOCAL_DEFAULTS
    for key, value in {**defaults, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


LOCAL_SCRATCH_KEY = "showlake.local.scratch.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared scratch folder of this session (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    local = spark.conf.get(LOCAL_SCRATCH_KEY, None)
    if local:
        return local.rstrip("/")
    raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at storage shared by all executors")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a directory, choosing one only in local mode."""
    try:
        root = checkpoint_root(spark)
    except RuntimeError:
        if not _is_local(spark):
            raise
        root = tempfile.mkdtemp(prefix="showlake-")
        spark.conf.set(LOCAL_SCRATCH_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared scratch root, unique to one job run."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/showlake/{label}-{uuid.uuid4().hex[:12]}"
