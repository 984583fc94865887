"""Session defaults and the shared working folder for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on or benefits from.
RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed ones,
    # turn joins into broadcasts only when measured sizes are small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Wall-clock texts are formatted from TIMESTAMP_NTZ; a fixed zone keeps
    # hour truncation of broker instants in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Streaming aggregation state in RocksDB keeps large keyed state off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "roadflow", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write streaming checkpoints, stores and lineage cuts below it. When it
    is unset and Spark runs in local mode, a fresh temporary folder is set as
    the session's checkpoint folder; on a cluster it must be configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="roadflow-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
