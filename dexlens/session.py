"""Spark session helper and the shared work folder.

Jobs that must cut lineage or keep state (keyed result tables, streaming
checkpoints, iterative graph jobs) write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "dexlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None, rocksdb_state: bool = False) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Timestamps are read and shown in UTC, adaptive execution re-plans joins and
    coalesces small shuffle partitions at run time, and skewed join partitions
    are split.  ``rocksdb_state`` keeps streaming state in RocksDB, off the JVM
    heap, which long-running jobs with many keys need; it must be chosen before
    a query's first checkpoint.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh private folder is made and
    registered, so that tests and single-machine runs work.  On a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="dexlens-ckpt-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (e.g. on HDFS or S3)")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/dexlens/{purpose}/{uuid.uuid4().hex}"
