"""Spark session settings and shared working folders.

Every job in this package is a plain DataFrame plan, so the only settings
that matter are the ones that let Catalyst and adaptive execution do their
work: AQE (coalescing, skew-join splitting, runtime broadcast conversion),
UTC session time and no web UI.

Working folders (result tables, stream checkpoints, staged files) live under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. A session
without one uses the home folder of its default file system; only where that is
the local disk, as in unit tests and single-machine runs, a temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Keeps streaming state off the JVM heap; worth it once state outgrows memory.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "airpulse",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    ``rocksdb_state`` stores streaming state in RocksDB, for streams whose
    state (one row per key) no longer fits comfortably in executor memory."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if rocksdb_state:
        settings.update(ROCKSDB_STATE)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def default_root(spark: SparkSession) -> str:
    """A working folder on the session's default file system."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    home = jvm.org.apache.hadoop.fs.FileSystem.get(conf).getHomeDirectory().toString()
    if local_path(home) is not None:
        return tempfile.mkdtemp(prefix="airpulse-checkpoints-")
    return f"{home}/airpulse-checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a local one only when unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A client session without a local context: only the setting is available.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        return configured or tempfile.mkdtemp(prefix="airpulse-checkpoints-")
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = default_root(spark)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder, unique to this call, under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark).rstrip('/')}/airpulse-work/{name}-{uuid.uuid4().hex[:12]}"
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path


def local_path(path: str) -> str | None:
    """The local file-system form of ``path``, or None when it names another file system."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path
