"""SparkSession helpers: a tuned builder and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings that every job relies on: UTC dates, adaptive execution with skew
# splitting (one key may hold a large share of a table) and runtime broadcast
# of small join sides, Arrow for the few pandas steps, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state lives on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A long-lived session runs many small jobs; keep the status store small.
    "spark.sql.ui.retainedExecutions": "100",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
}


def build_session(app_name: str = "rollbook", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder and register it with the context.

    The cluster names the folder in ``spark.checkpoint.dir``. Only a local
    session without that setting gets a fresh private folder; on a cluster a
    machine-local folder would not survive the loss of an executor, so the
    setting is required there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        path = configured
    elif sc.getCheckpointDir():
        return sc.getCheckpointDir()
    elif sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="rollbook-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    else:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for job-owned output."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" not in base:
        os.makedirs(base, exist_ok=True)
        return tempfile.mkdtemp(prefix=f"{name}-", dir=base)
    import uuid

    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
