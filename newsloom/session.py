"""Session helpers: a tuned builder and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "newsloom") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at runtime; the UI stays off; the session zone is pinned to UTC so
    that nothing depends on the machine's zone (all stored times are
    ``timestamp_ntz`` anyway). Streaming state (per-id and per-story first
    messages, kept without expiry) lives in RocksDB, off the JVM heap, with
    changelog checkpointing so each micro-batch uploads only its changes.
    Arrow batches for the Python parsers hold at most 1,000 documents, so a
    batch of large pages stays small in the Python worker.

    The master and the number of shuffle partitions are left as the cluster or
    an existing session has them, unless they are given.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. If
    it is unset and the session runs in local mode (tests, a laptop), a fresh
    temporary folder is registered instead; on a cluster an unset setting is
    an error rather than a silent machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsloom-ckpt-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/newsloom/{name}-{uuid.uuid4().hex[:12]}"


def default_run_ts(run_ts: datetime | None) -> datetime:
    """The logical time of a run; the wall clock when none is given."""
    return run_ts if run_ts is not None else datetime.now()
