"""Session setup and the shared folder that jobs write into."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "encore.output.dir"


def build_session(master: str | None = None, app_name: str = "encore", **conf: str) -> SparkSession:
    """A session tuned for these jobs: adaptive execution with skew-join splitting on, and
    partitions coalesced to the advisory size. Keyword settings override these defaults.

    Extra keyword arguments are Spark settings, with dots written as underscores
    (``sql_shuffle_partitions="8"``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Coalesce shuffle partitions to the advisory size, not to the number of cores, so a
        # large cluster does not run thousands of tiny tasks.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (hourly windows kept for the allowed lateness, open sessions) lives in
        # RocksDB on local disk rather than on the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    for key, value in defaults.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config("spark." + key.replace("_", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, where jobs keep their tables.

    ``encore.output.dir`` wins; otherwise the cluster's ``spark.checkpoint.dir``. Only a local
    session without either gets a fresh folder of its own, which then also becomes its checkpoint
    folder. A cluster session without either is an error: a machine-local folder would not be
    visible to the executors.
    """
    chosen = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not chosen:
        chosen = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not chosen:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir (or encore.output.dir) to a folder shared by the cluster")
        chosen = tempfile.mkdtemp(prefix="encore-")
        spark.sparkContext.setCheckpointDir(os.path.join(chosen, "checkpoints"))
        spark.conf.set(OUTPUT_DIR_CONF, chosen)
    return chosen


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
        else:
            spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "checkpoints"))


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), job, uuid.uuid4().hex)


def kept_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where ``job`` keeps what its later runs over ``data_dir`` go on with, in any session."""
    return os.path.join(shared_root(spark), job, hashlib.sha256(data_dir.encode()).hexdigest()[:16])
