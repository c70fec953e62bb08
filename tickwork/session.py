"""Session helpers: a tuned local session for development and tests, and the
shared scratch folder that jobs use for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tickwork") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster the setting must come from the session. Only a local session
    without one gets a fresh temporary folder, so that tests run unconfigured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running tickwork jobs")
    folder = tempfile.mkdtemp(prefix="tickwork-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def workspace(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder under the checkpoint directory for one job run. Spark makes it on the first write."""
    base = checkpoint_dir(spark)
    return base.rstrip("/") + f"/tickwork-{label}-{uuid.uuid4().hex[:12]}"


def parallelism(spark: SparkSession) -> int:
    """Partitions used to spread small but fan-out-heavy inputs such as rules: the configured number of shuffle
    partitions, or one for each core if that is more."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
