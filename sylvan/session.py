"""Session helpers: building a session and locating shared working folders."""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.sylvan.output.dir"


def build_session(master: str = "local[*]", app: str = "sylvan", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; registers it with the context.

    Iterative jobs cut their lineage by writing tables into this folder and reading them back,
    so a lost executor only costs the current round.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is configured."""
    if not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, fallback)
    return checkpoint_dir(spark)


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the tables of one run of a job.

    Each run has its own, so tables returned by earlier runs stay readable. Names start
    with the time in UTC: the last one in order is the newest.

    ``spark.sylvan.output.dir`` when set, else ``<spark.checkpoint.dir>/tables``. Both are
    shared storage on a cluster; nothing is written to a machine-local folder.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "tables")
    started = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(root, name, f"{started}-{uuid.uuid4().hex[:8]}")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint directory for one run of a job."""
    return os.path.join(checkpoint_dir(spark), "scratch", f"{name}-{uuid.uuid4().hex[:12]}")
