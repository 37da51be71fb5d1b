"""Session helpers: building a session for command-line runs and locating the
shared folder for checkpoints and stored tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "skewaudit", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster, leave ``master`` unset so that the launcher decides.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (tests, a laptop), a fresh
    folder is created and set; on a cluster an unset folder is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="skewaudit-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def state_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder for a job's durable state."""
    root = checkpoint_root(spark)
    base = os.path.dirname(root.rstrip("/")) if _is_rdd_subfolder(root) else root
    return "/".join([base.rstrip("/"), "skewaudit", *parts])


def _is_rdd_subfolder(path: str) -> bool:
    # setCheckpointDir appends a random UUID folder for RDD checkpoints; durable
    # job state lives beside it so that it is found again by the next session.
    last = path.rstrip("/").rsplit("/", 1)[-1]
    return len(last) == 36 and last.count("-") == 4
