"""Session settings and working folders.

Every job calls :func:`configure` first, so results do not depend on how the caller
built the session: trip times are zoneless wall-clock values, so the session is pinned
to UTC; ANSI mode makes bad casts fail loudly unless a ``try_`` function is used.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint root (``spark.checkpoint.dir``).

    Jobs write their tables, sinks and stream checkpoints here.  When the setting is
    unset, a local run gets a fresh scratch folder; a cluster run must set it, because a
    machine-local folder is not visible to other executors.
    """
    root = _checkpoint_root(spark)
    if not root:
        master = spark.sparkContext.master if hasattr(spark, "sparkContext") else ""
        if not str(master).startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tripyard-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    path = "/".join([root.rstrip("/"), "tripyard", *parts])
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, empty folder under :func:`shared_dir` for one run of a job."""
    return shared_dir(spark, *parts, uuid.uuid4().hex[:12])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    try:
        if spark.sparkContext.getCheckpointDir():
            return
    except Exception:
        return
    spark.sparkContext.setCheckpointDir(shared_dir(spark, "rdd-checkpoints"))
