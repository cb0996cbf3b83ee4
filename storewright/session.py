"""Spark session settings the pipeline relies on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC for all time arithmetic, adaptive execution
# for runtime re-planning (partition coalescing, skew splitting, broadcast
# conversion from measured sizes).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Data that a task takes from files and shuffles, unless the session says
# otherwise.  It is compressed: rows take many times as much memory while they
# are sorted or grouped.
TASK_INPUT = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
}

# A shuffle is cut into this many parts, and small neighbours are joined up to
# the size above.  With few parts a task's rows would grow with the tables.
FINE_SHUFFLES = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "512",
    # Rows that are sorted by their key already are grouped in that order, without a hash map and a second sort.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
}


def use_utc(spark: SparkSession, fine_shuffles: bool = True) -> SparkSession:
    """Apply the required settings to a session, also one passed in by a caller.

    Without ``fine_shuffles`` the session's own number of shuffle partitions holds.
    """
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)
    for k, v in {**TASK_INPUT, **(FINE_SHUFFLES if fine_shuffles else {})}.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    return spark


def build_session(master: str | None = None, app_name: str = "storewright", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    # Jobs that run at the same time share the executors evenly.
    for k, v in {"spark.scheduler.mode": "FAIR", **REQUIRED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return use_utc(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate tables and stream checkpoints below it.  It must be
    set by the cluster (or by a test); a machine-local default is never used.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run."""
    base = shared_dir(spark)
    sep = "/" if "://" in base else os.sep
    return base.rstrip("/") + sep + "storewright" + sep + f"{purpose}-{uuid.uuid4().hex[:12]}"
