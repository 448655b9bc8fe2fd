"""Spark session settings the analyses are tuned for."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at runtime, dates are compared in UTC, and the web UI is off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir``; a cluster must set it to storage every
    executor can reach, so lineage cut there survives lost executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    present = spark.sparkContext.getCheckpointDir()
    if not present:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running this job")
    return present.rstrip("/")


def store_path(spark: SparkSession, name: str, source: str, files: str = "user_events*.parquet") -> str:
    """The default folder of a stored result: the same for every run over the input folder ``source``.

    It stays the same as ``files`` are added, but not when they are all replaced, so
    results of other data at the same place are never continued.
    """
    listed = spark.read.format("binaryFile").load(f"{source.rstrip('/')}/{files}")  # only the listing is read
    oldest = listed.agg(F.min("modificationTime").cast("string")).first()[0]
    place = hashlib.sha256(f"{source.rstrip('/')} {oldest}".encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/cohortflow/stores/{place}/{name}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint directory for one run's output."""
    return f"{checkpoint_dir(spark)}/cohortflow/{purpose}/{uuid.uuid4().hex}"
