"""Session settings and the shared work folder.

Jobs here assume UTC: dates of timestamps, the nightly 02:00 cut-off and run identifiers are all
defined in UTC, so ``pin_utc`` fixes the session time zone before any plan is analysed.

Folders that jobs write to (lake layers, streaming checkpoints, sinks) live under the cluster's
shared checkpoint folder, ``spark.checkpoint.dir``. A session that has none (a laptop, a test) gets
a private temporary folder, and the setting is filled in so later calls agree. On a cluster, where
executors would not see such a folder, the missing setting is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "agrolake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings these jobs rely on: UTC, ANSI, AQE with skew handling."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Fix the session time zone to UTC, which every date rule of these jobs is written in."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; a private one only when unset."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="agrolake-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job, under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "agrolake", f"{name}-{uuid.uuid4().hex[:12]}")
