"""Spark session defaults and the shared folder used to cut lineage.

Jobs that materialise intermediate tables (iterative clustering, streaming sinks, snapshot
refreshes) write them under the cluster's shared checkpoint folder, named by the Spark setting
``spark.checkpoint.dir``.  When that setting is absent and Spark runs in local mode (tests, a
laptop), a fresh private folder is created once per session; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "fieldbook",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC timestamps.

    ``shuffle_partitions`` should be sized so that a shuffle partition holds roughly 100-200 MB
    at the target data volume; adaptive execution then coalesces small partitions and splits
    skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure the SparkContext uses it.

    Reads ``spark.checkpoint.dir`` from the session.  Only in local mode, and only when the
    setting is unset, a new private folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_SETTING, None) or spark.conf.get(CHECKPOINT_SETTING, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} must name a folder shared by all executors on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="fieldbook-checkpoint-")
        spark.conf.set(CHECKPOINT_SETTING, configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for a table written by this run."""
    root = checkpoint_root(spark)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
