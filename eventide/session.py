"""Session construction and the shared work folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "eventide", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions coalesce for small
    micro-batches and skewed join partitions are split at run time.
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
        # The jobs cache only one micro-batch at a time, for a few seconds;
        # compressing that cache costs more than it saves.
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
    }
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder for tables, quarantines and stream checkpoints.

    An explicit folder wins; otherwise the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``, or the one set on the context) is used, so
    that nothing lands on one machine. Only a local-mode session without
    either falls back to a temporary folder.
    """
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session may keep its work on that machine.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError(
        f"no work folder: pass one, or set {CHECKPOINT_DIR_CONF} to a folder all executors share"
    )


def job_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """The folder of a job that continues where its last run ended: lasting under ``root``, fresh without it."""
    return f"{root.rstrip('/')}/{name}" if root else new_run_dir(spark, name)


def new_run_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark, root)}/{name}-{uuid.uuid4().hex[:12]}"
