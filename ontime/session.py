"""Session helpers: a tuned local session for development, and scratch space.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  Only when that setting is absent - a laptop or a test - does
``work_dir`` pick a fresh local folder and register it as the checkpoint
folder, so later lineage cuts land there too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ontime",
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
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
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a new local folder only when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ontime-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one job run under the checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ontime-work/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be compared in tests."""
    return path[5:] if path.startswith("file:") else path


__all__ = ["build_session", "checkpoint_root", "work_dir", "local_path"]
