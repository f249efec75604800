"""Shared working folders for jobs that write.

Jobs write into the shared folder that the cluster names as its checkpoint directory
(``spark.checkpoint.dir``, or one set with ``SparkContext.setCheckpointDir``), so every
executor sees the same files and a lost executor never takes data with it.  A session
without that setting works under its warehouse folder, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or a folder in its warehouse without one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # SparkContext appends a unique child folder; use its parent as the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/starmart/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` reliably in the shared checkpoint folder and return it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
