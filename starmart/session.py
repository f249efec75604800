"""Session settings for running the warehouse jobs on a large cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that let adaptive execution size shuffles from what it measures: start with
# many shuffle partitions and coalesce them to ~256 MB each, split skewed join partitions,
# read input in 256 MB splits, and keep timestamps in UTC.  The web UI is off unless a
# caller turns it on through ``conf``.
CLUSTER_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app: str = "starmart",
    master: str | None = None,
    checkpoint_dir: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`CLUSTER_CONF` plus ``conf``.

    ``checkpoint_dir`` must be shared storage; the jobs write their run folders and
    lineage checkpoints there.  When omitted, the cluster's ``spark.checkpoint.dir``
    applies.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**CLUSTER_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
