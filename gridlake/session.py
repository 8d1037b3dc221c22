"""Session helpers shared by jobs, scripts and tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job in this package assumes: UTC wall clock for displayed
# timestamps, adaptive execution for shuffle sizing and skew, ANSI semantics
# (all casts and divisions in the library are try_ forms).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpointed lineage cuts once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "gridlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """Shared folder for materialised tables and streaming checkpoints.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset the
    session's checkpoint directory and then its warehouse directory are used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return str(root).rstrip("/")
