"""Stored intermediate results and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side, in rows of a few numbers each, that a join may broadcast.
BROADCAST_ROWS = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors can reach.

    The session names it in ``spark.checkpoint.dir``; where it names none, a folder
    in the warehouse is set."""
    if not spark.sparkContext.getCheckpointDir():
        warehouse = str(spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
    return str(spark.sparkContext.getCheckpointDir())


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it from there.

    The rows then survive lost executors, and a plan that reads them twice
    computes them once."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most ``rows``
    rows. A larger one is returned as it is, and Spark joins it by a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
