"""Lineage cuts for inputs that a plan reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` in the session's checkpoint folder and read it back.

    Use it where one computed input feeds two branches of a plan (rows and
    their counts, rows and a threshold over them): both branches then read the
    same stored rows instead of each repeating the shuffles that produced them,
    and a lost executor re-reads stored files instead of recomputing. Where the
    session names no folder (``spark.checkpoint.dir``), one in the warehouse is set."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        warehouse = str(spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
    return df.checkpoint(eager=True)
