"""Drain the landing folders of all feeds, and report what each file brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.streaming.ingest import FEEDS, INGEST_RUN, SOURCE_FILE, feed_locations, ingest_feed
from gridlake.sources.tables import load_lookup_folder


def drain_landing_folders(spark: SparkSession, folder: str, run: int) -> None:
    """Append the new CSV files of ``<folder>/<feed>`` to each feed's bronze table, and
    replace the lookup tables with the files in ``<folder>/lookups``.

    Files that an earlier run took are left alone, so a repeated run adds nothing.
    ``run`` is a number by which the rows of this run can be found."""
    for feed, (schema, table) in FEEDS.items():
        source = f"{folder.rstrip('/')}/{feed}"
        table_path, checkpoint = feed_locations(spark, feed, source)
        ingest_feed(spark, source, table_path, checkpoint, schema, table_name=table, run=run)
    load_lookup_folder(spark, f"{folder.rstrip('/')}/lookups")


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ingested file: the feed (``table_name``), ``source_file``, the ``run`` that
    took it, and ``rows_added``. Only two columns of the bronze tables are read."""
    reports = None
    for feed in FEEDS:
        rows = spark.read.parquet(feed_locations(spark, feed, f"{folder.rstrip('/')}/{feed}")[0])
        report = (rows.groupBy(F.lit(feed).alias("table_name"), SOURCE_FILE, F.col(INGEST_RUN).alias("run"))
                  .agg(F.count("*").alias("rows_added")))
        reports = report if reports is None else reports.unionByName(report)
    return reports
