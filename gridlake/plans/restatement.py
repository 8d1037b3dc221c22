"""Keep the daily incident table up to date as deliveries come in, and report what they changed.

The job stores two tables, both partitioned by day: the current version of every incident, and
the daily summary made from them. A delivery touches only the days of its own incidents. Their
versions are merged with the new rows, and only these days are summarised and written again.
A delivery that comes twice, or was broken off half-way, therefore leads to the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.columns import keep_latest, utc_date
from gridlake.functions.lineage import materialize
from gridlake.operators.events import EVENT_KEYS, clean_events
from gridlake.plans.gold import INCIDENT_TABLE, incident_daily
from gridlake.session import storage_root
from gridlake.sources import raw
from gridlake.sources.tables import GOLD, is_missing
from gridlake.streaming.ingest import register_table

DAY = "event_day"
GRAIN = [DAY, "region", "severity_band"]
# Columns of an incident that its daily summary is made from.
SUMMARISED = [*EVENT_KEYS, "event_type", "region", "duration_minutes", "affected_customers", "severity"]
FIGURES = {"incident_count": "incidents", "total_duration_minutes": "duration_minutes", "total_customers_affected": "customers"}


def read_days(spark: SparkSession, path: str, days: DataFrame, columns: DataFrame) -> DataFrame:
    """The rows of some days of a stored table, none if it isn't there yet. Spark reads only these days' folders."""
    try:
        stored = spark.read.schema(columns.schema).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], columns.schema)
    return stored.join(F.broadcast(days), DAY, "left_semi").select(columns.columns)


def write_days(df: DataFrame, path: str, days: DataFrame) -> None:
    """Replace some days of a stored table with ``df``, and leave all others alone."""
    df.repartition(DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)
    # Days that lost their last row are overwritten with nothing.
    for row in days.join(df.select(DAY).distinct(), DAY, "left_anti").collect():
        df.drop(DAY).limit(0).write.mode("overwrite").parquet(f"{path}/{DAY}={row[DAY]}")


def summarise(versions: DataFrame) -> DataFrame:
    """The daily summary of incidents that have one version each. As no version has to be chosen any
    more, cleaning them needs no other columns than the summary, and shuffles only these."""
    return incident_daily(clean_events(versions.select(SUMMARISED)))


def apply_delivery(spark: SparkSession, folder: str, delivery: DataFrame) -> DataFrame:
    """Merge raw incidents into the tables under ``folder``, and return the figures of the affected days before and after.

    One row per day, region and severity band that exists before or after, with 0 where it is absent."""
    new = materialize(delivery.where("event_id IS NOT NULL AND timestamp IS NOT NULL").withColumn(DAY, utc_date("timestamp")))
    days = materialize(new.select(DAY).distinct())  # calendar days: few, however large the delivery
    versions = materialize(keep_latest(read_days(spark, f"{folder}/versions", days, new).unionByName(new), EVENT_KEYS))
    summary = summarise(versions)
    before = materialize(read_days(spark, f"{folder}/daily", days, summary))
    after = materialize(summary)
    write_days(versions, f"{folder}/versions", days)
    write_days(after, f"{folder}/daily", days)
    return compare_figures(before, after)


def compare_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Both states of each group side by side; NULL regions are equal."""
    sides = [state.select(*GRAIN, *[F.col(c).alias(f"{name}_{when}") for c, name in FIGURES.items()]) for state, when in ((before, "before"), (after, "after"))]
    columns = [f"{name}_{when}" for name in FIGURES.values() for when in ("before", "after")]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    return both.groupBy(*GRAIN).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])


def restated_figures(changes: DataFrame) -> DataFrame:
    """Only the groups of which a figure changed."""
    return changes.where(" OR ".join(f"{name}_before != {name}_after" for name in FIGURES.values()))


def incident_restatement(spark: SparkSession, data_dir: str, cutoff: str = "2024-03-01") -> DataFrame:
    """Store the daily incident table from what was delivered before ``cutoff``, bring it up to date with
    the rest, and return all figures for earlier days that changed."""
    folder = f"{storage_root(spark)}/incidents-{uuid.uuid4().hex}"
    events = raw.load(spark, data_dir, "grid_events")
    early = F.col("last_updated_ts") < F.to_timestamp(F.lit(f"{cutoff} 00:00:00+00:00"))
    apply_delivery(spark, folder, events.where(early))
    changes = apply_delivery(spark, folder, events.where(~F.coalesce(early, F.lit(False))))
    register_table(spark, INCIDENT_TABLE, f"{folder}/daily", GOLD)
    return restated_figures(changes).where(F.col(DAY) < F.lit(cutoff).cast("date"))
