"""Continuity-of-supply indices: how often and how long customers were without power."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.columns import lower_trim, safe_div, utc_date

PLANNED_WORK = ["planned_maintenance", "maintenance", "scheduled"]


def supply_interruptions(incidents: DataFrame) -> DataFrame:
    """One row per cleaned incident that cut customers off: the last delivered version of each
    ``event_id``, without planned work and without incidents of no duration or no customers."""
    version = F.struct("last_updated_ts", "timestamp", *[c for c in incidents.columns if c not in ("event_id", "last_updated_ts", "timestamp")])
    latest = incidents.groupBy("event_id").agg(F.max(version).alias("latest")).select("event_id", "latest.*")
    planned = F.coalesce(lower_trim("event_type").isin(PLANNED_WORK), F.lit(False))
    return latest.where(~planned & (F.col("duration_minutes") > 0) & (F.col("affected_customers") > 0))


def supply_reliability(interruptions: DataFrame, assets: DataFrame, regions: DataFrame) -> DataFrame:
    """Interruption frequency (SAIFI), minutes (SAIDI) and restoration time (CAIDI) per region and month.

    Every region has a row for every month from the first to the last with an interruption in
    any region; a region's population counts as its customers."""
    month = F.trunc(utc_date("timestamp"), "month").alias("month")
    customers = F.col("affected_customers").cast("long")
    monthly = (interruptions.select("substation_id", month, customers.alias("customers"), (customers * F.col("duration_minutes")).alias("minutes"))
               .join(assets.select("substation_id", "region_code"), "substation_id")
               .groupBy("region_code", "month")
               .agg(F.count("*").alias("interruptions"), F.sum("customers").alias("customer_interruptions"), F.sum("minutes").alias("customer_minutes"))
               .join(regions.select("region_code"), "region_code", "left_semi"))
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    counts = ["interruptions", "customer_interruptions", "customer_minutes"]
    grid = (regions.select("region_code", "region_name", "population").crossJoin(months)  # two lookups: regions and calendar months
            .join(monthly, ["region_code", "month"], "left").fillna(0, subset=counts))
    return grid.select("region_code", "region_name", "month", *counts,
                       safe_div("customer_interruptions", "population").alias("saifi"), safe_div("customer_minutes", "population").alias("saidi_minutes"),
                       safe_div("customer_minutes", "customer_interruptions").alias("caidi_minutes"))
