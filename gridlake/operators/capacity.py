"""How close metered substations run to their capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.columns import safe_div
from gridlake.operators.assets import normalized_substation_id


def latest_loads(loads: DataFrame) -> DataFrame:
    """The last delivered load of each substation and hour, without missing and negative ones."""
    version = F.struct("last_updated_ts", "peak_load_mw", "avg_load_mw")
    return (loads.where("avg_load_mw >= 0 AND peak_load_mw >= 0")
            .groupBy(normalized_substation_id("substation_id").alias("substation_id"), "interval_start")
            .agg(F.max(version).alias("latest")).select("substation_id", "interval_start", "latest.avg_load_mw", "latest.peak_load_mw"))


def capacity_headroom(loads: DataFrame, assets: DataFrame) -> DataFrame:
    """Mean and peak load of each substation against its capacity, taking 1 MVA as 1 MW."""
    peak = F.min(F.struct((-F.col("peak_load_mw")).alias("order"), "interval_start", "peak_load_mw"))
    return (latest_loads(loads).join(assets.select("substation_id", "capacity_mva"), "substation_id")
            .groupBy("substation_id", "capacity_mva")
            .agg(F.count("*").alias("intervals"), F.avg("avg_load_mw").alias("avg_load_mw"), peak.alias("peak"),
                 F.count_if(F.col("peak_load_mw") > F.col("capacity_mva")).alias("over"))
            .select("substation_id", "capacity_mva", "intervals", "avg_load_mw", "peak.peak_load_mw",
                    F.col("peak.interval_start").alias("peak_at"), safe_div("avg_load_mw", "peak.peak_load_mw").alias("load_factor"),
                    (F.col("capacity_mva") - F.col("peak.peak_load_mw")).alias("headroom_mw"),
                    F.when(F.col("capacity_mva").isNotNull(), F.col("over")).alias("overloaded_intervals")))
