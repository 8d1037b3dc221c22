"""Local hours of the day at which power is cheapest and dearest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.columns import utc_date, utc_hour


def trading_hours(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Per bidding zone and local hour: its prices, and the dates on which it had the lowest or highest price.

    Zones that ``zones`` doesn't list are left out. Prices are first summed up per zone, date and hour, so
    a date's extremes are sought among 24 rows; the hour that clocks repeat in autumn counts as one."""
    local = F.from_utc_timestamp("timestamp", F.col("timezone"))
    names = ["market_zone", "zone_name", "primary_generation_type"]
    hourly = (prices.join(zones.withColumnRenamed("zone_code", "market_zone").select(*names, "timezone"), "market_zone")
              .groupBy(*names, utc_date(local).alias("day"), utc_hour(local).alias("local_hour"))
              .agg(F.count("*").alias("prices"), F.sum("price_eur_mwh").alias("total"),
                   F.min("price_eur_mwh").alias("low"), F.max("price_eur_mwh").alias("high")))
    date = Window.partitionBy("market_zone", "day")
    return (hourly.withColumns({"day_low": F.min("low").over(date), "day_high": F.max("high").over(date)})
            .groupBy(*names, "local_hour")
            .agg(F.sum("prices").alias("prices"), (F.sum("total") / F.sum("prices")).alias("avg_price_eur_mwh"),
                 F.count_if(F.col("low") == F.col("day_low")).alias("cheapest_days"),
                 F.count_if(F.col("high") == F.col("day_high")).alias("dearest_days"))
            .select("market_zone", "local_hour", "zone_name", "primary_generation_type", "prices", "avg_price_eur_mwh",
                    "cheapest_days", "dearest_days"))
