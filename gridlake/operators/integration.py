"""Cross-domain integration: each hourly price with same-hour country weather
and hourly incident activity, then price-driver labels and daily roll-ups.

Weather is first averaged per (hour, country) and incidents are aggregated per
(hour, country), so each price row meets at most one row from each side: the
fact has exactly one row per price and no join fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.columns import first_match, utc_day_start, utc_hour, utc_hour_start

C = F.col
INTEGRATION_VERSION = "v1.0"


def hourly_country_weather(weather: DataFrame) -> DataFrame:
    """Silver weather averaged per (hour, country)."""
    return weather.groupBy(utc_hour_start("timestamp").alias("timestamp_hour"),
                           C("region_normalized").alias("weather_country")).agg(
        F.avg("temperature_c").alias("temperature_c"), F.avg("wind_speed_ms").alias("wind_speed_ms"),
        F.avg("wind_power_potential").alias("wind_power_potential"),
        F.avg("cloud_cover_percent").alias("cloud_cover_percent"),
        F.avg("precipitation_mm").alias("precipitation_mm"),
        F.avg("solar_generation_potential").alias("solar_generation_potential"),
        F.count(F.lit(1)).alias("weather_observations"))


def hourly_events(events: DataFrame) -> DataFrame:
    """Incident activity per (hour, location), severity being the impact score."""
    return events.groupBy(utc_hour_start("timestamp").alias("join_hour"),
                          C("region_normalized").alias("location_id")).agg(
        F.count("event_id").alias("event_count"), F.max("total_impact_score").alias("max_severity"),
        F.avg("total_impact_score").alias("avg_severity"),
        F.count_distinct("event_category").alias("distinct_event_types"))


def integrated_fact(prices: DataFrame, weather: DataFrame, events: DataFrame,
                    integrated_at: Column | None = None) -> DataFrame:
    """One row per silver price: the price, its country's weather that hour and
    the hour's incident activity in that country (0 when none)."""
    base = prices.withColumns({"timestamp_hour": utc_hour_start("timestamp"),
                               "location_id": C("region_normalized")})
    wx = hourly_country_weather(weather)
    fact = base.join(wx, (base["timestamp_hour"] == wx["timestamp_hour"])
                     & (base["location_id"] == wx["weather_country"]), "left").drop(wx["timestamp_hour"])
    ev = hourly_events(events)
    fact = fact.join(ev, (fact["timestamp_hour"] == ev["join_hour"]) & (fact["location_id"] == ev["location_id"]),
                     "left").drop(ev["location_id"]).drop("join_hour")
    fact = fact.fillna(0, subset=["event_count", "distinct_event_types"]).fillna(
        0.0, subset=["max_severity", "avg_severity"])
    return fact.withColumns({
        "has_grid_events": C("event_count") > 0,
        "integrated_at": integrated_at if integrated_at is not None else F.current_timestamp(),
        "integration_version": F.lit(INTEGRATION_VERSION),
    })


def add_price_driver_flags(fact: DataFrame) -> DataFrame:
    price, avg24 = C("price_eur_mwh"), C("price_24h_avg")
    above, below = price > avg24, price < avg24
    t, wpp = C("temperature_c"), C("wind_power_potential")
    return fact.withColumns({
        "temp_impact_flag": first_match([((t < 0) & above, "cold_high_price"), ((t > 25) & above, "hot_high_price")],
                                        "normal"),
        "wind_price_relationship": first_match([((wpp > 100) & below, "high_wind_low_price"),
                                                ((wpp < 50) & above, "low_wind_high_price")], "normal"),
        "event_price_impact": first_match([(C("has_grid_events") & (C("max_severity") >= 60) & above,
                                            "event_caused_spike")], "no_impact"),
    })


def market_condition_flags(fact: DataFrame) -> DataFrame:
    """Price-driver labels and a market condition from the 24-row statistics."""
    price, avg24, sd = C("price_eur_mwh"), C("price_24h_avg"), C("price_24h_stddev")
    flagged = add_price_driver_flags(fact)
    return flagged.withColumns({
        "report_date": utc_day_start("timestamp"),
        "report_hour": utc_hour("timestamp"),
        "market_condition": first_match([((price > avg24 * 1.2) & (sd > 50), "volatile_high"),
                                         ((price < avg24 * 0.8) & (sd > 50), "volatile_low"), (sd < 20, "stable")],
                                        "normal"),
    })


def integrated_daily_summary(fact: DataFrame) -> DataFrame:
    """Per (day, bidding zone, country): price statistics, mean weather, solar
    potential and incident totals. Unrounded."""
    return fact.groupBy(utc_day_start("timestamp").alias("date"), "market_zone", "location_id").agg(
        F.avg("price_eur_mwh").alias("avg_price"), F.min("price_eur_mwh").alias("min_price"),
        F.max("price_eur_mwh").alias("max_price"), F.stddev_samp("price_eur_mwh").alias("price_volatility"),
        F.avg("temperature_c").alias("avg_temperature"), F.avg("wind_speed_ms").alias("avg_wind_speed"),
        F.sum("solar_generation_potential").alias("total_solar_potential"),
        F.sum("event_count").alias("total_events"), F.max("max_severity").alias("max_event_severity"),
        F.count(F.lit(1)).alias("record_count"))
