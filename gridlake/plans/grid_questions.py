"""Jobs that answer questions of operators, regulators and traders from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import rules
from gridlake.functions.columns import utc_hour_start
from gridlake.functions.lineage import materialize
from gridlake.operators import arbitrage, availability, capacity, forecasts, grid_state, reliability, servicing
from gridlake.operators import trading_hours as trading
from gridlake.operators.assets import add_classes, clean_substations
from gridlake.plans import layers
from gridlake.plans.telemetry import unique_readings
from gridlake.sources import raw

# Parts of an hour's prices that are paired with weather in separate tasks.
HOUR_SLICES = 8


def incident_grid_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident with its substation's last meter reading and the readings of the hour before."""
    readings = raw.load(spark, data_dir, "telemetry").select(
        "reading_id", "timestamp", "substation_id", "voltage_kv", "nominal_voltage_kv", "frequency_hz")
    return grid_state.incident_grid_state(layers.cleaned_events(spark, data_dir), unique_readings(readings))


def market_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread between intraday and day-ahead prices, and the gain in trading it, per bidding zone."""
    return arbitrage.market_arbitrage(raw.load(spark, data_dir, "market_prices"))


def supply_reliability_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuity-of-supply indices per region and month."""
    interruptions = reliability.supply_interruptions(layers.cleaned_events(spark, data_dir))
    return reliability.supply_reliability(interruptions, clean_substations(raw.load(spark, data_dir, "substations")),
                                          raw.load(spark, data_dir, "grid_regions"))


def pair_hours(prices: DataFrame, weather: DataFrame, slices: int = HOUR_SLICES) -> DataFrame:
    """Each cleaned price with every city's weather of the same hour, or once without weather.

    An hour has many prices and few cities. Its prices are therefore cut into slices by zone, each
    of which meets a copy of the hour's weather in a task of its own."""
    left = prices.select(utc_hour_start("timestamp").alias("timestamp_hour"), "timestamp", "market_zone", "price_eur_mwh", "volume_mwh",
                         "market_type", F.pmod(F.xxhash64("market_zone"), F.lit(slices)).cast("int").alias("slice"))
    right = weather.select(utc_hour_start("timestamp").alias("timestamp_hour"), F.col("timestamp").alias("weather_timestamp"),
                           F.col("region").alias("city"), "temperature_c", "wind_speed_ms", "cloud_cover_percent", "precipitation_mm",
                           F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    return left.join(right, ["timestamp_hour", "slice"], "left").drop("slice")


def price_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each cleaned price with every city's weather observation of the same hour."""
    return pair_hours(layers.cleaned_prices(spark, data_dir), layers.cleaned_weather(spark, data_dir))


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's hourly prices of its last week, with the forecast made the day before."""
    return forecasts.forecast_prices(materialize(layers.cleaned_prices(spark, data_dir).select("market_zone", "region", "timestamp", "price_eur_mwh")))


def substation_failure_risk(spark: SparkSession, data_dir: str, cutoff: str = "2024-03-18") -> DataFrame:
    """Each substation's risk of an incident in the two weeks from ``cutoff`` on."""
    assets = add_classes(clean_substations(raw.load(spark, data_dir, "substations")), rules.DEFAULT_AS_OF_YEAR)
    incidents = materialize(layers.cleaned_events(spark, data_dir).select("substation_id", "timestamp"))
    return forecasts.failure_risk(incidents, assets, cutoff)


def trading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local hours at which each listed bidding zone is cheapest and dearest."""
    return trading.trading_hours(layers.cleaned_prices(spark, data_dir), raw.load_as_delivered(spark, data_dir, "market_zones"))


def capacity_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and peak load of each metered substation against its capacity."""
    return capacity.capacity_headroom(raw.load_as_delivered(spark, data_dir, "substation_load"),
                                      clean_substations(raw.load(spark, data_dir, "substations")))


def substation_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month in which every substation was in service."""
    interruptions = reliability.supply_interruptions(layers.cleaned_events(spark, data_dir))
    return availability.substation_availability(interruptions, materialize(clean_substations(raw.load(spark, data_dir, "substations"))))


def equipment_service_plan(spark: SparkSession, data_dir: str, planned_on: str = "2024-04-01") -> DataFrame:
    """When each installed unit is due, how far it is overdue, and what failed around it since its last service."""
    return servicing.service_plan(raw.load_as_delivered(spark, data_dir, "equipment"), raw.load_as_delivered(spark, data_dir, "equipment_types"),
                                  layers.cleaned_events(spark, data_dir), planned_on)
