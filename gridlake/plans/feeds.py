"""Feed-level jobs over cleaned or raw feeds: rolling statistics, substation
history, gap filling, reliability figures, coverage and raw previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.columns import (MICROS_PER_HOUR, round_half_up, utc_date, utc_hour_start)
from gridlake.functions.ranking import top_k
from gridlake.operators import events as event_ops
from gridlake.operators import prices as price_ops
from gridlake.operators import weather as weather_ops
from gridlake.operators.assets import known_substation_ids
from gridlake.operators.operations import orphan_incidents
from gridlake.plans import layers
from gridlake.sources import raw

C = F.col


# --- Rolling statistics ---------------------------------------------------------

def price_rolling_stats(prices: DataFrame) -> DataFrame:
    out = price_ops.add_price_statistics(prices.select("market_zone", "timestamp", "price_eur_mwh"))
    return out.select("market_zone", "timestamp", "price_eur_mwh", "price_change_hourly", "price_change_pct",
                      "price_24h_avg", "price_24h_stddev", "price_volatility_score")


def weather_rolling_stats(weather: DataFrame) -> DataFrame:
    rows = weather.select(C("country").alias("region_normalized"), "timestamp", "region", "temperature_c",
                          "wind_speed_ms", "precipitation_mm")
    out = weather_ops.add_weather_statistics(rows)
    return out.select(C("region_normalized").alias("country"), "timestamp", "region", "temp_change_hourly",
                      "wind_change_hourly", "temp_24h_avg", "temp_24h_stddev", "wind_24h_avg", "wind_24h_stddev",
                      "precipitation_24h_total", "temp_volatility_score")


def substation_event_history(events: DataFrame) -> DataFrame:
    rows = events.select("event_id", "timestamp", "substation_id", "duration_minutes", "affected_customers")
    out = event_ops.add_substation_history(rows)
    return out.select("event_id", "timestamp", "substation_id", "events_last_24h", "avg_duration_24h",
                      "total_affected_24h", "is_high_incident_substation")


# --- Reliability and gaps --------------------------------------------------------

def asset_mtbf_mttr(events: DataFrame) -> DataFrame:
    """Mean time to repair (minutes) and between failures (hours) per substation."""
    agg = events.where(C("substation_id").isNotNull()).groupBy("substation_id").agg(
        F.count(F.lit(1)).alias("incidents"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"), F.avg("duration_minutes").alias("mttr_minutes"))
    span_hours = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / float(MICROS_PER_HOUR)
    return agg.withColumn("mtbf_hours", F.when(C("incidents") > 1, span_hours / (C("incidents") - 1)))


def price_gap_fill(prices: DataFrame) -> DataFrame:
    """Every whole hour between each zone's first and last kept quote, with the
    last known price carried forward into hours without one.

    The hour grid is generated per zone with ``sequence`` + ``explode`` from
    the zone's bounds (one small aggregate), then joined to the quotes on
    (zone, hour). Carrying the last price forward is a ``last(ignorenulls)``
    window per (zone, month) seeded with the previous month's closing price,
    so no task ever holds a whole zone's history."""
    quotes = prices.select("market_zone", "timestamp", "price_eur_mwh")
    bounds = quotes.groupBy("market_zone").agg(F.min("timestamp").alias("__first"), F.max("timestamp").alias("__last"))
    start = F.timestamp_micros(F.ceil(F.unix_micros("__first") / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
    end = utc_hour_start("__last")
    hours = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 HOUR")))
    grid = bounds.select("market_zone", F.explode(hours).alias("hour"))
    on_hour = (quotes.where(F.unix_micros("timestamp") % F.lit(MICROS_PER_HOUR) == 0)
               .select("market_zone", C("timestamp").alias("hour"), "price_eur_mwh"))
    filled = grid.join(on_hour, on=["market_zone", "hour"], how="left")
    filled = filled.withColumn("__month", F.trunc(utc_date("hour"), "month"))
    # Closing price of each (zone, month): the quote at the month's latest quoted hour.
    closing = (on_hour.groupBy("market_zone", F.trunc(utc_date("hour"), "month").alias("__month"))
               .agg(F.max_by("price_eur_mwh", "hour").alias("__close")))
    # One row per (zone, month) of the grid, so this window sees months, not hours.
    months = filled.select("market_zone", "__month").distinct().join(closing, ["market_zone", "__month"], "left")
    carry = months.withColumn(
        "__carry", F.last("__close", ignorenulls=True).over(
            Window.partitionBy("market_zone").orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)))
    seeded = filled.join(carry.select("market_zone", "__month", "__carry"), on=["market_zone", "__month"],
                         how="left")
    in_month = (Window.partitionBy("market_zone", "__month").orderBy("hour")
                .rowsBetween(Window.unboundedPreceding, 0))
    price = F.coalesce(F.last("price_eur_mwh", ignorenulls=True).over(in_month), C("__carry"))
    return seeded.select("market_zone", "hour", price.alias("price_eur_mwh"),
                         C("price_eur_mwh").isNull().alias("is_filled"))


# --- Coverage and raw previews ----------------------------------------------------

def price_day_coverage(prices: DataFrame) -> DataFrame:
    return prices.groupBy(utc_date("timestamp").alias("report_day")).agg(
        F.count(F.lit(1)).alias("hourly_records"), F.count_distinct("market_zone").alias("zones"),
        round_half_up(F.avg("price_eur_mwh"), 2).alias("avg_price"))


def weather_day_coverage(weather: DataFrame) -> DataFrame:
    return weather.groupBy(utc_date("timestamp").alias("report_day")).agg(
        F.count(F.lit(1)).alias("hourly_records"), F.count_distinct("country").alias("regions"),
        round_half_up(F.avg("temperature_c"), 2).alias("avg_temp"),
        round_half_up(F.avg("wind_speed_ms"), 2).alias("avg_wind"))


def price_pressure_days(raw_prices: DataFrame, k: int = 20) -> DataFrame:
    """Country-days with the highest average raw price (every delivered row counts)."""
    price = C("price_eur_mwh")
    agg = raw_prices.groupBy(utc_date("timestamp").alias("price_date"),
                             price_ops.zone_country("market_zone").alias("region")).agg(
        F.count(F.lit(1)).alias("price_observations"), round_half_up(F.avg(price), 2).alias("avg_price_eur_mwh"),
        round_half_up(F.min(price), 2).alias("min_price_eur_mwh"),
        round_half_up(F.max(price), 2).alias("max_price_eur_mwh"),
        round_half_up(F.stddev_samp(price), 2).alias("price_volatility"),
        F.count_if(price > 70).alias("high_price_hours"))
    out = top_k(agg, [C("avg_price_eur_mwh").desc_nulls_last(), C("price_volatility").desc_nulls_last(),
                      C("price_date").asc_nulls_first(), C("region").asc_nulls_first()], k)
    return out.drop("rank")


def asset_decades(substations: DataFrame) -> DataFrame:
    year = C("commissioned_year")
    decade = F.when(year.isNotNull(), F.concat((F.floor(year / 10) * 10).cast("string"), F.lit("s")))
    return substations.groupBy(decade.alias("decade")).agg(F.count(F.lit(1)).alias("count"))


def latest_rows(raw_prices: DataFrame, k: int = 10) -> DataFrame:
    """The newest ``k`` quotes exactly as delivered."""
    rest = ["market_zone", "market_type", "price_eur_mwh", "volume_mwh", "source_system", "last_updated_ts",
            "_rescued_data"]
    order = [C("timestamp").desc_nulls_last(), *[C(c).asc_nulls_first() for c in rest]]
    return raw_prices.orderBy(*order).limit(k)


# --- Jobs: raw tables folder -> report ---------------------------------------------

def orphan_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned incidents whose substation is not in the cleaned master data."""
    known = known_substation_ids(raw.load(spark, data_dir, "substations"))
    out = orphan_incidents(layers.cleaned_events(spark, data_dir), known)
    return out.select("event_id", "timestamp", "substation_id", "region", "event_type", "severity")


def asset_mtbf_mttr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time between failures and to repair per substation."""
    return asset_mtbf_mttr(layers.cleaned_events(spark, data_dir))


def price_rolling_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: change from the previous quote and 24-row rolling statistics."""
    return price_rolling_stats(layers.cleaned_prices(spark, data_dir))


def weather_rolling_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: change from the previous row and 24-row rolling statistics."""
    return weather_rolling_stats(layers.cleaned_weather(spark, data_dir))


def substation_event_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident with its substation's preceding 24 hours."""
    return substation_event_history(layers.cleaned_events(spark, data_dir))


def price_gap_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly price series per zone with gaps filled forward."""
    return price_gap_fill(layers.cleaned_prices(spark, data_dir))


def price_day_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned price rows, zones and mean price per day."""
    return price_day_coverage(layers.cleaned_prices(spark, data_dir))


def weather_day_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned weather rows, countries and mean temperature and wind per day."""
    return weather_day_coverage(layers.cleaned_weather(spark, data_dir))


def price_pressure_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty country-days with the highest raw average price."""
    return price_pressure_days(raw.load(spark, data_dir, "market_prices"))


def asset_decades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substation master rows per commissioning decade."""
    return asset_decades(raw.load(spark, data_dir, "substations"))


def latest_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest price quotes as delivered."""
    return latest_rows(raw.load(spark, data_dir, "market_prices"))
