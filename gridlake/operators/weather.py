"""Weather cleaning and enrichment (raw observations -> silver weather)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions import rules
from gridlake.functions.columns import (drop_if_present, first_match, keep_latest, lower_trim,
                                        synonym_map, utc_date, utc_hour)
from gridlake.functions.windows import chunk_by_rank, drop_halo, rows_frame

WEATHER_KEYS = ["timestamp", "region"]
ROLLING_ROWS = 24
LEGACY_COLUMNS = ["event_date", "source_system", "last_updated_ts", "_rescued_data",
                  "weather_alert_level"]


def weather_country(region: str | Column) -> Column:
    """Country of a weather city, from lower(region) without trimming; else UNKNOWN."""
    r = F.col(region) if isinstance(region, str) else region
    return synonym_map(F.lower(r), rules.WEATHER_CITY_COUNTRY, "UNKNOWN")


def clean_weather(df: DataFrame) -> DataFrame:
    """One row per (timestamp, region), newest delivery first; unit fallbacks;
    only plausible, complete measurements. Adds the extreme-weather flags."""
    kept = keep_latest(df, WEATHER_KEYS)
    kept = kept.withColumns({
        "temperature_c": F.coalesce(F.col("temperature_celsius"), F.col("temperature_c")),
        "wind_speed_ms": F.coalesce(F.col("wind_speed_ms"), F.col("wind_speed_kmh") / 3.6),
    }).drop("temperature_celsius", "wind_speed_kmh")
    kept = kept.where(F.col("temperature_c").between(-50, 60)
                      & F.col("wind_speed_ms").between(0, 100)
                      & F.col("cloud_cover_percent").between(0, 100)
                      & (F.col("precipitation_mm") >= 0))
    return kept.withColumns({
        "is_extreme_temp": (F.col("temperature_c") < -20) | (F.col("temperature_c") > 40),
        "is_high_wind": F.col("wind_speed_ms") > 20,
    })


def add_report_day(df: DataFrame) -> DataFrame:
    return df.withColumn("report_day", utc_date("timestamp"))


def normalize_region(df: DataFrame) -> DataFrame:
    return df.withColumns({"region_original": F.col("region"),
                           "region_normalized": weather_country("region")})


def normalize_alert_level(df: DataFrame) -> DataFrame:
    return df.withColumn("alert_level_normalized",
                         synonym_map(lower_trim("weather_alert_level"), rules.ALERT_LEVEL_SYNONYMS, "none"))


def add_calendar(df: DataFrame) -> DataFrame:
    day = utc_date("timestamp")
    hour = utc_hour("timestamp")
    dow = F.dayofweek(day)
    month = F.month(day)
    return df.withColumns({
        "year": F.year(day), "month": month, "day": F.dayofmonth(day), "hour": hour,
        "day_of_week": dow, "week_of_year": F.weekofyear(day), "is_weekend": dow.isin(1, 7),
        "is_daylight_hours": hour.between(6, 20),
        "season": first_match([(month.isin(12, 1, 2), "winter"), (month.isin(3, 4, 5), "spring"),
                               (month.isin(6, 7, 8), "summer")], "autumn"),
    })


def add_indicators(df: DataFrame) -> DataFrame:
    t, v, p = F.col("temperature_c"), F.col("wind_speed_ms"), F.col("precipitation_mm")
    return df.withColumns({
        "temp_category": first_match([(t < 0, "freezing"), (t < 10, "cold"), (t < 20, "mild"),
                                      (t < 30, "warm")], "hot"),
        "wind_power_potential": F.when(v.between(3, 25), 0.5 * F.pow(v, 3)).otherwise(0.0),
        "wind_category": first_match([(v < 5, "calm"), (v < 10, "moderate"), (v < 15, "fresh"),
                                      (v < 20, "strong")], "storm"),
        "heating_demand_score": F.greatest(18 - t, F.lit(0.0)),
        "cooling_demand_score": F.greatest(t - 22, F.lit(0.0)),
        "precipitation_intensity": first_match([(p == 0, "none"), (p < 2.5, "light"),
                                                (p < 10, "moderate"), (p < 50, "heavy")], "extreme"),
        "weather_discomfort_index": F.when((t < 0) | (t > 30), F.abs(t - 15) + 2 * p)
                                     .otherwise(F.abs(t - 20) + p),
        "renewable_energy_favorable": F.coalesce(v.between(5, 20), F.lit(False))
                                      | F.coalesce(F.col("cloud_cover_percent") < 30, F.lit(False)),
    })


def add_weather_statistics(df: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Per country, ordered by (timestamp, city): change from the previous row
    (which may be another city) and statistics over the last 24 rows."""
    kwargs = {} if chunk_rows is None else {"chunk_rows": chunk_rows}
    part = ["region_normalized"]
    chunked = chunk_by_rank(df, part, ["timestamp", "region"], "timestamp", ROLLING_ROWS - 1, **kwargs)
    step = rows_frame(part)
    rolling = rows_frame(part, ROLLING_ROWS - 1)
    out = chunked.withColumns({
        "temp_change_hourly": F.col("temperature_c") - F.lag("temperature_c").over(step),
        "wind_change_hourly": F.col("wind_speed_ms") - F.lag("wind_speed_ms").over(step),
        "temp_24h_avg": F.avg("temperature_c").over(rolling),
        "temp_24h_stddev": F.stddev_samp("temperature_c").over(rolling),
        "wind_24h_avg": F.avg("wind_speed_ms").over(rolling),
        "wind_24h_stddev": F.stddev_samp("wind_speed_ms").over(rolling),
        "precipitation_24h_total": F.sum("precipitation_mm").over(rolling),
    })
    out = out.withColumn("temp_volatility_score", F.col("temp_24h_stddev"))
    return drop_halo(out)


def add_audit_columns(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    rescued = F.col("_rescued_data").isNotNull() if "_rescued_data" in df.columns else F.lit(False)
    return df.withColumns({
        "silver_processing_timestamp": processed_at if processed_at is not None else F.current_timestamp(),
        "data_source": F.lit("bronze_weather"),
        "silver_version": F.lit("v1.0"),
        "data_quality_score": first_match(
            [(F.col("is_extreme_temp") | F.col("is_high_wind"), 0.8), (rescued, 0.5)], 1.0),
    })


def silver_weather(raw: DataFrame, processed_at: Column | None = None, rolling: bool = True) -> DataFrame:
    """Raw observations -> silver weather table (``rolling=False`` leaves out the
    per-country change and 24-row statistics)."""
    df = (clean_weather(raw)
          .transform(add_report_day)
          .transform(normalize_region)
          .transform(normalize_alert_level)
          .transform(add_calendar)
          .transform(add_indicators))
    if rolling:
        df = df.transform(add_weather_statistics)
    df = df.transform(lambda d: add_audit_columns(d, processed_at))
    return drop_if_present(df, LEGACY_COLUMNS)
