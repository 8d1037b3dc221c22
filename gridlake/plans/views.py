"""Published SQL views over the stored gold tables, for SQL and BI users.

The views are plain Spark SQL over the gold schema; publishing them stores
only the query text. The jobs refresh the gold tables first so each view reads
current data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.plans import gold
from gridlake.sources.tables import GOLD, sql_view_publish, table_overwrite


def _r(expr: str, digits: int) -> str:
    return f"CAST(ROUND(CAST(({expr}) AS DECIMAL(28,8)), {digits}) AS DOUBLE)"


def incident_trends_sql(db: str = GOLD) -> str:
    return f"""
SELECT event_day AS report_day, region, severity_band, incident_count, elevated_incident_count,
  critical_incident_count, total_duration_minutes, avg_duration_minutes, max_duration_minutes,
  total_customers_affected, avg_customers_per_incident, max_customers_affected, unique_event_types,
  {_r("try_divide(CAST(total_customers_affected AS DOUBLE), CAST(incident_count AS DOUBLE))", 0)} AS customers_per_incident_check,
  {_r("try_divide(CAST(total_duration_minutes AS DOUBLE), CAST(incident_count AS DOUBLE))", 1)} AS duration_per_incident,
  CASE WHEN critical_incident_count > 0 THEN 'CRITICAL_PRESENT'
       WHEN elevated_incident_count > 0 THEN 'ELEVATED_PRESENT' ELSE 'ROUTINE' END AS incident_severity_flag,
  CASE WHEN incident_count >= 6 THEN 'HIGH_VOLUME' WHEN incident_count >= 3 THEN 'MODERATE_VOLUME'
       WHEN incident_count >= 1 THEN 'LOW_VOLUME' ELSE 'NO_INCIDENTS' END AS volume_category
FROM `{db}`.`{gold.INCIDENT_TABLE}`"""


def market_weather_sql(db: str = GOLD) -> str:
    return f"""
SELECT m.report_day, m.region, m.avg_price_eur_mwh, m.max_price_eur_mwh, m.min_price_eur_mwh,
  m.price_volatility_stddev, m.high_price_hours, w.avg_temperature_c, w.avg_wind_speed_ms,
  w.total_precipitation_mm, w.avg_cloud_cover_percent, w.weather_risk_score, w.weather_risk_level,
  CASE WHEN m.avg_price_eur_mwh >= 50 THEN 'HIGH_PRICE' WHEN m.avg_price_eur_mwh >= 45 THEN 'MODERATE_PRICE'
       ELSE 'LOW_PRICE' END AS price_category,
  CASE WHEN w.avg_temperature_c <= -2 THEN 'EXTREME_COLD' WHEN w.avg_temperature_c <= 0 THEN 'FREEZING'
       WHEN w.avg_temperature_c <= 5 THEN 'COLD' ELSE 'MODERATE' END AS temp_category,
  CASE WHEN w.avg_wind_speed_ms >= 10 THEN 'HIGH_WIND' WHEN w.avg_wind_speed_ms >= 8 THEN 'MODERATE_WIND'
       ELSE 'LOW_WIND' END AS wind_category,
  CASE WHEN w.weather_risk_level IN ('EXTREME', 'HIGH') AND m.avg_price_eur_mwh >= 50 THEN 'CRITICAL_COMBO'
       WHEN w.weather_risk_level IN ('EXTREME', 'HIGH') OR m.avg_price_eur_mwh >= 50 THEN 'ELEVATED_RISK'
       ELSE 'NORMAL' END AS combined_risk_flag
FROM `{db}`.`{gold.MARKET_TABLE}` m
JOIN `{db}`.`{gold.WEATHER_TABLE}` w ON m.report_day = w.report_day AND m.region = w.region"""


def operations_dashboard_sql(db: str = GOLD) -> str:
    return f"""
SELECT c.report_day, c.region, c.health_score, c.operational_condition, c.requires_alert, c.avg_price_eur_mwh,
  m.price_volatility_stddev, m.high_price_hours, m.total_volume_mwh, c.weather_risk_score, c.weather_risk_level,
  w.avg_temperature_c, w.avg_wind_speed_ms, w.total_precipitation_mm, c.total_incident_count,
  c.total_critical_incidents, c.total_customers_affected, i.total_duration_minutes,
  CASE WHEN c.total_incident_count <> 0 THEN
    {_r("try_divide(CAST(i.total_duration_minutes AS DOUBLE), CAST(c.total_incident_count AS DOUBLE))", 1)}
  END AS avg_duration_per_incident,
  c.market_norm, c.weather_norm, c.incident_norm, c.risk_score
FROM `{db}`.`{gold.CONDITION_TABLE}` c
LEFT JOIN `{db}`.`{gold.MARKET_TABLE}` m ON c.report_day = m.report_day AND c.region = m.region
LEFT JOIN `{db}`.`{gold.WEATHER_TABLE}` w ON c.report_day = w.report_day AND c.region = w.region
LEFT JOIN (SELECT event_day, region, SUM(total_duration_minutes) AS total_duration_minutes
           FROM `{db}`.`{gold.INCIDENT_TABLE}` GROUP BY event_day, region) i
  ON c.report_day = i.event_day AND c.region = i.region"""


def refresh_gold_tables(spark: SparkSession, data_dir: str, db: str = GOLD) -> dict[str, DataFrame]:
    """Rebuild and store the four gold tables; the condition is blended from the
    stored daily tables rather than recomputed from raw data."""
    m = table_overwrite(gold.compute_market_daily(spark, data_dir), gold.MARKET_TABLE, db)
    w = table_overwrite(gold.compute_weather_daily(spark, data_dir), gold.WEATHER_TABLE, db)
    i = table_overwrite(gold.compute_incident_daily(spark, data_dir), gold.INCIDENT_TABLE, db)
    c = table_overwrite(gold.regional_condition(m, w, i), gold.CONDITION_TABLE, db)
    return {"gold_market_daily": m, "gold_weather_daily": w, "gold_incident_daily": i,
            "gold_regional_condition": c}


def publish_views(spark: SparkSession, db: str = GOLD) -> dict[str, DataFrame]:
    return {
        "vw_daily_incident_trends": sql_view_publish(spark, "vw_daily_incident_trends", incident_trends_sql(db), db),
        "vw_market_weather_correlation": sql_view_publish(spark, "vw_market_weather_correlation",
                                                          market_weather_sql(db), db),
        "vw_regional_operations_dashboard": sql_view_publish(spark, "vw_regional_operations_dashboard",
                                                             operations_dashboard_sql(db), db),
    }


def view_incident_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily incident trends view over a fresh gold incident table."""
    table_overwrite(gold.compute_incident_daily(spark, data_dir), gold.INCIDENT_TABLE, GOLD)
    return sql_view_publish(spark, "vw_daily_incident_trends", incident_trends_sql(GOLD), GOLD)


def view_market_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the market-weather view over fresh gold market and weather tables."""
    table_overwrite(gold.compute_market_daily(spark, data_dir), gold.MARKET_TABLE, GOLD)
    table_overwrite(gold.compute_weather_daily(spark, data_dir), gold.WEATHER_TABLE, GOLD)
    return sql_view_publish(spark, "vw_market_weather_correlation", market_weather_sql(GOLD), GOLD)


def view_operations_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the regional operations dashboard over freshly stored gold tables."""
    refresh_gold_tables(spark, data_dir, GOLD)
    return sql_view_publish(spark, "vw_regional_operations_dashboard", operations_dashboard_sql(GOLD), GOLD)
