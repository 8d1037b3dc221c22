"""Reference SQL (DuckDB) for the published views in ``gridlake.plans.views``."""

from __future__ import annotations

from gridlake.plans.cleaning_sql import r
from gridlake.plans.gold_sql import WITH_GOLD

VIEW_INCIDENT_TRENDS_SQL = WITH_GOLD + f"""
SELECT event_day AS report_day, region, severity_band, incident_count, elevated_incident_count, critical_incident_count,
  total_duration_minutes, avg_duration_minutes, max_duration_minutes, total_customers_affected, avg_customers_per_incident,
  max_customers_affected, unique_event_types,
  {r("total_customers_affected::DOUBLE / nullif(incident_count, 0)", 0)} AS customers_per_incident_check,
  {r("total_duration_minutes::DOUBLE / nullif(incident_count, 0)", 1)} AS duration_per_incident,
  CASE WHEN critical_incident_count > 0 THEN 'CRITICAL_PRESENT' WHEN elevated_incident_count > 0 THEN 'ELEVATED_PRESENT'
       ELSE 'ROUTINE' END AS incident_severity_flag,
  CASE WHEN incident_count >= 6 THEN 'HIGH_VOLUME' WHEN incident_count >= 3 THEN 'MODERATE_VOLUME'
       WHEN incident_count >= 1 THEN 'LOW_VOLUME' ELSE 'NO_INCIDENTS' END AS volume_category
FROM incident_daily"""

VIEW_MARKET_WEATHER_SQL = WITH_GOLD + """
SELECT m.report_day, m.region, m.avg_price_eur_mwh, m.max_price_eur_mwh, m.min_price_eur_mwh, m.price_volatility_stddev,
  m.high_price_hours, w.avg_temperature_c, w.avg_wind_speed_ms, w.total_precipitation_mm, w.avg_cloud_cover_percent,
  w.weather_risk_score, w.weather_risk_level,
  CASE WHEN m.avg_price_eur_mwh >= 50 THEN 'HIGH_PRICE' WHEN m.avg_price_eur_mwh >= 45 THEN 'MODERATE_PRICE' ELSE 'LOW_PRICE' END AS price_category,
  CASE WHEN w.avg_temperature_c <= -2 THEN 'EXTREME_COLD' WHEN w.avg_temperature_c <= 0 THEN 'FREEZING'
       WHEN w.avg_temperature_c <= 5 THEN 'COLD' ELSE 'MODERATE' END AS temp_category,
  CASE WHEN w.avg_wind_speed_ms >= 10 THEN 'HIGH_WIND' WHEN w.avg_wind_speed_ms >= 8 THEN 'MODERATE_WIND' ELSE 'LOW_WIND' END AS wind_category,
  CASE WHEN w.weather_risk_level IN ('EXTREME', 'HIGH') AND m.avg_price_eur_mwh >= 50 THEN 'CRITICAL_COMBO'
       WHEN w.weather_risk_level IN ('EXTREME', 'HIGH') OR m.avg_price_eur_mwh >= 50 THEN 'ELEVATED_RISK'
       ELSE 'NORMAL' END AS combined_risk_flag
FROM market_daily m JOIN weather_daily w ON m.report_day = w.report_day AND m.region = w.region"""

VIEW_OPERATIONS_DASHBOARD_SQL = WITH_GOLD + f"""
SELECT c.report_day, c.region, c.health_score, c.operational_condition, c.requires_alert, c.avg_price_eur_mwh,
  m.price_volatility_stddev, m.high_price_hours, m.total_volume_mwh, c.weather_risk_score, c.weather_risk_level,
  w.avg_temperature_c, w.avg_wind_speed_ms, w.total_precipitation_mm, c.total_incident_count, c.total_critical_incidents,
  c.total_customers_affected, i.total_duration_minutes,
  CASE WHEN c.total_incident_count <> 0 THEN {r("i.total_duration_minutes::DOUBLE / c.total_incident_count", 1)} END AS avg_duration_per_incident,
  c.market_norm, c.weather_norm, c.incident_norm, c.risk_score
FROM regional_condition c
LEFT JOIN market_daily m ON c.report_day = m.report_day AND c.region = m.region
LEFT JOIN weather_daily w ON c.report_day = w.report_day AND c.region = w.region
LEFT JOIN (SELECT event_day, region, CAST(sum(total_duration_minutes) AS BIGINT) AS total_duration_minutes
           FROM incident_daily GROUP BY 1, 2) i ON c.report_day = i.event_day AND c.region = i.region"""
