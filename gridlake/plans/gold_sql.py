"""Reference SQL (DuckDB) for the gold jobs in ``gridlake.plans.gold``."""

from __future__ import annotations

from gridlake.plans.cleaning_sql import (CLEAN_EVENTS_CTE, CLEAN_PRICES_CTE, CLEAN_WEATHER_CTE,
                                         EVENT_COUNTRY, PRIORITY_BAND, r, utc_date)

# Exact 90th percentile: the smallest price with at least 90% of prices at or below it.
P90_CTE = """p90 AS (
  SELECT region, min(price_eur_mwh) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_threshold
  FROM (SELECT region, price_eur_mwh,
               row_number() OVER (PARTITION BY region ORDER BY price_eur_mwh) AS rn,
               count(*) OVER (PARTITION BY region) AS n
        FROM clean_prices)
  GROUP BY region)"""

PRICE_P90_THRESHOLD_SQL = f"WITH {CLEAN_PRICES_CTE},\n{P90_CTE}\nSELECT region, p90_threshold FROM p90"

MARKET_DAILY_CTE = f"""market_daily AS (
  SELECT {utc_date('c."timestamp"')} AS report_day, c.region,
    {r("avg(c.price_eur_mwh)", 2)} AS avg_price_eur_mwh,
    {r("max(c.price_eur_mwh)", 2)} AS max_price_eur_mwh,
    {r("min(c.price_eur_mwh)", 2)} AS min_price_eur_mwh,
    {r("sum(c.volume_mwh)", 2)} AS total_volume_mwh,
    CAST(count(*) FILTER (WHERE c.price_eur_mwh >= p.p90_threshold) AS BIGINT) AS high_price_hours,
    {r("stddev_samp(c.price_eur_mwh)", 2)} AS price_volatility_stddev,
    CAST(count(*) AS BIGINT) AS hourly_observations
  FROM clean_prices c JOIN p90 p ON c.region = p.region
  GROUP BY 1, 2)"""

GOLD_MARKET_DAILY_SQL = f"WITH {CLEAN_PRICES_CTE},\n{P90_CTE},\n{MARKET_DAILY_CTE}\nSELECT * FROM market_daily"

WEATHER_DAILY_CTE = f"""weather_agg AS (
  SELECT {utc_date('"timestamp"')} AS report_day, country AS region,
    {r("avg(temp)", 1)} AS avg_temperature_c, {r("min(temp)", 1)} AS min_temperature_c,
    {r("max(temp)", 1)} AS max_temperature_c, {r("avg(wind)", 1)} AS avg_wind_speed_ms,
    {r("max(wind)", 1)} AS max_wind_speed_ms, {r("sum(precipitation_mm)", 2)} AS total_precipitation_mm,
    CAST(count(*) FILTER (WHERE temp < -20 OR temp > 40) AS BIGINT) AS extreme_temp_hours,
    CAST(count(*) FILTER (WHERE wind > 20) AS BIGINT) AS high_wind_hours,
    {r("avg(cloud_cover_percent)", 1)} AS avg_cloud_cover_percent,
    CAST(count(*) AS BIGINT) AS hourly_observations
  FROM clean_weather GROUP BY 1, 2),
weather_scored AS (
  SELECT *,
    CAST(CASE WHEN avg_temperature_c <= -4 THEN 3 WHEN avg_temperature_c <= -2 THEN 2 WHEN avg_temperature_c <= 0 THEN 1 ELSE 0 END AS INTEGER) AS temp_risk_score,
    CAST(CASE WHEN avg_wind_speed_ms >= 12 THEN 3 WHEN avg_wind_speed_ms >= 10 THEN 2 WHEN avg_wind_speed_ms >= 8 THEN 1 ELSE 0 END AS INTEGER) AS wind_risk_score,
    CAST(CASE WHEN total_precipitation_mm >= 5 THEN 3 WHEN total_precipitation_mm >= 2 THEN 2 WHEN total_precipitation_mm >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS precip_risk_score
  FROM weather_agg),
weather_daily AS (
  SELECT *, CAST(CASE WHEN region = 'FI' THEN weather_risk_score * 1.2 ELSE weather_risk_score END AS DOUBLE) AS adjusted_risk_score,
    CASE WHEN weather_risk_score >= 7 THEN 'EXTREME' WHEN weather_risk_score >= 5 THEN 'HIGH'
         WHEN weather_risk_score >= 3 THEN 'ELEVATED' WHEN weather_risk_score >= 1 THEN 'MODERATE' ELSE 'LOW' END AS weather_risk_level
  FROM (SELECT *, CAST(temp_risk_score + wind_risk_score + precip_risk_score AS INTEGER) AS weather_risk_score FROM weather_scored))"""

GOLD_WEATHER_DAILY_SQL = f"WITH {CLEAN_WEATHER_CTE},\n{WEATHER_DAILY_CTE}\nSELECT * FROM weather_daily"

INCIDENT_DAILY_CTE = f"""incident_rows AS (
  SELECT {utc_date('"timestamp"')} AS event_day, {EVENT_COUNTRY} AS region, {PRIORITY_BAND} AS severity_band,
         duration_minutes, affected_customers, event_type
  FROM clean_events),
incident_daily AS (
  SELECT event_day, region, severity_band,
    CAST(count(*) AS BIGINT) AS incident_count,
    CAST(count(*) FILTER (WHERE severity_band IN ('high_priority', 'critical_priority')) AS BIGINT) AS elevated_incident_count,
    CAST(count(*) FILTER (WHERE severity_band = 'critical_priority') AS BIGINT) AS critical_incident_count,
    CAST(sum(duration_minutes) AS BIGINT) AS total_duration_minutes,
    {r("avg(duration_minutes)", 2)} AS avg_duration_minutes,
    CAST(max(duration_minutes) AS INTEGER) AS max_duration_minutes,
    CAST(sum(affected_customers) AS BIGINT) AS total_customers_affected,
    {r("avg(affected_customers)", 0)} AS avg_customers_per_incident,
    CAST(max(affected_customers) AS INTEGER) AS max_customers_affected,
    CAST(count(DISTINCT event_type) AS BIGINT) AS unique_event_types
  FROM incident_rows GROUP BY 1, 2, 3)"""

GOLD_INCIDENT_DAILY_SQL = f"WITH {CLEAN_EVENTS_CTE},\n{INCIDENT_DAILY_CTE}\nSELECT * FROM incident_daily"

CONDITION_CTE = f"""incident_totals AS (
  SELECT event_day AS report_day, region, CAST(sum(incident_count) AS BIGINT) AS total_incident_count,
    CAST(sum(critical_incident_count) AS BIGINT) AS total_critical_incidents,
    CAST(sum(total_customers_affected) AS BIGINT) AS total_customers_affected,
    CAST(sum(total_duration_minutes) AS BIGINT) AS total_duration_minutes
  FROM incident_daily GROUP BY 1, 2),
blended AS (
  SELECT coalesce(mw.report_day, i.report_day) AS report_day, coalesce(mw.region, i.region) AS region,
    mw.avg_price_eur_mwh, mw.weather_risk_score, mw.weather_risk_level,
    coalesce(i.total_incident_count, 0) AS total_incident_count,
    coalesce(i.total_critical_incidents, 0) AS total_critical_incidents,
    coalesce(i.total_customers_affected, 0) AS total_customers_affected
  FROM (SELECT coalesce(m.report_day, w.report_day) AS report_day, coalesce(m.region, w.region) AS region,
               m.avg_price_eur_mwh, w.weather_risk_score, w.weather_risk_level
        FROM market_daily m FULL OUTER JOIN weather_daily w ON m.report_day = w.report_day AND m.region = w.region) mw
  FULL OUTER JOIN incident_totals i ON mw.report_day = i.report_day AND mw.region = i.region),
normed AS (
  SELECT *,
    avg_price_eur_mwh / nullif((SELECT max(avg_price_eur_mwh) FROM blended), 0) * 100 AS m_norm,
    CAST(weather_risk_score AS DOUBLE) / 9.0 * 100 AS w_norm,
    CASE WHEN (SELECT max(total_incident_count) FROM blended) = 0 THEN 0.0
         ELSE CAST(total_incident_count AS DOUBLE) / (SELECT max(total_incident_count) FROM blended) * 100 END AS i_norm
  FROM blended),
condition AS (
  SELECT report_day, region, avg_price_eur_mwh, weather_risk_score, weather_risk_level, total_incident_count,
    total_critical_incidents, total_customers_affected,
    {r("m_norm", 2)} AS market_norm, {r("w_norm", 2)} AS weather_norm, {r("i_norm", 2)} AS incident_norm,
    {r("0.2 * m_norm + 0.3 * w_norm + 0.5 * i_norm", 2)} AS risk_score,
    {r("100 - (0.2 * m_norm + 0.3 * w_norm + 0.5 * i_norm)", 2)} AS health_score
  FROM normed),
regional_condition AS (
  SELECT *, operational_condition IN ('CRITICAL', 'POOR') AS requires_alert FROM (
    SELECT *, CASE WHEN total_critical_incidents > 0 THEN 'CRITICAL' WHEN health_score >= 85 THEN 'EXCELLENT'
      WHEN health_score >= 70 THEN 'GOOD' WHEN health_score >= 50 THEN 'FAIR' WHEN health_score >= 30 THEN 'POOR'
      ELSE 'CRITICAL' END AS operational_condition FROM condition))"""

# WITH clause defining market_daily, weather_daily, incident_daily and regional_condition.
WITH_GOLD = (f"WITH {CLEAN_PRICES_CTE},\n{P90_CTE},\n{MARKET_DAILY_CTE},\n{CLEAN_WEATHER_CTE},\n"
             f"{WEATHER_DAILY_CTE},\n{CLEAN_EVENTS_CTE},\n{INCIDENT_DAILY_CTE},\n{CONDITION_CTE}")

GOLD_REGIONAL_CONDITION_SQL = WITH_GOLD + "\nSELECT * FROM regional_condition"
