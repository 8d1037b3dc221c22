"""Reference SQL (DuckDB) for the reports in ``gridlake.plans.gold_reports``."""

from __future__ import annotations

from gridlake.plans.cleaning_sql import r
from gridlake.plans.gold_sql import WITH_GOLD

TOP_PRICE_DAYS_SQL = WITH_GOLD + """
SELECT CAST(row_number() OVER (ORDER BY avg_price_eur_mwh DESC NULLS LAST, report_day ASC NULLS FIRST, region ASC NULLS FIRST) AS INTEGER) AS rank,
  report_day, region, avg_price_eur_mwh, max_price_eur_mwh, min_price_eur_mwh, high_price_hours, price_volatility_stddev
FROM market_daily ORDER BY rank LIMIT 10"""

TOP_WEATHER_RISK_DAYS_SQL = WITH_GOLD + """
SELECT CAST(row_number() OVER (ORDER BY weather_risk_score DESC NULLS LAST, report_day ASC NULLS FIRST, region ASC NULLS FIRST) AS INTEGER) AS rank,
  report_day, region, weather_risk_score, weather_risk_level, adjusted_risk_score, avg_temperature_c, avg_wind_speed_ms,
  total_precipitation_mm
FROM weather_daily ORDER BY rank LIMIT 10"""

TOP_INCIDENT_DAYS_SQL = WITH_GOLD + """
SELECT CAST(row_number() OVER (ORDER BY total_customers_affected DESC NULLS LAST, event_day ASC NULLS FIRST, region ASC NULLS FIRST,
  severity_band ASC NULLS FIRST) AS INTEGER) AS rank,
  event_day, region, severity_band, incident_count, critical_incident_count, total_customers_affected, total_duration_minutes
FROM incident_daily ORDER BY rank LIMIT 10"""

WORST_HEALTH_DAYS_SQL = WITH_GOLD + """
SELECT CAST(row_number() OVER (ORDER BY health_score ASC NULLS FIRST, report_day ASC NULLS FIRST, region ASC NULLS FIRST) AS INTEGER) AS rank,
  report_day, region, health_score, operational_condition, risk_score, total_incident_count, total_critical_incidents
FROM regional_condition ORDER BY rank LIMIT 10"""

ALERT_DAYS_SQL = WITH_GOLD + """
SELECT CAST(row_number() OVER (ORDER BY health_score ASC NULLS FIRST, report_day ASC NULLS FIRST, region ASC NULLS FIRST) AS INTEGER) AS rank,
  report_day, region, operational_condition, health_score, avg_price_eur_mwh, weather_risk_score, weather_risk_level,
  total_incident_count, total_critical_incidents, total_customers_affected
FROM regional_condition WHERE operational_condition IN ('CRITICAL', 'POOR') ORDER BY rank"""

CONDITION_RANK = """CAST(CASE operational_condition WHEN 'EXCELLENT' THEN 1 WHEN 'GOOD' THEN 2 WHEN 'FAIR' THEN 3
  WHEN 'POOR' THEN 4 WHEN 'CRITICAL' THEN 5 END AS INTEGER)"""

ORDINAL_SORT_SQL = WITH_GOLD + f"""
SELECT CAST(row_number() OVER (ORDER BY condition_rank ASC NULLS LAST, report_day ASC NULLS FIRST, region ASC NULLS FIRST) AS INTEGER) AS position,
  report_day, region, operational_condition, condition_rank, health_score
FROM (SELECT *, {CONDITION_RANK} AS condition_rank FROM regional_condition) ORDER BY position"""

MARKET_REGION_PROFILE_SQL = WITH_GOLD + f"""
SELECT region, CAST(count(*) AS BIGINT) AS days, {r("avg(avg_price_eur_mwh)", 2)} AS avg_price FROM market_daily GROUP BY region"""

WEATHER_REGION_PROFILE_SQL = WITH_GOLD + f"""
SELECT region, CAST(count(*) AS BIGINT) AS days, {r("avg(avg_temperature_c)", 1)} AS avg_temp,
  {r("avg(avg_wind_speed_ms)", 1)} AS avg_wind, {r("avg(weather_risk_score)", 1)} AS avg_risk
FROM weather_daily GROUP BY region"""

INCIDENT_REGION_PROFILE_SQL = WITH_GOLD + f"""
SELECT *, {r("critical_incidents::DOUBLE / nullif(total_incidents, 0) * 100", 1)} AS critical_pct FROM (
  SELECT region, CAST(sum(incident_count) AS BIGINT) AS total_incidents,
    CAST(sum(critical_incident_count) AS BIGINT) AS critical_incidents,
    CAST(sum(elevated_incident_count) AS BIGINT) AS elevated_incidents,
    {r("avg(avg_duration_minutes)", 1)} AS avg_duration_min, max(max_duration_minutes) AS max_duration_min,
    CAST(sum(total_customers_affected) AS BIGINT) AS total_customers_affected,
    {r("avg(avg_customers_per_incident)", 0)} AS avg_customers_per_incident,
    CAST(count(DISTINCT event_day) AS BIGINT) AS days_with_incidents
  FROM incident_daily GROUP BY region)"""

INCIDENT_BAND_PROFILE_SQL = WITH_GOLD + f"""
SELECT severity_band, CAST(sum(incident_count) AS BIGINT) AS total_incidents, {r("avg(avg_duration_minutes)", 1)} AS avg_duration,
  CAST(sum(total_customers_affected) AS BIGINT) AS customers_affected
FROM incident_daily GROUP BY severity_band"""

CONDITION_DISTRIBUTION_SQL = WITH_GOLD + f"""
SELECT operational_condition, {CONDITION_RANK} AS rank, CAST(count(*) AS BIGINT) AS day_region_count,
  {r("avg(health_score)", 1)} AS avg_health_score, CAST(sum(total_incident_count) AS BIGINT) AS total_incidents,
  CAST(sum(total_customers_affected) AS BIGINT) AS customers_affected
FROM regional_condition GROUP BY operational_condition"""

REGIONAL_HEALTH_PROFILE_SQL = WITH_GOLD + f"""
SELECT region, {r("avg(health_score)", 1)} AS avg_health_score,
  CAST(count(DISTINCT report_day) FILTER (WHERE operational_condition IN ('CRITICAL', 'POOR')) AS BIGINT) AS alert_days,
  CAST(sum(total_incident_count) AS BIGINT) AS total_incidents,
  CAST(sum(total_customers_affected) AS BIGINT) AS customers_affected
FROM regional_condition GROUP BY region"""

COUNTRY_RATINGS_SQL = WITH_GOLD + """,
per AS (
  SELECT country, avg(health_score) AS avg_health_score, CAST(sum(total_incident_count) AS BIGINT) AS total_incidents,
    CAST(sum(total_customers_affected) AS BIGINT) AS total_customers, CAST(count(*) AS BIGINT) AS num_region_days
  FROM (SELECT *, CASE region WHEN 'DK' THEN 'Denmark' WHEN 'FI' THEN 'Finland' WHEN 'SE' THEN 'Sweden'
                  WHEN 'NO' THEN 'Norway' END AS country FROM regional_condition)
  WHERE country IS NOT NULL GROUP BY country)
SELECT country, avg_health_score, total_incidents, total_customers, num_region_days,
  CASE WHEN avg_health_score >= 80 THEN 'EXCELLENT' WHEN avg_health_score >= 60 THEN 'GOOD'
       WHEN avg_health_score >= 40 THEN 'FAIR' WHEN avg_health_score >= 20 THEN 'POOR' ELSE 'CRITICAL' END AS rating,
  (row_number() OVER (ORDER BY avg_health_score DESC NULLS LAST, country) = 1 AND avg_health_score IS NOT NULL) AS is_best,
  (row_number() OVER (ORDER BY avg_health_score ASC NULLS LAST, country) = 1 AND avg_health_score IS NOT NULL) AS is_worst,
  avg(avg_health_score) OVER () AS overall_avg_health
FROM per"""

INCIDENT_PERIOD_KPIS_SQL = WITH_GOLD + """,
periods AS (
  SELECT 'week' AS period_type, CAST(event_day - CAST((dayofweek(event_day) + 6) % 7 AS INTEGER) AS DATE) AS period_start, * FROM incident_daily
  UNION ALL
  SELECT 'month' AS period_type, CAST(date_trunc('month', event_day) AS DATE) AS period_start, * FROM incident_daily)
SELECT period_type, period_start, region, CAST(sum(incident_count) AS BIGINT) AS incidents,
  CAST(sum(critical_incident_count) AS BIGINT) AS critical_incidents,
  CAST(sum(total_customers_affected) AS BIGINT) AS customers_affected,
  CAST(sum(total_duration_minutes) AS BIGINT) AS duration_minutes,
  CASE WHEN sum(incident_count) <> 0 THEN sum(total_duration_minutes)::DOUBLE / sum(incident_count) END AS avg_duration_minutes,
  CAST(count(DISTINCT event_day) AS BIGINT) AS active_days
FROM periods GROUP BY 1, 2, 3"""

LAYER_SUMMARY_SQL = WITH_GOLD + """
SELECT 'gold_market_daily' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT report_day) AS BIGINT) AS unique_days,
  CAST(count(DISTINCT region) AS BIGINT) AS unique_regions FROM market_daily
UNION ALL SELECT 'gold_weather_daily', count(*), count(DISTINCT report_day), count(DISTINCT region) FROM weather_daily
UNION ALL SELECT 'gold_incident_daily', count(*), count(DISTINCT event_day), count(DISTINCT region) FROM incident_daily
UNION ALL SELECT 'gold_regional_condition', count(*), count(DISTINCT report_day), count(DISTINCT region) FROM regional_condition"""

DQ_ROW_COUNT_SQL = WITH_GOLD + """
SELECT table_name, row_count, expected,
  CASE WHEN expected IS NULL THEN 'INFO' WHEN row_count = expected THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
  SELECT 'gold_market_daily' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(60 AS BIGINT) AS expected FROM market_daily
  UNION ALL SELECT 'gold_weather_daily', count(*), 60 FROM weather_daily
  UNION ALL SELECT 'gold_incident_daily', count(*), NULL FROM incident_daily
  UNION ALL SELECT 'gold_regional_condition', count(*), 60 FROM regional_condition)"""

DQ_ALLOWED_VALUES_SQL = WITH_GOLD + """
SELECT table_name, column_name, violations, total, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (
  SELECT 'gold_weather_daily' AS table_name, 'weather_risk_level' AS column_name,
    CAST(count(*) FILTER (WHERE weather_risk_level NOT IN ('LOW', 'MODERATE', 'ELEVATED', 'HIGH', 'EXTREME')) AS BIGINT) AS violations,
    CAST(count(*) AS BIGINT) AS total FROM weather_daily
  UNION ALL SELECT 'gold_regional_condition', 'operational_condition',
    count(*) FILTER (WHERE operational_condition NOT IN ('EXCELLENT', 'GOOD', 'FAIR', 'POOR', 'CRITICAL')), count(*) FROM regional_condition
  UNION ALL SELECT 'gold_incident_daily', 'severity_band',
    count(*) FILTER (WHERE severity_band NOT IN ('critical_priority', 'high_priority', 'medium_priority', 'low_priority')), count(*)
    FROM incident_daily)"""

DQ_CROSS_COLUMN_SQL = WITH_GOLD + """
SELECT 'elevated_ge_critical' AS check_name, v AS violations, t AS total, CASE WHEN v > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE elevated_incident_count < critical_incident_count) AS BIGINT) AS v,
             CAST(count(*) AS BIGINT) AS t FROM incident_daily)"""
