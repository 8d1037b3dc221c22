"""Reference SQL (DuckDB) for the jobs in ``gridlake.plans.insights``."""

from __future__ import annotations

from gridlake.plans.cleaning_sql import (CLEAN_PRICES_CTE, CLEAN_WEATHER_CTE, INSIGHT_COUNTRY, r, utc_date,
                                         with_ops)

W = with_ops() + f",\n{CLEAN_WEATHER_CTE},\n{CLEAN_PRICES_CTE}"

CONTEXT_CTE = f"""daily_weather AS (
  SELECT report_day, country, avg_temp_c, avg_wind_speed_ms, avg_precipitation_mm, avg_cloud_cover_pct,
    CASE WHEN avg_temp_c < -5 THEN 1 ELSE 0 END AS is_cold,
    CASE WHEN avg_wind_speed_ms > 15 THEN 1 ELSE 0 END AS is_high_wind,
    CASE WHEN avg_precipitation_mm > 0 THEN 1 ELSE 0 END AS has_precipitation
  FROM (SELECT {utc_date('"timestamp"')} AS report_day, country, {r("avg(temp)", 1)} AS avg_temp_c,
          {r("avg(wind)", 1)} AS avg_wind_speed_ms, {r("avg(precipitation_mm)", 2)} AS avg_precipitation_mm,
          {r("avg(cloud_cover_percent)", 1)} AS avg_cloud_cover_pct
        FROM clean_weather GROUP BY 1, 2)),
context AS (
  SELECT o.event_id, o."timestamp", o.event_date, o.insight_country AS country_code, w.avg_temp_c, w.avg_wind_speed_ms,
    w.avg_precipitation_mm, w.avg_cloud_cover_pct, CAST(w.is_cold AS INTEGER) AS is_cold,
    CAST(w.is_high_wind AS INTEGER) AS is_high_wind, CAST(w.has_precipitation AS INTEGER) AS has_precipitation,
    o.asset_age_category, o.duration_minutes, o.affected_customers
  FROM (SELECT *, {utc_date('"timestamp"')} AS event_date, {INSIGHT_COUNTRY} AS insight_country FROM ops) o
  LEFT JOIN daily_weather w ON o.event_date = w.report_day AND lower(o.insight_country) = lower(w.country))"""

INCIDENT_WEATHER_CONTEXT_SQL = W + f",\n{CONTEXT_CTE}\n" + """
SELECT event_id, "timestamp", event_date, country_code, avg_temp_c, avg_wind_speed_ms, avg_precipitation_mm,
  avg_cloud_cover_pct, is_cold, is_high_wind, has_precipitation FROM context"""

INCIDENT_CAUSES_SQL = W + f",\n{CONTEXT_CTE},\n" + f"""causes AS (
  SELECT *, CASE WHEN adverse AND aging THEN 'Weather + Aging Asset' WHEN adverse THEN 'Weather Only'
                 WHEN aging THEN 'Aging Asset Only' ELSE 'Other Factors' END AS cause_category
  FROM (SELECT *, coalesce(is_cold = 1 OR is_high_wind = 1 OR has_precipitation = 1, false) AS adverse,
               coalesce(asset_age_category = 'aging', false) AS aging FROM context)),
agg AS (
  SELECT cause_category, CAST(count(*) AS BIGINT) AS incident_count, {r("avg(duration_minutes)", 1)} AS avg_restoration_min,
    {r("avg(affected_customers)", 0)} AS avg_customers, CAST(sum(affected_customers) AS BIGINT) AS total_customers
  FROM causes GROUP BY 1)
SELECT cause_category, incident_count, {r("incident_count::DOUBLE / sum(incident_count) OVER () * 100", 1)} AS share_pct,
  avg_restoration_min, avg_customers, total_customers,
  {r("sum(CASE WHEN cause_category LIKE '%Weather%' THEN incident_count ELSE 0 END) OVER ()::DOUBLE / sum(incident_count) OVER () * 100", 1)} AS weather_share_pct,
  {r("sum(CASE WHEN cause_category LIKE '%Aging%' THEN incident_count ELSE 0 END) OVER ()::DOUBLE / sum(incident_count) OVER () * 100", 1)} AS aging_share_pct
FROM agg"""

LOST_CTE = f"""daily_price AS (
  SELECT {utc_date('"timestamp"')} AS price_date, region AS price_region, avg(price_eur_mwh) AS avg_price
  FROM clean_prices GROUP BY 1, 2),
lost AS (
  SELECT o.event_id, o."timestamp", o.region_name, o.country, o.affected_customers, o.duration_minutes, p.avg_price,
    CAST(o.affected_customers AS DOUBLE) * o.duration_minutes / 60000.0 AS energy_not_delivered_mwh,
    CAST(o.affected_customers AS DOUBLE) * o.duration_minutes / 60000.0 * p.avg_price AS lost_revenue_eur
  FROM (SELECT *, {INSIGHT_COUNTRY} AS country, {utc_date('"timestamp"')} AS d FROM ops) o
  LEFT JOIN daily_price p ON o.d = p.price_date AND o.country = p.price_region)"""

INCIDENT_LOST_REVENUE_SQL = W + f",\n{LOST_CTE}\nSELECT * FROM lost"

ECONOMIC_IMPACT_SQL = W + f",\n{LOST_CTE}\n" + """
SELECT total AS total_lost_revenue_eur, CASE WHEN n > 0 THEN total / n END AS loss_per_incident_eur,
  avg_all AS avg_price_all, avg_inc AS avg_price_incident, (avg_inc / nullif(avg_all, 0) - 1) * 100 AS price_premium_pct,
  total > 50000 AS high_loss, coalesce(avg_inc > 1.1 * avg_all, false) AS price_premium_flag
FROM (SELECT coalesce(sum(lost_revenue_eur), 0.0) AS total, count(*) AS n, avg(avg_price) AS avg_inc,
        (SELECT avg(price_eur_mwh) FROM clean_prices) AS avg_all FROM lost)"""

COSTLIEST_INCIDENTS_SQL = W + f",\n{LOST_CTE}\n" + """
SELECT CAST(row_number() OVER (ORDER BY lost_revenue_eur DESC NULLS LAST, event_id ASC NULLS FIRST, "timestamp" ASC NULLS FIRST) AS INTEGER) AS rank,
  event_id, "timestamp", region_name, avg_price, energy_not_delivered_mwh, lost_revenue_eur
FROM lost ORDER BY rank LIMIT 5"""

PRICE_INCIDENT_CORRELATION_SQL = W + f""",
p AS (SELECT {utc_date('"timestamp"')} AS d, region, avg(price_eur_mwh) AS price FROM clean_prices GROUP BY 1, 2),
n AS (SELECT {utc_date('"timestamp"')} AS d, {INSIGHT_COUNTRY} AS country, count(*) AS n FROM ops
      WHERE {INSIGHT_COUNTRY} IS NOT NULL GROUP BY 1, 2),
per_day AS (
  SELECT p.d, avg(p.price) AS avg_price, CAST(coalesce(sum(n.n), 0) AS DOUBLE) AS incident_count
  FROM p FULL OUTER JOIN n ON p.d = n.d AND p.region = n.country
  WHERE p.region IS NOT NULL GROUP BY p.d),
stats AS (
  SELECT CAST(count(*) AS BIGINT) AS days, CAST(count(*) FILTER (WHERE incident_count > 0) AS BIGINT) AS days_with_incidents,
    covar_samp(avg_price, incident_count) / nullif(stddev_samp(avg_price) * stddev_samp(incident_count), 0) AS r
  FROM per_day)
SELECT days, days_with_incidents, CASE WHEN days_with_incidents >= 2 AND NOT isnan(r) THEN r END AS correlation,
  CASE WHEN days_with_incidents < 2 OR r IS NULL OR isnan(r) THEN NULL WHEN abs(r) < 0.3 THEN 'WEAK'
       WHEN r > 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS relationship
FROM stats"""

EVENT_WEATHER_REPORT_SQL = with_ops() + f""",
inc AS (SELECT {utc_date('"timestamp"')} AS event_date, region_name, CAST(count(DISTINCT event_id) AS BIGINT) AS total_events,
          CAST(sum(affected_customers) AS BIGINT) AS total_customers_affected,
          CAST(count(*) FILTER (WHERE severity = 'critical') AS BIGINT) AS critical_events
        FROM ops GROUP BY 1, 2),
wx AS (SELECT {utc_date('"timestamp"')} AS w_date, lower(region) AS w_city,
         {r("avg(temperature_celsius)", 1)} AS avg_temp_c, {r("avg(wind_speed_ms)", 1)} AS avg_wind_speed_ms,
         {r("avg(precipitation_mm)", 2)} AS avg_precipitation_mm, {r("avg(cloud_cover_percent)", 1)} AS avg_cloud_cover_pct
       FROM weather_readings GROUP BY 1, 2)
SELECT i.event_date, i.region_name, i.total_events, i.total_customers_affected, w.avg_temp_c, w.avg_wind_speed_ms,
  w.avg_precipitation_mm, w.avg_cloud_cover_pct, i.critical_events
FROM inc i LEFT JOIN wx w ON i.event_date = w.w_date AND lower(i.region_name) = w.w_city
ORDER BY i.total_events DESC, i.critical_events DESC, i.event_date ASC NULLS FIRST, i.region_name ASC NULLS FIRST
LIMIT 20"""
