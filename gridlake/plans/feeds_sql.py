"""Reference SQL (DuckDB) for the jobs in ``gridlake.plans.feeds``."""

from __future__ import annotations

from gridlake.plans.cleaning_sql import CLEAN_EVENTS_CTE, CLEAN_PRICES_CTE, CLEAN_WEATHER_CTE, r, utc_date

ORPHAN_EVENTS_SQL = f"""WITH {CLEAN_EVENTS_CTE},
known AS (SELECT DISTINCT upper(trim(substation_id)) AS id FROM substations
          WHERE substation_id IS NOT NULL AND region_code IS NOT NULL AND voltage_kv IS NOT NULL)
SELECT event_id, "timestamp", substation_id, region, event_type, severity FROM clean_events e
WHERE e.substation_id IS NULL OR NOT EXISTS (SELECT 1 FROM known k WHERE k.id = e.substation_id)"""

ASSET_MTBF_MTTR_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT substation_id, CAST(count(*) AS BIGINT) AS incidents, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
  avg(duration_minutes) AS mttr_minutes,
  CASE WHEN count(*) > 1 THEN (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 3600000000.0 / (count(*) - 1) END AS mtbf_hours
FROM clean_events WHERE substation_id IS NOT NULL GROUP BY substation_id"""

PRICE_ROLLING_STATS_SQL = f"""WITH {CLEAN_PRICES_CTE},
s AS (
  SELECT market_zone, "timestamp", price_eur_mwh,
    lag(price_eur_mwh) OVER (PARTITION BY market_zone ORDER BY "timestamp") AS prev,
    avg(price_eur_mwh) OVER w AS price_24h_avg, stddev_samp(price_eur_mwh) OVER w AS price_24h_stddev
  FROM clean_prices
  WINDOW w AS (PARTITION BY market_zone ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW))
SELECT market_zone, "timestamp", price_eur_mwh, price_eur_mwh - prev AS price_change_hourly,
  CASE WHEN prev <> 0 THEN (price_eur_mwh - prev) / prev * 100 END AS price_change_pct,
  price_24h_avg, price_24h_stddev,
  CASE WHEN price_24h_avg <> 0 THEN price_24h_stddev / price_24h_avg * 100 END AS price_volatility_score
FROM s"""

WEATHER_ROLLING_STATS_SQL = f"""WITH {CLEAN_WEATHER_CTE}
SELECT country, "timestamp", region,
  temp - lag(temp) OVER o AS temp_change_hourly, wind - lag(wind) OVER o AS wind_change_hourly,
  avg(temp) OVER w AS temp_24h_avg, stddev_samp(temp) OVER w AS temp_24h_stddev,
  avg(wind) OVER w AS wind_24h_avg, stddev_samp(wind) OVER w AS wind_24h_stddev,
  sum(precipitation_mm) OVER w AS precipitation_24h_total, stddev_samp(temp) OVER w AS temp_volatility_score
FROM clean_weather
WINDOW o AS (PARTITION BY country ORDER BY "timestamp", region),
       w AS (PARTITION BY country ORDER BY "timestamp", region ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)"""

SUBSTATION_EVENT_HISTORY_SQL = f"""WITH {CLEAN_EVENTS_CTE},
e AS (SELECT *, floor(epoch_us("timestamp") / 1000000) AS secs FROM clean_events)
SELECT a.event_id, a."timestamp", a.substation_id, CAST(count(*) - 1 AS BIGINT) AS events_last_24h,
  avg(b.duration_minutes) AS avg_duration_24h, CAST(sum(b.affected_customers) AS BIGINT) AS total_affected_24h,
  CAST(CASE WHEN count(*) - 1 >= 3 THEN 1 ELSE 0 END AS INTEGER) AS is_high_incident_substation
FROM e a JOIN e b ON a.substation_id IS NOT DISTINCT FROM b.substation_id AND b.secs BETWEEN a.secs - 86400 AND a.secs
GROUP BY a.event_id, a."timestamp", a.substation_id"""

PRICE_GAP_FILL_SQL = f"""WITH {CLEAN_PRICES_CTE},
bounds AS (SELECT market_zone, min("timestamp") AS f, max("timestamp") AS l FROM clean_prices GROUP BY 1),
grid AS (SELECT market_zone, unnest(generate_series(
           to_timestamp(ceil(epoch_us(f) / 3600000000.0) * 3600),
           to_timestamp(floor(epoch_us(l) / 3600000000.0) * 3600), INTERVAL 1 HOUR)) AS hour FROM bounds),
on_hour AS (SELECT market_zone, "timestamp" AS hour, price_eur_mwh FROM clean_prices
            WHERE epoch_us("timestamp") % 3600000000 = 0)
SELECT g.market_zone, g.hour,
  last_value(o.price_eur_mwh IGNORE NULLS) OVER (PARTITION BY g.market_zone ORDER BY g.hour
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_eur_mwh,
  o.price_eur_mwh IS NULL AS is_filled
FROM grid g LEFT JOIN on_hour o ON g.market_zone = o.market_zone AND g.hour = o.hour"""

PRICE_DAY_COVERAGE_SQL = f"""WITH {CLEAN_PRICES_CTE}
SELECT {utc_date('"timestamp"')} AS report_day, CAST(count(*) AS BIGINT) AS hourly_records,
  CAST(count(DISTINCT market_zone) AS BIGINT) AS zones, {r("avg(price_eur_mwh)", 2)} AS avg_price
FROM clean_prices GROUP BY 1"""

WEATHER_DAY_COVERAGE_SQL = f"""WITH {CLEAN_WEATHER_CTE}
SELECT {utc_date('"timestamp"')} AS report_day, CAST(count(*) AS BIGINT) AS hourly_records,
  CAST(count(DISTINCT country) AS BIGINT) AS regions, {r("avg(temp)", 2)} AS avg_temp, {r("avg(wind)", 2)} AS avg_wind
FROM clean_weather GROUP BY 1"""

PRICE_PRESSURE_DAYS_SQL = f"""
SELECT {utc_date('"timestamp"')} AS price_date, regexp_extract(market_zone, '^([A-Z]+)', 1) AS region,
  CAST(count(*) AS BIGINT) AS price_observations, {r("avg(price_eur_mwh)", 2)} AS avg_price_eur_mwh,
  {r("min(price_eur_mwh)", 2)} AS min_price_eur_mwh, {r("max(price_eur_mwh)", 2)} AS max_price_eur_mwh,
  {r("stddev_samp(price_eur_mwh)", 2)} AS price_volatility,
  CAST(count(*) FILTER (WHERE price_eur_mwh > 70) AS BIGINT) AS high_price_hours
FROM market_prices GROUP BY 1, 2
ORDER BY avg_price_eur_mwh DESC NULLS LAST, price_volatility DESC NULLS LAST, price_date ASC NULLS FIRST, region ASC NULLS FIRST
LIMIT 20"""

ASSET_DECADES_SQL = """
SELECT CASE WHEN commissioned_year IS NOT NULL THEN CAST(CAST(floor(commissioned_year / 10) * 10 AS BIGINT) AS VARCHAR) || 's' END AS decade,
  CAST(count(*) AS BIGINT) AS count
FROM substations GROUP BY 1"""

LATEST_ROWS_SQL = """
SELECT * FROM market_prices
ORDER BY "timestamp" DESC NULLS LAST, market_zone ASC NULLS FIRST, market_type ASC NULLS FIRST, price_eur_mwh ASC NULLS FIRST,
  volume_mwh ASC NULLS FIRST, source_system ASC NULLS FIRST, last_updated_ts ASC NULLS FIRST, _rescued_data ASC NULLS FIRST
LIMIT 10"""
