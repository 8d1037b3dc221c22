"""Reference SQL (DuckDB) for jobs of ``gridlake.plans.grid_questions``."""

from __future__ import annotations

from gridlake.plans.cleaning_sql import CLEAN_EVENTS_CTE, CLEAN_PRICES_CTE, silver_assets_cte

# Local hours of each zone, with the dates on which they had the date's lowest or highest price.
TRADING_HOURS_SQL = f"""
WITH {CLEAN_PRICES_CTE},
placed AS (SELECT p.market_zone, z.zone_name, z.primary_generation_type, p.price_eur_mwh AS price, timezone(z.timezone, p."timestamp") AS local
           FROM clean_prices p JOIN market_zones z ON p.market_zone = z.zone_code),
days AS (SELECT market_zone, local::DATE AS day, min(price) AS low, max(price) AS high FROM placed GROUP BY ALL)
SELECT market_zone, hour(local)::INTEGER AS local_hour, zone_name, primary_generation_type, count(*) AS prices, avg(price) AS avg_price_eur_mwh,
       count(DISTINCT day) FILTER (price = low) AS cheapest_days, count(DISTINCT day) FILTER (price = high) AS dearest_days
FROM placed JOIN days USING (market_zone) WHERE local::DATE = day
GROUP BY ALL"""

# The last delivered loads of each substation against its capacity.
CAPACITY_HEADROOM_SQL = f"""
WITH {silver_assets_cte()},
loads AS (SELECT upper(trim(substation_id)) AS substation_id, interval_start, avg_load_mw, peak_load_mw FROM substation_load
          WHERE avg_load_mw >= 0 AND peak_load_mw >= 0
          QUALIFY row_number() OVER (PARTITION BY upper(trim(substation_id)), interval_start
                                     ORDER BY last_updated_ts DESC NULLS LAST, peak_load_mw DESC, avg_load_mw DESC) = 1),
totals AS (SELECT substation_id, capacity_mva, count(*) AS intervals, avg(avg_load_mw) AS mean, max(peak_load_mw) AS peak,
                  count(*) FILTER (peak_load_mw > capacity_mva) AS over
           FROM loads JOIN silver_assets USING (substation_id) GROUP BY ALL)
SELECT substation_id, capacity_mva, intervals, mean AS avg_load_mw, peak AS peak_load_mw,
       (SELECT min(interval_start) FROM loads l WHERE l.substation_id = t.substation_id AND l.peak_load_mw = t.peak) AS peak_at,
       mean / nullif(peak, 0) AS load_factor, capacity_mva - peak AS headroom_mw,
       CASE WHEN capacity_mva IS NOT NULL THEN over END AS overloaded_intervals
FROM totals t"""

# Service dates of installed units, and incidents at their substation since the last service.
EQUIPMENT_SERVICE_PLAN_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
units AS (SELECT DISTINCT e.*, t.* EXCLUDE (equipment_type_code), coalesce(last_service_on, installed_on) AS serviced
          FROM equipment e LEFT JOIN equipment_types t ON upper(trim(e.equipment_type_code)) = upper(trim(t.equipment_type_code))),
plan AS (SELECT *, (serviced + to_months(maintenance_frequency_months))::DATE AS next_service_on,
                (installed_on + to_years(typical_lifespan_years))::DATE AS end_of_life_on FROM units)
SELECT equipment_id, p.substation_id, equipment_type_name, next_service_on,
       CASE WHEN next_service_on IS NOT NULL THEN greatest(DATE '2024-04-01' - next_service_on, 0)::INTEGER END AS days_overdue,
       end_of_life_on, end_of_life_on < DATE '2024-04-01' AS past_lifespan,
       CASE WHEN serviced IS NOT NULL THEN count(DISTINCT event_id) END AS incidents_since_service
FROM plan p LEFT JOIN clean_events c ON upper(trim(c.substation_id)) = upper(trim(p.substation_id))
                                     AND timezone('UTC', c."timestamp")::DATE > serviced
GROUP BY equipment_id, p.substation_id, equipment_type_name, next_service_on, end_of_life_on, serviced"""
