"""Reference SQL (DuckDB dialect) for the cleaning steps, shared by the
reference queries of the jobs. The raw tables are expected as views under
their own names (market_prices, weather_readings, grid_events, ...).

These are tests of the Spark jobs written independently in plain SQL: the
tests run each job and its reference query over the same tables and compare.
"""

from __future__ import annotations


def r(expr: str, digits: int) -> str:
    """Half-up rounding through a decimal, the same rule as ``round_half_up``."""
    return f"CAST(ROUND(CAST(({expr}) AS DECIMAL(28,8)), {digits}) AS DOUBLE)"


def utc_date(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


def utc_hour(expr: str) -> str:
    return f"CAST(hour(timezone('UTC', {expr})) AS INTEGER)"


def _latest(table: str, keys: list[str], rest: list[str]) -> str:
    order = ", ".join(["last_updated_ts DESC NULLS LAST"] + [f'"{c}" ASC NULLS FIRST' for c in rest])
    not_null = " AND ".join(f'"{k}" IS NOT NULL' for k in keys)
    part = ", ".join(f'"{k}"' for k in keys)
    return (f"SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY {part} "
            f"ORDER BY {order}) AS __rn FROM {table} WHERE {not_null}) WHERE __rn = 1")


# Cleaned prices with the country letters of the zone as region.
CLEAN_PRICES_CTE = (
    "clean_prices AS (SELECT *, regexp_extract(market_zone, '^([A-Z]+)', 1) AS region FROM ("
    + _latest("market_prices", ["timestamp", "market_zone"],
              ["price_eur_mwh", "market_type", "volume_mwh", "source_system", "_rescued_data"])
    + ") WHERE price_eur_mwh IS NOT NULL AND price_eur_mwh >= 0)")

WEATHER_COUNTRY = """CASE
  WHEN lower(region) IN ('copenhagen', 'aarhus') THEN 'DK'
  WHEN lower(region) IN ('oslo', 'bergen', 'trondheim') THEN 'NO'
  WHEN lower(region) IN ('stockholm', 'gothenburg', 'malmö', 'malmo', 'uppsala') THEN 'SE'
  WHEN lower(region) IN ('helsinki', 'tampere', 'turku') THEN 'FI'
  ELSE 'UNKNOWN' END"""

# Cleaned weather: temp/wind with unit fallbacks, plausible rows only, country.
CLEAN_WEATHER_CTE = (
    "clean_weather AS (SELECT *, " + WEATHER_COUNTRY + " AS country FROM (SELECT \"timestamp\", region, "
    "coalesce(temperature_celsius, temperature_c) AS temp, "
    "coalesce(wind_speed_ms, wind_speed_kmh / 3.6) AS wind, cloud_cover_percent, precipitation_mm, "
    "solar_generation_potential FROM ("
    + _latest("weather_readings", ["timestamp", "region"],
              ["temperature_celsius", "wind_speed_ms", "cloud_cover_percent", "precipitation_mm",
               "temperature_c", "wind_speed_kmh", "weather_alert_level", "solar_generation_potential",
               "source_system", "_rescued_data"])
    + ")) WHERE temp BETWEEN -50 AND 60 AND wind BETWEEN 0 AND 100 "
    "AND cloud_cover_percent BETWEEN 0 AND 100 AND precipitation_mm >= 0)")

# Cleaned incidents.
CLEAN_EVENTS_CTE = (
    "clean_events AS (SELECT * FROM ("
    + _latest("grid_events", ["event_id", "timestamp"],
              ["event_type", "substation_id", "region", "duration_minutes", "affected_customers",
               "severity", "source_system", "_rescued_data"])
    + ") WHERE duration_minutes BETWEEN 0 AND 10080 AND affected_customers >= 0)")

EVENT_COUNTRY = """CASE
  WHEN region IN ('Copenhagen', 'Aarhus') THEN 'DK'
  WHEN region IN ('Oslo', 'Bergen', 'Trondheim', 'Stavanger') THEN 'NO'
  WHEN region IN ('Stockholm', 'Gothenburg', 'Malmo', 'Uppsala') THEN 'SE'
  WHEN region IN ('Helsinki', 'Tampere', 'Turku', 'Oulu') THEN 'FI'
  ELSE region END"""

SEVERITY_NORMALIZED = """CASE
  WHEN lower(trim(severity)) IN ('critical', 'crit') THEN 'critical'
  WHEN lower(trim(severity)) = 'high' THEN 'high'
  WHEN lower(trim(severity)) IN ('medium', 'med', 'moderate') THEN 'medium'
  WHEN lower(trim(severity)) IN ('low', 'minor') THEN 'low'
  ELSE 'medium' END"""

PRIORITY_BAND = f"""CASE
  WHEN ({SEVERITY_NORMALIZED}) = 'critical' AND (coalesce(duration_minutes, 0) > 240 OR coalesce(affected_customers, 0) > 1000) THEN 'critical_priority'
  WHEN ({SEVERITY_NORMALIZED}) = 'critical'
       OR (({SEVERITY_NORMALIZED}) = 'high' AND coalesce(duration_minutes, 0) > 120)
       OR coalesce(affected_customers, 0) > 5000
       OR (lower(trim(event_type)) IN ('unplanned_outage', 'outage', 'blackout') AND coalesce(affected_customers, 0) > 1000)
       THEN 'high_priority'
  WHEN ({SEVERITY_NORMALIZED}) IN ('high', 'medium') AND coalesce(duration_minutes, 0) > 30 THEN 'medium_priority'
  WHEN ({SEVERITY_NORMALIZED}) = 'low' OR (coalesce(duration_minutes, 0) <= 30 AND coalesce(affected_customers, 0) <= 100) THEN 'low_priority'
  ELSE 'medium_priority' END"""

# Silver assets: normalised ids, required fields, one row per id, classes, region details.
def silver_assets_cte(as_of_year: int = 2026) -> str:
    return f"""clean_substations AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY substation_id ORDER BY region_code ASC NULLS FIRST,
      voltage_kv ASC NULLS FIRST, capacity_mva ASC NULLS FIRST, commissioned_year ASC NULLS FIRST,
      substation_name ASC NULLS FIRST) AS __rn
    FROM (SELECT upper(trim(substation_id)) AS substation_id, trim(substation_name) AS substation_name,
                 upper(trim(region_code)) AS region_code, voltage_kv, capacity_mva, commissioned_year
          FROM substations)
    WHERE substation_id IS NOT NULL AND region_code IS NOT NULL AND voltage_kv IS NOT NULL)
  WHERE __rn = 1),
silver_assets AS (
  SELECT s.*,
    CASE WHEN starts_with(s.region_code, 'FI') THEN 'FI' WHEN starts_with(s.region_code, 'DK') THEN 'DK'
         WHEN starts_with(s.region_code, 'NO') THEN 'NO' WHEN starts_with(s.region_code, 'SE') THEN 'SE' END AS country_code,
    CASE WHEN s.voltage_kv >= 400 THEN 'extra_high' WHEN s.voltage_kv >= 220 THEN 'high'
         WHEN s.voltage_kv >= 132 THEN 'medium' ELSE 'low' END AS voltage_level,
    CASE WHEN s.capacity_mva > 600 THEN 'very_large' WHEN s.capacity_mva >= 400 THEN 'large'
         WHEN s.capacity_mva >= 200 THEN 'medium' ELSE 'small' END AS capacity_category,
    CAST({as_of_year} - s.commissioned_year AS INTEGER) AS asset_age_years,
    CASE WHEN {as_of_year} - s.commissioned_year < 10 THEN 'new' WHEN {as_of_year} - s.commissioned_year < 20 THEN 'modern'
         WHEN {as_of_year} - s.commissioned_year < 30 THEN 'mature' WHEN {as_of_year} - s.commissioned_year < 40 THEN 'aging'
         ELSE 'old' END AS asset_age_category,
    g.region_name, g.population AS region_population, g.area_km2 AS region_area_km2,
    coalesce(g.country, CASE WHEN starts_with(s.region_code, 'FI') THEN 'Finland'
         WHEN starts_with(s.region_code, 'DK') THEN 'Denmark' WHEN starts_with(s.region_code, 'NO') THEN 'Norway'
         WHEN starts_with(s.region_code, 'SE') THEN 'Sweden' END) AS country_name
  FROM clean_substations s LEFT JOIN grid_regions g ON s.region_code = g.region_code)"""


# Operations: cleaned incidents with a known substation and the ops metrics.
OPS_CTE = f"""ops AS (
  SELECT e.event_id, e."timestamp", e.event_type, e.substation_id, e.region, e.duration_minutes,
    e.affected_customers, e.severity,
    CAST(floor((
      (e.event_id IS NOT NULL)::INT + (e."timestamp" IS NOT NULL)::INT + (e.event_type IS NOT NULL)::INT
      + (e.substation_id IS NOT NULL)::INT + (e.region IS NOT NULL)::INT + (e.duration_minutes IS NOT NULL)::INT
      + (e.affected_customers IS NOT NULL)::INT + (e.severity IS NOT NULL)::INT) * 100 / 8) AS INTEGER) AS data_quality_score,
    a.substation_name, a.region_code, a.voltage_kv, a.capacity_mva, a.commissioned_year, a.country_code,
    a.voltage_level, a.capacity_category, a.asset_age_years, a.asset_age_category, a.region_name,
    a.region_population, a.region_area_km2, a.country_name,
    {r("e.affected_customers::DOUBLE / nullif(a.capacity_mva, 0)", 2)} AS impact_intensity,
    {r("e.duration_minutes * CASE WHEN e.severity = 'critical' THEN 3.0 WHEN e.severity = 'high' THEN 2.0 WHEN e.severity = 'medium' THEN 1.5 ELSE 1.0 END", 2)} AS duration_severity_score,
    coalesce(a.asset_age_category IN ('aging', 'mature') AND e.severity = 'critical', false) AS high_risk_event,
    {r("e.affected_customers::DOUBLE / nullif(a.region_population, 0) * 100000", 2)} AS population_impact_rate,
    coalesce(a.capacity_category IN ('large', 'very_large'), false) AS high_capacity_asset
  FROM clean_events e JOIN silver_assets a ON e.substation_id = a.substation_id)"""


def with_ops(as_of_year: int = 2026) -> str:
    """WITH clause defining clean_events, clean_substations, silver_assets and ops."""
    return f"WITH {CLEAN_EVENTS_CTE},\n{silver_assets_cte(as_of_year)},\n{OPS_CTE}"


INSIGHT_COUNTRY = """CASE
  WHEN region_name IN ('Helsinki', 'Turku', 'Tampere') THEN 'FI'
  WHEN region_name = 'Copenhagen' THEN 'DK'
  WHEN region_name IN ('Gothenburg', 'Malmo') THEN 'SE' END"""
