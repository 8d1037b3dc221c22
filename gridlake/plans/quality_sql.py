"""Reference SQL (DuckDB) for the raw-feed checks and profiles in ``gridlake.plans.quality``."""

from __future__ import annotations

from gridlake.plans.cleaning_sql import CLEAN_EVENTS_CTE, CLEAN_PRICES_CTE, r, utc_date

COLUMNS = {
    "market_prices": ["timestamp", "market_zone", "price_eur_mwh", "market_type", "volume_mwh", "source_system",
                      "last_updated_ts", "_rescued_data"],
    "weather_readings": ["timestamp", "region", "temperature_celsius", "wind_speed_ms", "cloud_cover_percent",
                         "precipitation_mm", "temperature_c", "wind_speed_kmh", "weather_alert_level",
                         "solar_generation_potential", "source_system", "last_updated_ts", "_rescued_data"],
    "grid_events": ["event_id", "timestamp", "event_type", "substation_id", "region", "duration_minutes",
                    "affected_customers", "severity", "source_system", "last_updated_ts", "_rescued_data"],
    "substations": ["substation_id", "substation_name", "region_code", "voltage_kv", "capacity_mva",
                    "commissioned_year"],
    "substation_sites": ["substation_id", "lat", "lon"],
    "telemetry": ["reading_id", "timestamp", "substation_id", "voltage_kv", "nominal_voltage_kv", "current_a",
                  "resistance_ohm", "active_power_mw", "frequency_hz", "fault_lat", "fault_lon"],
}


def _pct(v: str, t: str) -> str:
    return f"CASE WHEN {t} = 0 THEN 0.0 ELSE {r(f'{v}::DOUBLE / {t} * 100', 2)} END"


DQ_NULLS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, 'null_check' AS check_name, '{c}' AS column_name,
  CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS total,
  {_pct(f'count(*) FILTER (WHERE "{c}" IS NULL)', 'count(*)')} AS pct,
  CASE WHEN count(*) FILTER (WHERE "{c}" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM {t}"""
    for t, cols in COLUMNS.items() for c in cols)

_RANGES = [("market_prices", "price_eur_mwh", 0, 500, False), ("weather_readings", "temperature_celsius", -50, 60, False),
           ("weather_readings", "wind_speed_ms", 0, 100, True), ("weather_readings", "precipitation_mm", 0, 500, True),
           ("weather_readings", "cloud_cover_percent", 0, 100, True), ("grid_events", "duration_minutes", 0, 1440, True),
           ("grid_events", "affected_customers", 0, 1000000, True)]


def _bad(c: str, lo: float, hi: float, nullable: bool) -> str:
    x = f'CAST("{c}" AS DOUBLE)'
    cond = f"{x} < {lo} OR {x} > {hi} OR isnan({x})"
    return cond if nullable else f"{cond} OR {x} IS NULL"


DQ_RANGES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({lo} AS DOUBLE) AS min_value, CAST({hi} AS DOUBLE) AS max_value,
  {str(n).lower()} AS nullable, CAST(count(*) FILTER (WHERE {_bad(c, lo, hi, n)}) AS BIGINT) AS value,
  CAST(count(*) AS BIGINT) AS total, {_pct(f'count(*) FILTER (WHERE {_bad(c, lo, hi, n)})', 'count(*)')} AS pct,
  CASE WHEN count(*) FILTER (WHERE {_bad(c, lo, hi, n)}) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM {t}"""
    for t, c, lo, hi, n in _RANGES)

_GRAINS = [("market_prices", ["timestamp", "market_zone"]), ("weather_readings", ["timestamp", "region"]),
           ("grid_events", ["event_id", "timestamp"]), ("substations", ["substation_id"]), ("telemetry", ["reading_id"])]

DQ_GRAIN_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, [{", ".join(f"'{k}'" for k in keys)}] AS key_columns, CAST(sum(n) AS BIGINT) AS total_rows,
  CAST(count(*) AS BIGINT) AS distinct_keys, CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
  CASE WHEN sum(n) - count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT {", ".join(f'"{k}"' for k in keys)}, count(*) AS n FROM {t} GROUP BY ALL)"""
    for t, keys in _GRAINS)

DQ_REFERENTIAL_SQL = "WITH parent AS (SELECT DISTINCT upper(trim(substation_id)) AS id FROM substations WHERE substation_id IS NOT NULL)\n" + \
    "\nUNION ALL\n".join(
        f"""SELECT '{rel}' AS relation, child_rows, matched_rows, child_rows - matched_rows AS orphan_rows,
  {_pct('matched_rows', 'child_rows')} AS match_pct, CASE WHEN child_rows - matched_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT CAST(count(*) AS BIGINT) AS child_rows, CAST(count(p.id) AS BIGINT) AS matched_rows
      FROM {t} c LEFT JOIN parent p ON c.substation_id = p.id)"""
        for rel, t in [("events_to_substations", "grid_events"), ("telemetry_to_substations", "telemetry"),
                       ("sites_to_substations", "substation_sites")])

DQ_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, latest_ts, age AS age_hours,
  CASE WHEN latest_ts IS NULL THEN 'NO_DATA' WHEN age <= 48 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT max("timestamp") AS latest_ts,
        (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(max("timestamp"))) / 3600000000.0 AS age FROM {t})"""
    for t in ["market_prices", "weather_readings", "grid_events", "telemetry"])

DQ_LAYER_RECONCILIATION_SQL = f"""WITH {CLEAN_PRICES_CTE}, {CLEAN_EVENTS_CTE},
counts AS (
  SELECT 'market_prices' AS table_name, (SELECT count(*) FROM market_prices) AS i, (SELECT count(*) FROM clean_prices) AS o
  UNION ALL
  SELECT 'grid_events', (SELECT count(*) FROM grid_events), (SELECT count(*) FROM clean_events))
SELECT table_name, CAST(i AS BIGINT) AS rows_in, CAST(o AS BIGINT) AS rows_out, CAST(i - o AS BIGINT) AS rows_dropped,
  {_pct('(i - o)', 'i')} AS pct_dropped
FROM counts"""

_FLAGS = [("market_prices", "rescued", "_rescued_data IS NOT NULL"), ("market_prices", "price_outlier", "price_eur_mwh > 500"),
          ("weather_readings", "rescued", "_rescued_data IS NOT NULL"),
          ("weather_readings", "extreme_temp", "temperature_celsius < -20 OR temperature_celsius > 40"),
          ("weather_readings", "high_wind", "wind_speed_ms > 20"), ("grid_events", "rescued", "_rescued_data IS NOT NULL")]

DQ_FLAG_RATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{f}' AS flag, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS flagged,
  CAST(count(*) AS BIGINT) AS total, {_pct(f'count(*) FILTER (WHERE {cond})', 'count(*)')} AS pct FROM {t}"""
    for t, f, cond in _FLAGS)

DQ_TABLE_STATUS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST({n} AS INTEGER) AS column_count,
  CASE WHEN count(*) = 0 THEN 'EMPTY' ELSE 'OK' END AS status FROM {t}"""
    for t, n in [("market_prices", 8), ("weather_readings", 13), ("grid_events", 11), ("substations", 6),
                 ("substation_sites", 3), ("telemetry", 11), ("grid_regions", 5), ("market_zones", 5)])

DQ_SCHEMA_CONTRACT_SQL = """
SELECT 'market_prices' AS table_name, CAST([] AS VARCHAR[]) AS missing_columns, ['_rescued_data', 'last_updated_ts', 'source_system'] AS extra_columns, 'PASS' AS status
UNION ALL SELECT 'weather_readings', [], ['_rescued_data', 'last_updated_ts', 'solar_generation_potential', 'source_system', 'temperature_c', 'weather_alert_level', 'wind_speed_kmh'], 'PASS'
UNION ALL SELECT 'grid_events', [], ['_rescued_data', 'last_updated_ts', 'source_system'], 'PASS'
UNION ALL SELECT 'substations', [], [], 'PASS'"""

PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev,
  CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, CAST(sum({c}) AS DOUBLE) AS sum FROM telemetry"""
    for c in ["voltage_kv", "nominal_voltage_kv", "current_a", "resistance_ohm", "active_power_mw", "frequency_hz",
              "fault_lat", "fault_lon"])

PROFILE_FREQUENCIES_SQL = """
SELECT 'event_type' AS dimension, event_type, CAST(NULL AS VARCHAR) AS severity, CAST(count(*) AS BIGINT) AS rows FROM grid_events GROUP BY event_type
UNION ALL SELECT 'severity', NULL, severity, count(*) FROM grid_events GROUP BY severity
UNION ALL SELECT 'event_type,severity', event_type, severity, count(*) FROM grid_events GROUP BY event_type, severity"""

PROFILE_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{e}' AS entity_column, CAST(count(*) AS BIGINT) AS rows, min("timestamp") AS first_ts,
  max("timestamp") AS last_ts, CAST(count(DISTINCT {utc_date('"timestamp"')}) AS BIGINT) AS distinct_days,
  CAST(count(DISTINCT {e}) AS BIGINT) AS distinct_entities FROM {t}"""
    for t, e in [("market_prices", "market_zone"), ("weather_readings", "region"), ("grid_events", "substation_id"),
                 ("telemetry", "substation_id")])
