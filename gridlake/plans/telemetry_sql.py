"""Reference SQL (DuckDB) for the jobs in ``gridlake.plans.telemetry``."""

from __future__ import annotations

from gridlake.plans.cleaning_sql import utc_date

READINGS = "readings AS (SELECT DISTINCT * FROM telemetry)"
DAY = utc_date('"timestamp"')
PF = ("CASE WHEN active_power_mw IS NULL OR voltage_kv * current_a / 1000 IS NULL OR voltage_kv * current_a / 1000 = 0 "
      "THEN NULL ELSE least(greatest(active_power_mw / (voltage_kv * current_a / 1000), 0.0), 1.0) END")
VCLASS = ("CASE WHEN voltage_kv IS NULL THEN 'unknown' WHEN voltage_kv < 1 THEN 'low_voltage' WHEN voltage_kv < 36 "
          "THEN 'medium_voltage' WHEN voltage_kv < 150 THEN 'high_voltage' ELSE 'extra_high_voltage' END")
STABILITY = """CASE WHEN frequency_hz IS NULL OR voltage_kv IS NULL OR nominal_voltage_kv IS NULL OR nominal_voltage_kv = 0 THEN 'unknown'
  WHEN abs(frequency_hz - 50) > 0.5 OR abs(voltage_kv - nominal_voltage_kv) / nominal_voltage_kv * 100 > 10 THEN 'critical'
  WHEN abs(frequency_hz - 50) > 0.2 OR abs(voltage_kv - nominal_voltage_kv) / nominal_voltage_kv * 100 > 5 THEN 'warning'
  ELSE 'stable' END"""

TELEMETRY_LINE_LOSS_SQL = f"""WITH {READINGS}
SELECT substation_id, {DAY} AS reading_day, CAST(count(*) AS BIGINT) AS readings,
  avg(current_a * current_a * resistance_ohm / 1000) AS avg_loss_kw, max(current_a * current_a * resistance_ohm / 1000) AS peak_loss_kw
FROM readings GROUP BY 1, 2"""

TELEMETRY_APPARENT_POWER_SQL = f"""WITH {READINGS}
SELECT substation_id, {DAY} AS reading_day, CAST(count(*) AS BIGINT) AS readings,
  max(voltage_kv * 1000 * current_a / 1000000) AS peak_apparent_mva
FROM readings GROUP BY 1, 2"""

TELEMETRY_POWER_FACTOR_SQL = f"""WITH {READINGS}
SELECT substation_id, {DAY} AS reading_day, CAST(count(*) AS BIGINT) AS readings, avg({PF}) AS avg_power_factor,
  min({PF}) AS min_power_factor
FROM readings GROUP BY 1, 2"""

TELEMETRY_VOLTAGE_CLASS_SQL = f"""WITH {READINGS}
SELECT {VCLASS} AS voltage_class, CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT substation_id) AS BIGINT) AS substations
FROM readings GROUP BY 1"""

TELEMETRY_FREQUENCY_DEVIATION_SQL = f"""WITH {READINGS}
SELECT to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) AS reading_hour, CAST(count(frequency_hz) AS BIGINT) AS readings,
  avg(frequency_hz - 50) AS avg_deviation_hz, min(frequency_hz - 50) AS min_deviation_hz, max(frequency_hz - 50) AS max_deviation_hz
FROM readings GROUP BY 1"""

TELEMETRY_FREQUENCY_ALARMS_SQL = f"""WITH {READINGS}
SELECT substation_id, {DAY} AS reading_day, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE abs(frequency_hz - 50) > 0.2) AS BIGINT) AS alarms,
  count(*) FILTER (WHERE abs(frequency_hz - 50) > 0.2)::DOUBLE / count(*) * 100 AS alarm_pct
FROM readings GROUP BY 1, 2"""

TELEMETRY_LOAD_FACTOR_SQL = f"""WITH {READINGS}
SELECT substation_id, reading_day, avg_load_mw, peak_load_mw,
  CASE WHEN peak_load_mw IS NULL OR peak_load_mw = 0 OR avg_load_mw IS NULL THEN NULL
       ELSE least(greatest(avg_load_mw / peak_load_mw, 0.0), 1.0) END AS load_factor
FROM (SELECT substation_id, {DAY} AS reading_day, avg(active_power_mw) AS avg_load_mw, max(active_power_mw) AS peak_load_mw
      FROM readings GROUP BY 1, 2)"""

TELEMETRY_STABILITY_SQL = f"""WITH {READINGS}
SELECT substation_id, {DAY} AS reading_day, {STABILITY} AS status, CAST(count(*) AS BIGINT) AS readings
FROM readings GROUP BY 1, 2, 3"""

FAULT_DISTANCE_SQL = f"""WITH {READINGS},
sites AS (SELECT DISTINCT substation_id, lat AS site_lat, lon AS site_lon FROM substation_sites)
SELECT r.reading_id, r.substation_id, r."timestamp", r.fault_lat, r.fault_lon, s.site_lat, s.site_lon,
  2 * 6371.0 * asin(sqrt(pow(sin((radians(s.site_lat) - radians(r.fault_lat)) / 2), 2)
    + cos(radians(r.fault_lat)) * cos(radians(s.site_lat)) * pow(sin((radians(s.site_lon) - radians(r.fault_lon)) / 2), 2))) AS distance_km
FROM readings r JOIN sites s ON r.substation_id = s.substation_id
WHERE r.fault_lat IS NOT NULL AND r.fault_lon IS NOT NULL"""

TELEMETRY_ENRICH_SQL = f"""WITH {READINGS}
SELECT reading_id, substation_id, "timestamp", current_a * current_a * resistance_ohm / 1000 AS loss_kw,
  voltage_kv * current_a / 1000 AS apparent_mva, {PF} AS power_factor, {VCLASS} AS voltage_class,
  frequency_hz - 50 AS frequency_deviation_hz,
  CAST(CASE WHEN frequency_hz IS NULL THEN NULL WHEN abs(frequency_hz - 50) > 0.2 THEN 1 ELSE 0 END AS INTEGER) AS frequency_alarm,
  {STABILITY} AS stability
FROM readings"""
