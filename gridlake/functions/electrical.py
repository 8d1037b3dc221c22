"""Electrical formulas over meter readings, as Spark expressions and as SQL functions.

The same formulas exist in two forms:

* Column builders, used by the DataFrame jobs;
* SQL-language functions (``CREATE TEMPORARY FUNCTION ... RETURN``) so SQL
  users can call them by name. Spark inlines their bodies into the plan, so
  neither form runs Python per row.

A NULL input gives NULL unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.columns import clamp01, first_match, safe_div

NOMINAL_HZ = 50.0
FREQUENCY_TOLERANCE_HZ = 0.2
EARTH_RADIUS_KM = 6371.0


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def line_loss_kw(current_a, resistance_ohm) -> Column:
    """Resistive loss I^2 R in kW (voltage plays no part)."""
    i = _c(current_a)
    return i * i * _c(resistance_ohm) / 1000


def apparent_power_mva(voltage_kv, current_a) -> Column:
    """S = kV x A / 1000 in MVA."""
    return _c(voltage_kv) * _c(current_a) / 1000


def power_factor(active_power_mw, apparent_mva) -> Column:
    """P / S clamped to [0, 1]; NULL when S is 0 or an input is NULL."""
    s = _c(apparent_mva)
    return clamp01(F.when(s != 0, safe_div(active_power_mw, s)))


def load_factor(avg_load_mw, peak_load_mw) -> Column:
    """avg / peak clamped to [0, 1]; NULL when the peak is 0 or NULL."""
    peak = _c(peak_load_mw)
    return clamp01(F.when(peak != 0, safe_div(avg_load_mw, peak)))


def voltage_class(voltage_kv) -> Column:
    v = _c(voltage_kv)
    return first_match([(v.isNull(), "unknown"), (v < 1, "low_voltage"), (v < 36, "medium_voltage"),
                        (v < 150, "high_voltage")], "extra_high_voltage")


def frequency_deviation(frequency_hz, nominal_hz: float = NOMINAL_HZ) -> Column:
    return _c(frequency_hz) - F.lit(nominal_hz)


def frequency_alarm(frequency_hz, tolerance: float = FREQUENCY_TOLERANCE_HZ) -> Column:
    """1 when more than ``tolerance`` Hz off nominal, else 0; NULL frequency gives NULL."""
    f = _c(frequency_hz)
    return F.when(f.isNotNull(), F.when(F.abs(f - NOMINAL_HZ) > tolerance, 1).otherwise(0))


def grid_stability(frequency_hz, voltage_kv, nominal_voltage_kv) -> Column:
    """stable / warning / critical from frequency and voltage deviation; unknown
    when an input is NULL or the nominal voltage is 0."""
    f, v, n = _c(frequency_hz), _c(voltage_kv), _c(nominal_voltage_kv)
    df = F.abs(f - NOMINAL_HZ)
    dv = safe_div(F.abs(v - n), n) * 100
    return first_match([(f.isNull() | v.isNull() | n.isNull() | (n == 0), "unknown"),
                        ((df > 0.5) | (dv > 10), "critical"), ((df > 0.2) | (dv > 5), "warning")], "stable")


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


# SQL-callable forms of the same formulas.
SQL_FUNCTIONS = {
    "line_loss_kw": "(current_a DOUBLE, resistance_ohm DOUBLE) RETURNS DOUBLE "
                    "RETURN current_a * current_a * resistance_ohm / 1000",
    "apparent_power_mva": "(voltage_kv DOUBLE, current_a DOUBLE) RETURNS DOUBLE "
                          "RETURN voltage_kv * current_a / 1000",
    "power_factor": "(active_power_mw DOUBLE, apparent_mva DOUBLE) RETURNS DOUBLE "
                    "RETURN CASE WHEN active_power_mw IS NULL OR apparent_mva IS NULL OR apparent_mva = 0 THEN NULL "
                    "ELSE least(greatest(try_divide(active_power_mw, apparent_mva), 0.0), 1.0) END",
    "load_factor": "(avg_load_mw DOUBLE, peak_load_mw DOUBLE) RETURNS DOUBLE "
                   "RETURN CASE WHEN avg_load_mw IS NULL OR peak_load_mw IS NULL OR peak_load_mw = 0 THEN NULL "
                   "ELSE least(greatest(try_divide(avg_load_mw, peak_load_mw), 0.0), 1.0) END",
    "voltage_class": "(voltage_kv DOUBLE) RETURNS STRING "
                     "RETURN CASE WHEN voltage_kv IS NULL THEN 'unknown' WHEN voltage_kv < 1 THEN 'low_voltage' "
                     "WHEN voltage_kv < 36 THEN 'medium_voltage' WHEN voltage_kv < 150 THEN 'high_voltage' "
                     "ELSE 'extra_high_voltage' END",
    "frequency_deviation": "(frequency_hz DOUBLE, nominal_hz DOUBLE DEFAULT 50.0) RETURNS DOUBLE "
                           "RETURN frequency_hz - nominal_hz",
    "frequency_alarm": "(frequency_hz DOUBLE, tolerance DOUBLE DEFAULT 0.2) RETURNS INT "
                       "RETURN CASE WHEN frequency_hz IS NULL THEN NULL "
                       "WHEN abs(frequency_hz - 50.0) > tolerance THEN 1 ELSE 0 END",
    "grid_stability": "(frequency_hz DOUBLE, voltage_kv DOUBLE, nominal_voltage_kv DOUBLE) RETURNS STRING "
                      "RETURN CASE WHEN frequency_hz IS NULL OR voltage_kv IS NULL OR nominal_voltage_kv IS NULL "
                      "OR nominal_voltage_kv = 0 THEN 'unknown' "
                      "WHEN abs(frequency_hz - 50.0) > 0.5 "
                      "OR try_divide(abs(voltage_kv - nominal_voltage_kv), nominal_voltage_kv) * 100 > 10 THEN 'critical' "
                      "WHEN abs(frequency_hz - 50.0) > 0.2 "
                      "OR try_divide(abs(voltage_kv - nominal_voltage_kv), nominal_voltage_kv) * 100 > 5 THEN 'warning' "
                      "ELSE 'stable' END",
    "haversine_km": "(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) RETURNS DOUBLE "
                    "RETURN 2 * 6371.0 * asin(sqrt(pow(sin((radians(lat2) - radians(lat1)) / 2), 2) "
                    "+ cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2)))",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Make the formulas callable by name in this session's SQL."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)
