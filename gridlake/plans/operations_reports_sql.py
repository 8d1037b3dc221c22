"""Reference SQL (DuckDB) for the reports in ``gridlake.plans.operations_reports``."""

from __future__ import annotations

from gridlake.plans.cleaning_sql import r, utc_date, utc_hour, with_ops

W = with_ops()
CRIT = "CAST(count(*) FILTER (WHERE severity = 'critical') AS BIGINT)"
HIGH_RISK = "CAST(count(*) FILTER (WHERE high_risk_event) AS BIGINT)"

HIGH_RISK_ASSETS_SQL = W + """
SELECT substation_id, substation_name, country_name, capacity_mva, asset_age_years, asset_age_category,
  CAST(count(*) AS BIGINT) AS critical_events, CAST(sum(affected_customers) AS BIGINT) AS total_customers_impacted,
  avg(duration_minutes) AS avg_duration, max(duration_severity_score) AS max_severity_score
FROM ops WHERE high_risk_event AND high_capacity_asset
GROUP BY 1, 2, 3, 4, 5, 6
ORDER BY critical_events DESC, substation_id ASC NULLS FIRST, substation_name ASC NULLS FIRST, country_name ASC NULLS FIRST,
  capacity_mva ASC NULLS FIRST, asset_age_years ASC NULLS FIRST, asset_age_category ASC NULLS FIRST
LIMIT 10"""

REGIONAL_PERFORMANCE_SQL = W + f"""
SELECT country_code, country_name, region_name, CAST(count(*) AS BIGINT) AS total_events,
  CAST(count(DISTINCT substation_id) AS BIGINT) AS affected_substations, avg(duration_minutes) AS avg_event_duration,
  CAST(sum(affected_customers) AS BIGINT) AS total_customer_impact, avg(population_impact_rate) AS avg_population_impact_rate,
  {CRIT} AS critical_events, avg(impact_intensity) AS avg_impact_intensity
FROM ops GROUP BY 1, 2, 3"""

CAPACITY_VOLTAGE_MATRIX_SQL = W + """
SELECT capacity_category, voltage_level, CAST(count(*) AS BIGINT) AS event_count,
  CAST(count(DISTINCT substation_id) AS BIGINT) AS unique_assets, avg(duration_minutes) AS avg_duration,
  avg(affected_customers) AS avg_customers_affected, avg(impact_intensity) AS avg_impact_intensity,
  CAST(count(*) FILTER (WHERE event_type = 'equipment_failure') AS BIGINT) AS equipment_failures,
  CAST(count(*) FILTER (WHERE event_type = 'unplanned_outage') AS BIGINT) AS unplanned_outages
FROM ops GROUP BY 1, 2"""

QUALITY_TIERS_SQL = W + f"""
SELECT quality_tier, CAST(count(*) AS BIGINT) AS event_count, {r("avg(data_quality_score)", 1)} AS avg_score
FROM (SELECT *, CASE WHEN data_quality_score >= 9 THEN 'High (>=0.9)' WHEN data_quality_score >= 7 THEN 'Medium (0.7-0.9)'
                ELSE 'Low (<0.7)' END AS quality_tier FROM ops)
GROUP BY 1"""

COUNTRY_PERFORMANCE_SQL = W + f"""
SELECT country_name, CAST(count(*) AS BIGINT) AS event_count, CAST(count(DISTINCT substation_id) AS BIGINT) AS affected_substations,
  CAST(sum(affected_customers) AS BIGINT) AS total_customers_affected, {r("avg(duration_minutes)", 1)} AS avg_duration_min,
  {r("avg(population_impact_rate)", 1)} AS avg_population_impact_rate
FROM ops GROUP BY 1"""

ASSET_AGE_COMPARISON_SQL = W + f"""
SELECT CASE WHEN asset_age_category IN ('aging', 'mature') THEN 'Aging/Mature' ELSE 'New/Moderate' END AS asset_group,
  CAST(count(*) AS BIGINT) AS event_count, {r("avg(duration_minutes)", 1)} AS avg_duration_min,
  {r("avg(affected_customers)", 0)} AS avg_affected_customers, {CRIT} AS critical_events
FROM ops WHERE asset_age_category IS NOT NULL GROUP BY 1"""

SEVERITY_PROFILE_SQL = W + f"""
SELECT severity, CAST(count(*) AS BIGINT) AS event_count, {r("avg(duration_minutes)", 1)} AS avg_duration_min,
  {r("avg(affected_customers)", 0)} AS avg_affected_customers, {r("avg(impact_intensity)", 2)} AS avg_impact_intensity
FROM ops GROUP BY 1"""

ELEVATED_REGIONS_SQL = W + f"""
SELECT region_name, country_name, CAST(count(*) AS BIGINT) AS total_incidents,
  CAST(count(DISTINCT substation_id) AS BIGINT) AS affected_substations,
  CAST(sum(affected_customers) AS BIGINT) AS total_customers_impacted, {r("avg(duration_minutes)", 1)} AS avg_duration_min,
  {r("avg(population_impact_rate)", 1)} AS avg_population_impact, {CRIT} AS critical_incidents,
  {HIGH_RISK} AS high_risk_events, {r("avg(impact_intensity)", 2)} AS avg_impact_intensity
FROM ops GROUP BY 1, 2"""

REGION_ATTENTION_SCORE_SQL = W + f"""
SELECT region_name, country_name, total_incidents, total_customers_impacted, avg_restoration_time,
  {r("rate", 1)} AS avg_pop_impact_rate, high_risk_events, aging_substations,
  {r("total_incidents + rate / 100 + 2 * high_risk_events + 1.5 * aging_substations", 2)} AS composite_risk_score
FROM (SELECT region_name, country_name, CAST(count(*) AS BIGINT) AS total_incidents,
        CAST(sum(affected_customers) AS BIGINT) AS total_customers_impacted,
        {r("avg(duration_minutes)", 1)} AS avg_restoration_time, avg(population_impact_rate) AS rate,
        {HIGH_RISK} AS high_risk_events,
        CAST(count(DISTINCT substation_id) FILTER (WHERE asset_age_category IN ('aging', 'mature')) AS BIGINT) AS aging_substations
      FROM ops GROUP BY 1, 2)"""

DAILY_OPERATIONS_KPI_SQL = W + f"""
SELECT {utc_date('"timestamp"')} AS operational_date, country_name,
  CAST(count(DISTINCT event_id) AS BIGINT) AS daily_incidents, CAST(count(DISTINCT substation_id) AS BIGINT) AS affected_assets,
  CAST(sum(affected_customers) AS BIGINT) AS total_customers_affected, {r("avg(duration_minutes)", 1)} AS avg_restoration_min,
  {CRIT} AS critical_count, CAST(count(*) FILTER (WHERE severity = 'major') AS BIGINT) AS major_count,
  CAST(count(*) FILTER (WHERE severity = 'moderate') AS BIGINT) AS moderate_count, {HIGH_RISK} AS high_risk_count,
  {r("avg(impact_intensity)", 2)} AS avg_impact_intensity
FROM ops GROUP BY 1, 2"""

ASSET_RELIABILITY_SQL = W + f"""
SELECT substation_id, region_name, country_name, capacity_mva, voltage_level, asset_age_years, asset_age_category,
  incident_count, total_customers_impacted, avg_outage_duration, {r("intensity", 2)} AS avg_impact_intensity,
  critical_incidents, has_high_risk_event, {r("100.0 / (1 + incident_count + intensity)", 2)} AS reliability_score
FROM (SELECT substation_id, region_name, country_name, capacity_mva, voltage_level, asset_age_years, asset_age_category,
        CAST(count(*) AS BIGINT) AS incident_count, CAST(sum(affected_customers) AS BIGINT) AS total_customers_impacted,
        {r("avg(duration_minutes)", 1)} AS avg_outage_duration, avg(impact_intensity) AS intensity,
        {CRIT} AS critical_incidents, CAST(max(high_risk_event::INTEGER) AS INTEGER) AS has_high_risk_event
      FROM ops GROUP BY 1, 2, 3, 4, 5, 6, 7)"""

REGIONAL_SCORECARD_SQL = W + f"""
SELECT region_name, country_name, total_incidents, total_customers_affected, avg_duration_min,
  {r("rate", 1)} AS avg_pop_impact_rate, total_substations, critical_incidents, high_risk_events,
  CASE WHEN total_incidents >= 5 AND rate > 500 THEN 'D - Critical Attention'
       WHEN total_incidents >= 3 AND rate > 300 THEN 'C - Needs Improvement'
       WHEN total_incidents >= 2 OR coalesce(rate > 200, false) THEN 'B - Monitor Closely'
       ELSE 'A - Good Performance' END AS performance_grade
FROM (SELECT region_name, country_name, CAST(count(*) AS BIGINT) AS total_incidents,
        CAST(sum(affected_customers) AS BIGINT) AS total_customers_affected,
        {r("avg(duration_minutes)", 1)} AS avg_duration_min, avg(population_impact_rate) AS rate,
        CAST(count(DISTINCT substation_id) AS BIGINT) AS total_substations, {CRIT} AS critical_incidents,
        {HIGH_RISK} AS high_risk_events
      FROM ops GROUP BY 1, 2)"""

HIGH_RISK_EVENTS_SQL = W + """
SELECT CAST(row_number() OVER (ORDER BY duration_severity_score DESC NULLS LAST, event_id ASC NULLS FIRST, "timestamp" ASC NULLS FIRST) AS INTEGER) AS rank,
  event_id, "timestamp", substation_id, region_name, country_name, severity, asset_age_years, asset_age_category,
  affected_customers, duration_minutes, impact_intensity, duration_severity_score, population_impact_rate
FROM ops WHERE high_risk_event ORDER BY rank"""

TOP_IMPACT_EVENTS_SQL = W + f"""
SELECT CAST(row_number() OVER (ORDER BY impact_intensity DESC NULLS LAST, event_id ASC NULLS FIRST, "timestamp" ASC NULLS FIRST) AS INTEGER) AS rank,
  event_id, "timestamp", substation_id, region_name, event_type, severity, affected_customers, capacity_mva,
  {r("impact_intensity", 2)} AS impact_intensity, high_risk_event
FROM ops ORDER BY rank LIMIT 10"""

REGION_RISK_BREAKDOWN_SQL = W + f""",
agg AS (
  SELECT region_name, CAST(count(DISTINCT substation_id) AS BIGINT) AS total_substations,
    CAST(count(*) FILTER (WHERE asset_age_category = 'aging') AS BIGINT) AS aging_substations,
    {HIGH_RISK} AS high_risk_events, {r("avg(asset_age_years)", 2)} AS avg_asset_age_years,
    {r("avg(duration_minutes)", 1)} AS avg_duration_min
  FROM ops GROUP BY 1),
scored AS (
  SELECT *, CAST(2 * aging_substations AS DOUBLE) AS aging_score, CAST(3 * high_risk_events AS DOUBLE) AS risk_events_score,
    0.5 * avg_asset_age_years AS age_score, 0.1 * avg_duration_min AS duration_score FROM agg),
totals AS (SELECT *, {r("aging_score + risk_events_score + age_score + duration_score", 1)} AS total_risk_score FROM scored)
SELECT *,
  CASE WHEN total_risk_score <> 0 THEN {r("aging_score / total_risk_score * 100", 1)} END AS aging_pct,
  CASE WHEN total_risk_score <> 0 THEN {r("risk_events_score / total_risk_score * 100", 1)} END AS risk_events_pct,
  CASE WHEN total_risk_score <> 0 THEN {r("age_score / total_risk_score * 100", 1)} END AS age_pct,
  CASE WHEN total_risk_score <> 0 THEN {r("duration_score / total_risk_score * 100", 1)} END AS duration_pct
FROM totals"""

WORST_SUBSTATIONS_SQL = W + f"""
SELECT * FROM (
  SELECT *, {r("10 * incident_count + 0.5 * avg_duration_min + total_customers / 100 + 15 * critical_incidents + 20 * has_high_risk + 0.5 * asset_age_years", 1)} AS performance_score
  FROM (SELECT substation_id, region_name, asset_age_years, asset_age_category, CAST(count(*) AS BIGINT) AS incident_count,
          CAST(sum(affected_customers) AS BIGINT) AS total_customers, {r("avg(duration_minutes)", 1)} AS avg_duration_min,
          {CRIT} AS critical_incidents, CAST(max(high_risk_event::INTEGER) AS INTEGER) AS has_high_risk
        FROM ops GROUP BY 1, 2, 3, 4))
ORDER BY performance_score DESC NULLS LAST, substation_id ASC NULLS FIRST, region_name ASC NULLS FIRST,
  asset_age_years ASC NULLS FIRST, asset_age_category ASC NULLS FIRST
LIMIT 10"""

INCIDENT_HOUR_PROFILE_SQL = W + f""",
counts AS (SELECT {utc_hour('"timestamp"')} AS hour, count(*) AS n FROM ops GROUP BY 1),
hours AS (SELECT CAST(h AS INTEGER) AS hour FROM range(24) t(h)),
per AS (SELECT h.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS incident_count,
          CASE WHEN h.hour >= 22 OR h.hour <= 5 THEN 'night' ELSE 'day' END AS period
        FROM hours h LEFT JOIN counts c ON h.hour = c.hour),
tot AS (SELECT *, sum(incident_count) OVER () AS total, sum(incident_count) OVER (PARTITION BY period) AS ptotal,
          row_number() OVER (ORDER BY incident_count DESC, hour) AS pk FROM per)
SELECT hour, incident_count, period,
  CASE WHEN total = 0 THEN 0.0 ELSE {r("incident_count::DOUBLE / total * 100", 2)} END AS share_pct,
  CASE WHEN total = 0 THEN 0.0 ELSE {r("ptotal::DOUBLE / total * 100", 2)} END AS period_share_pct,
  (pk = 1 AND total > 0) AS is_peak
FROM tot"""

WEEKEND_EFFECT_SQL = W + f""",
agg AS (SELECT CASE WHEN dayofweek({utc_date('"timestamp"')}) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
          CAST(count(*) AS BIGINT) AS incident_count, avg(duration_minutes) AS avg_duration FROM ops GROUP BY 1)
SELECT day_type, incident_count, {r("incident_count::DOUBLE / sum(incident_count) OVER () * 100", 1)} AS share_pct, avg_duration,
  CASE WHEN max(avg_duration) FILTER (WHERE day_type = 'weekday') OVER () <> 0 THEN
    max(avg_duration) FILTER (WHERE day_type = 'weekend') OVER () / max(avg_duration) FILTER (WHERE day_type = 'weekday') OVER ()
  END AS duration_ratio
FROM agg"""
