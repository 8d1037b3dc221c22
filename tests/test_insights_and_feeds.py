"""Insight and feed jobs against their reference SQL."""

from __future__ import annotations

import pytest

from gridlake.plans import feeds, feeds_sql, insights, insights_sql
from tests.compare import assert_same

CASES = [
    ("incident_weather_context", insights.incident_weather_context_job, insights_sql.INCIDENT_WEATHER_CONTEXT_SQL, False),
    ("incident_causes", insights.incident_causes_job, insights_sql.INCIDENT_CAUSES_SQL, False),
    ("incident_lost_revenue", insights.incident_lost_revenue_job, insights_sql.INCIDENT_LOST_REVENUE_SQL, False),
    ("economic_impact", insights.economic_impact_job, insights_sql.ECONOMIC_IMPACT_SQL, False),
    ("costliest_incidents", insights.costliest_incidents_job, insights_sql.COSTLIEST_INCIDENTS_SQL, True),
    ("price_incident_correlation", insights.price_incident_correlation_job,
     insights_sql.PRICE_INCIDENT_CORRELATION_SQL, False),
    ("event_weather_report", insights.event_weather_report_job, insights_sql.EVENT_WEATHER_REPORT_SQL, True),
    ("orphan_events", feeds.orphan_events_job, feeds_sql.ORPHAN_EVENTS_SQL, False),
    ("asset_mtbf_mttr", feeds.asset_mtbf_mttr_job, feeds_sql.ASSET_MTBF_MTTR_SQL, False),
    ("price_rolling_stats", feeds.price_rolling_stats_job, feeds_sql.PRICE_ROLLING_STATS_SQL, False),
    ("weather_rolling_stats", feeds.weather_rolling_stats_job, feeds_sql.WEATHER_ROLLING_STATS_SQL, False),
    ("substation_event_history", feeds.substation_event_history_job, feeds_sql.SUBSTATION_EVENT_HISTORY_SQL, False),
    ("price_gap_fill", feeds.price_gap_fill_job, feeds_sql.PRICE_GAP_FILL_SQL, False),
    ("price_day_coverage", feeds.price_day_coverage_job, feeds_sql.PRICE_DAY_COVERAGE_SQL, False),
    ("weather_day_coverage", feeds.weather_day_coverage_job, feeds_sql.WEATHER_DAY_COVERAGE_SQL, False),
    ("price_pressure_days", feeds.price_pressure_days_job, feeds_sql.PRICE_PRESSURE_DAYS_SQL, True),
    ("asset_decades", feeds.asset_decades_job, feeds_sql.ASSET_DECADES_SQL, False),
    ("latest_rows", feeds.latest_rows_job, feeds_sql.LATEST_ROWS_SQL, True),
]


@pytest.mark.parametrize("name,job,reference,ordered", CASES, ids=[c[0] for c in CASES])
def test_against_reference(spark, dataset, name, job, reference, ordered):
    folder, con = dataset
    assert_same(job(spark, folder), con, reference, ordered=ordered)
