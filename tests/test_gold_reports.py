"""Views and gold reports against their reference SQL."""

from __future__ import annotations

import pytest

from gridlake.plans import gold_reports as gr
from gridlake.plans import gold_reports_sql as sql
from gridlake.plans import views, views_sql
from tests.compare import assert_same

CASES = [
    ("top_price_days", gr.top_price_days_job, sql.TOP_PRICE_DAYS_SQL, True),
    ("top_weather_risk_days", gr.top_weather_risk_days_job, sql.TOP_WEATHER_RISK_DAYS_SQL, True),
    ("top_incident_days", gr.top_incident_days_job, sql.TOP_INCIDENT_DAYS_SQL, True),
    ("worst_health_days", gr.worst_health_days_job, sql.WORST_HEALTH_DAYS_SQL, True),
    ("alert_days", gr.alert_days_job, sql.ALERT_DAYS_SQL, False),
    ("ordinal_sort", gr.ordinal_sort_job, sql.ORDINAL_SORT_SQL, False),
    ("market_region_profile", gr.market_region_profile_job, sql.MARKET_REGION_PROFILE_SQL, False),
    ("weather_region_profile", gr.weather_region_profile_job, sql.WEATHER_REGION_PROFILE_SQL, False),
    ("incident_region_profile", gr.incident_region_profile_job, sql.INCIDENT_REGION_PROFILE_SQL, False),
    ("incident_band_profile", gr.incident_band_profile_job, sql.INCIDENT_BAND_PROFILE_SQL, False),
    ("condition_distribution", gr.condition_distribution_job, sql.CONDITION_DISTRIBUTION_SQL, False),
    ("regional_health_profile", gr.regional_health_profile_job, sql.REGIONAL_HEALTH_PROFILE_SQL, False),
    ("country_ratings", gr.country_ratings_job, sql.COUNTRY_RATINGS_SQL, False),
    ("incident_period_kpis", gr.incident_period_kpis_job, sql.INCIDENT_PERIOD_KPIS_SQL, False),
    ("layer_summary", gr.layer_summary_job, sql.LAYER_SUMMARY_SQL, False),
    ("dq_row_count", gr.dq_row_count_job, sql.DQ_ROW_COUNT_SQL, False),
    ("dq_allowed_values", gr.dq_allowed_values_job, sql.DQ_ALLOWED_VALUES_SQL, False),
    ("dq_cross_column", gr.dq_cross_column_job, sql.DQ_CROSS_COLUMN_SQL, False),
    ("view_incident_trends", views.view_incident_trends, views_sql.VIEW_INCIDENT_TRENDS_SQL, False),
    ("view_market_weather", views.view_market_weather, views_sql.VIEW_MARKET_WEATHER_SQL, False),
    ("view_operations_dashboard", views.view_operations_dashboard, views_sql.VIEW_OPERATIONS_DASHBOARD_SQL, False),
]


@pytest.mark.parametrize("name,job,reference,ordered", CASES, ids=[c[0] for c in CASES])
def test_against_reference(spark, dataset, name, job, reference, ordered):
    folder, con = dataset
    assert_same(job(spark, folder), con, reference, ordered=ordered)
