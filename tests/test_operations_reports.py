"""Operations reports against their reference SQL."""

from __future__ import annotations

import pytest

from gridlake.plans import operations_reports as op
from gridlake.plans import operations_reports_sql as sql
from tests.compare import assert_same

CASES = [
    ("high_risk_assets", op.high_risk_assets_job, sql.HIGH_RISK_ASSETS_SQL, True),
    ("regional_performance", op.regional_performance_job, sql.REGIONAL_PERFORMANCE_SQL, False),
    ("capacity_voltage_matrix", op.capacity_voltage_matrix_job, sql.CAPACITY_VOLTAGE_MATRIX_SQL, False),
    ("quality_tiers", op.quality_tiers_job, sql.QUALITY_TIERS_SQL, False),
    ("country_performance", op.country_performance_job, sql.COUNTRY_PERFORMANCE_SQL, False),
    ("asset_age_comparison", op.asset_age_comparison_job, sql.ASSET_AGE_COMPARISON_SQL, False),
    ("severity_profile", op.severity_profile_job, sql.SEVERITY_PROFILE_SQL, False),
    ("elevated_regions", op.elevated_regions_job, sql.ELEVATED_REGIONS_SQL, False),
    ("region_attention_score", op.region_attention_score_job, sql.REGION_ATTENTION_SCORE_SQL, False),
    ("daily_operations_kpi", op.daily_operations_kpi_job, sql.DAILY_OPERATIONS_KPI_SQL, False),
    ("asset_reliability", op.asset_reliability_job, sql.ASSET_RELIABILITY_SQL, False),
    ("regional_scorecard", op.regional_scorecard_job, sql.REGIONAL_SCORECARD_SQL, False),
    ("high_risk_events", op.high_risk_events_job, sql.HIGH_RISK_EVENTS_SQL, False),
    ("top_impact_events", op.top_impact_events_job, sql.TOP_IMPACT_EVENTS_SQL, True),
    ("region_risk_breakdown", op.region_risk_breakdown_job, sql.REGION_RISK_BREAKDOWN_SQL, False),
    ("worst_substations", op.worst_substations_job, sql.WORST_SUBSTATIONS_SQL, True),
    ("incident_hour_profile", op.incident_hour_profile_job, sql.INCIDENT_HOUR_PROFILE_SQL, False),
    ("weekend_effect", op.weekend_effect_job, sql.WEEKEND_EFFECT_SQL, False),
]


@pytest.mark.parametrize("name,job,reference,ordered", CASES, ids=[c[0] for c in CASES])
def test_against_reference(spark, dataset, name, job, reference, ordered):
    folder, con = dataset
    assert_same(job(spark, folder), con, reference, ordered=ordered)


def test_maintenance_priority_list_covers_every_asset(spark, dataset):
    folder, con = dataset
    out = op.maintenance_priority_list_job(spark, folder)
    rows = out.collect()
    assets = con.execute("SELECT count(DISTINCT upper(trim(substation_id))) FROM substations "
                         "WHERE substation_id IS NOT NULL AND region_code IS NOT NULL AND voltage_kv IS NOT NULL"
                         ).fetchone()[0]
    assert len(rows) == assets
    ranks = sorted(r["priority_rank"] for r in rows)
    assert ranks == list(range(1, len(rows) + 1))
    by_rank = sorted(rows, key=lambda r: r["priority_rank"])
    scores = [r["priority_score"] for r in by_rank]
    assert scores == sorted(scores, reverse=True)
