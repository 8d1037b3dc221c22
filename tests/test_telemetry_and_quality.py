"""Telemetry jobs, raw-feed checks and profiles against their reference SQL."""

from __future__ import annotations

import pytest

from gridlake.plans import quality, quality_sql, telemetry, telemetry_sql
from tests.compare import assert_same

CASES = [
    ("telemetry_line_loss", telemetry.telemetry_line_loss_job, telemetry_sql.TELEMETRY_LINE_LOSS_SQL),
    ("telemetry_apparent_power", telemetry.telemetry_apparent_power_job, telemetry_sql.TELEMETRY_APPARENT_POWER_SQL),
    ("telemetry_power_factor", telemetry.telemetry_power_factor_job, telemetry_sql.TELEMETRY_POWER_FACTOR_SQL),
    ("telemetry_voltage_class", telemetry.telemetry_voltage_class_job, telemetry_sql.TELEMETRY_VOLTAGE_CLASS_SQL),
    ("telemetry_frequency_deviation", telemetry.telemetry_frequency_deviation_job,
     telemetry_sql.TELEMETRY_FREQUENCY_DEVIATION_SQL),
    ("telemetry_frequency_alarms", telemetry.telemetry_frequency_alarms_job,
     telemetry_sql.TELEMETRY_FREQUENCY_ALARMS_SQL),
    ("telemetry_load_factor", telemetry.telemetry_load_factor_job, telemetry_sql.TELEMETRY_LOAD_FACTOR_SQL),
    ("telemetry_stability", telemetry.telemetry_stability_job, telemetry_sql.TELEMETRY_STABILITY_SQL),
    ("fault_distance", telemetry.fault_distance_job, telemetry_sql.FAULT_DISTANCE_SQL),
    ("telemetry_enrich_sql", telemetry.telemetry_enrich_sql_job, telemetry_sql.TELEMETRY_ENRICH_SQL),
    ("dq_table_status", quality.dq_table_status, quality_sql.DQ_TABLE_STATUS_SQL),
    ("dq_nulls", quality.dq_nulls, quality_sql.DQ_NULLS_SQL),
    ("dq_ranges", quality.dq_ranges, quality_sql.DQ_RANGES_SQL),
    ("dq_grain", quality.dq_grain, quality_sql.DQ_GRAIN_SQL),
    ("dq_referential", quality.dq_referential, quality_sql.DQ_REFERENTIAL_SQL),
    ("dq_schema_contract", quality.dq_schema_contract, quality_sql.DQ_SCHEMA_CONTRACT_SQL),
    ("dq_freshness", quality.dq_freshness, quality_sql.DQ_FRESHNESS_SQL),
    ("dq_layer_reconciliation", quality.dq_layer_reconciliation, quality_sql.DQ_LAYER_RECONCILIATION_SQL),
    ("dq_flag_rates", quality.dq_flag_rates, quality_sql.DQ_FLAG_RATES_SQL),
    ("profile_numeric", quality.profile_numeric_job, quality_sql.PROFILE_NUMERIC_SQL),
    ("profile_frequencies", quality.profile_frequencies_job, quality_sql.PROFILE_FREQUENCIES_SQL),
    ("profile_coverage", quality.profile_coverage_job, quality_sql.PROFILE_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_against_reference(spark, dataset, name, job, reference):
    folder, con = dataset
    assert_same(job(spark, folder), con, reference)


def test_missing_table_is_reported(spark, tmp_path):
    out = quality.table_status(spark, {"absent": str(tmp_path / "absent.parquet")}).collect()
    assert [(r.table_name, r.row_count, r.column_count, r.status) for r in out] == [("absent", None, None, "MISSING")]


def test_sql_functions_match_column_formulas(spark, dataset):
    folder, _ = dataset
    from gridlake.functions import electrical as el
    readings = telemetry.unique_readings(telemetry.raw.load(spark, folder, "telemetry"))
    via_sql = telemetry.telemetry_enrich_sql(spark, readings)
    via_cols = readings.select(
        "reading_id", el.line_loss_kw("current_a", "resistance_ohm").alias("loss_kw"),
        el.power_factor("active_power_mw", el.apparent_power_mva("voltage_kv", "current_a")).alias("power_factor"),
        el.voltage_class("voltage_kv").alias("voltage_class"),
        el.frequency_alarm("frequency_hz").alias("frequency_alarm"),
        el.grid_stability("frequency_hz", "voltage_kv", "nominal_voltage_kv").alias("stability"))
    cols = ["reading_id", "loss_kw", "power_factor", "voltage_class", "frequency_alarm", "stability"]
    diff = via_sql.select(*cols).exceptAll(via_cols.select(*cols))
    assert diff.count() == 0
    assert spark.sql("SELECT haversine_km(0.0, 0.0, 0.0, 1.0) AS d").collect()[0].d == pytest.approx(111.195, abs=1e-3)
    assert spark.sql("SELECT frequency_alarm(50.25) a, frequency_alarm(50.25, 0.3) b").collect()[0] == (1, 0)
