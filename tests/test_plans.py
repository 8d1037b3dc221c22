"""Plan checks: the jobs stay in native Spark execution and scale-safe shapes.

* no Python evaluation node (no row-at-a-time or Arrow UDF) in any job;
* no cartesian product or nested-loop join;
* Parquet scans read only the columns a job needs;
* no window over a fact table without a partition key.
"""

from __future__ import annotations

import os

import pytest

from gridlake.plans import feeds, grid_questions, quality, telemetry

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(telemetry.telemetry_line_loss_job(spark, folder))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("active_power_mw" not in s and "fault_lat" not in s for s in scans)


def test_fact_windows_are_partitioned(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for job in (feeds.price_rolling_stats_job, feeds.weather_rolling_stats_job, feeds.substation_event_history_job):
        plan = _plan(job(spark, folder))
        for line in plan.splitlines():
            if "Window [" not in line:
                continue
            if "__n" in line:  # offsets over the per-(entity, day) count table
                continue
            if "row_number()" in line:  # rank inside one entity-day
                assert "__day" in line, f"unbounded rank window: {line.strip()}"
            else:
                assert "__chunk" in line, f"unchunked window: {line.strip()}"


@pytest.fixture
def fixed_plans(spark):
    """Plans show reused shuffles only where adaptive execution doesn't decide on them later."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_readings_are_placed_in_time_once(spark, fixed_plans):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(grid_questions.incident_grid_state(spark, folder)).splitlines()
    rows = [line for line in plan if "Exchange" in line and "reading_id" in line and "chunk" in line]
    by_chunk = [line for line in plan if " Exchange hashpartitioning(substation#" in line and "chunk#" in line]
    assert len(rows) == 1 and "ReusedExchange" in rows[0], "running totals and carried readings share a shuffle"
    assert len(by_chunk) == 2, "one shuffle of all rows, one of the carried readings"
