"""The silver and gold check suites: every check kind reports, and checks are
seen both to pass and to fail on real data."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gridlake.plans import layers, pipeline


def _statuses(report):
    rows = report.groupBy("check_name").agg(F.collect_set("status").alias("s")).collect()
    return {r.check_name: set(r.s) for r in rows}


def test_silver_suite(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    report = pipeline.dq_silver_suite(spark, folder)
    assert report.columns == pipeline.REPORT_COLUMNS
    st = _statuses(report)
    for check in ["table_status", "null_check", "range_check", "grain_check", "schema_contract", "freshness",
                  "referential", "required_not_null"]:
        assert check in st, check
    # The first row of each change column has no predecessor, so NULL checks fail there and pass on keys.
    assert {"PASS", "FAIL"} <= st["null_check"]
    grains = {r.table_name: r.status for r in report.where("check_name = 'grain_check'").collect()}
    # Cleaned tables are unique on their keys by construction; the operations
    # check expects one row per event id, which an incident re-sent at another
    # timestamp breaks, and the check reports it.
    assert all(grains[t] == "PASS" for t in ["silver_market_prices", "silver_weather", "silver_grid_events",
                                              "silver_asset_reference"])
    resent = layers.operations(spark, folder).groupBy("event_id").count().where("count > 1").count()
    assert grains["silver_regional_operations_base"] == ("FAIL" if resent else "PASS")
    assert "FAIL" in st["referential"]  # some incidents point at unknown substations
