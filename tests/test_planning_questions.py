"""Trading hours, capacity headroom and availability of substations."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from gridlake.operators.availability import substation_availability
from gridlake.operators.capacity import capacity_headroom
from gridlake.operators.trading_hours import trading_hours
from gridlake.plans import grid_questions, grid_questions_sql
from gridlake.sources import tables, tables_sql
from tests.compare import assert_same

LOOKUPS = ["market_zones", "substation_load", "equipment_types", "facility_types", "equipment"]


@pytest.mark.parametrize("job, sql", [
    (grid_questions.trading_hours, grid_questions_sql.TRADING_HOURS_SQL),
    (grid_questions.capacity_headroom, grid_questions_sql.CAPACITY_HEADROOM_SQL),
    (grid_questions.equipment_service_plan, grid_questions_sql.EQUIPMENT_SERVICE_PLAN_SQL),
    (tables.equipment_facility_load, tables_sql.EQUIPMENT_FACILITY_LOAD_SQL)])
def test_jobs_equal_their_sql(spark, dataset, job, sql):
    folder, con = dataset
    for name in LOOKUPS:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    assert assert_same(job(spark, folder), con, sql) > 0


def test_hours_of_a_day_with_a_repeated_hour(spark):
    # On 27 October 2024, clocks in Oslo show the hour from 2 twice: 00:00 and 01:00 UTC.
    at = lambda hour: datetime(2024, 10, 27, hour, tzinfo=timezone.utc)
    prices = spark.createDataFrame([(at(0), "NO1", 5.0), (at(1), "NO1", 5.0), (at(2), "NO1", 9.0), (at(2), "NO77", 1.0)],
                                   "timestamp timestamp, market_zone string, price_eur_mwh double")
    zones = spark.createDataFrame([("NO1", "Oslo", "Europe/Oslo", "hydro")],
                                  "zone_code string, zone_name string, timezone string, primary_generation_type string")
    assert sorted(tuple(r) for r in trading_hours(prices, zones).collect()) == [
        ("NO1", 2, "Oslo", "hydro", 2, 5.0, 1, 0), ("NO1", 3, "Oslo", "hydro", 1, 9.0, 0, 1)]


def test_headroom_without_capacity_or_load(spark):
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    loads = spark.createDataFrame([(at, " s1", 0.0, 0.0, at), (at, "S2", 5.0, 8.0, at), (at, "S2", 6.0, 9.0, at - timedelta(1)),
                                   (at, "S2", None, 99.0, at + timedelta(1)), (at, "S3", 1.0, 1.0, at)] * 2,
                                  "interval_start timestamp, substation_id string, avg_load_mw double, peak_load_mw double, last_updated_ts timestamp")
    assets = spark.createDataFrame([("S1", 7), ("S2", None)], "substation_id string, capacity_mva int")
    found = {r.substation_id: tuple(r)[1:5] + tuple(r)[6:] for r in capacity_headroom(loads, assets).collect()}
    assert found == {"S1": (7, 1, 0.0, 0.0, None, 7.0, 0), "S2": (None, 1, 5.0, 8.0, 5 / 8, None, None)}


def test_availability_equals_counting_minutes(spark):
    pick = random.Random(5)
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    incidents = [(start + timedelta(minutes=pick.randrange(70 * 1440)), pick.choice(["S1", "s1 ", "S1", "S2", "S9", None]),
                  pick.choice([1, 30, 600, 4000])) for _ in range(150)]
    incidents += [(datetime(2024, 1, 31, 23, 50, tzinfo=timezone.utc), "S3", 10), (datetime(2024, 2, 1, tzinfo=timezone.utc), "S3", 5),
                  (datetime(2024, 3, 10, tzinfo=timezone.utc), "S2", 60 * 24 * 60)]
    out = defaultdict(set)
    for at, place, length in incidents:
        first = int((at - start).total_seconds()) // 60
        out[(place or "").strip().upper()].update(range(first, first + length))
    expected = []
    for place in ("S1", "S2", "S3", "S4"):
        for month, begin, end in ((1, 0, 31), (2, 31, 60), (3, 60, 91)):
            minutes = sorted(m for m in out[place] if begin * 1440 <= m < end * 1440)
            runs = []
            for k, m in enumerate(minutes):
                if k and minutes[k - 1] == m - 1:
                    runs[-1] += 1
                else:
                    runs.append(1)
            share = 100 * (1 - len(minutes) / ((end - begin) * 1440))
            expected.append((place, date(2024, month, 1), len(runs), float(len(minutes)), float(max(runs, default=0)), pytest.approx(share)))
    rows = spark.createDataFrame(incidents * 2, "timestamp timestamp, substation_id string, duration_minutes int")
    assets = spark.createDataFrame([("S1",), ("S2",), ("S3",), ("S4",)], "substation_id string")
    assert sorted(tuple(r) for r in substation_availability(rows, assets).collect()) == expected
    assert substation_availability(rows.limit(0), assets).collect() == []
