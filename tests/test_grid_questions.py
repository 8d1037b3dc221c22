"""As-of joins, indices and pairings against plain loops over made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridlake.operators.arbitrage import market_arbitrage
from gridlake.operators.grid_state import incident_grid_state
from gridlake.operators.reliability import supply_interruptions, supply_reliability
from gridlake.plans import grid_questions, layers
from gridlake.plans.grid_questions import pair_hours

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def state_of(frequency, voltage, nominal):
    if None in (frequency, voltage, nominal) or nominal == 0:
        return "unknown"
    off, share = abs(frequency - 50), abs(voltage - nominal) / nominal * 100
    return "critical" if off > 0.5 or share > 10 else "warning" if off > 0.2 or share > 5 else "stable"


@pytest.mark.parametrize("chunk_hours", [1, 7, 24])
def test_state_at_incidents_equals_a_plain_search(spark, chunk_hours):
    pick = random.Random(chunk_hours)
    at = lambda days: START + timedelta(seconds=pick.choice([1, 600, 3600]) * pick.randrange(days * 24))
    readings = [(k, pick.choice([at(3), at(60), None]), pick.choice(["S1", " s1", "S2", "s3 ", None]), pick.choice([132.0, 120.0, None]),
                 132.0, pick.choice([50.0, 50.3, 49.0])) for k in range(900)]
    incidents = [(f"E{k}", at(3) if k % 2 else at(60), pick.choice(["S1", "s1 ", "S2", "S4", None])) for k in range(300)]
    key = lambda name: name and name.strip().upper()
    expected = []
    for event, time, place in incidents:
        seen = [r for r in readings if place and r[1] and key(r[2]) == key(place) and r[1] <= time]
        last = max(seen, key=lambda r: (r[1], r[0]), default=None)
        recent = [r for r in seen if r[1] > time - timedelta(hours=1)]
        state = (last[0], last[1], (time - last[1]).total_seconds(), last[3], last[5], state_of(last[5], last[3], last[4])) if last else (None,) * 6
        expected.append((event, time, place, *state, len(recent), sum(state_of(r[5], r[3], r[4]) in ("warning", "critical") for r in recent)))
    found = incident_grid_state(
        spark.createDataFrame(incidents, "event_id string, timestamp timestamp, substation_id string"),
        spark.createDataFrame(readings, "reading_id long, timestamp timestamp, substation_id string, voltage_kv double, nominal_voltage_kv double, frequency_hz double"),
        chunk_hours * 3_600_000_000)
    utc = lambda row: tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row)
    assert sorted(map(utc, found.collect()), key=str) == sorted(expected, key=str)


def test_state_at_incidents_without_ids_times_or_readings(spark):
    incidents = spark.createDataFrame([("a", START, "S1"), ("a", START, "S1"), ("b", None, "S1"), ("c", START, None), ("d", START, "")],
                                      "event_id string, timestamp timestamp, substation_id string")
    readings = spark.createDataFrame([(None, START, "S1", None, 0.0, 50.0), (None, None, "S1", 1.0, 1.0, 50.0), (7, START, None, 1.0, 1.0, 50.0)],
                                     "reading_id long, timestamp timestamp, substation_id string, voltage_kv double, nominal_voltage_kv double, frequency_hz double")
    found = lambda rows: sorted((r.event_id, r.reading_ts is not None, r.grid_state, r.readings_1h) for r in incident_grid_state(incidents, rows).collect())
    assert found(readings) == [("a", True, "unknown", 1), ("a", True, "unknown", 1), ("b", False, None, 0), ("c", False, None, 0), ("d", False, None, 0)]
    assert found(readings.where("false")) == [(name, False, None, 0) for name in "aabcd"]
    assert incident_grid_state(incidents.where("false"), readings).isEmpty()


def test_arbitrage_of_one_zone(spark):
    hour, sent = (lambda h: START + timedelta(hours=h)), START
    rows = [(hour(0), "se1", 10.0, " DA", 5.0, sent), (hour(0), "SE1 ", 14.0, "intra-day", 3.0, sent),
            (hour(0), "SE1", 99.0, "ID", 3.0, sent - timedelta(days=1)), (hour(0), "SE1", 15.0, "id", 3.0, sent),
            (hour(1), "SE1", 10.0, "day_ahead", None, sent), (hour(1), "SE1", -2.0, "intraday", 1.0, sent),
            (hour(2), "SE1", 10.0, "da", 1.0, sent), (hour(2), "SE1", 10.0, "regulation", 1.0, sent), (hour(3), None, 1.0, "da", 1.0, sent)]
    schema = "timestamp timestamp, market_zone string, price_eur_mwh double, market_type string, volume_mwh double, last_updated_ts timestamp"
    found = [tuple(r) for r in market_arbitrage(spark.createDataFrame(rows * 2, schema)).collect()]
    assert found == [("SE1", 2, -4.0, 8.0, 1, 12.0)]


def test_indices_of_two_regions(spark):
    event = lambda name, month, place, minutes, customers, kind="fault", sent=0: (
        name, datetime(2024, month, 15, tzinfo=timezone.utc), kind, place, minutes, customers, START + timedelta(hours=sent))
    rows = [event("a", 1, "S1", 60, 100), event("a", 1, "S1", 30, 100, sent=1), event("b", 1, "S1", 10, 300), event("c", 3, "S1", 5, 50),
            event("d", 1, "S1", 60, 100, " Scheduled"), event("e", 1, "S1", 0, 9), event("f", 4, "S9", 60, 100), event("g", 4, "S2", 60, 1)]
    events = spark.createDataFrame(rows, "event_id string, timestamp timestamp, event_type string, substation_id string, duration_minutes int, "
                                         "affected_customers int, last_updated_ts timestamp")
    assets = spark.createDataFrame([("S1", "A"), ("S2", "unlisted")], "substation_id string, region_code string")
    regions = spark.createDataFrame([("A", "one", 1000), ("B", "two", 0)], "region_code string, region_name string, population int")
    found = {(r.region_code, r.month.month): tuple(r)[3:] for r in supply_reliability(supply_interruptions(events), assets, regions).collect()}
    assert found[("A", 1)] == (2, 400, 6000, 0.4, 6.0, 15.0) and found[("A", 2)] == (0, 0, 0, 0.0, 0.0, None)
    assert found[("B", 3)] == (0, 0, 0, None, None, None) and len(found) == 6
    assert supply_reliability(supply_interruptions(events.where("false")), assets, regions).collect() == []


@pytest.mark.parametrize("slices", [1, 5])
def test_every_price_meets_all_weather_of_its_hour(spark, dataset, slices):
    folder, _ = dataset
    prices, weather = layers.cleaned_prices(spark, folder), layers.cleaned_weather(spark, folder)
    hour = lambda time: int(time.timestamp()) // 3600
    cities: dict[int, list] = {}
    for r in weather.select("timestamp", "region").collect():
        cities.setdefault(hour(r.timestamp), []).append((r.timestamp, r.region))
    expected = sorted(((p.timestamp, p.market_zone, *w) for p in prices.select("timestamp", "market_zone").collect()
                       for w in cities.get(hour(p.timestamp), [(None, None)])), key=str)
    found = pair_hours(prices, weather, slices).select("timestamp", "market_zone", "weather_timestamp", "city").collect()
    assert sorted(map(tuple, found), key=str) == expected


@pytest.mark.parametrize("job", ["incident_grid_state", "market_arbitrage", "supply_reliability_indices", "price_weather_hourly"])
def test_repeated_rows_and_keys(spark, dataset, job):
    folder, _ = dataset
    keys = {"incident_grid_state": ["event_id", "timestamp"], "market_arbitrage": ["market_zone"], "supply_reliability_indices": ["region_code", "month"],
            "price_weather_hourly": ["timestamp", "market_zone", "weather_timestamp", "city"]}[job]
    rows = getattr(grid_questions, job)(spark, folder)
    assert not rows.isEmpty() and rows.groupBy(*keys).count().where("count > 1").isEmpty()
