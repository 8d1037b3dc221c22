"""Hand-computed cases at, below and above each threshold, and on NULL.

Inputs are small rows built here; the expected values are worked out by hand
from the rules, so they catch a misreading that a job and its reference SQL
could share.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from gridlake.functions import electrical as el
from gridlake.operators import assets, events, prices, weather
from gridlake.plans import insights
from gridlake.sources import raw

T0 = dt.datetime(2024, 1, 6, 10, 0, 0)
UPD = dt.datetime(2024, 1, 7, 0, 0, 0)


def frame(spark, schema, rows):
    return raw.conform(spark.createDataFrame(rows, raw.SCHEMAS[schema]), raw.SCHEMAS[schema])


def price_row(zone="SE3", price=10.0, ts=T0, upd=UPD, mtype="day_ahead", volume=1.0):
    return (ts, zone, price, mtype, volume, "feed", upd, None)


def test_price_cleaning_bounds(spark):
    rows = [price_row(price=p, ts=T0 + dt.timedelta(hours=i)) for i, p in enumerate([-0.01, 0.0, 500.0, 500.01])]
    out = prices.clean_prices(frame(spark, "market_prices", rows)).orderBy("timestamp").collect()
    assert [(r.price_eur_mwh, r.is_price_outlier) for r in out] == [(0.0, False), (500.0, False), (500.01, True)]


def test_price_keeps_latest_delivery(spark):
    older = price_row(price=1.0, upd=UPD)
    newer = price_row(price=2.0, upd=UPD + dt.timedelta(hours=1))
    tie_a = price_row(zone="FI", price=5.0)
    tie_b = price_row(zone="FI", price=4.0)
    out = prices.clean_prices(frame(spark, "market_prices", [older, newer, tie_a, tie_b]))
    assert sorted((r.market_zone, r.price_eur_mwh) for r in out.collect()) == [("FI", 4.0), ("SE3", 2.0)]


def test_zone_parsing(spark):
    df = spark.createDataFrame([("SE3",), ("FI",), ("se3",), ("SE3017",)], "market_zone string")
    out = prices.parse_zone(df).collect()
    assert [(r.region_normalized, r.zone_number) for r in out] == [("SE", 3), ("FI", None), ("", 3), ("SE", 3017)]


def test_market_type_synonyms(spark):
    df = spark.createDataFrame([(" DA",), ("Intra-Day",), ("BAL",), ("auction",), (None,)], "market_type string")
    out = [r.market_type_normalized for r in prices.normalize_market_type(df).collect()]
    assert out == ["day_ahead", "intraday", "balancing", "unknown", "unknown"]


def weather_row(region="Oslo", temp=1.0, wind=5.0, cloud=50.0, precip=0.0, temp_c=None, kmh=None, ts=T0):
    return (ts, region, temp, wind, cloud, precip, temp_c, kmh, None, None, "feed", UPD, None)


def test_weather_cleaning(spark):
    rows = [weather_row(region="A", wind=None, kmh=36.0), weather_row(region="B", cloud=None),
            weather_row(region="C", temp=-20.0), weather_row(region="D", temp=-20.1),
            weather_row(region="E", temp=None, temp_c=12.5)]
    out = {r.region: r for r in weather.clean_weather(frame(spark, "weather_readings", rows)).collect()}
    assert set(out) == {"A", "C", "D", "E"}
    assert out["A"].wind_speed_ms == pytest.approx(10.0)
    assert (out["C"].is_extreme_temp, out["D"].is_extreme_temp) == (False, True)
    assert out["E"].temperature_c == 12.5


def test_city_maps(spark):
    df = spark.createDataFrame([("OSLO",), ("Oulu",), ("Malmö",), ("Oslo ",)], "region string")
    got = df.select(weather.weather_country("region").alias("w"), events.event_country("region").alias("e")).collect()
    assert [(r.w, r.e) for r in got] == [("NO", "OSLO"), ("UNKNOWN", "FI"), ("SE", "Malmö"), ("UNKNOWN", "Oslo ")]


def test_weather_indicators(spark):
    df = spark.createDataFrame([(-5.0, 10.0, 2.5, 40.0)],
                               "temperature_c double, wind_speed_ms double, precipitation_mm double, "
                               "cloud_cover_percent double")
    r = weather.add_indicators(df).collect()[0]
    assert (r.temp_category, r.wind_power_potential, r.wind_category) == ("freezing", 500.0, "fresh")
    assert (r.heating_demand_score, r.precipitation_intensity, r.weather_discomfort_index) == (23.0, "moderate", 25.0)


def event_row(eid="EVT1", d=10, c=10, sev="high", etype="overload", sub="SUB1", ts=T0, region="Oslo", upd=UPD):
    return (eid, ts, etype, sub, region, d, c, sev, "feed", upd, None)


def test_event_cleaning_bounds(spark):
    rows = [event_row(eid=f"E{d}", d=d) for d in (-1, 0, 10080, 10081)] + [event_row(eid="Ec", c=-1)]
    out = events.clean_events(frame(spark, "grid_events", rows)).collect()
    assert sorted(r.duration_minutes for r in out) == [0, 10080]


def test_impact_metrics(spark):
    df = spark.createDataFrame([(240, 1001)], "duration_minutes int, affected_customers int")
    r = events.add_impact_metrics(df).collect()[0]
    assert (r.duration_score, r.customer_impact_score, r.total_impact_score) == (20, 30, 50)
    assert r.customer_hours_lost == pytest.approx(4004.0)
    assert (r.duration_category, r.affected_customers_category) == ("medium", "high")


@pytest.mark.parametrize("sev,etype,d,c,band", [
    ("critical", "overload", 240, 1000, "high_priority"),
    ("critical", "overload", 241, 0, "critical_priority"),
    ("high", "overload", 120, 50, "medium_priority"),
    ("high", "overload", 30, 100, "low_priority"),
    ("high", "overload", 30, 101, "medium_priority"),
    ("low", "planned_maintenance", 10, 5, "low_priority"),
    ("low", "unplanned_outage", 10, 1001, "high_priority"),
    ("crit", " Outage", 10, 5, "high_priority"),
    (None, "alarm", 31, 0, "medium_priority"),
    ("major", "alarm", 31, 0, "medium_priority"),
])
def test_priority_band(spark, sev, etype, d, c, band):
    df = spark.createDataFrame([(sev, etype, d, c)], "severity string, event_type string, d int, c int")
    got = df.select(events.priority_band(F.col("severity"), F.col("event_type"), F.col("d"), F.col("c"))).first()[0]
    assert got == band


def test_substation_history_window(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [event_row(eid=f"E{s}", ts=base + dt.timedelta(seconds=s), d=s % 7 + 1) for s in (0, 86400, 86401)]
    df = frame(spark, "grid_events", rows)
    out = {r.event_id: r.events_last_24h for r in events.add_substation_history(df).collect()}
    assert out == {"E0": 0, "E86400": 1, "E86401": 1}


def test_price_change(spark):
    rows = [price_row(price=p, ts=T0 + dt.timedelta(hours=i)) for i, p in enumerate([0.0, 10.0, 15.0])]
    out = prices.add_price_statistics(frame(spark, "market_prices", rows)).orderBy("timestamp").collect()
    assert [r.price_change_hourly for r in out] == [None, 10.0, 5.0]
    assert [r.price_change_pct for r in out] == [None, None, 50.0]
    assert out[0].price_24h_stddev is None


def test_asset_classes_and_quality(spark):
    rows = [("SUB1", "n", "FI-01", 132, None, None), ("sub2 ", None, "se-02", 400, 800, 2000)]
    subs = frame(spark, "substations", rows)
    regions = frame(spark, "grid_regions", [("FI-01", "Helsinki", "Finland", 1000, 10)])
    out = {r.substation_id: r for r in assets.silver_assets(subs, regions, as_of_year=2026).collect()}
    assert (out["SUB1"].capacity_category, out["SUB1"].asset_age_category) == ("small", "old")
    assert (out["SUB1"].quality_checks_passed, out["SUB1"].data_quality_score) == (6, 75)
    assert out["SUB2"].data_quality_score == 75 and out["SUB2"].country_name == "Sweden"
    assert out["SUB2"].high_priority_asset == 1


def test_lost_revenue(spark):
    ops = spark.createDataFrame([("E1", T0, "Helsinki", 1200, 50)], "event_id string, timestamp timestamp, "
                                "region_name string, affected_customers int, duration_minutes int")
    px = spark.createDataFrame([(T0, "FI", 40.0)], "timestamp timestamp, region string, price_eur_mwh double")
    r = insights.incident_lost_revenue(ops, px).collect()[0]
    assert r.energy_not_delivered_mwh == pytest.approx(1.0) and r.lost_revenue_eur == pytest.approx(40.0)


def test_electrical_formulas(spark):
    df = spark.createDataFrame([Row(v=400.0, a=500.0, r=2.0, p=5.0, s=0.0), Row(v=400.0, a=500.0, r=2.0, p=5.0, s=4.0),
                                Row(v=400.0, a=500.0, r=2.0, p=None, s=4.0)])
    out = df.select(el.line_loss_kw("a", "r").alias("loss"), el.apparent_power_mva("v", "a").alias("mva"),
                    el.power_factor("p", "s").alias("pf")).collect()
    assert out[0].loss == 500.0 and out[0].mva == 200.0
    assert [r.pf for r in out] == [None, 1.0, None]
    d = spark.range(1).select(el.haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))).first()[0]
    assert d == pytest.approx(111.195, abs=1e-3)
    st = spark.createDataFrame([(50.2, 400.0, 400.0), (50.0, 400.0, 0.0), (50.0, 421.0, 400.0), (50.6, 400.0, 400.0)],
                               "f double, v double, n double")
    assert [r[0] for r in st.select(el.grid_stability("f", "v", "n")).collect()] == \
        ["warning", "unknown", "warning", "critical"]


def test_top_price_days_from_a_start_date(spark):
    from gridlake.plans import gold_reports
    rows = [(dt.date(2024, 1, d), "SE", float(d), float(d), float(d), 1, 0.0) for d in range(1, 15)]
    market = spark.createDataFrame(rows, "report_day date, region string, avg_price_eur_mwh double, "
                                   "max_price_eur_mwh double, min_price_eur_mwh double, high_price_hours long, "
                                   "price_volatility_stddev double")
    out = gold_reports.top_price_days(market, k=3, start_date="2024-01-01").collect()
    assert [r.report_day.day for r in out] == [14, 13, 12]
    early = gold_reports.top_price_days(market.where("report_day <= '2024-01-05'"), k=10).collect()
    assert [r["rank"] for r in early] == [1, 2, 3, 4, 5]
