"""Jobs without reference SQL, checked against brute-force recomputations."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridlake.functions.columns import utc_hour_start
from gridlake.operators import integration
from gridlake.plans import layers, pipeline


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_integrated_fact_keeps_one_row_per_price(spark):
    folder = _folder()
    prices = layers.silver_prices(spark, folder)
    fact = pipeline.integrated_fact(spark, folder)
    assert fact.count() == prices.count()
    assert fact.select("timestamp", "market_zone").distinct().count() == fact.count()
    # Incident counts equal a direct count of incidents per (hour, country).
    events = layers.silver_events(spark, folder, history=False)
    direct = {(r.h, r.c): r.n for r in events.groupBy(utc_hour_start("timestamp").alias("h"),
                                                       F.col("region_normalized").alias("c")).count()
              .withColumnRenamed("count", "n").collect()}
    for r in fact.select("timestamp_hour", "location_id", "event_count", "has_grid_events").collect():
        assert r.event_count == direct.get((r.timestamp_hour, r.location_id), 0)
        assert r.has_grid_events == (r.event_count > 0)


def test_daily_summary_adds_up(spark):
    folder = _folder()
    fact = pipeline.integrated_fact(spark, folder)
    summary = pipeline.integrated_daily_summary(spark, folder)
    assert summary.agg(F.sum("record_count")).first()[0] == fact.count()
    assert summary.agg(F.sum("total_events")).first()[0] == fact.agg(F.sum("event_count")).first()[0]


def test_market_condition_labels(spark):
    rows = [(100.0, 50.0, 60.0, -1.0, 0.0, True, 70.0),   # cold, above, volatile high, event spike
            (30.0, 50.0, 60.0, 10.0, 200.0, False, 0.0),  # below with wind: high wind low price, volatile low
            (50.0, 50.0, 10.0, 26.0, 60.0, False, 0.0)]   # stable, neither above nor below
    df = spark.createDataFrame(rows, "price_eur_mwh double, price_24h_avg double, price_24h_stddev double, "
                               "temperature_c double, wind_power_potential double, has_grid_events boolean, "
                               "max_severity double").withColumn("timestamp", F.lit(dt.datetime(2024, 1, 1, 5)))
    out = integration.market_condition_flags(df).collect()
    assert [(r.temp_impact_flag, r.wind_price_relationship, r.event_price_impact, r.market_condition) for r in out] == [
        ("cold_high_price", "low_wind_high_price", "event_caused_spike", "volatile_high"),
        ("normal", "high_wind_low_price", "no_impact", "volatile_low"),
        ("normal", "normal", "no_impact", "stable")]
    assert out[0].report_hour == 5
