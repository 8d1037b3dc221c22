"""Forecasts: good enough, and blind to what came later."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridlake.operators.forecasts import failure_risk, forecast_prices
from gridlake.plans import grid_questions, layers
from tests.conftest import data_root


def curve_area(rows, score):
    """The chance that a random substation with an incident scores above one without."""
    ordered = sorted(rows, key=lambda r: r[score])
    ranks, k = {}, 0
    while k < len(ordered):
        end = k
        while end < len(ordered) and ordered[end][score] == ordered[k][score]:
            end += 1
        ranks[ordered[k][score]] = (k + end + 1) / 2
        k = end
    hits = [ranks[r[score]] for r in rows if r.had_incident]
    return (sum(hits) - len(hits) * (len(hits) + 1) / 2) / (len(hits) * (len(rows) - len(hits)))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_price_forecasts_beat_the_last_price(spark, size):
    rows = grid_questions.price_forecast(spark, os.path.join(data_root(), size)).collect()
    both = [r for r in rows if r.naive_eur_mwh is not None]
    error = lambda column: sum(abs(r[column] - r.price_eur_mwh) for r in both)
    assert len(both) >= 500 and error("forecast_eur_mwh") <= 0.8 * error("naive_eur_mwh")
    assert len({(r.market_zone, r.timestamp) for r in rows}) == len(rows) and all(r.forecast_eur_mwh is not None for r in rows)


def test_later_prices_change_no_forecast(spark, dataset):
    prices = layers.cleaned_prices(spark, dataset[0]).select("market_zone", "region", "timestamp", "price_eur_mwh")
    day = F.lit("2024-03-28 00:00:00+00:00").cast("timestamp")
    changed = prices.withColumn("price_eur_mwh", F.when(F.col("timestamp") >= day, F.col("price_eur_mwh") * 3 + 1).otherwise(F.col("price_eur_mwh")))
    made = lambda df: {(r.market_zone, r.timestamp): (r.naive_eur_mwh, r.forecast_eur_mwh)
                       for r in forecast_prices(df).where(F.col("timestamp") < day + F.expr("INTERVAL 1 DAY")).collect()}
    assert made(prices) == made(changed) != {}


def test_naive_price_is_the_last_of_that_hour(spark, dataset):
    prices = layers.cleaned_prices(spark, dataset[0])
    history = [(r.market_zone, int(r.timestamp.timestamp()), r.price_eur_mwh) for r in prices.collect()]
    by_hour: dict[tuple, list] = {}
    for zone, time, price in sorted(history, key=lambda r: r[1]):
        by_hour.setdefault((zone, time // 3600 % 24), []).append((time, price))
    for r in forecast_prices(prices).collect():
        time = int(r.timestamp.timestamp())
        earlier = [p for t, p in by_hour[r.market_zone, time // 3600 % 24] if t < time // 86400 * 86400]
        assert r.naive_eur_mwh == (earlier[-1] if earlier else None)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_risk_is_calibrated_and_ranks_substations(spark, size):
    rows = grid_questions.substation_failure_risk(spark, os.path.join(data_root(), size)).collect()
    share = sum(r.had_incident for r in rows) / len(rows)
    assert len({r.substation_id for r in rows}) == len(rows) and all(0 <= r.risk <= 1 for r in rows)
    assert abs(sum(r.risk for r in rows) / len(rows) - share) < 0.15
    assert curve_area(rows, "risk") >= curve_area(rows, "incidents_before") - 0.03


def test_later_incidents_change_no_risk(spark, dataset):
    assets = spark.createDataFrame([("A", "high", "old"), ("B", "high", "old"), ("C", "low", "new")], "substation_id string, voltage_level string, asset_age_category string")
    incidents = layers.cleaned_events(spark, dataset[0]).select(F.lit(" a").alias("substation_id"), "timestamp")
    early = incidents.where("timestamp < '2024-03-18'")
    found = {r.substation_id: r for r in failure_risk(incidents, assets, "2024-03-18").collect()}
    assert {k: r.risk for k, r in found.items()} == {r.substation_id: r.risk for r in failure_risk(early, assets, "2024-03-18").collect()}
    assert found["A"].had_incident == 1 and found["A"].risk > found["B"].risk
    assert all(r.risk is not None for r in failure_risk(early.where("false"), assets, "2024-03-18").collect())
