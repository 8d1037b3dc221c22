"""Forecasts learned only from what was known before the time they are for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.columns import MICROS_PER_DAY, safe_div, utc_hour

FORECAST_DAYS = 7
# Days of history behind a zone's usual price of an hour, and behind that of its country.
ZONE_DAYS, COUNTRY_DAYS = 28, 7
MEDIAN_ACCURACY = 1000


def _day(timestamp: str) -> Column:
    return F.floor(F.unix_micros(timestamp) / MICROS_PER_DAY).cast("int")


def forecast_prices(prices: DataFrame) -> DataFrame:
    """Price of each hour of a zone's last seven days, as expected the evening before.

    ``prices`` are cleaned prices with their country in ``region``. The forecast is the mean of two
    medians for that hour of the day: of the zone over 28 days, and of its country over 7. Medians
    pass over the rare spikes that make yesterday's price a poor guide. Without either, the mean of
    all earlier prices stands in. ``naive_eur_mwh`` is the zone's latest earlier price of that hour.

    Every price is handed on to the few days that it helps to forecast, and added up there by Spark,
    so no history is gathered in one place."""
    rows = prices.select("market_zone", "region", "timestamp", "price_eur_mwh", _day("timestamp").alias("day"), utc_hour("timestamp").alias("hour"))
    last = rows.groupBy("market_zone", "region").agg(F.max("day").alias("last"))
    rows = rows.join(last, ["market_zone", "region"])
    later = rows.where("day < last").withColumn("target", F.explode(F.expr(f"sequence(greatest(day + 1, last - {FORECAST_DAYS - 1}), last)")))
    median = lambda price: F.percentile_approx(price, 0.5, MEDIAN_ACCURACY)
    by_zone = later.groupBy("market_zone", "hour", F.col("target").alias("day")).agg(
        F.max_by("price_eur_mwh", "timestamp").alias("naive_eur_mwh"),
        median(F.when(F.col("target") - F.col("day") <= ZONE_DAYS, F.col("price_eur_mwh"))).alias("zone_usual"))
    wanted = last.groupBy("region").agg((F.min("last") - FORECAST_DAYS + 1).alias("first"), F.max("last").alias("end"))
    by_country = (rows.select("region", "hour", "day", "price_eur_mwh").join(wanted, "region")
                  .where(f"day + {COUNTRY_DAYS} >= first AND day < end")
                  .withColumn("target", F.explode(F.expr(f"sequence(greatest(day + 1, first), day + {COUNTRY_DAYS})")))
                  .groupBy("region", "hour", F.col("target").alias("day")).agg(median("price_eur_mwh").alias("country_usual")))
    # One row per calendar day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = (rows.groupBy("day").agg(F.sum("price_eur_mwh").alias("total"), F.count("*").alias("prices"))
              .select("day", (F.sum("total").over(so_far) / F.sum("prices").over(so_far)).alias("market_mean")))
    usual = F.coalesce((F.col("zone_usual") + F.col("country_usual")) / 2, "zone_usual", "country_usual", "market_mean")
    return (rows.where(f"day > last - {FORECAST_DAYS}")
            .join(by_zone, ["market_zone", "hour", "day"], "left").join(by_country, ["region", "hour", "day"], "left").join(by_day, "day", "left")
            .select("market_zone", "timestamp", "price_eur_mwh", "naive_eur_mwh", usual.alias("forecast_eur_mwh")))


def failure_risk(incidents: DataFrame, assets: DataFrame, cutoff: str, days: int = 14) -> DataFrame:
    """Probability that a substation has an incident in the ``days`` from ``cutoff`` on, and whether it had one.

    ``assets`` need substation_id, voltage_level and asset_age_category. Incidents come to each
    substation at a rate of its own. Rates vary around the mean of substations of the same
    voltage and age by a gamma distribution, whose spread is taken from the counts: what they vary
    more than chance alone would make them. A substation's own history moves its rate away from that mean as far as
    it is long enough to tell. Incidents from the cutoff on decide ``had_incident`` only."""
    start = F.to_timestamp(F.lit(f"{cutoff} 00:00:00+00:00"))
    end = start + F.expr(f"INTERVAL {days} DAYS")
    time = F.col("timestamp")
    counts = (incidents.groupBy(F.upper(F.trim("substation_id")).alias("substation_id"))
              .agg(F.count_if(time < start).alias("incidents_before"), F.max(((time >= start) & (time < end)).cast("int")).alias("had_incident")))
    kind = ["voltage_level", "asset_age_category"]
    rows = (assets.select("substation_id", *kind).join(counts, "substation_id", "left")
            .fillna(0, subset=["incidents_before", "had_incident"]))
    # A history of no length tells nothing, so it counts as one day at least.
    history = incidents.where(time < start).agg(F.greatest(F.lit(1.0), (F.unix_micros(start) - F.min(F.unix_micros("timestamp"))) / MICROS_PER_DAY).alias("history"))
    n = F.col("incidents_before")
    groups = rows.groupBy(*kind).agg(F.avg(n).alias("mean"), F.var_samp(n).alias("variance"), F.count("*").alias("size"))
    spread = groups.agg(safe_div(F.sum(F.expr("(variance - mean) * (size - 1)")), F.sum(F.expr("mean * mean * (size - 1)"))).alias("spread"))
    known = rows.join(groups, kind).crossJoin(F.broadcast(history)).crossJoin(F.broadcast(spread))  # one row each
    # With spread s, the rate over the history is expected to be mean * (1 + s * n) / (1 + s * mean).
    s = F.greatest(F.coalesce("spread", F.lit(0.0)), F.lit(0.001))
    ahead = F.lit(float(days)) / F.coalesce("history", F.lit(float(days)))
    none = F.pow((1 + s * F.col("mean")) / (1 + s * F.col("mean") * (1 + ahead)), n + 1 / s)
    return known.select("substation_id", "incidents_before", (1 - none).alias("risk"), "had_incident")
