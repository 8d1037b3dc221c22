"""Trading between the day-ahead and the intraday market of one bidding zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.columns import lower_trim

MARKETS = {"day_ahead": ["day_ahead", "day-ahead", "da"], "intraday": ["intraday", "intra-day", "id"]}


def market_arbitrage(prices: DataFrame) -> DataFrame:
    """Per bidding zone, how far intraday prices lie from day-ahead prices, and what trading both would have earned.

    Takes raw quotes. Of several quotes for one hour, zone and market, the last delivered counts, of
    equal ones the lowest price. Both markets of an hour come from one aggregate, without a join."""
    quote = F.struct((-F.unix_micros("last_updated_ts")).alias("newest"), F.col("price_eur_mwh").alias("price"), F.col("volume_mwh").alias("volume"))
    market = lower_trim("market_type")
    hours = (prices.where("timestamp IS NOT NULL AND market_zone IS NOT NULL AND price_eur_mwh IS NOT NULL")
             .groupBy("timestamp", F.upper(F.trim("market_zone")).alias("market_zone"))
             .agg(*[F.min(F.when(market.isin(names), quote)).alias(name) for name, names in MARKETS.items()])
             .where("day_ahead IS NOT NULL AND intraday IS NOT NULL")
             .selectExpr("market_zone", "intraday.price - day_ahead.price AS spread",
                         "IF(intraday.volume IS NULL OR day_ahead.volume IS NULL, 0, least(intraday.volume, day_ahead.volume)) AS volume"))
    return hours.groupBy("market_zone").agg(
        F.count("*").alias("paired_hours"), F.avg("spread").alias("avg_spread"), F.avg(F.abs("spread")).alias("avg_abs_spread"),
        F.count_if(F.col("spread") > 0).alias("intraday_higher_hours"), F.sum(F.abs("spread") * F.col("volume")).alias("tradable_gain_eur"))
