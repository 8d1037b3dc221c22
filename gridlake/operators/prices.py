"""Market price cleaning and enrichment (raw quotes -> silver prices)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions import rules
from gridlake.functions.columns import (drop_if_present, first_match, keep_latest, lower_trim,
                                        safe_div, synonym_map, utc_date, utc_hour)
from gridlake.functions.windows import chunk_by_rank, drop_halo, rows_frame

PRICE_KEYS = ["timestamp", "market_zone"]
ROLLING_ROWS = 24
LEGACY_COLUMNS = ["event_date", "source_system", "last_updated_ts", "_rescued_data", "region"]


def zone_country(zone: str | Column) -> Column:
    """Country of a bidding zone: its leading capital letters ('' when none)."""
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.regexp_extract(z, r"^([A-Z]+)", 1)


def clean_prices(df: DataFrame) -> DataFrame:
    """One row per (timestamp, market_zone), newest delivery first, then only
    non-NULL, non-negative prices. Adds ``is_price_outlier`` (price > 500)."""
    kept = keep_latest(df, PRICE_KEYS)
    kept = kept.where(F.col("price_eur_mwh").isNotNull() & (F.col("price_eur_mwh") >= 0))
    return kept.withColumn("is_price_outlier", F.col("price_eur_mwh") > 500)


def add_report_day(df: DataFrame) -> DataFrame:
    return df.withColumn("report_day", utc_date("timestamp"))


def normalize_market_type(df: DataFrame) -> DataFrame:
    return df.withColumn("market_type_normalized",
                         synonym_map(lower_trim("market_type"), rules.MARKET_TYPE_SYNONYMS, "unknown"))


def parse_zone(df: DataFrame) -> DataFrame:
    digits = F.regexp_extract(F.col("market_zone"), r"([0-9]+)$", 1)
    return df.withColumns({
        "region_normalized": zone_country("market_zone"),
        "zone_number": F.when(digits == "", F.lit(None)).otherwise(digits).try_cast("int"),
    })


def add_calendar(df: DataFrame) -> DataFrame:
    day = utc_date("timestamp")
    hour = utc_hour("timestamp")
    dow = F.dayofweek(day)
    return df.withColumns({
        "year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day), "hour": hour,
        "day_of_week": dow, "week_of_year": F.weekofyear(day),
        "is_weekend": dow.isin(1, 7),
        "hour_category": F.when(hour.between(7, 22), "peak").otherwise("off_peak"),
    })


def add_price_statistics(df: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Per zone, in timestamp order: change from the previous row and statistics
    over the current and up to 23 preceding rows (rows, not clock hours)."""
    kwargs = {} if chunk_rows is None else {"chunk_rows": chunk_rows}
    chunked = chunk_by_rank(df, ["market_zone"], ["timestamp"], "timestamp", ROLLING_ROWS - 1, **kwargs)
    prev = F.lag("price_eur_mwh").over(rows_frame(["market_zone"]))
    rolling = rows_frame(["market_zone"], ROLLING_ROWS - 1)
    out = chunked.withColumns({
        "price_change_hourly": F.col("price_eur_mwh") - prev,
        "price_change_pct": F.when(prev != 0, safe_div(F.col("price_eur_mwh") - prev, prev) * 100),
        "price_24h_avg": F.avg("price_eur_mwh").over(rolling),
        "price_24h_stddev": F.stddev_samp("price_eur_mwh").over(rolling),
    })
    out = out.withColumn("price_volatility_score",
                         F.when(F.col("price_24h_avg") != 0,
                                safe_div("price_24h_stddev", "price_24h_avg") * 100))
    return drop_halo(out)


def add_price_levels(df: DataFrame) -> DataFrame:
    price, avg24 = F.col("price_eur_mwh"), F.col("price_24h_avg")
    return df.withColumns({
        "price_per_volume": F.when(F.col("volume_mwh") > 0, safe_div(price, "volume_mwh")),
        "is_high_price": F.coalesce(price > avg24 * 1.25, F.lit(False)),
        "is_low_price": F.coalesce(price < avg24 * 0.75, F.lit(False)),
        "price_category": first_match([(price < 20, "very_low"), (price < 50, "low"),
                                       (price < 100, "medium"), (price < 200, "high")], "very_high"),
    })


def add_audit_columns(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    rescued = F.col("_rescued_data").isNotNull() if "_rescued_data" in df.columns else F.lit(False)
    return df.withColumns({
        "silver_processing_timestamp": processed_at if processed_at is not None else F.current_timestamp(),
        "data_source": F.lit("bronze_market_prices"),
        "silver_version": F.lit("v2.0"),
        "data_quality_score": first_match([(F.col("is_price_outlier"), 0.7), (rescued, 0.5),
                                           (F.col("volume_mwh").isNull(), 0.8)], 1.0),
    })


def silver_prices(raw: DataFrame, processed_at: Column | None = None, rolling: bool = True) -> DataFrame:
    """Raw quotes -> silver price table.

    ``rolling=False`` leaves out the per-zone change and 24-row statistics (and
    the levels that read them), for consumers that do not use them."""
    df = (clean_prices(raw)
          .transform(add_report_day)
          .transform(normalize_market_type)
          .transform(parse_zone)
          .transform(add_calendar))
    if rolling:
        df = df.transform(add_price_statistics).transform(add_price_levels)
    df = df.transform(lambda d: add_audit_columns(d, processed_at))
    return drop_if_present(df, LEGACY_COLUMNS)
