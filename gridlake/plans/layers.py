"""Building blocks shared by the jobs: each cleaned or silver layer as a lazy DataFrame.

Every function takes the folder that holds the raw tables and returns a plan;
nothing is computed until a job writes or returns it. Jobs that need only a
few columns of a layer get them pruned down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import rules
from gridlake.functions.columns import synonym_map
from gridlake.operators import assets as asset_ops
from gridlake.operators import events as event_ops
from gridlake.operators import operations as ops_ops
from gridlake.operators import prices as price_ops
from gridlake.operators import weather as weather_ops
from gridlake.sources import raw


def cleaned_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, valid prices with ``region`` = country letters of the zone."""
    df = price_ops.clean_prices(raw.load(spark, data_dir, "market_prices"))
    return df.withColumn("region", price_ops.zone_country("market_zone"))


def cleaned_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, valid observations with ``country`` from the city name."""
    df = weather_ops.clean_weather(raw.load(spark, data_dir, "weather_readings"))
    return df.withColumn("country", weather_ops.weather_country("region"))


def cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_ops.clean_events(raw.load(spark, data_dir, "grid_events"))


def silver_prices(spark: SparkSession, data_dir: str, processed_at: Column | None = None,
                  rolling: bool = True) -> DataFrame:
    return price_ops.silver_prices(raw.load(spark, data_dir, "market_prices"), processed_at, rolling)


def silver_weather(spark: SparkSession, data_dir: str, processed_at: Column | None = None,
                   rolling: bool = True) -> DataFrame:
    return weather_ops.silver_weather(raw.load(spark, data_dir, "weather_readings"), processed_at, rolling)


def silver_events(spark: SparkSession, data_dir: str, processed_at: Column | None = None,
                  history: bool = True) -> DataFrame:
    return event_ops.silver_events(raw.load(spark, data_dir, "grid_events"), processed_at, history)


def silver_assets(spark: SparkSession, data_dir: str, as_of_year: int = rules.DEFAULT_AS_OF_YEAR,
                  processed_at: Column | None = None) -> DataFrame:
    return asset_ops.silver_assets(raw.load(spark, data_dir, "substations"),
                                   raw.load(spark, data_dir, "grid_regions"), as_of_year, processed_at)


def operations(spark: SparkSession, data_dir: str, as_of_year: int = rules.DEFAULT_AS_OF_YEAR,
               processed_at: Column | None = None, full: bool = False) -> DataFrame:
    """The operations table: every cleaned incident with a known substation.

    Reports read the incident's own fields and quality score, the asset's
    classes and region details, and the operations metrics. By default only
    those are built (same rows and values, fewer derived columns);
    ``full=True`` gives every column of the stored silver operations table."""
    if full:
        return ops_ops.silver_operations(silver_events(spark, data_dir, processed_at),
                                         silver_assets(spark, data_dir, as_of_year, processed_at))
    events = event_ops.add_quality_score(cleaned_events(spark, data_dir))
    assets = (asset_ops.clean_substations(raw.load(spark, data_dir, "substations"))
              .transform(asset_ops.add_country)
              .transform(lambda d: asset_ops.add_classes(d, as_of_year))
              .transform(lambda d: asset_ops.add_region_details(d, raw.load(spark, data_dir, "grid_regions"))))
    return ops_ops.silver_operations(events, assets)


def insight_country(region_name: str | Column) -> Column:
    """Country of an asset city as the insight jobs map it (six cities; else NULL)."""
    r = F.col(region_name) if isinstance(region_name, str) else region_name
    return synonym_map(r, rules.INSIGHT_CITY_COUNTRY, F.lit(None).cast("string"))
