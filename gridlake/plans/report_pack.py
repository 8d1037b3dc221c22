"""The report pack: every operational and daily report, refreshed together and stored.

The operations table and the four daily tables are stored first. The reports read only these,
so raw feeds are cleaned once for all of them. Each run notes in the warehouse where its layers
lie. A later session, whose catalog may not know them, can then refresh the reports without feeds.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.plans import gold, gold_reports, operations_reports, pipeline
from gridlake.sources import raw
from gridlake.sources.tables import GOLD, SILVER, is_missing, table_folder, table_overwrite

LAYERS = {"operations": (pipeline.SILVER_TABLES["ops"], SILVER), "market": (gold.MARKET_TABLE, GOLD),
          "weather": (gold.WEATHER_TABLE, GOLD), "incidents": (gold.INCIDENT_TABLE, GOLD),
          "condition": (gold.CONDITION_TABLE, GOLD)}
FEEDS = ["market_prices", "weather_readings", "grid_events", "substations", "grid_regions"]

# The reports made from each layer.
REPORTS: dict[str, list[Callable[[DataFrame], DataFrame]]] = {
    "operations": [
        operations_reports.regional_performance, operations_reports.capacity_voltage_matrix,
        operations_reports.country_performance, operations_reports.asset_age_comparison,
        operations_reports.severity_profile, operations_reports.elevated_regions,
        operations_reports.region_attention_score, operations_reports.daily_operations_kpi,
        operations_reports.asset_reliability, operations_reports.regional_scorecard,
        operations_reports.region_risk_breakdown, operations_reports.worst_substations,
        operations_reports.incident_hour_profile, operations_reports.weekend_effect,
        operations_reports.high_risk_events, operations_reports.high_risk_assets,
        operations_reports.quality_tiers, operations_reports.top_impact_events],
    "market": [gold_reports.market_region_profile, gold_reports.top_price_days],
    "weather": [gold_reports.weather_region_profile, gold_reports.top_weather_risk_days],
    "incidents": [
        gold_reports.incident_region_profile, gold_reports.incident_band_profile, gold_reports.incident_period_kpis,
        gold_reports.customer_impact_trend, gold_reports.top_incident_days],
    "condition": [
        gold_reports.condition_distribution, gold_reports.regional_health_profile, gold_reports.country_ratings,
        gold_reports.alert_days, gold_reports.worst_health_days],
}
# Reports are small, so several are written at a time.
WRITERS = 8


def _notes_folder(spark: SparkSession) -> str:
    return f"{str(spark.conf.get('spark.sql.warehouse.dir')).rstrip('/')}/report_layers"


def store_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build and store the layers that the reports read, and note their folders."""
    for feed in FEEDS:
        raw.load(spark, data_dir, feed)  # a missing feed shows here, before anything is replaced
    operations = pipeline.silver_operations(spark, data_dir)
    market = gold.gold_market_daily(spark, data_dir)
    weather = gold.gold_weather_daily(spark, data_dir)
    incidents = table_overwrite(gold.incident_daily(spark.table(f"{SILVER}.{pipeline.SILVER_TABLES['events']}")),
                                gold.INCIDENT_TABLE, GOLD)
    condition = table_overwrite(gold.regional_condition(market, weather, incidents), gold.CONDITION_TABLE, GOLD)
    folders = {layer: table_folder(spark, *table) for layer, table in LAYERS.items()}
    # One row holds all folders, so a reader never sees half a refresh.
    (spark.createDataFrame([(data_dir, folders)], "source string, folders map<string,string>")
     .withColumn("stored_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_notes_folder(spark)))
    return {"operations": operations, "market": market, "weather": weather, "incidents": incidents, "condition": condition}


def stored_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame] | None:
    """The layers last stored from ``data_dir`` by any session; None if there are none."""
    try:
        notes = spark.read.parquet(_notes_folder(spark))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    newest = notes.where(F.col("source") == data_dir).agg(F.max_by("folders", "stored_at")).first()[0]
    return newest and {layer: spark.read.parquet(folder) for layer, folder in newest.items()}


def refresh_reports(layers: dict[str, DataFrame]) -> DataFrame:
    """Make every report from the layers and store each as table ``report_NAME``, replacing
    an earlier one. Returns report_name, row_count and column_count of each."""
    def store(job: tuple[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
        layer, report = job
        name = report.__name__
        stored = table_overwrite(report(layers[layer]), f"report_{name}", GOLD)
        return stored.agg(F.lit(name).alias("report_name"), F.count("*").alias("row_count"),
                          F.lit(len(stored.columns)).alias("column_count"))

    with ThreadPoolExecutor(WRITERS) as pool:
        written = list(pool.map(store, [(layer, report) for layer, reports in REPORTS.items() for report in reports]))
    return reduce(DataFrame.unionByName, written)


def stored_layer_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the layers and all reports over them. If a raw feed is gone, the reports are
    made from the layers last stored from the same folder."""
    try:
        layers = store_layers(spark, data_dir)
    except AnalysisException as error:
        layers = stored_layers(spark, data_dir) if is_missing(error) else None
        if layers is None:
            raise
    return refresh_reports(layers)
