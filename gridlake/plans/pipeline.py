"""Layer jobs and the full refresh: bronze -> silver -> gold -> views -> checks.

Every layer is written to its schema and read back before the next layer
uses it, so each stage starts from stored files (a lineage cut) and a failed
run can resume from the last stored layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import rules
from gridlake.functions.lineage import materialize
from gridlake.operators import assets as asset_ops
from gridlake.operators import events as event_ops
from gridlake.operators import integration as integ
from gridlake.operators import operations as ops_ops
from gridlake.operators import prices as price_ops
from gridlake.operators import weather as weather_ops
from gridlake.plans import gold, gold_reports, layers, quality, views
from gridlake.sources import raw
from gridlake.sources.tables import GOLD, REFERENCE, SILVER, load_reference_tables, table_overwrite
from gridlake.streaming import ingest

C = F.col

SILVER_TABLES = {"prices": "silver_market_prices", "weather": "silver_weather", "events": "silver_grid_events",
                 "assets": "silver_asset_reference", "ops": "silver_regional_operations_base"}


# --- Silver jobs --------------------------------------------------------------------

def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the silver price table."""
    return table_overwrite(layers.silver_prices(spark, data_dir), SILVER_TABLES["prices"], SILVER)


def silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the silver weather table."""
    return table_overwrite(layers.silver_weather(spark, data_dir), SILVER_TABLES["weather"], SILVER)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the silver incident table."""
    return table_overwrite(layers.silver_events(spark, data_dir), SILVER_TABLES["events"], SILVER)


def silver_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the silver asset table."""
    return table_overwrite(layers.silver_assets(spark, data_dir), SILVER_TABLES["assets"], SILVER)


def silver_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the operations table from stored silver incidents and assets."""
    events = silver_events(spark, data_dir)
    assets = silver_assets(spark, data_dir)
    return table_overwrite(ops_ops.silver_operations(events, assets), SILVER_TABLES["ops"], SILVER)


# --- Integration jobs ------------------------------------------------------------------

def _fact(spark: SparkSession, data_dir: str, rolling: bool = True) -> DataFrame:
    # The fact reads only base weather measures and incident scores, so the
    # weather rolling statistics and substation history are not built for it.
    return integ.integrated_fact(layers.silver_prices(spark, data_dir, rolling=rolling),
                                 layers.silver_weather(spark, data_dir, rolling=False),
                                 layers.silver_events(spark, data_dir, history=False))


def integrated_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly prices with same-hour country weather and incident activity."""
    return _fact(spark, data_dir)


def market_condition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly prices labelled with their weather and incident drivers."""
    return integ.market_condition_flags(_fact(spark, data_dir))


def integrated_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly fact rolled up per day, bidding zone and country."""
    return integ.integrated_daily_summary(_fact(spark, data_dir, rolling=False))


# --- Check suites ----------------------------------------------------------------------

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "value", "total", "pct", "status"]


def _as_report(df: DataFrame, check: str, value: str, total: str | None, pct: str | None,
               column: str | Column | None = None) -> DataFrame:
    col = column if isinstance(column, Column) else (C(column) if column else F.lit(None).cast("string"))
    return df.select(C("table_name"), F.lit(check).alias("check_name"), col.cast("string").alias("column_name"),
                     C(value).cast("double").alias("value"),
                     (C(total) if total else F.lit(None)).cast("bigint").alias("total"),
                     (C(pct) if pct else F.lit(None)).cast("double").alias("pct"), C("status"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _required_fields(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    row = df.agg(F.count(F.lit(1)).alias("__t"), *[F.count_if(C(c).isNull()).alias(f"__n{i}")
                                                  for i, c in enumerate(columns)])
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit("required_not_null").alias("check_name"),
                        F.lit(c).alias("column_name"), C(f"__n{i}").cast("double").alias("value"),
                        C("__t").alias("total"),
                        F.when(C("__t") == 0, 0.0).otherwise(C(f"__n{i}") / C("__t") * 100).alias("pct"),
                        F.when(C(f"__n{i}") == 0, "PASS").otherwise("FAIL").alias("status"))
               for i, c in enumerate(columns)]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


SILVER_RANGES = {
    "events": [quality.RangeRule("duration_minutes", 0, 1440, True),
               quality.RangeRule("affected_customers", 0, 1_000_000, True),
               quality.RangeRule("data_quality_score", 0, 100, False)],
    "assets": [quality.RangeRule("capacity_mva", 0, 2000, False), quality.RangeRule("asset_age_years", 0, 100, False),
               quality.RangeRule("region_population", 0, 10_000_000, False),
               quality.RangeRule("region_area_km2", 0, 500_000, False)],
    "prices": [quality.RangeRule("price_eur_mwh", 0, 500, False), quality.RangeRule("price_24h_avg", 0, 1000, False),
               quality.RangeRule("hour", 0, 23, False), quality.RangeRule("month", 1, 12, False)],
    "weather": [quality.RangeRule("temperature_c", -50, 60, False), quality.RangeRule("wind_speed_ms", 0, 100, True),
                quality.RangeRule("precipitation_mm", 0, 500, True),
                quality.RangeRule("cloud_cover_percent", 0, 100, True), quality.RangeRule("hour", 0, 23, False)],
    "ops": [quality.RangeRule("impact_intensity", 0, float("inf"), False),
            quality.RangeRule("duration_severity_score", 0, float("inf"), False),
            quality.RangeRule("duration_minutes", 0, float("inf"), False),
            quality.RangeRule("affected_customers", 0, float("inf"), False),
            quality.RangeRule("capacity_mva", 1e-9, float("inf"), False)],
}
SILVER_GRAINS = {"prices": ["timestamp", "market_zone"], "weather": ["timestamp", "region_original"],
                 "events": ["event_id", "timestamp"], "assets": ["substation_id"], "ops": ["event_id"]}
SILVER_REQUIRED = {
    "events": ["event_id", "timestamp", "substation_id", "severity_normalized", "event_type_normalized",
               "duration_minutes", "affected_customers", "severity_band"],
    "assets": ["substation_id", "region_code", "country_code", "voltage_level", "capacity_category",
               "asset_age_category"],
    "ops": ["event_id", "timestamp", "substation_id", "severity", "duration_minutes", "affected_customers",
            "capacity_mva", "region_name", "asset_age_category"],
    "prices": ["timestamp", "market_zone", "price_eur_mwh", "price_24h_avg"],
    "weather": ["timestamp", "region_normalized", "temperature_c", "wind_speed_ms"],
}


def silver_suite(tables: dict[str, DataFrame], as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Existence, NULLs, ranges, grain, references, schema and freshness over
    the silver tables, as one report of (table, check, column, value, total, pct, status)."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for key, df in tables.items():
        name = SILVER_TABLES[key]
        n = F.count(F.lit(1))
        parts.append(df.agg(F.lit(name).alias("table_name"), n.alias("value"), n.alias("total"),
                            F.when(n == 0, "EMPTY").otherwise("OK").alias("status"))
                     .transform(lambda d: _as_report(d, "table_status", "value", "total", None)))
        parts.append(_as_report(quality.null_report(df, name), "null_check", "value", "total", "pct", "column_name"))
        parts.append(_as_report(quality.range_report(df, name, SILVER_RANGES[key]), "range_check", "value", "total",
                                "pct", "column_name"))
        parts.append(_as_report(quality.grain_report(df, name, SILVER_GRAINS[key]), "grain_check", "surplus_rows",
                                "total_rows", None, F.array_join(C("key_columns"), ",")))
        parts.append(_required_fields(df, name, [c for c in SILVER_REQUIRED[key] if c in df.columns]))
        missing = [c for c in SILVER_REQUIRED[key] if c not in df.columns]
        parts.append(spark.createDataFrame([(name, "schema_contract", ",".join(missing) or None, float(len(missing)),
                                             len(SILVER_REQUIRED[key]), None, "PASS" if not missing else "FAIL")],
                                           "table_name string, check_name string, column_name string, value double, "
                                           "total bigint, pct double, status string"))
    for key in ("prices", "weather"):
        fresh = quality.freshness_report({SILVER_TABLES[key]: tables[key]}, as_of)
        parts.append(_as_report(fresh, "freshness", "age_hours", None, None, F.lit("timestamp")))
    assets_keys = tables["assets"].select(C("substation_id").alias("__parent")).distinct()
    event_keys = tables["events"].select(C("event_id").alias("__parent")).distinct()
    refs = [quality.referential_report(tables["events"], assets_keys, "events_to_assets"),
            quality.referential_report(tables["ops"], event_keys, "ops_to_events", key="event_id"),
            quality.referential_report(tables["ops"], assets_keys, "ops_to_assets")]
    for ref in refs:
        parts.append(_as_report(ref.withColumnRenamed("relation", "table_name"), "referential", "orphan_rows",
                                "child_rows", "match_pct"))
    return _union(parts).select(*REPORT_COLUMNS)


def gold_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """The gold checks: row counts, NULL and repeated grain keys, value ranges,
    allowed labels and the elevated-versus-critical rule, as one report."""
    keys = {"gold_market_daily": ["report_day", "region"], "gold_weather_daily": ["report_day", "region"],
            "gold_incident_daily": ["event_day", "region", "severity_band"],
            "gold_regional_condition": ["report_day", "region"]}
    inf = float("inf")
    ranges = {
        "gold_market_daily": [quality.RangeRule("avg_price_eur_mwh", 0, inf, True),
                              quality.RangeRule("total_volume_mwh", 0, inf, True),
                              quality.RangeRule("high_price_hours", 0, 24, True)],
        "gold_weather_daily": [quality.RangeRule("total_precipitation_mm", 0, inf, True),
                               quality.RangeRule("avg_cloud_cover_percent", 0, 100, True),
                               quality.RangeRule("weather_risk_score", 0, 9, True)],
        "gold_incident_daily": [quality.RangeRule("incident_count", 0, inf, True),
                                quality.RangeRule("total_duration_minutes", 0, inf, True),
                                quality.RangeRule("total_customers_affected", 0, inf, True)],
        "gold_regional_condition": [quality.RangeRule("health_score", 0, 100, True),
                                    quality.RangeRule("total_incident_count", 0, inf, True),
                                    quality.RangeRule("total_customers_affected", 0, inf, True)],
    }
    rc = gold_reports.dq_row_count(tables).select(
        "table_name", F.lit("row_count").alias("check_name"), F.lit(None).cast("string").alias("column_name"),
        C("row_count").cast("double").alias("value"), C("expected").alias("total"),
        F.lit(None).cast("double").alias("pct"), "status")
    parts = [rc]
    for name, df in tables.items():
        parts.append(_as_report(quality.null_report(df, name, keys[name]), "null_check", "value", "total", "pct",
                                "column_name"))
        parts.append(_as_report(quality.grain_report(df, name, keys[name]), "grain_check", "surplus_rows",
                                "total_rows", None, F.array_join(C("key_columns"), ",")))
        parts.append(_as_report(quality.range_report(df, name, ranges[name]), "range_check", "value", "total", "pct",
                                "column_name"))
    parts.append(_as_report(gold_reports.dq_allowed_values(tables), "allowed_values", "violations", "total", None,
                            "column_name"))
    cross = gold_reports.dq_cross_column(tables["gold_incident_daily"]).withColumn(
        "table_name", F.lit("gold_incident_daily"))
    parts.append(_as_report(cross, "elevated_ge_critical", "violations", "total", None))
    return _union(parts).select(*REPORT_COLUMNS)


def silver_layer(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All silver tables, each built once and stored for the checks that read it."""
    tables = {"prices": layers.silver_prices(spark, data_dir), "weather": layers.silver_weather(spark, data_dir),
              "events": layers.silver_events(spark, data_dir), "assets": layers.silver_assets(spark, data_dir)}
    tables = {name: materialize(table) for name, table in tables.items()}
    return tables | {"ops": materialize(ops_ops.silver_operations(tables["events"], tables["assets"]))}


def dq_silver_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver validation report over all silver tables."""
    return silver_suite(silver_layer(spark, data_dir))


def dq_gold_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold validation report over the four gold tables."""
    return gold_suite(gold_reports.gold_tables(spark, data_dir))


# --- Full refresh -------------------------------------------------------------------------

def refresh(spark: SparkSession, data_dir: str, as_of_year: int = rules.DEFAULT_AS_OF_YEAR,
            processed_at: Column | None = None) -> DataFrame:
    """Raw deliveries in ``data_dir`` -> reference and bronze tables -> silver ->
    gold -> views -> check reports. Returns one row per table or view written."""
    written: list[tuple[str, str, DataFrame]] = []

    ref = load_reference_tables(spark, data_dir, REFERENCE)
    written.append(("reference", "load_report", ref))

    bronze = {feed: ingest.ingest_feed_from_folder(spark, data_dir, feed) for feed in ingest.FEEDS}
    for feed, df in bronze.items():
        written.append(("bronze", ingest.FEEDS[feed][1], df))

    def conform(feed: str) -> DataFrame:
        return raw.conform(bronze[feed], raw.SCHEMAS[feed])

    s_prices = table_overwrite(price_ops.silver_prices(conform("market_prices"), processed_at),
                               SILVER_TABLES["prices"], SILVER)
    s_weather = table_overwrite(weather_ops.silver_weather(conform("weather_readings"), processed_at),
                                SILVER_TABLES["weather"], SILVER)
    s_events = table_overwrite(event_ops.silver_events(conform("grid_events"), processed_at),
                               SILVER_TABLES["events"], SILVER)
    substations = raw.conform(spark.table(f"{REFERENCE}.ref_substations"), raw.SUBSTATIONS)
    regions = raw.conform(spark.table(f"{REFERENCE}.ref_regions"), raw.GRID_REGIONS)
    s_assets = table_overwrite(asset_ops.silver_assets(substations, regions, as_of_year, processed_at),
                               SILVER_TABLES["assets"], SILVER)
    s_ops = table_overwrite(ops_ops.silver_operations(s_events, s_assets), SILVER_TABLES["ops"], SILVER)
    silver = {"prices": s_prices, "weather": s_weather, "events": s_events, "assets": s_assets, "ops": s_ops}
    written += [("silver", SILVER_TABLES[k], v) for k, v in silver.items()]

    m = table_overwrite(gold.market_daily(s_prices.withColumnRenamed("region_normalized", "region")),
                        gold.MARKET_TABLE, GOLD)
    w = table_overwrite(gold.weather_daily(s_weather.withColumn("country", C("region_normalized"))),
                        gold.WEATHER_TABLE, GOLD)
    i = table_overwrite(gold.incident_daily(s_events), gold.INCIDENT_TABLE, GOLD)
    c = table_overwrite(gold.regional_condition(m, w, i), gold.CONDITION_TABLE, GOLD)
    written += [("gold", gold.MARKET_TABLE, m), ("gold", gold.WEATHER_TABLE, w), ("gold", gold.INCIDENT_TABLE, i),
                ("gold", gold.CONDITION_TABLE, c)]
    for name, view in views.publish_views(spark, GOLD).items():
        written.append(("view", name, view))

    gold_tables = {"gold_market_daily": m, "gold_weather_daily": w, "gold_incident_daily": i,
                   "gold_regional_condition": c}
    written.append(("checks", "silver_validation_report",
                    table_overwrite(silver_suite(silver), "silver_validation_report", SILVER)))
    written.append(("checks", "gold_validation_report",
                    table_overwrite(gold_suite(gold_tables), "gold_validation_report", GOLD)))

    rows = [df.agg(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                   F.count(F.lit(1)).alias("row_count")) for layer, name, df in written]
    return _union(rows)


def grid_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole refresh and report what was written."""
    return refresh(spark, data_dir)
