"""Raw input tables: declared schemas and a loader that aligns files to them.

Each feed has one declared ``StructType``. The loader reads Parquet by name,
casts each declared column that exists with ``try_cast`` and adds absent
optional columns as typed NULLs, so downstream jobs never branch on which
columns a delivery happened to carry. Only the columns a job selects are read:
the projection reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MARKET_PRICES = _schema(
    ("timestamp", TimestampType()), ("market_zone", StringType()), ("price_eur_mwh", DoubleType()),
    ("market_type", StringType()), ("volume_mwh", DoubleType()), ("source_system", StringType()),
    ("last_updated_ts", TimestampType()), ("_rescued_data", StringType()))

WEATHER_READINGS = _schema(
    ("timestamp", TimestampType()), ("region", StringType()), ("temperature_celsius", DoubleType()),
    ("wind_speed_ms", DoubleType()), ("cloud_cover_percent", DoubleType()),
    ("precipitation_mm", DoubleType()), ("temperature_c", DoubleType()),
    ("wind_speed_kmh", DoubleType()), ("weather_alert_level", StringType()),
    ("solar_generation_potential", DoubleType()), ("source_system", StringType()),
    ("last_updated_ts", TimestampType()), ("_rescued_data", StringType()))

GRID_EVENTS = _schema(
    ("event_id", StringType()), ("timestamp", TimestampType()), ("event_type", StringType()),
    ("substation_id", StringType()), ("region", StringType()), ("duration_minutes", IntegerType()),
    ("affected_customers", IntegerType()), ("severity", StringType()),
    ("source_system", StringType()), ("last_updated_ts", TimestampType()),
    ("_rescued_data", StringType()))

SUBSTATIONS = _schema(
    ("substation_id", StringType()), ("substation_name", StringType()), ("region_code", StringType()),
    ("voltage_kv", IntegerType()), ("capacity_mva", IntegerType()),
    ("commissioned_year", IntegerType()))

SUBSTATION_SITES = _schema(("substation_id", StringType()), ("lat", DoubleType()), ("lon", DoubleType()))

TELEMETRY = _schema(
    ("reading_id", LongType()), ("timestamp", TimestampType()), ("substation_id", StringType()),
    ("voltage_kv", DoubleType()), ("nominal_voltage_kv", DoubleType()), ("current_a", DoubleType()),
    ("resistance_ohm", DoubleType()), ("active_power_mw", DoubleType()),
    ("frequency_hz", DoubleType()), ("fault_lat", DoubleType()), ("fault_lon", DoubleType()))

GRID_REGIONS = _schema(
    ("region_code", StringType()), ("region_name", StringType()), ("country", StringType()),
    ("population", IntegerType()), ("area_km2", IntegerType()))

MARKET_ZONES = _schema(
    ("zone_code", StringType()), ("zone_name", StringType()), ("country", StringType()),
    ("timezone", StringType()), ("primary_generation_type", StringType()))

SCHEMAS: dict[str, StructType] = {
    "market_prices": MARKET_PRICES,
    "weather_readings": WEATHER_READINGS,
    "grid_events": GRID_EVENTS,
    "substations": SUBSTATIONS,
    "substation_sites": SUBSTATION_SITES,
    "telemetry": TELEMETRY,
    "grid_regions": GRID_REGIONS,
    "market_zones": MARKET_ZONES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name: cast what exists, NULL what is absent."""
    present = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for field in schema.fields:
        name = "`" + field.name.replace("`", "``") + "`"
        kind = field.dataType.simpleString()
        if field.name not in present:
            exprs.append(f"CAST(NULL AS {kind}) AS {name}")
        elif present[field.name] != field.dataType:
            exprs.append(f"try_cast({name} AS {kind}) AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` as its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])


def load_as_delivered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with exactly the columns the files carry."""
    return spark.read.parquet(table_path(data_dir, name))
