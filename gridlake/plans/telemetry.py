"""Telemetry jobs: daily electrical measures per substation from meter readings.

Readings delivered twice carry the same ``reading_id``; each job first drops
those copies (one shuffle on ``reading_id``, which is spread evenly even when a
substation is hot), then aggregates per (substation, day) with partial
aggregation, so a busy substation is combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import electrical as el
from gridlake.functions.columns import utc_date, utc_hour_start
from gridlake.sources import raw

C = F.col


def unique_readings(telemetry: DataFrame) -> DataFrame:
    """One row per reading_id (copies of a reading are identical).

    The same as ``dropDuplicates``, but Spark can reuse what follows in two branches of a plan."""
    rest = [F.first(c).alias(c) for c in telemetry.columns if c != "reading_id"]
    return telemetry.groupBy("reading_id").agg(*rest).select(telemetry.columns)


def _daily(df: DataFrame, *extra) -> list:
    return [C("substation_id"), utc_date("timestamp").alias("reading_day"), *extra]


def telemetry_line_loss(readings: DataFrame) -> DataFrame:
    loss = el.line_loss_kw("current_a", "resistance_ohm")
    return readings.withColumn("__loss", loss).groupBy(*_daily(readings)).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("__loss").alias("avg_loss_kw"), F.max("__loss").alias("peak_loss_kw"))


def telemetry_apparent_power(readings: DataFrame) -> DataFrame:
    s = C("voltage_kv") * 1000 * C("current_a") / 1_000_000
    return readings.groupBy(*_daily(readings)).agg(F.count(F.lit(1)).alias("readings"),
                                                   F.max(s).alias("peak_apparent_mva"))


def telemetry_power_factor(readings: DataFrame) -> DataFrame:
    pf = el.power_factor("active_power_mw", el.apparent_power_mva("voltage_kv", "current_a"))
    return readings.withColumn("__pf", pf).groupBy(*_daily(readings)).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("__pf").alias("avg_power_factor"),
        F.min("__pf").alias("min_power_factor"))


def telemetry_voltage_class(readings: DataFrame) -> DataFrame:
    return readings.groupBy(el.voltage_class("voltage_kv").alias("voltage_class")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("substation_id").alias("substations"))


def telemetry_frequency_deviation(readings: DataFrame) -> DataFrame:
    dev = el.frequency_deviation("frequency_hz")
    return readings.withColumn("__dev", dev).groupBy(utc_hour_start("timestamp").alias("reading_hour")).agg(
        F.count("__dev").alias("readings"), F.avg("__dev").alias("avg_deviation_hz"),
        F.min("__dev").alias("min_deviation_hz"), F.max("__dev").alias("max_deviation_hz"))


def telemetry_frequency_alarms(readings: DataFrame) -> DataFrame:
    alarm = F.coalesce(el.frequency_alarm("frequency_hz"), F.lit(0))
    agg = readings.groupBy(*_daily(readings)).agg(F.count(F.lit(1)).alias("readings"),
                                                  F.sum(alarm).cast("bigint").alias("alarms"))
    return agg.withColumn("alarm_pct", C("alarms") / C("readings") * 100)


def telemetry_load_factor(readings: DataFrame) -> DataFrame:
    agg = readings.groupBy(*_daily(readings)).agg(F.avg("active_power_mw").alias("avg_load_mw"),
                                                  F.max("active_power_mw").alias("peak_load_mw"))
    return agg.withColumn("load_factor", el.load_factor("avg_load_mw", "peak_load_mw"))


def telemetry_stability(readings: DataFrame) -> DataFrame:
    status = el.grid_stability("frequency_hz", "voltage_kv", "nominal_voltage_kv")
    return readings.groupBy(*_daily(readings, status.alias("status"))).agg(F.count(F.lit(1)).alias("readings"))


def fault_distance(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Distance from each reported fault to every surveyed position of its substation.

    Sites are first reduced to distinct (substation, lat, lon); the join is an
    equi-join on substation_id, so each reading meets only its own sites."""
    faults = readings.where(C("fault_lat").isNotNull() & C("fault_lon").isNotNull()).select(
        "reading_id", "substation_id", "timestamp", "fault_lat", "fault_lon")
    site_rows = sites.select("substation_id", C("lat").alias("site_lat"), C("lon").alias("site_lon")).distinct()
    joined = faults.join(site_rows, on="substation_id", how="inner")
    return joined.select("reading_id", "substation_id", "timestamp", "fault_lat", "fault_lon", "site_lat",
                         "site_lon", el.haversine_km("fault_lat", "fault_lon", "site_lat", "site_lon")
                         .alias("distance_km"))


ENRICH_QUERY = """
SELECT reading_id, substation_id, `timestamp`,
  line_loss_kw(current_a, resistance_ohm) AS loss_kw,
  apparent_power_mva(voltage_kv, current_a) AS apparent_mva,
  power_factor(active_power_mw, apparent_power_mva(voltage_kv, current_a)) AS power_factor,
  voltage_class(voltage_kv) AS voltage_class,
  frequency_deviation(frequency_hz) AS frequency_deviation_hz,
  frequency_alarm(frequency_hz) AS frequency_alarm,
  grid_stability(frequency_hz, voltage_kv, nominal_voltage_kv) AS stability
FROM {view}"""


def telemetry_enrich_sql(spark: SparkSession, readings: DataFrame, view: str = "telemetry_readings") -> DataFrame:
    """Enrich every reading through the SQL-callable formulas in one SQL query."""
    el.register_sql_functions(spark)
    readings.createOrReplaceTempView(view)
    return spark.sql(ENRICH_QUERY.format(view=view))


# --- Jobs: raw tables folder -> report -----------------------------------------

def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_readings(raw.load(spark, data_dir, "telemetry"))


def telemetry_line_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean and peak line loss per substation."""
    return telemetry_line_loss(_readings(spark, data_dir))


def telemetry_apparent_power_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily peak apparent power per substation."""
    return telemetry_apparent_power(_readings(spark, data_dir))


def telemetry_power_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean and minimum power factor per substation."""
    return telemetry_power_factor(_readings(spark, data_dir))


def telemetry_voltage_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and substations per measured-voltage class."""
    return telemetry_voltage_class(_readings(spark, data_dir))


def telemetry_frequency_deviation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly frequency deviation from 50 Hz."""
    return telemetry_frequency_deviation(_readings(spark, data_dir))


def telemetry_frequency_alarms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency alarms per substation and day."""
    return telemetry_frequency_alarms(_readings(spark, data_dir))


def telemetry_load_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily load factor per substation."""
    return telemetry_load_factor(_readings(spark, data_dir))


def telemetry_stability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per stability status, substation and day."""
    return telemetry_stability(_readings(spark, data_dir))


def fault_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each reported fault from its substation's surveyed sites."""
    return fault_distance(_readings(spark, data_dir), raw.load(spark, data_dir, "substation_sites"))


def telemetry_enrich_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading enriched with all electrical measures through SQL functions."""
    return telemetry_enrich_sql(spark, _readings(spark, data_dir))
