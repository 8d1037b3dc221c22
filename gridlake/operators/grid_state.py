"""The electrical state of a substation when an incident began: an as-of join of two event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.electrical import grid_stability
from gridlake.operators.assets import normalized_substation_id

HOUR_MICROS = 3_600_000_000
# Time that one task looks at for one substation.
CHUNK_MICROS = 24 * HOUR_MICROS


def _timeline(incidents: DataFrame, readings: DataFrame, chunk_micros: int) -> DataFrame:
    """Incidents and readings, each in the partition of its substation and chunk of time. Readings
    of a chunk's last hour also stand in the next chunk."""
    place = {"substation": normalized_substation_id("substation_id"), "micros": F.unix_micros("timestamp")}
    chunk = F.floor(F.col("micros") / chunk_micros)
    nearby = F.array(chunk, F.floor((F.col("micros") + HOUR_MICROS - 1) / chunk_micros))
    measured = readings.withColumns(place).where("substation IS NOT NULL AND micros IS NOT NULL").select(
        "substation", F.explode(F.array_distinct(nearby)).alias("chunk"), "micros", "reading_id", "voltage_kv", "nominal_voltage_kv", "frequency_hz")
    happened = incidents.withColumns(place).where("substation IS NOT NULL").select(
        "substation", chunk.alias("chunk"), "micros", F.struct("event_id", "timestamp", "substation_id").alias("incident"))
    # What a reading says about the grid is worked out after this shuffle, which so carries narrow rows.
    rows = measured.unionByName(happened, allowMissingColumns=True).repartition("substation", "chunk")
    reading = F.struct("micros", "reading_id", "voltage_kv", "frequency_hz",
                       grid_stability("frequency_hz", "voltage_kv", "nominal_voltage_kv").alias("grid_state"))
    return rows.select("substation", "chunk", "micros", "incident", F.when(F.col("incident").isNull(), reading).alias("reading"))


def incident_grid_state(incidents: DataFrame, readings: DataFrame, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """For each incident, its substation's latest reading up to that time, and the readings of the hour before.

    Substation ids match after trimming, ignoring case. Of readings at one time, the largest
    ``reading_id`` counts; readings are taken as given, so drop repeated ones first. Incidents
    without a substation or an earlier reading have NULL there, and counts of 0.

    Rows are cut into chunks of time, so a busy substation is spread over tasks. Running totals
    answer both questions within a chunk in one pass. The last reading before a chunk is carried
    into it from a small table with one row per substation and chunk. Both are made from the same
    shuffled rows, and only chunks with incidents get a reading carried into them."""
    known = F.col("substation_id").isNotNull()
    rows = _timeline(incidents, readings, chunk_micros)
    by_chunk = Window.partitionBy("substation", "chunk").orderBy("micros")
    so_far, hour_ago = by_chunk.rangeBetween(Window.unboundedPreceding, 0), by_chunk.rangeBetween(Window.unboundedPreceding, -HOUR_MICROS)
    unstable = F.count_if(F.col("reading.grid_state").isin("warning", "critical"))

    def last_hour(total):
        return total.over(so_far) - F.coalesce(total.over(hour_ago), F.lit(0))

    placed = rows.withColumns({"latest": F.max("reading").over(so_far), "readings_1h": last_hour(F.count("reading")),
                               "unstable_readings_1h": last_hour(unstable)}).where("incident IS NOT NULL")
    earlier = Window.partitionBy("substation").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("substation", "chunk").agg(F.max("reading").alias("last"), F.count("incident").alias("incidents"))
               .withColumn("carried", F.max("last").over(earlier)).where("incidents > 0").select("substation", "chunk", "carried"))
    found = placed.join(carried, ["substation", "chunk"], "left").withColumn("state", F.coalesce("latest", "carried"))
    elapsed = (F.col("micros") - F.col("state.micros")) / 1_000_000
    result = found.select("incident.*", "state.reading_id", F.timestamp_micros("state.micros").alias("reading_ts"), elapsed.alias("seconds_since_reading"),
                          "state.voltage_kv", "state.frequency_hz", "state.grid_state", "readings_1h", "unstable_readings_1h")
    nowhere = incidents.where(~known).select("event_id", "timestamp", "substation_id", F.lit(0).cast("long").alias("readings_1h"),
                                             F.lit(0).cast("long").alias("unstable_readings_1h"))
    return result.unionByName(nowhere, allowMissingColumns=True)
