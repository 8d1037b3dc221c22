"""Share of each month in which substations were in service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.columns import MICROS_PER_DAY, utc_date
from gridlake.functions.lineage import materialize
from gridlake.operators.assets import normalized_substation_id

MICROS_PER_MINUTE = 60_000_000


def merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Join the spans (``begin``, ``end``) of a key that overlap or touch."""
    ordered = Window.partitionBy(*keys).orderBy("begin", "end")
    apart = F.col("begin") > F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("long"))
            .withColumn("part", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "part").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("part"))


def substation_availability(interruptions: DataFrame, assets: DataFrame) -> DataFrame:
    """Outages, minutes out of service and availability of every asset in every month, from the first
    to the last in which an interruption began.

    Interruptions are cut at midnight and merged within each day. Only what is left of a day, at most
    one outage a minute, is merged within the month, so a substation with very many incidents is spread over tasks."""
    begin = F.unix_micros("timestamp")
    spans = materialize(
        interruptions.select(normalized_substation_id("substation_id").alias("substation_id"), utc_date("timestamp").alias("began"),
                             begin.alias("begin"), (begin + F.col("duration_minutes").cast("long") * MICROS_PER_MINUTE).alias("end"))
        .join(assets.select("substation_id"), "substation_id"))
    day = F.explode(F.sequence(F.floor(F.col("begin") / MICROS_PER_DAY), F.floor((F.col("end") - 1) / MICROS_PER_DAY)))
    daily = spans.select("substation_id", "begin", "end", day.alias("day")).select(
        "substation_id", "day", F.greatest("begin", F.col("day") * MICROS_PER_DAY).alias("begin"),
        F.least("end", (F.col("day") + 1) * MICROS_PER_DAY).alias("end"))
    month = F.trunc(F.date_from_unix_date(F.col("day").cast("int")), "month")
    monthly = merge_spans(merge_spans(daily, ["substation_id", "day"]).withColumn("month", month).drop("day"), ["substation_id", "month"])
    minutes = (F.col("end") - F.col("begin")) / MICROS_PER_MINUTE
    out = monthly.groupBy("substation_id", "month").agg(
        F.count("*").alias("outages"), F.sum(minutes).alias("outage_minutes"), F.max(minutes).alias("longest_outage_minutes"))
    first, last = (spans.agg(F.trunc(end("began"), "month")).scalar() for end in (F.min, F.max))
    months = assets.select("substation_id", first.alias("first"), last.alias("last")).select(
        "substation_id", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    length = F.date_diff(F.add_months("month", 1), "month") * 1440
    return (months.join(out, ["substation_id", "month"], "left").fillna(0, ["outages", "outage_minutes", "longest_outage_minutes"])
            .withColumn("availability_pct", F.greatest(100 * (1 - F.col("outage_minutes") / length), F.lit(0.0))))
