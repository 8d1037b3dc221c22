"""When installed equipment is due for service and replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.columns import utc_date
from gridlake.operators.assets import normalized_substation_id


def service_plan(equipment: DataFrame, types: DataFrame, incidents: DataFrame, planned_on: str) -> DataFrame:
    """Next service, end of life and incidents since the last service of every unit, as of ``planned_on``.

    Incidents are counted per substation and day first, so a unit meets one list of days, not every
    incident of a busy substation. An incident sent with several times counts on its last day."""
    code = lambda c: F.upper(F.trim(c))
    last_days = (incidents.groupBy(normalized_substation_id("substation_id").alias("place"), "event_id")
                 .agg(F.max(utc_date("timestamp")).alias("day")).where("place IS NOT NULL"))
    days = (last_days.groupBy("place", "day").agg(F.count("*").alias("n"))
            .groupBy("place").agg(F.collect_list(F.struct("day", "n")).alias("days")))
    kinds = types.select(code("equipment_type_code").alias("code"), "equipment_type_name", "typical_lifespan_years", "maintenance_frequency_months")
    units = (equipment.dropDuplicates(["equipment_id"]).withColumns({
        "code": code("equipment_type_code"), "place": normalized_substation_id("substation_id"),
        "serviced": F.coalesce("last_service_on", "installed_on")})
        .join(kinds, "code", "left").join(days, "place", "left")
        .withColumn("next_service_on", F.add_months("serviced", F.col("maintenance_frequency_months")))
        .withColumn("end_of_life_on", F.add_months("installed_on", F.col("typical_lifespan_years") * 12)))
    plan = F.lit(planned_on).cast("date")
    overdue = F.date_diff(plan, "next_service_on")
    since = F.aggregate(F.filter("days", lambda d: d["day"] > F.col("serviced")), F.lit(0).cast("long"), lambda total, d: total + d["n"])
    return units.select(
        "equipment_id", "substation_id", "equipment_type_name", "next_service_on", F.when(overdue < 0, 0).otherwise(overdue).alias("days_overdue"),
        "end_of_life_on", (F.col("end_of_life_on") < plan).alias("past_lifespan"),
        F.when(F.col("serviced").isNotNull(), F.coalesce(since, F.lit(0))).alias("incidents_since_service"))
