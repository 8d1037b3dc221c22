"""Operational reports over the operations table (incidents joined to their
substation): regional and asset profiles, scorecards and ranked lists.

Each report is one ``groupBy`` with partial aggregation, so a substation that
carries a large share of incidents is pre-aggregated in every task before the
shuffle. "Critical" means the raw severity exactly ``critical`` as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.columns import first_match, round_half_up, safe_div, utc_date, utc_hour
from gridlake.functions.ranking import global_rank, top_k
from gridlake.plans import layers

C = F.col


def _rows():
    return F.count(F.lit(1))


def _critical():
    return F.count_if(C("severity") == "critical")


def _high_risk():
    return F.count_if(C("high_risk_event"))


def _asc(cols):
    return [C(c).asc_nulls_first() for c in cols]


def high_risk_assets(ops: DataFrame, k: int = 10) -> DataFrame:
    keys = ["substation_id", "substation_name", "country_name", "capacity_mva", "asset_age_years",
            "asset_age_category"]
    agg = (ops.where(C("high_risk_event") & C("high_capacity_asset")).groupBy(*keys).agg(
        _rows().alias("critical_events"), F.sum("affected_customers").alias("total_customers_impacted"),
        F.avg("duration_minutes").alias("avg_duration"),
        F.max("duration_severity_score").alias("max_severity_score")))
    return top_k(agg, [C("critical_events").desc(), *_asc(keys)], k).drop("rank")


def regional_performance(ops: DataFrame) -> DataFrame:
    return ops.groupBy("country_code", "country_name", "region_name").agg(
        _rows().alias("total_events"), F.count_distinct("substation_id").alias("affected_substations"),
        F.avg("duration_minutes").alias("avg_event_duration"),
        F.sum("affected_customers").alias("total_customer_impact"),
        F.avg("population_impact_rate").alias("avg_population_impact_rate"),
        _critical().alias("critical_events"), F.avg("impact_intensity").alias("avg_impact_intensity"))


def capacity_voltage_matrix(ops: DataFrame) -> DataFrame:
    return ops.groupBy("capacity_category", "voltage_level").agg(
        _rows().alias("event_count"), F.count_distinct("substation_id").alias("unique_assets"),
        F.avg("duration_minutes").alias("avg_duration"),
        F.avg("affected_customers").alias("avg_customers_affected"),
        F.avg("impact_intensity").alias("avg_impact_intensity"),
        F.count_if(C("event_type") == "equipment_failure").alias("equipment_failures"),
        F.count_if(C("event_type") == "unplanned_outage").alias("unplanned_outages"))


def quality_tiers(ops: DataFrame) -> DataFrame:
    """Rows per quality tier. The cut points 9 and 7 are applied to the 0-100
    completeness score as they stand, so nearly every row is High."""
    s = C("data_quality_score")
    tier = first_match([(s >= 9, "High (>=0.9)"), (s >= 7, "Medium (0.7-0.9)")], "Low (<0.7)")
    return ops.groupBy(tier.alias("quality_tier")).agg(
        _rows().alias("event_count"), round_half_up(F.avg(s), 1).alias("avg_score"))


def country_performance(ops: DataFrame) -> DataFrame:
    return ops.groupBy("country_name").agg(
        _rows().alias("event_count"), F.count_distinct("substation_id").alias("affected_substations"),
        F.sum("affected_customers").alias("total_customers_affected"),
        round_half_up(F.avg("duration_minutes"), 1).alias("avg_duration_min"),
        round_half_up(F.avg("population_impact_rate"), 1).alias("avg_population_impact_rate"))


def asset_age_comparison(ops: DataFrame) -> DataFrame:
    cat = C("asset_age_category")
    group = F.when(cat.isin("aging", "mature"), "Aging/Mature").otherwise("New/Moderate")
    return ops.where(cat.isNotNull()).groupBy(group.alias("asset_group")).agg(
        _rows().alias("event_count"), round_half_up(F.avg("duration_minutes"), 1).alias("avg_duration_min"),
        round_half_up(F.avg("affected_customers"), 0).alias("avg_affected_customers"),
        _critical().alias("critical_events"))


def severity_profile(ops: DataFrame) -> DataFrame:
    return ops.groupBy("severity").agg(
        _rows().alias("event_count"), round_half_up(F.avg("duration_minutes"), 1).alias("avg_duration_min"),
        round_half_up(F.avg("affected_customers"), 0).alias("avg_affected_customers"),
        round_half_up(F.avg("impact_intensity"), 2).alias("avg_impact_intensity"))


def elevated_regions(ops: DataFrame) -> DataFrame:
    return ops.groupBy("region_name", "country_name").agg(
        _rows().alias("total_incidents"), F.count_distinct("substation_id").alias("affected_substations"),
        F.sum("affected_customers").alias("total_customers_impacted"),
        round_half_up(F.avg("duration_minutes"), 1).alias("avg_duration_min"),
        round_half_up(F.avg("population_impact_rate"), 1).alias("avg_population_impact"),
        _critical().alias("critical_incidents"), _high_risk().alias("high_risk_events"),
        round_half_up(F.avg("impact_intensity"), 2).alias("avg_impact_intensity"))


def region_attention_score(ops: DataFrame) -> DataFrame:
    aging = C("asset_age_category").isin("aging", "mature")
    agg = ops.groupBy("region_name", "country_name").agg(
        _rows().alias("total_incidents"), F.sum("affected_customers").alias("total_customers_impacted"),
        round_half_up(F.avg("duration_minutes"), 1).alias("avg_restoration_time"),
        F.avg("population_impact_rate").alias("__rate"), _high_risk().alias("high_risk_events"),
        F.count_distinct(F.when(aging, C("substation_id"))).alias("aging_substations"))
    score = (C("total_incidents") + C("__rate") / 100 + 2 * C("high_risk_events")
             + 1.5 * C("aging_substations"))
    return agg.select("region_name", "country_name", "total_incidents", "total_customers_impacted",
                      "avg_restoration_time", round_half_up("__rate", 1).alias("avg_pop_impact_rate"),
                      "high_risk_events", "aging_substations",
                      round_half_up(score, 2).alias("composite_risk_score"))


def daily_operations_kpi(ops: DataFrame) -> DataFrame:
    return ops.groupBy(utc_date("timestamp").alias("operational_date"), "country_name").agg(
        F.count_distinct("event_id").alias("daily_incidents"),
        F.count_distinct("substation_id").alias("affected_assets"),
        F.sum("affected_customers").alias("total_customers_affected"),
        round_half_up(F.avg("duration_minutes"), 1).alias("avg_restoration_min"),
        _critical().alias("critical_count"), F.count_if(C("severity") == "major").alias("major_count"),
        F.count_if(C("severity") == "moderate").alias("moderate_count"), _high_risk().alias("high_risk_count"),
        round_half_up(F.avg("impact_intensity"), 2).alias("avg_impact_intensity"))


def asset_reliability(ops: DataFrame) -> DataFrame:
    keys = ["substation_id", "region_name", "country_name", "capacity_mva", "voltage_level",
            "asset_age_years", "asset_age_category"]
    agg = ops.groupBy(*keys).agg(
        _rows().alias("incident_count"), F.sum("affected_customers").alias("total_customers_impacted"),
        round_half_up(F.avg("duration_minutes"), 1).alias("avg_outage_duration"),
        F.avg("impact_intensity").alias("__intensity"), _critical().alias("critical_incidents"),
        F.max(C("high_risk_event").cast("int")).alias("has_high_risk_event"))
    return agg.select(*keys, "incident_count", "total_customers_impacted", "avg_outage_duration",
                      round_half_up("__intensity", 2).alias("avg_impact_intensity"), "critical_incidents",
                      "has_high_risk_event",
                      round_half_up(safe_div(F.lit(100.0), 1 + C("incident_count") + C("__intensity")), 2)
                      .alias("reliability_score"))


def regional_scorecard(ops: DataFrame) -> DataFrame:
    agg = ops.groupBy("region_name", "country_name").agg(
        _rows().alias("total_incidents"), F.sum("affected_customers").alias("total_customers_affected"),
        round_half_up(F.avg("duration_minutes"), 1).alias("avg_duration_min"),
        F.avg("population_impact_rate").alias("__rate"),
        F.count_distinct("substation_id").alias("total_substations"),
        _critical().alias("critical_incidents"), _high_risk().alias("high_risk_events"))
    n, p = C("total_incidents"), C("__rate")
    grade = first_match([((n >= 5) & (p > 500), "D - Critical Attention"),
                         ((n >= 3) & (p > 300), "C - Needs Improvement"),
                         (F.coalesce(n >= 2, F.lit(False)) | F.coalesce(p > 200, F.lit(False)),
                          "B - Monitor Closely")], "A - Good Performance")
    return agg.select("region_name", "country_name", "total_incidents", "total_customers_affected",
                      "avg_duration_min", round_half_up("__rate", 1).alias("avg_pop_impact_rate"),
                      "total_substations", "critical_incidents", "high_risk_events",
                      grade.alias("performance_grade"))


def high_risk_events(ops: DataFrame) -> DataFrame:
    """Every high-risk incident, highest weighted duration first."""
    out = global_rank(ops.where(C("high_risk_event")),
                      [C("duration_severity_score").desc_nulls_last(), *_asc(["event_id", "timestamp"])])
    return out.select("rank", "event_id", "timestamp", "substation_id", "region_name", "country_name",
                      "severity", "asset_age_years", "asset_age_category", "affected_customers",
                      "duration_minutes", "impact_intensity", "duration_severity_score",
                      "population_impact_rate")


def top_impact_events(ops: DataFrame, k: int = 10) -> DataFrame:
    out = top_k(ops, [C("impact_intensity").desc_nulls_last(), *_asc(["event_id", "timestamp"])], k)
    return out.select("rank", "event_id", "timestamp", "substation_id", "region_name", "event_type",
                      "severity", "affected_customers", "capacity_mva",
                      round_half_up("impact_intensity", 2).alias("impact_intensity"), "high_risk_event")


def region_risk_breakdown(ops: DataFrame) -> DataFrame:
    agg = ops.groupBy("region_name").agg(
        F.count_distinct("substation_id").alias("total_substations"),
        F.count_if(C("asset_age_category") == "aging").alias("aging_substations"),
        _high_risk().alias("high_risk_events"),
        round_half_up(F.avg("asset_age_years"), 2).alias("avg_asset_age_years"),
        round_half_up(F.avg("duration_minutes"), 1).alias("avg_duration_min"))
    scored = agg.withColumns({
        "aging_score": (2 * C("aging_substations")).cast("double"),
        "risk_events_score": (3 * C("high_risk_events")).cast("double"),
        "age_score": 0.5 * C("avg_asset_age_years"),
        "duration_score": 0.1 * C("avg_duration_min"),
    })
    total = C("aging_score") + C("risk_events_score") + C("age_score") + C("duration_score")
    scored = scored.withColumn("total_risk_score", round_half_up(total, 1))
    t = C("total_risk_score")
    return scored.withColumns({
        f"{name}_pct": F.when(t != 0, round_half_up(safe_div(f"{name}_score", t) * 100, 1))
        for name in ("aging", "risk_events", "age", "duration")})


def worst_substations(ops: DataFrame, k: int = 10) -> DataFrame:
    keys = ["substation_id", "region_name", "asset_age_years", "asset_age_category"]
    agg = ops.groupBy(*keys).agg(
        _rows().alias("incident_count"), F.sum("affected_customers").alias("total_customers"),
        round_half_up(F.avg("duration_minutes"), 1).alias("avg_duration_min"),
        _critical().alias("critical_incidents"),
        F.max(C("high_risk_event").cast("int")).alias("has_high_risk"))
    score = (10 * C("incident_count") + 0.5 * C("avg_duration_min") + C("total_customers") / 100
             + 15 * C("critical_incidents") + 20 * C("has_high_risk") + 0.5 * C("asset_age_years"))
    agg = agg.withColumn("performance_score", round_half_up(score, 1))
    return top_k(agg, [C("performance_score").desc_nulls_last(), *_asc(keys)], k).drop("rank")


def incident_hour_profile(ops: DataFrame) -> DataFrame:
    """Incidents per UTC hour, all 24 hours present, with peak and period shares."""
    spark = ops.sparkSession
    counts = ops.groupBy(utc_hour("timestamp").alias("hour")).agg(_rows().alias("__n"))
    hours = spark.range(24).select(C("id").cast("int").alias("hour"))
    # 24 rows from here on: windows over them see 24 rows.
    per_hour = hours.join(counts, on="hour", how="left").withColumn("incident_count",
                                                                    F.coalesce(C("__n"), F.lit(0)).cast("bigint"))
    period = F.when((C("hour") >= 22) | (C("hour") <= 5), "night").otherwise("day")
    per_hour = per_hour.withColumn("period", period)
    everything = Window.partitionBy()
    total = F.sum("incident_count").over(everything)
    period_total = F.sum("incident_count").over(Window.partitionBy("period"))
    peak = F.row_number().over(Window.orderBy(C("incident_count").desc(), C("hour")))
    pct = lambda x: F.when(total == 0, F.lit(0.0)).otherwise(round_half_up(x / total * 100, 2))
    return per_hour.select("hour", "incident_count", "period", pct(C("incident_count")).alias("share_pct"),
                           pct(period_total).alias("period_share_pct"),
                           ((peak == 1) & (total > 0)).alias("is_peak"))


def weekend_effect(ops: DataFrame) -> DataFrame:
    day_type = F.when(F.dayofweek(utc_date("timestamp")).isin(1, 7), "weekend").otherwise("weekday")
    agg = ops.groupBy(day_type.alias("day_type")).agg(_rows().alias("incident_count"),
                                                      F.avg("duration_minutes").alias("avg_duration"))
    # At most two rows.
    both = Window.partitionBy()
    total = F.sum("incident_count").over(both)
    weekend = F.max(F.when(C("day_type") == "weekend", C("avg_duration"))).over(both)
    weekday = F.max(F.when(C("day_type") == "weekday", C("avg_duration"))).over(both)
    return agg.select("day_type", "incident_count",
                      round_half_up(C("incident_count") / total * 100, 1).alias("share_pct"), "avg_duration",
                      F.when(weekday != 0, safe_div(weekend, weekday)).alias("duration_ratio"))


def maintenance_priority_list(assets: DataFrame, ops: DataFrame) -> DataFrame:
    """Rank every cleaned substation for maintenance.

    priority_score = asset age + 5 per incident + 10 per critical incident
    + 20 per high-risk incident + 15 if the asset needs modernisation
    + mean duration / 60 (hours). Substations without incidents keep their age
    and modernisation terms. Highest score first; ties by substation id."""
    history = ops.groupBy("substation_id").agg(
        _rows().alias("incidents"), _critical().alias("critical_incidents"),
        _high_risk().alias("high_risk_incidents"), F.avg("duration_minutes").alias("avg_duration_min"),
        F.sum("affected_customers").alias("customers_affected"))
    base = assets.select("substation_id", "substation_name", "region_name", "country_name", "voltage_level",
                         "capacity_category", "asset_age_years", "asset_age_category", "requires_modernization")
    joined = base.join(history, on="substation_id", how="left").fillna(
        0, subset=["incidents", "critical_incidents", "high_risk_incidents", "customers_affected"])
    score = (F.coalesce(C("asset_age_years"), F.lit(0)) + 5 * C("incidents") + 10 * C("critical_incidents")
             + 20 * C("high_risk_incidents") + 15 * C("requires_modernization")
             + F.coalesce(C("avg_duration_min"), F.lit(0.0)) / 60)
    joined = joined.withColumn("priority_score", round_half_up(score, 2))
    ranked = global_rank(joined, [C("priority_score").desc_nulls_last(), C("substation_id").asc_nulls_first()],
                         rank_col="priority_rank")
    return ranked.select("priority_rank", "substation_id", "substation_name", "region_name", "country_name",
                         "voltage_level", "capacity_category", "asset_age_years", "asset_age_category",
                         "requires_modernization", "incidents", "critical_incidents", "high_risk_incidents",
                         "avg_duration_min", "customers_affected", "priority_score")


# --- Jobs: raw tables folder -> report -----------------------------------------

def _ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.operations(spark, data_dir)


def high_risk_assets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten high-capacity substations with the most high-risk incidents."""
    return high_risk_assets(_ops(spark, data_dir))


def regional_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident performance per asset country and region."""
    return regional_performance(_ops(spark, data_dir))


def capacity_voltage_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per capacity class and voltage level."""
    return capacity_voltage_matrix(_ops(spark, data_dir))


def quality_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations rows per data-quality tier."""
    return quality_tiers(_ops(spark, data_dir))


def country_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident summary per asset country."""
    return country_performance(_ops(spark, data_dir))


def asset_age_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aging or mature substations against all others."""
    return asset_age_comparison(_ops(spark, data_dir))


def severity_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per raw severity label."""
    return severity_profile(_ops(spark, data_dir))


def elevated_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident load per asset region."""
    return elevated_regions(_ops(spark, data_dir))


def region_attention_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attention score per asset region."""
    return region_attention_score(_ops(spark, data_dir))


def daily_operations_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily operations indicators per asset country."""
    return daily_operations_kpi(_ops(spark, data_dir))


def asset_reliability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability score per substation."""
    return asset_reliability(_ops(spark, data_dir))


def regional_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A-to-D grade per asset region."""
    return regional_scorecard(_ops(spark, data_dir))


def high_risk_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All high-risk incidents by weighted duration."""
    return high_risk_events(_ops(spark, data_dir))


def top_impact_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten incidents with the highest customers per MVA."""
    return top_impact_events(_ops(spark, data_dir))


def region_risk_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score parts and shares per asset region."""
    return region_risk_breakdown(_ops(spark, data_dir))


def worst_substations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten worst-performing substations."""
    return worst_substations(_ops(spark, data_dir))


def incident_hour_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per hour of day with the peak hour."""
    return incident_hour_profile(_ops(spark, data_dir))


def weekend_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday against weekend incidents."""
    return weekend_effect(_ops(spark, data_dir))


def maintenance_priority_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All substations ranked for maintenance."""
    return maintenance_priority_list(layers.silver_assets(spark, data_dir), _ops(spark, data_dir))
