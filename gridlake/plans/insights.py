"""Insight jobs: incidents in the context of weather and prices, and their
economic impact. Everything stays distributed and returns DataFrames.

Weather and price context is aggregated per (day, country) before it meets
incidents, so the join side is one row per country-day and no incident row is
multiplied by the weather rows of its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.columns import round_half_up, safe_div, utc_date
from gridlake.functions.lineage import materialize
from gridlake.functions.ranking import top_k
from gridlake.plans import layers
from gridlake.sources import raw

C = F.col


def daily_country_weather(weather: DataFrame) -> DataFrame:
    """Per (day, country) of cleaned weather: rounded means and adverse flags."""
    daily = weather.groupBy(utc_date("timestamp").alias("report_day"),
                            C("country").alias("weather_country")).agg(
        round_half_up(F.avg("temperature_c"), 1).alias("avg_temp_c"),
        round_half_up(F.avg("wind_speed_ms"), 1).alias("avg_wind_speed_ms"),
        round_half_up(F.avg("precipitation_mm"), 2).alias("avg_precipitation_mm"),
        round_half_up(F.avg("cloud_cover_percent"), 1).alias("avg_cloud_cover_pct"))
    return daily.withColumns({
        "is_cold": F.when(C("avg_temp_c") < -5, 1).otherwise(0),
        "is_high_wind": F.when(C("avg_wind_speed_ms") > 15, 1).otherwise(0),
        "has_precipitation": F.when(C("avg_precipitation_mm") > 0, 1).otherwise(0),
    })


WEATHER_CONTEXT_COLUMNS = ["avg_temp_c", "avg_wind_speed_ms", "avg_precipitation_mm", "avg_cloud_cover_pct",
                           "is_cold", "is_high_wind", "has_precipitation"]


def incident_weather_context(ops: DataFrame, weather: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each operations incident with its country's weather that day."""
    keep = keep or []
    incidents = ops.select("event_id", "timestamp", utc_date("timestamp").alias("event_date"),
                           layers.insight_country("region_name").alias("country_code"), *keep)
    daily = daily_country_weather(weather)
    joined = incidents.join(daily, (C("event_date") == C("report_day"))
                            & (F.lower(C("country_code")) == F.lower(C("weather_country"))), "left")
    return joined.select("event_id", "timestamp", "event_date", "country_code", *WEATHER_CONTEXT_COLUMNS, *keep)


def incident_causes(context: DataFrame) -> DataFrame:
    """Attribute incidents to adverse weather, aging assets, both or neither.

    ``context`` is the weather context carrying the incident's asset age
    category, duration and customers."""
    adverse = (C("is_cold") == 1) | (C("is_high_wind") == 1) | (C("has_precipitation") == 1)
    adverse = F.coalesce(adverse, F.lit(False))
    aging = F.coalesce(C("asset_age_category") == "aging", F.lit(False))
    cause = (F.when(adverse & aging, "Weather + Aging Asset").when(adverse, "Weather Only")
             .when(aging, "Aging Asset Only").otherwise("Other Factors"))
    agg = context.groupBy(cause.alias("cause_category")).agg(
        F.count(F.lit(1)).alias("incident_count"),
        round_half_up(F.avg("duration_minutes"), 1).alias("avg_restoration_min"),
        round_half_up(F.avg("affected_customers"), 0).alias("avg_customers"),
        F.sum("affected_customers").alias("total_customers"))
    # At most four rows.
    every = Window.partitionBy()
    total = F.sum("incident_count").over(every)
    weather_rows = F.sum(F.when(C("cause_category").contains("Weather"), C("incident_count")).otherwise(0)).over(every)
    aging_rows = F.sum(F.when(C("cause_category").contains("Aging"), C("incident_count")).otherwise(0)).over(every)
    return agg.select("cause_category", "incident_count",
                      round_half_up(C("incident_count") / total * 100, 1).alias("share_pct"),
                      "avg_restoration_min", "avg_customers", "total_customers",
                      round_half_up(weather_rows / total * 100, 1).alias("weather_share_pct"),
                      round_half_up(aging_rows / total * 100, 1).alias("aging_share_pct"))


def daily_country_price(prices: DataFrame) -> DataFrame:
    """Mean cleaned price per (date, country)."""
    return prices.groupBy(utc_date("timestamp").alias("price_date"), C("region").alias("price_region")).agg(
        F.avg("price_eur_mwh").alias("avg_price"))


def incident_lost_revenue(ops: DataFrame, prices: DataFrame) -> DataFrame:
    """Energy not delivered (1 kW per customer) and its value at the day's
    country mean price, for each operations incident."""
    incidents = ops.select("event_id", "timestamp", "region_name",
                           layers.insight_country("region_name").alias("country"), "affected_customers",
                           "duration_minutes", utc_date("timestamp").alias("__date"))
    daily = daily_country_price(prices)
    joined = incidents.join(daily, (C("__date") == C("price_date")) & (C("country") == C("price_region")), "left")
    energy = C("affected_customers").cast("double") * C("duration_minutes") / 60000.0
    return joined.select("event_id", "timestamp", "region_name", "country", "affected_customers",
                         "duration_minutes", "avg_price", energy.alias("energy_not_delivered_mwh"),
                         (energy * C("avg_price")).alias("lost_revenue_eur"))


def economic_impact(lost: DataFrame, prices: DataFrame) -> DataFrame:
    """One row: total and per-incident loss, price premium on incident days, flags."""
    agg = lost.agg(F.coalesce(F.sum("lost_revenue_eur"), F.lit(0.0)).alias("total_lost_revenue_eur"),
                   F.count(F.lit(1)).alias("__n"), F.avg("avg_price").alias("avg_price_incident"))
    # The overall mean price is attached once, so the plan holds a single subquery for it.
    agg = agg.withColumn("__avg_all", prices.select(F.avg("price_eur_mwh")).scalar())
    avg_all = C("__avg_all")
    total = C("total_lost_revenue_eur")
    inc = C("avg_price_incident")
    return agg.select(
        "total_lost_revenue_eur",
        F.when(C("__n") > 0, total / C("__n")).alias("loss_per_incident_eur"),
        avg_all.alias("avg_price_all"), "avg_price_incident",
        ((safe_div(inc, avg_all) - 1) * 100).alias("price_premium_pct"),
        (total > 50000).alias("high_loss"),
        F.coalesce(inc > avg_all * 1.1, F.lit(False)).alias("price_premium_flag"))


def costliest_incidents(lost: DataFrame, k: int = 5) -> DataFrame:
    out = top_k(lost, [C("lost_revenue_eur").desc_nulls_last(), C("event_id").asc_nulls_first(),
                       C("timestamp").asc_nulls_first()], k)
    return out.select("rank", "event_id", "timestamp", "region_name", "avg_price", "energy_not_delivered_mwh",
                      "lost_revenue_eur")


def price_incident_correlation(ops: DataFrame, prices: DataFrame) -> DataFrame:
    """Pearson correlation of the daily mean price with the daily incident count."""
    p = daily_country_price(prices)
    n = (ops.select(utc_date("timestamp").alias("inc_date"), layers.insight_country("region_name").alias("inc_country"))
         .where(C("inc_country").isNotNull())
         .groupBy("inc_date", "inc_country").agg(F.count(F.lit(1)).alias("n")))
    # A full join whose price-less rows are then dropped is a left join from prices.
    joined = p.join(n, (C("price_date") == C("inc_date")) & (C("price_region") == C("inc_country")), "left")
    per_day = joined.groupBy("price_date").agg(F.avg("avg_price").alias("avg_price"),
                                               F.coalesce(F.sum("n"), F.lit(0)).alias("incident_count"))
    x, y = C("avg_price"), C("incident_count").cast("double")
    stats = per_day.agg(F.count(F.lit(1)).alias("days"), F.count_if(C("incident_count") > 0).alias("days_with_incidents"),
                        F.covar_samp(x, y).alias("__cov"), F.stddev_samp(x).alias("__sx"),
                        F.stddev_samp(y).alias("__sy"))
    r = F.when(C("days_with_incidents") >= 2, safe_div(C("__cov"), C("__sx") * C("__sy")))
    stats = stats.withColumn("correlation", F.when(F.isnan(r), F.lit(None)).otherwise(r))
    rel = (F.when(C("correlation").isNull(), F.lit(None).cast("string"))
           .when(F.abs(C("correlation")) < 0.3, "WEAK").when(C("correlation") > 0, "POSITIVE").otherwise("NEGATIVE"))
    return stats.select("days", "days_with_incidents", "correlation", rel.alias("relationship"))


def event_weather_report(ops: DataFrame, weather_raw: DataFrame, k: int = 20) -> DataFrame:
    """The busiest city-days of incidents with that city's raw weather that day.

    Both sides are aggregated to one row per (day, city) before the join, so
    weather rows never multiply incident counts."""
    incidents = ops.groupBy(utc_date("timestamp").alias("event_date"), "region_name").agg(
        F.count_distinct("event_id").alias("total_events"),
        F.sum("affected_customers").alias("total_customers_affected"),
        F.count_if(C("severity") == "critical").alias("critical_events"))
    weather = weather_raw.groupBy(utc_date("timestamp").alias("w_date"), F.lower(C("region")).alias("w_city")).agg(
        round_half_up(F.avg("temperature_celsius"), 1).alias("avg_temp_c"),
        round_half_up(F.avg("wind_speed_ms"), 1).alias("avg_wind_speed_ms"),
        round_half_up(F.avg("precipitation_mm"), 2).alias("avg_precipitation_mm"),
        round_half_up(F.avg("cloud_cover_percent"), 1).alias("avg_cloud_cover_pct"))
    joined = incidents.join(weather, (C("event_date") == C("w_date"))
                            & (F.lower(C("region_name")) == C("w_city")), "left")
    out = top_k(joined, [C("total_events").desc(), C("critical_events").desc(), C("event_date").asc_nulls_first(),
                         C("region_name").asc_nulls_first()], k)
    return out.select("event_date", "region_name", "total_events", "total_customers_affected", "avg_temp_c",
                      "avg_wind_speed_ms", "avg_precipitation_mm", "avg_cloud_cover_pct", "critical_events")


# --- Jobs: raw tables folder -> report -----------------------------------------

def incident_weather_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operations incident with its country's daily weather and adverse flags."""
    return incident_weather_context(layers.operations(spark, data_dir), layers.cleaned_weather(spark, data_dir))


def incident_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents attributed to weather, aging assets, both or other factors."""
    ctx = incident_weather_context(layers.operations(spark, data_dir), layers.cleaned_weather(spark, data_dir),
                                   keep=["asset_age_category", "duration_minutes", "affected_customers"])
    return incident_causes(ctx)


def incident_lost_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost energy and revenue per operations incident."""
    return incident_lost_revenue(layers.operations(spark, data_dir), layers.cleaned_prices(spark, data_dir))


def economic_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row economic impact summary of incidents."""
    # Read twice: for the incidents' day prices and for the overall mean price.
    prices = materialize(layers.cleaned_prices(spark, data_dir))
    return economic_impact(incident_lost_revenue(layers.operations(spark, data_dir), prices), prices)


def costliest_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five incidents with the highest estimated lost revenue."""
    return costliest_incidents(incident_lost_revenue_job(spark, data_dir))


def price_incident_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily price with daily incident counts."""
    return price_incident_correlation(layers.operations(spark, data_dir), layers.cleaned_prices(spark, data_dir))


def event_weather_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty busiest incident city-days with the raw weather of that city."""
    return event_weather_report(layers.operations(spark, data_dir), raw.load(spark, data_dir, "weather_readings"))
