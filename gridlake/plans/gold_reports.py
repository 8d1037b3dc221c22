"""Reports over the gold tables: top-k lists, ordered lists, per-country and
per-band profiles, period roll-ups and the gold data checks.

Each report is a function of the gold DataFrame(s) it reads; the jobs at the
bottom build those gold tables from the raw folder first. The gold tables hold
one row per country and day, so these reports are small; the ones whose size
grows with history (alert lists, ordinal orders) still rank without moving all
rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions import rules
from gridlake.functions.columns import first_match, round_half_up, safe_div
from gridlake.functions.lineage import materialize
from gridlake.functions.ranking import global_rank, label_rank, ordinal_order, top_k
from gridlake.plans import gold

C = F.col


# --- Top-k and ordered lists ---------------------------------------------------

def top_price_days(market: DataFrame, k: int = 10, start_date: str | None = None) -> DataFrame:
    """The ``k`` country-days with the highest average price, optionally from ``start_date`` on."""
    if start_date is not None:
        market = market.where(C("report_day") >= F.to_date(F.lit(start_date)))
    out = top_k(market, [C("avg_price_eur_mwh").desc_nulls_last(), C("report_day").asc_nulls_first(),
                         C("region").asc_nulls_first()], k)
    return out.select("rank", "report_day", "region", "avg_price_eur_mwh", "max_price_eur_mwh",
                      "min_price_eur_mwh", "high_price_hours", "price_volatility_stddev")


def top_weather_risk_days(weather: DataFrame, k: int = 10) -> DataFrame:
    out = top_k(weather, [C("weather_risk_score").desc_nulls_last(), C("report_day").asc_nulls_first(),
                          C("region").asc_nulls_first()], k)
    return out.select("rank", "report_day", "region", "weather_risk_score", "weather_risk_level",
                      "adjusted_risk_score", "avg_temperature_c", "avg_wind_speed_ms", "total_precipitation_mm")


def top_incident_days(incidents: DataFrame, k: int = 10) -> DataFrame:
    out = top_k(incidents, [C("total_customers_affected").desc_nulls_last(), C("event_day").asc_nulls_first(),
                            C("region").asc_nulls_first(), C("severity_band").asc_nulls_first()], k)
    return out.select("rank", "event_day", "region", "severity_band", "incident_count",
                      "critical_incident_count", "total_customers_affected", "total_duration_minutes")


def worst_health_days(condition: DataFrame, k: int = 10) -> DataFrame:
    out = top_k(condition, [C("health_score").asc_nulls_first(), C("report_day").asc_nulls_first(),
                            C("region").asc_nulls_first()], k)
    return out.select("rank", "report_day", "region", "health_score", "operational_condition", "risk_score",
                      "total_incident_count", "total_critical_incidents")


def alert_days(condition: DataFrame) -> DataFrame:
    """Every CRITICAL or POOR country-day, worst health first."""
    alerts = condition.where(C("operational_condition").isin("CRITICAL", "POOR"))
    out = global_rank(alerts, [C("health_score").asc_nulls_first(), C("report_day").asc_nulls_first(),
                               C("region").asc_nulls_first()])
    return out.select("rank", "report_day", "region", "operational_condition", "health_score",
                      "avg_price_eur_mwh", "weather_risk_score", "weather_risk_level", "total_incident_count",
                      "total_critical_incidents", "total_customers_affected")


def condition_rank(c: str = "operational_condition"):
    return label_rank(c, rules.CONDITION_ORDER)


def ordinal_sort(condition: DataFrame) -> DataFrame:
    """Country-days in business order of their condition (EXCELLENT first)."""
    out = ordinal_order(condition, "operational_condition", rules.CONDITION_ORDER, ["report_day", "region"],
                        rank_col="condition_rank")
    return out.select("position", "report_day", "region", "operational_condition", "condition_rank",
                      "health_score")


# --- Profiles ------------------------------------------------------------------

def market_region_profile(market: DataFrame) -> DataFrame:
    return market.groupBy("region").agg(F.count(F.lit(1)).alias("days"),
                                        round_half_up(F.avg("avg_price_eur_mwh"), 2).alias("avg_price"))


def weather_region_profile(weather: DataFrame) -> DataFrame:
    return weather.groupBy("region").agg(
        F.count(F.lit(1)).alias("days"),
        round_half_up(F.avg("avg_temperature_c"), 1).alias("avg_temp"),
        round_half_up(F.avg("avg_wind_speed_ms"), 1).alias("avg_wind"),
        round_half_up(F.avg("weather_risk_score"), 1).alias("avg_risk"))


def incident_region_profile(incidents: DataFrame) -> DataFrame:
    out = incidents.groupBy("region").agg(
        F.sum("incident_count").alias("total_incidents"),
        F.sum("critical_incident_count").alias("critical_incidents"),
        F.sum("elevated_incident_count").alias("elevated_incidents"),
        round_half_up(F.avg("avg_duration_minutes"), 1).alias("avg_duration_min"),
        F.max("max_duration_minutes").alias("max_duration_min"),
        F.sum("total_customers_affected").alias("total_customers_affected"),
        round_half_up(F.avg("avg_customers_per_incident"), 0).alias("avg_customers_per_incident"),
        F.count_distinct("event_day").alias("days_with_incidents"))
    return out.withColumn("critical_pct",
                          round_half_up(safe_div("critical_incidents", "total_incidents") * 100, 1))


def incident_band_profile(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("severity_band").agg(
        F.sum("incident_count").alias("total_incidents"),
        round_half_up(F.avg("avg_duration_minutes"), 1).alias("avg_duration"),
        F.sum("total_customers_affected").alias("customers_affected"))


def condition_distribution(condition: DataFrame) -> DataFrame:
    out = condition.groupBy("operational_condition").agg(
        F.count(F.lit(1)).alias("day_region_count"),
        round_half_up(F.avg("health_score"), 1).alias("avg_health_score"),
        F.sum("total_incident_count").alias("total_incidents"),
        F.sum("total_customers_affected").alias("customers_affected"))
    return out.select("operational_condition", condition_rank().alias("rank"), "day_region_count",
                      "avg_health_score", "total_incidents", "customers_affected")


def regional_health_profile(condition: DataFrame) -> DataFrame:
    alert = C("operational_condition").isin("CRITICAL", "POOR")
    return condition.groupBy("region").agg(
        round_half_up(F.avg("health_score"), 1).alias("avg_health_score"),
        F.count_distinct(F.when(alert, C("report_day"))).alias("alert_days"),
        F.sum("total_incident_count").alias("total_incidents"),
        F.sum("total_customers_affected").alias("customers_affected"))


def country_ratings(condition: DataFrame) -> DataFrame:
    """Mean daily health per country on a five-step scale, with best and worst."""
    names = first_match([(C("region") == code, name) for code, name in
                         [("DK", "Denmark"), ("FI", "Finland"), ("SE", "Sweden"), ("NO", "Norway")]],
                        F.lit(None).cast("string"))
    per = (condition.withColumn("country", names).where(C("country").isNotNull())
           .groupBy("country").agg(F.avg("health_score").alias("avg_health_score"),
                                   F.sum("total_incident_count").alias("total_incidents"),
                                   F.sum("total_customers_affected").alias("total_customers"),
                                   F.count(F.lit(1)).alias("num_region_days")))
    h = C("avg_health_score")
    per = per.withColumn("rating", first_match([(h >= 80, "EXCELLENT"), (h >= 60, "GOOD"), (h >= 40, "FAIR"),
                                                (h >= 20, "POOR")], "CRITICAL"))
    # At most four rows (one per named country), so these windows see four rows.
    best = F.row_number().over(Window.orderBy(h.desc_nulls_last(), C("country")))
    worst = F.row_number().over(Window.orderBy(h.asc_nulls_last(), C("country")))
    return per.select(
        "country", "avg_health_score", "total_incidents", "total_customers", "num_region_days", "rating",
        ((best == 1) & h.isNotNull()).alias("is_best"), ((worst == 1) & h.isNotNull()).alias("is_worst"),
        F.avg(h).over(Window.partitionBy()).alias("overall_avg_health"))


def incident_period_kpis(incidents: DataFrame) -> DataFrame:
    """Weekly (Monday start) and monthly roll-ups per country, in one pass:
    each daily row is emitted once per period kind and grouped once."""
    day = C("event_day")
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)).cast("int"))
    periods = F.array(F.struct(F.lit("week").alias("period_type"), monday.alias("period_start")),
                      F.struct(F.lit("month").alias("period_type"), F.trunc(day, "month").alias("period_start")))
    rows = incidents.select(F.explode(periods).alias("p"), "region", "event_day", "incident_count",
                            "critical_incident_count", "total_customers_affected", "total_duration_minutes")
    out = rows.groupBy(C("p.period_type").alias("period_type"), C("p.period_start").alias("period_start"),
                       "region").agg(
        F.sum("incident_count").alias("incidents"),
        F.sum("critical_incident_count").alias("critical_incidents"),
        F.sum("total_customers_affected").alias("customers_affected"),
        F.sum("total_duration_minutes").alias("duration_minutes"),
        F.count_distinct("event_day").alias("active_days"))
    out = out.withColumn("avg_duration_minutes",
                         F.when(C("incidents") != 0, safe_div("duration_minutes", "incidents")))
    return out.select("period_type", "period_start", "region", "incidents", "critical_incidents",
                      "customers_affected", "duration_minutes", "avg_duration_minutes", "active_days")


def customer_impact_trend(incidents: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Customers affected per country and day with a trailing mean over the
    last ``trailing_days`` calendar days and the change from the previous day
    with incidents. Windows are per country over one row per day."""
    daily = incidents.groupBy("region", "event_day").agg(
        F.sum("total_customers_affected").alias("customers_affected"),
        F.sum("incident_count").alias("incidents"))
    by_day = Window.partitionBy("region").orderBy(F.unix_date("event_day"))
    trailing = by_day.rangeBetween(-(trailing_days - 1), 0)
    return daily.select(
        "region", "event_day", "incidents", "customers_affected",
        (C("customers_affected") - F.lag("customers_affected").over(by_day)).alias("change_from_previous"),
        F.avg("customers_affected").over(trailing).alias(f"trailing_{trailing_days}d_avg"),
        F.sum("customers_affected").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
        .alias("cumulative_customers"))


# --- Gold checks ---------------------------------------------------------------

GOLD_DAY_COLUMN = {"gold_market_daily": "report_day", "gold_weather_daily": "report_day",
                   "gold_incident_daily": "event_day", "gold_regional_condition": "report_day"}


def layer_summary(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                    F.count_distinct(C(GOLD_DAY_COLUMN[name])).alias("unique_days"),
                    F.count_distinct("region").alias("unique_regions"))
             for name, df in tables.items()]
    return _stack(parts)


def dq_row_count(tables: dict[str, DataFrame], expected: dict[str, int | None] | None = None) -> DataFrame:
    expected = rules.GOLD_EXPECTED_ROWS if expected is None else expected
    parts = []
    for name, df in tables.items():
        exp = expected.get(name)
        n = F.count(F.lit(1))
        status = (F.lit("INFO") if exp is None else F.when(n == exp, "PASS").otherwise("FAIL"))
        parts.append(df.agg(F.lit(name).alias("table_name"), n.alias("row_count"),
                            F.lit(exp).cast("bigint").alias("expected"), status.alias("status")))
    return _stack(parts)


ALLOWED_VALUES = [("gold_weather_daily", "weather_risk_level", rules.WEATHER_RISK_LEVELS),
                  ("gold_regional_condition", "operational_condition", rules.CONDITION_ORDER),
                  ("gold_incident_daily", "severity_band", rules.PRIORITY_BANDS)]


def dq_allowed_values(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, column, allowed in ALLOWED_VALUES:
        v = F.count_if(C(column).isNotNull() & ~C(column).isin(*allowed))
        parts.append(tables[name].agg(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                                      v.alias("violations"), F.count(F.lit(1)).alias("total"),
                                      F.when(v == 0, "PASS").otherwise("FAIL").alias("status")))
    return _stack(parts)


def dq_cross_column(incidents: DataFrame) -> DataFrame:
    v = F.count_if(C("elevated_incident_count") < C("critical_incident_count"))
    return incidents.agg(F.lit("elevated_ge_critical").alias("check_name"), v.alias("violations"),
                         F.count(F.lit(1)).alias("total"),
                         F.when(v > 0, "WARNING").otherwise("PASS").alias("status"))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- Jobs: raw tables folder -> report -----------------------------------------

def gold_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    # Each daily table is read by its own report and by the blended condition.
    m = materialize(gold.compute_market_daily(spark, data_dir))
    w = materialize(gold.compute_weather_daily(spark, data_dir))
    i = materialize(gold.compute_incident_daily(spark, data_dir))
    return {"gold_market_daily": m, "gold_weather_daily": w, "gold_incident_daily": i,
            "gold_regional_condition": gold.regional_condition(m, w, i)}


def top_price_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten country-days with the highest daily average price."""
    return top_price_days(gold.compute_market_daily(spark, data_dir))


def top_weather_risk_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten country-days with the highest weather risk score."""
    return top_weather_risk_days(gold.compute_weather_daily(spark, data_dir))


def top_incident_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten day, country and band groups with the most customers affected."""
    return top_incident_days(gold.compute_incident_daily(spark, data_dir))


def worst_health_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten country-days with the lowest health score, missing scores first."""
    return worst_health_days(gold.compute_regional_condition(spark, data_dir))


def alert_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country-day that needs an alert, with its drivers."""
    return alert_days(gold.compute_regional_condition(spark, data_dir))


def ordinal_sort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-days ordered by condition, EXCELLENT to CRITICAL."""
    return ordinal_sort(gold.compute_regional_condition(spark, data_dir))


def market_region_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days covered and mean daily price per country."""
    return market_region_profile(gold.compute_market_daily(spark, data_dir))


def weather_region_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days covered and mean daily temperature, wind and risk per country."""
    return weather_region_profile(gold.compute_weather_daily(spark, data_dir))


def incident_region_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident totals, durations, customers and critical share per country."""
    return incident_region_profile(gold.compute_incident_daily(spark, data_dir))


def incident_band_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, mean daily duration and customers per priority band."""
    return incident_band_profile(gold.compute_incident_daily(spark, data_dir))


def condition_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-days per operational condition with mean health."""
    return condition_distribution(gold.compute_regional_condition(spark, data_dir))


def regional_health_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean health, alert days, incidents and customers per country."""
    return regional_health_profile(gold.compute_regional_condition(spark, data_dir))


def country_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-step rating of each country's mean daily health."""
    return country_ratings(gold.compute_regional_condition(spark, data_dir))


def incident_period_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly incident indicators per country."""
    return incident_period_kpis(gold.compute_incident_daily(spark, data_dir))


def customer_impact_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily customers affected per country with a trailing weekly mean."""
    return customer_impact_trend(gold.compute_incident_daily(spark, data_dir))


def layer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct days and distinct regions of each gold table."""
    return layer_summary(gold_tables(spark, data_dir))


def dq_row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gold table's row count against its expected count."""
    return dq_row_count(gold_tables(spark, data_dir))


def dq_allowed_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold labels outside their allowed sets."""
    return dq_allowed_values(gold_tables(spark, data_dir))


def dq_cross_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incident rows with fewer elevated than critical incidents."""
    return dq_cross_column(gold.compute_incident_daily(spark, data_dir))
