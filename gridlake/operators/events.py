"""Grid incident cleaning and enrichment (raw incidents -> silver events)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions import rules
from gridlake.functions.columns import (drop_if_present, epoch_seconds, first_match, keep_latest,
                                        lower_trim, synonym_map, utc_date, utc_hour)
from gridlake.functions.windows import CHUNK, HALO, chunk_by_time

EVENT_KEYS = ["event_id", "timestamp"]
MAX_DURATION_MINUTES = 10_080
HISTORY_SECONDS = 86_400
BUSY_SUBSTATION_EVENTS = 3
LEGACY_COLUMNS = ["event_date", "source_system", "last_updated_ts", "_rescued_data", "asset_id"]
RAW_QUALITY_FIELDS = ["event_id", "timestamp", "event_type", "substation_id", "region",
                      "duration_minutes", "affected_customers", "severity"]


def clean_events(df: DataFrame) -> DataFrame:
    """One row per (event_id, timestamp), newest delivery first; then durations
    within a week and non-negative customer counts (NULL fails both)."""
    kept = keep_latest(df, EVENT_KEYS)
    return kept.where(F.col("duration_minutes").between(0, MAX_DURATION_MINUTES)
                      & (F.col("affected_customers") >= 0))


def event_country(region: str | Column) -> Column:
    """Country of an incident city, case-sensitive; an unmapped city is kept."""
    r = F.col(region) if isinstance(region, str) else region
    return synonym_map(r, rules.EVENT_CITY_COUNTRY, r)


def normalized_severity(severity: str | Column) -> Column:
    s = F.col(severity) if isinstance(severity, str) else severity
    return synonym_map(lower_trim(s), rules.SEVERITY_SYNONYMS, rules.SEVERITY_DEFAULT)


def normalized_event_type(event_type: str | Column) -> Column:
    t = F.col(event_type) if isinstance(event_type, str) else event_type
    return synonym_map(lower_trim(t), rules.EVENT_TYPE_SYNONYMS, "other")


def priority_band(severity: Column, event_type: Column, duration: Column, customers: Column) -> Column:
    """Priority band from normalised severity and type, minutes and customers.

    NULL minutes or customers count as 0. First match wins."""
    sev = normalized_severity(severity)
    outage = normalized_event_type(event_type) == "unplanned_outage"
    d = F.coalesce(duration, F.lit(0))
    c = F.coalesce(customers, F.lit(0))
    return first_match([
        ((sev == "critical") & ((d > 240) | (c > 1000)), "critical_priority"),
        ((sev == "critical") | ((sev == "high") & (d > 120)) | (c > 5000) | (outage & (c > 1000)),
         "high_priority"),
        (sev.isin("high", "medium") & (d > 30), "medium_priority"),
        ((sev == "low") | ((d <= 30) & (c <= 100)), "low_priority"),
    ], "medium_priority")


def add_event_day(df: DataFrame) -> DataFrame:
    return df.withColumn("event_day", utc_date("timestamp"))


def normalize_labels(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "severity_normalized": normalized_severity("severity"),
        "event_type_clean": lower_trim("event_type"),
        "event_type_normalized": normalized_event_type("event_type"),
        "region_normalized": event_country("region"),
    }).withColumn("event_category",
                  synonym_map(F.col("event_type_normalized"), rules.EVENT_CATEGORY, "other"))


def add_calendar(df: DataFrame) -> DataFrame:
    day = utc_date("timestamp")
    hour = utc_hour("timestamp")
    dow = F.dayofweek(day)
    return df.withColumns({
        "year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day), "hour": hour,
        "day_of_week": dow,
        "is_weekend": dow.isin(1, 7).cast("int"),
        "is_business_hours": hour.between(8, 17).cast("int"),
        "is_peak_hours": hour.between(7, 22).cast("int"),
        "hour_category": first_match([(hour <= 5, "night"), (hour <= 11, "morning"),
                                      (hour <= 17, "afternoon"), (hour <= 21, "evening")], "late_night"),
    })


def add_impact_metrics(df: DataFrame) -> DataFrame:
    d, c = F.col("duration_minutes"), F.col("affected_customers")
    duration_score = first_match([(d > 480, 40), (d > 240, 30), (d > 60, 20)], 10)
    customer_score = first_match([(c > 5000, 40), (c > 1000, 30), (c > 100, 20)], 10)
    return df.withColumns({
        "duration_score": duration_score,
        "customer_impact_score": customer_score,
        "total_impact_score": duration_score + customer_score,
        "customer_hours_lost": d / 60.0 * c,
        "duration_category": first_match([(d <= 15, "very_short"), (d <= 60, "short"),
                                          (d <= 240, "medium"), (d <= 480, "long")], "very_long"),
        "affected_customers_category": first_match([(c <= 10, "minimal"), (c <= 100, "low"),
                                                    (c <= 1000, "moderate"), (c <= 5000, "high")],
                                                   "critical"),
    })


def add_substation_history(df: DataFrame, bucket_seconds: int = 7 * 86_400) -> DataFrame:
    """Per substation (NULL ids form one group), over incidents in
    [t - 24 h, t] including same-second peers: how many others, their mean
    duration and total customers (current incident included), and a busy flag.

    Rows are bucketed by time with a one-day halo, so a busy substation is
    spread over one task per week instead of one task for all its history. Each
    value is the running total up to now less the running total up to a day
    ago, which takes one pass however many incidents a day has."""
    secs = "__secs"
    staged = chunk_by_time(df.withColumn(secs, epoch_seconds("timestamp")), secs,
                           HISTORY_SECONDS, bucket_seconds)
    ordered = Window.partitionBy("substation_id", CHUNK).orderBy(secs)
    now = ordered.rangeBetween(Window.unboundedPreceding, 0)
    before = ordered.rangeBetween(Window.unboundedPreceding, -HISTORY_SECONDS - 1)

    def within_day(total: Column) -> Column:
        return F.coalesce(total.over(now), F.lit(0)) - F.coalesce(total.over(before), F.lit(0))

    durations = within_day(F.count("duration_minutes"))
    out = staged.withColumns({
        "events_last_24h": within_day(F.count(F.lit(1))) - 1,
        "avg_duration_24h": F.when(durations > 0, within_day(F.sum("duration_minutes")) / durations),
        "total_affected_24h": F.when(within_day(F.count("affected_customers")) > 0,
                                     within_day(F.sum("affected_customers"))),
    }).where(~F.col(HALO)).drop(HALO, CHUNK, secs)
    return out.withColumn("is_high_incident_substation",
                          (F.col("events_last_24h") >= BUSY_SUBSTATION_EVENTS).cast("int"))


def add_priority_band(df: DataFrame) -> DataFrame:
    return df.withColumn("severity_band", priority_band(
        F.col("severity"), F.col("event_type"), F.col("duration_minutes"), F.col("affected_customers")))


def quality_score(fields: list[str]) -> tuple[Column, Column]:
    """(fields present, truncated percentage of fields present)."""
    passed = sum((F.col(f).isNotNull().cast("int") for f in fields), F.lit(0))
    return passed, F.floor(passed * 100 / len(fields)).cast("int")


def add_quality_score(df: DataFrame) -> DataFrame:
    passed, score = quality_score(RAW_QUALITY_FIELDS)
    return df.withColumns({"quality_checks_passed": passed, "data_quality_score": score})


def add_audit_columns(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    return df.withColumns({
        "silver_processing_timestamp": processed_at if processed_at is not None else F.current_timestamp(),
        "data_source": F.lit("bronze_grid_events"),
        "silver_version": F.lit("2.0"),
    })


def silver_events(raw: DataFrame, processed_at: Column | None = None, history: bool = True) -> DataFrame:
    """Raw incidents -> silver incident table (``history=False`` leaves out the
    24-hour substation history)."""
    df = (clean_events(raw)
          .transform(add_event_day)
          .transform(normalize_labels)
          .transform(add_calendar)
          .transform(add_impact_metrics))
    if history:
        df = df.transform(add_substation_history)
    df = (df.transform(add_priority_band)
          .transform(add_quality_score)
          .transform(lambda d: add_audit_columns(d, processed_at)))
    return drop_if_present(df, LEGACY_COLUMNS)
