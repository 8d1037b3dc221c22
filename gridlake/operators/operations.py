"""Operations table: cleaned incidents joined to their substation (silver ops)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions import rules
from gridlake.functions.columns import drop_if_present, first_match, round_half_up, safe_div

# Columns both sides carry; the incident's value is kept.
EVENT_WINS = ["quality_checks_passed", "data_quality_score", "silver_processing_timestamp",
              "data_source", "silver_version"]
LEGACY_COLUMNS = ["event_date", "source_system", "last_updated_ts", "_rescued_data", "asset_id"]


def join_events_to_assets(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Inner join on substation_id (incident id as stored = normalised master id).

    Both sides grow with the data, so this is a shuffle join; adaptive execution
    splits a hot substation's partition if one substation carries a large share
    of incidents."""
    right = assets.drop(*[c for c in assets.columns if c in events.columns and c != "substation_id"])
    return events.join(right, on="substation_id", how="inner")


def orphan_incidents(events: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Incidents whose substation is not a known id (NULL ids included)."""
    return events.join(known_ids, on="substation_id", how="left_anti")


def add_operations_metrics(df: DataFrame) -> DataFrame:
    sev = F.col("severity")
    weight = first_match([(sev == s, w) for s, w in rules.DURATION_SEVERITY_WEIGHTS],
                         rules.DURATION_SEVERITY_DEFAULT)
    return df.withColumns({
        "impact_intensity": round_half_up(safe_div("affected_customers", "capacity_mva"), 2),
        "duration_severity_score": round_half_up(F.col("duration_minutes") * weight, 2),
        "high_risk_event": F.coalesce(F.col("asset_age_category").isin("aging", "mature")
                                      & (sev == "critical"), F.lit(False)),
        "regional_event_density": round_half_up(safe_div(F.lit(1000.0), "region_area_km2"), 4),
        "population_impact_rate": round_half_up(
            safe_div("affected_customers", "region_population") * 100000, 2),
        "high_capacity_asset": F.coalesce(F.col("capacity_category").isin("large", "very_large"),
                                          F.lit(False)),
    })


def silver_operations(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Silver events + silver assets -> operations table."""
    ops = join_events_to_assets(events, assets).transform(add_operations_metrics)
    return drop_if_present(ops, LEGACY_COLUMNS)
