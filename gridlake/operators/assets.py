"""Substation master data cleaning and enrichment (substations + regions -> silver assets)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions import rules
from gridlake.functions.columns import first_match, keep_first
from gridlake.operators.events import quality_score

ASSET_QUALITY_FIELDS = ["substation_id", "substation_name", "region_code", "country_code",
                        "voltage_kv", "capacity_mva", "commissioned_year", "region_name"]


def normalized_substation_id(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def clean_substations(df: DataFrame) -> DataFrame:
    """Normalise ids and region codes first (so ``sub1`` and ``SUB1`` are one
    asset), require id, region code and voltage, then keep one row per id."""
    norm = df.withColumns({
        "substation_id": normalized_substation_id("substation_id"),
        "region_code": F.upper(F.trim(F.col("region_code"))),
        "substation_name": F.trim(F.col("substation_name")),
    }).where(F.col("substation_id").isNotNull() & F.col("region_code").isNotNull()
             & F.col("voltage_kv").isNotNull())
    return keep_first(norm, ["substation_id"], ["region_code", "voltage_kv", "capacity_mva",
                                                "commissioned_year", "substation_name"])


def known_substation_ids(substations: DataFrame) -> DataFrame:
    """Distinct normalised ids of master rows with id, region code and voltage."""
    return (substations.where(F.col("substation_id").isNotNull() & F.col("region_code").isNotNull()
                              & F.col("voltage_kv").isNotNull())
            .select(normalized_substation_id("substation_id").alias("substation_id")).distinct())


def add_country(df: DataFrame) -> DataFrame:
    code = F.col("region_code")
    return df.withColumns({
        "country_code": first_match([(code.startswith(c), c) for c in ("FI", "DK", "NO", "SE")],
                                    F.lit(None).cast("string")),
        "region_zone": F.regexp_extract(code, r"-([0-9]+)$", 1),
    })


def add_classes(df: DataFrame, as_of_year: int) -> DataFrame:
    kv, mva = F.col("voltage_kv"), F.col("capacity_mva")
    age = F.lit(as_of_year) - F.col("commissioned_year")
    return df.withColumns({
        "voltage_level": first_match([(kv >= 400, "extra_high"), (kv >= 220, "high"),
                                      (kv >= 132, "medium")], "low"),
        "capacity_category": first_match([(mva > 600, "very_large"), (mva >= 400, "large"),
                                          (mva >= 200, "medium")], "small"),
        "asset_age_years": age.cast("int"),
        "asset_age_category": first_match([(age < 10, "new"), (age < 20, "modern"), (age < 30, "mature"),
                                           (age < 40, "aging")], "old"),
    })


def add_region_details(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Left join to the region lookup (one row per region code), which adaptive
    execution broadcasts where it is small."""
    reg = regions.select(
        F.col("region_code").alias("__region_code"), F.col("region_name"),
        F.col("country").alias("__country"), F.col("population").alias("region_population"),
        F.col("area_km2").alias("region_area_km2"))
    joined = df.join(reg, df["region_code"] == reg["__region_code"], "left")
    fallback = first_match([(F.col("country_code") == code, name) for code, name in rules.COUNTRY_NAMES],
                           F.lit(None).cast("string"))
    return joined.withColumn("country_name", F.coalesce(F.col("__country"), fallback)) \
        .drop("__region_code", "__country")


def add_join_keys(df: DataFrame) -> DataFrame:
    return df.withColumns({"asset_key": F.col("substation_id"), "region_key": F.col("region_code"),
                           "country_key": F.col("country_code")})


def add_quality(df: DataFrame) -> DataFrame:
    passed, score = quality_score(ASSET_QUALITY_FIELDS)
    return df.withColumns({"quality_checks_passed": passed, "data_quality_score": score,
                           "is_complete_record": (passed == len(ASSET_QUALITY_FIELDS)).cast("int")})


def add_status(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "requires_modernization": F.when((F.col("asset_age_years") > 35)
                                         & F.col("voltage_level").isin("medium", "low"), 1).otherwise(0),
        "high_priority_asset": F.when((F.col("voltage_level") == "extra_high")
                                      | (F.col("capacity_category") == "very_large"), 1).otherwise(0),
    })


def add_audit_columns(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    return df.withColumns({
        "silver_processing_timestamp": processed_at if processed_at is not None else F.current_timestamp(),
        "data_source": F.lit("ref_substations"),
        "silver_version": F.lit("1.0"),
        "reference_type": F.lit("substation"),
    })


def silver_assets(substations: DataFrame, regions: DataFrame, as_of_year: int = rules.DEFAULT_AS_OF_YEAR,
                  processed_at: Column | None = None) -> DataFrame:
    """Substations + regions -> silver asset table (one row per normalised id)."""
    return (clean_substations(substations)
            .transform(add_country)
            .transform(lambda d: add_classes(d, as_of_year))
            .transform(lambda d: add_region_details(d, regions))
            .transform(add_join_keys)
            .transform(add_quality)
            .transform(add_status)
            .transform(lambda d: add_audit_columns(d, processed_at)))
