"""Data-quality checks and profiles over the raw feeds and the silver tables.

Every check over a table is compiled into a single aggregate (one scan, one
small result row) and then unpivoted into report rows, instead of one Spark job
per column per check. Reports are ordinary DataFrames that can be stored,
filtered or unioned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from gridlake.functions import rules
from gridlake.functions.columns import round_half_up, safe_div, utc_date
from gridlake.operators import events as event_ops
from gridlake.operators import prices as price_ops
from gridlake.operators.assets import normalized_substation_id
from gridlake.sources import raw
from gridlake.sources.tables import is_missing

C = F.col


def _pct(value, total) -> F.Column:
    return F.when(total == 0, F.lit(0.0)).otherwise(round_half_up(safe_div(value, total) * 100, 2))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot(row: DataFrame, entries: list[F.Column]) -> DataFrame:
    """Turn a one-row aggregate into one report row per entry struct."""
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _q(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def _s(text: str) -> str:
    """A string literal for Spark SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Percent of a count in its total, half-up to 2 decimals, 0 for an empty table.
PCT_SQL = ("CASE WHEN total = 0 THEN 0.0 ELSE CAST(ROUND(CAST(try_divide(CAST({v} AS DOUBLE), CAST(total AS DOUBLE)) "
           "* 100 AS DECIMAL(28,8)), 2) AS DOUBLE) END")


# --- Table status ------------------------------------------------------------------

STATUS_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType()),
                            StructField("column_count", IntegerType()), StructField("status", StringType())])


def table_status(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Existence, rows and columns of each named table (name -> Parquet path)."""
    parts = []
    for name, path in tables.items():
        try:
            df = spark.read.parquet(path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            parts.append(spark.createDataFrame([(name, None, None, "MISSING")], STATUS_SCHEMA))
            continue
        n = F.count(F.lit(1))
        parts.append(df.agg(F.lit(name).alias("table_name"), n.alias("row_count"),
                            F.lit(len(df.columns)).cast("int").alias("column_count"),
                            F.when(n == 0, "EMPTY").otherwise("OK").alias("status")))
    return _stack(parts)


def catalog_table_status(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Existence, rows and columns of catalog tables or views, looked up by name."""
    parts = []
    for name in names:
        if not spark.catalog.tableExists(name):
            parts.append(spark.createDataFrame([(name, None, None, "MISSING")], STATUS_SCHEMA))
            continue
        df = spark.table(name)
        n = F.count(F.lit(1))
        parts.append(df.agg(F.lit(name).alias("table_name"), n.alias("row_count"),
                            F.lit(len(df.columns)).cast("int").alias("column_count"),
                            F.when(n == 0, "EMPTY").otherwise("OK").alias("status")))
    return _stack(parts)


# --- NULLs and ranges ------------------------------------------------------------------

def null_report(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count per column (NaN and blank text are values, not NULLs).

    Written as SQL expressions: one aggregate over the table, then ``stack``
    to turn its single row into one row per column."""
    columns = list(columns or df.columns)
    counts = df.selectExpr("count(1) AS total",
                           *[f"count_if({_q(c)} IS NULL) AS __n{i}" for i, c in enumerate(columns)])
    pairs = ", ".join(f"{_s(c)}, __n{i}" for i, c in enumerate(columns))
    rows = counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)", "total")
    return rows.selectExpr(f"{_s(table_name)} AS table_name", "'null_check' AS check_name", "column_name",
                           "value", "total", f"{PCT_SQL.format(v='value')} AS pct",
                           "CASE WHEN value = 0 THEN 'PASS' ELSE 'FAIL' END AS status")


@dataclass(frozen=True)
class RangeRule:
    column: str
    min_value: float
    max_value: float
    nullable: bool


RAW_RANGE_RULES = {
    "market_prices": [RangeRule("price_eur_mwh", 0, 500, False)],
    "weather_readings": [RangeRule("temperature_celsius", -50, 60, False), RangeRule("wind_speed_ms", 0, 100, True),
                         RangeRule("precipitation_mm", 0, 500, True), RangeRule("cloud_cover_percent", 0, 100, True)],
    "grid_events": [RangeRule("duration_minutes", 0, 1440, True), RangeRule("affected_customers", 0, 1_000_000, True)],
}


def _num(x: float) -> str:
    """A double literal for Spark SQL (infinite bounds included)."""
    x = float(x)
    if x == float("inf"):
        return "double('inf')"
    if x == float("-inf"):
        return "double('-inf')"
    return f"CAST({x!r} AS DOUBLE)"


def range_report(df: DataFrame, table_name: str, rule_list: Sequence[RangeRule]) -> DataFrame:
    """Values outside [min, max] per rule; NaN always counts, NULL unless allowed."""
    aggs = ["count(1) AS total"]
    for i, rule in enumerate(rule_list):
        x = f"CAST({_q(rule.column)} AS DOUBLE)"
        bad = f"{x} < {_num(rule.min_value)} OR {x} > {_num(rule.max_value)} OR isnan({x})"
        if not rule.nullable:
            bad += f" OR {x} IS NULL"
        aggs.append(f"count_if({bad}) AS __v{i}")
    parts = ", ".join(f"{_s(r.column)}, {_num(r.min_value)}, {_num(r.max_value)}, {str(r.nullable).lower()}, __v{i}"
                      for i, r in enumerate(rule_list))
    rows = df.selectExpr(*aggs).selectExpr(
        f"stack({len(rule_list)}, {parts}) AS (column_name, min_value, max_value, nullable, value)", "total")
    return rows.selectExpr(f"{_s(table_name)} AS table_name", "column_name", "min_value", "max_value", "nullable",
                           "value", "total", f"{PCT_SQL.format(v='value')} AS pct",
                           "CASE WHEN value = 0 THEN 'PASS' ELSE 'FAIL' END AS status")


# --- Grain, references, schema ----------------------------------------------------------

def grain_report(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Surplus rows and repeated keys against a grain (NULL keys compare equal)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    row = per_key.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
                      F.count(F.lit(1)).alias("distinct_keys"), F.count_if(C("__n") > 1).alias("repeated_keys"))
    surplus = C("total_rows") - C("distinct_keys")
    return row.select(F.lit(table_name).alias("table_name"),
                      F.array(*[F.lit(k) for k in keys]).alias("key_columns"), "total_rows", "distinct_keys",
                      surplus.alias("surplus_rows"), "repeated_keys",
                      F.when(surplus == 0, "PASS").otherwise("FAIL").alias("status"))


def referential_report(child: DataFrame, parent_keys: DataFrame, relation: str, key: str = "substation_id") -> DataFrame:
    """Child rows whose key is among the (distinct) parent keys.

    ``parent_keys`` has one column ``__parent`` and no repeats. Child rows are
    counted per key first, so a busy key is one row of the join."""
    counts = child.groupBy(C(key).alias("__child")).agg(F.count(F.lit(1)).alias("__rows"))
    joined = counts.join(parent_keys, C("__child") == C("__parent"), "left")
    known = F.when(C("__parent").isNotNull(), C("__rows"))
    row = joined.agg(F.coalesce(F.sum("__rows"), F.lit(0)).alias("child_rows"),
                     F.coalesce(F.sum(known), F.lit(0)).alias("matched_rows"))
    orphans = C("child_rows") - C("matched_rows")
    return row.select(F.lit(relation).alias("relation"), "child_rows", "matched_rows", orphans.alias("orphan_rows"),
                      _pct(C("matched_rows"), C("child_rows")).alias("match_pct"),
                      F.when(orphans == 0, "PASS").otherwise("FAIL").alias("status"))


SCHEMA_CONTRACT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("missing_columns", ArrayType(StringType())),
    StructField("extra_columns", ArrayType(StringType())), StructField("status", StringType())])

REQUIRED_COLUMNS = {
    "market_prices": ["timestamp", "market_zone", "price_eur_mwh", "market_type", "volume_mwh"],
    "weather_readings": ["timestamp", "region", "temperature_celsius", "wind_speed_ms", "cloud_cover_percent",
                         "precipitation_mm"],
    "grid_events": ["event_id", "timestamp", "event_type", "substation_id", "region", "duration_minutes",
                    "affected_customers", "severity"],
    "substations": ["substation_id", "substation_name", "region_code", "voltage_kv", "capacity_mva",
                    "commissioned_year"],
}


def schema_contract(spark: SparkSession, frames: dict[str, DataFrame],
                    required: dict[str, list[str]]) -> DataFrame:
    """Missing and extra columns of each table against its required list.

    Only schemas are compared: the report is built from table metadata."""
    rows = []
    for name, df in frames.items():
        present = set(df.columns)
        need = required[name]
        missing = sorted(c for c in need if c not in present)
        extra = sorted(c for c in present if c not in need)
        rows.append((name, missing, extra, "PASS" if not missing else "FAIL"))
    return spark.createDataFrame(rows, SCHEMA_CONTRACT_SCHEMA)


# --- Freshness, reconciliation, flags ------------------------------------------------------

def freshness_report(frames: dict[str, DataFrame], as_of: str = rules.DEFAULT_AS_OF,
                     limit_hours: float = rules.FRESHNESS_LIMIT_HOURS, ts_col: str = "timestamp") -> DataFrame:
    # The reference time is read as UTC, whatever the session time zone is.
    as_of_utc = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    as_of_ts = F.timestamp_micros(F.lit(int(as_of_utc.timestamp()) * 1_000_000))
    parts = []
    for name, df in frames.items():
        row = df.agg(F.max(ts_col).alias("latest_ts"))
        age = (F.unix_micros(as_of_ts) - F.unix_micros(C("latest_ts"))) / 3_600_000_000.0
        parts.append(row.select(F.lit(name).alias("table_name"), "latest_ts", age.alias("age_hours"),
                                F.when(C("latest_ts").isNull(), "NO_DATA").when(age <= limit_hours, "PASS")
                                .otherwise("FAIL").alias("status")))
    return _stack(parts)


def reconciliation_row(raw_df: DataFrame, cleaned: DataFrame, table_name: str) -> DataFrame:
    out = cleaned.agg(F.count(F.lit(1)).alias("rows_out")).withColumn(
        "__rows_in", raw_df.select(F.count(F.lit(1))).scalar())  # one subquery, read three times below
    rows_in = C("__rows_in")
    dropped = rows_in - C("rows_out")
    return out.select(F.lit(table_name).alias("table_name"), rows_in.alias("rows_in"), "rows_out",
                      dropped.alias("rows_dropped"), _pct(dropped, rows_in).alias("pct_dropped"))


def flag_report(df: DataFrame, table_name: str, flags: dict[str, F.Column]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__total")] + [
        F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__f{i}") for i, cond in enumerate(flags.values())]
    rows = _unpivot(df.agg(*aggs), [F.struct(F.lit(flag).alias("flag"), C(f"__f{i}").alias("flagged"),
                                             C("__total").alias("total")) for i, flag in enumerate(flags)])
    return rows.select(F.lit(table_name).alias("table_name"), "flag", "flagged", "total",
                       _pct(C("flagged"), C("total")).alias("pct"))


# --- Profiles ------------------------------------------------------------------------------

def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min, max and sum per column, in one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        x = f"CAST({_q(c)} AS DOUBLE)"
        aggs += [f"count({x}) AS __c{i}", f"avg({x}) AS __m{i}", f"stddev_samp({x}) AS __s{i}",
                 f"min({x}) AS __lo{i}", f"max({x}) AS __hi{i}", f"sum({x}) AS __t{i}"]
    parts = ", ".join(f"{_s(c)}, __c{i}, __m{i}, __s{i}, __lo{i}, __hi{i}, __t{i}" for i, c in enumerate(columns))
    return df.selectExpr(*aggs).selectExpr(
        f"stack({len(columns)}, {parts}) AS (column_name, count, mean, stddev, min, max, sum)")


def profile_frequencies(df: DataFrame, first: str = "event_type", second: str = "severity") -> DataFrame:
    """Row counts per value of ``first``, of ``second`` and per pair, from one
    scan with grouping sets. ``grouping_id`` tells a grouped-away column from a
    NULL value, so NULL stays a value of its own."""
    g = df.groupingSets([[first], [second], [first, second]], first, second).agg(
        F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("__gid"))
    dimension = (F.when(C("__gid") == 1, F.lit(first)).when(C("__gid") == 2, F.lit(second))
                 .otherwise(F.lit(f"{first},{second}")))
    return g.select(dimension.alias("dimension"), first, second, "rows")


def profile_coverage(frames: dict[str, tuple[DataFrame, str]], ts_col: str = "timestamp") -> DataFrame:
    parts = []
    for name, (df, entity) in frames.items():
        parts.append(df.agg(F.lit(name).alias("table_name"), F.lit(entity).alias("entity_column"),
                            F.count(F.lit(1)).alias("rows"), F.min(ts_col).alias("first_ts"),
                            F.max(ts_col).alias("last_ts"), F.count_distinct(utc_date(ts_col)).alias("distinct_days"),
                            F.count_distinct(entity).alias("distinct_entities")))
    return _stack(parts)


# --- Jobs: raw tables folder -> report ----------------------------------------------------

RAW_TABLES = ["market_prices", "weather_readings", "grid_events", "substations", "substation_sites", "telemetry",
              "grid_regions", "market_zones"]
NULL_CHECK_TABLES = ["market_prices", "weather_readings", "grid_events", "substations", "substation_sites",
                     "telemetry"]
GRAINS = {"market_prices": ["timestamp", "market_zone"], "weather_readings": ["timestamp", "region"],
          "grid_events": ["event_id", "timestamp"], "substations": ["substation_id"], "telemetry": ["reading_id"]}
TELEMETRY_MEASURES = ["voltage_kv", "nominal_voltage_kv", "current_a", "resistance_ohm", "active_power_mw",
                      "frequency_hz", "fault_lat", "fault_lon"]


def _delivered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return raw.load_as_delivered(spark, data_dir, name)


def parent_substation_keys(substations: DataFrame) -> DataFrame:
    return substations.select(normalized_substation_id("substation_id").alias("__parent")) \
        .where(C("__parent").isNotNull()).distinct()


def dq_table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each input table exists and has rows, with row and column counts."""
    return table_status(spark, {t: raw.table_path(data_dir, t) for t in RAW_TABLES})


def dq_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the raw feeds and master data."""
    return _stack([null_report(_delivered(spark, data_dir, t), t) for t in NULL_CHECK_TABLES])


def dq_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-range values in the raw feeds."""
    return _stack([range_report(_delivered(spark, data_dir, t), t, rl) for t, rl in RAW_RANGE_RULES.items()])


def dq_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys against each raw table's grain."""
    return _stack([grain_report(_delivered(spark, data_dir, t), t, keys) for t, keys in GRAINS.items()])


def dq_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, readings and sites pointing at known substations."""
    parent = parent_substation_keys(_delivered(spark, data_dir, "substations"))
    return _stack([
        referential_report(_delivered(spark, data_dir, "grid_events"), parent, "events_to_substations"),
        referential_report(_delivered(spark, data_dir, "telemetry"), parent, "telemetry_to_substations"),
        referential_report(_delivered(spark, data_dir, "substation_sites"), parent, "sites_to_substations")])


def dq_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and extra columns of each raw feed."""
    return schema_contract(spark, {t: _delivered(spark, data_dir, t) for t in REQUIRED_COLUMNS}, REQUIRED_COLUMNS)


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest timestamp of each feed against the 48-hour limit."""
    return freshness_report({t: _delivered(spark, data_dir, t)
                             for t in ["market_prices", "weather_readings", "grid_events", "telemetry"]})


def dq_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw against cleaned row counts for prices and incidents."""
    prices = raw.load(spark, data_dir, "market_prices")
    events = raw.load(spark, data_dir, "grid_events")
    return _stack([reconciliation_row(prices, price_ops.clean_prices(prices), "market_prices"),
                   reconciliation_row(events, event_ops.clean_events(events), "grid_events")])


def dq_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often raw rows are rescued, outliers or extreme weather."""
    prices = raw.load(spark, data_dir, "market_prices")
    weather = raw.load(spark, data_dir, "weather_readings")
    events = raw.load(spark, data_dir, "grid_events")
    rescued = C("_rescued_data").isNotNull()
    t = C("temperature_celsius")
    return _stack([
        flag_report(prices, "market_prices", {"rescued": rescued, "price_outlier": C("price_eur_mwh") > 500}),
        flag_report(weather, "weather_readings", {"rescued": rescued, "extreme_temp": (t < -20) | (t > 40),
                                                  "high_wind": C("wind_speed_ms") > 20}),
        flag_report(events, "grid_events", {"rescued": rescued})])


def profile_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric profile of the telemetry measures."""
    return profile_numeric(_delivered(spark, data_dir, "telemetry"), TELEMETRY_MEASURES)


def profile_frequencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw incident rows per type, per severity and per pair."""
    return profile_frequencies(_delivered(spark, data_dir, "grid_events"))


def profile_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time and entity coverage of each feed."""
    return profile_coverage({
        "market_prices": (_delivered(spark, data_dir, "market_prices"), "market_zone"),
        "weather_readings": (_delivered(spark, data_dir, "weather_readings"), "region"),
        "grid_events": (_delivered(spark, data_dir, "grid_events"), "substation_id"),
        "telemetry": (_delivered(spark, data_dir, "telemetry"), "substation_id")})

