"""Incremental bronze ingestion of landing files (CSV or Parquet).

A Structured Streaming query discovers new files in a landing folder: the
``binaryFile`` source with only ``path`` selected, so discovery reads file
listings, never contents. The checkpoint records which files were taken, so a
rerun picks up only unseen files, and ``availableNow`` drains the backlog and
stops.

Each micro-batch (a bounded list of new files) is loaded in ``foreachBatch``:

* files are grouped by their header (CSV) or schema (Parquet) and each group
  is read with its own column names, so columns bind **by name**: a reordered
  header cannot swap values, and a new column widens the table;
* CSV text keeps its quotes, commas and line breaks; of a line with too many or
  too few fields, the whole record also goes to ``_rescued_data``;
* declared columns are cast with ``try_cast``; a value that does not fit keeps
  its text in ``_rescued_data`` (a JSON object) and the typed column is NULL;
* the batch is written to its own ``batch_id=N`` folder with overwrite, so a
  batch replayed after a failure replaces its earlier attempt instead of
  duplicating it. Rows are never cleaned, deduplicated or dropped.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridlake.session import storage_root
from gridlake.sources import raw
from gridlake.sources.tables import BRONZE, CSV_FORMAT, ensure_database, is_missing, qualified

RESCUED = "_rescued_data"
BATCH_COLUMN = "batch_id"
SOURCE_FILE, INGEST_RUN = "source_file", "ingest_run"
MALFORMED = "__malformed"
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"

# Feed -> (declared schema, bronze table name).
FEEDS = {
    "market_prices": (raw.MARKET_PRICES, "bronze_market_prices"),
    "weather_readings": (raw.WEATHER_READINGS, "bronze_weather"),
    "grid_events": (raw.GRID_EVENTS, "bronze_grid_events"),
}


def _rescue_json(raw_text: dict[str, Column], typed: dict[str, Column]) -> Column:
    """JSON object of the values whose text did not survive the cast, else NULL."""
    if not raw_text:
        return F.lit(None).cast("string")
    entries = F.map_from_arrays(
        F.array(*[F.lit(name) for name in raw_text]),
        F.array(*[F.when(raw_text[n].isNotNull() & typed[n].isNull(), raw_text[n].cast("string"))
                  for n in raw_text]))
    kept = F.map_filter(entries, lambda k, v: v.isNotNull())
    return F.when(F.size(kept) > 0, F.to_json(kept))


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``df``'s columns to the declared schema by name.

    Declared columns are cast with ``try_cast`` (absent ones are NULL); values
    that fail the cast go to ``_rescued_data``, merged with any rescued text the
    row already carried; undeclared columns are kept, as text when they came
    from text, so the table widens instead of losing them."""
    present = {c: df.schema[c].dataType for c in df.columns}
    typed: dict[str, Column] = {}
    castable: dict[str, Column] = {}
    for field in schema.fields:
        if field.name == RESCUED:
            continue
        if field.name in present:
            src = F.col(f"`{field.name}`")
            if present[field.name] != field.dataType:
                typed[field.name] = src.try_cast(field.dataType)
                castable[field.name] = src
            else:
                typed[field.name] = src
        else:
            typed[field.name] = F.lit(None).cast(field.dataType)
    new_rescue = _rescue_json(castable, typed)
    if RESCUED in present:
        old = F.col(RESCUED).cast("string")
        # Earlier rescued text that isn't a JSON object is kept whole; a value of now goes before one of then.
        before = F.coalesce(F.from_json(old, "map<string,string>"), F.create_map(F.lit(RESCUED), old))
        now = F.from_json(new_rescue, "map<string,string>")
        merged = F.when(new_rescue.isNull(), old).when(old.isNull(), new_rescue).otherwise(
            F.to_json(F.map_zip_with(before, now, lambda _, then, latest: F.coalesce(latest, then))))
    else:
        merged = new_rescue
    declared = [typed[f.name].alias(f.name) if f.name != RESCUED else merged.alias(RESCUED)
                for f in schema.fields]
    extras = [F.col(f"`{c}`") for c in df.columns if c not in schema.fieldNames()]
    return df.select(*declared, *extras)


def _read_group(spark: SparkSession, paths: Sequence[str], fmt: str, columns: Sequence[str]) -> DataFrame:
    if fmt != "csv":
        return spark.read.parquet(*paths)
    text_schema = StructType([StructField(c, StringType(), True) for c in [*columns, MALFORMED]])
    rows = (spark.read.schema(text_schema).options(**CSV_FORMAT).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", MALFORMED).option("columnPruning", False).csv(list(paths)))
    record = F.when(F.col(MALFORMED).isNotNull(), F.to_json(F.create_map(F.lit("record"), F.col(MALFORMED))))
    return rows.withColumn(RESCUED, F.coalesce(record, F.col(RESCUED)) if RESCUED in columns else record).drop(MALFORMED)


def _columns_of(spark: SparkSession, path: str, fmt: str) -> tuple[str, ...]:
    if fmt == "csv":
        # Header only: without schema inference Spark reads the first record.
        return tuple(spark.read.options(**CSV_FORMAT).csv(path).columns)
    return tuple(spark.read.parquet(path).columns)


HEADER_READERS = 16


def load_files(spark: SparkSession, paths: Sequence[str], schema: StructType, fmt: str,
               trace: bool = False) -> DataFrame | None:
    """Read a bounded list of new files, binding columns by name. With ``trace``,
    each row carries the path of its file in ``source_file``.

    Each file's header (or Parquet schema) is a tiny read; they are issued
    concurrently so a batch of many small files does not wait on them in turn."""
    with ThreadPoolExecutor(max_workers=min(HEADER_READERS, max(1, len(paths)))) as pool:
        headers = list(pool.map(lambda p: _columns_of(spark, p, fmt), paths))
    groups: dict[tuple[str, ...], list[str]] = {}
    for p, columns in zip(paths, headers):
        groups.setdefault(columns, []).append(p)
    out = None
    for columns, group in groups.items():
        rows = _read_group(spark, group, fmt, columns)
        if trace:
            rows = rows.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
        part = align_to_schema(rows, schema)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def read_bronze(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The stored bronze rows: declared columns first, then any widened ones."""
    stored = spark.read.option("mergeSchema", True).parquet(table_path).drop(BATCH_COLUMN)
    declared = [F.col(f"`{f.name}`") if f.name in stored.columns else F.lit(None).cast(f.dataType).alias(f.name)
                for f in schema.fields]
    extras = [F.col(f"`{c}`") for c in stored.columns if c not in schema.fieldNames()]
    return stored.select(*declared, *extras)


def infer_schema(spark: SparkSession, paths: Sequence[str], fmt: str) -> StructType:
    """Column types inferred from a set of files, with a rescue column added."""
    reader = spark.read.option("header", True).option("inferSchema", True)
    found = reader.csv(list(paths)).schema if fmt == "csv" else spark.read.parquet(*paths).schema
    fields = [f for f in found.fields if f.name != RESCUED] + [StructField(RESCUED, StringType(), True)]
    return StructType(fields)


def ingest_feed(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str,
                schema: StructType | None = None, fmt: str = "csv", file_glob: str | None = None,
                table_name: str | None = None, database: str | None = BRONZE,
                max_files_per_batch: int = 1000, run: int | None = None) -> DataFrame:
    """Append every not-yet-ingested file of ``landing_dir`` to the bronze table
    at ``table_path``, then stop; return the stored table.

    With no declared ``schema``, column types are inferred once from the first
    files and recorded beside the checkpoint; later runs bind to the recorded
    schema, so values that no longer fit are rescued rather than retyped.

    ``checkpoint_path`` must be on storage that survives the job (the shared
    checkpoint folder on a cluster); it is what makes a rerun add only unseen
    files and a replayed batch overwrite rather than duplicate.

    With a number for this ``run``, each row also carries it as ``ingest_run``, and its
    file as ``source_file``."""
    glob = file_glob or ("*.csv" if fmt == "csv" else "*.parquet")
    earlier = recorded_schema(spark, checkpoint_path)
    if schema and earlier:
        # Columns that widened the table keep the type they came with.
        schema = StructType(schema.fields + [f for f in earlier.fields if f.name not in schema.fieldNames()])
    known = {"schema": schema or earlier}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]  # file names only, at most max_files_per_batch
        if not paths:
            return
        if known["schema"] is None:
            known["schema"] = infer_schema(spark, paths, fmt)
            record_schema(spark, known["schema"], checkpoint_path)
        rows = load_files(spark, paths, known["schema"], fmt, trace=run is not None)
        if run is not None:
            rows = rows.withColumn(INGEST_RUN, F.lit(run))
        rows.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    discovery = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                 .option("pathGlobFilter", glob).option("maxFilesPerTrigger", max_files_per_batch)
                 .option("recursiveFileLookup", True)
                 .load(landing_dir).select("path"))
    query = (discovery.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    declared = known["schema"] or StructType([StructField(RESCUED, StringType(), True)])
    try:
        stored = read_bronze(spark, table_path, declared)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        # Nothing has ever landed: an empty table of the declared shape.
        stored = spark.createDataFrame([], declared)
    if table_name:
        register_table(spark, table_name, table_path, database)
    record_schema(spark, stored.schema, checkpoint_path)
    return stored


def _schema_path(checkpoint_path: str) -> str:
    return f"{checkpoint_path.rstrip('/')}_schema"


def record_schema(spark: SparkSession, schema: StructType, checkpoint_path: str) -> None:
    """Remember the table's current (possibly widened) schema beside the
    checkpoint, as one JSON line, so later runs and readers can see it."""
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1) \
        .write.mode("overwrite").text(_schema_path(checkpoint_path))


def recorded_schema(spark: SparkSession, checkpoint_path: str) -> StructType | None:
    """The schema recorded by the last ingestion run, or None before the first."""
    try:
        rows = spark.read.text(_schema_path(checkpoint_path)).collect()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    return StructType.fromJson(json.loads(rows[0][0])) if rows else None


def register_table(spark: SparkSession, name: str, table_path: str, database: str | None = BRONZE) -> None:
    """(Re)point a catalog table at the bronze folder so SQL users see its
    current, possibly widened, schema. Dropping the external entry keeps the data."""
    ensure_database(spark, database)
    full = qualified(name, database)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    plain = full.replace("`", "")
    spark.catalog.createTable(plain, path=table_path, source="parquet", **{"mergeSchema": "true"})
    if any(c.isPartition for c in spark.catalog.listColumns(plain)):
        # The catalog starts without partitions, and the table would look empty.
        spark.catalog.recoverPartitions(plain)


def feed_locations(spark: SparkSession, feed: str, source: str) -> tuple[str, str]:
    """Table and checkpoint folders for a feed read from ``source``, under the
    shared storage root; keyed by the source so separate landing folders never
    share a checkpoint."""
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    base = f"{storage_root(spark)}/bronze/{feed}-{key}"
    return f"{base}/table", f"{base}/_checkpoint"


def ingest_feed_from_folder(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Ingest the Parquet delivery ``<data_dir>/<feed>.parquet``, a file or a folder of
    files, into its bronze table."""
    schema, table = FEEDS[feed]
    table_path, checkpoint = feed_locations(spark, feed, f"{data_dir.rstrip('/')}/{feed}.parquet")
    # As a pattern, the path may be a file as well as a folder.
    landing = f"{data_dir.rstrip('/')}/{feed}.parque[t]"
    return ingest_feed(spark, landing, table_path, checkpoint, schema, fmt="parquet", table_name=table)


def bronze_prices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the price feed into the bronze price table."""
    return ingest_feed_from_folder(spark, data_dir, "market_prices")


def bronze_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the weather feed into the bronze weather table."""
    return ingest_feed_from_folder(spark, data_dir, "weather_readings")


def bronze_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the incident feed into the bronze incident table."""
    return ingest_feed_from_folder(spark, data_dir, "grid_events")
