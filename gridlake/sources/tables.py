"""Catalog tables and views: the sinks every layer writes to.

Tables are stored as Parquet in the session warehouse (a shared file system on
a cluster). Writing a layer and reading it back also cuts the lineage, so later
jobs start from stored files rather than re-running the whole plan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from gridlake.sources import raw

# Layer databases.
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
REFERENCE = "reference"


# How CSV files are read: with a header line, and text in double quotes that may hold line
# breaks, commas and doubled quotes. A file is then read by one task.
CSV_FORMAT = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"'}


def qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def ensure_database(spark: SparkSession, database: str | None) -> None:
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_scan(spark: SparkSession, name: str, database: str | None = None,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a catalog table, optionally only some columns."""
    df = spark.table(qualified(name, database))
    return df.select(*columns) if columns else df


def table_overwrite(df: DataFrame, name: str, database: str | None = None,
                    partition_by: Sequence[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Replace a table's data and schema with ``df`` and return the stored table.

    Each build is written to a new folder in the warehouse, to which the catalog entry
    then points. So a table can be replaced by sessions whose catalog doesn't know it yet,
    and readers of the earlier build are not disturbed. Earlier builds stay on storage."""
    spark = df.sparkSession
    ensure_database(spark, database)
    warehouse = str(spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    folder = f"{warehouse}/{database or 'default'}.builds/{name}/{uuid.uuid4().hex}"
    writer = df.write.mode("overwrite").format(fmt).option("path", folder)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified(name, database))
    return spark.table(qualified(name, database))


def table_folder(spark: SparkSession, name: str, database: str | None = None) -> str:
    """The folder that holds a table's current build."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(name, database)}")
    return details.where("col_name = 'Location'").first().data_type


def view_publish(df: DataFrame, name: str) -> DataFrame:
    """Publish a DataFrame as a (session) view for SQL users and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def sql_view_publish(spark: SparkSession, name: str, query: str, database: str | None = None) -> DataFrame:
    """Store a SQL query over catalog tables as a persistent view."""
    ensure_database(spark, database)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(name, database)} AS {query}")
    return spark.table(qualified(name, database))


REFERENCE_TABLES = [("grid_regions", "ref_regions"), ("market_zones", "ref_market_zones"),
                    ("substations", "ref_substations"), ("substation_sites", "ref_sites")]
EQUIPMENT_TABLES = [("equipment_types", "ref_equipment_types"), ("facility_types", "ref_facility_types")]

LOAD_REPORT = StructType([StructField("table_name", StringType()), StructField("row_count", LongType()),
                          StructField("column_count", IntegerType())])


def load_reference_tables(spark: SparkSession, data_dir: str, database: str = REFERENCE,
                          tables: Sequence[tuple[str, str]] = REFERENCE_TABLES) -> DataFrame:
    """Copy the lookup tables whole into the reference schema, replacing earlier
    content, and report rows and columns written for each.

    Each copy is an untouched multiset of the input (repeated rows kept). The
    report counts the stored tables, one small aggregate per table."""
    reports = []
    for source, target in tables:
        stored = table_overwrite(raw.load_as_delivered(spark, data_dir, source), target, database)
        reports.append(stored.groupBy().count()
                       .selectExpr(f"'{target}' AS table_name", "count AS row_count",
                                   f"CAST({len(stored.columns)} AS INT) AS column_count"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def load_reference_csv(spark: SparkSession, folder: str, names: Sequence[str], database: str = REFERENCE,
                       schemas: dict[str, StructType] | None = None) -> DataFrame:
    """Load ``<folder>/<name>.csv`` lookup files (with a header) into ``ref_<name>``
    tables, replacing each whole, and report rows and columns written.

    A declared schema is used where one is given (the header must then match
    it, checked by Spark); otherwise column types are inferred."""
    schemas = schemas or {}
    reports = []
    for name in names:
        reader = spark.read.options(**CSV_FORMAT)
        if name in schemas:
            reader = reader.schema(schemas[name]).option("enforceSchema", False)
        else:
            reader = reader.option("inferSchema", True)
        stored = table_overwrite(reader.csv(f"{folder.rstrip('/')}/{name}.csv"), f"ref_{name}", database)
        reports.append(stored.groupBy().count()
                       .selectExpr(f"'ref_{name}' AS table_name", "count AS row_count",
                                   f"CAST({len(stored.columns)} AS INT) AS column_count"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def reference_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load regions, bidding zones, substations and sites into reference tables."""
    return load_reference_tables(spark, data_dir)


def equipment_facility_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the types of equipment and of facilities into reference tables."""
    return load_reference_tables(spark, data_dir, tables=EQUIPMENT_TABLES)


def load_lookup_folder(spark: SparkSession, folder: str, database: str = REFERENCE) -> DataFrame:
    """Load every ``NAME.csv`` of a folder whole into table ``ref_NAME``, with inferred types."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
             .select("path").collect())  # names only; a lookup folder holds a few files
    names = sorted(r.path.rsplit("/", 1)[1].removesuffix(".csv") for r in files)
    return load_reference_csv(spark, folder, names, database)
