"""Reference SQL (DuckDB) for the reference-table load in ``gridlake.sources.tables``."""

from __future__ import annotations

# One row per reference table: its rows and columns, equal to the input's.
REFERENCE_TABLES_LOAD_SQL = """
SELECT 'ref_regions' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS INTEGER) AS column_count FROM grid_regions
UNION ALL SELECT 'ref_market_zones', count(*), 5 FROM market_zones
UNION ALL SELECT 'ref_substations', count(*), 6 FROM substations
UNION ALL SELECT 'ref_sites', count(*), 3 FROM substation_sites"""

# The same for the types of equipment and of facilities.
EQUIPMENT_FACILITY_LOAD_SQL = """
SELECT 'ref_equipment_types' AS table_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM equipment_types
UNION ALL SELECT 'ref_facility_types', count(*), 5 FROM facility_types"""
