"""gridlake: electricity grid operations analytics on Apache Spark.

Raw market prices, weather observations, grid incidents, substation master data
and substation telemetry are cleaned into silver tables, rolled up into daily
gold tables, blended into a regional health score and reported on, all as
Spark DataFrame and SQL jobs.

Layout:
    functions  shared column expressions: rounding, bands, synonym maps, UTC calendar
    sources    raw table loading, reference tables, table and view sinks
    operators  per-domain cleaning and enrichment (prices, weather, events, assets, ops)
    plans      composed jobs: gold tables, views, reports, insights, telemetry, checks
    streaming  incremental bronze ingestion of landing files
"""

__version__ = "0.1.0"
