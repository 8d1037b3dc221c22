"""Reference SQL (DuckDB) for the bronze ingestion in ``gridlake.streaming.ingest``:
after a drained run the bronze table holds exactly the delivered rows."""

from __future__ import annotations

BRONZE_PRICES_SQL = "SELECT * FROM market_prices"
BRONZE_WEATHER_SQL = "SELECT * FROM weather_readings"
BRONZE_EVENTS_SQL = "SELECT * FROM grid_events"
