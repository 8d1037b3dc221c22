"""Bronze ingestion from a landing folder of CSV files.

The CSV files are made up for these tests: a few price quotes, one with an
unparseable price, one file with its header reordered, one with an extra column
and one with Windows line endings.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from gridlake.sources import raw
from gridlake.streaming import ingest

HEADER = "timestamp,market_zone,price_eur_mwh,market_type,volume_mwh,source_system,last_updated_ts"


def _write(folder: str, name: str, text: str, newline: str = "\n") -> None:
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text.replace("\n", newline))


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="gridlake-landing-")
    land = os.path.join(root, "landing")
    os.makedirs(land)
    return land, os.path.join(root, "bronze"), os.path.join(root, "checkpoint")


def _ingest(spark, land, table, ck):
    return ingest.ingest_feed(spark, land, table, ck, raw.MARKET_PRICES, fmt="csv", table_name=None)


def test_ingest_rescue_rerun_widen_reorder(spark, landing):
    land, table, ck = landing
    _write(land, "p1.csv", HEADER + "\n"
           "2024-01-01 00:00:00,SE3,41.5,day_ahead,10.0,feedA,2024-01-01 01:00:00\n"
           "2024-01-01 00:00:00,SE3,41.5,day_ahead,10.0,feedA,2024-01-01 01:00:00\n"
           "2024-01-01 01:00:00, se3 ,n/a,ID,,feedA,2024-01-01 02:00:00\n")
    first = _ingest(spark, land, table, ck).collect()
    assert len(first) == 3  # the exact repeat is kept
    bad = [r for r in first if r.market_zone == " se3 "][0]
    assert bad.price_eur_mwh is None and bad.volume_mwh is None
    assert bad._rescued_data == '{"price_eur_mwh":"n/a"}'
    assert all(r._rescued_data is None for r in first if r.market_zone == "SE3")

    # A rerun with nothing new changes nothing.
    assert len(_ingest(spark, land, table, ck).collect()) == 3

    # A reordered header binds by name; an extra column widens the table; CRLF endings.
    _write(land, "p2.csv", "market_zone,timestamp,price_eur_mwh,market_type,volume_mwh,source_system,last_updated_ts\n"
           "FI,2024-01-02 00:00:00,30.0,intraday,5.0,feedB,2024-01-02 01:00:00\n")
    _write(land, "p3.csv", HEADER + ",grid_operator\n"
           "2024-01-03 00:00:00,NO1,20.0,day_ahead,1.0,feedC,2024-01-03 01:00:00,Statnett\n", newline="\r\n")
    rows = _ingest(spark, land, table, ck)
    got = rows.collect()
    assert len(got) == 5
    assert "grid_operator" in rows.columns and rows.columns[:8] == [f.name for f in raw.MARKET_PRICES.fields]
    fi = [r for r in got if r.market_zone == "FI"][0]
    assert fi.price_eur_mwh == 30.0 and str(fi.timestamp).startswith("2024-01-02")
    no = [r for r in got if r.market_zone == "NO1"][0]
    assert no.grid_operator == "Statnett" and no.last_updated_ts is not None
    assert all(r.grid_operator is None for r in got if r.market_zone != "NO1")


def test_replayed_batch_overwrites_its_own_output(spark, landing):
    land, table, _ = landing
    _write(land, "p1.csv", HEADER + "\n2024-01-01 00:00:00,SE3,41.5,day_ahead,10.0,feedA,2024-01-01 01:00:00\n")
    paths = [os.path.join(land, "p1.csv")]
    for _ in range(2):  # the same micro-batch written twice, as after a failure before the commit
        ingest.load_files(spark, paths, raw.MARKET_PRICES, "csv").write.mode("overwrite").parquet(
            f"{table}/{ingest.BATCH_COLUMN}=0")
    assert ingest.read_bronze(spark, table, raw.MARKET_PRICES).count() == 1


def test_parquet_feed_keeps_every_row(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    stored = ingest.bronze_prices_stream(spark, folder)
    source = raw.load_as_delivered(spark, folder, "market_prices")
    assert stored.columns == source.columns
    assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0
    again = ingest.bronze_prices_stream(spark, folder)  # a restart adds nothing
    assert again.count() == source.count()


def test_reference_csv_load(spark, tmp_path):
    # A made-up two-row region lookup.
    (tmp_path / "regions.csv").write_text("region_code,region_name,country,population,area_km2\n"
                                          "SE-01,Stockholm,Sweden,100,10\nFI-01,Helsinki,Finland,200,20\n")
    from gridlake.sources import tables
    report = tables.load_reference_csv(spark, str(tmp_path), ["regions"], database="reference_test",
                                       schemas={"regions": raw.GRID_REGIONS}).collect()
    assert [(r.table_name, r.row_count, r.column_count) for r in report] == [("ref_regions", 2, 5)]
    assert spark.table("reference_test.ref_regions").where("population = 200").count() == 1


def test_schema_is_recorded_beside_the_checkpoint(spark, landing):
    land, table, ck = landing
    _write(land, "p1.csv", HEADER + ",grid_operator\n"
           "2024-01-03 00:00:00,NO1,20.0,day_ahead,1.0,feedC,2024-01-03 01:00:00,GridCo\n")
    _ingest(spark, land, table, ck)
    recorded = ingest.recorded_schema(spark, ck)
    assert recorded is not None and "grid_operator" in recorded.fieldNames()
    assert recorded.fieldNames()[:8] == [f.name for f in raw.MARKET_PRICES.fields]


def test_undeclared_feed_infers_and_remembers_its_schema(spark, landing):
    land, table, ck = landing
    _write(land, "p1.csv", HEADER + "\n2024-01-01 00:00:00,SE3,41.5,day_ahead,10.0,feedA,2024-01-01 01:00:00\n")
    first = ingest.ingest_feed(spark, land, table, ck, None, fmt="csv")
    assert dict(first.dtypes)["price_eur_mwh"] == "double"
    # A later file with text in the price column keeps the remembered type and rescues the text.
    _write(land, "p2.csv", HEADER + "\n2024-01-02 00:00:00,FI,n/a,intraday,5.0,feedB,2024-01-02 01:00:00\n")
    rows = ingest.ingest_feed(spark, land, table, ck, None, fmt="csv")
    assert dict(rows.dtypes)["price_eur_mwh"] == "double"
    fi = [r for r in rows.collect() if r.market_zone == "FI"][0]
    assert fi.price_eur_mwh is None and fi._rescued_data == '{"price_eur_mwh":"n/a"}'


def test_empty_and_header_only_files_add_no_rows(spark, landing):
    land, table, ck = landing
    _write(land, "empty.csv", "")
    _write(land, "header_only.csv", HEADER + "\n")
    _write(land, "p1.csv", HEADER + "\n2024-01-01 00:00:00,SE3,41.5,day_ahead,10.0,feedA,2024-01-01 01:00:00\n")
    rows = _ingest(spark, land, table, ck)
    assert rows.count() == 1 and rows.columns[:8] == [f.name for f in raw.MARKET_PRICES.fields]


@pytest.mark.parametrize("job,reference", [
    (ingest.bronze_prices_stream, "BRONZE_PRICES_SQL"), (ingest.bronze_weather_stream, "BRONZE_WEATHER_SQL"),
    (ingest.bronze_events_stream, "BRONZE_EVENTS_SQL")])
def test_bronze_streams_against_reference(spark, dataset, job, reference):
    from gridlake.streaming import ingest_sql
    from tests.compare import assert_same
    folder, con = dataset
    assert_same(job(spark, folder), con, getattr(ingest_sql, reference))


def test_reference_load_against_reference(spark, dataset):
    from gridlake.sources import tables, tables_sql
    from tests.compare import assert_same
    folder, con = dataset
    assert_same(tables.reference_tables_load(spark, folder), con, tables_sql.REFERENCE_TABLES_LOAD_SQL)
