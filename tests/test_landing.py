"""Landing folders drained over several runs, and CSV text kept whole. All rows are made up."""

from __future__ import annotations

from pathlib import Path

from gridlake.functions.columns import utc_date
from gridlake.sources.raw import load_as_delivered
from gridlake.sources.tables import load_lookup_folder
from gridlake.streaming.ingest import FEEDS, feed_locations, ingest_feed, read_bronze
from gridlake.streaming.landing import delivered_files, drain_landing_folders


def test_csv_text_is_kept_whole(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    (land / "a.csv").write_bytes(b'event_id,region\n1,"line one\nline two"\n2,plain,extra\n3,"say ""hi"", ok"\n4\n5," Malm\xc3\xb6 "\n6,"a\r\nb"\n')
    rows = ingest_feed(spark, str(land), str(tmp_path / "table"), str(tmp_path / "check"), FEEDS["grid_events"][0], database=None)
    found = {r.event_id: (r.region, r._rescued_data) for r in rows.collect()}
    assert found == {"1": ("line one\nline two", None), "2": ("plain", '{"record":"2,plain,extra"}'), "3": ('say "hi", ok', None),
                     "4": (None, '{"record":"4"}'), "5": (" Malmö ", None), "6": ("a\r\nb", None)}


def test_lookup_files_are_loaded_with_types(spark, tmp_path):
    (tmp_path / "kinds.csv").write_text('code,name,size\nA,"one, ""two""",3\nB,"x\ny",\n')
    assert [tuple(r) for r in load_lookup_folder(spark, str(tmp_path)).collect()] == [("ref_kinds", 2, 3)]
    stored = spark.table("reference.ref_kinds")
    assert [tuple(r) for r in stored.orderBy("code").collect()] == [("A", 'one, "two"', 3), ("B", "x\ny", None)]
    assert dict(stored.dtypes)["size"] == "int"


def test_three_runs_over_growing_folders(spark, tmp_path, dataset):
    data_dir, _ = dataset
    land = str(tmp_path)
    Path(land, "lookups").mkdir()
    Path(land, "lookups", "zones.csv").write_text("code\nSE1\n")
    options = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    for run, days in enumerate(["day < '2024-02-01'", "day >= '2024-02-01'", "false"], 1):
        for feed in FEEDS:
            rows = load_as_delivered(spark, data_dir, feed).drop("_rescued_data").withColumn("day", utc_date("last_updated_ts"))
            rows.where(days).repartition("day").write.mode("append").partitionBy("day").options(**options).csv(f"{land}/{feed}")
        drain_landing_folders(spark, land, run)
    report = delivered_files(spark, land).collect()
    assert {r.run for r in report} == {1, 2} and len({r.source_file for r in report}) == len(report)
    assert all((r.source_file.split("day=")[1] < "2024-02-01") == (r.run == 1) for r in report)
    for feed, (schema, table) in FEEDS.items():
        delivered = load_as_delivered(spark, data_dir, feed).drop("_rescued_data")
        stored = read_bronze(spark, feed_locations(spark, feed, f"{land}/{feed}")[0], schema).select(delivered.columns)
        same = lambda df: df.fillna("").groupBy(*df.columns).count()
        assert same(stored).exceptAll(same(delivered)).isEmpty() and same(delivered).exceptAll(same(stored)).isEmpty()
        assert sum(r.rows_added for r in report if r.table_name == feed) == delivered.count() == spark.table(f"bronze.{table}").count()
