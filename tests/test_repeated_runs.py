"""Jobs that run again: replaced tables, later deliveries, and values at the edge."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gridlake.functions.ranking import global_rank
from gridlake.operators.events import add_substation_history
from gridlake.plans.feeds import latest_rows
from gridlake.plans.insights import incident_lost_revenue
from gridlake.plans.quality import table_status
from gridlake.sources import raw
from gridlake.sources.tables import table_overwrite
from gridlake.streaming.ingest import align_to_schema, ingest_feed, ingest_feed_from_folder

NOON = dt.datetime(2024, 1, 5, 12)


def test_a_table_is_replaced_when_the_catalog_forgot_it(spark):
    table_overwrite(spark.range(5), "repeated", "gold")
    assert table_overwrite(spark.range(3).select(F.lit("x").alias("name")), "repeated", "gold").columns == ["name"]
    spark.sql("DROP TABLE gold.repeated")
    assert table_overwrite(spark.range(7), "repeated", "gold").count() == 7


def test_every_row_gets_a_rank(spark):
    rows = spark.range(0, 300_000, 1, 7).select(F.pmod(F.xxhash64("id"), F.lit(50)).alias("k"), "id", F.repeat(F.lit("x"), 50))
    ranked = global_rank(rows, [F.col("k").asc(), F.col("id").asc()])
    found = ranked.agg(F.count("*"), F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert tuple(found) == (300_000, 1, 300_000, 300_000)


def test_market_type_decides_ties_before_the_price(spark):
    quotes = [(NOON, "SE3", 1.0, "b", 1.0, "s", NOON, None), (NOON, "SE3", 9.0, "a", 1.0, "s", NOON, None),
              (NOON, None, 5.0, "z", 1.0, "s", NOON, None)]
    found = latest_rows(spark.createDataFrame(quotes, raw.MARKET_PRICES), k=2).collect()
    assert [r.market_type for r in found] == ["z", "a"]


def test_a_week_without_power_for_a_city(spark):
    ops = spark.createDataFrame([("E1", NOON, "Stockholm", 250_000, 10_080)],
                                "event_id string, timestamp timestamp, region_name string, affected_customers int, duration_minutes int")
    prices = spark.createDataFrame([(NOON, "Sweden", 50.0)], "timestamp timestamp, region string, price_eur_mwh double")
    assert incident_lost_revenue(ops, prices).first().energy_not_delivered_mwh == 42_000


def test_history_covers_the_last_day_with_both_ends(spark):
    times = [0, 1, 86_400, 86_400, 86_401, 700_000]
    rows = [("S", NOON + dt.timedelta(seconds=t), k or None, k) for k, t in enumerate(times)] + [(None, NOON, None, None)]
    found = add_substation_history(spark.createDataFrame(
        rows, "substation_id string, timestamp timestamp, duration_minutes int, affected_customers int")).collect()
    expected = {}
    for s, t, _, _ in rows:
        near = [r for r in rows if r[0] == s and 0 <= (t - r[1]).total_seconds() <= 86_400]
        lasting = [r[2] for r in near if r[2] is not None]
        customers = [r[3] for r in near if r[3] is not None]
        expected[s, t] = (len(near) - 1, sum(lasting) / len(lasting) if lasting else None, sum(customers) if customers else None)
    assert {(r.substation_id, r.timestamp): (r.events_last_24h, r.avg_duration_24h, r.total_affected_24h) for r in found} == expected


def test_rescued_text_is_merged(spark):
    schema = StructType([StructField("n", LongType()), StructField("_rescued_data", StringType())])
    rows = [("x", '{"n": "old", "m": "kept"}'), ("x", "no object"), ("7", '{"n": "old"}'), ("x", None)]
    found = align_to_schema(spark.createDataFrame(rows, "n string, _rescued_data string"), schema).collect()
    assert [r.n for r in found] == [None, None, 7, None]
    assert [json.loads(r[1]) for r in found] == [{"n": "x", "m": "kept"}, {"_rescued_data": "no object", "n": "x"},
                                                 {"n": "old"}, {"n": "x"}]


def test_a_feed_that_is_a_folder_gets_later_files(spark, tmp_path):
    folder = f"{tmp_path}/market_prices.parquet"
    quote = spark.createDataFrame([(NOON, "SE3", 1.0, "b", 1.0, "s", NOON, None)], raw.MARKET_PRICES)
    for count in (1, 2):
        quote.coalesce(1).write.mode("append").parquet(folder)
        assert ingest_feed_from_folder(spark, str(tmp_path), "market_prices").count() == count


def test_a_new_column_keeps_its_first_type(spark, tmp_path):
    schema = StructType([StructField("k", LongType()), StructField("_rescued_data", StringType())])
    for value in (5, "five"):
        spark.createDataFrame([(1, value)], ["k", "extra"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stored = ingest_feed(spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/state", schema, fmt="parquet",
                             table_name=None)
    assert sorted(map(str, (tuple(r) for r in stored.select("k", "extra", "_rescued_data").collect()))) == [
        "(1, 5, None)", "(1, None, '{\"extra\":\"five\"}')"]


def test_only_an_absent_table_is_missing(spark, tmp_path):
    assert table_status(spark, {"t": f"{tmp_path}/none"}).first().status == "MISSING"
    (tmp_path / "bad.parquet").write_text("damaged on purpose for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        table_status(spark, {"t": f"{tmp_path}/bad.parquet"}).collect()
