"""The chunked windows equal the plain per-entity windows they replace.

Small chunk sizes force many chunk boundaries (and halos) on small data; the
expected values come from an ordinary window over the whole entity.
"""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlake.functions.columns import epoch_seconds
from gridlake.functions.ranking import global_rank, top_k
from gridlake.functions.windows import chunk_by_rank, chunk_by_time, drop_halo, rows_frame, CHUNK, HALO
from gridlake.plans import layers


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    out = []
    for i in range(n):
        zone = rnd.choice(["A", "A", "A", "B", "C"])  # a hot entity with most rows
        ts = base + dt.timedelta(hours=rnd.randrange(24 * 40), seconds=i)
        out.append((zone, ts, rnd.uniform(-5, 100)))
    return out


def test_rank_chunks_match_plain_window(spark):
    df = spark.createDataFrame(_rows(), "zone string, ts timestamp, x double")
    chunked = chunk_by_rank(df, ["zone"], ["ts"], "ts", 23, chunk_rows=37)
    got = drop_halo(chunked.withColumns({
        "prev": F.lag("x").over(rows_frame(["zone"])),
        "avg24": F.avg("x").over(rows_frame(["zone"], 23)),
        "sd24": F.stddev_samp("x").over(rows_frame(["zone"], 23)),
    }))
    w = Window.partitionBy("zone").orderBy("ts")
    want = df.withColumns({"prev": F.lag("x").over(w), "avg24": F.avg("x").over(w.rowsBetween(-23, 0)),
                           "sd24": F.stddev_samp("x").over(w.rowsBetween(-23, 0))})
    a = sorted(got.select("zone", "ts", "prev", "avg24", "sd24").collect())
    b = sorted(want.select("zone", "ts", "prev", "avg24", "sd24").collect())
    assert len(a) == len(b) == 600
    for x, y in zip(a, b):
        assert x.zone == y.zone and x.ts == y.ts and x.prev == y.prev
        assert abs(x.avg24 - y.avg24) < 1e-9
        assert (x.sd24 is None and y.sd24 is None) or abs(x.sd24 - y.sd24) < 1e-9


def test_time_chunks_match_plain_range_window(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(500):
        sub = rnd.choice(["S1", "S1", "S2", None])  # NULL ids form one group
        secs = rnd.randrange(0, 20 * 86400)
        rows.append((sub, base + dt.timedelta(seconds=secs), rnd.randrange(100)))
    rows += [("S1", base + dt.timedelta(seconds=5000), 1), ("S1", base + dt.timedelta(seconds=5000), 2)]
    df = spark.createDataFrame(rows, "sub string, ts timestamp, d int").withColumn("secs", epoch_seconds("ts"))
    staged = chunk_by_time(df, "secs", 86400, bucket_seconds=2 * 86400)
    w = Window.partitionBy("sub", CHUNK).orderBy("secs").rangeBetween(-86400, 0)
    got = staged.withColumns({"n": F.count(F.lit(1)).over(w), "s": F.sum("d").over(w)}).where(~F.col(HALO))
    plain = Window.partitionBy("sub").orderBy("secs").rangeBetween(-86400, 0)
    want = df.withColumns({"n": F.count(F.lit(1)).over(plain), "s": F.sum("d").over(plain)})
    key = lambda r: (r.sub or "", r.secs, r.d, r.n, r.s)
    assert sorted(map(key, got.select("sub", "secs", "d", "n", "s").collect())) == \
        sorted(map(key, want.select("sub", "secs", "d", "n", "s").collect()))


def test_global_rank_and_top_k(spark):
    df = spark.createDataFrame([(i % 17, i) for i in range(400)], "g int, i int").repartition(5)
    ranked = global_rank(df, [F.col("g").desc(), F.col("i").asc()]).collect()
    expected = sorted(((r.g, r.i) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [(r.g, r.i) for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, 401))
    head = top_k(df, [F.col("g").desc(), F.col("i").asc()], 7).collect()
    assert [(r.g, r.i, r["rank"]) for r in sorted(head, key=lambda r: r["rank"])] == \
        [(g, i, n + 1) for n, (g, i) in enumerate(expected[:7])]


def test_results_do_not_depend_on_partitioning(spark):
    """The cleaned prices give the same rolling statistics however the input is split."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    from gridlake.plans import feeds
    prices = layers.cleaned_prices(spark, folder)
    a = feeds.price_rolling_stats(prices)
    b = feeds.price_rolling_stats(prices.repartition(13, "price_eur_mwh"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ordinal_order_by_labels(spark):
    df = spark.createDataFrame([("aging", 1), ("new", 2), ("weird", 3), (None, 4), ("old", 5), ("new", 0)],
                               "category string, id int")
    from gridlake.functions.ranking import ordinal_order
    out = ordinal_order(df, "category", ["new", "modern", "mature", "aging", "old"], ["id"]).collect()
    got = [(r.category, r.ordinal, r.position) for r in sorted(out, key=lambda r: r.position)]
    assert got == [("new", 1, 1), ("new", 1, 2), ("aging", 4, 3), ("old", 5, 4), ("weird", None, 5), (None, None, 6)]


def test_catalog_table_status(spark):
    from gridlake.plans import quality
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("status_probe")
    rows = {r.table_name: r for r in quality.catalog_table_status(spark, ["status_probe", "no_such_table"]).collect()}
    assert (rows["status_probe"].row_count, rows["status_probe"].status) == (1, "OK")
    assert rows["no_such_table"].status == "MISSING" and rows["no_such_table"].row_count is None
