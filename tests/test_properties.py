"""Properties that hold between layers, on the odd tables (NULLs, repeats, repeated keys)."""

from __future__ import annotations

import os

from gridlake.operators.assets import known_substation_ids
from gridlake.operators.operations import orphan_incidents
from gridlake.plans import layers
from gridlake.sources import raw


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_operations_and_orphans_partition_the_incidents(spark):
    folder = _folder()
    events = layers.cleaned_events(spark, folder)
    ops = layers.operations(spark, folder)
    orphans = orphan_incidents(events, known_substation_ids(raw.load(spark, folder, "substations")))
    assert ops.count() + orphans.count() == events.count()
    keys = ops.select("event_id", "timestamp")
    assert keys.count() == keys.distinct().count()  # the join never repeats an incident


def test_silver_grains_are_unique(spark):
    folder = _folder()
    for df, keys in [(layers.silver_prices(spark, folder), ["timestamp", "market_zone"]),
                     (layers.silver_weather(spark, folder), ["timestamp", "region"]),
                     (layers.silver_events(spark, folder), ["event_id", "timestamp"]),
                     (layers.silver_assets(spark, folder), ["substation_id"])]:
        assert df.groupBy(*keys).count().where("count > 1").count() == 0


def test_report_operations_equal_the_full_table_on_shared_columns(spark):
    folder = _folder()
    lean = layers.operations(spark, folder)
    full = layers.operations(spark, folder, full=True).select(*lean.columns)
    assert lean.exceptAll(full).count() == 0 and full.exceptAll(lean).count() == 0
