"""The maintained incident table equals one that is built anew from everything delivered."""

from __future__ import annotations

from datetime import datetime, timezone

from gridlake.operators.events import clean_events
from gridlake.plans.restatement import apply_delivery, incident_restatement, restated_figures, summarise
from gridlake.sources import raw


def same_rows(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_only_changed_days_are_written(spark, tmp_path):
    at = lambda day: datetime(2024, 1, day, 12, tzinfo=timezone.utc)
    row = lambda name, day, minutes, sent: (name, at(day), "fault", "S1", "Oslo", minutes, 50, "low", "x", at(sent), None)
    deliver = lambda *rows: apply_delivery(spark, str(tmp_path), spark.createDataFrame(rows, raw.GRID_EVENTS))
    deliver(row("a", 1, 10, 5), row("b", 2, 20, 5), row("c", 3, 30, 5))
    files = {p: p.stat().st_mtime_ns for p in tmp_path.glob("daily/event_day=2024-01-01/*.parquet")}
    changes = deliver(row("b", 2, 25, 6), row("c", 3, None, 6), row("d", 3, 10, 2), row("d", 3, -1, 7))
    assert sorted((r.event_day.day, *tuple(r)[3:]) for r in restated_figures(changes).collect()) == [
        (2, 1, 1, 20, 25, 50, 50), (3, 1, 0, 30, 0, 50, 0)]
    assert files and files == {p: p.stat().st_mtime_ns for p in tmp_path.glob("daily/event_day=2024-01-01/*.parquet")}
    stored = spark.read.parquet(f"{tmp_path}/daily")
    assert sorted((r.event_day.day, r.total_duration_minutes) for r in stored.collect()) == [(1, 10), (2, 25)]


def test_summary_shuffles_only_what_it_reads(spark):
    plan = summarise(spark.createDataFrame([], raw.GRID_EVENTS))._jdf.queryExecution().executedPlan().toString()
    assert "duration_minutes" in plan
    cleaning = [line for line in plan.splitlines() if "partial_min(struct(" in line]
    assert cleaning and not any(c in line for line in cleaning for c in ("substation_id", "source_system", "last_updated_ts", "_rescued_data"))
