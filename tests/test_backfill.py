"""Backfill: a stopped run resumes without gaps or duplicates and equals single-period runs."""

import os

from pyspark.sql import functions as F

from viewlens.plans import backfill, reports
from viewlens.sources import store, tables


def test_backfill_resumes_and_matches_single_runs(spark, small, scratch_dir):
    base = os.path.join(scratch_dir, "store")
    args = dict(first_day="2026-03-01", last_day="2026-03-29", step_days=7, store_dir=base, run_id="r1")
    # A run that stops after the first report, then the resumed run.
    first = backfill.backfill_daily_reports(spark, small, kinds=("service",), **args)
    assert sorted(r.report for r in first.collect()) == ["service"] * 5
    done = backfill.backfill_daily_reports(spark, small, **args)
    again = backfill.backfill_daily_reports(spark, small, **args)
    rows = sorted(tuple(r) for r in done.collect())
    assert rows == sorted(tuple(r) for r in again.collect())
    assert len(rows) == 15
    service = store.read_report(spark, f"{base}/service")
    assert service.count() == service.select("day").distinct().count() == 5
    tags = store.read_report(spark, f"{base}/tags/device")
    assert tags.count() == tags.select("day", "tag_value").distinct().count()
    for day in ("2026-03-01", "2026-03-15"):
        single = reports.tag_kpis(tables.interactions(spark, small), "device", day, day)
        stored = tags.where(F.col("day") == day).select(*single.columns)
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, single.collect()), key=str)
    content = store.read_report(spark, f"{base}/content_by_week")
    assert content.count() == content.select("id").distinct().count()
