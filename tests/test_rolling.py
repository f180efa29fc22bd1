"""Trailing-week audiences for every day equal a brute-force count per day."""

import datetime as dt
import random

from tests.builders import views
from viewlens.operators.rolling import rolling_week_audience


def _brute(rows, day):
    def users(lo, hi):
        return {u for u, t in rows if t is not None and lo < t < hi}

    start = dt.datetime.combine(day, dt.time())
    week = users(start - dt.timedelta(days=6), start + dt.timedelta(days=1))
    prev = users(start - dt.timedelta(days=13), start - dt.timedelta(days=6))
    lapsed = len(prev - week)
    return len(week), len(prev), lapsed


def test_rolling_week_audience_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for _ in range(400):
        user = rng.choice(["a", "b", "c", "d", "e", "f", None])
        t = base + dt.timedelta(days=rng.randrange(40))
        if rng.random() < 0.3:
            t += dt.timedelta(seconds=rng.randrange(1, 86400))  # otherwise an exact midnight
        rows.append((user, t))
    df = views(spark, [{"userID": u, "firstEvent": t.isoformat(sep=" ")} for u, t in rows])
    first, last = dt.date(2026, 3, 10), dt.date(2026, 4, 12)
    got = {r.day: (r.weekly_active_users, r.previous_viewers, r.lapsed) for r in rolling_week_audience(df, first, last).collect()}
    day = first
    while day <= last:
        expected = _brute(rows, day)
        assert got.get(day, (0, 0, 0)) == expected, (day, got.get(day), expected)
        day += dt.timedelta(days=1)


def test_rolling_entity_weeks_equal_copying_views_to_each_week(spark, data_dir):
    from pyspark.sql import functions as F

    from viewlens.operators import entities
    from viewlens.operators.periods import rolling_week_rows
    from viewlens.operators.rolling import rolling_entity_weeks
    from viewlens.sources import tables

    cols = ["week_end", "title", "started_views", "active_users", "seconds", "complete_views", "views_with_runtime"]
    for dataset in ("sf0.001", "odd"):
        v = tables.interactions(spark, f"{data_dir}/{dataset}")
        for step in (1, 3):
            fast = rolling_entity_weeks(v, "title", "2026-03-01", "2026-03-31", step).select(*cols)
            copied = rolling_week_rows(v.where(F.col("title").isNotNull()), "2026-03-01", "2026-03-31", step)
            slow = entities.weekly_entity_metrics(copied, "title").select(*cols)
            assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, slow.collect()), key=str)


def test_daily_title_weeks_in_backfill(spark, small, scratch_dir):
    import os

    from viewlens.plans import backfill
    from viewlens.sources import store

    base = os.path.join(scratch_dir, "store")
    out = backfill.backfill_daily_reports(
        spark, small, "2026-03-01", "2026-03-05", step_days=1, store_dir=base, kinds=("content",)
    )
    titles = spark.read.parquet(f"{small}/titles.parquet").count()
    assert sorted(r.rows for r in out.collect()) == [titles] * 5
    table = store.read_report(spark, f"{base}/content_by_week_step1")
    assert table.count() == table.select("id").distinct().count() == 5 * titles
