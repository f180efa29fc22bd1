"""Dashboard documents against the weekly jobs, and stored reports after a rerun."""

import pytest
from pyspark.sql import functions as F

from tests.builders import views
from viewlens.plans import dashboard, weekly

WEEK = "2026-06-06"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_documents_match_the_weekly_jobs(spark, data_dir, dataset, scratch_dir):
    root = f"{data_dir}/{dataset}"
    found = {r.id: [(x.label, round(x.value, 9)) for x in r.data] for r in dashboard.overview_documents(spark, root, min_complete=3, store_dir=scratch_dir).collect()}

    def board(job, label, value, order="rank", **params):
        return [(str(r[label]), round(float(r[value]), 9)) for r in job(spark, root, week_end=WEEK, **params).orderBy(order).collect()]

    days = board(weekly.views_by_weekday, "weekday_name", "share", "weekday")
    viewtime = board(weekly.top_tag_by_viewtime, "tag_value", "minutes", tag="category", k=20)
    log = spark.read.parquet(f"{root}/interactions.parquet").where("firstEvent > '2026-05-31' and firstEvent < '2026-06-07'")
    minutes = log.agg(F.sum("duration")).first()[0] // 60
    hours = {r.h: r["count"] for r in log.groupBy(F.hour("firstEvent").alias("h")).count().collect()}
    wanted = {
        "hour-of-day": [(str(h), round(hours.get(h, 0) / log.count(), 9)) for h in range(24)],
        "day-of-week": [(name[:3], share) for name, share in days],
        "genre-by-started-views": board(weekly.top_tag_by_views, "tag_value", "share", tag="category", k=20),
        "device-by-started-views": board(weekly.top_tag_by_views, "tag_value", "share", tag="device", k=10),
        "location-by-started-views": board(weekly.top_tag_by_views, "tag_value", "share", tag="city", k=10),
        "genre-by-viewtime": [(genre, round(n / minutes, 9)) for genre, n in viewtime],
        "genre-by-user-viewtime": board(weekly.top_tag_by_user_viewtime, "tag_value", "minutes_per_viewer", tag="category", k=20),
        "genre-by-completion-ratio": board(weekly.top_tag_by_completion, "tag_value", "completion_ratio", tag="category", k=20, min_complete=3),
        "device-by-completion-ratio": board(weekly.top_tag_by_completion, "tag_value", "completion_ratio", tag="device", k=10, min_complete=3),
        "user-by-complete-views": board(weekly.users_by_completed_views, "bucket", "users", "ordinal"),
        "user-by-viewtime": board(weekly.users_by_viewtime, "bucket", "users", "ordinal"),
    }
    assert found.keys() == wanted.keys() | {"action-type-overview"}
    for name, rows in wanted.items():
        assert found[name] == rows, name
    assert abs(sum(share for _, share in found["action-type-overview"]) - 1) < 1e-6


def test_chosen_views_and_reruns(spark, scratch_dir):
    rows = [{"firstEvent": "2026-06-01 10:00:00", "userID": str(n), "device": d, "duration": 60} for n, d in enumerate(["Web", "Web", "TV"])]
    views(spark, rows).write.parquet(f"{scratch_dir}/interactions.parquet")
    ask = lambda **more: {r.id: r.data for r in dashboard.overview_documents(spark, scratch_dir, store_dir=f"{scratch_dir}/store", **more).collect()}
    assert [tuple(x) for x in ask()["device-by-started-views"]] == [("Web", 2 / 3), ("TV", 1 / 3)]
    chosen = ask(column="device", values=["TV"])
    assert [tuple(x) for x in chosen["device-by-started-views"]] == [("TV", 1.0)] and len(chosen) == 12
    nothing = ask(week_end="2026-07-05")
    assert len(nothing) == 12 and nothing["genre-by-viewtime"] == [] and {x.value for x in nothing["hour-of-day"]} == {0.0}


def test_refreshed_reports_replace_their_day(spark, small, scratch_dir):
    first = {r.report: r.rows for r in dashboard.dashboard_refresh(spark, small, "2026-07-19", store_dir=scratch_dir).collect()}
    dashboard.dashboard_refresh(spark, small, "2026-07-26", store_dir=scratch_dir)
    again = {r.report: r.rows for r in dashboard.dashboard_refresh(spark, small, "2026-07-19", store_dir=scratch_dir).collect()}
    assert first == again and len(first) == 5 and min(first.values()) > 0 and first["daily_summary"] == 1
    days = spark.read.parquet(f"{scratch_dir}/dashboard/daily_summary").select("anchor", "day").collect()
    assert len(days) == 2 and all(r.anchor == r.day for r in days)
