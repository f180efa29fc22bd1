"""Composite reports agree with the standalone jobs they assemble."""

import pytest
from pyspark.sql import functions as F

from viewlens.plans import overviews, reports, weekly
from viewlens.sources import tables


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def _board(df, board):
    return [(r.rank, r.entity, round(r.value, 9)) for r in df.where(F.col("board") == board).orderBy("rank").collect()]


def test_service_overview_profiles_are_shares(spark, root):
    sections = overviews.service_overview_content(spark, root)
    sums = {r.section: r.total for r in sections.groupBy("section").agg(F.sum("value").alias("total")).collect()}
    assert abs(sums["hour_of_day"] - 1.0) < 1e-9
    assert abs(sums["day_of_week"] - 1.0) < 1e-9
    assert abs(sums["action_time_shares"] - 1.0) < 1e-9
    genres = weekly.top_tag_by_views(spark, root, k=20).orderBy("rank").collect()
    got = sections.where(F.col("section") == "genres_by_views").orderBy("rank").collect()
    assert [(r.label, round(r.value, 9)) for r in got] == [(g.tag_value, round(g.share, 9)) for g in genres]


def test_channel_overview_matches_the_week(spark, root):
    sections = overviews.service_overview_channels(spark, root)
    weekdays = sections.where(F.col("section") == "day_of_week").orderBy("rank").collect()
    direct = weekly.views_by_weekday(spark, root).orderBy("weekday").collect()
    assert [(r.label, round(r.value, 9)) for r in weekdays] == [(d.weekday_name, round(d.share, 9)) for d in direct]
    hours = sections.where(F.col("section") == "hour_of_day").agg(F.sum("value")).first()[0]
    assert abs(hours - 1) < 1e-9
    genres = weekly.genre_viewtime_shares(spark, root).orderBy("rank").collect()
    got = sections.where(F.col("section") == "genres_by_viewtime").orderBy("rank").collect()
    assert [(r.label, round(r.value, 9)) for r in got] == [(g.genre, round(g.share, 9)) for g in genres]
    crosstab = sections.where(F.col("section") == "package_crosstab").groupBy("series").agg(F.sum("value").alias("n"))
    from viewlens.plans import packages

    direct = packages.package_crosstab(spark, root).agg(F.sum("t1"), F.sum("t2"), F.sum("t3")).first()
    assert {r.series: r.n for r in crosstab.collect()} == {"T1": direct[0], "T2": direct[1], "T3": direct[2]}


def test_daily_summary_matches_daily_kpis(spark, root):
    summary = overviews.daily_service_summary(spark, root, "2026-07-01", "2026-07-31").orderBy("day").collect()
    kpis = reports.service_kpis(
        tables.interactions(spark, root), tables.users(spark, root), "2026-07-01", "2026-07-31"
    ).orderBy("day").collect()
    assert [(r.day, r.views, r.viewers) for r in summary] == [(k.day, k.started_views, k.daily_active_users) for k in kpis]
    for r in summary:
        if r.top_genres:
            assert abs(sum(g.share for g in r.top_genres) - 1.0) < 1e-9
        assert abs(sum(a.share for a in r.action_shares) - 1.0) < 1e-9
        assert len(r.top_programs) <= 10


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("tag", ["category", "device", "channelName", "title"])
def test_one_pass_leaderboards_equal_single_boards(spark, data_dir, dataset, tag):
    from viewlens.operators import rankings
    from viewlens.operators.periods import week_rows

    week = week_rows(tables.interactions(spark, f"{data_dir}/{dataset}"), "2026-07-26")
    boards = rankings.tag_leaderboards(
        week, tag, "t", {"views": 10, "viewtime": 7, "completion": 5, "user_viewtime": 10}, min_complete=3
    )
    got = {}
    for r in boards.collect():
        got.setdefault(r.section, []).append((r.rank, r.label, round(r.value, 9)))
    minutes = week.agg(F.sum("duration")).first()[0] // 60
    expected = {
        "t_by_views": [(r.rank, r.tag_value, round(r.share, 9)) for r in rankings.tag_views(week, tag, 10).collect()],
        "t_by_viewtime": [(r.rank, r.tag_value, round(r.minutes / minutes, 9)) for r in rankings.tag_viewtime(week, tag, 7).collect()],
        "t_by_completion": [
            (r.rank, r.tag_value, round(r.completion_ratio, 9)) for r in rankings.tag_completion(week, tag, 5, 3).collect()
        ],
        "t_by_user_viewtime": [
            (r.rank, r.tag_value, round(r.minutes_per_viewer, 9)) for r in rankings.tag_user_viewtime(week, tag, 10).collect()
        ],
    }
    for section, rows in expected.items():
        assert sorted(got.get(section, [])) == sorted(rows), section
