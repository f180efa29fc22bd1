"""Hand-built rows for the boundary rules: completion, period bounds, NULL users,
churn, time units, buckets, thresholds, late night, engagement, packages and slugs."""

import re

from pyspark.sql import functions as F

from tests.builders import subscriptions, users, views
from viewlens.functions.columns import completed_views_bucket, tag_slug, viewtime_bucket
from viewlens.operators import audience, distributions, entities, metrics, packages, rankings
from viewlens.operators.periods import week_grid_rows, week_rows
from viewlens.plans.reports import tag_kpis


def test_completion_threshold_and_denominator(spark):
    df = views(spark, [
        {"duration": 900, "runtime": 1000},
        {"duration": 901, "runtime": 1000},
        {"duration": 5, "runtime": None},
        {"duration": 1, "runtime": 0},
    ])
    row = df.agg(metrics.completed_views().alias("c"), metrics.views_with_runtime().alias("r")).first()
    assert (row["c"], row["r"]) == (2, 3)


def test_week_excludes_only_its_opening_midnight(spark):
    df = views(spark, [
        {"firstEvent": "2026-02-02 00:00:00", "userID": "opening"},
        {"firstEvent": "2026-02-05 00:00:00", "userID": "midweek"},
        {"firstEvent": "2026-02-09 00:00:00", "userID": "next"},
    ])
    got = sorted(r.userID for r in week_rows(df, "2026-02-08").collect())
    assert got == ["midweek"]
    # The midnight between two grid weeks closes one and opens the other: it is in neither.
    keyed = {r.userID: str(r.week_end) for r in week_grid_rows(df, "2026-02-08", "2026-02-15").collect()}
    assert keyed == {"midweek": "2026-02-08"}


def test_null_user_counts_once_in_viewers_but_not_in_tag_viewers(spark):
    df = views(spark, [
        {"firstEvent": "2026-03-01 10:00:00", "userID": "a", "device": "Web"},
        {"firstEvent": "2026-03-01 11:00:00", "userID": "a", "device": "Web"},
        {"firstEvent": "2026-03-01 12:00:00", "userID": None, "device": "Web"},
    ])
    assert df.agg(metrics.distinct_viewers().alias("v")).first()["v"] == 2
    assert tag_kpis(df, "device", "2026-03-01", "2026-03-01").first()["active_users"] == 1


def test_churn_ratio_and_empty_previous(spark):
    prev = views(spark, [{"userID": u} for u in ("a", "b", "c")])
    cur = views(spark, [{"userID": u} for u in ("b", "d")])
    row = audience.churn(prev.select("userID"), cur.select("userID")).first()
    assert (row.previous_viewers, row.lapsed) == (3, 2)
    assert abs(row.hibernation - 2 / 3) < 1e-12
    empty = audience.churn(prev.where(F.lit(False)).select("userID"), cur.select("userID")).first()
    assert (empty.previous_viewers, empty.hibernation) == (0, 0.0)


def test_null_user_lapses_only_when_absent(spark):
    prev = views(spark, [{"userID": None}, {"userID": "a"}])
    cur = views(spark, [{"userID": None}])
    lapsed = audience.lapsed_users(prev.select("userID"), cur.select("userID")).collect()
    assert [r.userID for r in lapsed] == ["a"]


def test_minutes_fractional_and_floored(spark):
    df = views(spark, [{"firstEvent": "2026-03-01 10:00:00", "duration": 119, "userID": "a"}])
    row = metrics.view_metrics_by_day(df, "2026-03-01", "2026-03-01").first()
    assert abs(row.minutes - 119 / 60) < 1e-12 and row.whole_minutes == 1


def test_completed_view_buckets(spark):
    df = spark.createDataFrame([(n,) for n in (4, 5, 9, 10, 59, 60)], "n long")
    label, ordinal = completed_views_bucket("n")
    got = [(r.l, r.o) for r in df.select(label.alias("l"), ordinal.alias("o")).collect()]
    assert got == [("5", -1), ("10", 0), ("10", 0), ("20", 1), ("60", 5), ("more than 60", 6)]


def test_viewtime_buckets(spark):
    df = spark.createDataFrame([(s,) for s in (3599, 3600, 7199, 7200, 71999, 72000)], "s long")
    label, ordinal = viewtime_bucket("s")
    got = [(r.l, r.o) for r in df.select(label.alias("l"), ordinal.alias("o")).collect()]
    assert got == [("1 h", -1), ("2 h", 0), ("2 h", 0), ("4 h", 1), ("20 h", 9), ("more than 20 h", 10)]


def test_completion_leaderboard_threshold_is_strict(spark):
    rows = [{"category": "hundred", "duration": 100, "runtime": 100}] * 100
    rows += [{"category": "hundred_one", "duration": 100, "runtime": 100}] * 101
    got = [r.tag_value for r in rankings.tag_completion(views(spark, rows), "category", 10, 100).collect()]
    assert got == ["hundred_one"]


def test_late_night_hours(spark):
    rows = [{"firstEvent": f"2026-03-01 {h:02d}:30:00", "title": f"h{h}", "channelID": "c"} for h in (21, 22, 23, 0, 1)]
    got = sorted(r.title for r in rankings.late_night_favorites(views(spark, rows)).collect())
    assert got == ["h0", "h22", "h23"]


def test_late_night_channel_and_name_choice(spark):
    rows = [
        {"firstEvent": "2026-03-01 22:00:00", "title": "t", "channelID": "c2", "channelName": "Two"},
        {"firstEvent": "2026-03-01 22:10:00", "title": "t", "channelID": "c1", "channelName": "One"},
        {"firstEvent": "2026-03-01 22:20:00", "title": "t", "channelID": "c1", "channelName": None},
        {"firstEvent": "2026-03-01 22:30:00", "title": "t", "channelID": "c2", "channelName": "Deux"},
    ]
    row = rankings.late_night_favorites(views(spark, rows)).first()
    assert (row.channelID, row.channelName, row.views) == ("c1", "One", 4)


def test_engagement_pools(spark):
    rows = [{"title": "x", "userID": "u", "duration": 1801}] * 3 + [{"title": "x", "userID": "u", "duration": 1800}]
    df = views(spark, rows)
    assert audience.engaged_pool(df, 3).count() == 0
    assert audience.engaged_pool(df, 2).count() == 1


def test_package_rules(spark):
    subs = subscriptions(spark, [
        ("u1", "X_T2"), ("u1", "X_T3"),
        ("u2", "VIASAT_B"),
        ("u3", "VIASAT_F"), ("u3", "CMORE"),
        ("u4", "base_t3"),
    ])
    got = {r.userID: (r.basicPackage, r.additionalPackage) for r in packages.classify_packages(subs).collect()}
    assert got == {
        "u1": ("T3", "None"),
        "u2": ("T1", "None"),
        "u3": ("T1", "VIASAT & CMORE"),
        "u4": ("T1", "None"),
    }


def test_unknown_user_is_t1_in_viewtime_by_package(spark):
    df = views(spark, [{"userID": "ghost", "duration": 600}, {"userID": None, "duration": 1200}])
    subs = packages.classify_packages(subscriptions(spark, [("u1", "BASE_T3")]))
    got = {r.basicPackage: r.minutes_per_viewer for r in packages.viewtime_by_package(df, subs, "basicPackage", ("T1", "T2", "T3")).collect()}
    assert got == {"T1": 15.0, "T2": 0.0, "T3": 0.0}


def test_slug(spark):
    df = spark.createDataFrame([("Set Top Box (HD)",), ("\t Smart TV \n",)], "t string")
    assert [r.s for r in df.select(tag_slug("t").alias("s")).collect()] == ["set-top-box-hd", "smart-tv"]


def test_package_crosstab_labels(spark):
    u = users(spark, [
        ("a", None, "T1", []),
        ("b", None, "T2", ["CMORE", "VIASAT"]),
        ("c", None, None, None),
        ("d", None, "T3", ["CMORE", "VIASAT"]),
    ])
    got = {r.label: (r.t1, r.t2, r.t3) for r in packages.package_crosstab(u).collect()}
    assert got == {"None": (1, 0, 0), "CMORE & VIASAT": (0, 1, 1), None: (0, 0, 0)}


def test_weekday_profile_is_zero_filled(spark):
    df = views(spark, [{"firstEvent": "2026-03-02 10:00:00"}])
    rows = distributions.views_by_weekday(df).collect()
    assert [r.weekday_name for r in rows][:2] == ["Monday", "Tuesday"]
    assert [r.views for r in rows] == [1, 0, 0, 0, 0, 0, 0]


def test_weekly_viewers_are_told_apart_without_carrying_totals(spark):
    log = views(spark, [
        {"title": "A", "userID": u, "firstEvent": t, "duration": 60}
        for u, t in [("1", "2026-03-02 08:00:00"), ("1", "2026-03-03 08:00:00"), (None, "2026-03-03 09:00:00"), (None, "2026-03-04 09:00:00"), ("1", "2026-03-10 08:00:00")]
    ])
    weeks = entities.weekly_entity_metrics(week_grid_rows(log, "2026-03-08", "2026-03-15"), "title")
    assert {str(r.week_end): (r.started_views, r.active_users, r.seconds) for r in weeks.collect()} == {"2026-03-08": (4, 2, 240), "2026-03-15": (1, 1, 60)}
    plan = weeks._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"keys=\[[^\]]*userID", plan)
