"""Viewing jobs against their SQL on clean and odd data, and the estimates against exact counts."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from viewlens.operators.periods import days_rows
from viewlens.plans import channels, cohorts, viewing
from viewlens.sources import store, tables

CASES = [
    (cohorts.audience_cube, cohorts.AUDIENCE_CUBE_SQL),
    (cohorts.viewer_survival, cohorts.VIEWER_SURVIVAL_SQL),
    (channels.hourly_anomalies, channels.HOURLY_ANOMALIES_SQL),
    (channels.channel_ratings, channels.CHANNEL_RATINGS_SQL),
    (viewing.viewing_sessions, viewing.VIEWING_SESSIONS_SQL),
    (viewing.peak_concurrent_views, viewing.PEAK_CONCURRENT_VIEWS_SQL),
    (viewing.series_continuation, viewing.SERIES_CONTINUATION_SQL),
    (viewing.program_audience, viewing.PROGRAM_AUDIENCE_SQL),
    (viewing.title_recommendations, viewing.TITLE_RECOMMENDATIONS_SQL),
    (viewing.interactions_audit, viewing.INTERACTIONS_AUDIT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, data_dir, dataset, job, sql):
    root = f"{data_dir}/{dataset}"
    assert_matches_sql(job(spark, root), root, sql)


def test_peaks_are_looked_for_in_few_minutes(spark):
    minute = lambda n: n * 60 * viewing.MICROS
    # Three views run from minute 10 to 20; before and after, one at a time starts and ends within its minute.
    steps = [(minute(n) + at, minute(n), by) for n in [*range(10), *range(30, 40)] for at, by in ((1, 1), (2, -1))]
    steps += [(minute(n) + at, minute(n), by) for n, by in ((10, 1), (20, -1)) for at in (1, 2, 3)]
    found = viewing.peak_minutes(spark.createDataFrame(steps, "at long, minute long, step int")).collect()
    assert [(r.minute, r.before) for r in found] == [(minute(10), 0), (minute(20), 3)]


def test_audit_parts_the_whole_log(spark, odd, scratch_dir):
    viewing.interactions_audit(spark, odd, store_dir=scratch_dir)
    usable, rest = (store.read_report(spark, f"{scratch_dir}/audit/{t}") for t in ("usable", "quarantined"))
    log = tables.interactions(spark, odd)
    assert usable.unionByName(rest.drop("failed")).exceptAll(log).count() == 0
    assert usable.count() + rest.count() == log.count()


def test_estimates_are_close_to_exact_counts(spark, medium, scratch_dir):
    got = {r.day: r for r in viewing.daily_viewers_estimate(spark, medium, store_dir=scratch_dir).collect()}
    seen = days_rows(tables.interactions(spark, medium), "2026-01-20", "2026-07-31").select("day", F.coalesce("userID", F.lit("none")).alias("u")).distinct()
    exact = {r.day: r.n for r in seen.groupBy("day").agg(F.count("*").alias("n")).collect()}
    week = seen.select(F.explode(F.sequence("day", F.date_add("day", 6))).alias("day"), "u").distinct().groupBy("day").agg(F.count("*").alias("n"))
    weekly = {r.day: r.n for r in week.collect()}
    assert len(got) == 181
    for day, row in got.items():
        for estimate, n in ((row.viewers_estimate, exact.get(day, 0)), (row.viewers_7d_estimate, weekly.get(day, 0))):
            assert abs(estimate - n) <= max(2, 0.05 * n)


def plan_lines(df, word):
    return [line for line in df._jdf.queryExecution().toString().splitlines() if word in line]


def test_cube_does_not_copy_viewers_to_every_grouping(spark, small):
    expanded = plan_lines(cohorts.audience_cube(spark, small), "Expand")
    assert expanded and not any("viewer#" in line or "userID#" in line for line in expanded)


def test_audit_does_not_send_whole_rows_to_find_copies(spark, small, scratch_dir):
    sent = plan_lines(viewing.interactions_audit(spark, small, store_dir=scratch_dir), "hashpartitioning")
    assert sent and not any("releaseYear#" in line for line in sent)
