"""Approximate aggregates against exact answers, and the churn model on held-out weeks."""

import pytest
from pyspark.sql import functions as F

from tests.builders import subscriptions, users, views
from tests.oracle import duckdb_rows
from viewlens.plans import approx, risk
from viewlens.sources import tables


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_viewer_estimates_within_five_percent(spark, root):
    got = {(str(r.day), r.title): (r.views, r.viewers_estimate) for r in approx.approx_daily_active_users(spark, root).collect()}
    _, exact = duckdb_rows(root, """
        SELECT CAST(firstEvent AS DATE), title, count(*),
               count(DISTINCT userID) + max(CASE WHEN userID IS NULL THEN 1 ELSE 0 END)
        FROM interactions
        WHERE firstEvent IS NOT NULL AND firstEvent <> date_trunc('day', firstEvent) AND title IS NOT NULL
        GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for day, title, views, viewers in exact:
        v, est = got[(str(day), title)]
        assert v == views
        assert abs(est - viewers) <= 0.05 * viewers


def test_quantiles_are_viewer_values_near_the_requested_rank(spark, root):
    got = approx.approx_viewtime_quantiles(spark, root).collect()
    weeks = tables.interactions(spark, root)
    from viewlens.operators.periods import week_grid_rows

    per = (
        week_grid_rows(weeks, "2026-02-08", "2026-07-26")
        .groupBy("week_end", "userID")
        .agg((F.coalesce(F.sum("duration"), F.lit(0)) / 60.0).alias("m"))
        .groupBy("week_end")
        .agg(F.sort_array(F.collect_list("m")).alias("ms"))
        .collect()
    )
    values = {str(r.week_end): r.ms for r in per}
    for r in got:
        ms = values[str(r.week_end)]
        assert r.viewers == len(ms)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, m in enumerate(ms) if abs(m - est) < 1e-9]
            assert ranks, (q, est)
            assert min(abs(k - q * len(ms)) for k in ranks) <= 0.01 * len(ms) + 1


def test_heavy_titles_membership_and_counts(spark, root):
    got = {(str(r.week_end), r.title): r.views_estimate for r in approx.approx_top_titles(spark, root).collect()}
    _, exact = duckdb_rows(root, """
        WITH v AS (
          SELECT *, CAST(firstEvent AS DATE) AS d FROM interactions
          WHERE firstEvent > TIMESTAMP '2026-02-02 00:00:00' AND firstEvent < TIMESTAMP '2026-07-27 00:00:00'),
        k AS (SELECT *, d + CAST(((date_diff('day', d, DATE '2026-02-08') % 7) + 7) % 7 AS INTEGER) AS w FROM v),
        kk AS (SELECT * FROM k WHERE NOT (firstEvent = date_trunc('day', firstEvent) AND d = w - 6)),
        n AS (SELECT w, count(*) AS total FROM kk GROUP BY 1)
        SELECT kk.w, title, count(*), any_value(n.total) FROM kk JOIN n ON n.w = kk.w
        WHERE title IS NOT NULL GROUP BY 1, 2""")
    for w, title, n, total in exact:
        key = (str(w), title)
        if n >= 0.01 * total:
            assert key in got and abs(got[key] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert key not in got


def test_risk_model_beats_chance_on_a_held_out_week(spark, root):
    rows = risk.user_weeks(
        tables.interactions(spark, root), tables.users(spark, root), tables.subscriptions(spark, root),
        "2026-02-08", "2026-07-26",
    ).cache()
    assert risk.held_out_auc(rows, "2026-07-19") > 0.55


def test_risk_scores_one_row_per_last_week_viewer(spark, root):
    scores = risk.hibernation_risk_scores(spark, root)
    lowest, highest = scores.agg(F.min("risk"), F.max("risk")).first()
    assert 0.0 <= lowest <= highest <= 1.0
    _, viewers = duckdb_rows(root, """
        SELECT count(DISTINCT userID) + max(CASE WHEN userID IS NULL THEN 1 ELSE 0 END) FROM interactions
        WHERE firstEvent > TIMESTAMP '2026-07-20 00:00:00' AND firstEvent < TIMESTAMP '2026-07-27 00:00:00'""")
    assert scores.count() == viewers[0][0]


def test_active_days_need_no_grouping_by_day(spark):
    times = ["2026-03-02 08:00:00", "2026-03-02 20:00:00", "2026-03-05 10:00:00", "2026-03-08 23:00:00", "2026-03-09 10:00:00"]
    log = views(spark, [{"userID": "1", "firstEvent": t} for t in times])
    weeks = risk.user_weeks(log, users(spark, []), subscriptions(spark, []), "2026-03-08", "2026-03-15")
    assert {str(r.week_end): r.active_days for r in weeks.collect()} == {"2026-03-08": 3, "2026-03-15": 1}
    assert "distinct" not in weeks._jdf.queryExecution().executedPlan().toString()
