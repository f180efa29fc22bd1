"""Periods answered from stored summaries: against SQL, against exact counts, and after the log has changed."""

import datetime as dt
from collections import defaultdict

import pytest

from tests.builders import views
from tests.oracle import assert_matches_sql, duckdb_rows
from viewlens.plans import merged
from viewlens.sources import summaries


def close(estimate, exact, size):
    return abs(estimate - exact) <= max(2, 0.05 * size)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_period_viewers_match_sql(spark, data_dir, dataset, scratch_dir):
    root = f"{data_dir}/{dataset}"
    for _ in range(2):
        assert_matches_sql(merged.period_viewers_exact(spark, root, store_dir=scratch_dir), root, merged.PERIOD_VIEWERS_EXACT_SQL)


def test_new_days_leave_stored_viewers_valid(spark, scratch_dir):
    def log(name, rows):
        views(spark, rows).write.parquet(f"{scratch_dir}/{name}/interactions.parquet")
        return f"{scratch_dir}/{name}"

    first = [{"userID": u, "firstEvent": f"2026-03-0{d} 10:00:00"} for u, d in (("a", 1), ("b", 1), ("b", 2), (None, 2), ("A", 3))]
    later = [{"userID": u, "firstEvent": f"2026-03-0{d} 11:00:00"} for u, d in (("c", 2), ("c", 5), ("a", 5), (None, 5), ("d", 6))]
    old, new = log("old", first), log("new", [*first, *later])
    ask = lambda root, periods, **more: {
        (r.period_start.day, r.period_end.day): (r.viewers, r.viewer_days)
        for r in merged.period_viewers_exact(spark, root, [(f"2026-03-0{a}", f"2026-03-0{b}") for a, b in periods], store_dir=f"{scratch_dir}/store", **more).collect()
    }
    assert ask(old, [(1, 3), (2, 2), (4, 4), (1, 3)]) == {(1, 3): (4, 5), (2, 2): (2, 2), (4, 4): (0, 0)}
    # The second day is stored, so its late view counts only once the day is renewed.
    assert ask(new, [(1, 6), (2, 2), (6, 6)]) == {(1, 6): (6, 9), (2, 2): (2, 2), (6, 6): (1, 1)}
    assert ask(new, [(1, 6), (2, 2)], renew_from="2026-03-02") == {(1, 6): (6, 10), (2, 2): (3, 3)}
    numbers = [r.number for r in spark.read.parquet(f"{scratch_dir}/store/viewer_numbers/v0").collect()]
    assert sorted(numbers) == list(range(1, 7))


AUDIENCES = """
SELECT title, CAST(date_trunc('month', firstEvent) AS DATE) AS month, coalesce('u' || userID, 'none') AS viewer, count(*) AS n
FROM interactions
WHERE title IS NOT NULL AND firstEvent > TIMESTAMP '2026-02-01' AND firstEvent < TIMESTAMP '2026-08-01' AND firstEvent <> date_trunc('month', firstEvent)
GROUP BY 1, 2, 3
"""


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_audience_estimates_are_within_their_error(spark, data_dir, dataset, scratch_dir):
    root = f"{data_dir}/{dataset}"
    months, whole, count = defaultdict(set), defaultdict(set), defaultdict(int)
    for title, month, viewer, n in duckdb_rows(root, AUDIENCES)[1]:
        months[title, month].add(viewer)
        whole[title].add(viewer)
        count[title] += n
    anchor = whole[min(count, key=lambda t: (-count[t], t))]
    wanted = {("anchor", t, None): (a, anchor) for t, a in whole.items()}
    for title in whole:
        for before, after in zip(range(2, 7), range(3, 8)):
            a, b = months.get((title, dt.date(2026, before, 1)), set()), months.get((title, dt.date(2026, after, 1)), set())
            if a or b:
                wanted["month", title, dt.date(2026, after, 1)] = a, b
    rows = {(r.comparison, r.title, r.month): r for r in merged.audience_set_estimates(spark, root, store_dir=scratch_dir).collect()}
    assert rows.keys() == wanted.keys()
    for key, (a, b) in wanted.items():
        exact = (len(a), len(b), len(a & b), len(a - b))
        assert all(close(got, n, len(a | b)) for got, n in zip(rows[key][3:], exact)), (key, exact, rows[key])


def test_large_audiences_are_within_their_error(spark, scratch_dir):
    users = spark.range(300_000).selectExpr("concat('v', id) AS userID", "explode(array_compact(array(if(id < 200000, 2, null), if(id >= 120000, 3, null)))) AS m")
    log = users.selectExpr("userID", "'hit' AS title", "make_timestamp(2026, m, 5, 12, 0, 0) AS firstEvent", "1L AS duration")
    log.write.parquet(f"{scratch_dir}/interactions.parquet")
    found = {r.comparison + str(r.month): r for r in merged.audience_set_estimates(spark, scratch_dir, store_dir=f"{scratch_dir}/store").collect()}
    assert all(close(got, n, 300_000) for got, n in zip(found["month2026-03-01"][3:], (200_000, 180_000, 80_000, 120_000)))
    assert close(found["anchorNone"].shared, 300_000, 300_000)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_duration_quantiles_are_within_their_rank_error(spark, data_dir, dataset, scratch_dir):
    root = f"{data_dir}/{dataset}"
    sql = "SELECT title, CAST(firstEvent AS DATE) AS day, duration FROM interactions WHERE title IS NOT NULL AND duration >= 0 AND firstEvent <> date_trunc('day', firstEvent)"
    held = defaultdict(list)
    for title, day, duration in duckdb_rows(root, sql)[1]:
        if dt.date(2026, 2, 1) <= day < dt.date(2026, 8, 1):
            for start in (day.replace(day=1), "all"):
                held[start, title].append(duration)
    rows = merged.duration_quantiles_by_title(spark, root, store_dir=scratch_dir).collect()
    assert len(rows) == len(held)
    for r in rows:
        own = held["all" if (r.period_end - r.period_start).days > 31 else r.period_start, r.title]
        n = len(own)
        allowed = max(1, 0.01 * n)
        assert r.views == n
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in own
            assert sum(d < value for d in own) <= q * n + allowed and sum(d <= value for d in own) >= q * n - allowed


def test_summaries_compute_each_period_once(spark, scratch_dir):
    asked = []

    def compute(days):
        asked.append(days)
        return spark.createDataFrame([(d, "k") for d in days if d.day != 2], "day date, key string")

    day = lambda n: dt.date(2026, 1, n)
    read = lambda days, **more: {r.day.day for r in summaries.summaries(spark, f"{scratch_dir}/t", "day", "key", map(day, days), compute, **more).collect()}
    assert read([1, 2, 3]) == {1, 3} and read([2, 3, 4]) == {3, 4} and read([3], renew_from=day(3)) == {3}
    assert asked == [[day(1), day(2), day(3)], [day(4)], [day(3)]]
