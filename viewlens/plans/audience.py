"""Audience jobs: engaged pools and programme flow, churn between periods, cohorts,
viewer profiles and user lookups by time range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.periods import as_date, to_pydate, week_end_key
from viewlens.operators import audience
from viewlens.operators.metrics import view_count
from viewlens.operators.packages import classify_packages
from viewlens.operators.rolling import rolling_week_audience, signup_totals
from viewlens.operators.periods import calendar, week_grid_rows
from viewlens.functions.columns import safe_ratio
from viewlens.functions.periods import in_open_range, rows_between
from viewlens.sources import tables
from viewlens.sources.scans import scan_all
from viewlens.sources.staging import settled

BOUNDS = (defaults.DATASET_START, defaults.DATASET_END)

# Default exit range of programme flow: the last eleven days of the log.
EXIT_START = "2026-07-21 00:00:00"
EXIT_END = "2026-08-01 00:00:00"

# Default periods of the two-period churn job: the last two full weeks.
PERIOD_BEFORE = ("2026-07-13 00:00:00", "2026-07-20 00:00:00")
PERIOD_AFTER = ("2026-07-20 00:00:00", "2026-07-27 00:00:00")

# Default half-open range of the user lookups: the whole log.
RANGE_START = "2026-02-01 00:00:00"
RANGE_END = "2026-08-01 00:00:00"


def engaged_users(
    spark: SparkSession, root: str, bounds=BOUNDS, min_views: int = 3, min_duration: int = 1800
) -> DataFrame:
    """For every title, users with more than ``min_views`` views over ``min_duration`` seconds."""
    rows = scan_all(tables.interactions(spark, root), bounds, ["title", "userID", "duration"])
    return audience.engaged_pool(rows, min_views, min_duration)


def program_flow_report(
    spark: SparkSession,
    root: str,
    anchor_title: str | None = None,
    exit_start=EXIT_START,
    exit_end=EXIT_END,
    bounds=BOUNDS,
) -> DataFrame:
    """Per title: engaged (lead-in) and exit (lead-out) pools and their overlap with an anchor audience.

    The anchor audience is the engaged pool of ``anchor_title``; by default
    the most viewed title of the log.
    """
    views = tables.interactions(spark, root)
    inside = in_open_range("firstEvent", *bounds)
    long_view = F.col("duration") > 1800
    pairs = settled(
        views.where(F.col("title").isNotNull())
        .groupBy("title", "userID")
        .agg(
            F.count_if(inside).alias("n"),
            F.count_if(inside & long_view).alias("engaged"),
            F.count_if(in_open_range("firstEvent", exit_start, exit_end) & long_view).alias("exits"),
        )
    )
    engaged, exits = pairs.where("engaged > 3"), pairs.where("exits > 2")
    if anchor_title is None:
        most_viewed = pairs.groupBy("title").agg(F.sum("n").alias("n")).where("n > 0").orderBy(F.desc("n"), "title").limit(1)
        anchor = engaged.join(most_viewed.select("title"), "title", "left_semi")
    else:
        anchor = engaged.where(F.col("title") == anchor_title)
    lead_in = audience.pool_overlap(engaged, anchor, "lead_in")
    lead_out = audience.pool_overlap(exits, anchor, "lead_out")
    joined = lead_in.join(lead_out, "title", "full_outer")
    return joined.select(
        "title",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("lead_in_pool", "lead_in_overlap")
        ],
        F.coalesce("lead_in_ratio", F.lit(0.0)).alias("lead_in_ratio"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("lead_out_pool", "lead_out_overlap")
        ],
        F.coalesce("lead_out_ratio", F.lit(0.0)).alias("lead_out_ratio"),
    )


def period_hibernation(
    spark: SparkSession,
    root: str,
    before=PERIOD_BEFORE,
    after=PERIOD_AFTER,
    action_type: str | None = None,
) -> DataFrame:
    """Share of the earlier period's viewers who did not watch in the later period."""
    views = tables.interactions(spark, root)
    if action_type is not None:
        views = views.where(F.col("actionType") == action_type)
    prev = rows_between(views, *before).select("userID")
    cur = rows_between(views, *after).select("userID")
    return audience.churn(prev, cur)


def weekly_cohort_retention(
    spark: SparkSession,
    root: str,
    first_week_end=defaults.FIRST_WEEK_END,
    last_week_end=defaults.LAST_WEEK_END,
) -> DataFrame:
    """Users grouped by sign-up week, and how many of them watched in each later grid week."""
    first, last = to_pydate(first_week_end), to_pydate(last_week_end)
    users = tables.users(spark, root)
    earliest = users.groupBy("userID").agg(F.min("firstActivity").alias("fa"))
    cohorts = earliest.select(
        "userID", week_end_key("fa", first).alias("cohort_week")
    ).where(F.col("cohort_week").between(as_date(first), as_date(last)))
    active = (
        week_grid_rows(tables.interactions(spark, root), first, last)
        .where(F.col("userID").isNotNull())
        .select("week_end", "userID")
        .distinct()
    )
    sizes = cohorts.groupBy("cohort_week").agg(view_count().alias("cohort_users"))
    counts = (
        cohorts.join(active, "userID")
        .where(F.col("week_end") >= F.col("cohort_week"))
        .groupBy("cohort_week", "week_end")
        .agg(view_count().alias("active"))
    )
    spine = sizes.select(
        "cohort_week",
        "cohort_users",
        F.explode(F.sequence("cohort_week", as_date(last), F.expr("INTERVAL 7 DAYS"))).alias("week_end"),
    )
    out = spine.join(counts, ["cohort_week", "week_end"], "left").select(
        "cohort_week",
        "week_end",
        "cohort_users",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
    )
    return out.withColumn("retention", safe_ratio("active", "cohort_users"))


def viewer_profile(spark: SparkSession, root: str, bounds=BOUNDS) -> DataFrame:
    """One lifetime row per viewer with activity span, volume, completion, favourites and tier."""
    rows = scan_all(tables.interactions(spark, root), bounds)
    packages = classify_packages(tables.subscriptions(spark, root))
    return audience.viewer_profile(rows, packages)


def active_users_in_range(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Distinct users with views in ``start <= firstEvent < end``, with their views."""
    rows = audience.half_open(tables.interactions(spark, root), "firstEvent", start, end)
    return audience.active_users(rows)


def new_users_in_range(spark: SparkSession, root: str, start="2015-01-01 00:00:00", end=None) -> DataFrame:
    """Number of user rows whose first activity is in ``start <= firstActivity < end``."""
    rows = audience.half_open(tables.users(spark, root), "firstActivity", start, end)
    return rows.agg(view_count().alias("new_users"))


def views_of_users_in_range(
    spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END, tier: str = "T3"
) -> DataFrame:
    """Every view in ``start <= firstEvent < end`` by users on ``tier``, each view once."""
    views = tables.interactions(spark, root)
    rows = audience.half_open(views, "firstEvent", start, end)
    members = tables.users(spark, root).where(F.col("basicPackage") == tier).select("userID").distinct()
    return rows.join(members, "userID", "left_semi").select(*views.columns)


_BOUNDS = "firstEvent > TIMESTAMP '2026-02-01 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'"
_COMPLETE = "runtime IS NOT NULL AND duration * 10 > runtime * 9"

ENGAGED_USERS_SQL = f"""
SELECT title, userID, CAST(count(*) AS BIGINT) AS views FROM interactions
WHERE {_BOUNDS} AND title IS NOT NULL AND duration > 1800
GROUP BY 1, 2 HAVING count(*) > 3
"""

PROGRAM_FLOW_REPORT_SQL = f"""
WITH x AS (
  SELECT title FROM interactions WHERE {_BOUNDS} AND title IS NOT NULL
  GROUP BY title ORDER BY count(*) DESC, title LIMIT 1
),
e AS (
  SELECT title, userID FROM interactions
  WHERE {_BOUNDS} AND title IS NOT NULL AND duration > 1800 GROUP BY 1, 2 HAVING count(*) > 3
),
o AS (
  SELECT title, userID FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-07-21 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'
    AND title IS NOT NULL AND duration > 1800 GROUP BY 1, 2 HAVING count(*) > 2
),
a AS (SELECT userID FROM e WHERE title = (SELECT title FROM x)),
li AS (
  SELECT title, count(*) AS pool,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a WHERE a.userID IS NOT DISTINCT FROM e.userID)) AS overlap
  FROM e GROUP BY title
),
lo AS (
  SELECT title, count(*) AS pool,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a WHERE a.userID IS NOT DISTINCT FROM o.userID)) AS overlap
  FROM o GROUP BY title
)
SELECT coalesce(li.title, lo.title) AS title,
       CAST(coalesce(li.pool, 0) AS BIGINT) AS lead_in_pool,
       CAST(coalesce(li.overlap, 0) AS BIGINT) AS lead_in_overlap,
       CASE WHEN coalesce(li.pool, 0) = 0 THEN 0.0 ELSE li.overlap / li.pool END AS lead_in_ratio,
       CAST(coalesce(lo.pool, 0) AS BIGINT) AS lead_out_pool,
       CAST(coalesce(lo.overlap, 0) AS BIGINT) AS lead_out_overlap,
       CASE WHEN coalesce(lo.pool, 0) = 0 THEN 0.0 ELSE lo.overlap / lo.pool END AS lead_out_ratio
FROM li FULL OUTER JOIN lo ON li.title = lo.title
"""

PERIOD_HIBERNATION_SQL = """
WITH p AS (
  SELECT DISTINCT userID FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-07-13 00:00:00' AND firstEvent < TIMESTAMP '2026-07-20 00:00:00'
),
c AS (
  SELECT DISTINCT userID FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-07-20 00:00:00' AND firstEvent < TIMESTAMP '2026-07-27 00:00:00'
),
l AS (SELECT count(*) AS n FROM p WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.userID IS NOT DISTINCT FROM p.userID))
SELECT CAST((SELECT count(*) FROM p) AS BIGINT) AS previous_viewers,
       CAST((SELECT count(*) FROM c) AS BIGINT) AS current_viewers,
       CAST(l.n AS BIGINT) AS lapsed,
       CASE WHEN (SELECT count(*) FROM p) = 0 THEN 0.0 ELSE l.n / (SELECT count(*) FROM p) END AS hibernation
FROM l
"""

WEEKLY_COHORT_RETENTION_SQL = """
WITH fa AS (SELECT userID, min(firstActivity) AS fa FROM users GROUP BY userID),
ck AS (
  SELECT userID, fa,
         CAST(fa AS DATE) + CAST(((date_diff('day', CAST(fa AS DATE), DATE '2026-02-08') % 7) + 7) % 7 AS INTEGER)
           AS cw
  FROM fa WHERE fa IS NOT NULL
),
coh AS (
  SELECT userID, cw FROM ck
  WHERE NOT (fa = date_trunc('day', fa) AND CAST(fa AS DATE) = cw - 6)
    AND cw BETWEEN DATE '2026-02-08' AND DATE '2026-07-26'
),
v AS (
  SELECT userID, firstEvent, CAST(firstEvent AS DATE) AS d FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-02-02 00:00:00' AND firstEvent < TIMESTAMP '2026-07-27 00:00:00'
    AND userID IS NOT NULL
),
k AS (
  SELECT userID, firstEvent, d,
         d + CAST(((date_diff('day', d, DATE '2026-02-08') % 7) + 7) % 7 AS INTEGER) AS week_end
  FROM v
),
act AS (
  SELECT DISTINCT userID, week_end FROM k
  WHERE NOT (firstEvent = date_trunc('day', firstEvent) AND d = week_end - 6)
),
sizes AS (SELECT cw, count(*) AS n FROM coh GROUP BY cw),
g AS (
  SELECT CAST(range AS DATE) AS week_end
  FROM range(TIMESTAMP '2026-02-08 00:00:00', TIMESTAMP '2026-07-27 00:00:00', INTERVAL 7 DAY)
),
ac AS (
  SELECT coh.cw, act.week_end, count(*) AS active FROM coh JOIN act ON act.userID = coh.userID
  WHERE act.week_end >= coh.cw GROUP BY 1, 2
)
SELECT s.cw AS cohort_week, g.week_end, CAST(s.n AS BIGINT) AS cohort_users,
       CAST(coalesce(ac.active, 0) AS BIGINT) AS active, coalesce(ac.active, 0) / s.n AS retention
FROM sizes s JOIN g ON g.week_end >= s.cw
LEFT JOIN ac ON ac.cw = s.cw AND ac.week_end = g.week_end
"""

VIEWER_PROFILE_SQL = f"""
WITH v AS (SELECT * FROM interactions WHERE {_BOUNDS}),
pk AS (
  SELECT userID,
         CASE WHEN bool_or(contains(package, 'T3')) THEN 'T3'
              WHEN bool_or(contains(package, 'T2')) THEN 'T2' ELSE 'T1' END AS basicPackage
  FROM subscriptions GROUP BY userID
),
m AS (
  SELECT userID, min(firstEvent) AS first_view, max(firstEvent) AS last_view, count(*) AS views,
         coalesce(sum(duration), 0) / 60 AS minutes,
         count(*) FILTER (WHERE {_COMPLETE}) AS complete_views, count(runtime) AS wr
  FROM v GROUP BY userID
),
g AS (
  SELECT userID, category, row_number() OVER (PARTITION BY userID ORDER BY count(*) DESC, category) AS rn
  FROM v WHERE category IS NOT NULL GROUP BY userID, category
),
d AS (
  SELECT userID, device, row_number() OVER (PARTITION BY userID ORDER BY count(*) DESC, device) AS rn
  FROM v WHERE device IS NOT NULL GROUP BY userID, device
)
SELECT m.userID, m.first_view, m.last_view, CAST(m.views AS BIGINT) AS views, m.minutes,
       CAST(m.complete_views AS BIGINT) AS complete_views,
       CASE WHEN m.wr = 0 THEN 0.0 ELSE m.complete_views / m.wr END AS completion_ratio,
       g.category AS top_genre, d.device AS top_device, coalesce(pk.basicPackage, 'T1') AS basicPackage
FROM m
LEFT JOIN g ON g.userID IS NOT DISTINCT FROM m.userID AND g.rn = 1
LEFT JOIN d ON d.userID IS NOT DISTINCT FROM m.userID AND d.rn = 1
LEFT JOIN pk ON pk.userID = m.userID
"""

ACTIVE_USERS_IN_RANGE_SQL = """
SELECT userID, CAST(count(*) AS BIGINT) AS views FROM interactions
WHERE firstEvent >= TIMESTAMP '2026-02-01 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'
GROUP BY userID
"""

NEW_USERS_IN_RANGE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS new_users FROM users WHERE firstActivity >= TIMESTAMP '2015-01-01 00:00:00'
"""

VIEWS_OF_USERS_IN_RANGE_SQL = """
SELECT * FROM interactions
WHERE firstEvent >= TIMESTAMP '2026-02-01 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'
  AND userID IN (SELECT userID FROM users WHERE basicPackage = 'T3')
"""


def exit_users(
    spark: SparkSession, root: str, start=EXIT_START, end=EXIT_END, min_views: int = 2, min_duration: int = 1800
) -> DataFrame:
    """For every title, users with more than ``min_views`` long views inside a later date range."""
    rows = rows_between(tables.interactions(spark, root), start, end)
    return audience.engaged_pool(rows.select("title", "userID", "duration"), min_views, min_duration)


def rolling_weekly_users(
    spark: SparkSession, root: str, first_day=defaults.FIRST_DAY, last_day=defaults.LAST_DAY
) -> DataFrame:
    """For every day: viewers of the trailing seven days, of the seven before, lapsed viewers and churn."""
    out = rolling_week_audience(tables.interactions(spark, root), first_day, last_day)
    cal = calendar(spark, first_day, last_day)
    joined = cal.join(out, "day", "left")
    z = F.lit(0).cast("bigint")
    return joined.select(
        "day",
        F.coalesce("weekly_active_users", z).alias("weekly_active_users"),
        F.coalesce("previous_viewers", z).alias("previous_viewers"),
        F.coalesce("lapsed", z).alias("lapsed"),
        F.coalesce("hibernation", F.lit(0.0)).alias("hibernation"),
    )


def running_user_total(
    spark: SparkSession, root: str, first_day=defaults.FIRST_DAY, last_day=defaults.LAST_DAY
) -> DataFrame:
    """For every day: user rows signed up in the trailing week and all user rows signed up so far."""
    return signup_totals(tables.users(spark, root), first_day, last_day)


EXIT_USERS_SQL = """
SELECT title, userID, CAST(count(*) AS BIGINT) AS views FROM interactions
WHERE firstEvent > TIMESTAMP '2026-07-21 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'
  AND title IS NOT NULL AND duration > 1800
GROUP BY 1, 2 HAVING count(*) > 2
"""

ROLLING_WEEKLY_USERS_SQL = """
WITH cal AS (
  SELECT CAST(range AS DATE) AS day
  FROM range(TIMESTAMP '2026-02-01 00:00:00', TIMESTAMP '2026-08-01 00:00:00', INTERVAL 1 DAY)
),
v AS (
  SELECT userID, firstEvent FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-01-19 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'
),
cu AS (SELECT DISTINCT cal.day, v.userID FROM cal JOIN v ON v.firstEvent > cal.day - 6 AND v.firstEvent < cal.day + 1),
pu AS (SELECT DISTINCT cal.day, v.userID FROM cal JOIN v ON v.firstEvent > cal.day - 13 AND v.firstEvent < cal.day - 6),
wau AS (SELECT day, count(*) AS n FROM cu GROUP BY 1),
hb AS (
  SELECT pu.day, count(*) AS prev,
         count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM cu WHERE cu.day = pu.day AND cu.userID IS NOT DISTINCT FROM pu.userID)) AS lapsed
  FROM pu GROUP BY 1
)
SELECT cal.day, CAST(coalesce(wau.n, 0) AS BIGINT) AS weekly_active_users,
       CAST(coalesce(hb.prev, 0) AS BIGINT) AS previous_viewers,
       CAST(coalesce(hb.lapsed, 0) AS BIGINT) AS lapsed,
       CASE WHEN coalesce(hb.prev, 0) = 0 THEN 0.0 ELSE hb.lapsed / hb.prev END AS hibernation
FROM cal LEFT JOIN wau ON wau.day = cal.day LEFT JOIN hb ON hb.day = cal.day
"""

RUNNING_USER_TOTAL_SQL = """
WITH cal AS (
  SELECT CAST(range AS DATE) AS day
  FROM range(TIMESTAMP '2026-02-01 00:00:00', TIMESTAMP '2026-08-01 00:00:00', INTERVAL 1 DAY)
)
SELECT cal.day,
       CAST((SELECT count(*) FROM users WHERE firstActivity > cal.day - 6 AND firstActivity < cal.day + 1) AS BIGINT)
         AS new_users,
       CAST((SELECT count(*) FROM users WHERE firstActivity < cal.day + 1) AS BIGINT) AS cumulative_users
FROM cal
"""
