"""Subscription package jobs: per-user tiers and labels, user counts and views by package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.periods import as_date, to_pydate
from viewlens.operators import packages as pk
from viewlens.operators.periods import ONE_DAY, calendar, week_grid_rows, week_rows
from viewlens.functions.columns import safe_ratio
from viewlens.sources import store, tables
from viewlens.sources.scans import scan_all


def user_packages_build(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Per-user basic tier and premium label from the raw subscription lines; written to the store."""
    rows = pk.classify_packages(tables.subscriptions(spark, root))
    target = f"{store_dir or store.store_root(spark, root)}/user_packages"
    return store.replace(spark, rows, target)


def users_by_basic_package(spark: SparkSession, root: str) -> DataFrame:
    """User rows per basic tier, NULL a group of its own."""
    return pk.users_by_basic_package(tables.users(spark, root))


def users_by_premium_package(spark: SparkSession, root: str) -> DataFrame:
    """User rows per non-empty add-on array, arrays compared in stored order."""
    return pk.users_by_premium_package(tables.users(spark, root))


def package_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """User rows per add-on label and tier T1, T2, T3."""
    return pk.package_crosstab(tables.users(spark, root))


def viewtime_by_basic_package(spark: SparkSession, root: str, week_end=defaults.WEEK_END) -> DataFrame:
    """Mean minutes per viewer in the week for each tier, tiers taken from subscription lines."""
    rows = week_rows(tables.interactions(spark, root), week_end)
    packages = pk.classify_packages(tables.subscriptions(spark, root))
    return pk.viewtime_by_package(rows, packages, "basicPackage", defaults.TIERS)


def viewtime_by_premium_package(spark: SparkSession, root: str, week_end=defaults.WEEK_END) -> DataFrame:
    """Mean minutes per viewer in the week for each premium label from subscription lines."""
    rows = week_rows(tables.interactions(spark, root), week_end)
    packages = pk.classify_packages(tables.subscriptions(spark, root))
    return pk.viewtime_by_package(rows, packages, "additionalPackage", defaults.PREMIUM_LABELS)


def audience_package_mix(spark: SparkSession, root: str, action_type: str = "vod") -> DataFrame:
    """Tier shares among one action type's viewers and among all other user rows."""
    views = scan_all(tables.interactions(spark, root), columns=["userID", "actionType"])
    audience = views.where(F.col("actionType") == action_type).select("userID")
    return pk.audience_package_mix(audience, tables.users(spark, root))


def hibernation_by_package(
    spark: SparkSession,
    root: str,
    first_week_end=defaults.FIRST_WEEK_END,
    last_week_end=defaults.LAST_WEEK_END,
) -> DataFrame:
    """Per week end and tier: last week's viewers, those who did not return, and the churn ratio."""
    first, last = to_pydate(first_week_end), to_pydate(last_week_end)
    weeks = (
        week_grid_rows(tables.interactions(spark, root), first - 7 * ONE_DAY, last)
        .select("week_end", "userID")
    )
    flags = (
        weeks.select("week_end", "userID", F.lit(0).alias("p"), F.lit(1).alias("c"))
        .unionByName(
            weeks.select(F.date_add("week_end", 7).alias("week_end"), "userID", F.lit(1).alias("p"), F.lit(0).alias("c"))
        )
        .groupBy("week_end", "userID")
        .agg(F.max("p").alias("in_p"), F.max("c").alias("in_c"))
        .where((F.col("in_p") == 1) & F.col("week_end").between(as_date(first), as_date(last)))
    )
    packages = pk.classify_packages(tables.subscriptions(spark, root))
    tiered = flags.join(packages.select("userID", "basicPackage"), "userID", "left").select(
        "week_end", F.coalesce("basicPackage", F.lit("T1")).alias("basicPackage"), "in_c"
    )
    agg = tiered.groupBy("week_end", "basicPackage").agg(
        F.count(F.lit(1)).alias("previous_viewers"),
        F.count_if(F.col("in_c") == 0).cast("bigint").alias("lapsed"),
    )
    tiers = F.array(*[F.lit(t) for t in defaults.TIERS])
    spine = calendar(spark, first, last, 7, "week_end").select("week_end", F.explode(tiers).alias("basicPackage"))
    out = spine.join(agg, ["week_end", "basicPackage"], "left").select(
        "week_end",
        "basicPackage",
        F.coalesce("previous_viewers", F.lit(0)).cast("bigint").alias("previous_viewers"),
        F.coalesce("lapsed", F.lit(0)).cast("bigint").alias("lapsed"),
    )
    return out.withColumn("hibernation", safe_ratio("lapsed", "previous_viewers"))


# Per-user tier and premium label from subscription lines (case-sensitive substrings).
_PACKAGES = """
pk AS (
  SELECT userID,
         CASE WHEN bool_or(contains(package, 'T3')) THEN 'T3'
              WHEN bool_or(contains(package, 'T2')) THEN 'T2' ELSE 'T1' END AS basicPackage,
         CASE WHEN bool_or(contains(package, 'VIASAT') AND NOT contains(package, 'VIASAT_B'))
                   AND bool_or(contains(package, 'CMORE')) THEN 'VIASAT & CMORE'
              WHEN bool_or(contains(package, 'VIASAT') AND NOT contains(package, 'VIASAT_B')) THEN 'VIASAT'
              WHEN bool_or(contains(package, 'CMORE')) THEN 'CMORE' ELSE 'None' END AS additionalPackage
  FROM subscriptions GROUP BY userID
)"""

_WEEK = """
w AS (
  SELECT * FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-07-20 00:00:00' AND firstEvent < TIMESTAMP '2026-07-27 00:00:00'
)"""

USER_PACKAGES_BUILD_SQL = f"WITH {_PACKAGES} SELECT * FROM pk"

USERS_BY_BASIC_PACKAGE_SQL = """
SELECT basicPackage, CAST(count(*) AS BIGINT) AS users FROM users GROUP BY 1
"""

USERS_BY_PREMIUM_PACKAGE_SQL = """
SELECT additionalPackage, CAST(count(*) AS BIGINT) AS users FROM users
WHERE len(additionalPackage) > 0 GROUP BY 1
"""

PACKAGE_CROSSTAB_SQL = """
WITH l AS (
  SELECT CASE WHEN additionalPackage IS NULL THEN NULL
              WHEN len(additionalPackage) = 0 THEN 'None'
              ELSE array_to_string(additionalPackage, ' & ') END AS label,
         basicPackage
  FROM users
)
SELECT label,
       CAST(count(*) FILTER (WHERE basicPackage = 'T1') AS BIGINT) AS t1,
       CAST(count(*) FILTER (WHERE basicPackage = 'T2') AS BIGINT) AS t2,
       CAST(count(*) FILTER (WHERE basicPackage = 'T3') AS BIGINT) AS t3
FROM l GROUP BY label
"""

VIEWTIME_BY_BASIC_PACKAGE_SQL = f"""
WITH {_PACKAGES}, {_WEEK},
u AS (SELECT userID, sum(duration) AS s FROM w GROUP BY userID HAVING sum(duration) IS NOT NULL),
j AS (SELECT coalesce(pk.basicPackage, 'T1') AS basicPackage, s FROM u LEFT JOIN pk ON pk.userID = u.userID),
t AS (SELECT unnest(['T1', 'T2', 'T3']) AS basicPackage)
SELECT t.basicPackage, coalesce(avg(j.s) / 60, 0.0) AS minutes_per_viewer
FROM t LEFT JOIN j ON j.basicPackage = t.basicPackage GROUP BY t.basicPackage
"""

VIEWTIME_BY_PREMIUM_PACKAGE_SQL = f"""
WITH {_PACKAGES}, {_WEEK},
u AS (SELECT userID, sum(duration) AS s FROM w GROUP BY userID HAVING sum(duration) IS NOT NULL),
j AS (SELECT coalesce(pk.additionalPackage, 'None') AS additionalPackage, s
      FROM u LEFT JOIN pk ON pk.userID = u.userID),
t AS (SELECT unnest(['None', 'VIASAT', 'CMORE', 'VIASAT & CMORE']) AS additionalPackage)
SELECT t.additionalPackage, coalesce(avg(j.s) / 60, 0.0) AS minutes_per_viewer
FROM t LEFT JOIN j ON j.additionalPackage = t.additionalPackage GROUP BY t.additionalPackage
"""

AUDIENCE_PACKAGE_MIX_SQL = """
WITH a AS (
  SELECT DISTINCT userID FROM interactions
  WHERE actionType = 'vod'
    AND firstEvent > TIMESTAMP '2026-02-01 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'
),
v AS (SELECT count(*) AS v FROM a),
n AS (SELECT count(*) AS user_rows FROM users),
t AS (SELECT unnest(['T1', 'T2', 'T3']) AS tier),
m AS (
  SELECT t.tier,
         count(u.userID) FILTER (WHERE u.basicPackage = t.tier
                                   AND u.userID IN (SELECT userID FROM a WHERE userID IS NOT NULL)) AS matched,
         count(u.userID) FILTER (WHERE u.basicPackage = t.tier) AS all_rows
  FROM t CROSS JOIN users u GROUP BY t.tier
)
SELECT m.tier AS basicPackage,
       CASE WHEN v.v = 0 THEN 0.0 ELSE m.matched / v.v END AS audience_share,
       CASE WHEN n.user_rows - v.v = 0 THEN 0.0 ELSE (m.all_rows - m.matched) / (n.user_rows - v.v) END
         AS rest_share
FROM m CROSS JOIN v CROSS JOIN n
"""

HIBERNATION_BY_PACKAGE_SQL = f"""
WITH {_PACKAGES},
v AS (
  SELECT userID, firstEvent, CAST(firstEvent AS DATE) AS d FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-01-26 00:00:00' AND firstEvent < TIMESTAMP '2026-07-27 00:00:00'
),
k AS (
  SELECT userID, firstEvent, d,
         d + CAST(((date_diff('day', d, DATE '2026-02-08') % 7) + 7) % 7 AS INTEGER) AS week_end
  FROM v
),
wk AS (
  SELECT DISTINCT week_end, userID FROM k
  WHERE NOT (firstEvent = date_trunc('day', firstEvent) AND d = week_end - 6)
),
pv AS (
  SELECT p.week_end + 7 AS week_end, p.userID, coalesce(pk.basicPackage, 'T1') AS tier,
         EXISTS (SELECT 1 FROM wk c WHERE c.week_end = p.week_end + 7
                 AND c.userID IS NOT DISTINCT FROM p.userID) AS returned
  FROM wk p LEFT JOIN pk ON pk.userID = p.userID
),
g AS (
  SELECT CAST(range AS DATE) AS week_end
  FROM range(TIMESTAMP '2026-02-08 00:00:00', TIMESTAMP '2026-07-27 00:00:00', INTERVAL 7 DAY)
),
t AS (SELECT unnest(['T1', 'T2', 'T3']) AS tier),
a AS (
  SELECT week_end, tier, count(*) AS previous_viewers, count(*) FILTER (WHERE NOT returned) AS lapsed
  FROM pv GROUP BY 1, 2
)
SELECT g.week_end, t.tier AS basicPackage,
       CAST(coalesce(a.previous_viewers, 0) AS BIGINT) AS previous_viewers,
       CAST(coalesce(a.lapsed, 0) AS BIGINT) AS lapsed,
       CASE WHEN coalesce(a.previous_viewers, 0) = 0 THEN 0.0 ELSE a.lapsed / a.previous_viewers END
         AS hibernation
FROM g CROSS JOIN t LEFT JOIN a ON a.week_end = g.week_end AND a.tier = t.tier
"""
