"""Audiences by group: the cube of week, genre, device and city, and how long the viewers of each tier stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.periods import as_timestamp, rows_between
from viewlens.operators.packages import classify_packages, with_user_packages
from viewlens.operators.periods import week_grid_rows
from viewlens.sources import tables
from viewlens.sources.scans import parse_instant

MICROS_PER_WEEK = 7 * 86_400 * 1_000_000
CUBE = ["week_end", "category", "device", "city"]


def audience_cube(spark: SparkSession, root: str, first_week_end="2026-02-07", last_week_end="2026-07-25") -> DataFrame:
    """Views, distinct viewers and minutes for every combination of week, genre, device and city, and all subtotals.

    ``level`` tells which columns are summed over: 8 for the week, 4 for the genre, 2 for the device, 1 for the city. Each viewer's
    views are brought together once. There the viewer is listed once in each group of each level, so tasks can add up viewers before they send them on.
    """
    weeks = week_grid_rows(tables.interactions(spark, root), first_week_end, last_week_end)
    finest = weeks.groupBy(*CUBE).agg(F.count("*").alias("views"), F.sum("duration").alias("seconds"), F.max(F.col("userID").isNull().cast("int")).alias("nameless"))
    sums = finest.cube(*CUBE).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("views").alias("views"), F.max("nameless").cast("bigint").alias("viewers"), F.sum("seconds").alias("seconds")
    )

    def group(level: int) -> Column:
        return F.struct(F.lit(level).alias("level"), *[F.when(F.lit(not level & 8 >> at), F.col(c)).alias(c) for at, c in enumerate(CUBE)])

    own = weeks.where(F.col("userID").isNotNull()).select("userID", *CUBE).repartition("userID").groupBy("userID")
    groups = own.agg(F.flatten(F.array(*[F.collect_set(group(level)) for level in range(16)])).alias("groups")).select(F.inline("groups"))
    viewers = groups.groupBy("level", *CUBE).agg(F.count("*").alias("viewers"))
    found = sums.unionByName(viewers, allowMissingColumns=True).groupBy("level", *CUBE)
    return found.agg(F.sum("views").alias("views"), F.sum("viewers").alias("viewers"), (F.coalesce(F.sum("seconds"), F.lit(0)) / 60).alias("minutes"))


def viewer_survival(spark: SparkSession, root: str, bounds=(defaults.DATASET_START, defaults.DATASET_END), quiet_days: int = 7) -> DataFrame:
    """Per package tier and completed week since the first view: the share of viewers still active (Kaplan-Meier estimate).

    A viewer without a view in the last ``quiet_days`` has departed; the others are censored, as nobody knows how long they will stay.
    """
    views = rows_between(tables.interactions(spark, root), *bounds).where(F.col("userID").isNotNull())
    spans = views.groupBy("userID").agg(F.min("firstEvent").alias("first"), F.max("firstEvent").alias("last"))
    tiers = with_user_packages(spans, classify_packages(tables.subscriptions(spark, root)))
    weeks = F.floor((F.unix_micros("last") - F.unix_micros("first")) / MICROS_PER_WEEK).cast("int")
    departed = F.col("last") < as_timestamp(parse_instant(bounds[1]) - dt.timedelta(days=quiet_days))
    ended = tiers.groupBy("basicPackage", weeks.alias("week")).agg(F.count_if(departed).alias("departed"), F.count_if(~departed).alias("censored"))
    spine = ended.groupBy("basicPackage").agg(F.max("week").alias("longest")).select("basicPackage", F.explode(F.sequence(F.lit(0), "longest")).alias("week"))
    counted = spine.join(ended, ["basicPackage", "week"], "left").na.fill(0, ["departed", "censored"])
    tier = Window.partitionBy("basicPackage")
    at_risk = F.sum(F.col("departed") + F.col("censored")).over(tier.orderBy(F.desc("week")))
    so_far = tier.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumn("at_risk", at_risk).select(
        "basicPackage", "week", "at_risk", "departed", "censored", F.product(1 - F.col("departed") / F.col("at_risk")).over(so_far).alias("survival")
    )


AUDIENCE_CUBE_SQL = """
WITH v AS (
  SELECT CAST(firstEvent AS DATE) + CAST((6 - (CAST(firstEvent AS DATE) - DATE '2026-02-01') % 7) AS INTEGER) AS week_end,
         category, device, city, coalesce('u' || userID, 'none') AS viewer, duration, firstEvent
  FROM interactions WHERE firstEvent > TIMESTAMP '2026-02-01 00:00:00' AND firstEvent < TIMESTAMP '2026-07-26 00:00:00'
)
SELECT CAST(grouping(week_end, category, device, city) AS INTEGER) AS level, week_end, category, device, city,
       CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT viewer) AS BIGINT) AS viewers, coalesce(sum(duration), 0) / 60 AS minutes
FROM v WHERE firstEvent <> week_end - INTERVAL 6 DAY
GROUP BY CUBE (week_end, category, device, city)
"""

VIEWER_SURVIVAL_SQL = """
WITH spans AS (
  SELECT userID, min(firstEvent) AS f, max(firstEvent) AS l FROM interactions
  WHERE userID IS NOT NULL AND firstEvent > TIMESTAMP '2026-02-01 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00' GROUP BY 1
),
tiers AS (
  SELECT userID, CASE WHEN bool_or(contains(package, 'T3')) THEN 'T3' WHEN bool_or(contains(package, 'T2')) THEN 'T2' ELSE 'T1' END AS tier
  FROM subscriptions GROUP BY 1
),
lives AS (
  SELECT coalesce(tier, 'T1') AS tier, CAST((epoch_us(l) - epoch_us(f)) // (7 * 86400000000) AS INTEGER) AS weeks, l < TIMESTAMP '2026-07-25 00:00:00' AS gone
  FROM spans LEFT JOIN tiers USING (userID)
),
counts AS (
  SELECT t.tier, w.week, count(*) FILTER (weeks >= week) AS at_risk, count(*) FILTER (weeks = week AND gone) AS departed, count(*) FILTER (weeks = week AND NOT gone) AS censored
  FROM (SELECT tier, max(weeks) AS longest FROM lives GROUP BY 1) t
  JOIN (SELECT CAST(range AS INTEGER) AS week FROM range(0, 60)) w ON w.week <= t.longest
  JOIN lives ON lives.tier = t.tier
  GROUP BY 1, 2
)
SELECT tier AS basicPackage, week, at_risk, departed, censored,
       product(1 - departed / at_risk) OVER (PARTITION BY tier ORDER BY week ROWS UNBOUNDED PRECEDING) AS survival
FROM counts
"""
