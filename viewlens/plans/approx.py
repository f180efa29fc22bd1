"""Approximate aggregates for large logs: distinct viewers, viewing-time quantiles, heavy titles.

* Distinct viewers per (day, title) are counted exactly, as a two-level
  aggregation that deduplicates (day, title, user) map-side. A HyperLogLog++
  sketch does not meet a per-group relative bound on small groups (one register
  collision in a group of nine viewers is an 11% error), and with many small
  groups its fixed-size registers would ship more bytes than the deduplicated
  keys do. ``approx_distinct_viewers`` keeps the sketch for few, large groups.
* Quantiles of per-viewer minutes use ``percentile_approx``; each returned
  value is an actual viewer's value whose rank is within 1/accuracy of the
  requested rank.
* Heavy titles are counted exactly: map-side partial aggregation already
  collapses each partition to one row per (week, title), so exact counts cost
  no more than a sketch would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.columns import safe_ratio
from viewlens.functions.periods import day_key
from viewlens.operators.periods import week_grid_rows
from viewlens.sources import tables

# Relative standard deviation of the distinct-viewer sketches (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_viewers(rows: DataFrame, by, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct viewers (NULL one viewer) per group, from HyperLogLog++ sketches.

    Suited to few groups with many viewers each, such as viewers per day.
    """
    return rows.groupBy(*by).agg(
        (F.approx_count_distinct("userID", rsd) + F.max(F.col("userID").isNull().cast("int")))
        .cast("double")
        .alias("viewers_estimate")
    )


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per day and title over the whole log: views and distinct viewers (relative error 0)."""
    rows = (
        tables.interactions(spark, root)
        .select(day_key().alias("day"), "title", "userID")
        .where(F.col("day").isNotNull() & F.col("title").isNotNull())
    )
    per_user = rows.groupBy("day", "title", "userID").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day", "title").agg(
        F.sum("n").cast("bigint").alias("views"),
        F.count(F.lit(1)).cast("double").alias("viewers_estimate"),
    )


def approx_viewtime_quantiles(
    spark: SparkSession,
    root: str,
    first_week_end=defaults.FIRST_WEEK_END,
    last_week_end=defaults.LAST_WEEK_END,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per grid week: number of viewers and estimated median, 90th and 99th percentile minutes per viewer."""
    weeks = week_grid_rows(tables.interactions(spark, root), first_week_end, last_week_end)
    per_viewer = weeks.groupBy("week_end", "userID").agg(
        (F.coalesce(F.sum("duration"), F.lit(0)) / 60.0).alias("m")
    )
    q = F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy)
    agg = per_viewer.groupBy("week_end").agg(F.count(F.lit(1)).alias("viewers"), q.alias("q"))
    return agg.select(
        "week_end",
        "viewers",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_titles(
    spark: SparkSession,
    root: str,
    first_week_end=defaults.FIRST_WEEK_END,
    last_week_end=defaults.LAST_WEEK_END,
    min_share: float = 0.01,
) -> DataFrame:
    """Per grid week: the titles holding at least ``min_share`` of the week's views, with counts."""
    weeks = week_grid_rows(tables.interactions(spark, root), first_week_end, last_week_end)
    counts = weeks.groupBy("week_end", "title").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("week_end"))
    shared = counts.withColumn("week_views", total).where(
        F.col("title").isNotNull() & (F.col("n") >= F.lit(min_share) * F.col("week_views"))
    )
    return shared.select(
        "week_end",
        "title",
        F.col("n").cast("double").alias("views_estimate"),
        safe_ratio("n", "week_views").alias("share"),
    )
