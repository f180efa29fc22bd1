"""Daily audience jobs: per-day view metrics and short views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens import defaults
from viewlens.operators import metrics
from viewlens.sources import tables


def daily_view_metrics(
    spark: SparkSession,
    root: str,
    first_day=defaults.FIRST_DAY,
    last_day=defaults.LAST_DAY,
) -> DataFrame:
    """Per day: views, viewers, minutes, per-viewer means, complete views and completion ratio."""
    return metrics.view_metrics_by_day(tables.interactions(spark, root), first_day, last_day)


def short_views_daily(
    spark: SparkSession,
    root: str,
    first_day=defaults.FIRST_DAY,
    last_day=defaults.LAST_DAY,
    limit_seconds: int = 180,
) -> DataFrame:
    """Per day: all views and views shorter than three minutes, with their share."""
    return metrics.short_views_by_day(
        tables.interactions(spark, root), first_day, last_day, limit_seconds
    )


DAILY_VIEW_METRICS_SQL = """
WITH v AS (
  SELECT CAST(firstEvent AS DATE) AS day, *
  FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-02-01 00:00:00'
    AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'
    AND firstEvent <> date_trunc('day', firstEvent)
), a AS (
  SELECT day,
         count(*) AS views,
         count(DISTINCT userID) + max(CASE WHEN userID IS NULL THEN 1 ELSE 0 END) AS viewers,
         CAST(coalesce(sum(duration), 0) AS DOUBLE) AS seconds,
         count(*) FILTER (WHERE runtime IS NOT NULL AND duration * 10 > runtime * 9) AS complete_views,
         count(runtime) AS views_with_runtime
  FROM v GROUP BY day
)
SELECT day,
       CAST(views AS BIGINT) AS views,
       CAST(viewers AS BIGINT) AS viewers,
       seconds / 60 AS minutes,
       CAST(floor(seconds / 60) AS BIGINT) AS whole_minutes,
       CASE WHEN viewers = 0 THEN 0.0 ELSE seconds / 60 / viewers END AS minutes_per_viewer,
       CASE WHEN viewers = 0 THEN 0.0 ELSE views / viewers END AS views_per_viewer,
       CAST(complete_views AS BIGINT) AS complete_views,
       CAST(views_with_runtime AS BIGINT) AS views_with_runtime,
       CASE WHEN viewers = 0 THEN 0.0 ELSE complete_views / viewers END AS complete_per_viewer,
       CASE WHEN views_with_runtime = 0 THEN 0.0 ELSE complete_views / views_with_runtime END
         AS completion_ratio
FROM a
"""

SHORT_VIEWS_DAILY_SQL = """
SELECT CAST(firstEvent AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE duration < 180) AS BIGINT) AS short_views,
       count(*) FILTER (WHERE duration < 180) / count(*) AS short_share
FROM interactions
WHERE firstEvent > TIMESTAMP '2026-02-01 00:00:00'
  AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'
  AND firstEvent <> date_trunc('day', firstEvent)
GROUP BY 1
"""
