"""Streaming jobs run to completion over a dataset folder's view log.

Each runs the stream with ``availableNow`` (all files present, then stop) and
returns the resulting table. Calling a job again resumes from its checkpoint,
so files already processed are not read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from viewlens import defaults
from viewlens.sources import store
from viewlens.sources.tables import table_path
from viewlens.streaming import counts, hibernation
from viewlens.streaming import ingest as stream_ingest


def stream_interactions_ingest(
    spark: SparkSession,
    root: str,
    start=defaults.DATASET_START,
    end=defaults.DATASET_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Ingest the view log as a stream into the month-partitioned table, exactly once."""
    base = store_dir or store.store_root(spark, root)
    return stream_ingest.run_ingest(spark, table_path(root, "interactions"), base, start=start, end=end)


def stream_daily_service_counts(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Per-day views, viewers, seconds, complete views and views with runtime, kept current by a stream."""
    base = store_dir or store.store_root(spark, root)
    return counts.run_daily_counts(spark, table_path(root, "interactions"), base)


def stream_hourly_channel_views(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Views and distinct viewers per channel and clock hour, kept current by a stream."""
    base = store_dir or store.store_root(spark, root)
    return counts.run_hourly_channel_views(spark, table_path(root, "interactions"), base)


def live_hibernation(
    spark: SparkSession, root: str, pause_days: int = 7, bounds=(defaults.DATASET_START, defaults.DATASET_END), store_dir: str | None = None
) -> DataFrame:
    """Every pause of more than ``pause_days`` in a viewer's watching, reported as soon as it is that long, with the view that ended it."""
    base = store_dir or store.store_root(spark, root)
    return hibernation.run_hibernation(spark, table_path(root, "interactions"), base, dt.timedelta(days=pause_days), bounds=bounds)


_BOUNDS = "firstEvent > TIMESTAMP '2026-02-01 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'"

STREAM_INTERACTIONS_INGEST_SQL = f"""
SELECT *, strftime(firstEvent, '%Y-%m') AS month FROM interactions WHERE {_BOUNDS}
"""

STREAM_DAILY_SERVICE_COUNTS_SQL = """
SELECT CAST(firstEvent AS DATE) AS day, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT userID) + max(CASE WHEN userID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS viewers,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS seconds,
       CAST(count(*) FILTER (WHERE runtime IS NOT NULL AND duration * 10 > runtime * 9) AS BIGINT) AS complete_views,
       CAST(count(runtime) AS BIGINT) AS views_with_runtime
FROM interactions
WHERE firstEvent IS NOT NULL AND firstEvent <> date_trunc('day', firstEvent)
GROUP BY 1
"""

STREAM_HOURLY_CHANNEL_VIEWS_SQL = """
SELECT channelID, date_trunc('hour', firstEvent) AS hour_start, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT userID) + max(CASE WHEN userID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS viewers
FROM interactions
WHERE channelID IS NOT NULL AND firstEvent IS NOT NULL
GROUP BY 1, 2
"""

LIVE_HIBERNATION_SQL = f"""
WITH seen AS (SELECT DISTINCT userID, firstEvent FROM interactions WHERE userID IS NOT NULL AND {_BOUNDS}),
pauses AS (
  SELECT userID, firstEvent AS last_view, firstEvent + INTERVAL 7 DAY AS hibernated_at, lead(firstEvent) OVER (PARTITION BY userID ORDER BY firstEvent) AS returned_at
  FROM seen
)
SELECT * FROM pauses
WHERE coalesce(returned_at > hibernated_at, true) AND hibernated_at < (SELECT max(firstEvent) FROM seen)
"""
