"""Audience and engagement metrics as aggregate expressions.

Each metric is a ``Column`` aggregate, so any set of them runs in one
``groupBy(*by).agg(...)`` with map-side partial aggregation. Distinct viewers
count a NULL userID as one viewer: ``count(DISTINCT userID)`` plus one when a
NULL is present, which keeps the exact answer while letting Spark plan the
distinct count as a two-level aggregation on ``(by, userID)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.functions.columns import (
    floor_minutes,
    is_complete,
    safe_ratio,
    seconds_watched,
)
from viewlens.functions.periods import hour_of_day
from viewlens.operators.periods import days_rows


def view_count() -> Column:
    return F.count(F.lit(1))


def distinct_viewers(user="userID") -> Column:
    """Distinct viewers, a NULL user counting as one viewer."""
    u = F.col(user)
    return (F.count_distinct(u) + F.coalesce(F.max(u.isNull().cast("long")), F.lit(0))).cast("bigint")


def distinct_known_viewers(user="userID") -> Column:
    """Distinct non-NULL viewers."""
    return F.count_distinct(F.col(user)).cast("bigint")


def genre_count(category="category") -> Column:
    return F.count_distinct(F.col(category)).cast("bigint")


def completed_views() -> Column:
    return F.count_if(is_complete()).cast("bigint")


def views_with_runtime() -> Column:
    return F.count("runtime").cast("bigint")


def short_view_count(limit_seconds: int = 180) -> Column:
    return F.count_if(F.col("duration") < limit_seconds).cast("bigint")


def base_aggregates() -> list[Column]:
    """views, viewers, seconds, complete_views, views_with_runtime."""
    return [
        view_count().alias("views"),
        distinct_viewers().alias("viewers"),
        seconds_watched().alias("seconds"),
        completed_views().alias("complete_views"),
        views_with_runtime().alias("views_with_runtime"),
    ]


def hour_histogram(ts="firstEvent") -> Column:
    """Aggregate: 24 view counts by start hour, hour 0 first."""
    h = hour_of_day(ts)
    return F.array(*[F.count_if(h == i).cast("bigint") for i in range(24)])


def weekday_histogram(ts="firstEvent") -> Column:
    """Aggregate: 7 view counts by start weekday, Monday first."""
    w = F.weekday(F.col(ts) if isinstance(ts, str) else ts)
    return F.array(*[F.count_if(w == i).cast("bigint") for i in range(7)])


def derived_ratios(df: DataFrame) -> DataFrame:
    """Add the per-viewer and completion ratios to a frame of base aggregates."""
    return (
        df.withColumn("minutes", F.col("seconds") / 60.0)
        .withColumn("whole_minutes", floor_minutes("seconds"))
        .withColumn("minutes_per_viewer", safe_ratio(F.col("seconds") / 60.0, "viewers"))
        .withColumn("views_per_viewer", safe_ratio("views", "viewers"))
        .withColumn("complete_per_viewer", safe_ratio("complete_views", "viewers"))
        .withColumn("completion_ratio", safe_ratio("complete_views", "views_with_runtime"))
    )


def view_metrics_by_day(df: DataFrame, first_day, last_day) -> DataFrame:
    """Per day with views: counts, viewers, minutes and completion ratios."""
    agg = days_rows(df, first_day, last_day).groupBy("day").agg(*base_aggregates())
    out = derived_ratios(agg)
    return out.select(
        "day",
        "views",
        "viewers",
        "minutes",
        "whole_minutes",
        "minutes_per_viewer",
        "views_per_viewer",
        "complete_views",
        "views_with_runtime",
        "complete_per_viewer",
        "completion_ratio",
    )


def short_views_by_day(df: DataFrame, first_day, last_day, limit_seconds: int = 180) -> DataFrame:
    """Per day with views: all views and views shorter than ``limit_seconds``."""
    agg = (
        days_rows(df, first_day, last_day)
        .groupBy("day")
        .agg(view_count().alias("views"), short_view_count(limit_seconds).alias("short_views"))
    )
    return agg.withColumn("short_share", safe_ratio("short_views", "views"))


def period_metrics(df: DataFrame, by=()) -> DataFrame:
    """Base aggregates and ratios for each group of ``by`` (all rows when empty)."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    return derived_ratios(grouped.agg(*base_aggregates()))


__all__ = [
    "base_aggregates",
    "completed_views",
    "derived_ratios",
    "distinct_known_viewers",
    "distinct_viewers",
    "genre_count",
    "hour_histogram",
    "period_metrics",
    "short_view_count",
    "short_views_by_day",
    "view_count",
    "view_metrics_by_day",
    "views_with_runtime",
    "weekday_histogram",
]
