"""Profiles and distributions: views by hour and weekday, users per bucket, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.columns import (
    completed_views_bucket,
    floor_minutes,
    is_complete,
    safe_ratio,
    seconds_watched,
    viewtime_bucket,
)
from viewlens.operators.metrics import distinct_viewers, hour_histogram, view_count, weekday_histogram
from viewlens.operators.rankings import top_k

WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def hourly_rows(df: DataFrame, by, histogram_col: str = "hist") -> DataFrame:
    """Explode a 24-slot histogram into (by..., hour, views, share of the group's views).

    Zero hours come from the histogram itself, so no spine join is needed.
    """
    total = F.aggregate(F.col(histogram_col), F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return df.select(
        *by, total.alias("_total"), F.posexplode(histogram_col).alias("hour", "views")
    ).select(
        *by,
        F.col("hour").cast("int"),
        F.col("views").cast("bigint"),
        safe_ratio("views", "_total").alias("share"),
    )


def views_by_hour(days_keyed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar day and hour 0-23: views and share of the day; empty days give zeros."""
    hist = days_keyed.groupBy("day").agg(hour_histogram().alias("hist"))
    zeros = F.array_repeat(F.lit(0).cast("bigint"), 24)
    full = calendar.join(hist, "day", "left").select(
        "day", F.coalesce("hist", zeros).alias("hist")
    )
    return hourly_rows(full, ["day"])


def genre_hour_profile(rows: DataFrame) -> DataFrame:
    """Per non-NULL category and hour 0-23: views and share of the category's views."""
    hist = rows.where(F.col("category").isNotNull()).groupBy("category").agg(hour_histogram().alias("hist"))
    return hourly_rows(hist, ["category"])


def views_by_weekday(rows: DataFrame) -> DataFrame:
    """Seven rows, Monday first: views per start weekday and share of the week's views."""
    hist = rows.agg(weekday_histogram().alias("hist"))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    total = F.aggregate(F.col("hist"), F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return hist.select(total.alias("_total"), names.alias("_names"), F.posexplode("hist").alias("i", "views")).select(
        (F.col("i") + 1).cast("int").alias("weekday"),
        F.element_at("_names", F.col("i") + 1).alias("weekday_name"),
        F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views"),
        safe_ratio("views", "_total").alias("share"),
    )


def views_by_action(rows: DataFrame) -> DataFrame:
    """Views per actionType (NULL a group) and share of all views."""
    counts = rows.groupBy("actionType").agg(view_count().alias("views"))
    return counts.withColumn("share", safe_ratio("views", F.sum("views").over(Window.partitionBy())))


def users_by_action(rows: DataFrame) -> DataFrame:
    return rows.groupBy("actionType").agg(distinct_viewers().alias("viewers"))


def users_by_completed_views(rows: DataFrame) -> DataFrame:
    """Users per bucket of complete views; users without any and empty buckets are absent."""
    per_user = rows.where(is_complete()).groupBy("userID").agg(view_count().alias("n"))
    label, ordinal = completed_views_bucket("n")
    return (
        per_user.select(label.alias("bucket"), ordinal.alias("ordinal"))
        .groupBy("bucket", "ordinal")
        .agg(view_count().alias("users"))
    )


def users_by_viewtime(rows: DataFrame, interval: int = 7) -> DataFrame:
    """Users per bucket of ``floor(seconds / interval)``; empty buckets are absent."""
    per_user = rows.groupBy("userID").agg(seconds_watched().alias("total"))
    s = F.floor(F.col("total") / interval)
    label, ordinal = viewtime_bucket(s)
    return (
        per_user.select(label.alias("bucket"), ordinal.alias("ordinal"))
        .groupBy("bucket", "ordinal")
        .agg(view_count().alias("users"))
    )


def action_time_shares(rows: DataFrame, k: int = 10, by=()) -> DataFrame:
    """Whole minutes per actionType (top k by seconds) as shares of the minutes kept."""
    by = list(by)
    sums = rows.where(F.col("actionType").isNotNull()).groupBy(*by, "actionType").agg(
        seconds_watched().alias("seconds")
    )
    ranked = top_k(sums, "seconds", "actionType", k, by).withColumn("minutes", floor_minutes("seconds"))
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return ranked.select(
        *by,
        F.col("rank").cast("int"),
        "actionType",
        "minutes",
        safe_ratio("minutes", F.sum("minutes").over(w)).alias("share"),
    )


def genre_viewtime_shares(rows: DataFrame, k: int = 20) -> DataFrame:
    """Top genres by seconds, as whole minutes and share of the week's whole minutes."""
    sums = rows.groupBy("category").agg(seconds_watched().alias("seconds"))
    total_minutes = floor_minutes(F.sum("seconds").over(Window.partitionBy()))
    with_total = sums.withColumn("_total_minutes", total_minutes)
    ranked = top_k(with_total.where(F.col("category").isNotNull()), "seconds", "category", k)
    return ranked.select(
        F.col("rank").cast("int"),
        F.col("category").alias("genre"),
        floor_minutes("seconds").alias("minutes"),
        safe_ratio(floor_minutes("seconds"), "_total_minutes").alias("share"),
    )


def kept_shares(ranked: DataFrame, value: str, by=()) -> DataFrame:
    """Add ``share`` = value / sum of value over the kept rows of each group."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return ranked.withColumn("share", safe_ratio(value, F.sum(value).over(w)))
