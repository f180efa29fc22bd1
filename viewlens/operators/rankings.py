"""Leaderboards: top-k of aggregated rows, overall or within groups.

Rankings run on already aggregated rows. A global top-k is planned as
``TakeOrderedAndProject`` (each partition keeps its k best, one task merges
them); a per-group top-k uses ``row_number`` over a window partitioned by the
group, which Spark prunes per partition with ``WindowGroupLimit`` before the
shuffle. Ties break on the key columns, ascending, NULLs last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.columns import floor_minutes, is_complete, safe_ratio, seconds_watched
from viewlens.operators.metrics import completed_views, view_count, views_with_runtime
from viewlens.sources.staging import settled


def _order(metric_desc, keys_asc):
    order = [F.col(m).desc() for m in metric_desc]
    order += [F.col(k).asc_nulls_last() for k in keys_asc]
    return order


def top_k(df: DataFrame, metric_desc, keys_asc, k: int | None, by=(), ascending_metric=False):
    """Rows ranked on ``metric_desc`` (descending unless ``ascending_metric``), then keys.

    Adds ``rank`` from 1; keeps ``k`` rows per group of ``by`` (all when None).
    """
    metric_desc = [metric_desc] if isinstance(metric_desc, str) else list(metric_desc)
    keys_asc = [keys_asc] if isinstance(keys_asc, str) else list(keys_asc)
    if ascending_metric:
        order = [F.col(m).asc() for m in metric_desc] + [F.col(c).asc_nulls_last() for c in keys_asc]
    else:
        order = _order(metric_desc, keys_asc)
    by = list(by)
    if not by and k is not None:
        top = df.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    out = df.withColumn("rank", F.row_number().over(w))
    return out.where(F.col("rank") <= k) if k is not None else out


def tag_views(rows: DataFrame, tag: str, k: int = 10, by=()) -> DataFrame:
    """Views per non-NULL tag value and its share of all views, NULL tags in the total."""
    by = list(by)
    counts = rows.groupBy(*by, F.col(tag).alias("tag_value")).agg(view_count().alias("views"))
    totals = counts.groupBy(*by).agg(F.sum("views").alias("_total"))
    ranked = top_k(counts.where(F.col("tag_value").isNotNull()), "views", "tag_value", k, by)
    with_total = ranked.join(totals, by) if by else with_scalar(ranked, totals)
    return with_total.select(*by, F.col("rank").cast("int"), "tag_value", "views", safe_ratio("views", "_total").alias("share"))


def with_scalar(rows: DataFrame, scalar: DataFrame) -> DataFrame:
    """The columns of a one-row aggregate beside every row."""
    return rows.crossJoin(F.broadcast(scalar))


def tag_viewtime(rows: DataFrame, tag: str, k: int = 10, by=()) -> DataFrame:
    """Seconds watched per non-NULL tag value, ranked on seconds, with whole minutes."""
    by = list(by)
    sums = (
        rows.where(F.col(tag).isNotNull())
        .groupBy(*by, F.col(tag).alias("tag_value"))
        .agg(seconds_watched().alias("seconds"))
    )
    ranked = top_k(sums, "seconds", "tag_value", k, by)
    return ranked.select(
        *by, F.col("rank").cast("int"), "tag_value", "seconds", floor_minutes("seconds").alias("minutes")
    )


def tag_completion(rows: DataFrame, tag: str, k: int = 10, min_complete: int = 100, by=()) -> DataFrame:
    """Completion ratio per tag value among values with more than ``min_complete`` complete views."""
    by = list(by)
    agg = (
        rows.where(F.col(tag).isNotNull() & F.col("runtime").isNotNull())
        .groupBy(*by, F.col(tag).alias("tag_value"))
        .agg(
            completed_views().alias("complete_views"),
            views_with_runtime().alias("views_with_runtime"),
        )
        .where(F.col("complete_views") > min_complete)
        .withColumn("completion_ratio", safe_ratio("complete_views", "views_with_runtime"))
    )
    ranked = top_k(agg, "completion_ratio", "tag_value", k, by)
    return ranked.select(
        *by,
        F.col("rank").cast("int"),
        "tag_value",
        "complete_views",
        "views_with_runtime",
        "completion_ratio",
    )


def tag_user_viewtime(rows: DataFrame, tag: str, k: int = 10, by=()) -> DataFrame:
    """Mean minutes per viewer for each tag value; viewers with only NULL durations are left out.

    Two aggregations: seconds per (tag, user), pre-aggregated map-side, then
    the mean per tag over those partial rows.
    """
    by = list(by)
    per_user = (
        rows.where(F.col(tag).isNotNull())
        .groupBy(*by, F.col(tag).alias("tag_value"), "userID")
        .agg(F.sum("duration").alias("s"))
        .where(F.col("s").isNotNull())
    )
    agg = per_user.groupBy(*by, "tag_value").agg(
        F.count(F.lit(1)).alias("viewers"), (F.avg("s") / 60.0).alias("minutes_per_viewer")
    )
    ranked = top_k(agg, "minutes_per_viewer", "tag_value", k, by)
    return ranked.select(*by, F.col("rank").cast("int"), "tag_value", "viewers", "minutes_per_viewer")


def program_views(rows: DataFrame, k: int = 10, by=()) -> DataFrame:
    """Views per (title, channelName, channelID), NULL title dropped, NULL channel kept."""
    by = list(by)
    keys = ["title", "channelName", "channelID"]
    agg = rows.where(F.col("title").isNotNull()).groupBy(*by, *keys).agg(view_count().alias("views"))
    ranked = top_k(agg, "views", keys, k, by)
    return ranked.select(*by, F.col("rank").cast("int"), *keys, "views")


def program_viewtime(rows: DataFrame, k: int = 10, by=()) -> DataFrame:
    """Seconds per (title, channelID), NULL title dropped, with whole minutes."""
    by = list(by)
    keys = ["title", "channelID"]
    agg = rows.where(F.col("title").isNotNull()).groupBy(*by, *keys).agg(seconds_watched().alias("seconds"))
    ranked = top_k(agg, "seconds", keys, k, by)
    return ranked.select(
        *by, F.col("rank").cast("int"), *keys, "seconds", floor_minutes("seconds").alias("minutes")
    )


LATE_NIGHT_HOURS = (22, 23, 0)


def late_night_favorites(rows: DataFrame, k: int = 10, hours=LATE_NIGHT_HOURS) -> DataFrame:
    """Titles most viewed in the late-night hours, with each title's main late-night channel.

    The channel is the title's channelID with most late-night views (smallest
    id on ties, NULL last); its name is the most frequent non-NULL channelName
    among those views (smallest on ties).
    """
    late = rows.where(F.col("title").isNotNull() & F.hour("firstEvent").isin(*hours))
    by_name = late.groupBy("title", "channelID", "channelName").agg(view_count().alias("n"))
    named = F.col("channelName").isNotNull()
    by_channel = by_name.groupBy("title", "channelID").agg(
        F.sum("n").alias("views_c"),
        F.min_by(
            F.when(named, F.col("channelName")),
            F.when(named, F.struct((-F.col("n")).alias("n"), F.col("channelName"))),
        ).alias("name"),
    )
    per_title = by_channel.groupBy("title").agg(
        F.sum("views_c").alias("views"),
        F.min_by(
            F.struct("channelID", "name"),
            F.struct(
                (-F.col("views_c")).alias("v"),
                F.col("channelID").isNull().alias("null_id"),
                F.col("channelID"),
            ),
        ).alias("best"),
    )
    ranked = top_k(per_title, "views", "title", k)
    return ranked.select(
        F.col("rank").cast("int"),
        "title",
        F.col("best.channelID").alias("channelID"),
        F.col("best.name").alias("channelName"),
        F.col("views").cast("bigint"),
    )


def tag_summary(rows: DataFrame, tag: str) -> DataFrame:
    """Per value of ``tag`` (NULL included): everything the four tag leaderboards rank on.

    Columns: tag_value, views, seconds, complete_views, views_with_runtime,
    viewers (users with a known duration) and minutes_per_viewer. Built as a
    (tag, user) aggregation followed by a per-tag one, both pre-aggregated
    map-side.
    """
    per_user = rows.groupBy(F.col(tag).alias("tag_value"), "userID").agg(
        view_count().alias("n"),
        F.sum("duration").alias("s"),
        F.count_if(is_complete()).alias("c"),
        F.count("runtime").alias("r"),
    )
    return per_user.groupBy("tag_value").agg(
        F.sum("n").cast("bigint").alias("views"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("seconds"),
        F.sum("c").cast("bigint").alias("complete_views"),
        F.sum("r").cast("bigint").alias("views_with_runtime"),
        F.count("s").cast("bigint").alias("viewers"),
        (F.avg("s") / 60.0).alias("minutes_per_viewer"),
    )


LEADERBOARDS = ("views", "viewtime", "completion", "user_viewtime")


def tag_leaderboards(
    rows: DataFrame,
    tag: str,
    prefix: str,
    k: dict,
    min_complete: int = 100,
) -> DataFrame:
    """Several leaderboards of one tag column from a single summary, as long rows.

    ``k`` maps a board in ``LEADERBOARDS`` to its size. Returns (section, rank,
    label, value) where section is ``<prefix>_by_<board>``; values are the shares
    of all views and of all whole minutes (NULL tags included), the completion ratio and
    minutes per viewer. Ranks and ties follow the single-board operators. The
    summary is saved once, and each board takes its best rows from it.
    """
    summary = settled(tag_summary(rows, tag))
    total = summary.agg(F.sum("views").alias("total_views"), floor_minutes(F.sum("seconds")).alias("total_minutes"))
    named = summary.where(F.col("tag_value").isNotNull())
    ratio = safe_ratio("complete_views", "views_with_runtime")
    candidates = {
        "views": (named, "views", safe_ratio("views", "total_views")),
        "viewtime": (named, "seconds", safe_ratio(floor_minutes("seconds"), "total_minutes")),
        "completion": (named.where(F.col("complete_views") > min_complete).withColumn("ratio", ratio), "ratio", F.col("ratio")),
        "user_viewtime": (named.where(F.col("minutes_per_viewer").isNotNull()), "minutes_per_viewer", F.col("minutes_per_viewer")),
    }
    boards = []
    for board, size in k.items():
        chosen, metric, value = candidates[board]
        boards.append(
            with_scalar(top_k(chosen, metric, "tag_value", size), total).select(
                F.lit(f"{prefix}_by_{board}").alias("section"),
                F.col("rank").cast("int"),
                F.col("tag_value").alias("label"),
                value.cast("double").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, boards)
