"""Composite overview reports assembled from the operators.

Each report is one DataFrame in long form, so sections with different shapes
travel together and export as documents without driver-side assembly:

* ``daily_service_summary``: one row per day with scalar metrics and ranked arrays;
* ``service_overview_content`` / ``service_overview_channels``: one week's
  sections as (section, series, rank, label, value);
* ``vod_kpis``: one action type's all-time and last-week sections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.columns import floor_minutes, safe_ratio, seconds_watched
from viewlens.operators import distributions, packages, rankings
from viewlens.operators.audience import churn
from viewlens.operators.dimensions import channel_map, epg_genre_documents
from viewlens.operators.metrics import (
    distinct_viewers,
    hour_histogram,
    view_count,
    weekday_histogram,
)
from viewlens.operators.periods import days_rows, previous_week_rows, week_rows
from viewlens.operators.rankings import top_k
from viewlens.plans.reports import service_kpis
from viewlens.sources import tables
from viewlens.sources.scans import scan_all
from viewlens.sources.staging import settled

# What the sections of a weekly overview read. These rows are saved once, so that the log is scanned once.
WEEK_COLUMNS = ["firstEvent", "userID", "duration", "runtime", "actionType", "category", "device", "city", "channelName"]
SECTION_COLUMNS = ["section", "series", "rank", "label", "value"]


PROGRAM = ["title", "channelName", "channelID"]


def _section(df: DataFrame, section: str, label, value, rank="rank", series=None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.lit(series).cast("string").alias("series"),
        F.col(rank).cast("int").alias("rank"),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def _union(parts) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _profile_sections(week: DataFrame) -> list[DataFrame]:
    """Hour-of-day and weekday sections, as shares of the week's views."""
    hist = week.agg(hour_histogram().alias("h"), weekday_histogram().alias("w"), view_count().alias("n"))
    names = F.array(*[F.lit(n) for n in distributions.WEEKDAY_NAMES])
    out = []
    for section, col, labels in (("hour_of_day", "h", None), ("day_of_week", "w", names)):
        rows = hist.select("n", F.posexplode(col).alias("i", "c"))
        label = F.element_at(labels, F.col("i") + 1) if labels is not None else F.col("i").cast("string")
        out.append(
            rows.select(
                F.lit(section).alias("section"),
                F.lit(None).cast("string").alias("series"),
                (F.col("i") + 1).cast("int").alias("rank"),
                label.alias("label"),
                safe_ratio("c", "n").alias("value"),
            )
        )
    return out


def _bucket_sections(week: DataFrame) -> list[DataFrame]:
    done = distributions.users_by_completed_views(week)
    time = distributions.users_by_viewtime(week, 7)
    return [
        _section(done, "users_by_completed_views", "bucket", "users", rank="ordinal"),
        _section(time, "users_by_viewtime", "bucket", "users", rank="ordinal"),
    ]


def service_overview_content(
    spark: SparkSession, root: str, week_end=defaults.WEEK_END, min_complete: int = 100
) -> DataFrame:
    """One week of the title service: profiles, genre/device/city leaderboards, distributions and
    action-type time shares, as (section, series, rank, label, value) rows."""
    week = settled(week_rows(tables.interactions(spark, root), week_end).select(*WEEK_COLUMNS))
    parts = _profile_sections(week)
    boards = [
        rankings.tag_leaderboards(
            week, "category", "genres", {"views": 20, "viewtime": 20, "completion": 20, "user_viewtime": 20},
            min_complete,
        ),
        rankings.tag_leaderboards(week, "device", "devices", {"views": 10, "completion": 10}, min_complete),
        rankings.tag_leaderboards(week, "city", "cities", {"views": 10}, min_complete),
    ]
    parts += [b.select(*[F.lit(None).cast("string").alias("series") if c == "series" else c for c in SECTION_COLUMNS])
              for b in boards]
    parts += _bucket_sections(week)
    parts.append(_section(distributions.action_time_shares(week), "action_time_shares", "actionType", "share"))
    return _union(parts)


def service_overview_channels(
    spark: SparkSession, root: str, week_end=defaults.WEEK_END, min_complete: int = 100
) -> DataFrame:
    """One week of the channel service: profiles, channel and genre leaderboards, genre views
    against guide supply, distributions, action time shares and views by package."""
    week = settled(week_rows(tables.interactions(spark, root), week_end).select(*WEEK_COLUMNS))
    parts = _profile_sections(week)
    boards = [
        rankings.tag_leaderboards(
            week, "channelName", "channels", {"views": 20, "viewtime": 20, "completion": 20, "user_viewtime": 20},
            min_complete,
        ),
        rankings.tag_leaderboards(
            week, "category", "genres", {"viewtime": 20, "completion": 20, "user_viewtime": 20}, min_complete
        ),
    ]
    parts += [b.select(*[F.lit(None).cast("string").alias("series") if c == "series" else c for c in SECTION_COLUMNS])
              for b in boards]
    top = rankings.tag_views(week, "category", 20)
    docs = epg_genre_documents(tables.epg_programs(spark, root))
    supply = top.join(docs, top["tag_value"] == docs["genre"], "left").select(
        "rank",
        "tag_value",
        F.col("share").alias("view_share"),
        safe_ratio(F.coalesce("documents", F.lit(0)), "total_documents").alias("title_share"),
    )
    parts.append(_section(supply, "genre_views_vs_titles", "tag_value", "view_share", series="views"))
    parts.append(_section(supply, "genre_views_vs_titles", "tag_value", "title_share", series="titles"))
    parts += _bucket_sections(week)
    parts.append(_section(distributions.action_time_shares(week), "action_time_shares", "actionType", "share"))
    users = tables.users(spark, root)
    crosstab = packages.package_crosstab(users)
    for tier in defaults.TIERS:
        ranked = top_k(crosstab, tier.lower(), "label", None)
        parts.append(_section(ranked, "package_crosstab", "label", tier.lower(), series=tier))
    subs = packages.classify_packages(tables.subscriptions(spark, root))
    basic = packages.viewtime_by_package(week, subs, "basicPackage", defaults.TIERS)
    premium = packages.viewtime_by_package(week, subs, "additionalPackage", defaults.PREMIUM_LABELS)
    for name, df, col in (("viewtime_by_basic_package", basic, "basicPackage"),
                          ("viewtime_by_premium_package", premium, "additionalPackage")):
        ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(col)))
        parts.append(_section(ranked, name, col, "minutes_per_viewer"))
    return _union(parts)


def vod_kpis(
    spark: SparkSession,
    root: str,
    action_type: str = "vod",
    week_end=defaults.WEEK_END,
    bounds=(defaults.DATASET_START, defaults.DATASET_END),
) -> DataFrame:
    """On-demand report for one action type: all-time volume, top assets, provider shares,
    profiles and package mix, and last week's audience and churn."""
    views = tables.interactions(spark, root)
    columns = ["firstEvent", "userID", "duration", "inventoryID", "channelName"]
    typed = settled(views.where(F.col("actionType") == action_type).select(*columns))
    all_time = scan_all(typed, bounds)
    scalars = all_time.agg(
        view_count().alias("views"),
        distinct_viewers().alias("viewers"),
        floor_minutes(seconds_watched()).alias("minutes"),
    )
    parts = [
        scalars.select(
            F.lit("all_time").alias("section"),
            F.lit(None).cast("string").alias("series"),
            F.lit(1).alias("rank"),
            F.lit(m).alias("label"),
            F.col(m).cast("double").alias("value"),
        )
        for m in ("views", "viewers", "minutes")
    ]
    counts = (
        all_time.where(F.col("inventoryID").isNotNull())
        .groupBy("inventoryID", "channelName")
        .agg(view_count().alias("views"))
    )
    top = top_k(counts, "views", ["inventoryID", "channelName"], 20)
    meta = tables.content_metadata(spark, root).select("inventoryID", F.col("title").alias("metadata_title"))
    top = top.join(meta, "inventoryID", "left").select(
        F.lit("top_programs").alias("section"),
        F.col("channelName").alias("series"),
        F.col("rank").cast("int"),
        F.coalesce("metadata_title", "inventoryID").alias("label"),
        F.col("views").cast("double").alias("value"),
    )
    parts.append(top)
    parts.append(_section(rankings.tag_views(all_time, "channelName", 10), "provider_shares", "tag_value", "share"))
    parts += [p.withColumn("section", F.concat(F.lit("all_time_"), "section")) for p in _profile_sections(all_time)]
    mix = packages.audience_package_mix(all_time.select("userID"), tables.users(spark, root))
    mix = mix.withColumn("rank", F.row_number().over(Window.orderBy("basicPackage")))
    parts.append(_section(mix, "package_mix", "basicPackage", "audience_share", series="audience"))
    parts.append(_section(mix, "package_mix", "basicPackage", "rest_share", series="rest"))
    week = week_rows(typed, week_end)
    last = week.agg(
        distinct_viewers().alias("weekly_viewers"),
        safe_ratio(seconds_watched() / 60.0, distinct_viewers()).alias("weekly_minutes_per_viewer"),
    )
    hib = churn(previous_week_rows(typed, week_end).select("userID"), week.select("userID"))
    for df, m in ((last, "weekly_viewers"), (last, "weekly_minutes_per_viewer"), (hib, "hibernation")):
        parts.append(
            df.select(
                F.lit("last_week").alias("section"),
                F.lit(None).cast("string").alias("series"),
                F.lit(1).alias("rank"),
                F.lit(m).alias("label"),
                F.col(m).cast("double").alias("value"),
            )
        )
    return _union(parts)


def daily_service_summary(
    spark: SparkSession,
    root: str,
    first_day=defaults.FIRST_DAY,
    last_day=defaults.LAST_DAY,
    k: int = 10,
) -> DataFrame:
    """Per day: the scalar service metrics plus action-type shares and the day's top programmes,
    genres (shares of the genres kept) and channels (shares of all views), as arrays."""
    views = tables.interactions(spark, root)
    base = service_kpis(views, tables.users(spark, root), first_day, last_day)
    keys = ["day", "actionType", "category", "title", "channelName", "channelID"]
    counts = settled(days_rows(views, first_day, last_day).groupBy(*keys).agg(view_count().alias("n")))
    summed = F.sum("n").alias("views")
    totals = counts.groupBy("day").agg(F.sum("n").alias("_n"))
    actions = (
        counts.groupBy("day", "actionType").agg(summed)
        .join(totals, "day")
        .groupBy("day")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("actionType", safe_ratio("views", "_n").alias("share")))
            ).alias("action_shares")
        )
    )
    programs = (
        top_k(counts.where(F.col("title").isNotNull()).groupBy("day", *PROGRAM).agg(summed), "views", PROGRAM, k, by=["day"])
        .groupBy("day")
        .agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("rank", "title", "channelName", "channelID", "views"))),
                lambda s: F.struct(
                    s["title"].alias("title"),
                    s["channelName"].alias("channelName"),
                    s["channelID"].alias("channelID"),
                    s["views"].alias("views"),
                ),
            ).alias("top_programs")
        )
    )
    genre_counts = counts.where(F.col("category").isNotNull()).groupBy("day", "category").agg(summed)
    genres = (
        distributions.kept_shares(top_k(genre_counts, "views", "category", k, by=["day"]), "views", by=["day"])
        .groupBy("day")
        .agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("rank", "category", "views", "share"))),
                lambda s: F.struct(s["category"].alias("genre"), s["views"].alias("views"), s["share"].alias("share")),
            ).alias("top_genres")
        )
    )
    names = channel_map(tables.channels(spark, root))
    channel_counts = (
        counts.where(F.col("channelID").isNotNull())
        .groupBy("day", "channelID")
        .agg(summed)
    )
    channels = (
        top_k(channel_counts, "views", "channelID", k, by=["day"])
        .join(names, "channelID", "left")
        .join(totals, "day")
        .groupBy("day")
        .agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("rank", "channelID", "channelName", "views", "_n"))),
                lambda s: F.struct(
                    s["channelID"].alias("channelID"),
                    s["channelName"].alias("channelName"),
                    s["views"].alias("views"),
                    (s["views"] / s["_n"]).alias("share"),
                ),
            ).alias("top_channels")
        )
    )
    out = (
        base.join(actions, "day", "left")
        .join(programs, "day", "left")
        .join(genres, "day", "left")
        .join(channels, "day", "left")
    )
    return out.select(
        "day",
        F.col("started_views").alias("views"),
        F.col("daily_active_users").alias("viewers"),
        F.col("viewing_minutes_per_user").alias("minutes_per_viewer"),
        safe_ratio("complete_views", "views_with_runtime").alias("completion_ratio"),
        F.col("complete_views_per_user").alias("complete_per_viewer"),
        "new_users",
        "cumulative_users",
        F.col("hibernation").alias("weekly_hibernation"),
        "action_shares",
        "top_programs",
        "top_genres",
        "top_channels",
    )
