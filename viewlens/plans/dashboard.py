"""What a dashboard reads: the weekly overview as documents, and all composite reports of a day, stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.columns import safe_ratio
from viewlens.functions.periods import to_pydate
from viewlens.operators import distributions, rankings
from viewlens.operators.audience import slice_by_tag
from viewlens.operators.metrics import hour_histogram, view_count, weekday_histogram
from viewlens.operators.periods import ONE_DAY, week_rows
from viewlens.plans import discovery, overviews
from viewlens.sources import store, tables
from viewlens.sources.export import section_lists
from viewlens.sources.staging import settled

# The document of each leaderboard, by the tag column and the board's name.
BOARDS = {
    "category": {"views": "genre-by-started-views", "viewtime": "genre-by-viewtime", "user_viewtime": "genre-by-user-viewtime", "completion": "genre-by-completion-ratio"},
    "device": {"views": "device-by-started-views", "completion": "device-by-completion-ratio"},
    "city": {"views": "location-by-started-views"},
}
BOARD_SIZES = {"category": 20, "device": 10, "city": 10}
OTHER_DOCUMENTS = ("hour-of-day", "day-of-week", "user-by-complete-views", "user-by-viewtime", "action-type-overview")
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def overview_sections(week: DataFrame, min_complete: int = 100) -> DataFrame:
    """The documents' rows: (section, rank, label, value)."""

    def rows(df: DataFrame, section: str, label: str, value: str, rank: str = "rank") -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.col(rank).cast("int").alias("rank"), F.col(label).cast("string").alias("label"), F.col(value).cast("double").alias("value"))

    def profile(section: str, histogram: str, labels) -> DataFrame:
        slots = counts.select("n", F.posexplode(histogram).alias("slot", "views")).withColumn("label", F.get(F.lit([str(x) for x in labels]), F.col("slot")))
        return rows(slots.withColumn("share", safe_ratio("views", "n")), section, "label", "share", "slot")

    counts = week.agg(hour_histogram().alias("hours"), weekday_histogram().alias("days"), view_count().alias("n"))
    parts = [profile("hour-of-day", "hours", range(24)), profile("day-of-week", "days", WEEKDAYS)]
    for tag, boards in BOARDS.items():
        found = rankings.tag_leaderboards(week, tag, tag, dict.fromkeys(boards, BOARD_SIZES[tag]), min_complete)
        names = F.create_map(*[F.lit(x) for board, name in boards.items() for x in (f"{tag}_by_{board}", name)])
        parts.append(found.withColumn("section", F.element_at(names, F.col("section"))))
    parts.append(rows(distributions.users_by_completed_views(week), "user-by-complete-views", "bucket", "users", "ordinal"))
    parts.append(rows(distributions.users_by_viewtime(week, 7), "user-by-viewtime", "bucket", "users", "ordinal"))
    parts.append(rows(distributions.action_time_shares(week), "action-type-overview", "actionType", "share"))
    return reduce(DataFrame.unionByName, parts)


def overview_documents(
    spark: SparkSession, root: str, week_end="2026-06-06", column: str | None = None, values=(), min_complete: int = 100, store_dir: str | None = None
) -> DataFrame:
    """The week's title-service overview as documents (id, data), each an ordered list of labels and values.

    With ``column`` and ``values``, only views with one of these values count. The documents are written to the table
    ``overview`` by id, so a rerun replaces them.
    """
    week = week_rows(tables.interactions(spark, root), week_end)
    if column is not None:
        week = slice_by_tag(week, column, values)
    week = settled(week.select("firstEvent", "userID", "duration", "runtime", "actionType", "category", "device", "city"))
    names = [*OTHER_DOCUMENTS, *(name for boards in BOARDS.values() for name in boards.values())]
    lists = section_lists(overview_sections(week, min_complete))
    every = spark.createDataFrame([(name,) for name in names], "id string").join(lists, "id", "left")
    documents = every.select("id", F.coalesce("data", F.array().cast("array<struct<label:string,value:double>>")).alias("data"))
    stored = store.upsert(spark, documents, f"{store_dir or store.store_root(spark, root)}/overview", "id")
    return stored.where(F.col("id").isin(names))


def dashboard_refresh(spark: SparkSession, root: str, anchor=defaults.WEEK_END, store_dir: str | None = None) -> DataFrame:
    """Compute the composite reports for the day ``anchor`` and store each in its own table; returns the number of rows of each.

    Weekly reports cover the week that ends on the day. Every table holds one folder per day, and a rerun replaces that day's alone.
    """
    day = to_pydate(anchor)
    reports = {
        "daily_summary": overviews.daily_service_summary(spark, root, day, day),
        "overview_content": overviews.service_overview_content(spark, root, day),
        "overview_channels": overviews.service_overview_channels(spark, root, day),
        "vod": overviews.vod_kpis(spark, root, week_end=day),
        "discovery": discovery.discovery_report(spark, root, week_end=day, month_anchor=day + ONE_DAY),
    }
    base = store_dir or store.store_root(spark, root)
    stored = []
    for name, report in reports.items():
        path = f"{base}/dashboard/{name}"
        report.write.mode("overwrite").parquet(f"{path}/anchor={day}")
        rows = spark.read.schema(f"anchor date, {report.schema.toDDL()}").parquet(path).where(F.col("anchor") == F.lit(day))
        stored.append(rows.agg(F.count("*").alias("rows")).select(F.lit(name).alias("report"), F.lit(day).alias("anchor"), "rows"))
    return reduce(DataFrame.unionByName, stored)
