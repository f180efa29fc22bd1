"""Report jobs that write keyed tables to the report store.

* ``daily_service_kpis``  -> table ``service``, one row per day (upsert by day)
* ``daily_tag_kpis``      -> table ``tags/<column>``, rows of a day replaced together
* ``weekly_content_kpis`` -> table ``content_by_week``, upsert by id
* ``weekly_channel_kpis`` -> table ``channel_by_week``, insert-only by id
* ``content_overview``    -> table ``content_overview``, built on ``content_by_week``
* ``channel_overview``    -> table ``channel_overview``, built on ``channel_by_week``

Each job computes every period of its range in one plan and writes once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.columns import report_id, safe_ratio, tag_slug
from viewlens.functions.periods import as_date
from viewlens.operators import entities
from viewlens.operators.dimensions import channel_map
from viewlens.operators.metrics import (
    completed_views,
    view_count,
    views_with_runtime,
)
from viewlens.operators.periods import calendar, days_rows, period_dates, week_grid_rows, week_rows
from viewlens.operators.rolling import rolling_entity_weeks, rolling_week_audience, signup_totals
from viewlens.sources import store, tables

def _zeros(n: int):
    return F.array_repeat(F.lit(0).cast("bigint"), n)


def _table(spark, root, store_dir, name):
    return f"{store_dir or store.store_root(spark, root)}/{name}"


def hourly_counts(rows: DataFrame, by) -> DataFrame:
    """Per group of ``by``: 24 view counts by start hour, as an array (hour 0 first).

    Counted as (by, hour) rows first -- a narrow aggregation that reads only the
    timestamp and the keys -- then folded into one array per group.
    """
    per_hour = rows.groupBy(*by, F.hour("firstEvent").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    return per_hour.groupBy(*by).agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("n"))), F.lit(0)).cast("bigint")
                  for h in range(24)]).alias("views_by_hour")
    )


def service_kpis(views: DataFrame, users: DataFrame, first_day, last_day) -> DataFrame:
    """Per calendar day, empty days included: the service's daily KPI row.

    One (day, user) summary, fanned out to the week ends it belongs to, gives
    the trailing-week audiences and the day's own totals in one pipeline (each
    user-day with views is one viewer, so no distinct aggregation is needed);
    the hourly profile is a separate narrow count.
    """
    spark = views.sparkSession
    rolling = rolling_week_audience(views, first_day, last_day, with_totals=True)
    hours = hourly_counts(days_rows(views, first_day, last_day), ["day"])
    signups = signup_totals(users, first_day, last_day)
    joined = (
        calendar(spark, first_day, last_day)
        .join(rolling, "day", "left")
        .join(hours, "day", "left")
        .join(signups, "day", "left")
    )
    z = entities.zero()
    playtime = F.coalesce("seconds", z) / 60.0
    dau = F.coalesce("daily_active_users", z)
    return joined.select(
        "day",
        F.coalesce("started_views", z).alias("started_views"),
        dau.alias("daily_active_users"),
        F.coalesce("weekly_active_users", z).alias("weekly_active_users"),
        playtime.alias("playtime_minutes"),
        safe_ratio(playtime, dau).alias("viewing_minutes_per_user"),
        F.coalesce("complete_views", z).alias("complete_views"),
        safe_ratio(F.coalesce("complete_views", z), dau).alias("complete_views_per_user"),
        F.coalesce("views_with_runtime", z).alias("views_with_runtime"),
        F.coalesce("hibernation", F.lit(0.0)).alias("hibernation"),
        F.coalesce("new_users", z).alias("new_users"),
        F.coalesce("cumulative_users", z).alias("cumulative_users"),
        F.coalesce("views_by_hour", _zeros(24)).alias("views_by_hour"),
    )


def daily_service_kpis(
    spark: SparkSession,
    root: str,
    first_day=defaults.FIRST_DAY,
    last_day=defaults.LAST_DAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Per day of the range: views, daily and weekly viewers, time, completion, churn, sign-ups,
    hourly profile. Written to the ``service`` table; a rerun replaces the rows of its days."""
    rows = service_kpis(tables.interactions(spark, root), tables.users(spark, root), first_day, last_day)
    stored = store.upsert(spark, rows, _table(spark, root, store_dir, "service"), ["day"])
    return stored.where(F.col("day").between(as_date(first_day), as_date(last_day))).select(*rows.columns)


def tag_kpis(views: DataFrame, tag: str, first_day, last_day) -> DataFrame:
    """Per day and non-NULL value of ``tag`` seen that day: views, completion, viewers, seconds, hours.

    Totals come from a (day, tag, user) summary -- each non-NULL user row is one
    viewer -- and the hourly profile from a separate narrow (day, tag, hour) count.
    """
    rows = days_rows(views, first_day, last_day).where(F.col(tag).isNotNull()).withColumnRenamed(tag, "tag_value")
    per_user = rows.groupBy("day", "tag_value", "userID").agg(
        view_count().alias("views"),
        F.sum("duration").alias("seconds"),
        completed_views().alias("complete_views"),
        views_with_runtime().alias("views_with_runtime"),
    )
    totals = per_user.groupBy("day", "tag_value").agg(
        F.sum("views").cast("bigint").alias("started_views"),
        F.sum("complete_views").cast("bigint").alias("complete_views"),
        F.sum("views_with_runtime").cast("bigint").alias("views_with_runtime"),
        F.count("userID").cast("bigint").alias("active_users"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("playtime_seconds"),
    )
    agg = totals.join(hourly_counts(rows, ["day", "tag_value"]), ["day", "tag_value"])
    slug = tag_slug("tag_value")
    return agg.select(
        "day",
        "tag_value",
        slug.alias("slug"),
        report_id("day", slug).alias("id"),
        "started_views",
        "complete_views",
        "views_with_runtime",
        "active_users",
        "playtime_seconds",
        "views_by_hour",
    )


def daily_tag_kpis(
    spark: SparkSession,
    root: str,
    tag: str = "device",
    first_day=defaults.FIRST_DAY,
    last_day=defaults.LAST_DAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Per day and tag value: views, complete views, viewers, seconds and hourly profile, with a slug id.

    Written to one table per tag column; a rerun replaces all rows of its days.
    """
    rows = tag_kpis(tables.interactions(spark, root), tag, first_day, last_day)
    in_range = F.col("day").between(as_date(first_day), as_date(last_day))
    stored = store.replace_where(spark, rows, _table(spark, root, store_dir, f"tags/{tag}"), in_range)
    return stored.where(in_range).select(*rows.columns)


WEEKLY_COLUMNS = [
    "started_views",
    "active_users",
    "minutes_per_user",
    "complete_per_user",
    "completion_ratio",
]


def content_weeks(views: DataFrame, titles: DataFrame, first_week_end, last_week_end, step_days: int = 7):
    """Per week end and catalogue title (titles without views included): weekly metrics.

    Keeps the week's summed ``seconds`` as well, from which lifetime whole
    minutes are later summed.
    """
    catalogued = entities.in_catalogue(views, titles, "title")
    if step_days < 7:
        # Overlapping weeks: range and run events instead of copying views to every week.
        agg = rolling_entity_weeks(catalogued, "title", first_week_end, last_week_end, step_days)
    else:
        agg = entities.weekly_entity_metrics(week_grid_rows(catalogued, first_week_end, last_week_end, step_days), "title")
    spine = titles.select(
        "title",
        "inventoryID",
        F.explode(
            F.sequence(as_date(first_week_end), as_date(last_week_end), F.expr(f"INTERVAL {step_days} DAYS"))
        ).alias("week_end"),
    )
    joined = spine.join(agg, ["week_end", "title"], "left")
    filled = entities.fill_zero(
        joined, {"started_views", "active_users", "seconds", "complete_views", "views_with_runtime"}
    )
    out = entities.with_weekly_ratios(filled)
    return out.select(
        "week_end",
        "title",
        "inventoryID",
        F.concat(F.date_format("week_end", "yyyy-MM-dd"), F.lit("_"), F.col("inventoryID")).alias("id"),
        *WEEKLY_COLUMNS,
        "seconds",
    )


def on_grid(first_week_end, last_week_end):
    """Whether ``week_end`` is one of every 7th day from the first week end to the last."""
    first = as_date(first_week_end)
    return F.col("week_end").between(first, as_date(last_week_end)) & (F.pmod(F.datediff("week_end", first), F.lit(7)) == 0)


def weekly_content_kpis(
    spark: SparkSession,
    root: str,
    first_week_end=defaults.FIRST_WEEK_END,
    last_week_end=defaults.LAST_WEEK_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Per week end on a 7-day grid and catalogue title: views, viewers, minutes and completions
    per viewer and completion ratio. Upserted by id into ``content_by_week``, which may also hold
    weeks of other grids and titles that have left the catalogue."""
    titles = tables.titles(spark, root)
    rows = content_weeks(tables.interactions(spark, root), titles, first_week_end, last_week_end)
    stored = store.upsert(spark, rows, _table(spark, root, store_dir, "content_by_week"), ["id"])
    return stored.where(on_grid(first_week_end, last_week_end)).join(titles, ["title", "inventoryID"], "left_semi").select(
        "week_end", "title", "inventoryID", "id", *WEEKLY_COLUMNS
    )


def channel_weeks(views: DataFrame, names: DataFrame, first_week_end, last_week_end, k: int = 10):
    """Per week end and mapped channel: weekly metrics, top programmes and genre shares."""
    keyed = week_grid_rows(entities.in_catalogue(views, names, "channelID"), first_week_end, last_week_end)
    agg = entities.weekly_entity_metrics(keyed, "channelID")
    programs = entities.ranked_list(keyed, ["week_end", "channelID"], "title", k).withColumnRenamed(
        "items", "top_programs"
    )
    genres = entities.ranked_list(keyed, ["week_end", "channelID"], "category", k)
    spine = names.select(
        "channelID",
        F.explode(F.sequence(as_date(first_week_end), as_date(last_week_end), F.expr("INTERVAL 7 DAYS"))).alias(
            "week_end"
        ),
    )
    joined = (
        spine.join(agg, ["week_end", "channelID"], "left")
        .join(programs, ["week_end", "channelID"], "left")
        .join(genres, ["week_end", "channelID"], "left")
    )
    filled = entities.with_weekly_ratios(
        entities.fill_zero(
            joined, {"started_views", "active_users", "seconds", "complete_views", "views_with_runtime"}
        )
    )
    empty_programs = F.array().cast("array<struct<title:string,views:bigint>>")
    shares = F.transform(
        F.coalesce("items", F.array().cast("array<struct<category:string,views:bigint>>")),
        lambda s: F.struct(
            s["category"].alias("category"),
            F.when(F.col("started_views") == 0, F.lit(0.0))
            .otherwise(s["views"].cast("double") / F.col("started_views"))
            .alias("share"),
        ),
    )
    return filled.select(
        "week_end",
        "channelID",
        F.concat(F.date_format("week_end", "yyyy-MM-dd"), F.lit("_"), F.col("channelID")).alias("id"),
        *WEEKLY_COLUMNS,
        F.coalesce("top_programs", empty_programs).alias("top_programs"),
        shares.alias("genre_shares"),
        "seconds",
    )


def weekly_channel_kpis(
    spark: SparkSession,
    root: str,
    first_week_end=defaults.FIRST_WEEK_END,
    last_week_end=defaults.LAST_WEEK_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Per week end and mapped channel: weekly metrics plus top programmes and genre shares.

    Inserted into ``channel_by_week``; rows whose id is already stored are kept.
    """
    names = channel_map(tables.channels(spark, root))
    rows = channel_weeks(tables.interactions(spark, root), names, first_week_end, last_week_end)
    stored = store.insert_new(spark, rows, _table(spark, root, store_dir, "channel_by_week"), ["id"])
    return stored.where(on_grid(first_week_end, last_week_end)).join(names, "channelID", "left_semi").select(
        "week_end", "channelID", "id", *WEEKLY_COLUMNS, "top_programs", "genre_shares"
    )


def _missing_weeks(spark, table: str, entities_now: DataFrame, grid_start, week_end) -> list:
    """Grid week ends for which the stored weekly table lacks a row of some current title or channel.

    Only the distinct week ends reach the driver, at most one for each week of the grid.
    """
    stored = store.read_report(spark, table)
    if stored is None:
        return period_dates(grid_start, week_end, 7)
    weeks = F.sequence(as_date(grid_start), as_date(week_end), F.expr("INTERVAL 7 DAYS"))
    wanted = entities_now.distinct().withColumn("week_end", F.explode(weeks))
    lacking = wanted.join(stored, wanted.columns, "left_anti")
    return sorted(r.week_end for r in lacking.select("week_end").distinct().collect())


def _lifetime(stored: DataFrame, key: str) -> DataFrame:
    return stored.groupBy(key).agg(
        F.sum("started_views").cast("bigint").alias("lifetime_views"),
        F.sum(F.floor(F.col("seconds") / 60)).cast("bigint").alias("lifetime_minutes"),
    )


def stored_content_weeks(spark, root, titles: DataFrame, first_week_end, last_week_end, store_dir=None) -> DataFrame:
    """Rows of ``content_by_week`` for a 7-day grid and the current titles.

    Only the span of weeks in which the table lacks a title is computed first; other weeks are read back.
    """
    weekly = _table(spark, root, store_dir, "content_by_week")
    missing = _missing_weeks(spark, weekly, titles.select("title", "inventoryID"), first_week_end, last_week_end)
    if missing:
        weekly_content_kpis(spark, root, min(missing), max(missing), store_dir)
    stored = store.read_report(spark, weekly).where(on_grid(first_week_end, last_week_end))
    return stored.join(titles, ["title", "inventoryID"], "left_semi")


def content_overview(
    spark: SparkSession,
    root: str,
    grid_start=defaults.FIRST_WEEK_END,
    week_end=defaults.WEEK_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Per catalogue title at a week end: lifetime views and minutes from the stored weekly table,
    this week's audience, completion, hour and weekday shares and top devices.

    Grid weeks missing from ``content_by_week`` are computed and stored first;
    weeks already stored are read, not recomputed.
    """
    views, titles = tables.interactions(spark, root), tables.titles(spark, root)
    lifetime = _lifetime(stored_content_weeks(spark, root, titles, grid_start, week_end, store_dir), "title")
    week = entities.in_catalogue(week_rows(views, week_end), titles, "title")
    profile = entities.week_profile(week, "title")
    devices = entities.ranked_list(week, ["title"], "device", 10).withColumnRenamed("items", "top_devices")
    joined = titles.join(lifetime, "title", "left").join(profile, "title", "left").join(devices, "title", "left")
    z = entities.zero()
    views_n = F.coalesce("views", z)
    out = joined.select(
        "title",
        "inventoryID",
        F.coalesce("lifetime_views", z).alias("lifetime_views"),
        F.coalesce("lifetime_minutes", z).alias("lifetime_minutes"),
        F.coalesce("active_users", z).alias("active_users"),
        safe_ratio(F.coalesce("seconds", z) / 60.0, F.coalesce("active_users", z)).alias("minutes_per_user"),
        safe_ratio(F.coalesce("complete_views", z), F.coalesce("views_with_runtime", z)).alias("completion_ratio"),
        views_n.alias("_views"),
        F.coalesce("views_by_hour", _zeros(24)).alias("_hours"),
        F.coalesce("views_by_weekday", _zeros(7)).alias("_weekdays"),
        F.coalesce("top_devices", F.array().cast("array<struct<device:string,views:bigint>>")).alias(
            "top_devices"
        ),
    )
    out = out.select(
        "title",
        "inventoryID",
        "lifetime_views",
        "lifetime_minutes",
        "active_users",
        "minutes_per_user",
        "completion_ratio",
        entities.shares_of("_hours", "_views").alias("hour_shares"),
        entities.shares_of("_weekdays", "_views").alias("weekday_shares"),
        "top_devices",
    )
    return store.replace(spark, out, _table(spark, root, store_dir, "content_overview")).select(
        *out.columns
    )


def channel_overview(
    spark: SparkSession,
    root: str,
    grid_start=defaults.FIRST_WEEK_END,
    week_end=defaults.WEEK_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Per mapped channel at a week end: lifetime views and minutes from the stored weekly table,
    this week's audience, completion and hour and weekday counts.

    Grid weeks missing from ``channel_by_week`` are computed and inserted
    first; weeks already stored are read, not recomputed.
    """
    views = tables.interactions(spark, root)
    names = channel_map(tables.channels(spark, root))
    weekly = _table(spark, root, store_dir, "channel_by_week")
    missing = _missing_weeks(spark, weekly, names.select("channelID"), grid_start, week_end)
    if missing:
        weekly_channel_kpis(spark, root, min(missing), max(missing), store_dir)
    stored = store.read_report(spark, weekly)
    lifetime = _lifetime(stored.where(on_grid(grid_start, week_end)), "channelID")
    week = entities.in_catalogue(week_rows(views, week_end), names, "channelID")
    profile = entities.week_profile(week, "channelID")
    joined = names.select("channelID").join(lifetime, "channelID", "left").join(profile, "channelID", "left")
    z = entities.zero()
    out = joined.select(
        "channelID",
        F.coalesce("lifetime_views", z).alias("lifetime_views"),
        F.coalesce("lifetime_minutes", z).alias("lifetime_minutes"),
        F.coalesce("active_users", z).alias("active_users"),
        safe_ratio(F.coalesce("seconds", z) / 60.0, F.coalesce("active_users", z)).alias("minutes_per_user"),
        safe_ratio(F.coalesce("complete_views", z), F.coalesce("views_with_runtime", z)).alias("completion_ratio"),
        F.coalesce("views_by_hour", _zeros(24)).alias("views_by_hour"),
        F.coalesce("views_by_weekday", _zeros(7)).alias("views_by_weekday"),
    )
    return store.replace(spark, out, _table(spark, root, store_dir, "channel_overview")).select(
        *out.columns
    )


def weekly_genre_overview(
    spark: SparkSession,
    root: str,
    first_week_end=defaults.FIRST_WEEK_END,
    last_week_end=defaults.LAST_WEEK_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Per week end on a 7-day grid and genre with views: the weekly title metrics.

    Written to ``genre_by_week``; a rerun replaces all rows of its weeks.
    """
    keyed = week_grid_rows(tables.interactions(spark, root), first_week_end, last_week_end).where(F.col("category").isNotNull())
    rows = entities.with_weekly_ratios(entities.weekly_entity_metrics(keyed, "category")).select("week_end", "category", *WEEKLY_COLUMNS)
    weeks = on_grid(first_week_end, last_week_end)
    return store.replace_where(spark, rows, _table(spark, root, store_dir, "genre_by_week"), weeks).where(weeks).select(*rows.columns)


def weekly_action_shares_by_title(
    spark: SparkSession,
    root: str,
    first_week_end=defaults.FIRST_WEEK_END,
    last_week_end=defaults.LAST_WEEK_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Per week end on a 7-day grid, catalogue title and action type seen: views and their share of the title's views.

    Written to ``title_actions_by_week``; a rerun replaces all rows of its weeks.
    """
    titles = tables.titles(spark, root)
    keyed = week_grid_rows(tables.interactions(spark, root), first_week_end, last_week_end)
    counts = keyed.groupBy("week_end", "title", "actionType").agg(view_count().alias("views")).join(titles, "title")
    whole = F.sum("views").over(Window.partitionBy("week_end", "title"))
    rows = counts.select("week_end", "title", "inventoryID", "actionType", "views", (F.col("views") / whole).alias("share"))
    weeks = on_grid(first_week_end, last_week_end)
    return store.replace_where(spark, rows, _table(spark, root, store_dir, "title_actions_by_week"), weeks).where(weeks).select(*rows.columns)


def _hour_list(ts: str = "firstEvent") -> str:
    return "list_value(" + ", ".join(
        f"CAST(count(*) FILTER (WHERE hour({ts}) = {h}) AS BIGINT)" for h in range(24)
    ) + ")"


def _weekday_list(ts: str = "firstEvent") -> str:
    return "list_value(" + ", ".join(
        f"CAST(count(*) FILTER (WHERE isodow({ts}) = {d}) AS BIGINT)" for d in range(1, 8)
    ) + ")"


_COMPLETE = "runtime IS NOT NULL AND duration * 10 > runtime * 9"
_VIEWERS = "count(DISTINCT userID) + max(CASE WHEN userID IS NULL THEN 1 ELSE 0 END)"
_SLUG_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# Grid weeks ending 2026-02-08 + 7n, up to 2026-07-26, keyed on each view.
_GRID_KEYS = """
k AS (
  SELECT *, d + CAST(((date_diff('day', d, DATE '2026-02-08') % 7) + 7) % 7 AS INTEGER) AS week_end FROM v
),
kk AS (SELECT * FROM k WHERE NOT (firstEvent = date_trunc('day', firstEvent) AND d = week_end - 6)),
g AS (
  SELECT CAST(range AS DATE) AS week_end
  FROM range(TIMESTAMP '2026-02-08 00:00:00', TIMESTAMP '2026-07-27 00:00:00', INTERVAL 7 DAY)
)"""

DAILY_SERVICE_KPIS_SQL = f"""
WITH cal AS (
  SELECT CAST(range AS DATE) AS day
  FROM range(TIMESTAMP '2026-02-01 00:00:00', TIMESTAMP '2026-08-01 00:00:00', INTERVAL 1 DAY)
),
v AS (
  SELECT * FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-01-19 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'
),
dd AS (
  SELECT CAST(firstEvent AS DATE) AS day, count(*) AS n, {_VIEWERS} AS u,
         CAST(coalesce(sum(duration), 0) AS DOUBLE) AS s,
         count(*) FILTER (WHERE {_COMPLETE}) AS c, count(runtime) AS r, {_hour_list()} AS hours
  FROM v WHERE firstEvent <> date_trunc('day', firstEvent) GROUP BY 1
),
cu AS (
  SELECT DISTINCT cal.day, v.userID FROM cal JOIN v
    ON v.firstEvent > cal.day - 6 AND v.firstEvent < cal.day + 1
),
pu AS (
  SELECT DISTINCT cal.day, v.userID FROM cal JOIN v
    ON v.firstEvent > cal.day - 13 AND v.firstEvent < cal.day - 6
),
wau AS (SELECT day, count(*) AS n FROM cu GROUP BY 1),
hb AS (
  SELECT pu.day, count(*) AS prev,
         count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM cu WHERE cu.day = pu.day AND cu.userID IS NOT DISTINCT FROM pu.userID)) AS lapsed
  FROM pu GROUP BY 1
),
nu AS (
  SELECT cal.day,
         (SELECT count(*) FROM users WHERE firstActivity > cal.day - 6 AND firstActivity < cal.day + 1) AS new_users,
         (SELECT count(*) FROM users WHERE firstActivity < cal.day + 1) AS cumulative_users
  FROM cal
)
SELECT cal.day,
       CAST(coalesce(dd.n, 0) AS BIGINT) AS started_views,
       CAST(coalesce(dd.u, 0) AS BIGINT) AS daily_active_users,
       CAST(coalesce(wau.n, 0) AS BIGINT) AS weekly_active_users,
       coalesce(dd.s, 0) / 60 AS playtime_minutes,
       CASE WHEN coalesce(dd.u, 0) = 0 THEN 0.0 ELSE dd.s / 60 / dd.u END AS viewing_minutes_per_user,
       CAST(coalesce(dd.c, 0) AS BIGINT) AS complete_views,
       CASE WHEN coalesce(dd.u, 0) = 0 THEN 0.0 ELSE dd.c / dd.u END AS complete_views_per_user,
       CAST(coalesce(dd.r, 0) AS BIGINT) AS views_with_runtime,
       CASE WHEN coalesce(hb.prev, 0) = 0 THEN 0.0 ELSE hb.lapsed / hb.prev END AS hibernation,
       CAST(nu.new_users AS BIGINT) AS new_users,
       CAST(nu.cumulative_users AS BIGINT) AS cumulative_users,
       coalesce(dd.hours, list_value({", ".join(["CAST(0 AS BIGINT)"] * 24)})) AS views_by_hour
FROM cal
LEFT JOIN dd ON dd.day = cal.day
LEFT JOIN wau ON wau.day = cal.day
LEFT JOIN hb ON hb.day = cal.day
LEFT JOIN nu ON nu.day = cal.day
"""

DAILY_TAG_KPIS_SQL = f"""
WITH a AS (
  SELECT CAST(firstEvent AS DATE) AS day, device AS tag_value,
         CAST(count(*) AS BIGINT) AS started_views,
         CAST(count(*) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS complete_views,
         CAST(count(runtime) AS BIGINT) AS views_with_runtime,
         CAST(count(DISTINCT userID) AS BIGINT) AS active_users,
         CAST(coalesce(sum(duration), 0) AS BIGINT) AS playtime_seconds,
         {_hour_list()} AS views_by_hour
  FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-02-01 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'
    AND firstEvent <> date_trunc('day', firstEvent) AND device IS NOT NULL
  GROUP BY 1, 2
),
s AS (
  SELECT *, replace(lower(regexp_replace(replace(replace(tag_value, '(', ''), ')', ''),
                                         '^{_SLUG_CLASS}+|{_SLUG_CLASS}+$', '', 'g')), ' ', '-') AS slug
  FROM a
)
SELECT day, tag_value, slug, strftime(day, '%Y-%m-%d') || '-' || slug AS id, started_views, complete_views,
       views_with_runtime, active_users, playtime_seconds, views_by_hour
FROM s
"""

WEEKLY_CONTENT_KPIS_SQL = f"""
WITH v AS (
  SELECT *, CAST(firstEvent AS DATE) AS d FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-02-02 00:00:00' AND firstEvent < TIMESTAMP '2026-07-27 00:00:00'
    AND title IN (SELECT title FROM titles)
), {_GRID_KEYS},
a AS (
  SELECT week_end, title, count(*) AS n, {_VIEWERS} AS u, CAST(coalesce(sum(duration), 0) AS DOUBLE) AS s,
         count(*) FILTER (WHERE {_COMPLETE}) AS c, count(runtime) AS r
  FROM kk GROUP BY 1, 2
)
SELECT g.week_end, t.title, t.inventoryID, strftime(g.week_end, '%Y-%m-%d') || '_' || t.inventoryID AS id,
       CAST(coalesce(a.n, 0) AS BIGINT) AS started_views, CAST(coalesce(a.u, 0) AS BIGINT) AS active_users,
       CASE WHEN coalesce(a.u, 0) = 0 THEN 0.0 ELSE a.s / 60 / a.u END AS minutes_per_user,
       CASE WHEN coalesce(a.u, 0) = 0 THEN 0.0 ELSE a.c / a.u END AS complete_per_user,
       CASE WHEN coalesce(a.r, 0) = 0 THEN 0.0 ELSE a.c / a.r END AS completion_ratio
FROM titles t CROSS JOIN g LEFT JOIN a ON a.week_end = g.week_end AND a.title = t.title
"""

WEEKLY_CHANNEL_KPIS_SQL = f"""
WITH ch AS (SELECT DISTINCT channelID FROM channels),
v AS (
  SELECT *, CAST(firstEvent AS DATE) AS d FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-02-02 00:00:00' AND firstEvent < TIMESTAMP '2026-07-27 00:00:00'
    AND channelID IN (SELECT channelID FROM ch)
), {_GRID_KEYS},
a AS (
  SELECT week_end, channelID, count(*) AS n, {_VIEWERS} AS u, CAST(coalesce(sum(duration), 0) AS DOUBLE) AS s,
         count(*) FILTER (WHERE {_COMPLETE}) AS c, count(runtime) AS r
  FROM kk GROUP BY 1, 2
),
tp AS (
  SELECT week_end, channelID, list(struct_pack(title := title, views := views) ORDER BY rn) AS top_programs
  FROM (
    SELECT week_end, channelID, title, CAST(count(*) AS BIGINT) AS views,
           row_number() OVER (PARTITION BY week_end, channelID ORDER BY count(*) DESC, title) AS rn
    FROM kk WHERE title IS NOT NULL GROUP BY 1, 2, 3
  ) WHERE rn <= 10 GROUP BY 1, 2
),
gc AS (
  SELECT week_end, channelID, category, count(*) AS views,
         row_number() OVER (PARTITION BY week_end, channelID ORDER BY count(*) DESC, category) AS rn
  FROM kk WHERE category IS NOT NULL GROUP BY 1, 2, 3
),
gs AS (
  SELECT gc.week_end, gc.channelID,
         list(struct_pack(category := gc.category, share := gc.views / a.n) ORDER BY gc.rn) AS genre_shares
  FROM gc JOIN a ON a.week_end = gc.week_end AND a.channelID = gc.channelID
  WHERE gc.rn <= 10 GROUP BY 1, 2
)
SELECT g.week_end, ch.channelID, strftime(g.week_end, '%Y-%m-%d') || '_' || ch.channelID AS id,
       CAST(coalesce(a.n, 0) AS BIGINT) AS started_views, CAST(coalesce(a.u, 0) AS BIGINT) AS active_users,
       CASE WHEN coalesce(a.u, 0) = 0 THEN 0.0 ELSE a.s / 60 / a.u END AS minutes_per_user,
       CASE WHEN coalesce(a.u, 0) = 0 THEN 0.0 ELSE a.c / a.u END AS complete_per_user,
       CASE WHEN coalesce(a.r, 0) = 0 THEN 0.0 ELSE a.c / a.r END AS completion_ratio,
       CASE WHEN tp.top_programs IS NULL THEN [] ELSE tp.top_programs END AS top_programs,
       CASE WHEN gs.genre_shares IS NULL THEN [] ELSE gs.genre_shares END AS genre_shares
FROM ch CROSS JOIN g
LEFT JOIN a ON a.week_end = g.week_end AND a.channelID = ch.channelID
LEFT JOIN tp ON tp.week_end = g.week_end AND tp.channelID = ch.channelID
LEFT JOIN gs ON gs.week_end = g.week_end AND gs.channelID = ch.channelID
"""

_WEEK_A = "firstEvent > TIMESTAMP '2026-07-20 00:00:00' AND firstEvent < TIMESTAMP '2026-07-27 00:00:00'"

CONTENT_OVERVIEW_SQL = f"""
WITH v AS (
  SELECT *, CAST(firstEvent AS DATE) AS d FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-02-02 00:00:00' AND firstEvent < TIMESTAMP '2026-07-27 00:00:00'
    AND title IN (SELECT title FROM titles)
), {_GRID_KEYS},
wk AS (SELECT week_end, title, count(*) AS n, coalesce(sum(duration), 0) AS s FROM kk GROUP BY 1, 2),
lt AS (SELECT title, sum(n) AS lv, sum(floor(s / 60)) AS lm FROM wk GROUP BY 1),
w AS (SELECT * FROM interactions WHERE {_WEEK_A} AND title IN (SELECT title FROM titles)),
p AS (
  SELECT title, count(*) AS n, {_VIEWERS} AS u, CAST(coalesce(sum(duration), 0) AS DOUBLE) AS s,
         count(*) FILTER (WHERE {_COMPLETE}) AS c, count(runtime) AS r,
         {_hour_list()} AS hours, {_weekday_list()} AS weekdays
  FROM w GROUP BY 1
),
dv AS (
  SELECT title, list(struct_pack(device := device, views := views) ORDER BY rn) AS top_devices FROM (
    SELECT title, device, CAST(count(*) AS BIGINT) AS views,
           row_number() OVER (PARTITION BY title ORDER BY count(*) DESC, device) AS rn
    FROM w WHERE device IS NOT NULL GROUP BY 1, 2
  ) WHERE rn <= 10 GROUP BY 1
)
SELECT t.title, t.inventoryID,
       CAST(coalesce(lt.lv, 0) AS BIGINT) AS lifetime_views,
       CAST(coalesce(lt.lm, 0) AS BIGINT) AS lifetime_minutes,
       CAST(coalesce(p.u, 0) AS BIGINT) AS active_users,
       CASE WHEN coalesce(p.u, 0) = 0 THEN 0.0 ELSE p.s / 60 / p.u END AS minutes_per_user,
       CASE WHEN coalesce(p.r, 0) = 0 THEN 0.0 ELSE p.c / p.r END AS completion_ratio,
       CASE WHEN p.n IS NULL THEN list_value({", ".join(["0.0"] * 24)})
            ELSE list_transform(p.hours, lambda x: x / p.n) END AS hour_shares,
       CASE WHEN p.n IS NULL THEN list_value({", ".join(["0.0"] * 7)})
            ELSE list_transform(p.weekdays, lambda x: x / p.n) END AS weekday_shares,
       CASE WHEN dv.top_devices IS NULL THEN [] ELSE dv.top_devices END AS top_devices
FROM titles t
LEFT JOIN lt ON lt.title = t.title
LEFT JOIN p ON p.title = t.title
LEFT JOIN dv ON dv.title = t.title
"""

CHANNEL_OVERVIEW_SQL = f"""
WITH ch AS (SELECT DISTINCT channelID FROM channels),
v AS (
  SELECT *, CAST(firstEvent AS DATE) AS d FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-02-02 00:00:00' AND firstEvent < TIMESTAMP '2026-07-27 00:00:00'
    AND channelID IN (SELECT channelID FROM ch)
), {_GRID_KEYS},
wk AS (SELECT week_end, channelID, count(*) AS n, coalesce(sum(duration), 0) AS s FROM kk GROUP BY 1, 2),
lt AS (SELECT channelID, sum(n) AS lv, sum(floor(s / 60)) AS lm FROM wk GROUP BY 1),
w AS (SELECT * FROM interactions WHERE {_WEEK_A} AND channelID IN (SELECT channelID FROM ch)),
p AS (
  SELECT channelID, count(*) AS n, {_VIEWERS} AS u, CAST(coalesce(sum(duration), 0) AS DOUBLE) AS s,
         count(*) FILTER (WHERE {_COMPLETE}) AS c, count(runtime) AS r,
         {_hour_list()} AS hours, {_weekday_list()} AS weekdays
  FROM w GROUP BY 1
)
SELECT ch.channelID,
       CAST(coalesce(lt.lv, 0) AS BIGINT) AS lifetime_views,
       CAST(coalesce(lt.lm, 0) AS BIGINT) AS lifetime_minutes,
       CAST(coalesce(p.u, 0) AS BIGINT) AS active_users,
       CASE WHEN coalesce(p.u, 0) = 0 THEN 0.0 ELSE p.s / 60 / p.u END AS minutes_per_user,
       CASE WHEN coalesce(p.r, 0) = 0 THEN 0.0 ELSE p.c / p.r END AS completion_ratio,
       coalesce(p.hours, list_value({", ".join(["CAST(0 AS BIGINT)"] * 24)})) AS views_by_hour,
       coalesce(p.weekdays, list_value({", ".join(["CAST(0 AS BIGINT)"] * 7)})) AS views_by_weekday
FROM ch
LEFT JOIN lt ON lt.channelID = ch.channelID
LEFT JOIN p ON p.channelID = ch.channelID
"""


_WEEK_OF_VIEW = """
  SELECT *, CAST(CAST(firstEvent AS DATE) + CAST((date_diff('day', CAST(firstEvent AS DATE), DATE '2026-02-08') % 7 + 7) % 7 AS INTEGER) AS DATE) AS week_end
  FROM interactions WHERE firstEvent > TIMESTAMP '2026-02-02 00:00:00' AND firstEvent < TIMESTAMP '2026-07-27 00:00:00'
"""

WEEKLY_GENRE_OVERVIEW_SQL = f"""
WITH w AS ({_WEEK_OF_VIEW}),
g AS (
  SELECT week_end, category, count(*) AS n,
         count(DISTINCT userID) + max(CASE WHEN userID IS NULL THEN 1 ELSE 0 END) AS u, coalesce(sum(duration), 0) AS s,
         count(*) FILTER (WHERE runtime IS NOT NULL AND duration * 10 > runtime * 9) AS c, count(runtime) AS r
  FROM w WHERE category IS NOT NULL AND firstEvent <> week_end - INTERVAL 6 DAY GROUP BY 1, 2
)
SELECT week_end, category, CAST(n AS BIGINT) AS started_views, CAST(u AS BIGINT) AS active_users, s / 60.0 / u AS minutes_per_user,
       c / CAST(u AS DOUBLE) AS complete_per_user, CASE WHEN r = 0 THEN 0.0 ELSE c / CAST(r AS DOUBLE) END AS completion_ratio
FROM g
"""

WEEKLY_ACTION_SHARES_BY_TITLE_SQL = f"""
WITH w AS ({_WEEK_OF_VIEW})
SELECT week_end, t.title, t.inventoryID, actionType, CAST(count(*) AS BIGINT) AS views,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY week_end, t.title) AS DOUBLE) AS share
FROM w JOIN titles t ON t.title = w.title
WHERE firstEvent <> week_end - INTERVAL 6 DAY GROUP BY 1, 2, 3, 4
"""
