"""Discovery leaderboards: lifetime popularity against this week's completion, and the
combined discovery report of title, genre and channel boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.columns import is_complete, safe_ratio
from viewlens.functions.periods import as_date, rows_between
from viewlens.operators import entities, rankings
from viewlens.operators.dimensions import channel_map
from viewlens.operators.periods import month_bounds, month_rows, week_bounds, week_grid_rows, week_rows
from viewlens.operators.rankings import top_k
from viewlens.plans import catalogue as catalogue_jobs
from viewlens.sources import tables
from viewlens.sources.staging import settled


def lifetime_and_week(views: DataFrame, catalogue: DataFrame, key: str, grid_start, week_end) -> DataFrame:
    """Per catalogue entity: views in the grid weeks up to ``week_end`` and completion in that week.

    One pass over the grid's views: lifetime views and the week's completion
    parts are conditional aggregates of the same grouping.
    """
    keyed = week_grid_rows(entities.in_catalogue(views, catalogue, key), grid_start, week_end)
    this_week = F.col("week_end") == as_date(week_end)
    agg = keyed.groupBy(key).agg(
        F.count(F.lit(1)).alias("lifetime_views"),
        F.count_if(this_week & is_complete()).alias("_complete"),
        F.count_if(this_week & F.col("runtime").isNotNull()).alias("_with_runtime"),
    )
    joined = catalogue.join(agg, key, "left")
    z = entities.zero()
    return joined.select(
        *catalogue.columns,
        F.coalesce("lifetime_views", z).alias("lifetime_views"),
        safe_ratio(F.coalesce("_complete", z), F.coalesce("_with_runtime", z)).alias("completion_ratio"),
    )


def _titles_stats(spark, root, grid_start, week_end):
    return lifetime_and_week(
        tables.interactions(spark, root), tables.titles(spark, root), "title", grid_start, week_end
    )


def _channel_stats(spark, root, grid_start, week_end):
    names = channel_map(tables.channels(spark, root))
    return lifetime_and_week(tables.interactions(spark, root), names, "channelID", grid_start, week_end)


def most_popular_contents(
    spark: SparkSession, root: str, grid_start=defaults.FIRST_WEEK_END, week_end=defaults.WEEK_END, k: int = 10
) -> DataFrame:
    """The catalogue titles with most lifetime views up to the week end."""
    return _most_popular_contents(_titles_stats(spark, root, grid_start, week_end), k)


def _most_popular_contents(stats: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(stats, "lifetime_views", "title", k)
    return ranked.select(F.col("rank").cast("int"), "title", "inventoryID", "lifetime_views")


def popular_uncompleted_contents(
    spark: SparkSession,
    root: str,
    grid_start=defaults.FIRST_WEEK_END,
    week_end=defaults.WEEK_END,
    min_views: int = 5000,
    k: int = 10,
) -> DataFrame:
    """Titles with many lifetime views and low completion this week, lowest completion first."""
    return _popular_uncompleted_contents(_titles_stats(spark, root, grid_start, week_end), min_views, k)


def _popular_uncompleted_contents(stats: DataFrame, min_views: int, k: int = 10) -> DataFrame:
    screened = stats.where(
        (F.col("completion_ratio") > 0.01) & (F.col("completion_ratio") < 0.3) & (F.col("lifetime_views") > min_views)
    )
    ranked = top_k(screened, "completion_ratio", "title", k, ascending_metric=True)
    return ranked.select(F.col("rank").cast("int"), "title", "inventoryID", "lifetime_views", "completion_ratio")


def unpopular_completed_contents(
    spark: SparkSession,
    root: str,
    grid_start=defaults.FIRST_WEEK_END,
    week_end=defaults.WEEK_END,
    max_views: int = 5000,
    k: int = 10,
) -> DataFrame:
    """Titles with few lifetime views and high completion this week, lowest completion first."""
    return _unpopular_completed_contents(_titles_stats(spark, root, grid_start, week_end), max_views, k)


def _unpopular_completed_contents(stats: DataFrame, max_views: int, k: int = 10) -> DataFrame:
    screened = stats.where((F.col("completion_ratio") > 0.8) & (F.col("lifetime_views") < max_views))
    ranked = top_k(screened, "completion_ratio", "title", k, ascending_metric=True)
    return ranked.select(F.col("rank").cast("int"), "title", "inventoryID", "lifetime_views", "completion_ratio")


def popular_uncompleted_channels(
    spark: SparkSession,
    root: str,
    grid_start=defaults.FIRST_WEEK_END,
    week_end=defaults.WEEK_END,
    min_views: int = 100000,
) -> DataFrame:
    """Heavily viewed channels whose programmes are rarely finished, lowest completion first."""
    return _popular_uncompleted_channels(_channel_stats(spark, root, grid_start, week_end), min_views)


def _popular_uncompleted_channels(stats: DataFrame, min_views: int) -> DataFrame:
    screened = stats.where((F.col("completion_ratio") < 0.32) & (F.col("lifetime_views") > min_views))
    ranked = top_k(screened, "completion_ratio", "channelID", None, ascending_metric=True)
    return ranked.select(
        F.col("rank").cast("int"), "channelID", "channelName", "lifetime_views", "completion_ratio"
    )


def unpopular_completed_channels(
    spark: SparkSession, root: str, grid_start=defaults.FIRST_WEEK_END, week_end=defaults.WEEK_END
) -> DataFrame:
    """Channels whose programmes are mostly finished, whatever their views, lowest completion first."""
    return _unpopular_completed_channels(_channel_stats(spark, root, grid_start, week_end))


def _unpopular_completed_channels(stats: DataFrame) -> DataFrame:
    screened = stats.where(F.col("completion_ratio") > 0.55)
    ranked = top_k(screened, "completion_ratio", "channelID", None, ascending_metric=True)
    return ranked.select(
        F.col("rank").cast("int"), "channelID", "channelName", "lifetime_views", "completion_ratio"
    )


BOARD_COLUMNS = ["board", "rank", "entity", "detail", "value", "unit"]


def _board(df: DataFrame, board: str, entity, detail, value, unit: str) -> DataFrame:
    return df.select(
        F.lit(board).alias("board"),
        F.col("rank").cast("int").alias("rank"),
        F.col(entity).cast("string").alias("entity") if isinstance(entity, str) else entity.alias("entity"),
        (F.col(detail) if isinstance(detail, str) else detail).cast("string").alias("detail"),
        F.col(value).cast("double").alias("value"),
        F.lit(unit).alias("unit"),
    )


def discovery_report(
    spark: SparkSession,
    root: str,
    grid_start=defaults.FIRST_WEEK_END,
    week_end=defaults.WEEK_END,
    month_anchor=defaults.MONTH_ANCHOR,
    min_complete: int = 100,
    content_min_views: int = 5000,
    channel_min_views: int = 100000,
    genres=catalogue_jobs.DISCOVERY_GENRES,
) -> DataFrame:
    """All discovery boards in one long table (board, rank, entity, detail, value, unit).

    Lifetime boards screen lifetime views against this week's completion;
    weekly boards rank titles, genres and channels by completion and by minutes
    per viewer; late-night favourites cover the week, top programmes per genre
    the last 30 days and the programme board all time.
    """
    views = tables.interactions(spark, root)
    names = channel_map(tables.channels(spark, root))
    week_start, week_stop = week_bounds(week_end)
    month_start, month_stop = month_bounds(month_anchor)
    columns = ["firstEvent", "userID", "duration", "runtime", "title", "category", "channelID", "channelName"]
    # Both periods are read from the log together, and the lifetime statistics once for all their boards.
    recent = settled(rows_between(views, min(week_start, month_start), max(week_stop, month_stop)).select(*columns))
    week = week_rows(recent, week_end)
    titles = settled(_titles_stats(spark, root, grid_start, week_end))
    channels = settled(_channel_stats(spark, root, grid_start, week_end))
    null = F.lit(None).cast("string")
    boards = [
        _board(_most_popular_contents(titles), "most_popular_contents",
               "title", "inventoryID", "lifetime_views", "views"),
        _board(_popular_uncompleted_contents(titles, content_min_views),
               "popular_uncompleted_contents", "title", "inventoryID", "completion_ratio", "ratio"),
        _board(_unpopular_completed_contents(titles, content_min_views),
               "unpopular_completed_contents", "title", "inventoryID", "completion_ratio", "ratio"),
        _board(_popular_uncompleted_channels(channels, channel_min_views),
               "popular_uncompleted_channels", "channelID", "channelName", "completion_ratio", "ratio"),
        _board(_unpopular_completed_channels(channels),
               "unpopular_completed_channels", "channelID", "channelName", "completion_ratio", "ratio"),
    ]
    # Completion and minutes-per-viewer boards: one summary per entity column.
    for column, board_prefix in (("title", "top_content"), ("category", "top_genre"), ("channelID", "top_channel")):
        weekly_boards = rankings.tag_leaderboards(
            week, column, board_prefix, {"completion": 10, "user_viewtime": 10}, min_complete
        ).select(
            F.regexp_replace("section", "_by_", "_").alias("board"),
            "rank",
            F.col("label").alias("entity"),
            "value",
            F.when(F.col("section").endswith("completion"), F.lit("ratio")).otherwise(F.lit("minutes")).alias("unit"),
        )
        if column == "channelID":
            weekly_boards = weekly_boards.join(
                names.withColumnRenamed("channelID", "entity"), "entity", "left"
            ).withColumnRenamed("channelName", "detail")
        else:
            weekly_boards = weekly_boards.withColumn("detail", null)
        boards.append(weekly_boards.select(*BOARD_COLUMNS))
    top_programs = catalogue_jobs.all_time_top_programs(spark, root)
    boards.append(_board(top_programs, "all_time_top_programs", "title", "channelName", "minutes", "minutes"))
    boards.append(
        _board(rankings.late_night_favorites(week), "midnight_favorites", "title", "channelName", "views", "views")
    )
    per_genre = rankings.program_views(
        month_rows(recent, month_anchor).where(F.col("category").isin(*genres)).withColumnRenamed("category", "genre"),
        10,
        by=["genre"],
    )
    boards.append(
        per_genre.select(
            F.concat(F.lit("top_programs_per_genre:"), F.col("genre")).alias("board"),
            F.col("rank").cast("int"),
            F.col("title").alias("entity"),
            F.col("channelName").alias("detail"),
            F.col("views").cast("double").alias("value"),
            F.lit("views").alias("unit"),
        )
    )
    out = boards[0]
    for b in boards[1:]:
        out = out.unionByName(b)
    return out


_GRID = """
v AS (
  SELECT *, CAST(firstEvent AS DATE) AS d FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-02-02 00:00:00' AND firstEvent < TIMESTAMP '2026-07-27 00:00:00'
),
k AS (
  SELECT *, d + CAST(((date_diff('day', d, DATE '2026-02-08') % 7) + 7) % 7 AS INTEGER) AS week_end FROM v
),
kk AS (SELECT * FROM k WHERE NOT (firstEvent = date_trunc('day', firstEvent) AND d = week_end - 6))"""

_TITLE_STATS = f"""
WITH {_GRID},
a AS (
  SELECT title, count(*) AS lv,
         count(*) FILTER (WHERE week_end = DATE '2026-07-26' AND runtime IS NOT NULL AND duration * 10 > runtime * 9) AS c,
         count(*) FILTER (WHERE week_end = DATE '2026-07-26' AND runtime IS NOT NULL) AS r
  FROM kk GROUP BY title
),
s AS (
  SELECT t.title, t.inventoryID, CAST(coalesce(a.lv, 0) AS BIGINT) AS lifetime_views,
         CASE WHEN coalesce(a.r, 0) = 0 THEN 0.0 ELSE a.c / a.r END AS completion_ratio
  FROM titles t LEFT JOIN a ON a.title = t.title
)"""

_CHANNEL_STATS = f"""
WITH {_GRID},
m AS (SELECT channelID, arg_max(channelName, line_no) AS channelName FROM channels GROUP BY 1),
a AS (
  SELECT channelID, count(*) AS lv,
         count(*) FILTER (WHERE week_end = DATE '2026-07-26' AND runtime IS NOT NULL AND duration * 10 > runtime * 9) AS c,
         count(*) FILTER (WHERE week_end = DATE '2026-07-26' AND runtime IS NOT NULL) AS r
  FROM kk GROUP BY channelID
),
s AS (
  SELECT m.channelID, m.channelName, CAST(coalesce(a.lv, 0) AS BIGINT) AS lifetime_views,
         CASE WHEN coalesce(a.r, 0) = 0 THEN 0.0 ELSE a.c / a.r END AS completion_ratio
  FROM m LEFT JOIN a ON a.channelID = m.channelID
)"""

MOST_POPULAR_CONTENTS_SQL = f"""
{_TITLE_STATS}
SELECT CAST(row_number() OVER (ORDER BY lifetime_views DESC, title) AS INTEGER) AS rank,
       title, inventoryID, lifetime_views
FROM s QUALIFY rank <= 10
"""

POPULAR_UNCOMPLETED_CONTENTS_SQL = f"""
{_TITLE_STATS}
SELECT CAST(row_number() OVER (ORDER BY completion_ratio, title) AS INTEGER) AS rank,
       title, inventoryID, lifetime_views, completion_ratio
FROM s WHERE completion_ratio > 0.01 AND completion_ratio < 0.3 AND lifetime_views > 5000
QUALIFY rank <= 10
"""

UNPOPULAR_COMPLETED_CONTENTS_SQL = f"""
{_TITLE_STATS}
SELECT CAST(row_number() OVER (ORDER BY completion_ratio, title) AS INTEGER) AS rank,
       title, inventoryID, lifetime_views, completion_ratio
FROM s WHERE completion_ratio > 0.8 AND lifetime_views < 5000
QUALIFY rank <= 10
"""

POPULAR_UNCOMPLETED_CHANNELS_SQL = f"""
{_CHANNEL_STATS}
SELECT CAST(row_number() OVER (ORDER BY completion_ratio, channelID) AS INTEGER) AS rank,
       channelID, channelName, lifetime_views, completion_ratio
FROM s WHERE completion_ratio < 0.32 AND lifetime_views > 100000
"""

UNPOPULAR_COMPLETED_CHANNELS_SQL = f"""
{_CHANNEL_STATS}
SELECT CAST(row_number() OVER (ORDER BY completion_ratio, channelID) AS INTEGER) AS rank,
       channelID, channelName, lifetime_views, completion_ratio
FROM s WHERE completion_ratio > 0.55
"""


def _weekly_board(spark, root, week_end, column, name, kind, k, min_complete):
    week = week_rows(tables.interactions(spark, root), week_end)
    if kind == "completion":
        ranked = rankings.tag_completion(week, column, k, min_complete)
    else:
        ranked = rankings.tag_user_viewtime(week, column, k)
    out = ranked.withColumnRenamed("tag_value", name)
    if column == "channelID":
        names = channel_map(tables.channels(spark, root))
        out = out.join(names, "channelID", "left")
        cols = ["rank", "channelID", "channelName"]
    else:
        cols = ["rank", name]
    rest = ["complete_views", "views_with_runtime", "completion_ratio"] if kind == "completion" else [
        "viewers", "minutes_per_viewer"]
    return out.select(*cols, *rest)


def top_content_completion(spark: SparkSession, root: str, week_end=defaults.WEEK_END, k: int = 10,
                           min_complete: int = 100) -> DataFrame:
    """Titles of the week with the highest completion ratio, given enough complete views."""
    return _weekly_board(spark, root, week_end, "title", "title", "completion", k, min_complete)


def top_content_user_viewtime(spark: SparkSession, root: str, week_end=defaults.WEEK_END, k: int = 10) -> DataFrame:
    """Titles of the week whose viewers watch most minutes each."""
    return _weekly_board(spark, root, week_end, "title", "title", "user_viewtime", k, 0)


def top_genre_completion(spark: SparkSession, root: str, week_end=defaults.WEEK_END, k: int = 10,
                         min_complete: int = 100) -> DataFrame:
    """Genres of the week with the highest completion ratio, given enough complete views."""
    return _weekly_board(spark, root, week_end, "category", "genre", "completion", k, min_complete)


def top_genre_user_viewtime(spark: SparkSession, root: str, week_end=defaults.WEEK_END, k: int = 10) -> DataFrame:
    """Genres of the week whose viewers watch most minutes each."""
    return _weekly_board(spark, root, week_end, "category", "genre", "user_viewtime", k, 0)


def top_channel_completion(spark: SparkSession, root: str, week_end=defaults.WEEK_END, k: int = 10,
                           min_complete: int = 100) -> DataFrame:
    """Channels of the week with the highest completion ratio, with current names."""
    return _weekly_board(spark, root, week_end, "channelID", "channelID", "completion", k, min_complete)


def top_channel_user_viewtime(spark: SparkSession, root: str, week_end=defaults.WEEK_END, k: int = 10) -> DataFrame:
    """Channels of the week whose viewers watch most minutes each, with current names."""
    return _weekly_board(spark, root, week_end, "channelID", "channelID", "user_viewtime", k, 0)


def _board_sql(column: str, name: str, kind: str, min_complete: int = 100) -> str:
    week = (
        "w AS (SELECT * FROM interactions WHERE firstEvent > TIMESTAMP '2026-07-20 00:00:00' "
        "AND firstEvent < TIMESTAMP '2026-07-27 00:00:00')"
    )
    if kind == "completion":
        body = f"""
c AS (
  SELECT {column} AS k,
         count(*) FILTER (WHERE duration * 10 > runtime * 9) AS complete_views, count(*) AS views_with_runtime
  FROM w WHERE {column} IS NOT NULL AND runtime IS NOT NULL GROUP BY 1
),
q AS (SELECT *, complete_views / views_with_runtime AS m FROM c WHERE complete_views > {min_complete}),
r AS (SELECT *, row_number() OVER (ORDER BY m DESC, k) AS rank FROM q QUALIFY rank <= 10)"""
        rest = ("CAST(r.complete_views AS BIGINT) AS complete_views, "
                "CAST(r.views_with_runtime AS BIGINT) AS views_with_runtime, r.m AS completion_ratio")
    else:
        body = f"""
u AS (SELECT {column} AS k, userID, sum(duration) AS s FROM w
      WHERE {column} IS NOT NULL GROUP BY 1, 2 HAVING sum(duration) IS NOT NULL),
c AS (SELECT k, count(*) AS viewers, avg(s) / 60 AS m FROM u GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY m DESC, k) AS rank FROM c QUALIFY rank <= 10)"""
        rest = "CAST(r.viewers AS BIGINT) AS viewers, r.m AS minutes_per_viewer"
    if column == "channelID":
        return f"""
WITH {week}, {body},
mp AS (SELECT channelID, arg_max(channelName, line_no) AS channelName FROM channels GROUP BY 1)
SELECT CAST(r.rank AS INTEGER) AS rank, r.k AS channelID, mp.channelName, {rest}
FROM r LEFT JOIN mp ON mp.channelID = r.k
"""
    return f"""
WITH {week}, {body}
SELECT CAST(r.rank AS INTEGER) AS rank, r.k AS {name}, {rest} FROM r
"""


TOP_CONTENT_COMPLETION_SQL = _board_sql("title", "title", "completion")
TOP_CONTENT_USER_VIEWTIME_SQL = _board_sql("title", "title", "user_viewtime")
TOP_GENRE_COMPLETION_SQL = _board_sql("category", "genre", "completion")
TOP_GENRE_USER_VIEWTIME_SQL = _board_sql("category", "genre", "user_viewtime")
TOP_CHANNEL_COMPLETION_SQL = _board_sql("channelID", "channelID", "completion")
TOP_CHANNEL_USER_VIEWTIME_SQL = _board_sql("channelID", "channelID", "user_viewtime")
