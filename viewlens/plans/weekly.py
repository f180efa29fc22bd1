"""Single-week jobs: profiles, distributions and leaderboards of the week ending A.

Every job reads only the week's views (the timestamp range reaches the Parquet
scan) and runs one aggregation, plus a ranking over the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.operators import audience, distributions, rankings
from viewlens.operators.dimensions import channel_map, epg_genre_documents, with_channel_names
from viewlens.operators.periods import calendar, days_rows, previous_week_rows, week_rows
from viewlens.functions.columns import safe_ratio
from viewlens.sources import tables


def _week(spark, root, week_end) -> DataFrame:
    return week_rows(tables.interactions(spark, root), week_end)


def views_by_action(spark: SparkSession, root: str, week_end=defaults.WEEK_END) -> DataFrame:
    """Views per action type in the week and each type's share of all views."""
    return distributions.views_by_action(_week(spark, root, week_end))


def views_by_weekday(spark: SparkSession, root: str, week_end=defaults.WEEK_END) -> DataFrame:
    """Views in the week by weekday, Monday to Sunday, zero-filled."""
    return distributions.views_by_weekday(_week(spark, root, week_end))


def genre_hour_profile(spark: SparkSession, root: str, week_end=defaults.WEEK_END) -> DataFrame:
    """For each genre of the week, views and share of its views per start hour."""
    return distributions.genre_hour_profile(_week(spark, root, week_end))


def views_by_hour(
    spark: SparkSession, root: str, first_day=defaults.FIRST_DAY, last_day=defaults.LAST_DAY
) -> DataFrame:
    """Per day and hour, views started then and share of the day; empty hours are zero."""
    rows = days_rows(tables.interactions(spark, root), first_day, last_day)
    return distributions.views_by_hour(rows, calendar(spark, first_day, last_day))


def users_by_completed_views(spark: SparkSession, root: str, week_end=defaults.WEEK_END) -> DataFrame:
    """Users per bucket of complete views in the week."""
    return distributions.users_by_completed_views(_week(spark, root, week_end))


def users_by_viewtime(
    spark: SparkSession, root: str, week_end=defaults.WEEK_END, interval: int = 7
) -> DataFrame:
    """Users per bucket of daily-mean viewing time in the week."""
    return distributions.users_by_viewtime(_week(spark, root, week_end), interval)


def users_by_action(spark: SparkSession, root: str, week_end=defaults.WEEK_END) -> DataFrame:
    """Distinct viewers per action type in the week."""
    return distributions.users_by_action(_week(spark, root, week_end))


def lapsed_users(spark: SparkSession, root: str, week_end=defaults.WEEK_END) -> DataFrame:
    """Users who watched in the previous week and not in the week ending on the anchor."""
    views = tables.interactions(spark, root)
    return audience.lapsed_users(previous_week_rows(views, week_end), week_rows(views, week_end))


def action_time_shares(spark: SparkSession, root: str, week_end=defaults.WEEK_END, k: int = 10) -> DataFrame:
    """Each action type's share of whole minutes, out of the minutes of the types kept."""
    return distributions.action_time_shares(_week(spark, root, week_end), k)


def genre_viewtime_shares(spark: SparkSession, root: str, week_end=defaults.WEEK_END, k: int = 20) -> DataFrame:
    """Top genres by time watched, as whole minutes and share of the week's whole minutes."""
    return distributions.genre_viewtime_shares(_week(spark, root, week_end), k)


def top_tag_by_views(
    spark: SparkSession, root: str, tag: str = "category", k: int = 10, week_end=defaults.WEEK_END
) -> DataFrame:
    """The k values of a tag column with most views in the week."""
    return rankings.tag_views(_week(spark, root, week_end), tag, k)


def top_tag_by_viewtime(
    spark: SparkSession, root: str, tag: str = "category", k: int = 10, week_end=defaults.WEEK_END
) -> DataFrame:
    """The k values of a tag column with most seconds watched, in whole minutes."""
    return rankings.tag_viewtime(_week(spark, root, week_end), tag, k)


def top_tag_by_completion(
    spark: SparkSession,
    root: str,
    tag: str = "category",
    k: int = 10,
    week_end=defaults.WEEK_END,
    min_complete: int = 100,
) -> DataFrame:
    """The k values of a tag column with the highest completion ratio, given enough complete views."""
    return rankings.tag_completion(_week(spark, root, week_end), tag, k, min_complete)


def top_tag_by_user_viewtime(
    spark: SparkSession, root: str, tag: str = "category", k: int = 10, week_end=defaults.WEEK_END
) -> DataFrame:
    """The k values of a tag column whose viewers watch most minutes each."""
    return rankings.tag_user_viewtime(_week(spark, root, week_end), tag, k)


def top_programs_by_views(spark: SparkSession, root: str, k: int = 10, week_end=defaults.WEEK_END) -> DataFrame:
    """The k programmes (title with channel) with most views in the week."""
    return rankings.program_views(_week(spark, root, week_end), k)


def top_programs_by_viewtime(spark: SparkSession, root: str, k: int = 10, week_end=defaults.WEEK_END) -> DataFrame:
    """The k programmes (title with channel id) with most seconds watched, in whole minutes."""
    return rankings.program_viewtime(_week(spark, root, week_end), k)


def midnight_favorites(spark: SparkSession, root: str, week_end=defaults.WEEK_END, k: int = 10) -> DataFrame:
    """The titles most viewed at 22, 23 and 0 o'clock, each with its main late-night channel."""
    return rankings.late_night_favorites(_week(spark, root, week_end), k)


def top_channels_by_user_viewtime(
    spark: SparkSession, root: str, week_end=defaults.WEEK_END, k: int = 20
) -> DataFrame:
    """The channels whose viewers watch most minutes each, with current names."""
    ranked = rankings.tag_user_viewtime(_week(spark, root, week_end), "channelID", k)
    names = channel_map(tables.channels(spark, root))
    named = with_channel_names(ranked.withColumnRenamed("tag_value", "channelID"), names)
    return named.select("rank", "channelID", "channelName", "minutes_per_viewer")


def genre_views_vs_titles(spark: SparkSession, root: str, week_end=defaults.WEEK_END, k: int = 20) -> DataFrame:
    """Top genres of the week: share of views next to share of programme-guide documents."""
    top = rankings.tag_views(_week(spark, root, week_end), "category", k)
    docs = epg_genre_documents(tables.epg_programs(spark, root))
    joined = top.join(docs, top["tag_value"] == docs["genre"], "left")
    return joined.select(
        "rank",
        F.col("tag_value").alias("genre"),
        "views",
        F.col("share").alias("view_share"),
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("guide_documents"),
        safe_ratio(F.coalesce("documents", F.lit(0)), "total_documents").alias("title_share"),
    )


_WEEK = """
w AS (
  SELECT * FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-07-20 00:00:00' AND firstEvent < TIMESTAMP '2026-07-27 00:00:00'
)"""

VIEWS_BY_ACTION_SQL = f"""
WITH {_WEEK}
SELECT actionType, CAST(count(*) AS BIGINT) AS views, count(*) / (SELECT count(*) FROM w) AS share
FROM w GROUP BY actionType
"""

VIEWS_BY_WEEKDAY_SQL = f"""
WITH {_WEEK},
d AS (SELECT range + 1 AS weekday FROM range(7)),
c AS (SELECT isodow(firstEvent) AS weekday, count(*) AS n FROM w GROUP BY 1),
t AS (SELECT count(*) AS total FROM w)
SELECT CAST(d.weekday AS INTEGER) AS weekday,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][d.weekday] AS weekday_name,
       CAST(coalesce(c.n, 0) AS BIGINT) AS views,
       CASE WHEN t.total = 0 THEN 0.0 ELSE coalesce(c.n, 0) / t.total END AS share
FROM d CROSS JOIN t LEFT JOIN c ON c.weekday = d.weekday
"""

GENRE_HOUR_PROFILE_SQL = f"""
WITH {_WEEK},
g AS (SELECT category, count(*) AS total FROM w WHERE category IS NOT NULL GROUP BY 1),
h AS (SELECT range AS hour FROM range(24)),
c AS (SELECT category, hour(firstEvent) AS hour, count(*) AS n FROM w WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT g.category, CAST(h.hour AS INTEGER) AS hour, CAST(coalesce(c.n, 0) AS BIGINT) AS views,
       coalesce(c.n, 0) / g.total AS share
FROM g CROSS JOIN h LEFT JOIN c ON c.category = g.category AND c.hour = h.hour
"""

VIEWS_BY_HOUR_SQL = """
WITH d AS (
  SELECT CAST(range AS DATE) AS day
  FROM range(TIMESTAMP '2026-02-01 00:00:00', TIMESTAMP '2026-08-01 00:00:00', INTERVAL 1 DAY)
),
v AS (
  SELECT CAST(firstEvent AS DATE) AS day, hour(firstEvent) AS hour FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-02-01 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'
    AND firstEvent <> date_trunc('day', firstEvent)
),
c AS (SELECT day, hour, count(*) AS n FROM v GROUP BY 1, 2),
t AS (SELECT day, count(*) AS total FROM v GROUP BY 1),
h AS (SELECT range AS hour FROM range(24))
SELECT d.day, CAST(h.hour AS INTEGER) AS hour, CAST(coalesce(c.n, 0) AS BIGINT) AS views,
       CASE WHEN coalesce(t.total, 0) = 0 THEN 0.0 ELSE coalesce(c.n, 0) / t.total END AS share
FROM d CROSS JOIN h
LEFT JOIN c ON c.day = d.day AND c.hour = h.hour
LEFT JOIN t ON t.day = d.day
"""

USERS_BY_COMPLETED_VIEWS_SQL = f"""
WITH {_WEEK},
u AS (
  SELECT userID, count(*) AS n FROM w
  WHERE runtime IS NOT NULL AND duration * 10 > runtime * 9 GROUP BY userID
)
SELECT CASE WHEN n < 5 THEN '5' WHEN n >= 60 THEN 'more than 60'
            ELSE CAST(CAST(floor(n / 10) AS BIGINT) * 10 + 10 AS VARCHAR) END AS bucket,
       CAST(CASE WHEN n < 5 THEN -1 WHEN n >= 60 THEN 6 ELSE floor(n / 10) END AS INTEGER) AS ordinal,
       CAST(count(*) AS BIGINT) AS users
FROM u GROUP BY 1, 2
"""

USERS_BY_VIEWTIME_SQL = f"""
WITH {_WEEK},
u AS (SELECT userID, floor(coalesce(sum(duration), 0) / 7) AS s FROM w GROUP BY userID)
SELECT CASE WHEN s < 3600 THEN '1 h' WHEN s >= 72000 THEN 'more than 20 h'
            ELSE CAST(CAST(floor(s / 7200) AS BIGINT) * 2 + 2 AS VARCHAR) || ' h' END AS bucket,
       CAST(CASE WHEN s < 3600 THEN -1 WHEN s >= 72000 THEN 10 ELSE floor(s / 7200) END AS INTEGER) AS ordinal,
       CAST(count(*) AS BIGINT) AS users
FROM u GROUP BY 1, 2
"""

USERS_BY_ACTION_SQL = f"""
WITH {_WEEK}
SELECT actionType,
       CAST(count(DISTINCT userID) + max(CASE WHEN userID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS viewers
FROM w GROUP BY actionType
"""

LAPSED_USERS_SQL = f"""
WITH {_WEEK},
p AS (
  SELECT userID, count(*) AS n FROM interactions
  WHERE firstEvent > TIMESTAMP '2026-07-13 00:00:00' AND firstEvent < TIMESTAMP '2026-07-20 00:00:00'
  GROUP BY userID
)
SELECT userID, CAST(n AS BIGINT) AS previous_views FROM p
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.userID IS NOT DISTINCT FROM p.userID)
"""

ACTION_TIME_SHARES_SQL = f"""
WITH {_WEEK},
s AS (SELECT actionType, coalesce(sum(duration), 0) AS seconds FROM w WHERE actionType IS NOT NULL GROUP BY 1),
r AS (
  SELECT actionType, CAST(floor(seconds / 60) AS BIGINT) AS minutes,
         row_number() OVER (ORDER BY seconds DESC, actionType) AS rank
  FROM s QUALIFY rank <= 10
)
SELECT CAST(rank AS INTEGER) AS rank, actionType, minutes,
       CASE WHEN sum(minutes) OVER () = 0 THEN 0.0 ELSE minutes / sum(minutes) OVER () END AS share
FROM r
"""

GENRE_VIEWTIME_SHARES_SQL = f"""
WITH {_WEEK},
t AS (SELECT floor(coalesce(sum(duration), 0) / 60) AS total_minutes FROM w),
s AS (SELECT category, coalesce(sum(duration), 0) AS seconds FROM w WHERE category IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY seconds DESC, category) AS rank FROM s QUALIFY rank <= 20)
SELECT CAST(rank AS INTEGER) AS rank, category AS genre, CAST(floor(seconds / 60) AS BIGINT) AS minutes,
       CASE WHEN t.total_minutes = 0 THEN 0.0 ELSE floor(seconds / 60) / t.total_minutes END AS share
FROM r CROSS JOIN t
"""

TOP_TAG_BY_VIEWS_SQL = f"""
WITH {_WEEK},
c AS (SELECT category AS tag_value, count(*) AS views FROM w WHERE category IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY views DESC, tag_value) AS rank FROM c QUALIFY rank <= 10)
SELECT CAST(rank AS INTEGER) AS rank, tag_value, CAST(views AS BIGINT) AS views,
       views / (SELECT count(*) FROM w) AS share
FROM r
"""

TOP_TAG_BY_VIEWTIME_SQL = f"""
WITH {_WEEK},
c AS (SELECT category AS tag_value, coalesce(sum(duration), 0) AS seconds FROM w
      WHERE category IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY seconds DESC, tag_value) AS rank FROM c QUALIFY rank <= 10)
SELECT CAST(rank AS INTEGER) AS rank, tag_value, CAST(seconds AS BIGINT) AS seconds,
       CAST(floor(seconds / 60) AS BIGINT) AS minutes
FROM r
"""

TOP_TAG_BY_COMPLETION_SQL = f"""
WITH {_WEEK},
c AS (
  SELECT category AS tag_value,
         count(*) FILTER (WHERE duration * 10 > runtime * 9) AS complete_views,
         count(*) AS views_with_runtime
  FROM w WHERE category IS NOT NULL AND runtime IS NOT NULL GROUP BY 1
),
q AS (SELECT *, complete_views / views_with_runtime AS completion_ratio FROM c WHERE complete_views > 100),
r AS (SELECT *, row_number() OVER (ORDER BY completion_ratio DESC, tag_value) AS rank FROM q QUALIFY rank <= 10)
SELECT CAST(rank AS INTEGER) AS rank, tag_value, CAST(complete_views AS BIGINT) AS complete_views,
       CAST(views_with_runtime AS BIGINT) AS views_with_runtime, completion_ratio
FROM r
"""

TOP_TAG_BY_USER_VIEWTIME_SQL = f"""
WITH {_WEEK},
u AS (SELECT category AS tag_value, userID, sum(duration) AS s FROM w
      WHERE category IS NOT NULL GROUP BY 1, 2 HAVING sum(duration) IS NOT NULL),
c AS (SELECT tag_value, count(*) AS viewers, avg(s) / 60 AS minutes_per_viewer FROM u GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY minutes_per_viewer DESC, tag_value) AS rank FROM c QUALIFY rank <= 10)
SELECT CAST(rank AS INTEGER) AS rank, tag_value, CAST(viewers AS BIGINT) AS viewers, minutes_per_viewer
FROM r
"""

TOP_PROGRAMS_BY_VIEWS_SQL = f"""
WITH {_WEEK},
c AS (SELECT title, channelName, channelID, count(*) AS views FROM w WHERE title IS NOT NULL GROUP BY 1, 2, 3),
r AS (
  SELECT *, row_number() OVER (
    ORDER BY views DESC, title NULLS LAST, channelName NULLS LAST, channelID NULLS LAST) AS rank
  FROM c QUALIFY rank <= 10
)
SELECT CAST(rank AS INTEGER) AS rank, title, channelName, channelID, CAST(views AS BIGINT) AS views FROM r
"""

TOP_PROGRAMS_BY_VIEWTIME_SQL = f"""
WITH {_WEEK},
c AS (SELECT title, channelID, coalesce(sum(duration), 0) AS seconds FROM w WHERE title IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (ORDER BY seconds DESC, title NULLS LAST, channelID NULLS LAST) AS rank
  FROM c QUALIFY rank <= 10
)
SELECT CAST(rank AS INTEGER) AS rank, title, channelID, CAST(seconds AS BIGINT) AS seconds,
       CAST(floor(seconds / 60) AS BIGINT) AS minutes
FROM r
"""

MIDNIGHT_FAVORITES_SQL = f"""
WITH {_WEEK},
late AS (SELECT * FROM w WHERE title IS NOT NULL AND hour(firstEvent) IN (22, 23, 0)),
t AS (SELECT title, count(*) AS views FROM late GROUP BY 1),
tc AS (
  SELECT title, channelID, row_number() OVER (
    PARTITION BY title ORDER BY count(*) DESC, channelID NULLS LAST) AS rn
  FROM late GROUP BY title, channelID
),
best AS (SELECT title, channelID FROM tc WHERE rn = 1),
nm AS (
  SELECT l.title, l.channelName, row_number() OVER (
    PARTITION BY l.title ORDER BY count(*) DESC, l.channelName) AS rn
  FROM late l JOIN best b ON l.title = b.title AND l.channelID IS NOT DISTINCT FROM b.channelID
  WHERE l.channelName IS NOT NULL
  GROUP BY l.title, l.channelName
),
r AS (SELECT *, row_number() OVER (ORDER BY views DESC, title) AS rank FROM t QUALIFY rank <= 10)
SELECT CAST(r.rank AS INTEGER) AS rank, r.title, b.channelID, nm.channelName, CAST(r.views AS BIGINT) AS views
FROM r JOIN best b ON b.title = r.title
LEFT JOIN nm ON nm.title = r.title AND nm.rn = 1
"""

TOP_CHANNELS_BY_USER_VIEWTIME_SQL = f"""
WITH {_WEEK},
u AS (SELECT channelID, userID, sum(duration) AS s FROM w
      WHERE channelID IS NOT NULL GROUP BY 1, 2 HAVING sum(duration) IS NOT NULL),
c AS (SELECT channelID, avg(s) / 60 AS minutes_per_viewer FROM u GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY minutes_per_viewer DESC, channelID) AS rank FROM c QUALIFY rank <= 20),
m AS (SELECT channelID, arg_max(channelName, line_no) AS channelName FROM channels GROUP BY 1)
SELECT CAST(r.rank AS INTEGER) AS rank, r.channelID, m.channelName, r.minutes_per_viewer
FROM r LEFT JOIN m ON m.channelID = r.channelID
"""

GENRE_VIEWS_VS_TITLES_SQL = f"""
WITH {_WEEK},
c AS (SELECT category AS genre, count(*) AS views FROM w WHERE category IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY views DESC, genre) AS rank FROM c QUALIFY rank <= 20),
g AS (
  SELECT genre, count(DISTINCT programID) AS documents FROM (
    SELECT programID, unnest(category).value AS genre FROM epg_programs
  ) WHERE genre IS NOT NULL GROUP BY 1
),
n AS (SELECT count(*) AS total FROM epg_programs)
SELECT CAST(r.rank AS INTEGER) AS rank, r.genre, CAST(r.views AS BIGINT) AS views,
       r.views / (SELECT count(*) FROM w) AS view_share,
       CAST(coalesce(g.documents, 0) AS BIGINT) AS guide_documents,
       CASE WHEN n.total = 0 THEN 0.0 ELSE coalesce(g.documents, 0) / n.total END AS title_share
FROM r CROSS JOIN n LEFT JOIN g ON g.genre = r.genre
"""
