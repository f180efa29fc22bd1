"""Lookups over stored report tables, as a data team would query them for a dashboard.

Each job reads a stored table; only what the table still lacks is computed and stored first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.columns import is_complete, report_id, tag_slug
from viewlens.functions.periods import as_date
from viewlens.operators.periods import days_rows
from viewlens.plans import reports
from viewlens.sources import lookup, store, tables


def _together(found: dict[str, DataFrame]) -> DataFrame:
    """The rows of all lookups, each with the name of its lookup."""
    return reduce(DataFrame.unionByName, (rows.select(F.lit(name).alias("lookup"), "*") for name, rows in found.items()))


def report_lookup(
    spark: SparkSession,
    root: str,
    tag: str = "device",
    entity: str = "Smart TV",
    day=defaults.WEEK_END,
    start="2026-07-01 00:00:00",
    end="2026-08-01 00:00:00",
    min_views: int = 10,
    store_dir: str | None = None,
) -> DataFrame:
    """Rows of the stored daily tag table, found five ways, each with the number its lookup found.

    ``filter``: rows with at least ``min_views`` views; ``get``: the row of one day and tag value by its id;
    ``entity``: rows of one tag value; ``time``: rows of a half-open time range; ``has_fields``: rows whose
    tag value and slug are known.
    """
    path = f"{store_dir or store.store_root(spark, root)}/tags/{tag}"
    table = store.read_report(spark, path)
    if table is None:
        reports.daily_tag_kpis(spark, root, tag, store_dir=store_dir)
        table = store.read_report(spark, path)
    rows = _together(
        {
            "filter": lookup.report_filter(table, F.col("started_views") >= min_views),
            "get": lookup.report_get(table, report_id(as_date(day), tag_slug(F.lit(entity)))),
            "entity": lookup.report_by_entity(table, "tag_value", entity),
            "time": lookup.report_by_time(table, "day", start, end),
            "has_fields": lookup.report_has_fields(table, "tag_value", "slug"),
        }
    )
    counts = rows.groupBy("lookup").agg(F.count("*").alias("found"))
    return rows.join(counts, "lookup").select("lookup", "found", *table.columns)


def stored_report_rows(
    spark: SparkSession,
    root: str,
    row_id: str | None = None,
    inventory_id: str | None = None,
    start="2026-06-01",
    end="2026-07-01",
    condition: str = "started_views > 10",
    first_week_end="2026-02-07",
    last_week_end="2026-07-25",
    store_dir: str | None = None,
) -> DataFrame:
    """Whole rows of the stored weekly title report by id, by catalogue id, by time range and by a SQL condition.

    The catalogue id defaults to the smallest, and the row id to that title's week ending on 6 June 2026.
    """
    titles = tables.titles(spark, root)
    inventory_id = inventory_id or titles.agg(F.min("inventoryID")).first()[0]
    stored = reports.stored_content_weeks(spark, root, titles, first_week_end, last_week_end, store_dir)
    table = stored.select("id", "week_end", "title", "inventoryID", "started_views", "active_users")
    return _together(
        {
            "id": lookup.report_get(table, row_id or f"2026-06-06_{inventory_id}"),
            "entity": lookup.report_by_entity(table, "inventoryID", inventory_id),
            "time": lookup.report_by_time(table, "week_end", start, end),
            "condition": lookup.report_filter(table, condition),
        }
    )


def user_days(views: DataFrame, first_day, last_day) -> DataFrame:
    """Per day and user with views that day: views, seconds watched and complete views."""
    return days_rows(views, first_day, last_day).groupBy("day", "userID").agg(
        F.count("*").alias("views"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("seconds"),
        F.count_if(is_complete()).cast("bigint").alias("complete_views"),
    )


def stored_rows_of_users(
    spark: SparkSession,
    root: str,
    users: DataFrame | None = None,
    start="2026-06-01",
    end="2026-07-01",
    first_day=defaults.FIRST_DAY,
    last_day=defaults.LAST_DAY,
    store_dir: str | None = None,
) -> DataFrame:
    """The stored daily rows of a set of users (by default those on tier T3) with ``start <= day < end``.

    First writes the daily rows of all users to ``user_days``, replacing those of the same days.
    """
    members = tables.users(spark, root).where("basicPackage = 'T3'") if users is None else users
    rows = user_days(tables.interactions(spark, root), first_day, last_day)
    days = F.col("day").between(as_date(first_day), as_date(last_day))
    stored = store.replace_where(spark, rows, f"{store_dir or store.store_root(spark, root)}/user_days", days)
    return lookup.report_by_users_in_time(stored, "day", members, start, end).select(*rows.columns)


STORED_REPORT_ROWS_SQL = """
WITH weeks AS (
  SELECT CAST(range AS DATE) AS week_end
  FROM range(TIMESTAMP '2026-02-07 00:00:00', TIMESTAMP '2026-07-26 00:00:00', INTERVAL 7 DAY)
),
report AS (
  SELECT strftime(w.week_end, '%Y-%m-%d') || '_' || t.inventoryID AS id, w.week_end, t.title, t.inventoryID,
         CAST(count(i.firstEvent) AS BIGINT) AS started_views,
         CAST(count(DISTINCT i.userID) + coalesce(max(CASE WHEN i.firstEvent IS NOT NULL AND i.userID IS NULL THEN 1 END), 0) AS BIGINT) AS active_users
  FROM weeks w CROSS JOIN titles t
  LEFT JOIN interactions i ON i.title = t.title
    AND i.firstEvent > w.week_end - INTERVAL 6 DAY AND i.firstEvent < w.week_end + INTERVAL 1 DAY
  GROUP BY w.week_end, t.title, t.inventoryID
),
chosen AS (SELECT min(inventoryID) AS item FROM titles)
SELECT 'id' AS lookup, r.* FROM report r, chosen WHERE id = '2026-06-06_' || item
UNION ALL SELECT 'entity', r.* FROM report r, chosen WHERE inventoryID = item
UNION ALL SELECT 'time', r.* FROM report r WHERE week_end >= DATE '2026-06-01' AND week_end < DATE '2026-07-01'
UNION ALL SELECT 'condition', r.* FROM report r WHERE started_views > 10
"""

STORED_ROWS_OF_USERS_SQL = """
SELECT CAST(firstEvent AS DATE) AS day, userID, CAST(count(*) AS BIGINT) AS views,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS seconds,
       CAST(count(*) FILTER (WHERE runtime IS NOT NULL AND duration * 10 > runtime * 9) AS BIGINT) AS complete_views
FROM interactions
WHERE firstEvent > TIMESTAMP '2026-06-01 00:00:00' AND firstEvent < TIMESTAMP '2026-07-01 00:00:00'
  AND firstEvent <> date_trunc('day', firstEvent)
  AND userID IN (SELECT userID FROM users WHERE basicPackage = 'T3')
GROUP BY 1, 2
"""
