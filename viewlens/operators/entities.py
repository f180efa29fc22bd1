"""Per-entity weekly metrics over a catalogue spine (titles or channels).

Views are restricted to the catalogue before aggregating (a broadcast semi
join against the small catalogue), aggregated once per (week end, entity), and
then joined to a spine of every catalogue entity for every week so that
entities without views still get a zero row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.columns import safe_ratio, seconds_watched
from viewlens.operators.metrics import (
    completed_views,
    distinct_viewers,
    hour_histogram,
    view_count,
    views_with_runtime,
    weekday_histogram,
)
from viewlens.operators.rankings import top_k


def zero():
    """A bigint 0, for filling counts of entities without views."""
    return F.lit(0).cast("bigint")


def in_catalogue(rows: DataFrame, catalogue: DataFrame, key: str) -> DataFrame:
    """Views whose ``key`` is in the catalogue (exact match)."""
    return rows.join(catalogue.select(key).distinct(), key, "left_semi")


def weekly_entity_metrics(keyed: DataFrame, key: str) -> DataFrame:
    """Per (week_end, key): views, viewers, seconds, complete views and views with runtime.

    Most viewers see an entity once a week, so a task that tells viewers apart holds nearly all of its rows. It
    therefore holds two 64-bit hashes a row, of the week's entity and of the viewer, and no totals. NULL is one viewer.
    """
    entity = F.xxhash64("week_end", key).alias("_entity")
    viewers = keyed.select(entity, F.xxhash64("userID").alias("_viewer")).distinct().groupBy("_entity").agg(view_count().alias("active_users"))
    totals = keyed.groupBy("week_end", key).agg(
        view_count().alias("started_views"),
        seconds_watched().alias("seconds"),
        completed_views().alias("complete_views"),
        views_with_runtime().alias("views_with_runtime"),
    )
    return totals.withColumn("_entity", entity).join(viewers, "_entity").select(
        "week_end", key, "started_views", "active_users", "seconds", "complete_views", "views_with_runtime"
    )


def with_weekly_ratios(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("minutes_per_user", safe_ratio(F.col("seconds") / 60.0, "active_users"))
        .withColumn("complete_per_user", safe_ratio("complete_views", "active_users"))
        .withColumn("completion_ratio", safe_ratio("complete_views", "views_with_runtime"))
    )


def fill_zero(df: DataFrame, columns) -> DataFrame:
    return df.select(
        *[F.coalesce(F.col(c), zero()).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def ranked_list(rows: DataFrame, by, item: str, k: int, value_name: str = "views") -> DataFrame:
    """Per group of ``by``: the k most viewed non-NULL ``item`` values as an ordered array.

    Each array holds at most ``k`` structs (item, views), so collecting it
    never gathers an unbounded group.
    """
    counts = rows.where(F.col(item).isNotNull()).groupBy(*by, item).agg(view_count().alias(value_name))
    ranked = top_k(counts, value_name, item, k, by=by)
    return ranked.groupBy(*by).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", item, value_name))),
            lambda s: F.struct(s[item].alias(item), s[value_name].alias(value_name)),
        ).alias("items")
    )


def week_profile(keyed: DataFrame, key: str) -> DataFrame:
    """Per entity for one week: viewers, seconds, completion parts and hour/weekday counts."""
    return keyed.groupBy(key).agg(
        view_count().alias("views"),
        distinct_viewers().alias("active_users"),
        seconds_watched().alias("seconds"),
        completed_views().alias("complete_views"),
        views_with_runtime().alias("views_with_runtime"),
        hour_histogram().alias("views_by_hour"),
        weekday_histogram().alias("views_by_weekday"),
    )


def shares_of(counts_col: str, total_col: str):
    return F.transform(
        F.col(counts_col),
        lambda x: F.when(F.col(total_col) == 0, F.lit(0.0)).otherwise(x.cast("double") / F.col(total_col)),
    )
