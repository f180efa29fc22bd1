"""Audience sets: churn, lapsed users, engaged pools, cohorts and viewer profiles.

Set logic is written as ``union`` + ``groupBy(userID)`` with side flags rather
than as joins where possible: the NULL user is then an ordinary group, and
the only shuffle is on the user key with map-side pre-aggregation, which a
hot user cannot skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.columns import safe_ratio
from viewlens.functions.periods import as_timestamp, in_months
from viewlens.operators.metrics import completed_views, view_count, views_with_runtime


def _sided(rows: DataFrame, side: str, keys) -> DataFrame:
    return rows.select(*keys, F.lit(side).alias("_side"))


def churn(previous: DataFrame, current: DataFrame, by=()) -> DataFrame:
    """Per group of ``by``: previous and current viewers, lapsed viewers and the churn ratio.

    A viewer lapses when seen in ``previous`` and not in ``current``; the
    NULL user is one viewer.
    """
    by = list(by)
    keys = by + ["userID"]
    flags = (
        _sided(previous, "p", keys)
        .unionByName(_sided(current, "c", keys))
        .groupBy(*keys)
        .agg(
            F.max((F.col("_side") == "p").cast("int")).alias("in_p"),
            F.max((F.col("_side") == "c").cast("int")).alias("in_c"),
        )
    )
    grouped = flags.groupBy(*by) if by else flags.groupBy()
    out = grouped.agg(
        F.sum("in_p").cast("bigint").alias("previous_viewers"),
        F.sum("in_c").cast("bigint").alias("current_viewers"),
        F.count_if((F.col("in_p") == 1) & (F.col("in_c") == 0)).cast("bigint").alias("lapsed"),
    )
    out = out.select(
        *by,
        F.coalesce("previous_viewers", F.lit(0)).cast("bigint").alias("previous_viewers"),
        F.coalesce("current_viewers", F.lit(0)).cast("bigint").alias("current_viewers"),
        "lapsed",
    )
    return out.withColumn("hibernation", safe_ratio("lapsed", "previous_viewers"))


def lapsed_users(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Users seen in ``previous`` and absent from ``current``, with their previous views."""
    flags = (
        previous.select("userID", F.lit(1).alias("p"), F.lit(0).alias("c"))
        .unionByName(current.select("userID", F.lit(0).alias("p"), F.lit(1).alias("c")))
        .groupBy("userID")
        .agg(F.sum("p").alias("previous_views"), F.max("c").alias("in_c"))
    )
    return flags.where((F.col("previous_views") > 0) & (F.col("in_c") == 0)).select(
        "userID", F.col("previous_views").cast("bigint")
    )


def engaged_pool(rows: DataFrame, min_views: int = 3, min_duration: int = 1800) -> DataFrame:
    """(title, userID, views) for users with more than ``min_views`` views over ``min_duration`` s."""
    return (
        rows.where(F.col("title").isNotNull() & (F.col("duration") > min_duration))
        .groupBy("title", "userID")
        .agg(view_count().alias("views"))
        .where(F.col("views") > min_views)
    )


def pool_overlap(pool: DataFrame, anchor_users: DataFrame, prefix: str) -> DataFrame:
    """Per title: pool size, members also in the anchor audience and their ratio."""
    anchor = anchor_users.select("userID").distinct().withColumn("_in_anchor", F.lit(1))
    joined = pool.join(anchor, pool["userID"].eqNullSafe(anchor["userID"]), "left").select(
        pool["title"], F.col("_in_anchor")
    )
    agg = joined.groupBy("title").agg(
        view_count().alias(f"{prefix}_pool"),
        F.count("_in_anchor").cast("bigint").alias(f"{prefix}_overlap"),
    )
    return agg.withColumn(f"{prefix}_ratio", safe_ratio(f"{prefix}_overlap", f"{prefix}_pool"))


def audience_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Users in both audiences (the NULL user matches itself), one row each."""
    both = (
        a.select("userID", F.lit(1).alias("in_a"), F.lit(0).alias("in_b"))
        .unionByName(b.select("userID", F.lit(0).alias("in_a"), F.lit(1).alias("in_b")))
        .groupBy("userID")
        .agg(F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b"))
    )
    return both.where((F.col("in_a") == 1) & (F.col("in_b") == 1)).select("userID")


def slice_by_tag(rows: DataFrame, tag: str, values) -> DataFrame:
    """Views whose ``tag`` is one of ``values`` (exact text)."""
    return rows.where(F.col(tag).isin(*list(values)))


def active_users(rows: DataFrame) -> DataFrame:
    """Distinct users with their number of views (NULL user one row)."""
    return rows.groupBy("userID").agg(view_count().alias("views"))


def half_open(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column < end``; a None bound is open."""
    cond = F.col(column).isNotNull()
    if start is not None:
        cond = cond & (F.col(column) >= as_timestamp(start))
    if end is not None:
        cond = cond & (F.col(column) < as_timestamp(end))
    return in_months(df, start, end).where(cond) if column == "firstEvent" else df.where(cond)


def viewer_profile(rows: DataFrame, packages: DataFrame) -> DataFrame:
    """One lifetime row per viewer, with favourite genre and device and the basic tier.

    One chain over the views: a (user, genre, device) pre-aggregate, exploded
    into per-user "facet" rows (one per genre, one per device, one for the
    totals), summed per (user, facet, value), then folded per user. The
    favourites are the facet values with most views (smallest on ties). Each
    user has at most genres + devices + 1 facet rows, so no group is unbounded.
    """
    cells = rows.groupBy("userID", "category", "device").agg(
        view_count().alias("n"),
        F.sum("duration").alias("s"),
        completed_views().alias("c"),
        views_with_runtime().alias("r"),
        F.min("firstEvent").alias("first"),
        F.max("firstEvent").alias("last"),
    )
    null_s, null_l, null_t = F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast("timestamp")

    def facet(name, value, full):
        return F.struct(
            F.lit(name).alias("facet"),
            value.alias("value"),
            F.col("n").alias("n"),
            (F.col("s") if full else null_l).alias("s"),
            (F.col("c") if full else null_l).alias("c"),
            (F.col("r") if full else null_l).alias("r"),
            (F.col("first") if full else null_t).alias("first"),
            (F.col("last") if full else null_t).alias("last"),
        )

    facets = cells.select(
        "userID",
        F.explode(
            F.array(
                facet("total", null_s, True),
                facet("genre", F.col("category"), False),
                facet("device", F.col("device"), False),
            )
        ).alias("f"),
    ).select("userID", "f.*")
    per_value = facets.groupBy("userID", "facet", "value").agg(
        F.sum("n").alias("n"),
        F.sum("s").alias("s"),
        F.sum("c").alias("c"),
        F.sum("r").alias("r"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    total = F.col("facet") == "total"

    def favourite(name):
        pick = (F.col("facet") == name) & F.col("value").isNotNull()
        return F.min_by(F.when(pick, F.col("value")), F.when(pick, F.struct((-F.col("n")).alias("n"), "value")))

    per_user = per_value.groupBy("userID").agg(
        F.min(F.when(total, F.col("first"))).alias("first_view"),
        F.max(F.when(total, F.col("last"))).alias("last_view"),
        F.sum(F.when(total, F.col("n"))).cast("bigint").alias("views"),
        (F.coalesce(F.sum(F.when(total, F.col("s"))), F.lit(0)) / 60.0).alias("minutes"),
        F.sum(F.when(total, F.col("c"))).cast("bigint").alias("complete_views"),
        F.sum(F.when(total, F.col("r"))).alias("_with_runtime"),
        favourite("genre").alias("top_genre"),
        favourite("device").alias("top_device"),
    )
    out = per_user.join(packages.select("userID", "basicPackage"), "userID", "left")
    return out.select(
        "userID",
        "first_view",
        "last_view",
        "views",
        "minutes",
        "complete_views",
        safe_ratio("complete_views", "_with_runtime").alias("completion_ratio"),
        "top_genre",
        "top_device",
        F.coalesce("basicPackage", F.lit("T1")).alias("basicPackage"),
    )


__all__ = [
    "active_users",
    "churn",
    "engaged_pool",
    "half_open",
    "is_complete",
    "lapsed_users",
    "pool_overlap",
    "viewer_profile",
]
