"""Audiences and view lengths of any period, merged from small summaries that are stored once per day or month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.periods import at_midnight, rows_between, to_pydate
from viewlens.operators.periods import ONE_DAY, days_rows
from viewlens.sources import store, tables
from viewlens.sources.staging import settled
from viewlens.sources.summaries import summaries

# Viewers are numbered in this many independent groups.
NUMBER_GROUPS = 4096
# Sketches keep 2^14 hashes, a standard error of 0.8 %. Smaller audiences are exact.
LOG_HASHES = 14
# Sketches of this size miss a quantile's rank by 0.5 % at most in 99 of 100 cases.
QUANTILE_ITEMS = 1024


def months_between(first, last) -> list[dt.date]:
    """First days of all months from the one of ``first`` to the one of ``last``."""
    first, last = to_pydate(first), to_pydate(last)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]


def next_month(month: dt.date) -> dt.date:
    return months_between(month, month + 31 * ONE_DAY)[1]


def month_runs(first=defaults.FIRST_DAY, last=defaults.LAST_DAY) -> list[tuple[dt.date, dt.date]]:
    """The first and last day of every run of consecutive calendar months."""
    months = months_between(first, last)
    return [(start, next_month(end) - ONE_DAY) for i, start in enumerate(months) for end in months[i:]]


def days_of(periods) -> set[dt.date]:
    return {start + n * ONE_DAY for start, end in periods for n in range((end - start).days + 1)}


def _dates(periods) -> list[tuple[dt.date, dt.date]]:
    return [(to_pydate(start), to_pydate(end)) for start, end in periods]


def _periods(spark: SparkSession, periods) -> DataFrame:
    return spark.createDataFrame(periods, "period_start date, period_end date").distinct()


def _by_day(wanted: DataFrame) -> DataFrame:
    return wanted.withColumn("day", F.explode(F.sequence("period_start", "period_end")))


def _of_days(views: DataFrame, days: list[dt.date]) -> DataFrame:
    """Views of these days alone, with their ``day``."""
    if not days:
        return days_rows(views, "1970-01-02", "1970-01-01")
    rows = days_rows(views, days[0], days[-1])
    return rows if len(days) == (days[-1] - days[0]).days + 1 else rows.where(F.col("day").isin(days))


def numbered(users: DataFrame, last: int) -> DataFrame:
    """(userID, number): each of the distinct users gets one of the numbers from ``last`` + 1 on, without gaps.

    Users are ranked within groups by hash, and each group starts where the one before ends, so no task sees all users.
    """
    groups = users.withColumn("_group", F.pmod(F.xxhash64("userID"), F.lit(NUMBER_GROUPS)))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.groupBy("_group").agg(F.count("*").alias("n")).select("_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("_group").orderBy("userID"))
    return groups.join(F.broadcast(starts), "_group").select("userID", (rank + F.col("start") + last).alias("number"))


def with_numbers(spark: SparkSession, seen: DataFrame, table: str) -> DataFrame:
    """``seen`` with each user's ``number``. Users without one get the next free numbers, which stay theirs."""
    known = store.read_report(spark, table)
    users = seen.select("userID").distinct()
    if known is None:
        known = store.insert_new(spark, numbered(settled(users), 0), table, "userID")
    else:
        fresh = settled(users.join(known, users["userID"].eqNullSafe(known["userID"]), "left_anti"))
        last = known.agg(F.max("number")).first()[0] or 0
        known = store.insert_new(spark, numbered(fresh, last), table, "userID")
    return seen.join(known, seen["userID"].eqNullSafe(known["userID"])).drop(known["userID"])


def period_viewers_exact(spark: SparkSession, root: str, periods=None, renew_from=None, store_dir: str | None = None) -> DataFrame:
    """Exact distinct viewers of any periods of whole days (first and last day), by default all runs of whole months.

    Every viewer has a lasting number in ``viewer_numbers``, and ``viewer_bitmaps`` holds one bitmap of numbers for each
    day, in blocks of 32,768. A period's viewers are the bits of its days' bitmaps together; the view log is read only for days that
    have no bitmap yet, and for those from ``renew_from`` on.
    """
    periods = _dates(periods or month_runs())
    base = store_dir or store.store_root(spark, root)

    def bitmaps(days: list[dt.date]) -> DataFrame:
        seen = settled(_of_days(tables.interactions(spark, root), days).select("day", "userID").distinct())
        members = with_numbers(spark, seen, f"{base}/viewer_numbers")
        return members.groupBy("day", F.bitmap_bucket_number("number").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("viewers"))

    sets = summaries(spark, f"{base}/viewer_bitmaps", "day", "block", days_of(periods), bitmaps, renew_from and to_pydate(renew_from))
    wanted = _periods(spark, periods)
    blocks = _by_day(wanted).join(sets, "day").groupBy("period_start", "period_end", "block").agg(
        F.bitmap_count(F.bitmap_or_agg("viewers")).alias("viewers"), F.sum(F.bitmap_count("viewers")).alias("viewer_days")
    )
    sizes = blocks.groupBy("period_start", "period_end").agg(F.sum("viewers").alias("viewers"), F.sum("viewer_days").alias("viewer_days"))
    return wanted.join(sizes, ["period_start", "period_end"], "left").na.fill(0, ["viewers", "viewer_days"])


def _viewer() -> Column:
    return F.coalesce(F.concat(F.lit("u"), "userID"), F.lit("none"))


def _size(sketch: Column | str) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")


def _compared(pairs: DataFrame, comparison: str) -> DataFrame:
    """Sizes of the audiences ``a`` and ``b``, of their shared part and of what ``b`` lacks of ``a``. A NULL audience is empty."""
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    return pairs.select(
        F.lit(comparison).alias("comparison"), "title", "month", _size("a").alias("viewers_a"), _size("b").alias("viewers_b"),
        F.when(both, _size(F.theta_intersection("a", "b"))).otherwise(0.0).alias("shared"),
        F.when(both, _size(F.theta_difference("a", "b"))).otherwise(_size("a")).alias("lapsed"),
    )


def audience_set_estimates(
    spark: SparkSession, root: str, anchor: str | None = None, first_month=defaults.FIRST_DAY, last_month=defaults.LAST_DAY, renew_from=None, store_dir: str | None = None
) -> DataFrame:
    """Estimated shared and lapsed viewers of each title from month to month, and between each title and an anchor title.

    ``title_audiences`` holds one theta sketch per title and month. Unions, intersections and differences of sketches give all
    figures; the view log is read only for months without sketches. The anchor is by default the title with most views.
    """
    months = months_between(first_month, last_month)

    def sketches(missing: list[dt.date]) -> DataFrame:
        views = rows_between(tables.interactions(spark, root), missing[0], next_month(missing[-1])).where(F.col("title").isNotNull())
        month = F.trunc("firstEvent", "month")
        inside = month.isin(missing) & ~(at_midnight() & (F.to_date("firstEvent") == month))
        return views.where(inside).groupBy(month.alias("month"), "title").agg(F.count("*").alias("views"), F.theta_sketch_agg(_viewer(), LOG_HASHES).alias("viewers"))

    table = f"{store_dir or store.store_root(spark, root)}/title_audiences"
    stored = summaries(spark, table, "month", "title", months, sketches, renew_from and to_pydate(renew_from))
    before = stored.select("title", F.add_months("month", 1).alias("month"), F.col("viewers").alias("a")).where(F.col("month") <= F.lit(months[-1]))
    after = stored.select("title", "month", F.col("viewers").alias("b")).where(F.col("month") > F.lit(months[0]))
    whole = stored.groupBy("title").agg(F.sum("views").alias("views"), F.theta_union_agg("viewers", LOG_HASHES).alias("a"))
    chosen = whole.where(F.col("title") == anchor) if anchor is not None else whole.orderBy(F.desc("views"), "title").limit(1)
    against = whole.select("title", F.lit(None).cast("date").alias("month"), "a", chosen.select("a").scalar().alias("b"))
    return _compared(before.join(after, ["title", "month"], "full"), "month").unionByName(_compared(against, "anchor"))


def duration_quantiles_by_title(spark: SparkSession, root: str, periods=None, renew_from=None, store_dir: str | None = None) -> DataFrame:
    """Views and estimated quantiles of view length per title and period of whole days, by default each month and all months.

    ``title_durations`` holds one quantile sketch per title and day, and periods merge them. Quantiles are durations that occur.
    """
    runs = month_runs()
    periods = _dates(periods or [run for run in runs if run[0].month == run[1].month or run == (runs[0][0], runs[-1][1])])

    def sketches(days: list[dt.date]) -> DataFrame:
        views = _of_days(tables.interactions(spark, root), days).where(F.col("title").isNotNull() & (F.col("duration") >= 0))
        return views.groupBy("day", "title").agg(F.count("*").alias("views"), F.kll_sketch_agg_bigint("duration", QUANTILE_ITEMS).alias("durations"))

    table = f"{store_dir or store.store_root(spark, root)}/title_durations"
    stored = summaries(spark, table, "day", "title", days_of(periods), sketches, renew_from and to_pydate(renew_from))
    keys = ["period_start", "period_end", "title"]
    merged = _by_day(_periods(spark, periods)).join(stored, "day").groupBy(*keys).agg(
        F.sum("views").alias("views"), F.kll_merge_agg_bigint("durations", QUANTILE_ITEMS).alias("durations")
    )
    return merged.select(*keys, "views", *[F.kll_sketch_get_quantile_bigint("durations", F.lit(q / 100)).alias(f"p{q}") for q in (10, 50, 90, 99)])


PERIOD_VIEWERS_EXACT_SQL = """
WITH months AS (
  SELECT CAST(range AS DATE) AS m FROM range(TIMESTAMP '2026-02-01 00:00:00', TIMESTAMP '2026-08-01 00:00:00', INTERVAL 1 MONTH)
),
periods AS (
  SELECT a.m AS period_start, CAST(b.m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS period_end FROM months a JOIN months b ON a.m <= b.m
),
seen AS (
  SELECT DISTINCT CAST(firstEvent AS DATE) AS day, coalesce('u' || userID, 'none') AS viewer
  FROM interactions WHERE firstEvent IS NOT NULL AND firstEvent <> date_trunc('day', firstEvent)
)
SELECT period_start, period_end, CAST(count(DISTINCT viewer) AS BIGINT) AS viewers, CAST(count(viewer) AS BIGINT) AS viewer_days
FROM periods LEFT JOIN seen ON day BETWEEN period_start AND period_end
GROUP BY 1, 2
"""
