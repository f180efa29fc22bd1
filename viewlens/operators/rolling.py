"""Trailing-week audiences for every day of a range, without one scan per day.

Daily distinct counts do not add up to weekly ones, and Spark has no distinct
count over a sliding window. Views are first reduced to one row per
(user, day) -- a map-side pre-aggregated shuffle that a hot user cannot skew.
Per user, the days ordered in time form maximal runs of covered week ends;
each run turns into at most six +1/-1 events (trailing-week viewer, previous-
week viewer, lapsed), which are summed per day and run up over the calendar.
Work grows with the number of user-days, and the only wide shuffle after the
first is by user, where no group exceeds the days of the range.

Sign-ups are counted per day and turned into trailing-week and running totals
with windows over the calendar, which is already aggregated to one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.periods import as_date, at_midnight, rows_between, to_pydate
from viewlens.functions.columns import is_complete, safe_ratio
from viewlens.operators.periods import ONE_DAY, calendar


def user_days(views: DataFrame, first_day, last_day, lookback_days: int = 13, with_totals: bool = False):
    """One row per (day, userID) from ``lookback_days`` before ``first_day`` to ``last_day``.

    ``inner`` is 1 when the user has a view on that day other than at exactly
    00:00, which decides whether the day reaches six or seven week ends. With
    ``with_totals`` the row also carries the user's partial daily totals over
    those inner views (views, seconds, known durations, complete views, views
    with runtime), from which per-day totals and distinct viewers follow
    without another scan or a distinct aggregation.
    """
    lo = to_pydate(first_day) - lookback_days * ONE_DAY
    hi = to_pydate(last_day) + ONE_DAY
    inner = ~at_midnight("firstEvent")
    aggs = [F.max(inner.cast("int")).alias("inner")]
    if with_totals:
        aggs += [
            F.count_if(inner).alias("views"),
            F.sum(F.when(inner, F.col("duration"))).alias("seconds"),
            F.count_if(inner & is_complete()).alias("complete_views"),
            F.count_if(inner & F.col("runtime").isNotNull()).alias("views_with_runtime"),
        ]
    return (
        rows_between(views, lo, hi)
        .groupBy(F.to_date("firstEvent").alias("d"), "userID")
        .agg(*aggs)
    )


TOTALS = ("views", "seconds", "complete_views", "views_with_runtime")


def _covered_runs(days: DataFrame) -> DataFrame:
    """Mark, per user, the maximal runs of week ends whose week holds one of the user's views.

    A user-day ``d`` covers the week ends ``d .. e`` with ``e = d + 6`` (or
    ``d + 5`` when its only views start at exactly 00:00). Ordered by day
    within each user, a row opens a new run when it starts after the running
    maximum of ``e`` plus one; on the last row of a run the running values give
    the run's first week end ``s``, its last ``t``, and the next run's first
    day. One shuffle by user feeds every window here, and a user has at most
    a few hundred days in a range, so no partition is hot.
    """
    by_user = Window.partitionBy("userID").orderBy("d")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_user.rowsBetween(Window.unboundedPreceding, 0)
    e = F.date_add("d", F.when(F.col("inner") == 1, F.lit(6)).otherwise(F.lit(5)))
    runs = (
        days.withColumn("e", e)
        .withColumn("_prev_e", F.max("e").over(before))
        .withColumn("_opens", F.col("_prev_e").isNull() | (F.col("d") > F.date_add("_prev_e", 1)))
        .withColumn("s", F.max(F.when(F.col("_opens"), F.col("d"))).over(so_far))
        .withColumn("t", F.max("e").over(so_far))
        .withColumn("_next_d", F.lead("d").over(by_user))
        .withColumn("_next_opens", F.lead("_opens").over(by_user))
    )
    return runs.withColumn("closes", F.col("_next_d").isNull() | F.col("_next_opens"))


def rolling_week_audience(views: DataFrame, first_day, last_day, with_totals: bool = False) -> DataFrame:
    """Per day: viewers of the trailing week, of the week before, lapsed viewers and churn.

    Columns: day, weekly_active_users, previous_viewers, lapsed, hibernation
    (only days with any count). A user with a run of covered week ends
    ``[s, t]`` is a trailing-week viewer on ``s..t``, a previous-week viewer on
    ``s+7..t+7``, and lapsed on ``max(s+7, t+1)..min(t+7, next-1)``, the days
    after the run and before the user's next one. Each run therefore becomes
    at most six +1/-1 events, summed per day and run up over the calendar:
    work grows with the number of user-days, not seven or fourteen times it.

    With ``with_totals`` the same rows also carry each user-day's own totals --
    started_views, daily_active_users, seconds, complete_views,
    views_with_runtime -- so the day's audience comes from one scan.
    """
    first, last = to_pydate(first_day), to_pydate(last_day)
    days = user_days(views, first, last, with_totals=with_totals)
    runs = _covered_runs(days)
    closes = F.col("closes")
    lapse_from = F.greatest(F.date_add("s", 7), F.date_add("t", 1))
    lapse_to = F.least(
        F.date_add("t", 7), F.coalesce(F.date_sub("_next_d", 1), F.date_add("t", 7))
    )
    zero = F.lit(0).cast("bigint")
    null = F.lit(None).cast("bigint")
    carried = [c for c in TOTALS if with_totals]

    def event(day, active=0, previous=0, lapsed=0, when=None, today=False):
        fields = [
            day.alias("day"),
            F.lit(active).cast("bigint").alias("active"),
            F.lit(previous).cast("bigint").alias("previous"),
            F.lit(lapsed).cast("bigint").alias("lapsed"),
            (when if when is not None else F.lit(True)).alias("keep"),
        ]
        fields += [(F.col(c).cast("bigint") if today else null).alias(c) for c in carried]
        if with_totals:
            fields.append((F.lit(1) if today else F.lit(0)).cast("bigint").alias("viewer"))
        return F.struct(*fields)

    events = [
        event(F.col("s"), active=1, when=closes),
        event(F.date_add("t", 1), active=-1, when=closes),
        event(F.date_add("s", 7), previous=1, when=closes),
        event(F.date_add("t", 8), previous=-1, when=closes),
        event(lapse_from, lapsed=1, when=closes & (lapse_from <= lapse_to)),
        event(F.date_add(lapse_to, 1), lapsed=-1, when=closes & (lapse_from <= lapse_to)),
    ]
    if with_totals:
        # The user-day's own totals, on its own day: one viewer when it has views off midnight.
        in_range = (F.col("views") > 0) & F.col("d").between(as_date(first), as_date(last))
        events.append(event(F.col("d"), when=in_range, today=True))
    extra = [F.col(f"ev.{c}") for c in carried] + ([F.col("ev.viewer")] if with_totals else [])
    deltas = (
        runs.select(F.explode(F.array(*events)).alias("ev"))
        .where(F.col("ev.keep") & (F.col("ev.day") <= as_date(last)))
        .select(
            F.greatest(F.col("ev.day"), as_date(first)).alias("day"),
            "ev.active",
            "ev.previous",
            "ev.lapsed",
            *extra,
        )
        .groupBy("day")
        .agg(
            F.sum("active").alias("active"),
            F.sum("previous").alias("previous"),
            F.sum("lapsed").alias("lapsed_delta"),
            *[F.sum(c).alias(c) for c in carried],
            *([F.sum("viewer").alias("viewer")] if with_totals else []),
        )
    )
    spark = views.sparkSession
    ordered = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = []
    if with_totals:
        totals = [
            F.coalesce("views", zero).alias("started_views"),
            F.coalesce("viewer", zero).alias("daily_active_users"),
            F.coalesce("seconds", zero).alias("seconds"),
            F.coalesce("complete_views", zero).alias("complete_views"),
            F.coalesce("views_with_runtime", zero).alias("views_with_runtime"),
        ]
    rolled = calendar(spark, first, last).join(deltas, "day", "left").select(
        "day",
        F.sum(F.coalesce("active", zero)).over(ordered).cast("bigint").alias("weekly_active_users"),
        F.sum(F.coalesce("previous", zero)).over(ordered).cast("bigint").alias("previous_viewers"),
        F.sum(F.coalesce("lapsed_delta", zero)).over(ordered).cast("bigint").alias("lapsed"),
        *totals,
    )
    return rolled.withColumn("hibernation", safe_ratio("lapsed", "previous_viewers"))


def signup_totals(users: DataFrame, first_day, last_day) -> DataFrame:
    """Per day: user rows signed up in the trailing week, and all user rows signed up so far.

    new_users(D) counts ``D-6 00:00 < firstActivity < D+1 00:00``;
    cumulative_users(D) counts ``firstActivity < D+1 00:00``.
    """
    first, last = to_pydate(first_day), to_pydate(last_day)
    floor_day = first - 7 * ONE_DAY
    d = F.to_date("firstActivity")
    per_day = (
        users.where(F.col("firstActivity").isNotNull() & (d <= as_date(last)))
        .groupBy(F.greatest(d, as_date(floor_day)).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(at_midnight("firstActivity")).alias("n_midnight"),
        )
    )
    spark = users.sparkSession
    days = calendar(spark, floor_day, last).join(per_day, "day", "left").select(
        "day",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("n_midnight", F.lit(0)).alias("n_midnight"),
    )
    ordered = Window.orderBy("day")
    trailing = F.sum("n").over(ordered.rowsBetween(-6, 0)) - F.coalesce(
        F.lag("n_midnight", 6).over(ordered), F.lit(0)
    )
    running = F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return days.select(
        "day", trailing.cast("bigint").alias("new_users"), running.cast("bigint").alias("cumulative_users")
    ).where(F.col("day") >= as_date(first))


ADDITIVE = ("views", "seconds", "complete_views", "views_with_runtime")


def rolling_entity_weeks(views: DataFrame, key: str, first_week_end, last_week_end, step_days: int = 1) -> DataFrame:
    """Per week end ``first + step*n <= last`` and value of ``key``: the week's views, distinct
    viewers (NULL user one viewer), seconds, complete views and views with runtime.

    For overlapping weeks (a step under seven days) without copying views to
    every week that holds them: additive totals become +x/-x events over the
    range of week ends each day reaches (seven, or six for views at exactly
    00:00), distinct viewers become run events per (key, user) as in
    ``rolling_week_audience``, and one running sum per key, evaluated at the
    week ends, turns the events into weekly values. Keys without views are
    absent.
    """
    first, last = to_pydate(first_week_end), to_pydate(last_week_end)
    lo, hi = first - 6 * ONE_DAY, last + ONE_DAY
    inner = ~at_midnight("firstEvent")
    keyed = rows_between(views, lo, hi).where(F.col(key).isNotNull())
    parts = keyed.groupBy(key, F.to_date("firstEvent").alias("d"), "userID").agg(
        F.max(inner.cast("int")).alias("inner"),
        *[
            agg
            for side, cond in (("in", inner), ("mid", ~inner))
            for agg in (
                F.count_if(cond).alias(f"views_{side}"),
                F.coalesce(F.sum(F.when(cond, F.col("duration"))), F.lit(0)).alias(f"seconds_{side}"),
                F.count_if(cond & is_complete()).alias(f"complete_views_{side}"),
                F.count_if(cond & F.col("runtime").isNotNull()).alias(f"views_with_runtime_{side}"),
            )
        ],
    )
    by_user = Window.partitionBy(key, "userID").orderBy("d")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_user.rowsBetween(Window.unboundedPreceding, 0)
    e = F.date_add("d", F.when(F.col("inner") == 1, F.lit(6)).otherwise(F.lit(5)))
    runs = (
        parts.withColumn("e", e)
        .withColumn("_prev_e", F.max("e").over(before))
        .withColumn("_opens", F.col("_prev_e").isNull() | (F.col("d") > F.date_add("_prev_e", 1)))
        .withColumn("s", F.max(F.when(F.col("_opens"), F.col("d"))).over(so_far))
        .withColumn("t", F.max("e").over(so_far))
        .withColumn("_next_opens", F.lead("_opens").over(by_user))
        .withColumn("closes", F.lead("d").over(by_user).isNull() | F.col("_next_opens"))
    )
    null = F.lit(None).cast("bigint")

    def event(day, viewers=None, values=None, when=None):
        return F.struct(
            day.alias("day"),
            (viewers if viewers is not None else null).cast("bigint").alias("viewers"),
            *[(values[m] if values is not None else null).cast("bigint").alias(m) for m in ADDITIVE],
            (when if when is not None else F.lit(True)).alias("keep"),
        )

    def side(sign, suffix):
        return {m: F.col(f"{m}_{suffix}") * sign for m in ADDITIVE}

    closes = F.col("closes")
    events = F.array(
        event(F.col("s"), viewers=F.lit(1), when=closes),
        event(F.date_add("t", 1), viewers=F.lit(-1), when=closes),
        event(F.col("d"), values={m: F.col(f"{m}_in") + F.col(f"{m}_mid") for m in ADDITIVE}),
        event(F.date_add("d", 7), values=side(-1, "in")),
        event(F.date_add("d", 6), values=side(-1, "mid")),
    )
    deltas = (
        runs.select(key, F.explode(events).alias("ev"))
        .where(F.col("ev.keep") & (F.col("ev.day") <= as_date(last)))
        .groupBy(key, F.col("ev.day").alias("day"))
        .agg(
            F.sum("ev.viewers").alias("viewers"),
            *[F.sum(f"ev.{m}").alias(m) for m in ADDITIVE],
        )
        .withColumn("_at", F.lit(False))
    )
    anchors = (
        deltas.select(key)
        .distinct()
        .select(
            key,
            F.explode(F.sequence(as_date(first), as_date(last), F.expr(f"INTERVAL {int(step_days)} DAYS"))).alias("day"),
        )
    )
    zero = F.lit(0).cast("bigint")
    marked = anchors.select(
        key, "day", *[zero.alias(c) for c in ("viewers",) + ADDITIVE], F.lit(True).alias("_at")
    )
    running = Window.partitionBy(key).orderBy("day", "_at").rowsBetween(Window.unboundedPreceding, 0)
    summed = deltas.unionByName(marked).select(
        key,
        "day",
        "_at",
        *[F.sum(F.coalesce(c, zero)).over(running).alias(c) for c in ("viewers",) + ADDITIVE],
    )
    return summed.where(F.col("_at") & (F.col("views") > 0)).select(
        F.col("day").alias("week_end"),
        key,
        F.col("views").cast("bigint").alias("started_views"),
        F.col("viewers").cast("bigint").alias("active_users"),
        F.col("seconds").cast("bigint").alias("seconds"),
        F.col("complete_views").cast("bigint").alias("complete_views"),
        F.col("views_with_runtime").cast("bigint").alias("views_with_runtime"),
    )
