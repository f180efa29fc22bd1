"""Restrict the view log to periods and attach their keys.

``week_rows`` and ``days_rows`` filter with a timestamp range that reaches the
Parquet scan. ``week_grid_rows`` keys every view by the end of its grid week,
so all weeks of a grid aggregate in one pass; ``rolling_week_rows`` handles
overlapping weeks (a step under seven days) by giving each view one row per
week that holds it, at most seven.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.periods import (
    as_date,
    at_midnight,
    day_key,
    rows_between,
    to_pydate,
    week_end_key,
)

ONE_DAY = _dt.timedelta(days=1)


def week_bounds(week_end):
    a = to_pydate(week_end)
    return a - 6 * ONE_DAY, a + ONE_DAY


def week_rows(df: DataFrame, week_end) -> DataFrame:
    """Views of the week ending A: ``A-6 00:00 < firstEvent < A+1 00:00``."""
    return rows_between(df, *week_bounds(week_end))


def previous_week_rows(df: DataFrame, week_end) -> DataFrame:
    return week_rows(df, to_pydate(week_end) - 7 * ONE_DAY)


def month_bounds(anchor):
    d = to_pydate(anchor)
    return d - 30 * ONE_DAY, d


def month_rows(df: DataFrame, anchor) -> DataFrame:
    """Thirty days before the anchor: ``D-30 00:00 < firstEvent < D 00:00``."""
    return rows_between(df, *month_bounds(anchor))


def days_rows(df: DataFrame, first_day, last_day) -> DataFrame:
    """Views of days first..last with a ``day`` key; exact midnights are in no day."""
    lo, hi = to_pydate(first_day), to_pydate(last_day) + ONE_DAY
    return (
        rows_between(df, lo, hi)
        .withColumn("day", day_key())
        .where(F.col("day").isNotNull())
    )


def week_grid_rows(df: DataFrame, first_week_end, last_week_end, step_days: int = 7) -> DataFrame:
    """Views keyed by ``week_end`` for the weeks ``first, first+step, ... <= last``.

    Requires ``step_days >= 7`` so weeks do not overlap and each view has at
    most one week; weeks off the step are dropped.
    """
    if step_days < 7:
        return rolling_week_rows(df, first_week_end, last_week_end, step_days)
    first, last = to_pydate(first_week_end), to_pydate(last_week_end)
    lo, hi = first - 6 * ONE_DAY, last + ONE_DAY
    keyed = rows_between(df, lo, hi).withColumn(
        "week_end", week_end_key("firstEvent", first)
    )
    cond = F.col("week_end").between(as_date(first), as_date(last))
    if step_days != 7:
        cond = cond & (F.pmod(F.datediff("week_end", as_date(first)), F.lit(step_days)) == 0)
    return keyed.where(cond)


def rolling_week_rows(df: DataFrame, first_week_end, last_week_end, step_days: int = 1) -> DataFrame:
    """Views keyed by every week end ``first + step*n <= last`` whose week holds them.

    A view on day D is in the weeks ending D..D+6, or D..D+5 when it starts at
    exactly D 00:00; of those, the ones on the step grid are kept.
    """
    first, last = to_pydate(first_week_end), to_pydate(last_week_end)
    lo, hi = first - 6 * ONE_DAY, last + ONE_DAY
    day = F.to_date("firstEvent")
    reach = F.when(at_midnight("firstEvent"), F.lit(5)).otherwise(F.lit(6))
    anchors = F.sequence(day, F.date_add(day, reach))
    keyed = rows_between(df, lo, hi).withColumn(
        "week_end", F.explode(anchors)
    )
    cond = F.col("week_end").between(as_date(first), as_date(last))
    if step_days != 1:
        cond = cond & (F.pmod(F.datediff("week_end", as_date(first)), F.lit(step_days)) == 0)
    return keyed.where(cond)


def period_dates(first, last, step_days: int) -> list[_dt.date]:
    """The dates first, first+step, ... up to last (inclusive)."""
    a, b = to_pydate(first), to_pydate(last)
    out = []
    while a <= b:
        out.append(a)
        a += step_days * ONE_DAY
    return out


def calendar(spark, first, last, step_days: int = 1, name: str = "day") -> DataFrame:
    """A one-column frame of the dates first, first+step, ... <= last."""
    return spark.range(1).select(
        F.explode(
            F.sequence(as_date(first), as_date(last), F.expr(f"INTERVAL {int(step_days)} DAYS"))
        ).alias(name)
    )
