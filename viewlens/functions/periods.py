"""Period keys for the view log.

Times are naive wall-clock timestamps read in a UTC session. Periods are open
at both ends:

* day D: ``D 00:00 < firstEvent < D+1 00:00``, so an exact midnight is in no day;
* week ending A: ``A-6 00:00 < firstEvent < A+1 00:00``, so only the midnight
  that opens the week is left out.

Grouping by these keys lets one aggregation cover every day or every week of a
grid instead of one scan per period.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text(value) -> str:
    if isinstance(value, _dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, _dt.date):
        return value.strftime("%Y-%m-%d")
    return str(value)


def as_timestamp(value) -> Column:
    """A timestamp literal from text, a date or a datetime (read in the session zone)."""
    return F.lit(_text(value)).cast("timestamp")


def as_date(value) -> Column:
    """A date literal from text, a date or a datetime."""
    return F.lit(_text(value)[:10]).cast("date")


def to_pydate(value) -> _dt.date:
    """Parse a date parameter given as text, date or datetime."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def in_open_range(ts, start, end) -> Column:
    """``start < ts < end``; either bound may be None for no bound."""
    t = _col(ts)
    cond = t.isNotNull()
    if start is not None:
        cond = cond & (t > as_timestamp(start))
    if end is not None:
        cond = cond & (t < as_timestamp(end))
    return cond


def in_months(df: DataFrame, start, end) -> DataFrame:
    """On a table partitioned by ``month``, only the months that a range touches; any other table unchanged."""
    if "month" in df.columns and start is not None:
        df = df.where(F.col("month") >= _text(start)[:7])
    if "month" in df.columns and end is not None:
        df = df.where(F.col("month") <= _text(end)[:7])
    return df


def rows_between(df: DataFrame, start, end) -> DataFrame:
    """Views with ``start < firstEvent < end``, from the months touched alone where the table has months."""
    return in_months(df, start, end).where(in_open_range("firstEvent", start, end))


MICROS_PER_DAY = 86_400_000_000


def at_midnight(ts="firstEvent") -> Column:
    """True when ``ts`` is exactly 00:00:00.000000 (integer arithmetic in a UTC session)."""
    return F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) == 0


def day_key(ts="firstEvent") -> Column:
    """The day holding ``ts``; NULL for an exact midnight, which belongs to no day."""
    t = _col(ts)
    return F.when(~at_midnight(t), F.to_date(t))


def week_end_key(ts, grid_anchor) -> Column:
    """End of the 7-day grid week holding ``ts``; weeks end on ``grid_anchor`` + 7n.

    NULL for the exact midnight that opens a week, which that week excludes.
    """
    t = _col(ts)
    day = F.to_date(t)
    week_end = F.date_add(day, F.pmod(F.datediff(as_date(grid_anchor), day), F.lit(7)))
    opens_week = at_midnight(t) & (day == F.date_sub(week_end, 6))
    return F.when(t.isNotNull() & ~opens_week, week_end)


def hour_of_day(ts="firstEvent") -> Column:
    return F.hour(_col(ts))


def weekday_number(ts="firstEvent") -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(_col(ts)) + 1


def month_text(ts="firstEvent") -> Column:
    return F.date_format(_col(ts), "yyyy-MM")
