"""Lookups over stored report tables: by predicate, by key, by entity, by time and by field.

Time ranges here are half open, ``start <= t < end``; a missing end means no
upper bound. Each lookup is a filter that Spark pushes into the Parquet scan of
the report table; the ``count_*`` forms return one-row frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.periods import as_timestamp


def report_filter(report: DataFrame, predicate=None, **equals) -> DataFrame:
    """Rows matching a SQL predicate string and/or field equalities."""
    out = report
    if predicate is not None:
        out = out.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
    for field, value in equals.items():
        out = out.where(F.col(field) == F.lit(value))
    return out


def report_has_fields(report: DataFrame, *fields) -> DataFrame:
    """Rows where every field exists and is not NULL; an unknown field gives no rows."""
    if any(f not in report.columns for f in fields):
        return report.where(F.lit(False))
    return report.na.drop(subset=list(fields))


def report_get(report: DataFrame, key, key_column: str = "id") -> DataFrame:
    """The row with the given key."""
    return report.where(F.col(key_column) == key)


def report_by_entity(report: DataFrame, entity_column: str, entity) -> DataFrame:
    """Rows of one title or channel."""
    return report.where(F.col(entity_column) == F.lit(entity))


def report_by_time(report: DataFrame, time_column: str, start="2000-01-01 00:00:00", end=None) -> DataFrame:
    """Rows with ``start <= time < end`` (no upper bound when ``end`` is None)."""
    t = F.col(time_column).cast("timestamp")
    cond = t >= as_timestamp(start)
    if end is not None:
        cond = cond & (t < as_timestamp(end))
    return report.where(cond)


def report_by_users_in_time(
    report: DataFrame, time_column: str, users: DataFrame, start="2000-01-01 00:00:00", end=None
) -> DataFrame:
    """``report_by_time`` restricted to a set of users (a DataFrame with ``userID``)."""
    return report_by_time(report, time_column, start, end).join(
        users.select("userID").distinct(), "userID", "left_semi"
    )


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))
