"""Column expressions shared by every operator.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from viewlens.functions.columns import (
    completed_views_bucket,
    floor_minutes,
    hours_label,
    is_complete,
    package_label,
    report_id,
    safe_ratio,
    seconds_watched,
    section_id,
    tag_slug,
    viewtime_bucket,
)
from viewlens.functions.periods import (
    as_date,
    as_timestamp,
    at_midnight,
    day_key,
    hour_of_day,
    in_open_range,
    rows_between,
    month_text,
    week_end_key,
    weekday_number,
)

__all__ = [
    "as_date",
    "as_timestamp",
    "at_midnight",
    "completed_views_bucket",
    "day_key",
    "floor_minutes",
    "hours_label",
    "hour_of_day",
    "in_open_range",
    "rows_between",
    "is_complete",
    "month_text",
    "package_label",
    "report_id",
    "safe_ratio",
    "seconds_watched",
    "section_id",
    "tag_slug",
    "viewtime_bucket",
    "week_end_key",
    "weekday_number",
]
