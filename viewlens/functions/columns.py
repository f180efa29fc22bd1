"""Scalar column expressions: ratios, completion, time units, buckets and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator, denominator) -> Column:
    """Floating division that gives 0.0 when the denominator is 0 or NULL."""
    num, den = _col(numerator), _col(denominator)
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(
        num.cast("double") / den.cast("double")
    )


def is_complete(duration="duration", runtime="runtime") -> Column:
    """A view is complete when runtime is known and duration > 0.9 * runtime.

    Written as ``10 * duration > 9 * runtime`` so the test is exact integer
    arithmetic; NULL duration or runtime gives ``False``.
    """
    d, r = _col(duration), _col(runtime)
    return F.coalesce(r.isNotNull() & (d * 10 > r * 9), F.lit(False))


def seconds_watched(duration="duration") -> Column:
    """Aggregate: summed duration in seconds, 0 when every duration is NULL."""
    return F.coalesce(F.sum(_col(duration)), F.lit(0)).cast("bigint")


def floor_minutes(seconds) -> Column:
    """Seconds to whole minutes, rounding towards minus infinity."""
    return F.floor(_col(seconds) / 60).cast("bigint")


def hours_label(seconds) -> Column:
    """Seconds as a whole-hours label, e.g. 7300 -> '2 hours' (floored)."""
    return F.format_string("%d hours", F.floor(_col(seconds) / 3600).cast("bigint"))


# Completed-view buckets: label and ordinal for n complete views of one user.
# Under 5 is '5' (ordinal -1); 5-9 '10' (0); 10-19 '20' (1); ... 50-59 '60' (5);
# 60 and more 'more than 60' (6).
COMPLETED_BUCKET_LOW = 5
COMPLETED_BUCKET_HIGH = 60
COMPLETED_BUCKET_TOP_LABEL = "more than 60"


def completed_views_bucket(n) -> tuple[Column, Column]:
    """(label, ordinal) of the completed-views bucket for a count ``n``."""
    n = _col(n)
    tens = F.floor(n / 10).cast("int")
    ordinal = (
        F.when(n < COMPLETED_BUCKET_LOW, F.lit(-1))
        .when(n >= COMPLETED_BUCKET_HIGH, F.lit(6))
        .otherwise(tens)
    )
    label = (
        F.when(n < COMPLETED_BUCKET_LOW, F.lit("5"))
        .when(n >= COMPLETED_BUCKET_HIGH, F.lit(COMPLETED_BUCKET_TOP_LABEL))
        .otherwise((tens * 10 + 10).cast("string"))
    )
    return label, ordinal


# Viewing-time buckets for s seconds: under 3600 is '1 h' (ordinal -1);
# 72000 and more is 'more than 20 h' (10); otherwise q = floor(s / 7200) and
# the label is '(2q + 2) h' with ordinal q, so 3600-7199 is '2 h' and
# 64800-71999 is '20 h'.
VIEWTIME_BUCKET_LOW = 3600
VIEWTIME_BUCKET_STEP = 7200
VIEWTIME_BUCKET_HIGH = 72000
VIEWTIME_BUCKET_TOP_LABEL = "more than 20 h"


def viewtime_bucket(seconds) -> tuple[Column, Column]:
    """(label, ordinal) of the viewing-time bucket for ``seconds``."""
    s = _col(seconds)
    q = F.floor(s / VIEWTIME_BUCKET_STEP).cast("int")
    ordinal = (
        F.when(s < VIEWTIME_BUCKET_LOW, F.lit(-1))
        .when(s >= VIEWTIME_BUCKET_HIGH, F.lit(10))
        .otherwise(q)
    )
    label = (
        F.when(s < VIEWTIME_BUCKET_LOW, F.lit("1 h"))
        .when(s >= VIEWTIME_BUCKET_HIGH, F.lit(VIEWTIME_BUCKET_TOP_LABEL))
        .otherwise(F.concat((q * 2 + 2).cast("string"), F.lit(" h")))
    )
    return label, ordinal


def package_label(packages) -> Column:
    """Add-on label of an array: NULL stays NULL, empty is 'None', else joined by ' & '."""
    a = _col(packages)
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(F.size(a) == 0, F.lit("None"))
        .otherwise(F.array_join(a, " & "))
    )


# Characters removed from both ends of a tag before it becomes a slug: the
# white space set of Python's str.strip(), tabs and newlines included.
SLUG_STRIP_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C\\x1D\\x1E\\x1F \\x85\\xA0\\u1680"
    "\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def tag_slug(tag) -> Column:
    """URL-style slug of a tag value: drop parentheses, strip, lower-case, spaces to '-'."""
    t = F.translate(_col(tag), "()", "")
    t = F.regexp_replace(t, f"^{SLUG_STRIP_CLASS}+|{SLUG_STRIP_CLASS}+$", "")
    return F.translate(F.lower(t), " ", "-")


def report_id(day, suffix, sep: str = "-") -> Column:
    """Report row id: the day as yyyy-MM-dd, a separator, then ``suffix``."""
    return F.concat(F.date_format(_col(day), "yyyy-MM-dd"), F.lit(sep), _col(suffix))


def section_id(*parts) -> Column:
    """Id of a report section: parts joined by '-', with '/' in them turned into '-'.

    ``section_id(lit('drama/comedy'), lit('hour-of-day'))`` gives 'drama-comedy-hour-of-day'.
    """
    return F.translate(F.concat_ws("-", *[_col(p) for p in parts]), "/", "-")
