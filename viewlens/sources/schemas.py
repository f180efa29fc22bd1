"""Declared schemas of the input tables.

Every read applies one of these, so no job infers types from the files.
"""

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


INTERACTIONS = _s(
    ("actionType", StringType()),
    ("category", StringType()),
    ("channelID", StringType()),
    ("channelName", StringType()),
    ("city", StringType()),
    ("contentType", StringType()),
    ("device", StringType()),
    ("duration", LongType()),
    ("season", LongType()),
    ("episode", LongType()),
    ("firstEvent", TimestampType()),
    ("inventoryID", StringType()),
    ("runtime", LongType()),
    ("title", StringType()),
    ("releaseYear", StringType()),
    ("userID", StringType()),
)

INTERACTION_COLUMNS = tuple(f.name for f in INTERACTIONS.fields)

USERS = _s(
    ("userID", StringType()),
    ("firstActivity", TimestampType()),
    ("basicPackage", StringType()),
    ("additionalPackage", ArrayType(StringType())),
)

SUBSCRIPTIONS = _s(("userID", StringType()), ("package", StringType()))

CHANNELS = _s(
    ("line_no", LongType()),
    ("network", StringType()),
    ("channelName", StringType()),
    ("lcn", StringType()),
    ("channelID", StringType()),
)

TITLES = _s(("title", StringType()), ("inventoryID", StringType()))

CONTENT_METADATA = _s(
    ("inventoryID", StringType()),
    ("title", StringType()),
    ("genre", StringType()),
    ("releaseYear", StringType()),
)

EPG_PROGRAMS = _s(
    ("programID", StringType()),
    ("title", StringType()),
    ("channelID", StringType()),
    ("startTime", TimestampType()),
    ("category", ArrayType(StructType([StructField("value", StringType(), True)]))),
)

BY_NAME = {
    "interactions": INTERACTIONS,
    "users": USERS,
    "subscriptions": SUBSCRIPTIONS,
    "channels": CHANNELS,
    "titles": TITLES,
    "content_metadata": CONTENT_METADATA,
    "epg_programs": EPG_PROGRAMS,
}
