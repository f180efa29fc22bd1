"""Small hand-built inputs with the declared schemas."""

from __future__ import annotations

import datetime as dt

from viewlens.sources import schemas

DEFAULT_VIEW = {c: None for c in schemas.INTERACTION_COLUMNS}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def views(spark, rows):
    """Interactions from dicts; missing columns are NULL, times are 'YYYY-MM-DD HH:MM:SS' text."""
    data = []
    for r in rows:
        full = dict(DEFAULT_VIEW, **r)
        data.append(tuple(full[c] for c in schemas.INTERACTION_COLUMNS))
    df = spark.createDataFrame(data, schemas.INTERACTIONS.simpleString().replace("timestamp", "string"))
    return df.withColumn("firstEvent", df["firstEvent"].cast("timestamp"))


def users(spark, rows):
    df = spark.createDataFrame(rows, "userID string, firstActivity string, basicPackage string, additionalPackage array<string>")
    return df.withColumn("firstActivity", df["firstActivity"].cast("timestamp"))


def subscriptions(spark, rows):
    return spark.createDataFrame(rows, "userID string, package string")
