"""How channels do over time: unusual hours, and ratings per quarter of an hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.periods import as_timestamp, rows_between
from viewlens.sources import tables
from viewlens.sources.scans import parse_instant

BOUNDS = (defaults.DATASET_START, defaults.DATASET_END)
MICROS = 1_000_000
SLOT = 15 * 60 * MICROS


def hourly_anomalies(spark: SparkSession, root: str, factor: float = 3, bounds=BOUNDS) -> DataFrame:
    """Hours whose views differ from the channel's median for that hour of the week by more than ``factor`` median deviations.

    Hours without views count as zero. Each channel has 168 groups with one hour a week, so groups stay small on any log.
    """
    views = rows_between(tables.interactions(spark, root), *bounds).where(F.col("channelID").isNotNull())
    counts = views.groupBy("channelID", F.date_trunc("hour", "firstEvent").alias("hour_start")).agg(F.count("*").alias("views"))
    last = as_timestamp(parse_instant(bounds[1]) - dt.timedelta(microseconds=1))
    hours = F.sequence(F.date_trunc("hour", as_timestamp(bounds[0])), F.date_trunc("hour", last), F.expr("INTERVAL 1 HOUR"))
    spine = counts.select("channelID").distinct().withColumn("hour_start", F.explode(hours))
    every = spine.join(counts, ["channelID", "hour_start"], "left").na.fill(0, ["views"])
    alike = Window.partitionBy("channelID", F.weekday("hour_start"), F.hour("hour_start"))
    judged = every.withColumn("baseline", F.median("views").over(alike)).withColumn("off", F.abs(F.col("views") - F.col("baseline")))
    judged = judged.withColumn("deviation", F.median("off").over(alike))
    return judged.where(F.col("off") > factor * F.greatest("deviation", F.lit(1.0))).select("channelID", "hour_start", "views", "baseline", "deviation")


def channel_ratings(spark: SparkSession, root: str, bounds=BOUNDS) -> DataFrame:
    """Per channel and quarter of an hour: viewers, minutes watched, average audience and share of all viewing.

    A view fills its first and last slot partly and all between wholly. Time is summed per viewer before viewers are counted, so a popular channel's
    slots shrink before they are shuffled.
    """
    views = rows_between(tables.interactions(spark, root), *bounds).where(F.col("channelID").isNotNull() & (F.col("duration") > 0))
    begin = F.unix_micros("firstEvent")
    runs = views.select("channelID", "userID", begin.alias("begin"), (begin + F.col("duration") * MICROS).alias("end"))
    slot_of = lambda at: F.floor(at / F.lit(SLOT))
    slots = runs.withColumn("slot", F.explode(F.sequence(slot_of(F.col("begin")), slot_of(F.col("end") - 1))))
    inside = F.least("end", (F.col("slot") + 1) * SLOT) - F.greatest("begin", F.col("slot") * SLOT)
    per_viewer = slots.groupBy("channelID", "slot", "userID").agg(F.sum(inside).alias("micros"))
    rated = per_viewer.groupBy("channelID", "slot").agg(F.count("*").alias("viewers"), F.sum("micros").alias("micros"))
    all_channels = F.sum("micros").over(Window.partitionBy("slot"))
    return rated.select(
        "channelID", F.timestamp_micros(F.col("slot") * SLOT).alias("slot_start"), "viewers", (F.col("micros") / (60 * MICROS)).alias("minutes"),
        (F.col("micros") / SLOT).alias("average_audience"), (F.col("micros") / all_channels).alias("share"),
    )


_VIEWS = "channelID IS NOT NULL AND firstEvent > TIMESTAMP '2026-02-01 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'"

HOURLY_ANOMALIES_SQL = f"""
WITH counts AS (SELECT channelID, date_trunc('hour', firstEvent) AS hour_start, count(*) AS n FROM interactions WHERE {_VIEWS} GROUP BY 1, 2),
every AS (
  SELECT c.channelID, h.range AS hour_start, CAST(coalesce(n, 0) AS BIGINT) AS views
  FROM (SELECT DISTINCT channelID FROM counts) c
  CROSS JOIN range(TIMESTAMP '2026-02-01 00:00:00', TIMESTAMP '2026-08-01 00:00:00', INTERVAL 1 HOUR) h
  LEFT JOIN counts ON counts.channelID = c.channelID AND counts.hour_start = h.range
),
based AS (SELECT *, median(views) OVER (PARTITION BY channelID, dayofweek(hour_start), hour(hour_start)) AS baseline FROM every),
judged AS (SELECT *, median(abs(views - baseline)) OVER (PARTITION BY channelID, dayofweek(hour_start), hour(hour_start)) AS deviation FROM based)
SELECT channelID, hour_start, views, baseline, deviation FROM judged WHERE abs(views - baseline) > 3 * greatest(deviation, 1)
"""

CHANNEL_RATINGS_SQL = f"""
WITH runs AS (
  SELECT channelID, coalesce('u' || userID, 'none') AS viewer, epoch_us(firstEvent) AS b, epoch_us(firstEvent) + duration * 1000000 AS e
  FROM interactions WHERE {_VIEWS} AND duration > 0
),
slots AS (SELECT *, unnest(range(b // 900000000, (e - 1) // 900000000 + 1)) AS slot FROM runs),
rated AS (
  SELECT channelID, slot, count(DISTINCT viewer) AS viewers, CAST(sum(least(e, (slot + 1) * 900000000) - greatest(b, slot * 900000000)) AS DOUBLE) AS micros
  FROM slots GROUP BY 1, 2
)
SELECT channelID, make_timestamp(slot * 900000000) AS slot_start, viewers, micros / 60000000 AS minutes, micros / 900000000 AS average_audience,
       micros / sum(micros) OVER (PARTITION BY slot) AS share
FROM rated
"""
