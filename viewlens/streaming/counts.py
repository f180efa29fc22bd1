"""Continuously updated counts from the view stream.

Distinct viewers cannot be summed across micro-batches, so each batch is
reduced to one row per (period key, user) -- counts, summed seconds and the
number of known durations -- and written to ``<table>/batch_id=<n>`` with
overwrite. Then the result rows of the keys in the batch are computed again
from all partials and upserted into ``<table>_result``. Replaying a batch after
a failure rewrites the same folder and the same result rows, which makes the
sink exactly-once. Readers see only the result table, whose size doesn't depend
on the number of batches.

Every ``COMPACT_EVERY`` batches, ``compact`` folds the partials into one (key,
user) snapshot, stored as a versioned table next to the partials together with
the last batch it covers; later batches read that snapshot plus only the newer
partials. Old batch folders stay until an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.columns import is_complete
from viewlens.functions.periods import day_key
from viewlens.sources import store
from viewlens.streaming.source import checkpoint_path, view_stream


PARTIAL_COLUMNS = ("views", "seconds", "known_durations", "complete_views", "views_with_runtime")


def _partials(rows: DataFrame, keys) -> DataFrame:
    return rows.groupBy(*keys, "userID").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum("duration").alias("seconds"),
        F.count("duration").alias("known_durations"),
        F.count_if(is_complete()).alias("complete_views"),
        F.count("runtime").alias("views_with_runtime"),
    )


def _partials_writer(table: str, keys, columns):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{table}/batch_id={batch_id}"
        _partials(batch, keys).select(*keys, "userID", *columns).write.mode("overwrite").parquet(folder)
        changed = spark.read.parquet(folder).select(*keys).distinct()
        rows = combine(read_partials(spark, table).join(changed, keys, "left_semi"), keys, columns)
        store.upsert(spark, rows, result_table(table), keys)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(spark, table, keys, lambda partials, by: _per_user(partials, by, columns))

    return write


def start_partials(
    spark: SparkSession,
    rows: DataFrame,
    keys,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    columns=PARTIAL_COLUMNS,
):
    """Start the counting stream. Partials and results hold only the given ``columns`` besides keys and viewers."""
    writer = rows.writeStream.foreachBatch(_partials_writer(table, keys, columns)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


COMPACT_EVERY = 16


def result_table(table: str) -> str:
    return f"{table.rstrip('/')}_result"


def _snapshot_table(table: str) -> str:
    return f"{table.rstrip('/')}_compacted"


def read_partials(spark: SparkSession, table: str, upto_batch: int | None = None) -> DataFrame:
    """The latest snapshot and all partials not yet folded into it, or those up to a batch."""
    batches = spark.read.parquet(table)
    if upto_batch is not None:
        batches = batches.where(F.col("batch_id") <= upto_batch)
    snapshot = store.read_report(spark, _snapshot_table(table))
    if snapshot is None:
        return batches.drop("batch_id")
    upto = snapshot.agg(F.max("upto_batch")).first()[0]
    newer = batches.where(F.col("batch_id") > F.lit(upto)).drop("batch_id")
    return snapshot.drop("upto_batch").unionByName(newer, allowMissingColumns=True)


def _per_user(partials: DataFrame, keys, columns=PARTIAL_COLUMNS) -> DataFrame:
    return partials.groupBy(*keys, "userID").agg(*[F.sum(c).alias(c) for c in columns])


def compact(spark: SparkSession, table: str, keys, fold=_per_user) -> DataFrame:
    """Fold every partial written so far into one snapshot, by default of (key, user) rows; returns the snapshot."""
    batches = spark.read.parquet(table)
    upto = batches.agg(F.max("batch_id")).first()[0]
    merged = fold(read_partials(spark, table, upto), keys).withColumn("upto_batch", F.lit(upto).cast("long"))
    return store.replace(spark, merged, _snapshot_table(table))


def combine(partials: DataFrame, keys, columns=PARTIAL_COLUMNS) -> DataFrame:
    """Per key: viewers (NULL user one viewer) and, of views, seconds, complete views and views with runtime, those in ``columns``."""
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns if c != "known_durations"]
    return _per_user(partials, keys, columns).groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("viewers"), *totals)


def daily_rows(stream: DataFrame) -> DataFrame:
    """Stream rows keyed by their day; exact midnights and NULL times belong to no day."""
    return stream.withColumn("day", day_key()).where(F.col("day").isNotNull())


def hourly_channel_rows(stream: DataFrame) -> DataFrame:
    """Stream rows with a channel, keyed by the clock hour they started in."""
    return stream.where(F.col("channelID").isNotNull() & F.col("firstEvent").isNotNull()).withColumn(
        "hour_start", F.date_trunc("hour", "firstEvent")
    )


def run_daily_counts(spark: SparkSession, source: str, base: str, name: str = "daily_service_counts", **kw):
    table = f"{base.rstrip('/')}/{name}"
    q = start_partials(spark, daily_rows(view_stream(spark, source)), ["day"], table, checkpoint_path(base, name), **kw)
    q.awaitTermination()
    return store.read_report(spark, result_table(table)).select(
        "day", "views", "viewers", "seconds", "complete_views", "views_with_runtime"
    )


def run_hourly_channel_views(
    spark: SparkSession, source: str, base: str, name: str = "hourly_channel_views", **kw
):
    table = f"{base.rstrip('/')}/{name}"
    keys = ["channelID", "hour_start"]
    q = start_partials(
        spark, hourly_channel_rows(view_stream(spark, source)), keys, table, checkpoint_path(base, name), columns=["views"], **kw
    )
    q.awaitTermination()
    return store.read_report(spark, result_table(table)).select("channelID", "hour_start", "views", "viewers")
