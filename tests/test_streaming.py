"""Streams stopped and restarted over a growing folder end equal to the batch result."""

import datetime as dt
import os
import time

import pyarrow.parquet as pq

from tests.oracle import assert_matches_sql
from viewlens.plans import streams
from viewlens.streaming import counts
from viewlens.streaming import ingest as stream_ingest


def _split(src: str, folder: str, parts: int):
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_ingest_and_counts_survive_restarts(spark, small, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    staging = os.path.join(scratch_dir, "staging")
    os.makedirs(incoming)
    os.makedirs(staging)
    parts = _split(os.path.join(small, "interactions.parquet"), staging, 4)
    base = os.path.join(scratch_dir, "store")
    # First run sees two files, the restart sees all four, a third run sees nothing new.
    for step, batch in enumerate((parts[:2], parts[2:], [])):
        for p in batch:
            os.rename(p, os.path.join(incoming, os.path.basename(p)))
        ingested = stream_ingest.run_ingest(spark, incoming, base, max_files_per_trigger=1)
        daily = counts.run_daily_counts(spark, incoming, base)
        hourly = counts.run_hourly_channel_views(spark, incoming, base)
        if step == 0:
            # Fold the first run's partials into a snapshot; later batches add on top of it.
            counts.compact(spark, os.path.join(base, "daily_service_counts"), ["day"])
        if step == 0:
            # Later files carry a time long before the ones already read.
            for p in parts[2:]:
                os.utime(p, (time.time() - 30 * 86400,) * 2)
    assert_matches_sql(ingested, small, streams.STREAM_INTERACTIONS_INGEST_SQL)
    assert_matches_sql(daily, small, streams.STREAM_DAILY_SERVICE_COUNTS_SQL)
    assert_matches_sql(hourly, small, streams.STREAM_HOURLY_CHANNEL_VIEWS_SQL)


def test_hourly_counts_keep_only_what_they_need(spark, small, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    _split(os.path.join(small, "interactions.parquet"), incoming, 60)
    hourly = counts.run_hourly_channel_views(spark, incoming, scratch_dir)
    partials = spark.read.parquet(os.path.join(scratch_dir, "hourly_channel_views"))
    assert set(partials.columns) == {"channelID", "hour_start", "userID", "views", "batch_id"}
    assert partials.select("batch_id").distinct().count() == 3
    assert_matches_sql(hourly, small, streams.STREAM_HOURLY_CHANNEL_VIEWS_SQL)
