"""Streaming ingest of the view log into the month-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens import defaults
from viewlens.sources import ingest
from viewlens.streaming.source import checkpoint_path, view_stream


def start_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    start=defaults.DATASET_START,
    end=defaults.DATASET_END,
    available_now: bool = True,
    max_files_per_trigger: int = 16,
):
    """Start the ingest stream; returns the StreamingQuery.

    The file sink commits each micro-batch in its metadata log together with
    the checkpoint, so a restart resumes after the last committed batch and
    never writes a row twice. Rows land in the month of their own firstEvent,
    however late they arrive.
    """
    rows = ingest.with_month(view_stream(spark, source, max_files_per_trigger), start, end)
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy("month")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with ingest.months_side_by_side(spark):
        return writer.start()


def ingest_table(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table; a batch read of a file-sink folder sees only committed files."""
    return ingest.read_months(spark, target)


def run_ingest(spark: SparkSession, source: str, base: str, name: str = "interactions_stream", **kwargs):
    target = f"{base.rstrip('/')}/{name}"
    query = start_ingest(spark, source, target, checkpoint_path(base, name), **kwargs)
    query.awaitTermination()
    return ingest_table(spark, target)
