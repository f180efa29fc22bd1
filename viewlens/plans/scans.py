"""Scan and ingest jobs over the view log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens import defaults
from viewlens.sources import ingest, store, tables
from viewlens.sources import scans as sc

BOUNDS = (defaults.DATASET_START, defaults.DATASET_END)


def scan_range(
    spark: SparkSession,
    root: str,
    start=defaults.DATASET_START,
    end=defaults.DATASET_END,
    bounds=BOUNDS,
    columns=None,
) -> DataFrame:
    """Views strictly inside a range clamped to the dataset bounds, with the requested columns."""
    return sc.scan_range(tables.interactions(spark, root), start, end, bounds, columns)


def scan_filtered(
    spark: SparkSession,
    root: str,
    start=defaults.DATASET_START,
    end=defaults.DATASET_END,
    predicate: str = sc.DEFAULT_PREDICATE,
    bounds=BOUNDS,
    columns=None,
) -> DataFrame:
    """A range scan that also keeps only rows where a SQL predicate is true."""
    return sc.scan_filtered(tables.interactions(spark, root), start, end, predicate, bounds, columns)


def interactions_ingest(
    spark: SparkSession,
    root: str,
    start=defaults.DATASET_START,
    end=defaults.DATASET_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the view log with its declared schema and write it partitioned by month.

    Only views strictly inside the bounds are loaded, unchanged, and returned.
    They replace what the table holds between the bounds; stored views outside
    them stay. Running again on the same input leaves the table unchanged.
    """
    target = f"{store_dir or store.store_root(spark, root)}/interactions_by_month"
    return ingest.replace_range(spark, tables.interactions(spark, root), target, start, end)


_BOUNDS = "firstEvent > TIMESTAMP '2026-02-01 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'"

SCAN_RANGE_SQL = f"SELECT * FROM interactions WHERE {_BOUNDS}"

SCAN_FILTERED_SQL = f"""
SELECT * FROM interactions WHERE {_BOUNDS} AND actionType = 'vod' AND duration >= 600
"""

INTERACTIONS_INGEST_SQL = f"""
SELECT *, strftime(firstEvent, '%Y-%m') AS month FROM interactions WHERE {_BOUNDS}
"""
