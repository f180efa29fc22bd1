"""Batch ingest of the view log into a month-partitioned table."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from viewlens import defaults
from viewlens.functions.periods import in_open_range, month_text, rows_between
from viewlens.sources.schemas import INTERACTIONS

# More than the months of the default bounds. Rows of further months are sorted.
OPEN_MONTHS = 12
PARTITIONED_INTERACTIONS = StructType(INTERACTIONS.fields + [StructField("month", StringType(), True)])


def with_month(views: DataFrame, start=defaults.DATASET_START, end=defaults.DATASET_END) -> DataFrame:
    """Views strictly inside the bounds, unchanged, plus ``month`` = yyyy-MM of firstEvent."""
    return views.where(in_open_range("firstEvent", start, end)).withColumn("month", month_text())


@contextmanager
def months_side_by_side(spark: SparkSession):
    """Within this, a task that writes months keeps a file open for each, up to ``OPEN_MONTHS``.

    Otherwise Spark sorts all rows of the task by month first, which takes memory and disk in proportion to them.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_MONTHS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_months(rows: DataFrame, target: str, replaced: str = "dynamic") -> None:
    """Write rows partitioned by month; a rerun replaces only the months present in ``rows``, or all if ``replaced`` is "static"."""
    with months_side_by_side(rows.sparkSession):
        rows.write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy("month").parquet(target)


def read_months(spark: SparkSession, target: str) -> DataFrame:
    """Read the month-partitioned table with its declared schema."""
    return spark.read.schema(PARTITIONED_INTERACTIONS).parquet(target)


def replace_range(spark: SparkSession, views: DataFrame, target: str, start, end) -> DataFrame:
    """Replace the stored views strictly between the bounds; returns these.

    The first and the last month may lie only partly inside. Their stored
    views outside the bounds are saved first and written back with the new ones.
    """
    fresh = with_month(views, start, end)
    try:
        stored = read_months(spark, target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    if stored is not None:
        edges = F.col("month").isin(str(start)[:7], str(end)[:7])
        aside = f"{target.rstrip('/')}_aside/{uuid.uuid4().hex}"
        stored.where(edges & ~in_open_range("firstEvent", start, end)).write.parquet(aside)
        fresh = fresh.unionByName(spark.read.schema(PARTITIONED_INTERACTIONS).parquet(aside))
    write_months(fresh, target)
    return rows_between(read_months(spark, target), start, end)
