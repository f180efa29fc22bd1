"""Tables of summaries that are kept per period and merged when a longer period is asked for.

Such a table is partitioned by its period. A period is computed once, when first needed; later periods add
partitions and leave the others alone. A period without rows holds one row of NULLs, so that it
isn't computed again. Writing uses Spark's dynamic partition overwrite, so a repeated write replaces itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored_periods(spark: SparkSession, table: str, period: str) -> set[dt.date]:
    """The periods that the table holds; none if it doesn't exist."""
    try:
        stored = spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {row[0] for row in stored.select(F.col(period).cast("date")).distinct().collect()}


def summaries(
    spark: SparkSession, table: str, period: str, key: str, wanted: Iterable[dt.date], compute: Callable[[list[dt.date]], DataFrame], renew_from: dt.date | None = None
) -> DataFrame:
    """The stored rows of the ``wanted`` periods, after computing those that are missing.

    ``compute`` gives the rows of a list of periods, with the columns ``period`` and ``key``, the latter never NULL.
    Periods from ``renew_from`` on are computed anew, for rows that have arrived late.
    """
    wanted = sorted(set(wanted))
    have = stored_periods(spark, table, period)
    missing = [p for p in wanted if p not in have or renew_from is not None and p >= renew_from]
    if missing:
        empty = spark.createDataFrame([(p,) for p in missing], f"{period} date")
        rows = compute(missing).unionByName(empty, allowMissingColumns=True).repartition(period)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(period).parquet(table)
    if not wanted:
        return compute([]).limit(0)
    stored = spark.read.parquet(table)
    return stored.where(F.col(period).isin(wanted) & F.col(key).isNotNull()).withColumn(period, F.col(period).cast("date"))
