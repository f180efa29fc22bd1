"""Readers for the input tables of a dataset folder.

A dataset folder holds one Parquet dataset per table, ``<root>/<name>.parquet``.
Readers apply the declared schema and leave column pruning and predicate
pushdown to Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from viewlens.sources import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def use_utc(spark: SparkSession) -> None:
    """Timestamps are naive wall-clock values; every job reads them as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(root, name))


def interactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "interactions")


def users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "users")


def subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscriptions")


def channels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "channels")


def titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "titles")


def content_metadata(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "content_metadata")


def epg_programs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "epg_programs")


def register_views(spark: SparkSession, root: str, names=None) -> list[str]:
    """Register the dataset's tables as temporary views for ``spark.sql``; returns their names.

    Each view reads ``<root>/<name>.parquet`` with the declared schema, so SQL
    over them gets the same types, pruning and pushdown as the jobs.
    """
    chosen = list(names) if names else list(schemas.BY_NAME)
    for name in chosen:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return chosen
