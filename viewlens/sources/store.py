"""Keyed report tables on plain Parquet.

A report table is a folder of versions, ``<table>/v<N>``, plus a version log,
``<table>/_log``. A write first commits the rows of version N (Spark's job
commit makes them appear all at once) and then appends N to the log, which is
itself a committed Spark write; readers take the greatest logged version. A
table therefore switches atomically, and a write that fails leaves the
previous version in place -- its half-written folder is never logged, and the
next write reuses the number and overwrites it.

* ``upsert`` writes the merged rows (old rows whose key is not in the new rows,
  plus all new rows) as version N+1. Reading version N while writing N+1 is
  safe because they are different folders.
* ``insert_new`` appends only rows whose key is absent to the current version;
  existing files are never rewritten.
* ``replace`` writes a whole new version.
* ``replace_where`` drops the rows that a condition names, such as those of a
  period, and adds new ones.

New rows may add columns; rows that lack them hold NULL there. No write loses a
column.

Older versions are kept; removing them is an operator's decision, not the
job's. One writer per table at a time is assumed.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version long"


def store_root(spark: SparkSession, root: str) -> str:
    """Default folder of the report tables made from the dataset at ``root``.

    It lies under ``viewlens.store.dir`` when the session sets it, else under
    the shared folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session may do without both: it uses the warehouse folder. The folder
    is named after the dataset so that two datasets never share report tables.
    """
    base = spark.conf.get("viewlens.store.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set viewlens.store.dir to a folder that all machines share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    text = str(root).rstrip("/")
    name = text.rsplit("/", 1)[-1] or "dataset"
    where = text if "://" in text else os.path.abspath(text)
    digest = hashlib.sha1(where.encode()).hexdigest()[:10]
    return f"{base.rstrip('/')}/viewlens/{name}-{digest}"


def _log_path(table: str) -> str:
    return f"{table.rstrip('/')}/_log"


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v{version}"


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions of ``table`` whose write has been committed and logged, ascending."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(_log_path(table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(r.version for r in log.select("version").distinct().collect())


def current_version(spark: SparkSession, table: str) -> int | None:
    versions = committed_versions(spark, table)
    return versions[-1] if versions else None


def read_report(spark: SparkSession, table: str) -> DataFrame | None:
    """The current version of a report table, or None when it has none."""
    v = current_version(spark, table)
    return None if v is None else spark.read.parquet(version_path(table, v))


def _commit(spark: SparkSession, rows: DataFrame, table: str, version: int, mode: str) -> DataFrame:
    target = version_path(table, version)
    rows.write.mode(mode).parquet(target)
    spark.createDataFrame([(version,)], LOG_SCHEMA).coalesce(1).write.mode("append").json(_log_path(table))
    return spark.read.parquet(target)


def _next_version(spark: SparkSession, table: str) -> int:
    v = current_version(spark, table)
    return 0 if v is None else v + 1


def _combined(old: DataFrame, new: DataFrame) -> DataFrame:
    """Both frames' rows and columns; columns that ``old`` has keep their types."""
    typed = new.select(*[new[c].cast(old.schema[c].dataType).alias(c) if c in old.columns else new[c] for c in new.columns])
    return old.unionByName(typed, allowMissingColumns=True)


def _anti(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of ``left`` whose key is absent from ``right``; NULL key parts match each other."""
    r = right.select(*[right[k].alias(f"_k{i}") for i, k in enumerate(keys)]).distinct()
    cond = [left[k].eqNullSafe(r[f"_k{i}"]) for i, k in enumerate(keys)]
    return left.join(r, cond, "left_anti")


def replace(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Write ``rows`` as the table's new version, replacing all previous content atomically."""
    return _commit(spark, rows, table, _next_version(spark, table), "overwrite")


def upsert(spark: SparkSession, new_rows: DataFrame, table: str, keys) -> DataFrame:
    """Replace whole rows that share a key with ``new_rows`` and keep all others.

    Returns the new current version. Writing the same rows twice gives the
    same table.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    old = read_report(spark, table)
    if old is None:
        merged = new_rows
    else:
        merged = _combined(_anti(old, new_rows, keys), new_rows)
    return _commit(spark, merged, table, _next_version(spark, table), "overwrite")


def replace_where(spark: SparkSession, new_rows: DataFrame, table: str, stale: Column) -> DataFrame:
    """Drop the stored rows for which ``stale`` is true and add ``new_rows``; returns the table."""
    old = read_report(spark, table)
    merged = new_rows if old is None else _combined(old.where(~F.coalesce(stale, F.lit(False))), new_rows)
    return _commit(spark, merged, table, _next_version(spark, table), "overwrite")


def insert_new(spark: SparkSession, new_rows: DataFrame, table: str, keys) -> DataFrame:
    """Append only the rows whose key is not in the table yet; returns the table."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = current_version(spark, table)
    if v is None:
        return _commit(spark, new_rows, table, 0, "overwrite")
    target = version_path(table, v)
    old = spark.read.parquet(target)
    added = _anti(new_rows, old, keys)
    if set(new_rows.columns) - set(old.columns):
        return _commit(spark, _combined(old, added), table, v + 1, "overwrite")
    _combined(old.limit(0), added).write.mode("append").parquet(target)
    return spark.read.parquet(target)


__all__ = [
    "committed_versions",
    "current_version",
    "insert_new",
    "read_report",
    "replace",
    "replace_where",
    "store_root",
    "upsert",
    "version_path",
]
