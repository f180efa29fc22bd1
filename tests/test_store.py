"""Laws of the keyed report store: replace, upsert, insert-only and atomic versions."""

import os

from pyspark.sql import functions as F

from viewlens.sources import store


def _rows(spark, pairs):
    return spark.createDataFrame(pairs, "id string, v int")


def _table(df):
    return sorted(((r.id, r.v) for r in df.collect()), key=str)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    store.replace(spark, _rows(spark, [("1", 1), ("2", 1)]), table)
    out = store.upsert(spark, _rows(spark, [("2", 2), ("3", 2)]), table, ["id"])
    assert _table(out) == [("1", 1), ("2", 2), ("3", 2)]
    again = store.upsert(spark, _rows(spark, [("2", 2), ("3", 2)]), table, ["id"])
    assert _table(again) == _table(out)


def test_insert_new_keeps_existing_rows(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    store.replace(spark, _rows(spark, [("1", 1), ("2", 1)]), table)
    out = store.insert_new(spark, _rows(spark, [("2", 2), ("3", 2)]), table, ["id"])
    assert _table(out) == [("1", 1), ("2", 1), ("3", 2)]
    again = store.insert_new(spark, _rows(spark, [("2", 2), ("3", 2)]), table, ["id"])
    assert _table(again) == _table(out)


def test_null_keys_match_each_other_on_upsert(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    store.replace(spark, _rows(spark, [(None, 1), ("a", 1)]), table)
    out = store.upsert(spark, _rows(spark, [(None, 2)]), table, ["id"])
    assert _table(out) == sorted([(None, 2), ("a", 1)], key=str)


def test_uncommitted_version_is_invisible(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    store.replace(spark, _rows(spark, [("1", 1)]), table)
    # A write that stopped before its commit leaves a folder that the version log never names.
    os.makedirs(os.path.join(table, "v1", "_temporary"))
    with open(os.path.join(table, "v1", "part-00000.parquet"), "wb") as out:
        out.write(b"made-up partial file for the test")
    assert store.current_version(spark, table) == 0
    assert _table(store.read_report(spark, table)) == [("1", 1)]
    out = store.upsert(spark, _rows(spark, [("2", 2)]), table, ["id"])
    assert _table(out) == [("1", 1), ("2", 2)]
    assert store.current_version(spark, table) == 1


def test_missing_table_reads_as_none(spark, scratch_dir):
    assert store.read_report(spark, os.path.join(scratch_dir, "nothing")) is None


def test_added_columns_are_kept(spark, scratch_dir):
    wide = spark.createDataFrame([("2", 2, "x"), ("3", 3, None)], "id string, v int, note string")
    for write, want in ((store.upsert, [("1", 1, None), ("2", 2, "x"), ("3", 3, None)]), (store.insert_new, [("1", 1, None), ("2", 1, None), ("3", 3, None)])):
        table = os.path.join(scratch_dir, write.__name__)
        store.replace(spark, _rows(spark, [("1", 1), ("2", 1)]), table)
        assert sorted(map(tuple, write(spark, wide, table, ["id"]).collect())) == want
        again = write(spark, _rows(spark, [("1", 1)]), table, ["id"])
        assert sorted(map(tuple, again.collect())) == want


def test_replace_where_drops_what_the_condition_names(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    store.replace(spark, _rows(spark, [("1", 1), ("2", 2), ("3", None)]), table)
    assert _table(store.replace_where(spark, _rows(spark, [("4", 9)]), table, F.col("v") > 1)) == [("1", 1), ("3", None), ("4", 9)]
    assert _table(store.replace_where(spark, _rows(spark, []), table, F.col("v") == 9)) == [("1", 1), ("3", None)]


def test_existing_table_on_another_default_file_system(spark, scratch_dir):
    """A path without a scheme belongs to the cluster's default file system, not to the local disk."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    before = hadoop.get("fs.defaultFS")
    mounts = {f"fs.viewfs.mounttable.x.link.{m}": f"file://{t}" for m, t in (("/reports", scratch_dir), ("/tmp", "/tmp"))}
    for key, value in {**mounts, "fs.defaultFS": "viewfs://x/"}.items():
        hadoop.set(key, value)
    try:
        store.replace(spark, _rows(spark, [("1", 1), ("2", 2)]), "/reports/t")
        assert _table(store.upsert(spark, _rows(spark, [("3", 3)]), "/reports/t", ["id"])) == [("1", 1), ("2", 2), ("3", 3)]
        assert os.path.isdir(os.path.join(scratch_dir, "t", "v1"))
    finally:
        hadoop.set("fs.defaultFS", before)
