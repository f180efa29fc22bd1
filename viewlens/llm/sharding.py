"""A two-pass external shuffle that deals records to equally large shards in random order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.sources.staging import new_folder

OVERHEAD = 16


def shuffled(
    df: DataFrame,
    shards: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    bucket_bytes: int = 32 << 20,
    path: str | None = None,
) -> DataFrame:
    """All rows of `df` in a random order that `seed` fixes, cut into `shards` shards whose counts differ by one at most.

    The first pass scatters rows by a seeded hash of id and text into buckets of about `bucket_bytes`. The second
    puts the rows of each bucket in a fixed order, applies a Fisher-Yates shuffle seeded for that bucket, and
    writes them to `path`, a new folder in the shared folder by default. The buckets one after another are the
    random order; each shard is a stretch of it.

    Returns the written rows with `shard` and `slot` (from 0 in each shard); columns of these names in `df` are
    replaced. The order of the input, its partitions and repeated attempts of a task don't change the result.
    Rows with null ids or texts are dealt like others. Rows that are equal in id and text share a bucket.
    """
    rows = df.drop("shard", "slot", "_bucket", "_place")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + OVERHEAD
    total = df.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    scattered = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), id_col, text_col), F.lit(buckets)))
    scattered = scattered.withColumn("_place", F.xxhash64(id_col, text_col))

    def fisher_yates(group: pa.Table) -> pa.Table:
        fixed = pc.sort_indices(group["_place"]).to_numpy()
        order = np.random.default_rng([seed, group["_bucket"][0].as_py()]).permutation(fixed)
        return group.take(order).set_column(group.column_names.index("_place"), "_place", pa.array(np.arange(len(group))))

    path = path or new_folder(df.sparkSession, "shards")
    scattered.groupBy("_bucket").applyInArrow(fisher_yates, scattered.schema).write.parquet(path)
    written = df.sparkSession.read.schema(scattered.schema).parquet(path)

    counts = written.groupBy("_bucket").agg(F.count("*").alias("_count"))
    first = F.coalesce(F.sum("_count").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    n = F.sum("_count").over(Window.partitionBy())
    # One row per bucket, so `bucket_bytes` bounds the size.
    offsets = counts.select("_bucket", first.alias("_first"), n.alias("_n"))
    placed = written.join(F.broadcast(offsets), "_bucket").withColumn("_at", F.col("_first") + F.col("_place"))
    shard = F.expr(f"((_at + 1) * {shards} - 1) div _n")
    slot = F.expr(f"_at - (shard * _n) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", slot).select(*rows.columns, "shard", "slot")
