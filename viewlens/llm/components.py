"""Connected components of a graph that is given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.sources.staging import settled


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest one around each node: the larger neighbours (`large`), or the smaller ones and the node."""
    if large:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = around.join(least, "a")
    if large:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b) that isn't the smallest of its component; root is the smallest.

    Alternates large and small stars until nothing changes. Edges never outnumber those of the start by more
    than a constant, and only their count and checksum reach the driver.
    """
    edges = settled(edges.where("a != b").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now[0] == 0 or now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        edges = settled(_stars(_stars(edges, large=True), large=False))
