"""Patterns in what people watch: paths through titles, titles that share viewers, and titles that are meant to be the same."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.periods import rows_between
from viewlens.operators import paths
from viewlens.sources import tables
from viewlens.sources.staging import settled

BOUNDS = (defaults.DATASET_START, defaults.DATASET_END)
MICROS = 1_000_000


def viewing_paths(spark: SparkSession, root: str, pause_hours: float = 3, least_share: float = 0.0002, bounds=BOUNDS) -> DataFrame:
    """Paths of two or more titles that viewers watch in this order in one sitting, and how many viewers do so.

    Other views may lie between. A path counts if at least ``least_share`` of all viewers, and no fewer than two, follow it.
    """
    views = rows_between(tables.interactions(spark, root), *bounds).where(F.col("userID").isNotNull())
    start = F.unix_micros("firstEvent")
    end = start + F.greatest(F.coalesce("duration", F.lit(0)), F.lit(0)) * MICROS
    spans = views.select("userID", "title", start.alias("start"), end.alias("end"))
    viewers = views.select("userID").distinct().count()
    return paths.frequent_paths(paths.shared_sittings(spans, int(pause_hours * 3600 * MICROS)), max(2, least_share * viewers))


def _pieces(titles: DataFrame, bound: Decimal) -> DataFrame:
    """Catalogue titles cut into one piece more than they may have edits, so that one piece stays whole in any match."""
    # No match is longer than this.
    longest = F.floor(F.col("length") / (1 - bound))
    count = F.floor(longest * F.lit(bound)).cast("int") + 1
    cut = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(F.floor(i * F.col("length") / count).alias("a"), F.floor((i + 1) * F.col("length") / count).alias("b")))
    return titles.withColumn("piece", F.explode(F.transform(cut, lambda c: F.substring("text", (c["a"] + 1).cast("int"), (c["b"] - c["a"]).cast("int")))))


def catalogue_title_matches(spark: SparkSession, root: str, bound: float = 0.2) -> DataFrame:
    """For every watched title that the catalogue lacks: its views, and the catalogue title fewest edits away, if any.

    Titles are compared in lower case without outer spaces. At most ``bound`` times the length of the longer one may be edited.
    Titles meet on pieces of the catalogue titles, of which one survives any allowed number of edits; only such pairs are measured.
    """
    if not 0 <= bound < 1:
        raise ValueError("bound must be at least 0 and less than 1")
    share = Decimal(str(bound))
    catalogue = tables.titles(spark, root).select("inventoryID", F.col("title").alias("match_title"))
    watched = tables.interactions(spark, root).where(F.col("title").isNotNull()).groupBy("title").agg(F.count("*").alias("views"))
    unknown = settled(watched.join(catalogue, F.col("title") == F.col("match_title"), "left_anti"))
    text = lambda column: F.lower(F.trim(column))
    known = _pieces(catalogue.withColumn("text", text("match_title")).withColumn("length", F.length("text")), share)
    sizes = [r[0] for r in known.select(F.length("piece")).distinct().collect()]
    asked = unknown.select("title", text("title").alias("own"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("own"), F.lit(1)))
    substrings = F.flatten(F.transform(starts, lambda i: F.transform(F.lit(sizes).cast("array<int>"), lambda n: F.substring("own", i, n))))
    allowed = F.greatest(F.length("own"), "length") * F.lit(share)
    pairs = asked.withColumn("piece", F.explode(F.array_distinct(substrings))).join(known, "piece").where(F.abs(F.length("own") - F.col("length")) <= allowed)
    pairs = pairs.select("title", "own", "text", "match_title", "inventoryID", "length").distinct()
    near = pairs.withColumn("distance", F.levenshtein("own", "text")).where(F.col("distance") <= allowed)
    best = near.groupBy("title").agg(F.min(F.struct("distance", "match_title", "inventoryID")).alias("best"))
    return unknown.join(best, "title", "left").select("title", "views", "best.match_title", "best.inventoryID", "best.distance")


def title_likeness(watched: DataFrame) -> DataFrame:
    """(a, b, likeness) of different titles that share viewers: the correlation of having watched one and the other.

    ``watched`` has distinct (userID, title). Pairs are formed within a viewer's titles, whose number the catalogue bounds.
    """
    lists = watched.groupBy("userID").agg(F.collect_set("title").alias("titles"))
    together = settled(lists.select(F.explode("titles").alias("a"), "titles").select("a", F.explode("titles").alias("b")).groupBy("a", "b").agg(F.count("*").alias("n")))
    viewers = lists.count()
    sizes = together.where("a = b")
    pairs = together.where("a <> b").join(sizes.select("a", F.col("n").alias("n_a")), "a").join(sizes.select("b", F.col("n").alias("n_b")), "b")
    spread = F.sqrt(F.col("n_a").cast("double") * (viewers - F.col("n_a")) * F.col("n_b") * (viewers - F.col("n_b")))
    return pairs.select("a", "b", F.when(spread > 0, F.round((F.col("n") * float(viewers) - F.col("n_a") * F.col("n_b")) / spread, 6)).otherwise(0.0).alias("likeness"))


def title_communities(spark: SparkSession, root: str, k: int = 5, rounds: int = 50, bounds=BOUNDS, rounds_a_check: int = 5) -> DataFrame:
    """Catalogue titles in communities that share viewers, by label propagation between titles that are among each other's ``k`` most alike.

    In each round, every title takes the commonest community among its neighbours and itself. Whether anything still changes is checked,
    and lineage cut, every few rounds: once nothing changes, more rounds change nothing either.
    """
    titles = tables.titles(spark, root).select("title").distinct()
    views = rows_between(tables.interactions(spark, root), *bounds).where(F.col("userID").isNotNull())
    likeness = title_likeness(views.join(titles, "title", "left_semi").select("userID", "title").distinct())
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("likeness"), "b"))
    chosen = likeness.where("likeness > 0").withColumn("rank", rank).where(F.col("rank") <= k).select("a", "b")
    mutual = chosen.join(chosen.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"])
    links = settled(mutual.union(titles.select(F.col("title").alias("a"), F.col("title").alias("b"))))
    names = settled(titles.withColumn("community", F.col("title")))
    for start in range(0, rounds, rounds_a_check):
        before = names
        for _ in range(min(rounds_a_check, rounds - start)):
            votes = links.join(names, links["b"] == names["title"]).groupBy("a", "community").agg(F.count("*").alias("n"))
            names = votes.groupBy(F.col("a").alias("title")).agg(F.min(F.struct((-F.col("n")).alias("rarity"), "community")).alias("best")).select("title", "best.community")
        names = settled(names)
        if names.exceptAll(before).isEmpty():
            break
    return names.withColumn("members", F.count("*").over(Window.partitionBy("community")))
