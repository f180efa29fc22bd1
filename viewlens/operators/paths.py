"""Frequent viewing paths: titles that many viewers watch in the same order within one sitting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.sources.staging import settled

SITTING = ["userID", "sitting"]


def shared_sittings(views: DataFrame, pause: int) -> DataFrame:
    """Views (userID, title, start, end, in microseconds) with the number of their sitting, without most sittings of a single title.

    A new sitting begins where a view starts more than ``pause`` after all earlier ends. Views are parted within each
    day first, and only the parts are then joined across days, so a viewer with very many views is spread over as many tasks as days.
    A sitting that is one part with one title holds no path, so its views are left out before they are shuffled again.
    """

    def parted(rows: DataFrame, by: list[str], begin: str, name: str) -> DataFrame:
        earlier = Window.partitionBy(*by).orderBy(begin, "end")
        fresh = F.col(begin) > F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)) + pause
        return rows.withColumn("_fresh", F.coalesce(fresh, F.lit(False)).cast("int")).withColumn(name, F.sum("_fresh").over(earlier.rowsBetween(Window.unboundedPreceding, 0))).drop("_fresh")

    day = F.to_date(F.timestamp_micros("start"))
    in_days = parted(views.withColumn("day", day).repartition("userID", "day"), ["userID", "day"], "start", "part")
    parts = in_days.groupBy("userID", "day", "part").agg(
        F.min("start").alias("begin"), F.max("start").alias("last"), F.max("end").alias("end"), F.coalesce(F.min("title") < F.max("title"), F.lit(False)).alias("several")
    )
    whole = Window.partitionBy(*SITTING)
    numbers = parted(parts.drop("part"), ["userID"], "begin", "sitting").withColumn("shared", F.max("several").over(whole) | (F.count("*").over(whole) > 1))
    numbers = numbers.where("shared").select("userID", "day", "begin", "last", "sitting")
    # Parts of a day don't overlap. Compared by time, they meet the views where these lie already.
    return in_days.join(numbers, ["userID", "day"]).where(F.col("start").between(F.col("begin"), F.col("last"))).select(*SITTING, "title", "start")


def _frequent(found: DataFrame, least: float) -> DataFrame:
    """(path, viewers) for paths with at least ``least`` distinct viewers."""
    return found.select("path", "userID").distinct().groupBy("path").agg(F.count("*").alias("viewers")).where(F.col("viewers") >= least)


def _reached(found: DataFrame, starts: DataFrame) -> DataFrame:
    """The moment at which each longer path is complete: the first view of its last title after the shorter path's ``end``.

    Views and paths of a sitting and title are put in order of time, latest first, so that each path looks back on the views after it.
    """
    later = Window.partitionBy(*SITTING, "title").orderBy("_back").rangeBetween(Window.unboundedPreceding, -1)
    asked = found.withColumn("_back", -F.col("end")).drop("end")
    both = asked.unionByName(starts.select(*SITTING, "title", "start", (-F.col("start")).alias("_back")), allowMissingColumns=True)
    return both.withColumn("end", F.min("start").over(later)).where(F.col("path").isNotNull()).select(*SITTING, "path", "end")


def frequent_paths(views: DataFrame, least: float) -> DataFrame:
    """(path, viewers): every path of two or more different titles that at least ``least`` viewers followed in some sitting.

    ``views`` has userID, sitting, title and start. Paths grow by one title at a time. A path can only be frequent if it is so
    without its first and without its last title, which leaves few candidates to count. For each path and sitting, only the
    earliest moment at which it is complete is kept.
    """
    starts = settled(views.where(F.col("title").isNotNull()).distinct())
    common = _frequent(starts.withColumn("path", F.array("title")), least).select(F.col("path")[0].alias("title"))
    starts = settled(starts.join(common, "title", "left_semi"))
    titles = starts.groupBy(*SITTING, "title").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    reached = titles.select(*SITTING, F.array("title").alias("path"), F.col("first").alias("end"))
    levels = []
    while True:
        found = reached.join(titles.select(*SITTING, "title", "last"), SITTING).where((F.col("last") > F.col("end")) & ~F.array_contains("path", F.col("title")))
        found = found.select(*SITTING, "title", "end", F.concat("path", F.array("title")).alias("path"))
        if levels:
            tails = levels[-1].select(F.col("path").alias("tail"))
            found = found.join(tails, F.slice("path", 2, len(levels) + 1) == F.col("tail"), "left_semi")
        found = settled(found)
        levels.append(settled(_frequent(found, least)))
        if levels[-1].isEmpty():
            return reduce(DataFrame.unionByName, levels)
        reached = _reached(found.join(levels[-1], "path", "left_semi"), starts)
