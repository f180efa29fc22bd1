"""Catalogue dimensions: channel names, titles, content metadata and guide genres.

Joins carry no hints: from the sizes it finds at run time, Spark broadcasts a
small catalogue and shuffles one that has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def channel_map(channels: DataFrame) -> DataFrame:
    """One row per channelID: the name on its line with the greatest ``line_no``, as stored."""
    return channels.groupBy("channelID").agg(
        F.max_by("channelName", "line_no").alias("channelName")
    )


def with_channel_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Left-join current channel names on ``channelID``; unknown ids get NULL."""
    return df.join(names, "channelID", "left")


def epg_genre_documents(epg: DataFrame) -> DataFrame:
    """Per guide genre: documents having it (once per document) and the total document count.

    Columns: genre, documents, total_documents. Documents with a NULL or empty
    category count in the total only.
    """
    values = F.array_distinct(F.transform("category", lambda x: x["value"]))
    exploded = epg.select("programID", F.posexplode_outer(values).alias("pos", "genre"))
    per_genre = exploded.groupBy("genre").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("_firsts"),
    )
    total = F.sum("_firsts").over(Window.partitionBy())
    return per_genre.select("genre", "documents", total.alias("total_documents")).where(
        F.col("genre").isNotNull()
    )
