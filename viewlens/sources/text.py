"""Readers for the raw text and document formats the service exports.

* Subscription lines ``user;package``, many per user, no header.
* The channel file: ``;``-separated lines where field 1 (0-based) is the
  channel name and field 3 the channel id; the last line for an id is current.
* Content metadata and programme-guide documents as JSON lines.
* Monthly interaction datasets, unioned by column name.

All readers apply an explicit schema; none infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from viewlens.sources import schemas
from viewlens.sources.tables import use_utc

SUBSCRIPTION_LINE = StructType([StructField("userID", StringType()), StructField("package", StringType())])

# Fields of one channel-file line, in file order.
CHANNEL_LINE = StructType(
    [
        StructField("network", StringType()),
        StructField("channelName", StringType()),
        StructField("lcn", StringType()),
        StructField("channelID", StringType()),
    ]
)


def read_subscription_lines(spark: SparkSession, path: str) -> DataFrame:
    """``user;package`` lines as (userID, package); package text is kept exactly as written."""
    return (
        spark.read.schema(SUBSCRIPTION_LINE)
        .option("sep", ";")
        .option("quote", "")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_channel_file(spark: SparkSession, path: str) -> DataFrame:
    """The channel file as the ``channels`` table, with ``line_no`` in file order from 1.

    Line numbers come from ``monotonically_increasing_id``, which grows with
    the partition index and the position inside a partition, so it follows
    file order; ``row_number`` over it turns it into 1, 2, ... on this small
    file.
    """
    lines = (
        spark.read.schema(CHANNEL_LINE)
        .option("sep", ";")
        .option("quote", "")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    numbered = lines.withColumn("line_no", F.row_number().over(Window.orderBy("_pos")).cast("bigint"))
    return numbered.select("line_no", "network", "channelName", "lcn", "channelID")


def read_documents(spark: SparkSession, path: str, name: str) -> DataFrame:
    """JSON-lines documents of ``content_metadata`` or ``epg_programs`` with the declared schema."""
    use_utc(spark)
    return spark.read.schema(schemas.BY_NAME[name]).json(path)


def union_months(spark: SparkSession, paths) -> DataFrame:
    """Several monthly interaction datasets as one frame, matched by column name."""
    use_utc(spark)
    return spark.read.schema(schemas.INTERACTIONS).parquet(*list(paths))
