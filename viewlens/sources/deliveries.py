"""Load a provider's raw deliveries into typed tables.

A delivery folder holds ``subscriptions`` (text lines ``userID;package``), ``metadata`` and ``guide`` (JSON documents, one a line,
whose key is ``_id``) and ``views`` (one folder of Parquet files per month, named yyyy-MM). Every source is read with its declared schema.
Lines that don't fit it go to the table ``rejected`` as they are. Each run replaces the tables, so none holds a record twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from viewlens.sources import ingest, schemas, store
from viewlens.sources.tables import use_utc

# How documents write times: to the microsecond, with their zone.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# The table behind each source of documents.
DOCUMENTS = {"metadata": "content_metadata", "guide": "epg_programs"}


def subscription_lines(lines: DataFrame) -> DataFrame:
    """``value`` with its (userID, package) in ``record``: the text before and after the first semicolon, blanks kept. NULL without one."""
    at = F.instr("value", ";")
    parts = F.struct(F.expr("substring(value, 1, instr(value, ';') - 1)").alias("userID"), F.expr("substring(value, instr(value, ';') + 1)").alias("package"))
    return lines.withColumn("record", F.when(at > 0, parts))


def document_lines(lines: DataFrame, table: str) -> DataFrame:
    """``value`` with its document in ``record``, typed as the table is. NULL if it isn't one, has a wrong type or lacks its ``_id``."""
    declared = schemas.BY_NAME[table]
    written = StructType([StructField("_id", StringType()), *declared.fields[1:], StructField("_broken", StringType())])
    parsed = F.from_json("value", written, {"columnNameOfCorruptRecord": "_broken", "timestampFormat": TIME_FORMAT})
    fields = [F.col("_parsed")["_id" if at == 0 else f.name].alias(f.name) for at, f in enumerate(declared.fields)]
    whole = F.col("_parsed._broken").isNull() & F.col("_parsed._id").isNotNull()
    return lines.withColumn("_parsed", parsed).withColumn("record", F.when(whole, F.struct(*fields))).drop("_parsed")


def monthly_views(spark: SparkSession, folder: str) -> DataFrame:
    """The views of all monthly folders, with their ``month``."""
    views = spark.read.schema(schemas.INTERACTIONS).parquet(f"{folder}/*")
    return views.withColumn("month", F.regexp_extract("_metadata.file_path", r"/(\d{4}-\d{2})/[^/]+$", 1))


def load(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the typed tables of a delivery under ``target``; returns (source, part, records, keys) as loaded."""
    use_utc(spark)
    lines = {source: spark.read.text(f"{folder}/{source}") for source in ("subscriptions", *DOCUMENTS)}
    parsed = {"subscriptions": subscription_lines(lines["subscriptions"])} | {s: document_lines(lines[s], t) for s, t in DOCUMENTS.items()}
    rejected = [rows.where("record is null").select(F.lit(source).alias("source"), F.col("value").alias("line")) for source, rows in parsed.items()]
    store.replace(spark, reduce(DataFrame.unionByName, rejected), f"{target}/rejected")
    loaded = []
    for source, rows in parsed.items():
        table = store.replace(spark, rows.where("record is not null").select("record.*"), f"{target}/{DOCUMENTS.get(source, source)}")
        loaded.append(table.select(F.lit(source).alias("source"), F.lit("all").alias("part"), F.col(table.columns[0]).alias("key")))
    path = f"{target}/interactions"
    ingest.write_months(monthly_views(spark, f"{folder}/views"), path, replaced="static")
    views = ingest.read_months(spark, path)
    loaded.append(views.select(F.lit("views").alias("source"), F.col("month").alias("part"), F.col("userID").alias("key")))
    return reduce(DataFrame.unionByName, loaded).groupBy("source", "part").agg(F.count("*").alias("records"), F.count_distinct("key").alias("keys"))
