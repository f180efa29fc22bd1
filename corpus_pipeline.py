"""From raw documents to packed training windows, in stages that each read what the one before has written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm import decontamination, packing, secrets, simhash, toxicity
from viewlens.llm.jobs import TOXIC, added_tokens, held_out, rank_file, table
from viewlens.sources.staging import new_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, trained on the labels, don't reject. Texts without words stay."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(model.score(F.col("text")) < TOXIC)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the first in the order of the table.

    Row numbers depend on how Spark splits the files, which may differ from one read to the next. So they are saved.
    Texts that are null, empty or blank are copies of each other.
    """
    path = new_folder(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_groups(rows.select("row", "doc.text"), id_col="row")
    return rows.join(groups.where("row = component_id").select("row"), "row").select("doc.*")


def with_findings(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join `docs`, as `doc`, with what an operator found in each, as `found`. Id and text tell documents apart, as ids may be null or repeated."""
    same = F.col("doc.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64("doc.text") == F.col("found.text_hash"))
    return docs.alias("doc").join(found.alias("found"), same, how)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items. Null and empty texts stay."""
    found = decontamination.contamination(docs, table(spark, sf_dir, "benchmark")).where(decontamination.contaminated())
    return with_findings(docs, found.select("doc_id", "text_hash"), "left_anti")


def without_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets that few sources hold replaced by a mark; examples that many sources copied stay."""
    found = secrets.scan(docs).where(F.size("live") > 0).dropDuplicates(["doc_id", "text_hash"])
    live = F.col("found.live")
    text = F.when(live.isNotNull(), secrets.redacted("doc.text", live)).otherwise(F.col("doc.text"))
    length = F.when(live.isNotNull(), F.length(text)).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    changed = {"text": text, "n_chars": length}
    joined = with_findings(docs, found.select("doc_id", "text_hash", "live"), "left")
    return joined.select([changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in windows of 1024."""
    return packing.pack(docs, rank_file(), added=added_tokens())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("secrets", without_live_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `<sf_dir>/documents.parquet`. Each writes a table in the shared folder, which the next one reads.

    Rows with nulls and repeated rows pass through like others, extra columns of any name are kept up to the last stage,
    and an empty table gives no windows.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
