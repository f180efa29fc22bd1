"""Jobs over a corpus folder, one per operator. Each reads `<root>/documents.parquet` and what else it names."""

from __future__ import annotations

import json
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm import best_fit, decontamination, packing, quality, secrets, sharding, simhash, spelling, substrings, syncmers, toxicity, whitening
from viewlens.sources.staging import settled


# Texts that score at least this count as toxic.
TOXIC = 0.7
# Rows that go to Python at a time, unless the session says otherwise. Texts are long, and each task holds several copies of a batch.
TEXTS_AT_ONCE = 1000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(batch, None) is None:
        spark.conf.set(batch, TEXTS_AT_ONCE)
    return spark.read.parquet(f"{root}/{name}.parquet")


def rank_file(tokenizer_dir: str | None = None) -> bytes:
    """The byte-level tokenizer's rank file, from a folder that defaults to TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def added_tokens(tokenizer_dir: str | None = None) -> dict[str, int]:
    """The ids of the tokens that the same tokenizer has besides its ranks."""
    written = json.loads(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8"))
    return {token["content"]: token["id"] for token in written["added_tokens"]}


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document cut into pieces and packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(table(spark, root, "documents"), rank_file(tokenizer_dir), added=added_tokens(tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out() -> Column:
    """Whether the labels of a document are kept from learning: a third of the ids, by checksum."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score. Labels of held-out documents are never learned from."""
    docs = table(spark, root, "documents")
    model = toxicity.fit(docs, table(spark, root, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score. Labels of held-out documents are never learned from."""
    docs = table(spark, root, "documents")
    measured = settled(docs.select("doc_id", quality.statistics_of("text").alias("statistics")))
    model = quality.fit(measured.join(table(spark, root, "labels").where(~held_out()).select("doc_id", "quality"), "doc_id"))
    scored = measured.select("doc_id", held_out().alias("held_out"), model.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash of three-word shingles, and the smallest id among its near copies (two bits at most)."""
    groups = simhash.near_groups(table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 40 shards in random order, with the size and checksum of each text as written."""
    dealt = sharding.shuffled(table(spark, root, "documents"), 40)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + sharding.OVERHEAD
    return dealt.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def secret_ownership(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document, and how many of them look live: held by few sources instead of copied widely.

    `base_sha256` covers the secrets that show in a document alone; `spans` also has bare repeats of live ones.
    """
    found = secrets.scan(table(spark, root, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != secrets.BARE)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"), F.size("live").cast("long").alias("n_live")
    )


def last_quarter_replaced(text: str, following: str) -> str:
    """`text` with its last quarter of characters replaced by as many from the start of `following`, or all it has."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, and how alike it is to that of an edited copy and that of the next document."""
    return syncmers.compared(syncmers.followed(table(spark, root, "documents")), last_quarter_replaced)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its words inside 13-word passages of benchmark items, those items, and whether it counts as contaminated."""
    found = decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words lie in passages of 35 words or more that the corpus repeats, and a checksum of the rest."""
    found = substrings.without_repeats(table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def spelling_forms(spark: SparkSession, root: str) -> DataFrame:
    """For every word of six letters or more that the corpus holds five times or more, the frequent word that it is a variant of."""
    return spelling.forms(spelling.vocabulary(table(spark, root, "documents")))


def tightly_packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document, whole where it fits, in few sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")
    pieces = best_fit.pack(table(spark, root, "documents"), tokenizer)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's coordinates along the 32 leading principal components, scaled to unit variance.

    Entries are first rounded down to steps of 1/64 and counted from -1,000,000, which makes all sums exact. Embeddings
    that are null or hold null or non-finite entries are left out. `deviation` is null where it exceeds a long,
    which takes some 10^8 embeddings.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    vectors = table(spark, root, "embeddings").where(F.col("embedding").isNotNull() & finite).select("vec_id", grid.alias("vector"))
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = whitening.identity_error(vectors, model)
    shares = F.lit((model.values / model.variance).tolist())
    rows = whitening.whitened(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
