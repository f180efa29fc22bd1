"""Benchmark passages in documents: an exact containment join over windows of words, filtered by each window's rarest word."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of digits, letters and non-ASCII characters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_OF_EITHER_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column | str) -> Column:
    """The words of a text, A-Z in lower case; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, GAPS), "")


def windows_of(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Each different run of `width` words, or whole shorter item, as (words, items): the ids, as text, of the items that hold it."""
    words = items.select(F.col(id_col).cast("string").alias("item"), words_of(text_col).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - width + 1, F.lit(1)))
    return words.select("item", F.explode(F.transform(starts, lambda s: F.slice("all", s, width))).alias("words")).groupBy("words").agg(F.collect_set("item").alias("items"))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 13,
    max_broadcast: int = 500_000,
) -> DataFrame:
    """How much of each document lies in passages of `benchmark`.

    A window occurs in a document only if its rarest word does. So documents' words are joined with the rarest
    word of each window alone, by its frequency in all of `docs`; the word's place in the window then fixes
    where the window must start and end, and only there the words are compared. The windows are broadcast
    if there are at most `max_broadcast`; otherwise Spark chooses the join.

    Returns one row per row of `docs`: id, `text_hash`, `n_words`, `n_hit` (words inside any occurrence of a
    window) and `items` (ids, as sorted text, of items with occurring windows). Null and empty texts have no
    words; items without words and null item ids match nothing. Repeated rows each get the same result.
    """
    windows = windows_of(benchmark.where(F.col(item_col).isNotNull()), item_col, item_text_col, width)
    small = windows.count() <= max_broadcast
    hinted = F.broadcast if small else (lambda df: df)
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).alias("key")
    texts = docs.select(key, words_of(text_col).alias("text_words"))

    parts = windows.select("words", "items", F.posexplode("words").alias("place", "word"))
    frequency = texts.select(F.explode_outer("text_words").alias("word")).join(hinted(parts.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = parts.join(frequency, "word", "left").groupBy("words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rarest"), F.first("items").alias("items")
    )
    prefixes = rarest.where("rarest.n > 0").select("words", "items", "rarest.word", "rarest.place")

    start = F.col("at") - F.col("place")
    inside = (start >= 0) & (start + F.size("words") <= F.size("text_words"))
    same = F.when(inside, F.slice("text_words", F.greatest(start, F.lit(0)) + 1, F.size("words")) == F.col("words"))
    hits = texts.select("key", "text_words", F.posexplode_outer("text_words").alias("at", "word")).join(hinted(prefixes), "word").where(same)

    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(span["end"] - F.greatest(done["end"], span["start"]), F.lit(0))).alias("n"),
            F.greatest(done["end"], span["end"]).alias("end"),
        ),
    )
    found = (
        hits.select("key", F.struct(start.alias("start"), (start + F.size("words")).alias("end")).alias("span"), "items")
        .groupBy("key")
        .agg(F.collect_set("span").alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select("key", covered["n"].cast("long").alias("n_hit"), "items")
    )
    counted = docs.select(key, F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD_OF_EITHER_CASE)).cast("long").alias("n_words"))
    return counted.join(found, "key", "left").select(
        F.col("key.id").alias(id_col),
        F.col("key.hash").alias("text_hash"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated() -> Column:
    """Whether at least a twentieth of a document's words, and any at all, lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))
