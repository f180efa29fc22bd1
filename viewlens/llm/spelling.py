"""Spelling variants of a corpus vocabulary: words one edit apart, found through Bloom filters, and the form each stands for."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.hashing import BASE, mixed, powers
from viewlens.sources.staging import settled

# The letters of words, as one byte each: a to z, and all code points from U+00C0 to U+00FF. Capitals A to Z become small.
LETTERS = bytes([*range(0x61, 0x7B), *range(0xC0, 0x100)])
_FOLDED = bytes(code + 32 if 0x41 <= code <= 0x5A else code if code in LETTERS else 0x20 for code in range(256))
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_BACK = np.uint64(pow(BASE, -1, 1 << 64))

# A word sets four bits of one 64-bit block. With 2 to 4 words a block, under 1 % of foreign words pass.
WORDS_A_BLOCK = 4


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, one byte a code point."""
    return (text or "").encode("latin-1", "replace").translate(_FOLDED).split()


def vocabulary(df: DataFrame, *, text_col: str = "text", shortest: int = 6, least: int = 5, held: int = 1 << 20) -> DataFrame:
    """(word, n) for words of at least `shortest` letters that occur at least `least` times in all texts.

    Each task counts its own texts, and hands its counts on whenever it holds `held` words. Null texts have no words,
    and a repeated row counts as often as it occurs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            rows = [pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(rows, names=["word", "n"])

        for rows in batches:
            for text in rows.column(0):
                counts.update([word for word in words_of(text.as_py()) if len(word) >= shortest])
                if len(counts) >= held:
                    yield counted()
        yield counted()

    found = df.select(text_col).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def grouped_by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the positions of its words in the list, and their letters as a matrix."""
    codes = [word.encode("latin-1") for word in words]
    lengths = np.fromiter(map(len, codes), np.int64, len(codes))
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        step = max(1, (1 << 20) // length)
        for start in range(0, len(rows), step):
            some = rows[start : start + step]
            yield some, np.frombuffer(b"".join(codes[i] for i in some.tolist()), np.uint8).reshape(len(some), length)


def edits(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, row, key) of the words that arise when one letter is deleted, or replaced by one with a smaller code.

    An insertion is a deletion seen from the other word, and so is a larger letter a smaller one. So each pair of
    near words is met exactly once.
    """
    length = letters.shape[1]
    power = powers(length)[0]
    parts = _VALUES[letters] * power
    whole = parts.sum(axis=1, dtype=np.uint64)
    fresh = np.ones(letters.shape, bool)
    fresh[:, 1:] = letters[:, 1:] != letters[:, :-1]
    row, at = np.nonzero(fresh)
    before = np.cumsum(parts, axis=1, dtype=np.uint64)
    yield length - 1, row, mixed(before[row, at] - parts[row, at] + (whole[row] - before[row, at]) * _BACK)
    for letter in LETTERS:
        row, at = np.nonzero(letters > letter)
        if len(row):
            yield length, row, mixed(whole[row] - parts[row, at] + _VALUES[letter] * power[at])


def with_keys(words: DataFrame) -> DataFrame:
    """The words with `length` and `key`, the 64-bit hash that `edits` gives for them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lengths, keys = np.zeros(rows.num_rows, np.int32), np.zeros(rows.num_rows, np.uint64)
            for at, letters in grouped_by_length(rows.column(0).to_pylist()):
                lengths[at] = letters.shape[1]
                keys[at] = mixed((_VALUES[letters] * powers(letters.shape[1])[0]).sum(axis=1, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(lengths), pa.array(keys.view(np.int64))], names=["word", "n", "length", "key"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, length int, key long")


def probed(words: DataFrame, filters, part: int, parts: int) -> DataFrame:
    """(key, near, near_n) for every edit of a word that passes the filter of its length. Only edits of one `part` count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = filters.value
        for rows in batches:
            for at, letters in grouped_by_length(rows.column(0).to_pylist()):
                for length, row, key in edits(letters):
                    if length not in blocks:
                        continue
                    if parts > 1:
                        mine = key.view(np.int64) % parts == part
                        row, key = row[mine], key[mine]
                    bits = np.bitwise_or.reduce([np.uint64(1) << (key >> np.uint64(shift) & np.uint64(63)) for shift in (8, 14, 20, 26)])
                    passed = blocks[length][key >> np.uint64(32) & np.uint64(len(blocks[length]) - 1)] & bits == bits
                    source = pa.array(at[row[passed]])
                    if len(source):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(key[passed].view(np.int64)), rows.column(0).take(source), rows.column(1).take(source)], names=["key", "near", "near_n"]
                        )

    return words.select("word", "n").mapInArrow(run, "key long, near string, near_n long")


def near_words(words: DataFrame, max_filter_bytes: int = 32 << 20) -> DataFrame:
    """(word, n, near, near_n): every pair of words that differ by one inserted, deleted or replaced letter, seen from both.

    Edits of each word are looked up in a Bloom filter per word length. What passes is joined with the
    vocabulary by hash and compared, so false positives go and nothing is lost. A filter larger than
    `max_filter_bytes` is broadcast in parts, one after the other, by key.
    """
    spark = words.sparkSession
    words = settled(with_keys(words))
    counted = [(r["length"], r["count"]) for r in words.groupBy("length").count().collect()]
    parts = max(1, math.ceil(8 * sum(n for _, n in counted) / WORDS_A_BLOCK / max_filter_bytes))
    sizes = {length: 1 << (n // (WORDS_A_BLOCK * parts)).bit_length() for length, n in counted}
    bit = lambda shift: F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {shift}) & 63 as int))")
    marked = words.join(F.broadcast(spark.createDataFrame(list(sizes.items()), "length int, blocks long")), "length").select(
        "length",
        F.pmod("key", F.lit(parts)).alias("part"),
        F.shiftrightunsigned("key", 32).bitwiseAND(F.col("blocks") - 1).alias("block"),
        reduce(lambda a, b: a.bitwiseOR(b), map(bit, (8, 14, 20, 26))).alias("bits"),
    )
    found = []
    for part in range(parts):
        filters = {length: np.zeros(size, np.uint64) for length, size in sizes.items()}
        set_bits = marked.where(F.col("part") == part).groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
        lengths, at, bits = (set_bits.column(c).to_numpy() for c in ("length", "block", "bits"))
        for length in np.unique(lengths).tolist():
            filters[length][at[lengths == length]] = bits[lengths == length].view(np.uint64)
        shared = spark.sparkContext.broadcast(filters)
        found.append(settled(probed(words, shared, part, parts)))
        shared.unpersist()
    pairs = reduce(DataFrame.union, found).join(words, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def forms(words: DataFrame, ratio: int = 5, max_filter_bytes: int = 32 << 20) -> DataFrame:
    """For every word of a vocabulary (word, n), the word it is most likely a variant of.

    Two words are near if they differ by one inserted, deleted or replaced letter. `form` is the near word with
    the largest n (ties: the smallest in code-point order), provided it occurs at least `ratio` times as often, and
    `form_n` its count; both are null otherwise. `root` follows forms to the last, and is the word itself without
    one. `n_near` counts near words.

    Every form is `ratio` times as frequent as its variant, so chains are short, and a few joins that each
    double the steps taken reach the end of all of them. An empty vocabulary gives an empty table.
    """
    words = settled(words.select("word", "n"))
    best = near_words(words, max_filter_bytes).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.rarity")).alias("form_n"))
    enough = F.col("form_n") >= ratio * F.col("n")
    joined = settled(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("form")).alias("form"), F.when(enough, F.col("form_n")).alias("form_n")
        )
    )
    steps = settled(joined.where("form is not null").select("word", F.col("form").alias("root")))
    most, least = words.agg(F.max("n"), F.min("n")).first()
    longest = math.log(most / least, ratio) if most else 0
    for _ in range(math.ceil(math.log2(max(1, longest)))):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = settled(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return joined.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
