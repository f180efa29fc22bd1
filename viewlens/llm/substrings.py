"""Removal of word sequences that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.hashing import mixed, powers, run_hashes, sliding_minimum, word_hashes
from viewlens.sources.staging import new_folder

ANCHOR = 8
FILTER_BITS = 27
BLOCK = 63

_IS_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def anchored(text: str | None, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word; for each window of `width` words its anchor, the least hash of ANCHOR words in it; and the anchor of each place that has one."""
    words = word_hashes((text or "").encode("utf-8", "replace"), _IS_WORD)
    if len(words) < width:
        return words[:0], words[:0], words[:0]
    grams = run_hashes(words, ANCHOR)
    span = width - ANCHOR + 1
    least = sliding_minimum(grams, span)
    edge = np.zeros(span - 1, np.uint64)
    chosen = ~sliding_minimum(~np.concatenate([edge, least, edge]), span) == grams
    return words, least, grams[chosen]


def repeated_anchors(docs: DataFrame, text_col: str, width: int) -> np.ndarray:
    """A bit table of fixed size in which the anchors that stand in more than one place of the corpus are marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [np.empty(0, np.uint64)] + [anchored(t.as_py(), width)[2] for t in rows.column(0)]
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))], names=["anchor", "n"])

    counted = docs.select(text_col).mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    # An anchor is the least of many hashes, so its high bits are mostly zero. Its low bits spread over the whole table.
    slot = F.col("anchor").bitwiseAND((1 << FILTER_BITS) - 1)
    marks = counted.select((slot.bitwiseAND(63)).cast("int").alias("bit"), F.shiftright(slot, 6).alias("at")).groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[marks["at"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    return table


def marked(least: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The windows whose anchor is marked in the table."""
    slots = least & np.uint64((1 << FILTER_BITS) - 1)
    return np.flatnonzero(table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))


def blocks(text: str | None, width: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows with marked anchors, in blocks that share an anchor: start and hash of each block, offsets into the windows, and these."""
    words, least, _ = anchored(text, width)
    at = marked(least, table)
    if not len(at):
        return at, words[:0], np.zeros(1, np.int64), words[:0]
    fresh = np.append(True, (np.diff(at) > 1) | (least[at[1:]] != least[at[:-1]]))
    inside = np.arange(len(at)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    first = np.flatnonzero(inside % BLOCK == 0)
    chosen = run_hashes(words, width)[at]
    names = mixed(np.add.reduceat(chosen * powers(BLOCK)[0][inside % BLOCK], first))
    return at[first], names, np.append(first, len(at)), chosen


def without_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 35) -> DataFrame:
    """Each text without the words that lie in a window of `width` words whose sequence also starts elsewhere in the corpus.

    Equal windows have equal anchors, so only windows whose anchor stands in several places are compared. The
    table that tells so has a fixed size: it may let too many windows through, never too few. Windows are
    compared by 64-bit hashes, in blocks, so that a passage copied many times is counted once per task.

    Returns one row per row of `docs`: the id, `n_words`, `n_removed` and `text`, the kept words joined by one
    space. A null text has no words. All copies of a passage go, the first included, and overlapping repeats
    within one text count. Repeated rows are copies of each other.
    """
    table = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, text_col, width))
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    kind = keyed.schema["id"].dataType.simpleString()

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for text in rows.column(0):
                _, names, offsets, chosen = blocks(text.as_py(), width, table.value)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(chosen.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), lists], names=["block", "windows"])

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i, text in enumerate(rows.column(2)):
                starts, names, _, _ = blocks(text.as_py(), width, table.value)
                same = [rows.column(c).take(pa.array(np.full(len(starts), i))) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(starts.astype(np.int32)), pa.array(names.view(np.int64))], names=["id", "key", "start", "block"])

    def texts(suspect: bool) -> DataFrame:
        """The documents with marked anchors, or the others."""

        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                found = [len(marked(anchored(text.as_py(), width)[1], table.value)) > 0 for text in rows.column(2)]
                yield rows.filter(pa.array([is_suspect == suspect for is_suspect in found], pa.bool_()))

        return keyed.mapInArrow(chosen, keyed.schema)

    # A block that stands in two places holds only repeated windows. Those of the others are looked up among all.
    distinct = keyed.select("text").mapInArrow(contents, "block long, windows array<long>").groupBy("block").agg(F.count("*").alias("n"), F.first("windows").alias("windows"))
    path = new_folder(docs.sparkSession, "windows")
    distinct.write.parquet(path)
    distinct = docs.sparkSession.read.schema(distinct.schema).parquet(path)
    repeated = distinct.select("n", F.explode("windows").alias("window")).groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    single = distinct.where("n = 1").select("block", F.posexplode("windows").alias("at", "window"))
    partly = single.join(repeated, "window", "left_semi").groupBy("block").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("repeated"))
    whole = distinct.where("n > 1").select("block", F.expr("shiftrightunsigned(-1L, 64 - size(windows))").alias("repeated"))
    places = keyed.mapInArrow(positions, f"id {kind}, key long, start int, block long").join(partly.union(whole), "block")
    places = places.groupBy(F.col("id").alias("_id"), F.col("key").alias("_key")).agg(F.collect_set(F.struct("start", "repeated")).alias("places"))

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([kept(t, p, width) for t, p in zip(texts, places)], columns=["n_words", "n_removed", "text"])

    # Only documents with marked anchors are shuffled.
    joined = texts(True).join(places, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left").select("id", "text", "places")
    others = texts(False).select("id", "text", F.lit(None).cast(joined.schema["places"].dataType).alias("places"))
    return joined.union(others).select(F.col("id").alias(id_col), cut("text", "places").alias("cut")).select(id_col, "cut.*")


def kept(text: str | None, places, width: int) -> tuple[int, int, str]:
    """Number of words, number of words removed, and the others joined by one space."""
    words = (text or "").encode("utf-8", "replace").split()
    if places is None or not len(places):
        return len(words), 0, b" ".join(words).decode()
    edges = np.zeros(len(words) + 1, np.int64)
    for place in places:
        starts = place["start"] + np.flatnonzero(np.int64(place["repeated"]) >> np.arange(BLOCK) & 1)
        edges[starts] += 1
        edges[starts + width] -= 1
    covered = np.cumsum(edges[:-1]) > 0
    return len(words), int(covered.sum()), b" ".join(w for w, gone in zip(words, covered.tolist()) if not gone).decode()
