"""Toxicity scores from two class-conditional Kneser-Ney word models that share their backoff counts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.hashing import BASE, mixed, word_hashes
from viewlens.sources.staging import settled

# Chance, before any count is seen, that the classes differ in how often they use a word, and in what follows a word.
WORD_TELLS = 1e-3
PAIR_TELLS = 1e-4
# How closely the classes agree on other words, as a number of documents: languages and topics are never dealt quite evenly.
AGREEMENT = 30.0
# Evidence per word that is as good as none.
NEGLIGIBLE = 1e-3
# Word pairs that a task hashes at a time, those that it gathers before it drops repeats, and distinct ones that it holds before it passes them on.
HASHED_PAIRS = 400_000
GATHERED_PAIRS = 2_000_000
HELD_PAIRS = 3_000_000
# Word pairs are dealt by hash into this many slices, so none grows with a frequent word. Within its slice, a pair takes PAIR_BYTES.
SLICES = 1024
PAIR_BYTES = 6
# Words that no labelled text has count only in total. They are counted in this many groups, by hash.
OTHERS = 64

_IS_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def words_of(text: str | None) -> np.ndarray:
    """The hash of each word of a text, case ignored."""
    return word_hashes((text or "").lower().encode("utf-8", "replace"), _IS_WORD)


def pair_hashes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(BASE) + mixed(words + np.uint64(1)))


def places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands in the sorted array `known`; -1 if it doesn't."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


@dataclass
class ToxicityModel:
    """Log-likelihood ratios, toxic to ordinary, of words and of words after a given one; both sorted by hash.

    The last ratio of each array is that of words and pairs which no labelled text has.
    """

    words: np.ndarray
    word_ratios: np.ndarray
    pairs: np.ndarray
    pair_ratios: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, text: str | None) -> float:
        """How much likelier the toxic model finds a text than the ordinary one, per word, on a log scale; NaN without words."""
        words = words_of(text)
        if not len(words):
            return float("nan")
        at = places(self.pairs, pair_hashes(np.append(np.uint64(0), words[:-1]), words))
        ratios = np.where(at >= 0, self.pair_ratios[at], self.word_ratios[places(self.words, words)])
        return float(np.arcsinh(ratios.mean(dtype=float) / NEGLIGIBLE))

    def score(self, text: Column) -> Column:
        """Probability, from 0 to 1, that a text is toxic. Texts without words get 0."""
        model = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            own = model.value
            for texts in batches:
                margins = np.array([own.margin(t) for t in texts], float)
                yield pd.Series(np.where(np.isnan(margins), 0.0, 1 / (1 + np.exp(-np.clip(own.slope * np.nan_to_num(margins) + own.shift, -30, 30)))))

        return scored(text)


def distinct(numbers: list[np.ndarray]) -> np.ndarray:
    """The different numbers of some arrays, sorted."""
    rows = np.concatenate(numbers)
    rows.sort()
    return rows[np.append(True, rows[1:] != rows[:-1])[: len(rows)]]


def backoff_counts(docs: DataFrame, text_col: str, words: np.ndarray) -> tuple[np.ndarray, int]:
    """How many different words each of `words` (sorted hashes) follows in all texts, and the number of different word pairs.

    Every pair of every text counts. It travels as its slice and PAIR_BYTES that hold the word's place and a hash of the pair.
    """
    known = docs.sparkSession.sparkContext.broadcast(words)
    size = len(words) + OTHERS
    wide = 8 * PAIR_BYTES
    bits = wide - size.bit_length()

    def numbers(texts: list[np.ndarray]) -> np.ndarray:
        pairs = np.concatenate([pair_hashes(found[:-1], found[1:]) for found in texts])
        at = places(known.value, np.concatenate([found[1:] for found in texts]))
        at = np.where(at < 0, len(words) + (pairs % np.uint64(OTHERS)).astype(np.int64), at)
        hashes = (pairs // np.uint64(OTHERS)).astype(np.int64)
        return (hashes % SLICES) << wide | at << bits | (hashes // SLICES) & ((1 << bits) - 1)

    def batch(held: np.ndarray) -> pa.RecordBatch:
        """One row a slice. Bytes of one rank stand together, as the upper ones hardly differ and compress well."""
        edges = np.searchsorted(held, np.arange(SLICES + 1) << wide)
        filled = np.flatnonzero(np.diff(edges))
        octets = held.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES]
        rows = [octets[edges[i] : edges[i + 1]].T.tobytes() for i in filled]
        return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(rows, pa.binary())], names=["slice", "pairs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.int64)
        gathered, texts, n = [], [], 0
        for rows in batches:
            for text in rows.column(0):
                texts.append(words_of(text.as_py()))
                n += len(texts[-1])
                if n < HASHED_PAIRS:
                    continue
                gathered.append(numbers(texts))
                texts, n = [], 0
                if sum(map(len, gathered)) >= GATHERED_PAIRS:
                    held = distinct([held, *gathered])
                    gathered = []
                if len(held) >= HELD_PAIRS:
                    yield batch(held)
                    held = held[:0]
        if texts:
            gathered.append(numbers(texts))
        yield batch(distinct([held, *gathered]))

    def counted(rows: pa.Table) -> pa.Table:
        found = []
        for row in rows["pairs"]:
            octets = np.frombuffer(row.as_py(), np.uint8).reshape(PAIR_BYTES, -1)
            whole = np.zeros((octets.shape[1], 8), np.uint8)
            whole[:, :PAIR_BYTES] = octets.T
            found.append(whole.view("<i8").ravel())
        at, n = np.unique(distinct(found) >> bits, return_counts=True)
        return pa.table({"at": pa.array(at, pa.int32()), "n": pa.array(n, pa.int64())})

    slices = docs.select(text_col).mapInArrow(run, "slice int, pairs binary").groupBy("slice").applyInArrow(counted, "at int, n long")
    found = slices.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size)
    counts[found["at"].to_numpy()] = found["n"].to_numpy()
    return counts[: len(words)], int(counts.sum())


def class_counts(sample: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """For each class and word pair: how many different words precede it (n), how many texts have it, and in how many it brings the word first.

    As usual in Kneser-Ney models, copies of a passage don't raise n.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for label, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                words = words_of(text.as_py())
                padded = np.append(np.zeros(2, np.uint64), words)
                earlier, before = padded[: len(words)], padded[1 : len(words) + 1]
                pair_first, word_first = np.zeros((2, len(words)), np.int64)
                pair_first[np.unique(pair_hashes(before, words), return_index=True)[1]] = 1
                word_first[np.unique(words, return_index=True)[1]] = 1
                columns = [np.full(len(words), label, np.int64), *(x.view(np.int64) for x in (before, words, earlier)), pair_first, word_first]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["label", "before", "word", "earlier", "texts", "word_texts"])

    runs = sample.select(label_col, text_col).mapInArrow(run, "label long, before long, word long, earlier long, texts long, word_texts long")
    sums = [F.sum(c).alias(c) for c in ("texts", "word_texts")]
    small = [F.sum(c).cast("int").alias(c) for c in ("texts", "word_texts")]
    return runs.groupBy("label", "before", "word", "earlier").agg(*sums).groupBy("label", "before", "word").agg(F.count("*").cast("int").alias("n"), *small)


def discount(counts: np.ndarray) -> float:
    """The absolute discount, below 1, that the numbers of counts of one and of two suggest."""
    once, twice = int((counts == 1).sum()), int((counts == 2).sum())
    return once / (once + 2 * twice) if once and twice else 0.5


def log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - sum(np.log(x + i) for i in range(8))


def tells(texts: np.ndarray, share: np.ndarray | float, chance: float) -> np.ndarray:
    """The probability that classes differ in a word, given how many texts of each have it.

    If they don't, the toxic class has about `share` of these texts; if they do, any share is as likely. `chance` is
    the probability before counting.
    """

    def log_beta(a, b):
        return log_gamma(a) + log_gamma(b) - log_gamma(a + b)

    ordinary, toxic = texts
    a, b = AGREEMENT * np.asarray(share), AGREEMENT * (1 - np.asarray(share))
    alike = log_beta(toxic + a, ordinary + b) - log_beta(a, b)
    return 1 / (1 + np.exp(np.clip(alike - log_beta(toxic + 1.0, ordinary + 1.0), -50, 50)) * (1 - chance) / chance)


def smoothed(counts: pa.Table, docs: DataFrame, text_col: str) -> ToxicityModel:
    """Kneser-Ney smoothing: pairs back off to the class's words, and these to the counts of all texts in `docs`.

    Few labelled texts make most words look likelier in one class by mere chance, and languages and topics shift others.
    So each log ratio is weighted with the probability that the classes really differ there. What reaches the driver
    is bounded by the size of the labelled sample.
    """
    label, n, texts, word_texts = (counts[c].to_numpy().astype(np.int32) for c in ("label", "n", "texts", "word_texts"))
    before, word = (counts[c].to_numpy().view(np.uint64) for c in ("before", "word"))
    # The driver holds these rows, so places take 32 bits, and what is no longer needed goes at once.
    del counts

    def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        different, at = np.unique(keys, return_inverse=True)
        return different, at.astype(np.int32)

    words, at_word = numbered(word)
    contexts, at_context = numbered(before)
    pairs, at_pair = numbered(pair_hashes(before, word))
    del before, word
    shared, total = backoff_counts(docs, text_col, words)

    def summed(at: np.ndarray, size: int, values: np.ndarray | None = None) -> np.ndarray:
        return np.stack([np.bincount(at[label == c], None if values is None else values[label == c], size) for c in (0, 1)]).astype(float)

    def kneser_ney(seen: np.ndarray, less: np.ndarray, whole: np.ndarray, kinds: np.ndarray, lower: np.ndarray) -> np.ndarray:
        return np.where(whole > 0, (np.maximum(seen - less, 0) + less * kinds * lower) / np.maximum(whole, 1), lower)

    followed = summed(at_word, len(words))
    discounts = lambda seen: np.array([[discount(s)] for s in seen])
    likely = kneser_ney(followed, discounts(followed), followed.sum(axis=1, keepdims=True), (followed > 0).sum(axis=1, keepdims=True), (shared + 0.5) / (total + 0.5 * len(words) + 0.5))
    having = summed(at_word, len(words), word_texts)
    share = (having[1].sum() + 0.5) / (having.sum() + 1)
    word_ratios = tells(having, share, WORD_TELLS) * np.log(likely[1] / likely[0])

    of, after = np.zeros((2, len(pairs)), np.int32)
    of[at_pair], after[at_pair] = at_word, at_context
    whole, kinds = summed(at_context, len(contexts), n), summed(at_context, len(contexts))
    seen, seen_texts = (summed(at_pair, len(pairs), x).astype(np.int32) for x in (n, texts))
    less = discounts(seen)
    expected = (having[1] + AGREEMENT * share) / (having.sum(axis=0) + AGREEMENT)
    pair_ratios = np.empty(len(pairs), np.float32)
    # In slices, since each step makes several copies.
    for start in range(0, len(pairs), 1 << 17):
        some = slice(start, start + (1 << 17))
        after_one = kneser_ney(seen[:, some], less, whole[:, after[some]], kinds[:, after[some]], likely[:, of[some]])
        weight = tells(seen_texts[:, some], expected[of[some]], PAIR_TELLS)
        pair_ratios[some] = weight * np.log(after_one[1] / after_one[0]) + (1 - weight) * word_ratios[of[some]]
    return ToxicityModel(words, np.append(word_ratios, 0).astype(np.float32), pairs, np.append(pair_ratios, np.float32(0)))


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that fit the chance of y = 1, by Newton's method with a small penalty on the slope."""
    scale = max(float(np.std(x)), 1e-6) if len(x) else 1.0
    rows = np.column_stack([x / scale, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - y) + [1e-2 * weights[0], 1e-3 * weights[1]]
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.diag([1e-2, 1e-3])
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = 6000,
) -> ToxicityModel:
    """Learn the models from `labels` (id and 0 or 1) and the texts of `docs`.

    The class counts come from at most `max_labelled` labelled rows, chosen by a hash of their id; a quarter
    of these only calibrates the scores. The shared backoff counts cover every text. Rows whose id or label is
    null teach nothing. Without labels of both classes the scores don't tell classes apart.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_labelled)
    )
    sample = settled(
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(chosen), "_id")
        .select("_label", "_text", (F.pmod(F.xxhash64("_id", F.lit("calibrate")), F.lit(4)) == 0).alias("_calibrate"))
    )
    taught = sample.where("not _calibrate").dropDuplicates(["_label", "_text"])
    model = smoothed(class_counts(taught, "_text", "_label").toArrow(), docs, text_col)

    @F.pandas_udf("double")
    def margin(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.margin(t) for t in texts], dtype=float)

    shared = docs.sparkSession.sparkContext.broadcast(model)
    held = sample.where("_calibrate").select("_label", margin("_text").alias("margin")).where("margin is not null and not isnan(margin)").toArrow()
    model.slope, model.shift = logistic(held["margin"].to_numpy(), held["_label"].to_numpy())
    return model
