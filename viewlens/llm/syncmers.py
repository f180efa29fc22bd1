"""Document fingerprints from closed syncmers, compared by the anchors that two texts share in order."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.llm.hashing import mixed, run_hashes, sliding_minimum


def anchors(text: str | None, k: int = 16, s: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of each closed syncmer: a run of k characters whose least run of s characters stands at its start or end.

    Whether a run is chosen depends on nothing around it. A text of fewer than k characters is one anchor; an empty one has none.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    values = mixed(codes + np.uint64(1))
    if len(values) < k:
        return np.zeros(min(len(values), 1), np.int64), run_hashes(values, len(values)) if len(values) else values
    inner = run_hashes(values, s)
    least = sliding_minimum(inner, k - s + 1)
    at = np.flatnonzero((inner[: len(least)] == least) | (inner[k - s :] == least))
    return at, run_hashes(values, k)[at]


# Run lengths (k, s) and the text lengths that use them, from and below, in order of preference. Neighbouring ranges overlap fourfold, so that
# texts of similar length always have one kind of anchor in common.
RUNS = ((4, 2, 4, 256), (16, 6, 64, 1 << 62), (1, 1, 1, 16))
Sketch = dict[int, list[tuple[int, int]]]


def sketch(text: str | None, size: int = 48) -> Sketch:
    """For each run length k that suits the text: (hash, first position) of the `size` anchors with the least hashes, cut to 32 bits."""
    found = {}
    for k, s, least_length, below in RUNS:
        if least_length <= len(text or "") < below:
            at, hashes = anchors(text, k, s)
            least, first = np.unique(hashes >> np.uint64(32), return_index=True)
            # A text of just four characters may have no anchor of four.
            if len(at):
                found[k] = list(zip(least[:size].tolist(), at[first[:size]].tolist()))
    return found


def written(marks: Sketch) -> str:
    """A sketch as text: the run length, and hash:position in hexadecimal, comma-joined. Run lengths are parted by a semicolon."""
    return ";".join(f"{k}=" + ",".join(f"{h:08x}:{at:x}" for h, at in own) for k, own in marks.items())


def likeness(a: Sketch, b: Sketch, size: int = 48) -> float:
    """The share, from 0 to 1, of the least anchors of both texts that both have in the same order. Two empty texts have 1.

    Both texts are seen through runs of the same length. Texts of which one is over four times as long may have none in common, and then have 0.
    """
    if not a or not b:
        return float(not a and not b)
    k = next((k for k, *_ in RUNS if k in a and k in b), None)
    if k is None:
        return 0.0
    first, second = dict(a[k]), dict(b[k])
    union = sorted(first.keys() | second.keys())[:size]
    tails: list[int] = []
    for _, at in sorted((first[h], second[h]) for h in union if h in first and h in second):
        place = bisect_left(tails, at)
        tails[place : place + 1] = [at]
    return len(tails) / len(union)


def all_anchors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, position, anchor) for every closed syncmer of 16 characters, to find passages that texts share.

    A passage of 40 characters or so brings the same anchors into every text, at the same distances. Null and empty texts have none.
    """
    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, kind), T.StructField("position", T.LongType()), T.StructField("anchor", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                at, hashes = anchors(text.as_py())
                if len(at):
                    ids = batch.column(0).take(pa.array(np.full(len(at), row)))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(at.astype(np.int64)), pa.array(hashes.view(np.int64))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def followed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", partitions: int | None = None) -> DataFrame:
    """The rows of `docs` as (id, text, own), dealt so that each one's successor by id follows it in its partition.

    Ids are cut into ranges at some of their own values. The row at the start of a range is also sent, with
    `own` false, to the end of the range before; the first row of all goes to the end of the last range. So
    no window over all rows is needed. Ids must be numbers, unique and not null for the order to be defined;
    rows with a null id come first.
    """
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    low, high = docs.agg(F.min(id_col), F.max(id_col)).first()
    inner = docs.approxQuantile(id_col, [i / partitions for i in range(1, partitions)], 0.1 / partitions) if partitions > 1 else []
    kind = docs.schema[id_col].dataType

    def range_of(bounds: list) -> Column:
        edges = F.array(*[F.lit(b).cast(kind) for b in bounds]) if bounds else F.array().cast(T.ArrayType(kind))
        steps = F.array(*[F.lit(1 << i) for i in reversed(range((len(bounds) + 1).bit_length()))])
        return F.aggregate(steps, F.lit(0), lambda place, step: F.when(F.get(edges, place + step - 1) <= F.col(id_col), place + step).otherwise(place))

    # Quantiles are doubles, which may miss large ids by rounding: each range starts at the least id it really has.
    rough = sorted({min(int(b), high) for b in inner})
    starts = docs.groupBy(range_of(rough).alias("range")).agg(F.min(id_col).alias("start")).collect() if rough else []
    bounds = sorted({r.start for r in starts} - {low, None})
    count = len(bounds) + 1
    at = range_of(bounds)
    own = F.struct(at.alias("range"), F.lit(True).alias("own"))
    before = F.struct(F.pmod(at - 1, F.lit(count)).alias("range"), F.lit(False).alias("own"))
    first = F.col(id_col).isin([low, *bounds]) if low is not None else F.lit(False)
    dealt = docs.select(F.col(id_col), F.col(text_col), F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own))).alias("to"))
    return dealt.repartitionById(count, F.col("to.range")).sortWithinPartitions(F.desc("to.own"), id_col).select(id_col, text_col, "to.own")


def compared(rows: DataFrame, edit, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of the texts of `followed` rows, of edited texts, and how alike these are.

    `edit(text, next_text)` makes the edited text. Returns id, n_chars, edited_text's SHA-256, both
    fingerprints, and the likeness of the text's fingerprint to that of the edited text and of the next text.
    Null texts are empty. A row that nothing follows, as when all ids are null, has an empty successor.
    """
    import hashlib

    kind = rows.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField(id_col, kind), T.StructField("n_chars", T.LongType())]
        + [T.StructField(n, T.StringType()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [T.StructField(n, T.DoubleType()) for n in ("near_edited", "near_next")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, types = None, None

        def row(text: str, marks: Sketch) -> tuple:
            before, old, was = last
            edited = edit(old, text)
            new = sketch(edited)
            digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
            return before, len(old), digest, written(was), written(new), likeness(was, new), likeness(was, marks)

        def table(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=schema.names)

        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            out = []
            for key, text, own in zip(*(batch.column(i) for i in range(3))):
                text = text.as_py() or ""
                marks = sketch(text)
                if last:
                    out.append(row(text, marks))
                last = (key.as_py(), text, marks) if own.as_py() else None
            if out:
                yield table(out)
        if last:
            yield table([row("", {})])

    return rows.mapInArrow(run, schema)
