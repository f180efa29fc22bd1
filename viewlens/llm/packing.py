"""Packing of tokenised documents into fixed windows by Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import base64
import heapq
import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The split pattern of the byte-level vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(ranks: bytes, added: tuple[tuple[str, int], ...] = ()):
    """A tokenizer from the contents of a rank file: one base64 token and its id a line. `added` tokens are never split."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=table, special_tokens=dict(added))


def spread(sizes: list[int], bins: int) -> np.ndarray:
    """The bin of each item, for bins of near-equal sums.

    A partial partition is a vector of bin sums, sorted and less its smallest. The two with the widest
    spreads are merged again and again, the full bins of one onto the empty bins of the other.
    """
    sums: dict[int, np.ndarray] = {}
    heap = [(-size, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []

    def vector(widest: int, node: int) -> np.ndarray:
        if node >= len(sizes):
            return sums.pop(node)
        single = np.zeros(bins, np.int64)
        single[-1] = -widest
        return single

    while len(heap) > 1:
        first, second = heapq.heappop(heap), heapq.heappop(heap)
        merged = vector(*first) + vector(*second)[::-1]
        order = np.argsort(merged, kind="stable")
        node = len(sizes) + len(merges)
        sums[node] = merged[order] - merged[order[0]]
        merges.append((first[1], second[1], order))
        heapq.heappush(heap, (-int(sums[node][-1]), node))

    places = {heap[0][1]: np.arange(bins)} if heap else {}
    for node in range(len(sizes) + len(merges) - 1, len(sizes) - 1, -1):
        first, second, order = merges[node - len(sizes)]
        at = np.empty(bins, np.int64)
        at[order] = places.pop(node)
        places[first], places[second] = at, at[::-1]
    return np.array([places[i][-1] for i in range(len(sizes))], np.int64)


def windows_for(sizes: list[int], window: int) -> np.ndarray:
    """The window of each item: as few near-equal windows as hold all items."""
    count = -(-sum(sizes) // window)
    while True:
        placed = spread(sizes, count)
        if np.bincount(placed, sizes, minlength=1).max() <= window:
            return placed
        count += 1


def pack(
    df: DataFrame,
    ranks: bytes,
    *,
    added: dict[str, int] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 1024,
    end_id: int = 0,
    group_windows: int = 256,
    pieces: int = 4,
) -> DataFrame:
    """Cut documents into pieces and put these into sequences of at most `window` tokens.

    `ranks` is the tokenizer's rank file, and `added` has the ids of tokens that stand for a whole text such as
    "<|endoftext|>", also where a document contains it. Each document ends with `end_id`. Whole windows of a long document
    are sequences of their own; what is left is cut into parts of at most window / `pieces` tokens, and the
    parts of about `group_windows` windows at a time are spread evenly. Nothing is shuffled: each task packs
    its own documents, so at most one window a task stays partly empty.

    Returns one row per piece: the document's id, `start` (tokens of the document before it), `length`, `ids`
    (little-endian unsigned 32-bit), `doc_tokens`, `sequence_id` and `offset` within the sequence. A null or
    empty text gives one piece that holds only `end_id`. Repeated rows are packed as often as they occur,
    other columns are left out, and an empty table gives an empty one.
    """
    id_type = df.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField(id_col, id_type)]
        + [T.StructField(name, T.BinaryType() if name == "ids" else T.LongType()) for name in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")]
    )
    part = max(1, window // pieces)
    whole_tokens = tuple((added or {}).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks, whole_tokens).encode_to_numpy
        sequences = itertools.count(TaskContext.get().partitionId() << 32)
        loose: list[tuple] = []
        held = 0
        columns: tuple[list, ...] = tuple([] for _ in schema)

        def put(doc, start, ids, total, sequence, offset):
            for column, value in zip(columns, (doc, start, len(ids), ids.tobytes(), total, sequence, offset)):
                column.append(value)

        def place():
            numbers: dict[int, int] = {}
            filled: dict[int, int] = {}
            for (doc, start, ids, total), at in zip(loose, windows_for([len(x[2]) for x in loose], window).tolist()):
                if at not in numbers:
                    numbers[at], filled[at] = next(sequences), 0
                put(doc, start, ids, total, numbers[at], filled[at])
                filled[at] += len(ids)
            loose.clear()

        def batch() -> pa.RecordBatch:
            arrays = [pa.array(columns[0], ids_type)] + [pa.array(c, pa.binary() if f.name == "ids" else pa.int64()) for c, f in zip(columns[1:], schema[1:])]
            for column in columns:
                column.clear()
            return pa.RecordBatch.from_arrays(arrays, names=schema.names)

        ids_type = None
        for rows in batches:
            ids_type = rows.schema.field(0).type
            for doc, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                ids = np.append(encode(text.as_py() or "", allowed_special="all", disallowed_special=()), end_id).astype("<u4")
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    put(doc, start, ids[start : start + window], len(ids), next(sequences), 0)
                for start in range(whole, len(ids), part):
                    loose.append((doc, start, ids[start : start + part], len(ids)))
                held += len(ids) - whole
                if held >= group_windows * window:
                    place()
                    held = 0
                if len(columns[0]) >= 4096:
                    yield batch()
        if loose:
            place()
        if columns[0]:
            yield batch()

    return df.select(id_col, text_col).mapInArrow(run, schema)
