"""Near-duplicate groups: SimHash fingerprints linked by an exact Hamming search over vantage-point trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.llm.components import components
from viewlens.sources.staging import settled

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set when it is set in over half of their XXH64 hashes.

    Words are split at ASCII white space, A-Z in lower case. Fewer than `words` words are one shingle; no words give 0.
    """
    parts = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.append(0, spaces + 1)
    ends = np.append(spaces, len(joined))
    width = min(words, len(parts))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[width - 1 :].tolist())), "<u8")
    ones = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[block : block + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_of(text: Column | str, words: int = 3) -> Column:
    """The fingerprint of each text, as a long with the same bits."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def plant(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A complete vantage-point tree: for each inner node, in heap order, a vantage point and the median distance from it."""
    points, radii = np.zeros((1 << depth) - 1, np.uint64), np.zeros((1 << depth) - 1, np.int64)
    members = {0: sample}
    for node in range(len(points)):
        own = members.pop(node)
        if len(own):
            points[node] = own[0]
            away = distance(own, own[0])
            radii[node] = int(np.median(away))
            members[2 * node + 1], members[2 * node + 2] = own[away <= radii[node]], own[away > radii[node]]
        else:
            members[2 * node + 1] = members[2 * node + 2] = own
    return points, radii


def split(away: np.ndarray, home: np.ndarray, radius: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Who goes to the inner and the outer side of a node, and which of them are at home there.

    By the triangle bound, points that differ in at most `bits` bits lie at most `bits` apart in distance from
    the vantage point. So a pair that the node parts meets again on the outer side, if the inner point goes
    there too when it lies near the boundary. It goes as a guest, and guests follow every side that may hold
    a partner.
    """
    inner = np.where(home, away <= radius, away <= radius + bits)
    outer = away > radius - bits
    return inner, outer, home & inner, home & (away > radius)


def leaves(values: np.ndarray, points: np.ndarray, radii: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(value, leaf, at home) for each leaf of the tree that a value must be searched in."""
    found = [(values[:0], np.empty(0, np.int64), np.empty(0, bool))]
    stack = [(0, values, np.ones(len(values), bool))]
    while stack:
        node, own, home = stack.pop()
        if node >= len(points):
            found.append((own, np.full(len(own), node - len(points)), home))
        elif len(own):
            inner, outer, home_in, home_out = split(distance(own, points[node]).astype(np.int64), home, int(radii[node]), bits)
            stack += [(2 * node + 1, own[inner], home_in[inner]), (2 * node + 2, own[outer], home_out[outer])]
    values, places, homes = zip(*found)
    return np.concatenate(values), np.concatenate(places), np.concatenate(homes)


def close_pairs(values: np.ndarray, home: np.ndarray, bits: int, brute: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of values with at most `bits` different bits and at least one at home, found by splitting further."""
    stack = [(values, home)]
    while stack:
        own, at_home = stack.pop()
        if not at_home.any():
            continue
        if len(own) > brute:
            away = distance(own, own[np.argmax(at_home)]).astype(np.int64)
            inner, outer, home_in, home_out = split(away, at_home, int(np.median(away)), bits)
            if max(inner.sum(), outer.sum()) < 0.9 * len(own):
                stack += [(own[inner], home_in[inner]), (own[outer], home_out[outer])]
                continue
        residents = own[at_home]
        for block in range(0, len(residents), 256):
            part = residents[block : block + 256]
            a, b = np.nonzero(distance(part[:, None], own[None, :]) <= bits)
            different = part[a] != own[b]
            yield part[a[different]], own[b[different]]


def forest(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> dict[int, int]:
    """Join pairs into trees; each value that isn't a root points to one."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    for first, second in pairs:
        for a, b in zip(first.tolist(), second.tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def links(distinct: DataFrame, bits: int, *, leaf: int = 16384, max_sample: int = 200_000) -> DataFrame:
    """Edges (a, b) that join the fingerprints of `distinct` within `bits` bits of each other, through others where needed.

    A sample of at most `max_sample` fingerprints shapes the tree; all fingerprints are searched, so the
    sample affects balance and not results. Each leaf returns at most one edge for each of its members.
    """
    count = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(max_sample) if count > leaf else distinct.limit(0)
    sampled = sample.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    depth = max(0, math.ceil(math.log2(max(count, 1) / leaf))) if len(sampled) else 0
    points, radii = plant(sampled, min(depth, int(math.log2(max(len(sampled), 16) / 16))))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            values, places, home = leaves(rows.column(0).to_numpy().view(np.uint64), points, radii, bits)
            for at in range(0, len(values), 1 << 16):
                part = slice(at, at + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array(values[part].view(np.int64)), pa.array(places[part]), pa.array(home[part])], names=["fingerprint", "leaf", "home"])

    def search(group: pa.Table) -> pa.Table:
        values, home = group["fingerprint"].to_numpy().view(np.uint64), group["home"].to_numpy()
        found = {a: b for a, b in forest(close_pairs(values, home, bits)).items() if a != b}
        ends = [np.fromiter(x, np.uint64, len(found)).view(np.int64) for x in (found.keys(), found.values())]
        return pa.table(ends, names=["a", "b"])

    return distinct.mapInArrow(route, "fingerprint long, leaf long, home boolean").groupBy("leaf").applyInArrow(search, "a long, b long")


def near_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 3, bits: int = 2) -> DataFrame:
    """For each row of `docs`: its id, `fingerprint` (long) and `component_id`, the smallest id of its group.

    Documents are linked when their fingerprints differ in at most `bits` bits; a group is what links reach.
    Texts that are null, empty or blank have fingerprint 0 and are linked like any others. Repeated rows each
    get a row. A null id takes the smallest id of its group, and stays null only where all ids of the group are.
    """
    prints = settled(docs.select(F.col(id_col), fingerprint_of(text_col, words).alias("fingerprint")))
    distinct = settled(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")))
    roots = components(links(distinct.select("fingerprint"), bits))
    named = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = settled(named)
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(id_col, "fingerprint", "component_id")
