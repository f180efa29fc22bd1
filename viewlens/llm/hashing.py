"""Vectorised 64-bit hashes of words, of runs of words and of character runs."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    global _powers, _inverse
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("_powers", BASE), ("_inverse", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n], _inverse[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` consecutive values; equal runs have equal hashes wherever they stand."""
    n = len(values)
    if n < length:
        return np.empty(0, np.uint64)
    power, inverse = powers(n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power, dtype=np.uint64)])
    return mixed((sums[length:] - sums[:-length]) * inverse[: n - length + 1])


def word_hashes(text: bytes, is_word: np.ndarray) -> np.ndarray:
    """A hash for each maximal run of word bytes; `is_word` tells for each of the 256 byte values whether it belongs to words."""
    codes = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = is_word[codes]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = powers(len(codes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[codes] * power, dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of `width` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values
