"""Whitening of vectors by their leading principal components, found by slicing the spectrum of the covariance."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHOLE = pa.decimal128(38, 0)
EPS = float(np.finfo(float).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and the entries beside it of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    rest, diagonal, beside = np.array(matrix, float), [], []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        mirror, rest = rest[1:, 0].copy(), rest[1:, 1:].copy()
        length = math.copysign(np.linalg.norm(mirror), -mirror[0])
        beside.append(length)
        mirror[0] -= length
        if mirror.any():
            mirror /= np.linalg.norm(mirror)
            image = 2 * rest @ mirror
            image -= (image @ mirror) * mirror
            rest -= np.outer(mirror, image) + np.outer(image, mirror)
    return np.array([*diagonal, rest[0, 0]]), np.array(beside)


def below(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues are smaller than `shift`: the negative entries of D where the shifted matrix is LDL^T."""
    count, pivot = 0, 1.0
    for entry, link in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = entry - shift - link * link / pivot
        if pivot == 0:
            pivot = EPS * (abs(link) + EPS * abs(shift)) or EPS * EPS
        count += pivot < 0
    return count


def polished(matrix: np.ndarray, shift: float, others: np.ndarray, reach: float) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from `shift`, at right angles to the vectors of `others`."""
    vector = np.random.default_rng(len(others)).standard_normal(len(matrix))
    best = (math.inf, shift, vector)
    for step in range(12):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + 4 * EPS * reach) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - others.T @ (others @ vector)
        vector /= np.linalg.norm(vector)
        image = matrix @ vector
        value = float(vector @ image)
        error = float(np.linalg.norm(image - value * vector))
        if error >= best[0] and step > 2:
            break
        if error < best[0]:
            best = (error, value, vector)
        # The first steps keep the shift, so that the vector turns to the eigenvalue that was asked for.
        if step > 1:
            shift = value
    return best[1], best[2]


def leading_pairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    Bisection narrows an interval until inertia counts show one eigenvalue in it, the one with the number sought.
    Rayleigh quotient iteration then finishes it, and its result counts only if it lies in the interval.
    Eigenvalues that agree to rounding share their space, of which any orthonormal vectors are taken.
    """
    diagonal, beside = tridiagonal(matrix)
    links = np.abs([0.0, *beside]) + np.abs([*beside, 0.0])
    reach = float((np.abs(diagonal) + links).max()) or 1.0
    tiny = 8 * len(matrix) * EPS * reach
    values, vectors = [], np.empty((0, len(matrix)))
    for number in range(min(most, len(matrix))):
        smaller = len(matrix) - 1 - number
        low, high = -reach - tiny, reach + tiny
        at_low, at_high = 0, len(matrix)
        while True:
            if at_high - at_low == 1 or high - low <= tiny:
                value, vector = polished(matrix, (low + high) / 2, vectors, reach)
                if low - tiny <= value <= high + tiny or high - low <= tiny:
                    break
            middle = (low + high) / 2
            count = below(diagonal, beside, middle)
            if count > smaller:
                high, at_high = middle, count
            else:
                low, at_low = middle, count
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def exact_products(rows: np.ndarray) -> np.ndarray:
    """The sums of products of all pairs of columns, as exact whole numbers of any size."""
    largest = int(np.abs(rows).max(initial=0))
    if largest * largest * len(rows) < 1 << 53:
        real = rows.astype(float)
        return (real.T @ real).astype(np.int64).astype(object)
    whole = rows.astype(object)
    return whole.T @ whole


def summed(vectors: DataFrame, dimensions: int, measure: Callable[[np.ndarray], np.ndarray], kind: str, sent: pa.DataType) -> dict[int, object]:
    """The entries of `measure`, an array for some vectors, added up over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for rows in batches:
            if rows.num_rows:
                part = measure(rows.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.tolist(), sent)], names=["at", "value"])

    parts = vectors.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return {r["at"]: r["value"] for r in parts.collect()}


class Whitening(NamedTuple):
    """Components fitted to `n` vectors of whole numbers. `origin` is the mean rounded down, `rest` what it lacks times n."""

    n: int
    origin: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    variance: float

    def coordinates(self, centred: np.ndarray) -> np.ndarray:
        return (centred - self.rest.astype(float) / self.n) @ (self.vectors / np.sqrt(self.values)[:, None]).T

    def deviations(self, centred: np.ndarray) -> list[int]:
        """For each vector x, the sum over dimensions of (n * x - sum of all x) ** 2."""
        largest = self.n * (int(np.abs(centred).max(initial=0)) + 1)
        exact = np.int64 if largest * largest * len(self.origin) < 1 << 63 else object
        far = centred.astype(exact) * exact(self.n) - self.rest.astype(exact) if exact is np.int64 else centred.astype(object) * self.n - self.rest
        return (far * far).sum(axis=1).tolist()


def same_length(df: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """The rows whose vector has the most common length (the greatest of equally common ones), and that length."""
    known = df.where(F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull()) & (F.size(vector_col) > 0))
    common = known.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return (known, 0) if common is None else (known.where(F.size(vector_col) == common["size"]), common["size"])


def fit(df: DataFrame, vector_col: str = "vector", components: int = 32) -> Whitening | None:
    """Fit at most `components` components to all vectors (arrays of long) of one length; None without any.

    Sums and products are whole numbers and exact, so the order of rows doesn't matter, and vectors may lie
    far from zero. They are centred before they are multiplied. Only totals reach the driver: one number for each
    pair of dimensions. Directions without variance, to rounding, have no component.
    """
    kept, dimensions = same_length(df, vector_col)
    if not dimensions:
        return None
    vectors = kept.select(vector_col)
    counted = lambda rows: np.append(rows.astype(object).sum(axis=0), len(rows))
    sums = summed(vectors, dimensions, counted, "decimal(38, 0)", WHOLE)
    n = int(sums[dimensions])
    total = np.array([int(sums[i]) for i in range(dimensions)], object)
    origin = np.array([int(x) // n for x in total], np.int64)
    rest = total - origin.astype(object) * n
    products = summed(vectors, dimensions, lambda rows: exact_products(rows - origin), "decimal(38, 0)", WHOLE)
    whole = np.array([int(products[i]) for i in range(dimensions**2)], object).reshape(dimensions, dimensions) * n - np.outer(rest, rest)
    covariance = np.array([[entry / (n * n) for entry in row] for row in whole])
    values, found = leading_pairs(covariance, components)
    kept_pairs = values > 1e-11 * max(values[0], 0)
    return Whitening(n, origin, rest, values[kept_pairs], found[kept_pairs], float(np.trace(covariance)))


def identity_error(df: DataFrame, model: Whitening, vector_col: str = "vector") -> float:
    """The largest difference between the covariance of all whitened vectors, as measured on them, and the identity."""
    kept, dimensions = same_length(df, vector_col)
    size = len(model.values)

    def measure(rows: np.ndarray) -> np.ndarray:
        white = np.column_stack([model.coordinates(rows - model.origin), np.ones(len(rows))])
        return white.T @ white

    found = summed(kept.select(vector_col), dimensions, measure, "double", pa.float64())
    moments = np.array([found[i] for i in range((size + 1) ** 2)]).reshape(size + 1, size + 1) / model.n
    return float(np.abs(moments[:size, :size] - np.outer(moments[size, :size], moments[size, :size]) - np.eye(size)).max(initial=0))


def whitened(df: DataFrame, model: Whitening, *, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Every vector's coordinates along the model's components, each divided by the component's standard deviation.

    Returns the id, `whitened` (array of double) and `deviation`: the exact sum over dimensions of
    (n * x - sum of all x) ** 2. Null vectors, those that hold nulls, and those of another length than the fitted
    ones are left out; null ids and repeated rows stay.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    dimensions = len(model.origin)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            centred = rows.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions) - model.origin
            coordinates = pa.array(model.coordinates(centred).ravel())
            ends = pa.array(np.arange(len(centred) + 1, dtype=np.int32) * len(model.values), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(model.deviations(centred), WHOLE), pa.ListArray.from_arrays(ends, coordinates)], names=[id_col, "deviation", "whitened"]
            )

    usable = F.col(vector_col).isNotNull() & (F.size(vector_col) == dimensions) & F.forall(vector_col, lambda x: x.isNotNull())
    return df.where(usable).select(id_col, vector_col).mapInArrow(run, f"`{id_col}` {id_type}, deviation decimal(38, 0), whitened array<double>")
