"""Text quality from a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.llm.hashing import word_hashes

_ASCII = [chr(b) for b in range(128)]
# The kind of each byte: 0 lower case and non-ASCII, 1 upper case, 2 digits, 3 white space, 4 line ends, 5 sentence marks, 6 other symbols.
_KIND = np.array([1 if c.isupper() else 2 if c.isdigit() else 4 if c == "\n" else 3 if c.isspace() else 5 if c in ".,;:'\"?-" else 0 if c.isalpha() else 6 for c in _ASCII] + [0] * 128)
_IS_WORD = ~np.isin(_KIND, (3, 4))
STATISTICS = ("words", "word_length", "variety", "upper", "digits", "line_ends", "marks", "symbols", "repeated_lines")


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of a text, in the order of STATISTICS: logarithms of counts and of smoothed shares."""
    data = (text or "").encode("utf-8", "replace")
    kinds = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=7)
    words = word_hashes(data, _IS_WORD)
    lines = [line for line in data.split(b"\n") if line]
    size, n = len(data) + 2, len(words)
    share = lambda part, whole: float(np.log((part + 1) / (whole + 2)))
    return [
        float(np.log1p(n)),
        float(np.log((size - kinds[3] - kinds[4]) / (n + 1))),
        float(np.log1p(len(np.unique(words))) / np.log(n + 2)),
        share(kinds[1], size),
        share(kinds[2], size),
        share(kinds[4], size),
        share(kinds[5], size),
        share(kinds[6], size),
        share(len(lines) - len(set(lines)), len(lines)),
    ]


def statistics_of(text: Column | str) -> Column:
    """The statistics of each text, as an array of doubles."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return measured(text)


@dataclass
class Discriminant:
    """Two Gaussian classes, each with its mean, the Cholesky factor of its covariance and a constant."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """For each row and class, the log-density and log-prior, up to what both classes share."""
        away = [np.linalg.solve(factor, (rows - mean).T) for mean, factor in zip(self.means, self.factors)]
        return np.column_stack([constant - 0.5 * (x**2).sum(axis=0) for constant, x in zip(self.constants, away)])

    def score(self, values: Column) -> Column:
        """The chance, from 0 to 1, of class 1."""
        means, factors, constants = self.means, self.factors, self.constants

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            own = Discriminant(means, factors, constants)
            for rows in batches:
                found = own.log_density(np.array(rows.tolist(), float).reshape(-1, means.shape[1]))
                yield pd.Series(1 / (1 + np.exp(np.clip(found[:, 0] - found[:, 1], -30, 30))))

        return scored(values)


def fit(rows: DataFrame, *, values_col: str = "statistics", label_col: str = "quality", shrinkage: float = 0.1) -> Discriminant:
    """Class means and covariances of all labelled rows; only their sums reach the driver.

    Each covariance is drawn by `shrinkage` towards the diagonal of the pooled one. Rows with a null label
    teach nothing. A class without rows takes the other's place, and then all scores are near one half.
    """
    d = len(STATISTICS)
    value = [F.col(values_col)[i] for i in range(d)]
    sums = rows.where(F.col(label_col).isNotNull()).groupBy(F.col(label_col).cast("int").alias("label")).agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(v) for v in value]).alias("first"),
        F.array(*[F.sum(value[i] * value[j]) for i in range(d) for j in range(i + 1)]).alias("second"),
    )
    counts, means, spreads = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in sums.where("label in (0, 1)").collect():
        counts[row.label], means[row.label] = row.n, np.array(row.first) / row.n
        spreads[row.label][np.tril_indices(d)] = np.array(row.second) / row.n
        spreads[row.label] += np.tril(spreads[row.label], -1).T
        spreads[row.label] -= np.outer(means[row.label], means[row.label])
    for c in (0, 1):
        if not counts[c]:
            means[c], spreads[c] = means[1 - c], spreads[1 - c]
    weights = (counts + 1) / (counts + 1).sum()
    pooled = np.diag(np.tensordot(weights, spreads, 1).diagonal() + 1e-3)
    factors = np.stack([np.linalg.cholesky((1 - shrinkage) * s + shrinkage * pooled) for s in spreads])
    constants = np.log(weights) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, factors, constants)
