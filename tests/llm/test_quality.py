import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from viewlens.llm import quality


def junk(seed):
    """Deliberately corrupted text: made-up words with symbols after each."""
    return " ".join(w + "%&$"[seed % 3] * 3 for w in prose(seed, 60).split())


def test_held_out_texts_are_told_apart(spark, documents, odd_texts):
    texts = [junk(n) if n % 4 == 0 else prose(n, 40 + n % 50) for n in range(400)] + odd_texts
    measured = documents(texts).select("doc_id", quality.statistics_of("text").alias("statistics"))
    labelled = measured.where("doc_id < 300").withColumn("quality", F.when(F.col("doc_id") == 1, None).otherwise((F.col("doc_id") % 4 != 0).cast("int")))
    scores = {r.doc_id: r.s for r in measured.select("doc_id", quality.fit(labelled).score(F.col("statistics")).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)
    assert sum((scores[n] >= 0.5) == (n % 4 != 0) for n in range(300, 400)) >= 97


def test_density_difference_matches_the_formula():
    rng = np.random.default_rng(0)
    d = len(quality.STATISTICS)
    spread = [np.cov(rng.normal(size=(d, 50))) for _ in (0, 1)]
    means = rng.normal(size=(2, d))
    factors = np.stack([np.linalg.cholesky(s) for s in spread])
    constants = -np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    row = rng.normal(size=(1, d))
    want = [-0.5 * (np.linalg.slogdet(s)[1] + (row - m) @ np.linalg.inv(s) @ (row - m).T) for s, m in zip(spread, means)]
    assert np.allclose(quality.Discriminant(means, factors, constants).log_density(row)[0], np.ravel(want))


def test_without_labels(spark, documents):
    rows = documents(["a", None]).select(quality.statistics_of("text").alias("statistics"), F.lit(None).cast("int").alias("quality"))
    assert all(0 <= r[0] <= 1 for r in rows.select(quality.fit(rows).score(F.col("statistics"))).collect())
