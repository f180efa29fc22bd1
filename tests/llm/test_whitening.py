import numpy as np
import pytest

from viewlens.llm import jobs, whitening


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [None if x is None else int(x) for x in r], "own") for i, r in enumerate(rows)], "vec_id long, vector array<long>, whitened string")


@pytest.mark.parametrize("kind", ["random", "repeated", "diagonal", "zero", "single", "scales"])
def test_leading_pairs_match_a_full_decomposition(kind):
    rng = np.random.default_rng(7)
    turned = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    spectrum = {"repeated": np.repeat([5.0, 3.0, 3.0 + 1e-9, 1.0, 0.0], 6), "scales": 10.0 ** -np.arange(30) / 3}.get(kind, rng.random(30))
    matrix = {"diagonal": np.diag(spectrum), "zero": np.zeros((4, 4)), "single": np.array([[2.5]])}.get(kind, turned * spectrum @ turned.T)
    matrix = (matrix + matrix.T) / 2
    values, found = whitening.leading_pairs(matrix, 20)
    wanted = np.linalg.eigvalsh(matrix)[::-1][:20]
    scale = max(wanted[0], 1)
    assert np.allclose(values, wanted, rtol=0, atol=1e-13 * scale)
    assert np.allclose(found @ found.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(found @ matrix, values[:, None] * found, atol=1e-12 * scale)


def test_inertia_counts_eigenvalues_below_a_shift():
    matrix = np.random.default_rng(2).standard_normal((25, 25))
    matrix += matrix.T
    parts = whitening.tridiagonal(matrix)
    values = np.linalg.eigvalsh(matrix)
    for shift in np.linspace(-15, 15, 101):
        assert whitening.below(*parts, float(shift)) == (values < shift).sum()


@pytest.mark.parametrize("far", [0, 10**6, 10**12])
def test_whitened_vectors_match_numpy(spark, far):
    rng = np.random.default_rng(3)
    own = (rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) * 50).astype(int)
    df = vectors(spark, [*(own + far), None, [None] * 12, [1, 2], []]).repartition(5)
    model = whitening.fit(df, components=8)
    rows = {r.vec_id: r for r in whitening.whitened(df, model).collect()}
    assert sorted(rows) == list(range(400)) and model.n == 400
    values, axes = np.linalg.eigh(np.cov(own.T, bias=True))
    wanted = (own - own.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.array([rows[i].whitened for i in range(400)])
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-9)
    total = own.sum(axis=0).tolist()
    assert [int(rows[i].deviation) for i in range(400)] == [sum((400 * x - s) ** 2 for x, s in zip(row, total)) for row in own.tolist()]
    assert whitening.identity_error(df, model) < 1e-9


def test_flat_equal_and_missing_vectors(spark):
    flat = vectors(spark, [[1, 2, 3], [1, 4, 6], [1, 6, 9]])
    assert len(whitening.fit(flat).values) == 1
    same = vectors(spark, [[5, 5]] * 4)
    model = whitening.fit(same)
    assert model.n == 4 and [r.whitened for r in whitening.whitened(same, model).collect()] == [[]] * 4
    assert whitening.fit(vectors(spark, [None, [None]])) is None


def test_embeddings_with_unusable_entries(spark, small, odd, scratch_dir):
    for root in (small, odd):
        rows = jobs.whitened_embeddings(spark, root).toPandas()
        known = jobs.table(spark, root, "embeddings").where("embedding is not null").toPandas()
        x = np.floor(np.stack(known.embedding).astype(float) * 64)
        assert (rows.n == len(x)).all() and len(rows) == 32 * len(x) and rows.identity_error.max() < 1e-9
        values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
        assert np.allclose(rows.groupby("component").explained.first(), values[:32] / values.sum(), rtol=1e-9)
    odd_rows = [(1, [0.5, 1.0]), (2, [float("nan"), 1.0]), (3, [float("-inf"), 1.0]), (4, None), (5, [None, 1.0]), (6, [0.25, -1.0]), (None, [0.25, -1.0])]
    spark.createDataFrame(odd_rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/some/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, f"{scratch_dir}/some").collect()
    assert {r.vec_id for r in found} == {1, 6, None}
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/none/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, f"{scratch_dir}/none").count() == 0
