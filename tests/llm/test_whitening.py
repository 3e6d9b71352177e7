import numpy as np
import pytest

from mailsift.llm import jobs, spectrum, whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def covariance(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    matrix = turn @ np.diag(values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    [9, 4, 2, 1, 0.5], [5, 5 - 1e-9, 3, 3, 3, 1, 0, 0], [1] * 6, [0, 0, 0], [2], [1e6, 1e-3, 1e-4], [],
])
def test_leading_eigenpairs(values):
    matrix = covariance(values) if values else np.empty((0, 0))
    found, vectors = spectrum.leading_eigenpairs(matrix, 4)
    size = max([1.0, *values])
    expected = [v for v in values if v][:4]
    assert np.allclose(found, expected, rtol=0, atol=1e-13 * size)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-13)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-13 * size)


def test_counts_match_all_eigenvalues():
    matrix = covariance([7, 5, 5, 2, 1, -3])
    for shift in (-4, 0, 1.5, 4.9, 5.1, 8):
        assert spectrum.count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()
    # Without variance of its own, each dimension still has an eigenvalue on either side of zero.
    assert spectrum.count_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def rows(spark, vectors, schema=SCHEMA):
    return spark.createDataFrame([(i, v, "old") for i, v in vectors], schema)


def test_whitened_embeddings(spark, tmp_path):
    rng = np.random.default_rng(2)
    plain = (rng.normal(size=(400, 10)) * np.linspace(0.4, 0.02, 10) + 0.3).astype(np.float32)
    plain[50:60] = plain[7]
    good = [(i // 2, v.tolist()) for i, v in enumerate(plain)]
    broken = [(900, None), (901, [0.1] * 9 + [None]), (902, [float("nan")] * 10), (903, [float("inf")] * 10),
              (904, [0.5]), (905, [])]
    rows(spark, good + broken).repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.whitened_embeddings(spark, str(tmp_path)).toPandas()

    x = np.floor(1024 * plain.astype(float)).astype(int) + 100_000
    deviation = ((400 * x - x.sum(0)) ** 2).sum(1)
    values, vectors = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    white = (x - x.mean(0)) @ vectors / np.sqrt(values)

    assert len(got) == 400 * 8 and set(got.n) == {400}
    assert sorted(got.deviation) == sorted(np.repeat(deviation, 8))
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    for k in range(8):
        mine = got[got.component == k + 1]
        assert np.allclose(mine.explained, values[k] / np.var(x, axis=0).sum(), rtol=1e-9)
        # Rows are told apart by their deviation and id; a component may point either way.
        mine = mine.sort_values(["vec_id", "deviation"]).whitened.to_numpy()
        order = np.lexsort([deviation, np.arange(400) // 2])
        expected = white[order, k]
        assert min(np.abs(mine - expected).max(), np.abs(mine + expected).max()) < 1e-8


def test_deviations_stay_exact_beyond_64_bits():
    model = whitening.Whitening.empty(2)
    model.n, model.sums = 10**9 + 7, np.array([10**14 + 3, 10**14 - 5])
    whole = np.array([[100_400, 99_000], [100_000, 100_001]])
    expected = [sum((model.n * int(c) - int(s)) ** 2 for c, s in zip(row, model.sums)) for row in whole]
    assert [int(d) for d in model.deviations(whole)] == expected and expected[0] > 2**63


def test_tables_without_variance_or_rows(spark):
    for vectors in ([], [(1, None)], [(1, [0.5, 0.5]), (1, [0.5, 0.5])], [(1, [])]):
        usable = whitening.usable(rows(spark, vectors))
        found = whitening.apply(usable, whitening.fit(usable)).collect()
        assert all(r.whitened == [] and r.deviation == 0 for r in found)
