"""Whitening against numpy's own eigenvectors over the whole table."""

import numpy as np

from starforge.llm import whitening


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12))).round(2).tolist()
    odd = [None, [], [None] + [0.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows = list(enumerate(vectors + vectors[:50] + odd)) + [(None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS x", "2 AS n")
    found = whitening.whiten(table, components=5).toPandas()

    x = np.floor(np.array(vectors + vectors[:50] + vectors[:1]) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    got = found.sort_values(["vec_id", "component"], na_position="last", kind="stable").whitened.to_numpy().reshape(-1, 5)
    assert got.shape == expected.shape
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-9
    assert np.abs(got * np.sign(got[0]) - expected * np.sign(expected[0])).max() < 1e-9
    assert sorted(found.deviation) == sorted(np.repeat(((n * x - sums) ** 2).sum(1), 5).tolist())
    assert set(found.n) == {n} and found.identity_error.max() < 1e-12
    assert np.allclose(found.explained[:5], values / np.trace(np.cov(distinct.T, bias=True)))


def test_clustered_eigenvalues_are_refined():
    rng = np.random.default_rng(0)
    axes = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    values = np.concatenate([np.full(5, 3.0), [3 + 1e-9, 3 + 1e-5], np.zeros(3), rng.random(20)])
    matrix = (axes * values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    rough = np.linalg.eigh(matrix.astype(np.float32))[1]
    assert np.abs(rough.T @ rough - np.eye(30)).max() > 1e-8
    found, vectors = whitening.refined_eigenvectors(matrix, rough)
    assert np.abs(np.sort(values)[::-1] - found).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14
    assert abs(vectors[:, 0] @ axes[:, 6]) > 1 - 1e-12 and abs(vectors[:, 1] @ axes[:, 5]) > 1 - 1e-10


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])] * 3):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
