import math

import numpy as np
import pytest

from skyledger.llm import whitening


def vectors(n=400, size=20, seed=3):
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(n, size)) * np.linspace(2, 0.3, size)).astype(np.float32)


def plain_whitening(rows, n_components=16):
    """The same by its definition, with numpy's own solver."""
    distinct = np.unique(rows, axis=0).astype(np.int64)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, found = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, found = values[::-1][:n_components], found[:, ::-1][:, :n_components]
    deviation = ((n * rows - sums) ** 2).sum(axis=1)
    return n, deviation, (rows - sums / n) @ found / np.sqrt(values), values / np.cov(distinct.T, bias=True).trace()


def test_every_row_equals_the_plain_computation(spark, tmp_path):
    known = vectors()
    known[50:80] = known[7]  # one vector in many rows counts once
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(known)]
    odd = [None, [], [None] * 20, [math.nan] * 20, [math.inf] * 20, [1.0, 2.0]]
    rows += [(1000 + i, v, "odd") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, whitened string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(got) == len(known) * 16
    n, deviation, parts, explained = plain_whitening(np.floor(64 * known.astype(float)).astype(np.int64) + 1_000_000)
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9 and got.identity_error.nunique() == 1
    assert got.drop_duplicates("vec_id").set_index("vec_id").deviation.to_dict() == dict(enumerate(deviation.tolist()))
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert list(wide.shape) == [len(known), 16]
    signs = np.sign((wide * parts).sum(axis=0))
    assert np.abs(wide - parts * signs).max() < 1e-8
    assert np.allclose(got[got.vec_id == 0].sort_values("component").explained, explained, rtol=1e-9)


def matrix_with(values, seed=5):
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal beyond double precision
        basis = basis @ (3 * np.eye(len(values), dtype=np.longdouble) - basis.T @ basis) / 2
    made = basis @ np.diag(np.array(values, np.longdouble)) @ basis.T
    return (made + made.T) / 2, basis


@pytest.mark.parametrize(
    "values",
    [[5, 4, 3, 2, 1], [9, 5 + 2e-7, 5 + 1e-7, 5, 1], [7, 1 + 1e-9, 1, 1 - 1e-9, 0.5, 0.5 - 1e-8], [3, 1e-3, 1e-6, 1e-7]],
    ids=["apart", "cluster", "two clusters", "small"],
)
def test_close_eigenvalues_keep_their_own_vectors(values):
    matrix, basis = matrix_with(values)
    found, vectors_found = whitening.corrected_eigenvectors(matrix)
    assert np.abs(found - np.array(values)).max() < 1e-16 * 50
    assert np.abs(np.abs((vectors_found * basis).sum(axis=0)) - 1).max() < 1e-15
    # Single precision alone mixes the vectors of a cluster.
    assert np.abs(matrix @ vectors_found - vectors_found * found).max() < 1e-16 * 50


def test_equal_eigenvalues_give_orthogonal_vectors():
    matrix, _ = matrix_with([4, 2, 2, 2, 0, 0])
    found, vectors_found = whitening.corrected_eigenvectors(matrix)
    assert np.abs(vectors_found.T @ vectors_found - np.eye(6)).max() < 1e-17 * 50
    assert np.abs(matrix @ vectors_found - vectors_found * found).max() < 1e-16 * 50


def test_tables_without_variance_have_no_components(spark):
    schema = "vec_id bigint, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]):
        table = spark.createDataFrame(rows, schema)
        model = whitening.fit_whitening(table)
        found = whitening.whiten(table, model).collect()
        assert len(found) == len(rows) and not any(r.whitened for r in found)
    assert [r.deviation for r in found] == [0, 0]


def test_fewer_dimensions_than_components(spark):
    rows = [(i, [float(i % 5), float(i % 3), float(i % 5)]) for i in range(15)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    model = whitening.fit_whitening(table)
    assert model.components.shape == (3, 2)  # two entries are always equal
    assert abs(model.explained.sum() - 1) < 1e-12 and model.identity_error < 1e-12
