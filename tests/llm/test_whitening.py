"""Tests for whitening and its eigensolver against LAPACK, and exact columns against Python ints."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugeflow.errors import ValidationError
from gaugeflow.llm import queries
from gaugeflow.llm.spectral import leading_eigenpairs, polar_factor
from gaugeflow.llm.whitening import fit_whitening, identity_error, whiten
from tests.helpers import INF, NAN, collect_sorted_rows
from tests.llm.corpus import table

INVALID_VECTORS = [
    None,
    [],
    [1, None, 2],
    [1, NAN, 2],
    [INF, 1, 2],
    [1, 2, -INF],
    [1.0] * 50_000,
]


def make_vectors_df(spark, vectors):
    return table(spark, "vec_id long, embedding array<double>", enumerate(vectors))


def make_matrix_with_eigenvalues(eigenvalues, seed):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    )
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def assert_eigendecomposition(matrix, count):
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, count)
    tolerance = 1e-13 * np.abs(matrix).sum(axis=0).max()
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:count], 0, tolerance
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, 0, tolerance
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), 0, 1e-13
    )


@pytest.mark.parametrize("condition", [1, 1e4, 1e14])
def test_polar_factors_are_orthogonal_and_positive_semidefinite(condition):
    matrix = make_matrix_with_eigenvalues(
        np.geomspace(1, condition, 12), 1
    ) @ make_matrix_with_eigenvalues([1, -1] * 6, 2)
    orthogonal_factor = polar_factor(matrix)
    psd_factor = orthogonal_factor.T @ matrix / condition
    np.testing.assert_allclose(
        orthogonal_factor.T @ orthogonal_factor, np.eye(12), 0, 1e-14
    )
    np.testing.assert_allclose(psd_factor, psd_factor.T, 0, 1e-13)
    assert np.linalg.eigvalsh(psd_factor).min() > -1e-14


@given(
    st.lists(
        st.sampled_from([-2, 0, 1e-9, 1, 1 + 1e-15, 1 + 1e-12, 2, 1e6]), min_size=1
    ),
    st.integers(1, 12),
    st.integers(0, 1000),
)
def test_eigenpairs_with_repeated_clustered_and_zero_eigenvalues(
    eigenvalues, count, seed
):
    assert_eigendecomposition(make_matrix_with_eigenvalues(eigenvalues, seed), count)


@pytest.mark.parametrize(
    "matrix",
    [
        np.zeros((3, 3)),
        np.ones((5, 5)),
        np.diag([1.0, 3.0, 2.0]),
        np.eye(7, k=1) + np.eye(7, k=-1),
        1e200 * make_matrix_with_eigenvalues(np.arange(6), 3),
        make_matrix_with_eigenvalues(np.linspace(40, 90, 128), 4),
    ],
)
def test_eigenpairs_of_special_matrices(matrix):
    assert_eigendecomposition(matrix, len(matrix))


def test_whitening_is_numerically_stable_with_large_mean(spark):
    offsets = np.round(
        np.random.default_rng(5).standard_normal((600, 6)) * [90, 70, 50, 9, 3, 1]
    )
    vectors_df = make_vectors_df(spark, (offsets + 2.0**45).tolist()).repartition(5)
    model = fit_whitening(vectors_df, components=4)
    variances, axes = np.linalg.eigh(np.cov(offsets.T, bias=True))
    expected = ((offsets - offsets.mean(axis=0)) @ axes / np.sqrt(variances))[:, :1:-1]
    actual = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                whiten(vectors_df, model), "vec_id", "whitened"
            )
        ]
    )
    np.testing.assert_allclose(
        actual * np.sign(actual[0] * expected[0]), expected, 0, 1e-10
    )
    np.testing.assert_allclose(
        model.explained, variances[:1:-1] / variances.sum(), 1e-10
    )
    assert identity_error(whiten(vectors_df, model), 4) < 1e-12
    assert identity_error(whiten(vectors_df.filter("vec_id < 20"), model), 4) > 0.05


def test_invalid_vectors_yield_null_and_zero_variance_components_are_dropped(spark):
    valid_vectors = [[0, 0, 7], [2, 0, 7], [0, 6, 7], [2, 6, 7]] * 2
    vectors_df = make_vectors_df(spark, valid_vectors + INVALID_VECTORS).selectExpr(
        "*", "1 AS whitened", "2 AS vector"
    )
    model = fit_whitening(vectors_df)
    assert (model.moments.count, model.moments.sums) == (8, [8, 24, 56])
    assert model.variances.tolist() == [9, 1]
    expected_vectors = [[-1, -1], [-1, 1], [1, -1], [1, 1]] * 2
    expected = [
        (i, vector, 2)
        for i, vector in enumerate(expected_vectors + [None] * len(INVALID_VECTORS))
    ]
    assert (
        collect_sorted_rows(whiten(vectors_df, model), "vec_id", "whitened", "vector")
        == expected
    )


@pytest.mark.parametrize(
    "vectors, expected", [([], []), ([None], [None]), ([[1, 2]] * 2, [[]] * 2)]
)
def test_zero_variance_yields_no_components(spark, vectors, expected):
    vectors_df = make_vectors_df(spark, vectors)
    whitened_df = whiten(vectors_df, fit_whitening(vectors_df))
    assert [row.whitened for row in whitened_df.collect()] == expected
    assert identity_error(whitened_df, 0) == 0


def test_covariance_overflow_raises_validation_error(spark):
    with pytest.raises(ValidationError):
        fit_whitening(make_vectors_df(spark, [[1e200, 0], [-1e200, 1]]))


def test_job_matches_reference_eigendecomposition(spark, corpus_dir):
    source = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    x = np.array(
        [
            [math.floor(64 * c) + 10**6 for c in v]
            for v in source["embedding"].to_pylist()
        ]
    )
    scaled = len(x) * x - x.sum(axis=0)
    variances, axes = np.linalg.eigh(scaled.T @ scaled / len(x) ** 3)
    expected = (scaled / len(x) @ axes / np.sqrt(variances))[:, ::-1][:, :32]

    result = (
        queries.whitened_embeddings(spark, corpus_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 32) for name in result.column_names
    }
    assert (actual["vec_id"].T == source["vec_id"].to_numpy()).all() and (
        actual["n"] == len(x)
    ).all()
    assert (actual["component"] == np.arange(1, 33)).all()
    assert (actual["deviation"].T == (scaled.astype(object) ** 2).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"] * signs, expected, 0, 1e-10)
    np.testing.assert_allclose(
        actual["explained"][0], variances[::-1][:32] / variances.sum(), 1e-12
    )
    assert actual["identity_error"].max() < 1e-12


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        (INVALID_VECTORS[:-1], []),
        ([[0.0], [1.0], [1e30]], [(0, 1, 2, 4096, -1, 1, 0), (1, 1, 2, 4096, 1, 1, 0)]),
        ([[0.0], [2.0**40]], [(0, 1, 2, None, -1, 1, 0), (1, 1, 2, None, 1, 1, 0)]),
    ],
)
def test_job_handles_edge_case_inputs(spark, tmp_path, vectors, expected):
    ids = pa.array(range(len(vectors)), pa.int64())
    source = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(source, tmp_path / "embeddings.parquet")
    assert (
        collect_sorted_rows(queries.whitened_embeddings(spark, str(tmp_path)))
        == expected
    )
