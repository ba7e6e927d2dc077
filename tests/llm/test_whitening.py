"""Test the divide-and-conquer eigensolver against LAPACK, and whitening against a NumPy reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from backlot.llm import whitening as module
from backlot.llm.jobs import whitened_embeddings
from backlot.llm.spectral import compute_eigenpairs, polar_factor
from backlot.llm.whitening import (
    fit_whitening,
    identity_error,
    whiten,
    build_whitening_report,
)
from tests.llm.support import create_df
from tests.support import collect_multiset, get_physical_plan, collect_records

SPECTRA = {
    "spread": np.random.default_rng(0).normal(size=150),
    "graded": 0.6 ** np.arange(80),
    "tied": [5.0] * 10 + [2.0] * 10 + [0.0] * 11,
    "clustered": 1 + 1e-13 * np.arange(40),
    "huge": 1e200 * np.arange(9),
    "zero": [0.0] * 4,
    "single": [3.0],
}


def make_matrix_with_spectrum(eigenvalues, seed=1):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    return (basis * eigenvalues) @ basis.T


def assert_valid_eigendecomposition(matrix):
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    tolerance = 1e-12 * np.abs(eigenvalues).max()
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1], rel=0, abs=tolerance
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-13


def create_embeddings_df(spark, element_type, rows):
    conflicting_columns = {
        name: lit("mine")
        for name in ("row", "vector", "size", "pos", "col", "Whitened")
    }
    return create_df(
        spark, f"vec_id bigint, embedding array<{element_type}>", rows
    ).withColumns(conflicting_columns)


def test_polar_factor_maps_eigenvalues_to_their_signs():
    eigenvalues = np.array([-4, -1e-3, 1e-9, 2, 300])
    assert polar_factor(make_matrix_with_spectrum(eigenvalues)) == pytest.approx(
        make_matrix_with_spectrum(np.sign(eigenvalues)), abs=1e-9
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_for_edge_case_spectra(name):
    assert_valid_eigendecomposition(make_matrix_with_spectrum(SPECTRA[name]))


def test_eigenpairs_for_integer_matrices_where_initial_shift_may_equal_eigenvalue():
    rng = np.random.default_rng(2)
    assert_valid_eigendecomposition(np.array([[0.0, 1, 0], [1, 0, 1], [0, 1, 0]]))
    for size in rng.integers(2, 7, 1000):
        matrix = rng.integers(-1, 2, (size, size))
        assert_valid_eigendecomposition((matrix + matrix.T).astype(float))


def test_report_matches_reference_for_integers_with_large_offset(spark):
    rng = np.random.default_rng(3)
    valid_vectors = (
        rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 20
    ).astype(np.int64) + 10**9
    valid_vectors[100:200] = valid_vectors[0]
    invalid_vectors = [None, [], [1] * 11, [1] * 13, [None] + [1] * 11]
    rows = [
        *enumerate(valid_vectors.tolist()),
        *enumerate(invalid_vectors, 1000),
        (0, valid_vectors[0].tolist()),
        (None, valid_vectors[1].tolist()),
    ]
    report = collect_records(
        build_whitening_report(create_embeddings_df(spark, "bigint", rows), 8)
    )

    train_vectors = np.vstack([valid_vectors, valid_vectors[:2]])
    scaled_deviations = len(train_vectors) * train_vectors - train_vectors.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(
        np.cov(scaled_deviations.T / len(train_vectors), bias=True)
    )
    expected = (
        scaled_deviations / len(train_vectors) @ eigenvectors / np.sqrt(variances)
    )[:, ::-1]
    first_vector = {
        row["component"]: row["whitened"] for row in report if row["vec_id"] == 0
    }
    assert len(report) == 8 * len(train_vectors) and sorted(first_vector) == list(
        range(1, 9)
    )
    for row in report:
        row_idx = 1 if row["vec_id"] is None else row["vec_id"]
        component_idx = row["component"] - 1
        sign = np.sign(first_vector[row["component"]] * expected[0, component_idx])
        assert (row["n"], row["deviation"]) == (
            len(train_vectors),
            (scaled_deviations[row_idx] ** 2).sum(),
        )
        assert row["whitened"] == pytest.approx(
            sign * expected[row_idx, component_idx], abs=1e-7
        )
        assert row["explained"] == pytest.approx(
            variances[::-1][component_idx] / variances.sum(), rel=1e-10
        )
        assert row["identity_error"] < 1e-10


def test_fitted_model_transforms_new_data_and_measures_error_on_it(spark):
    vectors = np.random.default_rng(4).normal(size=(200, 3)) * [1, 5, 9]
    invalid_vectors = [
        [float("nan"), 0, 0],
        [float("-inf"), 0, 0],
        [None, 0, 0],
        [0, 0],
        None,
    ]
    model = fit_whitening(
        create_embeddings_df(
            spark, "float", enumerate([*vectors.tolist(), *invalid_vectors])
        )
    )
    doubled_df = create_embeddings_df(
        spark, "double", enumerate([*(2 * vectors).tolist(), *invalid_vectors])
    )
    whitened_df = whiten(doubled_df, model)
    assert whitened_df.columns == [*doubled_df.columns[:-1], "whitened"]
    assert collect_multiset(
        whitened_df.select("vec_id", "row", F.size("whitened"))
    ) == {(i, "mine", 3): 1 for i in range(200)}
    assert identity_error(whitened_df, 3) == pytest.approx(3, abs=1e-5)


def test_drops_zero_variance_components(spark):
    collinear_rows = [(i, [0.1, 0.3 * i, 5 - 0.7 * i]) for i in range(30)]
    assert fit_whitening(
        create_embeddings_df(spark, "double", collinear_rows)
    ).explained == pytest.approx([1])
    assert build_whitening_report(
        create_embeddings_df(spark, "double", collinear_rows[1:2] * 7)
    ).isEmpty()


def test_report_is_empty_for_empty_or_all_invalid_input(spark):
    assert build_whitening_report(create_embeddings_df(spark, "float", [])).isEmpty()
    assert build_whitening_report(
        create_embeddings_df(spark, "float", [(1, None), (2, [])])
    ).isEmpty()


def test_raises_when_covariance_is_too_large_to_collect(spark, monkeypatch):
    monkeypatch.setattr(module, "MOST_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(create_embeddings_df(spark, "float", [(1, [1, 2, 3])]))


def test_job_produces_identity_covariance_without_shuffle(spark, sample):
    result_df = whitened_embeddings(spark, sample)
    whitened = np.array([row["whitened"] for row in collect_records(result_df)])
    assert np.abs(whitened.mean(axis=0)).max() < 1e-10
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(32)).max() < 1e-10
    assert "Exchange" not in get_physical_plan(result_df)
