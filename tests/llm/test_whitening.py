"""Tests for embedding whitening and its eigensolver."""

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table_with_conflicting_columns,
)
from tests.support import table
from zonepulse.llm.eigen import (
    count_eigenvalues_below,
    leading_eigenpairs,
    tridiagonalize,
)
from zonepulse.llm.whitening import Whitener, fit_whitener, whitening_report


def matrix_with_eigenvalues(eigenvalues, seed: int = 0) -> np.ndarray:
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    return rotation * eigenvalues @ rotation.T


MATRICES = {
    "spread": matrix_with_eigenvalues(np.linspace(-3, 9, 64)),
    "graded": matrix_with_eigenvalues(10.0 ** -np.arange(20)),
    "repeated": matrix_with_eigenvalues([5, 5, 5, 5, 2, 2, 2, 1, 1, 0, 0, 0]),
    "clustered": matrix_with_eigenvalues(1 + 1e-13 * np.arange(30)),
    "near pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "blocks": np.kron(np.eye(4), matrix_with_eigenvalues([3, 2, 1])),
    "huge": matrix_with_eigenvalues([1e200, 3e199, 1e190]),
    "rank one": np.ones((40, 40)),
    "identity": np.eye(9),
    "zero": np.zeros((3, 3)),
    "single": np.array([[4.0]]),
}


def make_embeddings_df(spark, records, element_type: str = "double"):
    return table(
        spark, f"vec_id bigint, embedding array<{element_type}>", records
    ).coalesce(3)


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_match_lapack(name):
    matrix = MATRICES[name]
    eigenvalues, components = leading_eigenpairs(matrix, 8)
    tolerance = 1e-13 * np.abs(matrix).sum(axis=1).max()
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        matrix @ components, components * eigenvalues, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        components.T @ components, np.eye(len(eigenvalues)), rtol=0, atol=1e-12
    )


def test_sturm_sequence_counts_eigenvalues_below_thresholds():
    diagonal, off_diagonal, _ = tridiagonalize(matrix_with_eigenvalues([1, 2, 2, 4, 7]))
    assert count_eigenvalues_below(
        diagonal, off_diagonal, np.array([0, 1.5, 3, 5, 8])
    ).tolist() == [0, 1, 3, 4, 5]


def test_report_matches_numpy_with_large_mean_offset(spark):
    points = (
        np.random.default_rng(1).normal(size=(300, 12))
        @ matrix_with_eigenvalues(range(10, 130, 10))
    ).astype(int) + 10**9
    report = whitening_report(
        make_embeddings_df(spark, enumerate(points.tolist()), "bigint")
    ).toPandas()
    centred = points - points.mean(axis=0)
    eigenvalues, components = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ components / np.sqrt(eigenvalues))[:, :-9:-1]
    pivoted = report.pivot(index="vec_id", columns="component")
    whitened = pivoted["whitened"].to_numpy()
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-8
    )
    np.testing.assert_allclose(
        pivoted["explained"].iloc[0], eigenvalues[:-9:-1] / eigenvalues.sum()
    )
    assert list(pivoted["deviation"][1]) == list(
        ((300 * points - points.sum(axis=0)) ** 2).sum(axis=1)
    )
    assert set(report["n"]) == {300} and report["identity_error"].max() < 1e-12


def test_incremental_fit_with_save_and_load_matches_full_fit(spark, tmp_path):
    rng = np.random.default_rng(2)
    path = str(tmp_path / "whitener.json")
    batches = [
        rng.normal(10**6 + shift, range(1, 11), (size, 10))
        for shift, size in [(0, 40), (0, 0), (3, 90)]
    ]
    whitener = fit_whitener(make_embeddings_df(spark, []))
    for points in batches:
        whitener.save(spark, path)
        loaded = Whitener.load(spark, path)
        np.testing.assert_array_equal(
            loaded.components, whitener.components, strict=True
        )
        whitener = loaded.updated(make_embeddings_df(spark, enumerate(points.tolist())))
    eigenvalues, components = np.linalg.eigh(np.cov(np.vstack(batches).T, bias=True))
    np.testing.assert_allclose(whitener.variances, eigenvalues[:-9:-1], rtol=1e-8)
    np.testing.assert_allclose(
        np.abs(whitener.components.T @ components[:, :-9:-1]), np.eye(8), atol=1e-7
    )
    with pytest.raises(ValueError, match="cannot join"):
        whitener.updated(make_embeddings_df(spark, [(1, [1.0, 2.0])]))


def test_handles_invalid_vectors_tied_variances_and_conflicting_columns(spark):
    tied_records = [
        (1, [1, 0, 7]),
        (None, [-1, 0, 7]),
        (2, [0, 1, 7]),
        (2, [0, -1, 7]),
    ] * 2
    invalid_vectors = [
        None,
        [],
        [1, None, 1],
        [1, np.nan, 1],
        [np.inf, 1, 1],
        [1, 2],
        [0] * 50_000,
    ]
    input_df = table_with_conflicting_columns(
        make_embeddings_df(
            spark, tied_records + [(9, vector) for vector in invalid_vectors]
        ),
        "whitened",
        "pos",
        "col",
    )
    whitener = fit_whitener(input_df)
    assert (whitener.moments.n, whitener.explained.tolist()) == (
        8,
        pytest.approx([0.5, 0.5]),
    )
    result = whitener.transform(input_df).collect()
    assert [row.whitened for row in result if row.vec_id == 9] == [None] * len(
        invalid_vectors
    )
    whitened = np.array([row.whitened for row in result if row.vec_id != 9])
    np.testing.assert_allclose(whitened.T @ whitened / 8, np.eye(2), atol=1e-12)
    assert_conflicting_columns_preserved(result)


def test_identical_vectors_yield_no_components_despite_mean_rounding(spark):
    assert (
        fit_whitener(make_embeddings_df(spark, [(1, [0.1, 0.7])] * 7)).variances.size
        == 0
    )


@pytest.mark.parametrize("records", [[], [(1, None)], [(1, [3, 4])]])
def test_report_is_empty_without_variance(spark, records):
    assert (
        whitening_report(make_embeddings_df(spark, records, "bigint")).collect() == []
    )
