"""Tests for whitening against an in-memory singular value decomposition (SVD)."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import eigen, jobs
from halfstar.llm.whitening import fit_whitening
from halfstar.operators.frames import create_small_df
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import read_rows


def reference_whitening(points, num_components):
    """Return the whitened points and each component's explained variance ratio."""
    u, singular_values, vt = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    signs = np.sign(
        np.take_along_axis(vt, np.abs(vt).argmax(axis=1)[:, None], axis=1)
    ).T
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return (u * signs * np.sqrt(len(points)))[:, :num_components], variance_ratios[
        :num_components
    ]


def reference_whitening_report(vectors, num_components):
    """Return the expected whitening report rows for integer vectors keyed by id."""
    points = np.array(list(vectors.values()), object)
    n = len(vectors)
    whitened, variance_ratios = reference_whitening(
        points.astype(float), num_components
    )
    deviations = ((n * points - points.sum(axis=0)) ** 2).sum(axis=1)
    approx = pytest.approx
    approx_zero = pytest.approx(0, abs=1e-9)
    return [
        (
            vec_id,
            index + 1,
            n,
            deviation,
            approx(value, abs=1e-7),
            approx(variance_ratios[index]),
            approx_zero,
        )
        for vec_id, deviation, values in sorted(
            zip(vectors, deviations, whitened.tolist())
        )
        for index, value in enumerate(values)
    ]


def test_whitened_embeddings_match_reference_and_invalid_vectors_are_null(setting):
    rows = sorted(read_rows(setting[1], "embeddings", "vec_id", "embedding"))
    vectors = {vec_id: np.array(vector or [], float) for vec_id, vector in rows}
    dim_counts = Counter(map(len, vectors.values())).most_common(1)
    valid_vectors = {
        n: v
        for n, v in vectors.items()
        if len(v) == dim_counts[0][0] and np.isfinite(v).all()
    }
    result_df = jobs.whitened_embeddings(*setting)
    actual = dict(collect_sorted_rows(result_df, "vec_id", "embedding"))
    assert list(actual) == list(vectors) and [n for n in actual if actual[n]] == list(
        valid_vectors
    )
    assert result_df.columns == jobs.read_corpus_table(*setting, "embeddings").columns
    assert "Exchange" not in get_physical_plan(result_df)
    if valid_vectors:
        expected, _ = reference_whitening(np.stack(list(valid_vectors.values())), 32)
        np.testing.assert_allclose(
            [actual[n] for n in valid_vectors], expected, atol=1e-9
        )


def test_whitening_is_numerically_stable_with_large_mean_and_unequal_variances(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 5)) * [1e6, 1e4, 1e3, 30, 2] + 1e9
    vectors = dict(enumerate(points.astype(np.int64).tolist()))
    vectors_df = create_small_df(
        spark, vectors.items(), "vec_id long, embedding array<long>"
    )
    assert collect_sorted_rows(
        jobs.whitening_report(vectors_df, 4)
    ) == reference_whitening_report(vectors, 4)


def test_report_counts_duplicates_and_null_ids_and_returns_null_on_overflow(
    awkward_spark,
):
    vectors = [(None, [0]), (1, [2**40]), (1, [2**40]), (2, [0])]
    vectors_df = create_small_df(
        awkward_spark, vectors, "vec_id long, embedding array<long>"
    )
    actual = collect_sorted_rows(
        jobs.whitening_report(vectors_df), "vec_id", "n", "deviation", "whitened"
    )
    assert actual == [
        (None, 4, None, -1),
        (1, 4, None, 1),
        (1, 4, None, 1),
        (2, 4, None, -1),
    ]
    assert jobs.whitening_report(vectors_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "vectors, rank",
    [
        ([[0.1, 0.7]] * 7, 0),
        ([[0.1, n, 3.0 * n] for n in range(7)], 1),
        (np.eye(4).tolist(), 3),
    ],
)
def test_drops_zero_variance_components(spark, vectors, rank):
    vectors_df = create_small_df(spark, zip(vectors), "embedding array<double>")
    whitened = np.array(
        [
            row[0]
            for row in vectors_df.select(fit_whitening(vectors_df).whitened()).collect()
        ]
    )
    np.testing.assert_allclose(
        whitened.T @ whitened / len(vectors), np.eye(rank), atol=1e-12
    )


@settings(deadline=None)
@given(st.integers(1, 20), st.integers(1, 30), st.integers(0, 1000))
def test_cholesky_reconstructs_scatter_and_eigenvalues_match_lapack(
    dim, num_points, seed
):
    points = (
        np.random.default_rng(seed)
        .integers(-3, 4, size=(num_points, dim))
        .astype(float)
    )
    scatter = points.T @ points
    factor, (eigenvalues, axes) = eigen.pivoted_cholesky(scatter), eigen.principal_axes(
        scatter
    )
    rank = np.linalg.matrix_rank(points)
    np.testing.assert_allclose(factor @ factor.T, scatter, atol=1e-10)
    assert ((factor != 0).sum(axis=0) <= dim - np.arange(rank)).all()
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(scatter)[::-1][:rank], atol=1e-10
    )
    np.testing.assert_allclose(scatter @ axes, axes * eigenvalues, atol=1e-10)
    np.testing.assert_allclose(axes.T @ axes, np.eye(rank), atol=1e-13)


def test_eigenvalues_stay_accurate_across_40_orders_of_magnitude():
    points = np.random.default_rng(2).normal(size=(50, 6))
    scales = 10.0 ** np.array([-10, 2, 10, -6, 6, -2])
    eigenvalues, _ = eigen.principal_axes((points * scales).T @ (points * scales))
    assert eigenvalues.prod() == pytest.approx(
        np.linalg.det(points.T @ points), rel=1e-12
    )
