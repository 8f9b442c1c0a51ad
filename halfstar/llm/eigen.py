"""Eigendecomposition of a scatter matrix that stays accurate for the smallest eigenvalues.

Based on Demmel and Veselić, "Jacobi's Method is More Accurate than QR" (1992). Cholesky
decomposition with diagonal pivoting gives a factor L. Rotating pairs of its columns preserves
L Lᵀ, so once all columns are orthogonal, their squared norms are the eigenvalues and their
directions are the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Residual variance below this fraction of a dimension's variance is treated as rounding error.
RANK_TOLERANCE = 1e-12
MAX_SWEEPS = 60


def principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    columns = orthogonalise_columns(pivoted_cholesky(scatter))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    axes = (columns / norms)[:, order]
    needs_flip = -axes.min(axis=0, initial=0) > axes.max(axis=0, initial=0)
    return norms[order] ** 2, np.where(needs_flip, -axes, axes)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return the Cholesky factor L such that L Lᵀ = ``scatter``.

    L has as many columns as the rank of ``scatter`` and is triangular in pivot order.
    """
    variances = scatter.diagonal()
    factor = np.zeros(scatter.shape)
    residuals = variances.copy()
    unused = np.ones(len(scatter), bool)
    for step in range(len(scatter)):
        candidates = np.where(
            unused & (residuals > RANK_TOLERANCE * variances), residuals, 0
        )
        pivot = candidates.argmax()
        if not candidates[pivot]:
            return factor[:, :step]
        column = scatter[:, pivot] - factor[:, :step] @ factor[pivot, :step]
        factor[unused, step] = column[unused] / np.sqrt(column[pivot])
        residuals -= factor[:, step] ** 2
        unused[pivot] = False
    return factor


def orthogonalise_columns(factor: np.ndarray) -> np.ndarray:
    """Apply one-sided Jacobi rotations to pairs of columns until all are orthogonal."""
    columns = factor.T.copy()
    tolerance = 2 * np.sqrt(len(factor)) * np.finfo(float).eps
    for _ in range(MAX_SWEEPS):
        if not sum(
            _apply_jacobi_rotations(columns, pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {MAX_SWEEPS} sweeps")


def _apply_jacobi_rotations(
    columns: np.ndarray, pairs: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise disjoint column pairs in place and return the number of pairs rotated."""
    a, b = columns[pairs]
    aa, bb, ab = (np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b)))
    to_rotate = np.abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb)
    cotangent = ((bb - aa)[to_rotate] / (2 * ab[to_rotate]))[:, None]
    tangent = np.copysign(1, cotangent) / (np.abs(cotangent) + np.hypot(1, cotangent))
    a, b = a[to_rotate], b[to_rotate]
    columns[pairs[:, to_rotate]] = np.stack(
        [a - tangent * b, b + tangent * a]
    ) / np.hypot(1, tangent)
    return int(to_rotate.sum())


def _round_robin_pairs(count: int) -> Iterator[np.ndarray]:
    """Yield all pairs of indices below ``count``, in batches of disjoint pairs of shape (2, n)."""
    indices = np.arange(count + count % 2)
    for _ in indices[1:]:
        pairs = np.stack([indices, indices[::-1]])[:, : len(indices) // 2]
        yield pairs[:, pairs.max(axis=0) < count]
        indices[1:] = np.roll(indices[1:], 1)
