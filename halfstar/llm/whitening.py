"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Spark computes the mean in one pass and the centred scatter matrix in a second, so a large mean
causes no loss of precision. Only that matrix, whose size depends solely on the number of
dimensions, is collected and decomposed. The vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    col,
    collect_list,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from halfstar.llm.eigen import principal_axes
from halfstar.llm.texts import lengths_to_offsets
from halfstar.llm.vectors import is_finite_vector, embeddings_to_matrix

MATRIX_ROW_SCHEMA = "number int, embedding array<double>"


@dataclass(frozen=True)
class Moments:
    """Moments of equal-length vectors. Integer ``sums`` are exact, or None on 64-bit overflow."""

    count: int
    sums: list
    mean: np.ndarray
    scatter: np.ndarray

    def identity_error(self) -> float:
        """Return the largest absolute entry of covariance minus identity; 0 for whitened data."""
        covariance = self.scatter / max(self.count, 1)
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def deviation(self) -> Column:
        """Compute |count * x - sums|² exactly for an integer ``embedding`` x.

        The result is null on 64-bit overflow.
        """
        count = lit(self.count).cast("long")
        sums = lit(self.sums).cast("array<long>")
        diffs = zip_with(
            "embedding",
            sums,
            lambda x, total: try_subtract(try_multiply(count, x), total),
        )
        zero = lit(0).cast("long")
        return aggregate(diffs, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform.

    ``variances`` is in descending order, and ``components`` has one unit-norm column for each.
    """

    fitted: Moments
    variances: np.ndarray
    components: np.ndarray

    def explained(self) -> np.ndarray:
        """Return the explained variance ratio of each component."""
        return self.variances * self.fitted.count / self.fitted.scatter.trace()

    def whitened(self) -> Column:
        """Centre each ``embedding``, project it onto the components and scale to unit variance.

        The result is null if the vector is null, differs in length from the fitted vectors or has
        a null or non-finite entry. It depends only on the embedding, so duplicate vectors give the
        same result.
        """
        mean = self.fitted.mean
        whitening_matrix = self.components / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> pa.Array:
            is_valid = np.asarray(vectors.is_valid())
            points = vectors.flatten().to_numpy().reshape(is_valid.sum(), len(mean))
            offsets = pa.array(
                lengths_to_offsets(is_valid * whitening_matrix.shape[1]), pa.int32()
            )
            values = ((points - mean) @ whitening_matrix).ravel()
            return pa.ListArray.from_arrays(offsets, values, mask=vectors.is_null())

        # Marked nondeterministic only to stop Spark re-evaluating it for a filter on the result.
        project_udf = arrow_udf(project, "array<double>").asNondeterministic()
        return project_udf(
            when(_is_valid_vector(len(mean)), col("embedding").cast("array<double>"))
        )


def fit_whitening(vectors: DataFrame, num_components: int | None = None) -> Whitening:
    """Fit the top ``num_components`` principal components (default all) of the embeddings.

    The covariance comes from :func:`compute_moments`. Zero-variance directions cannot be whitened
    and are dropped, so too few or identical vectors yield fewer components than requested, and an
    empty input yields none. Tied variances get an arbitrary orthogonal basis of their eigenspace.
    """
    moments = compute_moments(vectors)
    if not np.isfinite(moments.scatter).all():
        raise OverflowError("the squares of these embeddings exceed double precision")
    eigenvalues, eigenvectors = principal_axes(moments.scatter)
    return Whitening(
        moments,
        eigenvalues[:num_components] / moments.count,
        eigenvectors[:, :num_components],
    )


def compute_moments(vectors: DataFrame) -> Moments:
    """Compute the count, sums, mean and centred scatter matrix of the ``embedding`` column.

    Other columns are ignored, and duplicate rows are each counted. Vectors that are null, empty or
    have a null or non-finite entry are excluded. If the rest differ in length, only those of the
    most common length are used, with ties going to the longest.
    """
    entries = vectors.filter(is_finite_vector()).select(
        size("embedding").alias("width"), posexplode("embedding").alias("number", "x")
    )
    # Clamp the mean to [min, max] so rounding cannot give a constant dimension spurious variance.
    mean = least(greatest(avg("x"), F.min("x")), F.max("x"))
    dimension_stats = entries.groupBy("width", "number").agg(
        F.count("*").alias("n"), try_sum("x").alias("total"), mean.alias("mean")
    )
    sorted_stats = sort_array(collect_list(struct("number", "total", "mean"))).alias(
        "dimensions"
    )
    by_width = dimension_stats.groupBy("width", "n").agg(sorted_stats)
    most_common = by_width.orderBy(desc("n"), desc("width")).first()
    if most_common is None:
        return Moments(0, [], np.zeros(0), np.zeros((0, 0)))
    _, sums, means = zip(*most_common.dimensions)
    return Moments(
        most_common.n,
        list(sums),
        np.array(means),
        _compute_scatter_matrix(vectors, np.array(means)),
    )


def _compute_scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the centred outer products per partition, then add the partial matrices row by row."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = (
                batch["embedding"].flatten().to_numpy().reshape(-1, len(mean)) - mean
            )
            scatter += centred.T @ centred
        row_indices = np.arange(len(mean), dtype=np.int32)
        yield pa.record_batch({"number": row_indices, "embedding": list(scatter)})

    def sum_rows(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            embeddings_to_matrix(pa.table(batch)).sum(axis=0) for batch in batches
        )
        yield pa.record_batch({"number": pa.array(key), "embedding": [total]})

    valid_vectors = vectors.filter(_is_valid_vector(len(mean))).select(
        col("embedding").cast("array<double>")
    )
    partial_sums = valid_vectors.mapInArrow(sum_outer_products, MATRIX_ROW_SCHEMA)
    scatter_rows = partial_sums.groupBy("number").applyInArrow(
        sum_rows, MATRIX_ROW_SCHEMA
    )
    return embeddings_to_matrix(scatter_rows.toArrow().sort_by("number"))


def _is_valid_vector(dim: int) -> Column:
    return (size("embedding") == dim) & is_finite_vector()
