"""Shared training utilities for small models: bounded sampling and an Adam optimizer."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

from halfstar.operators.joins import lookup
from halfstar.storage.scratch import materialize_with_metrics


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` distinct rows, sampled and ordered by a hash of their content."""
    return _sample_by_hash(df, df.columns, lit(limit / max(df.count(), 1)), limit)


def balanced_sample(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample like :func:`bounded_sample`, splitting ``limit`` equally across non-null labels."""
    label_counts = df.groupBy(label_col).agg(count("*").alias("_size"))
    label_counts, metrics = materialize_with_metrics(
        label_counts, labels=count(label_col)
    )
    fraction = limit / max(metrics["labels"], 1) / col("_size")
    return _sample_by_hash(
        lookup(df, label_counts, [label_col], "inner"), df.columns, fraction, limit
    )


def _sample_by_hash(
    df: DataFrame, columns: Sequence[str], fraction: Column, limit: int
) -> DataFrame:
    uniform_hash = xxhash64(*columns) / 2.0**64 + 0.5
    return (
        df.filter(uniform_hash <= fraction)
        .select(*columns)
        .distinct()
        .orderBy(uniform_hash)
        .limit(limit)
    )


def minimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, m, v, gradient in zip(
            parameters, first_moments, second_moments, gradient_fn()
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
