"""Single-machine reference implementations of the models, used to verify the Spark jobs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from halfstar.plans.common_sql import (
    PREPARED_CTE,
    PREPARED_MESSAGES_CTE,
    STANDARD_ORDER,
    build_query,
)
from tests.comparison import run_sql

# Replace nulls with sentinels so that pandas groups and looks them up like any other value.
_NULL_FILLED_COLUMNS = """* EXCLUDE (rated_at) REPLACE (coalesce(genres, '<null>') AS genres,
    coalesce(release_year, -1) AS release_year, coalesce(rating_year, -1) AS rating_year)"""


def history(data_dir: str) -> pd.DataFrame:
    """Return the valid historical ratings with their features."""
    return run_sql(
        data_dir,
        build_query(PREPARED_CTE, f"SELECT {_NULL_FILLED_COLUMNS} FROM prepared"),
    ).to_pandas()


def feed(data_dir: str) -> pd.DataFrame:
    """Return the deduplicated valid messages with their features, indexed by ``message_id``."""
    messages = run_sql(
        data_dir,
        build_query(PREPARED_MESSAGES_CTE, f"SELECT {_NULL_FILLED_COLUMNS} FROM feed"),
    )
    return messages.to_pandas().set_index("message_id").sort_index()


def predict(
    train: pd.DataFrame, test: pd.DataFrame, lambdas: Sequence[float]
) -> pd.Series:
    """Fit the first ``len(lambdas)`` effects on ``train`` and predict ``test``.

    Rows with a factor level unseen in training fall back to the global mean.
    """
    mu = train.rating.mean()
    residual, prediction = train.rating - mu, mu
    for column, lam in zip(STANDARD_ORDER, lambdas):
        groups = residual.groupby(train[column])
        effect = groups.sum() / (groups.size() + lam)
        residual = residual - train[column].map(effect)
        prediction = prediction + test[column].map(effect)
    return prediction.fillna(mu)


def rmse(actual: pd.Series, predicted: pd.Series | float) -> float:
    """Compute the root mean squared error, aligning rows by index."""
    return float(np.sqrt(np.mean(((actual - predicted) ** 2).to_numpy())))


def find_component_roots(edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for edge in edges for node in edge}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find(a), find(b)])
        parent[high] = parent[a] = parent[b] = low
    return {node: find(node) for node in parent}


def find_k_core_pairs(pairs: pd.DataFrame, min_degree: int) -> pd.DataFrame:
    """Return the k-core's edges by repeatedly removing nodes with degree below ``min_degree``."""
    while True:
        meets_min_degree = [
            pairs[column].map(pairs[column].value_counts()) >= min_degree
            for column in pairs
        ]
        if (meets_min_degree[0] & meets_min_degree[1]).all():
            return pairs
        pairs = pairs[meets_min_degree[0] & meets_min_degree[1]]
