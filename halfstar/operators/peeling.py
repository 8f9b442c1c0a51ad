"""NumPy kernel for k-core peeling of one block of edges inside a Spark task."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def peel_block(
    min_degree: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Iteratively remove the block's edges at nodes below ``min_degree``, and yield the rest.

    Each row holds an edge's two endpoints, one from each side of the bipartite graph, followed by
    their global degrees. Removals in other blocks can only lower those degrees, so no edge of the
    k-core is ever removed.
    """
    if not (batches := list(batches)):
        return
    block = pa.Table.from_batches(batches)
    left, right = (
        np.unique(block[side].to_numpy(), return_inverse=True)[1] for side in (0, 1)
    )
    endpoints = np.stack([left, right + left.max() + 1])
    degrees = np.zeros(endpoints.max() + 1, np.int64)
    degrees[endpoints] = [block[2].to_numpy(), block[3].to_numpy()]
    edges_by_node = np.argsort(endpoints, axis=None) % len(block)
    edge_counts = np.bincount(endpoints.ravel())
    end_offsets = np.cumsum(edge_counts)

    edge_active = np.ones(len(block), bool)
    node_removed = degrees < min_degree
    frontier = np.flatnonzero(node_removed)
    while len(frontier):
        counts = edge_counts[frontier]
        indices = np.repeat(
            end_offsets[frontier] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        incident_edges = np.unique(edges_by_node[indices])
        nodes, decrements = np.unique(
            endpoints[:, incident_edges[edge_active[incident_edges]]],
            return_counts=True,
        )
        edge_active[incident_edges] = False
        degrees[nodes] -= decrements
        frontier = nodes[(degrees[nodes] < min_degree) & ~node_removed[nodes]]
        node_removed[frontier] = True
    yield from block.select([0, 1]).filter(edge_active).to_batches()
