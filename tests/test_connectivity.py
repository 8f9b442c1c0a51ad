"""Tests for connected components and k-cores of the rating graph."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from halfstar.operators import graph
from halfstar.operators.frames import create_small_df
from halfstar.plans import connectivity
from tests import brute_force, inputs
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def chains_dir(tmp_path_factory):
    """Write two long path graphs, one with ascending and one with shuffled ids, and an isolated edge."""
    shuffled_ids = random.Random(3).sample(range(1000, 1400), 400)
    movie_pairs = [
        pair for chain in (range(300), shuffled_ids) for pair in zip(chain, chain[1:])
    ]
    ratings = [
        (user, movie, 3.0, 0) for user, pair in enumerate(movie_pairs) for movie in pair
    ]
    return inputs.write_tables(
        tmp_path_factory.mktemp("chains"), ratings=[*ratings, (5000, 5000, 1.0, 0)]
    )


@pytest.fixture(scope="module")
def ring_dir(tmp_path_factory):
    """Write a cycle with an attached path that k-core peeling must remove one edge at a time."""
    cycle_edges = [(n, (n + step) % 4) for n in range(4) for step in (0, 1)]
    tail_edges = [(n, n - step) for n in range(4, 8) for step in (0, 1)]
    return inputs.write_tables(
        tmp_path_factory.mktemp("ring"),
        ratings=[(*pair, 3.0, 0) for pair in cycle_edges + tail_edges] * 2,
    )


@pytest.mark.parametrize(
    ("session", "data"),
    [
        ("spark", "small_dir"),
        ("spark", "chains_dir"),
        ("awkward_spark", "odd_dir"),
        ("spark", "empty_dir"),
    ],
)
def test_connected_components_match_union_find(request, session, data):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    ratings = brute_force.history(data_dir)
    roots = brute_force.find_component_roots(
        [(("movie", m), ("user", u)) for u, m in zip(ratings.user_id, ratings.movie_id)]
    )
    component_sizes = Counter(roots.values())
    expected = sorted(
        (*node, root[1], component_sizes[root]) for node, root in roots.items()
    )
    assert (
        collect_sorted_rows(connectivity.rating_graph_components(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize(
    ("session", "data", "min_partners"),
    [
        ("spark", "small_dir", 10),
        ("spark", "ring_dir", 2),
        ("spark", "ring_dir", 3),
        ("awkward_spark", "odd_dir", 10),
        ("spark", "empty_dir", 10),
    ],
)
def test_k_core_matches_brute_force_peeling(request, session, data, min_partners):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    edges = brute_force.history(data_dir)[["user_id", "movie_id"]].drop_duplicates()
    core_edges = brute_force.find_k_core_pairs(edges, min_partners)
    expected = [
        (side, node_id, degree, (edges[f"{side}_id"] == node_id).sum())
        for side in ("movie", "user")
        for node_id, degree in sorted(Counter(core_edges[f"{side}_id"]).items())
    ]
    assert (
        collect_sorted_rows(connectivity.warm_core(spark, data_dir, min_partners))
        == expected
    )


def test_k_core_prunes_long_tail_across_partitions_in_few_iterations(
    spark, monkeypatch
):
    edge_counts = []
    monkeypatch.setattr(
        graph,
        "piece_count",
        lambda _, num_edges, *bounds: edge_counts.append(num_edges) or 3,
    )
    cycle_edges = [(n, (n + step) % 3000) for n in range(3000) for step in (0, 1)]
    tail_edges = [(n, n - step) for n in range(3000, 6000) for step in (0, 1)]
    core_df = graph.bipartite_core(
        create_small_df(spark, cycle_edges + tail_edges, "user BIGINT, movie BIGINT"), 2
    )
    assert collect_sorted_rows(core_df, "member_id", "n_in_core") == sorted(
        [(n, 2) for n in range(3000)] * 2
    )
    assert 1 < len(edge_counts) <= 3 and edge_counts == sorted(
        set(edge_counts), reverse=True
    )
